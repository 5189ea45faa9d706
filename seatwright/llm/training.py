"""Holdout splitting and sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out() -> Column:
    """Flag the evaluation holdout: a deterministic third of the documents, selected by the CRC32 of ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` (0 or 1) for up to ``max_examples`` labelled ids, sampled by hash.

    Null ids and labels other than 0 and 1 are ignored; conflicting labels resolve to 1. The limit makes the ids safe
    to broadcast, so no text is shuffled.
    """
    labels_df = labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
    labels_df = (
        labels_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_df = labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    return docs.select("doc_id", "text").join(F.broadcast(sampled_df), "doc_id")

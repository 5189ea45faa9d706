"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. All stages except the last
preserve the input columns. Null and empty texts pass the toxicity filter, are treated as duplicates of each other,
and produce a chunk containing only the EOS token. Empty input produces no chunks.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwright.errors import InvalidInput
from seatwright.llm import queries
from seatwright.llm.frames import to_keyed_struct
from seatwright.llm.sequence_packing import assemble_sequences, pack_pieces
from seatwright.llm.simhash import drop_near_duplicates
from seatwright.llm.substring_dedup import remove_repeated_passages
from seatwright.llm.surrogates import replace_personal_data
from seatwright.llm.tokenizing import tokenize_and_chunk
from seatwright.llm.toxicity import fit_toxicity_model, score_toxicity
from seatwright.operators.frames import union_by_name
from seatwright.session import build_session
from seatwright.sources.releases import Release, ReleaseStore
from seatwright.sources.scratch import materialize, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop every document predicted to be toxic.

    Texts are never truncated, and a score equal to the threshold is toxic. Null and empty texts get the lowest score.
    Duplicate rows get the same prediction. All columns are preserved regardless of name; empty input returns no rows.
    """
    model = fit_toxicity_model(docs, queries.training_labels(spark, sf_dir))
    return (
        score_toxicity(_wrap_documents(docs), model, keep=["doc"])
        .filter("predicted = 0")
        .select("doc.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the first document in each cluster of fingerprints within Hamming distance 2.

    Texts are never truncated, and null and empty texts form one cluster. Null IDs sort last, ties on ID are broken by
    a hash of the text, and duplicate rows are kept once. All columns are preserved regardless of name; empty input
    returns no rows.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that occur in an earlier document, and drop documents left with no words.

    Texts are never truncated, and null and empty texts are kept. Rows with null or equal IDs are not deduplicated
    against each other. ``n_chars`` is updated to match the text, and other columns are preserved regardless of name.
    Empty input returns no rows.
    """
    deduped_df = remove_repeated_passages(
        _wrap_documents(docs, with_text=False), window=50
    )
    return _unwrap_documents(
        deduped_df.filter("n_removed = 0 OR n_removed < n_words"),
        changed="n_removed > 0",
    )


def disguise_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymize documents by replacing PII with surrogate values.

    All rows are kept, including duplicates. Texts are never truncated, and null and empty texts are unchanged. If two
    entities collide on a surrogate, the first in order keeps it. ``n_chars`` is updated to match the text, and other
    columns are preserved regardless of name. Empty input returns no rows.
    """
    replaced_df = replace_personal_data(
        _wrap_documents(docs, with_text=False), queries.surrogate_secret(spark)
    )
    return _unwrap_documents(replaced_df, changed="n_replaced > 0")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a packed sequence.

    Long texts are split into as many chunks as needed; null and empty texts produce only the EOS token. Chunks of equal
    length are ordered by hash, and every duplicate row is packed. Other columns are ignored; empty input returns no rows.
    """
    chunks_df = tokenize_and_chunk(
        docs, queries.PACKING_TOKENIZER_FILE, queries.SEQUENCE_TOKENS
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("pii", disguise_people),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage to read."""
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def publish(spark: SparkSession, input_dir: str, output_dir: str) -> Release:
    """Publish one table per stage, named after the stage, and the assembled ``sequences`` to ``output_dir``.

    An interrupted run resumes after its last completed stage and must use the same secret. The output directory is
    tied to one version of the input files; any other version raises :class:`~seatwright.errors.InvalidInput`. Tables
    upstream of ``pii`` still contain PII.
    """
    store = ReleaseStore(spark, output_dir)
    fingerprint_df = _input_fingerprint(spark, input_dir)
    release = store.current() or store.publish({"inputs": fingerprint_df})
    if (
        "inputs" not in release.tables()
        or release.read("inputs").first() != fingerprint_df.first()
    ):
        raise InvalidInput(f"{output_dir} holds the results of other inputs")

    docs = queries.documents(spark, input_dir)
    for name, stage in [
        *STAGES,
        (
            "sequences",
            lambda _spark, chunks_df, _input_dir: assemble_sequences(chunks_df),
        ),
    ]:
        if name not in release.tables():
            with scratch_scope(spark):
                release = store.publish({name: stage(spark, docs, input_dir)})
        docs = release.read(name)
    return release


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "inputs", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="where the results go; name it again to resume a stopped run"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    if not spark.conf.get(queries.SURROGATE_SECRET_KEY, ""):
        parser.error(
            f"set {queries.SURROGATE_SECRET_KEY}, or anyone could test a guess at the replaced personal data"
        )
    try:
        release = publish(spark, args.inputs, args.output)
    except InvalidInput as error:
        parser.error(str(error))
    for name in [*dict(STAGES), "sequences"]:
        print(f"{name}: {release.read(name).count()} rows")


def _input_fingerprint(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return a one-row fingerprint that changes when an input file is added, removed or rewritten.

    Uses file metadata only, so no document text is read.
    """
    hash_expr = "xxhash64(_metadata.file_name, _metadata.file_size, _metadata.file_modification_time) AS stamp"
    hashes_df = union_by_name(
        *(
            queries.table(spark, input_dir, name).selectExpr(hash_expr)
            for name in ("documents", "labels")
        )
    )
    return hashes_df.distinct().selectExpr(
        "count(*) AS files", "bit_xor(stamp) AS digest"
    )


def _wrap_documents(docs: DataFrame, with_text: bool = True) -> DataFrame:
    """Select ``doc_id``, ``text`` and a struct of all columns, so columns added by an operator cannot overwrite them."""
    doc = (
        F.col("doc")
        if with_text
        else F.col("doc").withField("text", F.lit(None).cast("string"))
    )
    return to_keyed_struct(docs).select("doc.doc_id", "doc.text", doc.alias("doc"))


def _unwrap_documents(rewritten_df: DataFrame, changed: str) -> DataFrame:
    """Flatten the ``doc`` struct with the rewritten text, recomputing ``n_chars`` where ``changed`` is true."""
    doc = F.col("doc").withField("text", F.col("text"))
    doc_schema = rewritten_df.schema["doc"].dataType
    if "n_chars" in doc_schema.names:
        length = F.length("text").cast(doc_schema["n_chars"].dataType)
        doc = doc.withField(
            "n_chars", F.when(F.expr(changed), length).otherwise(F.col("doc.n_chars"))
        )
    return rewritten_df.select(doc.alias("doc")).select("doc.*")


if __name__ == "__main__":
    main()

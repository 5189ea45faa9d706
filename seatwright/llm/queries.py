"""Queries that run the corpus operators with production parameters, given a session and a folder of input tables."""

from __future__ import annotations

import hashlib
import logging
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwright.llm.decontamination import build_index, measure_contamination
from seatwright.llm.embedding_dedup import embedding_groups
from seatwright.llm.quality import fit_quality_model, score_quality
from seatwright.llm.segmentation import sample_segmentations
from seatwright.llm.sequence_packing import pack_pieces
from seatwright.llm.simhash import simhash_groups
from seatwright.llm.substring_dedup import remove_repeated_passages
from seatwright.llm.surrogates import replace_personal_data
from seatwright.llm.token_counts import count_tokens
from seatwright.llm.tokenizing import tokenize_and_chunk
from seatwright.llm.toxicity import fit_toxicity_model, score_toxicity
from seatwright.llm.training import is_held_out
from seatwright.llm.url_filter import filter_urls, build_rule_table
from seatwright.llm.vector_codes import encode_vectors, fit_codebooks
from seatwright.llm.whitening import fit_whitening, identity_error, whiten
from seatwright.operators.frames import aggregate, extend
from seatwright.operators.joins import lookup
from seatwright.session import ARROW_BATCH_KEY, DEFAULTS
from seatwright.sources.files import HadoopFolder
from seatwright.sources.scratch import materialize

log = logging.getLogger(__name__)

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
SURROGATE_SECRET_KEY = "spark.seatwright.surrogateSecret"
_ROW_GROUP_BYTES = 128 << 20

URL_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the corpus, repartitioning it if it is a single small file that would otherwise run as one task.

    Also sets the default Arrow batch size limit if the session has none, as may be the case for sessions not
    created by :func:`~seatwright.session.build_session`.
    """
    spark.conf.set(
        ARROW_BATCH_KEY, spark.conf.get(ARROW_BATCH_KEY, DEFAULTS[ARROW_BATCH_KEY])
    )
    docs = table(spark, folder, "documents")
    files = docs.inputFiles()
    if (
        len(files) == 1
        and HadoopFolder(spark, unquote(files[0])).size() <= _ROW_GROUP_BYTES
    ):
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the held-out split."""
    return table(spark, folder, "labels").filter(~is_held_out())


def surrogate_secret(spark: SparkSession) -> str:
    """Return the configured secret. If unset, surrogates are still deterministic but open to dictionary attacks."""
    secret = spark.conf.get(SURROGATE_SECRET_KEY, "")
    if not secret:
        log.warning(
            "%s is not set: surrogates are drawn with an empty key and are not fit to publish",
            SURROGATE_SECRET_KEY,
        )
    return secret


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages. Held-out documents are scored but not trained on."""
    docs = documents(spark, folder)
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, training_labels(spark, folder)), keep=["doc_id"]
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "evidence",
        "passages",
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Link vectors with the same label and cosine similarity of at least 0.98, and flag the first of each group."""
    return embedding_groups(table(spark, folder, "embeddings"), threshold=0.98)


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    groups = simhash_groups(documents(spark, folder), shingle_words=3, radius=2)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the heuristic rules and the quality model."""
    docs = documents(spark, folder)
    return score_quality(
        docs, fit_quality_model(docs, training_labels(spark, folder)), keep=["doc_id"]
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 50-word passages and return each document's removed word count and a hash of the remaining words."""
    deduplicated = remove_repeated_passages(
        documents(spark, folder).select("doc_id", "text"), window=50
    )
    normalised_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
        "removed",
    )


def surrogate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the number of replacements."""
    return replace_personal_data(
        documents(spark, folder).select("doc_id", "text"), surrogate_secret(spark)
    )


def sampled_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Sample two distinct SentencePiece encodings per document and check that each round-trips losslessly."""
    return sample_segmentations(
        documents(spark, folder), SENTENCEPIECE_MODEL_FILE, samples=2
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_and_chunk(
        documents(spark, folder), PACKING_TOKENIZER_FILE, SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each page is allowed or blocked, based on the rule matching its URL or one of its aliases."""
    return filter_urls(
        table(spark, folder, "pages"), build_rule_table(spark, URL_RULES)
    )


def edited_token_counts(docs: DataFrame) -> DataFrame:
    """Return each document's token counts before and after ``edits``, the characters rescanned and the updated tree.

    The first pass materializes each text with its token tree. The second reads them back and retokenizes only the
    spans affected by the edits.
    """
    counted = count_tokens(docs, BPE_RANKS_FILE, keep=["doc_id", "edits"])
    stored = materialize(
        counted.select("doc_id", "text", "token_tree", "edits"), "token-trees"
    )
    return count_tokens(
        stored, BPE_RANKS_FILE, stored["edits"], stored["token_tree"], keep=["doc_id"]
    ).drop("text")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten each vector onto the top eight principal components and report the covariance's error from the identity.

    ``deviation`` overflows a long at a few million vectors. It is then null; ``exact_deviation`` retains the value.
    """
    vectors = table(spark, folder, "embeddings")
    model = fit_whitening(vectors, components=8, scale=1024, offset=100_000)
    whitened = materialize(whiten(vectors, model, keep=["vec_id"]), "whitened")
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.mean.rows).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"),
        "whitened",
        F.get(F.lit(model.explained), "place").alias("explained"),
        F.lit(identity_error(whitened)).alias("identity_error"),
        F.col("deviation").alias("exact_deviation"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and hash of the matching items."""
    contamination = measure_contamination(
        build_index(documents(spark, folder)),
        table(spark, folder, "benchmark"),
        window=10,
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "BIGINT(size(items)) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Product-quantize each vector (8 subspaces, 16 centroids each); return its code, error and label's total error."""
    vectors = table(spark, folder, "embeddings")
    codebooks = fit_codebooks(vectors, parts=8, entries=16, rounds=6, scale=4096)
    # Wrap the label in a struct to make the join null-safe: structs with null fields compare equal.
    codes = extend(
        materialize(encode_vectors(vectors, codebooks, ["vec_id", "label"]), "codes"),
        label="struct(label)",
    )
    label_errors = materialize(
        aggregate(codes, ["label"], label_error="sum(error)", rows="count(*)"),
        "label-errors",
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return lookup(
        codes, label_errors, ["label"], spread_by="vec_id, code", counted_by="rows"
    ).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
    )

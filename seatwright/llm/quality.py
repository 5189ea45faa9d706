"""Quality filtering: two heuristic rules, followed by gradient-boosted trees on per-text statistics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from seatwright.llm.arrays import to_list_array, to_byte_buffer, segment_sums
from seatwright.llm.boosting import Forest, fit_forest
from seatwright.llm.frames import map_texts
from seatwright.llm.training import labelled_sample
from seatwright.llm.words import SpanHasher, TokenizedTexts, mix64
from seatwright.operators.frames import aggregate

_REPEAT_WINDOW = 8
_REPORTED_STATS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
_QUALITY_SCHEMA = (
    ", ".join(f"{name} long" for name in _REPORTED_STATS)
    + ", base_failed boolean, kept boolean, quality double"
)


class Feature(NamedTuple):
    """The ratio ``count / per``, with monotonic constraint ``trend``: 1 (increasing), -1 (decreasing) or 0 (none)."""

    count: str
    per: str | None
    trend: int


FEATURES = [
    Feature("n_words", None, 1),
    Feature("word_chars", "n_words", 0),
    Feature("n_symbols", "n_words", -1),
    Feature("n_dup_lines", "n_lines", -1),
    Feature("n_repeat_words", "n_words", -1),
    Feature("n_stutters", "n_words", -1),
    Feature("n_shouted_words", "n_words", -1),
    Feature("n_digits", "word_chars", -1),
    Feature("n_short_words", "n_words", 0),
    Feature("n_sentence_lines", "n_lines", 1),
    Feature("n_words", "n_lines", 0),
]


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> Forest:
    """Train the quality model on up to ``max_examples`` of the ``docs`` in ``labels`` (``doc_id``, ``quality``).

    Statistics are computed on the executors; only one small :data:`FEATURES` vector per example is collected to the
    driver. With no training examples, every text scores 0.5, so only the heuristic rules reject documents.
    """
    features_df = map_texts(
        labelled_sample(docs, labels, "quality", max_examples),
        _describe,
        "features array<double>",
        ["doc_id", "label"],
    )
    examples = (
        aggregate(features_df, ["doc_id", "label"], features="min(features)")
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        pc.list_flatten(examples["features"]).to_numpy().reshape(-1, len(FEATURES))
    )
    return fit_forest(
        feature_matrix,
        examples["label"].to_numpy(),
        [feature.trend for feature in FEATURES],
    )


def score_quality(
    docs: DataFrame,
    forest: Forest,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    threshold: float = 0.5,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Score the quality of each ``text``, without a shuffle.

    Returns the ``keep`` columns (all by default) plus the following, which replace any columns of the same name:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (occurrences of ``#*$%&|<>``);
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words covered by an 8-gram that occurs more than once in the text;
    - ``base_failed``: true if there are fewer than ``min_words`` words or over ``max_repeat_percent`` are repeated;
    - ``kept``: true if the text passes those rules and the predicted probability ``quality`` is at least ``threshold``.

    Null or empty texts have all counts 0 and fail. Duplicate rows are preserved, and empty input gives empty output.
    Long texts are not split; scoring one takes roughly 40 times its size in task memory.
    """
    score_fn = partial(
        _score_batch,
        forest=forest,
        min_words=min_words,
        percent=max_repeat_percent,
        threshold=threshold,
    )
    return map_texts(docs, score_fn, _QUALITY_SCHEMA, keep)


def _describe(batch: pa.RecordBatch) -> dict:
    features = _build_feature_matrix(_compute_text_statistics(batch["text"]))
    return {
        "features": to_list_array(
            features.ravel(), np.arange(len(features) + 1) * len(FEATURES)
        )
    }


def _score_batch(
    batch: pa.RecordBatch,
    forest: Forest,
    min_words: int,
    percent: int,
    threshold: float,
) -> dict:
    stats = _compute_text_statistics(batch["text"])
    failed = (stats["n_words"] < min_words) | (
        100 * stats["n_repeat_words"] > percent * stats["n_words"]
    )
    quality = forest.probability(_build_feature_matrix(stats))
    return {
        **stats,
        "base_failed": failed,
        "kept": ~failed & (quality >= threshold),
        "quality": quality,
    }


def _build_feature_matrix(stats: dict[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [
            stats[numer] / (np.maximum(stats[denom], 1) if denom else 1)
            for numer, denom, _ in FEATURES
        ]
    )


def _compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = TokenizedTexts(texts)
    vocab_bytes, vocab_offsets = to_byte_buffer(words.vocabulary)

    def sum_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return segment_sums(vocab_values[words.codes], words.bounds)

    def count_chars(chars: bytes) -> np.ndarray:
        return sum_per_text(
            segment_sums(
                np.isin(np.arange(256), list(chars))[vocab_bytes], vocab_offsets
            )
        )

    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()
    repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.text_of, prepend=-1) == 0
    )
    return {
        "n_words": words.counts,
        "word_chars": sum_per_text(word_lengths),
        "n_short_words": sum_per_text(word_lengths <= 3),
        "n_shouted_words": sum_per_text(
            pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
            & (word_lengths > 1)
        ),
        "n_symbols": count_chars(b"#*$%&|<>"),
        "n_digits": count_chars(b"0123456789"),
        "n_stutters": segment_sums(repeats_previous, words.bounds),
        "n_repeat_words": _count_repeated_words(words),
        **_compute_line_statistics(texts),
    }


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count each text's words that are covered by a repeated n-gram, matched by a 64-bit hash salted per text."""
    starts = words.window_starts(_REPEAT_WINDOW)
    salts = mix64(np.arange(len(words.counts), dtype=np.uint64))
    hashes = SpanHasher(words).at(starts, _REPEAT_WINDOW) ^ salts[words.text_of[starts]]
    order = np.argsort(hashes)
    duplicate_idx = np.flatnonzero(np.diff(hashes[order]) == 0)
    repeated_starts = starts[order[np.concatenate([duplicate_idx, duplicate_idx + 1])]]
    return segment_sums(words.covered_by(repeated_starts, _REPEAT_WINDOW), words.bounds)


def _compute_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    data, offsets = to_byte_buffer(pc.ascii_rtrim_whitespace(lines.values))
    has_word = np.diff(offsets) > 0
    text_idx = pc.list_parent_indices(lines).to_numpy()[has_word]
    line_codes = (
        lines.values.dictionary_encode().indices.to_numpy()[has_word].astype(np.int64)
    )
    ends_sentence = np.isin(data[offsets[1:][has_word] - 1], list(b'.?!"'))
    count_per_text = partial(np.bincount, minlength=len(texts))
    return {
        "n_lines": count_per_text(text_idx),
        "n_dup_lines": count_per_text(text_idx)
        - count_per_text(np.unique(line_codes * len(texts) + text_idx) % len(texts)),
        "n_sentence_lines": count_per_text(text_idx[ends_sentence]),
    }

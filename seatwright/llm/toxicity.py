"""Toxicity classification by maximum-scoring segment search.

Each token is scored by its log-odds of occurring in toxic versus non-toxic text, smoothed with a Dirichlet prior. A
single linear scan finds all maximal scoring segments, so a toxic passage is detected regardless of document length.
An extreme-value distribution estimates how unlikely those segments are in non-toxic text of the same length, and
Platt scaling converts that evidence to a probability. Both are fitted on out-of-fold scores.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwright.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_byte_buffer,
    logistic,
    concat_ranges,
    find_true_runs,
)
from seatwright.llm.frames import map_texts, row_key
from seatwright.llm.segments import ExtremeValueLaw, Segment, maximal_segments
from seatwright.llm.training import labelled_sample
from seatwright.llm.words import SpanHasher, TokenizedTexts, hash_strings
from seatwright.operators.frames import aggregate, extend, sum_measures
from seatwright.sources.scratch import materialize, scratch_scope

_TOKEN_CHAR = r"[\p{L}\p{M}\p{N}]"
_SPACE = ord(" ")
_ASCII_SEPARATOR_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)],
    np.uint8,
)
_STEM_LENGTH = 6
_SHINGLE_WORDS = 5

_NUM_FOLDS = 4
_COUNT_COLUMNS = [
    f"{label}_{fold}" for label in ("harmless", "toxic") for fold in range(_NUM_FOLDS)
]
_ALL_TOKENS_FEATURE = 0

# Minimum log-odds and log-likelihood ratio (in nats) for a feature to be included in the lexicon.
_MIN_LOG_ODDS = 1.0
_MIN_LIKELIHOOD_RATIO_STATISTIC = 8.0

_SCORES_SCHEMA = (
    "score double, predicted int, evidence double, "
    "passages array<struct<start: long, end: long, score: double, p_value: double>>"
)


class Lexicon(NamedTuple):
    """Log-odds of the significant words and stems, sorted by feature hash. All other tokens score ``drift``."""

    features: np.ndarray
    log_odds: np.ndarray
    drift: float

    def lookup(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of each feature, or 0 if it is not in the lexicon."""
        if not len(self.features):
            return np.zeros(len(features))
        positions = np.searchsorted(self.features, features).clip(
            max=len(self.features) - 1
        )
        return np.where(
            self.features[positions] == features, self.log_odds[positions], 0.0
        )


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    law: ExtremeValueLaw
    intercept: float
    slope: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    prior_strength: float = 2.0,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` of the ``docs`` that have a row in ``labels`` (``doc_id``, ``toxic``).

    Exact duplicates and most near-duplicates count as one example, so benign words in a heavily duplicated toxic text
    are not learned as toxic. The prior adds ``prior_strength`` pseudo-counts to each feature, split between the classes
    in proportion to their token totals. The lexicon contains every feature significantly associated with toxic text.
    If either class is missing, every text gets the same score: the smoothed toxic fraction, or 0.5 with no examples.
    """
    with scratch_scope(docs.sparkSession):
        examples_df = _deduplicate_examples(
            labelled_sample(docs, labels, "toxic", max_examples)
        )
        lexicon, *fold_lexicons = _fit_lexicons(examples_df, prior_strength)
        score_fn = partial(_score_out_of_fold, lexicons=fold_lexicons)
        oof_scores = map_texts(
            examples_df,
            score_fn,
            "tokens long, scores array<double>",
            ["label"],
            ["fold"],
        ).toArrow()

    negatives = oof_scores.filter(pc.field("label") == 0)
    segment_scores = pc.list_flatten(negatives["scores"]).to_numpy()
    distribution = ExtremeValueLaw.fit(
        int(negatives["tokens"].to_numpy().sum()),
        len(segment_scores),
        float(segment_scores.sum()),
        _MIN_LOG_ODDS,
    )
    evidence = np.array(
        [
            distribution.evidence(row["scores"], row["tokens"])
            for row in oof_scores.to_pylist()
        ]
    )
    return ToxicityModel(
        lexicon,
        distribution,
        *_fit_platt_scaling(np.log1p(evidence), oof_scores["label"].to_numpy()),
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    significance: float = 0.01,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Score the full ``text`` of each row without a shuffle. No other column affects the score.

    Returns the ``keep`` columns (all by default) plus the following, which replace any columns of the same name:
    ``score``, the probability that the text is toxic; ``predicted``, 1 if ``score >= threshold``; ``evidence``; and
    ``passages``, the segments with a p-value of at most ``significance``, as code point ranges.

    Null or empty text gets no passages and the minimum score. Duplicate rows are preserved, and empty input gives
    empty output. Long texts are not truncated: scoring takes linear time and about 40x the text size in task memory.
    """
    return map_texts(
        docs,
        partial(
            _score_batch, model=model, threshold=threshold, significance=significance
        ),
        _SCORES_SCHEMA,
        keep,
    )


class _TokenizedBatch:
    """A batch of texts split into runs of letters, marks and digits, with word and stem hashes per distinct token."""

    def __init__(self, texts: pa.Array):
        self._data, self._bounds = to_byte_buffer(texts)
        self._spaced = _replace_separators_with_spaces(self._data)
        self.words = TokenizedTexts(
            to_binary_array(self._spaced, self._bounds).view(pa.large_string())
        )
        lowercased = pc.utf8_lower(self.words.vocabulary)
        self.word_features = hash_strings(lowercased).view(np.int64)
        self.stem_features = ~hash_strings(
            pc.utf8_slice_codeunits(lowercased, 0, _STEM_LENGTH)
        ).view(np.int64)

    def segments(self, lexicon: Lexicon) -> list[list[Segment]]:
        """Return the maximal scoring segments of each text. Words missing from the lexicon fall back to their stem."""
        word_scores = lexicon.lookup(self.word_features)
        scores = np.where(
            word_scores > 0, word_scores, lexicon.lookup(self.stem_features)
        )[self.words.codes]
        hit_positions = np.flatnonzero(scores)
        hits_per_text = np.split(
            hit_positions, np.searchsorted(hit_positions, self.words.bounds[1:-1])
        )
        return [
            (
                maximal_segments(
                    (hits - offset).tolist(), scores[hits].tolist(), lexicon.drift
                )
                if len(hits)
                else []
            )
            for offset, hits in zip(self.words.bounds, hits_per_text)
        ]

    def spans(self, row: int) -> np.ndarray:
        """Return the start and end code point offsets of each token in the given row."""
        byte_range = slice(*self._bounds[row : row + 2])
        return lengths_to_offsets(self._data[byte_range] & 0xC0 != 0x80)[
            find_true_runs(self._spaced[byte_range] != _SPACE)
        ]


def _replace_separators_with_spaces(data: np.ndarray) -> np.ndarray:
    """Return the UTF-8 buffer with every byte of each non-token character replaced by a space."""
    normalized = _ASCII_SEPARATOR_TO_SPACE[data]
    lead_positions = np.flatnonzero(data >= 0xC0)
    widths = np.minimum(
        2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0),
        len(data) - lead_positions,
    )
    multibyte_chars = (
        to_binary_array(
            data[concat_ranges(lead_positions, widths)], lengths_to_offsets(widths)
        )
        .view(pa.large_string())
        .dictionary_encode()
    )
    is_token_char = pc.match_substring_regex(
        multibyte_chars.dictionary, _TOKEN_CHAR
    ).to_numpy(zero_copy_only=False)
    is_separator = ~is_token_char[multibyte_chars.indices.to_numpy()]
    normalized[concat_ranges(lead_positions[is_separator], widths[is_separator])] = (
        _SPACE
    )
    return normalized


def _score_batch(
    batch: pa.RecordBatch, model: ToxicityModel, threshold: float, significance: float
) -> dict:
    tokens = _TokenizedBatch(batch["text"])
    evidence, passages = [], []
    for row, (segments, length) in enumerate(
        zip(tokens.segments(model.lexicon), tokens.words.counts.tolist())
    ):
        evidence.append(
            model.law.evidence([segment.score for segment in segments], length)
        )
        significant = [
            (segment, p)
            for segment in segments
            if (p := model.law.p_value(segment.score, length)) <= significance
        ]
        spans = tokens.spans(row) if significant else None
        passages.append(
            [
                (spans[segment.start, 0], spans[segment.end - 1, 1], segment.score, p)
                for segment, p in significant
            ]
        )
    score = logistic(model.intercept + model.slope * np.log1p(evidence))
    return {
        "score": score,
        "predicted": (score >= threshold).astype(int),
        "evidence": evidence,
        "passages": passages,
    }


def _deduplicate_examples(sample_df: DataFrame) -> DataFrame:
    """Keep one example per label and MinHash value, chosen deterministically, and assign its ``fold``."""
    sample_df = map_texts(
        sample_df.withColumn("key", row_key()), _compute_minhash, "family long"
    )
    sample_df = materialize(
        sample_df.withColumn("example", F.monotonically_increasing_id()), "examples"
    )
    first_per_doc_df = aggregate(
        sample_df, ["doc_id", "label"], first="min(struct(key, family, example))"
    )
    selected_ids_df = aggregate(
        first_per_doc_df, ["first.family", "label"], example="min(first).example"
    ).select("example")
    return extend(
        sample_df.join(F.broadcast(selected_ids_df), "example"),
        fold=f"pmod(family, {_NUM_FOLDS})",
    )


def _compute_minhash(batch: pa.RecordBatch) -> dict:
    words = TokenizedTexts(batch["text"])
    starts = words.window_starts(_SHINGLE_WORDS)
    minhashes = hash_strings(batch["text"].fill_null(""))
    np.minimum.at(
        minhashes, words.text_of[starts], SpanHasher(words).at(starts, _SHINGLE_WORDS)
    )
    return {"family": minhashes.view(np.int64)}


def _count_features(batch: pa.RecordBatch) -> dict:
    """Compute each feature's document frequency by label and fold. Repeats within a text count once."""
    tokens = _TokenizedBatch(batch["text"])
    group_ids = batch["label"].to_numpy() * _NUM_FOLDS + batch["fold"].to_numpy()
    feature_arrays, count_tables = [], []
    for hashes in (tokens.word_features, tokens.stem_features):
        features, inverse = np.unique(hashes, return_inverse=True)
        occurrences = np.sort(
            inverse[tokens.words.codes] * len(batch) + tokens.words.text_of
        )
        feature_idx, text_idx = np.divmod(
            occurrences[np.diff(occurrences, prepend=-1) != 0], len(batch)
        )
        counts = np.bincount(
            feature_idx * len(_COUNT_COLUMNS) + group_ids[text_idx],
            minlength=len(features) * len(_COUNT_COLUMNS),
        )
        feature_arrays.append(features)
        count_tables.append(counts.reshape(-1, len(_COUNT_COLUMNS)))
    all_counts = np.vstack([*count_tables, count_tables[0].sum(axis=0)])
    return {
        "feature": np.concatenate([*feature_arrays, [_ALL_TOKENS_FEATURE]]),
        **dict(zip(_COUNT_COLUMNS, all_counts.T)),
    }


def _fit_lexicons(examples_df: DataFrame, prior_strength: float) -> list[Lexicon]:
    """Fit a lexicon on all examples, then one per held-out fold. Only significant features are collected."""
    schema = ", ".join(f"{name} long" for name in ["feature", *_COUNT_COLUMNS])
    counts_df = map_texts(examples_df, _count_features, schema, [], ["label", "fold"])
    counts_df = aggregate(counts_df, ["feature"], **sum_measures(*_COUNT_COLUMNS))
    counts_df = extend(
        counts_df,
        harmless=" + ".join(_COUNT_COLUMNS[:_NUM_FOLDS]),
        toxic=" + ".join(_COUNT_COLUMNS[_NUM_FOLDS:]),
    )
    counts_df = materialize(
        counts_df.filter(f"toxic > 0 OR feature = {_ALL_TOKENS_FEATURE}"), "features"
    )

    split_exprs = [
        ("harmless", "toxic"),
        *(
            (f"harmless - harmless_{fold}", f"toxic - toxic_{fold}")
            for fold in range(_NUM_FOLDS)
        ),
    ]
    totals_df = counts_df.filter(f"feature = {_ALL_TOKENS_FEATURE}").select(
        *(F.array(*map(F.expr, exprs)) for exprs in split_exprs)
    )
    totals = totals_df.first() or [(0, 0)] * len(split_exprs)
    rate_columns = {
        f"rates_{index}": _significant_rates(
            list(map(F.expr, exprs)), total, prior_strength
        )
        for index, (exprs, total) in enumerate(zip(split_exprs, totals))
    }
    rates_df = (
        counts_df.filter(f"feature <> {_ALL_TOKENS_FEATURE}")
        .withColumns(rate_columns)
        .select("feature", *rate_columns)
    )
    rates_table = (
        rates_df.filter(F.coalesce(*rate_columns).isNotNull())
        .toArrow()
        .sort_by("feature")
    )
    return [
        _build_lexicon(*rates_table.select(["feature", name]).drop_null().columns)
        for name in rate_columns
    ]


def _significant_rates(
    counts: Sequence[Column], totals: Sequence[int], prior_strength: float
) -> Column:
    """Return a feature's posterior rates in non-toxic and toxic text, or null unless it is significantly toxic."""
    class_priors = [(total + 1) / (sum(totals) + 2) for total in totals]
    rates = [
        (count + prior_strength * prior) / (total + 1)
        for count, prior, total in zip(counts, class_priors, totals)
    ]
    feature_count = F.greatest(sum(counts), F.lit(1))
    log_likelihood_ratio = sum(
        count * F.ln(F.greatest(count, F.lit(1)) / (feature_count * prior))
        for count, prior in zip(counts, class_priors)
    )
    return F.when(
        (rates[1] >= rates[0] * math.exp(_MIN_LOG_ODDS))
        & (log_likelihood_ratio >= _MIN_LIKELIHOOD_RATIO_STATISTIC),
        F.array(*rates),
    )


def _build_lexicon(features: pa.ChunkedArray, class_rates: pa.ChunkedArray) -> Lexicon:
    rates = pc.list_flatten(class_rates).to_numpy().reshape(-1, 2)
    # Out-of-lexicon tokens get each class's remaining probability mass. Tokens count twice: as word and as stem.
    harmless_oov_rate, toxic_oov_rate = 1 - np.minimum(
        rates.sum(axis=0) / 2, [0.25, 0.5]
    )
    return Lexicon(
        features.to_numpy(),
        np.log(rates[:, 1] / rates[:, 0]),
        math.log(toxic_oov_rate / harmless_oov_rate),
    )


def _score_out_of_fold(batch: pa.RecordBatch, lexicons: Sequence[Lexicon]) -> dict:
    """Score each example's segments using the lexicon fitted with its fold held out."""
    tokens = _TokenizedBatch(batch["text"])
    segments_by_fold = [tokens.segments(lexicon) for lexicon in lexicons]
    scores = [
        [segment.score for segment in segments_by_fold[fold][row]]
        for row, fold in enumerate(batch["fold"].to_pylist())
    ]
    return {"tokens": tokens.words.counts, "scores": scores}


def _fit_platt_scaling(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic intercept and non-negative slope by Newton's method on smoothed labels (Platt, 1999)."""
    num_toxic = int(labels.sum())
    num_harmless = len(labels) - num_toxic
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_harmless + 2)
    )
    inputs = np.column_stack([np.ones(len(labels)), evidence])
    weights, ridge = np.zeros(2), 1e-3 * np.eye(2)

    def loss(candidate: np.ndarray) -> float:
        return (
            np.sum(np.logaddexp(0, inputs @ candidate) - targets * (inputs @ candidate))
            + candidate @ ridge @ candidate / 2
        )

    for _ in range(30):
        probabilities = logistic(inputs @ weights)
        hessian = (inputs.T * (probabilities * (1 - probabilities))) @ inputs + ridge
        step = np.linalg.solve(
            hessian, inputs.T @ (targets - probabilities) - ridge @ weights
        )
        weights = min((weights + step / 2**halvings for halvings in range(8)), key=loss)
    intercept, slope = weights.tolist()
    return (
        (intercept, slope)
        if slope > 0
        else (math.log((num_toxic + 1) / (num_harmless + 1)), 0.0)
    )

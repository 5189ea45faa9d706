"""Exact substring deduplication across documents, using a compacted de Bruijn graph.

Every window of k words is an edge from its first k - 1 words to its last k - 1. An edge's *source* is its first
occurrence, ordered by document id and then by position.

1. Group consecutive edges with the same minimizer into runs. A run whose minimizer is unique to one document cannot
   contain a duplicate edge, and runs with the same cryptographic digest are expanded only once, so most edges are
   never shuffled.
2. Aggregate the edges to find those that occur in multiple documents, along with their sources.
3. Compact those edges into non-branching paths with joins. At a branch, the path follows its source and the other
   branch starts a new path. Each path's words are read once, from its source text.
4. Verify each later match word by word against the path before removing anything. Hashes only generate candidates:
   if both 64-bit node hashes of two edges collide, a duplicate may be missed, but no other word is removed.

Positions (``at``) are word offsets from an origin derived from the text's hash, which separates rows that share an id.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_true_runs,
    segment_sums,
)
from seatwright.llm.bloom import join_sparse, split_by_bloom_filter
from seatwright.llm.frames import ROW_INDEX_COLUMN, column, map_texts, stored_step
from seatwright.llm.words import (
    SpanHasher,
    TokenizedTexts,
    compute_span_digests,
    hash_windows,
)
from seatwright.operators.frames import aggregate, extend
from seatwright.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ORIGIN_EXPR = "shiftleft(shiftrightunsigned(xxhash64(text), 34), 32)"
_POSITION_MASK = (1 << 32) - 1
_EDGES_PER_BLOCK = 512
_TEXT_KEYS = ["doc_id", "origin"]
_RUN_KEYS = ["run_high", "run_low"]
_EDGE_KEYS = ["tail", "head"]
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove from each ``text`` every span of ``window`` words that also occurs in a document with a smaller id.

    Windows are matched against the original input. Returns every row with all its columns, the deduplicated ``text``,
    ``n_words``, ``n_removed`` and ``removed`` (the removed word ranges), replacing any columns of the same name.
    Whitespace between the remaining words is preserved, and a text with every word removed becomes empty.

    Null, empty and short texts are unchanged. Duplicates within one text, or between rows that share an id, are kept.
    Rows with a null id are not compared with other rows. Empty input gives empty output. Long texts are not split,
    and need about 40 times their size in task memory. Only texts that share a passage are shuffled.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    other_cols = [column(name) for name in docs.columns if name != "text"]
    keyed = docs.select(
        "doc_id",
        F.expr(f"{_ORIGIN_EXPR} AS origin"),
        "text",
        F.struct(*other_cols).alias("others"),
    )
    with_candidates = join_sparse(
        keyed, _claims(keyed.drop("others"), window), _TEXT_KEYS
    )
    deduped = map_texts(
        with_candidates,
        partial(_verify_and_remove_spans, window=window),
        _RESULT_SCHEMA,
        ["others"],
        ["claims"],
    )
    added_cols = deduped.columns[2:]
    kept_cols = [name for name in docs.columns if name.lower() not in added_cols]
    return deduped.select(
        *(
            name if name == "text" else deduped["others"][name].alias(name)
            for name in kept_cols
        ),
        *added_cols,
    )


@stored_step
def _claims(docs: DataFrame, window: int) -> DataFrame:
    """Return each document's candidate duplicate spans, as start positions and the source words to verify against."""
    docs = docs.filter("doc_id IS NOT NULL")
    runs = _shared_runs(docs, window)
    sources = materialize(_find_source_texts(docs, runs), "sources")
    segments = _repeated_stretches(sources, window)
    path_words = materialize(
        _read_path_words(_compact_paths(segments), sources, window), "paths"
    )
    span_blocks = materialize(
        _split_into_blocks(_match_spans_to_paths(runs, segments)), "walks"
    )

    path_blocks = path_words.withColumnsRenamed(
        {"source_at": "path_at", "edges": "path_edges"}
    )
    matches = span_blocks.join(path_blocks, ["source_id", "block"]).filter(
        "source_at BETWEEN path_at AND path_at + path_edges - 1"
    )
    candidates = extend(
        matches,
        origin=f"(source_at + shift) & ~{_POSITION_MASK}L",
        start=f"(source_at + shift) & {_POSITION_MASK}L",
        words=f"array_join(slice(words, INT(source_at - path_at) + 1, INT(edges) + {window - 1}), ' ')",
    )
    return aggregate(
        candidates, _TEXT_KEYS, claims="collect_list(struct(start, words))"
    )


@stored_step
def _shared_runs(docs: DataFrame, window: int) -> DataFrame:
    """Return every occurrence of a run whose minimizer appears in more than one document."""
    schema = "at long, edges long, run_high long, run_low long, minimizer long"
    runs = materialize(
        map_texts(
            docs, partial(_find_runs, window=window), schema, ["doc_id"], ["origin"]
        ),
        "runs",
    )
    minimizers = aggregate(runs, ["minimizer"], shared="min(doc_id) < max(doc_id)")
    shared_minimizers = materialize(
        minimizers.filter("shared").select("minimizer"), "minimizers"
    )
    return runs.join(shared_minimizers, "minimizer", "left_semi").drop("minimizer")


def _find_source_texts(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the texts in which a run first occurs, with those runs flagged if another document repeats them in full."""
    first_runs = aggregate(
        runs, _RUN_KEYS, first="min(struct(doc_id, at, edges))", last_id="max(doc_id)"
    )
    first_runs = first_runs.selectExpr("first.*", "first.doc_id < last_id AS copied")
    first_runs = extend(first_runs, origin=f"at & ~{_POSITION_MASK}L")
    runs_by_text = materialize(
        aggregate(
            first_runs, _TEXT_KEYS, runs="collect_list(struct(at, edges, copied))"
        ),
        "held",
    )
    candidate_docs, _ = split_by_bloom_filter(docs, runs_by_text, _TEXT_KEYS)
    return candidate_docs.dropDuplicates(_TEXT_KEYS).join(runs_by_text, _TEXT_KEYS)


@stored_step
def _repeated_stretches(sources: DataFrame, window: int) -> DataFrame:
    """Return the segments of each distinct run whose edges are all repeated and are consecutive in one source."""
    expand_runs = partial(_expand_runs, window=window)
    edges = map_texts(
        sources,
        expand_runs,
        "at long, step int, tail long, head long, copied boolean",
        ["doc_id"],
        ["runs"],
    )
    edge_sources = aggregate(
        edges,
        _EDGE_KEYS,
        source="min(struct(doc_id, at))",
        repeated="any(copied) OR min(doc_id) < max(doc_id)",
    )
    graph = edge_sources.filter("repeated").selectExpr(
        *_EDGE_KEYS, "source.doc_id AS source_id", "source.at AS source_at"
    )
    repeated_edges = extend(
        edges.join(materialize(graph, "graph"), _EDGE_KEYS),
        run_at="at - step",
        shift="at - source_at",
    )
    endpoint_aggs = {"tail": "min_by(tail, at)", "head": "max_by(head, at)"}
    return _merge_adjacent(
        repeated_edges, ["doc_id", "run_at", "source_id", "shift"], "1", **endpoint_aggs
    )


def _compact_paths(segments: DataFrame) -> DataFrame:
    """Merge first-occurrence segments into paths wherever one segment's head is the next segment's tail."""
    source_segments = segments.filter("source_id = doc_id AND shift = 0").select(
        "source_id", "at", "edges", "tail", "head"
    )
    predecessors = source_segments.selectExpr(
        "source_id", "at + edges AS at", "head AS tail", "true AS continues"
    )
    with_path_start = extend(
        source_segments.join(predecessors, ["source_id", "at", "tail"], "left"),
        source_at="max(IF(continues, NULL, at)) OVER (PARTITION BY source_id ORDER BY at ROWS UNBOUNDED PRECEDING)",
    )
    return aggregate(with_path_start, ["source_id", "source_at"], edges="sum(edges)")


def _read_path_words(paths: DataFrame, sources: DataFrame, window: int) -> DataFrame:
    """Read the words of each path block from its source text."""
    blocks = extend(_split_into_blocks(paths), origin=f"source_at & ~{_POSITION_MASK}L")
    blocks_by_text = aggregate(
        blocks,
        ["source_id", "origin"],
        blocks="collect_list(struct(block, source_at, edges))",
    )
    joined = sources.withColumnRenamed("doc_id", "source_id").join(
        blocks_by_text, ["source_id", "origin"]
    )
    # explode() stops Spark from inlining the word split into the lambda, where it would run once per block.
    words_col = F.explode(
        F.array(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
    ).alias("words")
    slice_expr = f"slice(words, INT(b.source_at & {_POSITION_MASK}L) + 1, INT(b.edges) + {window - 1}) AS words"
    block_words_expr = f"inline(transform(blocks, b -> struct(b.block, b.source_at, b.edges, {slice_expr})))"
    return joined.select("source_id", "blocks", words_col).selectExpr(
        "source_id", block_words_expr
    )


def _match_spans_to_paths(runs: DataFrame, segments: DataFrame) -> DataFrame:
    """Return the maximal spans of each document that match a path from an earlier document."""
    occurrences = materialize(runs.drop("edges").distinct(), "occurrences")
    keyed_segments = segments.join(
        occurrences.withColumnRenamed("at", "run_at"), ["doc_id", "run_at"]
    )
    run_segments = keyed_segments.selectExpr(
        *_RUN_KEYS,
        "at - run_at AS step",
        "edges",
        "source_id",
        "at - shift AS source_at",
    )
    duplicates = occurrences.join(
        materialize(run_segments, "stretches"), _RUN_KEYS
    ).filter("source_id < doc_id")
    spans = extend(duplicates, at="at + step", shift="at + step - source_at")
    return extend(
        _merge_adjacent(spans, ["doc_id", "source_id", "shift"], "edges"),
        source_at="at - shift",
    ).drop("at")


def _merge_adjacent(
    spans: DataFrame, keys: Sequence[str], size: str, **aggs: str
) -> DataFrame:
    """Merge contiguous spans within each group (gaps and islands). A group never covers more than one document."""
    running_total = f"sum({size}) OVER (PARTITION BY {', '.join(keys)} ORDER BY at ROWS UNBOUNDED PRECEDING)"
    islands = extend(spans, gaps=f"at + {size} - {running_total}")
    merged = aggregate(
        islands, [*keys, "gaps"], first_at="min(at)", total=f"sum({size})", **aggs
    )
    return merged.withColumnsRenamed({"first_at": "at", "total": "edges"}).drop("gaps")


def _split_into_blocks(spans: DataFrame) -> DataFrame:
    """Split spans at fixed source offsets, so matches and paths can be equi-joined on rows of bounded size."""
    block_expr = f"explode(sequence(source_at div {_EDGES_PER_BLOCK}, (source_at + edges - 1) div {_EDGES_PER_BLOCK}))"
    start = f"greatest(source_at, block * {_EDGES_PER_BLOCK})"
    end = f"least(source_at + edges, (block + 1) * {_EDGES_PER_BLOCK})"
    return extend(
        extend(spans, block=block_expr), source_at=start, edges=f"{end} - {start}"
    )


def _find_runs(batch: pa.RecordBatch, window: int) -> dict:
    """Group consecutive edges by minimizer, the smallest half-window hash in an edge. Equal edges share a minimizer."""
    words = TokenizedTexts(batch["text"])
    hasher = SpanHasher(words)
    starts = words.window_starts(window)
    half_window = window // 2
    min_hashes = hasher.at(
        np.arange(max(len(words.flat) - half_window + 1, 0)), half_window
    )
    width = half_window
    while width < window:
        step = min(width - half_window + 1, window - width)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        width = width + step
    minimizers = min_hashes[starts]

    run_starts = np.flatnonzero(
        (np.diff(starts, prepend=-2) != 1) | (minimizers != np.roll(minimizers, 1))
    )
    first_word = starts[run_starts]
    edge_counts = np.diff(run_starts, append=len(starts))
    row_indices = words.text_of[first_word]
    return {
        ROW_INDEX_COLUMN: row_indices,
        "at": batch["origin"].to_numpy()[row_indices]
        + first_word
        - words.bounds[row_indices],
        "edges": edge_counts,
        **dict(
            zip(
                _RUN_KEYS,
                compute_span_digests(words, first_word, edge_counts + window - 1).T,
            )
        ),
        "minimizer": minimizers[run_starts].view(np.int64),
    }


def _expand_runs(batch: pa.RecordBatch, window: int) -> dict:
    """Expand runs into one row per edge, identified by the hashes of its two nodes."""
    words = TokenizedTexts(batch["text"])
    runs = batch["runs"].flatten()
    edge_counts = runs.field("edges").to_numpy()
    row_indices = np.repeat(
        pc.list_parent_indices(batch["runs"]).to_numpy(), edge_counts
    )
    positions = concat_ranges(runs.field("at").to_numpy(), edge_counts)
    first_word = words.bounds[row_indices] + (positions & _POSITION_MASK)
    node_hashes = hash_windows(words, window - 1).view(np.int64)
    return {
        ROW_INDEX_COLUMN: row_indices,
        "at": positions,
        "step": concat_ranges(np.zeros_like(edge_counts), edge_counts),
        "tail": node_hashes[first_word],
        "head": node_hashes[first_word + 1],
        "copied": np.repeat(
            runs.field("copied").to_numpy(zero_copy_only=False), edge_counts
        ),
    }


def _verify_and_remove_spans(batch: pa.RecordBatch, window: int) -> dict:
    words = TokenizedTexts(batch["text"])
    candidates = batch["claims"].flatten()
    source_words = TokenizedTexts(candidates.field("words"))
    candidate_starts = (
        words.bounds[pc.list_parent_indices(batch["claims"]).to_numpy()]
        + candidates.field("start").to_numpy()
    )
    word_indices = concat_ranges(candidate_starts, source_words.counts)
    cum_mismatches = lengths_to_offsets(
        pc.not_equal(words.flat.take(word_indices), source_words.flat).to_numpy(
            zero_copy_only=False
        )
    )
    window_starts = source_words.window_starts(window)
    verified_starts = word_indices[
        window_starts[
            cum_mismatches[window_starts + window] == cum_mismatches[window_starts]
        ]
    ]

    is_duplicate = words.covered_by(verified_starts, window)
    n_removed = segment_sums(is_duplicate, words.bounds)
    removed = [[] for _ in range(len(batch))]
    deduped_texts = []
    for row in np.flatnonzero(n_removed):
        spans = find_true_runs(is_duplicate[words.bounds[row] : words.bounds[row + 1]])
        removed[row] = list(map(tuple, spans.tolist()))
        deduped_texts.append(
            _remove_spans(batch["text"][row].as_buffer().to_pybytes(), spans)
        )
    text = pc.replace_with_mask(
        batch["text"], n_removed > 0, pa.array(deduped_texts, batch["text"].type)
    )
    return {
        "text": text,
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": removed,
    }


def _remove_spans(text: bytes, spans: np.ndarray) -> bytes:
    """Remove word ranges and their trailing whitespace. A range that ends the text also loses its leading whitespace."""
    word_starts = np.append(
        find_true_runs(_IS_WORD_BYTE[np.frombuffer(text, np.uint8)])[:, 0], len(text)
    )
    kept_ranges = np.concatenate(
        [[0], word_starts[spans.ravel()], [len(text)]]
    ).reshape(-1, 2)
    result = b"".join(text[start:end] for start, end in kept_ranges)
    return result.rstrip() if spans[-1, 1] == len(word_starts) - 1 else result

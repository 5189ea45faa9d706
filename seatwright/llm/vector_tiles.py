"""Kernels that run on a tile (a bounded set of vectors): screen pairs by their codes, or recompute ambiguous pairs.

Both kernels output link counts and a spanning forest rather than the full list of matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from seatwright.llm import binary_codes
from seatwright.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pairwise_distances,
    l2_normalize,
)
from seatwright.llm.graph import contract_to_stars
from seatwright.session import get_shuffle_partitions

# ``links`` is the number of rows newly linked to ``node``; ``root`` represents its connected component in the tile.
LINKS_SCHEMA = "node long, root long, links long"
# A vector in an ambiguous pair has a ``slot`` (its index in the tile) and lists the slots of its ``partners``.
# The tile is identified by the nodes of one ambiguous pair, ``tile_a`` and ``tile_b``.
SCREENED_SCHEMA = f"{LINKS_SCHEMA}, copies long, tile_a long, tile_b long, slot int, partners array<int>"


def cosine_to_euclidean(cosine: float) -> float:
    """Convert the cosine similarity of two unit vectors to their Euclidean distance."""
    return math.sqrt(2 - 2 * cosine)


def map_tiles(
    rows: DataFrame,
    keys: Sequence[str],
    kernel: Callable[[pa.RecordBatch], dict | None],
    ddl: str,
) -> DataFrame:
    """Apply ``kernel`` to the rows of each tile, ordered by ``node``.

    Tiles are small and numerous, so they are processed per partition to avoid the overhead of a UDF call per tile.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            pa.record_batch, filter(None, map(kernel, _rebatch_by_tile(batches, keys)))
        )

    partitioned_df = rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
    return partitioned_df.sortWithinPartitions(*keys, "node").mapInArrow(
        process_partition, ddl
    )


def screen(tile: pa.RecordBatch, threshold: float, deviations: float) -> dict | None:
    """Compare pairs across the tile's ``low`` and ``high`` parts, skipping those that share an ``earlier`` cell.

    One-bit estimates prune nearly all pairs. For the rest, the quantised vectors and their residuals give lower and
    upper bounds on the true distance, and a pair remains ambiguous only if the threshold lies between them.
    """
    codes = binary_codes.unpack(tile["code"])
    part = tile["part"].to_numpy()
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    left = np.flatnonzero(part == low)
    right = np.flatnonzero(part == high)
    candidates = binary_codes.candidate_pair_mask(
        codes.take(left), codes.take(right), threshold, deviations
    )
    left, right, candidates = _drop_unpaired(
        left, right, np.triu(candidates, 1) if low == high else candidates
    )
    for cells in tile["earlier"].flatten().to_numpy().reshape(len(tile), -1).T:
        candidates &= cells[left, None] != cells[right]
    left, right, candidates = _drop_unpaired(left, right, candidates)
    if not len(left):
        return None

    margin = cosine_to_euclidean(threshold) - pairwise_distances(
        codes.rounded[left], codes.rounded[right]
    )
    error_bound = codes.residuals[left, None] + codes.residuals[right]
    rows, columns = np.nonzero(candidates & (margin >= error_bound))
    result = _build_links(tile, left[rows], right[columns])
    rows, columns = np.nonzero(candidates & (np.abs(margin) < error_bound))
    ambiguous_left = left[rows]
    ambiguous_right = right[columns]
    is_ambiguous = np.isin(
        np.arange(len(tile)), np.append(ambiguous_left, ambiguous_right)
    )
    tile_key = (
        result["node"][[ambiguous_left[0], ambiguous_right[0]]]
        if len(ambiguous_left)
        else (0, 0)
    )
    result |= {
        "copies": tile["copies"],
        "tile_a": np.full(len(tile), tile_key[0]),
        "tile_b": np.full(len(tile), tile_key[1]),
        "slot": pa.array(np.arange(len(tile), dtype=np.int32), mask=~is_ambiguous),
        "partners": to_list_array(
            ambiguous_right.astype(np.int32),
            lengths_to_offsets(np.bincount(ambiguous_left, minlength=len(tile))),
        ),
    }
    return _filter_columns(result, is_ambiguous | (result["links"] > 0))


def recompute(tile: pa.RecordBatch, threshold: float) -> dict | None:
    """Resolve the ambiguous pairs from :func:`screen` by comparing their ``embedding`` values in double precision."""
    unit_vectors = l2_normalize(
        tile["embedding"].flatten().to_numpy().reshape(len(tile), -1)
    )
    left = np.repeat(
        np.arange(len(tile)), pc.list_value_length(tile["partners"]).to_numpy()
    )
    right = np.searchsorted(
        tile["slot"].to_numpy(), tile["partners"].flatten().to_numpy()
    )
    is_match = (unit_vectors @ unit_vectors.T)[left, right] >= threshold
    result = _build_links(tile, left[is_match], right[is_match])
    return _filter_columns(result, result["links"] > 0)


def _build_links(tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray) -> dict:
    node = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    root = np.arange(len(tile))
    link_counts = np.bincount(left, copies[right], len(tile)) + np.bincount(
        right, copies[left], len(tile)
    )
    endpoints, roots = contract_to_stars(left, right)
    root[endpoints] = roots
    return {"node": node, "root": node[root], "links": link_counts.astype(np.int64)}


def _filter_columns(columns: dict, mask: np.ndarray) -> dict | None:
    return (
        {name: pa.array(values).filter(mask) for name, values in columns.items()}
        if mask.any()
        else None
    )


def _drop_unpaired(
    left: np.ndarray, right: np.ndarray, pair_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Drop the rows and columns that have no candidate pair."""
    rows = pair_mask.any(axis=1)
    columns = pair_mask.any(axis=0)
    return left[rows], right[columns], pair_mask[rows][:, columns]


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        tile_keys = np.column_stack([batch[name].to_numpy() for name in keys])
        start = 0
        for end in np.flatnonzero((tile_keys[1:] != tile_keys[:-1]).any(axis=1)) + 1:
            yield batch.slice(start, end - start)
            start = end
        pending = [batch.slice(start)]
    yield from pending

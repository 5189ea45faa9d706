"""Near-duplicate detection with SimHash, using an exact, tiled comparison of fingerprints.

The Hamming distance between two fingerprints is at least the difference of their popcounts, and the same bound holds
within each lane (a contiguous block of bits). Fingerprints are grouped into tiles by their profile of per-lane
popcounts. An equi-join pairs only tiles whose profiles are within the radius in L1 distance, and NumPy compares each
pair with XOR and popcount. Larger inputs use more lanes, which keeps tiles small and prunes a larger share of tile
pairs. There are no false negatives.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.llm.arrays import to_byte_buffer, parent_indices, concat_ranges
from seatwright.llm.bloom import split_by_bloom_filter
from seatwright.llm.frames import to_keyed_struct, map_texts, row_key, stored_step
from seatwright.llm.graph import group_nodes, contract_to_stars
from seatwright.llm.words import TokenizedTexts
from seatwright.operators.frames import aggregate, extend
from seatwright.session import get_shuffle_partitions
from seatwright.sources.scratch import materialize

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)

# Approximate cost of shuffling a tile to a neighbour, per tile and per fingerprint, measured in comparisons.
_TILE_COST = 5_000
_MEMBER_COST = 50


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 3, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add the 64-bit SimHash ``fingerprint`` of each ``text``: the bitwise majority of its shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` is treated as a single shingle, and a text
    with no words has fingerprint 0.
    """
    return map_texts(
        docs,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint long",
        keep,
    )


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``. Other columns are ignored.

    Fingerprints within Hamming distance ``radius`` are linked, and ``component_id`` is the smallest id in the
    connected component. Null and empty texts have fingerprint 0 and are linked as usual. Rows with a null or duplicate
    id are grouped by their own text; ``component_id`` is null if all ids in a group are null. Empty input gives empty
    output. Long texts are not split; fingerprinting one takes roughly 40 times its size in task memory.
    """
    return _grouped(docs, shingle_words, radius, tile_size).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 256
) -> DataFrame:
    """Keep only the row with the smallest id in each of the :func:`simhash_groups`, with all its columns.

    Null ids sort last, and ties on id are broken by a hash of the text. Exact duplicate rows are reduced to one copy.
    Empty input gives empty output. Duplicates are identified on keys alone, and a Bloom filter limits the shuffle of
    full texts to candidate rows.
    """
    duplicate_keys = _verdicts(docs, shingle_words, radius, tile_size)
    candidates, unaffected = split_by_bloom_filter(
        to_keyed_struct(docs), duplicate_keys, ["key"]
    )
    deduped = candidates.dropDuplicates(["key"]).join(
        duplicate_keys.filter("goes").hint("shuffle_hash"), "key", "left_anti"
    )
    return unaffected.unionByName(deduped).select("doc.*")


@stored_step
def _verdicts(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    """Return the keys with rows to drop. ``goes`` is true to drop all of a key's rows, or false to keep one copy."""
    keys = aggregate(
        _grouped(docs, shingle_words, radius, tile_size),
        ["key", "component"],
        rows="count(*)",
    )
    representatives = aggregate(
        keys, ["component"], key="min(struct(key.doc_id IS NULL, key)).key"
    )
    flagged = keys.join(
        representatives.selectExpr("key", "true AS stays"), "key", "left"
    )
    return flagged.filter("stays IS NULL OR rows > 1").selectExpr(
        "key", "stays IS NULL AS goes"
    )


@stored_step
def _grouped(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    keyed = docs.select(row_key().alias("key"), "text")
    fingerprints = materialize(
        with_fingerprints(keyed, shingle_words, ["key"]), "fingerprints"
    )
    nodes = aggregate(
        fingerprints.withColumnRenamed("fingerprint", "node"),
        ["node"],
        first_id="min(key.doc_id)",
    )
    nodes = materialize(nodes, "distinct")
    n_lanes = best_lane_count(nodes.count(), radius)
    edges = materialize(
        find_hamming_links(nodes.select("node"), radius, tile_size, n_lanes), "links"
    )
    components = materialize(
        group_nodes(nodes, edges).withColumnRenamed("node", "fingerprint"), "groups"
    )
    return fingerprints.join(components.drop("first_id"), "fingerprint")


def find_hamming_links(
    nodes: DataFrame, radius: int, tile_size: int, n_lanes: int
) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct fingerprints in ``node``.

    The edges give the same connected components as linking every pair within Hamming distance ``radius``.
    """
    width = 64 // n_lanes
    base = _profile_radix(n_lanes, radius)
    lane_bits = (
        f"shiftrightunsigned(shiftleft(node, {lane * width}), {64 - width})"
        for lane in range(n_lanes)
    )
    profile_expr = " + ".join(
        f"bit_count({bits}) * {base**lane}L" for lane, bits in enumerate(lane_bits)
    )
    profiled = extend(nodes, profile=profile_expr)
    tile_counts = materialize(
        aggregate(profiled, ["profile"], parts=f"ceil(count(*) / {tile_size})"),
        "profiles",
    )
    bucketed = extend(
        profiled.join(tile_counts, "profile"), part="pmod(xxhash64(node), parts)"
    )
    tiles = materialize(
        aggregate(bucketed, ["profile", "part"], members="collect_list(node)"), "tiles"
    )

    deltas = [delta for delta in _steps(n_lanes, radius, base) if delta >= 0]
    probes = tiles.select(
        "*", F.explode(F.lit(np.array(deltas, np.int64))).alias("step")
    )
    probes = probes.selectExpr(
        "profile + step AS profile",
        "IF(step = 0, part, 0) AS first",
        "members AS visitors",
    )
    replicated = extend(
        probes.join(tile_counts, "profile"), part="explode(sequence(first, parts - 1))"
    )
    replicated = replicated.repartition(
        get_shuffle_partitions(nodes.sparkSession), "profile", "part"
    )
    tile_pairs = replicated.join(tiles, ["profile", "part"]).select(
        "visitors", "members"
    )
    return tile_pairs.mapInArrow(
        partial(_compare_tiles, radius=radius), "a long, b long"
    )


def _profile_radix(n_lanes: int, radius: int) -> int:
    """Return a radix for encoding per-lane popcounts as digits, large enough that adding a delta never carries."""
    return 64 // n_lanes + 2 * radius + 1


def best_lane_count(n_fingerprints: int, radius: int) -> int:
    """Choose the lane count that best trades fewer comparisons against more neighbours. Affects performance only."""

    def estimate_cost(n_lanes: int) -> float:
        width = 64 // n_lanes
        n_profiles = (4**width / math.comb(2 * width, width)) ** n_lanes
        n_neighbours = sum(
            2**k * math.comb(n_lanes, k) * math.comb(radius, k)
            for k in range(n_lanes + 1)
        )
        shuffle_cost = (
            _TILE_COST * min(n_profiles, n_fingerprints) + _MEMBER_COST * n_fingerprints
        )
        return n_neighbours * (shuffle_cost + n_fingerprints**2 / n_profiles)

    return min(
        (n for n in (1, 2, 4, 8, 16) if _profile_radix(n, radius) ** n < 1 << 62),
        key=estimate_cost,
    )


def _steps(n_lanes: int, radius: int, base: int) -> list[int]:
    """Return the deltas from a profile to every profile reachable by flipping up to ``radius`` bits."""
    if not n_lanes:
        return [0]
    deltas = range(-radius, radius + 1)
    return [
        delta + base * rest
        for delta in deltas
        for rest in _steps(n_lanes - 1, radius - abs(delta), base)
    ]


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = []
        for left_tile, right_tile in zip(
            *(col.to_numpy(zero_copy_only=False) for col in batch.columns)
        ):
            distance = np.bitwise_count(
                (left_tile[:, None] ^ right_tile).view(np.uint64)
            )
            left_idx, right_idx = np.nonzero((distance <= radius) & (distance > 0))
            if len(left_idx):
                edges.append(
                    contract_to_stars(left_tile[left_idx], right_tile[right_idx])
                )
        if edges:
            node, root = contract_to_stars(*map(np.concatenate, zip(*edges)))
            yield pa.record_batch([node[node != root], root[node != root]], ["a", "b"])


def _compute_fingerprints(batch: pa.RecordBatch, shingle_words: int) -> dict:
    words = TokenizedTexts(pc.ascii_lower(batch["text"]))
    word_bytes, offsets = to_byte_buffer(pc.binary_replace_slice(words.flat, 0, 0, " "))
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    text_idx = parent_indices(shingle_counts)
    word_starts = concat_ranges(words.bounds[:-1], shingle_counts)
    word_ends = np.minimum(word_starts + shingle_words, words.bounds[text_idx + 1])
    data = word_bytes.tobytes()
    hash_fn = xxhash.xxh64_intdigest
    spans = zip((offsets[word_starts] + 1).tolist(), offsets[word_ends].tolist())
    hashes = np.array([hash_fn(data[start:end], _SEED) for start, end in spans], "<u8")

    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=256 * len(batch)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return {
        "fingerprint": np.packbits(majority, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }

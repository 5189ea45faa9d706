"""Find near-duplicate embeddings by screening randomly rotated binary codes and verifying in double precision.

1. Deduplicate identical vectors and quantize the result to :mod:`~seatwright.llm.binary_codes`.
2. Cluster large groups of near-duplicates into :mod:`~seatwright.llm.balls`, whose links are counted in bulk.
3. Hash each label's codes into small :mod:`~seatwright.llm.cells`, once per LSH partition, and split oversized cells
   into tiles of bounded size. A pair is compared only in the first partition in which it collides. Only a few
   partitions are on disk at a time.
4. Fetch the exact vectors once, for the pairs that the codes' error bounds cannot decide.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seatwright.llm import balls, binary_codes
from seatwright.llm.arrays import l2_normalize
from seatwright.llm.cells import LshPartitions
from seatwright.llm.frames import slice_batches, stored_step
from seatwright.llm.graph import group_nodes
from seatwright.llm.grid import matrix_to_list_array
from seatwright.llm.vector_tiles import (
    LINKS_SCHEMA,
    SCREENED_SCHEMA,
    cosine_to_euclidean,
    map_tiles,
    recompute,
    screen,
)
from seatwright.operators.frames import aggregate, extend, union_by_name
from seatwright.operators.joins import lookup
from seatwright.sources.scratch import materialize

_PARTITIONS_PER_PASS = 4
_VALID_VECTOR_FILTER = (
    "label IS NOT NULL AND exists(embedding, x -> x <> 0) "
    "AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
)
# A 128-bit hash of the label and vector is the key for joining results back, to avoid shuffling the vectors again.
_DIGEST = "struct(xxhash64(0, label, embedding), xxhash64(1, label, embedding))"
_CODES_SCHEMA = "node long, copies long, scope long, code binary, cells array<int>"
_CELL_KEYS = ["scope", "number", "cell"]


@stored_step
def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.98,
    tile_size: int = 1024,
    code_deviations: float = 6.0,
    miss: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Two vectors are linked if they have the same label and a cosine similarity of at least ``threshold``.

    Returns one row per input row: ``vec_id``; ``n_links``, the number of other rows directly linked to it;
    ``component_id``, the smallest id in its connected component; and ``kept``, whether that id is the row's own.
    Other columns are ignored.

    Pairs below the threshold are never linked. A pair at the threshold shares no cell with probability ``miss``, and
    is otherwise missed only if its estimate is off by more than ``code_deviations`` standard deviations. More similar
    pairs are far less likely to be missed. With ``miss=0`` the result is exact: each label is a single tiled cell and
    the bounds hold for every rotation, but the cost is quadratic in the number of vectors per label.

    Rows with a null label, or with a vector that is null, empty, zero or has a null or non-finite component, are never
    linked. Vectors of different lengths are never linked to each other. Duplicate rows count as separate vectors. A row
    with a null id is linked normally but never kept. Empty input gives empty output.
    """
    if not -1 <= threshold <= 1 or not 0 <= miss < 1:
        raise ValueError(
            "the threshold is a cosine, and the chance of a miss lies between 0 and 1"
        )
    rows = vectors.select("vec_id", "label", "embedding")
    distinct = _distinct_vectors(rows.filter(_VALID_VECTOR_FILTER))
    # Cell sizes are skewed, so target an average of at most a third of a tile.
    cell_bits_sql = f"greatest(ceil(log2(3 * count(*) / {tile_size})), 0)"
    scopes = aggregate(
        distinct,
        ["label", "size"],
        scope="min(node)",
        rows="count(*)",
        bits=cell_bits_sql,
    )
    scopes = materialize(scopes, "scopes")
    plans = {
        bits: LshPartitions.enough(bits, threshold, miss)
        for (bits,) in scopes.select("bits").distinct().collect()
    }
    codes, clusters = balls.cluster_into_balls(
        _coded_vectors(distinct, scopes, plans, seed),
        cosine_to_euclidean(threshold),
        tile_size,
    )
    group_pairs = _meetings(codes, clusters, cosine_to_euclidean(threshold), tile_size)

    kernel = partial(
        screen, threshold=threshold, deviations=code_deviations if miss else math.inf
    )
    pass_starts = range(
        0, max((plan.count for plan in plans.values()), default=1), _PARTITIONS_PER_PASS
    )
    screened = union_by_name(
        *(_screened(codes, group_pairs, start, kernel) for start in pass_starts)
    )
    links = [
        screened.select("node", "root", "links"),
        _recomputed(screened, distinct, threshold),
    ]
    links = (
        union_by_name(*links)
        if clusters.isEmpty()
        else union_by_name(*links, balls.wholesale_links(codes, group_pairs))
    )
    edges = links.filter("node <> root").selectExpr("node AS a", "root AS b")
    groups = group_nodes(distinct.select("node", "first_id", "copies", "digest"), edges)
    results = groups.join(
        aggregate(links, ["node"], links="sum(links)"), "node", "left"
    )
    results = results.selectExpr(
        "digest", "copies", "coalesce(links, 0) + copies - 1 AS n_links", "component_id"
    )

    valid = rows.filter(_VALID_VECTOR_FILTER).selectExpr(
        "vec_id", f"{_DIGEST} AS digest"
    )
    valid = lookup(
        valid,
        materialize(results, "outcomes"),
        ["digest"],
        spread_by="vec_id",
        counted_by="copies",
    )
    invalid = rows.filter(f"({_VALID_VECTOR_FILTER}) IS NOT TRUE").selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return extend(
        valid.select(invalid.columns).union(invalid),
        kept="coalesce(vec_id = component_id, false)",
    )


@stored_step
def _distinct_vectors(rows: DataFrame) -> DataFrame:
    distinct = aggregate(
        rows, ["label", "embedding"], first_id="min(vec_id)", copies="count(*)"
    )
    return extend(
        distinct,
        node="monotonically_increasing_id()",
        size="size(embedding)",
        digest=_DIGEST,
    )


@stored_step
def _coded_vectors(
    distinct: DataFrame,
    scopes: DataFrame,
    plans: Mapping[int, LshPartitions],
    seed: int,
) -> DataFrame:
    """Compute each vector's binary ``code`` and LSH ``cells``. All randomness is seeded, so retries are deterministic."""

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "embedding"):
            shapes = np.column_stack(
                [batch["size"].to_numpy(), batch["bits"].to_numpy()]
            )
            for size, bits in np.unique(shapes, axis=0).tolist():
                same_shape = batch.filter((shapes == (size, bits)).all(axis=1))
                unit_vectors = l2_normalize(
                    same_shape["embedding"].flatten().to_numpy().reshape(-1, size)
                )
                cells = matrix_to_list_array(
                    plans[bits].cells_of(unit_vectors, seed).astype(np.int32)
                )
                metadata = same_shape.select(["node", "copies", "scope"])
                yield metadata.append_column(
                    "code", binary_codes.pack(unit_vectors, seed)
                ).append_column("cells", cells)

    scoped = lookup(
        distinct, scopes, ["label", "size"], spread_by="node", counted_by="rows"
    )
    return scoped.select(
        "node", "copies", "scope", "embedding", "size", "bits"
    ).mapInArrow(encode, _CODES_SCHEMA)


@stored_step
def _meetings(
    coded: DataFrame, gathered: DataFrame, chord: float, tile_size: int
) -> DataFrame:
    """Pair up the groups (``one``, ``other``) in each cell that is oversized or has a ball, with a ``linked`` flag.

    A group consists of a cell's vectors that belong to the same ball, or to no ball. Each group is split into
    ``parts``, numbered from ``first``.
    """
    assignments = coded.selectExpr(
        "scope", "ball", "posexplode(cells) AS (number, cell)"
    )
    groups = aggregate(
        assignments,
        [*_CELL_KEYS, "ball"],
        rows="count(*)",
        parts=f"ceil(count(*) / {tile_size})",
    )
    cell_window = f"PARTITION BY {', '.join(_CELL_KEYS)}"
    groups = extend(
        groups,
        first=f"sum(parts) OVER ({cell_window} ORDER BY ball) - parts",
        plain=f"every(parts = 1 AND ball = {balls.NO_BALL}) OVER ({cell_window})",
    )
    groups = materialize(
        groups.filter("NOT plain").join(gathered, "ball", "left"), "groups"
    )
    left, right = (
        groups.selectExpr(*_CELL_KEYS, f"struct(*) AS {side}")
        for side in ("one", "other")
    )
    return extend(
        left.join(right, _CELL_KEYS), linked=balls.all_pairs_linked_sql(chord)
    )


@stored_step
def _screened(
    coded: DataFrame, meetings: DataFrame, first: int, kernel: Callable
) -> DataFrame:
    """Screen candidate pairs for one pass of LSH partitions, starting at partition ``first``.

    Each code is replicated to the tiles that pair its part with a part that the ball bounds leave undecided.
    """
    pass_filter = f"number BETWEEN {first} AND {first + _PARTITIONS_PER_PASS - 1}"
    assignments = coded.selectExpr("*", "posexplode(cells) AS (number, cell)").filter(
        pass_filter
    )
    group_keys = [*_CELL_KEYS, "one.ball", "one.rows", "one.first", "one.parts"]
    undecided_parts_sql = "collect_list(IF(linked IS NULL, array(other.first, other.first + other.parts - 1), NULL))"
    schedule = aggregate(
        meetings.filter(pass_filter), group_keys, meets=undecided_parts_sql
    )
    assignments = lookup(
        assignments,
        schedule,
        [*_CELL_KEYS, "ball"],
        spread_by="node",
        counted_by="rows",
    )
    replicated = extend(
        assignments,
        part="coalesce(first + pmod(xxhash64(node), parts), 0)",
        met="explode(nvl(meets, array(array(0L, 0L))))",
    )
    replicated = extend(
        replicated,
        other="explode(sequence(met[0], met[1]))",
        earlier="slice(cells, 1, number)",
    )
    tiled = extend(replicated, low="least(part, other)", high="greatest(part, other)")
    tile_keys = [*_CELL_KEYS, "low", "high"]
    return map_tiles(
        tiled.select(*tile_keys, "part", "node", "copies", "code", "earlier"),
        tile_keys,
        kernel,
        SCREENED_SCHEMA,
    )


@stored_step
def _recomputed(
    screened: DataFrame, distinct: DataFrame, threshold: float
) -> DataFrame:
    candidates = (
        screened.filter("slot IS NOT NULL")
        .drop("root", "links")
        .join(distinct.select("node", "embedding"), "node")
    )
    return map_tiles(
        candidates,
        ["tile_a", "tile_b"],
        partial(recompute, threshold=threshold),
        LINKS_SCHEMA,
    )

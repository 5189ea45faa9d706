"""Skew-tolerant running totals, row numbering and row generation.

A window function sorts each group in a single task. Groups that are too large for that are range-partitioned
into shards, using bounds sampled from the sort order. The window is evaluated per shard, and the first group
of each shard is offset by that group's total in the preceding shards.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from seatwright.operators.frames import aggregate, extend
from seatwright.session import get_group_row_limit, get_shuffle_partitions
from seatwright.sources.scratch import materialize

_MAX_SHARDS = 8192
_SHARDS_PER_PARTITION = 4
_SAMPLES_PER_SHARD = 20
_HEX_DIGITS = 16

# Spark pushes a rank filter below the shuffle automatically, up to this many rows per group.
_WINDOW_GROUP_LIMIT = 1000


class SizeEstimate(NamedTuple):
    """Size statistics for a DataFrame. They can be approximate, as they affect partitioning but never the result."""

    rows: int
    largest_group: int


def measure_size(df: DataFrame, keys: Sequence[str]) -> SizeEstimate:
    group_counts_df = df.groupBy(*keys).count()
    return SizeEstimate(
        *group_counts_df.selectExpr(
            "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
        ).first()
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
    size_estimate: SizeEstimate | None = None,
    stored: bool = True,
) -> DataFrame:
    """Add a cumulative sum column, including the current row, for each expression in ``totals``.

    Sums are partitioned by ``keys``, or global if there are no keys. ``order_by`` lists ascending sort
    expressions that uniquely order the rows of a group. Keys, sort expressions and totals must all be integers;
    a total of ``"1"`` gives the row number. Sharding scans ``df`` three times, so when it is needed and
    ``stored`` is false, ``df`` is materialized first.
    """
    spark = df.sparkSession
    size_estimate = size_estimate or measure_size(df, keys)
    num_partitions = get_shuffle_partitions(spark)
    if keys and size_estimate.largest_group <= max(
        get_group_row_limit(spark), size_estimate.rows // num_partitions
    ):
        return extend(
            df,
            **{
                name: _running_sum_sql(expr, keys, order_by)
                for name, expr in totals.items()
            },
        )

    df = df if stored else materialize(df, "sharded")
    keyed_df = df.selectExpr(
        "*", f"{_sort_key_sql([*keys, *order_by])} AS _position", "0 AS _shard"
    )
    bounds = _sample_range_bounds(
        keyed_df,
        size_estimate.rows,
        min(_SHARDS_PER_PARTITION * num_partitions, _MAX_SHARDS),
    )
    sharded_df = _with_shard(keyed_df, bounds)
    boundary_groups = [bound[: len(keys) * (_HEX_DIGITS + 1)] for bound in bounds]
    offset_exprs = _compute_shard_offsets(sharded_df, totals, boundary_groups)
    flagged_df = sharded_df.selectExpr(
        "* EXCEPT (_position)",
        f"{_in_boundary_group_sql(boundary_groups, '_shard - 1')} AS _continues",
    )
    return flagged_df.selectExpr(
        "* EXCEPT (_shard, _continues)",
        *(
            f"{_running_sum_sql(expr, ['_shard', *keys], order_by)} + IF(_continues, {offset_exprs[name]}[_shard], 0) AS {name}"
            for name, expr in totals.items()
        ),
    )


def _running_sum_sql(expr: str, keys: Sequence[str], order_by: Sequence[str]) -> str:
    return f"sum({expr}) OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING)"


def _sort_key_sql(exprs: Sequence[str]) -> str:
    """Return SQL for a fixed-width key that sorts like the tuple of ``exprs``, nulls first, but compares much faster."""
    width = _HEX_DIGITS + 1
    unsigned_exprs = (f"BIGINT({expr}) ^ shiftleft(1L, 63)" for expr in exprs)
    parts = (
        f"coalesce(lpad(hex({expr}), {width}, '0'), repeat('-', {width}))"
        for expr in unsigned_exprs
    )
    return f"concat({', '.join(parts)})"


def _array_literal_sql(values: Iterable) -> str:
    """Return SQL for a string array as one small expression, regardless of length. Spark evaluates it only once."""
    return f"split('{','.join(map(str, values))}', ',')"


def _sample_range_bounds(
    keyed_df: DataFrame, num_rows: int, num_shards: int
) -> list[str]:
    """Return range bounds that split the rows into roughly equal shards, using a sample of fixed expected size.

    The bounds become query literals, so shard assignment is deterministic across task retries.
    """
    fraction = min(1.0, num_shards * _SAMPLES_PER_SHARD / max(num_rows, 1))
    sample = sorted(
        sort_key
        for (sort_key,) in keyed_df.sample(fraction, seed=0)
        .select("_position")
        .collect()
    )
    stride = len(sample) // num_shards + 1
    return sample[stride::stride]


def _with_shard(keyed_df: DataFrame, bounds: list[str]) -> DataFrame:
    """Set ``_shard`` to the number of bounds at or before each row. The binary search is unrolled to allow codegen."""
    for bit in reversed(range(len(bounds).bit_length())):
        pivots_sql = _array_literal_sql(bounds[(1 << bit) - 1 :: 2 << bit])
        keyed_df = extend(
            keyed_df,
            _shard=f"2 * _shard + IF(get({pivots_sql}, _shard) <= _position, 1, 0)",
        )
    return keyed_df


def _in_boundary_group_sql(boundary_groups: list[str], index_expr: str) -> str:
    """Return a SQL predicate for whether the row is in the same group as the range bound at ``index_expr``."""
    return f"startswith(_position, get({_array_literal_sql(boundary_groups)}, {index_expr}))"


def _compute_shard_offsets(
    sharded_df: DataFrame, totals: Mapping[str, str], boundary_groups: list[str]
) -> dict[str, str]:
    """Return a SQL array of per-shard offsets for each total. Collects one row per shard to the driver."""
    in_boundary_group = _in_boundary_group_sql(boundary_groups, "_shard")
    measures = {
        name: f"sum(IF({in_boundary_group}, {expr}, 0))"
        for name, expr in totals.items()
    }
    subtotals_df = aggregate(sharded_df, ["_shard"], **measures)
    subtotals_by_shard = {row["_shard"]: row for row in subtotals_df.collect()}
    offset_exprs = {}
    for name in totals:
        offsets = [0]
        for shard, group in enumerate(boundary_groups):
            prev_offset = (
                offsets[shard] if shard and boundary_groups[shard - 1] == group else 0
            )
            offsets.append(
                prev_offset
                + (
                    int(subtotals_by_shard[shard][name])
                    if shard in subtotals_by_shard
                    else 0
                )
            )
        offset_exprs[name] = (
            f"CAST({_array_literal_sql(offsets)} AS ARRAY<{subtotals_df.schema[name].dataType.simpleString()}>)"
        )
    return offset_exprs


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``rank_col``."""
    if n <= _WINDOW_GROUP_LIMIT:
        row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
        return extend(df, **{rank_col: row_number_sql}).filter(f"{rank_col} <= {n}")
    return with_running_totals(
        materialize(df, "groups"), keys, order_by, {rank_col: "1"}
    ).filter(f"{rank_col} <= {n}")


def repeat_rows(
    df: DataFrame, keys: Sequence[str], count_expr: str, index_col: str
) -> DataFrame:
    """Repeat each row ``count_expr`` times, numbered from 1 in ``index_col``. Large counts are split across tasks."""
    spark = df.sparkSession
    chunk_size = get_group_row_limit(spark)
    chunks_df = extend(
        df.filter(f"{count_expr} > 0"),
        _start=f"explode(sequence(1L, {count_expr}, {chunk_size}L))",
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(spark), *keys, "_start"
    )
    return extend(
        repartitioned_df,
        **{
            index_col: f"explode(sequence(_start, least(_start + {chunk_size - 1}, {count_expr})))"
        },
    ).drop("_start")

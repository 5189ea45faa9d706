"""Equi-joins that use salting to handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.operators.frames import aggregate, extend
from seatwright.session import (
    get_bucket_bytes,
    get_group_row_limit,
    get_shuffle_partitions,
)
from seatwright.sources.scratch import SMALL_BUCKET_COUNT

_SALTS_PER_PARTITION = 4
_SAMPLES_PER_SALT = 100
_ROWS_PER_TILE = 200


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    spread_by: str = "id",
    counted_by: str | DataFrame | None = None,
) -> DataFrame:
    """Join a large ``df`` to a ``lookup_df`` that has one or a few rows per key.

    Spark broadcasts a lookup table within the session's broadcast threshold, so ``df`` is not shuffled.
    A larger one uses a shuffle join in which hot keys are salted by ``spread_by``, an expression that
    varies within a key. Detecting hot keys scans ``df`` unless ``counted_by`` provides a cheaper source:
    a ``lookup_df`` column holding each key's row count, or a simpler DataFrame with the same keys.
    """
    if _is_broadcastable(lookup_df):
        return df.join(lookup_df, list(keys), how)
    rows_per_salt = get_group_row_limit(df.sparkSession)
    if isinstance(counted_by, str):
        key_counts = lookup_df.selectExpr(*keys, f"{counted_by} AS count").distinct()
    else:
        key_counts = _estimate_key_counts(counted_by or df, keys, rows_per_salt)
    hot_keys = _find_hot_keys(key_counts, keys, rows_per_salt)
    if hot_keys is None:
        return df.join(lookup_df, list(keys), how)
    salted_df, replicated_df = _salt_join_sides(
        df, lookup_df, hot_keys, spread_by, "_salt"
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str = "id"
) -> DataFrame:
    """Left-join a ``lookup_df`` whose few keys are all hot. Unless it is broadcast, salt every key without counting."""
    if _is_broadcastable(lookup_df):
        return df.join(lookup_df, list(keys), "left")
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    salted_df = extend(df, _salt=f"pmod(xxhash64({spread_by}), {num_salts})")
    replicated_df = extend(lookup_df, _salt=f"explode(sequence(0L, {num_salts - 1}))")
    return salted_df.join(replicated_df, [*keys, "_salt"], "left").drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Run a many-to-many inner join, for reports that output every matching pair.

    The work per key grows with its output, so hot keys are split into tiles of a few hundred left rows
    each. The explicit partition count stops Spark from coalescing partitions based on the small input size.
    """
    spark = left.sparkSession
    left_hot_keys = _find_hot_keys(
        _estimate_key_counts(left, keys, _ROWS_PER_TILE), keys, _ROWS_PER_TILE
    )
    right_hot_keys = _find_hot_keys(
        _estimate_key_counts(right, keys, get_group_row_limit(spark)),
        keys,
        get_group_row_limit(spark),
    )
    salt_columns = []
    if left_hot_keys is not None:
        left, right = _salt_join_sides(
            left, right, left_hot_keys, left_id, "_left_part"
        )
        salt_columns.append("_left_part")
    if right_hot_keys is not None:
        right, left = _salt_join_sides(
            right, left, right_hot_keys, right_id, "_right_part"
        )
        salt_columns.append("_right_part")
    if salt_columns:
        left, right = (
            side.repartition(get_shuffle_partitions(spark), *keys, *salt_columns)
            for side in (left, right)
        )
    return left.join(right, [*keys, *salt_columns]).drop(*salt_columns)


def compute_bucket_count(df: DataFrame) -> int:
    """Return a bucket count that keeps buckets small as a materialized table grows, or 1 if it fits in one bucket."""
    spark = df.sparkSession
    required_buckets = -(-_estimate_size_bytes(df) // get_bucket_bytes(spark))
    if required_buckets <= 1:
        return 1
    return min(
        max(required_buckets, spark.sparkContext.defaultParallelism),
        max(SMALL_BUCKET_COUNT, get_shuffle_partitions(spark)),
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _is_broadcastable(df: DataFrame) -> bool:
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _estimate_key_counts(
    df: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Estimate rows per key from a sample large enough to detect hot keys. Errors only affect load balancing."""
    fraction = min(1.0, _SAMPLES_PER_SALT / rows_per_salt)
    return aggregate(df.sample(fraction, seed=0), keys, count=f"count(*) / {fraction}D")


def _find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> DataFrame | None:
    """Return the hot keys and their salt counts, or None. They are collected so both join sides see the same values.

    The number of keys is capped at the shuffle partition count: any other key has fewer rows than an average partition.
    """
    spark = key_counts.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    salt_count_expr = f"least(ceil(count / {rows_per_salt}), {_SALTS_PER_PARTITION * num_partitions}) AS _salts"
    hot_keys = (
        key_counts.filter(f"count > {rows_per_salt}")
        .orderBy(F.desc("count"))
        .limit(num_partitions)
    )
    arrow_table = hot_keys.selectExpr(*keys, salt_count_expr).toArrow()
    return spark.createDataFrame(arrow_table) if arrow_table.num_rows else None


def _salt_join_sides(
    skewed_df: DataFrame,
    other_df: DataFrame,
    hot_keys: DataFrame,
    spread_by: str,
    salt_column: str,
) -> list[DataFrame]:
    """Salt the hot keys of ``skewed_df`` and replicate matching ``other_df`` rows once per salt.

    Salts are deterministic, so retried tasks produce the same partitioning.
    """
    keys = hot_keys.columns[:-1]
    broadcast_keys = F.broadcast(
        hot_keys.withColumnsRenamed({key: f"_hot_{key}" for key in keys})
    )
    is_hot = F.expr(" AND ".join(f"{key} <=> _hot_{key}" for key in keys))
    sides = [
        (skewed_df, f"pmod(xxhash64({spread_by}), coalesce(_salts, 1))"),
        (other_df, "explode(sequence(0L, coalesce(_salts, 1) - 1))"),
    ]
    return [
        extend(
            side.join(broadcast_keys, is_hot, "left"), **{salt_column: salt_expr}
        ).drop(*broadcast_keys.columns)
        for side, salt_expr in sides
    ]

"""Sharded running totals and salted joins match their naive equivalents without producing skewed partitions."""

import random
from collections import Counter

import pytest

from seatwright.operators.frames import create_summary_df
from seatwright.operators.joins import lookup, tiled_join
from seatwright.operators.sequences import (
    SizeEstimate,
    repeat_rows,
    top_n_per_group,
    with_running_totals,
)
from seatwright.sources.scratch import materialize
from tests.laws import collect_sorted_tuples


@pytest.fixture
def session(crowded_spark):
    crowded_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return crowded_spark


@pytest.fixture(scope="module")
def records():
    """Generate skewed rows: half share one hot key, many of those share a time, and both columns are nullable."""
    rng = random.Random(3)
    return [
        (
            rng.choice([5, 5, 5, None, rng.randint(0, 9), rng.randint(0, 300)]),
            rng.choice([1, 1, None, 2]),
            n,
            rng.randint(-4, 9),
        )
        for n in range(4000)
    ]


def create_records_df(session, records):
    return materialize(
        create_summary_df(
            session, records, "key BIGINT, time BIGINT, id BIGINT, amount BIGINT"
        ),
        "records",
    )


def get_max_task_share(df) -> float:
    partition_sizes = Counter(
        row[-1]
        for row in collect_sorted_tuples(
            df.selectExpr("*", "spark_partition_id() AS task")
        )
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(
    "extent",
    [None, SizeEstimate(40, 40), SizeEstimate(10**7, 10**7)],
    ids=["measured", "too_low", "too_high"],
)
@pytest.mark.parametrize("keys", [["key"], []], ids=["grouped", "overall"])
def test_running_totals(session, records, keys, extent):
    counts, sums, expected = Counter(), Counter(), []
    for key, _, row_id, amount in sorted(
        records, key=lambda row: (row[1] or 0, row[2])
    ):
        group = key if keys else None
        counts[group] += 1
        sums[group] += amount
        expected.append((row_id, counts[group], sums[group]))

    result_df = with_running_totals(
        create_records_df(session, records),
        keys,
        ["time", "id"],
        {"place": "1", "total": "amount"},
        extent,
    )
    assert collect_sorted_tuples(result_df, "id", "place", "total") == sorted(expected)
    if extent is None:
        assert get_max_task_share(result_df) < 0.3


def test_running_totals_with_many_shuffle_partitions(crowded_spark):
    crowded_spark.conf.set("spark.sql.shuffle.partitions", "2000")
    input_df = crowded_spark.range(1, 200_001, numPartitions=4).selectExpr(
        "id", "id > 150000 AS late"
    )
    result_df = with_running_totals(
        input_df, ["late"], ["id"], {"place": "1"}, SizeEstimate(200_000, 150_000)
    )
    assert result_df.filter("place = id - IF(late, 150000, 0)").count() == 200_000


def test_running_totals_with_empty_input(session):
    assert (
        with_running_totals(
            create_records_df(session, []), [], ["id"], {"place": "1"}
        ).count()
        == 0
    )


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group(session, records, count):
    group_counts, expected = Counter(), []
    for key, _, row_id, _ in reversed(records):
        group_counts[key] += 1
        if group_counts[key] <= count:
            expected.append((row_id, group_counts[key]))
    assert collect_sorted_tuples(
        top_n_per_group(
            create_records_df(session, records), ["key"], ["-id"], count, "place"
        ),
        "id",
        "place",
    ) == sorted(expected)


def test_repeat_rows_spreads_large_counts_across_partitions(session):
    repeated_df = repeat_rows(
        create_summary_df(session, [(1, 0), (2, 1), (3, 1003)], "key BIGINT, n BIGINT"),
        ["key"],
        "n",
        "slot",
    )
    assert collect_sorted_tuples(repeated_df, "key", "slot") == [
        (2, 1),
        *((3, slot) for slot in range(1, 1004)),
    ]
    assert get_max_task_share(repeated_df) < 0.3


@pytest.mark.parametrize("counted_by", [None, "uses"])
def test_lookup_salts_hot_keys(session, records, counted_by):
    key_counts = Counter(key for key, *_ in records if key is not None and key % 2)
    lookup_df = create_summary_df(
        session, key_counts.items(), "key BIGINT, uses BIGINT"
    )
    joined_df = lookup(
        create_records_df(session, records), lookup_df, ["key"], counted_by=counted_by
    )
    assert collect_sorted_tuples(joined_df, "id", "uses") == [
        (row_id, key_counts.get(key)) for key, _, row_id, _ in records
    ]
    assert get_max_task_share(joined_df) < 1 / 3


def test_tiled_join_matches_inner_join(session):
    left_df = create_summary_df(
        session, [(n % 1000 // 999, n) for n in range(5000)], "key BIGINT, id BIGINT"
    )
    right_df = create_summary_df(
        session,
        [(1, -1), (2, -2), *((0, n) for n in range(12))],
        "key BIGINT, other BIGINT",
    )
    joined_df = tiled_join(left_df, right_df, ["key"], "id", "other")
    assert collect_sorted_tuples(joined_df, "id", "other") == collect_sorted_tuples(
        left_df.join(right_df, "key"), "id", "other"
    )
    assert get_max_task_share(joined_df) < 1 / 3

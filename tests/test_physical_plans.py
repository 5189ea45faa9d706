"""Tests for the Spark physical plan properties that the jobs rely on at scale."""

import re

import pytest

from seatwright import Network, run_plan
from seatwright.operators import packing
from seatwright.operators.frames import create_summary_df
from tests.events import recorded
from tests.laws import rows


def explained(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def network(spark, two_schools):
    return Network.open(spark, two_schools)


def test_screening_prunes_columns_and_uses_partial_aggregation(network, capsys):
    enrolled_plan, applicants_plan = (
        explained(df, capsys)
        for df in (network.screen_enrolled(), network.screen_applicants())
    )
    assert "EqualTo(continua,1)" in enrolled_plan
    for plan in (enrolled_plan, applicants_plan):
        assert "partial_min_by" in plan
        assert not re.search("nome|email|telefone|Sort|Window", plan)


def count_matching_plans(event_log, pattern: str) -> int:
    return sum(bool(re.search(pattern, plan)) for plan in event_log.plans)


@pytest.mark.parametrize(
    "budget, python_steps, most_jobs", [(1000, 1, 70), (500, 2, 105)]
)
def test_full_run_executes_each_step_once(
    spark, two_schools, tmp_path, budget, python_steps, most_jobs
):
    with recorded(spark, tmp_path) as event_log:
        run_plan(
            spark.newSession(),
            two_schools,
            str(tmp_path / "out"),
            {"limite_custo": budget},
        )
    assert count_matching_plans(event_log, "Cartesian|NestedLoop|BatchEvalPython") == 0
    assert (
        count_matching_plans(event_log, "EvalPython|InPandas|InArrow") == python_steps
    )
    assert count_matching_plans(event_log, r"- first#\d+L\) div per_class") == 2
    assert event_log.jobs <= most_jobs


def test_rosters_are_deduplicated_once_without_broadcast_joins(
    crowded_spark, two_schools, tmp_path
):
    with recorded(crowded_spark, tmp_path) as event_log:
        assert Network.open(crowded_spark, two_schools).both_rosters
    assert count_matching_plans(event_log, "partial_min_by") == 2


def test_single_class_cells_skip_bin_packing_search(spark, monkeypatch):
    histograms = [[], [[8, 1]], [[3, 2], [1, 1]], [[2, 4]]]
    expected = [packing._layout(histogram, 8) for histogram in histograms]
    monkeypatch.setattr(packing, "_layout", None)
    cells_df = create_summary_df(
        spark, zip(histograms), "histogram ARRAY<ARRAY<BIGINT>>"
    ).selectExpr("*", "8L AS class_size")
    actual = rows(packing.with_layout(cells_df))
    assert [
        (row["min_classes"], [tuple(run.values()) for run in row["runs"]])
        for row in actual
    ] == expected

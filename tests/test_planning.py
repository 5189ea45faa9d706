"""Tests for the planning run, using networks with hand-computed results and dirty, skewed tables."""

import pytest

from seatwright import InvalidInput, InvalidSetting, Network, Plan, run_plan
from seatwright.cli import QUERIES
from seatwright.operators import priority
from seatwright.operators.sequences import SizeEstimate
from tests import networks
from tests.laws import cell, rows

# Maps each budget to (admitted applicants, opened classes, score, KPIs).
EXPECTED_PLANS_BY_BUDGET = {
    1000: ([1, 2, 3, 4, 6, 7], [1, 2, 5, 7], 2516, (7, 6, 13, 4, 3, 130, 400, 530)),
    500: ([1, 2, 3, 4], [1, 2, 5], 2212, (7, 4, 11, 3, 1, 110, 300, 410)),
    400: ([1, 2, 3], [1, 2, 5], 2124, (7, 3, 10, 3, 2, 100, 300, 400)),
    370: ([], [1, 2, 5], 1540, (7, 0, 7, 3, 5, 70, 300, 370)),
}

PLAN_QUERIES = """
    allocation_plan allocation_plan_tight_budget placed_enrolled admitted_applicants opened_classes assign_seats
    class_opening waiting_list regional_kpis enrolment_projection draft_vs_plan
""".split()
SEAT_QUERIES = """
    placed_enrolled admitted_applicants opened_classes assign_seats class_headcount pack_cohorts write_results
    plan_audit_report
""".split()


def make_unpackable_network() -> dict[str, list]:
    """Build a network that cannot be packed into classes of four: a block of five, and three blocks of three in a two-class cell."""
    class_ids = [20] * 5 + [21, 22, 23] * 3
    tables = networks.make_two_school_network()
    tables["turma"] += [(20, 3, 1), (21, 4, 1), (22, 4, 1), (23, 4, 1)]
    tables["aluno"] += [
        (100 + n, None, f"b{n}", class_id, 0, 1) for n, class_id in enumerate(class_ids)
    ]
    return tables


def test_decimal_fallback_for_rank_total_overflow_preserves_scores(spark, two_schools):
    network = Network.open(spark, two_schools)
    network.queue = priority.build_ranked_queue(
        network.ranked_applicants, SizeEstimate(10**12, 10**11)
    )
    assert dict(network.queue.dtypes)["rank_total"].startswith("decimal")
    assert [Plan(network, budget).score for budget in (1000, 400)] == [
        EXPECTED_PLANS_BY_BUDGET[1000][2],
        EXPECTED_PLANS_BY_BUDGET[400][2],
    ]


def test_invalid_input_fails_before_publishing(spark, tmp_path):
    duplicate_id_tables = networks.make_two_school_network()
    duplicate_id_tables["aluno"].append((7, "another Gil", "c70", 12, 0, 1))
    with pytest.raises(
        InvalidInput, match=r"aluno\.id has 1 null or repeated ids, such as 7"
    ):
        run_plan(
            spark,
            networks.write(tmp_path / "repeated", duplicate_id_tables),
            str(tmp_path / "out"),
        )
    with pytest.raises(InvalidSetting, match="custo_aluno is not_integer"):
        run_plan(
            spark,
            networks.write(
                tmp_path / "cost", networks.make_two_school_network(custo_aluno="12.5")
            ),
            str(tmp_path / "out"),
        )
    assert not (tmp_path / "out").exists()


def test_roster_validates_year_even_without_grade_changes(spark, tmp_path):
    input_dir = networks.write(
        tmp_path / "in",
        networks.make_two_school_network(
            otimiza_dentro_do_ano=1, ano_planejamento="abc"
        ),
    )
    with pytest.raises(InvalidSetting, match="ano_planejamento is not_integer"):
        QUERIES["applicant_roster"](spark, input_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()

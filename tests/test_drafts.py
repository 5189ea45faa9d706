"""Tests for auditing, backfilling and repairing a manually edited draft plan."""

from collections import Counter

import pytest

from seatwright import ReleaseStore
from seatwright.queries import drafts
from seatwright.queries.sql import load_statement
from seatwright.sources.schemas import DRAFT_TABLES
from tests import networks
from tests.comparison import query_rows
from tests.conftest import configure_large_data_session
from tests.laws import rows, collect_sorted_tuples
from tests.networks import make_draft_network


def test_audit_stores_violations_by_rule_and_clears_them_for_valid_draft(
    spark, tmp_path
):
    output_dir = str(tmp_path / "out")
    invalid_tables = make_draft_network(
        enrolled=[(3, 2)], applicants=[(1, 1), (8, 6)], without=[3, 7], limite_custo=529
    )
    report_df = drafts.draft_audit_report(
        spark, networks.write(tmp_path / "broken", invalid_tables), output_dir
    )
    assert set(collect_sorted_tuples(report_df, "plan_valid")) == {(False,)}
    assert collect_sorted_tuples(
        ReleaseStore(spark, output_dir).current().read("violations"),
        "rule",
        "id",
        "cluster",
        "turma_id",
        "detail",
    ) == [
        ("applicant_once", 1, None, None, "2 seats"),
        ("budget", None, None, None, "11 overspent"),
        ("capacity", None, None, 6, "1 too many"),
        ("cohorts", None, 10, None, "0 unseated, 2 classes"),
        ("cohorts", None, 12, None, "1 unseated, 0 classes"),
        ("enrolled_placed", 7, None, None, "0 seats"),
        ("seat_eligibility", 8, None, 6, "not_on_roster"),
    ]

    report_df = drafts.draft_audit_report(
        spark, networks.write(tmp_path / "clean", make_draft_network()), output_dir
    )
    assert (
        collect_sorted_tuples(report_df, "violations", "plan_valid") == [(0, True)] * 6
    )
    assert ReleaseStore(spark, output_dir).current().read("violations").count() == 0


def test_draft_of_optimal_plan_has_same_objective_value(spark, tmp_path):
    (metrics,) = rows(
        drafts.objective_value(spark, networks.write(tmp_path, make_draft_network()))
    )
    assert (metrics["seats"], metrics["empty_seats"], metrics["objective"]) == (
        13,
        3,
        pytest.approx(2516 / 2800),
    )


def test_backfill_preserves_existing_rows_and_is_idempotent(spark, tmp_path):
    existing_rows = [(None, 1), (2, 1), (2, 1), (3, None)]
    input_dir = networks.write(
        tmp_path / "in", {**make_draft_network(), "rascunho_formulario": existing_rows}
    )
    for _ in range(2):
        added_rows = collect_sorted_tuples(
            drafts.draft_backfill(spark, input_dir, str(tmp_path / "out")),
            "id",
            "turma_id",
        )
        stored_df = (
            ReleaseStore(spark, str(tmp_path / "out"))
            .current()
            .read("rascunho_formulario")
        )
        assert added_rows == [(1, 2), (3, 5), (4, 5), (6, 7), (7, 7)]
        assert Counter(collect_sorted_tuples(stored_df)) == Counter(
            existing_rows + added_rows
        )


def test_backfill_recomputes_after_late_form_or_draft_edit(spark, tmp_path):
    tables = {**make_draft_network(), "rascunho_formulario": []}

    def backfill_and_read(name):
        drafts.draft_backfill(
            spark, networks.write(tmp_path / name, tables), str(tmp_path / "out")
        )
        return collect_sorted_tuples(
            ReleaseStore(spark, str(tmp_path / "out"))
            .current()
            .read("rascunho_formulario")
        )

    assert backfill_and_read("first") == [
        (1, 2),
        (2, 1),
        (3, 5),
        (4, 5),
        (6, 7),
        (7, 7),
    ]
    tables["formulario_inscricao"].append((20, None, "f20", 1, 3, 2021, "1/1/2020"))
    assert backfill_and_read("late") == [
        (1, 2),
        (2, 1),
        (3, 5),
        (6, 7),
        (7, 7),
        (20, 5),
    ]
    tables["rascunho_formulario"] = [(2, 2), (5, 5)]
    assert backfill_and_read("edited") == [
        (1, 1),
        (2, 2),
        (5, 5),
        (6, 7),
        (7, 7),
        (20, 5),
    ]


def one_class_short(loads: list[int]) -> dict[str, list]:
    """Build a draft with one cohort per class and a budget that covers all but one of the classes."""
    seats = list(
        enumerate(
            class_id
            for class_id, load in enumerate(loads, start=1)
            for _ in range(load)
        )
    )
    return {
        "parametro": networks.make_parameter_rows(
            qtd_max_alunos=16, limite_custo=10 * sum(loads) + 100 * (len(loads) - 1)
        ),
        "serie": [(1, "first", 1)],
        "turma": [(i + 1, 1, 1) for i in range(len(loads))],
        "aluno": [
            (student_id, None, f"c{student_id}", class_id, 1, 1)
            for student_id, class_id in seats
        ],
        "rascunho_turma": [(i + 1, "Draft", 1, 1, 1) for i in range(len(loads))],
        "rascunho_aluno": seats,
    }


@pytest.fixture(scope="module")
def repaired(background, data_dir, lopsided, tmp_path_factory):
    """Return a lookup of the repair changes by case name, asserting that the repaired tables pass the SQL audit."""
    min_cost = sum(
        row["min_cost"] for row in query_rows(load_statement("feasibility"), lopsided)
    )
    cases = {
        "sample": networks.read(data_dir("sf0.01")),
        "lopsided": networks.make_skewed_network(),
        "bare_budget": {
            **networks.make_skewed_network(),
            "parametro": networks.make_parameter_rows(
                qtd_max_alunos=7, limite_custo=min_cost
            ),
        },
        "clean": make_draft_network(),
        "mistakes": make_draft_network(
            enrolled=[(3, 2)], applicants=[(1, 1), (8, 7), (5, 6)], without=[3, 7]
        ),
        "overspent": make_draft_network(limite_custo=400),
        "over_by_one": make_draft_network(limite_custo=529),
        "impossible": make_draft_network(limite_custo=369),
        "one_class_short": one_class_short([1, 1, *[16] * 8]),
    }

    def repair_and_audit(session, name, work_dir):
        session = (
            configure_large_data_session(session) if name == "lopsided" else session
        )
        changes = rows(
            drafts.draft_repair(
                session,
                networks.write(work_dir / "in", cases[name]),
                str(work_dir / "out"),
            )
        )
        release = ReleaseStore(session, str(work_dir / "out")).current()
        if release is not None:
            repaired_tables = {
                **cases[name],
                **{table: rows(release.read(table)) for table in DRAFT_TABLES},
            }
            audit_rows = query_rows(
                load_statement("draft_audit_report"),
                networks.write(work_dir / "mended", repaired_tables),
            )
            assert [row for row in audit_rows if row["violations"]] == []
        assert (release is None) == (changes == [])
        return changes

    futures = {
        name: background(repair_and_audit, name, tmp_path_factory.mktemp(name))
        for name in cases
    }
    return lambda name: futures[name].result()


def get_changed_seats(changes: list[dict]) -> list[tuple]:
    return sorted(
        (row["kind"], row["id"], row["action"], row["turma_id"])
        for row in changes
        if row["action"] != "kept"
    )


def test_repair_leaves_valid_draft_unchanged(repaired):
    assert len(repaired("clean")) == 13 + 5
    assert get_changed_seats(repaired("clean")) == []


def test_repair_makes_one_change_per_error(repaired):
    assert get_changed_seats(repaired("mistakes")) == [
        ("formulario", 1, "kept_one", 2),
        ("formulario", 8, "removed", None),
        ("matriculado", 3, "moved", 1),
        ("matriculado", 7, "added", 5),
        ("turma", 6, "reopened", 6),
    ]


def test_over_budget_repair_closes_applicant_class_then_removes_latest_applicant(
    repaired,
):
    assert get_changed_seats(repaired("overspent")) == [
        *(("formulario", form_id, "removed", None) for form_id in (4, 6, 7)),
        ("turma", 7, "closed", 7),
    ]


def test_repair_removes_one_seat_when_over_budget_by_one(repaired):
    assert get_changed_seats(repaired("over_by_one")) == [
        ("formulario", 7, "removed", None)
    ]


def test_repair_moves_only_one_student_to_close_one_class(repaired):
    assert get_changed_seats(repaired("one_class_short")) == [
        ("matriculado", 0, "moved", 2),
        ("turma", 1, "closed", 1),
    ]


def test_repair_is_empty_when_budget_cannot_cover_continuing_students(repaired):
    assert repaired("impossible") == []


@pytest.mark.parametrize("name", ["lopsided", "bare_budget"])
def test_repair_makes_random_draft_valid(repaired, name):
    assert repaired(name)


def test_repair_preserves_most_eligible_seats(repaired, data_dir):
    audit_rows = query_rows(
        load_statement("audit_seat_eligibility"), data_dir("sf0.01")
    )
    eligible_keys = {
        (row["kind"], row["id"]) for row in audit_rows if row["verdict"] == "ok"
    }
    retained_keys = {
        (row["kind"], row["id"])
        for row in repaired("sample")
        if row["action"] in ("kept", "kept_one")
    }
    assert len(eligible_keys & retained_keys) > 0.95 * len(eligible_keys)

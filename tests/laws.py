"""Invariant checks for seat assignments, used where more than one result is valid."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame

from seatwright.queries.sql import load_statement
from seatwright.sources.releases import Release
from tests.comparison import query_rows


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    tuples = (tuple(row[column] for column in columns or row) for row in rows(df))
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def cell(row: dict) -> tuple:
    return row["escola_id"], row["serie_id"]


def assert_valid_amendment(
    before: Release, after: Release, data_dir: str, moves_df: DataFrame
) -> None:
    """Assert that the amended plan satisfies all constraints and leaves no affordable seat empty while applicants wait.

    Also check that ``moves_df`` lists exactly the students whose assignment changed.
    """

    def read_assignments(release: Release) -> dict[str, int]:
        tables = {
            "matriculado": "sol_alunos",
            "formulario": "sol_priorizacao_formulario",
        }
        pairs = [
            (f"{kind}_{r['id']}", r["turma_id"])
            for kind, name in tables.items()
            for r in rows(release.read(name))
        ]
        assert len(dict(pairs)) == len(pairs)
        return dict(pairs)

    (settings,) = query_rows(load_statement("settings"), data_dir)
    enrolled, applicants = (
        query_rows(load_statement(name), data_dir)
        for name in ("enrolled_roster", "queues")
    )
    students = {student["cod"]: student for student in enrolled + applicants}
    old = read_assignments(before)
    new = read_assignments(after)
    classes = {row["turma_id"]: row for row in rows(after.read("sol_turmas"))}
    loads = Counter(new.values())
    assert set(loads) == set(classes) and max(loads.values()) <= settings["class_size"]
    assert all(
        cell(classes[class_id]) == cell(students[cod]) for cod, class_id in new.items()
    )
    cluster_placements = {
        (cell(student), student["cluster"], new[student["cod"]]) for student in enrolled
    }
    assert len(cluster_placements) == len(
        {placement[:2] for placement in cluster_placements}
    )

    cost = len(new) * settings["student_cost"] + len(classes) * settings["class_cost"]
    assert collect_sorted_tuples(
        after.read("indicadores"), "qtd_alunos", "custo_total"
    ) == [(len(new), cost)]
    assert cost <= settings["cost_limit"]
    cells_with_waitlist = set()
    for student in sorted(applicants, key=lambda student: student["queue_place"]):
        if student["cod"] not in new:
            cells_with_waitlist.add(cell(student))
        else:
            assert student["cod"] in old or cell(student) not in cells_with_waitlist
    cells_with_vacancies = {
        cell(classes[class_id])
        for class_id, load in loads.items()
        if load < settings["class_size"]
    }
    assert (
        cells_with_vacancies.isdisjoint(cells_with_waitlist)
        or cost + settings["student_cost"] > settings["cost_limit"]
    )

    expected_moves = sorted(
        (cod, old.get(cod), new.get(cod))
        for cod in {*old, *new}
        if old.get(cod) != new.get(cod)
    )
    assert (
        collect_sorted_tuples(moves_df, "cod", "turma_before", "turma_after")
        == expected_moves
    )

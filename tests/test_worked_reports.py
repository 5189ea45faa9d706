"""Report tests on the synthetic two-school network, with hand-calculated expected rows.

Next year, school 1 has five continuing students and two applicants in grade 2, and two continuing students and
three applicants in grade 3. School 2 has two applicants in grade 1. Each class has four seats.
"""

from collections import Counter
from datetime import datetime

import pytest

from seatwright.queries import drafts, inputs, reports
from tests import networks
from tests.networks import make_draft_network, make_two_school_network


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, tables, expected):
        rows = query(spark, networks.write(tmp_path, tables)).collect()
        rounded_rows = (
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )
        assert Counter(rounded_rows) == Counter(expected)

    return assert_query_result


def test_duplicate_conflicts_excludes_non_conflicting_duplicates(check):
    tables = make_two_school_network()
    tables["formulario_inscricao"] += [
        (20, "Iara at another school", "f02", 2, 2, 2021, "05/01/2020"),
        (21, "Malu a year and a grade earlier", "f05", 1, 2, 2020, "01/05/2020"),
        (22, "no number", None, 1, 1, 2021, "soon"),
        (23, "no number either", None, None, 2, 2021, None),
    ]
    expected = [
        (2, "f02", 2, 2, 1, datetime(2020, 1, 2, 9), False),
        (5, "f05", 2, 1, 1, datetime(2020, 5, 1), True),
        (22, None, 2, 1, 2, None, False),
    ]
    check(inputs.duplicate_conflicts, tables, expected)


def test_audit_queue_order_ignores_ties_duplicate_assignments_and_school_grade_mismatches(
    check,
):
    tables = {
        **make_draft_network(),
        "rascunho_formulario": [(1, 1), (1, 2), (4, 5), (5, 5), (7, 5)],
    }
    expected = [
        (2, 1, 2, datetime(2020, 1, 2, 9), 1),
        (3, 1, 3, datetime(2020, 3, 15, 10), 1),
    ]
    check(drafts.audit_queue_order, tables, expected)


def test_vacancy_penalty_is_negative_for_over_capacity_and_closed_classes(check):
    expected = [
        (1, 1, 2, 5, -1, -0.01),
        (2, 1, 2, 3, 1, 0.01),
        (5, 1, 3, 4, 0, 0),
        (6, 1, 3, 1, -1, -0.01),
        (7, 2, 1, 2, 2, 0.02),
    ]
    check(
        drafts.vacancy_penalty,
        make_draft_network(applicants=[(1, 1), (6, 2), (5, 6), (5, 6)]),
        expected,
    )


def test_origin_school_ranking_normalizes_case_and_whitespace_but_not_accents(check):
    origins = [
        "Colégio  Azul",
        " COLÉGIO\r\nazul",
        "Colegio Azul",
        " ",
        None,
        *(f"School {c}" for c in "jihgfedcba"),
    ]
    form_rows = [
        (
            n,
            None,
            f"f{n}",
            school_id,
            2,
            2021,
            "01/02/2020",
            None,
            None,
            None,
            None,
            origin,
        )
        for n, (school_id, origin) in enumerate(
            [*((1, origin) for origin in origins), (404, "Verde")]
        )
    ]
    expected = [
        (1, 1, "colégio azul", 2),
        (1, 2, "colegio azul", 1),
        (None, 1, "verde", 1),
    ]
    expected += [
        (1, rank, f"school {letter}", 1) for rank, letter in enumerate("abcdefgh", 3)
    ]
    check(
        reports.origin_school_ranking,
        make_two_school_network() | {"formulario_inscricao": form_rows},
        expected,
    )

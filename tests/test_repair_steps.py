"""Block-to-class assignment works for cells of any size, and budget cuts make the fewest possible changes."""

import random
from collections import Counter
from itertools import chain, combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seatwright import Settings
from seatwright.operators.frames import create_summary_df
from seatwright.operators.housing import EXTRA_CLASS, best_fit, assign_blocks_to_classes
from seatwright.operators.repair import select_budget_cuts
from tests import networks
from tests.laws import collect_sorted_tuples

CLASS_SIZE = 8


def powerset(items):
    return chain.from_iterable(
        combinations(items, size) for size in range(len(items) + 1)
    )


def brute_force_min_extra_classes(block_sizes, free_seats):
    def fits(capacities):
        return any(
            all(
                sum(
                    size
                    for size, assigned_bin in zip(block_sizes, assignment)
                    if assigned_bin == bin_id
                )
                <= capacities[bin_id]
                for bin_id in set(assignment)
            )
            for assignment in product(range(len(capacities)), repeat=len(block_sizes))
        )

    return next(
        num_extra
        for num_extra in range(len(block_sizes) + 1)
        if fits([*free_seats, *[CLASS_SIZE] * num_extra])
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(1, CLASS_SIZE), max_size=5),
    st.lists(st.integers(1, CLASS_SIZE), max_size=3),
)
def test_best_fit_respects_capacity_and_is_within_one_class_of_optimal(
    block_sizes, free_seats
):
    loads, placed_sizes = Counter(), []
    for size, first, last, free, bin_id, blocks_per_bin in best_fit(
        Counter(block_sizes).items(), Counter(free_seats).items(), CLASS_SIZE
    ):
        for ordinal in range(first, last + 1):
            loads[free, bin_id + (ordinal - first) // blocks_per_bin] += size
            placed_sizes.append(size)
    assert sorted(placed_sizes) == sorted(block_sizes)
    assert all(load <= (free or CLASS_SIZE) for (free, _), load in loads.items())
    assert all(
        free == EXTRA_CLASS or bin_id <= free_seats.count(free)
        for free, bin_id in loads
    )
    assert (
        sum(free == EXTRA_CLASS for free, _ in loads)
        <= brute_force_min_extra_classes(block_sizes, free_seats) + 1
    )


def test_one_empty_class_per_block_suffices_for_any_cell_size(crowded_spark):
    class_counts = {100: 100, 101: 101, 1000: 1000, 7: 5}
    blocks = [(school, 1, n, 10) for school in class_counts for n in range(school)]
    classes = [
        (10_000 * school + n, school, 1, 16)
        for school, count in class_counts.items()
        for n in range(count)
    ]
    assignments_df = assign_blocks_to_classes(
        create_summary_df(
            crowded_spark,
            blocks,
            "escola_id BIGINT, serie_id BIGINT, cluster BIGINT, size BIGINT",
        ),
        create_summary_df(
            crowded_spark,
            classes,
            "turma_id BIGINT, escola_id BIGINT, serie_id BIGINT, free BIGINT",
        ),
        class_size=16,
        highest_id=10**9,
    )
    extra_classes = [(10**9 + 1, 7), (10**9 + 2, 7)]
    assert (
        collect_sorted_tuples(assignments_df, "turma_id", "escola_id")
        == sorted(row[:2] for row in classes) + extra_classes
    )


@pytest.mark.parametrize("student_cost, teacher_cost", [(10, 50), (10, 3), (0, 50)])
def test_budget_cut_count_matches_brute_force_minimum(
    background, student_cost, teacher_cost
):
    cost_settings = Settings(
        {
            **networks.DEFAULT_SETTINGS,
            "custo_aluno": student_cost,
            "custo_professor": teacher_cost,
        }
    )
    loads = [(1, 2, 2), (2, 0, 3), (3, 0, 1), (4, 0, 0), (5, 1, 1)]
    assigned_classes = [
        class_id for class_id, _, applicants in loads for _ in range(applicants)
    ]
    seats = [
        (student, class_id, student)
        for student, class_id in enumerate(assigned_classes)
    ]

    def evaluate_cuts(closed_classes, removed_students):
        unseated = {
            student
            for student, class_id in enumerate(assigned_classes)
            if class_id in closed_classes or student in removed_students
        }
        return (
            len(closed_classes) + len(unseated),
            len(closed_classes) * cost_settings.class_cost
            + len(unseated) * student_cost,
        )

    outcomes = [
        evaluate_cuts(*cuts)
        for cuts in product(powerset([2, 3, 4]), powerset(range(len(assigned_classes))))
    ]

    def assert_minimal_cuts(session, deficit):
        cuts = collect_sorted_tuples(
            select_budget_cuts(
                create_summary_df(
                    session,
                    loads,
                    "turma_id BIGINT, enrolled BIGINT, applicants BIGINT",
                ),
                create_summary_df(
                    session, seats, "id BIGINT, turma_id BIGINT, signup_rank BIGINT"
                ),
                deficit,
                cost_settings,
            )
        )
        num_changes, saving = evaluate_cuts(
            [class_id for class_id, student in cuts if student is None],
            [student for _, student in cuts],
        )
        assert saving >= deficit and num_changes == min(
            count for count, saved in outcomes if saved >= deficit
        )

    max_saving = max(saving for _, saving in outcomes)
    for future in [
        background(assert_minimal_cuts, deficit)
        for deficit in (max_saving, *random.Random(0).sample(range(1, max_saving), 3))
    ]:
        future.result()

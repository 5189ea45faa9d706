"""Class consolidation moves as few students as a brute-force search does, and scales to cells of any size."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest

from seatwright.operators import rearranging
from seatwright.operators.consolidation import consolidate_classes
from seatwright.operators.frames import create_summary_df
from seatwright.operators.rearranging import (
    layout,
    compute_consolidation_costs,
    count_moved_students,
)
from tests.conftest import configure_large_data_session
from tests.laws import collect_sorted_tuples

CLASS_SIZE = 8
HOME_CLASS_SCHEMA = "escola_id BIGINT, serie_id BIGINT, cluster BIGINT, size BIGINT, staying BIGINT, turma_id BIGINT"


def make_random_classes(rng, count):
    classes = []
    for _ in range(count):
        sizes = sorted(
            rng.choice([[rng.randint(1, 7)], [rng.randint(1, 4), rng.randint(1, 3)]])
        )
        classes.append(
            tuple(
                sorted(
                    ((size, rng.choice([size, size, size // 2])) for size in sizes),
                    reverse=True,
                )
            )
        )
    return classes


def brute_force_min_moves(classes):
    """Return the minimum students moved for each feasible number of emptied classes, by trying every assignment."""
    blocks = [
        (class_id, *block)
        for class_id, class_blocks in enumerate(classes)
        for block in class_blocks
    ]
    min_moves = {}
    for assignment in product(range(len(classes)), repeat=len(blocks)):
        loads, num_moved = [0] * len(classes), 0
        for new_class, (old_class, size, staying) in zip(assignment, blocks):
            loads[new_class] += size
            num_moved += staying * (new_class != old_class)
        if max(loads) <= CLASS_SIZE:
            min_moves[loads.count(0)] = min(
                num_moved, min_moves.get(loads.count(0), num_moved)
            )
    return min_moves


def check_and_get_layout(classes, num_emptied):
    result = layout(Counter(classes), num_emptied, CLASS_SIZE)
    original_classes, new_classes = zip(*result.elements())
    assert (
        sorted(original_classes) == sorted(classes)
        and new_classes.count(()) >= num_emptied
        and max(map(sum, new_classes)) <= CLASS_SIZE
    )
    assert sorted(sum(new_classes, ())) == sorted(
        size for blocks in classes for size, _ in blocks
    )
    return result


@pytest.fixture(scope="module")
def tiny_cells():
    rng = random.Random(0)
    return [
        (classes, brute_force_min_moves(classes))
        for classes in (make_random_classes(rng, 3 + n % 2) for n in range(120))
    ]


def test_small_cell_layout_minimizes_moves(tiny_cells):
    for classes, min_moves in tiny_cells:
        assert all(
            count_moved_students(check_and_get_layout(classes, num_emptied))
            == min_moves[num_emptied]
            for num_emptied in min_moves
            if num_emptied
        )


def test_large_cell_heuristic_meets_every_target_with_near_optimal_moves(
    tiny_cells, monkeypatch
):
    monkeypatch.setattr(rearranging, "EXACT_BLOCKS", 0)
    cases = [
        (classes, num_emptied, min_moves[num_emptied])
        for classes, min_moves in tiny_cells
        for num_emptied in min_moves
        if num_emptied
    ]
    total_moved = sum(
        count_moved_students(check_and_get_layout(classes, num_emptied))
        for classes, num_emptied, _ in cases
    )
    assert total_moved <= 1.05 * sum(optimum for _, _, optimum in cases)


def test_scales_to_billions_of_classes():
    billion = 10**9
    cell = {
        ((8, 8),): billion,
        ((1, 1),): billion,
        ((7, 7),): billion,
        ((3, 3), (3, 3)): 2,
        ((5, 5), (2, 2)): 4,
    }
    assert compute_consolidation_costs(cell, billion, CLASS_SIZE)[-1][0] > billion / 2
    assert count_moved_students(layout(cell, billion, CLASS_SIZE)) == billion


def moved_by_spark(session, cells, spare, count):
    classes = [(school, blocks) for school, cell in enumerate(cells) for blocks in cell]
    block_rows = [
        (school, 1, 10 * class_id + block_index, *block, class_id)
        for class_id, (school, blocks) in enumerate(classes)
        for block_index, block in enumerate(blocks)
    ]
    min_classes = [
        (school, 1, len(cell) - max_emptied)
        for school, (cell, max_emptied) in enumerate(zip(cells, spare))
    ]
    min_classes = create_summary_df(
        session, min_classes, "escola_id BIGINT, serie_id BIGINT, min_classes BIGINT"
    )
    result_df = consolidate_classes(
        create_summary_df(session, block_rows, HOME_CLASS_SCHEMA),
        min_classes,
        count,
        CLASS_SIZE,
    )
    class_by_cluster = dict(collect_sorted_tuples(result_df, "cluster", "turma_id"))
    loads = defaultdict(int)
    for school, _, cluster, size, _, _ in block_rows:
        loads[class_by_cluster[cluster]] += size
        assert classes[class_by_cluster[cluster]][0] == school
    assert max(loads.values()) <= CLASS_SIZE and len(loads) == len(classes) - count
    return sum(
        staying
        for _, _, cluster, _, staying, old_class in block_rows
        if class_by_cluster[cluster] != old_class
    )


def test_allocation_across_cells_matches_brute_force(background, tiny_cells):
    cells, costs = zip(*tiny_cells[:8])
    spare = list(map(max, costs))
    futures = {
        count: background(moved_by_spark, cells, spare, count)
        for count in (1, sum(spare) // 2, sum(spare))
    }
    for count, future in futures.items():
        allocations = (
            allocation for allocation in product(*costs) if sum(allocation) >= count
        )
        assert future.result() == min(
            sum(map(dict.get, costs, allocation)) for allocation in allocations
        )


def test_crowded_cell_swaps_blocks_without_changing_full_classes(background):
    cell = [((4, 4),), ((4, 4), (1, 1)), ((7, 7),), ((8, 8),)] * 50
    assert (
        background(
            lambda session: moved_by_spark(
                configure_large_data_session(session), [cell], [50], 50
            )
        ).result()
        <= 50 * 5
    )

"""Bin packing assigns one cell's blocks to the minimum number of classes."""

import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from seatwright.operators.bin_packing import count_classes, dot, solve_bin_packing
from tests import brute_force


def pack_and_count_classes(histogram: dict[int, int], capacity: int) -> int:
    """Pack the blocks and return the class count, asserting that each block is placed once and no class overflows."""
    sizes = tuple(sorted(histogram, reverse=True))
    counts = tuple(histogram[size] for size in sizes)
    packing = solve_bin_packing(sizes, counts, capacity)
    assert all(
        num_classes > 0 and 0 < dot(sizes, pattern) <= capacity
        for pattern, num_classes in packing
    )
    assert counts == tuple(
        sum(pattern[i] * num_classes for pattern, num_classes in packing)
        for i in range(len(sizes))
    )
    return count_classes(packing)


@pytest.mark.parametrize(
    ("blocks", "capacity", "classes"),
    [
        ([], 16, 0),
        ([9, 9, 9], 16, 3),
        ([7, 7, 5, 5, 4, 4], 16, 2),
        ([3, 3, 3], 5, 3),
        ([3, 3, 2, 2, 2, 2], 7, 2),
    ],
)
def test_optimal_where_simple_heuristics_fail(blocks, capacity, classes):
    assert pack_and_count_classes(Counter(blocks), capacity) == classes


@settings(max_examples=400, deadline=None)
@given(st.data())
def test_matches_brute_force(data):
    capacity = data.draw(st.integers(1, 24))
    max_block_size = data.draw(st.sampled_from([capacity, (capacity + 1) // 2]))
    blocks = data.draw(
        st.lists(st.integers(max(1, capacity // 5), max_block_size), max_size=11)
    )
    assert pack_and_count_classes(
        Counter(blocks), capacity
    ) == brute_force.brute_force_min_classes(blocks, capacity)


def test_optimum_exceeds_lp_relaxation_bound():
    """The LP relaxation fits these blocks into fewer than five classes, but the integer solution needs six."""
    blocks = [30] * 3 + [20] * 5 + [12] * 9
    assert (
        pack_and_count_classes(Counter(blocks), 60)
        == brute_force.brute_force_min_classes(blocks, 60)
        == 6
    )
    assert pack_and_count_classes({30: 2001, 20: 3002, 12: 5004}, 60) == 3003


def test_finds_perfect_packing_for_billions_of_blocks():
    rng = random.Random(1)
    for _ in range(25):
        histogram, expected_classes = Counter(), 0
        for pattern in (
            [7, 5, 4],
            [6, 6, 4],
            [9, 4, 3],
            [5, 5, 3, 3],
            [11, 5],
            [7, 6, 3],
        ):
            repeats = rng.randint(1, 10**9)
            expected_classes += repeats
            for size in pattern:
                histogram[size] += repeats
        assert pack_and_count_classes(histogram, 16) == expected_classes

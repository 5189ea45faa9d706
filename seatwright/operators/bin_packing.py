"""Exact bin packing for a single cell, given the number of blocks of each size.

A *pattern* is the number of blocks of each size in one class. A packing is a list of patterns, each with the
number of classes that use it. Running time depends on the class size, not on the number of blocks.

First-fit decreasing solves most cells optimally. For the rest, the LP relaxation of Gilmore and Gomory
(*A Linear Programming Approach to the Cutting-Stock Problem*, 1961) gives a lower bound and most of the
classes, and an exhaustive search packs the remaining blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise, takewhile
from math import ceil, floor

Counts = tuple[int, ...]
Packing = list[tuple[Counts, int]]


def solve_bin_packing(sizes: Counts, counts: Counts, capacity: int) -> Packing:
    """Return a packing that uses the minimum number of classes.

    ``sizes`` must be in descending order and at most ``capacity``; ``counts`` must be positive.
    """
    greedy = _first_fit(sizes, counts, capacity)
    if (count_classes(greedy) - 1) * capacity < dot(sizes, counts):
        return greedy
    duals, lp_solution = _solve_lp_relaxation(sizes, counts, capacity)
    for target in range(ceil(dot(duals, counts)), count_classes(greedy)):
        packing = _round_relaxation(lp_solution, target, sizes, counts, capacity, duals)
        if packing is not None:
            return packing
    return greedy


def count_classes(packing: Packing) -> int:
    return sum(classes for _, classes in packing)


def dot(left: Sequence, right: Sequence):
    return sum(a * b for a, b in zip(left, right))


def _subtract_pattern(counts: Counts, pattern: Counts, classes: int = 1) -> Counts:
    return tuple(count - classes * quantity for count, quantity in zip(counts, pattern))


def _generate_patterns(sizes: Counts, counts: Counts, room: int) -> Iterator[Counts]:
    """Yield every pattern that fits in ``room`` seats, in descending lexicographic order (largest blocks first)."""
    if not sizes:
        yield ()
        return
    for quantity in range(min(counts[0], room // sizes[0]), -1, -1):
        for rest in _generate_patterns(
            sizes[1:], counts[1:], room - quantity * sizes[0]
        ):
            yield (quantity, *rest)


def _first_fit(sizes: Counts, counts: Counts, capacity: int) -> Packing:
    packing = []
    while any(counts):
        pattern = next(_generate_patterns(sizes, counts, capacity))
        classes = min(
            count // quantity for count, quantity in zip(counts, pattern) if quantity
        )
        packing.append((pattern, classes))
        counts = _subtract_pattern(counts, pattern, classes)
    return packing


def _solve_lp_relaxation(
    sizes: Counts, counts: Counts, capacity: int
) -> tuple[list[Fraction], list[tuple[Counts, Fraction]]]:
    """Solve the LP relaxation by column generation, returning each size's dual value and the fractional packing.

    No pattern has a total dual value above 1, so the total for any set of blocks is a lower bound on the
    number of classes it needs.
    """
    indices = range(len(sizes))
    basis = [tuple(int(j == row) for j in indices) for row in indices]
    tableau = [[Fraction(counts[row]), *map(Fraction, basis[row])] for row in indices]
    while True:
        duals = [sum(row[1 + j] for row in tableau) for j in indices]
        pattern_value, pattern = _find_best_pattern(sizes, counts, capacity, duals)
        if pattern_value <= 1:
            return duals, [(pattern, row[0]) for pattern, row in zip(basis, tableau)]
        column = [dot(row[1:], pattern) for row in tableau]
        # Comparing whole rows implements the lexicographic pivot rule, which prevents the simplex method from cycling.
        pivot_row, leaving_index = min(
            ([value / column[i] for value in tableau[i]], i)
            for i in indices
            if column[i] > 0
        )
        tableau = [
            [value - factor * pivot_value for value, pivot_value in zip(row, pivot_row)]
            for row, factor in zip(tableau, column)
        ]
        tableau[leaving_index], basis[leaving_index] = pivot_row, pattern


def _find_best_pattern(
    sizes: Counts, counts: Counts, capacity: int, duals: list[Fraction]
) -> tuple[Fraction, Counts]:
    best_by_load = {0: (Fraction(0), ())}
    for size, count, dual in zip(sizes, counts, duals):
        next_best = {}
        for load, (total, pattern) in best_by_load.items():
            for quantity in range(min(count, (capacity - load) // size) + 1):
                candidate = (total + quantity * dual, (*pattern, quantity))
                next_best[load + quantity * size] = max(
                    candidate, next_best.get(load + quantity * size, candidate)
                )
        best_by_load = next_best
    return max(best_by_load.values())


def _round_relaxation(
    lp_solution: list[tuple[Counts, Fraction]],
    target: int,
    sizes: Counts,
    counts: Counts,
    capacity: int,
    duals: list,
) -> Packing | None:
    """Round the LP solution to a packing of at most ``target`` classes, or return None if there is none.

    The integer part of the solution is fixed and the remainder is searched. Each retry fixes fewer classes,
    ending with a full search.
    """
    num_released = 0
    while True:
        fixed = [
            (pattern, floor(amount) - num_released)
            for pattern, amount in lp_solution
            if floor(amount) > num_released
        ]
        remaining = counts
        for pattern, classes in fixed:
            remaining = _subtract_pattern(remaining, pattern, classes)
        residual_packing = _search_packing(
            target - count_classes(fixed), sizes, remaining, capacity, duals
        )
        if residual_packing is not None:
            return fixed + residual_packing
        if not fixed:
            return None
        num_released = 2 * num_released + 1


def _search_packing(
    classes: int, sizes: Counts, counts: Counts, capacity: int, duals: list
) -> Packing | None:
    """Search depth-first for a packing into at most ``classes`` classes, or return None if there is none.

    Only maximal patterns that include the largest remaining block are tried.
    """

    def generate_successors(left: Counts) -> Iterator[Counts]:
        largest_index = next(i for i, count in enumerate(left) if count)
        for pattern in takewhile(
            lambda pattern: pattern[largest_index],
            _generate_patterns(sizes, left, capacity),
        ):
            successor, free_seats = _subtract_pattern(left, pattern), capacity - dot(
                sizes, pattern
            )
            if all(size > free_seats for size, count in zip(sizes, successor) if count):
                yield successor

    path = [(counts, generate_successors(counts))]
    visited = set()
    while path and any(path[-1][0]):
        remaining = next(path[-1][1], None)
        classes_left = classes - len(path)
        if remaining is None:
            path.pop()
        elif (
            dot(duals, remaining) <= classes_left
            and dot(sizes, remaining) <= classes_left * capacity
            and (remaining, classes_left) not in visited
        ):
            visited.add((remaining, classes_left))
            path.append((remaining, generate_successors(remaining)))
    return (
        [
            (_subtract_pattern(before, after), 1)
            for (before, _), (after, _) in pairwise(path)
        ]
        if path
        else None
    )

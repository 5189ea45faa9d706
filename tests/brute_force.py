"""Slow but simple reference implementations of the optimisation algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product


def brute_force_min_classes(blocks: list[int], capacity: int) -> int:
    """Return the minimum number of classes needed, by trying every block in every class."""
    states = {()}
    for block in blocks:
        states = {
            tuple(sorted((*loads[:index], load + block, *loads[index + 1 :])))
            for loads in states
            for index, load in enumerate((*loads, 0))
            if load + block <= capacity
        }
    return min(map(len, states))


class Knapsack:
    """Multiple-choice knapsack solver that picks one option per cell.

    Uses dynamic programming to compute the best score for each exact total cost.
    """

    def __init__(self, options: list[dict]):
        cells = defaultdict(list)
        for option in sorted(
            options, key=lambda o: (o["escola_id"], o["serie_id"], -o["admitted"])
        ):
            cells[option["escola_id"], option["serie_id"]].append(option)
        self._cells = list(cells.values())
        self._best_from = [{0: 0}]
        for cell in reversed(self._cells):
            best_scores = {}
            for option in cell:
                cost, gain = option["cost"], int(option["score"])
                for spend, score in self._best_from[0].items():
                    if best_scores.get(spend + cost, score + gain - 1) < score + gain:
                        best_scores[spend + cost] = score + gain
            self._best_from.insert(0, best_scores)

    def score(self, budget: int) -> int:
        return max(
            score for spend, score in self._best_from[0].items() if spend <= budget
        )

    def choices(self, budget: int) -> list[dict]:
        """Return the optimal plan, breaking ties by lowest cost, then by most admissions in the earliest cell."""
        score = self.score(budget)
        spend = min(
            spend
            for spend, best_score in self._best_from[0].items()
            if best_score == score
        )
        selected = []
        for cell, suffix_scores in zip(self._cells, self._best_from[1:]):
            option = next(
                o
                for o in cell
                if suffix_scores.get(spend - o["cost"]) == score - o["score"]
            )
            selected.append(option)
            spend, score = spend - option["cost"], score - option["score"]
        return selected


def brute_force_best_scores(
    students: list[dict], classes: list[dict], settings: dict
) -> dict[int, Fraction]:
    """Return the best objective value for each cost, by enumerating all valid student-to-class assignments."""

    def get_candidate_classes(student: dict) -> list:
        class_ids = [
            c["turma_id"]
            for c in classes
            if (c["escola_id"], c["serie_id"])
            == (student["escola_id"], student["serie_id"])
        ]
        return class_ids if student["kind"] == "matriculado" else [None, *class_ids]

    weights = [
        Fraction(s["peso_inscricao"] * s["peso_serie"]).limit_denominator(10_000)
        for s in students
    ]
    best_scores = {}
    for seats in product(*map(get_candidate_classes, students)):
        loads = Counter(seat for seat in seats if seat is not None)
        placements = {
            (s["cluster"], s["serie_id"], seat)
            for s, seat in zip(students, seats)
            if s["kind"] == "matriculado"
        }
        if max(loads.values(), default=0) > settings["class_size"] or len(
            placements
        ) > len({p[:2] for p in placements}):
            continue
        cost = (
            loads.total() * settings["student_cost"]
            + len(loads) * settings["class_cost"]
        )
        empty_seats = len(loads) * settings["class_size"] - loads.total()
        objective = sum(
            w for w, seat in zip(weights, seats) if seat is not None
        ) - Fraction(empty_seats, 100)
        best_scores[cost] = max(objective, best_scores.get(cost, objective))
    return best_scores

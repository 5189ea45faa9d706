"""The move search finds the optimal combination, with the documented tie-breaking, regardless of partitioning."""

import random
from itertools import product

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from seatwright import Network
from seatwright.operators import frontiers
from seatwright.operators.frames import create_summary_df
from tests import networks
from tests.laws import rows

PRICE = 3

# One dict of moves per tranche, mapping each move's cost delta to its loss relative to the shadow price.
TRANCHES_STRATEGY = st.lists(
    st.dictionaries(
        st.integers(-6, 6).filter(bool), st.integers(0, 4), min_size=1, max_size=3
    ),
    max_size=5,
)
MOVE_COLUMNS = [
    "escola_id",
    "serie_id",
    "tranche",
    "extra_admitted",
    "extra_cost",
    "extra_gain",
    "loss",
]


def make_move_rows(tranches):
    return [
        (1, 1, tranche_id, cost, cost, PRICE * cost - loss, loss)
        for tranche_id, tranche in enumerate(tranches)
        for cost, loss in tranche.items()
    ]


def brute_force_best_moves(tranches, slack):
    def ranking_key(costs):
        return (
            sum(
                PRICE * cost - tranche.get(cost, 0)
                for cost, tranche in zip(costs, tranches)
            ),
            -sum(costs),
            costs,
        )

    best = max(
        (
            costs
            for costs in product(*([0, *tranche] for tranche in tranches))
            if sum(costs) <= slack
        ),
        key=ranking_key,
    )
    return {tranche_id: cost for tranche_id, cost in enumerate(best) if cost}


def costs_of(state):
    return {pick["tranche"]: pick["extra_admitted"] for pick in state["picks"]}


@settings(max_examples=400, deadline=None)
@given(TRANCHES_STRATEGY, st.integers(0, 5))
def test_leaf_frontier_matches_brute_force(tranches, slack):
    schema = pa.schema(dict.fromkeys(MOVE_COLUMNS, pa.int64()))
    moves = pa.Table.from_pylist(
        [dict(zip(MOVE_COLUMNS, move)) for move in make_move_rows(tranches)], schema
    )
    leaf = pa.table(
        {"allowance": [PRICE * slack], "lowest_cost": [-100], "highest_cost": [100]}
    )
    affordable = [
        state
        for state in frontiers.leaf_frontier(leaf, moves).to_pylist()
        if state["cost"] <= slack
    ]
    assert costs_of(
        max(affordable, key=lambda state: state["cost"])
    ) == brute_force_best_moves(tranches, slack)


def test_tree_merge_with_small_leaves_matches_brute_force(spark):
    rng, cases, moves = random.Random(0), [], []
    for budget in range(300):
        costs = [-6, -4, -3, -2, -1, 1, 2, 3, 4, 6]
        tranches = [
            {cost: rng.choice([0, 0, 1, 4]) for cost in rng.sample(costs, 2)}
            for _ in range(budget % 8)
        ]
        class_losses = [rng.choice([0, None]) for _ in tranches]
        moves += [
            (budget, *move, move[-1], 1, class_losses[move[2]])
            for move in make_move_rows(tranches)
        ]
        cases.append((tranches, rng.randint(0, 5)))
    schema = ", ".join(
        f"{name} BIGINT"
        for name in ["budget", *MOVE_COLUMNS, "least_loss", "place", "class_loss"]
    )
    limits = [
        frontiers.SearchLimits(n, slack, PRICE * slack, 1, -100, 100, 14)
        for n, (_, slack) in enumerate(cases)
    ]
    actual = rows(
        frontiers.best_picks(
            create_summary_df(spark, moves, schema), limits, leaf_moves=2
        ).orderBy("budget")
    )
    assert list(map(costs_of, actual)) == [
        brute_force_best_moves(*case) for case in cases
    ]


def test_prunes_moves_before_python_search_with_coprime_costs_and_many_ties(
    spark, tmp_path, monkeypatch
):
    """All 600 classes have the same score, and the student and teacher costs are coprime."""
    forms = [(n, None, f"f{n}", n // 16, 1, 2021, "1/1/2020") for n in range(16 * 600)]
    parameter_rows = networks.make_parameter_rows(
        qtd_max_alunos=16, custo_aluno=3017, custo_professor=110003
    )
    input_dir = networks.write(
        tmp_path,
        {
            "parametro": parameter_rows,
            "serie": [(1, "first", 1)],
            "formulario_inscricao": forms,
        },
    )
    funding = Network.open(spark, input_dir).funding
    best_picks = frontiers.best_picks
    move_counts = []
    full_class_cost = 16 * 3017 + 2 * 110003
    budget = 301 * full_class_cost - 1

    def spy_best_picks(moves, searches):
        move_counts.extend(
            (moves.count(), search.moves)
            for search in searches
            if search.budget == budget
        )
        return best_picks(moves, searches)

    monkeypatch.setattr(frontiers, "best_picks", spy_best_picks)
    choices = rows(funding.select(budget).choices.orderBy("escola_id"))
    assert [choice["admitted"] for choice in choices] == [16] * 300 + [0] * 300
    assert move_counts and all(
        searched_count < candidate_count / 5
        for candidate_count, searched_count in move_counts
    )

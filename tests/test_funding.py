"""Budget allocation produces the same plan as the exhaustive reference solvers."""

import pytest

from seatwright import Network
from seatwright.operators.options import OPTION_COLUMNS
from seatwright.queries import allocation, budget
from seatwright.queries.sql import load_statement
from seatwright.sources.schemas import CELL_KEY
from tests import brute_force, networks
from tests.comparison import query_rows
from tests.conftest import configure_large_data_session
from tests.laws import cell, rows, collect_sorted_tuples

# Each entry holds the counts of schools, classes, forms and distinct signup times, then the setting overrides.
# With few distinct times nearly all plans tie, and with small costs the tied moves far exceed the shortlist size.
NETWORKS = {
    "usual_costs": ((12, 25, 260, 500), {}),
    "mostly_ties": (
        (40, 30, 300, 2),
        {"qtd_max_alunos": 3, "custo_aluno": 2, "custo_professor": 1},
    ),
    "all_ties": (
        (50, 20, 300, 1),
        {"qtd_max_alunos": 2, "custo_aluno": 2, "custo_professor": 2},
    ),
    "coprime_costs": (
        (6, 12, 110, 40),
        {"qtd_max_alunos": 5, "custo_aluno": 37, "custo_professor": 503},
    ),
    "one_school": (
        (1, 14, 220, 9),
        {"qtd_max_alunos": 6, "custo_aluno": 7, "custo_professor": 2},
    ),
    "free_students": ((15, 20, 200, 6), {"custo_aluno": 0}),
    "free_classes": ((15, 20, 200, 6), {"custo_professor": 0}),
}


@pytest.fixture(scope="module")
def solved(background, tmp_path_factory):
    def solve(session, name, input_dir):
        funding = Network.open(
            configure_large_data_session(session) if name == "one_school" else session,
            input_dir,
        ).funding
        min_cost = funding.minimum.cost
        max_cost = funding.full.cost
        budgets = sorted(
            {min_cost + (max_cost - min_cost) * step // 37 for step in range(39)}
        )
        scores = dict(zip(budgets, funding.best_scores(budgets)))
        greedy_gap_budgets = [
            cutoff.budget
            for cutoff in funding.cutoffs(budgets)
            if cutoff.score < scores[cutoff.budget]
        ]
        sampled_budgets = {
            *budgets[3:-1:14],
            *greedy_gap_budgets[:1],
            *greedy_gap_budgets[-1:],
        }
        plans = {
            limit: rows(
                funding.select(limit).choices.select(*CELL_KEY, *OPTION_COLUMNS)
            )
            for limit in sampled_budgets
        }
        return input_dir, scores, plans

    def write_network(name, shape, settings):
        return networks.write(
            tmp_path_factory.mktemp(name),
            networks.make_random_network(len(name), *shape, **settings),
        )

    return {
        name: background(solve, name, write_network(name, *spec))
        for name, spec in NETWORKS.items()
    }


@pytest.mark.parametrize("name", NETWORKS)
def test_scores_and_ties_match_dynamic_programming(solved, name):
    input_dir, scores, plans = solved[name].result()
    knapsack = brute_force.Knapsack(
        query_rows(load_statement("admission_options"), input_dir)
    )
    assert scores == {limit: knapsack.score(limit) for limit in scores}
    for limit, choices in plans.items():
        assert sorted(choices, key=cell) == knapsack.choices(limit)


def test_tie_break_drops_seat_from_last_school_to_open_class(spark, tmp_path):
    """Thirty schools each have a seat with score 84 and cost 1. A new class scores 100 and costs 4; the budget is 1 short."""
    schools = range(1, 31)
    tables = {
        "parametro": networks.make_parameter_rows(
            qtd_max_alunos=2, custo_aluno=1, custo_professor=1
        ),
        "serie": [(1, "first", 1)],
        "turma": [(n, n, 1) for n in schools],
        "aluno": [(n, None, f"c{n}", n, 1, 1) for n in schools],
        "formulario_inscricao": [
            *((n, None, f"f{n}", n, 1, 2021, "3/1/2020") for n in schools),
            *(
                (100 + day, None, f"early{day}", 0, 1, 2021, f"{day}/1/2020")
                for day in (1, 2)
            ),
        ],
    }
    funding = Network.open(spark, networks.write(tmp_path, tables)).funding
    admitted = {
        row["escola_id"]: row["admitted"]
        for row in rows(funding.select(funding.full.cost - 1).choices)
    }
    assert admitted == {0: 2, **dict.fromkeys(schools, 1), 30: 0}


@pytest.fixture(scope="module")
def tight(background, data_dir, tmp_path_factory):
    """Start the budget queries on the sample tables; return their futures with the SQL reference options and tight budget."""
    input_dir = data_dir("sf0.001")
    output_dir = str(tmp_path_factory.mktemp("tight"))
    queries = [
        budget.select_under_budget,
        budget.select_near_optimal,
        budget.budget_frontier,
        budget.funding_priorities,
    ]
    futures = {
        query: background(lambda session, query: rows(query(session, input_dir)), query)
        for query in queries
    }
    futures["run"] = background(
        lambda session: rows(
            allocation.allocation_plan_tight_budget(session, input_dir, output_dir)
        )
    )
    options = query_rows(load_statement("admission_options"), input_dir)
    tight_budget = query_rows(load_statement("budget_shadow_price"), input_dir)[0][
        "budget"
    ]
    return {
        **futures,
        "options": options,
        "knapsack": brute_force.Knapsack(options),
        "money": tight_budget,
        "output": output_dir,
    }


def check_selection(choices, tight):
    assert sorted(map(cell, choices)) == sorted(set(map(cell, tight["options"])))
    assert all(
        {name: row[name] for name in (*CELL_KEY, *OPTION_COLUMNS)} in tight["options"]
        for row in choices
    )
    assert {row["budget"] for row in choices} == {tight["money"]}
    assert sum(row["cost"] for row in choices) <= tight["money"]
    return sum(row["score"] for row in choices)


def test_exact_selection(tight):
    choices = tight[budget.select_under_budget].result()
    assert {row["total_score"] for row in choices} == {check_selection(choices, tight)}
    assert choices[0]["total_score"] == tight["knapsack"].score(tight["money"])


def test_near_optimal_selection_is_within_optimality_gap(tight):
    choices = tight[budget.select_near_optimal].result()
    (upper_bound,) = {row["upper_bound"] for row in choices}
    assert upper_bound >= tight["knapsack"].score(tight["money"])
    assert 200 * (upper_bound - check_selection(choices, tight)) <= abs(upper_bound)


def test_frontier_is_non_decreasing_and_within_one_percent_of_optimal(tight, data_dir):
    frontier = tight[budget.budget_frontier].result()
    (weights,) = query_rows(load_statement("weights"), data_dir("sf0.001"))
    optimal_objectives = [
        tight["knapsack"].score(row["budget"]) / int(100 * weights["n"] * weights["s"])
        for row in frontier
    ]
    objectives = [row["objective"] for row in frontier]
    assert [row["percent"] for row in frontier] == list(range(0, 101, 10))
    assert frontier[5]["budget"] == tight["money"]
    assert (
        objectives == sorted(objectives) == pytest.approx(optimal_objectives, rel=0.01)
    )


def test_every_prefix_of_funding_priorities_is_optimal(tight):
    steps = sorted(
        tight[budget.funding_priorities].result(), key=lambda step: step["priority"]
    )
    assert [step["priority"] for step in steps] == list(range(1, len(steps) + 1))
    assert all(
        step["total_score"] == tight["knapsack"].score(step["budget"]) for step in steps
    )
    assert steps[-1]["total_score"] == tight["knapsack"].score(10**18)


def test_funding_priorities_include_zero_cost_seats(spark, tmp_path):
    input_dir = networks.write(
        tmp_path, networks.make_two_school_network(custo_aluno=0)
    )
    priorities_df = budget.funding_priorities(spark, input_dir)
    assert collect_sorted_tuples(
        priorities_df, "priority", "budget", "total_score"
    ) == [(1, 400, 2516)]

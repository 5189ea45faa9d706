"""What-if analysis of alternative class sizes and budgets for a network."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from seatwright.functions.scoring import Weights
from seatwright.operators import options
from seatwright.operators.frames import (
    aggregate,
    union_by_name,
    create_summary_df,
    sum_measures,
)
from seatwright.operators.sequences import SizeEstimate
from seatwright.plans.network import Network
from seatwright.session import run_concurrently


def compare_class_sizes(network: Network, class_sizes: Sequence[int]) -> DataFrame:
    """For each class size, count the cells by status and sum the feasible cells' best options with no budget limit.

    Rosters, ranks and queues do not depend on the class size, so all sizes share a single pass over them.
    """
    distinct_sizes = sorted(
        {
            network.settings.replace(qtd_max_alunos=size).class_size
            for size in class_sizes
        }
    )
    cells_df, signup_index = run_concurrently(
        network.spark,
        lambda: network.describe_cells(*distinct_sizes),
        lambda: network.signup_index,
    )
    highest_grade, max_queue_length = cells_df.selectExpr(
        "max(IF(demanda > 0, serie_id, NULL))", "max(applicants)"
    ).first()
    queue_df = network.line_up(
        SizeEstimate(signup_index.applicants, max_queue_length or 0)
    )
    weights = Weights.of(signup_index.applicants, highest_grade)
    best_options_df = options.best_options(
        options.admission_options(queue_df, cells_df, weights, network.settings),
        weights,
    )

    combined_df = union_by_name(
        create_summary_df(
            network.spark, [(size,) for size in distinct_sizes], "class_size BIGINT"
        ),
        cells_df.selectExpr(
            "class_size", "status", "IF(status = 'ok', enrolled, 0) AS enrolled"
        ),
        best_options_df.selectExpr("class_size", *options.OPTION_COLUMNS),
    )
    return aggregate(
        combined_df.withColumnRenamed("class_size", "qtd_max_alunos"),
        ["qtd_max_alunos"],
        ok_cells="count_if(status = 'ok')",
        oversized_cells="count_if(status = 'block_too_large')",
        short_cells="count_if(status = 'too_few_classes')",
        **sum_measures("enrolled", *options.OPTION_COLUMNS),
    )


def compare_budgets(
    network: Network, funding_percents: Sequence[int], tolerance: float
) -> DataFrame:
    """Return the best objective, within ``tolerance``, at each percentage of funding above the continuing students' cost."""
    funding_percents = sorted(funding_percents)
    budgets = [network.funding.budget_at(percent) for percent in funding_percents]
    # A plan that fits one budget also fits any larger one, so the running maximum score is always achievable.
    scores = accumulate(network.funding.best_scores(budgets, tolerance), max)
    rows = zip(funding_percents, budgets, map(network.weights.objective, scores))
    return create_summary_df(
        network.spark, rows, "percent INT, budget BIGINT, objective DOUBLE"
    )

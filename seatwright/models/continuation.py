"""Predict the probability that each enrolled student continues, trained on students who have responded.

A logistic regression models the effects shared by all schools. Random effects are then added per school and
per class, with stronger shrinkage towards zero for groups that have little training data.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from seatwright.operators.classes import with_region
from seatwright.operators.frames import aggregate, extend, sum_measures
from seatwright.operators.joins import lookup
from seatwright.sources.schemas import CONTACT_COLUMNS
from seatwright.sources.scratch import materialize

HOLDOUT_MODULUS = 5
FEATURE_COLUMNS = [
    "reprova",
    "serie_id",
    "regiao_id",
    *(f"no_{column}" for column in CONTACT_COLUMNS),
]
RANDOM_EFFECT_COLUMNS = ["escola_id", "turma_id"]

_PROBABILITY_SQL = "(1 / (1 + exp(-log_odds)))"
_SCORE_BINS = 10_000


def predict_continuation(
    students: DataFrame, classes: DataFrame, schools: DataFrame
) -> DataFrame:
    """Return ``p_continua`` for every student, with their label and ``role`` (train, test or unlabelled)."""
    enriched = lookup(
        students,
        materialize(with_region(classes, schools, "turma_id"), "class-regions"),
        ["turma_id"],
    )
    features = enriched.selectExpr(
        "id",
        "continua",
        *RANDOM_EFFECT_COLUMNS,
        *(
            f"coalesce(STRING({column}), 'unknown') AS {column}"
            for column in ("reprova", "serie_id", "regiao_id")
        ),
        *(f"DOUBLE({column} IS NULL) AS no_{column}" for column in CONTACT_COLUMNS),
        f"""CASE WHEN continua IN (0, 1) THEN IF(id % {HOLDOUT_MODULUS} = 0, 'test', 'train')
                 ELSE 'unlabelled' END AS role""",
    )
    labelled = extend(
        features, trials="INT(role = 'train')", stays="IF(role = 'train', continua, 0)"
    )
    dataset = materialize(labelled, "students")

    scored = lookup(dataset, _fit_base_log_odds(dataset), FEATURE_COLUMNS)
    for group_column in RANDOM_EFFECT_COLUMNS:
        adjusted = lookup(
            scored,
            _estimate_random_effects(scored, group_column),
            [group_column],
            counted_by=dataset,
        )
        scored = extend(adjusted, log_odds="log_odds + coalesce(adjustment, 0)").drop(
            "adjustment"
        )
    return scored.selectExpr(
        "id", "role", "continua", f"{_PROBABILITY_SQL} AS p_continua"
    )


def _fit_base_log_odds(dataset: DataFrame) -> DataFrame:
    """Fit the logistic regression and return the log-odds for each feature combination.

    Students with identical features are aggregated into weighted examples to keep training iterations cheap.
    """
    profiles = materialize(
        aggregate(dataset, FEATURE_COLUMNS, **sum_measures("trials", "stays")),
        "profiles",
    )
    trials, positives = aggregate(
        profiles, [], **sum_measures("trials", "stays")
    ).first()
    if positives in (0, trials):
        return profiles.selectExpr(
            *FEATURE_COLUMNS,
            f"ln({positives + 1}D / {trials - positives + 1}D) AS log_odds",
        )

    encoded = FeatureHasher(
        inputCols=FEATURE_COLUMNS, outputCol="features", numFeatures=1 << 14
    ).transform(profiles)
    examples = encoded.selectExpr(
        "features", "stack(2, 1D, stays, 0D, trials - stays) AS (label, weight)"
    )
    model = LogisticRegression(weightCol="weight", regParam=5 / trials, tol=1e-5).fit(
        examples.filter("weight > 0")
    )
    predicted = model.transform(encoded).select(
        *FEATURE_COLUMNS, vector_to_array("rawPrediction")[1].alias("log_odds")
    )
    return materialize(predicted, "profile-odds")


def _estimate_random_effects(scored: DataFrame, group_column: str) -> DataFrame:
    """Estimate each group's log-odds adjustment with one Newton step under a normal prior.

    The prior variance is the between-group variance in excess of sampling noise.
    """
    group_stats = aggregate(
        scored.filter(f"trials = 1 AND {group_column} IS NOT NULL"),
        [group_column],
        surprise=f"sum(stays - {_PROBABILITY_SQL})",
        information=f"sum({_PROBABILITY_SQL} * (1 - {_PROBABILITY_SQL}))",
    )
    group_stats = materialize(group_stats, "evidence")
    excess_variance_sql = (
        "try_divide(sum(pow(surprise, 2) - information), sum(pow(information, 2)))"
    )
    prior_variance = group_stats.selectExpr(f"greatest({excess_variance_sql}, 0D)")
    return group_stats.withColumn("variance", prior_variance.scalar()).selectExpr(
        group_column, "variance * surprise / (1 + variance * information) AS adjustment"
    )


def evaluate_holdout(predictions: DataFrame) -> dict[str, float | None]:
    """Return the test set's row count, ROC AUC, Brier score, and predicted and observed continuation rates."""
    bins = aggregate(
        extend(
            predictions.filter("role = 'test'"),
            bin=f"floor(p_continua * {_SCORE_BINS})",
        ),
        ["bin"],
        stayed="count_if(continua = 1)",
        left="count_if(continua = 0)",
        predicted="sum(p_continua)",
        error="sum(pow(p_continua - continua, 2))",
    ).collect()
    positives = negatives = 0
    concordant_pairs = 0.0
    for row in sorted(bins):
        concordant_pairs += row.stayed * (negatives + row.left / 2)
        positives = positives + row.stayed
        negatives = negatives + row.left
    row_count = positives + negatives
    return {
        "test_rows": row_count,
        "auc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        "brier": sum(row.error for row in bins) / row_count if row_count else None,
        "predicted_share": (
            sum(row.predicted for row in bins) / row_count if row_count else None
        ),
        "observed_share": positives / row_count if row_count else None,
    }

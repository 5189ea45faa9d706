"""Queries that train models on the input tables and return predictions."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from seatwright.models import continuation, forecast
from seatwright.operators.frames import create_summary_df
from seatwright.plans.network import Network
from seatwright.queries.outputs import get_output_store
from seatwright.sources.tables import Tables

log = logging.getLogger(__name__)


def continuation_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each student's probability of continuing, and publish holdout metrics as the ``quality`` table."""
    tables = Tables.in_folder(spark, data_dir)
    predictions_df = continuation.predict_continuation(
        tables["aluno"], tables["turma"], tables["escola"]
    )
    metrics = continuation.evaluate_holdout(predictions_df)
    log.info("continuation model on held-out students: %s", metrics)
    schema = "test_rows BIGINT, auc DOUBLE, brier DOUBLE, predicted_share DOUBLE, observed_share DOUBLE"
    get_output_store(spark, output, "continuation").publish(
        {"quality": create_summary_df(spark, [metrics.values()], schema)}
    )
    return predictions_df.drop("continua")


def signup_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily sign-ups per region for the December before the planning year."""
    network = Network.open(spark, data_dir)
    tables = network.tables
    year = network.settings.year
    return forecast.forecast_december(
        tables["formulario_inscricao"], tables["escola"], tables["regiao"], year
    )

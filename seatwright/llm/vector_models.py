"""Persistence of codebooks and whitening models, so later jobs can transform new vectors and decode stored codes.

Each model is stored as a single Parquet row at any path Spark can write to. Its size depends on the dimensionality,
not the number of vectors. Serialisation is lossless, so a loaded model gives bit-identical results to the fitted one.
Models fitted on empty input can also be saved. Writing to an existing path fails.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Row, SparkSession
from pyspark.sql.types import StructType

from seatwright.errors import InvalidInput
from seatwright.llm.grid import Grid
from seatwright.llm.vector_codes import Codebooks
from seatwright.llm.whitening import Mean, Whitening
from seatwright.operators.frames import create_summary_df

_GRID_SCHEMA = "grid struct<dimensions: long, scale: long, offset: long>"
_CODEBOOKS_SCHEMA = f"{_GRID_SCHEMA}, shape array<long>, entries array<long>"
_WHITENING_SCHEMA = (
    f"{_GRID_SCHEMA}, rows long, whole array<long>, remainder array<long>, "
    "components array<double>, variances array<double>, explained array<double>"
)


def save_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    row = [
        codebooks.grid._asdict(),
        list(codebooks.entries.shape),
        codebooks.entries.ravel(),
    ]
    create_summary_df(spark, [row], _CODEBOOKS_SCHEMA).write.parquet(path)


def load_codebooks(spark: SparkSession, path: str) -> Codebooks:
    row = _read_single_row(spark, path, _CODEBOOKS_SCHEMA, "set of codebooks")
    return Codebooks(
        Grid(*row.grid), np.array(row.entries, np.int64).reshape(row.shape)
    )


def save_whitening(spark: SparkSession, model: Whitening, path: str) -> None:
    row = [
        model.grid._asdict(),
        *model.mean,
        model.components.ravel(order="F"),
        model.variances,
        model.explained,
    ]
    create_summary_df(spark, [row], _WHITENING_SCHEMA).write.parquet(path)


def load_whitening(spark: SparkSession, path: str) -> Whitening:
    row = _read_single_row(spark, path, _WHITENING_SCHEMA, "whitening")
    mean = Mean(
        row.rows, np.array(row.whole, np.int64), np.array(row.remainder, np.int64)
    )
    components = np.array(row.components).reshape(
        row.grid.dimensions, len(row.variances), order="F"
    )
    return Whitening(
        Grid(*row.grid),
        mean,
        components,
        np.array(row.variances),
        np.array(row.explained),
    )


def _read_single_row(
    spark: SparkSession, path: str, schema: str, model_type: str
) -> Row:
    df = spark.read.parquet(path)
    rows = df.take(2) if df.columns == StructType.fromDDL(schema).names else []
    if len(rows) != 1:
        raise InvalidInput(f"{path} does not hold one {model_type}")
    return rows[0]

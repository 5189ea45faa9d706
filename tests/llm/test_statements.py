"""Tests that Spark queries with a SQL equivalent match the results of that SQL in DuckDB."""

import duckdb
import pytest

from seatwright.llm import queries, statements


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (queries.embedding_duplicates, statements.EMBEDDING_DUPLICATES_SQL),
        (queries.url_verdicts, statements.URL_VERDICTS_SQL),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
    ],
    ids=["passages", "embeddings", "urls", "contamination"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    input_dir = data_dir("sf0.001")
    connection = duckdb.connect()
    for table in ("documents", "embeddings", "pages", "benchmark"):
        connection.execute(f"CREATE VIEW {table} AS FROM '{input_dir}/{table}.parquet'")
    expected = connection.sql(statement).to_arrow_table()
    actual = query(spark, input_dir).toArrow()
    sort_key = expected.column_names[0]
    assert actual.column_names == expected.column_names
    assert (
        actual.sort_by(sort_key).to_pylist() == expected.sort_by(sort_key).to_pylist()
    )

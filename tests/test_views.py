"""Tests that catalog views always expose a single release and scan no more rows than the underlying table."""

from uuid import uuid4

import pytest

from seatwright import ReleaseStore
from tests.laws import collect_sorted_tuples


def make_tables(spark, run_id, *extra_exprs):
    roster_df = spark.range(3, numPartitions=1).selectExpr(
        "id", f"{run_id} AS run", "'x' AS `a note`", *extra_exprs
    )
    return {"roster": roster_df, "seats": roster_df.drop("a note")}


@pytest.fixture
def followed(spark, tmp_path):
    session = spark.newSession()
    database = f"views_{uuid4().hex}"
    store = ReleaseStore(session, str(tmp_path / "out"))
    session.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path / 'catalog'}'")
    store.follow_in(database)
    store.publish(make_tables(session, 1))
    return store, database


def test_reads_are_consistent_before_and_after_each_catalog_statement(
    spark, followed, monkeypatch
):
    (store, database), observed_runs = followed, []
    join_query = f"SELECT r.run, s.run AS seated_in FROM {database}.roster r JOIN {database}.seats s USING (id) WHERE id = 0"
    original_sql = store.spark.sql

    def sql_spy(statement):
        observed_runs.extend(collect_sorted_tuples(spark.sql(join_query)))
        original_sql(statement)
        observed_runs.extend(collect_sorted_tuples(spark.sql(join_query)))

    monkeypatch.setattr(store.spark, "sql", sql_spy)
    store.publish(
        make_tables(store.spark, 2, "true AS late") | {"notes": store.spark.range(0)}
    )
    assert observed_runs == [(1, 1), (2, 2), (2, 2), (2, 2)]
    assert spark.table(f"{database}.roster").columns == ["id", "run", "a note", "late"]
    assert spark.table(f"{database}.notes").isEmpty()


def test_view_scans_single_table_with_predicate_pushdown_and_column_pruning(
    spark, followed, capsys
):
    spark.sql(f"SELECT run FROM {followed[1]}.roster WHERE id = 2").explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count("ReadSchema") == 1 and "Union" not in plan
    assert "EqualTo(id,2)" in plan and "ReadSchema: struct<id:bigint,run:int>" in plan

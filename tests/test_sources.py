"""Tests for reading inputs from each supported source and safely overwriting or upserting stored tables."""

import random
import sqlite3
import tempfile
from contextlib import closing
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seatwright import ReleaseStore, SchemaMismatch, Tables
from seatwright.operators.frames import create_summary_df
from seatwright.queries import inputs
from seatwright.session import run_concurrently
from seatwright.sources.exports import ingest_export, write_export
from seatwright.sources.schemas import SCHEMAS
from seatwright.sources.scratch import materialize, scratch_scope
from seatwright.sources.sqlite import sqlite_tables
from seatwright.streaming.changelog import TOMBSTONE_COLUMN, ChangeLog, KeyedTable
from tests import networks
from tests.laws import collect_sorted_tuples

FORMS_TABLE = "formulario_inscricao"


def test_schema_mismatch_reports_table_and_column(spark, tmp_path):
    input_dir = networks.write(tmp_path, networks.make_two_school_network())
    pq.write_table(
        pa.table({"turma_id": [1], "escola_id": ["one"]}), tmp_path / "turma.parquet"
    )
    with pytest.raises(
        SchemaMismatch,
        match="turma.escola_id is string, expected bigint; turma.serie_id is missing",
    ):
        inputs.scan_inputs(spark, input_dir)


def test_empty_tables_are_still_reported(spark, tmp_path):
    input_dir = networks.write(tmp_path, {})
    assert [
        row[2:] for row in collect_sorted_tuples(inputs.scan_inputs(spark, input_dir))
    ] == [(0, 0, 0)] * 35
    assert [
        row[2:]
        for row in collect_sorted_tuples(inputs.reference_integrity(spark, input_dir))
    ] == [(0, 0, 0, 0)] * 6


def test_reads_orc_and_catalog_tables(spark, tmp_path):
    classes_df = networks.to_dataframe(spark, "turma", [(1, 2, None)])
    classes_df.write.orc(str(tmp_path / "turma.orc"))
    classes_df.selectExpr("'extra' AS note", "*").createOrReplaceGlobalTempView("turma")
    for tables in (
        Tables.in_folder(spark, str(tmp_path), "orc"),
        Tables.in_catalog(spark, "global_temp"),
    ):
        tables.check_schemas("turma")
        assert collect_sorted_tuples(tables["turma"]) == [(1, 2, None)]


def test_sqlite_tables_are_read_in_parallel(spark, tmp_path):
    class_rows = [(7 * n, n % 9 or None, 3) for n in range(30_000)]
    with closing(sqlite3.connect(tmp_path / "network.db")) as connection, connection:
        connection.executescript(
            """CREATE TABLE turma (turma_id INTEGER PRIMARY KEY, escola_id REAL, serie_id INTEGER);
               CREATE TABLE parametro (chave TEXT, valor INTEGER);
               CREATE TABLE regiao (regiao_id INTEGER, nome TEXT);
               CREATE TABLE escola (escola_id INTEGER);
               INSERT INTO parametro VALUES ('custo_aluno', 30);"""
        )
        connection.executemany("INSERT INTO turma VALUES (?, ?, ?)", class_rows)
    tables = sqlite_tables(spark, str(tmp_path / "network.db"))
    assert collect_sorted_tuples(tables["turma"]) == class_rows
    assert collect_sorted_tuples(tables["parametro"]) == [("custo_aluno", "30")]
    assert collect_sorted_tuples(tables["regiao"]) == []
    with pytest.raises(SchemaMismatch, match="escola.regiao_id is missing"):
        tables.check_schemas("turma", "escola")


def test_export_round_trip_preserves_values(spark, tmp_path):
    # Synthetic edge cases for CSV quoting, escaping, encoding and null handling.
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        '\\"',
        "\t",
        " ",
        "é",
        "e\u0301",
        "😀",
        "007",
        "null",
        "\\N",
        "#",
        "\ufeff",
    ]
    rng = random.Random(5)
    texts = [
        None,
        "",
        *fragments,
        *("".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(600)),
        "x" * 20_000,
    ]
    form_rows = [
        (n, text, text, None, -n, 2**62, *rng.choices(texts, k=5), text)
        for n, text in enumerate(texts)
    ]
    write_export(
        networks.to_dataframe(spark, FORMS_TABLE, form_rows), str(tmp_path / "export")
    )
    store = ReleaseStore(spark, str(tmp_path / "table"))
    for _ in range(2):
        assert (
            collect_sorted_tuples(
                ingest_export(str(tmp_path / "export"), FORMS_TABLE, store)
            )
            == form_rows
        )


CSV_HEADER = ",".join(SCHEMAS[FORMS_TABLE].names)


@pytest.mark.parametrize(
    "corrupted",
    # Intentionally malformed: non-numeric ID, too few fields, too many fields, unescaped quote, reordered columns.
    [
        f"{CSV_HEADER}\nx,,,,,,,,,,,\n",
        f"{CSV_HEADER}\n2,Bia\n",
        f"{CSV_HEADER}\n2,,,,,,,,,,,,extra\n",
        f'{CSV_HEADER}\n2,"Bi"a",,,,,,,,,,\n',
        f"{CSV_HEADER.replace('nome,cpf', 'cpf,nome')}\n2,,,,,,,,,,,\n",
    ],
    ids=["type", "short", "long", "quote", "header"],
)
def test_malformed_export_raises_and_leaves_table_unchanged(spark, tmp_path, corrupted):
    store = ReleaseStore(spark, str(tmp_path / "table"))
    (tmp_path / "good.csv").write_text(f"{CSV_HEADER}\n1,Ana,,,,,,,,,,\n")
    (tmp_path / "bad.csv").write_text(corrupted)
    ingest_export(str(tmp_path / "good.csv"), FORMS_TABLE, store)
    with pytest.raises(Exception, match="bad.csv"):
        ingest_export(str(tmp_path / "bad.csv"), FORMS_TABLE, store)
    assert collect_sorted_tuples(store.current().read(FORMS_TABLE), "id", "nome") == [
        (1, "Ana")
    ]


def test_publish_is_atomic_across_tables(spark, tmp_path):
    store = ReleaseStore(spark, str(tmp_path))
    assert store.current() is None
    first_release = store.publish({"a": spark.range(3), "b": spark.range(2)})
    with pytest.raises(Exception, match="disk full"):
        store.publish(
            {
                "a": spark.range(9),
                "b": spark.range(1).selectExpr(
                    "IF(id = 0, raise_error('disk full'), id) AS id"
                ),
            }
        )
    assert store.current() == first_release
    store.publish({"a": spark.range(0), "b": spark.range(1)})
    assert [store.current().read(table).count() for table in "ab"] == [0, 1]
    assert [release.number for release in store.history()] == [2, 1]


def test_change_log_upserts_and_deletes_match_dict_semantics(spark, tmp_path):
    tables = {"t": KeyedTable("key BIGINT, value BIGINT", ["key"], found_by=["key"])}
    writer, reader = (
        ChangeLog(spark, str(tmp_path), tables, compact_after=2) for _ in range(2)
    )
    rng, expected = random.Random(2), {}
    assert writer.read("t").count() == 0
    for batch_id in range(8):
        changes = [
            (key, batch_id, rng.random() < 0.3)
            for key in rng.sample([None, *range(7)], 5)
        ]
        writer.upsert(
            batch_id,
            {
                "t": create_summary_df(
                    spark,
                    changes,
                    f"key BIGINT, value BIGINT, {TOMBSTONE_COLUMN} BOOLEAN",
                )
            },
        )
        writer.upsert(
            batch_id,
            {"t": create_summary_df(spark, [(99, 99)], "key BIGINT, value BIGINT")},
        )
        expected.update(
            {key: None if is_deleted else value for key, value, is_deleted in changes}
        )
        assert set(collect_sorted_tuples(reader.read("t"))) == {
            row for row in expected.items() if row[1] is not None
        }
    matched_df = writer.read(
        "t", matching=create_summary_df(spark, [(None,), (1,), (2,)], "key BIGINT")
    )
    assert collect_sorted_tuples(matched_df) == [
        (key, expected[key]) for key in (None, 1, 2) if expected.get(key) is not None
    ]


def test_scratch_tables_use_shared_dir_and_only_scoped_tables_are_deleted(spark):
    def write_scratch_file() -> Path:
        (file_uri,) = materialize(spark.range(1, numPartitions=1), "probe").inputFiles()
        return Path(urlparse(file_uri).path)

    unscoped_path = write_scratch_file()
    with scratch_scope(spark):
        (scoped_path,) = run_concurrently(spark, write_scratch_file)
        assert scoped_path.exists()
    assert unscoped_path.exists() and not scoped_path.exists()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()
    assert unscoped_path.is_relative_to(urlparse(shared_dir).path)

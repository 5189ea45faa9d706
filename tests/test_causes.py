"""Each status change between releases is attributed to what changed in the student's cell."""

from seatwright import ReleaseStore
from seatwright.cli import OK, main
from seatwright.operators.frames import create_summary_df
from tests.laws import collect_sorted_tuples

ROSTER_SCHEMA = "cod STRING, id BIGINT, cpf STRING, escola_id BIGINT, serie_id BIGINT, signup_rank BIGINT"


def publish(store, enrolled, applicants, seated_ids, classes):
    """Publish a single-grade release from id-to-school mappings. Lower ids signed up earlier; each class has two seats."""
    roster_dfs = [
        create_summary_df(
            store.spark,
            [
                (f"{prefix}{n}", n, None, school, 1, 100 - n)
                for n, school in school_by_id.items()
            ],
            ROSTER_SCHEMA,
        )
        for prefix, school_by_id in (("e", enrolled), ("a", applicants))
    ]
    class_rows = [(school, 1, 2) for school in classes]
    tables = {
        "base_matriculados": roster_dfs[0],
        "base_formulario": roster_dfs[1],
        "sol_alunos": roster_dfs[0],
        "sol_priorizacao_formulario": create_summary_df(
            store.spark, [(n,) for n in seated_ids], "id BIGINT"
        ),
        "sol_turmas": create_summary_df(
            store.spark,
            class_rows,
            "escola_id BIGINT, serie_id BIGINT, qtd_max_alunos BIGINT",
        ),
    }
    store.publish({name: df.coalesce(1) for name, df in tables.items()})


def test_each_cause_matches_hand_computed_result(spark, tmp_path):
    store = ReleaseStore(spark, str(tmp_path / "plans"))
    common_applicants = {11: 1, 12: 1, 13: 1, 21: 2, 22: 2, 32: 3, 33: 3, 41: 4, 42: 4}
    publish(
        store,
        {},
        common_applicants | {31: 3, 51: 5},
        [11, 12, 21, 22, 31, 32, 41, 42, 51],
        classes=[1, 2, 3, 4, 5],
    )
    publish(
        store,
        {1: 2},
        common_applicants | {51: 6},
        [11, 12, 13, 21, 32, 33, 41],
        classes=[1, 1, 2, 3, 4],
    )

    assert (
        main(
            ["changes", store.location, "--causes", "--save", str(tmp_path / "causes")],
            spark,
        )
        == OK
    )
    columns = [
        "cod",
        "status_after",
        "place_before",
        "place_after",
        "capacity_change",
        "enrolled_change",
        "cause",
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "causes")), *columns
    ) == [
        ("a13", "seated", 3, 3, 2, 0, "capacity"),
        ("a22", "waiting", 2, 2, 0, 1, "continuing_students"),
        ("a31", "absent", 1, None, 0, 0, "left"),
        ("a33", "seated", 3, 2, 0, 0, "queue"),
        ("a42", "waiting", 2, 2, 0, 0, "funding"),
        ("a51", "waiting", 1, 1, 0, 0, "other_cell"),
        ("e1", "seated", None, None, 0, 1, "joined"),
    ]

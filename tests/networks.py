"""Small school network datasets for the tests. All names, CPFs and addresses are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from seatwright.sources.schemas import SCHEMAS

DEFAULT_SETTINGS = {
    "ano_planejamento": 2021,
    "otimiza_dentro_do_ano": 0,
    "possibilita_abertura_novas_turmas": 1,
    "qtd_max_alunos": 4,
    "qtd_professores_acd": 1,
    "qtd_professores_pedagogico": 1,
    "custo_aluno": 10,
    "custo_professor": 50,
    "limite_custo": 1000,
}


def to_arrow_table(table: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts, or from tuples of the leading columns. Omitted columns are null."""
    schema = to_arrow_schema(SCHEMAS[table])
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def to_dataframe(spark: SparkSession, table: str, rows: list) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows), SCHEMAS[table])


def write(folder: Path, tables: dict[str, list]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            to_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def read(folder: str) -> dict[str, list]:
    return {
        table: pq.read_table(Path(folder, f"{table}.parquet")).to_pylist()
        for table in SCHEMAS
    }


def make_parameter_rows(**changes: int | str) -> list[tuple]:
    return [(key, str(value)) for key, value in {**DEFAULT_SETTINGS, **changes}.items()]


def make_two_school_network(**settings: int | str) -> dict[str, list]:
    """Build a network small enough to plan by hand: seven continuing students and seven applicants in three cells."""
    return {
        "parametro": make_parameter_rows(**settings),
        "regiao": [(1, "Norte"), (2, "Sul")],
        "escola": [(1, 1), (2, 2)],
        "serie": [(1, "9 EF", 1), (2, "1 EM", 1), (3, "2 EM", 1), (4, "3 EM", 0)],
        "turma": [(10, 1, 1), (11, 1, 2), (12, 1, 2), (13, 2, 3)],
        "aluno": [
            (1, "Ana", "c01", 10, 0, 1),
            (2, "Bia", "c02", 10, 0, 1),
            (3, "Caio", "c03", 10, 0, 1),
            (4, "Davi", "c04", 11, 1, 1),
            (5, "Eva", "c05", 11, 1, 1),
            (6, "Fabi", "c06", 11, 0, 1),
            (7, "Gil", "c07", 12, 0, 1),
            (8, "leaves", "c08", 12, 0, 0),
            (9, "outgrows the school", "c09", 13, 0, 1),
            (10, "Ana again", "c01", 10, 0, 1),
            (11, "in an unknown class", "c11", 99, 0, 1),
        ],
        "formulario_inscricao": [
            (1, "Hugo", "f01", 1, 1, 2020, "01/02/2020 09:00:00"),
            (2, "Iara", "f02", 1, 2, 2021, "02/01/2020 09:00:00"),
            (3, "Joel", "f03", 1, 2, 2020, "15/03/2020 10:00:00"),
            (4, "Lia", "f04", 1, 3, 2021, "15/03/2020 10:00:00"),
            (5, "Malu", "f05", 1, 3, 2021, "20/05/2020 08:30:00"),
            (6, "Nina", "f06", 2, 1, 2021, "10/02/2020 12:00:00"),
            (7, "Otto", "f07", 2, 1, 2021, "01/04/2020 12:00:00"),
            (8, "too old", "f08", 2, 3, 2020, "05/01/2020 08:00:00"),
            (9, "Hugo again", "f01", 1, 1, 2020, "03/02/2020 09:00:00"),
        ],
    }


def make_draft_network(
    enrolled=(), applicants=(), without=(), **settings
) -> dict[str, list]:
    """Build the two-school network with its optimal plan as the draft, optionally adding or removing seats."""
    seats = [(1, 1), (2, 1), (3, 1), (4, 2), (5, 2), (6, 5), (7, 5)]
    return {
        **make_two_school_network(**settings),
        "rascunho_turma": [
            (1, "A", 1, 2, 1),
            (2, "B", 1, 2, 1),
            (5, "C", 1, 3, 1),
            (6, "D", 1, 3, 0),
            (7, "E", 2, 1, 1),
        ],
        "rascunho_aluno": [
            *(seat for seat in seats if seat[0] not in without),
            *enrolled,
        ],
        "rascunho_formulario": [
            (2, 1),
            (1, 2),
            (3, 5),
            (4, 5),
            (6, 7),
            (7, 7),
            *applicants,
        ],
    }


def make_random_network(
    seed: int, schools: int, classes: int, forms: int, times: int, **settings: int
) -> dict[str, list]:
    """Generate a clean, feasible network. Few distinct sign-up ``times`` produce many tied plans."""
    rng = random.Random(seed)
    class_size = settings.get("qtd_max_alunos", DEFAULT_SETTINGS["qtd_max_alunos"])
    class_rows = [
        (class_id, rng.randint(1, schools), rng.randint(1, 2))
        for class_id in range(classes)
    ]
    student_class_ids = [
        class_id
        for class_id, _, _ in class_rows
        for _ in range(rng.randint(1, class_size))
    ]
    return {
        "parametro": make_parameter_rows(**{"limite_custo": 10**12, **settings}),
        "serie": [(1, "first", 1), (2, "second", 1)],
        "turma": class_rows,
        "aluno": [
            (n, None, f"c{n}", class_id, 1, 1)
            for n, class_id in enumerate(student_class_ids)
        ],
        "formulario_inscricao": [
            (
                n,
                None,
                f"f{n}",
                rng.randint(1, schools),
                rng.randint(1, 2),
                2021,
                f"1/1/{rng.randint(1, times):04d}",
            )
            for n in range(forms)
        ],
    }


def make_skewed_network() -> dict[str, list]:
    """Generate dirty, skewed data: one hot cell, CPF, sign-up time and draft class each hold a third of the rows."""
    rng = random.Random(7)

    def add_noise(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.06 else value

    def add_skew(hot_key, value):
        return hot_key if rng.random() < 1 / 3 else value

    def make_school_id():
        return add_noise(rng.randint(1, 6), None, 404, 9_000_000_001, -3)

    def make_cpf():
        digits = f"{rng.randint(1, 1500):011d}"
        raw_cpf = add_noise(
            digits,
            f"{digits[:9]}-{digits[9:]}",
            digits.lstrip("0"),
            f"{digits} ",
            "",
            "0" * 11,
            "1" * 12,
        )
        return add_skew(None, raw_cpf)

    def make_contact_fields():
        email = add_skew(
            "none@example.test",
            add_noise(
                f"p{rng.randint(1, 900)}@example.test", None, " P7@Example.test", "x"
            ),
        )
        origin_school = add_noise(
            f"School {rng.randint(1, 14)}",
            None,
            "",
            " \t",
            "SCHOOL\r\n 3 ",
            "Colégio",
            "Cole\u0301gio",
        )
        return email, None, None, None, origin_school

    def make_signup_time():
        valid_time = f"{rng.randint(1, 28)}/{rng.randint(1, 12)}/2020 {rng.randint(0, 23)}:00:{rng.randint(10, 59)}"
        edge_cases = (
            None,
            "",
            "soon",
            "31/02/2020",
            "1/1/0001",
            "9999-12-31T23:59:59",
            " 2020-03-08 02:30 ",
            "31/12/1969 23:59",
        )
        return add_skew("04/11/2020 08:00:00", add_noise(valid_time, *edge_cases))

    class_rows = [
        (
            100 + n,
            *add_skew((1, 2), (make_school_id(), add_noise(rng.randint(1, 4), None))),
        )
        for n in range(70)
    ]
    class_rows += [
        (500 + 10 * n + grade, school_id, grade)
        for n, school_id in enumerate([*range(1, 7), 404, 9_000_000_001, -3])
        for grade in (1, 2, 3, 4)
    ]
    student_class_ids = [
        class_id for class_id, _, _ in class_rows[:70] for _ in range(rng.randint(0, 7))
    ]
    student_rows = [
        (
            3 * n,
            "Student",
            make_cpf(),
            add_noise(class_id, None, 1),
            add_noise(rng.choice([0, 0, 1]), None, 2),
            add_noise(1, 0, 2, None),
            *make_contact_fields(),
        )
        for n, class_id in enumerate(student_class_ids)
    ]
    form_rows = [
        (
            2**33 + n,
            "Applicant",
            make_cpf(),
            *add_skew(
                (1, 3), (make_school_id(), add_noise(rng.randint(0, 5), None, 99))
            ),
            add_noise(2021, 2020, None, 25, -(2**63)),
            make_signup_time(),
            *make_contact_fields(),
        )
        for n in range(900)
    ]
    draft_class_rows = [
        (
            n,
            "Draft",
            *add_skew((1, 3), (make_school_id(), rng.randint(1, 4))),
            add_noise(1, 0, None),
        )
        for n in range(1, 90)
    ]

    def make_seat_rows(people: list) -> list[tuple]:
        seat_rows = [
            (
                add_noise(rng.choice(people)[0], None, -1),
                add_skew(0, add_noise(rng.randint(1, 89), None, 999)),
            )
            for _ in people
        ]
        return seat_rows + seat_rows[:20]

    tables = {
        "parametro": make_parameter_rows(qtd_max_alunos=" +007 ", limite_custo=10**9),
        "regiao": [(1, "Norte"), (2, None), (3, "Sul")],
        "escola": [
            (1, 1),
            (2, 1),
            (3, 2),
            (4, None),
            (5, 77),
            (6, 1),
            (9_000_000_001, 1),
        ],
        "serie": [
            (0, "🌱 nursery", 1),
            (1, "Única", 1),
            (2, None, 1),
            (3, "third", 1),
            (4, "", 1),
            (5, "fifth", None),
        ],
        "turma": class_rows,
        "aluno": student_rows,
        "formulario_inscricao": form_rows,
        "rascunho_turma": [(0, "Crowded", 1, 3, 1), *draft_class_rows],
        "rascunho_aluno": make_seat_rows(student_rows),
        "rascunho_formulario": make_seat_rows(form_rows),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables

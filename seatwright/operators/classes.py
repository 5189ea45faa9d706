"""Compute demand per school and grade, and generate the candidate classes that may be opened to meet it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatwright.functions.scoring import ceil_div
from seatwright.operators.frames import aggregate, extend, union_by_name, sum_measures
from seatwright.operators.joins import lookup, salted_lookup_join
from seatwright.operators.sequences import (
    SizeEstimate,
    repeat_rows,
    with_running_totals,
)
from seatwright.settings import Settings
from seatwright.sources.schemas import CELL_KEY

# Class name suffixes for rooms 1 to 4; later rooms get a null name.
ROOM_LETTERS = "ABCD"
ROOMS_IN_NEW_CELL = 2
STAFFING_COLUMNS = [
    "qtd_max_alunos",
    "qtd_professores_acd",
    "qtd_professores_pedagogico",
]
COUNT_COLUMNS = ("enrolled", "applicants", "existing_classes")


def count_by_cell(
    enrolled: DataFrame | None, applicants: DataFrame, classes: DataFrame
) -> DataFrame:
    """Count enrolled students (if given), applicants and existing classes per cell, in one shuffle of partial sums."""
    valid_classes = classes.filter("escola_id IS NOT NULL AND serie_id IS NOT NULL")
    inputs = {
        name: df
        for name, df in zip(COUNT_COLUMNS, (enrolled, applicants, valid_classes))
        if df is not None
    }
    combined = union_by_name(
        *(df.selectExpr(*CELL_KEY, f"1L AS {name}") for name, df in inputs.items())
    )
    return aggregate(combined, CELL_KEY, **sum_measures(*inputs))


def with_demand(cells: DataFrame, settings: Settings) -> DataFrame:
    """Add ``demanda``: all enrolled students, plus applicants in grades where the network may expand."""
    return extend(
        cells,
        demanda=f"enrolled + IF(serie_id <= {settings.highest_expanding_grade}, applicants, 0)",
    )


def build_demand_report(cells: DataFrame) -> DataFrame:
    """Return the cells with positive demand, reporting only the applicants that count towards it."""
    return cells.filter("demanda > 0").selectExpr(
        *CELL_KEY, "enrolled", "demanda - enrolled AS applicants", "demanda"
    )


def with_candidates(cells: DataFrame) -> DataFrame:
    """Add the ``candidates`` count. Each existing class gets enough rooms (``salas``) for the cell's entire demand."""
    rooms_sql = f"""CASE WHEN demanda = 0 THEN 0L
                     WHEN existing_classes = 0 THEN {ROOMS_IN_NEW_CELL}L
                     ELSE demanda DIV class_size + 1 END"""
    return extend(
        cells,
        salas=rooms_sql,
        candidates=f"({rooms_sql}) * greatest(existing_classes, 1)",
    )


def compute_capacity_gap(cells: DataFrame, class_size: int) -> DataFrame:
    """Compare each cell's demand with the capacity of its existing classes."""
    seats_sql = f"existing_classes * {class_size}L"
    shortfall_sql = f"greatest(demanda - {seats_sql}, 0)"
    return cells.filter("demanda > 0 OR existing_classes > 0").selectExpr(
        *CELL_KEY,
        "demanda",
        f"{seats_sql} AS seats",
        f"{shortfall_sql} AS shortfall",
        f"greatest({seats_sql} - demanda, 0) AS surplus",
        f"{ceil_div(shortfall_sql, class_size)} AS extra_classes",
    )


def compute_existing_capacity(
    classes: DataFrame, students: DataFrame, class_size: int
) -> DataFrame:
    """Return each existing class with its counts of raw enrolment records, continuing students and repeating students."""
    counts = aggregate(
        students,
        ["turma_id"],
        records="count(*)",
        staying="count_if(continua = 1)",
        repeating="count_if(continua = 1 AND reprova = 1)",
    )
    return classes.join(counts, "turma_id", "left").selectExpr(
        "turma_id",
        *CELL_KEY,
        f"{class_size}L AS capacidade",
        *(
            f"coalesce({column}, 0) AS {column}"
            for column in ("records", "staying", "repeating")
        ),
        f"{class_size}L - coalesce(records, 0) AS free_seats",
    )


def with_candidate_id_offsets(
    cells: DataFrame, cell_count: int | None = None
) -> DataFrame:
    """Add the offset ``ids_before``. Candidates are numbered in cell order, so slot *s* has the id ``ids_before + s``."""
    size_estimate = None if cell_count is None else SizeEstimate(cell_count, cell_count)
    numbered = with_running_totals(
        cells, [], CELL_KEY, {"last_id": "candidates"}, size_estimate
    )
    return numbered.selectExpr(
        "* EXCEPT (last_id)", "last_id - candidates AS ids_before"
    )


def explode_candidate_slots(cells: DataFrame) -> DataFrame:
    """Return one row per candidate class, with its ``slot`` within the cell and its ``turma_id``."""
    return extend(
        repeat_rows(cells, CELL_KEY, "candidates", "slot"), turma_id="ids_before + slot"
    )


def with_region(
    df: DataFrame,
    schools: DataFrame,
    spread_by: str = "id",
    counted_by: DataFrame | None = None,
) -> DataFrame:
    """Add the school's ``regiao_id``, which is null if the school is unknown or has no region."""
    return lookup(
        df, schools, ["escola_id"], spread_by=spread_by, counted_by=counted_by
    )


def with_name_stem(
    df: DataFrame, regions: DataFrame, grades: DataFrame, spread_by: str
) -> DataFrame:
    """Add ``stem``, the class name prefix built from the region name and grade initial, or null if either is missing."""
    enriched = salted_lookup_join(
        df, regions.selectExpr("regiao_id", "nome AS region"), ["regiao_id"], spread_by
    )
    enriched = salted_lookup_join(
        enriched,
        grades.selectExpr("serie_id", "nome AS grade"),
        ["serie_id"],
        spread_by,
    )
    return extend(enriched, stem="concat(region, '_', left(grade, 1))")


def _class_name_sql(room_sql: str) -> str:
    when_clauses = " ".join(
        f"WHEN {number} THEN '{letter}'"
        for number, letter in enumerate(ROOM_LETTERS, start=1)
    )
    return f"concat(stem, CASE {room_sql} {when_clauses} END)"


def count_class_names(cells: DataFrame) -> DataFrame:
    """Count each cell's candidates by ``nome``, with one row per lettered room and one for all later rooms."""
    num_letters = len(ROOM_LETTERS)
    rooms = extend(
        cells.filter("salas > 0"),
        room=f"explode(sequence(1L, least(salas, {num_letters + 1})))",
    )
    class_count_sql = (
        f"candidates DIV salas * IF(room > {num_letters}, salas - {num_letters}, 1)"
    )
    return rooms.selectExpr(
        *CELL_KEY, f"{_class_name_sql('room')} AS nome", f"{class_count_sql} AS classes"
    )


def with_class_attributes(slots: DataFrame, settings: Settings) -> DataFrame:
    """Add the class name, the staffing columns and a null ``aprova`` flag that staff fill in later."""
    return extend(
        slots,
        nome=_class_name_sql("(slot - 1) % salas + 1"),
        aprova="CAST(NULL AS INT)",
        **{key: f"{settings[key]}L" for key in STAFFING_COLUMNS},
    )

"""Assign students to classes from each cell's admission count, and aggregate the resulting totals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatwright.operators.frames import aggregate, extend, union_by_name, sum_measures
from seatwright.operators.options import join_queue_to_cells
from seatwright.operators.packing import FREE_SEAT, with_slot
from seatwright.settings import Settings
from seatwright.sources.schemas import BLOCK_KEY, CELL_KEY

_CLASS_EXPRS = [*CELL_KEY, "salas", "slot", "ids_before + slot AS turma_id"]


def seat_enrolled(enrolled_df: DataFrame, placed_blocks_df: DataFrame) -> DataFrame:
    """Assign each enrolled student to their block's class. A block fits in one class, so the join key is not skewed."""
    classes_df = placed_blocks_df.selectExpr(*BLOCK_KEY, "salas", "ids_before", "slot")
    return enrolled_df.join(classes_df, BLOCK_KEY).selectExpr(
        "id", "cluster", *_CLASS_EXPRS
    )


def seat_applicants(queue_df: DataFrame, planned_cells_df: DataFrame) -> DataFrame:
    """Assign admitted applicants to free seats in queue order, starting from each cell's first class."""
    runs_df = planned_cells_df.selectExpr(
        *CELL_KEY, "applicants", "admitted", "salas", "ids_before", "inline(runs)"
    )
    joined_df = join_queue_to_cells(
        queue_df, runs_df.filter(f"item_size = {FREE_SEAT}")
    )
    seated_df = with_slot(
        joined_df.filter("queue_place <= admitted"), FREE_SEAT, "queue_place"
    )
    return seated_df.selectExpr("id", "has_cpf", *_CLASS_EXPRS)


def head_counts(
    placed_blocks_df: DataFrame, applicant_seats_df: DataFrame
) -> DataFrame:
    """Return student counts for each non-empty class. ``qtd_alunos`` counts only students who have a ``cpf``."""
    occupancy_df = union_by_name(
        placed_blocks_df.selectExpr(*_CLASS_EXPRS, "size", "with_cpf"),
        extend(applicant_seats_df, size="1L", with_cpf="BIGINT(has_cpf)"),
    )
    return aggregate(
        occupancy_df,
        ["turma_id", *CELL_KEY, "salas", "slot"],
        seats="sum(size)",
        qtd_alunos="sum(with_cpf)",
    )


def compute_kpis(choices_df: DataFrame, settings: Settings) -> DataFrame:
    """Return a single row of totals: students seated, classes opened, empty seats and costs."""
    totals_df = aggregate(
        choices_df, [], **sum_measures("enrolled", "admitted", "classes", "cost")
    )
    return extend(totals_df, students="enrolled + admitted").selectExpr(
        "enrolled AS qtd_alunos_matriculados",
        "admitted AS qtd_alunos_formulario",
        "students AS qtd_alunos",
        "classes AS qtd_turmas_abertas",
        f"classes * {settings.class_size}L - students AS qtd_vagas_remanescentes",
        f"students * {settings.student_cost}L AS custo_alunos",
        f"classes * {settings.class_cost}L AS custo_professores",
        "cost AS custo_total",
    )

"""Plan reports: waiting list, regional totals, staffing changes and enrolment projections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwright.functions.scoring import ceil_div
from seatwright.operators.classes import with_region
from seatwright.operators.frames import aggregate, extend, union_by_name, sum_measures
from seatwright.operators.joins import lookup
from seatwright.operators.options import join_queue_to_cells
from seatwright.settings import Settings
from seatwright.sources.schemas import CELL_KEY


def build_waiting_list(queue: DataFrame, choices: DataFrame) -> DataFrame:
    """Return the applicants not admitted, with their waiting list position and the first constraint excluding them."""
    return (
        join_queue_to_cells(
            queue,
            choices.selectExpr(*CELL_KEY, "applicants", "room", "wanted", "admitted"),
        )
        .filter("queue_place > admitted")
        .selectExpr(
            "id",
            *CELL_KEY,
            "data_inscricao",
            "queue_place",
            "queue_place - admitted AS waiting_place",
            """CASE WHEN queue_place > room THEN 'no_room'
                    WHEN queue_place > wanted THEN 'class_too_empty'
                    ELSE 'budget' END AS reason""",
        )
    )


def compute_regional_totals(
    choices: DataFrame, schools: DataFrame, class_size: int
) -> DataFrame:
    """Roll up admissions, occupancy and cost by region and grade, by region, and overall."""
    measures = ("enrolled", "applicants", "admitted", "classes", "cost")
    level_sql = "CASE grouping_id() WHEN 0 THEN 'region_grade' WHEN 1 THEN 'region' ELSE 'total' END AS level"
    return (
        with_region(choices, schools, spread_by="serie_id")
        .rollup("regiao_id", "serie_id")
        .agg(
            F.expr(level_sql), *(F.expr(f"sum({name}) AS {name}") for name in measures)
        )
        .selectExpr(
            "level",
            "regiao_id",
            "serie_id",
            *measures,
            "try_divide(admitted, applicants) AS admission_rate",
            f"try_divide(enrolled + admitted, classes * {class_size}L) AS occupancy",
        )
    )


def compute_staffing_changes(
    choices: DataFrame, classes: DataFrame, settings: Settings
) -> DataFrame:
    """Compute each school's class and teacher changes by comparing planned and current classes per grade."""
    combined = union_by_name(
        classes.filter("escola_id IS NOT NULL").selectExpr(
            *CELL_KEY, "1L AS current_classes"
        ),
        choices.selectExpr(*CELL_KEY, "classes AS planned_classes"),
    )
    measures = sum_measures("current_classes", "planned_classes")
    school_totals = aggregate(
        aggregate(combined, CELL_KEY, **measures),
        ["escola_id"],
        **measures,
        classes_added="sum(greatest(planned_classes - current_classes, 0))",
        classes_dropped="sum(greatest(current_classes - planned_classes, 0))",
    )
    return extend(
        school_totals,
        teachers_acd=f"planned_classes * {settings['qtd_professores_acd']}L",
        teachers_pedagogico=f"planned_classes * {settings['qtd_professores_pedagogico']}L",
        teacher_change=f"(planned_classes - current_classes) * {settings.teachers_per_class}L",
    )


def project_enrolment(
    choices: DataFrame, grades: DataFrame, settings: Settings, years: int = 3
) -> DataFrame:
    """Project enrolment for the planning year and the following ``years``.

    Students advance one grade per year until the next grade is not offered.
    """
    grade_offsets = grades.filter("ativa = 1").selectExpr(
        "serie_id", f"explode(sequence(1, {years})) AS ahead"
    )
    horizons = aggregate(
        extend(grade_offsets, serie_id="serie_id - ahead"),
        ["serie_id"],
        years_left="size(filter(sort_array(collect_set(ahead)), (ahead, i) -> ahead = i + 1))",
    )
    intake = choices.selectExpr(*CELL_KEY, "enrolled + admitted AS students").filter(
        "students > 0"
    )
    with_horizon = lookup(intake, horizons, ["serie_id"], spread_by="escola_id")
    return extend(
        with_horizon, ahead="explode(sequence(0, coalesce(years_left, 0)))"
    ).selectExpr(
        f"{settings.year}L + ahead AS ano",
        "escola_id",
        "serie_id + ahead AS serie_id",
        "students",
        f"{ceil_div('students', settings.class_size)} AS min_classes",
    )

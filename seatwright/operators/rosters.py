"""The two rosters: continuing students and applicants, one record per person, in next year's grade.

Screening carries only ids and the few columns that decide anything. Names and contact details, which
are most of the bytes, are joined back by id where a result shows them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatwright.functions.signup_time import parse_signup_time
from seatwright.operators.frames import aggregate, extend, union_by_name
from seatwright.operators.joins import lookup, salted_lookup_join
from seatwright.settings import Settings
from seatwright.sources.schemas import APPLICANT, CELL_KEY, CONTACT_COLUMNS, ENROLLED
from seatwright.sources.scratch import materialize

DETAIL_COLUMNS = ["id", "nome", "cpf", *CONTACT_COLUMNS]


def student_code_sql(kind: str) -> str:
    """The code that tells an enrolled student from an applicant with the same id."""
    return f"concat('{kind}_', id)"


def deduplicate_by_cpf(records: DataFrame) -> DataFrame:
    """The record with the lowest id of each ``cpf``, nulls being one value, and the number of ``records``.

    As an aggregate it is combined before the shuffle, so a very common ``cpf`` costs nothing extra.
    """
    carried = {
        column: f"min_by({column}, id)"
        for column in records.columns
        if column not in ("id", "cpf")
    }
    return aggregate(records, ["cpf"], id="min(id)", **carried, records="count(*)")


def filter_continuing(students: DataFrame) -> DataFrame:
    """The students who said that they want to stay."""
    return students.filter("continua = 1")


def promote_enrolled(
    students: DataFrame,
    classes: DataFrame,
    settings: Settings,
    records: DataFrame | None = None,
) -> DataFrame:
    """Add the student's school and ``current_grade``, and the target grade as ``serie_id``.

    Crowded classes are looked for in the raw ``records``, if given, so that ``students`` is computed only once.
    """
    current = classes.selectExpr(
        "turma_id", "escola_id", "serie_id AS current_grade", "true AS known_class"
    )
    advance = f"(1L - reprova) * {int(not settings.same_year)}"
    placed = lookup(students, current, ["turma_id"], counted_by=records)
    return extend(placed, serie_id=f"try_add(current_grade, {advance})")


def promote_applicants(forms: DataFrame, settings: Settings) -> DataFrame:
    """Age the form's grade, kept as ``current_grade``, to the planned year."""
    settings.require("ano_planejamento")
    years = (
        "ano_referencia * 0"
        if settings.same_year
        else f"try_subtract({settings.year}L, ano_referencia)"
    )
    return extend(
        forms, current_grade="serie_id", serie_id=f"try_add(serie_id, {years})"
    )


def flag_offered(students: DataFrame, grades: DataFrame) -> DataFrame:
    """Add ``offered``, which is true where the target grade is taught and null elsewhere."""
    return salted_lookup_join(
        students,
        grades.filter("ativa = 1").selectExpr("serie_id", "true AS offered"),
        ["serie_id"],
    )


def screen_enrolled(
    students: DataFrame, classes: DataFrame, grades: DataFrame, settings: Settings
) -> DataFrame:
    """Each continuing person's first record, with the ``reason`` that keeps it off the roster, if any.

    People are made unique before anything is judged, so a later record never stands in for a dropped one.
    """
    people = deduplicate_by_cpf(
        filter_continuing(students).selectExpr("id", "cpf", "turma_id", "reprova")
    )
    return flag_offered(
        promote_enrolled(people, classes, settings, students), grades
    ).selectExpr(
        "id",
        "cpf",
        "cpf IS NOT NULL AS has_cpf",
        "records",
        *CELL_KEY,
        "turma_id AS cluster",
        """CASE WHEN known_class IS NULL THEN 'unknown_class'
                WHEN reprova IS NULL OR current_grade IS NULL THEN 'no_grade'
                WHEN offered IS NULL THEN 'grade_not_offered'
                WHEN escola_id IS NULL THEN 'no_school'
           END AS reason""",
    )


def screen_applicants(
    forms: DataFrame, grades: DataFrame, settings: Settings
) -> DataFrame:
    """Each person's first form, with its parsed time and the ``reason`` that keeps it off the roster, if any."""
    # Parsing first leaves only fixed-width values to carry, which keeps the aggregate hash-based.
    parsed = forms.select(
        "id",
        "cpf",
        *CELL_KEY,
        "ano_referencia",
        parse_signup_time().alias("data_inscricao"),
    )
    return flag_offered(
        promote_applicants(deduplicate_by_cpf(parsed), settings), grades
    ).selectExpr(
        "id",
        "cpf",
        "cpf IS NOT NULL AS has_cpf",
        "records",
        *CELL_KEY,
        "data_inscricao",
        """CASE WHEN current_grade IS NULL OR ano_referencia IS NULL THEN 'no_grade'
                WHEN offered IS NULL THEN 'grade_not_offered'
                WHEN escola_id IS NULL THEN 'no_school'
                WHEN data_inscricao IS NULL THEN 'bad_date'
           END AS reason""",
    )


def filter_accepted(screened: DataFrame) -> DataFrame:
    """The screened records that make the roster."""
    return screened.filter("reason IS NULL")


def union_rosters(enrolled: DataFrame, applicants: DataFrame) -> DataFrame:
    """Rows about enrolled students and about applicants in one list, told apart by ``kind`` and ``cod``."""
    lists = {ENROLLED: enrolled, APPLICANT: applicants}
    return union_by_name(
        *(
            extend(rows, kind=f"'{kind}'", cod=student_code_sql(kind))
            for kind, rows in lists.items()
        )
    )


def get_quarantined_records(screened: DataFrame, kind: str) -> DataFrame:
    """The records that lack only a school or a readable time, which staff can still supply."""
    return screened.filter("reason IN ('no_school', 'bad_date')").selectExpr(
        f"'{kind}' AS kind", "id", *CELL_KEY, "reason"
    )


def explain_exclusions(records: DataFrame, screened: DataFrame) -> DataFrame:
    """Why each of ``records`` is off the roster; a duplicate also names the record that was kept."""
    person = "coalesce(concat('=', cpf), '') AS person"
    notable = screened.filter("records > 1 OR reason IS NOT NULL").selectExpr(
        "id", person, "records", "reason"
    )
    screened = materialize(notable, "exclusions")
    repeated = screened.filter("records > 1").selectExpr("person", "id AS kept_id")
    duplicates = lookup(
        records.selectExpr("id", person), repeated, ["person"], "inner"
    ).filter("id <> kept_id")
    return union_by_name(
        duplicates.selectExpr("id", "'duplicate' AS reason", "kept_id"),
        screened.filter("reason IS NOT NULL").selectExpr("id", "reason"),
    )


def with_details(students: DataFrame, records: DataFrame) -> DataFrame:
    """Add name, ``cpf`` and contact details from the students' own ``records``."""
    return records.select(DETAIL_COLUMNS).join(students.drop("cpf"), "id")

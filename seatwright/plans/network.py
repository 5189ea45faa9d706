"""Budget-independent pipeline stages derived from the input tables."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from seatwright.functions.scoring import Weights, ceil_div, plan_cost
from seatwright.operators import classes, options, packing, priority, rosters
from seatwright.operators.frames import aggregate, union_by_name, sum_measures
from seatwright.operators.funding import FundingOptimizer
from seatwright.operators.joins import compute_bucket_count
from seatwright.operators.sequences import SizeEstimate
from seatwright.plans.stage import stage
from seatwright.session import run_concurrently
from seatwright.settings import Settings
from seatwright.sources.schemas import APPLICANT, CELL_KEY, CONTACT_COLUMNS, ENROLLED
from seatwright.sources.scratch import materialize, materialize_by_id
from seatwright.sources.tables import Tables

ROSTER_VIEWS = ("base_matriculados", "base_formulario")

# Materialized stages that do not depend on the application forms.
_ENROLLED_STAGES = ("screened_enrolled", "blocks")

# Stages whose only relevant settings are the planning year and whether students change grade.
_ROSTER_STAGES = (
    *_ENROLLED_STAGES,
    "screened_applicants",
    "signup_index",
    "ranked_applicants",
    "queue",
)

# Stages that do not depend on the budget.
_UNFUNDED_STAGES = (*_ROSTER_STAGES, "cells", "summary", "numbered_cells", "funding")


@dataclass(frozen=True)
class NetworkSummary:
    """Aggregates over all cells. ``max_cost`` is the cost of admitting every applicant within capacity."""

    cells: int
    blocked_cells: int
    applicants: int
    blocks: int
    min_cost: int
    max_cost: int
    most_blocks: int
    longest_queue: int
    highest_grade: int | None


class Records:
    """Names and contact details for the result tables, prepared for joins on id.

    These columns make up most of the input size. Large tables are therefore materialized once, bucketed by id, so
    rosters and seat assignments can be joined to them without shuffling the details. Small tables are read directly.
    """

    def __init__(self, tables: Tables):
        self._tables = tables

    @stage
    def student_buckets(self) -> int:
        return compute_bucket_count(self._tables["aluno"])

    @stage
    def form_buckets(self) -> int:
        return compute_bucket_count(self._tables["formulario_inscricao"])

    @stage
    def students(self) -> DataFrame:
        return self._by_id(
            self._tables["aluno"].select(rosters.DETAIL_COLUMNS),
            "students",
            self.student_buckets,
        )

    @stage
    def forms(self) -> DataFrame:
        return self._by_id(
            self._tables["formulario_inscricao"].select(rosters.DETAIL_COLUMNS),
            "forms",
            self.form_buckets,
        )

    @staticmethod
    def _by_id(df: DataFrame, label: str, num_buckets: int) -> DataFrame:
        return materialize_by_id(df, label, num_buckets) if num_buckets > 1 else df


class Network:
    """The rosters, cells and admission options for a given set of input tables and settings.

    Stages are computed lazily. Those with several consumers are materialized, so multiple plans and
    reports can be built from one network without recomputation.
    """

    def __init__(self, tables: Tables, settings: Settings | None = None):
        self.spark = tables.spark
        self.tables = tables
        self.settings = settings or Settings.load(tables["parametro"])
        self.records = Records(tables)

    @classmethod
    def open(
        cls, spark: SparkSession, source: str | Tables, **overrides: int
    ) -> Network:
        """Load a network from a directory of Parquet tables or from ``Tables``, applying any setting overrides."""
        tables = (
            source if isinstance(source, Tables) else Tables.in_folder(spark, source)
        )
        return cls(tables, Settings.load(tables["parametro"]).replace(**overrides))

    def under(self, settings: Settings) -> Network:
        """Return a copy with new ``settings``, reusing the records and any cached stages that remain valid."""
        return self._sharing(self._stages_under(settings), self.tables, settings)

    def with_parameters(self, parametro_df: DataFrame) -> Network:
        """Like :meth:`under`, but load the settings from a table that also replaces ``parametro`` for later runs."""
        settings = Settings.load(parametro_df)
        return self._sharing(
            self._stages_under(settings),
            self.tables.replace(parametro=parametro_df),
            settings,
        )

    def with_signup_times(self, signup_time_col: Column) -> Network:
        """Return a copy with each form's ``data_inscricao`` text replaced, reusing the records and enrolment stages."""
        forms_df = self.tables["formulario_inscricao"].withColumn(
            "data_inscricao", signup_time_col
        )
        return self._sharing(
            _ENROLLED_STAGES,
            self.tables.replace(formulario_inscricao=forms_df),
            self.settings,
        )

    def _stages_under(self, settings: Settings) -> Iterable[str]:
        if (settings.year, settings.same_year) != (
            self.settings.year,
            self.settings.same_year,
        ):
            return ()
        only_budget_differs = settings.replace(limite_custo=0) == self.settings.replace(
            limite_custo=0
        )
        return _UNFUNDED_STAGES if only_budget_differs else _ROSTER_STAGES

    def _sharing(
        self, stage_names: Iterable[str], tables: Tables, settings: Settings
    ) -> Network:
        network = Network(tables, settings)
        network.records = self.records
        vars(network).update(
            {name: vars(self)[name] for name in stage_names if name in vars(self)}
        )
        return network

    def screen_enrolled(self) -> DataFrame:
        """Return the screened enrolment records without materializing them, for jobs that read them once."""
        return rosters.screen_enrolled(
            self.tables["aluno"],
            self.tables["turma"],
            self.tables["serie"],
            self.settings,
        )

    def screen_applicants(self) -> DataFrame:
        """Return the screened application forms without materializing them, for jobs that read them once."""
        return rosters.screen_applicants(
            self.tables["formulario_inscricao"], self.tables["serie"], self.settings
        )

    @stage
    def screened_enrolled(self) -> DataFrame:
        screened_df = self.screen_enrolled().drop("cpf", "records")
        return materialize_by_id(screened_df, "enrolled", self.records.student_buckets)

    @stage
    def screened_applicants(self) -> DataFrame:
        screened_df = self.screen_applicants().drop("cpf", "records")
        return materialize_by_id(screened_df, "applicants", self.records.form_buckets)

    @stage
    def enrolled(self) -> DataFrame:
        return rosters.filter_accepted(self.screened_enrolled)

    @stage
    def applicants(self) -> DataFrame:
        return rosters.filter_accepted(self.screened_applicants)

    @stage
    def both_rosters(self) -> list[DataFrame]:
        return run_concurrently(
            self.spark, lambda: self.enrolled, lambda: self.applicants
        )

    @stage
    def signup_index(self) -> priority.SignupIndex:
        return priority.SignupIndex.build(self.applicants)

    @stage
    def ranked_applicants(self) -> DataFrame:
        """Applicants with their sign-up ranks. Large inputs are materialized with the same bucketing as the forms."""
        ranked_df = self.signup_index.rank(self.applicants)
        num_buckets = self.records.form_buckets
        if num_buckets == 1:
            return ranked_df
        return self.signup_index.weigh(
            materialize_by_id(ranked_df.drop("peso_inscricao"), "ranked", num_buckets)
        )

    @stage
    def queue(self) -> DataFrame:
        """Each cell's applicants in sign-up order, with a running total of their ranks."""
        summary, _ = run_concurrently(
            self.spark, lambda: self.summary, lambda: self.ranked_applicants
        )
        return self.line_up(SizeEstimate(summary.applicants, summary.longest_queue))

    def line_up(self, size_estimate: SizeEstimate) -> DataFrame:
        """Build the same result as :attr:`queue`, for jobs that already know the queue lengths."""
        queue_df = priority.build_ranked_queue(
            self.ranked_applicants, size_estimate, stored=self.records.form_buckets > 1
        )
        return materialize(queue_df, "queue", compact=True)

    def enrolled_roster(self) -> DataFrame:
        """Return the staff-facing roster of continuing students, with names and contact details."""
        return rosters.with_details(self.enrolled, self.records.students).selectExpr(
            f"{rosters.student_code_sql(ENROLLED)} AS cod",
            "id",
            "nome",
            "cpf",
            "cluster",
            *CELL_KEY,
            *CONTACT_COLUMNS,
        )

    def applicant_roster(self) -> DataFrame:
        """Return the staff-facing roster of applicants, with names, contact details and sign-up weights."""
        return rosters.with_details(
            self.ranked_applicants, self.records.forms
        ).selectExpr(
            f"{rosters.student_code_sql(APPLICANT)} AS cod",
            "id",
            "nome",
            "cpf",
            *CELL_KEY,
            "data_inscricao",
            *CONTACT_COLUMNS,
            "CAST(NULL AS INT) AS status_id",
            "signup_rank",
            "peso_inscricao",
        )

    def publish_roster_views(self) -> tuple[str, ...]:
        """Register both rosters as temp views, replacing those of an earlier run, and return the view names."""
        for view_name, roster_df in zip(
            ROSTER_VIEWS,
            run_concurrently(self.spark, self.enrolled_roster, self.applicant_roster),
        ):
            roster_df.createOrReplaceTempView(view_name)
        return ROSTER_VIEWS

    def quarantine(self) -> DataFrame:
        return union_by_name(
            rosters.get_quarantined_records(self.screened_enrolled, ENROLLED),
            rosters.get_quarantined_records(self.screened_applicants, APPLICANT),
        )

    def roster_weights(self) -> Weights:
        """Compute :attr:`weights` directly from the rosters, for jobs that do not otherwise need class packing."""

        def get_highest_grade() -> int | None:
            enrolled_df, applicants_df = self.both_rosters
            eligible_applicants_df = applicants_df.filter(
                f"serie_id <= {self.settings.highest_expanding_grade}"
            )
            return (
                union_by_name(enrolled_df, eligible_applicants_df)
                .selectExpr("max(serie_id)")
                .first()[0]
            )

        return Weights.of(
            *run_concurrently(
                self.spark, lambda: self.signup_index.applicants, get_highest_grade
            )
        )

    @stage
    def blocks(self) -> DataFrame:
        return materialize(packing.build_cohort_blocks(self.enrolled), "blocks")

    def describe_cells(self, *class_sizes: int) -> DataFrame:
        blocks_df, applicants_df = run_concurrently(
            self.spark, lambda: self.blocks, lambda: self.applicants
        )
        cells_df = options.describe_cells(
            blocks_df, applicants_df, self.tables["turma"], self.settings, class_sizes
        )
        return materialize(cells_df, "cells")

    @stage
    def cells(self) -> DataFrame:
        return self.describe_cells(self.settings.class_size)

    @stage
    def summary(self) -> NetworkSummary:
        max_classes_sql = (
            f"greatest(min_classes, {ceil_div('enrolled + room', 'class_size')})"
        )
        totals_df = aggregate(
            self.cells,
            [],
            cells="count(*)",
            blocked_cells="count_if(status <> 'ok')",
            **sum_measures("applicants", "blocks", "min_cost"),
            max_cost=f"coalesce(sum({plan_cost(self.settings, 'enrolled + room', max_classes_sql)}), 0)",
            most_blocks="coalesce(max(blocks), 0)",
            longest_queue="coalesce(max(applicants), 0)",
            highest_grade="max(IF(demanda > 0, serie_id, NULL))",
        )
        return NetworkSummary(**totals_df.first().asDict())

    def prepare(self) -> None:
        """Compute the cells and sign-up ranks concurrently, then build the queues."""
        run_concurrently(self.spark, lambda: self.summary, lambda: self.queue)

    @stage
    def numbered_cells(self) -> DataFrame:
        return materialize(
            classes.with_candidate_id_offsets(self.cells, self.summary.cells),
            "numbered-cells",
        )

    def with_name_stem(
        self, df: DataFrame, salt_by: str, counted_by: DataFrame | None = None
    ) -> DataFrame:
        """Add the class name prefix for each row's cell. The other arguments are passed to the lookup joins."""
        with_region_df = classes.with_region(
            df, self.tables["escola"], salt_by, counted_by
        )
        return classes.with_name_stem(
            with_region_df, self.tables["regiao"], self.tables["serie"], salt_by
        )

    @property
    def weights(self) -> Weights:
        return Weights.of(self.summary.applicants, self.summary.highest_grade)

    def placed_blocks(self) -> DataFrame:
        size_estimate = SizeEstimate(self.summary.blocks, self.summary.most_blocks)
        return packing.place_blocks(self.blocks, self.numbered_cells, size_estimate)

    def admission_options(self) -> DataFrame:
        self.prepare()
        return options.admission_options(
            self.queue, self.cells, self.weights, self.settings
        )

    def best_options(self) -> DataFrame:
        """Return the best option for each plannable cell, assuming an unlimited budget."""
        return options.best_options(self.admission_options(), self.weights)

    @stage
    def funding(self) -> FundingOptimizer:
        self.prepare()
        return FundingOptimizer(self.queue, self.cells, self.weights, self.settings)

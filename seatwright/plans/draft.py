"""Jobs that audit, compare and backfill the draft plan that staff edit by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatwright.operators import audits, backfill, rosters
from seatwright.operators.frames import aggregate, extend, union_by_name
from seatwright.operators.options import join_queue_to_cells
from seatwright.operators.sequences import measure_size
from seatwright.plans.network import Network
from seatwright.plans.plan import Plan
from seatwright.session import run_concurrently
from seatwright.sources.releases import ReleaseStore
from seatwright.sources.schemas import (
    APPLICANT,
    BLOCK_KEY,
    CELL_KEY,
    DRAFT_TABLES,
    ENROLLED,
)
from seatwright.sources.scratch import materialize, materialize_by_id
from seatwright.sources.tables import Tables

SEAT_TABLES = {ENROLLED: "rascunho_aluno", APPLICANT: "rascunho_formulario"}

_SUBJECT_COLUMNS = ["kind", "id", *BLOCK_KEY, "turma_id", "detail"]


class Draft:
    """The three draft tables, evaluated against the network's rosters. Defaults to the network's own tables."""

    def __init__(self, network: Network, tables: Tables | None = None):
        self.network = network
        self.tables = tables or network.tables

    @classmethod
    def of_plan(cls, plan: Plan) -> Draft:
        """Convert a computed plan to a draft, for auditing or as a starting point for edits."""
        enrolled_df, applicants_df = (
            seats_df.selectExpr("id", "turma_id") for seats_df in plan.seat_lists()
        )
        classes_df = plan.opened_classes().selectExpr(
            "turma_id", "nome", *CELL_KEY, "1 AS aberta"
        )
        tables = plan.network.tables.replace(
            rascunho_turma=materialize(classes_df, "planned-classes"),
            rascunho_aluno=enrolled_df,
            rascunho_formulario=applicants_df,
        )
        return cls(plan.network, tables)

    @property
    def classes(self) -> DataFrame:
        return self.tables["rascunho_turma"]

    def _listed(self, *kinds: str) -> DataFrame:
        return union_by_name(
            *(
                audits.get_usable_seats(self.tables[SEAT_TABLES[kind]], kind)
                for kind in kinds or SEAT_TABLES
            )
        )

    def seats(self, *kinds: str) -> DataFrame:
        """Return the deduplicated seats for the given student kinds, or for both kinds by default."""
        return self._listed(*kinds).distinct()

    def judged_seats(self, seats_df: DataFrame | None = None) -> DataFrame:
        students_df = rosters.union_rosters(*self.network.both_rosters).drop(
            "cod", "reason", "has_cpf"
        )
        return audits.validate_seats(
            self.seats() if seats_df is None else seats_df,
            students_df,
            self.classes,
            self._listed(),
        )

    def objective(self) -> DataFrame:
        """Evaluate the planner's objective function on the draft, even if the draft violates the rules."""
        network = self.network
        weights = network.roster_weights()
        students_df = rosters.union_rosters(network.enrolled, network.ranked_applicants)
        validated_df = audits.validate_seats(
            self.seats(), students_df, self.classes, self._listed()
        )
        return audits.objective(
            validated_df, self.classes, weights, network.settings.class_size
        )

    def overtaken_applicants(self) -> DataFrame:
        """Return the applicants that the draft skips in favor of applicants who signed up later."""
        applicants_df = self.network.applicants
        students_df = applicants_df.selectExpr(
            f"'{APPLICANT}' AS kind", "id", *CELL_KEY
        )
        validated_df = audits.validate_seats(
            self.seats(APPLICANT), students_df, self.classes, self._listed(APPLICANT)
        )
        seated_df = (
            validated_df.filter("verdict = 'ok'")
            .selectExpr("id", "true AS seated")
            .distinct()
        )
        flagged_df = extend(
            applicants_df.join(seated_df, "id", "left"), seated="seated IS NOT NULL"
        )
        return audits.count_queue_inversions(
            flagged_df, measure_size(applicants_df, CELL_KEY)
        )

    def changes_under(self, plan: Plan) -> DataFrame:
        """Return the students who gain or lose a seat if ``plan`` replaces the draft."""
        choices_df = plan.stored_choices.selectExpr(*CELL_KEY, "applicants", "admitted")
        admitted_df = join_queue_to_cells(self.network.queue, choices_df).filter(
            "queue_place <= admitted"
        )
        student_key = ["kind", "id", *CELL_KEY]
        combined_df = union_by_name(
            rosters.union_rosters(self.network.enrolled, admitted_df).selectExpr(
                *student_key, "true AS in_plan"
            ),
            self.judged_seats()
            .filter("verdict = 'ok'")
            .selectExpr(*student_key, "false AS in_plan"),
        )
        comparison_df = aggregate(
            combined_df,
            student_key,
            only_plan="bool_and(in_plan)",
            only_draft="bool_and(NOT in_plan)",
        )
        return plan.if_feasible(
            comparison_df.filter("only_plan OR only_draft")
        ).selectExpr(
            "concat(kind, '_', id) AS cod",
            *CELL_KEY,
            "IF(only_plan, 'gains_seat', 'loses_seat') AS change",
        )

    def audit(self, store: ReleaseStore) -> DataFrame:
        """Check all six rules, overwrite the ``violations`` table in ``store``, and return a summary per rule."""
        network = self.network
        self.tables.check_schemas(*DRAFT_TABLES)
        seats_df, _ = run_concurrently(
            network.spark, self._stored_seats, lambda: network.both_rosters
        )
        checks = self._checks(seats_df)

        # Null out the subject columns of passing rows so they aggregate into a count and each rule is evaluated only once.
        results_df = union_by_name(
            *(extend(check_df, rule=f"'{rule}'") for rule, check_df in checks.items())
        )
        masked_df = results_df.selectExpr(
            "rule",
            "ok",
            *(f"IF(ok, NULL, {column}) AS {column}" for column in _SUBJECT_COLUMNS),
        )
        findings_df = materialize(
            masked_df.groupBy(masked_df.columns).count(), "findings"
        )
        store.publish(
            {
                "violations": findings_df.filter("NOT ok").selectExpr(
                    "rule", *_SUBJECT_COLUMNS
                )
            }
        )

        rule_summaries_sql = ", ".join(
            f"""struct('{rule}' AS rule, coalesce(sum(IF(rule = '{rule}', count, 0)), 0) AS checked,
                       count_if(rule = '{rule}' AND NOT ok) AS violations)"""
            for rule in checks
        )
        totals_df = aggregate(
            findings_df,
            [],
            rules=f"array({rule_summaries_sql})",
            plan_valid="bool_and(ok)",
        )
        return totals_df.selectExpr("inline(rules)", "plan_valid")

    def _stored_seats(self) -> DataFrame:
        """Materialize the distinct seats, bucketing each kind like its roster so a task joins one bucket from each side."""
        records = self.network.records

        def materialize_seats(kind: str, num_buckets: int) -> DataFrame:
            return extend(
                materialize_by_id(self.seats(kind).drop("kind"), "seats", num_buckets),
                kind=f"'{kind}'",
            )

        jobs = (
            lambda: materialize_seats(ENROLLED, records.student_buckets),
            lambda: materialize_seats(APPLICANT, records.form_buckets),
        )
        return union_by_name(*run_concurrently(self.network.spark, *jobs))

    def _checks(self, seats_df: DataFrame) -> dict[str, DataFrame]:
        settings = self.network.settings
        enrolled_df, applicants_df = self.network.both_rosters

        def build_result_exprs(kind: str) -> list[str]:
            return [
                f"'{kind}' AS kind",
                "id",
                *CELL_KEY,
                "ok",
                "concat(seats, ' seats') AS detail",
            ]

        def check_eligibility(kind: str, roster_df: DataFrame) -> DataFrame:
            students_df = roster_df.selectExpr(f"'{kind}' AS kind", "id", *CELL_KEY)
            return audits.validate_seats(
                seats_df.filter(f"kind = '{kind}'"),
                students_df,
                self.classes,
                self._listed(kind),
            )

        return {
            "seat_eligibility": union_by_name(
                check_eligibility(ENROLLED, enrolled_df),
                check_eligibility(APPLICANT, applicants_df),
            ).selectExpr(
                "kind",
                "id",
                *CELL_KEY,
                "turma_id",
                "verdict = 'ok' AS ok",
                "verdict AS detail",
            ),
            "enrolled_placed": audits.enrolled_placed(enrolled_df, seats_df).selectExpr(
                build_result_exprs(ENROLLED)
            ),
            "applicant_once": audits.applicant_once(applicants_df, seats_df).selectExpr(
                build_result_exprs(APPLICANT)
            ),
            "cohorts": audits.check_cohorts_intact(enrolled_df, seats_df).selectExpr(
                *BLOCK_KEY,
                "ok",
                "concat(unseated, ' unseated, ', classes, ' classes') AS detail",
            ),
            "capacity": audits.check_class_capacity(
                seats_df, self.classes, settings.class_size
            ).selectExpr("turma_id", "ok", "concat(excess, ' too many') AS detail"),
            "budget": audits.check_budget(seats_df, self.classes, settings).selectExpr(
                "ok", "concat(-headroom, ' overspent') AS detail"
            ),
        }

    def backfill(self, store: ReleaseStore) -> DataFrame:
        """Assign the draft's free seats to unseated applicants, and return the new seats.

        Overwrites ``rascunho_formulario`` in ``store`` with the current draft plus these seats, so seats
        assigned by an earlier run cannot conflict with later forms or edits.
        """
        network = self.network
        class_size = network.settings.class_size
        table = SEAT_TABLES[APPLICANT]
        seated_ids_df = (
            audits.get_usable_seats(self.tables[table], APPLICANT)
            .select("id")
            .distinct()
        )
        waiting_df = rosters.filter_accepted(network.screen_applicants()).join(
            seated_ids_df, "id", "left_anti"
        )
        occupancy_df = audits.check_class_capacity(
            self.seats(), self.classes, class_size
        )
        classes_df = extend(
            self.classes.join(occupancy_df, "turma_id"),
            free="capacity - enrolled - applicants",
        )
        new_seats_df = materialize(
            backfill.fill_free_seats(waiting_df, classes_df, class_size), "new-seats"
        )
        store.publish({table: backfill.merge_seats(self.tables[table], new_seats_df)})
        return new_seats_df

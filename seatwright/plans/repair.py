"""Repair a manually edited plan so that it satisfies every constraint, with minimal changes.

Each step minimizes its own changes, given the result of the previous steps:

1. Drop the seats of students who are not on a roster, and seats outside the student's school and grade.
2. Assign each block to the class that already holds most of its students. Reopen closed classes that are in use,
   which changes one class instead of moving its students.
3. Place unassigned blocks in free seats or in an additional class, without displacing anyone.
4. Keep applicants in their class in sign-up order, up to its capacity; move the rest to free seats in their cell.
5. Only if the plan is over budget, consolidate the classes that take the fewest moves to empty into the others, and
   cut as few classes and applicants as possible.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from seatwright.operators import (
    audits,
    backfill,
    consolidation,
    housing,
    repair,
    rosters,
)
from seatwright.operators.frames import aggregate, extend, union_by_name
from seatwright.plans.draft import Draft
from seatwright.plans.network import Network
from seatwright.session import run_concurrently
from seatwright.sources.schemas import APPLICANT, BLOCK_KEY, CELL_KEY, DRAFT_TABLES
from seatwright.sources.scratch import materialize

log = logging.getLogger(__name__)

CHANGE_SCHEMA = "kind STRING, id BIGINT, escola_id BIGINT, serie_id BIGINT, turma_id BIGINT, aberta INT, action STRING"


@dataclass(frozen=True)
class RepairedDraft:
    """The repaired classes and seat assignments, along with the draft's original assignments."""

    classes: DataFrame
    enrolled_seats: DataFrame
    applicant_seats: DataFrame
    draft_seats: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """Return the repaired plan using the schemas of the three draft tables."""
        return {
            "rascunho_turma": self.classes.drop("action"),
            "rascunho_aluno": self.enrolled_seats.select("id", "turma_id"),
            "rascunho_formulario": self.applicant_seats.select("id", "turma_id"),
        }

    def changes(self) -> DataFrame:
        """Return the final state of every student and class in either plan, with the ``action`` taken.

        Student actions are kept, kept_one (of several seats), moved, added and removed. Class rows have ``kind``
        ``turma``, and their actions are kept, reopened, closed and added.
        """
        repaired_seats_df = rosters.union_rosters(
            self.enrolled_seats, self.applicant_seats
        ).selectExpr("kind", "id", *CELL_KEY, "turma_id")
        student_key = ["kind", "id"]
        seats_df = aggregate(
            union_by_name(
                repaired_seats_df,
                self.draft_seats.selectExpr(
                    *student_key, "turma_id", "true AS drafted"
                ),
            ),
            [*student_key, "turma_id"],
            escola_id="max(escola_id)",
            serie_id="max(serie_id)",
            drafted="count(drafted) > 0",
        )
        student_changes_df = aggregate(
            seats_df,
            student_key,
            escola_id="max(escola_id)",
            serie_id="max(serie_id)",
            turma_id="max(IF(escola_id IS NULL, NULL, turma_id))",
            aberta="CAST(NULL AS INT)",
            action="""CASE WHEN count(escola_id) = 0 THEN 'removed'
                           WHEN count_if(drafted) = 0 THEN 'added'
                           WHEN count_if(drafted AND escola_id IS NOT NULL) = 0 THEN 'moved'
                           WHEN count(*) > 1 THEN 'kept_one'
                           ELSE 'kept' END""",
        )
        return union_by_name(
            student_changes_df,
            self.classes.selectExpr(
                "'turma' AS kind", "turma_id AS id", "* EXCEPT (nome)"
            ),
        )


def repair_draft(network: Network) -> RepairedDraft | None:
    """Repair the network's draft. Return None if a block exceeds the class size or the budget cannot cover all blocks."""
    spark, settings = network.spark, network.settings
    network.tables.check_schemas(*DRAFT_TABLES)
    settings.require()
    draft = Draft(network)
    audited_seats_df = materialize(draft.judged_seats(), "judged-seats")
    eligible_df = audited_seats_df.filter(audits.ELIGIBLE_PREDICATE)
    blocks_df, preferred_seats_df = run_concurrently(
        spark,
        lambda: materialize(
            repair.select_preferred_classes(eligible_df, network.blocks), "block-claims"
        ),
        lambda: materialize(
            repair.select_preferred_seats(eligible_df), "applicant-claims"
        ),
    )
    (max_block_size,) = blocks_df.selectExpr("coalesce(max(size), 0)").first()
    if max_block_size > settings.class_size:
        log.warning(
            "no repair: a group of %d former classmates does not fit a class",
            max_block_size,
        )
        return None
    block_assignments_df = _consolidate_to_budget(
        network, _assign_blocks(draft, audited_seats_df, blocks_df, preferred_seats_df)
    )
    if block_assignments_df is None:
        return None

    retained_df = materialize(
        repair.retain_applicants_within_capacity(
            preferred_seats_df, block_assignments_df, settings.class_size
        ),
        "staying",
    )
    draft_applicants_df = audited_seats_df.filter(
        f"kind = '{APPLICANT}' AND verdict <> 'not_on_roster'"
    )
    displaced_df = (
        draft_applicants_df.select("id", *CELL_KEY, "data_inscricao")
        .distinct()
        .join(retained_df, "id", "left_anti")
    )
    free_seats_df = repair.compute_free_seats(
        draft.classes, block_assignments_df, retained_df, settings.class_size
    )
    reassigned_df = backfill.fill_free_seats(
        displaced_df, free_seats_df, settings.class_size
    )
    applicant_seats_df = materialize(
        retained_df.unionByName(reassigned_df.drop("place")), "applicant-seats"
    )
    open_classes_df = materialize(
        repair.compute_free_seats(
            draft.classes, block_assignments_df, applicant_seats_df, settings.class_size
        ),
        "open-classes",
    )
    open_classes_df, applicant_seats_df = _apply_budget_cuts(
        network, open_classes_df, applicant_seats_df
    )

    enrolled_seats_df = network.enrolled.join(
        block_assignments_df, BLOCK_KEY
    ).selectExpr("id", *CELL_KEY, "turma_id")
    return RepairedDraft(
        _build_repaired_classes(draft.classes, open_classes_df),
        enrolled_seats_df,
        applicant_seats_df,
        audited_seats_df,
    )


def _assign_blocks(
    draft: Draft,
    audited_seats_df: DataFrame,
    blocks_df: DataFrame,
    preferred_seats_df: DataFrame,
) -> DataFrame:
    class_size = draft.network.settings.class_size
    class_ids_df = draft.classes.select("turma_id").union(
        audited_seats_df.select("turma_id")
    )
    initial_assignments_df, max_class_id = run_concurrently(
        draft.network.spark,
        lambda: materialize(
            repair.retain_blocks_within_capacity(blocks_df, class_size),
            "settled-blocks",
        ),
        lambda: class_ids_df.selectExpr("greatest(max(turma_id), 0)").first()[0],
    )
    free_seats_df = repair.compute_free_seats(
        draft.classes, initial_assignments_df, preferred_seats_df, class_size
    )
    new_assignments_df = housing.assign_blocks_to_classes(
        initial_assignments_df.filter("turma_id IS NULL"),
        free_seats_df,
        class_size,
        max_class_id,
    )
    return materialize(
        initial_assignments_df.filter("turma_id IS NOT NULL").unionByName(
            extend(new_assignments_df, staying="0L")
        ),
        "homes",
    )


def _consolidate_to_budget(
    network: Network, block_assignments_df: DataFrame
) -> DataFrame | None:
    """Consolidate block assignments just enough to meet the budget. Return None if no packing fits within it."""
    settings = network.settings
    num_students, num_classes = block_assignments_df.selectExpr(
        "coalesce(sum(size), 0)", "count(DISTINCT turma_id)"
    ).first()
    deficit = (
        num_students * settings.student_cost
        + num_classes * settings.class_cost
        - settings.budget
    )
    if deficit <= 0:
        return block_assignments_df
    if network.summary.min_cost > settings.budget:
        log.warning(
            "no repair: the continuing students alone cost %d", network.summary.min_cost
        )
        return None
    num_classes_to_close = -(-deficit // settings.class_cost)
    return materialize(
        consolidation.consolidate_classes(
            block_assignments_df,
            network.cells,
            num_classes_to_close,
            settings.class_size,
        ),
        "homes",
    )


def _apply_budget_cuts(
    network: Network, classes_df: DataFrame, applicants_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    settings = network.settings
    num_students, num_classes = classes_df.selectExpr(
        "coalesce(sum(enrolled + applicants), 0)", "count(*)"
    ).first()
    deficit = (
        num_students * settings.student_cost
        + num_classes * settings.class_cost
        - settings.budget
    )
    if deficit <= 0:
        return classes_df, applicants_df
    ranked_df = applicants_df.join(
        network.ranked_applicants.select("id", "signup_rank"), "id"
    )
    cuts_df = materialize(
        repair.select_budget_cuts(classes_df, ranked_df, deficit, settings), "cuts"
    )
    closed_classes_df = cuts_df.filter("id IS NULL")
    remaining_df = applicants_df.join(closed_classes_df, "turma_id", "left_anti").join(
        cuts_df.filter("id IS NOT NULL"), "id", "left_anti"
    )
    return classes_df.join(closed_classes_df, "turma_id", "left_anti"), remaining_df


def _build_repaired_classes(
    draft_classes_df: DataFrame, open_classes_df: DataFrame
) -> DataFrame:
    used_df = open_classes_df.selectExpr(
        "turma_id", "escola_id AS used_school", "serie_id AS used_grade", "true AS used"
    )
    return (
        draft_classes_df.selectExpr("*", "aberta <=> 1 AS was_open")
        .join(used_df, "turma_id", "full")
        .selectExpr(
            "turma_id",
            "nome",
            "coalesce(escola_id, used_school) AS escola_id",
            "coalesce(serie_id, used_grade) AS serie_id",
            "CASE WHEN used THEN 1 WHEN was_open THEN 0 ELSE aberta END AS aberta",
            """CASE WHEN was_open IS NULL THEN 'added'
                WHEN was_open = (used IS NOT NULL) THEN 'kept'
                WHEN was_open THEN 'closed'
                ELSE 'reopened' END AS action""",
        )
    )

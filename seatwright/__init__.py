"""Enrolment planning and seat allocation for a network of schools, on Apache Spark."""

from seatwright.errors import InvalidInput, InvalidSetting, SchemaMismatch
from seatwright.plans.amending import amend_plan
from seatwright.plans.draft import Draft
from seatwright.plans.history import record_history
from seatwright.plans.network import Network
from seatwright.plans.plan import Plan
from seatwright.plans.repair import repair_draft
from seatwright.plans.replanning import replan
from seatwright.plans.run import Outcome, run_plan
from seatwright.session import build_session
from seatwright.settings import Settings
from seatwright.sources.releases import ReleaseStore
from seatwright.sources.tables import Tables

__all__ = [
    "Draft",
    "InvalidInput",
    "InvalidSetting",
    "Network",
    "Outcome",
    "Plan",
    "ReleaseStore",
    "SchemaMismatch",
    "Settings",
    "Tables",
    "amend_plan",
    "build_session",
    "record_history",
    "repair_draft",
    "replan",
    "run_plan",
]

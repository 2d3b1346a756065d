"""Keep a reporting table in sync with its operational source using Spark."""

from martsync.functions.costs import Tolerance
from martsync.operators.compare import ChangeRule
from martsync.plans.catch_up import run_catch_up
from martsync.plans.repair import (
    compact_months,
    delete_keys,
    load_keys,
    refresh_accounts,
    remove_copies,
    repair_keys,
    repair_months,
    widen_ids,
)
from martsync.plans.revert import revert_run
from martsync.plans.run import RunOptions, SyncReport
from martsync.plans.summary import summary_table, update_summary
from martsync.schema import SALES, UNSIGNED_SALES, TableSpec
from martsync.session import build_session
from martsync.sources.monthly_table import MonthlyTable
from martsync.sources.snapshot import Source

__all__ = [
    "SALES",
    "UNSIGNED_SALES",
    "ChangeRule",
    "MonthlyTable",
    "RunOptions",
    "Source",
    "SyncReport",
    "TableSpec",
    "Tolerance",
    "build_session",
    "compact_months",
    "delete_keys",
    "load_keys",
    "refresh_accounts",
    "remove_copies",
    "repair_keys",
    "repair_months",
    "revert_run",
    "run_catch_up",
    "summary_table",
    "update_summary",
    "widen_ids",
]

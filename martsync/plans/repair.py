"""Targeted repair jobs for problems that do not require a full refresh."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsync.functions.times import to_year_month
from martsync.operators.compare import (
    KEYS_ONLY_RULE,
    SAME,
    SOURCE_ONLY,
    compare_contents,
    compare_keys,
    outcome_is,
)
from martsync.operators.conform import with_load_time
from martsync.operators.copies import find_excess_duplicates, drop_excess_duplicates
from martsync.operators.enrich import JoinType, get_unambiguous_accounts
from martsync.operators.key_filter import prefilter_by_keys
from martsync.operators.keys import select_distinct_keys, filter_raw_by_keys
from martsync.operators.months import collect_distinct_months
from martsync.operators.skew import fits_broadcast, lookup_join
from martsync.plans.changes import KeyChangeManifest, month_spans
from martsync.plans.run import RunOptions, SyncReport, SyncRun, sync_run
from martsync.schema import ACCOUNT_DETAILS
from martsync.sources.files import create_empty_df
from martsync.sources.snapshot import Source
from martsync.sources.target import Target


def delete_keys(
    target: Target, requested_keys: DataFrame, *, options: RunOptions = RunOptions()
) -> SyncReport:
    """Delete all stored rows for the requested keys. Duplicate and unknown keys are allowed."""
    with sync_run("delete_keys", target, options) as run:
        empty_df = create_empty_df(target.spark, target.spec.stored)
        keys = run.staging.save(
            select_distinct_keys(requested_keys, target.spec), "requests"
        )
        changes = KeyChangeManifest(
            _compare_requested(empty_df, target, keys),
            run.report.keys_path,
            target.spec,
        )
        if changes:
            changes.apply(target, empty_df)
        run.count(**changes.counters)
    return run.report


def repair_keys(
    source: Source,
    target: Target,
    requested_keys: DataFrame,
    load_time: datetime,
    *,
    join: JoinType = "left",
    options: RunOptions = RunOptions(),
) -> SyncReport:
    """Replace the stored rows for the requested keys with their current source rows, if any.

    Only rows with these keys are extracted, so the report and the quarantine cover only those rows.
    """
    with sync_run("repair_keys", target, options) as run:
        keys, rows = _extract_requested(run, source, requested_keys, join)
        run.apply(keys, rows, load_time)
    return run.report


def load_keys(
    source: Source,
    target: Target,
    requested_keys: DataFrame,
    load_time: datetime,
    *,
    join: JoinType = "left",
    options: RunOptions = RunOptions(),
) -> SyncReport:
    """Like ``repair_keys``, but only insert requested keys missing from the target. Existing rows are unchanged."""
    with sync_run("load_keys", target, options) as run:
        keys, rows = _extract_requested(run, source, requested_keys, join)
        run.apply(keys.filter(outcome_is(SOURCE_ONLY)), rows, load_time)
    return run.report


def _extract_requested(
    run: SyncRun, source: Source, requested_keys: DataFrame, join: JoinType
) -> tuple[DataFrame, DataFrame]:
    """Return the key comparison and the valid source rows for the requested keys."""
    keys = run.staging.save(
        select_distinct_keys(requested_keys, run.target.spec), "requests"
    )
    filtered_source = replace(
        source,
        lines=filter_raw_by_keys(source.lines, keys, run.target.spec),
        count_lines=None,
    )
    rows = run.extract(filtered_source, join, stage=True)
    return _compare_requested(rows, run.target, keys), rows


def _compare_requested(
    source_rows: DataFrame, target: Target, keys: DataFrame
) -> DataFrame:
    spec = target.spec
    target_rows = prefilter_by_keys(target.read(), keys, spec)
    comparison = compare_keys(
        source_rows, target_rows, *month_spans(spec), rule=KEYS_ONLY_RULE, spec=spec
    )
    return comparison.join(keys, list(spec.key), "left_semi")


def repair_months(
    source: Source,
    target: Target,
    load_time: datetime,
    *,
    join: JoinType = "left",
    allow_empty: bool = False,
    options: RunOptions = RunOptions(),
) -> SyncReport:
    """Reload each month whose rows differ from the source's in any way.

    The comparison shuffles one row per month and task, regardless of how large the months are.
    """
    spec = target.spec
    month = to_year_month(spec.time_column)
    with sync_run("repair_months", target, options) as run:
        rows = run.extract(source, join)
        if not run.refuses_empty_source(allow_empty):
            comparison = compare_contents(
                rows, target.read(), [month.alias("month")], spec=spec
            )
            mismatches = comparison.filter(~outcome_is(SAME)).collect()
            months = [row.month for row in mismatches]
            if months:
                target.write(
                    with_load_time(rows.filter(month.isin(months)), load_time, spec),
                    replacing=months,
                )
            run.count(
                deleted_rows=sum(row.target_rows for row in mismatches),
                inserted_rows=sum(row.source_rows for row in mismatches),
            )
    return run.report


def refresh_accounts(
    target: Target, accounts: DataFrame, *, options: RunOptions = RunOptions()
) -> SyncReport:
    """Update the stored account names and flags from ``accounts``, leaving other columns unchanged.

    Accounts that are missing from the lookup, or have conflicting details, keep their stored values.
    """
    details = F.struct(*ACCOUNT_DETAILS)
    with sync_run("refresh_accounts", target, options) as run:
        unambiguous_accounts = run.staging.save(
            get_unambiguous_accounts(accounts), "accounts"
        )
        account_lookup = unambiguous_accounts.select(
            "account_id", details.alias("current")
        )
        stale_rows = lookup_join(target.read(), account_lookup, ["account_id"]).filter(
            details != F.col("current")
        )
        counts = dict(stale_rows.groupBy(target.spec.month_column).count().collect())
        if counts:
            rows = lookup_join(
                target.read(counts.keys()), account_lookup, ["account_id"], "left"
            )
            updated_rows = rows.withColumns(
                {name: F.coalesce(f"current.{name}", name) for name in ACCOUNT_DETAILS}
            )
            target.write(
                updated_rows,
                replacing=counts.keys(),
                gathered=fits_broadcast(account_lookup),
            )
        run.count(deleted_rows=sum(counts.values()), inserted_rows=sum(counts.values()))
    return run.report


def remove_copies(
    source: Source,
    target: Target,
    *,
    join: JoinType = "left",
    options: RunOptions = RunOptions(),
) -> SyncReport:
    """Remove duplicates caused by retried inserts, keeping duplicates that also exist in the source."""
    spec = target.spec
    with sync_run("remove_copies", target, options) as run:
        rows = run.extract(source, join)
        duplicates = run.staging.save(
            find_excess_duplicates(rows, target.read(), spec), "surplus"
        )
        counts = dict(
            duplicates.groupBy(spec.month_column).agg(F.sum("surplus_rows")).collect()
        )
        run.await_checks()
        if counts:
            target.write(
                drop_excess_duplicates(target.read(counts.keys()), duplicates, spec),
                replacing=counts.keys(),
            )
        run.count(deleted_rows=sum(counts.values()))
    return run.report


def compact_months(
    target: Target,
    months: Collection[int] | None = None,
    *,
    options: RunOptions = RunOptions(),
) -> SyncReport:
    """Compact ``months`` (default: all) into a few sorted files, for example after many small appends."""
    with sync_run("compact", target, options) as run:
        months_to_compact = (
            collect_distinct_months(target.read(), target.spec)
            if months is None
            else months
        )
        target.write(target.read(months_to_compact), replacing=months_to_compact)
    return run.report


def widen_ids(target: Target, *, options: RunOptions = RunOptions()) -> SyncReport:
    """Migrate signed ID columns to the unsigned types in the spec of ``target``, preserving all values.

    The new table is swapped in, so a failure leaves the old one live. An already migrated table is skipped.
    """
    with sync_run("widen_ids", target, options) as run:
        if not target.has_declared_ids():
            target.replace_all(target.read())
    return run.report

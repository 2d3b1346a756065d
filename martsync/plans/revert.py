"""Roll back one run of the poll upsert, using the journal of rows that each run deleted and inserted."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import functions as F

from martsync.functions.times import timestamp_literal
from martsync.operators.compare import (
    KEYS_ONLY_RULE,
    SAME,
    compare_contents,
    compare_keys,
    outcome_is,
)
from martsync.operators.keys import select_distinct_keys, filter_raw_by_keys
from martsync.operators.polls import DELETE, INSERT
from martsync.plans.catch_up import CATCH_UP, PollCheckpoint
from martsync.plans.changes import KeyChangeManifest, month_spans
from martsync.plans.run import RunOptions, SyncReport, sync_run
from martsync.sources.catalog import BatchTable
from martsync.sources.monthly_table import MonthlyTable
from martsync.sources.quarantine import write_quarantine


def revert_run(
    target: MonthlyTable,
    journal: BatchTable,
    run_time: datetime,
    *,
    options: RunOptions = RunOptions(),
) -> SyncReport:
    """Restore each key last written by the poll at ``run_time`` to its previous rows, or delete it if it was new.

    Keys that have since been written by a later poll or any other job are skipped; the report
    counts them and ``skipped_path`` lists them. The feed is not read. Reverting twice, or
    reverting a nonexistent run, is a no-op.
    """
    spec, key = target.spec, list(target.spec.key)
    spec_with_load_time = replace(spec, content=spec.stored)
    with sync_run("revert", target, options) as run:
        PollCheckpoint.of(target, CATCH_UP).publish(journal)
        entries = journal.read().filter(
            F.col("run_time") == timestamp_literal(run_time)
        )
        deleted_rows, inserted_rows = (
            entries.filter(F.col("operation") == op).to(spec.stored)
            for op in (DELETE, INSERT)
        )
        written_keys = run.staging.save(
            select_distinct_keys(inserted_rows, spec), "keys"
        )
        target_rows = run.staging.save(
            filter_raw_by_keys(target.read(), written_keys, spec), "stored"
        )

        # Load times have second precision, so only the journal can identify a later run within the same second.
        entry_time = F.col("run_time")
        is_later_run = (entry_time > timestamp_literal(run_time)) & (
            entry_time <= timestamp_literal(run_time.replace(microsecond=999_999))
        )
        revertible_keys = compare_contents(
            inserted_rows, target_rows, key, spec=spec_with_load_time
        ).filter(outcome_is(SAME))
        revertible_keys = run.staging.save(
            revertible_keys.join(
                journal.read().filter(is_later_run), key, "left_anti"
            ).select(key),
            "intact",
        )
        unreverted_keys = compare_contents(
            deleted_rows, target_rows, key, spec=spec_with_load_time
        ).filter(~outcome_is(SAME))
        skipped_count = write_quarantine(
            unreverted_keys.join(revertible_keys, key, "left_anti").select(key),
            run.report.skipped_path,
        )

        comparison = compare_keys(
            deleted_rows,
            target_rows,
            *month_spans(spec),
            rule=KEYS_ONLY_RULE,
            spec=spec,
        )
        changes = KeyChangeManifest(
            comparison.join(revertible_keys, key, "left_semi"),
            run.report.keys_path,
            spec,
        )
        if changes:
            changes.apply(target, changes.incoming(deleted_rows))
        run.count(**changes.counters, skipped_keys=skipped_count)
    return run.report

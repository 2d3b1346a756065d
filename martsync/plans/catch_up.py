"""Apply polls of the line feed to the target as successive cost upserts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, fields, replace
from datetime import datetime
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsync.functions.costs import Tolerance
from martsync.functions.times import timestamp_literal
from martsync.operators.compare import OUTCOME, classify
from martsync.operators.conform import with_load_time
from martsync.operators.polls import (
    LateVersionsError,
    build_journal_entries,
    filter_by_polls,
    collect_poll_times,
    summarise_stored_keys,
    compute_upsert_steps,
)
from martsync.operators.skew import lookup_join
from martsync.plans.changes import KeyChangeManifest
from martsync.plans.run import RunOptions, SyncReport, SyncRun, sync_run
from martsync.schema import ID, TIME, struct
from martsync.sources.catalog import BatchTable
from martsync.sources.monthly_table import MonthlyTable
from martsync.sources.quarantine import write_quarantine
from martsync.sources.snapshot import Source

CATCH_UP = "catch_up"
APPLIED_VERSIONS_SCHEMA = struct(feed_id=ID, polled_at=TIME)
POLL_REPORT_SCHEMA = struct(
    polled_at=TIME, new_keys=ID, changed_keys=ID, deleted_rows=ID, rows_after=ID
)

# Limits the size of the array aggregated per key. Additional polls are applied in further passes.
POLLS_PER_PASS = 256


@dataclass(frozen=True)
class PollCheckpoint:
    """Progress through a series of polls, stored in the target together with the data.

    Applying a poll is not idempotent: with a tolerance, the result depends on the previously
    stored values.

    Attributes:
        series: Identifies the group of polls, such as one micro-batch of a stream.
        last_poll: The ISO timestamp of the last applied poll.
        passes: The number of completed passes.
        folders: The folder that the last pass wrote for each audit table, keyed by table name.
    """

    series: str = ""
    last_poll: str | None = None
    passes: int = 0
    folders: dict[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, target: MonthlyTable, checkpoint_key: str) -> PollCheckpoint:
        state = target.marks().get(checkpoint_key, {})
        return cls(
            **{
                attr.name: state[attr.name]
                for attr in fields(cls)
                if attr.name in state
            }
        )

    def publish(self, table: BatchTable) -> None:
        """Register the last pass's audit partition. It is visible only once applied, at the latest on restart."""
        table.ensure()
        if table.name in self.folders:
            table.add_partitions({self.passes: self.folders[table.name]})
        if max(table.partitions(), default=0) > self.passes:
            raise ValueError(f"{table.name} records the polls of another target")


@dataclass(frozen=True)
class AuditTables:
    """The tables in which a catch-up records poll reports, applied versions and row changes."""

    reports: BatchTable
    journal: BatchTable | None = None

    @property
    def versions(self) -> BatchTable:
        reports = self.reports
        return BatchTable(
            reports.spark,
            f"{reports.name}_versions",
            f"{reports.location}_versions",
            APPLIED_VERSIONS_SCHEMA,
        )

    @property
    def tables(self) -> list[BatchTable]:
        return [
            table
            for table in (self.reports, self.versions, self.journal)
            if table is not None
        ]


def run_catch_up(
    feed: Source,
    target: MonthlyTable,
    reports: BatchTable,
    *,
    journal: BatchTable | None = None,
    set_aside_late: bool = False,
    tolerance: Tolerance = Tolerance(),
    polls_per_pass: int = POLLS_PER_PASS,
    options: RunOptions = RunOptions(),
) -> SyncReport:
    """Apply all polls since the checkpoint, appending a ``POLL_REPORT_SCHEMA`` row for each.

    The result and the reports match those of one upsert per poll, but the target is scanned and
    rewritten only once per pass.

    Args:
        journal: A table with ``JOURNAL_SCHEMA`` that records the rows each poll deletes and inserts.
        set_aside_late: Quarantine late-arriving versions in the report's ``late_path`` and continue.

    Raises:
        LateVersionsError: If the feed has unseen versions from the last applied poll or an earlier
            one, as these cannot be applied in order. Raised before the target is modified.
    """
    audit_tables = AuditTables(reports, journal)
    with sync_run(CATCH_UP, target, options) as run:
        applier = PollApplier(run, CATCH_UP, records=audit_tables, tolerance=tolerance)
        past_lines = feed.lines.filter(~applier.is_unapplied())
        late_lines = lookup_join(
            past_lines,
            audit_tables.versions.read().select("feed_id"),
            ["feed_id"],
            "left_anti",
        )
        run.count(
            late_rows=write_quarantine(late_lines.distinct(), run.report.late_path)
        )
        if run.report.late_rows and not set_aside_late:
            raise LateVersionsError(
                f"{run.report.late_rows} versions came after their poll, or a later one, had been applied. "
                f"They are in {run.report.late_path}; use set_aside_late to go on without them."
            )
        pending_lines = run.staging.save(
            feed.lines.filter(applier.is_unapplied()).distinct(), "missed"
        )
        applier.apply(replace(feed, lines=pending_lines), polls_per_pass)
    return run.report


class PollApplier:
    """Applies polls within a run, storing its ``PollCheckpoint`` in the target under ``checkpoint_key``."""

    def __init__(
        self,
        run: SyncRun,
        checkpoint_key: str,
        series: str = "",
        records: AuditTables | None = None,
        tolerance: Tolerance = Tolerance(),
    ) -> None:
        self._run = run
        self._mark = checkpoint_key
        self._records = records
        self._tolerance = tolerance
        self._progress = PollCheckpoint.of(run.target, checkpoint_key)
        if self._progress.series != series:
            self._progress = replace(self._progress, series=series, last_poll=None)
        self._publish_records()

    def is_unapplied(self) -> Column:
        if self._progress.last_poll is None:
            return F.lit(True)
        return F.col("polled_at") > timestamp_literal(
            datetime.fromisoformat(self._progress.last_poll)
        )

    def apply(self, feed: Source, polls_per_pass: int = POLLS_PER_PASS) -> None:
        """Apply the polls of ``feed`` in chronological order. Each ``feed_id`` must be unique."""
        lines = feed.lines.filter(self.is_unapplied())
        rows = self._run.extract(replace(feed, lines=lines), "left")
        for poll_times in batched(collect_poll_times(lines), polls_per_pass):
            self._apply_pass(
                filter_by_polls(lines, poll_times),
                filter_by_polls(rows, poll_times),
                poll_times,
            )

    def _apply_pass(
        self, lines: DataFrame, rows: DataFrame, poll_times: Sequence[datetime]
    ) -> None:
        run = self._run
        target = self._run.target
        pass_number = self._progress.passes + 1
        stored_keys = summarise_stored_keys(target.read(), lines)
        last_step = F.element_at("steps", -1)
        keys = compute_upsert_steps(rows, stored_keys, self._tolerance).withColumns(
            {
                "feed_id": last_step["feed_id"],
                "source_rows": last_step["inserted_rows"],
                "source_first_month": last_step["month"],
                "source_last_month": last_step["month"],
            }
        )
        keys = keys.withColumn(OUTCOME, classify(F.lit(True)))
        changes = KeyChangeManifest(
            keys, f"{run.report.keys_path}/pass={pass_number}", target.spec
        )
        run.await_checks()

        audit_entries = {}
        if audit_tables := self._records:
            audit_entries = {
                audit_tables.reports: self._report(changes, poll_times),
                audit_tables.versions: lines,
            }
            if audit_tables.journal is not None:
                audit_entries[audit_tables.journal] = build_journal_entries(
                    rows, changes.keys, target.read()
                )
        folders = {
            table.name: table.write_folder(entries, pass_number)
            for table, entries in audit_entries.items()
        }
        checkpoint = PollCheckpoint(
            self._progress.series, poll_times[-1].isoformat(), pass_number, folders
        )

        final_rows = rows.join(changes.keys.select("feed_id"), "feed_id", "left_semi")
        inserts = with_load_time(final_rows, F.col("polled_at"))
        changes.apply(target, inserts, marks={self._mark: asdict(checkpoint)})
        run.count(**changes.counters)
        self._progress = checkpoint
        self._publish_records()

    def _report(
        self, changes: KeyChangeManifest, poll_times: Sequence[datetime]
    ) -> DataFrame:
        """Build one report row per poll in a pass, including polls that changed nothing."""
        totals = (
            changes.keys.select(F.inline("steps"))
            .groupBy("polled_at")
            .agg(
                F.expr("count_if(deleted_rows = 0)"),
                F.expr("count_if(deleted_rows > 0)"),
                F.sum("deleted_rows"),
                F.sum("inserted_rows"),
            )
        )
        counts_by_poll = {poll_time: values for poll_time, *values in totals.collect()}
        run_report = self._run.report
        row_count = (
            run_report.existing_rows
            - run_report.deleted_rows
            + run_report.inserted_rows
        )
        report_rows = []
        for poll_time in poll_times:
            new, changed, deleted, inserted = counts_by_poll.get(
                poll_time, (0, 0, 0, 0)
            )
            row_count += inserted - deleted
            report_rows.append(
                dict(
                    zip(
                        POLL_REPORT_SCHEMA.names,
                        (poll_time, new, changed, deleted, row_count),
                    )
                )
            )
        return totals.sparkSession.createDataFrame(
            pa.Table.from_pylist(report_rows), POLL_REPORT_SCHEMA
        ).coalesce(1)

    def _publish_records(self) -> None:
        for table in self._records.tables if self._records else ():
            self._progress.publish(table)

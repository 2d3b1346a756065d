"""Shared infrastructure for job runs: locking, working folders, extraction and reporting."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator
from concurrent.futures import Future
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame

from martsync.concurrency import ActionPool
from martsync.filesystem import FileSystem
from martsync.operators.conform import Conformer, with_load_time
from martsync.operators.enrich import JoinType
from martsync.operators.volume import CRITICAL, RowCounter, VolumeLevels
from martsync.plans.changes import KeyChangeManifest
from martsync.sources.files import PARQUET, infer_format
from martsync.sources.quarantine import write_quarantine
from martsync.sources.snapshot import Snapshot, Source, take_snapshot
from martsync.sources.target import Target
from martsync.workspace import WorkFolder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOptions:
    """Settings shared by all jobs.

    Attributes:
        runs_folder: The parent of each run's folder. Defaults to ``spark.checkpoint.dir``.
        strict: Fail before modifying the target if any source row is rejected.
        stage_files: Whether upserts and appends snapshot a source that is not live. Disable it for
            files that do not change during a run, to avoid copying the whole source.
        volume_levels: The thresholds for the reported volume level.
    """

    runs_folder: str | None = None
    strict: bool = False
    stage_files: bool = True
    volume_levels: VolumeLevels = VolumeLevels()


@dataclass(frozen=True)
class SyncReport:
    """Metrics for one run, logged and stored as ``report.json`` in the run's ``folder``.

    Row counts include duplicates; key counts are distinct. Counts that do not apply to the job are
    ``None``. ``refused`` means the job left the target unchanged because the source was empty.
    """

    job: str
    folder: str
    started_at: str
    source_rows: int | None = None
    volume_level: str | None = None
    extracted_rows: int | None = None
    rejected_rows: int | None = None
    existing_rows: int | None = None
    new_keys: int | None = None
    changed_keys: int | None = None
    removed_keys: int | None = None
    skipped_keys: int | None = None
    late_rows: int | None = None
    deleted_rows: int = 0
    inserted_rows: int = 0
    refused: bool = False

    @property
    def accepted_rows(self) -> int:
        return (self.extracted_rows or 0) - (self.rejected_rows or 0)

    @property
    def rejects_path(self) -> str:
        """Path to the quarantined source rows that the target cannot store, with their ``bad_columns``."""
        return f"{self.folder}/rejects.parquet"

    @property
    def keys_path(self) -> str:
        """Path to the manifest of keys affected by the run, partitioned by ``outcome``."""
        return f"{self.folder}/keys.parquet"

    @property
    def late_path(self) -> str:
        """Path to a catch-up's ``late_rows``: versions that arrived after their poll, or a later one, was applied."""
        return f"{self.folder}/late.parquet"

    @property
    def skipped_path(self) -> str:
        """Path to a revert's ``skipped_keys``: keys not reverted because they had since been overwritten."""
        return f"{self.folder}/skipped.parquet"


class SyncRun:
    """The state and shared steps of one run. Create one with ``sync_run``."""

    def __init__(self, job: str, target: Target, options: RunOptions) -> None:
        self.target = target
        self.options = options
        self.folder = WorkFolder(target.spark, job, options.runs_folder)
        self.staging = WorkFolder(target.spark, "staging", self.folder.path)
        self.background = ActionPool(target.spark)
        self.report = SyncReport(job, self.folder.path, datetime.now(UTC).isoformat())
        self._checks: list[Future[dict[str, Any]]] = []

    def extract(self, source: Source, join: JoinType, stage: bool = False) -> DataFrame:
        """Return the valid source rows, cast to the target's types.

        With ``stage``, and for any live source, the joined rows and their keys are written once
        and all later steps read that snapshot. Rejected rows are quarantined in the background, and
        row counts are collected in the same pass; call ``await_checks`` before modifying the target.
        """
        spec = self.target.spec
        line_counter = RowCounter(source.lines)
        observed_source = replace(source, lines=line_counter.counted)
        count_lines = line_counter.total
        self._checks.append(
            self.background.submit(lambda: {"existing_rows": self.target.count()})
        )
        if stage or source.live:
            snapshot = take_snapshot(observed_source, join, self.staging)
            self._checks.append(self.background.submit(self._save_keys, snapshot))
            rows = rows_to_validate = snapshot.rows
            if infer_format(snapshot.path) != PARQUET:
                # The counter observed only the failed Parquet write, so count the source directly.
                count_lines = source.lines.count
        else:
            rows = source.joined(join)
            rows_to_validate = observed_source.joined(join)
        conformer = Conformer(rows, spec)
        count_lines = source.count_lines or count_lines
        self._checks.append(
            self.background.submit(
                self._validate, rows_to_validate, conformer, count_lines
            )
        )
        return conformer.accepted(rows)

    def _save_keys(self, snapshot: Snapshot) -> dict[str, Any]:
        snapshot.save_keys(self.target.spec)
        return {}

    def _validate(
        self, rows: DataFrame, conformer: Conformer, count_lines: Callable[[], int]
    ) -> dict[str, Any]:
        counter = RowCounter(rows)
        rejected_count = write_quarantine(
            conformer.rejected(counter.counted),
            self.report.rejects_path,
            self.options.strict,
        )
        source_count = count_lines()
        level = self.options.volume_levels.label(source_count)
        if level == CRITICAL:
            logger.warning("The source has grown to %d rows", source_count)
        return {
            "source_rows": source_count,
            "volume_level": level,
            "extracted_rows": counter.total(),
            "rejected_rows": rejected_count,
        }

    def await_checks(self) -> None:
        """Wait for the background quarantine and counts, add them to the report and re-raise any failure."""
        while self._checks:
            self.report = replace(self.report, **self._checks.pop().result())

    def refuses_empty_source(self, allow_empty: bool) -> bool:
        """Await the checks and return whether a job that propagates deletes must stop on an empty source.

        An empty source is far more likely to mean a broken extract than an absence of sales.
        """
        self.await_checks()
        if self.report.accepted_rows or allow_empty:
            return False
        logger.warning(
            "The source has no storable rows; %s stays as it is", self.target.name
        )
        self.report = replace(self.report, refused=True)
        return True

    def apply(
        self, keys: DataFrame, source_rows: DataFrame, load_time: datetime
    ) -> KeyChangeManifest:
        """Replace the stored rows for the compared ``keys`` with their source rows."""
        spec = self.target.spec
        changes = KeyChangeManifest(keys, self.report.keys_path, spec)
        self.await_checks()
        if changes:
            # An initial load inserts every row, so the join to the key manifest can be skipped.
            is_full_load = (
                changes.counters["inserted_rows"] == self.report.accepted_rows
            )
            inserts = source_rows if is_full_load else changes.incoming(source_rows)
            changes.apply(self.target, with_load_time(inserts, load_time, spec))
        self.count(**changes.counters)
        return changes

    def count(self, **counters: int) -> None:
        """Increment the report's counters."""
        totals = {
            name: (getattr(self.report, name) or 0) + increment
            for name, increment in counters.items()
        }
        self.report = replace(self.report, **totals)


@contextmanager
def sync_run(job: str, target: Target, options: RunOptions) -> Iterator[SyncRun]:
    """Run a job with an exclusive lock on ``target``. Staged files are removed afterwards, even on failure."""
    run = SyncRun(job, target, options)
    with target.writing(), run.staging, run.background:
        yield run
        run.await_checks()
    logger.info("%s", run.report)
    fs = FileSystem(target.spark, run.folder.path)
    fs.write_text(run.folder / "report.json", json.dumps(asdict(run.report)))

"""Target backed by a catalog table with one partition of sorted Parquet files per month."""

from __future__ import annotations

import hashlib
import json
import logging
import math
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce
from itertools import batched
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martsync.concurrency import run_concurrently
from martsync.operators.key_filter import (
    KEYS_PER_BLOCK,
    BloomFilter,
    compute_block_count,
    exceeds_filter_capacity,
)
from martsync.operators.months import gather_months, with_month
from martsync.operators.skew import fits_broadcast, hot_keys, lookup_join
from martsync.schema import SALES, TableSpec
from martsync.sources.catalog import DATA_PREFIX, ExternalTable
from martsync.sources.files import create_empty_df
from martsync.sources.lock import LockLostError, LockTiming
from martsync.sources.target import Target
from martsync.workspace import WorkFolder

logger = logging.getLogger(__name__)

# Limits the query plan size. Above this many months, adjacent months are read as a single range.
MAX_MONTH_JOINS = 16
MonthRange = Sequence[int]

_PENDING = "martsync.pending"
_MARKS = "martsync.marks"


@dataclass(frozen=True)
class PendingCommit:
    """The changes to commit after a run's files are written. Every step is idempotent.

    Attributes:
        folder: The run's output folder, with one subfolder per month.
        added: Months to add as new partitions.
        replaced: Months whose partition location is switched to the new files.
        extended: Months whose existing partition has the new files appended.
        dropped: Months to drop because they no longer have rows.
        marks: The table's progress markers after the commit.
    """

    folder: str
    added: list[int]
    replaced: list[int]
    extended: list[int]
    dropped: list[int]
    marks: dict[str, Any]


class MonthlyTable(Target):
    """An external table, partitioned by month, that any Spark SQL user can query by ``name``.

    Commits are not atomic across partitions or files. However, each commit is first recorded in
    a table property and, if interrupted, completed by the next lock holder, so a failed run
    neither loses nor duplicates rows.

    Superseded files remain under ``location``; see ``superseded_folders``.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        spec: TableSpec = SALES,
        lock_timing: LockTiming = LockTiming(),
    ) -> None:
        super().__init__(spark, name, spec, f"{name}__lock", lock_timing)
        self.live, self.staging, self.backup = (
            ExternalTable(
                spark, name + suffix, location, spec.stored, spec.month_column
            )
            for suffix in ("", "__staging", "__backup")
        )

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read the table, falling back to the backup during a swap. A missing table reads as empty."""
        table = next(
            (candidate for candidate in (self.live, self.backup) if candidate.exists()),
            None,
        )
        df = (
            table.read()
            if table
            else with_month(create_empty_df(self.spark, self.spec.stored), self.spec)
        )
        return (
            df
            if months is None
            else df.filter(F.col(self.spec.month_column).isin(*months))
        )

    def pinned(self) -> DataFrame:
        """Read directly from the current partition folders, bypassing the catalog."""
        return with_month(self.live.pinned(), self.spec)

    def layout(self) -> StructType:
        return self.live.read().schema

    def month_versions(self) -> dict[int, str]:
        """Return a hash of each month's file names, which changes whenever its rows do."""
        file_names = {
            month: "/".join(self.live.files.names(folder))
            for month, folder in self.live.folders().items()
        }
        return {
            month: hashlib.sha256(names.encode()).hexdigest()[:16]
            for month, names in file_names.items()
        }

    def marks(self) -> dict[str, Any]:
        """Return the progress markers that jobs committed with their rows."""
        return json.loads(self.live.properties().get(_MARKS, "{}"))

    def write(
        self,
        df: DataFrame,
        replacing: Collection[int] = (),
        *,
        gathered: bool = False,
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Clear the months in ``replacing``, append ``df`` and update ``marks`` in one all-or-nothing commit.

        Files in other months are not rewritten.
        """
        with self.writing() as lock:
            self.require_declared_ids()
            with self.live.new_folder() as folder:
                written_months = self._write_months(df, folder.path, gathered)
                lock.confirm()
            existing_months = set(self.live.partitions())
            overwrite_months = set(replacing)
            commit = PendingCommit(
                folder=folder.path,
                added=sorted(written_months - existing_months),
                replaced=sorted(written_months & existing_months & overwrite_months),
                extended=sorted((written_months & existing_months) - overwrite_months),
                dropped=sorted((existing_months & overwrite_months) - written_months),
                marks={**self.marks(), **marks} if marks else {},
            )
            lock.confirm()
            self.live.set_property(_PENDING, json.dumps(asdict(commit)))
            self._publish(commit)
            if not (commit.added or commit.replaced):
                folder.remove()

    def replace_keys(
        self,
        keys: DataFrame,
        months: Collection[int],
        df: DataFrame,
        *,
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Rewrite ``months`` without the rows matching ``keys`` and add ``df``. Other months are only appended to.

        If ``keys`` can be broadcast, retained rows are not shuffled. Otherwise, Bloom filters let
        most retained rows skip the shuffle, and only possible matches are joined against ``keys``.
        """
        spec = self.spec
        if not months:
            retained_dfs = []
        elif fits_broadcast(keys.select(*spec.key)):
            retained_dfs = [
                self.read(months).join(F.broadcast(keys), list(spec.key), "left_anti")
            ]
        else:
            max_key_count, groups = _plan_bloom_filter_groups(keys, months)
            skewed_keys = self._hot_keys(
                keys, months, exceeds_filter_capacity(max_key_count)
            )
            read_retained = partial(
                self._staying, keys, skewed_keys, compute_block_count(max_key_count)
            )
            retained_dfs = run_concurrently(
                self.spark, *(partial(read_retained, group) for group in groups)
            )
        rewritten_df = reduce(
            DataFrame.unionByName, retained_dfs, gather_months(df.to(spec.stored), spec)
        )
        self.write(rewritten_df, months, gathered=True, marks=marks)

    def _hot_keys(
        self, keys: DataFrame, months: Collection[int], filter_saturated: bool
    ) -> list[int]:
        """Find skewed keys from the row counts in ``keys`` if available, otherwise by scanning ``months``.

        A saturated Bloom filter also requires the scan, as it lets many false positives into the join.
        """
        if "target_rows" in keys.columns and not filter_saturated:
            return hot_keys(keys, self.spec.key, "target_rows")
        return hot_keys(self.read(months), self.spec.key)

    def _staying(
        self,
        keys: DataFrame,
        skewed_keys: list[int],
        block_count: int,
        spans: Sequence[MonthRange],
    ) -> DataFrame:
        """Return the rows in ``spans`` that do not match ``keys``, using one Bloom filter and one anti join.

        Each span has its own scan, so that no task has to sort files from several spans.
        """
        months = [month for span in spans for month in span]
        delete_keys = keys.filter(_overlaps_months(months)).select(*self.spec.key)
        bloom = BloomFilter(delete_keys, self.spec, block_count)
        unmatched_df = lookup_join(
            bloom.maybe_listed(self.read(months)),
            delete_keys,
            self.spec.key,
            "left_anti",
            skewed_keys,
        )
        if len(spans) > 1:
            # The join mixes months across tasks; repartition so each task does not write a small file per month.
            unmatched_df = gather_months(unmatched_df, self.spec)
        return reduce(
            DataFrame.unionByName,
            (bloom.surely_unlisted(self.read(span)) for span in spans),
            unmatched_df,
        )

    def replace_all(
        self, df: DataFrame, before_swap: Callable[[], None] = lambda: None
    ) -> None:
        """Write a staging table and swap it in, keeping the old table as a backup until the swap completes."""
        folder = WorkFolder(self.spark, DATA_PREFIX, self.live.location)
        with self.writing() as lock:
            try:
                self.staging.create()
                written_months = self._write_months(df, folder.path)
                before_swap()
                lock.confirm()
                self.staging.add_partitions(
                    self._month_folders(folder.path, written_months)
                )
                self.staging.set_property(_MARKS, json.dumps(self.marks()))
                lock.confirm()
                self.live.rename_to(self.backup)
                self.staging.rename_to(self.live)
            except LockLostError:
                # The new lock holder is now responsible for the staging and backup tables.
                folder.remove()
                raise
            except BaseException:
                swapped_in = not self.staging.exists()
                self._settle_swap()
                if not swapped_in:
                    folder.remove()
                raise
            self.backup.drop()

    def superseded_folders(self) -> list[str]:
        """List the month folders that are no longer referenced by any partition.

        The library never deletes data stored by earlier runs. Pass these folders to the storage's
        retention tooling once all queries that started before this call have finished.
        """
        with self.writing():
            fs, location = self.live.files, self.live.location
            in_use = {
                tuple(self.live.folder_of(month).split("/")[-2:])
                for month in self.live.partitions()
            }
            return [
                f"{location}/{run_dir}/{month_dir}"
                for run_dir in fs.names(location)
                if run_dir.startswith(f"{DATA_PREFIX}-")
                for month_dir in fs.names(f"{location}/{run_dir}")
                if (run_dir, month_dir) not in in_use
                and fs.names(f"{location}/{run_dir}/{month_dir}")
            ]

    def _prepare(self) -> None:
        self._settle_swap()
        table_existed = self.live.exists()
        self.live.ensure()
        if not table_existed:
            return
        self.live.require_external()
        pending_json = self.live.properties().get(_PENDING)
        if pending_json:
            logger.warning(
                "Finishing the changes that a stopped run began on %s", self.name
            )
            self._publish(PendingCommit(**json.loads(pending_json)))

    def _settle_swap(self) -> None:
        """Recover from an interrupted swap: keep the new table if it went live, otherwise restore the old one."""
        if self.backup.exists():
            if self.live.exists():
                self.backup.drop()
            else:
                self.backup.rename_to(self.live)
        if self.staging.exists():
            self.staging.drop()

    def _write_months(
        self, df: DataFrame, folder: str, gathered: bool = False
    ) -> set[int]:
        """Write sorted Parquet files partitioned by month and return the months written."""
        spec = self.spec
        prepare_partitions = with_month if gathered else gather_months
        (
            prepare_partitions(df.to(spec.stored), spec)
            .sortWithinPartitions(spec.month_column, *spec.sort_order)
            .write.partitionBy(spec.month_column)
            .parquet(folder)
        )
        partition_values = [
            name.partition("=")[2] for name in self.live.files.names(folder)
        ]
        if not all(value.lstrip("-").isdigit() for value in partition_values):
            raise ValueError(f"Rows without a {self.spec.time_column} cannot be stored")
        return set(map(int, partition_values))

    def _month_folders(self, folder: str, months: Collection[int]) -> dict[int, str]:
        return {month: f"{folder}/{self.spec.month_column}={month}" for month in months}

    def _publish(self, commit: PendingCommit) -> None:
        get_folders = partial(self._month_folders, commit.folder)
        run_concurrently(
            self.spark,
            partial(self.live.add_partitions, get_folders(commit.added)),
            partial(self.live.drop_partitions, commit.dropped),
            *(
                partial(self.live.point_at, path, month)
                for month, path in get_folders(commit.replaced).items()
            ),
            *(
                partial(self._extend, path, month)
                for month, path in get_folders(commit.extended).items()
            ),
        )
        if commit.marks:
            self.live.set_property(_MARKS, json.dumps(commit.marks))
        self.live.unset_property(_PENDING)
        self.spark.catalog.refreshTable(self.name)

    def _extend(self, folder: str, month: int) -> None:
        destination = self.live.folder_of(month)
        for name in self.live.files.names(folder):
            self.live.files.move(f"{folder}/{name}", f"{destination}/{name}")


def _overlaps_months(months: MonthRange) -> Column:
    """Build a predicate for keys whose stored month range overlaps ``months``, which must be ascending."""
    return F.expr(
        f"target_first_month <= {months[-1]} AND target_last_month >= {months[0]}"
    )


def _plan_bloom_filter_groups(
    keys: DataFrame, months: Collection[int]
) -> tuple[int, list[list[MonthRange]]]:
    """Return the largest key count of any span, and groups of adjacent spans that fit a Bloom filter of that size.

    Each filter and its anti join scan the whole key list, so spans share a filter where possible.
    """
    spans = list(batched(sorted(months), math.ceil(len(months) / MAX_MONTH_JOINS)))
    (key_counts,) = keys.agg(
        *(F.count_if(_overlaps_months(span)) for span in spans)
    ).collect()
    groups, remaining_capacity = [], 0
    for span, key_count in zip(spans, key_counts):
        if not groups or key_count > remaining_capacity:
            groups.append([])
            remaining_capacity = compute_block_count(max(key_counts)) * KEYS_PER_BLOCK
        groups[-1].append(span)
        remaining_capacity -= key_count
    return max(key_counts), groups

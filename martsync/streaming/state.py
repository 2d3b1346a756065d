"""Table-backed streaming state that persists between micro-batches.

The jobs need a key's state both before and after a batch. Spark's built-in stateful operators
offer that only through a Python function per key, which would send all rows of a hot key to
one task. Tables keep the work in JVM aggregations, and can be queried.

A batch reads only state written by earlier batches, so replaying it gives the same result.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martsync.operators.conform import conform
from martsync.operators.key_filter import prefilter_by_keys
from martsync.operators.polls import LateVersionsError
from martsync.operators.skew import lookup_join
from martsync.schema import FEED, KEY, SALES
from martsync.sources.catalog import BatchTable, OverwriteTable
from martsync.streaming.inbox import Stream
from martsync.workspace import WorkFolder

logger = logging.getLogger(__name__)

COMPACTION_INTERVAL = 16
VERSION_LOG_COLUMNS = ["feed_id", "polled_at", *KEY]


def get_late_versions_table(stream: Stream) -> BatchTable:
    """Return the table of late versions skipped by a stream with ``set_aside_late`` enabled."""
    return stream.batch_table("late", FEED)


class VersionLog:
    """Deduplicates the feed by recording the id, poll time and key of every delivered version.

    Keys are independent of each other, so an out-of-order or partial poll is applied normally,
    except for keys that an earlier batch already received from a later poll or, with
    ``whole_polls``, from the same poll. Such versions are late: they fail the batch before it
    changes anything, or go to the late versions table if ``set_aside_late`` is enabled.
    """

    def __init__(
        self,
        stream: Stream,
        columns: Sequence[str] = FEED.names,
        whole_polls: bool = True,
    ) -> None:
        self._stream = stream
        self._columns = [
            name for name in FEED.names if name in {*VERSION_LOG_COLUMNS, *columns}
        ]
        self._is_late = f"polled_at {'<=' if whole_polls else '<'} last_poll"
        self._table = stream.batch_table(
            "versions", StructType([FEED[name] for name in VERSION_LOG_COLUMNS])
        )
        self._table.ensure()
        self._late = get_late_versions_table(stream)
        self._late.ensure()

    @contextmanager
    def admit(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Deduplicate ``batch_df`` against earlier batches, log its new versions and yield those that are not late."""
        # A redelivered version keeps its poll time, so Parquet statistics can skip all older polls.
        min_polled_at = F.lit(
            batch_df.agg(F.min("polled_at").cast("string")).first()[0]
        ).cast("timestamp_ntz")
        logged_df = self._table.batches(0, batch_id - 1).filter(
            F.col("polled_at") >= min_polled_at
        )
        has_overlap = batch_id > 0 and not logged_df.isEmpty()
        with WorkFolder(self._stream.spark, "admitted", self._stream.folder) as staging:
            new_df = batch_df.select(self._columns).distinct()
            new_df = on_time_df = staging.save(
                (
                    new_df.join(logged_df, "feed_id", "left_anti")
                    if has_overlap
                    else new_df
                ),
                "fresh",
            )
            if has_overlap:
                last_polls = (
                    conform(logged_df, KEY)
                    .groupBy(*KEY)
                    .agg(F.max("polled_at").alias("last_poll"))
                )
                late_df = lookup_join(conform(new_df, KEY), last_polls, KEY).filter(
                    self._is_late
                )
                late_ids = staging.save(late_df.select("feed_id"), "late")
                self._set_aside(batch_df, batch_id, late_ids)
                on_time_df = new_df.join(late_ids, "feed_id", "left_anti")
            self._table.add(batch_id, new_df)
            yield on_time_df

    def _set_aside(
        self, batch_df: DataFrame, batch_id: int, late_ids: DataFrame
    ) -> None:
        count = late_ids.count()
        if count and not self._stream.set_aside_late:
            raise LateVersionsError(
                f"{count} versions came after their key's versions of the same or a later poll had been applied. "
                f"Resume with set_aside_late to go on and keep them in {self._late.name}."
            )
        if count:
            logger.warning(
                "Setting %d late versions aside in %s", count, self._late.name
            )
            self._late.add(
                batch_id, batch_df.distinct().join(late_ids, "feed_id", "left_semi")
            )


class KeyedState:
    """Per-key state that ``merge`` can combine, such as each key's latest version.

    A batch writes a partition with only its own keys. Every ``compact_every`` batches the partitions
    are compacted into one, so the state grows with the number of keys, not the length of the feed.
    """

    def __init__(
        self,
        table: BatchTable,
        merge: Callable[[DataFrame], DataFrame],
        compact_every: int = COMPACTION_INTERVAL,
    ) -> None:
        table.ensure()
        table.require_external()
        self._table = table
        self._merge = merge
        self._compact_every = compact_every

    def before(self, batch_id: int, keys: DataFrame) -> DataFrame:
        """Return the unmerged state rows that earlier batches wrote for ``keys``."""
        return prefilter_by_keys(self._earlier(batch_id), keys).join(
            keys.select(*KEY).distinct(), KEY, "left_semi"
        )

    def update(self, batch_id: int, df: DataFrame) -> None:
        """Write the batch's state partition and drop the partitions no longer needed, even for a replay."""
        state_df = self._merge(df)
        if batch_id % self._compact_every == 0:
            # Sort by id so that a batch's id range filters can skip most of the compacted data.
            state_df = self._merge(
                state_df.unionByName(self._earlier(batch_id))
            ).orderBy(*SALES.key_ids)
        self._table.add(batch_id, state_df)
        self._table.drop_partitions(
            [
                partition
                for partition in self._table.partitions()
                if partition < self._base(batch_id)
            ]
        )

    def _earlier(self, batch_id: int) -> DataFrame:
        return self._table.batches(self._base(batch_id), batch_id - 1)

    def _base(self, batch_id: int) -> int:
        """Return the id of the last compaction batch before ``batch_id``."""
        return (batch_id - 1) // self._compact_every * self._compact_every


def add_to_totals(
    table: OverwriteTable,
    batch_id: int,
    changes: DataFrame,
    by: Sequence[str],
    count_column: str,
) -> None:
    """Add a batch's signed ``changes`` to running totals, exactly once.

    Groups whose ``count_column`` falls to zero are removed.
    """
    if table.version() == batch_id:
        return
    sum_exprs = (
        F.sum(name).alias(name) for name in table.schema.names if name not in by
    )
    totals = table.read().unionByName(changes).groupBy(*by).agg(*sum_exprs)
    table.replace(totals.filter(F.col(count_column) != 0), batch_id)

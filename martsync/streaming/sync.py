"""Keep the target in sync with the line feed as polls arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martsync.functions.costs import Tolerance
from martsync.operators.conform import with_load_time
from martsync.operators.polls import get_new_key_first_versions, summarise_stored_keys
from martsync.plans.catch_up import PollApplier
from martsync.plans.run import RunOptions, sync_run
from martsync.sources.monthly_table import MonthlyTable
from martsync.sources.snapshot import Source
from martsync.sources.target import Target
from martsync.streaming.inbox import Stream
from martsync.streaming.state import VersionLog


def start_upserts(
    stream: Stream,
    accounts: DataFrame,
    target: MonthlyTable,
    *,
    tolerance: Tolerance = Tolerance(),
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Apply each incoming poll as a cost upsert, using the poll time as the load time.

    Each micro-batch is a separate run that acquires the target's lock, re-reads ``accounts`` and
    writes its rejected rows and report to a run folder. Batch jobs can run between micro-batches.
    """
    version_log = VersionLog(stream)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with version_log.admit(batch_df, batch_id) as new_df, sync_run(
            "stream_upsert", target, options
        ) as run:
            feed = Source(new_df, run.staging.save(accounts, "accounts"))
            PollApplier(
                run, stream.name, stream.batch_token(batch_id), tolerance=tolerance
            ).apply(feed)

    return stream.start(process_batch)


def start_appends(
    stream: Stream,
    accounts: DataFrame,
    target: Target,
    *,
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Insert the first delivered version of each key that is missing from the target.

    Replays are idempotent, because the keys already exist in the target.
    """
    version_log = VersionLog(stream)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with version_log.admit(batch_df, batch_id) as new_df, sync_run(
            "stream_append", target, options
        ) as run:
            feed = Source(new_df, run.staging.save(accounts, "accounts"))
            inserts_df = get_new_key_first_versions(
                run.extract(feed, "inner"),
                summarise_stored_keys(target.read(), feed.lines),
            )
            run.await_checks()
            target.write(with_load_time(inserts_df, F.col("polled_at")))
            run.count(inserted_rows=target.count() - run.report.existing_rows)

    return stream.start(process_batch)

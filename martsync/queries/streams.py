"""The streaming jobs, run over a recorded feed.

Rows arrive in several batches. The job stops after each batch and restarts from its
checkpoint, so every query also exercises checkpoint recovery.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martsync.operators.polls import JOURNAL_SCHEMA, filter_by_polls, collect_poll_times
from martsync.plans.catch_up import POLL_REPORT_SCHEMA, run_catch_up
from martsync.plans.revert import revert_run
from martsync.queries import definitions as sql
from martsync.queries.dataset import ScratchDataset
from martsync.schema import ACCOUNTS, FEED, TEXT_EXTRACT
from martsync.sources.files import CSV, create_empty_df
from martsync.sources.snapshot import Source
from martsync.streaming import ingest, monitors, sync
from martsync.streaming.inbox import Inbox, Stream

DELIVERIES = 2
REVERTED_RUN = datetime(2025, 4, 1, 5, 15)


def _run_stream(
    context: Stream,
    batches: Iterable[DataFrame],
    start: Callable[[Stream], StreamingQuery],
) -> Stream:
    for batch_df in batches:
        context.inbox.deliver(batch_df)
        start(context).awaitTermination()
    return context


def _replay_feed(
    dataset: ScratchDataset, start: Callable[[Stream], StreamingQuery]
) -> Stream:
    """Replay the dataset's feed in order, without splitting a poll across batches."""
    feed = dataset["line_feed"]
    poll_times = collect_poll_times(feed)
    batches = [
        filter_by_polls(feed, chunk)
        for chunk in batched(poll_times, math.ceil(len(poll_times) / DELIVERIES) or 1)
    ]
    landing_zone = Inbox(dataset.spark, dataset.folder / "inbox", FEED)
    return _run_stream(
        Stream(landing_zone, dataset.name, dataset.folder / "stream"),
        batches or [feed],
        start,
    )


def stream_sync_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the cost upsert to each poll as it arrives and return the target."""
    with ScratchDataset(spark, data_dir) as dataset:
        _replay_feed(
            dataset,
            lambda context: sync.start_upserts(
                context, dataset["shop_accounts"], dataset.target
            ),
        )
        return dataset.target.pinned()


def _build_poll_replay_sql(source: str, target: str) -> str:
    """Build the CTEs that replay polls in order; the recursive ``played`` CTE tracks each key's stored costs."""
    return f"""
WITH RECURSIVE s AS {source}, t AS {target},
offers AS (
    SELECT *, row_number() OVER (PARTITION BY {sql.KEY_COLUMNS} ORDER BY polled_at) AS turn
    FROM (SELECT {sql.KEY_COLUMNS}, polled_at, feed_id, {sql.COST} AS x FROM s
        QUALIFY row_number() OVER (
            PARTITION BY {sql.KEY_COLUMNS}, polled_at ORDER BY updated_at DESC NULLS LAST, feed_id DESC) = 1)),
played AS (
    SELECT {sql.KEY_COLUMNS}, 0::BIGINT AS turn, NULL::TIMESTAMP AS polled_at, 0::BIGINT AS rows_before,
        false AS stores, coalesce(costs, []) AS costs, NULL::BIGINT AS stored_id
    FROM (SELECT DISTINCT {sql.KEY_COLUMNS} FROM s)
    LEFT JOIN (SELECT {sql.KEY_COLUMNS}, list({sql.COST}) AS costs FROM t GROUP BY ALL) USING ({sql.KEY_COLUMNS})
    UNION ALL
    SELECT {sql.KEY_COLUMNS}, o.turn, o.polled_at, len(costs),
        len(costs) = 0 OR len([y FOR y IN costs IF {sql.exceeds_tolerance("x", "y")}]) > 0 AS replaces,
        if(replaces, [x], costs), if(replaces, feed_id, stored_id)
    FROM played p JOIN offers o USING ({sql.KEY_COLUMNS}) WHERE o.turn = p.turn + 1),
loaded AS (FROM s WHERE feed_id IN (SELECT max_by(stored_id, turn) FROM played GROUP BY {sql.KEY_COLUMNS}))
"""


_VERSIONS = "(SELECT DISTINCT * FROM line_feed)"
_POLL_TIME = "date_trunc('second', polled_at)"
_PLAYED_TARGET = sql.build_target(sql.anti_join("t", "loaded"), "loaded", _POLL_TIME)

STREAM_SYNC_UPSERT_SQL = (
    _build_poll_replay_sql(sql.loadable("LEFT", _VERSIONS), "(FROM mart_lines)")
    + _PLAYED_TARGET
)


def stream_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming upsert with no existing target and return the table built from the feed alone."""
    with ScratchDataset(spark, data_dir) as dataset:
        target = dataset.missing_target()
        _replay_feed(
            dataset,
            lambda context: sync.start_upserts(
                context, dataset["shop_accounts"], target
            ),
        )
        target.ensure()
        return target.pinned()


STREAM_SYNC_SQL = (
    _build_poll_replay_sql(sql.loadable("LEFT", _VERSIONS), sql.EMPTY_TARGET)
    + _PLAYED_TARGET
)


def stream_sync_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the insert-only sync to each poll as it arrives and return the target."""
    with ScratchDataset(spark, data_dir) as dataset:
        _replay_feed(
            dataset,
            lambda context: sync.start_appends(
                context, dataset["shop_accounts"], dataset.target
            ),
        )
        return dataset.target.pinned()


STREAM_SYNC_APPEND_SQL = f"""
WITH s AS {sql.loadable("INNER", _VERSIONS)},
loaded AS (
    FROM {sql.anti_join("s", "mart_lines")}
    QUALIFY rank() OVER (PARTITION BY {sql.KEY_COLUMNS} ORDER BY polled_at, updated_at NULLS FIRST, feed_id) = 1)
{sql.build_target("mart_lines", "loaded", _POLL_TIME)}"""


def catch_up_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the polls missed during an outage, without account attributes, and return a report per poll."""
    with ScratchDataset(spark, data_dir) as dataset:
        reports = dataset.batch_table("reports", POLL_REPORT_SCHEMA)
        run_catch_up(
            Source(dataset["line_feed"], create_empty_df(spark, ACCOUNTS)),
            dataset.target,
            reports,
        )
        return reports.pinned()


_STORABLE_VERSIONS = f"""(
    FROM {sql.fill_null_keys("line_feed")}
    WHERE sold_at IS NOT NULL AND {sql.format_columns("coalesce({0}, 0) >= 0", sql.ID_COLUMNS, " AND ")})"""
CATCH_UP_POLLS_SQL = f"""{_build_poll_replay_sql(_STORABLE_VERSIONS, "(FROM mart_lines)")}
SELECT *, ((SELECT count(*) FROM t)
    + sum(new_keys + changed_keys - deleted_rows) OVER (ORDER BY polled_at))::BIGINT AS rows_after
FROM (SELECT polled_at, count(*) FILTER (rows_before = 0) AS new_keys,
        count(*) FILTER (rows_before > 0) AS changed_keys, coalesce(sum(rows_before), 0)::BIGINT AS deleted_rows
    FROM (SELECT DISTINCT polled_at FROM line_feed) LEFT JOIN (FROM played WHERE stores) USING (polled_at)
    GROUP BY ALL)"""


def revert_sync_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all polls, roll back the one at ``REVERTED_RUN`` and return the target."""
    with ScratchDataset(spark, data_dir) as dataset:
        reports = dataset.batch_table("reports", POLL_REPORT_SCHEMA)
        journal = dataset.batch_table("journal", JOURNAL_SCHEMA)
        run_catch_up(
            Source(dataset["line_feed"], dataset["shop_accounts"]),
            dataset.target,
            reports,
            journal=journal,
        )
        revert_run(dataset.target, journal, REVERTED_RUN)
        return dataset.target.pinned()


REVERT_SYNC_RUN_SQL = f"""{_build_poll_replay_sql(sql.loadable("LEFT", _VERSIONS), "(FROM mart_lines)")},
standing AS (
    FROM played WHERE stores
    QUALIFY polled_at != TIMESTAMP '{REVERTED_RUN}' OR turn < max(turn) OVER (PARTITION BY {sql.KEY_COLUMNS})),
kept AS (FROM s WHERE feed_id IN (SELECT max_by(stored_id, turn) FROM standing GROUP BY {sql.KEY_COLUMNS}))
{sql.build_target(sql.anti_join("t", "kept"), "kept", _POLL_TIME)}"""


def stream_poll_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-poll metrics on volume, redeliveries, new keys, outdated versions and backdated sales."""
    with ScratchDataset(spark, data_dir) as dataset:
        replay_context = _replay_feed(
            dataset,
            lambda context: monitors.start_poll_counters(
                context, dataset["mart_lines"]
            ),
        )
        return monitors.get_counters_table(replay_context).pinned()


STREAM_POLL_COUNTERS_SQL = f"""
WITH feed AS (SELECT *, {sql.LINE_KEY} AS line_key FROM line_feed)
SELECT polled_at, count(*) AS delivered_rows, count(DISTINCT feed_id) AS versions,
    count(DISTINCT line_key) FILTER (is_new) AS new_keys,
    count(DISTINCT feed_id) FILTER (outdated) AS outdated_versions,
    count(DISTINCT feed_id) FILTER (sold_at < date_trunc('month', polled_at)) AS backdated_versions
FROM (SELECT *,
        line_key NOT IN (SELECT {sql.LINE_KEY} FROM mart_lines)
            AND NOT EXISTS (FROM feed e WHERE e.line_key = v.line_key AND e.polled_at < v.polled_at) AS is_new,
        EXISTS (FROM feed e WHERE e.line_key = v.line_key AND e.polled_at < v.polled_at
            AND e.updated_at > v.updated_at) AS outdated
    FROM feed v)
GROUP BY ALL"""


def stream_cost_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each version whose cost differs from the previously received version of its key."""
    with ScratchDataset(spark, data_dir) as dataset:
        return monitors.get_alerts_table(
            _replay_feed(dataset, monitors.start_cost_alerts)
        ).pinned()


STREAM_COST_ALERTS_SQL = f"""
FROM (SELECT feed_id, polled_at, {sql.KEY_COLUMNS},
        lag({sql.COST}) OVER (PARTITION BY {sql.KEY_COLUMNS} ORDER BY polled_at, feed_id) AS old_cost,
        {sql.COST} AS new_cost
    FROM {sql.fill_null_keys(_VERSIONS)})
WHERE {sql.exceeds_tolerance("new_cost", "old_cost")}"""


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, revenue and cost per account and day, using the latest version of each key."""
    with ScratchDataset(spark, data_dir) as dataset:
        return monitors.get_totals_table(
            _replay_feed(dataset, monitors.start_daily_totals)
        ).pinned()


STREAM_DAILY_TOTALS_SQL = f"""
SELECT account_id, sold_at::DATE AS sale_date, count(*) AS line_count,
    coalesce(sum(price_total), 0) AS revenue, coalesce(sum(cost_total), 0) AS cost
FROM (FROM {sql.fill_null_keys("line_feed")} WHERE sold_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {sql.KEY_COLUMNS} ORDER BY updated_at DESC NULLS LAST, feed_id DESC) = 1)
GROUP BY ALL"""


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of CSV files and summarize the accepted and quarantined rows per account."""
    with ScratchDataset(spark, data_dir) as dataset:
        raw_df = dataset["staged_text"]
        target = dataset.missing_target()
        landing_zone = Inbox(spark, dataset.folder / "inbox", TEXT_EXTRACT, CSV)
        hash_bucket = F.pmod(F.hash(*raw_df.columns), DELIVERIES)
        replay_context = _run_stream(
            Stream(landing_zone, dataset.name, dataset.folder / "stream"),
            (
                raw_df.filter(hash_bucket == batch_index)
                for batch_index in range(DELIVERIES)
            ),
            lambda context: ingest.start_ingest(context, target),
        )
        return ingest.summarize_ingest(
            target.pinned(), ingest.get_quarantine_table(replay_context).pinned()
        )


STREAM_CSV_INGEST_SQL = f"""
SELECT coalesce(account_id, '') AS account_id, count(*) FILTER (storable) AS accepted_rows,
    count(*) FILTER (NOT storable) AS rejected_rows, max(parsed) FILTER (storable) AS last_sold_at
FROM (SELECT account_id, {sql.TEXT_STORABLE} AS storable, {sql.PARSED_TIMESTAMP} AS parsed FROM staged_text)
GROUP BY 1"""

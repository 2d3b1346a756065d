"""Tests that streaming jobs produce the same results regardless of batching, restarts and replays."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from martsync.concurrency import run_concurrently
from martsync.plans.catch_up import POLL_REPORT_SCHEMA, run_catch_up
from martsync.queries import streams
from martsync.queries.dataset import ScratchDataset
from martsync.schema import ACCOUNTS, FEED, ID, KEY, TEXT, TEXT_EXTRACT, struct
from martsync.sources.catalog import BatchTable
from martsync.sources.snapshot import Source
from martsync.streaming import ingest, monitors, sync
from martsync.streaming.inbox import Inbox, Stream, find_obsolete_state_folders
from martsync.streaming.state import KeyedState
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    ACCOUNT,
    NOW,
    Stopped,
    assert_same_table,
    create_df,
    line,
    run_sql,
    stop,
    stored,
    values,
    write_tables,
)

TABLES = generate_edge_case_tables(seed=1)
POLLS = sorted({row["polled_at"] for row in TABLES["line_feed"]})


class CrashBeforeCommit(Stream):
    """Stream context that fails after processing a batch, so Spark replays the batch on restart."""

    def start(self, handle_batch):
        return super().start(
            lambda batch_df, batch_id: stop(handle_batch(batch_df, batch_id))
        )


def run_with_replay(stream: Stream, start_query) -> None:
    with pytest.raises(StreamingQueryException, match="Stopped"):
        start_query(
            CrashBeforeCommit(stream.inbox, stream.name, stream.folder)
        ).awaitTermination()
    start_query(stream).awaitTermination()


def version(feed_id: int, poll_index: int, **fields) -> dict:
    return line(feed_id=feed_id, polled_at=NOW + timedelta(hours=poll_index), **fields)


def create_feed_stream(spark, folder: Path, name: str, **options) -> Stream:
    return Stream(
        Inbox(spark, str(folder / "inbox"), FEED),
        name,
        str(folder / "stream"),
        **options,
    )


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("feed"), **TABLES)


def test_all_jobs_are_idempotent_on_batch_replay(spark, data_dir):
    poll_groups = [POLLS[:1], POLLS[1:2], POLLS[2:3], POLLS[3:]]
    feed_batches = [
        [row for row in TABLES["line_feed"] if row["polled_at"] in group]
        for group in poll_groups
    ]
    csv_batches = [TABLES["staged_text"][offset::3] for offset in range(3)]

    def check_job(
        reference_sql,
        start_query,
        read_result,
        batches=feed_batches,
        schema=FEED,
        file_format="parquet",
    ):
        with ScratchDataset(spark, data_dir) as dataset:
            landing_zone = Inbox(spark, dataset.folder / "inbox", schema, file_format)
            stream = Stream(landing_zone, dataset.name, dataset.folder / "stream")
            for rows in batches:
                landing_zone.deliver(create_df(spark, rows, schema).coalesce(2))
                run_with_replay(stream, lambda stream: start_query(dataset, stream))
            assert_same_table(
                read_result(dataset, stream).toArrow(), run_sql(reference_sql, data_dir)
            )

    run_concurrently(
        spark,
        lambda: check_job(
            streams.STREAM_SYNC_UPSERT_SQL,
            lambda dataset, stream: sync.start_upserts(
                stream, dataset["shop_accounts"], dataset.target
            ),
            lambda dataset, stream: dataset.target.read(),
        ),
        lambda: check_job(
            streams.STREAM_SYNC_APPEND_SQL,
            lambda dataset, stream: sync.start_appends(
                stream, dataset["shop_accounts"], dataset.target
            ),
            lambda dataset, stream: dataset.target.read(),
        ),
        lambda: check_job(
            streams.STREAM_POLL_COUNTERS_SQL,
            lambda dataset, stream: monitors.start_poll_counters(
                stream, dataset["mart_lines"]
            ),
            lambda dataset, stream: monitors.get_counters_table(stream).read(),
        ),
        lambda: check_job(
            streams.STREAM_COST_ALERTS_SQL,
            lambda dataset, stream: monitors.start_cost_alerts(stream),
            lambda dataset, stream: monitors.get_alerts_table(stream).pinned(),
        ),
        lambda: check_job(
            streams.STREAM_DAILY_TOTALS_SQL,
            lambda dataset, stream: monitors.start_daily_totals(stream),
            lambda dataset, stream: monitors.get_totals_table(stream).read(),
        ),
        lambda: check_job(
            streams.STREAM_CSV_INGEST_SQL,
            lambda dataset, stream: ingest.start_ingest(
                stream, dataset.missing_target()
            ),
            lambda dataset, stream: ingest.summarize_ingest(
                dataset.missing_target().read(),
                ingest.get_quarantine_table(stream).read(),
            ),
            csv_batches,
            TEXT_EXTRACT,
            "csv",
        ),
    )


def test_non_idempotent_polls_are_applied_exactly_once(spark, target, tmp_path):
    target.write(create_df(spark, [stored(cost_total=90)]))
    stream = create_feed_stream(spark, tmp_path, target.name)
    costs = ["89.992", "90.008", "90.016"]
    polls_df = create_df(
        spark,
        [version(index, index, cost_total=cost) for index, cost in enumerate(costs)],
        FEED,
    )

    def start_query(stream):
        return sync.start_upserts(stream, create_df(spark, [ACCOUNT], ACCOUNTS), target)

    stream.inbox.deliver(polls_df)
    run_with_replay(stream, start_query)
    stream.inbox.deliver(polls_df)
    start_query(stream).awaitTermination()

    assert values(target.read(), "cost_total", "created_at") == [
        (90.016, NOW + timedelta(hours=2))
    ]


def test_poll_split_across_batches_is_fully_counted(spark, tmp_path, table_name):
    stream = create_feed_stream(spark, tmp_path, table_name)
    first_row = version(1, 0, updated_at=NOW)
    for rows in ([first_row], [first_row, version(2, 0), version(3, 0, line_id=2)]):
        stream.inbox.deliver(create_df(spark, rows, FEED))
        monitors.start_poll_counters(stream, create_df(spark, [])).awaitTermination()
    assert tuple(monitors.get_counters_table(stream).read().first()) == (
        NOW,
        4,
        3,
        2,
        0,
        3,
    )


def test_running_stream_processes_new_files(spark, tmp_path, table_name):
    stream = create_feed_stream(
        spark, tmp_path, table_name, trigger={"processingTime": "100 milliseconds"}
    )
    query = monitors.start_cost_alerts(stream)
    try:
        for index, cost in enumerate([90, 95]):
            stream.inbox.deliver(
                create_df(spark, [version(index, index, cost_total=cost)], FEED)
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(monitors.get_alerts_table(stream).read(), "old_cost", "new_cost") == [
        (100, 105)
    ]


def test_batch_token_is_stable_on_restart_and_changes_with_new_checkpoint(
    spark, tmp_path, table_name
):
    stream = create_feed_stream(spark, tmp_path, table_name)
    tokens = []
    stream.inbox.deliver(create_df(spark, [version(1, 0)], FEED))

    def start_query(stream):
        return stream.start(
            lambda batch_df, batch_id: tokens.append(stream.batch_token(batch_id))
        )

    run_with_replay(stream, start_query)
    Path(stream.folder).rename(tmp_path / "earlier life")
    start_query(stream).awaitTermination()
    assert tokens[0] == tokens[1] != tokens[2]


def test_keyed_state_compaction_preserves_values(spark, tmp_path, table_name):
    schema = struct(account_id=TEXT, document_id=ID, line_id=ID, best=ID)
    table = BatchTable(spark, f"{table_name}_state", str(tmp_path / "state"), schema)
    state = KeyedState(
        table,
        lambda df: df.groupBy(*KEY).agg(F.max("best").alias("best")),
        compact_every=2,
    )
    keys_df = create_df(spark, [line(1), line(2)], schema)
    prior_states = []
    for batch_id, (line_id, value) in enumerate([(1, 5), (2, 1), (1, 3), (2, 9)]):
        state.update(batch_id, create_df(spark, [line(line_id, best=value)], schema))
        prior_states.append(values(state.before(batch_id, keys_df), "line_id", "best"))

    assert prior_states == [[], [(1, 5)], [(1, 5), (2, 1)], [(1, 5), (2, 1)]]
    assert values(state.before(4, keys_df), "line_id", "best") == [
        (1, 5),
        (2, 1),
        (2, 9),
    ]
    assert table.partitions() == [2, 3]
    obsolete_folders = find_obsolete_state_folders(spark, table_name, str(tmp_path))
    assert [Path(folder).name[:6] for folder in obsolete_folders] == [
        "data-0",
        "data-1",
    ]


def test_catch_up_resumes_after_last_completed_pass(spark, data_dir, monkeypatch):
    with ScratchDataset(spark, data_dir) as dataset:
        reports = dataset.batch_table("r", POLL_REPORT_SCHEMA)
        target = dataset.target
        empty_accounts_df = create_df(spark, [], ACCOUNTS)

        def catch_up(polls):
            feed_df = create_df(
                spark,
                [row for row in TABLES["line_feed"] if row["polled_at"] in polls],
                FEED,
            )
            return run_catch_up(
                Source(feed_df, empty_accounts_df), target, reports, polls_per_pass=3
            )

        for table, method_name, polls in (
            (target, "write", POLLS[:1]),
            (reports, "add_partitions", POLLS[:2]),
        ):
            with monkeypatch.context() as patch, pytest.raises(Stopped):
                patch.setattr(table, method_name, stop)
                catch_up(polls)
        catch_up(POLLS)

        assert catch_up(POLLS).inserted_rows == 0
        assert_same_table(
            reports.pinned().toArrow(), run_sql(streams.CATCH_UP_POLLS_SQL, data_dir)
        )
        assert (
            target.count() == values(reports.read(), "polled_at", "rows_after")[-1][1]
        )

"""Tests for the writer lock, which serializes concurrent runs on the same target."""

from __future__ import annotations

import time

import pytest

from martsync.concurrency import run_concurrently
from martsync.queries import syncs
from martsync.sources.lock import LockLostError, LockTiming, WriterLock
from martsync.sources.monthly_table import MonthlyTable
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

SHORT_LOCK_TIMING = LockTiming(wait=2.5, abandon_after=1, poll=0.02)


def test_lock_is_mutually_exclusive(spark, table_name):
    events = []

    def hold_lock():
        with WriterLock(spark, table_name, LockTiming(poll=0.01)):
            events.append("in")
            time.sleep(0.05)
            events.append("out")

    run_concurrently(spark, *[hold_lock] * 6)
    assert events == ["in", "out"] * 6


def test_lock_is_released_on_exception(spark, table_name):
    with pytest.raises(Stopped), WriterLock(spark, table_name):
        stop()
    assert not spark.catalog.tableExists(table_name)


def test_heartbeat_prevents_lock_expiry(spark, table_name):
    with WriterLock(spark, table_name, SHORT_LOCK_TIMING) as holder:
        with pytest.raises(TimeoutError), WriterLock(
            spark, table_name, SHORT_LOCK_TIMING
        ):
            pass
        holder.confirm()


def test_stale_holder_loses_lock_and_cannot_release_it_after_takeover(
    spark, table_name
):
    stale_holder = WriterLock(
        spark, table_name, LockTiming(abandon_after=3600)
    ).__enter__()
    with WriterLock(spark, table_name, SHORT_LOCK_TIMING) as new_holder:
        with pytest.raises(LockLostError):
            stale_holder.confirm()
        stale_holder.__exit__()
        new_holder.confirm()


def test_write_is_not_committed_after_lock_is_lost(spark, target):
    with target.writing():
        MonthlyTable(
            spark, target.name, target.live.location, lock_timing=SHORT_LOCK_TIMING
        ).write(create_df(spark, [stored(1)]))
        with pytest.raises(LockLostError):
            target.write(create_df(spark, [stored(2)]))
    assert values(target.read(), "line_id") == [1]


def test_concurrent_append_and_upsert_load_each_row_once(spark, samples):
    data_dir = str(samples / "sf0.001")
    assert_same_table(
        syncs.overlapping_sync_runs(spark, data_dir).toArrow(),
        run_sql(syncs.SYNC_UPSERT_SQL, data_dir),
    )


def test_concurrent_refresh_and_upsert_are_serializable(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        source_lines=[line(1, cost_total=95), line(2), line(3, account_id="unlisted")],
        shop_accounts=[ACCOUNT],
        mart_lines=[stored(1), stored(9)],
        sync_control=[{"sync_scope": "*", "run_ts": NOW, "force_full": True}],
    )
    refresh_last = [(1, 95), (2, 90)]
    upsert_last = [*refresh_last, (3, 90)]
    assert values(
        syncs.overlapping_sync_runs(spark, data_dir), "line_id", "cost_total"
    ) in (refresh_last, upsert_last)


def test_two_waiters_acquire_stale_lock_sequentially(spark, table_name):
    class SlowDropLock(WriterLock):
        """Lock that delays DROP statements long enough for the other waiter to attempt a takeover."""

        def _sql(self, statement):
            time.sleep(0.5 * statement.startswith("DROP"))
            return super()._sql(statement)

    def hold_lock(lock_cls):
        with lock_cls(
            spark, table_name, LockTiming(wait=30, abandon_after=2, poll=0.02)
        ) as lock:
            time.sleep(1)
            lock.confirm()

    stale_holder = WriterLock(
        spark, table_name, LockTiming(abandon_after=3600)
    ).__enter__()
    run_concurrently(
        spark, lambda: hold_lock(SlowDropLock), lambda: hold_lock(WriterLock)
    )
    stale_holder.__exit__()


def test_previous_holder_heartbeat_does_not_renew_new_lock(spark, table_name):
    with WriterLock(spark, table_name, SHORT_LOCK_TIMING):
        spark.sql(f"DROP VIEW {table_name}")
        with WriterLock(spark, table_name, LockTiming(abandon_after=3600)):
            with WriterLock(
                spark, table_name, LockTiming(wait=10, abandon_after=1, poll=0.02)
            ) as third_holder:
                third_holder.confirm()

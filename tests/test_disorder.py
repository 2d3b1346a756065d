"""Tests that late polls, split polls and lost checkpoints either give correct output or fail without modifying it."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from martsync.concurrency import run_concurrently
from martsync.operators.polls import LateVersionsError
from martsync.plans.catch_up import POLL_REPORT_SCHEMA, run_catch_up
from martsync.schema import ACCOUNTS, FEED
from martsync.sources.catalog import BatchTable
from martsync.sources.monthly_table import MonthlyTable
from martsync.sources.snapshot import Source
from martsync.streaming import ingest, monitors, sync
from martsync.streaming.state import get_late_versions_table
from tests.support import (
    ACCOUNT,
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    NOW,
    create_df,
    values,
)
from tests.test_streams import create_feed_stream, version

# Line 1 costs 90 in poll 0 and 95 in poll 2.
IN_ORDER = [
    version(10, 0, cost_total=90, updated_at=MARCH),
    version(30, 2, cost_total=95, updated_at=FEBRUARY),
]
OTHER_KEYS = [
    version(21, 1, line_id=2, cost_total=1),
    version(31, 2, line_id=3, cost_total=2),
]
LATE_POLL = [version(20, 1, cost_total=99, updated_at=APRIL)]
SECOND_PART = [version(29, 2, cost_total=80, updated_at=JANUARY)]


class StreamingJobHarness:
    """Test harness that runs a streaming job with an isolated inbox and target table."""

    def __init__(self, job_type: str, spark, folder, name: str) -> None:
        self.kind, self.spark = job_type, spark
        self.stream = create_feed_stream(spark, folder / job_type, f"{name}_{job_type}")
        self.target = MonthlyTable(
            spark, f"{name}_{job_type}", str(folder / job_type / "target")
        )

    def feed(self, rows: list[dict], **overrides) -> list:
        if rows:
            self.stream.inbox.deliver(create_df(self.spark, rows, FEED).coalesce(1))
        accounts_df = create_df(self.spark, [ACCOUNT], ACCOUNTS)
        start_query = {
            "upserts": partial(
                sync.start_upserts, accounts=accounts_df, target=self.target
            ),
            "appends": partial(
                sync.start_appends, accounts=accounts_df, target=self.target
            ),
            "ingest": partial(ingest.start_ingest, landing=self.target),
            "counters": partial(
                monitors.start_poll_counters, stored_keys=create_df(self.spark, [])
            ),
            "alerts": monitors.start_cost_alerts,
            "totals": monitors.start_daily_totals,
        }[self.kind]
        start_query(replace(self.stream, **overrides)).awaitTermination()
        return self.result()

    def result(self) -> list:
        table, *columns = {
            "counters": (
                monitors.get_counters_table(self.stream),
                "versions",
                "new_keys",
                "outdated_versions",
            ),
            "alerts": (monitors.get_alerts_table(self.stream), "feed_id"),
            "totals": (monitors.get_totals_table(self.stream), "line_count", "cost"),
        }.get(self.kind, (self.target, "line_id", "cost_total"))
        return values(table.pinned(), *columns)

    def refuses(self, error_pattern: str, rows: list[dict], **overrides) -> None:
        rows_before = self.result()
        with pytest.raises(StreamingQueryException, match=error_pattern):
            self.feed(rows, **overrides)
        assert self.result() == rows_before


def test_streams_handle_out_of_order_data_and_lost_checkpoint(
    spark, tmp_path, table_name
):
    def check_job(
        job_type: str,
        expected_with_other_keys: list,
        quarantined_ids: list[int],
        expected_final: list,
    ) -> None:
        job = StreamingJobHarness(job_type, spark, tmp_path, table_name)
        job.feed(IN_ORDER)
        job.refuses(
            "ForeignTableError",
            OTHER_KEYS,
            folder=str(tmp_path / job_type / "new checkpoint"),
        )
        assert job.feed([]) == expected_with_other_keys

        for late_rows in (LATE_POLL, SECOND_PART):
            if late_rows[0]["feed_id"] in quarantined_ids:
                job.refuses("LateVersionsError", late_rows)
                job.feed([], set_aside_late=True)
            else:
                job.feed(late_rows)
        assert job.result() == expected_final
        if quarantined_ids:
            assert (
                values(get_late_versions_table(job.stream).pinned(), "feed_id")
                == quarantined_ids
            )

    upserted = [(1, 95), (2, 1), (3, 2)]
    appended = [(1, 90), (2, 1), (3, 2)]
    run_concurrently(
        spark,
        partial(check_job, "upserts", upserted, [20, 29], upserted),
        partial(check_job, "appends", appended, [20, 29], appended),
        partial(check_job, "alerts", [30], [20, 29], [30]),
        partial(
            check_job,
            "counters",
            [(1, 1, 0), (1, 1, 0), (2, 1, 1)],
            [20],
            [(1, 1, 0), (1, 1, 0), (3, 1, 2)],
        ),
        partial(check_job, "totals", [(3, 93)], [], [(3, 102)]),
        partial(
            check_job,
            "ingest",
            [(1, 90), *upserted],
            [],
            [(1, 80), (1, 90), (1, 95), (1, 99), (2, 1), (3, 2)],
        ),
    )


@pytest.mark.parametrize(
    "late", [LATE_POLL, SECOND_PART], ids=["late poll", "second part"]
)
def test_catch_up_rejects_or_quarantines_late_versions(spark, tmp_path, target, late):
    reports_table = BatchTable(
        spark, f"{target.name}_reports", str(tmp_path / "reports"), POLL_REPORT_SCHEMA
    )

    def catch_up(rows: list[dict], target_table: MonthlyTable = target, **options):
        feed = Source(
            create_df(spark, rows, FEED), create_df(spark, [ACCOUNT], ACCOUNTS)
        )
        return run_catch_up(feed, target_table, reports_table, **options)

    assert catch_up(IN_ORDER).late_rows == 0
    all_rows = [*IN_ORDER, *late, version(40, 3, line_id=2, cost_total=1)]
    with pytest.raises(LateVersionsError, match="1 versions"):
        catch_up(all_rows)
    assert values(target.read(), "line_id", "cost_total") == [(1, 95)]

    report = catch_up(all_rows, set_aside_late=True)
    assert values(spark.read.parquet(report.late_path), "feed_id") == [
        late[0]["feed_id"]
    ]
    assert values(target.read(), "line_id", "cost_total") == [(1, 95), (2, 1)]
    assert values(reports_table.read(), "polled_at") == [
        NOW + timedelta(hours=poll) for poll in (0, 2, 3)
    ]
    with pytest.raises(ValueError, match="another target"):
        catch_up(
            all_rows,
            MonthlyTable(spark, f"{target.name}_other", str(tmp_path / "other")),
        )

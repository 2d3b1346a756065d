"""Tests for reports and version operators, using hand-written rows with ties, nulls and duplicates."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest

from martsync.operators.keys import merge_key_batches
from martsync.operators.polls import get_new_key_first_versions
from martsync.operators.versions import build_cost_periods, get_latest_rows
from martsync.reports import audits, drift, freshness, previews
from martsync.schema import ACCOUNTS, CONTROL, FEED, KEY_LIST, SALES, SOURCE_LINES, TIME
from tests.support import (
    APRIL,
    EARLIER_LOAD,
    FEBRUARY,
    JANUARY,
    LATER,
    MARCH,
    NOW,
    create_df,
    line,
    create_source,
    stored,
    values,
)
from tests.test_streams import version

LOADABLE_SCHEMA = SALES.stored.add("updated_at", TIME)

# Line 1 is unchanged, 2 has a new title, 3 and 4 cost 5 more (4 in one of its two rows), 5 is new and 6 is deleted.
SOURCE = [
    stored(1),
    stored(2, item_title="Coffee", unit_cost=11, cost_total=89),
    stored(3, cost_total=95, sold_at=MARCH, updated_at=None),
    stored(4, cost_total=95, updated_at=NOW),
    stored(4),
    stored(5, updated_at=EARLIER_LOAD),
    stored(5, updated_at=EARLIER_LOAD),
]
TARGET = [
    stored(1),
    stored(2),
    *[stored(3, sold_at=FEBRUARY)] * 2,
    stored(4),
    stored(6, sold_at=APRIL),
]


@pytest.fixture
def sides(spark):
    return create_df(spark, SOURCE, LOADABLE_SCHEMA).drop("created_at"), create_df(
        spark, TARGET
    )


def rows(df) -> list[tuple]:
    return values(df, *df.columns)


def create_control_df(spark, **states: str | None):
    return create_df(
        spark,
        [
            {"sync_scope": scope, "run_ts": NOW, "state_json": state}
            for scope, state in states.items()
        ],
        CONTROL,
    )


class TestPreviews:
    def test_upsert_counters(self, spark):
        joined_df = create_source(spark, *SOURCE, line(7, sold_at=None)).joined("left")
        assert rows(
            previews.compute_upsert_counters(joined_df, create_df(spark, TARGET))
        ) == [(8, 1, 6, 2, 3, 1, 5, 8, True, True)]

    def test_finds_rows_outside_tolerance(self, sides):
        assert rows(previews.find_rows_outside_tolerance(*sides)) == [
            ("a", 7, 3, 105),
            ("a", 7, 4, 105),
        ]

    def test_largest_changes_break_ties_by_lowest_key(self, sides):
        assert rows(previews.get_largest_changes(*sides, per_account=1)) == [
            ("a", 7, 3, 5, 1)
        ]

    def test_month_partition_plan(self, sides):
        assert rows(previews.plan_month_partitions(*sides)) == [
            (202501, 3, 1, 4, 6, "rewrite"),
            (202502, 2, 2, 0, 0, "drop"),
            (202503, 0, 0, 1, 1, "create"),
            (202504, 1, 0, 0, 1, "keep"),
        ]

    def test_margin_changes(self, sides):
        expected = [
            ("a", 202501, 90, 175, 85),
            ("a", 202502, 180, 0, -180),
            ("a", 202503, 0, 85, 85),
        ]
        assert rows(previews.compute_margin_changes(*sides)) == expected

    def test_difference_equal_to_tolerance_is_not_a_change(self, sides):
        assert rows(previews.sweep_tolerances(*sides, [Decimal(4), Decimal(5)])) == [
            (4, 2, 3),
            (5, 0, 0),
        ]

    def test_drift_by_sync_mode(self, sides):
        assert rows(previews.compute_drift_by_mode(*sides)) == [
            ("append", 8, 3, 4),
            ("none", 6, 5, 4),
            ("upsert", 8, 1, 2),
        ]

    def test_change_log(self, sides):
        assert values(
            previews.build_change_log(*sides, NOW),
            "operation",
            "cause",
            "line_id",
            "created_at",
        ) == [
            *(("delete", "changed", line_id, EARLIER_LOAD) for line_id in (3, 3, 4)),
            *(("insert", "changed", line_id, NOW) for line_id in (3, 4, 4)),
            *[("insert", "new", 5, NOW)] * 2,
        ]


class TestDrift:
    def test_control_totals(self, spark):
        lines = [
            line(),
            line(),
            line(sold_at=None),
            line(account_id=None, price_total=None),
            line(sold_at=MARCH),
        ]
        target_rows = [
            stored(),
            stored(account_id="", price_total=math.inf),
            stored(sold_at=MARCH, price_total=1e35),
        ]
        assert rows(
            drift.reconcile_control_totals(
                create_df(spark, lines, SOURCE_LINES), create_df(spark, target_rows)
            )
        ) == [
            ("", 202501, 1, 1, 0, 0, 90, 90, True),
            ("a", 202501, 2, 1, 360, 180, 180, 90, False),
            ("a", 202503, 1, 1, 180, None, 90, 90, False),
        ]

    def test_finds_undetected_changes(self, sides):
        assert rows(drift.find_undetected_changes(*sides)) == [
            ("a", 7, 2, "cost_total,item_title,unit_cost")
        ]

    def test_duplicate_row_causes_mismatch_at_every_bucket_level(self, spark):
        common_rows = [stored(1), stored(1, document_id=8), stored(2, sold_at=MARCH)]
        assert rows(
            drift.find_mismatched_buckets(
                create_df(spark, common_rows),
                create_df(spark, [*common_rows, stored(1)]),
            )
        ) == [
            (1, "2025-01", 2, 3),
            (2, "2025-01-10", 2, 3),
            (3, "2025-01-10/a", 2, 3),
            (4, "2025-01-10/a/7", 1, 2),
        ]

    def test_finds_incomplete_documents_and_source_deletes(self, spark):
        source_df = create_df(
            spark, [line(None), line(1), line(1), line(1, document_id=9)], SOURCE_LINES
        )
        target_df = create_df(
            spark, [stored(0), stored(2), stored(2), stored(1, document_id=8)]
        )
        assert rows(drift.find_incomplete_documents(source_df, target_df)) == [
            ("a", 7, 1, 1, 1)
        ]
        deleted_rows = values(
            drift.find_source_deletes(source_df, target_df),
            "document_id",
            "line_id",
            "document_gone",
        )
        assert deleted_rows == [(7, 2, False), (7, 2, False), (8, 1, True)]

    def test_reissued_document_maps_to_highest_id_with_same_number(self, spark):
        lines = [
            line(document_id=8),
            line(document_id=9),
            line(document_id=3, doc_number=None),
        ]
        target_df = create_df(
            spark,
            [
                stored(),
                stored(),
                stored(document_id=8),
                stored(document_id=2, doc_number=""),
            ],
        )
        assert rows(
            drift.find_reissued_documents(
                create_df(spark, lines, SOURCE_LINES), target_df
            )
        ) == [("a", 7, "007", 9, False, 2, 360)]


class TestAudits:
    def test_finds_duplicate_keys(self, spark):
        source_df = create_df(
            spark,
            [line(None), line(0), line(0, sold_at=MARCH), line(0), line(1)],
            SOURCE_LINES,
        )
        expected = [("source", "a", 7, 0, 4, 3, 2), ("target", "a", 7, 3, 2, 1, 1)]
        assert (
            rows(audits.find_duplicate_keys(source_df, create_df(spark, TARGET)))
            == expected
        )

    def test_exact_duplicates_are_not_conflicts(self, sides):
        assert rows(audits.find_conflicting_source_keys(sides[0])) == [
            ("a", 7, 4, 2, 100, 105)
        ]

    def test_finds_orphan_accounts(self, spark):
        lines = [line(), line(account_id="A "), line(account_id="A ", sold_at=None)]
        lines += [
            line(account_id=None, price_total=None),
            line(account_id="", price_total=None, sold_at=MARCH),
        ]
        accounts_df = create_df(
            spark,
            [{"account_id": account_id} for account_id in ("a", "A", "a", None)],
            ACCOUNTS,
        )
        orphans_df = audits.find_orphan_accounts(
            create_df(spark, lines, SOURCE_LINES), accounts_df
        )
        assert rows(orphans_df) == [
            ("", 2, 0, MARCH, None),
            ("A ", 2, 360, JANUARY, "A"),
        ]

    def test_item_aliases_are_grouped_transitively_by_non_blank_title(self, spark):
        pairs = [("c", "Tea"), ("b", "Tea"), ("b", "Tea"), ("b", "Chai")]
        pairs += [("x", ""), ("y", ""), ("z", None), (None, "Tea")]
        source_df = create_df(
            spark,
            [line(item_code=code, item_title=title) for code, title in pairs],
            SOURCE_LINES,
        )
        groups_df = audits.group_item_aliases(
            source_df, create_df(spark, [stored(item_code="a", item_title="Chai")])
        )
        assert rows(groups_df) == [
            *((code, "a", 3) for code in "abc"),
            *((code, code, 1) for code in "xyz"),
        ]


class TestFreshness:
    def test_backlog(self, spark):
        source_df = create_df(
            spark,
            [*SOURCE, stored(8, sold_at=APRIL), stored(account_id="b", sold_at=MARCH)],
        )
        assert rows(freshness.compute_backlog(source_df, create_df(spark, TARGET))) == [
            ("a", EARLIER_LOAD, APRIL, 3, 2, JANUARY),
            ("b", None, None, 1, 0, MARCH),
        ]

    def test_high_water_mark_misses_null_and_equal_timestamps(self, sides):
        assert rows(freshness.count_high_water_mark_misses(*sides)) == [
            ("a", EARLIER_LOAD, 1, 1, 2, 1, 1)
        ]

    def test_edit_counts_and_refresh_ages_per_scope(self, spark):
        control_df = create_control_df(
            spark,
            **{"*": '{"last_resync_date": "2025-04-10T12:00:00"}', "a": None, "b": "{"},
        )
        lines = [line(updated_at=ts) for ts in (APRIL, APRIL, None)] + [
            line(account_id=None, updated_at=NOW)
        ]
        edits_df = freshness.count_edits_since_refresh(
            create_df(spark, lines, SOURCE_LINES), control_df
        )
        assert rows(edits_df.drop("last_resync")) == [
            ("*", True, 1),
            ("a", False, 2),
            ("b", False, 0),
        ]
        ages_df = freshness.compute_refresh_ages(create_df(spark, TARGET), control_df)
        assert rows(ages_df) == [
            ("*", 21, False, 6),
            ("a", 30, True, 6),
            ("b", 30, True, 0),
        ]


class TestVersions:
    def test_keeps_latest_row_and_breaks_ties_by_greatest_value(self, spark):
        title_versions = [
            (1, "z", None),
            (1, "a", JANUARY),
            (2, "B", MARCH),
            (2, "a", MARCH),
            (3, "x", None),
            (3, "x", None),
        ]
        input_df = create_df(
            spark,
            [
                stored(line_id, item_title=title, updated_at=ts)
                for line_id, title, ts in title_versions
            ],
            LOADABLE_SCHEMA,
        )
        assert values(get_latest_rows(input_df), "line_id", "item_title") == [
            (1, "a"),
            (2, "a"),
            (3, "x"),
        ]

    def test_first_version_is_selected_by_poll_then_update_time_then_feed_id(
        self, spark
    ):
        feed_rows = [
            version(1, 1, updated_at=None),
            version(2, 0),
            *[version(3, 0, updated_at=None)] * 2,
        ]
        feed_rows += [
            version(5, 0, line_id=2),
            version(4, 0, line_id=2),
            version(6, 0, line_id=3),
        ]
        first_versions_df = get_new_key_first_versions(
            create_df(spark, feed_rows, FEED), create_df(spark, [line(3)], KEY_LIST)
        )
        assert values(first_versions_df, "feed_id") == [3, 3, 4]

    def test_cost_periods(self, spark):
        history = [
            (9, JANUARY, 90),
            (1, FEBRUARY, 90),
            (2, MARCH, 7),
            (3, MARCH, None),
            (4, None, 1),
            (5, APRIL, 90),
        ]
        feed_df = create_df(
            spark,
            [
                version(feed_id, 0, updated_at=ts, cost_total=cost)
                for feed_id, ts, cost in history
            ]
            * 2,
            FEED,
        )
        periods = values(
            build_cost_periods(feed_df), "valid_from", "valid_to", "cost_total"
        )
        assert periods == [(JANUARY, MARCH, 90), (MARCH, APRIL, 0), (APRIL, None, 90)]

    def test_counts_distinct_batches_per_key(self, spark):
        batch_rows = [
            line(line_id, polled_at=ts)
            for line_id, ts in [
                (None, None),
                (0, None),
                (0, NOW),
                (1, LATER),
                (1, LATER),
            ]
        ]
        merged_df = merge_key_batches(create_df(spark, batch_rows, FEED), ["polled_at"])
        assert values(merged_df, "line_key", "batch_count") == [
            ("a_7_0", 2),
            ("a_7_1", 1),
        ]

"""Tests for reverting a run, widening ID types, loading requested keys and maintaining the sales summary."""

from __future__ import annotations

import math
from decimal import Decimal

import pytest
from martsync.plans.catch_up import run_catch_up
from martsync.plans.repair import load_keys, widen_ids
from martsync.plans.revert import revert_run
from martsync.plans.summary import summarise_sales
from martsync.schema import ACCOUNTS, FEED, KEY_LIST, TEXT_EXTRACT
from tests.support import (
    EARLIER_LOAD,
    NOW,
    create_df,
    line,
    create_source,
    stop,
    stored,
    values,
)
from tests.test_streams import version


def test_load_keys_quarantines_invalid_rows_and_reports_counts(spark, target):
    target.write(create_df(spark, [stored(1)]))
    lines = [
        line(1, cost_total=0),
        line(2),
        line(2, sold_at=None),
        line(3),
        line(None, document_id=None),
    ]
    keys_df = create_df(
        spark, [line(1), line(2), line(2), line(0, document_id=None), line(9)], KEY_LIST
    )
    report = load_keys(create_source(spark, *lines), target, keys_df, NOW)
    assert values(target.read(), "line_id", "created_at") == [
        (0, NOW),
        (1, EARLIER_LOAD),
        (2, NOW),
    ]
    assert (report.extracted_rows, report.rejected_rows, report.new_keys) == (4, 1, 2)
    assert values(
        spark.read.parquet(report.rejects_path), "line_id", "bad_columns"
    ) == [(2, "sold_at")]


def test_summary_totals_round_half_up_and_overflow_to_null(spark, target):
    revenues = {
        "half": [0.00005, 0.00015, math.inf, math.nan],
        "huge": [1e35, 1],
        "sum": [9e33, 9e33],
    }
    target.write(
        create_df(
            spark,
            [
                stored(item_code=code, price_total=x)
                for code in revenues
                for x in revenues[code]
            ],
        )
    )
    assert values(
        summarise_sales(target.read()), "item_code", "revenue", "cost", "margin"
    ) == [
        ("half", Decimal("0.0003"), 360, Decimal("-359.9997")),
        ("huge", None, 180, None),
        ("sum", None, 180, None),
    ]

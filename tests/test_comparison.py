"""Tests for per-key change detection between source and target."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martsync.functions.costs import Tolerance
from martsync.functions.keys import FINGERPRINT_COLUMNS, fingerprint
from martsync.operators.compare import (
    ChangeRule,
    find_changed_costs,
    compare_contents,
    compare_keys,
)
from martsync.reports.previews import get_first_changes
from martsync.schema import KEY, TEXT, struct
from tests.support import NOW, create_df, stored, values

COST_CASES = [
    # source unit and total cost, target unit and total cost, expected outcome
    (10, 90, 10, 90, "same"),
    (0, 100.01, 0, 100, "same"),
    (0, 100.02, 0, 100, "changed"),
    (11, 89, 10, 90, "same"),
    (None, 90, 0, 90, "same"),
    (math.nan, 90, 0, 90, "same"),
    (0, 90, math.nan, 90, "same"),
    (None, 90, 10, 90, "changed"),
    (0, 1_000_000_000.5, 0, 1_000_000_000, "same"),
    (0, 1, 0, math.inf, "changed"),
    (0, math.inf, 0, 1, "changed"),
    (0, math.inf, 0, math.inf, "same"),
    (0, -math.inf, 0, math.inf, "changed"),
    (0, 0, math.inf, -math.inf, "same"),
]


def create_costs_df(spark, costs_by_line: dict[int, list[float]]):
    rows = [
        stored(line_id, unit_cost=0, cost_total=cost)
        for line_id, costs in costs_by_line.items()
        for cost in costs
    ]
    return create_df(spark, rows)


def test_compare_keys_applies_default_cost_tolerance(spark):
    source_df = create_df(
        spark,
        [
            stored(n, unit_cost=case[0], cost_total=case[1])
            for n, case in enumerate(COST_CASES)
        ],
    )
    target_df = create_df(
        spark,
        [
            stored(n, unit_cost=case[2], cost_total=case[3])
            for n, case in enumerate(COST_CASES)
        ],
    )
    expected = [(n, case[4]) for n, case in enumerate(COST_CASES)]
    assert values(compare_keys(source_df, target_df), "line_id", "outcome") == expected


COSTS = st.lists(
    st.sampled_from(
        [
            0.0,
            0.004,
            -0.008,
            0.012,
            5.0,
            -1e9,
            -1e9 - 1,
            -1e9 + 1.5,
            1e9,
            1e9 + 1,
            math.inf,
            -math.inf,
        ]
    ),
    max_size=3,
)


@settings(max_examples=8, deadline=None, database=None)
@given(keys=st.lists(st.tuples(COSTS, COSTS), min_size=40, max_size=60))
def test_min_max_comparison_matches_pairwise_comparison(spark, keys):
    expected = [
        (
            line_id,
            max(
                0 if x == y else abs(x - y)
                for x, y in product(source_costs, target_costs)
            ),
        )
        for line_id, (source_costs, target_costs) in enumerate(keys)
        if any(
            not np.isclose(x, y, rtol=1e-9, atol=0.01)
            for x, y in product(source_costs, target_costs)
        )
    ]
    source_df, target_df = (
        create_costs_df(
            spark, {line_id: costs[side] for line_id, costs in enumerate(keys)}
        )
        for side in (0, 1)
    )
    assert (
        values(find_changed_costs(source_df, target_df), "line_id", "max_gap")
        == expected
    )


def test_join_keys_require_exact_match(spark):
    source_df = create_df(
        spark, [stored(account_id=account_id) for account_id in ("a", "A", "a ", "a_7")]
    )
    assert values(
        compare_keys(source_df, create_df(spark, [stored()])), "account_id", "outcome"
    ) == [
        ("A", "source_only"),
        ("a", "same"),
        ("a ", "source_only"),
        ("a_7", "source_only"),
    ]


def test_change_rule_sets_columns_and_tolerance(spark):
    source_df = create_df(
        spark,
        [
            stored(1, unit_cost=12, cost_total=88),
            stored(2, quantity=9.5),
            stored(3, unit_price=0),
        ],
    )
    target_df = create_df(spark, map(stored, (1, 2, 3)))
    rule = ChangeRule.each_of(["unit_cost", "quantity"], Tolerance(absolute=1))
    assert values(
        compare_keys(source_df, target_df, rule=rule).filter("outcome = 'changed'"),
        "line_id",
    ) == [1]


@pytest.mark.parametrize("limits", [(-0.01, 0), (0.01, 1), (math.nan, 0)])
def test_tolerance_rejects_invalid_limits(limits):
    with pytest.raises(ValueError, match="tolerance"):
        Tolerance(*limits)


def test_contents_compare_as_multisets(spark):
    def create_titles_df(titles_by_line, **fields):
        return create_df(
            spark,
            [
                stored(n, item_title=title, **fields)
                for n, titles in enumerate(titles_by_line)
                for title in titles
            ],
        )

    cases = [("ab", "ba"), ("aab", "abb"), ("aa", "bb"), ("a", "aa"), ("aa", "aa")]
    source_df = create_titles_df(case[0] for case in cases)
    target_df = create_titles_df((case[1] for case in cases), created_at=NOW)
    expected = [
        (n, "same" if Counter(new) == Counter(old) else "changed")
        for n, (new, old) in enumerate(cases)
    ]
    assert (
        values(compare_contents(source_df, target_df, KEY), "line_id", "outcome")
        == expected
    )


def test_fingerprint_distinguishes_column_boundaries_and_nulls(spark):
    pairs = [
        ("ab", "c"),
        ("a", "bc"),
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        (None, None),
        ("", ""),
    ]
    df = create_df(spark, [{"a": a, "b": b} for a, b in pairs], struct(a=TEXT, b=TEXT))
    assert len(
        set(values(df.withColumns(fingerprint(["a", "b"])), *FINGERPRINT_COLUMNS))
    ) == len(pairs)


def test_get_first_changes_keeps_duplicates_and_skips_unchanged_pairs(spark):
    source_df = create_costs_df(
        spark, {1: [5], 2: [1, 1, 1, 1, 2, 2], 3: [0, 7], 4: [9]}
    )
    target_df = create_costs_df(spark, {1: [5], 2: [1], 3: [8, 0], 4: [1]})
    assert [
        tuple(row) for row in get_first_changes(source_df, target_df).collect()
    ] == [
        ("a_7_2", 2, 1),
        ("a_7_2", 2, 1),
        ("a_7_3", 0, 8),
    ]

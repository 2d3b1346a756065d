"""Tests for casting source values to the target schema. The malformed numbers and timestamps are synthetic."""

from __future__ import annotations

import math
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martsync.operators.conform import (
    accepted_rows,
    conform,
    count_conversion_outcomes,
    rejected_rows,
    with_load_time,
)
from martsync.schema import (
    ID,
    MEASURE,
    SALES,
    SOURCE_LINES,
    TEXT,
    TIME,
    UNSIGNED_ID,
    TableSpec,
    struct,
)
from tests.support import create_df, line, create_source, values

INVALID = None


def convert_texts(
    spark, column: str, texts: list[str | None], spec: TableSpec = SALES
) -> list:
    df = create_df(spark, [{column: text} for text in texts], struct(**{column: TEXT}))
    return [row[0] for row in conform(df, spec=spec).collect()]


NUMBER_CASES = [
    # input string, expected ID, expected flag, expected measure
    ("42", 42, 42, 42.0),
    ("007", 7, 7, 7.0),
    (" +7 ", 7, 7, 7.0),
    ("12.0", 12, 12, 12.0),
    ("5.", 5, 5, 5.0),
    ("-0", 0, 0, 0.0),
    ("255", 255, 255, 255.0),
    ("256", 256, INVALID, 256.0),
    ("1e3", 1000, INVALID, 1000.0),
    ("100e-2", 1, 1, 1.0),
    ("0e99999999999999", 0, 0, 0.0),
    ("0" * 60 + "3." + "0" * 60, 3, 3, 3.0),
    (".5", INVALID, INVALID, 0.5),
    ("12.7", INVALID, INVALID, 12.7),
    ("-1", INVALID, INVALID, -1.0),
    ("1." + "0" * 50 + "1", INVALID, INVALID, 1.0),
    ("0." + "9" * 50, INVALID, INVALID, 1.0),
    ("1e-999999999", INVALID, INVALID, 0.0),
    ("1e999999999", INVALID, INVALID, math.inf),
    ("9007199254740993", 2**53 + 1, INVALID, 2.0**53),
    ("9223372036854775807.0", 2**63 - 1, INVALID, 2.0**63),
    ("9223372036854775808", INVALID, INVALID, 2.0**63),
    *(
        (text, 0, 0, 0.0)
        for text in (
            None,
            "",
            " ",
            "abc",
            "NaN",
            "Infinity",
            "12,50",
            "12d",
            "0x1F",
            "True",
        )
    ),
    *(
        (text, 0, 0, 0.0)
        for text in ("1 200", "1\n", "\t1", "٣", ".", "e3", "1e", "--1")
    ),
]


@pytest.mark.parametrize(
    ("column", "position"), [("line_id", 1), ("status", 2), ("quantity", 3)]
)
def test_parses_numeric_strings(spark, column, position):
    texts = [case[0] for case in NUMBER_CASES]
    assert dict(zip(texts, convert_texts(spark, column, texts))) == {
        case[0]: case[position] for case in NUMBER_CASES
    }


@settings(max_examples=10, deadline=None, database=None)
@given(
    texts=st.lists(
        st.from_regex(
            r"[+-]?[0-9]{1,21}(\.[0-9]{0,3}0{0,25}[01]?)?([eE][+-]?[12]?[0-9])?",
            fullmatch=True,
        ),
        min_size=20,
        max_size=40,
    )
)
def test_id_parsing_matches_exact_arithmetic(spark, texts):
    numbers = map(Fraction, texts)
    expected = [
        int(number) if number.denominator == 1 and 0 <= number < 2**63 else INVALID
        for number in numbers
    ]
    assert convert_texts(spark, "document_id", texts) == expected


def test_unsigned_ids_support_full_64_bit_range(spark):
    spec = TableSpec(struct(id=UNSIGNED_ID, at=TIME), ("id",), "at", ("at",))
    texts = [str(2**64 - 1), str(2**64), "junk"]
    assert convert_texts(spark, "id", texts, spec) == [Decimal(2**64 - 1), INVALID, 0]


def test_parses_timestamp_strings(spark):
    expected = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-02-29T23:59:59.9999999999": datetime(2024, 2, 29, 23, 59, 59),
    }
    out_of_range = [
        "2025-02-29",
        "0000-00-00 00:00:00",
        "0000-01-01",
        "2024-02-29 24:00:00",
        "2024-02-29 23:59:60",
    ]
    malformed = [
        None,
        "",
        "2024",
        "2024-2-9",
        "2024-02-29 10:00",
        " 2024-02-29",
        "2024-02-29T10:00:00Z",
        "now",
    ]
    expected |= dict.fromkeys(out_of_range + malformed, INVALID)
    assert (
        dict(zip(expected, convert_texts(spark, "sold_at", list(expected)))) == expected
    )


def test_fills_null_strings_and_preserves_other_values(spark):
    texts = [" padded ", "007", "Ünï", "NULL", ""]
    assert convert_texts(spark, "item_title", [None, *texts]) == ["", *texts]


def test_validates_double_typed_ids(spark):
    df = create_df(
        spark,
        [{"line_id": value} for value in (3.0, 1e10, 2.5, math.nan, None)],
        struct(line_id=MEASURE),
    )
    assert [row.line_id for row in conform(df).collect()] == [3, 10**10, INVALID, 0, 0]


def test_rejects_out_of_range_integer_flags(spark):
    df = create_df(
        spark, [{"status": value} for value in (255, 256, 70_000)], struct(status=ID)
    )
    assert values(accepted_rows(df), "status") == [255]


def test_each_row_is_either_accepted_or_rejected(spark):
    line_with_nulls = dict.fromkeys(SOURCE_LINES.names) | {
        "sold_at": datetime(2025, 1, 1)
    }
    lines = [
        line_with_nulls,
        line(1, quantity=-2),
        line(2, sold_at=None),
        line(-1, sold_at=None, client_id=-5),
    ]
    df = create_source(spark, *lines).joined("left")

    accepted = accepted_rows(df).to(SALES.content).collect()
    assert sorted(row.line_id for row in accepted) == [0, 1]
    assert all(value is not None for row in accepted for value in row)
    assert values(rejected_rows(df), "line_id", "bad_columns") == [
        (-1, "client_id,line_id,sold_at"),
        (2, "sold_at"),
    ]


@pytest.mark.parametrize("zone", ["Europe/Berlin", "America/St_Johns"])
def test_timestamps_are_independent_of_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    berlin_dst_gap_time = datetime(2025, 3, 30, 2, 30, 0, 750_000)
    source = create_source(
        spark,
        line(1, sold_at=berlin_dst_gap_time),
        line(2, sold_at=datetime(1969, 12, 31, 23, 59, 59, 5)),
    )
    assert values(
        with_load_time(accepted_rows(source.joined("left")), berlin_dst_gap_time),
        "sold_at",
        "created_at",
    ) == [
        (datetime(1969, 12, 31, 23, 59, 59), datetime(2025, 3, 30, 2, 30)),
        (datetime(2025, 3, 30, 2, 30), datetime(2025, 3, 30, 2, 30)),
    ]


def test_counts_each_value_under_one_conversion_outcome(spark):
    df = create_df(
        spark,
        [{"status": text} for text in ("1", "2", None, "x", "", "NaN", "300")],
        struct(status=TEXT),
    )
    assert [tuple(row) for row in count_conversion_outcomes(df).collect()] == [
        ("status", 2, 1, 3, 1)
    ]


def test_table_spec_rejects_columns_missing_from_schema():
    with pytest.raises(ValueError, match="missing"):
        TableSpec(struct(at=TIME), ("missing",), "at", ("at",))

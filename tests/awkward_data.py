"""A small synthetic test dataset in which nearly every row is an edge case.

Keys have very low cardinality, so they collide both within and across months.
"""

from __future__ import annotations

import json
import math
import random
from datetime import datetime, timedelta

from martsync.schema import MEASURE, SALES, TEXT, TEXT_EXTRACT
from tests.support import line

ACCOUNT_IDS = [
    "a",
    "a",
    "a",
    "A",
    "a ",
    "",
    None,
    "o'k",
    "x_1",
    "Ж",
    "*",
    "twice",
    "copied",
    "bad",
    "unlisted",
]
ACCOUNTS = [
    dict(zip(("account_id", "account_name", "is_main", "status"), account))
    for account in [
        ("a", "Shop A", 1, 2),
        ("", "Blank", 0, 1),
        (None, "Nobody", 0, 0),
        ("o'k", None, None, None),
        ("x_1", "Under_score", 0, 1),
        ("ж", "Кириллица", 0, 1),
        ("*", "Star", 0, 1),
        ("twice", "Old name", 0, 1),
        ("twice", "New name", 1, 1),
        ("copied", "Same", 0, 1),
        ("copied", "Same", 0, 1),
        ("bad", "Negative", 0, -1),
        ("bad", "Fine", 0, 1),
    ]
]
TITLES = [
    *(
        "Tea",
        "tea",
        " Tea ",
        "",
        None,
        'say "hi", \\',
        "two\nlines",
        "cr\r\nlf",
        "\\N",
        "NULL",
    ),
    *("\N{LATIN SMALL LETTER E WITH DIAERESIS}", "e\N{COMBINING DIAERESIS}", "🙂"),
]
TIMES = [
    datetime(2024, 3, 31, 2, 30),
    datetime(2024, 12, 31, 23, 59, 59, 999_999),
    datetime(2025, 1, 1),
    datetime(2025, 1, 15, 8, 0, 0, 250_000),
    datetime(2025, 2, 28, 12),
    datetime(2025, 3, 5, 9),
    datetime(2025, 3, 30, 2, 30),
]
COSTS = [
    "90",
    "90",
    "90",
    "90.006",
    "90.01",
    "90.012",
    "90.02",
    "89",
    "-90",
    "0",
    None,
    "2000000000",
]
NUMBER_TEXTS = [
    *(
        "12.0",
        "007",
        " 42 ",
        "1e3",
        ".5",
        "5.",
        "+7",
        "-0",
        "-1",
        "12,50",
        "12d",
        "NaN",
        "inf",
        "True",
        "",
        " ",
    ),
    *(
        "1.5",
        "256",
        "2.5E1",
        "0x1F",
        "٣",
        "1\n",
        "\t1",
        "9007199254740993",
        str(2**63 - 1),
        str(2**63),
        None,
    ),
]
TIME_TEXTS = [
    *(
        "2025-03-05",
        "2025-03-05T09:00:00",
        "2025-03-05 09:00:00.999999999",
        "2025-02-30",
        "0000-00-00 00:00:00",
    ),
    *(
        "2025-03-05 24:00:00",
        "2025-03-05 09:00",
        "2025-3-5",
        " 2025-03-05",
        "2025-03-05T09:00:00Z",
        "NaT",
        "",
        None,
    ),
]
STATES = [
    *(
        json.dumps({"last_resync_date": resync_date})
        for resync_date in (
            "2025-03-20",
            "2025-03-01T07:15:00+03:00",
            "2025-03-01 05:15:00",
            "2025-04-09T00:00:00.5Z",
        )
    ),
    *(
        None,
        "",
        "{bad",
        "[]",
        "{}",
        '{"last_resync_date": 1740806100}',
        '{"last_resync_date": "2025-02-30"}',
    ),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    lines = _add_duplicates(rng, [_random_line(rng) for _ in range(400)])
    return {
        "source_lines": lines,
        "shop_accounts": ACCOUNTS,
        "mart_lines": _generate_mart_rows(rng, lines),
        "line_feed": _generate_feed(rng),
        "staged_text": _add_duplicates(
            rng, [_to_text_row(rng, _random_line(rng)) for _ in range(300)]
        ),
        "key_requests": _add_duplicates(rng, [_random_line(rng) for _ in range(60)]),
        "pending_keys": [
            {"line_key": "_".join(str(row[name]) for name in SALES.key)}
            for row in lines[::2]
        ],
        "sync_control": [
            {
                "sync_scope": scope,
                "run_ts": datetime(2025, 3, 31, 5, 15)
                + timedelta(days=rng.random() < 0.1),
                "force_full": rng.choice([None, None, False, False, False, True]),
                "state_json": STATES[(index + seed) % len(STATES)],
            }
            for index, scope in enumerate(
                ["a", "twice", "x_1", "", "*", "A", "o'k", "Ж", "bad", "p", "q", "r"]
            )
        ],
    }


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _random_line(rng: random.Random, documents: int = 12) -> dict:
    return line(
        rng.choice([1, 1, 2, 2, 3, 4, 5, 0, None, -1]),
        account_id=rng.choice(ACCOUNT_IDS),
        document_id=rng.choice([*range(documents), None, 2**53 + 1]),
        sold_at=rng.choice([*TIMES, *TIMES, None]),
        doc_number=rng.choice(["001", "01", "002", "", None]),
        item_code=rng.choice([f"X{rng.randrange(400)}", "", None]),
        item_title=rng.choice(
            [*TITLES, *(f"Item {rng.randrange(200)}" for _ in TITLES)]
        ),
        quantity=rng.choice([9, -1, "0.125", None]),
        unit_cost=rng.choice([10, 10, 10, 11, None]),
        price_total=rng.choice([180, "0.0001", None]),
        cost_total=rng.choice(COSTS),
        client_id=rng.choice([3] * 10 + [None] * 10 + [-1]),
        updated_at=rng.choice([*TIMES, None]),
    )


def _generate_mart_rows(rng: random.Random, lines: list[dict]) -> list[dict]:
    """Simulate a previously loaded mart: most source lines, some now stale, plus lines deleted from the source."""
    stale_values = [
        *(
            {"cost_total": cost}
            for cost in (90.005, 95.0, 2000000001.5, math.nan, math.inf, -math.inf)
        ),
        *({"sold_at": time} for time in (datetime(2023, 6, 1), datetime(2025, 2, 1))),
        {"unit_cost": 9.0, "cost_total": 91.0},
        {"unit_price": 21.0},
        {"price_total": math.nan},
        {"item_title": "Old title"},
        {"account_name": "Former name"},
    ]
    rows = []
    for row in rng.sample(lines, len(lines) * 4 // 5) + [
        _random_line(rng, documents=30) for _ in range(60)
    ]:
        matched_accounts = [
            entry
            for entry in ACCOUNTS
            if row["account_id"] == entry["account_id"] is not None
        ]
        for account in matched_accounts or [{}]:
            mart_row = _to_stored_row(row | account) | (
                rng.choice(stale_values) if rng.random() < 0.3 else {}
            )
            num_copies = rng.choice([1] * 8 + [3])
            rows += [
                mart_row | {"created_at": datetime(2025, rng.randint(1, 3), 20)}
                for _ in range(num_copies)
            ]
    return rows


def _to_stored_row(row: dict) -> dict:
    filled = {
        field.name: row.get(field.name) or ("" if field.dataType == TEXT else 0)
        for field in SALES.content
    }
    sold_at = (row["sold_at"] or TIMES[0]).replace(microsecond=0)
    return (
        filled
        | {name: float(filled[name]) for name in SALES.columns_of(MEASURE)}
        | {"sold_at": sold_at}
    )


def _generate_feed(rng: random.Random) -> list[dict]:
    """Generate feed rows with IDs out of poll order, including one poll that has only an invalid row."""
    first_poll = datetime(2025, 3, 31, 19, 15, 0, 500_000)
    rows = [
        _random_line(rng, documents=2)
        | {
            "feed_id": feed_id,
            "polled_at": first_poll + timedelta(hours=rng.randrange(7)),
        }
        for feed_id in rng.sample(range(-200_000, 200_000), 900)
    ]
    rows.append(
        line(sold_at=None, feed_id=10**12, polled_at=first_poll + timedelta(minutes=90))
    )
    return _add_duplicates(rng, rows)


def _to_text_row(rng: random.Random, row: dict) -> dict:
    row = ACCOUNTS[0] | row
    text_row = {
        name: None if row[name] is None else str(row[name])
        for name in TEXT_EXTRACT.names
    }
    fuzzed_column = rng.choice(
        [name for name in SALES.content.names if name not in SALES.columns_of(TEXT)]
    )
    return text_row | {
        fuzzed_column: rng.choice(
            TIME_TEXTS if fuzzed_column == "sold_at" else NUMBER_TEXTS
        )
    }

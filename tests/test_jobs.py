"""Tests for batch job behaviour beyond row correctness: reports, side outputs and restarts."""

from __future__ import annotations

import json
import logging
from dataclasses import replace

import pytest
from martsync.plans import repair
from martsync.schema import ACCOUNTS, CONTROL, KEY_FILE, KEY_LIST, struct
from tests.support import (
    ACCOUNT,
    MARCH,
    NOW,
    create_df,
    line,
    create_source,
    stop,
    stored,
    values,
)


def make_control_row(scope: str, last_resync: str | None, **fields) -> dict:
    return {
        "sync_scope": scope,
        "run_ts": NOW,
        "state_json": json.dumps({"last_resync_date": last_resync}),
    } | fields


def get_last_resync_dates(control) -> dict[str, str | None]:
    return {
        row.sync_scope: json.loads(row.state_json)["last_resync_date"]
        for row in control.read().collect()
    }


def list_partition_files(target, month: int | str = "") -> set[str]:
    return {
        path for path in target.read().inputFiles() if f"sale_month={month}" in path
    }


@pytest.mark.parametrize("job", [repair.repair_months])
def test_empty_source_clears_target_only_with_allow_empty(spark, target, job):
    target.write(create_df(spark, [stored(1)]))
    invalid_source = create_source(spark, line(sold_at=None))
    assert (job(invalid_source, target, NOW).refused, target.count()) == (True, 1)
    assert (
        job(invalid_source, target, NOW, allow_empty=True).refused,
        target.count(),
    ) == (False, 0)


def test_delete_keys_treats_quotes_and_underscores_as_literals(spark, target):
    # These synthetic IDs mimic SQL injection and a collision with another serialized key.
    account_ids = ["x' OR '1'='1", "a_7", "a", ""]
    target.write(
        create_df(spark, [stored(account_id=account_id) for account_id in account_ids])
    )
    repair.delete_keys(
        target,
        create_df(
            spark,
            [
                line(account_id=account_id)
                for account_id in (account_ids[0], "a_7", None)
            ],
            KEY_LIST,
        ),
    )
    assert values(target.read(), "account_id") == ["a"]


def test_refresh_accounts_skips_conflicting_account_records(spark, target):
    target.write(create_df(spark, [stored(account_name="Stored")]))
    repair.refresh_accounts(
        target, create_df(spark, [ACCOUNT, ACCOUNT | {"status": 0}], ACCOUNTS)
    )
    assert values(target.read(), "account_name") == ["Stored"]


def test_compaction_merges_small_files_in_selected_partitions(spark, target):
    for line_id in range(3):
        target.write(
            create_df(spark, [stored(line_id), stored(line_id, sold_at=MARCH)])
        )
    repair.compact_months(target, [202501])
    assert (
        len(list_partition_files(target, 202501)),
        len(list_partition_files(target, 202503)),
        target.count(),
    ) == (1, 3, 6)

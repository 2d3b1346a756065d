"""Tests for the target table's partition layout and crash recovery."""

from __future__ import annotations

import os
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from martsync.filesystem import FileSystem
from martsync.queries.repairs import sort_within_partitions, write_month_partitioned
from martsync.queries.syncs import sync_upsert
from martsync.reports.layout import summarize_month_layout
from martsync.schema import SALES
from martsync.sources.catalog import ExternalTable
from martsync.sources.monthly_table import MonthlyTable
from tests.support import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    Stopped,
    create_df,
    run_sql,
    stop,
    stored,
    values,
)

Q1_ROWS = [
    stored(1, sold_at=JANUARY),
    stored(2, sold_at=FEBRUARY),
    stored(3, sold_at=MARCH),
]


def list_files_on_disk(target: MonthlyTable) -> set[Path]:
    return set(Path(target.live.location.removeprefix("file:")).rglob("*.parquet"))


def list_target_tables(target: MonthlyTable) -> list[str]:
    return values(target.spark.sql(f"SHOW TABLES LIKE '{target.name}*'"), "tableName")


def test_missing_target_reads_as_empty_and_is_created_with_full_schema(spark, target):
    assert target.read().count() == 0
    target.ensure()
    assert (
        spark.table(target.name).columns
        == target.read().columns
        == [*SALES.stored.names, "sale_month"]
    )


def test_write_creates_one_sorted_file_per_month(spark, target):
    rng = random.Random(1)
    rows = [
        stored(
            rng.randrange(9),
            sold_at=JANUARY + timedelta(days=10 * rng.randrange(6)),
            doc_number=doc_number,
        )
        for doc_number in rng.choices(["10", "9", "Z", "a", "Я"], k=300)
    ]
    target.write(create_df(spark, rows))
    assert len(list_files_on_disk(target)) == 3
    for path in list_files_on_disk(target):
        file_rows = pq.ParquetFile(path).read().to_pylist()
        sort_keys = [
            tuple(row[column] for column in SALES.sort_order) for row in file_rows
        ]
        assert sort_keys == sorted(sort_keys)
        assert {f"sale_month={row['sold_at']:%Y%m}" for row in file_rows} == {
            path.parent.name
        }


def test_layout_report_matches_data(spark, samples):
    data_dir = str(samples / "sf0.001")
    expected = run_sql(
        "SELECT strftime(sold_at, '%Y%m')::INT, count(*), min(sold_at), max(sold_at), 0, 1"
        " FROM mart_lines GROUP BY 1 ORDER BY 1",
        data_dir,
    )
    layout_df = write_month_partitioned(spark, data_dir)
    assert values(layout_df, *layout_df.columns) == [
        tuple(row.values()) for row in expected.to_pylist()
    ]
    assert set(values(sort_within_partitions(spark, data_dir), "unordered_rows")) == {0}


def test_upsert_preserves_file_sort_order(spark, samples):
    layout_df = summarize_month_layout(sync_upsert(spark, str(samples / "sf0.01")))
    assert set(values(layout_df, "unordered_rows")) == {0}


def test_layout_report_counts_out_of_order_rows(spark, tmp_path):
    path = str(tmp_path / "unsorted")
    create_df(spark, map(stored, (2, 1, 3, 0))).withColumn(
        "sale_month", F.lit(202501)
    ).coalesce(1).write.parquet(path)
    assert summarize_month_layout(spark.read.parquet(path)).first().unordered_rows == 2


def test_write_creates_appends_to_replaces_and_drops_partitions(spark, target):
    target.write(create_df(spark, Q1_ROWS))
    files_before = list_files_on_disk(target)
    january_files = {path for path in target.read().inputFiles() if "202501" in path}

    new_rows = [
        stored(4, sold_at=JANUARY),
        stored(5, sold_at=FEBRUARY),
        stored(6, sold_at=APRIL),
    ]
    target.write(create_df(spark, new_rows), replacing=[202502, 202503])

    assert values(target.read(), "sale_month", "line_id") == [
        (202501, 1),
        (202501, 4),
        (202502, 5),
        (202504, 6),
    ]
    assert target.live.partitions() == [202501, 202502, 202504]
    assert january_files <= set(target.read().inputFiles())
    assert files_before <= list_files_on_disk(target)
    assert [Path(path).name for path in target.superseded_folders()] == [
        "sale_month=202502",
        "sale_month=202503",
    ]


def test_location_supports_relative_paths_and_special_characters(
    spark, tmp_path, table_name
):
    target = MonthlyTable(
        spark, table_name, os.path.relpath(tmp_path / "it's 100% {a} [b] ё")
    )
    target.write(create_df(spark, Q1_ROWS))
    target.write(create_df(spark, Q1_ROWS), replacing=[202501])
    assert (
        values(target.read(), "line_id")
        == values(target.pinned(), "line_id")
        == [1, 2, 2, 3, 3]
    )


@pytest.mark.parametrize(
    ("owner", "step"),
    [
        (ExternalTable, "add_partitions"),
        (ExternalTable, "drop_partitions"),
        (ExternalTable, "point_at"),
        (ExternalTable, "unset_property"),
        (FileSystem, "move"),
    ],
)
def test_next_writer_completes_interrupted_commit(
    spark, target, monkeypatch, owner, step
):
    target.write(create_df(spark, Q1_ROWS))
    multi_month_df = create_df(
        spark, [stored(9, sold_at=month) for month in (JANUARY, FEBRUARY, APRIL)]
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(owner, step, stop)
        target.write(multi_month_df, replacing=[202502, 202503], marks={"job": 7})

    restarted_target = MonthlyTable(spark, target.name, target.live.location)
    restarted_target.ensure()

    assert values(restarted_target.read(), "sale_month", "line_id") == [
        (202501, 1),
        (202501, 9),
        (202502, 9),
        (202504, 9),
    ]
    assert restarted_target.marks() == {"job": 7}


@pytest.mark.parametrize("method", ["write", "replace_all"])
@pytest.mark.parametrize("fault", ["task fails", "row has no date"])
def test_failed_write_leaves_files_and_catalog_unchanged(spark, target, method, fault):
    target.write(create_df(spark, Q1_ROWS))
    files_before = list_files_on_disk(target)
    sold_at = F.when(F.col("line_id") != 2, F.col("sold_at"))
    if fault == "task fails":
        sold_at = sold_at.otherwise(F.raise_error("sold_at is unreadable"))

    with pytest.raises(Exception, match="sold_at"):
        getattr(target, method)(target.read().withColumn("sold_at", sold_at))

    assert values(target.read(), "line_id") == [1, 2, 3]
    assert (list_files_on_disk(target), list_target_tables(target)) == (
        files_before,
        [target.name],
    )


def test_table_swap_replaces_all_partitions_and_preserves_progress_markers(
    spark, target
):
    target.write(create_df(spark, Q1_ROWS), marks={"job": 7})
    target.replace_all(create_df(spark, [stored(9, sold_at=APRIL)]))
    assert values(spark.table(target.name), "sale_month", "line_id") == [(202504, 9)]
    assert (list_target_tables(target), target.marks()) == ([target.name], {"job": 7})


def test_failed_table_swap_restores_backup(spark, target, monkeypatch):
    target.write(create_df(spark, Q1_ROWS))
    files_before = list_files_on_disk(target)
    monkeypatch.setattr(target.staging, "rename_to", stop)
    with pytest.raises(Stopped):
        target.replace_all(create_df(spark, [stored(9)]))
    assert values(spark.table(target.name), "line_id") == [1, 2, 3]
    assert (list_files_on_disk(target), list_target_tables(target)) == (
        files_before,
        [target.name],
    )


def test_crash_between_renames_leaves_existing_rows_readable(spark, target):
    target.write(create_df(spark, Q1_ROWS))
    target.staging.create()
    target.live.rename_to(target.backup)

    assert values(target.read(), "line_id") == [1, 2, 3]
    target.ensure()
    assert (
        values(spark.table(target.name), "line_id"),
        list_target_tables(target),
    ) == ([1, 2, 3], [target.name])


def test_supports_table_in_non_default_database(spark, tmp_path, table_name):
    spark.sql(f"CREATE DATABASE {table_name} LOCATION '{tmp_path / 'database'}'")
    target = MonthlyTable(spark, f"{table_name}.lines", str(tmp_path / "target"))
    target.write(create_df(spark, Q1_ROWS))
    target.replace_all(target.read().filter("line_id > 1"))
    assert values(spark.table(target.name), "line_id") == [2, 3]


def test_ensure_rejects_existing_data_without_catalog_entry(spark, target):
    target.write(create_df(spark, Q1_ROWS))
    target.live.drop()
    with pytest.raises(ValueError, match="holds data"):
        target.ensure()


@pytest.mark.parametrize("suffix", ["", "__staging"])
def test_ensure_rejects_managed_table_to_prevent_data_loss(spark, target, suffix):
    spark.range(1).write.saveAsTable(target.name + suffix)
    with pytest.raises(ValueError, match="external"):
        target.ensure()
    assert spark.table(target.name + suffix).count() == 1

"""Queries that stage the source as files and read it back."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsync.concurrency import run_concurrently
from martsync.filesystem import FileSystem
from martsync.functions.times import timestamp_literal
from martsync.operators.conform import rejected_rows
from martsync.operators.keys import with_line_key
from martsync.operators.polls import collect_poll_times
from martsync.queries import definitions as sql
from martsync.queries.dataset import Dataset
from martsync.schema import ACCOUNTS, SALES, SOURCE_LINES
from martsync.sources.files import (
    CSV,
    PARQUET,
    read_dataset,
    read_datasets,
    write_dataset,
    write_datasets,
)
from martsync.sources.quarantine import write_quarantine
from martsync.sources.snapshot import Source, take_snapshot
from martsync.workspace import WorkFolder

logger = logging.getLogger(__name__)


def extract_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the joined source and its key manifest, and return the staged rows with their ``line_key``."""
    snapshot = take_snapshot(
        Dataset(spark, data_dir).source, "left", WorkFolder(spark, "extract")
    )
    manifest, row_count = run_concurrently(
        spark, snapshot.save_keys, snapshot.rows.count
    )
    logger.info("Extracted %d rows; their keys are in %s", row_count, manifest.path)
    return with_line_key(snapshot.rows)


EXTRACT_SNAPSHOT_SQL = f"SELECT *, {sql.LINE_KEY} AS line_key FROM {sql.snapshot()}"


def write_snapshot_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the lines that have a matching account as Snappy Parquet, and read them back."""
    return take_snapshot(
        Dataset(spark, data_dir).source, "inner", WorkFolder(spark, "extract")
    ).rows


WRITE_SNAPSHOT_PARQUET_SQL = f"FROM {sql.snapshot('INNER')}"


def scan_snapshot_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the key and cost columns of a staged snapshot, as change detection does."""
    snapshot = take_snapshot(
        Dataset(spark, data_dir).source, "left", WorkFolder(spark, "extract")
    )
    return snapshot.rows.select(*SALES.key, "unit_cost", "cost_total")


SCAN_SNAPSHOT_PARQUET_SQL = (
    f"SELECT {sql.KEY_COLUMNS}, unit_cost, cost_total FROM {sql.snapshot()}"
)


def write_key_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshot's key manifest (one ``line_key`` per staged row) and read it back."""
    snapshot = take_snapshot(
        Dataset(spark, data_dir).source, "left", WorkFolder(spark, "extract")
    )
    return snapshot.save_keys().rows


WRITE_KEY_MANIFEST_SQL = f"SELECT {sql.LINE_KEY} AS line_key FROM {sql.snapshot()}"


def snapshot_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the snapshot through the CSV fallback and read it back losslessly.

    The Parquet path is created in advance to force the first write to fail.
    """
    folder = WorkFolder(spark, "extract")
    FileSystem(spark, folder.path).make_folder(folder / f"snapshot.{PARQUET}")
    snapshot = take_snapshot(Dataset(spark, data_dir).source, "left", folder)
    snapshot.save_keys()
    return snapshot.rows


SNAPSHOT_CSV_ROUND_TRIP_SQL = f"FROM {sql.snapshot()}"


def write_snapshot_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lines that have a matching account as CSV with a header, and read them back."""
    joined_df = Dataset(spark, data_dir).source.joined("inner")
    return write_dataset(joined_df, WorkFolder(spark, "export") / f"snapshot.{CSV}")


WRITE_SNAPSHOT_CSV_SQL = WRITE_SNAPSHOT_PARQUET_SQL


def scan_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join Parquet lines to a CSV accounts table, inferring each format from its file extension."""
    accounts_path = WorkFolder(spark, "export") / f"shop_accounts.{CSV}"
    write_dataset(Dataset(spark, data_dir)["shop_accounts"], accounts_path)
    lines = read_dataset(spark, f"{data_dir}/source_lines.{PARQUET}", SOURCE_LINES)
    return Source(lines, read_dataset(spark, accounts_path, ACCOUNTS)).joined("left")


SCAN_BY_FORMAT_SQL = SNAPSHOT_CSV_ROUND_TRIP_SQL


def union_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each poll as its own dataset, alternating between Parquet and CSV, and return their union."""
    feed = Dataset(spark, data_dir)["line_feed"]
    poll_times = collect_poll_times(feed)
    folder = WorkFolder(spark, "extracts")
    dataset_name = F.translate(F.col("polled_at").cast("string"), " :", "T")
    is_parquet_poll = F.col("polled_at").isin(
        [timestamp_literal(poll_time) for poll_time in poll_times[0::2]]
    )
    parquet_paths, csv_paths = run_concurrently(
        spark,
        lambda: write_datasets(
            feed.filter(is_parquet_poll), dataset_name, folder / PARQUET, PARQUET
        ),
        lambda: write_datasets(
            feed.filter(~is_parquet_poll), dataset_name, folder / CSV, CSV
        ),
    )
    return read_datasets(spark, parquet_paths + csv_paths, feed.schema)


UNION_EXTRACTS_SQL = """
SELECT *, if(dense_rank() OVER (ORDER BY polled_at) % 2 = 1, 'parquet', 'csv') AS staged_as
FROM line_feed"""


def rejected_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the source rows that are invalid for the target schema, and read them back."""
    rejected_df = rejected_rows(Dataset(spark, data_dir).source.joined("left"))
    path = WorkFolder(spark, "quarantine") / f"rejects.{PARQUET}"
    write_quarantine(rejected_df, path)
    return read_dataset(spark, path, rejected_df.schema)


REJECTED_SOURCE_ROWS_SQL = f"""
SELECT *, concat_ws(',',
    {sql.format_columns("if({0} < 0, '{0}', NULL)", ["client_id", "document_id", "employee_id", "is_main", "line_id"])},
    if(sold_at IS NULL, 'sold_at', NULL), if(status < 0, 'status', NULL)) AS bad_columns
FROM {sql.snapshot()} WHERE NOT ({sql.IS_VALID_ROW})"""

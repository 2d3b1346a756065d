"""Repairs and table maintenance, each run on a scratch copy of the target."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsync.operators.conform import accepted_rows, with_load_time
from martsync.plans.repair import (
    delete_keys,
    load_keys,
    refresh_accounts,
    remove_copies,
    repair_keys,
    repair_months,
)
from martsync.queries import definitions as sql
from martsync.queries.dataset import LOAD_TIME, ScratchDataset
from martsync.reports.layout import summarize_file_layout, summarize_month_layout


def delete_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete all rows matching the requested keys and return the target."""
    with ScratchDataset(spark, data_dir) as dataset:
        delete_keys(dataset.target, dataset["key_requests"])
        return dataset.target.pinned()


DELETE_BY_KEYS_SQL = sql.build_target(
    sql.anti_join("mart_lines", sql.fill_null_keys("key_requests"))
)


def repair_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload only the requested keys from the source and return the target."""
    with ScratchDataset(spark, data_dir) as dataset:
        repair_keys(dataset.source, dataset.target, dataset["key_requests"], LOAD_TIME)
        return dataset.target.pinned()


REPAIR_BY_KEYS_SQL = f"""{sql.WITH_SOURCE}, requested AS {sql.fill_null_keys("key_requests")}
{sql.build_target(sql.anti_join("mart_lines", "requested"), sql.semi_join("s", "requested"))}"""


def repair_drifted_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload each monthly partition that differs from the source and return the target."""
    with ScratchDataset(spark, data_dir) as dataset:
        repair_months(dataset.source, dataset.target, LOAD_TIME)
        return dataset.target.pinned()


REPAIR_DRIFTED_MONTHS_SQL = f"""{sql.WITH_SOURCE},
drifted AS (SELECT {sql.MONTH} FROM {sql.UNMATCHED} WHERE EXISTS (FROM s)),
kept AS (FROM mart_lines WHERE {sql.MONTH} NOT IN (FROM drifted)),
loaded AS (FROM s WHERE {sql.MONTH} IN (FROM drifted))
{sql.build_target("kept", "loaded")}"""


def refresh_account_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh account names and flags from the accounts table and return the target."""
    with ScratchDataset(spark, data_dir) as dataset:
        refresh_accounts(dataset.target, dataset["shop_accounts"])
        return dataset.target.pinned()


REFRESH_ACCOUNT_ATTRIBUTES_SQL = f"""
WITH entries AS (
    SELECT DISTINCT account_id, coalesce(account_name, '') AS account_name,
        coalesce(is_main, 0) AS is_main, coalesce(status, 0) AS status
    FROM shop_accounts WHERE coalesce(is_main, 0) >= 0 AND coalesce(status, 0) >= 0),
settled AS (FROM entries QUALIFY count(*) OVER (PARTITION BY account_id) = 1),
refreshed AS (
    SELECT t.* REPLACE ({sql.format_columns("coalesce(a.{0}, t.{0}) AS {0}", ["account_name", *sql.FLAG_COLUMNS])})
    FROM mart_lines t LEFT JOIN settled a USING (account_id))
{sql.build_target("refreshed")}"""


def remove_retry_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate rows caused by retried inserts and return the target."""
    with ScratchDataset(spark, data_dir) as dataset:
        remove_copies(dataset.source, dataset.target)
        return dataset.target.pinned()


REMOVE_RETRY_COPIES_SQL = f"""{sql.WITH_SOURCE},
held AS (SELECT {sql.CONTENT_COLUMNS}, count(*) AS copies FROM s GROUP BY ALL),
kept AS (
    FROM mart_lines LEFT JOIN held USING ({sql.CONTENT_COLUMNS})
    QUALIFY row_number() OVER (PARTITION BY {sql.CONTENT_COLUMNS} ORDER BY created_at) <= coalesce(copies, 1))
{sql.build_target("kept")}"""


def write_month_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``mart_lines`` partitioned by month in the target's sort order and return file statistics per month."""
    with ScratchDataset(spark, data_dir) as dataset:
        return summarize_month_layout(dataset.target.pinned())


def sort_within_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source to a new target and report each file's time range and whether its rows are sorted."""
    with ScratchDataset(spark, data_dir) as dataset:
        target = dataset.missing_target()
        target.write(with_load_time(dataset.loadable(), LOAD_TIME))
        return summarize_file_layout(target.pinned()).drop("file_path")


def ensure_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the target, then call ``ensure`` again to show that it is idempotent."""
    with ScratchDataset(spark, data_dir) as dataset:
        target = dataset.missing_target()
        target.ensure()
        target.write(dataset["mart_lines"])
        target.ensure()
        return target.pinned()


ENSURE_TARGET_SQL = sql.build_target("mart_lines")


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk append the text extract's valid rows without checking for existing keys, and return the target."""
    with ScratchDataset(spark, data_dir) as dataset:
        dataset.target.write(
            with_load_time(accepted_rows(dataset["staged_text"]), LOAD_TIME)
        )
        return dataset.target.pinned()


APPEND_ROWS_SQL = sql.build_target("mart_lines", sql.PARSED_TEXT)


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the target with the text extract's valid rows via a table swap and return it."""
    with ScratchDataset(spark, data_dir) as dataset:
        dataset.target.replace_all(
            with_load_time(accepted_rows(dataset["staged_text"]), LOAD_TIME)
        )
        return dataset.target.pinned()


REPLACE_TABLE_SQL = (
    f"WITH s AS {sql.PARSED_TEXT} {sql.build_target(sql.EMPTY_TARGET, 's')}"
)


def load_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the target and load the source rows matching the requested keys."""
    with ScratchDataset(spark, data_dir) as dataset:
        target = dataset.missing_target()
        load_keys(dataset.source, target, dataset["key_requests"], LOAD_TIME)
        return target.pinned()


LOAD_NEW_ROWS_SQL = f"""{sql.WITH_SOURCE}
{sql.build_target(sql.EMPTY_TARGET, sql.semi_join("s", sql.fill_null_keys("key_requests")))}"""

"""The sync jobs, each run on a scratch copy of the target. Most return the updated target."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsync.concurrency import run_concurrently
from martsync.operators.compare import ChangeRule
from martsync.operators.keys import filter_by_keys
from martsync.plans.incremental import (
    resume_load,
    run_append,
    run_mirror,
    run_upsert,
    run_upsert_latest,
)
from martsync.plans.refresh import run_full_refresh, run_per_account, run_scheduled
from martsync.plans.repair import widen_ids
from martsync.plans.summary import (
    MONTH_COLUMN,
    SUMMARY_SCHEMA,
    summary_table,
    update_summary,
)
from martsync.queries import definitions as sql
from martsync.queries.dataset import LOAD_TIME, ScratchDataset
from martsync.schema import KEY_LIST, MEASURE, SALES, TEXT_EXTRACT, UNSIGNED_SALES
from martsync.sources.files import read_dataset, write_dataset
from martsync.sources.monthly_table import MonthlyTable
from martsync.sources.snapshot import Source
from martsync.workspace import materialize

RUN_INTERVAL = timedelta(hours=2)

_UPSERTED = f"""kept AS {sql.anti_join("mart_lines", "changed")}
{sql.build_target("kept", sql.anti_join("s", "kept"))}"""


def sync_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cost upsert: replace the lines whose cost changed and insert new ones."""
    with ScratchDataset(spark, data_dir) as dataset:
        run_upsert(dataset.source, dataset.target, LOAD_TIME)
        return dataset.target.pinned()


SYNC_UPSERT_SQL = f"{sql.WITH_CHANGES}, {_UPSERTED}"


def sync_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cost upsert as an initial full load, which creates the target table."""
    with ScratchDataset(spark, data_dir) as dataset:
        target = dataset.missing_target()
        run_upsert(dataset.source, target, LOAD_TIME)
        return target.pinned()


SYNC_FIRST_LOAD_SQL = f"{sql.WITH_SOURCE} {sql.build_target(sql.EMPTY_TARGET, 's')}"


def sync_upsert_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cost upsert on a CSV extract, parsing and validating its values first."""
    with ScratchDataset(spark, data_dir) as dataset:
        path = dataset.folder / "extract.csv"
        write_dataset(dataset["staged_text"], path)
        run_upsert(
            Source(read_dataset(spark, path, TEXT_EXTRACT)), dataset.target, LOAD_TIME
        )
        return dataset.target.pinned()


SYNC_UPSERT_FROM_CSV_SQL = (
    f"WITH s AS {sql.PARSED_TEXT}, changed AS {sql.changed_keys()}, {_UPSERTED}"
)


def sync_upsert_watched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert with per-measure change detection, which also catches offsetting cost changes."""
    with ScratchDataset(spark, data_dir) as dataset:
        rule = ChangeRule.each_of(SALES.columns_of(MEASURE))
        run_upsert(dataset.source, dataset.target, LOAD_TIME, rule=rule)
        return dataset.target.pinned()


SYNC_UPSERT_WATCHED_SQL = f"""{sql.WITH_SOURCE},
changed AS (
    SELECT {sql.KEY_COLUMNS} FROM s JOIN mart_lines t USING ({sql.KEY_COLUMNS})
    WHERE {sql.format_columns(sql.exceeds_tolerance("s.{0}", sql.NUMBER_TEMPLATE.format("t.{0}")), sql.MEASURE_COLUMNS, " OR ")}),
{_UPSERTED}"""


def sync_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the latest row per key, so that duplicate keys converge to a single row."""
    with ScratchDataset(spark, data_dir) as dataset:
        run_upsert_latest(dataset.source, dataset.target, LOAD_TIME)
        return dataset.target.pinned()


SYNC_UPSERT_LATEST_SQL = f"""{sql.WITH_SOURCE},
winners AS (
    FROM s QUALIFY row_number() OVER (PARTITION BY {sql.KEY_COLUMNS}
        ORDER BY updated_at DESC NULLS LAST, {sql.format_columns("{0} DESC", SALES.content.names)}) = 1),
settled AS (
    SELECT {sql.KEY_COLUMNS} FROM {sql.cost_pairs("winners")}
    ANTI JOIN (FROM mart_lines WHERE isinf(unit_cost) OR isinf(cost_total)) USING ({sql.KEY_COLUMNS})
    GROUP BY ALL HAVING count(*) = 1 AND NOT bool_or({sql.exceeds_tolerance("x", "y")})),
loaded AS {sql.anti_join("winners", "settled")}
{sql.build_target(sql.anti_join("mart_lines", "loaded"), "loaded")}"""


def sync_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the insert-only sync: append lines with new keys and leave existing rows unchanged."""
    with ScratchDataset(spark, data_dir) as dataset:
        run_append(dataset.source, dataset.target, LOAD_TIME)
        return dataset.target.pinned()


SYNC_APPEND_SQL = f"{sql.WITH_INNER_JOINED_SOURCE} {sql.build_target('mart_lines', sql.anti_join('s', 'mart_lines'))}"


def sync_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the source to the target, modifying only the keys that differ."""
    with ScratchDataset(spark, data_dir) as dataset:
        run_mirror(dataset.source, dataset.target, LOAD_TIME)
        return dataset.target.pinned()


SYNC_MIRROR_SQL = f"""{sql.WITH_SOURCE},
edited AS (FROM {sql.UNMATCHED} WHERE EXISTS (FROM s))
{sql.build_target(sql.anti_join("mart_lines", "edited"), sql.semi_join("s", "edited"))}"""


def sync_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the target from the source, swap it in and record the refresh."""
    with ScratchDataset(spark, data_dir) as dataset:
        run_full_refresh(
            dataset.source, dataset.target, LOAD_TIME, control=dataset.empty_control()
        )
        return dataset.target.pinned()


SYNC_FULL_REFRESH_SQL = f"""{sql.WITH_INNER_JOINED_SOURCE}
{sql.build_target("(FROM mart_lines WHERE NOT EXISTS (FROM s))", "s")}"""


def sync_scheduled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled sync: a full refresh if the stored state requires one, otherwise an append."""
    with ScratchDataset(spark, data_dir) as dataset:
        mode, _ = run_scheduled(
            dataset.source, dataset.target, dataset.control, LOAD_TIME
        )
        return dataset.target.pinned().withColumn("sync_mode", F.lit(mode))


SYNC_SCHEDULED_SQL = f"""{sql.WITH_INNER_JOINED_SOURCE},
due AS (FROM {sql.SYNC_MODES} WHERE sync_scope = '*' AND sync_mode = 'full'),
kept AS (FROM mart_lines WHERE NOT (EXISTS (FROM due) AND EXISTS (FROM s)))
SELECT *, if(EXISTS (FROM due), 'full', 'incremental') AS sync_mode
FROM ({sql.build_target("kept", sql.anti_join("s", "kept"))})"""


def sync_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync each account in its own mode: a full refresh if one is due, otherwise an append."""
    with ScratchDataset(spark, data_dir) as dataset:
        run_per_account(
            dataset.source, dataset.target, dataset.control, LOAD_TIME, allow_empty=True
        )
        return dataset.target.pinned()


SYNC_AUTO_SQL = f"""{sql.WITH_INNER_JOINED_SOURCE},
due AS (FROM {sql.SYNC_MODES} WHERE sync_scope != '*' AND sync_mode = 'full'),
kept AS (FROM mart_lines ANTI JOIN due ON account_id = sync_scope)
{sql.build_target("kept", sql.anti_join("s", "kept"))}"""


def resume_stopped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted load from its key file and return only the newly appended rows."""
    with ScratchDataset(spark, data_dir) as dataset:
        report = resume_load(
            dataset.source, dataset.target, dataset["pending_keys"], LOAD_TIME
        )
        return filter_by_keys(
            dataset.target.pinned(), read_dataset(spark, report.keys_path, KEY_LIST)
        )


RESUME_STOPPED_LOAD_SQL = f"""{sql.WITH_SOURCE},
pending AS (FROM s WHERE {sql.LINE_KEY} IN (FROM pending_keys))
{sql.build_target(sql.EMPTY_TARGET, sql.anti_join("pending", "mart_lines"))}"""


def refresh_then_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh, then the cost upsert, which restores the orphan account rows the refresh dropped."""
    with ScratchDataset(spark, data_dir) as dataset:
        target = dataset.missing_target()
        run_full_refresh(dataset.source, target, LOAD_TIME)
        run_upsert(dataset.source, target, LOAD_TIME + RUN_INTERVAL)
        return target.pinned()


REFRESH_THEN_UPSERT_SQL = f"""{sql.WITH_SOURCE},
refreshed AS (SELECT *, {sql.LOADED_AT} AS created_at FROM {sql.loadable("INNER")}),
kept AS {sql.anti_join("refreshed", sql.changed_keys("s", "refreshed"))}
{sql.build_target("kept", sql.anti_join("s", "kept"), f"{sql.LOADED_AT} + INTERVAL 2 HOUR")}"""


def overlapping_sync_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled sync and the cost upsert concurrently on the same target.

    The target's lock ensures that one finishes before the other reads, so the result is
    equivalent to running them serially, in either order.
    """
    with ScratchDataset(spark, data_dir) as dataset:
        source = dataset.source
        target = dataset.target
        control = dataset.control
        run_concurrently(
            spark,
            lambda: run_scheduled(source, target, control, LOAD_TIME),
            lambda: run_upsert(source, target, LOAD_TIME),
        )
        return target.pinned()


def migrate_unsigned_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Widen the target's ids to the unsigned 64-bit range, then append a text extract that needs it."""
    with ScratchDataset(spark, data_dir) as dataset:
        target = MonthlyTable(
            spark, dataset.target.name, dataset.target.live.location, UNSIGNED_SALES
        )
        widen_ids(target)
        run_append(Source(dataset["staged_text"]), target, LOAD_TIME)
        return target.pinned()


MIGRATE_UNSIGNED_IDS_SQL = f"""
WITH s AS {sql.parse_text_extract(unsigned=True)},
widened AS (SELECT * REPLACE ({sql.format_columns("{0}::DECIMAL(20,0) AS {0}", sql.ID_COLUMNS)}) FROM mart_lines)
{sql.build_target("widened", sql.anti_join("s", "widened"))}"""


def maintain_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales summary per month and item, recomputing only the months changed by a cost upsert."""
    with ScratchDataset(spark, data_dir) as dataset:
        summary = summary_table(
            spark, f"{dataset.name}_summary", dataset.folder / "summary"
        )
        update_summary(dataset.target, summary)
        run_upsert(dataset.source, dataset.target, LOAD_TIME)
        update_summary(dataset.target, summary)
        return materialize(
            summary.read().select(MONTH_COLUMN, *SUMMARY_SCHEMA.names), "summary"
        )


MAINTAIN_SALES_SUMMARY_SQL = f"""
SELECT sale_month, item_code, count(*) AS line_count, count(DISTINCT (account_id, document_id)) AS document_count,
    sum({sql.cast_amount("quantity")}) AS units, sum({sql.cast_amount("price_total")}) AS revenue,
    sum({sql.cast_amount("cost_total")}) AS cost, revenue - cost AS margin
FROM ({SYNC_UPSERT_SQL}) GROUP BY 1, 2"""

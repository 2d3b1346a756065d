"""Dry runs of the cost job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsync.queries import definitions as sql
from martsync.queries.dataset import LOAD_TIME, Dataset
from martsync.reports import previews
from martsync.workspace import materialize

_WITH_EFFECTS = f"""{sql.WITH_CHANGES},
deleted AS {sql.semi_join("mart_lines", "changed")},
kept AS {sql.anti_join("mart_lines", "changed")},
inserted AS {sql.anti_join("s", "kept")},
unseen AS {sql.anti_join("s", "mart_lines")}"""


def sync_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row and key counts for a single cost upsert."""
    dataset = Dataset(spark, data_dir)
    return previews.compute_upsert_counters(
        dataset.source.joined("left"), dataset["mart_lines"]
    )


SYNC_REPORT_SQL = f"""{_WITH_EFFECTS}
SELECT extracted_rows, extracted_rows - (SELECT count(*) FROM s) AS rejected_rows,
    existing_rows, changed_keys, deleted_rows, new_keys, inserted_rows,
    (SELECT count(*) FROM kept) + inserted_rows AS final_rows,
    changed_keys > 0 AS has_changed, new_keys > 0 AS has_new
FROM (SELECT (SELECT count(*) FROM {sql.snapshot()}) AS extracted_rows,
    (SELECT count(*) FROM mart_lines) AS existing_rows,
    (SELECT count(*) FROM changed) AS changed_keys,
    (SELECT count(*) FROM deleted) AS deleted_rows,
    (SELECT count(DISTINCT ({sql.KEY_COLUMNS})) FROM unseen) AS new_keys,
    (SELECT count(*) FROM inserted) AS inserted_rows)"""


def sample_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three cost changes in key order for the run log."""
    dataset = Dataset(spark, data_dir)
    return previews.get_first_changes(dataset.loadable(), dataset["mart_lines"])


SAMPLE_CHANGES_SQL = f"""{sql.WITH_SOURCE}
SELECT {sql.LINE_KEY} AS line_key, x AS source_cost, y AS target_cost FROM {sql.cost_pairs()}
WHERE {sql.exceeds_tolerance("x", "y")} ORDER BY {sql.KEY_COLUMNS}, x, y LIMIT 3"""


def filter_outside_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source rows whose cost is outside the tolerance of at least one target cost for the same key."""
    dataset = Dataset(spark, data_dir)
    return previews.find_rows_outside_tolerance(
        dataset.loadable(), dataset["mart_lines"]
    )


FILTER_OUTSIDE_TOLERANCE_SQL = f"""{sql.WITH_SOURCE}
FROM (SELECT {sql.KEY_COLUMNS}, {sql.COST} AS source_cost FROM s) a
SEMI JOIN (SELECT {sql.KEY_COLUMNS}, {sql.COST} AS y FROM mart_lines) b
ON (a.account_id, a.document_id, a.line_id) = (b.account_id, b.document_id, b.line_id)
    AND {sql.exceeds_tolerance("source_cost", "y")}"""


def top_cost_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's ten largest cost restatements for review before they are applied."""
    dataset = Dataset(spark, data_dir)
    return previews.get_largest_changes(dataset.loadable(), dataset["mart_lines"])


TOP_COST_CHANGES_SQL = f"""{sql.WITH_CHANGES}
SELECT *,
    row_number() OVER (PARTITION BY account_id ORDER BY max_gap DESC, document_id, line_id)::INT AS gap_rank
FROM changed QUALIFY gap_rank <= 10"""


def upsert_month_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the month partitions that the upsert would create, rewrite, drop or keep."""
    dataset = Dataset(spark, data_dir)
    return previews.plan_month_partitions(dataset.loadable(), dataset["mart_lines"])


UPSERT_MONTH_PLAN_SQL = f"""{_WITH_EFFECTS}
SELECT {sql.MONTH} AS sale_month,
    count(*) FILTER (role = 'stored') AS rows_before,
    count(*) FILTER (role = 'deleted') AS deleted_rows,
    count(*) FILTER (role = 'inserted') AS inserted_rows,
    rows_before - deleted_rows + inserted_rows AS rows_after,
    CASE WHEN rows_before = 0 THEN 'create' WHEN rows_after = 0 THEN 'drop'
        WHEN deleted_rows + inserted_rows = 0 THEN 'keep' ELSE 'rewrite' END AS month_action
FROM (SELECT sold_at, 'stored' AS role FROM mart_lines
    UNION ALL SELECT sold_at, 'deleted' FROM deleted
    UNION ALL SELECT sold_at, 'inserted' FROM inserted)
GROUP BY 1"""


def margin_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how the upsert would change the reported margin for each account and month."""
    dataset = Dataset(spark, data_dir)
    return previews.compute_margin_changes(dataset.loadable(), dataset["mart_lines"])


_MARGIN = f"{sql.cast_amount('price_total')} - {sql.cast_amount('cost_total')}"
MARGIN_RESTATEMENT_SQL = f"""{_WITH_EFFECTS}
SELECT account_id, {sql.MONTH} AS sale_month, sum(old) AS margin_before, sum(new) AS margin_after,
    margin_after - margin_before AS margin_change
FROM (SELECT account_id, sold_at, {_MARGIN} AS old, 0 AS new FROM deleted
    UNION ALL SELECT account_id, sold_at, 0, {_MARGIN} FROM {sql.semi_join("s", "changed")})
GROUP BY 1, 2"""


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys and rows that the upsert would replace at each of several tolerances."""
    dataset = Dataset(spark, data_dir)
    sweep_df = previews.sweep_tolerances(dataset.loadable(), dataset["mart_lines"])
    return sweep_df.withColumn(
        "abs_tolerance", sweep_df.abs_tolerance.cast("decimal(6,3)")
    )


TOLERANCE_SWEEP_SQL = f"{sql.WITH_SOURCE}, pairs AS {sql.cost_pairs()}" + " UNION ALL ".join(
    f"""
    SELECT {abs_tolerance}::DECIMAL(6,3) AS abs_tolerance,
        count(DISTINCT ({sql.KEY_COLUMNS})) AS changed_keys, count(*) AS deleted_rows
    FROM mart_lines SEMI JOIN (FROM pairs WHERE {sql.exceeds_tolerance("x", "y", abs_tolerance)}) USING ({sql.KEY_COLUMNS})"""
    for abs_tolerance in ("0", "0.001", "0.01", "0.1", "1", "10", "100")
)


def compare_sync_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift between source and target that would remain after each incremental sync mode."""
    dataset = Dataset(spark, data_dir)
    return previews.compute_drift_by_mode(dataset.loadable(), dataset["mart_lines"])


COMPARE_SYNC_MODES_SQL = f"""{_WITH_EFFECTS},
wanted AS (SELECT {sql.CONTENT_COLUMNS} FROM s),
after_none AS (SELECT {sql.CONTENT_COLUMNS} FROM mart_lines),
after_append AS (FROM after_none UNION ALL SELECT {sql.CONTENT_COLUMNS} FROM unseen),
after_upsert AS (SELECT {sql.CONTENT_COLUMNS} FROM kept UNION ALL SELECT {sql.CONTENT_COLUMNS} FROM inserted)
""" + sql.format_columns(
    """
    SELECT '{0}' AS sync_mode, (SELECT count(*) FROM after_{0}) AS target_rows,
        (SELECT count(*) FROM (FROM wanted EXCEPT ALL FROM after_{0})) AS missing_rows,
        (SELECT count(*) FROM (FROM after_{0} EXCEPT ALL FROM wanted)) AS surplus_rows""",
    ["none", "append", "upsert"],
    " UNION ALL ",
)


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a change log of the upsert's deletes and inserts for replay or rollback."""
    dataset = Dataset(spark, data_dir)
    return materialize(
        previews.build_change_log(dataset.loadable(), dataset["mart_lines"], LOAD_TIME),
        "change_log",
    )


UPSERT_CHANGE_LOG_SQL = f"""{_WITH_EFFECTS}
SELECT 'delete' AS operation, 'changed' AS cause, {sql.STORED_COLUMNS} FROM deleted
UNION ALL SELECT 'insert', 'changed', {sql.CONTENT_COLUMNS}, {sql.LOADED_AT} FROM {sql.semi_join("s", "changed")}
UNION ALL SELECT 'insert', 'new', {sql.CONTENT_COLUMNS}, {sql.LOADED_AT} FROM unseen"""

"""Source-to-target reconciliation and data quality audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsync.operators.versions import build_cost_periods
from martsync.queries import definitions as sql
from martsync.queries.dataset import Dataset
from martsync.reports import audits, drift, freshness
from martsync.schema import SALES
from martsync.workspace import materialize

_WITH_LINES = f"WITH lines AS {sql.fill_null_keys('source_lines')}"


def monthly_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source and target row counts, revenue and cost by account and month."""
    dataset = Dataset(spark, data_dir)
    return drift.reconcile_control_totals(
        dataset["source_lines"], dataset["mart_lines"]
    )


_AMOUNTS = f"account_id, sold_at, {sql.cast_amount('price_total')} AS revenue, {sql.cast_amount('cost_total')} AS cost"
MONTHLY_CONTROL_TOTALS_SQL = f"""{_WITH_LINES}
SELECT account_id, {sql.MONTH} AS sale_month,
    count(*) FILTER (in_source) AS source_rows, count(*) FILTER (NOT in_source) AS target_rows,
    sum(if(in_source, revenue, 0)) AS source_revenue, sum(if(in_source, 0, revenue)) AS target_revenue,
    sum(if(in_source, cost, 0)) AS source_cost, sum(if(in_source, 0, cost)) AS target_cost,
    (source_rows, source_revenue, source_cost) = (target_rows, target_revenue, target_cost) AS balanced
FROM (SELECT {_AMOUNTS}, true AS in_source FROM lines WHERE sold_at IS NOT NULL
    UNION ALL SELECT {_AMOUNTS}, false FROM mart_lines)
GROUP BY 1, 2"""


def unnoticed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source changes that the cost comparison misses and list the affected columns."""
    dataset = Dataset(spark, data_dir)
    return drift.find_undetected_changes(dataset.loadable(), dataset["mart_lines"])


UNNOTICED_DRIFT_SQL = f"""{sql.WITH_CHANGES}
SELECT {sql.KEY_COLUMNS},
    concat_ws(',', {sql.format_columns("if(a.{0} != b.{0}, '{0}', NULL)", sorted(SALES.content.names))}) AS drifted_columns
FROM {sql.anti_join("s", "changed")} a JOIN mart_lines b USING ({sql.KEY_COLUMNS})
QUALIFY count(*) OVER (PARTITION BY {sql.KEY_COLUMNS}) = 1 AND drifted_columns != ''"""


def narrow_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate mismatches between source and target, drilling down from months to documents."""
    dataset = Dataset(spark, data_dir)
    return drift.find_mismatched_buckets(dataset.loadable(), dataset["mart_lines"])


_BUCKETS = """unnest([1, 2, 3, 4]) AS depth, unnest([
    strftime(sold_at, '%Y-%m'), sold_at::DATE::VARCHAR, concat_ws('/', sold_at::DATE, account_id),
    concat_ws('/', sold_at::DATE, account_id, document_id)]) AS bucket"""
NARROW_DRIFT_SQL = f"""{sql.WITH_SOURCE}
SELECT depth, bucket, count(*) FILTER (in_source) AS source_rows, count(*) FILTER (NOT in_source) AS target_rows
FROM (SELECT {_BUCKETS}, true AS in_source FROM s UNION ALL SELECT {_BUCKETS}, false FROM mart_lines)
SEMI JOIN (SELECT {_BUCKETS} FROM {sql.UNMATCHED}) USING (depth, bucket)
GROUP BY ALL"""


def source_deleted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find target rows deleted from the source, which incremental runs never remove."""
    dataset = Dataset(spark, data_dir)
    return drift.find_source_deletes(dataset["source_lines"], dataset["mart_lines"])


SOURCE_DELETED_ROWS_SQL = f"""{_WITH_LINES}
SELECT *, NOT EXISTS (
    FROM lines WHERE lines.account_id = t.account_id AND lines.document_id = t.document_id) AS document_gone
FROM {sql.anti_join("mart_lines", "lines")} t"""


def incomplete_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with missing or extra lines in the target."""
    dataset = Dataset(spark, data_dir)
    return drift.find_incomplete_documents(
        dataset["source_lines"], dataset["mart_lines"]
    )


INCOMPLETE_DOCUMENTS_SQL = f"""{_WITH_LINES}
SELECT account_id, document_id, count(*) - count(stored) AS missing_lines,
    count(*) - count(listed) AS extra_lines, count(listed + stored) AS shared_lines
FROM (SELECT DISTINCT {sql.KEY_COLUMNS}, 1 AS listed FROM lines)
FULL JOIN (SELECT DISTINCT {sql.KEY_COLUMNS}, 1 AS stored FROM mart_lines) USING ({sql.KEY_COLUMNS})
GROUP BY 1, 2 HAVING count(listed) > 0 AND count(stored) > 0 AND missing_lines + extra_lines > 0"""


def reissued_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents reissued under a new ID, which the target double-counts."""
    dataset = Dataset(spark, data_dir)
    return drift.find_reissued_documents(dataset["source_lines"], dataset["mart_lines"])


REISSUED_DOCUMENTS_SQL = f"""{_WITH_LINES},
gone AS (
    SELECT account_id, document_id, doc_number, count(*) AS stale_rows,
        sum({sql.cast_amount("price_total")}) AS stale_revenue
    FROM mart_lines ANTI JOIN lines USING (account_id, document_id) WHERE doc_number != '' GROUP BY ALL),
successors AS (SELECT account_id, doc_number, max(document_id) AS new_document_id FROM lines GROUP BY ALL)
SELECT account_id, document_id, doc_number, new_document_id,
    EXISTS (FROM mart_lines t WHERE t.account_id = gone.account_id AND t.document_id = new_document_id) AS new_loaded,
    stale_rows, stale_revenue
FROM gone JOIN successors USING (account_id, doc_number)"""


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the source or target, whether their rows are identical or conflicting."""
    dataset = Dataset(spark, data_dir)
    return audits.find_duplicate_keys(dataset["source_lines"], dataset["mart_lines"])


DUPLICATE_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{side}' AS side, {sql.KEY_COLUMNS}, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
        count(DISTINCT {sql.MONTH}) AS month_count
    FROM {sql.fill_null_keys(f"(SELECT * EXCLUDE ({excluded_column}), count(*) AS copies FROM {table} GROUP BY ALL)")}
    GROUP BY {sql.KEY_COLUMNS} HAVING row_count > 1"""
    for side, table, excluded_column in (
        ("source", "source_lines", "updated_at"),
        ("target", "mart_lines", "created_at"),
    )
)


def never_settling_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that the cost job replaces on every run because their source rows conflict."""
    return audits.find_conflicting_source_keys(Dataset(spark, data_dir).loadable())


NEVER_SETTLING_KEYS_SQL = f"""{sql.WITH_SOURCE}
SELECT {sql.KEY_COLUMNS}, count(*) AS row_count, min({sql.COST}) AS min_cost, max({sql.COST}) AS max_cost
FROM {sql.semi_join("s", sql.changed_keys("s", "s"))} GROUP BY ALL"""


def orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales per unmatched account. A left join keeps these rows; an inner join drops them."""
    dataset = Dataset(spark, data_dir)
    return audits.find_orphan_accounts(
        dataset["source_lines"], dataset["shop_accounts"]
    )


_LOOSE = "translate(trim({0}.account_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
ORPHAN_ACCOUNTS_SQL = f"""
SELECT *, (SELECT min(account_id) FROM shop_accounts a WHERE {sql.format_columns(_LOOSE, ["a", "o"], " = ")}) AS similar_account
FROM (SELECT coalesce(account_id, '') AS account_id, count(*) AS row_count,
        coalesce(sum(price_total), 0) AS revenue, max(sold_at) AS last_sold_at
    FROM source_lines ANTI JOIN shop_accounts USING (account_id) GROUP BY 1) o"""


def item_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each item code to a group of aliases linked by title or code changes."""
    dataset = Dataset(spark, data_dir)
    return audits.group_item_aliases(dataset["source_lines"], dataset["mart_lines"])


ITEM_ALIAS_GROUPS_SQL = """
WITH RECURSIVE pairs AS (
    FROM (SELECT item_code, item_title FROM source_lines UNION SELECT item_code, item_title FROM mart_lines)
    WHERE item_code != ''),
links AS (
    SELECT DISTINCT a.item_code AS here, b.item_code AS there
    FROM pairs a JOIN pairs b USING (item_title) WHERE item_title != ''),
reachable(item_code, other) AS (
    SELECT item_code, item_code FROM pairs
    UNION SELECT item_code, there FROM reachable JOIN links ON other = here)
SELECT item_code, min(other) AS group_code, count(*) AS group_size FROM reachable GROUP BY ALL"""


def account_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's last load time and its pending and late-arriving row counts."""
    dataset = Dataset(spark, data_dir)
    return freshness.compute_backlog(dataset.loadable(), dataset["mart_lines"])


_LAST_LOADS = """(
    SELECT account_id, max(created_at) AS last_loaded_at, max(sold_at) AS last_sold_at
    FROM mart_lines GROUP BY ALL)"""
_IS_NEW = f"{sql.LINE_KEY} NOT IN (SELECT {sql.LINE_KEY} FROM mart_lines)"
ACCOUNT_BACKLOG_SQL = f"""{sql.WITH_SOURCE}
SELECT account_id, last_loaded_at, last_sold_at, count(*) FILTER (waiting) AS waiting_rows,
    count(*) FILTER (waiting AND sold_at < last_sold_at) AS late_rows,
    min(sold_at) FILTER (waiting) AS oldest_waiting_at
FROM (SELECT *, {_IS_NEW} AS waiting FROM s) LEFT JOIN {_LAST_LOADS} USING (account_id) GROUP BY ALL"""


def high_water_mark_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new and changed keys that a high-water mark read would miss compared with a full scan."""
    dataset = Dataset(spark, data_dir)
    return freshness.count_high_water_mark_misses(
        dataset.loadable(), dataset["mart_lines"]
    )


HIGH_WATER_MARK_MISSES_SQL = f"""{sql.WITH_CHANGES},
source_keys AS (
    SELECT {sql.KEY_COLUMNS}, last_loaded_at AS high_water_mark,
        count(*) FILTER (last_loaded_at IS NULL OR updated_at > last_loaded_at) AS fetched
    FROM s LEFT JOIN {_LAST_LOADS} USING (account_id) GROUP BY ALL)
SELECT account_id, high_water_mark, sum(fetched)::BIGINT AS fetched_rows,
    count(*) FILTER (is_new) AS new_keys, count(max_gap) AS changed_keys,
    count(*) FILTER (is_new AND fetched = 0) AS missed_new, count(max_gap) FILTER (fetched = 0) AS missed_changed
FROM (SELECT *, {_IS_NEW} AS is_new FROM source_keys) LEFT JOIN changed USING ({sql.KEY_COLUMNS}) GROUP BY ALL"""


def cost_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the SCD Type 2 history of costs that upserts overwrite, with validity periods per key."""
    return materialize(
        build_cost_periods(Dataset(spark, data_dir)["line_feed"]), "cost_history"
    )


COST_HISTORY_SQL = f"""
WITH versions AS (
    SELECT {sql.KEY_COLUMNS}, updated_at AS valid_from, coalesce(unit_cost, 0) AS unit_cost,
        coalesce(cost_total, 0) AS cost_total
    FROM {sql.fill_null_keys("line_feed")} WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {sql.KEY_COLUMNS}, updated_at ORDER BY feed_id DESC) = 1),
starts AS (
    FROM versions QUALIFY [unit_cost, cost_total]
        IS DISTINCT FROM lag([unit_cost, cost_total]) OVER (PARTITION BY {sql.KEY_COLUMNS} ORDER BY valid_from))
SELECT {sql.KEY_COLUMNS}, valid_from, lead(valid_from) OVER (PARTITION BY {sql.KEY_COLUMNS} ORDER BY valid_from) AS valid_to,
    unit_cost, cost_total
FROM starts"""

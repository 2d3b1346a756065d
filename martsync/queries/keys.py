"""Queries that identify new, changed or requested keys and look up their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martsync.functions.costs import COST_COLUMNS
from martsync.functions.keys import line_key
from martsync.operators.compare import (
    CHANGED,
    KEYS_ONLY_RULE,
    OUTCOME,
    SAME,
    SOURCE_ONLY,
    find_changed_costs,
    compare_keys,
    outcome_is,
)
from martsync.operators.enrich import enrich
from martsync.operators.keys import (
    select_distinct_keys,
    select_keys,
    lookup_source_rows,
    merge_key_batches,
    filter_by_keys,
    with_line_key,
)
from martsync.queries import definitions as sql
from martsync.queries.dataset import Dataset, ScratchDataset
from martsync.schema import KEY, SALES
from martsync.workspace import materialize

_KEY_COUNTS = f"""(
    SELECT {sql.KEY_COLUMNS}, count(*) FILTER (side = 's') AS source_rows, count(*) FILTER (side = 't') AS target_rows
    FROM (SELECT {sql.KEY_COLUMNS}, 's' AS side FROM s UNION ALL SELECT {sql.KEY_COLUMNS}, 't' FROM mart_lines)
    GROUP BY ALL)"""


def detect_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a manifest of keys whose cost changed beyond the tolerance since they were loaded."""
    dataset = Dataset(spark, data_dir)
    return materialize(
        find_changed_costs(dataset.loadable(), dataset["mart_lines"]), "changed_keys"
    )


DETECT_CHANGED_SQL = f"""{sql.WITH_CHANGES}
SELECT {sql.KEY_COLUMNS}, source_rows, target_rows, max_gap FROM changed JOIN {_KEY_COUNTS} USING ({sql.KEY_COLUMNS})"""


def new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a manifest of keys that the insert-only sync would load."""
    dataset = Dataset(spark, data_dir)
    comparison_df = compare_keys(
        dataset.loadable("inner"), dataset["mart_lines"], rule=KEYS_ONLY_RULE
    )
    return materialize(
        comparison_df.filter(outcome_is(SOURCE_ONLY)).select(*KEY, line_key()),
        "new_keys",
    )


NEW_KEYS_SQL = f"""{sql.WITH_INNER_JOINED_SOURCE}
SELECT DISTINCT {sql.KEY_COLUMNS}, {sql.LINE_KEY} AS line_key FROM {sql.anti_join("s", "mart_lines")}"""


def reconcile_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every key as source-only, target-only, changed in cost or unchanged."""
    dataset = Dataset(spark, data_dir)
    comparison_df = compare_keys(dataset.loadable(), dataset["mart_lines"])
    return comparison_df.select(*KEY, OUTCOME, "source_rows", "target_rows")


RECONCILE_KEYS_SQL = f"""{sql.WITH_CHANGES}
SELECT {sql.KEY_COLUMNS},
    CASE WHEN target_rows = 0 THEN 'source_only' WHEN source_rows = 0 THEN 'target_only'
        WHEN max_gap IS NOT NULL THEN 'changed' ELSE 'same' END AS outcome,
    source_rows, target_rows
FROM {_KEY_COUNTS} LEFT JOIN changed USING ({sql.KEY_COLUMNS})"""


def match_source_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source and target row counts and cost ranges for each key present in both."""
    dataset = Dataset(spark, data_dir)
    return (
        compare_keys(dataset.loadable(), dataset["mart_lines"])
        .filter(outcome_is(SAME, CHANGED))
        .drop(OUTCOME)
    )


MATCH_SOURCE_TARGET_SQL = f"""{sql.WITH_SOURCE}
SELECT {sql.KEY_COLUMNS}, source_rows, target_rows, min(x) AS source_min_cost, max(x) AS source_max_cost,
    min(y) AS target_min_cost, max(y) AS target_max_cost
FROM {sql.cost_pairs()} JOIN {_KEY_COUNTS} USING ({sql.KEY_COLUMNS}) GROUP BY ALL"""


def union_key_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a manifest of distinct keys across the snapshot and all polls, with a batch count per key."""
    dataset = Dataset(spark, data_dir)
    batches_df = dataset["line_feed"].unionByName(
        dataset["source_lines"], allowMissingColumns=True
    )
    return materialize(merge_key_batches(batches_df, ["polled_at"]), "merged_keys")


UNION_KEY_SETS_SQL = f"""
SELECT {sql.KEY_COLUMNS}, {sql.LINE_KEY} AS line_key, count(DISTINCT batch) AS batch_count
FROM (SELECT {sql.KEY_COLUMNS}, 'snapshot' AS batch FROM {sql.fill_null_keys("source_lines")}
    UNION ALL SELECT {sql.KEY_COLUMNS}, polled_at::VARCHAR FROM {sql.fill_null_keys("line_feed")})
GROUP BY ALL"""


def lookup_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the current raw source rows for the requested keys and add account details."""
    dataset = Dataset(spark, data_dir)
    return enrich(
        lookup_source_rows(dataset["source_lines"], dataset["key_requests"]),
        dataset["shop_accounts"],
        "left",
    )


LOOKUP_BY_KEYS_SQL = f"FROM {sql.semi_join(sql.snapshot(), 'key_requests')}"


def select_rows_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that a load of the requested keys would write."""
    dataset = Dataset(spark, data_dir)
    return filter_by_keys(
        dataset.loadable(), select_distinct_keys(dataset["key_requests"])
    ).to(SALES.content)


SELECT_ROWS_BY_KEYS_SQL = f"SELECT {sql.CONTENT_COLUMNS} FROM {sql.semi_join(sql.loadable(), sql.fill_null_keys('key_requests'))}"


def scan_target_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the target columns needed for the cost comparison."""
    with ScratchDataset(spark, data_dir) as scratch:
        return scratch.target.pinned().select(*KEY, *COST_COLUMNS)


SCAN_TARGET_COLUMNS_SQL = (
    f"SELECT {sql.KEY_COLUMNS}, unit_cost, cost_total FROM mart_lines"
)


def project_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each source line's key, conformed to the target schema, without deduplicating."""
    return select_keys(Dataset(spark, data_dir)["source_lines"])


PROJECT_KEYS_SQL = f"SELECT {sql.KEY_COLUMNS} FROM {sql.fill_null_keys('source_lines')}"


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct source keys."""
    return select_distinct_keys(Dataset(spark, data_dir)["source_lines"])


DISTINCT_KEYS_SQL = (
    f"SELECT DISTINCT {sql.KEY_COLUMNS} FROM {sql.fill_null_keys('source_lines')}"
)


def composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source line's key columns, preserving nulls, and the composite key string used in key files."""
    return with_line_key(Dataset(spark, data_dir)["source_lines"].select(*KEY))


COMPOSITE_KEY_SQL = (
    f"SELECT {sql.KEY_COLUMNS}, {sql.LINE_KEY} AS line_key FROM source_lines"
)

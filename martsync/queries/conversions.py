"""Individual source-to-target transformations: join, project, cast and add the load timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from martsync.functions.costs import line_cost
from martsync.functions.times import to_year_month
from martsync.operators.conform import (
    Conformer,
    conform,
    count_conversion_outcomes,
    with_load_time,
)
from martsync.queries import definitions as sql
from martsync.queries.dataset import LOAD_TIME, Dataset
from martsync.schema import ACCOUNT_DETAILS, FLAG, ID, KEY, MEASURE, SALES, TEXT, TIME
from martsync.sources.quarantine import write_quarantine
from martsync.workspace import WorkFolder


def enrich_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's key and account details, dropping lines with no matching account."""
    return (
        Dataset(spark, data_dir).source.joined("inner").select(*KEY, *ACCOUNT_DETAILS)
    )


ENRICH_INNER_SQL = f"SELECT {sql.KEY_COLUMNS}, account_name, is_main, status FROM {sql.snapshot('INNER')}"


def enrich_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's key and account details, with null details for unmatched accounts."""
    return Dataset(spark, data_dir).source.joined("left").select(*KEY, *ACCOUNT_DETAILS)


ENRICH_LEFT_SQL = (
    f"SELECT {sql.KEY_COLUMNS}, account_name, is_main, status FROM {sql.snapshot()}"
)


def project_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 16 line columns and 3 account columns in snapshot schema order."""
    return Dataset(spark, data_dir).source.joined("left")


PROJECT_SNAPSHOT_SQL = f"FROM {sql.snapshot()}"


def project_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the 18 columns that a load populates, matching the target schema's order and types."""
    return Dataset(spark, data_dir).loadable().to(SALES.content)


PROJECT_TARGET_SQL = f"SELECT {sql.CONTENT_COLUMNS} FROM {sql.loadable()}"


def stamp_load_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source rows exactly as a load would insert them, all with the same load timestamp."""
    return with_load_time(Dataset(spark, data_dir).loadable(), LOAD_TIME)


STAMP_LOAD_TIME_SQL = (
    f"SELECT {sql.CONTENT_COLUMNS}, {sql.LOADED_AT} AS created_at FROM {sql.loadable()}"
)


def conform_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the text extract to the target types and quarantine invalid rows with their raw values."""
    raw_df = Dataset(spark, data_dir)["staged_text"]
    conformer = Conformer(raw_df)
    write_quarantine(
        conformer.rejected(raw_df), WorkFolder(spark, "quarantine") / "rejects.parquet"
    )
    return conformer.accepted(raw_df)


CONFORM_TYPES_SQL = f"FROM {sql.PARSED_TEXT}"


def conform_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each column that cast cleanly, default to 0 or are rejected."""
    return count_conversion_outcomes(Dataset(spark, data_dir)["staged_text"])


_CLASS_TESTS = {
    "sold_at": ("false", f"{sql.PARSED_TIMESTAMP} IS NULL"),
    **{
        name: (f"NOT {sql.is_number(name)}", f"NOT {sql.is_text_in_range(name)}")
        for name in sql.ID_COLUMNS + sql.FLAG_COLUMNS
    },
    **{name: (f"NOT {sql.is_number(name)}", "false") for name in sql.MEASURE_COLUMNS},
}
CONFORM_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name,
        {sql.format_columns("count(*) FILTER (class = '{0}') AS {0}_rows", ["valid", "null", "junk", "invalid"])}
    FROM (SELECT CASE WHEN {name} IS NULL THEN 'null' WHEN {is_non_numeric} THEN 'junk'
        WHEN {is_invalid} THEN 'invalid' ELSE 'valid' END AS class FROM staged_text)"""
    for name, (is_non_numeric, is_invalid) in _CLASS_TESTS.items()
)


def _compare_raw_and_converted(
    spark: SparkSession, data_dir: str, target_type: DataType
) -> DataFrame:
    """Return the text extract's ``target_type`` columns, raw as ``<name>_text`` and cast as ``<name>``."""
    columns = SALES.columns_of(target_type)
    raw_df = Dataset(spark, data_dir)["staged_text"]
    return conform(
        raw_df.select(
            *(F.col(name).alias(f"{name}_text") for name in columns), *columns
        )
    )


def coerce_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and parsed sale timestamps. Parsed values are truncated to seconds, or null if invalid."""
    return _compare_raw_and_converted(spark, data_dir, TIME)


COERCE_TIMESTAMP_SQL = f"SELECT sold_at AS sold_at_text, {sql.PARSED_TIMESTAMP} AS sold_at FROM staged_text"


def coerce_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and cast IDs: 0 for non-numeric text, null for numbers that do not fit the target type."""
    return _compare_raw_and_converted(spark, data_dir, ID)


COERCE_IDS_SQL = f"""
SELECT {sql.format_columns("{0} AS {0}_text", sql.ID_COLUMNS)}, {", ".join(map(sql.text_whole, sql.ID_COLUMNS))}
FROM staged_text"""


def coerce_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and cast flags: 0 for non-numeric text, null for numbers that do not fit the target type."""
    return _compare_raw_and_converted(spark, data_dir, FLAG)


COERCE_FLAGS_SQL = f"""
SELECT {sql.format_columns("{0} AS {0}_text", sql.FLAG_COLUMNS)}, {", ".join(map(sql.text_whole, sql.FLAG_COLUMNS))}
FROM staged_text"""


def coerce_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and converted string columns. Nulls become ``''``; other values are unchanged."""
    return _compare_raw_and_converted(spark, data_dir, TEXT)


COERCE_STRINGS_SQL = f"""
SELECT {sql.format_columns("{0} AS {0}_text", sql.TEXT_COLUMNS)}, {sql.format_columns("coalesce({0}, '') AS {0}", sql.TEXT_COLUMNS)}
FROM staged_text"""


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return measures as raw text and as doubles, defaulting null and non-numeric values to 0."""
    return _compare_raw_and_converted(spark, data_dir, MEASURE)


COERCE_MEASURES_SQL = f"""
SELECT {sql.format_columns("{0} AS {0}_text", sql.MEASURE_COLUMNS)},
    {sql.format_columns(sql.parse_number("{0}", "DOUBLE") + " AS {0}", sql.MEASURE_COLUMNS)}
FROM staged_text"""


def cost_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost used for change detection on each source line."""
    return Dataset(spark, data_dir)["source_lines"].select(
        *KEY, line_cost().alias("cost")
    )


COST_SUM_SQL = f"SELECT {sql.KEY_COLUMNS}, {sql.COST} AS cost FROM source_lines"


def month_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the target month partition for each source line."""
    source_df = Dataset(spark, data_dir)["source_lines"]
    return source_df.select(
        *KEY, "sold_at", to_year_month("sold_at").alias("sale_month")
    )


MONTH_BUCKET_SQL = (
    f"SELECT {sql.KEY_COLUMNS}, sold_at, {sql.MONTH} AS sale_month FROM source_lines"
)

"""Reports on the physical file layout of a target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martsync.schema import SALES, TableSpec


def summarize_file_layout(target: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Return each file's row count, time range and number of rows that sort before the previous row."""
    time_column = spec.time_column
    sort_key = F.struct(*spec.sort_order)
    file_window = Window.partitionBy("file_path").orderBy("row_index")
    return (
        target.select("*", "_metadata.file_path", "_metadata.row_index")
        .withColumn("unordered", sort_key < F.lag(sort_key).over(file_window))
        .groupBy(spec.month_column, "file_path")
        .agg(
            F.count("*").alias("row_count"),
            F.min(time_column).alias(f"first_{time_column}"),
            F.max(time_column).alias(f"last_{time_column}"),
            F.count_if("unordered").alias("unordered_rows"),
        )
    )


def summarize_month_layout(target: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Aggregate ``summarize_file_layout`` by month. A high ``file_count`` marks a compaction candidate."""
    first_column = f"first_{spec.time_column}"
    last_column = f"last_{spec.time_column}"
    return (
        summarize_file_layout(target, spec)
        .groupBy(spec.month_column)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min(first_column).alias(first_column),
            F.max(last_column).alias(last_column),
            F.sum("unordered_rows").alias("unordered_rows"),
            F.count("*").alias("file_count"),
        )
    )

"""Cluster rows by month so that month-partitioned writes produce a few large files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsync.functions.times import to_year_month
from martsync.schema import TableSpec

MONTH_SALT_BUCKETS = 16


def with_month(rows: DataFrame, spec: TableSpec) -> DataFrame:
    return rows.withColumn(spec.month_column, to_year_month(spec.time_column))


def gather_months(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Repartition by month, with a salt so that no month is bottlenecked on a single task.

    Adaptive query execution then coalesces small partitions and splits large ones to the advisory
    size. Unlike range partitioning, this needs no extra pass over the rows.
    """
    salted = with_month(rows, spec).withColumn(
        "_lane", F.spark_partition_id() % MONTH_SALT_BUCKETS
    )
    return salted.hint("rebalance", spec.month_column, "_lane").drop("_lane")


def collect_distinct_months(rows: DataFrame, spec: TableSpec) -> set[int]:
    """Collect the distinct months to the driver, which is safe because their cardinality is low."""
    return {month for (month,) in rows.select(spec.month_column).distinct().collect()}

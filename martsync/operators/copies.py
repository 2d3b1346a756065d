"""Find and remove excess duplicates: target rows that are identical apart from their load time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martsync.functions.keys import FINGERPRINT_COLUMNS, fingerprint
from martsync.operators.compare import side_counts, union_sides
from martsync.operators.skew import lookup_join, repeat_rows
from martsync.schema import SALES, TableSpec


def find_excess_duplicates(
    source: DataFrame, target: DataFrame, spec: TableSpec = SALES
) -> DataFrame:
    """Find duplicate rows that occur more often in the target than in the source.

    Returns one row per duplicate group: its fingerprint, month, ``allowed_rows`` and ``surplus_rows``.
    """
    return (
        union_sides(source, target)
        .withColumns(fingerprint(spec.content.names))
        .groupBy(*FINGERPRINT_COLUMNS)
        .agg(*side_counts(), F.min(spec.month_column).alias(spec.month_column))
        .withColumn("allowed_rows", F.expr("greatest(source_rows, 1)"))
        .withColumn("surplus_rows", F.expr("target_rows - allowed_rows"))
        .filter("surplus_rows > 0")
        .drop("source_rows", "target_rows")
    )


def drop_excess_duplicates(
    target: DataFrame, duplicates: DataFrame, spec: TableSpec = SALES
) -> DataFrame:
    """Deduplicate ``target``, keeping the earliest-loaded ``allowed_rows`` of each group in ``duplicates``.

    Duplicates are counted per load time and the retained rows regenerated from those counts, rather
    than ranked individually, so a heavily duplicated row cannot overload a single task.
    """
    columns = spec.stored.names
    allowed_counts = duplicates.select(*FINGERPRINT_COLUMNS, "allowed_rows")
    fingerprinted = target.withColumns(fingerprint(spec.content.names))
    prior_loads_window = (
        Window.partitionBy(*spec.content.names)
        .orderBy(spec.stamp_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_quota = F.col("allowed_rows") - F.coalesce(
        F.sum("copies").over(prior_loads_window), F.lit(0)
    )
    retained_counts = (
        lookup_join(fingerprinted, allowed_counts, FINGERPRINT_COLUMNS)
        .groupBy(*columns, "allowed_rows")
        .agg(F.count("*").alias("copies"))
        .select(*columns, F.least("copies", remaining_quota).alias("kept"))
    )
    unaffected_rows = lookup_join(
        fingerprinted, allowed_counts, FINGERPRINT_COLUMNS, "left_anti"
    ).select(*columns)
    return unaffected_rows.unionByName(repeat_rows(retained_counts, "kept"))

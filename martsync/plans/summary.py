"""A summary table of sales and margin per month and item, refreshed incrementally from the target."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsync.functions.costs import to_money, sum_money
from martsync.schema import DOCUMENT, ID, SALES, TEXT, TOTAL, struct
from martsync.sources.catalog import ExternalTable
from martsync.sources.monthly_table import MonthlyTable

MONTH_COLUMN = SALES.month_column
SUMMARY_SCHEMA = struct(
    item_code=TEXT,
    line_count=ID,
    document_count=ID,
    units=TOTAL,
    revenue=TOTAL,
    cost=TOTAL,
    margin=TOTAL,
)

_SUMMARISED_KEY = "martsync.summarised"


def summary_table(spark: SparkSession, name: str, location: str) -> ExternalTable:
    return ExternalTable(spark, name, location, SUMMARY_SCHEMA, MONTH_COLUMN)


def summarise_sales(sales: DataFrame) -> DataFrame:
    """Aggregate line counts, document counts and exact totals by month and item code. Totals are null on overflow."""
    measures = {"units": "quantity", "revenue": "price_total", "cost": "cost_total"}
    return (
        sales.groupBy(MONTH_COLUMN, "item_code")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct(*DOCUMENT).alias("document_count"),
            *(
                sum_money(to_money(column)).alias(name)
                for name, column in measures.items()
            ),
        )
        .withColumn("margin", F.try_subtract("revenue", "cost"))
    )


def update_summary(target: MonthlyTable, summary: ExternalTable) -> list[int]:
    """Recompute months whose files have changed, drop deleted months, and return all affected months.

    The processed file versions are recorded last. The refresh can therefore follow any job, and the
    next run completes whatever an interrupted run left unfinished in the target or the summary.
    """
    with target.writing() as lock:
        summary.ensure()
        summary.require_external()
        current_versions = target.month_versions()
        processed_versions = dict(
            json.loads(summary.properties().get(_SUMMARISED_KEY, "[]"))
        )
        existing_months = set(summary.partitions())
        stale_months = {
            month
            for month, version in current_versions.items()
            if month not in existing_months or processed_versions.get(month) != version
        }
        if stale_months:
            with summary.new_folder() as folder:
                summarise_sales(target.read(stale_months)).hint(
                    "rebalance", MONTH_COLUMN
                ).write.partitionBy(MONTH_COLUMN).parquet(folder.path)
                lock.confirm()
            summary.add_partitions(
                {
                    month: folder / f"{MONTH_COLUMN}={month}"
                    for month in stale_months - existing_months
                }
            )
            for month in stale_months & existing_months:
                summary.point_at(folder / f"{MONTH_COLUMN}={month}", month)
        deleted_months = existing_months - set(current_versions)
        summary.drop_partitions(deleted_months)
        summary.set_property(
            _SUMMARISED_KEY, json.dumps(list(current_versions.items()))
        )
        return sorted(stale_months | deleted_months)

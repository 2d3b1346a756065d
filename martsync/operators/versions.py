"""Select the latest version of each line and build its cost history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsync.functions.costs import COST_COLUMNS
from martsync.operators.conform import conform
from martsync.operators.skew import with_lag
from martsync.schema import KEY, SALES, TableSpec


def get_latest_rows(
    rows: DataFrame, spec: TableSpec = SALES, updated_column: str = "updated_at"
) -> DataFrame:
    """Return the content columns of the most recently updated row for each key.

    Null timestamps sort earliest and ties go to the greatest row, so the result never depends on
    partitioning. Unlike a ranking window, ``max`` is partially aggregated before the shuffle.
    """
    value_columns = [
        name for name in spec.content.names if name not in (*spec.key, updated_column)
    ]
    return (
        rows.groupBy(*spec.key)
        .agg(F.max(F.struct(updated_column, *value_columns)).alias("latest"))
        .select(*spec.key, "latest.*")
        .to(spec.content)
    )


def build_cost_periods(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with one row per key and period in which both costs were unchanged.

    Versions are ordered by ``updated_at``, regardless of which poll delivered them. Versions with a null
    timestamp are dropped, and ties go to the last one delivered. ``valid_to`` is the next
    period's ``valid_from``, and null for the current period.
    """
    costs = F.struct(*COST_COLUMNS)
    epoch_minute = F.expr(
        "(valid_from - TIMESTAMP_NTZ '1970-01-01') div INTERVAL 1 MINUTE"
    )
    versions = (
        conform(feed, KEY)
        .filter(F.col("updated_at").isNotNull())
        .fillna(0, list(COST_COLUMNS))
        .groupBy(*KEY, F.col("updated_at").alias("valid_from"))
        .agg(*(F.max_by(name, "feed_id").alias(name) for name in COST_COLUMNS))
    )
    period_starts = with_lag(
        versions, "before", costs, key=KEY, order=["valid_from"], bucket=epoch_minute
    ).filter(~costs.eqNullSafe(F.col("before")))
    periods = with_lag(
        period_starts,
        "valid_to",
        F.col("valid_from"),
        key=KEY,
        order=[F.desc("valid_from")],
        bucket=epoch_minute,
    )
    return periods.select(*KEY, "valid_from", "valid_to", *COST_COLUMNS)

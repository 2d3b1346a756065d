"""Freshness reports that measure how far the target lags behind the source for each account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsync.operators.compare import (
    CHANGED,
    KEYS_ONLY_RULE,
    SOURCE_ONLY,
    compare_keys,
    outcome_is,
)
from martsync.operators.skew import lookup_join
from martsync.operators.sync_modes import (
    REFRESH_INTERVAL_DAYS,
    WHOLE_TABLE,
    decide_modes,
)
from martsync.workspace import materialize


def _get_last_loads(target: DataFrame) -> DataFrame:
    """Return the latest load and sale timestamps for each account.

    The result is materialized so Spark knows its size and can join it without shuffling the
    source by account.
    """
    last_loads = target.groupBy("account_id").agg(
        F.max("created_at").alias("last_loaded_at"),
        F.max("sold_at").alias("last_sold_at"),
    )
    return materialize(last_loads, "last_loads")


def compute_backlog(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return each account's last load time and its pending and late-arriving row counts.

    A pending row is late if it was sold before the account's latest sale in the target.
    """
    last_loads = _get_last_loads(target)
    comparison = compare_keys(
        lookup_join(source, last_loads, ["account_id"], "left"),
        target,
        F.expr("count_if(sold_at < last_sold_at) AS late_rows"),
        F.min("sold_at").alias("first_sold_at"),
        rule=KEYS_ONLY_RULE,
    )
    is_pending = outcome_is(SOURCE_ONLY)
    return (
        comparison.filter("source_rows > 0")
        .groupBy("account_id")
        .agg(
            F.sum(F.when(is_pending, F.col("source_rows")).otherwise(0)).alias(
                "waiting_rows"
            ),
            F.sum(F.when(is_pending, F.col("late_rows")).otherwise(0)).alias(
                "late_rows"
            ),
            F.min(F.when(is_pending, F.col("first_sold_at"))).alias(
                "oldest_waiting_at"
            ),
        )
        .join(last_loads, "account_id", "left")
        .select(*last_loads.columns, "waiting_rows", "late_rows", "oldest_waiting_at")
    )


def count_high_water_mark_misses(source: DataFrame, target: DataFrame) -> DataFrame:
    """Count, per account, the rows an incremental load would fetch and the keys it would miss.

    The load would read only rows updated after the high-water mark, the account's last load time.
    """
    high_water_marks = _get_last_loads(target).selectExpr(
        "account_id", "last_loaded_at AS high_water_mark"
    )
    is_fetched = F.expr("high_water_mark IS NULL OR updated_at > high_water_mark")
    comparison = compare_keys(
        lookup_join(source, high_water_marks, ["account_id"], "left").withColumn(
            "fetched", is_fetched
        ),
        target,
        F.count_if("fetched").alias("fetched_rows"),
    )
    is_new = outcome_is(SOURCE_ONLY)
    is_changed = outcome_is(CHANGED)
    is_missed = F.col("fetched_rows") == 0
    counts = {
        "fetched_rows": F.sum("fetched_rows"),
        "new_keys": F.count_if(is_new),
        "changed_keys": F.count_if(is_changed),
        "missed_new": F.count_if(is_new & is_missed),
        "missed_changed": F.count_if(is_changed & is_missed),
    }
    return (
        comparison.filter("source_rows > 0")
        .groupBy("account_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(high_water_marks, "account_id", "left")
        .select(*high_water_marks.columns, *counts)
    )


def _explode_scopes(df: DataFrame) -> DataFrame:
    """Emit each row once for its account scope and once for the whole-table scope."""
    scopes = F.array_distinct(
        F.array(F.coalesce("account_id", F.lit("")), F.lit(WHOLE_TABLE))
    )
    return df.withColumn("sync_scope", F.explode(scopes))


def count_edits_since_refresh(lines: DataFrame, control: DataFrame) -> DataFrame:
    """Return each scope's last full refresh time (stored or assumed) and count of lines updated since."""
    refreshes = decide_modes(control).select("sync_scope", "last_resync", "state_valid")
    edit_counts = (
        lookup_join(_explode_scopes(lines), refreshes, ["sync_scope"])
        .groupBy("sync_scope")
        .agg(F.expr("count_if(updated_at > last_resync) AS edited_rows"))
    )
    return refreshes.join(edit_counts, "sync_scope", "left").fillna({"edited_rows": 0})


def compute_refresh_ages(target: DataFrame, control: DataFrame) -> DataFrame:
    """Return the days since the last full refresh, a staleness flag and the target row count per scope."""
    row_counts = (
        _explode_scopes(target)
        .groupBy("sync_scope")
        .agg(F.count("*").alias("stored_rows"))
    )
    return (
        decide_modes(control)
        .select(
            "sync_scope",
            "days_since",
            (F.col("days_since") >= REFRESH_INTERVAL_DAYS).alias("stale"),
        )
        .join(row_counts, "sync_scope", "left")
        .fillna({"stored_rows": 0})
    )

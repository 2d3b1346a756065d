"""Compute the changes that a series of polls makes to the target, in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martsync.functions.costs import Range, Tolerance, line_cost
from martsync.functions.times import (
    to_year_month,
    timestamp_literal,
    truncate_to_seconds,
)
from martsync.operators.key_filter import prefilter_by_keys
from martsync.operators.keys import select_keys
from martsync.operators.skew import lookup_join
from martsync.schema import KEY, SALES, TEXT, TIME, struct

JOURNAL_SCHEMA = StructType([*struct(run_time=TIME, operation=TEXT), *SALES.stored])
INSERT, DELETE = "insert", "delete"

_STEPS_SCHEMA = (
    "array<struct<polled_at: timestamp_ntz, feed_id: bigint, month: int, "
    "deleted_rows: bigint, inserted_rows: bigint>>"
)


class LateVersionsError(ValueError):
    """Raised when versions arrive out of order, after later ones have already been applied."""


def collect_poll_times(feed: DataFrame) -> list[datetime]:
    """Collect the feed's poll times in ascending order. There are only a few per day, regardless of volume."""
    return sorted(
        poll_time for (poll_time,) in feed.select("polled_at").distinct().collect()
    )


def filter_by_polls(feed: DataFrame, poll_times: Sequence[datetime]) -> DataFrame:
    """Return the rows delivered at the given consecutive ``poll_times``."""
    return feed.filter(
        F.col("polled_at").between(
            timestamp_literal(poll_times[0]), timestamp_literal(poll_times[-1])
        )
    )


def _deduplicate_versions(df: DataFrame) -> DataFrame:
    """Return one row per ``feed_id``, with its row count. Duplicates occur if the directory lists an account twice."""
    return df.groupBy(
        *KEY,
        "polled_at",
        "updated_at",
        "feed_id",
        line_cost().alias("cost"),
        to_year_month("sold_at").alias("month"),
    ).agg(F.count("*").alias("row_count"))


def summarise_stored_keys(target: DataFrame, feed: DataFrame) -> DataFrame:
    """Summarise the target rows for each key in the unenriched ``feed``.

    The target is filtered during the scan, so the shuffle scales with the size of the feed.
    """
    cost = line_cost()
    month = to_year_month("sold_at")
    return (
        prefilter_by_keys(target, feed)
        .groupBy(*KEY)
        .agg(
            F.count("*").alias("target_rows"),
            F.min(cost).alias("low"),
            F.max(cost).alias("high"),
            F.min(month).alias("target_first_month"),
            F.max(month).alias("target_last_month"),
        )
        .join(select_keys(feed).distinct(), KEY, "left_semi")
    )


def compute_upsert_steps(
    df: DataFrame, existing_keys: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Replay the polls in ``df`` as successive cost upserts, starting from the target's ``existing_keys``.

    Each poll yields one candidate version per key: the latest updated, with ties going to the last
    delivered. Whether it is written depends on earlier polls, so each key's candidates are reduced
    in order. The candidate array has one entry per poll, however many versions the key has.

    Returns:
        One row per upserted key, with ``target_rows``, its first and last month in the target,
        and ``steps``: the version and the deleted and inserted row counts of each upsert.
    """
    candidates = (
        _deduplicate_versions(df)
        .groupBy(*KEY, "polled_at")
        .agg(
            F.max(
                F.struct("updated_at", "feed_id", "cost", "month", "row_count")
            ).alias("version")
        )
        .groupBy(*KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("polled_at", "version.*"))).alias(
                "offers"
            )
        )
    )

    def build_state(
        row_count: Column, low: Column, high: Column, steps: Column
    ) -> Column:
        return F.struct(
            row_count.alias("row_count"),
            low.alias("low"),
            high.alias("high"),
            steps.alias("steps"),
        )

    def apply_version(state: Column, version: Column) -> Column:
        is_changed = tolerance.exceeded_by_any(
            Range(version.cost, version.cost), Range(state.low, state.high)
        )
        step = F.struct(
            version.polled_at.alias("polled_at"),
            version.feed_id.alias("feed_id"),
            version.month.alias("month"),
            state.row_count.alias("deleted_rows"),
            version.row_count.alias("inserted_rows"),
        )
        next_state = build_state(
            version.row_count,
            version.cost,
            version.cost,
            F.array_append(state.steps, step),
        )
        return F.when((state.row_count == 0) | is_changed, next_state).otherwise(state)

    initial_state = build_state(
        F.col("target_rows"), F.col("low"), F.col("high"), F.array().cast(_STEPS_SCHEMA)
    )
    return (
        candidates.join(existing_keys, KEY, "left")
        .fillna({"target_rows": 0})
        .withColumn(
            "steps", F.aggregate("offers", initial_state, apply_version)["steps"]
        )
        .filter(F.size("steps") > 0)
        .drop("offers", "low", "high")
    )


def build_journal_entries(
    df: DataFrame, upsert_steps: DataFrame, target: DataFrame
) -> DataFrame:
    """Return the rows each poll deletes and inserts, given ``upsert_steps`` not yet applied to ``target``."""
    steps = upsert_steps.select(
        "steps", F.posexplode("steps").alias("number", "step")
    ).select(
        "step.feed_id",
        F.get("steps", F.col("number") + 1)["polled_at"].alias("replaced_at"),
    )
    events = F.stack(
        F.lit(2), "polled_at", F.lit(INSERT), "replaced_at", F.lit(DELETE)
    ).alias("run_time", "operation")
    versions = df.join(steps, "feed_id").withColumn(
        SALES.stamp_column, truncate_to_seconds(F.col("polled_at"))
    )
    replaced_keys = upsert_steps.filter("target_rows > 0").selectExpr(
        *KEY, "steps[0].polled_at AS run_time"
    )
    target_deletes = lookup_join(
        prefilter_by_keys(target, replaced_keys), replaced_keys, KEY
    ).withColumn("operation", F.lit(DELETE))
    return (
        versions.select("*", events)
        .dropna(subset="run_time")
        .to(JOURNAL_SCHEMA)
        .unionByName(target_deletes.to(JOURNAL_SCHEMA))
    )


def get_new_key_first_versions(df: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Return the rows of the first delivered version of each key that is not in ``existing_keys``."""
    first_feed_id = F.min(F.struct("polled_at", "updated_at", "feed_id"))["feed_id"]
    first_versions = (
        df.groupBy(*KEY)
        .agg(first_feed_id.alias("feed_id"))
        .join(existing_keys, KEY, "left_anti")
    )
    return df.join(first_versions.select("feed_id"), "feed_id", "left_semi")

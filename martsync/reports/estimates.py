"""Low-cost approximate reports based on sketches and sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from martsync.functions.times import to_year_month
from martsync.operators.compare import (
    CHANGED,
    SAME,
    find_changed_costs,
    compare_keys,
    when_source,
    when_target,
    outcome_is,
    union_sides,
)
from martsync.operators.conform import conform
from martsync.schema import KEY

# An HLL sketch with 2 ** bits registers has a standard error of about 1.04 / 2 ** (bits / 2).
KEY_SKETCH_BITS = 17
COLUMN_SKETCH_BITS = 14

# Each scan task produces its own sketches. Pre-aggregate them into this many salt buckets so
# that no single task has to merge the sketches from every scan task.
MERGE_SALT_BUCKETS = 64

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 1000
ALL_MONTHS = 0


def _merge_salt() -> Column:
    return F.pmod(F.spark_partition_id(), MERGE_SALT_BUCKETS)


def _build_group_rows(df: DataFrame, column_name: str, groups: list) -> DataFrame:
    """Build one placeholder row per group, so every group is reported even if ``df`` is empty."""
    return df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(groups)).alias(column_name)
    )


def profile_columns(lines: DataFrame) -> DataFrame:
    """Return each column's null count, default value count ('' or 0) and approximate cardinality."""
    profiles = []
    for field in lines.schema:
        column = f"`{field.name}`"
        if isinstance(field.dataType, StringType):
            is_default = f"{column} = ''"
        else:
            is_default = (
                f"{column} = 0" if isinstance(field.dataType, NumericType) else "false"
            )
        profiles.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.expr(f"count_if({column} IS NULL) AS null_rows"),
                F.expr(f"count_if({is_default}) AS default_rows"),
                F.expr(
                    f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {COLUMN_SKETCH_BITS}) AS sketch"
                ),
            )
        )
    partial_profiles = (
        lines.withColumn("_lane", _merge_salt())
        .groupBy("_lane")
        .agg(F.count("*").alias("row_count"), F.array(*profiles).alias("profiles"))
        .select("row_count", F.inline("profiles"))
    )
    return (
        partial_profiles.unionByName(
            _build_group_rows(lines, "column_name", lines.columns),
            allowMissingColumns=True,
        )
        .groupBy("column_name")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "null_rows", "default_rows")
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_values"),
        )
        .fillna(0)
    )


def estimate_key_overlap(lines: DataFrame, target: DataFrame) -> DataFrame:
    """Estimate distinct key counts per month and overall (as month 0), without shuffling the keys."""
    key_hash = F.xxhash64(*KEY)
    partial_sketches = (
        union_sides(conform(lines, KEY), target)
        .filter(F.col("sold_at").isNotNull())
        .withColumn("lane", _merge_salt())
        .groupBy("lane", to_year_month("sold_at").alias("month"))
        .agg(
            F.hll_sketch_agg(when_source(key_hash), KEY_SKETCH_BITS).alias("source"),
            F.hll_sketch_agg(when_target(key_hash), KEY_SKETCH_BITS).alias("target"),
        )
    )
    return (
        partial_sketches.withColumn(
            "sale_month", F.explode(F.array("month", F.lit(ALL_MONTHS)))
        )
        .unionByName(
            _build_group_rows(lines, "sale_month", [ALL_MONTHS]),
            allowMissingColumns=True,
        )
        .groupBy("sale_month")
        .agg(*(F.hll_union_agg(side).alias(side) for side in ("source", "target")))
        .select(
            "sale_month",
            F.hll_sketch_estimate("source").alias("source_keys"),
            F.hll_sketch_estimate("target").alias("target_keys"),
            F.hll_sketch_estimate(F.hll_union("source", "target")).alias("union_keys"),
        )
        .withColumn("unloaded_keys", F.expr("greatest(union_keys - target_keys, 0)"))
    )


def estimate_cost_change_quantiles(lines: DataFrame, target: DataFrame) -> DataFrame:
    """Return each account's changed key count and approximate quantiles of the cost differences."""
    estimates = F.percentile_approx(
        "max_gap", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        find_changed_costs(conform(lines, KEY), target)
        .groupBy("account_id")
        .agg(
            F.count("*").alias("changed_keys"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def estimate_change_rate(
    lines: DataFrame, target: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Estimate the change rate from a deterministic sample of the keys in both source and target.

    Keys are sampled by hash, so both scans select the same keys and keep all rows for each one.
    """
    is_sampled = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *KEY), 32) < fraction * 2**32
    )
    return (
        compare_keys(conform(lines, KEY).filter(is_sampled), target.filter(is_sampled))
        .agg(
            F.count_if(outcome_is(SAME, CHANGED)).alias("sampled_keys"),
            F.count_if(outcome_is(CHANGED)).alias("changed_keys"),
        )
        .withColumn("change_rate", F.try_divide("changed_keys", "sampled_keys"))
    )

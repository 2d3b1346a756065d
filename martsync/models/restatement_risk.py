"""Estimate the probability that a target line's cost will be restated.

An item's true unit cost changes only when new stock is bought, so many lines share it. A cost that
appears on only one line of a high-volume item is probably provisional, as are missing costs and
conflicting target rows. The model learns a restatement rate per confirmation status (``standing``)
and sale month, smoothed towards the status's overall rate where data is sparse.

The model is cross-fitted: documents are hashed into folds, and each fold is scored with the rates
of the other folds. The rates for all folds are computed in a single aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsync.functions.times import to_year_month
from martsync.operators.compare import (
    CHANGED,
    COST_RULE,
    SAME,
    compare_keys,
    when_target,
    outcome_is,
    value_ranges,
)
from martsync.operators.conform import conform
from martsync.operators.skew import lookup_join
from martsync.schema import DOCUMENT, KEY
from martsync.workspace import WorkFolder

NUM_FOLDS = 5

# Smoothing strength: the weight of the prior, as a pseudo-count of keys.
PRIOR_KEYS = 30.0
DEFAULT_PRIOR_RATE = 0.05

_GROUP_COLUMNS = ["fold", "standing", "month"]


def estimate_restatement_risk(
    lines: DataFrame, target: DataFrame, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Return the ``changed`` label and out-of-fold ``risk`` for each key present on both sides."""
    folder = WorkFolder(lines.sparkSession, "restatement_risk")
    keys = folder.save(_build_labelled_keys(lines, target), "keys")
    unconfirmed_costs = folder.save(_find_unconfirmed_costs(keys), "unconfirmed")
    examples = folder.save(
        _with_confirmation_status(keys, unconfirmed_costs)
        .filter("labelled")
        .select(
            *KEY,
            "changed",
            "standing",
            "month",
            F.pmod(F.hash(*DOCUMENT), num_folds).alias("fold"),
        ),
        "examples",
    )
    rates = folder.save(_compute_out_of_fold_rates(examples, num_folds), "rates")
    risk = F.coalesce("rate", F.lit(DEFAULT_PRIOR_RATE))
    return lookup_join(examples, rates, _GROUP_COLUMNS, "left").select(
        *KEY, "changed", risk.alias("risk")
    )


def _build_labelled_keys(lines: DataFrame, target: DataFrame) -> DataFrame:
    """Build the features and label for every target key. Only the label depends on the source."""
    features = {
        "month": to_year_month("sold_at"),
        "item": F.when(F.col("item_code") != "", F.xxhash64("item_code")),
        "rounded_cost": F.rint(F.col("unit_cost") * 100),
    }
    keys = compare_keys(
        conform(lines, KEY),
        target,
        *(F.max(when_target(value)).alias(name) for name, value in features.items()),
    )
    _, target_range = value_ranges("cost")
    return keys.filter("target_rows > 0").select(
        *KEY,
        *features,
        COST_RULE.tolerance.exceeded_by_any(target_range, target_range).alias(
            "conflicting"
        ),
        (target_range.high == 0).alias("uncosted"),
        outcome_is(SAME, CHANGED).alias("labelled"),
        outcome_is(CHANGED).alias("changed"),
    )


def _find_unconfirmed_costs(keys: DataFrame) -> DataFrame:
    """Find item costs seen on only one line, bucketed by the item's line count: <4, <16, <64 or 64+."""
    cost_counts = keys.groupBy("item", "rounded_cost").agg(F.count("*").alias("lines"))
    item_grades = cost_counts.groupBy("item").agg(
        F.expr("least(floor(log(4, sum(lines) + 0.5)), 3) AS grade")
    )
    return lookup_join(cost_counts.filter("lines = 1"), item_grades, ["item"])


def _with_confirmation_status(
    keys: DataFrame, unconfirmed_costs: DataFrame
) -> DataFrame:
    status = (
        F.when(F.col("conflicting"), "conflicting")
        .when(F.col("uncosted"), "uncosted")
        .when(F.isnull("item"), "unconfirmed 0")
        .when(F.isnull("grade"), "confirmed")
        .otherwise(F.concat(F.lit("unconfirmed "), F.col("grade").cast("string")))
    )
    return lookup_join(
        keys, unconfirmed_costs, ["item", "rounded_cost"], "left"
    ).withColumn("standing", status)


def _compute_out_of_fold_rates(examples: DataFrame, num_folds: int) -> DataFrame:
    """Compute each fold's smoothed restatement rates from the counts of all other folds."""

    def smooth_rate(change_count: Column, key_count: Column, prior: Column) -> Column:
        return (change_count + prior * PRIOR_KEYS) / (key_count + PRIOR_KEYS)

    other_folds = F.array_remove(
        F.sequence(F.lit(0), F.lit(num_folds - 1)), F.col("fold")
    )
    window = Window.partitionBy("fold", "standing")
    overall_rate = smooth_rate(
        F.sum("changes").over(window),
        F.sum("keys").over(window),
        F.lit(DEFAULT_PRIOR_RATE),
    )
    return (
        examples.groupBy(*_GROUP_COLUMNS)
        .agg(F.count("*").alias("keys"), F.count_if("changed").alias("changes"))
        .withColumn("fold", F.explode(other_folds))
        .groupBy(*_GROUP_COLUMNS)
        .agg(F.sum("keys").alias("keys"), F.sum("changes").alias("changes"))
        .select(
            *_GROUP_COLUMNS,
            smooth_rate(F.col("changes"), F.col("keys"), overall_rate).alias("rate"),
        )
    )

"""Dry-run reports that preview a cost upsert without modifying the target."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martsync.functions.costs import (
    MONEY_TYPE,
    Range,
    Tolerance,
    line_cost,
    to_money,
    sum_money,
)
from martsync.functions.keys import fingerprint, line_key
from martsync.functions.times import to_year_month
from martsync.operators.compare import (
    CHANGED,
    COST_RULE,
    IN_SOURCE,
    OUTCOME,
    SOURCE_ONLY,
    find_changed_costs,
    classify,
    compare_keys,
    when_source,
    when_target,
    summary_merge_aggregates,
    outcome_is,
    union_sides,
    summarise_sides,
    value_ranges,
)
from martsync.operators.conform import Conformer, with_load_time
from martsync.operators.keys import join_on_keys
from martsync.schema import KEY, SALES
from martsync.workspace import materialize

SWEPT_TOLERANCES = tuple(map(Decimal, ("0", "0.001", "0.01", "0.1", "1", "10", "100")))


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def _sum_for_outcomes(column_name: str, *outcomes: str) -> Column:
    """Sum a column over the keys with one of ``outcomes``, or over all keys if none are given."""
    return _sum_or_zero(
        F.when(outcome_is(*outcomes), F.col(column_name))
        if outcomes
        else F.col(column_name)
    )


def compute_upsert_counters(snapshot: DataFrame, target: DataFrame) -> DataFrame:
    """Return a single row of cost upsert counters for the unvalidated ``snapshot``."""
    conformer = Conformer(snapshot)
    extract_counts = snapshot.agg(
        F.count("*").alias("extracted_rows"),
        F.count_if(conformer.unstorable).alias("rejected_rows"),
    )
    comparison_counts = compare_keys(conformer.accepted(snapshot), target).agg(
        _sum_for_outcomes("target_rows").alias("existing_rows"),
        F.count_if(outcome_is(CHANGED)).alias("changed_keys"),
        _sum_for_outcomes("target_rows", CHANGED).alias("deleted_rows"),
        F.count_if(outcome_is(SOURCE_ONLY)).alias("new_keys"),
        _sum_for_outcomes("source_rows", CHANGED, SOURCE_ONLY).alias("inserted_rows"),
    )
    counters = extract_counts.unionByName(comparison_counts, allowMissingColumns=True)
    return counters.agg(
        *(F.max(name).alias(name) for name in counters.columns)
    ).selectExpr(
        "*",
        "existing_rows - deleted_rows + inserted_rows AS final_rows",
        "changed_keys > 0 AS has_changed",
        "new_keys > 0 AS has_new",
    )


def find_rows_outside_tolerance(
    source: DataFrame, target: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Return the key and cost of source rows whose cost differs from at least one matching target row."""
    cost, (source_range, target_range) = F.col("source_cost"), value_ranges("cost")
    changed = materialize(
        compare_keys(source, target).filter(
            tolerance.exceeded_by_any(source_range, target_range)
        ),
        "changed",
    )
    return (
        join_on_keys(source.withColumn("source_cost", line_cost()), changed)
        .filter(tolerance.exceeded_by_any(Range(cost, cost), target_range))
        .select(*KEY, cost)
    )


def get_first_changes(
    source: DataFrame,
    target: DataFrame,
    count: int = 3,
    tolerance: Tolerance = Tolerance(),
) -> DataFrame:
    """Return the first ``count`` source/target row pairs that differ in cost, ordered by key.

    These pairs can only come from the first ``count`` changed keys, and within those from the
    first ``count`` source rows with a cost mismatch. Only those rows are broadcast and joined.
    """
    source_cost = F.col("source_cost")
    target_cost = F.col("target_cost")
    changed_keys = compare_keys(source, target).filter(
        tolerance.exceeded_by_any(*value_ranges("cost"))
    )
    candidate_rows = (
        source.select(*KEY, line_cost().alias("source_cost"))
        .join(F.broadcast(changed_keys.orderBy(*KEY).limit(count)), KEY)
        .filter(
            tolerance.exceeded_by_any(
                Range(source_cost, source_cost), value_ranges("cost")[1]
            )
        )
        .orderBy(*KEY, source_cost)
        .limit(count)
    )
    return (
        target.select(*KEY, line_cost().alias("target_cost"))
        .join(F.broadcast(candidate_rows), KEY)
        .filter(tolerance.exceeded(source_cost, target_cost))
        .orderBy(*KEY, source_cost, target_cost)
        .limit(count)
        .select(line_key(), source_cost, target_cost)
    )


def get_largest_changes(
    source: DataFrame, target: DataFrame, per_account: int = 10
) -> DataFrame:
    """Return each account's top ``per_account`` changed keys by cost difference.

    Spark also applies the rank limit before the shuffle, so even a large account shuffles only
    ``per_account`` rows per task.
    """
    rank_window = Window.partitionBy("account_id").orderBy(
        F.desc("max_gap"), "document_id", "line_id"
    )
    return (
        find_changed_costs(source, target)
        .select(*KEY, "max_gap", F.row_number().over(rank_window).alias("gap_rank"))
        .filter(F.col("gap_rank") <= per_account)
    )


def _filter_by_outcomes(
    source: DataFrame, target: DataFrame, *outcomes: str
) -> DataFrame:
    """Union source and target, keeping rows whose key has one of ``outcomes`` and adding the outcome."""
    keys = (
        compare_keys(source, target).filter(outcome_is(*outcomes)).select(*KEY, OUTCOME)
    )
    return join_on_keys(union_sides(source, target), materialize(keys, "outcomes"))


def plan_month_partitions(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return each month partition's before/after row counts and action: create, drop, keep or rewrite."""
    action = (
        F.when(F.expr("rows_before = 0"), "create")
        .when(F.expr("rows_after = 0"), "drop")
        .when(F.expr("deleted_rows = 0 AND inserted_rows = 0"), "keep")
        .otherwise("rewrite")
    )
    return (
        _filter_by_outcomes(source, target, CHANGED, SOURCE_ONLY)
        .unionByName(target.select("sold_at"), allowMissingColumns=True)
        .groupBy(to_year_month("sold_at").alias("sale_month"))
        .agg(
            F.count_if(F.isnull(OUTCOME)).alias("rows_before"),
            F.count(when_target(F.col(OUTCOME))).alias("deleted_rows"),
            F.count(when_source(F.col(OUTCOME))).alias("inserted_rows"),
        )
        .withColumn("rows_after", F.expr("rows_before - deleted_rows + inserted_rows"))
        .withColumn("month_action", action)
    )


def compute_margin_changes(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compute the total margin of changed keys before and after the upsert, per account and month."""
    margin = F.col("margin")
    return (
        _filter_by_outcomes(source, target, CHANGED)
        .withColumn(
            "margin", F.try_subtract(to_money("price_total"), to_money("cost_total"))
        )
        .groupBy("account_id", to_year_month("sold_at").alias("sale_month"))
        .agg(
            sum_money(margin, ~F.col(IN_SOURCE)).alias("margin_before"),
            sum_money(margin, F.col(IN_SOURCE)).alias("margin_after"),
        )
        .withColumn(
            "margin_change",
            F.try_subtract("margin_after", "margin_before").cast(MONEY_TYPE),
        )
    )


def sweep_tolerances(
    source: DataFrame,
    target: DataFrame,
    tolerances: Sequence[Decimal] = SWEPT_TOLERANCES,
) -> DataFrame:
    """Count the keys and rows that would be replaced at each absolute tolerance, in one comparison."""
    results = []
    for abs_tolerance in tolerances:
        is_changed = Tolerance(float(abs_tolerance)).exceeded_by_any(
            *value_ranges("cost")
        )
        results.append(
            F.struct(
                F.lit(abs_tolerance).alias("abs_tolerance"),
                F.count_if(is_changed).alias("changed_keys"),
                _sum_or_zero(F.when(is_changed, F.col("target_rows"))).alias(
                    "deleted_rows"
                ),
            )
        )
    return (
        compare_keys(source, target)
        .agg(F.array(*results).alias("results"))
        .select(F.inline("results"))
    )


def compute_drift_by_mode(source: DataFrame, target: DataFrame) -> DataFrame:
    """Count the missing and surplus rows that would remain after no sync, an append and an upsert."""
    hashes = [
        value.alias(name) for name, value in fingerprint(SALES.content.names).items()
    ]
    comparison = (
        summarise_sides(source, target, [*KEY, *hashes])
        .groupBy(*KEY)
        .agg(
            F.expr("sum(least(source_rows, target_rows)) AS matched_rows"),
            *(
                aggregate.alias(name)
                for name, aggregate in summary_merge_aggregates().items()
            ),
        )
        .withColumn(OUTCOME, classify(COST_RULE.violated()))
    )
    loaded_outcomes = {
        "none": [],
        "append": [SOURCE_ONLY],
        "upsert": [SOURCE_ONLY, CHANGED],
    }
    expected = F.col("source_rows")
    results = []
    for mode, outcomes in loaded_outcomes.items():
        # For any key this mode loads, the target ends up with exactly the source rows.
        loaded = F.when(outcome_is(*outcomes), expected)
        actual = loaded.otherwise(F.col("target_rows"))
        matched = loaded.otherwise(F.col("matched_rows"))
        counts = {
            "target_rows": actual,
            "missing_rows": expected - matched,
            "surplus_rows": actual - matched,
        }
        totals = (_sum_or_zero(value).alias(name) for name, value in counts.items())
        results.append(F.struct(F.lit(mode).alias("sync_mode"), *totals))
    return comparison.agg(F.array(*results).alias("results")).select(
        F.inline("results")
    )


def build_change_log(
    source: DataFrame, target: DataFrame, load_time: datetime
) -> DataFrame:
    """Return the rows a cost upsert would delete and insert, each with its ``operation`` and ``cause``."""
    return _filter_by_outcomes(
        with_load_time(source, load_time), target, CHANGED, SOURCE_ONLY
    ).select(
        F.when(F.col(IN_SOURCE), "insert").otherwise("delete").alias("operation"),
        F.when(outcome_is(CHANGED), "changed").otherwise("new").alias("cause"),
        *SALES.stored.names,
    )

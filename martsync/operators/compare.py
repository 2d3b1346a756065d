"""Compare a source with a target, by key or by any other grouping.

The two sides are unioned and aggregated rather than joined. A comparison therefore costs one
shuffle of a few narrow columns, duplicate keys are combined map-side before that shuffle, and
there is no join fan-out.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsync.functions.costs import (
    COST_COLUMNS,
    Range,
    Tolerance,
    is_infinite,
    max_abs_difference,
    sum_measures,
)
from martsync.functions.keys import FINGERPRINT_COLUMNS, fingerprint
from martsync.schema import SALES, TableSpec

IN_SOURCE = "in_source"
OUTCOME = "outcome"
SOURCE_ONLY = "source_only"
TARGET_ONLY = "target_only"
CHANGED = "changed"
SAME = "same"

_SIDE_PREDICATES = {"source": IN_SOURCE, "target": f"NOT {IN_SOURCE}"}
_COUNT_COLUMNS = ["source_rows", "target_rows"]


@dataclass(frozen=True)
class ChangeRule:
    """Change detection rule for keys present on both sides.

    Attributes:
        watched: Maps each value's name to the columns summed to compute it. Values are compared
            independently. Updates that leave every sum unchanged are not detected.
        tolerance: A key is changed if any of its source values differs from any of its target
            values by more than this.
    """

    watched: Mapping[str, Sequence[str]]
    tolerance: Tolerance = Tolerance()

    @classmethod
    def each_of(
        cls, columns: Sequence[str], tolerance: Tolerance = Tolerance()
    ) -> ChangeRule:
        """Create a rule that compares each of ``columns`` separately."""
        return cls({name: (name,) for name in columns}, tolerance)

    def values(self) -> dict[str, Column]:
        return {
            f"watched_{name}": sum_measures(columns)
            for name, columns in self.watched.items()
        }

    def extremes(self) -> list[tuple[str, str, str]]:
        """Return (alias, aggregate function, input expression) for each side's min and max values."""
        return [
            (
                f"{side}_{agg_func}_{name}",
                agg_func,
                f"if({condition}, `watched_{name}`, NULL)",
            )
            for name in self.watched
            for side, condition in _SIDE_PREDICATES.items()
            for agg_func in ("min", "max")
        ]

    def has_infinity(self) -> Column:
        """Check whether any watched column of a row is infinite."""
        checks = (
            is_infinite(name) for columns in self.watched.values() for name in columns
        )
        return reduce(operator.or_, checks, F.lit(False))

    def violated(self) -> Column:
        checks = (
            self.tolerance.exceeded_by_any(*value_ranges(name)) for name in self.watched
        )
        return reduce(operator.or_, checks, F.lit(False))


COST_RULE = ChangeRule({"cost": COST_COLUMNS})
KEYS_ONLY_RULE = ChangeRule({})


def union_sides(source: DataFrame, target: DataFrame) -> DataFrame:
    """Union both sides with an ``in_source`` flag. Columns missing from one side are null-filled."""
    return source.withColumn(IN_SOURCE, F.lit(True)).unionByName(
        target.withColumn(IN_SOURCE, F.lit(False)), allowMissingColumns=True
    )


def when_source(value: Column) -> Column:
    """Return ``value`` for the source rows of ``union_sides`` and null for the target rows."""
    return F.when(F.col(IN_SOURCE), value)


def when_target(value: Column) -> Column:
    """Return ``value`` for the target rows of ``union_sides`` and null for the source rows."""
    return F.when(~F.col(IN_SOURCE), value)


def side_counts() -> list[Column]:
    """Return the ``source_rows`` and ``target_rows`` aggregates for the output of ``union_sides``."""
    return [
        F.expr(f"count_if({condition}) AS {side}_rows")
        for side, condition in _SIDE_PREDICATES.items()
    ]


def value_ranges(name: str) -> tuple[Range, Range]:
    """Return the source and target ranges of a watched value in a key comparison."""
    source, target = (
        Range(F.col(f"{side}_min_{name}"), F.col(f"{side}_max_{name}"))
        for side in _SIDE_PREDICATES
    )
    return source, target


def outcome_is(*outcomes: str) -> Column:
    return F.col(OUTCOME).isin(*outcomes)


def classify(is_changed: Column) -> Column:
    """Derive a group's outcome from its row counts and whether its two sides differ."""
    return (
        F.when(F.expr("target_rows = 0"), SOURCE_ONLY)
        .when(F.expr("source_rows = 0"), TARGET_ONLY)
        .when(is_changed, CHANGED)
        .otherwise(SAME)
    )


def summarise_sides(
    source: DataFrame,
    target: DataFrame,
    group_by: Sequence[Column | str],
    *aggregates: Column,
    rule: ChangeRule = COST_RULE,
) -> DataFrame:
    """Compute each side's row count and watched value ranges per group, plus any ``aggregates``."""
    min_max_aggs = [
        F.expr(f"{agg_func}({value}) AS `{name}`")
        for name, agg_func, value in rule.extremes()
    ]
    combined = union_sides(source, target).withColumns(rule.values())
    return combined.groupBy(*group_by).agg(*side_counts(), *min_max_aggs, *aggregates)


def summary_merge_aggregates(rule: ChangeRule = COST_RULE) -> dict[str, Column]:
    """Return the aggregates, by name, that roll up ``summarise_sides`` output to a coarser grouping."""
    min_max_aggs = {
        name: F.expr(f"{agg_func}(`{name}`)") for name, agg_func, _ in rule.extremes()
    }
    return {name: F.sum(name) for name in _COUNT_COLUMNS} | min_max_aggs


def compare_keys(
    source: DataFrame,
    target: DataFrame,
    *aggregates: Column,
    rule: ChangeRule = COST_RULE,
    spec: TableSpec = SALES,
) -> DataFrame:
    """Compare by key across all months, returning one row per key found on either side.

    Both sides need conformed keys. The result has the key, ``source_rows``, ``target_rows``,
    each side's range of each watched value (see ``value_ranges``), any additional
    ``aggregates`` over the unioned rows, and the key's ``outcome``.
    """
    summary = summarise_sides(source, target, spec.key, *aggregates, rule=rule)
    return summary.withColumn(OUTCOME, classify(rule.violated()))


def find_changed_costs(
    source: DataFrame, target: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Return the keys whose cost changed, with their row counts and maximum absolute cost difference."""
    return (
        compare_keys(source, target, rule=ChangeRule(COST_RULE.watched, tolerance))
        .filter(outcome_is(CHANGED))
        .withColumn("max_gap", max_abs_difference(*value_ranges("cost")))
        .select(*SALES.key, "source_rows", "target_rows", "max_gap")
    )


def compute_checksum_diffs(
    source: DataFrame,
    target: DataFrame,
    group_by: Sequence[Column | str],
    *aggregates: Column,
    spec: TableSpec = SALES,
) -> DataFrame:
    """Compute each group's row counts and the difference of its fingerprint sums (source - target).

    Unlike an XOR, a sum detects duplicate rows, and the differences can be rolled up to a coarser
    grouping by addition. Use ``has_checksum_mismatch`` to check the result.
    """
    decimal_casts = {
        name: f"cast({name} AS decimal(20,0))" for name in FINGERPRINT_COLUMNS
    }
    checksum_diffs = [
        F.expr(f"sum(if({IN_SOURCE}, {value}, -{value})) AS {name}")
        for name, value in decimal_casts.items()
    ]
    combined = union_sides(source, target).withColumns(fingerprint(spec.content.names))
    return combined.groupBy(*group_by).agg(*side_counts(), *checksum_diffs, *aggregates)


def has_checksum_mismatch() -> Column:
    """Check whether a group from ``compute_checksum_diffs`` has mismatched row counts or checksums."""
    return F.expr(
        " OR ".join(
            [
                "source_rows != target_rows",
                *(f"{name} != 0" for name in FINGERPRINT_COLUMNS),
            ]
        )
    )


def compare_contents(
    source: DataFrame,
    target: DataFrame,
    group_by: Sequence[Column | str],
    *aggregates: Column,
    spec: TableSpec = SALES,
) -> DataFrame:
    """Return one row per group, marked ``changed`` if its two sides differ in rows or duplicate counts.

    All content columns are compared exactly; the load time is ignored.
    """
    checksum_diffs = compute_checksum_diffs(
        source, target, group_by, *aggregates, spec=spec
    )
    return checksum_diffs.withColumn(OUTCOME, classify(has_checksum_mismatch())).drop(
        *FINGERPRINT_COLUMNS
    )

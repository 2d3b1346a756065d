"""Record the keys that a run inserts, replaces or deletes, and apply those changes to the target."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from martsync.functions.keys import line_key
from martsync.functions.times import to_year_month
from martsync.operators.compare import (
    CHANGED,
    OUTCOME,
    SAME,
    SOURCE_ONLY,
    TARGET_ONLY,
    when_source,
    when_target,
    outcome_is,
)
from martsync.operators.key_filter import exceeds_filter_capacity
from martsync.operators.keys import filter_by_keys
from martsync.operators.months import collect_distinct_months
from martsync.schema import TableSpec
from martsync.sources.target import Target
from martsync.workspace import scan_folders

_COUNTERS = {
    "new_keys": f"count_if({OUTCOME} = '{SOURCE_ONLY}')",
    "changed_keys": f"count_if({OUTCOME} IN ('{CHANGED}', '{SAME}'))",
    "removed_keys": f"count_if({OUTCOME} = '{TARGET_ONLY}')",
    "deleted_rows": "coalesce(sum(target_rows), 0)",
    "inserted_rows": "coalesce(sum(source_rows), 0)",
}


def month_spans(spec: TableSpec) -> list[Column]:
    """Return key comparison aggregates for each key's first and last month in the source and the target.

    Collecting each key's set of months instead would disable whole-stage codegen for the comparison.
    """
    month = to_year_month(spec.time_column)
    return [
        agg_func(value).alias(f"{side}_{bound}_month")
        for side, value in (
            ("source", when_source(month)),
            ("target", when_target(month)),
        )
        for bound, agg_func in (("first", F.min), ("last", F.max))
    ]


@dataclass(frozen=True)
class MonthCoverage:
    """The months containing manifest keys on one side: confirmed in ``ends``, possible from ``low`` to ``high``."""

    ends: frozenset[int]
    low: int
    high: int

    @staticmethod
    def metrics(side: str) -> dict[str, str]:
        """Return the SQL for the coverage metrics. Only keys with three or more rows can have intermediate months."""
        first = f"{side}_first_month"
        last = f"{side}_last_month"
        may_have_intermediate_months = f"{side}_rows > 2 AND {first} < {last}"
        return {
            f"{side}_ends": f"array_join(array_union(collect_set({first}), collect_set({last})), ' ')",
            f"{side}_low": f"coalesce(min(if({may_have_intermediate_months}, {first}, NULL)), 0)",
            f"{side}_high": f"coalesce(max(if({may_have_intermediate_months}, {last}, NULL)), 0)",
        }

    @classmethod
    def observed(cls, side: str, metrics: dict[str, Any]) -> MonthCoverage:
        boundary_months = frozenset(map(int, metrics[f"{side}_ends"].split()))
        return cls(boundary_months, metrics[f"{side}_low"], metrics[f"{side}_high"])

    @property
    def is_exact(self) -> bool:
        return all(
            month in self.ends
            for month in range(self.low, self.high)
            if 1 <= month % 100 <= 12
        )

    def surely(self, month: Column) -> Column:
        return month.isin(*self.ends)

    def maybe(self, month: Column) -> Column:
        return month.between(self.low, self.high)


class KeyChangeManifest:
    """A persisted manifest of keys to change, partitioned by ``outcome``.

    Each key's stored rows are to be replaced with its source rows. Writing the manifest materializes
    the key set before the target changes, and computes the run's counters in the same pass.

    Args:
        keys: Rows of a key comparison that includes the ``month_spans`` aggregates.
    """

    def __init__(self, keys: DataFrame, path: str, spec: TableSpec) -> None:
        metrics = (
            _COUNTERS
            | MonthCoverage.metrics("source")
            | MonthCoverage.metrics("target")
        )
        observation = Observation()
        manifest = keys.select("*", line_key(spec.key))
        observed = manifest.observe(
            observation, *(F.expr(f"{sql} AS {name}") for name, sql in metrics.items())
        )
        observed.write.partitionBy(OUTCOME).parquet(path)
        metric_values = observation.get

        self.spec = spec
        self.keys = scan_folders(keys.sparkSession, manifest.schema, path)
        self.counters: dict[str, int] = {
            name: metric_values[name] for name in _COUNTERS
        }
        self._source_months = MonthCoverage.observed("source", metric_values)
        self._target_months = MonthCoverage.observed("target", metric_values)

    def __bool__(self) -> bool:
        return any(self.counters.values())

    def incoming(self, source_rows: DataFrame) -> DataFrame:
        """Filter conformed source rows to the manifest's keys. Unrelated months are pruned before the join."""
        month = to_year_month(self.spec.time_column)
        coverage = self._source_months
        candidates = source_rows.filter(coverage.surely(month) | coverage.maybe(month))
        # A saturated filter lets hot keys outside the manifest into the join; only sampling the rows detects them.
        count_column = (
            None
            if exceeds_filter_capacity(
                self.counters["new_keys"] + self.counters["changed_keys"]
            )
            else "source_rows"
        )
        return filter_by_keys(
            candidates,
            self.keys.filter(~outcome_is(TARGET_ONLY)),
            self.spec,
            count_column,
        )

    def apply(self, target: Target, inserts: DataFrame, **write_options: Any) -> None:
        """Delete the stored rows for the manifest's keys and add ``inserts``, in a single write."""
        keys_to_delete = self.keys.filter(~outcome_is(SOURCE_ONLY))
        target.replace_keys(
            keys_to_delete,
            self._months_holding(target, keys_to_delete),
            inserts,
            **write_options,
        )

    def _months_holding(self, target: Target, keys: DataFrame) -> list[int]:
        month = F.col(self.spec.month_column)
        coverage = self._target_months
        if coverage.is_exact:
            return sorted(coverage.ends)
        candidates = target.read().filter(
            coverage.maybe(month) & ~coverage.surely(month)
        )
        return sorted(
            coverage.ends
            | collect_distinct_months(
                filter_by_keys(candidates, keys, self.spec), self.spec
            )
        )

"""Count a source's rows and classify its volume before a sync."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

NORMAL = "NORMAL"
WARNING = "WARNING"
CRITICAL = "CRITICAL"


@dataclass(frozen=True)
class VolumeLevels:
    """Row count thresholds above which a source is labelled ``WARNING`` or ``CRITICAL``."""

    warning: int = 5_000_000
    critical: int = 10_000_000

    def label(self, row_count: int) -> str:
        return (
            CRITICAL
            if row_count > self.critical
            else WARNING if row_count > self.warning else NORMAL
        )


class RowCounter:
    """Counts ``rows`` with an ``Observation``, during an action that already reads all of ``counted``."""

    def __init__(self, rows: DataFrame) -> None:
        self._rows = rows
        self._observation = Observation()
        self.counted = rows.observe(self._observation, F.count("*").alias("row_count"))

    def total(self) -> int:
        """Return the row count; call after the action. Falls back to ``count()`` if the optimizer pruned the scan."""
        metrics = self._observation._jo.getRow()
        return metrics.length() and metrics.getLong(0) or self._rows.count()


def count_rows(rows: DataFrame) -> DataFrame:
    """Return a single row with ``total_count``."""
    return rows.agg(F.count("*").alias("total_count"))


def volume_profile(rows: DataFrame, levels: VolumeLevels = VolumeLevels()) -> DataFrame:
    """Return a single row with ``total_count`` and its ``warning_level``."""
    total = F.col("total_count")
    level = F.when(total > levels.critical, CRITICAL).when(
        total > levels.warning, WARNING
    )
    return count_rows(rows).withColumn("warning_level", level.otherwise(NORMAL))

"""Quarantine source rows that the target cannot store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from martsync.sources.files import write_dataset


class RejectedRowsError(ValueError):
    """Raised when a strict load finds rows that the target cannot store."""


def write_quarantine(rejected_df: DataFrame, path: str, strict: bool = False) -> int:
    """Write ``rejected_df`` to a new dataset and return its row count.

    Raises:
        RejectedRowsError: If ``strict`` is set and any rows were rejected. The rows are written
            first, so that they can be inspected.
    """
    observation = Observation()
    write_dataset(
        rejected_df.observe(observation, F.count("*").alias("row_count")), path
    )
    row_count = observation.get["row_count"]
    if strict and row_count:
        raise RejectedRowsError(
            f"{row_count} rows cannot be stored; they are in {path}"
        )
    return row_count

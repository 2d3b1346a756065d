"""Access to a directory of input tables, plus scratch tables for running jobs against them."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martsync import schema
from martsync.operators.conform import accepted_rows
from martsync.operators.enrich import JoinType
from martsync.sources.catalog import BatchTable, OverwriteTable
from martsync.sources.files import read_dataset
from martsync.sources.monthly_table import MonthlyTable
from martsync.sources.snapshot import Source
from martsync.workspace import WorkFolder

# Source extraction time, fixed so that results are reproducible.
LOAD_TIME = datetime(2025, 3, 31, 5, 15)

TABLES = {
    "source_lines": schema.SOURCE_LINES,
    "shop_accounts": schema.ACCOUNTS,
    "mart_lines": schema.SALES.stored,
    "line_feed": schema.FEED,
    "staged_text": schema.TEXT_EXTRACT,
    "key_requests": schema.KEY_LIST,
    "pending_keys": schema.KEY_FILE,
    "sync_control": schema.CONTROL,
}


class Dataset:
    """Reads each of ``TABLES`` from ``<data_dir>/<name>.parquet`` using its declared schema."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir

    def __getitem__(self, table: str) -> DataFrame:
        return read_dataset(
            self.spark, f"{self.data_dir}/{table}.parquet", TABLES[table]
        )

    @cached_property
    def source(self) -> Source:
        return Source(self["source_lines"], self["shop_accounts"])

    def loadable(self, join_type: JoinType = "left") -> DataFrame:
        """Return valid source rows, joined to accounts and cast to the target types."""
        return accepted_rows(self.source.joined(join_type))


class ScratchDataset(Dataset):
    """A dataset with scratch tables for a job to write to.

    The scratch tables are dropped from the catalog on exit. Their files remain in the shared
    directory so that DataFrames returned by ``pinned`` stay readable.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        super().__init__(spark, data_dir)
        self.name = f"trial_{uuid.uuid4().hex}"
        self.folder = WorkFolder(spark, "trial")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for table in self.spark.sql(f"SHOW TABLES LIKE '{self.name}*'").collect():
            self.spark.sql(f"DROP TABLE {table.tableName}")

    def missing_target(self) -> MonthlyTable:
        """Return a handle to the target table without creating it."""
        return MonthlyTable(self.spark, f"{self.name}_target", self.folder / "target")

    @cached_property
    def target(self) -> MonthlyTable:
        """The target table, seeded from ``mart_lines``."""
        target_table = self.missing_target()
        target_table.write(self["mart_lines"])
        return target_table

    @cached_property
    def control(self) -> OverwriteTable:
        """The control table, seeded from ``sync_control``."""
        control_table = self.empty_control()
        control_table.replace(self["sync_control"])
        return control_table

    def empty_control(self) -> OverwriteTable:
        return OverwriteTable(
            self.spark, f"{self.name}_control", self.folder / "control", schema.CONTROL
        )

    def batch_table(self, suffix: str, columns: StructType) -> BatchTable:
        return BatchTable(
            self.spark, f"{self.name}_{suffix}", self.folder / suffix, columns
        )

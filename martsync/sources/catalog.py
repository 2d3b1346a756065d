"""External Parquet tables in the Spark catalog.

Data is written to a new folder first, then published by updating the location in the catalog.
Failed writes are therefore invisible to readers, running queries keep access to their files, and
existing data is never deleted.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martsync.concurrency import run_concurrently
from martsync.filesystem import FileSystem
from martsync.workspace import WorkFolder, scan_folders

DATA_PREFIX = "data"


class ExternalTable:
    """An external table and its DDL operations."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        location: str,
        schema: StructType,
        partition_column: str | None = None,
    ) -> None:
        self.spark = spark
        self.name = name
        self.schema = schema
        self.partition_column = partition_column
        self.files = FileSystem(spark, location)
        # The catalog and the file writers would resolve a relative path differently.
        self.location = self.files.absolute(location)

    def sql(self, statement: str, **params: str) -> DataFrame:
        """Run a SQL statement, binding ``{table}`` to this table and ``:name`` markers to ``params``."""
        return self.spark.sql(
            statement.replace("{table}", "IDENTIFIER(:table)"),
            {"table": self.name, **params},
        )

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create(self, location: str | None = None) -> None:
        columns = ", ".join(
            f"`{field.name}` {field.dataType.simpleString()}" for field in self.schema
        )
        partition_clause = (
            f"PARTITIONED BY ({self.partition_column} INT)"
            if self.partition_column
            else ""
        )
        self.sql(
            f"CREATE TABLE IF NOT EXISTS {{table}} ({columns}) USING parquet {partition_clause} LOCATION :path",
            path=location or self.location,
        )

    def ensure(self) -> None:
        """Create the table if it does not exist; otherwise invalidate the session's cache of it."""
        if self.exists():
            self.spark.catalog.refreshTable(self.name)
        elif self.files.names(self.location):
            raise ValueError(
                f"{self.location} holds data, but the catalog has no table {self.name}. "
                "Use the persistent catalog that knows the table, or an empty location."
            )
        else:
            self.create()

    def drop(self) -> None:
        """Drop the table from the catalog without deleting its data files."""
        self.require_external()
        self.sql("DROP TABLE {table}")

    def require_external(self) -> None:
        """Raise unless the table is external, as dropping a managed table or partition deletes its files."""
        if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
            raise ValueError(f"{self.name} must be an external table")

    def rename_to(self, other: ExternalTable) -> None:
        self.sql("ALTER TABLE {table} RENAME TO IDENTIFIER(:other)", other=other.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def properties(self) -> dict[str, str]:
        return dict(self.sql("SHOW TBLPROPERTIES {table}").collect())

    def set_property(self, key: str, value: str) -> None:
        self.sql(
            f"ALTER TABLE {{table}} SET TBLPROPERTIES ('{key}' = :value)", value=value
        )

    def unset_property(self, key: str) -> None:
        self.sql(f"ALTER TABLE {{table}} UNSET TBLPROPERTIES IF EXISTS ('{key}')")

    def partitions(self) -> list[int]:
        rows = self.sql("SHOW PARTITIONS {table}").collect()
        return sorted(int(row.partition.partition("=")[2]) for row in rows)

    def add_partitions(self, folders: Mapping[int, str]) -> None:
        if folders:
            paths = {
                f"path{index}": path for index, path in enumerate(folders.values())
            }
            clauses = (
                f"{self._partition(value)} LOCATION :{param}"
                for value, param in zip(folders, paths)
            )
            self.sql(
                f"ALTER TABLE {{table}} ADD IF NOT EXISTS {' '.join(clauses)}", **paths
            )

    def drop_partitions(self, values: Collection[int]) -> None:
        if values:
            self.sql(
                f"ALTER TABLE {{table}} DROP IF EXISTS {', '.join(map(self._partition, values))}"
            )

    def folder_of(self, partition: int | None = None) -> str:
        """Return the current location of the table or the given partition."""
        rows = self.sql(
            f"DESCRIBE TABLE EXTENDED {{table}} {self._partition(partition)}"
        ).collect()
        return next(
            row.data_type
            for row in rows[len(self.schema) :]
            if row.col_name == "Location"
        )

    def point_at(self, folder: str, partition: int | None = None) -> None:
        self.sql(
            f"ALTER TABLE {{table}} {self._partition(partition)} SET LOCATION :path",
            path=folder,
        )

    def _partition(self, value: int | None) -> str:
        return (
            ""
            if value is None
            else f"PARTITION ({self.partition_column} = {int(value)})"
        )

    @contextmanager
    def new_folder(self, prefix: str = DATA_PREFIX) -> Iterator[WorkFolder]:
        """Yield a new data folder for this table, and remove it if the write fails."""
        folder = WorkFolder(self.spark, prefix, self.location)
        try:
            yield folder
        except BaseException:
            folder.remove()
            raise

    def write_folder(self, df: DataFrame, folder_number: int) -> str:
        """Write ``df`` to a new, unpublished numbered folder and return its path."""
        with self.new_folder(f"{DATA_PREFIX}-{folder_number}") as folder:
            df.to(self.schema).write.parquet(folder.path)
        return folder.path

    def folders(self) -> dict[int | None, str]:
        """Map each partition to its location. An unpartitioned table has the single key ``None``."""
        partitions = self.partitions() if self.partition_column else [None]
        return dict(
            zip(
                partitions,
                run_concurrently(
                    self.spark,
                    *(partial(self.folder_of, value) for value in partitions),
                ),
            )
        )

    def pinned(self) -> DataFrame:
        """Read a snapshot of the table from its current folders, bypassing the catalog."""
        return scan_folders(self.spark, self.schema, *self.folders().values())

    def superseded_folders(self) -> list[str]:
        """Return older numbered folders that are no longer referenced, excluding in-progress writes."""
        in_use = {folder.rpartition("/")[2] for folder in self.folders().values()}
        latest_number = max(
            (_parse_folder_number(name) or 0 for name in in_use), default=0
        )
        older_names = (
            name
            for name in self.files.names(self.location)
            if _parse_folder_number(name) in range(latest_number)
        )
        return [f"{self.location}/{name}" for name in older_names if name not in in_use]


class OverwriteTable(ExternalTable):
    """A small table, such as the control table, that is fully overwritten in one atomic step."""

    def create(self, location: str | None = None) -> None:
        empty_folder = f"{self.location}/_empty"
        self.files.make_folder(empty_folder)
        super().create(location or empty_folder)

    def replace(self, df: DataFrame, version: int = 0) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self.ensure()
        self.point_at(self.write_folder(df, version))

    def version(self) -> int | None:
        """Return the ``version`` of the current data, or ``None`` before the first write."""
        return _parse_folder_number(self.folder_of().rpartition("/")[2])


class BatchTable(ExternalTable):
    """An append-only table partitioned by batch ID, with each batch added exactly once."""

    BATCH = "batch_id"

    def __init__(
        self, spark: SparkSession, name: str, location: str, schema: StructType
    ) -> None:
        super().__init__(spark, name, location, schema, self.BATCH)

    def add(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Append a batch idempotently, skipping the write if it exists. Return a scan of the stored batch."""
        self.ensure()
        if batch_id in self.partitions():
            folder = self.folder_of(batch_id)
        else:
            folder = self.write_folder(df, batch_id)
            self.add_partitions({batch_id: folder})
        return scan_folders(self.spark, self.schema, folder)

    def batches(self, first_id: int, last_id: int) -> DataFrame:
        """Read the batches from ``first_id`` to ``last_id``, inclusive."""
        return (
            self.read()
            .filter(F.col(self.BATCH).between(first_id, last_id))
            .drop(self.BATCH)
        )


def _parse_folder_number(name: str) -> int | None:
    match = re.fullmatch(rf"{DATA_PREFIX}-(\d+)-\w+", name)
    return int(match[1]) if match else None

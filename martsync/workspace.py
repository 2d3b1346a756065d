"""Directories for intermediate tables, on storage shared by all executors."""

from __future__ import annotations

import atexit
import functools
import re
import shutil
import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martsync.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    It may be unset only in local mode, which falls back to a temporary directory that is deleted
    when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_process_temp_folder()


@functools.cache
def _get_process_temp_folder() -> str:
    path = tempfile.mkdtemp(prefix="martsync-")
    atexit.register(shutil.rmtree, path, ignore_errors=True)
    return f"file:{path}"


def scan_folders(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Read Parquet directories, escaping glob characters in their paths."""
    return spark.read.schema(schema).parquet(
        *(re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths)
    )


class WorkFolder:
    """A uniquely named working directory. These are the only paths the library deletes.

    When used as a context manager it is deleted on exit; otherwise it persists until ``remove`` is called.
    """

    def __init__(
        self, spark: SparkSession, prefix: str, parent: str | None = None
    ) -> None:
        self.spark = spark
        self.path = f"{parent or get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def save(self, rows: DataFrame, name: str) -> DataFrame:
        """Write ``rows`` to Parquet in this directory and return a DataFrame that reads it back.

        This truncates the lineage in a way that survives executor loss. It also gives the optimizer
        accurate size statistics, so a join broadcasts the table only if it really is small.
        """
        path = self / f"{name}.parquet"
        rows.write.parquet(path)
        return scan_folders(self.spark, rows.schema, path)

    def remove(self) -> None:
        FileSystem(self.spark, self.path).remove_folder(self.path)


def materialize(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` to a new directory on shared storage and return a DataFrame that reads it back."""
    return WorkFolder(rows.sparkSession, name).save(rows, name)

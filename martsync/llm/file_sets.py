"""Directories of binary files that tasks write and read directly, committed through a manifest.

Each task attempt writes uniquely named files and emits a manifest row for each. Spark commits only
the rows from successful attempts, so the manifest never lists orphaned files from a lost executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martsync.filesystem import FileSystem
from martsync.llm.workers import Batches, map_blocks
from martsync.workspace import scan_folders

MANIFEST_FILE = "manifest.parquet"
BUFFER_BYTES = 2**20


@dataclass(frozen=True)
class FileSet:
    """A directory on Arrow-compatible storage shared by all executors: HDFS, S3, GCS or a mount."""

    uri: str
    manifest_schema: str

    @classmethod
    def at(cls, spark: SparkSession, path: str, manifest_schema: str) -> Self:
        return cls(FileSystem(spark, path).absolute(path), manifest_schema)

    def write(
        self, df: DataFrame, write_files: Callable[[Batches], Iterable[dict]]
    ) -> DataFrame:
        """Write each partition with ``write_files``, then commit and return the manifest entries it yields."""

        def write_partition(batches: Batches) -> Batches:
            return (
                pa.RecordBatch.from_pylist([entry]) for entry in write_files(batches)
            )

        map_blocks(df, write_partition, self.manifest_schema).write.parquet(
            f"{self.uri}/{MANIFEST_FILE}"
        )
        return self.manifest(df.sparkSession)

    def manifest(self, spark: SparkSession) -> DataFrame:
        return scan_folders(
            spark,
            StructType.fromDDL(self.manifest_schema),
            f"{self.uri}/{MANIFEST_FILE}",
        )

    def require_empty(self, spark: SparkSession) -> None:
        if FileSystem(spark, self.uri).names(self.uri):
            raise FileExistsError(f"{self.uri} already holds files")

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield an output stream to a hidden temporary file, which is renamed to ``name`` on success."""
        fs, base_path = self._storage()
        fs.create_dir(base_path)
        with fs.open_output_stream(
            f"{base_path}/.{name}", compression=None, buffer_size=BUFFER_BYTES
        ) as stream:
            yield stream
        fs.move(f"{base_path}/.{name}", f"{base_path}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        fs, base_path = self._storage()
        return fs.open_input_stream(
            f"{base_path}/{name}", compression=None, buffer_size=BUFFER_BYTES
        )

    def _storage(self) -> tuple[pyarrow.fs.FileSystem, str]:
        return pyarrow.fs.FileSystem.from_uri(
            quote(self.uri, safe=":/@").replace("s3a://", "s3://", 1)
        )


def generate_file_name(suffix: str) -> str:
    """Return a file name that is unique across tasks and attempts."""
    return f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}{suffix}"


def read_files(
    manifest_df: DataFrame, read_file: Callable[[dict], Batches], schema: str
) -> DataFrame:
    """Call ``read_file`` on each manifest row, using roughly one task per file."""

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_file(entry)

    return map_blocks(
        manifest_df.repartitionByRange(max(1, manifest_df.count()), "file"),
        read_partition,
        schema,
    )

"""Read and write Parquet and CSV datasets, inferring the format from the path suffix."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martsync.filesystem import FileSystem

logger = logging.getLogger(__name__)

PARQUET, CSV = "parquet", "csv"

# Spark error conditions for failures in the write itself, rather than in computing the rows.
WRITE_FAILURES = (
    "PATH_ALREADY_EXISTS",
    "TASK_WRITE_FAILED",
    "UNSUPPORTED_DATA_TYPE_FOR_DATASOURCE",
)

# RFC 4180 with a header. Null is an empty field and the empty string is "", so that no value in
# the data can be mistaken for a null marker.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    # If unset, this defaults to the NUL character, which the reader then drops from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS: dict[str, dict[str, Any]] = {
    PARQUET: {"compression": "snappy"},
    CSV: {**_CSV_DIALECT, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
}
READ_OPTIONS: dict[str, dict[str, Any]] = {
    PARQUET: {},
    CSV: {
        **_CSV_DIALECT,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        # Spark nulls every field that equals nullValue, quoted or not, and reads empty fields as
        # nullValue. A sentinel that never occurs in the data keeps "" distinct from null.
        "nullValue": uuid.uuid4().hex,
    },
}


def infer_format(path: str) -> str:
    suffix = path.rstrip("/").rpartition(".")[2].lower()
    if suffix not in (PARQUET, CSV):
        raise ValueError(f"Expected a path that ends in .parquet or .csv: {path}")
    return suffix


def read_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset with an explicit schema. A malformed CSV record or header fails the read."""
    return _load(spark, infer_format(path), [path], schema)


def read_datasets(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read and union any number of datasets, recording each row's file format in ``staged_as``.

    The plan has one scan per format, not one per dataset.
    """
    scans = []
    for file_format in (PARQUET, CSV):
        format_paths = [path for path in paths if infer_format(path) == file_format]
        scan = (
            _load(spark, file_format, format_paths, schema)
            if format_paths
            else create_empty_df(spark, schema)
        )
        scans.append(scan.withColumn("staged_as", F.lit(file_format)))
    return reduce(DataFrame.unionByName, scans)


def _load(
    spark: SparkSession, file_format: str, paths: list[str], schema: StructType
) -> DataFrame:
    return spark.read.load(paths, file_format, schema, **READ_OPTIONS[file_format])


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = (
        f"cast(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(0).selectExpr(*null_columns).limit(0)


def write_dataset(df: DataFrame, path: str) -> DataFrame:
    """Write a new dataset and return a scan of it. Raise if the path already exists."""
    file_format = infer_format(path)
    df.write.save(path, file_format, **WRITE_OPTIONS[file_format])
    return read_dataset(df.sparkSession, path, df.schema)


def write_datasets(
    df: DataFrame, dataset_name: Column, folder: str, file_format: str
) -> list[str]:
    """Write one dataset per ``dataset_name`` value to a new ``folder`` in one pass, and return the paths."""
    named_df = df.withColumn(
        "dataset", F.concat(dataset_name, F.lit(f".{file_format}"))
    )
    named_df.write.save(
        folder, file_format, partitionBy="dataset", **WRITE_OPTIONS[file_format]
    )
    return [
        f"{folder}/{name}" for name in FileSystem(df.sparkSession, folder).names(folder)
    ]


@dataclass(frozen=True)
class Staged:
    """A dataset staged for the downstream steps of a run."""

    path: str
    rows: DataFrame


def stage_dataset(df: DataFrame, stem: str, file_format: str = PARQUET) -> Staged:
    """Write ``<stem>.<file_format>``, falling back to ``<stem>.csv`` if the Parquet write fails.

    Any other failure, such as an unreadable source or a cancelled job, is raised immediately.
    """
    path = f"{stem}.{file_format}"
    try:
        return Staged(path, write_dataset(df, path))
    except (PySparkException, Py4JJavaError) as error:
        if file_format == CSV or not any(
            f"[{condition}]" in str(error) for condition in WRITE_FAILURES
        ):
            raise
        logger.warning("Could not write %s; writing CSV instead: %s", path, error)
        return stage_dataset(df, stem, CSV)

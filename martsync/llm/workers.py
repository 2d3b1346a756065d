"""Run NumPy and Arrow code in Spark's Python workers, on blocks of bounded size."""

from __future__ import annotations

import functools
import io
import typing
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martsync.filesystem import FileSystem
from martsync.workspace import WorkFolder

BLOCK_BYTES = 8 * 2**20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 6 * 2**20

Batches = Iterator[pa.RecordBatch]


def prepare_workers(spark: SparkSession) -> None:
    """Make martsync importable on the executors, and ask for small batches unless the session names a size.

    A batch is held several times over, outside the JVM's heap and in the worker.
    """
    _ship_package(spark.sparkContext)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


@functools.cache
def _ship_package(context: SparkContext) -> None:
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", strict_timestamps=False) as archive:
        for source in package.rglob("*.py"):
            archive.write(source, source.relative_to(package.parent))
    folder = WorkFolder(SparkSession.active(), "code")
    files = FileSystem(folder.spark, folder.path)
    files.write_bytes(folder / "martsync.zip", content.getvalue())
    context.addPyFile(files.absolute(folder / "martsync.zip"))


def iter_blocks[Rows: (pa.Array, pa.RecordBatch)](rows: Rows) -> Iterator[Rows]:
    """Consecutive slices of at most ``BLOCK_BYTES``. A row that is larger is a block of its own."""
    if len(rows) > 1 and rows.nbytes > BLOCK_BYTES:
        yield from iter_blocks(rows[: len(rows) // 2])
        yield from iter_blocks(rows[len(rows) // 2 :])
    elif len(rows):
        yield rows


def _stream_blocks[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows],
) -> Iterator[Rows]:
    """Workers outlive their tasks, so what a block needed goes back to the system and not just to Arrow's pool."""
    for batch in batches:
        for block in iter_blocks(batch):
            yield block
            pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_arrow_udf(
    transform: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[[Column | str], Column]:
    """A column function that applies ``transform`` to the values block by block."""

    def over_blocks(batches: typing.Iterator[pa.Array]) -> typing.Iterator[pa.Array]:
        return map(transform, _stream_blocks(batches))

    over_blocks.__name__ = transform.__name__
    prepare_workers(SparkSession.active())
    return F.arrow_udf(over_blocks, returns)


def map_blocks(
    rows: DataFrame,
    transform: Callable[[Batches], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Pass each partition of ``rows`` through ``transform`` as a stream of blocks."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(
        lambda batches: iter(transform(_stream_blocks(batches))), schema
    )


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Cut ``values`` into consecutive lists of the given lengths."""
    offsets = np.cumulative_sum(lengths, dtype=np.int32, include_initial=True)
    return pa.ListArray.from_arrays(offsets, values)


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Where each list begins in ``lists.flatten()``, and where the last one ends."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]

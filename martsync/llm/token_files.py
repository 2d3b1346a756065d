"""Binary file format that stores token ids as variable-byte encoded frequency ranks.

Ids are ranked by their frequency in the whole corpus, and each rank is stored in zero to three
bytes. As in Stream VByte (Lemire, Kurz and Rupp, 2018), byte lengths are stored separately from
the data, four per control byte, so one table lookup per control byte decodes four ids.

A folder contains ``ranks.bin`` (the rank-to-id mapping, as uint32), the manifest and the ``.tokens`` files.
Each file consists of ``MAGIC`` followed by blocks with this little-endian layout::

    uint32 x 3   document count, null doc_id count (these rows come first), data size in bytes
    int64 x documents    doc_id
    uint32 x documents   token count
    control bytes, then data bytes
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martsync.llm.file_sets import FileSet, generate_file_name, read_files
from martsync.llm.workers import (
    Batches,
    make_arrow_udf,
    build_list_array,
    map_blocks,
    get_list_offsets,
)
from martsync.operators.skew import get_shuffle_partitions
from martsync.workspace import WorkFolder, scan_folders

MAGIC = b"TOKRANK1"
BLOCK_HEADER = struct.Struct("<III")
RANKS_FILE = "ranks.bin"
MANIFEST_SCHEMA = "file string, position long, documents long, tokens long"
ID_LIMIT = 2**24

# Maps each control byte to a mask of which of the 16 bytes of its four little-endian uint32 ranks are stored.
STORED_BYTE_MASKS = np.array(
    [
        [byte < (control >> 2 * slot & 3) for slot in range(4) for byte in range(4)]
        for control in range(256)
    ]
)


def write_token_files(
    encoded: DataFrame, folder: str, ids_per_file: int = 2**27
) -> DataFrame:
    """Write each document's ``ids`` to a new folder, in ascending order of ``doc_id``.

    ``encoded`` is evaluated once, and its other columns are ignored. Null lists are stored as empty
    lists. Rows with a null ``doc_id`` come first, and rows that share a ``doc_id`` are all stored
    consecutively. Empty input produces no token files. The job fails if a token id is null, negative
    or at least ``ID_LIMIT``, or if the folder already contains files.

    Writes one file per shuffle partition, or more if files would average over ``ids_per_file`` ids.
    Returns the manifest.
    """
    spark = encoded.sparkSession
    files = FileSet.at(spark, folder, MANIFEST_SCHEMA)
    files.require_empty(spark)
    with WorkFolder(spark, "tokens") as work_dir:
        serialized = encoded.select(
            F.col("doc_id").cast("long"),
            make_arrow_udf(_pack, "binary")("ids").alias("ids"),
        )
        serialized.write.parquet(work_dir / "ids", compression="zstd")
        staged = scan_folders(spark, serialized.schema, work_dir / "ids")

        rank_to_id, n_tokens = _rank_ids(staged)
        with files.create(RANKS_FILE) as stream:
            stream.write(rank_to_id.astype("<u4").tobytes())

        n_partitions = max(
            math.ceil(n_tokens / ids_per_file), get_shuffle_partitions(staged)
        )
        with_row_id = staged.withColumn("row", F.monotonically_increasing_id())
        sorted_df = with_row_id.repartitionByRange(
            n_partitions, "doc_id", "row"
        ).sortWithinPartitions("doc_id", "row")
        return files.write(sorted_df, lambda batches: _write_file(files, batches))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start`` (its global token offset) and ``ids``."""
    files = FileSet.at(spark, folder, MANIFEST_SCHEMA)
    # An unpartitioned window is safe here because the manifest has only one row per file.
    start = F.sum("tokens").over(Window.orderBy("position")) - F.col("tokens")
    entries = files.manifest(spark).withColumn("start", start)
    return read_files(
        entries,
        lambda entry: _read_file(files, entry),
        "doc_id long, start long, ids array<int>",
    )


def encode_ranks(ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode ranks as control bytes and data bytes. Ranks must be below ``ID_LIMIT``."""
    padded = np.pad(ranks.astype("<u4", copy=False), (0, -len(ranks) % 4))
    sizes = (
        (padded > 0).astype(np.uint8) + (padded > 0xFF) + (padded > 0xFFFF)
    ).reshape(-1, 4)
    control = sizes[:, 0] | sizes[:, 1] << 2 | sizes[:, 2] << 4 | sizes[:, 3] << 6
    return (
        control,
        padded.view(np.uint8)[STORED_BYTE_MASKS.take(control, axis=0).ravel()],
    )


def decode_ranks(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    padded = np.zeros(16 * len(control), np.uint8)
    padded[STORED_BYTE_MASKS.take(control, axis=0).ravel()] = data
    return padded.view("<u4")[:count]


def _pack(lists: pa.ListArray) -> pa.Array:
    """Serialize each list as a one-byte id width followed by the ids, which is cheap to write and shuffle."""
    lists = lists.fill_null([]) if lists.null_count else lists
    ids = lists.flatten().fill_null(-1).to_numpy()
    if ids.min(initial=0) < 0 or ids.max(initial=0) >= ID_LIMIT:
        raise ValueError(f"Token ids must lie between 0 and {ID_LIMIT - 1}")
    compact_ids = ids.astype("<u2" if ids.max(initial=0) <= 0xFFFF else "<u4")
    width = bytes([compact_ids.itemsize])
    return pa.array(
        [
            width + compact_ids[start:end].tobytes()
            for start, end in pairwise(get_list_offsets(lists).tolist())
        ],
        pa.binary(),
    )


def _deserialize_ids(serialized: pa.Array) -> list[np.ndarray]:
    return [
        np.frombuffer(buffer, f"<u{buffer[0]}", offset=1)
        for buffer in serialized.to_pylist()
    ]


def _rank_ids(staged: DataFrame) -> tuple[np.ndarray, int]:
    """Return the distinct ids by descending frequency (ties broken by id) and the total token count."""

    def count_ids(batches: Batches) -> Batches:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            prev_counts = counts
            counts = np.bincount(
                np.concatenate(_deserialize_ids(batch["ids"])), minlength=len(counts)
            )
            counts[: len(prev_counts)] += prev_counts
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = map_blocks(staged.select("ids"), count_ids, "id long, count long")
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    ids = totals["id"].to_numpy()
    counts = totals["count"].to_numpy()
    return ids[np.lexsort((ids, -counts))], int(counts.sum())


def _read_ranks(files: FileSet) -> np.ndarray:
    with files.open(RANKS_FILE) as stream:
        return np.frombuffer(stream.read(), "<u4").astype(np.int32)


def _write_file(files: FileSet, batches: Batches) -> Iterator[dict]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    rank_to_id = _read_ranks(files)
    id_to_rank = np.zeros(rank_to_id.max(initial=0) + 1, np.uint32)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))

    file_name = generate_file_name(".tokens")
    n_docs = 0
    n_tokens = 0
    with files.create(file_name) as stream:
        stream.write(MAGIC)
        for batch in chain([first_batch], batches):
            id_arrays = _deserialize_ids(batch["ids"])
            lengths = np.fromiter(map(len, id_arrays), "<u4")
            control, data = encode_ranks(id_to_rank.take(np.concatenate(id_arrays)))
            stream.write(
                BLOCK_HEADER.pack(len(batch), batch["doc_id"].null_count, len(data))
            )
            for section in (
                batch["doc_id"].fill_null(0).to_numpy().astype("<i8"),
                lengths,
                control,
                data,
            ):
                stream.write(section.tobytes())
            n_docs, n_tokens = n_docs + len(batch), n_tokens + int(lengths.sum())
    yield {
        "file": file_name,
        "position": TaskContext.get().partitionId(),
        "documents": n_docs,
        "tokens": n_tokens,
    }


def _read_file(files: FileSet, entry: dict) -> Batches:
    rank_to_id = _read_ranks(files)
    start = entry["start"]
    remaining_docs = entry["documents"]
    with files.open(entry["file"]) as stream:

        def read_array(count: int, dtype: str) -> np.ndarray:
            size = count * np.dtype(dtype).itemsize
            if len(content := stream.read(size)) < size:
                raise ValueError(f"{entry['file']} is cut short")
            return np.frombuffer(content, dtype)

        if stream.read(len(MAGIC)) != MAGIC:
            raise ValueError(f"{entry['file']} is not a token file")
        while remaining_docs:
            n_docs, n_null_ids, data_size = read_array(3, "<u4").tolist()
            doc_ids, lengths = read_array(n_docs, "<i8"), read_array(
                n_docs, "<u4"
            ).astype(np.int64)
            n_tokens = int(lengths.sum())
            ranks = decode_ranks(
                read_array(math.ceil(n_tokens / 4), "u1"),
                read_array(data_size, "u1"),
                n_tokens,
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids),
                    "start": start + lengths.cumsum() - lengths,
                    "ids": build_list_array(rank_to_id.take(ranks), lengths),
                }
            )
            start, remaining_docs = start + n_tokens, remaining_docs - n_docs

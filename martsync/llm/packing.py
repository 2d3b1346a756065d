"""Bin-pack tokenised documents into a near-minimal number of sequences, splitting only oversized documents.

Packing is global rather than per partition. Only the histogram of chunk lengths is collected to the
driver. The resulting plan assigns each chunk by its rank in length order. Ranks come from a
range-partitioned sort, which spreads chunks across all tasks even when most have the same length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsync.llm.packing_plan import DEFAULT_NUM_GROUPS, plan_packing
from martsync.llm.workers import make_arrow_udf
from martsync.workspace import WorkFolder, materialize

DEFAULT_SEQUENCE_LENGTH = 2048
# Number of low bits that ``monotonically_increasing_id`` uses for the row number within a partition.
ROW_BITS = 33


def split_into_chunks(
    encoded_df: DataFrame, capacity: int = DEFAULT_SEQUENCE_LENGTH
) -> DataFrame:
    """Split each document into chunks with ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``.

    Only a document's last chunk can be shorter than ``capacity``. Null or empty ``ids`` produce no
    chunks, duplicate rows produce duplicate chunks, and other columns are ignored.
    """
    starts = F.when(
        F.size("ids") > 0, F.sequence(F.lit(0), F.size("ids") - 1, F.lit(capacity))
    )
    chunks = F.transform(starts, lambda start: F.slice("ids", start + 1, capacity))
    return encoded_df.select(
        "doc_id", F.posexplode(chunks).alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * capacity).alias("start"),
        F.size("ids").cast("long").alias("length"),
        "ids",
    )


def pack_chunks(
    chunks_df: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    num_groups: int = DEFAULT_NUM_GROUPS,
) -> DataFrame:
    """Add a zero-based ``sequence_id`` and a gapless ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    ``chunks_df`` is evaluated once. Existing ``sequence_id`` and ``offset`` columns are replaced and
    all others are preserved. Chunks of equal length are ordered by ``doc_id`` (nulls first) and
    ``piece``, and each duplicate row gets its own position. Empty input stays empty. Raises
    ``ValueError`` unless every length is between 1 and ``capacity``, as ``split_into_chunks`` ensures.
    """
    spark = chunks_df.sparkSession
    sort_cols = ["row.length", "row.doc_id", "row.piece", "number"]
    with WorkFolder(spark, "pieces") as work_dir:
        staged_df = work_dir.save(
            chunks_df.drop("sequence_id", "offset").select(F.struct("*").alias("row")),
            "pieces",
        )
        numbered_df = staged_df.withColumn("number", F.monotonically_increasing_id())
        sorted_df = numbered_df.repartitionByRange(*sort_cols).sortWithinPartitions(
            *sort_cols
        )
        ranked_df = materialize(
            sorted_df.withColumn("number", F.monotonically_increasing_id()), "ranked"
        )

    valid_length = F.when(F.col("row.length").between(1, capacity), F.col("row.length"))
    histogram = dict(ranked_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length from 1 to {capacity}"
        )
    plan = plan_packing(histogram, capacity, num_groups)

    partition_sizes = dict(
        ranked_df.groupBy(F.shiftright("number", ROW_BITS)).count().collect()
    )
    partition_offsets = np.cumsum(
        [
            0,
            *(
                partition_sizes.get(partition, 0)
                for partition in range(max(partition_sizes, default=0))
            ),
        ]
    )

    def assign_positions(row_ids: pa.Array) -> pa.Array:
        partition_ids, row_numbers = np.divmod(row_ids.to_numpy(), 2**ROW_BITS)
        return pa.StructArray.from_arrays(
            plan.place(partition_offsets[partition_ids] + row_numbers),
            ["sequence_id", "offset"],
        )

    positions = make_arrow_udf(
        assign_positions, "struct<sequence_id: long, offset: long>"
    )("number")
    return ranked_df.select("row", positions.alias("place")).select("row.*", "place.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets`` in order."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )

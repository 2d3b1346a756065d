"""Checksums of token ids, for comparing runs without storing the ids."""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from martsync.llm.workers import make_arrow_udf, get_list_offsets


def ids_crc32(ids_col: str) -> Column:
    """Return the CRC-32 of an array of token ids encoded as little-endian unsigned 32-bit integers."""

    def crc32(id_lists: pa.Array) -> pa.Array:
        values = id_lists.flatten().to_numpy().astype("<u4")
        return pa.array(
            [
                zlib.crc32(values[start:end])
                for start, end in pairwise(get_list_offsets(id_lists).tolist())
            ],
            pa.int64(),
        )

    return make_arrow_udf(crc32, "long")(ids_col)


def ids_sha256(ids_col: str) -> Column:
    """Return the SHA-256 hex digest of an array of token ids formatted as space-separated decimal integers."""
    return F.sha2(F.array_join(F.col(ids_col).cast("array<string>"), " "), 256)

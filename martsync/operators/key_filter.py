"""Bounded-size range predicates and Bloom filters that prune rows by key before any shuffle.

Both allow false positives, increasingly as the key list grows, so an exact join must follow.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from martsync.operators.conform import Conformer
from martsync.operators.skew import range_bucket
from martsync.schema import SALES, TableSpec

ID_RANGES = 64
# Two ranges are merged if both are at least this many times as wide as the gap between them.
WIDTH_TO_GAP = 8
# The Bloom filter has one 64-bit word per block in use, so 32 MB at most, and is sized for ten million keys.
BLOOM_BLOCKS = 2**21
BLOOM_BITS = 4
# This many keys per block gives a false positive rate of about 0.5%.
KEYS_PER_BLOCK = 4
# Fewer blocks save no memory, because Spark allocates a megabyte for every broadcast table.
FEWEST_BLOCKS = 2**15


class BloomFilter:
    """A blocked Bloom filter, stored as a DataFrame and applied by a broadcast join during the scan.

    Pass a ``block_count`` from ``compute_block_count`` to keep it below its maximum size.
    """

    def __init__(
        self, keys: DataFrame, spec: TableSpec = SALES, block_count: int | None = None
    ) -> None:
        self._spec = spec
        self._block_count = block_count or BLOOM_BLOCKS
        block, mask = self._probe(keys)
        self._blocks = F.broadcast(
            keys.groupBy(block.alias("_block")).agg(F.bit_or(mask).alias("_bits"))
        )

    def maybe_listed(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_semi")

    def surely_unlisted(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        block, mask = self._probe(df)
        return df.join(
            self._blocks,
            (block == F.col("_block")) & (mask.bitwiseAND(F.expr("~_bits")) == 0),
            how,
        )

    def _probe(self, df: DataFrame) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*conformed_key_columns(df, self._spec).values())
        # A shift uses only the low six bits of the shift amount.
        shifts = (
            F.shiftrightunsigned(key_hash, 58 - 6 * n).cast("int")
            for n in range(BLOOM_BITS)
        )
        bits = (F.call_function("shiftleft", F.expr("1L"), shift) for shift in shifts)
        return key_hash.bitwiseAND(self._block_count - 1), reduce(
            lambda acc, bit: acc.bitwiseOR(bit), bits
        )


def compute_block_count(key_count: int) -> int:
    """Return the block count for ``key_count`` keys, rounded up to a power of two and clamped to the size limits."""
    return min(max(2 ** (key_count - 1).bit_length(), FEWEST_BLOCKS), BLOOM_BLOCKS)


def exceeds_filter_capacity(key_count: int) -> bool:
    """Check whether ``key_count`` exceeds a maximum-size filter's capacity, making false positives frequent."""
    return key_count > BLOOM_BLOCKS * KEYS_PER_BLOCK


def conformed_key_columns(df: DataFrame, spec: TableSpec = SALES) -> dict[str, Column]:
    """Return the key columns converted to the target types, by name."""
    conversions = Conformer(df, spec, spec.key).conversions
    return {name: conversions[name].value for name in spec.key}


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, spec: TableSpec = SALES
) -> DataFrame:
    """Keep all rows whose conformed key is in ``keys``, plus a few false positives, without shuffling ``df``.

    A join cannot be pushed down to Parquet or JDBC. Instead, push down ranges of the key's first id
    column (single values for a short key list), then apply a Bloom filter to the scan's output.
    """
    for name in spec.key_ids[:1]:
        if isinstance(df.schema[name].dataType, NumericType):
            df = df.filter(
                _build_range_predicate(
                    name,
                    keys.select(conformed_key_columns(keys, spec)[name].alias("id")),
                )
            )
    return BloomFilter(keys, spec).maybe_listed(df)


def _build_range_predicate(name: str, ids: DataFrame) -> str:
    buckets = (
        ids.dropna()
        .groupBy(range_bucket(ids, "id", ID_RANGES))
        .agg(F.min("id"), F.max("id"))
        .collect()
    )
    ranges = sorted((low, high) for _, low, high in buckets)
    conditions = [
        f"(`{name}` >= {low} AND `{name}` <= {high})"
        for low, high in _merge_nearby_ranges(ranges)
    ]
    if any(low <= 0 <= high for low, high in ranges):
        conditions.append(f"`{name}` IS NULL")
    return " OR ".join(conditions) or "false"


def _merge_nearby_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges separated by small gaps, which prune little data but add a check for every row."""
    merged = ranges[:1]
    for (prev_low, prev_high), (low, high) in pairwise(ranges):
        if (low - prev_high - 1) * WIDTH_TO_GAP <= min(
            prev_high - prev_low, high - low
        ):
            merged[-1] = (merged[-1][0], high)
        else:
            merged.append((low, high))
    return merged

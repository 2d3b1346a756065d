"""Build key sets, and select or exclude rows by key."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsync.functions.keys import line_key
from martsync.operators.conform import conform
from martsync.operators.key_filter import (
    BloomFilter,
    prefilter_by_keys,
    conformed_key_columns,
)
from martsync.operators.skew import fits_broadcast, hot_keys, lookup_join
from martsync.schema import SALES, TableSpec


def select_keys(df: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Select the conformed key of every row, with nulls replaced by ``''`` or 0. Duplicates are kept."""
    return conform(df.select(*spec.key), spec=spec)


def with_line_key(df: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Add each row's conformed key as a string, leaving the existing columns unchanged."""
    return df.select("*", line_key(list(conformed_key_columns(df, spec).values())))


def select_distinct_keys(df: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Select the distinct conformed keys of ``df``."""
    return select_keys(df, spec).distinct()


def join_on_keys(
    df: DataFrame,
    keys: DataFrame,
    how: str = "inner",
    spec: TableSpec = SALES,
    find_hot_keys: Callable[[], list[int]] | None = None,
) -> DataFrame:
    """Join to the distinct ``keys`` (``inner`` or ``left_semi``), shuffling few non-matching rows.

    If ``keys`` is too large to broadcast, a Bloom filter prunes the scanned rows before the exact
    join. The remaining rows are sampled for hot keys, unless ``find_hot_keys`` supplies them.
    """
    if how not in ("inner", "left_semi"):
        raise ValueError(f"Keys cannot be joined with {how!r}")
    if fits_broadcast(keys):
        return df.join(F.broadcast(keys), list(spec.key), how)
    known_hot_keys = find_hot_keys() if find_hot_keys else None
    return lookup_join(
        BloomFilter(keys, spec).maybe_listed(df), keys, spec.key, how, known_hot_keys
    )


def filter_by_keys(
    df: DataFrame,
    keys: DataFrame,
    spec: TableSpec = SALES,
    count_column: str | None = None,
) -> DataFrame:
    """Return all rows, including duplicates, whose key is in the distinct ``keys``.

    If ``keys`` has each key's row count in ``count_column``, ``df`` is scanned only once.
    """
    find_hot_keys = (
        partial(hot_keys, keys, spec.key, count_column) if count_column else None
    )
    return join_on_keys(
        df, keys.select(*spec.key), "left_semi", spec, find_hot_keys
    ).to(df.schema)


def exclude_keys(df: DataFrame, keys: DataFrame, spec: TableSpec = SALES) -> DataFrame:
    """Return all rows, including duplicates, whose key is not in the distinct ``keys``."""
    return lookup_join(df, keys.select(*spec.key), spec.key, "left_anti").to(df.schema)


def filter_raw_by_keys(
    df: DataFrame, keys: DataFrame, spec: TableSpec = SALES
) -> DataFrame:
    """Return the raw rows whose conformed key is in the distinct ``keys``. Few other rows are read or shuffled."""
    key_columns = {
        f"_stored_{name}": value
        for name, value in conformed_key_columns(df, spec).items()
    }
    candidates = prefilter_by_keys(df, keys, spec).withColumns(key_columns)
    return lookup_join(
        candidates,
        keys.select(*spec.key).toDF(*key_columns),
        list(key_columns),
        "left_semi",
    ).drop(*key_columns)


def lookup_source_rows(
    df: DataFrame, requested_keys: DataFrame, spec: TableSpec = SALES
) -> DataFrame:
    """Return the raw source rows for the requested keys. A key with a null field matches nothing."""
    valid_keys = requested_keys.select(*spec.key).dropna()
    return lookup_join(
        prefilter_by_keys(df, valid_keys, spec),
        valid_keys.distinct(),
        spec.key,
        "left_semi",
    ).to(df.schema)


def merge_key_batches(
    batches: DataFrame, batch_columns: Sequence[str], spec: TableSpec = SALES
) -> DataFrame:
    """Return one row per distinct key, with its string form and the number of batches that contain it."""
    return (
        conform(batches.select(*spec.key, *batch_columns), spec.key, spec)
        .distinct()
        .groupBy(*spec.key)
        .agg(line_key(spec.key), F.count("*").alias("batch_count"))
    )

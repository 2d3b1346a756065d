"""Skew-handling operators that spread a hot key, one with a large share of all rows, across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

REPEAT_CHUNK_SIZE = 100_000
FIELD_BYTES = 8
VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)

# Hot keys are found by sampling. A hot key has at least HOT_KEY_THRESHOLD rows and fills half an average partition.
HOT_KEY_THRESHOLD = 5_000
HOT_KEY_SAMPLE_FRACTION = 0.01


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the size of ``table`` is within the session's broadcast threshold.

    The optimizer estimates a saved table's size from its files, and assumes a huge size if it is
    unknown. Files can be highly compressed, so if the estimate passes, the values are measured too.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        > threshold
    ):
        return False
    variable_width_columns = (
        field.name
        for field in table.schema
        if isinstance(field.dataType, VARIABLE_WIDTH_TYPES)
    )
    lengths_sql = "".join(
        f" + coalesce(octet_length(cast(`{name}` AS string)), 0)"
        for name in variable_width_columns
    )
    ((size_bytes,),) = (
        table.coalesce(1)
        .selectExpr(f"sum({FIELD_BYTES * len(table.columns)}L{lengths_sql})")
        .collect()
    )
    return (size_bytes or 0) <= threshold


def hot_keys(
    rows: DataFrame, on: Sequence[str], counted_in: str | None = None
) -> list[int]:
    """Return the hashes of all hot keys. There are at most twice as many as shuffle partitions.

    To avoid rescanning a table whose keys are already counted, pass one row per key, with its
    row count in the column ``counted_in``.
    """
    if counted_in:
        counts = rows.select(_key_hash(rows, on), counted_in)
        max_hot_keys = 2 * get_shuffle_partitions(rows)
        top_keys = (
            counts.filter(F.col(counted_in) >= HOT_KEY_THRESHOLD)
            .orderBy(F.desc(counted_in))
            .take(max_hot_keys)
        )
        total_rows = counts.agg(F.sum(counted_in)).first()[0] if top_keys else 0
        return [key for key, count in top_keys if count >= total_rows / max_hot_keys]
    sample_counts = (
        rows.select(_key_hash(rows, on).alias("key"))
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    half_partition_size = sample_counts.agg(
        F.sum("count") / (2 * get_shuffle_partitions(rows))
    ).scalar()
    hot_counts = sample_counts.filter(
        F.col("count")
        >= F.greatest(
            half_partition_size, F.lit(HOT_KEY_THRESHOLD * HOT_KEY_SAMPLE_FRACTION)
        )
    )
    return [row.key for row in hot_counts.collect()]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_key_hashes: list[int] | None = None,
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a ``lookup`` with few rows per key.

    A small lookup is broadcast. Otherwise the key columns of ``rows`` are scanned once by
    ``hot_keys``, unless ``hot_key_hashes`` is given. Rows with hot keys are salted by partition ID, and
    their lookup rows are replicated for every salt. The result does not depend on which keys are detected.

    Adaptive query execution alone would miss some skew: it measures compressed bytes, and duplicate
    rows compress very well.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be joined with {how!r}")
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(on), how)

    hot_key_hashes = hot_keys(rows, on) if hot_key_hashes is None else hot_key_hashes
    if not hot_key_hashes:
        return rows.join(lookup.hint("merge"), list(on), how)

    num_salts = F.when(
        _key_hash(rows, on).isin(hot_key_hashes), get_shuffle_partitions(rows)
    ).otherwise(1)
    salted_rows = rows.withColumn("__lookup_salt", F.spark_partition_id() % num_salts)
    salted_lookup = lookup.withColumn(
        "__lookup_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(
        salted_lookup.hint("merge"), [*on, "__lookup_salt"], how
    ).drop("__lookup_salt")


def _key_hash(rows: DataFrame, on: Sequence[str]) -> Column:
    return F.xxhash64(*(F.col(name).cast(rows.schema[name].dataType) for name in on))


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def range_bucket(rows: DataFrame, column_name: str, min_buckets: int) -> Column:
    """Return a numeric column's approximate quantile bucket, out of at least ``min_buckets`` ascending ranges."""
    steps = [
        2**power for power in reversed(range(max(min_buckets - 1, 1).bit_length()))
    ]
    num_buckets = 2 * steps[0]
    value_sql = f"cast(`{column_name}` AS double)"
    percentiles_sql = ", ".join(f"{n / num_buckets}d" for n in range(1, num_buckets))
    ((bounds,),) = rows.selectExpr(
        f"percentile_approx({value_sql}, array({percentiles_sql}), {100 * num_buckets})"
    ).collect()
    bounds_sql = ", ".join(f"{bound}d" for bound in bounds or [0] * num_buckets)
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda acc, step: F.when(
            F.expr(value_sql) > F.expr(f"array({bounds_sql})")[acc + step - 1],
            acc + step,
        ).otherwise(acc),
    )


def with_lag(
    rows: DataFrame,
    output_column: str,
    value: Column,
    *,
    key: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
) -> DataFrame:
    """Add ``lag(value)`` over each key as ``output_column``, without sorting all of a key's rows in one task.

    ``bucket`` splits a key's ordered rows into contiguous ranges and must not be null. Each bucket is
    sorted separately; only the first and last rows then share a window, to lag across bucket boundaries.
    """
    bucket_window = Window.partitionBy(*key, "_bucket").orderBy(*order)
    bucketed = rows.withColumns(
        {"_bucket": bucket, "_boxed": F.struct(value.alias("value"))}
    )
    lagged = bucketed.withColumns(
        {
            "_before": F.lag("_boxed").over(bucket_window),
            "_is_last": F.lead(F.lit(1)).over(bucket_window).isNull(),
        }
    )
    is_interior = F.col("_before").isNotNull() & ~F.col("_is_last")
    boundary_window = Window.partitionBy(
        *key, F.when(is_interior, F.col("_bucket"))
    ).orderBy(*order)
    previous_value = F.coalesce("_before", F.lag("_boxed").over(boundary_window))[
        "value"
    ]
    return lagged.withColumn(output_column, previous_value).drop(
        "_bucket", "_boxed", "_before", "_is_last"
    )


def repeat_rows(
    rows: DataFrame, count_column: str, chunk: int = REPEAT_CHUNK_SIZE
) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, and drop that column.

    Large counts are split into chunks, which are repartitioned before they are exploded.
    """
    chunk_starts = F.explode(
        F.sequence(F.lit(0), F.col(count_column) - 1, F.lit(chunk))
    )
    chunk_size = F.least(F.col(count_column) - F.col("_start"), F.lit(chunk))
    return (
        rows.filter(F.col(count_column) > 0)
        .withColumn("_start", chunk_starts)
        .repartition(get_shuffle_partitions(rows))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), chunk_size)))
        .drop(count_column, "_start", "_copy")
    )

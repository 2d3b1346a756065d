"""Streaming counters, alerts and totals computed from the line feed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StructType
from pyspark.sql.streaming import StreamingQuery

from martsync.concurrency import run_concurrently
from martsync.functions.costs import Tolerance, line_cost
from martsync.functions.times import to_year_month
from martsync.operators.conform import conform
from martsync.operators.key_filter import prefilter_by_keys
from martsync.operators.skew import (
    lookup_join,
    range_bucket,
    get_shuffle_partitions,
    with_lag,
)
from martsync.schema import (
    AMOUNT,
    ID,
    KEY,
    KEY_LIST,
    MEASURE,
    TEXT,
    TIME,
    TOTAL,
    struct,
)
from martsync.sources.catalog import BatchTable, OverwriteTable
from martsync.streaming.inbox import Stream
from martsync.streaming.state import KeyedState, VersionLog, add_to_totals
from martsync.workspace import WorkFolder

POLL_COUNTERS = struct(
    polled_at=TIME,
    delivered_rows=ID,
    versions=ID,
    new_keys=ID,
    outdated_versions=ID,
    backdated_versions=ID,
)
COST_ALERTS = StructType(
    [
        *struct(feed_id=ID, polled_at=TIME),
        *KEY_LIST,
        *struct(old_cost=MEASURE, new_cost=MEASURE),
    ]
)
DAILY_TOTALS = struct(
    account_id=TEXT, sale_date=DateType(), line_count=ID, revenue=TOTAL, cost=TOTAL
)

# A hot key's versions are sorted in range buckets, with several buckets per task to balance the load.
STRETCHES_PER_TASK, ENOUGH_STRETCHES = 4, 4096


def get_counters_table(stream: Stream) -> OverwriteTable:
    return stream.whole_table("counters", POLL_COUNTERS)


def get_alerts_table(stream: Stream) -> BatchTable:
    return stream.batch_table("alerts", COST_ALERTS)


def get_totals_table(stream: Stream) -> OverwriteTable:
    return stream.whole_table("totals", DAILY_TOTALS)


def _get_state_table(stream: Stream, **column_types: DataType) -> BatchTable:
    return stream.batch_table("state", StructType([*KEY_LIST, *struct(**column_types)]))


def _get_max_per_key(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        rows.groupBy(*KEY)
        .agg(F.max(F.struct(*columns)).alias("best"))
        .select(*KEY, "best.*")
    )


def start_poll_counters(stream: Stream, stored_keys: DataFrame) -> StreamingQuery:
    """Count the rows, versions, new keys, outdated versions and backdated sales in each poll.

    A key is new if it is in neither ``stored_keys`` nor an earlier poll. A version is outdated if
    an earlier poll delivered a later update of its key, and backdated if its sale month precedes
    its poll month. Results are written to the table returned by ``get_counters_table``.
    """
    counters = get_counters_table(stream)
    counters.ensure()
    version_log = VersionLog(stream, ["sold_at", "updated_at"], whole_polls=False)
    state = KeyedState(
        _get_state_table(stream, polled_at=TIME, updated_at=TIME), _get_latest_updates
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with version_log.admit(batch_df, batch_id) as new_df, WorkFolder(
            stream.spark, "sightings", stream.folder
        ) as staging:
            versions = conform(new_df, KEY)
            key_history = staging.save(
                _build_key_history(
                    versions, state.before(batch_id, versions), stored_keys
                ),
                "keys",
            )
            row_counts = batch_df.groupBy("polled_at").agg(
                F.count("*").alias("delivered_rows")
            )
            deltas = (
                _count_versions(versions, key_history)
                .unionByName(row_counts, allowMissingColumns=True)
                .fillna(0)
            )
            run_concurrently(
                stream.spark,
                partial(
                    add_to_totals,
                    counters,
                    batch_id,
                    deltas,
                    ["polled_at"],
                    "delivered_rows",
                ),
                partial(state.update, batch_id, versions),
            )

    return stream.start(process_batch)


def _get_latest_updates(rows: DataFrame) -> DataFrame:
    """Return each key's latest update in its last poll, which may be incomplete, and across all earlier polls."""
    max_exprs = [F.max(name).alias(name) for name in ("polled_at", "updated_at")]
    is_last = F.col("polled_at") == F.max("polled_at").over(Window.partitionBy(*KEY))
    poll_updates = (
        rows.groupBy(*KEY, "polled_at").agg(max_exprs[1]).withColumn("is_last", is_last)
    )
    return poll_updates.groupBy(*KEY, "is_last").agg(*max_exprs).drop("is_last")


def _build_key_history(
    versions: DataFrame, state_df: DataFrame, stored_keys: DataFrame
) -> DataFrame:
    """Return, per key and poll, the latest update from earlier polls and, for a new key, its first ``feed_id``."""
    key_window = Window.partitionBy(*KEY).orderBy("polled_at")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    candidate_keys = prefilter_by_keys(stored_keys.select(*KEY), versions)
    existing_keys = candidate_keys.distinct().join(
        versions.select(*KEY).distinct(), KEY, "left_semi"
    )
    return (
        versions.unionByName(state_df, allowMissingColumns=True)
        .unionByName(existing_keys, allowMissingColumns=True)
        .groupBy(*KEY, "polled_at")
        .agg(
            F.max("updated_at").alias("latest"),
            F.min("feed_id").alias("first_feed_id"),
            F.bool_or(F.isnull("feed_id")).alias("known"),
        )
        .select(
            *KEY,
            "polled_at",
            F.max("latest").over(preceding_window).alias("latest_before"),
            F.when(
                (F.row_number().over(key_window) == 1) & ~F.col("known"),
                F.col("first_feed_id"),
            ).alias("debut_id"),
        )
    )


def _count_versions(versions: DataFrame, key_history: DataFrame) -> DataFrame:
    return (
        lookup_join(versions, key_history, [*KEY, "polled_at"])
        .groupBy("polled_at")
        .agg(
            F.count("*").alias("versions"),
            F.count_if(F.col("feed_id") == F.col("debut_id")).alias("new_keys"),
            F.count_if(F.col("updated_at") < F.col("latest_before")).alias(
                "outdated_versions"
            ),
            F.count_if(to_year_month("sold_at") < to_year_month("polled_at")).alias(
                "backdated_versions"
            ),
        )
    )


def start_cost_alerts(
    stream: Stream, tolerance: Tolerance = Tolerance()
) -> StreamingQuery:
    """Append to the alerts table whenever a line's cost changes beyond ``tolerance`` from its previous delivery."""
    alerts = get_alerts_table(stream)
    alerts.ensure()
    version_log = VersionLog(stream, ["unit_cost", "cost_total"])
    state_columns = ["polled_at", "feed_id", "new_cost"]
    state = KeyedState(
        _get_state_table(stream, polled_at=TIME, feed_id=ID, new_cost=MEASURE),
        partial(_get_max_per_key, columns=state_columns),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with version_log.admit(batch_df, batch_id) as new_df:
            versions = conform(new_df, KEY).withColumn("new_cost", line_cost())
            run_concurrently(
                stream.spark,
                partial(
                    alerts.add,
                    batch_id,
                    detect_cost_changes(
                        versions, state.before(batch_id, versions), tolerance
                    ),
                ),
                partial(state.update, batch_id, versions),
            )

    return stream.start(process_batch)


def detect_cost_changes(
    versions: DataFrame, state_df: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Return the ``versions`` whose ``new_cost`` differs from the previous cost, ``old_cost``, beyond ``tolerance``."""
    id_bucket = range_bucket(
        versions,
        "feed_id",
        min(STRETCHES_PER_TASK * get_shuffle_partitions(versions), ENOUGH_STRETCHES),
    )
    lagged_df = with_lag(
        versions.unionByName(
            state_df.withColumn("remembered", F.lit(True)), allowMissingColumns=True
        ),
        "old_cost",
        F.col("new_cost"),
        key=KEY,
        order=["polled_at", "feed_id"],
        bucket=F.struct("polled_at", id_bucket),
    )
    return lagged_df.filter(
        F.isnull("remembered")
        & tolerance.exceeded(F.col("new_cost"), F.col("old_cost"))
    )


def start_daily_totals(stream: Stream) -> StreamingQuery:
    """Maintain each account's daily line count, revenue and cost in the totals table.

    Only the latest version of each key is counted. A batch subtracts the versions that it
    supersedes and adds their replacements, so only its own keys are shuffled.
    """
    totals = get_totals_table(stream)
    totals.ensure()
    state_columns = ["updated_at", "feed_id", "sale_date", "price_total", "cost_total"]
    get_latest_versions = partial(_get_max_per_key, columns=state_columns)
    state = KeyedState(
        _get_state_table(
            stream,
            updated_at=TIME,
            feed_id=ID,
            sale_date=DateType(),
            price_total=AMOUNT,
            cost_total=AMOUNT,
        ),
        get_latest_versions,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales_df = (
            conform(batch_df, KEY)
            .withColumn("sale_date", F.col("sold_at").cast("date"))
            .dropna(subset="sale_date")
        )
        with WorkFolder(stream.spark, "arrived", stream.folder) as staging:
            incoming_df = staging.save(get_latest_versions(sales_df), "versions")
            state_df = state.before(batch_id, incoming_df)
            deltas = _compute_signed_deltas(
                get_latest_versions(state_df.unionByName(incoming_df)), 1
            ).unionByName(_compute_signed_deltas(get_latest_versions(state_df), -1))
            run_concurrently(
                stream.spark,
                partial(
                    add_to_totals,
                    totals,
                    batch_id,
                    deltas,
                    ["account_id", "sale_date"],
                    "line_count",
                ),
                partial(state.update, batch_id, incoming_df),
            )

    return stream.start(process_batch)


def _compute_signed_deltas(versions: DataFrame, sign: int) -> DataFrame:
    return versions.selectExpr(
        "account_id",
        "sale_date",
        f"{sign} AS line_count",
        f"{sign} * coalesce(price_total, 0) AS revenue",
        f"{sign} * coalesce(cost_total, 0) AS cost",
    )

"""Pre-sync checks: source volume level and sync mode selection for each scope."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsync.functions.resync_state import last_resync_text
from martsync.functions.times import timestamp_literal
from martsync.operators.sync_modes import decide_modes, is_due, record_refreshes
from martsync.operators.volume import count_rows, volume_profile
from martsync.queries import definitions as sql
from martsync.queries.dataset import LOAD_TIME, Dataset, ScratchDataset
from martsync.reports.freshness import count_edits_since_refresh, compute_refresh_ages


def count_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source lines before any join or validation."""
    return count_rows(Dataset(spark, data_dir)["source_lines"])


COUNT_SOURCE_ROWS_SQL = "SELECT count(*) AS total_count FROM source_lines"


def profile_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source row count, its warning level and the check timestamp."""
    source_df = Dataset(spark, data_dir)["source_lines"]
    return volume_profile(source_df).withColumn(
        "checked_at", timestamp_literal(LOAD_TIME)
    )


PROFILE_VOLUME_SQL = f"""
SELECT count(*) AS total_count,
    CASE WHEN total_count > 10000000 THEN 'CRITICAL' WHEN total_count > 5000000 THEN 'WARNING'
        ELSE 'NORMAL' END AS warning_level,
    {sql.LOADED_AT} AS checked_at
FROM source_lines"""


def choose_sync_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scope's next sync mode (full refresh or incremental) and the reason for it."""
    return decide_modes(Dataset(spark, data_dir)["sync_control"]).select(
        "sync_scope", "last_resync", "state_valid", "days_since", "sync_mode", "reason"
    )


CHOOSE_SYNC_MODE_SQL = f"""
SELECT sync_scope, last_resync, state_valid, days_since, sync_mode, reason FROM {sql.SYNC_MODES}"""


def parse_resync_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each scope's last full refresh time from its JSON state and count source lines updated since."""
    dataset = Dataset(spark, data_dir)
    return count_edits_since_refresh(dataset["source_lines"], dataset["sync_control"])


_IN_SCOPE = "sync_scope IN ('*', coalesce(account_id, ''))"
PARSE_RESYNC_STATE_SQL = f"""
SELECT sync_scope, last_resync, state_valid,
    (SELECT count(*) FROM source_lines WHERE {_IN_SCOPE} AND updated_at > last_resync) AS edited_rows
FROM {sql.SYNC_MODES}"""


def days_since_resync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the whole days since each scope's last full refresh and the rows the next one will replace."""
    dataset = Dataset(spark, data_dir)
    return compute_refresh_ages(dataset["mart_lines"], dataset["sync_control"])


DAYS_SINCE_RESYNC_SQL = f"""
SELECT sync_scope, days_since, days_since >= 30 AS stale,
    (SELECT count(*) FROM mart_lines WHERE {_IN_SCOPE}) AS stored_rows
FROM {sql.SYNC_MODES}"""


def record_resync_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record all due full refreshes and return the updated control table."""
    with ScratchDataset(spark, data_dir) as scratch:
        sync_modes_df = decide_modes(scratch["sync_control"])
        control_table = scratch.empty_control()
        control_table.replace(record_refreshes(sync_modes_df, is_due()))
        return (
            sync_modes_df.select("sync_scope", is_due().alias("refreshed"))
            .join(control_table.pinned(), "sync_scope")
            .withColumn("last_resync_date", last_resync_text(F.col("state_json")))
            .select("sync_scope", "refreshed", "last_resync_date", "state_json")
        )

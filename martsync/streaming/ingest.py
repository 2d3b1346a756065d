"""Streaming ingestion of text extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from martsync.concurrency import run_concurrently
from martsync.operators.conform import BAD_COLUMNS, Conformer, with_load_time
from martsync.schema import TEXT
from martsync.sources.catalog import BatchTable
from martsync.sources.monthly_table import MonthlyTable
from martsync.streaming.inbox import Stream
from martsync.workspace import WorkFolder


def get_quarantine_table(stream: Stream) -> BatchTable:
    """Return the table of rejected rows, with their raw text and ``bad_columns``."""
    return stream.batch_table(
        "quarantine", StructType([*stream.inbox.schema, StructField(BAD_COLUMNS, TEXT)])
    )


def start_ingest(stream: Stream, landing: MonthlyTable) -> StreamingQuery:
    """Append each incoming row exactly once: typed to ``landing`` if valid, otherwise raw to the quarantine."""
    quarantine = get_quarantine_table(stream)
    quarantine.ensure()
    landing.ensure()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_token = stream.batch_token(batch_id)
        with WorkFolder(stream.spark, "parsed", stream.folder) as staging:
            # CSV is slow to parse, so the two outputs share one Parquet copy of the batch.
            raw_df = staging.save(batch_df, "batch")
            conformer = Conformer(raw_df, landing.spec)

            def write_valid_rows() -> None:
                with landing.writing():
                    if landing.marks().get(stream.name) != batch_token:
                        valid_df = with_load_time(
                            conformer.accepted(raw_df), F.localtimestamp(), landing.spec
                        )
                        landing.write(valid_df, marks={stream.name: batch_token})

            run_concurrently(
                stream.spark,
                write_valid_rows,
                lambda: quarantine.add(batch_id, conformer.rejected(raw_df)),
            )

    return stream.start(process_batch)


def summarize_ingest(accepted_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Return each account's accepted and rejected row counts and its latest accepted sale time."""
    combined_df = accepted_df.select("account_id", "sold_at").unionByName(
        rejected_df.select("account_id").fillna(""), allowMissingColumns=True
    )
    return combined_df.groupBy("account_id").agg(
        F.count("sold_at").alias("accepted_rows"),
        F.count_if(F.isnull("sold_at")).alias("rejected_rows"),
        F.max("sold_at").alias("last_sold_at"),
    )

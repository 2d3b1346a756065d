"""Landing zone for incoming files and the streaming query that consumes them."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from martsync.filesystem import FileSystem
from martsync.sources.catalog import BatchTable, ExternalTable, OverwriteTable
from martsync.sources.files import PARQUET, READ_OPTIONS, write_dataset
from martsync.workspace import WorkFolder

# By default, Spark's file source ignores files more than a week older than the newest file.
MAX_FILE_AGE = "36500d"

_OWNER_PROPERTY = "martsync.query"


class ForeignTableError(ValueError):
    """A stream's tables were written under a different checkpoint, so their batch IDs are not comparable."""


@dataclass(frozen=True)
class Inbox:
    """A folder of Parquet or CSV files with a declared schema.

    A feed's polls should be delivered in order and never split across deliveries; see
    ``VersionLog`` for what happens otherwise. One delivery may contain multiple polls.
    """

    spark: SparkSession
    path: str
    schema: StructType
    file_format: str = PARQUET

    def deliver(self, df: DataFrame) -> None:
        """Stage ``df``, then move it into place in one step so no micro-batch reads a partial delivery."""
        with WorkFolder(self.spark, "_incoming", self.path) as staging_folder:
            name = f"delivery-{uuid.uuid4().hex}.{self.file_format}"
            write_dataset(df.to(self.schema), staging_folder / name)
            FileSystem(self.spark, self.path).move(
                staging_folder / name, f"{self.path}/{name}"
            )

    def read_stream(self) -> DataFrame:
        """Return a stream that reads all new files in each micro-batch, since a file limit would split polls."""
        FileSystem(self.spark, self.path).make_folder(self.path)
        return self.spark.readStream.load(
            self.path,
            self.file_format,
            self.schema,
            recursiveFileLookup=True,
            maxFileAge=MAX_FILE_AGE,
            **READ_OPTIONS[self.file_format],
        )


@dataclass(frozen=True)
class Stream:
    """Configuration that identifies a streaming job. Restart with the same values to resume the job.

    Attributes:
        name: Query name, also used as the prefix for its catalog tables.
        folder: Shared storage location for the checkpoint and catalog tables.
        trigger: Arguments for ``DataStreamWriter.trigger``. By default the job processes all
            available data and stops; ``{"processingTime": "1 minute"}`` keeps it running.
        set_aside_late: Quarantine versions that arrive too late to be applied in order in the
            ``<name>_late`` table and continue processing. By default they fail the job.
    """

    inbox: Inbox
    name: str
    folder: str
    trigger: Mapping[str, Any] = field(default_factory=lambda: {"availableNow": True})
    set_aside_late: bool = False
    _tables: dict[str, ExternalTable] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @property
    def spark(self) -> SparkSession:
        return self.inbox.spark

    def batch_table(self, role: str, schema: StructType) -> BatchTable:
        return self._table(BatchTable, role, schema)

    def whole_table(self, role: str, schema: StructType) -> OverwriteTable:
        return self._table(OverwriteTable, role, schema)

    def batch_token(self, batch_id: int) -> str:
        """Names the micro-batch being handled. Unlike its id, this is not reused under a new checkpoint."""
        return f"{self._query_id()}#{batch_id}"

    def start(self, process_batch: Callable[[DataFrame, int], None]) -> StreamingQuery:
        """Start or resume the query. It fails before writing if its tables belong to another checkpoint."""

        def process_batch_with_ownership_check(
            batch_df: DataFrame, batch_id: int
        ) -> None:
            self._claim_tables(batch_id)
            process_batch(batch_df, batch_id)

        return (
            self.inbox.read_stream()
            .writeStream.queryName(self.name)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**self.trigger)
            .foreachBatch(process_batch_with_ownership_check)
            .start()
        )

    def _table[Table: (BatchTable, OverwriteTable)](
        self, table_cls: type[Table], role: str, schema: StructType
    ) -> Table:
        self._tables[role] = table = table_cls(
            self.spark, f"{self.name}_{role}", f"{self.folder}/{role}", schema
        )
        return table

    def _query_id(self) -> str:
        return (
            self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            or self.folder
        )

    def _claim_tables(self, batch_id: int) -> None:
        owners = {
            table: table.properties().get(_OWNER_PROPERTY)
            for table in list(self._tables.values())
            if table.exists()
        }
        tables_to_claim = [
            table for table, owner in owners.items() if owner != self._query_id()
        ]
        for table in tables_to_claim:
            if owners[table] or batch_id == 0 and not table.read().isEmpty():
                raise ForeignTableError(
                    f"{table.name} was filled under another checkpoint than {self.folder}/checkpoint. "
                    "Resume from that one, or give the stream a new name."
                )
        for table in tables_to_claim:
            table.set_property(_OWNER_PROPERTY, self._query_id())


def find_obsolete_state_folders(
    spark: SparkSession, stream_name: str, folder: str
) -> list[str]:
    """Return the table folders no longer needed to run the stream or replay its last batch."""
    obsolete_folders = []
    for role in FileSystem(spark, folder).names(folder):
        if spark.catalog.tableExists(table_name := f"{stream_name}_{role}"):
            table_df = spark.table(table_name)
            table_cls = (
                BatchTable if BatchTable.BATCH in table_df.columns else OverwriteTable
            )
            obsolete_folders += table_cls(
                spark,
                table_name,
                f"{folder}/{role}",
                table_df.drop(BatchTable.BATCH).schema,
            ).superseded_folders()
    return obsolete_folders

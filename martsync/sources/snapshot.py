"""Sync sources and their per-run snapshots."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from martsync.functions.keys import line_key
from martsync.operators.enrich import JoinType, enrich
from martsync.operators.keys import select_keys
from martsync.schema import SALES, TableSpec
from martsync.sources.files import Staged, stage_dataset
from martsync.workspace import WorkFolder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Source:
    """The input data for a job.

    Attributes:
        lines: The fact rows, typed or as raw strings.
        accounts: The account dimension table; ``None`` if ``lines`` already has every target column.
        live: Whether the tables can change while a job runs, as in an operational database. A
            live source is always staged, so that every step of a run sees the same rows.
        count_lines: Returns the fact table's row count, if the source can count without transferring the rows.
    """

    lines: DataFrame
    accounts: DataFrame | None = None
    live: bool = False
    count_lines: Callable[[], int] | None = None

    def joined(self, join_type: JoinType) -> DataFrame:
        return (
            self.lines
            if self.accounts is None
            else enrich(self.lines, self.accounts, join_type)
        )


class Snapshot(Staged):
    """A run's staged copy of the joined source, with values and types unchanged."""

    def save_keys(self, spec: TableSpec = SALES) -> Staged:
        """Write the key manifest, one ``line_key`` per row, next to the snapshot and in the same format."""
        stem, _, file_format = self.path.rpartition(".")
        return stage_dataset(
            select_keys(self.rows, spec).select(line_key(spec.key)),
            f"{stem}_keys",
            file_format,
        )


def take_snapshot(source: Source, join_type: JoinType, folder: WorkFolder) -> Snapshot:
    """Read and join the source once and stage it in ``folder`` as Parquet, falling back to CSV."""
    if source.live and source.accounts is not None:
        # Database sources have no size statistics, so without staging the join would shuffle every fact row.
        source = replace(source, accounts=folder.save(source.accounts, "accounts"))
    staged = stage_dataset(source.joined(join_type), folder / "snapshot")
    logger.info("Staged the source in %s", staged.path)
    return Snapshot(staged.path, staged.rows)

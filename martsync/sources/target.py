"""Storage-independent interface for target tables."""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from martsync.schema import TableSpec
from martsync.sources.lock import LockTiming, WriterLock


class Target(ABC):
    """A single-writer table described by a ``TableSpec``."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        spec: TableSpec,
        lock_view: str,
        lock_timing: LockTiming,
    ) -> None:
        self.spark = spark
        self.name = name
        self.spec = spec
        self.lock_view = lock_view
        self._lock_timing = lock_timing
        self._thread = threading.local()

    @contextmanager
    def writing(self) -> Iterator[WriterLock]:
        """Acquire the writer lock, create the table if needed and recover from any interrupted run.

        A job holds the lock from its first read to its last write. It is reentrant within a thread.
        """
        held_lock = getattr(self._thread, "lock", None)
        if held_lock is not None:
            yield held_lock
            return
        with WriterLock(self.spark, self.lock_view, self._lock_timing) as lock:
            self._thread.lock = lock
            try:
                self._prepare()
                yield lock
            finally:
                self._thread.lock = None

    def ensure(self) -> None:
        """Create the table if it is missing, and recover from any interrupted run."""
        with self.writing():
            pass

    def count(self) -> int:
        return self.read().count()

    def has_declared_ids(self) -> bool:
        """Return whether the stored id columns have the types, signed or unsigned, that ``spec`` declares."""
        schema = self.layout()
        return all(
            schema[name].dataType == self.spec.content[name].dataType
            for name in self.spec.ids
        )

    def require_declared_ids(self) -> None:
        if not self.has_declared_ids():
            raise ValueError(
                f"The ids of {self.name} have another range; widen them, or declare the stored range"
            )

    @abstractmethod
    def layout(self) -> StructType:
        """Return the schema of the existing table, as stored."""

    @abstractmethod
    def _prepare(self) -> None:
        """Create or recover the table. Called each time the lock is acquired."""

    @abstractmethod
    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read the table, including its month column, optionally filtered to ``months``."""

    @abstractmethod
    def write(
        self, df: DataFrame, replacing: Collection[int] = (), *, gathered: bool = False
    ) -> None:
        """Clear the months in ``replacing`` and append ``df`` in one all-or-nothing commit.

        ``df`` may be derived from this table. Set ``gathered`` to skip a shuffle when each
        partition of ``df`` is already known to contain only a few months.
        """

    @abstractmethod
    def replace_keys(
        self, keys: DataFrame, months: Collection[int], df: DataFrame
    ) -> None:
        """Delete the rows matching the distinct ``keys`` and append ``df`` in one all-or-nothing commit.

        The rows to delete must be in ``months``, and between each key's ``target_first_month`` and
        ``target_last_month``. An optional ``target_rows`` column with each key's row count can save a scan.
        """

    @abstractmethod
    def replace_all(
        self, df: DataFrame, before_swap: Callable[[], None] = lambda: None
    ) -> None:
        """Overwrite the whole table with ``df``. The old rows stay readable until the overwrite succeeds.

        ``before_swap`` is called once the rows are written, and can raise to abort the swap.
        """

"""A distributed lock that allows one writer per target across all applications sharing a catalog."""

from __future__ import annotations

import logging
import threading
import time
import uuid
from dataclasses import dataclass
from typing import Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

_HOLDER = "martsync.holder"
_HEARTBEAT = "martsync.heartbeat"


@dataclass(frozen=True)
class LockTiming:
    """Lock timeouts and polling interval, in seconds.

    Attributes:
        wait: The timeout for acquiring the lock.
        abandon_after: How long a lock can go without a heartbeat before it is taken over.
        poll: The initial delay between acquisition attempts. It backs off as the wait grows.
    """

    wait: float = 6 * 3600
    abandon_after: float = 300
    poll: float = 0.25


class LockLostError(RuntimeError):
    """Another run has taken over the lock, so this run must not publish."""


class WriterLock:
    """A lock implemented as a catalog view, which only one concurrent writer can create.

    The holder periodically updates a heartbeat on the view. A waiting writer that sees no update
    for ``abandon_after`` seconds, measured by its own clock, drops the view, so a killed run does
    not block the target indefinitely.
    """

    def __init__(
        self, spark: SparkSession, view: str, timing: LockTiming = LockTiming()
    ) -> None:
        self._spark = spark
        self._view = view
        self._timing = timing
        self._holder = uuid.uuid4().hex
        self._released = threading.Event()
        self._heart = threading.Thread(target=self._beat, daemon=True)

    def __enter__(self) -> Self:
        started_at = last_changed_at = time.monotonic()
        last_state = None
        while not self._try_create():
            now, state = time.monotonic(), self._state()
            if state != last_state:
                last_state, last_changed_at = state, now
            elif now - last_changed_at > self._timing.abandon_after:
                self._drop_abandoned(state)
                last_state = None
                continue
            if now - started_at > self._timing.wait:
                raise TimeoutError(f"Another run still holds {self._view}")
            time.sleep(
                max(
                    self._timing.poll,
                    min(now - started_at, self._timing.abandon_after) / 30,
                )
            )
        self._heart.start()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._released.set()
        self._heart.join()
        if self._is_held():
            self._sql("DROP VIEW IF EXISTS {view}")

    def confirm(self) -> None:
        """Raise ``LockLostError`` unless this run still holds the lock. Call just before publishing."""
        if not self._is_held():
            raise LockLostError(f"Another run has taken over {self._view}")

    def _drop_abandoned(self, expected_state: dict[str, str]) -> None:
        """Drop an abandoned lock if its state still matches ``expected_state``.

        A second lock serializes takeovers. Without it, a slow writer could drop the lock that a
        faster one has just acquired.
        """
        with WriterLock(self._spark, f"{self._view}_takeover", self._timing):
            if expected_state and self._state() == expected_state:
                logger.warning("Taking over the abandoned lock %s", self._view)
                self._sql("DROP VIEW IF EXISTS {view}")

    def _is_held(self) -> bool:
        return self._state().get(_HOLDER) == self._holder

    def _try_create(self) -> bool:
        try:
            self._sql(
                f"CREATE VIEW {{view}} TBLPROPERTIES ('{_HOLDER}' = '{self._holder}') AS SELECT true AS locked"
            )
        except AnalysisException as error:
            # Match on the message, because Spark and the metastore raise different exceptions.
            if "already exists" not in str(error):
                raise
            return False
        return True

    def _state(self) -> dict[str, str]:
        """Return the view's properties, or ``{}`` if it has been dropped, which can happen at any time."""
        if not self._spark.catalog.tableExists(self._view):
            return {}
        try:
            return dict(self._sql("SHOW TBLPROPERTIES {view}").collect())
        except AnalysisException as error:
            if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
                raise
            return {}

    def _beat(self) -> None:
        while not self._released.wait(self._timing.abandon_after / 10):
            try:
                if not self._is_held():
                    return
                self._sql(
                    f"ALTER VIEW {{view}} SET TBLPROPERTIES ('{_HEARTBEAT}' = '{time.time()}')"
                )
            except Exception:
                logger.exception("Could not renew %s; trying again shortly", self._view)

    def _sql(self, statement: str) -> DataFrame:
        return self._spark.sql(
            statement.replace("{view}", "IDENTIFIER(:view)"), {"view": self._view}
        )

"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


class ActionPool(ThreadPoolExecutor):
    """Thread pool whose Spark jobs inherit the caller's job group and are cancelled with it."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(MAX_CONCURRENT_ACTIONS)
        self._spark = spark

    def submit(
        self, action: Callable[..., Any], /, *args: Any, **kwargs: Any
    ) -> Future:
        # Wrap each action separately so that threads never share a copy of the caller's local properties.
        return super().submit(
            inheritable_thread_target(self._spark)(action), *args, **kwargs
        )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run ``actions`` concurrently and return their results in order.

    All actions finish before the first exception is raised, so the caller can safely clean up.
    """
    with ActionPool(spark) as pool:
        futures = [pool.submit(action) for action in actions]
    return [future.result() for future in futures]

"""Look up queries and their reference SQL by name."""

from __future__ import annotations

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martsync.queries import (
    audits,
    control,
    conversions,
    databases,
    estimates,
    keys,
    previews,
    repairs,
    staging,
    streams,
    syncs,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    syncs,
    repairs,
    control,
    staging,
    databases,
    conversions,
    keys,
    previews,
    audits,
    streams,
    estimates,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_reference_sql(query: Query) -> str | None:
    """Return the query's reference DuckDB SQL, or ``None`` if it has no SQL equivalent."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)

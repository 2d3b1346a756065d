"""Composite key strings and row fingerprints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from martsync.schema import SALES

LINE_KEY = "line_key"
FINGERPRINT_COLUMNS = ["fingerprint_high", "fingerprint_low"]


def line_key(key_columns: Sequence[Column | str] = SALES.key) -> Column:
    """Concatenate the key columns with ``_``, the format used in key files. The columns must not be null."""
    return F.concat_ws("_", *key_columns).alias(LINE_KEY)


def fingerprint(columns: Sequence[str]) -> dict[str, Column]:
    """Return a 128-bit hash of ``columns`` as the two ``FINGERPRINT_COLUMNS``, for use with ``withColumns``.

    Comparing rows by fingerprint shuffles 16 bytes instead of the full row. Spark's hash skips
    nulls, so the position of each null is hashed as well.
    """
    hash_inputs = ", ".join(
        f"`{name}`, if(`{name}` IS NULL, {position}, NULL)"
        for position, name in enumerate(columns)
    )
    return {
        name: F.expr(f"xxhash64({seed}, {hash_inputs})")
        for seed, name in enumerate(FINGERPRINT_COLUMNS)
    }

"""Add account details to sales lines."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsync.operators.conform import accepted_rows
from martsync.operators.skew import lookup_join
from martsync.schema import ACCOUNT_DETAILS, SALES

JoinType = Literal["inner", "left"]


def enrich(lines: DataFrame, accounts: DataFrame, join_type: JoinType) -> DataFrame:
    """Join lines to the account directory, with the columns in the target's order.

    An ``inner`` join drops lines with no matching account; a ``left`` join keeps them with
    null details. An account listed twice duplicates its lines.
    """
    if join_type not in ("inner", "left"):
        raise ValueError(f"The account join is 'inner' or 'left', not {join_type!r}")
    joined = lookup_join(
        lines,
        accounts.select("account_id", *ACCOUNT_DETAILS),
        ["account_id"],
        join_type,
    )
    columns = joined.columns
    target_columns = [name for name in SALES.content.names if name in columns]
    return joined.selectExpr(
        *target_columns,
        *(f"`{name}`" for name in columns if name not in target_columns),
    )


def get_unambiguous_accounts(accounts: DataFrame) -> DataFrame:
    """Return one conformed row per account whose valid directory entries all have the same details."""
    details = F.struct(*ACCOUNT_DETAILS)
    return (
        accepted_rows(accounts.filter(F.col("account_id").isNotNull()))
        .groupBy("account_id")
        .agg(F.min(details).alias("lowest"), F.max(details).alias("highest"))
        .filter(F.col("lowest") == F.col("highest"))
        .select("account_id", "lowest.*")
    )

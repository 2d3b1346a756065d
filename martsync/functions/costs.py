"""Cost arithmetic: sums and tolerances for change detection, and exact monetary amounts."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

COST_COLUMNS = ("unit_cost", "cost_total")
MONEY_TYPE = "decimal(38,4)"


def sum_measures(columns: Sequence[str]) -> Column:
    """Sum ``columns`` as doubles, treating null and NaN as 0. The result is never null or NaN."""
    sum_sql = " + ".join(
        f"coalesce(nanvl(cast(`{col_name}` AS double), 0d), 0d)" for col_name in columns
    )
    return F.expr(f"nanvl({sum_sql}, 0d)")


def line_cost() -> Column:
    """Return unit cost plus total cost, the value the cost upsert uses to detect changes."""
    return sum_measures(COST_COLUMNS)


def is_infinite(col_name: str) -> Column:
    return F.expr(f"abs(cast(`{col_name}` AS double)) = double('Infinity')")


def to_money(col_name: str) -> Column:
    """Cast an amount to a decimal with four places so that sums are exact.

    Null and non-finite amounts become 0. The result is null only on overflow (a magnitude of 1e34 or more).
    """
    is_null_or_non_finite = (
        F.isnull(col_name) | F.isnan(col_name) | is_infinite(col_name)
    )
    return F.when(is_null_or_non_finite, F.lit(0).cast(MONEY_TYPE)).otherwise(
        F.col(col_name).try_cast(MONEY_TYPE)
    )


def sum_money(amount: Column, condition: Column | None = None) -> Column:
    """Aggregate ``to_money`` amounts into an exact sum, optionally limited to rows matching ``condition``.

    The result is 0 if there are no rows, and null if an amount or the sum overflows.
    """
    value = (
        amount
        if condition is None
        else F.when(condition, amount).otherwise(F.lit(0).cast(MONEY_TYPE))
    )
    total = F.when(F.count("*") == 0, F.lit(0).cast(MONEY_TYPE)).when(
        F.count(value) == F.count("*"), F.try_sum(value)
    )
    return total.cast(MONEY_TYPE)


class Range(NamedTuple):
    """The minimum and maximum of a group of values."""

    low: Column
    high: Column


@dataclass(frozen=True)
class Tolerance:
    """The maximum difference at which a new value and a stored value are considered equal.

    The threshold is ``absolute + relative * |stored|``, inclusive. An infinite value matches only itself.
    """

    absolute: float = 0.01
    relative: float = 1e-9

    def __post_init__(self) -> None:
        if not (self.absolute >= 0 and 0 <= self.relative < 1):
            raise ValueError("A tolerance needs absolute >= 0 and 0 <= relative < 1")

    def exceeded(self, new: Column, stored: Column) -> Column:
        return self._is_beyond(F.abs(new - stored), stored)

    def exceeded_by_any(self, new: Range, stored: Range) -> Column:
        """Return whether any new value differs from any stored value by more than the tolerance.

        The difference grows faster than the threshold, so only opposite extremes need comparing. This
        avoids a cross join of a trillion pairs for a key with a million rows on each side.
        """
        return self._is_beyond(new.high - stored.low, stored.low) | self._is_beyond(
            stored.high - new.low, stored.high
        )

    def _is_beyond(self, difference: Column, stored: Column) -> Column:
        """Compare to a threshold kept finite so infinite differences exceed it. NaN (equal infinities) counts as 0."""
        magnitude = F.least(F.abs(stored), F.lit(sys.float_info.max))
        return (
            F.nanvl(difference, F.lit(0.0)) > magnitude * self.relative + self.absolute
        )


def max_abs_difference(new: Range, stored: Range) -> Column:
    """Return the maximum absolute difference between values of two groups. Equal infinities differ by 0."""
    zero = F.lit(0.0)
    return F.greatest(
        F.nanvl(new.high - stored.low, zero), F.nanvl(stored.high - new.low, zero)
    )

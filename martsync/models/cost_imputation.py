"""Impute missing unit costs on sales lines, which would otherwise be loaded as 0."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martsync.concurrency import run_concurrently
from martsync.functions.times import timestamp_literal
from martsync.operators.skew import lookup_join
from martsync.workspace import materialize

# Item lookup keys, most reliable first. An item whose code changed can still be matched by title.
ITEM_COLUMNS = ("item_code", "item_title")

# An item's last known cost is considered valid for sales within this many days of it.
COST_VALIDITY_DAYS = 60

# Ridge penalty on the trend, in squared days; prevents a few closely spaced dates from producing a steep slope.
TREND_PENALTY = 365.0**2


def _days_after(cutoff: datetime) -> Column:
    return F.coalesce(
        F.datediff(F.col("sold_at").cast("date"), F.lit(cutoff.date())), F.lit(0)
    )


def _safe_log(col_name: str) -> Column:
    """Return the natural log of a column, or null if the value is not positive."""
    return F.log(F.col(col_name).cast("double"))


@dataclass(frozen=True)
class CostModel:
    """Predicts a line's unit cost from the first available estimate:

    1. the item's last known cost, if within ``COST_VALIDITY_DAYS`` of the sale;
    2. the item's average cost, adjusted by the trend shared across all items;
    3. the line's price times the median cost-to-price ratio;
    4. the median cost.

    Attributes:
        items: The mean and latest sale day and log cost, per item code and per title.
        trend: The change in log cost per day.
    """

    cutoff: datetime
    items: DataFrame
    trend: float
    typical_log_ratio: float | None
    typical_log_cost: float | None

    @classmethod
    def fit(cls, lines: DataFrame, cutoff: datetime) -> CostModel:
        """Fit the model on lines sold before ``cutoff`` that have a positive unit cost."""
        train_df = lines.filter(
            (F.col("sold_at") < timestamp_literal(cutoff)) & (F.col("unit_cost") > 0)
        )
        train_df = train_df.withColumns(
            {"cost": _safe_log("unit_cost"), "day": _days_after(cutoff)}
        )
        item_stats = (
            train_df.unpivot(["cost", "day"], list(ITEM_COLUMNS), "known_by", "item")
            .filter("item != ''")
            .groupBy("known_by", "item")
            .agg(
                F.avg("cost").alias("mean_cost"),
                F.avg("day").alias("mean_day"),
                # Log costs span less than 100, so this orders by day and breaks ties by cost.
                F.max_by("cost", F.expr("day * 100 + cost")).alias("last_cost"),
                F.max("day").alias("last_day"),
                F.regr_sxy("cost", "day").alias("covariation"),
                F.regr_sxx("cost", "day").alias("variation"),
            )
        )
        medians_df = train_df.agg(
            F.percentile_approx(F.col("cost") - _safe_log("unit_price"), 0.5),
            F.percentile_approx("cost", 0.5),
        )
        saved_stats, medians = run_concurrently(
            lines.sparkSession,
            partial(materialize, item_stats, "item_costs"),
            medians_df.first,
        )

        # Pool the within-item slopes so that changes in product mix do not bias the trend.
        stats_by_code = saved_stats.filter(F.col("known_by") == ITEM_COLUMNS[0])
        (trend,) = stats_by_code.agg(
            F.sum("covariation") / (F.sum("variation") + TREND_PENALTY)
        ).first()
        return cls(cutoff, saved_stats, trend or 0.0, *medians)

    def predict(self, lines: DataFrame, max_trend_days: int = 3650) -> DataFrame:
        """Add a non-null ``predicted_cost`` column, without using a line's own costs.

        The trend is extrapolated at most ``max_trend_days`` in either direction from an item's mean
        date, so that a mistyped year does not produce an extreme cost.
        """
        day = _days_after(self.cutoff)
        estimates, joined = [], lines
        for join_key in ITEM_COLUMNS:
            stats_struct = F.struct(
                "mean_cost", "mean_day", "last_cost", "last_day"
            ).alias(f"by_{join_key}")
            lookup_df = self.items.filter(F.col("known_by") == join_key).select(
                F.col("item").alias(join_key), stats_struct
            )
            joined = lookup_join(joined, lookup_df, [join_key], "left")
            stats = F.col(f"by_{join_key}")
            estimates.append(
                F.when(
                    F.abs(day - stats.last_day) <= COST_VALIDITY_DAYS, stats.last_cost
                )
            )
            day_offset = F.least(
                F.greatest(day - stats.mean_day, F.lit(-max_trend_days)),
                F.lit(max_trend_days),
            )
            estimates.append(stats.mean_cost + day_offset * self.trend)
        estimates += [
            _safe_log("unit_price") + self.typical_log_ratio,
            F.lit(self.typical_log_cost),
        ]
        cost = F.coalesce(F.exp(F.coalesce(*estimates)), F.lit(0.0))
        return joined.select(*lines.columns, cost.alias("predicted_cost"))

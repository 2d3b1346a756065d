"""Forecast the source's daily line volume for capacity planning."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martsync.functions.times import timestamp_literal

DAYS_PER_WEEK = 7

# Half-life of the exponential decay applied to the training weights.
HALF_LIFE_DAYS = 120

# The level is the median over this many trailing days, which is robust to holiday spikes.
LEVEL_DAYS = 56


def compute_daily_volume(lines: DataFrame, first_day: date, num_days: int) -> DataFrame:
    """Count ``actual_rows`` per ``day``, the offset from ``first_day``. Days without sales get 0."""
    start = datetime.combine(first_day, time())
    sold_at = F.col("sold_at")
    in_period = (sold_at >= timestamp_literal(start)) & (
        sold_at < timestamp_literal(start + timedelta(num_days))
    )
    sales = lines.filter(in_period).select(
        F.datediff(sold_at, F.lit(first_day)).alias("day"), sold_at
    )
    calendar = lines.sparkSession.range(num_days, numPartitions=1).selectExpr(
        "int(id) AS day"
    )
    return (
        sales.unionByName(calendar, allowMissingColumns=True)
        .groupBy("day")
        .agg(F.count("sold_at").alias("actual_rows"))
    )


def forecast_volume(
    lines: DataFrame, first_day: date, last_day: date, horizon: int = 28
) -> DataFrame:
    """Train on ``first_day`` through ``last_day`` and forecast the next ``horizon`` days.

    Spark aggregates the lines to one count per day; only those counts are collected for the fit.
    """
    daily_counts = compute_daily_volume(
        lines, first_day, (last_day - first_day).days + 1
    ).collect()
    predictions = _extrapolate(
        np.array([row_count for _, row_count in sorted(daily_counts)], dtype=float),
        horizon,
    )
    start = last_day + timedelta(days=1)
    return compute_daily_volume(lines, start, horizon).select(
        F.date_add(F.lit(start), "day").alias("sale_date"),
        "actual_rows",
        F.get(F.lit(predictions.tolist()), "day").alias("predicted_rows"),
    )


def _extrapolate(history: np.ndarray, horizon: int) -> np.ndarray:
    """Project the recent level along the long-term trend, with multiplicative day-of-week seasonality."""
    if len(history) < DAYS_PER_WEEK:
        raise ValueError("A forecast needs at least a week of history")
    if not history.any():
        return np.zeros(horizon)
    days = np.arange(len(history))
    weekday = days % DAYS_PER_WEEK
    weekday_means = np.bincount(weekday, history) / np.bincount(weekday)
    seasonal_factors = weekday_means / weekday_means.mean()

    weights = 0.5 ** ((days[-1] - days) / HALF_LIFE_DAYS)
    slope = np.polyfit(days, history - weekday_means[weekday], 1, w=np.sqrt(weights))[0]
    recent_days = days[seasonal_factors[weekday] > 0][-LEVEL_DAYS:]
    intercept = np.median(
        history[recent_days] / seasonal_factors[weekday[recent_days]]
        - slope * recent_days
    )

    future_days = np.arange(len(history), len(history) + horizon)
    return np.maximum(
        (intercept + slope * future_days)
        * seasonal_factors[future_days % DAYS_PER_WEEK],
        0,
    )

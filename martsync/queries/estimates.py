"""Approximate reports and predictions. Their tests check error bounds and holdout accuracy."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martsync.functions.times import timestamp_literal
from martsync.models.cost_imputation import CostModel
from martsync.models.restatement_risk import estimate_restatement_risk
from martsync.models.volume_forecast import forecast_volume
from martsync.queries.dataset import Dataset
from martsync.reports import estimates
from martsync.schema import KEY

# Models are trained on sales between these two dates and evaluated on later sales.
HISTORY_START = date(2024, 1, 1)
HOLDOUT_START = datetime(2025, 3, 1)


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source column for nulls, likely default values and cardinality."""
    return estimates.profile_columns(Dataset(spark, data_dir)["source_lines"])


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of source keys, target keys and keys not yet loaded for each month."""
    dataset = Dataset(spark, data_dir)
    return estimates.estimate_key_overlap(
        dataset["source_lines"], dataset["mart_lines"]
    )


def cost_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the pending cost changes for each account."""
    dataset = Dataset(spark, data_dir)
    return estimates.estimate_cost_change_quantiles(
        dataset["source_lines"], dataset["mart_lines"]
    )


def sampled_change_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of stale costs in the target from a 10% sample of keys."""
    dataset = Dataset(spark, data_dir)
    return estimates.estimate_change_rate(
        dataset["source_lines"], dataset["mart_lines"]
    )


def impute_missing_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing unit costs, also scoring the holdout lines so that error can be measured."""
    source_df = Dataset(spark, data_dir)["source_lines"]
    scoring_df = source_df.filter(
        F.isnull("unit_cost") | (F.col("sold_at") >= timestamp_literal(HOLDOUT_START))
    )
    predictions_df = CostModel.fit(source_df, HOLDOUT_START).predict(scoring_df)
    return predictions_df.select(*KEY, "unit_price", "unit_cost", "predicted_cost")


def predict_cost_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted cost restatement risk and the actual outcome for each target key."""
    dataset = Dataset(spark, data_dir)
    return estimate_restatement_risk(dataset["source_lines"], dataset["mart_lines"])


def forecast_source_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily source row counts for a four-week holdout period."""
    train_end_date = HOLDOUT_START.date() - timedelta(days=1)
    return forecast_volume(
        Dataset(spark, data_dir)["source_lines"], HISTORY_START, train_end_date
    )

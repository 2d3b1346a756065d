"""Tests that approximate reports stay within their error bounds and models outperform simple baselines."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from martsync.models.cost_imputation import CostModel
from martsync.models.restatement_risk import estimate_restatement_risk
from martsync.models.volume_forecast import forecast_volume
from martsync.queries import definitions as sql
from martsync.queries import estimates
from martsync.schema import SOURCE_LINES, TEXT, TIME
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    FEBRUARY,
    JANUARY,
    MARCH,
    to_multiset,
    create_df,
    line,
    run_sql,
    stored,
    values,
    write_tables,
)

LINES = sql.fill_null_keys("source_lines")
LABELS = f"SELECT {sql.KEY_COLUMNS}, bool_or({sql.exceeds_tolerance('x', 'y')}) AS changed FROM {sql.cost_pairs(LINES)} GROUP BY ALL"


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, samples, tmp_path_factory):
    if request.param == "sample":
        return str(samples / "sf0.1")
    return write_tables(
        tmp_path_factory.mktemp("data"),
        **(generate_edge_case_tables(2) if request.param == "awkward" else {}),
    )


def fetch_rows(query: str, data_dir: str) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in run_sql(query, data_dir).columns))
    )


def test_column_profile_matches_sql_within_tolerance(spark, data_dir):
    profile = {
        row.column_name: row
        for row in estimates.source_column_profile(spark, data_dir).collect()
    }
    assert sorted(profile) == sorted(SOURCE_LINES.names)
    for field in SOURCE_LINES:
        name = field.name
        default = {TEXT: "''", TIME: "NULL"}.get(field.dataType, "0")
        ((*exact_counts, distinct_count),) = fetch_rows(
            f"SELECT count(*), count(*) - count({name}), count(*) FILTER ({name} = {default}),"
            f" count(DISTINCT {name}) FROM source_lines",
            data_dir,
        )
        assert list(profile[name][1:4]) == exact_counts
        assert profile[name].distinct_values == pytest.approx(
            distinct_count, rel=0.05, abs=2
        )


def test_approx_key_overlap_is_within_error_bounds(spark, data_dir):
    exact = fetch_rows(
        f"""SELECT coalesce(month, 0), count(DISTINCT key) FILTER (listed), count(DISTINCT key) FILTER (NOT listed),
            count(DISTINCT key)
        FROM (SELECT {sql.LINE_KEY} AS key, {sql.MONTH} AS month, true AS listed FROM source_lines
            UNION ALL SELECT {sql.LINE_KEY}, {sql.MONTH}, false FROM mart_lines)
        WHERE month IS NOT NULL GROUP BY ROLLUP (month)""",
        data_dir,
    )
    estimated = {
        row.sale_month: row
        for row in estimates.approx_key_overlap(spark, data_dir).collect()
    }
    assert set(estimated) == {month for month, *_ in exact}
    for month, *counts in exact:
        row = estimated[month]
        assert list(row[1:4]) == pytest.approx(counts, rel=0.02, abs=2)
        assert row.unloaded_keys == max(row.union_keys - row.target_keys, 0)


def test_cost_change_quantiles_are_within_rank_error(spark, data_dir):
    changed_sql = sql.changed_keys(LINES)
    diffs_by_account = dict(
        fetch_rows(
            f"SELECT account_id, list(max_gap ORDER BY max_gap) FROM {changed_sql} GROUP BY 1",
            data_dir,
        )
    )
    rows = estimates.cost_change_quantiles(spark, data_dir).collect()
    assert {row.account_id: row.changed_keys for row in rows} == {
        account: len(diffs) for account, diffs in diffs_by_account.items()
    }
    for account, size, *estimated_quantiles in rows:
        assert estimated_quantiles == sorted(estimated_quantiles)
        for estimate, quantile in zip(estimated_quantiles, (0.5, 0.9, 0.99)):
            min_rank = max(math.floor((quantile - 0.01) * size), 1)
            max_rank = min(math.ceil((quantile + 0.01) * size), size)
            assert (
                diffs_by_account[account][min_rank - 1]
                <= estimate
                <= diffs_by_account[account][max_rank - 1]
            )


def test_sampled_change_rate_is_deterministic_and_within_error_bounds(spark, data_dir):
    ((key_count, exact_rate),) = fetch_rows(
        f"SELECT count(*), avg(changed::INT) FROM ({LABELS})", data_dir
    )
    sample_size, changed_count, rate = result = estimates.sampled_change_rate(
        spark, data_dir
    ).first()
    assert result == estimates.sampled_change_rate(spark, data_dir).first()
    assert abs(sample_size - key_count / 10) <= 1.5 * math.sqrt(key_count) + 1
    if sample_size:
        assert rate == changed_count / sample_size
        assert (
            abs(rate - exact_rate)
            <= 5 * math.sqrt(exact_rate * (1 - exact_rate) / sample_size)
            + 2 / sample_size
        )
    else:
        assert rate is None


def test_imputes_valid_costs_for_null_cost_and_holdout_rows(spark, data_dir):
    predicted = estimates.impute_missing_cost(spark, data_dir).toArrow()
    expected_sql = f"""SELECT {sql.KEY_COLUMNS}, unit_price, unit_cost FROM source_lines
        WHERE unit_cost IS NULL OR sold_at >= '2025-03-01'"""
    assert to_multiset(predicted.drop_columns("predicted_cost")) == to_multiset(
        run_sql(expected_sql, data_dir)
    )
    assert all(0 <= cost < math.inf for cost in predicted["predicted_cost"].to_pylist())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_cost_imputation_outperforms_fixed_ratio_baseline(spark, samples, scale):
    ((ratio,),) = fetch_rows(
        "SELECT median(unit_cost / unit_price) FROM source_lines"
        " WHERE sold_at < '2025-03-01' AND unit_cost > 0 AND unit_price > 0",
        samples / scale,
    )
    holdout_df = estimates.impute_missing_cost(spark, str(samples / scale)).where(
        "unit_cost > 0 AND unit_price > 0"
    )
    price, cost, predicted = np.array(
        values(holdout_df, "unit_price", "unit_cost", "predicted_cost"), dtype=float
    ).T
    assert (
        np.median(abs(predicted - cost) / cost)
        < np.median(abs(price * ratio - cost) / cost) / 2
    )


def test_cost_model_uses_fallbacks_and_ignores_holdout_costs(spark):
    lines = [
        line(1, sold_at=JANUARY, unit_cost=10, unit_price=20),
        line(2, sold_at=MARCH, unit_cost=999),
        line(3, sold_at=MARCH, item_code="recoded"),
        line(4, sold_at=MARCH, item_code="new", item_title="New", unit_price=100),
        line(5, sold_at=None, item_code=None, item_title=None, unit_price=-1),
    ]
    df = create_df(spark, lines, SOURCE_LINES)
    predicted = values(
        CostModel.fit(df, FEBRUARY).predict(df), "line_id", "predicted_cost"
    )
    assert [cost for _, cost in predicted] == pytest.approx([10, 10, 10, 50, 10])


def test_every_matched_key_has_label_and_risk_score(spark, data_dir):
    scored = estimates.predict_cost_restatement(spark, data_dir).toArrow()
    assert to_multiset(scored.drop_columns("risk")) == to_multiset(
        run_sql(LABELS, data_dir)
    )
    assert all(0 <= risk <= 1 for risk in scored["risk"].to_pylist())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_restatement_risk_meets_auc_threshold(spark, samples, scale):
    scored = (
        estimates.predict_cost_restatement(spark, str(samples / scale))
        .toArrow()
        .to_pandas()
    )
    n_changed = scored.changed.sum()
    n_unchanged = (~scored.changed).sum()
    roc_auc = (
        (scored.risk.rank()[scored.changed].sum() - n_changed * (n_changed + 1) / 2)
        / n_changed
        / n_unchanged
    )
    assert roc_auc >= 0.9


def test_restatement_risk_has_no_label_leakage_within_document(spark):
    rng = random.Random(3)
    keys = [(document_id, line_id) for document_id in range(40) for line_id in range(3)]
    costs = {key: rng.choice([90, 90, 95]) for key in keys}
    target_df = create_df(
        spark,
        [stored(line_id, document_id=document_id) for document_id, line_id in keys],
    )

    def score_documents(first_document_cost: int) -> dict[int, float]:
        lines = [
            line(n, document_id=d, cost_total=costs[d, n] if d else first_document_cost)
            for d, n in keys
        ]
        return dict(
            values(
                estimate_restatement_risk(
                    create_df(spark, lines, SOURCE_LINES), target_df
                ),
                "document_id",
                "risk",
            )
        )

    unchanged_scores = score_documents(90)
    restated_scores = score_documents(95)
    assert unchanged_scores[0] == restated_scores[0]
    assert unchanged_scores != restated_scores


def test_forecast_covers_four_weeks_and_outperforms_mean_baseline(spark, data_dir):
    volumes = dict(
        fetch_rows(
            "SELECT sold_at::DATE, count(*) FROM source_lines GROUP BY 1", data_dir
        )
    )
    forecast = sorted(estimates.forecast_source_volume(spark, data_dir).collect())
    days = [date(2025, 3, day) for day in range(1, 29)]
    assert [row[:2] for row in forecast] == [(day, volumes.get(day, 0)) for day in days]
    actual, predicted = np.array([row[1:] for row in forecast], dtype=float).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    if actual.sum() >= 5000:
        mean = np.mean(
            [volumes.get(date(2024, 1, 1) + timedelta(day), 0) for day in range(425)]
        )
        assert abs(predicted - actual).mean() < 0.8 * abs(mean - actual).mean()


def test_forecast_captures_weekly_seasonality_and_ignores_future_data(spark):
    monday = datetime(2024, 1, 1)
    history = [
        line(sold_at=monday + timedelta(day))
        for day in range(28)
        for _ in range(day % 7)
    ]
    future = [line(sold_at=monday + timedelta(28))] * 50
    forecast_df = forecast_volume(
        create_df(spark, history + future, SOURCE_LINES),
        monday.date(),
        date(2024, 1, 28),
        7,
    )
    assert [
        row_count for _, row_count in values(forecast_df, "sale_date", "predicted_rows")
    ] == pytest.approx(range(7))

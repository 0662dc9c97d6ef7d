"""Test forecasts against hand-calculated values and NumPy's least squares."""

import numpy as np
import pytest

from tallystar.models import time_series
from tallystar.operators import forecasting as fc
from tallystar.queries import forecasts, forecasts_sql
from tests.support import (
    connect_duckdb,
    month,
    collect_sorted_tuples,
    table,
    collect_tuples,
)


def series(spark, spacing=1, **values):
    rows = [
        (key, month(n * spacing), y)
        for key, ys in values.items()
        for n, y in enumerate(ys)
    ]
    return table(spark, "key string, month date, revenue decimal(22,2)", rows)


@pytest.mark.parametrize("spacing", [1, 3])
def test_forecasts_match_known_values_regardless_of_month_gaps(spark, spacing):
    history_df = series(
        spark,
        spacing,
        line=range(10, 80, 10),
        step=[0] + [50] * 6,
        tie=[5] * 7,
        young=[30, 20, 10, 0],
        zygote=[1, 2, 3],
    )
    assert collect_sorted_tuples(fc.revenue_forecast(history_df))[::3] == [
        ("line", month(6 * spacing + 1), 60, 80, 10),
        ("step", month(6 * spacing + 1), 50, 64.29, 5.36),
        ("tie", month(6 * spacing + 1), 5, 5, 0),
        ("young", month(3 * spacing + 1), 10, -10, -10),
    ]
    assert sorted(collect_tuples(fc.backtest_accuracy(history_df))) == [
        ("line", 7, 30, 0, "linear_regression"),
        ("step", 7, 0, 40, "moving_average"),
        ("tie", 7, 0, 0, "linear_regression"),
        ("young", 4, None, None, "insufficient history to backtest"),
    ]


def test_forecast_with_custom_settings_matches_numpy(spark):
    y = np.random.default_rng(0).normal(1000, 300, 20).round(2)
    settings = fc.ForecastSettings(horizon=5, window=4, holdout=6)
    history_df = series(spark, only=y)

    def predict_linear(values, horizon):
        coefs = np.polyfit(range(len(values)), values, 1)
        return np.polyval(coefs, len(values) + np.arange(horizon))

    predicted = np.array(
        collect_sorted_tuples(
            fc.forecast(history_df, settings), "forecast_month", *fc.FORECAST_COLUMNS
        )
    )
    assert list(predicted[:, 1]) == pytest.approx([y[-4:].mean()] * 5)
    assert list(predicted[:, 2]) == pytest.approx(predict_linear(y, 5))
    expected_maes = (
        abs(y[-6:] - y[-10:-6].mean()).mean(),
        abs(y[-6:] - predict_linear(y[:-6], 6)).mean(),
    )
    assert collect_tuples(fc.holdout_mae(history_df, settings), *fc.MAE_COLUMNS) == [
        pytest.approx(expected_maes)
    ]


def test_settings_below_one_are_rejected():
    with pytest.raises(ValueError, match="at least 1"):
        fc.ForecastSettings(horizon=0)


def test_single_month_forecast_is_flat_and_top_series_breaks_ties_by_key(spark):
    chart_df = fc.actual_vs_forecast(fc.top_series(series(spark, b=[4, 5], a=[9])))
    assert collect_sorted_tuples(chart_df) == [
        ("a", "Actual", month(0), 9),
        *(("a", "Linear Regression Forecast", month(n), 9) for n in (1, 2, 3)),
        *(("a", "Moving Avg Forecast", month(n), 9) for n in (1, 2, 3)),
    ]


def test_seasonal_forecast_extrapolates_linear_trend_and_yearly_seasonality(spark):
    values = [7 * n + (n % 12) ** 2 for n in range(45)]
    history_df = series(spark, long=values[:29], short=values[:23])
    predicted = collect_sorted_tuples(
        time_series.seasonal_forecast(history_df, horizon=16)
    )
    assert predicted == [
        ("long", month(n), pytest.approx(values[n]), pytest.approx(7))
        for n in range(29, 45)
    ]


def test_seasonal_forecast_matches_numpy(spark, data_dir):
    history, expected = {}, []
    for partner_type, month_start, revenue in (
        connect_duckdb(data_dir).sql(forecasts_sql.MONTHLY_TYPE_REVENUE).fetchall()
    ):
        history.setdefault(partner_type, {})[
            (month_start.year - 2020) * 12 + month_start.month - 1
        ] = float(revenue)
    for partner_type, revenues in sorted(history.items()):
        month_indices = np.arange(min(revenues), max(revenues) + 4)
        if len(month_indices) - 3 >= 24:
            design = np.column_stack([month_indices, np.eye(12)[month_indices % 12]])
            coefs = np.linalg.lstsq(
                design[:-3], [revenues.get(n, 0) for n in month_indices[:-3]]
            )[0]
            for n, value in zip(month_indices[-3:], design[-3:] @ coefs):
                expected.append(
                    (
                        partner_type,
                        month(n),
                        pytest.approx(value),
                        pytest.approx(coefs[0]),
                    )
                )
    assert expected
    assert (
        collect_sorted_tuples(forecasts.seasonal_forecast(spark, data_dir)) == expected
    )


def test_smoothing_selects_smallest_parameters_on_tie(spark):
    forecast_df = time_series.smoothed_forecast(
        series(spark, flat=[5] * 7, short=[5] * 6)
    )
    assert collect_sorted_tuples(forecast_df) == [
        ("flat", month(n), 0.1, 0.1, 5) for n in (7, 8, 9)
    ]


def test_prediction_intervals_correct_for_systematic_bias(spark):
    intervals_df = fc.forecast_intervals(series(spark, line=range(0, 120, 10)))
    columns = ("forecast_month", "method", "low_revenue", "high_revenue", "origins")
    assert collect_sorted_tuples(intervals_df, *columns) == [
        (month(n), method, pytest.approx(10 * n), pytest.approx(10 * n), 6)
        for n in (12, 13, 14)
        for method in ("linear_regression", "moving_average")
    ]

"""Forecast monthly revenue with a moving average and a linear trend, and backtest both methods.

A *series* table has `month`, `revenue` and any number of key columns, with one row per key and
month. All series are fitted at once using windows bounded by the number of calendar months.
The time index is the position among observed months, so gaps are ignored unless `fill_gaps` is
applied first.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    inline,
    lag,
    last_day,
    lead,
    lit,
    percentile,
    regr_slope,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tallystar.functions.arithmetic import money_or_zero
from tallystar.functions.dates import truncate_to_month
from tallystar.operators.rollups import fill_missing_months, partner_months
from tallystar.sources.workspace import checkpoint

MOVING_AVERAGE = "moving_average"
LINEAR_REGRESSION = "linear_regression"
NO_BACKTEST = "insufficient history to backtest"

# Maps each method's column name prefix to its chart label.
METHODS = {
    "moving_avg": "Moving Avg Forecast",
    "linear_regression": "Linear Regression Forecast",
}
FORECAST_COLUMNS = tuple(f"{method}_forecast" for method in METHODS)
MAE_COLUMNS = tuple(f"{method}_mae" for method in METHODS)
SLOPE_COLUMN = "monthly_trend_slope"

# Floating-point sums are inexact, so errors within this tolerance tie. Ties go to the regression.
_TIE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class ForecastSettings:
    """Forecast horizon, moving-average window, holdout size and minimum history, in months."""

    horizon: int = 3
    window: int = 3
    holdout: int = 3
    min_history: int = 4

    def __post_init__(self) -> None:
        if min(self.horizon, self.window, self.holdout, self.min_history) < 1:
            raise ValueError(f"every setting must be at least 1: {self}")


QUARTERLY = ForecastSettings()


def series_keys(series: DataFrame) -> list[str]:
    """Return the key columns that identify a series."""
    return [name for name in series.columns if name not in ("month", "revenue")]


def monthly_type_revenue(history: DataFrame) -> DataFrame:
    """Build one series per partner type from the monthly extract, dropping null types or months."""
    return (
        history.filter("partner_type IS NOT NULL AND month IS NOT NULL")
        .groupBy("partner_type", truncate_to_month("month").alias("month"))
        .agg(money_or_zero(F.sum("monthly_revenue")).alias("revenue"))
    )


def fill_gaps(series: DataFrame, until: Column | None = None) -> DataFrame:
    """Zero-fill missing months from each series' first month to `until` (default: its last)."""
    filled = fill_missing_months(series, series_keys(series), until)
    return filled.withColumn("revenue", money_or_zero("revenue"))


def segment_revenue(fact: DataFrame, partners: DataFrame) -> DataFrame:
    """Build a gap-filled series per partner type, region and device up to the latest fact month."""
    month = truncate_to_month("click_date").alias("month")
    monthly_revenue = fact.groupBy("partner_id", "region", "device_type", month).agg(
        F.sum("revenue").alias("revenue")
    )
    # Unknown partners are excluded from the series, but their facts may determine the latest month.
    series = checkpoint(
        monthly_revenue.join(
            partners.withColumn("known", lit(True)), "partner_id", "left"
        )
        .groupBy("known", "partner_type", "region", "device_type", "month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return fill_gaps(
        series.filter("known").drop("known"), until=series.agg(F.max("month")).scalar()
    )


def index_series(
    series: DataFrame, min_history: int = QUARTERLY.min_history
) -> DataFrame:
    """Add a zero-based `position` and `n_months_history`; drop series shorter than `min_history`."""
    series_window = Window.partitionBy(*series_keys(series))
    return series.withColumns(
        {
            "position": row_number().over(series_window.orderBy("month")) - 1,
            "n_months_history": count("*").over(series_window),
        }
    ).filter(col("n_months_history") >= min_history)


def explode_forecast_months(
    origins: DataFrame, horizon: int = QUARTERLY.horizon
) -> DataFrame:
    """Explode each row into `step` 1 to `horizon`, with `forecast_month` as `month` plus `step`."""
    steps = origins.withColumn("step", explode(sequence(lit(1), lit(horizon))))
    return steps.withColumn("forecast_month", add_months("month", col("step")))


def forecast(series: DataFrame, settings: ForecastSettings = QUARTERLY) -> DataFrame:
    """Return both forecasts and the trend slope, unrounded, for the months after each series ends.

    The moving-average forecast is constant. The linear forecast is not clamped and may be negative.
    """
    predictions = _predict_from_latest(series, settings)
    return predictions.select(
        *series_keys(series), "forecast_month", *FORECAST_COLUMNS, SLOPE_COLUMN
    )


def forecast_moving_average(
    series: DataFrame, settings: ForecastSettings = QUARTERLY
) -> DataFrame:
    """Return only the moving-average forecast."""
    return forecast(series, settings).drop("linear_regression_forecast", SLOPE_COLUMN)


def forecast_linear(
    series: DataFrame, settings: ForecastSettings = QUARTERLY
) -> DataFrame:
    """Return only the least-squares forecast and its slope."""
    return forecast(series, settings).drop("moving_avg_forecast")


def revenue_forecast(
    series: DataFrame, settings: ForecastSettings = QUARTERLY
) -> DataFrame:
    """Return `forecast` rounded to cents for publication."""
    return _round_to_cents(forecast(series, settings), *FORECAST_COLUMNS, SLOPE_COLUMN)


def backtest_predictions(
    series: DataFrame, settings: ForecastSettings = QUARTERLY
) -> DataFrame:
    """Return both methods' predictions from each past forecast origin, with the `actual` value.

    An origin needs more than `window` months of history and at least `holdout` months after it.
    """
    ordered_window = Window.partitionBy(*series_keys(series)).orderBy("month")
    holdout_actuals = collect_list("revenue").over(
        ordered_window.rowsBetween(1, settings.holdout)
    )
    origins = (
        _fit_expanding_window(series, settings)
        .withColumn("following", holdout_actuals)
        .filter(
            (col("position") >= settings.window) & (_months_left() >= settings.holdout)
        )
    )
    actual = element_at("following", col("step")).cast("double")
    return _predict(origins, settings.holdout).withColumn("actual", actual)


def holdout_mae(series: DataFrame, settings: ForecastSettings = QUARTERLY) -> DataFrame:
    """Return each method's unrounded mean absolute error (MAE) on the held-out final months.

    Errors are null for series long enough to forecast but too short to backtest.
    """
    scored = _score_holdout(series, settings)
    return scored.select(*series_keys(series), "n_months_history", *MAE_COLUMNS)


def backtest_accuracy(
    series: DataFrame, settings: ForecastSettings = QUARTERLY
) -> DataFrame:
    """Return each series' holdout errors, rounded to cents, and its `better_method`."""
    scored = holdout_mae(series, settings).withColumn(
        "better_method", _select_best_method(NO_BACKTEST)
    )
    return _round_to_cents(scored, *MAE_COLUMNS)


def recommended_forecast(
    series: DataFrame, settings: ForecastSettings = QUARTERLY
) -> DataFrame:
    """Forecast each series with its best backtested method, falling back to the moving average."""
    scored = _score_holdout(series, settings).withColumn(
        "method", _select_best_method(MOVING_AVERAGE)
    )

    def select_by_method(moving_avg_column: str, regression_column: str) -> Column:
        is_moving_avg = col("method") == MOVING_AVERAGE
        return when(is_moving_avg, col(moving_avg_column)).otherwise(
            col(regression_column)
        )

    recommended = _predict(scored, settings.horizon).select(
        *series_keys(series),
        "forecast_month",
        "method",
        select_by_method(*FORECAST_COLUMNS).alias("forecast_revenue"),
        select_by_method(*MAE_COLUMNS).alias("backtest_mae"),
        SLOPE_COLUMN,
    )
    return _round_to_cents(
        recommended, "forecast_revenue", "backtest_mae", SLOPE_COLUMN
    )


def rolling_backtest(
    series: DataFrame, settings: ForecastSettings = QUARTERLY
) -> DataFrame:
    """Return each method's mean absolute error per `horizon` across all forecast origins."""
    mae_aggregates = (
        avg(F.abs(col(forecast_column) - col("actual"))).alias(mae_column)
        for forecast_column, mae_column in zip(
            FORECAST_COLUMNS, MAE_COLUMNS, strict=True
        )
    )
    return (
        backtest_predictions(series, settings)
        .groupBy(*series_keys(series), col("step").alias("horizon"))
        .agg(count("*").alias("origins"), *mae_aggregates)
    )


def forecast_intervals(
    series: DataFrame, settings: ForecastSettings = QUARTERLY, coverage: float = 0.8
) -> DataFrame:
    """Return each `method`'s forecast with an empirical prediction interval at `coverage`.

    Intervals use the errors of `rolling_backtest` at the same horizon, so no distribution is
    assumed and a biased method gets an asymmetric interval. `origins` is the number of errors
    behind each interval; the bounds are null if there are none.
    """
    keys = [*series_keys(series), "step"]
    moving_avg_forecast, regression_forecast = map(col, FORECAST_COLUMNS)
    method_columns = [
        moving_avg_forecast.alias(MOVING_AVERAGE),
        regression_forecast.alias(LINEAR_REGRESSION),
    ]

    def unpivot_methods(df: DataFrame, column: str) -> DataFrame:
        unpivoted = df.unpivot(
            [*keys, column], method_columns, "method", "forecast_revenue"
        )
        return unpivoted.select(
            struct(*keys, "method").alias("key"), column, "forecast_revenue"
        )

    predicted = col("forecast_revenue")
    error_quantiles = percentile(
        col("actual") - predicted, [(1 - coverage) / 2, (1 + coverage) / 2]
    )
    error_stats = (
        unpivot_methods(
            backtest_predictions(series, replace(settings, holdout=settings.horizon)),
            "actual",
        )
        .groupBy("key")
        .agg(count("*").alias("origins"), error_quantiles.alias("tails"))
    )
    return (
        unpivot_methods(_predict_from_latest(series, settings), "forecast_month")
        .join(error_stats, "key", "left")
        .select(
            *(f"key.{name}" for name in series_keys(series)),
            "forecast_month",
            "key.method",
            predicted,
            (predicted + col("tails")[0]).alias("low_revenue"),
            (predicted + col("tails")[1]).alias("high_revenue"),
            zeroifnull("origins").alias("origins"),
        )
    )


def top_series(series: DataFrame) -> DataFrame:
    """Return the series with the highest total revenue, breaking ties by ascending key."""
    keys = series_keys(series)
    points = collect_list(struct("month", "revenue")).alias("points")
    totals = series.groupBy(*keys).agg(F.sum("revenue").alias("total"), points)
    return totals.orderBy(desc("total"), *keys).limit(1).select(*keys, inline("points"))


def actual_vs_forecast(
    series: DataFrame, settings: ForecastSettings = QUARTERLY
) -> DataFrame:
    """Return chart data with the actuals and both forecasts for every series, however short."""
    keys = series_keys(series)
    chart_settings = replace(settings, min_history=1)
    labeled_forecasts = [
        col(f"{method}_forecast").alias(label) for method, label in METHODS.items()
    ]
    predictions = (
        forecast(series, chart_settings)
        .withColumnRenamed("forecast_month", "month")
        .unpivot([*keys, "month"], labeled_forecasts, "series", "revenue")
    )
    actuals = series.select(
        *keys, lit("Actual").alias("series"), "month", col("revenue").cast("double")
    )
    return actuals.unionByName(predictions)


def forecast_vs_actuals(
    predictions: DataFrame, fact: DataFrame, partners: DataFrame
) -> DataFrame:
    """Compare a `forecast` per partner type with the revenue later recorded in the fact table.

    `actual_revenue` is 0 for a month with facts of other types only, and null for a month with no
    facts at all. Only the forecast's date range is read from the fact table.
    """
    predictions = checkpoint(predictions)
    date_range = predictions.agg(
        F.min("forecast_month"), last_day(F.max("forecast_month"))
    ).first()
    actuals = (
        partner_months(fact.filter(col("click_date").between(*map(lit, date_range))))
        .join(partners, "partner_id", "left")
        .groupBy("partner_type", col("month").alias("forecast_month"))
        .agg(money_or_zero(F.sum("monthly_revenue")).alias("recorded"))
    )
    month_has_facts = count("recorded").over(Window.partitionBy("forecast_month")) > 0
    actual_revenue = col("actual_revenue")
    errors = (
        (col(f"{m}_forecast") - actual_revenue).alias(f"{m}_error") for m in METHODS
    )
    return (
        predictions.join(actuals, ["partner_type", "forecast_month"], "full")
        .withColumn("actual_revenue", when(month_has_facts, money_or_zero("recorded")))
        .filter(col("moving_avg_forecast").isNotNull())
        .select(
            "partner_type", "forecast_month", *FORECAST_COLUMNS, actual_revenue, *errors
        )
    )


def _fit_expanding_window(series: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Fit both models at every month, using only data up to and including that month."""
    ordered_window = Window.partitionBy(*series_keys(series)).orderBy("month")
    expanding_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    revenue = col("revenue").cast("double")
    return index_series(series, settings.min_history).withColumns(
        {
            "recent_mean": avg(revenue).over(
                ordered_window.rowsBetween(1 - settings.window, 0)
            ),
            "mean": avg(revenue).over(expanding_window),
            SLOPE_COLUMN: zeroifnull(
                regr_slope(revenue, "position").over(expanding_window)
            ),
        }
    )


def _forecast_expressions(step: Column | int) -> dict[str, Column]:
    # A least-squares line passes through the mean value at the mean position.
    regression_forecast = col("mean") + col(SLOPE_COLUMN) * (col("position") / 2 + step)
    return dict(
        zip(FORECAST_COLUMNS, (col("recent_mean"), regression_forecast), strict=True)
    )


def _predict(fitted: DataFrame, horizon: int) -> DataFrame:
    return explode_forecast_months(fitted, horizon).withColumns(
        _forecast_expressions(col("step"))
    )


def _predict_from_latest(series: DataFrame, settings: ForecastSettings) -> DataFrame:
    return _predict(
        _fit_expanding_window(series, settings).filter(_months_left() == 0),
        settings.horizon,
    )


def _score_holdout(series: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Return each series' latest fit with the MAE of the models fitted `holdout` months earlier."""
    ordered_window = Window.partitionBy(*series_keys(series)).orderBy("month")
    steps = range(1, settings.holdout + 1)
    actuals = {
        step: lead("revenue", step).over(ordered_window).cast("double")
        for step in steps
    }
    mae_expressions = {
        mae_column: when(
            col("position") >= settings.window,
            sum(
                F.abs(actuals[step] - _forecast_expressions(step)[forecast_column])
                for step in steps
            )
            / len(steps),
        )
        for forecast_column, mae_column in zip(
            FORECAST_COLUMNS, MAE_COLUMNS, strict=True
        )
    }
    return (
        _fit_expanding_window(series, settings)
        .withColumns(mae_expressions)
        .withColumns(
            {
                mae_column: lag(mae_column, settings.holdout).over(ordered_window)
                for mae_column in MAE_COLUMNS
            }
        )
        .filter(_months_left() == 0)
    )


def _select_best_method(fallback: str) -> Column:
    moving_avg_mae, regression_mae = map(col, MAE_COLUMNS)
    return (
        when(moving_avg_mae.isNull(), fallback)
        .when(regression_mae - moving_avg_mae > _TIE_TOLERANCE, MOVING_AVERAGE)
        .otherwise(LINEAR_REGRESSION)
    )


def _months_left() -> Column:
    return col("n_months_history") - col("position") - 1


def _round_to_cents(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumns({name: F.round(name, 2) for name in columns})

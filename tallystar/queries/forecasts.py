"""Queries that forecast revenue and evaluate forecast accuracy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.models import time_series
from tallystar.operators import forecasting
from tallystar.plans import reporting
from tallystar.queries.trial import RUN_ID
from tallystar.sources.tables import read_fact_and_partners, read_table
from tallystar.sources.workspace import create_work_folder


def monthly_type_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate historical revenue by partner type and month into the series to forecast."""
    return forecasting.monthly_type_revenue(
        read_table(spark, data_dir, "revenue_history")
    )


def index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series long enough to forecast, with the time index used for fitting."""
    return forecasting.index_series(monthly_type_revenue(spark, data_dir))


def future_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three months after each partner type's last observed month."""
    series = monthly_type_revenue(spark, data_dir)
    last_months = series.groupBy("partner_type").agg(F.max("month").alias("month"))
    return forecasting.explode_forecast_months(last_months)


def forecast_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unrounded three-month moving average forecast per partner type."""
    return forecasting.forecast_moving_average(monthly_type_revenue(spark, data_dir))


def forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unrounded three-month linear trend forecast per partner type."""
    return forecasting.forecast_linear(monthly_type_revenue(spark, data_dir))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the forecast, its backtest and chart data, and return both methods' forecasts."""
    history = read_table(spark, data_dir, "revenue_history")
    return reporting.run_forecast(history, create_work_folder(spark))


def holdout_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both methods' unrounded MAE on each partner type's last three months."""
    return forecasting.holdout_mae(monthly_type_revenue(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both methods on each partner type's last three months and report the better one."""
    return forecasting.backtest_accuracy(monthly_type_revenue(spark, data_dir))


def top_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly series for the partner type with the highest total revenue."""
    return forecasting.top_series(monthly_type_revenue(spark, data_dir))


def forecast_chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actuals and both forecasts for the partner type with the highest total revenue."""
    return forecasting.actual_vs_forecast(top_series(spark, data_dir))


def recommended_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each partner type using the method that performed best in its backtest."""
    return forecasting.recommended_forecast(monthly_type_revenue(spark, data_dir))


def feed_to_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue directly from the raw feed."""
    feed = read_table(spark, data_dir, "performance_feed")
    return reporting.forecast_from_feed(feed, create_work_folder(spark), RUN_ID)


def forecast_vs_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecast from historical revenue with subsequent actuals in the warehouse."""
    predictions = forecasting.forecast(monthly_type_revenue(spark, data_dir))
    return forecasting.forecast_vs_actuals(
        predictions, *read_fact_and_partners(spark, data_dir)
    )


def forecast_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both methods' errors by horizon, backtested over every possible forecast origin."""
    return forecasting.rolling_backtest(monthly_type_revenue(spark, data_dir))


def forecast_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both forecasts with 80% prediction intervals based on their past errors."""
    return forecasting.forecast_intervals(monthly_type_revenue(spark, data_dir))


def segment_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue for every combination of partner type, region and device."""
    return forecasting.forecast(
        forecasting.segment_revenue(*read_fact_and_partners(spark, data_dir))
    )


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast with month-of-year seasonality for partner types with two years of history."""
    return time_series.seasonal_forecast(monthly_type_revenue(spark, data_dir))


def smoothed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast using exponential smoothing, with parameters tuned per partner type."""
    return time_series.smoothed_forecast(monthly_type_revenue(spark, data_dir))

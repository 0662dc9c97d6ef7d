"""Forecast time series with yearly seasonality or a time-varying trend.

Both models take the series tables from `tallystar.operators.forecasting`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    col,
    collect_list,
    flatten,
    inline,
    lit,
    map_from_entries,
    month,
    regr_sxx,
    regr_sxy,
    size,
    sort_array,
    struct,
    transform,
)

from tallystar.operators.forecasting import (
    QUARTERLY,
    SLOPE_COLUMN,
    fill_gaps,
    explode_forecast_months,
    index_series,
    series_keys,
)

SMOOTHING_WEIGHTS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)

# Each calendar month must be observed twice to separate its seasonal level from the trend.
_MIN_SEASONAL_MONTHS = 24
_RELATIVE_TIE_TOLERANCE = 1e-9


def seasonal_forecast(series: DataFrame, horizon: int = QUARTERLY.horizon) -> DataFrame:
    """Forecast series of two years or more with a linear trend plus a level per calendar month.

    Missing months are filled with 0. With one intercept per group, the joint least-squares slope is
    the pooled within-group covariance over the pooled within-group variance, so needs no solver.
    """
    keys = series_keys(series)
    value = col("revenue").cast("double")
    position = col("position")
    season_stats = (
        index_series(fill_gaps(series), _MIN_SEASONAL_MONTHS)
        .groupBy(*keys, month("month").alias("season"))
        .agg(
            regr_sxy(value, position).alias("covariation"),
            regr_sxx(value, position).alias("variation"),
            struct(avg(value).alias("value"), avg(position).alias("position")).alias(
                "mean"
            ),
            F.max(struct("month", position)).alias("last"),
        )
    )
    models = season_stats.groupBy(*keys).agg(
        (F.sum("covariation") / F.sum("variation")).alias(SLOPE_COLUMN),
        map_from_entries(collect_list(struct("season", "mean"))).alias("means"),
        F.max("last.month").alias("month"),
        F.max("last.position").alias("position"),
    )
    mean = col("means")[month("forecast_month")]
    predicted = mean["value"] + col(SLOPE_COLUMN) * (
        position + col("step") - mean["position"]
    )
    return explode_forecast_months(models, horizon).select(
        *keys, "forecast_month", predicted.alias("forecast_revenue"), SLOPE_COLUMN
    )


def smoothed_forecast(
    series: DataFrame,
    horizon: int = QUARTERLY.horizon,
    min_history: int = 7,
    weights: Sequence[float] = SMOOTHING_WEIGHTS,
) -> DataFrame:
    """Forecast with Holt's exponential smoothing, grid searching `alpha` and `beta` per series.

    Minimises the sum of squared one-month-ahead errors; ties go to the smallest weights.
    """
    keys = series_keys(series)
    points = sort_array(collect_list(struct("month", "revenue")))
    histories = (
        series.groupBy(*keys)
        .agg(
            points["revenue"].cast("array<double>").alias("values"),
            F.max("month").alias("month"),
        )
        .filter(size("values") >= min_history)
    )
    grid = lit(sorted(weights))
    fits = flatten(transform(grid, lambda a: transform(grid, lambda b: _smooth(a, b))))
    error_threshold = array_min(col("fits.state.squared_error")) * (
        1 + _RELATIVE_TIE_TOLERANCE
    )
    tied_fits = F.filter(
        "fits", lambda fit: fit["state"]["squared_error"] <= error_threshold
    )
    best_fits = histories.withColumn("fits", fits).select(
        *keys, "month", inline(F.slice(tied_fits, 1, 1))
    )
    predicted = col("state.level") + col("step") * col("state.trend")
    return explode_forecast_months(best_fits, horizon).select(
        *keys, "forecast_month", "alpha", "beta", predicted.alias("forecast_revenue")
    )


def _smooth(alpha: Column, beta: Column) -> Column:
    """Apply Holt's smoothing to `values` and return a struct of the weights and final `state`."""

    def make_state(level: Column, trend: Column, squared_error: Column) -> Column:
        return struct(
            level.alias("level"),
            trend.alias("trend"),
            squared_error.alias("squared_error"),
        )

    def update_state(state: Column, value: Column) -> Column:
        predicted = state["level"] + state["trend"]
        error = value - predicted
        return make_state(
            predicted + alpha * error,
            state["trend"] + alpha * beta * error,
            state["squared_error"] + error * error,
        )

    values = col("values")
    initial_state = make_state(values[0], lit(0.0), lit(0.0))
    final_state = aggregate(
        F.slice(values, 2, size(values)), initial_state, update_state
    )
    return struct(alpha.alias("alpha"), beta.alias("beta"), final_state.alias("state"))

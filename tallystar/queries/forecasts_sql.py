"""DuckDB SQL equivalents of the queries in `tallystar.queries.forecasts`."""

from tallystar.queries.feed_sql import DIM_PARTNER_BUILD, FEED_CLEAN_ROWS
from tallystar.queries.revenue_sql import months_between

_FORECAST_MONTH = "(latest + to_months(step))::DATE AS forecast_month"


def _index_series_sql(
    series_sql: str, keys: str = "partner_type", min_history: int = 4
) -> str:
    return f"""
SELECT *, (row_number() OVER (PARTITION BY {keys} ORDER BY month) - 1)::INT AS "position",
    count(*) OVER (PARTITION BY {keys}) AS n_months_history
FROM ({series_sql}) QUALIFY n_months_history >= {min_history}"""


def _forecast(series_sql: str, keys: str = "partner_type", min_history: int = 4) -> str:
    return f"""
SELECT {keys}, {_FORECAST_MONTH}, recent AS moving_avg_forecast,
    intercept + slope * (n - 1 + step) AS linear_regression_forecast, slope AS monthly_trend_slope
FROM (SELECT *, unnest([1, 2, 3]) AS step FROM (
    SELECT {keys}, count(*) AS n, max(month) AS latest,
        avg(revenue) FILTER ("position" >= n_months_history - 3) AS recent,
        if(count(*) = 1, 0, regr_slope(revenue, "position")) AS slope,
        if(count(*) = 1, avg(revenue), regr_intercept(revenue, "position")) AS intercept
    FROM ({_index_series_sql(series_sql, keys, min_history)}) GROUP BY {keys}
))"""


def _round_forecast_sql(forecast_sql: str) -> str:
    return f"""
SELECT partner_type, forecast_month, round(moving_avg_forecast, 2) AS moving_avg_forecast,
    round(linear_regression_forecast, 2) AS linear_regression_forecast,
    round(monthly_trend_slope, 2) AS monthly_trend_slope
FROM ({forecast_sql})"""


MONTHLY_TYPE_REVENUE = """
SELECT partner_type, date_trunc('month', h.month)::DATE AS month,
    coalesce(sum(monthly_revenue), 0)::DECIMAL(22, 2) AS revenue
FROM revenue_history h WHERE partner_type IS NOT NULL AND h.month IS NOT NULL GROUP BY ALL"""

INDEX_SERIES = _index_series_sql(MONTHLY_TYPE_REVENUE)

FUTURE_MONTHS = f"""
SELECT partner_type, latest AS month, step, {_FORECAST_MONTH}
FROM (
    SELECT partner_type, max(month) AS latest, unnest([1, 2, 3]) AS step
    FROM ({MONTHLY_TYPE_REVENUE}) GROUP BY partner_type
)"""

_FORECAST = _forecast(MONTHLY_TYPE_REVENUE)
REVENUE_FORECAST = _round_forecast_sql(_FORECAST)
FORECAST_LINEAR = f"SELECT * EXCLUDE (moving_avg_forecast) FROM ({_FORECAST})"
FORECAST_MOVING_AVERAGE = f"""
SELECT partner_type, forecast_month, moving_avg_forecast FROM ({_FORECAST})"""

_FEED_SERIES = f"""
SELECT p.partner_type, date_trunc('month', click_date)::DATE AS month, sum(revenue) AS revenue
FROM ({FEED_CLEAN_ROWS}) JOIN ({DIM_PARTNER_BUILD}) p USING (partner_id) GROUP BY ALL"""
FEED_TO_FORECAST = _round_forecast_sql(_forecast(_FEED_SERIES))

_BACKTEST_ERRORS = f"""
WITH points(partner_type, month, y, x, n) AS ({INDEX_SERIES}),
fits AS (
    SELECT partner_type, o.x AS k, avg(p.y) FILTER (p.x >= o.x - 3) AS recent,
        regr_slope(p.y, p.x) AS slope, regr_intercept(p.y, p.x) AS intercept
    FROM points o JOIN points p USING (partner_type)
    WHERE o.x BETWEEN 4 AND o.n - 3 AND p.x < o.x GROUP BY partner_type, o.x
)
SELECT partner_type, k = n - 3 AS is_last_origin, (x - k + 1)::INT AS horizon,
    y - recent AS average_miss, y - intercept - slope * x AS line_miss,
    abs(average_miss) AS average_error, abs(line_miss) AS line_error
FROM fits JOIN points USING (partner_type) WHERE x BETWEEN k AND k + 2"""

FORECAST_ROLLING_BACKTEST = f"""
SELECT partner_type, horizon, count(*) AS origins, avg(average_error) AS moving_avg_mae,
    avg(line_error) AS linear_regression_mae
FROM ({_BACKTEST_ERRORS}) GROUP BY ALL"""

FORECAST_RANGES = "\nUNION ALL".join(
    f"""
SELECT partner_type, forecast_month, '{method}' AS method, {forecast_col} AS forecast_revenue,
    {forecast_col} + quantile_cont({residual_col}, 0.1) AS low_revenue,
    {forecast_col} + quantile_cont({residual_col}, 0.9) AS high_revenue, count({residual_col}) AS origins
FROM (
    SELECT *, row_number() OVER (PARTITION BY partner_type ORDER BY forecast_month) AS horizon
    FROM ({_FORECAST})
)
LEFT JOIN ({_BACKTEST_ERRORS}) USING (partner_type, horizon)
GROUP BY partner_type, forecast_month, {forecast_col}"""
    for method, forecast_col, residual_col in (
        ("moving_average", "moving_avg_forecast", "average_miss"),
        ("linear_regression", "linear_regression_forecast", "line_miss"),
    )
)

HOLDOUT_MAE = f"""
SELECT partner_type, n_months_history, avg(average_error) AS moving_avg_mae,
    avg(line_error) AS linear_regression_mae
FROM (SELECT DISTINCT partner_type, n_months_history FROM ({INDEX_SERIES}))
LEFT JOIN (FROM ({_BACKTEST_ERRORS}) WHERE is_last_origin) USING (partner_type)
GROUP BY partner_type, n_months_history"""

FORECAST_BACKTEST = f"""
SELECT partner_type, n_months_history, round(h.moving_avg_mae, 2) AS moving_avg_mae,
    round(h.linear_regression_mae, 2) AS linear_regression_mae,
    CASE WHEN n_months_history < 7 THEN 'insufficient history to backtest'
        WHEN h.moving_avg_mae < h.linear_regression_mae - 1e-6 THEN 'moving_average'
        ELSE 'linear_regression' END AS better_method
FROM ({HOLDOUT_MAE}) h"""

RECOMMENDED_FORECAST = f"""
SELECT partner_type, forecast_month, if(by_line, 'linear_regression', 'moving_average') AS method,
    if(by_line, linear_regression_forecast, moving_avg_forecast) AS forecast_revenue,
    if(by_line, linear_regression_mae, moving_avg_mae) AS backtest_mae, monthly_trend_slope
FROM ({REVENUE_FORECAST})
JOIN (SELECT *, better_method = 'linear_regression' AS by_line FROM ({FORECAST_BACKTEST}))
USING (partner_type)"""

TOP_SERIES = f"""
WITH everyone AS ({MONTHLY_TYPE_REVENUE})
FROM everyone WHERE partner_type = (
    SELECT partner_type FROM everyone GROUP BY partner_type
    ORDER BY sum(revenue) DESC, partner_type LIMIT 1
)"""

FORECAST_CHART_SERIES = f"""
WITH largest AS ({TOP_SERIES}),
ahead AS ({_forecast("FROM largest", min_history=1)})
SELECT partner_type, 'Actual' AS series, month, revenue::DOUBLE AS revenue FROM largest
UNION ALL SELECT partner_type, 'Moving Avg Forecast', forecast_month, moving_avg_forecast FROM ahead
UNION ALL SELECT partner_type, 'Linear Regression Forecast', forecast_month,
    linear_regression_forecast FROM ahead"""

FORECAST_VS_ACTUALS = f"""
SELECT *, moving_avg_forecast - actual_revenue AS moving_avg_error,
    linear_regression_forecast - actual_revenue AS linear_regression_error
FROM (
    SELECT * EXCLUDE (monthly_trend_slope), (
        SELECT sum(if(p.partner_type = f.partner_type, coalesce(revenue, 0), 0))
        FROM fact_performance LEFT JOIN dim_partner p USING (partner_id)
        WHERE date_trunc('month', click_date) = f.forecast_month
    )::DECIMAL(22, 2) AS actual_revenue
    FROM ({_FORECAST}) f
)"""

_SEGMENT_SERIES = f"""
WITH earned AS (
    SELECT partner_type, region, device_type, date_trunc('month', click_date)::DATE AS month,
        revenue
    FROM fact_performance JOIN dim_partner USING (partner_id)
),
spans AS (
    SELECT partner_type, region, device_type, min(month) AS start,
        (SELECT max(click_date) FROM fact_performance) AS latest
    FROM earned GROUP BY partner_type, region, device_type
)
SELECT partner_type, region, device_type, month, sum(revenue) AS revenue
FROM (
    FROM earned UNION ALL
    SELECT partner_type, region, device_type, {months_between("start", "latest")}, 0 FROM spans
)
GROUP BY ALL"""
SEGMENT_FORECAST = _forecast(_SEGMENT_SERIES, "partner_type, region, device_type")

SMOOTHED_FORECAST = f"""
WITH RECURSIVE points(partner_type, month, y, x, n) AS (
    {_index_series_sql(MONTHLY_TYPE_REVENUE, min_history=7)}
),
starts AS (SELECT *, unnest(range(81)) AS pair FROM points WHERE x = 0),
walk(partner_type, latest, x, n, alpha, beta, level, trend, squares) AS (
    SELECT partner_type, month, x, n, (pair // 9 + 1) / 10, (pair % 9 + 1) / 10,
        y::DOUBLE, 0::DOUBLE, 0::DOUBLE
    FROM starts
    UNION ALL
    SELECT p.partner_type, p.month, p.x, p.n, alpha, beta,
        level + trend + alpha * (y - level - trend), trend + alpha * beta * (y - level - trend),
        squares + (y - level - trend) ** 2
    FROM walk w JOIN points p ON p.partner_type = w.partner_type AND p.x = w.x + 1
),
tied AS (
    FROM walk WHERE x = n - 1
    QUALIFY squares <= min(squares) OVER (PARTITION BY partner_type) * (1 + 1e-9)
),
best AS (FROM tied QUALIFY row_number() OVER (PARTITION BY partner_type ORDER BY alpha, beta) = 1)
SELECT partner_type, {_FORECAST_MONTH}, alpha, beta, level + step * trend AS forecast_revenue
FROM (SELECT *, unnest([1, 2, 3]) AS step FROM best)"""

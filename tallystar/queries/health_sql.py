"""DuckDB SQL equivalents of the queries in `tallystar.queries.health`."""

from tallystar.queries.feed_sql import DIM_PARTNER_BUILD, FEED_CLEAN_ROWS
from tallystar.queries.rounding_sql import percent, ratio

_BEFORE_ELAPSED_MIDPOINT = (
    "epoch(month) < (epoch(min(month) OVER ()) + epoch(max(month) OVER ())) / 2"
)
_BEFORE_CALENDAR_MIDPOINT = """date_diff('month', min(month) OVER (), month)
    < date_diff('month', min(month) OVER (), max(month) OVER ()) // 2"""

_HALF_TOTALS = """
    (sum(monthly_revenue) FILTER (half = 'first'))::DECIMAL(22, 2) AS first_revenue,
    count(monthly_revenue) FILTER (half = 'first') AS first_months,
    (sum(monthly_revenue) FILTER (half = 'second'))::DECIMAL(22, 2) AS second_revenue,
    count(monthly_revenue) FILTER (half = 'second') AS second_months"""
_FIRST = "first_revenue * second_months::INT"
_SECOND = "second_revenue * first_months::INT"
_SEGMENT = f"""CASE WHEN 10 * {_SECOND} < 9 * {_FIRST} THEN 'At Risk'
    WHEN 10 * {_SECOND} > 11 * {_FIRST} THEN 'Growing' ELSE 'Stagnant' END"""


def _split_halves_sql(fact_relation: str, first_half_predicate: str) -> str:
    return f"""
SELECT *, CASE WHEN {first_half_predicate} THEN 'first' ELSE 'second' END AS half
FROM (
    SELECT partner_id, date_trunc('month', click_date)::DATE AS month,
        sum(revenue)::DECIMAL(22, 2) AS monthly_revenue
    FROM {fact_relation} GROUP BY ALL
)"""


def _half_averages_sql(split_sql: str) -> str:
    return f"""
SELECT *, {ratio("first_revenue", "first_months", 2)} AS first_half_avg_monthly_revenue,
    {ratio("second_revenue", "second_months", 2)} AS second_half_avg_monthly_revenue
FROM (SELECT partner_id, {_HALF_TOTALS} FROM ({split_sql}) GROUP BY partner_id)"""


def _partner_health_sql(split_sql: str, partner_relation: str = "dim_partner") -> str:
    return f"""
SELECT partner_id, partner_name, partner_type,
    first_half_avg_monthly_revenue, second_half_avg_monthly_revenue,
    {percent(f"{_SECOND} - {_FIRST}", _FIRST, 1)} AS pct_change, {_SEGMENT} AS health_segment
FROM ({_half_averages_sql(split_sql)}) JOIN {partner_relation} USING (partner_id)"""


SPLIT_ELAPSED = _split_halves_sql("fact_performance", _BEFORE_ELAPSED_MIDPOINT)
SPLIT_CALENDAR = _split_halves_sql("fact_performance", _BEFORE_CALENDAR_MIDPOINT)
HALF_AVERAGES = _half_averages_sql(SPLIT_ELAPSED)

PARTNER_HEALTH = (
    f"{_partner_health_sql(SPLIT_ELAPSED)} ORDER BY pct_change NULLS LAST, partner_id"
)
PARTNER_HEALTH_CALENDAR = (
    f"{_partner_health_sql(SPLIT_CALENDAR)} ORDER BY pct_change NULLS FIRST, partner_id"
)
FEED_TO_PARTNER_HEALTH = f"""
{_partner_health_sql(_split_halves_sql(f"({FEED_CLEAN_ROWS})", _BEFORE_ELAPSED_MIDPOINT), f"({DIM_PARTNER_BUILD})")}
ORDER BY pct_change NULLS LAST, partner_id"""

HEALTH_SEGMENT_EXPORT = f"""
SELECT health_segment, count(*) AS count FROM ({PARTNER_HEALTH})
GROUP BY health_segment ORDER BY count DESC, health_segment"""

SEGMENT_SHARE = f"""
SELECT health_segment, count AS num_partners,
    {percent("count", "sum(count) OVER ()", 1)} AS share_pct
FROM ({HEALTH_SEGMENT_EXPORT})"""

HEALTH_DASHBOARD = f"""
SELECT *, {percent("at_risk", "total_partners", 1)} AS at_risk_pct,
    {percent("growing", "total_partners", 1)} AS growing_pct,
    {percent("stagnant", "total_partners", 1)} AS stagnant_pct
FROM (
    SELECT grouping(partner_type) = 1 AS all_types, partner_type, count(*) AS total_partners,
        count(*) FILTER (health_segment = 'At Risk') AS at_risk,
        count(*) FILTER (health_segment = 'Growing') AS growing,
        count(*) FILTER (health_segment = 'Stagnant') AS stagnant
    FROM ({PARTNER_HEALTH}) GROUP BY ROLLUP (partner_type)
)"""

HEALTH_SCORECARDS = f"""
SELECT total_partners, at_risk, growing, stagnant FROM ({HEALTH_DASHBOARD}) WHERE all_types"""

HEALTH_TREND_BARS = f"""
SELECT partner_id, partner_name, partner_type, pct_change, health_segment,
    ['declining', 'flat', 'growing'][sign(pct_change)::INT + 2] AS trend_direction
FROM ({PARTNER_HEALTH}) WHERE partner_type IN ('Creator', 'Voucher Portal')
ORDER BY pct_change NULLS LAST, partner_id"""

_DIFFERENCES = ", ".join(
    f"CASE WHEN e.{column} IS DISTINCT FROM c.{column} THEN '{column}' END"
    for column in (
        "first_half_avg_monthly_revenue",
        "second_half_avg_monthly_revenue",
        "pct_change",
        "health_segment",
    )
)
HEALTH_RECONCILIATION = f"""
SELECT partner_id, concat_ws(',', {_DIFFERENCES}) AS differing_columns,
    e.pct_change AS elapsed_pct_change, c.pct_change AS calendar_pct_change,
    e.health_segment AS elapsed_segment, c.health_segment AS calendar_segment
FROM ({PARTNER_HEALTH}) e JOIN ({PARTNER_HEALTH_CALENDAR}) c USING (partner_id)
WHERE differing_columns <> ''"""

HEALTH_SEGMENT_CHANGES = f"""
WITH monthly AS (SELECT * EXCLUDE (half) FROM ({SPLIT_ELAPSED})),
reports AS (SELECT month AS as_of_month, min(month) OVER () AS start FROM monthly GROUP BY month),
seen AS (
    SELECT *, if(2 * epoch(month) < epoch(start) + epoch(as_of_month), 'first', 'second') AS half
    FROM monthly JOIN dim_partner USING (partner_id) JOIN reports ON month <= as_of_month
),
totals AS (SELECT partner_id, as_of_month, {_HALF_TOTALS} FROM seen GROUP BY ALL)
SELECT partner_id, as_of_month,
    lag({_SEGMENT}) OVER (PARTITION BY partner_id ORDER BY as_of_month) AS previous_segment,
    {_SEGMENT} AS health_segment
FROM totals QUALIFY previous_segment IS DISTINCT FROM health_segment"""

HEALTH_EVIDENCE = f"""
WITH halves AS (
    SELECT partner_id, half, count(monthly_revenue) AS n, var_samp(monthly_revenue) AS variance
    FROM ({SPLIT_ELAPSED}) GROUP BY ALL
),
measured AS (
    SELECT h.*,
        CASE WHEN a.n >= 4 AND b.n >= 4 THEN sqrt(a.variance / a.n + b.variance / b.n) END AS error
    FROM ({PARTNER_HEALTH}) h
    LEFT JOIN halves a ON a.partner_id = h.partner_id AND a.half = 'first'
    LEFT JOIN halves b ON b.partner_id = h.partner_id AND b.half = 'second'
)
SELECT partner_id, partner_name, partner_type, pct_change, health_segment,
    (second_half_avg_monthly_revenue - first_half_avg_monthly_revenue)::DECIMAL(22, 2)
        AS monthly_change,
    error AS standard_error,
    CASE WHEN error IS NULL THEN 'too few months' WHEN abs(monthly_change) > 2 * error THEN 'clear'
        ELSE 'within noise' END AS evidence
FROM measured"""

HEALTH_CHANGE_CAUSES = f"""
WITH calendar AS (SELECT DISTINCT month, half FROM ({SPLIT_ELAPSED})),
halves AS (
    SELECT partner_id, half, sum(revenue) / count(DISTINCT month) AS earned,
        sum(clicks) / count(DISTINCT month) AS traffic, sum(conversions) / sum(clicks) AS rate,
        sum(revenue) / sum(conversions) AS basket
    FROM fact_performance JOIN calendar ON month = date_trunc('month', click_date)
    WHERE clicks IS NOT NULL AND conversions IS NOT NULL AND revenue IS NOT NULL
    GROUP BY ALL HAVING sum(clicks) > 0 AND sum(conversions) > 0 AND sum(revenue) > 0
),
changes AS (
    SELECT partner_id, avg(monthly_revenue) FILTER (half = 'second')
        - avg(monthly_revenue) FILTER (half = 'first') AS whole
    FROM ({SPLIT_ELAPSED}) GROUP BY partner_id HAVING whole IS NOT NULL
),
effects AS (
    SELECT partner_id, b.earned - a.earned AS monthly_change,
        if(abs(b.earned / a.earned - 1) < 1e-9, a.earned, monthly_change / ln(b.earned / a.earned))
            AS weight,
        weight * ln(b.traffic / a.traffic) AS traffic_effect,
        weight * ln(b.rate / a.rate) AS conversion_rate_effect,
        weight * ln(b.basket / a.basket) AS order_value_effect
    FROM halves a JOIN halves b USING (partner_id) WHERE a.half = 'first' AND b.half = 'second'
)
SELECT partner_id, partner_name, partner_type, whole AS monthly_change,
    coalesce(COLUMNS('(.*_effect)'), 0) AS '\\1',
    whole - coalesce(effects.monthly_change, 0) AS unexplained
FROM dim_partner JOIN changes USING (partner_id) LEFT JOIN effects USING (partner_id)"""

_PARTNER_REVENUE = """
SELECT partner_id, sum(revenue) AS revenue, sum(sum(revenue)) OVER () AS programme
FROM fact_performance GROUP BY partner_id"""

REVENUE_AT_RISK = f"""
SELECT health_segment, count(*) AS num_partners, sum(revenue)::DECIMAL(22, 2) AS total_revenue,
    {percent("sum(revenue)", "max(programme)", 1)} AS pct_of_program_revenue
FROM ({PARTNER_HEALTH}) JOIN ({_PARTNER_REVENUE}) USING (partner_id) GROUP BY health_segment"""

RETENTION_PRIORITY = f"""
SELECT (row_number() OVER (ORDER BY revenue DESC, partner_id))::INT AS priority,
    partner_id, partner_name, partner_type, revenue::DECIMAL(22, 2) AS total_revenue,
    {percent("revenue", "programme", 1)} AS pct_of_program_revenue, pct_change
FROM ({PARTNER_HEALTH}) JOIN ({_PARTNER_REVENUE}) USING (partner_id)
WHERE health_segment = 'At Risk' QUALIFY priority <= 5"""

COMMISSION_RATE_SHIFT = f"""
WITH halves AS (SELECT DISTINCT month, half FROM ({SPLIT_ELAPSED})),
rates AS (
    SELECT partner_id, half, {percent("sum(commission_paid)", "sum(revenue)", 2)} AS rate
    FROM fact_performance JOIN halves ON month = date_trunc('month', click_date)
    WHERE revenue IS NOT NULL AND commission_paid IS NOT NULL
    GROUP BY partner_id, half HAVING sum(revenue) > 0
),
moves AS (
    SELECT partner_type, health_segment,
        CASE WHEN a.rate IS NULL OR b.rate IS NULL THEN 'unknown'
            WHEN b.rate < 0.9 * a.rate THEN 'cut' WHEN b.rate > 1.1 * a.rate THEN 'raised'
            ELSE 'steady' END AS rate_move
    FROM ({PARTNER_HEALTH}) h
    LEFT JOIN rates a ON a.partner_id = h.partner_id AND a.half = 'first'
    LEFT JOIN rates b ON b.partner_id = h.partner_id AND b.half = 'second'
)
SELECT partner_type, rate_move, count(*) AS num_partners,
    count(*) FILTER (health_segment = 'At Risk') AS at_risk,
    {percent("at_risk", "num_partners", 1)} AS at_risk_pct
FROM moves GROUP BY partner_type, rate_move"""

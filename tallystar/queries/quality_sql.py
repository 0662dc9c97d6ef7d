"""DuckDB SQL equivalents of the queries in `tallystar.queries.quality`."""

from tallystar.schemas import FEED_COLUMNS

_RULES = (
    ("dim_partner", "partner_id", "not_null", "{} IS NULL"),
    ("dim_partner", "partner_name", "not_null", "{} IS NULL"),
    ("dim_partner", "partner_id", "max_length", "length({}) > 10"),
    ("dim_partner", "partner_name", "max_length", "length({}) > 100"),
    ("dim_partner", "partner_type", "max_length", "length({}) > 50"),
    ("dim_campaign", "campaign_id", "not_null", "{} IS NULL"),
    ("dim_campaign", "campaign_name", "not_null", "{} IS NULL"),
    ("dim_campaign", "campaign_name", "max_length", "length({}) > 100"),
    ("fact_performance", "fact_id", "not_null", "{} IS NULL"),
    ("fact_performance", "click_date", "not_null", "{} IS NULL"),
    ("fact_performance", "clicks", "not_negative", "{} < 0"),
    ("fact_performance", "conversions", "not_negative", "{} < 0"),
    ("fact_performance", "revenue", "not_negative", "{} < 0"),
    ("fact_performance", "commission_paid", "not_negative", "{} < 0"),
    ("fact_performance", "partner_id", "max_length", "length({}) > 10"),
    ("fact_performance", "device_type", "max_length", "length({}) > 20"),
    ("fact_performance", "region", "max_length", "length({}) > 10"),
)
STAR_CONSTRAINT_CHECK = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
    count(*) AS checked_rows, count(*) FILTER ({predicate.format(column)}) AS violating_rows,
    violating_rows = 0 AS passed FROM {table}"""
    for table, column, rule, predicate in _RULES
)

_UNIQUE_KEYS = (
    ("dim_partner", "partner_id"),
    ("dim_campaign", "campaign_id"),
    ("dim_campaign", "campaign_name"),
    ("fact_performance", "fact_id"),
    ("fact_performance", "source_row_id"),
    ("performance_feed", "row_id"),
)
UNIQUE_KEY_CHECK = "\nUNION ALL ".join(
    f"""SELECT '{table}.{key}' AS key_name, {key}::VARCHAR AS key_value,
    if({key} IS NULL, 'null', 'duplicate') AS problem, count(*) AS occurrences
    FROM {table} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1"""
    for table, key in _UNIQUE_KEYS
)

FACT_REFERENCE_CHECK = "\nUNION ALL ".join(
    f"""SELECT fact_id, '{key}' AS foreign_key, {key}::VARCHAR AS missing_value, click_date, revenue
    FROM fact_performance ANTI JOIN {dimension} USING ({key}) WHERE {key} IS NOT NULL"""
    for key, dimension in (
        ("partner_id", "dim_partner"),
        ("campaign_id", "dim_campaign"),
    )
)

FACT_GRAIN_AUDIT = """
SELECT partner_id, campaign_id, click_date, device_type, region, count(*) AS num_rows,
    count(*) FILTER (nth = 1) AS distinct_figures, min(fact_id) AS first_fact_id,
    coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS total_revenue,
    coalesce(sum(revenue) FILTER (nth > 1), 0)::DECIMAL(22, 2) AS repeated_revenue
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY partner_id, campaign_id, click_date, device_type, region,
            clicks, conversions, revenue, commission_paid
    ) AS nth
    FROM fact_performance
)
GROUP BY ALL HAVING count(*) > 1"""

ROW_LINEAGE_AUDIT = """
WITH seen AS (
    SELECT source_row_id AS id FROM fact_performance
    UNION SELECT source_row_id FROM performance_quarantine
),
shared AS (
    SELECT source_row_id AS id FROM fact_performance
    INTERSECT SELECT source_row_id FROM performance_quarantine
),
runs(finding, first_row_id, last_row_id) AS (
    SELECT 'lost', id + 1, following - 1
    FROM (SELECT id, lead(id) OVER (ORDER BY id) AS following FROM seen) WHERE following - 1 > id
    UNION ALL
    SELECT 'in_both', min(id), max(id)
    FROM (SELECT id, id - row_number() OVER (ORDER BY id) AS run FROM shared WHERE id IS NOT NULL)
    GROUP BY run
)
SELECT *, last_row_id - first_row_id + 1 AS num_ids FROM runs"""

LOAD_LAG_REPORT = """
WITH timed AS (
    SELECT date_trunc('month', click_date)::DATE AS month, revenue,
        make_timestamp(epoch_us(loaded_at))::DATE AS load_date,
        (load_date - click_date)::INT AS days, load_date > month + INTERVAL 1 MONTH AS late
    FROM fact_performance
),
months AS (
    SELECT month, count(*) AS fact_rows, count(days) AS n, list_sort(list(days)) AS lags,
        count(*) FILTER (late) AS late_rows, sum(revenue) FILTER (late) AS late_revenue
    FROM timed GROUP BY month
)
SELECT month, fact_rows, fact_rows - n AS unknown_rows, lags[(n + 1) // 2] AS median_lag_days,
    lags[(99 * n + 99) // 100] AS p99_lag_days, lags[n] AS max_lag_days, late_rows,
    coalesce(late_revenue, 0)::DECIMAL(22, 2) AS late_revenue
FROM months"""

QUARANTINE_REPORT = """
SELECT quarantine_reason, count(*) AS num_rows FROM performance_quarantine
GROUP BY ALL ORDER BY num_rows DESC, quarantine_reason NULLS LAST"""

QUARANTINE_RESTORE = f"""
SELECT source_row_id, quarantine_reason, quarantined_at,
    {", ".join(f"json_extract_string(cells, '$.{column}') AS {column}" for column in FEED_COLUMNS)}
FROM (SELECT *, if(json_valid(raw_data), raw_data, NULL) AS cells FROM performance_quarantine)"""

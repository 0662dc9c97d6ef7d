"""DuckDB SQL equivalents of the queries in `tallystar.queries.loading`."""

from tallystar.queries import feed_sql
from tallystar.queries.feed_sql import CLEAN_UPDATES, FEED_CLEAN_ROWS, LOAD_SUMMARY

_VIOLATIONS = {
    "source_row_id_present": "source_row_id IS NULL",
    "clicks_not_negative": "clicks < 0",
    "conversions_not_negative": "conversions < 0",
    "revenue_not_negative": "revenue < 0",
    "commission_paid_not_negative": "commission_paid < 0",
    "partner_id_length": "length(partner_id) > 10",
    "partner_name_length": "length(partner_name) > 100",
    "partner_type_length": "length(partner_type) > 50",
    "campaign_length": "length(campaign) > 100",
    "device_type_length": "length(device_type) > 20",
    "region_length": "length(region) > 10",
}
_CHECKS = "\nUNION ALL ".join(
    f"""SELECT '{name}' AS constraint_name, count(*) AS violating_rows,
    min(update_id) AS first_update_id FROM clean WHERE {predicate}"""
    for name, predicate in _VIOLATIONS.items()
)

DIM_PARTNER_BUILD = feed_sql.DIM_PARTNER_BUILD

DIM_CAMPAIGN_BUILD = f"""
SELECT row_number() OVER (ORDER BY campaign) AS campaign_id, campaign AS campaign_name
FROM ({FEED_CLEAN_ROWS}) GROUP BY campaign"""

FACT_BUILD = f"""
WITH facts AS (
    SELECT source_row_id, partner_id, dense_rank() OVER (ORDER BY campaign) AS campaign_id,
        click_date, clicks, conversions, revenue, commission_paid, device_type, region
    FROM ({FEED_CLEAN_ROWS})
)
SELECT row_number() OVER (
    ORDER BY source_row_id NULLS LAST, partner_id, campaign_id, click_date, clicks, conversions,
        revenue, commission_paid, device_type, region
) AS fact_id, *
FROM facts"""

WAREHOUSE_LOAD = f"""
SELECT *, NOT EXISTS (
    FROM ({FEED_CLEAN_ROWS}) WHERE {" OR ".join(_VIOLATIONS.values())}
) AS published
FROM ({LOAD_SUMMARY})"""

WAREHOUSE_LOAD_GATE = f"""
WITH clean AS ({CLEAN_UPDATES}), checks AS ({_CHECKS})
SELECT *, max(violating_rows) OVER () = 0 AS published,
    CASE WHEN max(violating_rows) OVER () = 0 THEN (SELECT count(*) FROM clean)
        ELSE (SELECT count(*) FROM fact_performance) END AS fact_rows
FROM checks"""

WAREHOUSE_LOAD_RESTART = f"""
WITH outcome AS MATERIALIZED ({WAREHOUSE_LOAD}),
counts(table_name, stored, loaded) AS (
    SELECT 'landing', raw_rows, raw_rows FROM outcome
    UNION ALL SELECT 'dim_partner', count(*), (SELECT unique_partners FROM outcome) FROM dim_partner
    UNION ALL SELECT 'dim_campaign', count(*), (SELECT unique_campaigns FROM outcome)
        FROM dim_campaign
    UNION ALL SELECT 'fact_performance', count(*), (SELECT clean_rows FROM outcome)
        FROM fact_performance
    UNION ALL SELECT 'performance_quarantine', count(*),
        count(*) + (SELECT quarantined_rows FROM outcome) FROM performance_quarantine
)
SELECT table_name, stored AS rows_after_stop,
    CASE WHEN (SELECT published FROM outcome) THEN loaded ELSE stored END AS rows_at_end
FROM counts"""

DATABASE_ROUND_TRIP = """
SELECT fact_id, source_row_id, partner_id, partner_name, campaign_id, campaign_name, click_date,
    clicks, conversions, revenue, commission_paid, device_type, region
FROM fact_performance
LEFT JOIN dim_partner USING (partner_id) LEFT JOIN dim_campaign USING (campaign_id)"""

WAREHOUSE_MIGRATION = f"""
SELECT click_date, count(*) AS fact_rows, sum(clicks)::BIGINT AS total_clicks,
    sum(conversions)::BIGINT AS total_conversions, sum(revenue)::DECIMAL(22, 2) AS total_revenue,
    sum(commission_paid)::DECIMAL(22, 2) AS total_commission,
    count(DISTINCT partner_name) AS partner_names, count(DISTINCT campaign_name) AS campaign_names
FROM ({DATABASE_ROUND_TRIP}) GROUP BY click_date"""

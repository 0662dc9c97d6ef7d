"""DuckDB SQL equivalents of the queries in `tallystar.queries.storage`."""

from tallystar.queries.feed_sql import FEED_QUARANTINE_ROWS
from tallystar.queries.health_sql import PARTNER_HEALTH_CALENDAR
from tallystar.queries.loading_sql import (
    DIM_CAMPAIGN_BUILD,
    DIM_PARTNER_BUILD,
    FACT_BUILD,
    WAREHOUSE_LOAD,
)

WAREHOUSE_SQL = """
SELECT campaign_name, partner_type, count(DISTINCT partner_id) AS num_partners,
    count(*) AS fact_rows, sum(revenue)::DECIMAL(22, 2) AS total_revenue,
    sum(commission_paid)::DECIMAL(22, 2) AS total_commission
FROM fact_performance JOIN dim_partner USING (partner_id) JOIN dim_campaign USING (campaign_id)
GROUP BY campaign_name, partner_type"""


def _control_totals_sql(
    table: str, source_sql: str, columns: str, revenue_expr: str = "NULL"
) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS row_count,
    coalesce(sum(length(concat({columns}))), 0)::BIGINT AS text_length,
    {revenue_expr}::DECIMAL(22, 2) AS total_revenue
FROM ({source_sql})"""


def _if_published(source_sql: str) -> str:
    return f"FROM ({source_sql}) WHERE (SELECT published FROM outcome)"


_REASONS = f"""SELECT quarantine_reason FROM performance_quarantine
UNION ALL SELECT quarantine_reason {_if_published(FEED_QUARANTINE_ROWS)}"""

DATABASE_LOAD = f"WITH outcome AS MATERIALIZED ({WAREHOUSE_LOAD})" + "\nUNION ALL".join(
    (
        _control_totals_sql("landing", "FROM performance_feed", "*COLUMNS(*)"),
        _control_totals_sql(
            "dim_partner", _if_published(DIM_PARTNER_BUILD), "*COLUMNS(*)"
        ),
        _control_totals_sql(
            "dim_campaign", _if_published(DIM_CAMPAIGN_BUILD), "campaign_name"
        ),
        _control_totals_sql(
            "fact_performance",
            _if_published(FACT_BUILD),
            "partner_id, device_type, region",
            "coalesce(sum(revenue), 0)",
        ),
        _control_totals_sql("performance_quarantine", _REASONS, "quarantine_reason"),
    )
)

DATABASE_TO_DASHBOARD = f"""
SELECT partner_id, partner_name, partner_type, pct_change, health_segment,
    CASE sign(pct_change) WHEN -1 THEN 'declining' WHEN 0 THEN 'flat' WHEN 1 THEN 'growing' END
        AS trend_direction,
    count(*) OVER () AS total_partners,
    count(*) FILTER (health_segment = 'At Risk') OVER () AS at_risk,
    count(*) FILTER (health_segment = 'Growing') OVER () AS growing,
    count(*) FILTER (health_segment = 'Stagnant') OVER () AS stagnant
FROM ({PARTNER_HEALTH_CALENDAR}) WHERE partner_type IN ('Review Blog', 'Newsletter')"""

"""DuckDB SQL equivalents of the queries in `tallystar.queries.updates`."""

from tallystar.queries.feed_sql import CLEAN_UPDATES, VALIDATED_UPDATES

_FACT_VALUES = """source_row_id, partner_id, campaign_id, click_date, clicks, conversions, revenue,
    commission_paid, device_type, region"""


def _latest(keys: str) -> str:
    return f"""
FROM ({CLEAN_UPDATES})
QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY sent_at DESC, update_id DESC) = 1"""


CURRENT_ROWS = f"FROM ({_latest('source_row_id')}) WHERE source_row_id IS NOT NULL"

DIM_CAMPAIGN_EXTEND = f"""
SELECT *, false AS is_new FROM dim_campaign
UNION ALL
SELECT (SELECT coalesce(max(campaign_id), 0) FROM dim_campaign)
    + row_number() OVER (ORDER BY campaign), campaign, true
FROM (SELECT campaign FROM ({CLEAN_UPDATES}) EXCEPT SELECT campaign_name FROM dim_campaign)"""

FACT_UPSERT = f"""
WITH incoming AS (
    SELECT {_FACT_VALUES},
        (SELECT min(fact_id) FROM fact_performance f WHERE f.source_row_id = u.source_row_id) AS id
    FROM ({CURRENT_ROWS}) u JOIN ({DIM_CAMPAIGN_EXTEND}) ON campaign = campaign_name
)
SELECT fact_id, {_FACT_VALUES}, 'kept' AS change
FROM fact_performance ANTI JOIN incoming USING (source_row_id)
UNION ALL
SELECT id, {_FACT_VALUES}, 'updated' FROM incoming WHERE id IS NOT NULL
UNION ALL
SELECT (SELECT coalesce(max(fact_id), 0) FROM fact_performance)
    + row_number() OVER (ORDER BY source_row_id), {_FACT_VALUES}, 'inserted'
FROM incoming WHERE id IS NULL"""

DIM_PARTNER_UPSERT = f"""
WITH incoming AS (SELECT partner_id, partner_name, partner_type FROM ({_latest("partner_id")}))
SELECT *, 'unchanged' AS change FROM dim_partner ANTI JOIN incoming USING (partner_id)
UNION ALL
SELECT i.*, CASE WHEN p.partner_id IS NULL THEN 'inserted'
    WHEN p.partner_name = i.partner_name AND p.partner_type = i.partner_type THEN 'unchanged'
    ELSE 'updated' END
FROM incoming i LEFT JOIN dim_partner p ON p.partner_id = i.partner_id"""

DIM_PARTNER_HISTORY = f"""
WITH states AS (
    SELECT partner_id, partner_name, partner_type, sent_at FROM ({_latest("partner_id, sent_at")})
    UNION ALL SELECT *, NULL FROM dim_partner
),
changes AS (
    FROM states WINDOW timeline AS (PARTITION BY partner_id ORDER BY sent_at NULLS FIRST)
    QUALIFY partner_name IS DISTINCT FROM lag(partner_name) OVER timeline
        OR partner_type IS DISTINCT FROM lag(partner_type) OVER timeline
)
SELECT partner_id, row_number() OVER timeline AS version, partner_name, partner_type,
    sent_at AS valid_from, lead(sent_at) OVER timeline AS valid_to,
    lead(sent_at) OVER timeline IS NULL AS is_current
FROM changes WINDOW timeline AS (PARTITION BY partner_id ORDER BY sent_at NULLS FIRST)"""

MONTHLY_REVENUE_REFRESH = f"""
SELECT partner_id, date_trunc('month', click_date)::DATE AS month,
    count(*) FILTER (NOT merged) AS rows_before, count(*) FILTER (merged) AS rows_after,
    coalesce(sum(revenue) FILTER (NOT merged), 0)::DECIMAL(22, 2) AS revenue_before,
    coalesce(sum(revenue) FILTER (merged), 0)::DECIMAL(22, 2) AS revenue_after,
    (revenue_after - revenue_before)::DECIMAL(22, 2) AS revenue_change
FROM (
    SELECT partner_id, click_date, revenue, false AS merged FROM fact_performance
    UNION ALL SELECT partner_id, click_date, revenue, true FROM ({FACT_UPSERT})
)
GROUP BY partner_id, month HAVING rows_before <> rows_after OR revenue_change <> 0"""

QUARANTINE_REPROCESS = f"""
WITH held AS (
    SELECT source_row_id, count(*) AS times_quarantined, min(quarantined_at) AS first_quarantined_at
    FROM performance_quarantine WHERE source_row_id IS NOT NULL GROUP BY source_row_id
),
repairs AS (FROM ({CURRENT_ROWS}) ANTI JOIN fact_performance USING (source_row_id))
SELECT held.*,
    CASE WHEN held.source_row_id IN (SELECT source_row_id FROM fact_performance)
        THEN 'already_loaded' WHEN update_id IS NULL THEN 'open' ELSE 'recovered' END AS status,
    update_id AS repair_update_id, partner_id, click_date, revenue, commission_paid
FROM held LEFT JOIN repairs USING (source_row_id)"""

FACT_DEDUPLICATE = f"""
SELECT fact_id, {_FACT_VALUES}, count(*) OVER alike AS copies FROM fact_performance
WINDOW alike AS (
    PARTITION BY partner_id, campaign_id, click_date, clicks, conversions, revenue,
        commission_paid, device_type, region
)
QUALIFY fact_id = min(fact_id) OVER alike"""

WAREHOUSE_UPDATE = f"""
WITH loads AS (SELECT DISTINCT load_id AS upto FROM feed_updates),
so_far AS MATERIALIZED (FROM loads JOIN ({VALIDATED_UPDATES}) ON load_id <= upto),
clean AS (FROM so_far WHERE quarantine_reason IS NULL),
newest AS MATERIALIZED (
    SELECT *,
        row_number() OVER (PARTITION BY upto, partner_id ORDER BY sent_at DESC, update_id DESC) = 1
            AS names_partner,
        source_row_id IS NOT NULL AND row_number()
            OVER (PARTITION BY upto, source_row_id ORDER BY sent_at DESC, update_id DESC) = 1
            AS is_current
    FROM clean
),
facts AS MATERIALIZED (
    SELECT upto, partner_id, click_date, revenue FROM (FROM loads, fact_performance)
    ANTI JOIN newest USING (upto, source_row_id)
    UNION ALL SELECT upto, partner_id, click_date, revenue FROM newest WHERE is_current
)
SELECT upto AS load_id,
    (SELECT count(*) FROM (SELECT partner_id FROM dim_partner
        UNION SELECT partner_id FROM clean WHERE upto = loads.upto)) AS partner_rows,
    (SELECT count(*) FROM newest n JOIN dim_partner p USING (partner_id)
        WHERE upto = loads.upto AND names_partner AND (n.partner_name <> p.partner_name
            OR n.partner_type IS DISTINCT FROM p.partner_type)) AS updated_partners,
    (SELECT count(*) FROM (SELECT campaign_name FROM dim_campaign
        UNION SELECT campaign FROM clean WHERE upto = loads.upto)) AS campaign_rows,
    (SELECT count(*) FROM facts WHERE upto = loads.upto) AS fact_rows,
    coalesce(revenue, 0)::DECIMAL(22, 2) AS fact_revenue,
    (SELECT count(*) FROM performance_quarantine)
        + (SELECT count(quarantine_reason) FROM so_far WHERE upto = loads.upto) AS quarantine_rows,
    (SELECT count(DISTINCT (partner_id, date_trunc('month', click_date))) FROM facts
        WHERE upto = loads.upto) AS monthly_rows,
    fact_revenue AS monthly_revenue
FROM loads LEFT JOIN (SELECT upto, sum(revenue) AS revenue FROM facts GROUP BY upto) USING (upto)"""

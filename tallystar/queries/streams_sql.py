"""DuckDB SQL for the final results of the queries in `tallystar.queries.streams`."""

from tallystar.queries.feed_sql import FEED_CLEAN_ROWS, VALIDATED_UPDATES
from tallystar.queries.health_sql import PARTNER_HEALTH
from tallystar.queries.revenue_sql import MONTHLY_TREND
from tallystar.queries.rounding_sql import percent
from tallystar.queries.updates_sql import CURRENT_ROWS

STREAM_FEED_INGEST = f"""
SELECT load_id, count(*) AS raw_rows, count(*) - count(quarantine_reason) AS clean_rows,
    count(quarantine_reason) AS quarantined_rows,
    coalesce(sum(revenue) FILTER (quarantine_reason IS NULL), 0)::DECIMAL(22, 2) AS clean_revenue,
    max(sent_at) AS last_sent_at
FROM ({VALIDATED_UPDATES}) GROUP BY load_id"""

STREAM_LATEST_ROWS = f"""
SELECT * EXCLUDE (update_id, load_id, sent_at), sent_at, update_id FROM ({CURRENT_ROWS})"""

STREAM_REJECT_REPAIRS = f"""
WITH versions AS (FROM ({VALIDATED_UPDATES}) WHERE source_row_id IS NOT NULL)
SELECT r.update_id, r.source_row_id, r.sent_at,
    c.update_id AS repair_update_id, c.sent_at AS repaired_at
FROM versions r
LEFT JOIN versions c ON c.source_row_id = r.source_row_id AND c.quarantine_reason IS NULL
    AND c.sent_at BETWEEN r.sent_at AND r.sent_at + INTERVAL 168 HOURS
WHERE r.quarantine_reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.update_id ORDER BY c.sent_at, c.update_id) = 1"""

STREAM_MONTHLY_TREND = f"WITH fact_performance AS ({FEED_CLEAN_ROWS}) {MONTHLY_TREND}"

STREAM_PARTNER_HEALTH = PARTNER_HEALTH

STREAM_REJECT_RATE = f"""
SELECT to_timestamp((floor(epoch(sent_at) / 21600) - back) * 21600) AS window_start,
    count(*) AS total_rows, count(quarantine_reason) AS rejected_rows,
    {percent("rejected_rows", "total_rows", 1)} AS reject_rate_pct,
    total_rows >= 20 AND 10 * rejected_rows > total_rows AS alert
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM ({VALIDATED_UPDATES})) GROUP BY window_start"""

STREAM_ACTIVITY_SPELLS = """
WITH gaps AS (
    SELECT *, max(click_date) OVER () AS newest,
        click_date - lag(click_date) OVER (PARTITION BY partner_id ORDER BY click_date) AS gap
    FROM fact_performance WHERE partner_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > 30) OVER (PARTITION BY partner_id ORDER BY click_date) AS spell
    FROM gaps
)
SELECT partner_id, min(click_date) AS first_date, max(click_date) AS last_date,
    count(*) AS fact_rows, coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS total_revenue,
    max(newest) - max(click_date) > 30 AS ended
FROM numbered GROUP BY partner_id, spell"""

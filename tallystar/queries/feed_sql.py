"""DuckDB reference SQL for the queries in `tallystar.queries.feed`."""

from tallystar.functions.parsing import MISSING_MARKERS
from tallystar.queries.rounding_sql import percent
from tallystar.schemas import FEED_COLUMNS

_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]*"


def _null_if_missing(cell: str) -> str:
    return f"CASE WHEN {cell} NOT IN ({_MISSING_MARKERS_SQL}) THEN {cell} END"


def _extract_number(cell: str) -> str:
    number_pattern = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    return f"nullif(regexp_extract({cell}, '^{_WHITESPACE_PATTERN}({number_pattern}){_WHITESPACE_PATTERN}$', 1), '')"


def _parse_count(cell: str) -> str:
    return f"try_cast(trunc(try_cast({_extract_number(cell)} AS DECIMAL(38, 18))) AS BIGINT)"


def _parse_money(cell: str) -> str:
    stripped = f"translate({cell}, '$,', '')"
    return f"try_cast(try_cast({_extract_number(stripped)} AS DECIMAL(38, 18)) AS DECIMAL(12, 2))"


def _parse_date(cell: str) -> str:
    date_formats = {
        r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
        r"\d{4}-\d\d?-\d\d?": "%Y-%m-%d",
        r"\d\d?-\d\d?-\d{4}": "%d-%m-%Y",
    }
    parse_exprs = ", ".join(
        f"try_strptime(regexp_extract({cell}, '^{_WHITESPACE_PATTERN}({pattern}){_WHITESPACE_PATTERN}$', 1), '{date_format}')"
        for pattern, date_format in date_formats.items()
    )
    return f"coalesce({parse_exprs})::DATE"


_PARSERS = {
    "row_id": _parse_count,
    "click_date": _parse_date,
    "clicks": _parse_count,
    "conversions": _parse_count,
    "revenue": _parse_money,
    "commission_paid": _parse_money,
}
_REJECT_CONDITIONS = {
    "missing partner_id/partner_name": "partner_id IS NULL OR partner_name IS NULL",
    "unparseable click_date": "click_date IS NULL",
    "invalid clicks": "clicks IS NULL",
    "invalid conversions": "conversions IS NULL",
    "invalid/missing revenue": "revenue IS NULL",
    "invalid/missing commission_paid": "commission_paid IS NULL",
}


def _validated(table: str, metadata_columns: str = "") -> str:
    reasons = ", ".join(
        f"CASE WHEN {condition} THEN '{reason}' END"
        for reason, condition in _REJECT_CONDITIONS.items()
    )
    json_fields = ", ".join(f"'{name}', t.{name}" for name in FEED_COLUMNS)
    return f"""
SELECT *, nullif(concat_ws('; ', {reasons}), '') AS quarantine_reason
FROM (
    SELECT {metadata_columns}
        {_parse_count("t.row_id")} AS source_row_id,
        {_null_if_missing("t.partner_id")} AS partner_id,
        {_null_if_missing("t.partner_name")} AS partner_name,
        coalesce({_null_if_missing("t.partner_type")}, 'Unknown') AS partner_type,
        coalesce({_null_if_missing("t.campaign")}, 'Unknown') AS campaign,
        {_parse_date("t.click_date")} AS click_date,
        {_parse_count("t.clicks")} AS clicks,
        {_parse_count("t.conversions")} AS conversions,
        {_parse_money("t.revenue")} AS revenue,
        {_parse_money("t.commission_paid")} AS commission_paid,
        coalesce({_null_if_missing("t.device_type")}, 'Unknown') AS device_type,
        coalesce({_null_if_missing("t.region")}, 'Unknown') AS region,
        json_object({json_fields})::VARCHAR AS raw_data
    FROM {table} t
)"""


def _clean(validated_sql: str) -> str:
    return f"""
SELECT * EXCLUDE (quarantine_reason, raw_data) FROM ({validated_sql}) WHERE quarantine_reason IS NULL"""


def _select_raw_and_parsed(*columns: str) -> str:
    parsed_columns = ", ".join(
        f"{_PARSERS[name](name)} AS parsed_{name}" for name in columns
    )
    return (
        f"SELECT row_id, {', '.join(columns)}, {parsed_columns} FROM performance_feed"
    )


def _column_profile_sql(name: str) -> str:
    unparseable_count = "NULL::BIGINT"
    if name in _PARSERS:
        unparseable_count = (
            f"count({_null_if_missing(name)}) FILTER ({_PARSERS[name](name)} IS NULL)"
        )
    return f"""
SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_cells,
    count(*) FILTER ({name} IN ({_MISSING_MARKERS_SQL})) AS marker_cells, {unparseable_count} AS unparseable_cells,
    count(DISTINCT {_null_if_missing(name)}) AS distinct_values, max(length({_null_if_missing(name)})) AS max_length
FROM performance_feed"""


VALIDATED_FEED = _validated("performance_feed")
VALIDATED_UPDATES = _validated("feed_updates", "update_id, load_id, sent_at,")
CLEAN_UPDATES = _clean(VALIDATED_UPDATES)
FEED_CLEAN_ROWS = _clean(VALIDATED_FEED)

READ_RAW_CSV = "SELECT nullif(COLUMNS('(.*)'), '') AS '\\1' FROM performance_feed"

NORMALIZE_NULLS = f"""
SELECT {", ".join(f"{_null_if_missing(name)} AS {name}" for name in FEED_COLUMNS)} FROM performance_feed"""

PARSE_DATES = _select_raw_and_parsed("click_date")
PARSE_COUNTS = _select_raw_and_parsed("clicks", "conversions")
PARSE_MONEY = _select_raw_and_parsed("revenue", "commission_paid")

FILL_UNKNOWN = f"""
SELECT row_id, coalesce(partner_type, 'Unknown') AS partner_type,
    coalesce(campaign, 'Unknown') AS campaign, coalesce(device_type, 'Unknown') AS device_type,
    coalesce(region, 'Unknown') AS region
FROM ({NORMALIZE_NULLS})"""

TAG_REASONS = f"SELECT * EXCLUDE (raw_data) FROM ({VALIDATED_FEED})"

FEED_QUARANTINE_ROWS = f"""
SELECT source_row_id, quarantine_reason, raw_data
FROM ({VALIDATED_FEED}) WHERE quarantine_reason IS NOT NULL"""

LOAD_SUMMARY = f"""
SELECT count(*) AS raw_rows,
    count(*) - count(quarantine_reason) AS clean_rows,
    count(quarantine_reason) AS quarantined_rows,
    count(DISTINCT partner_id) FILTER (quarantine_reason IS NULL) AS unique_partners,
    count(DISTINCT campaign) FILTER (quarantine_reason IS NULL) AS unique_campaigns,
    {percent("count(quarantine_reason)", "count(*)", 1)} AS quarantine_rate_pct
FROM ({VALIDATED_FEED})"""

REJECT_RATE_BY_MONTH = f"""
WITH tested AS (
    SELECT date_trunc('month', click_date)::DATE AS month, quarantine_reason,
        unnest({list(_REJECT_CONDITIONS)}) AS rule
    FROM ({VALIDATED_FEED})
)
SELECT month, rule, count(*) AS total_rows,
    count(*) FILTER (list_contains(string_split(quarantine_reason, '; '), rule)) AS failed_rows,
    {percent("failed_rows", "total_rows", 2)} AS failure_rate_pct
FROM tested GROUP BY month, rule"""

FEED_COLUMN_PROFILE = "\nUNION ALL".join(map(_column_profile_sql, FEED_COLUMNS))

DIM_PARTNER_BUILD = f"""
SELECT partner_id, partner_name, partner_type FROM ({FEED_CLEAN_ROWS})
QUALIFY 1 = row_number() OVER (
    PARTITION BY partner_id
    ORDER BY source_row_id DESC NULLS LAST, partner_name DESC, partner_type DESC
)"""

FEED_DAILY_VOLUME = f"""
WITH days AS MATERIALIZED (
    SELECT click_date AS day, count(*) AS n, lead(day) OVER (ORDER BY day) - day AS span
    FROM ({VALIDATED_FEED}) WHERE click_date IS NOT NULL GROUP BY day
),
calendar AS (SELECT day, n, day + unnest(range(coalesce(span, 1)))::INT AS listed FROM days),
expected AS (
    SELECT *, (
        SELECT list_median(list(n ORDER BY day DESC)[:4]) FROM days
        WHERE day < listed AND (listed - day) % 7 = 0
    ) AS usual
    FROM calendar
)
SELECT min(listed) AS click_date, max(listed) AS last_date, max(if(listed = day, n, 0)) AS num_rows,
    sum(usual) AS usual_rows,
    CASE WHEN usual_rows IS NULL THEN 'unknown'
        WHEN num_rows - usual_rows - num_rows * ln(greatest(num_rows, 1) / usual_rows) > ln(0.02)
            THEN 'normal'
        WHEN 2 * num_rows < usual_rows THEN 'low' WHEN num_rows > 2 * usual_rows THEN 'high'
        ELSE 'normal' END AS volume
FROM expected GROUP BY day, listed = day"""

PARTNER_LOAD_PREVIEW = f"""
SELECT partner_id, CASE WHEN s.partner_name IS NULL THEN 'added'
        WHEN n.partner_name IS NULL THEN 'removed' ELSE 'changed' END AS change,
    s.partner_name AS stored_name, n.partner_name AS new_name,
    s.partner_type AS stored_type, n.partner_type AS new_type
FROM dim_partner s FULL JOIN ({DIM_PARTNER_BUILD}) n USING (partner_id)
WHERE stored_name IS DISTINCT FROM new_name OR stored_type IS DISTINCT FROM new_type"""

PARTNER_ATTRIBUTE_CONFLICTS = f"""
WITH clean AS ({FEED_CLEAN_ROWS}),
counted AS (
    SELECT partner_id, count(*) AS clean_rows, count(DISTINCT partner_name) AS distinct_names,
        count(DISTINCT nullif(partner_type, 'Unknown')) AS distinct_known_types
    FROM clean GROUP BY partner_id
),
usual AS (
    SELECT partner_id, partner_type AS usual_type FROM clean WHERE partner_type <> 'Unknown'
    GROUP BY partner_id, partner_type
    QUALIFY row_number() OVER (PARTITION BY partner_id ORDER BY count(*) DESC, partner_type) = 1
)
SELECT counted.*, usual_type, partner_type AS loaded_type,
    partner_type = 'Unknown' AND distinct_known_types > 0 AS type_lost
FROM counted JOIN ({DIM_PARTNER_BUILD}) USING (partner_id) LEFT JOIN usual USING (partner_id)
WHERE distinct_names > 1 OR distinct_known_types > 1 OR type_lost"""

PARTNER_ALIAS_GROUPS = f"""
WITH RECURSIVE clean AS ({FEED_CLEAN_ROWS}),
forms AS (
    SELECT DISTINCT partner_id, trim(regexp_replace(
        translate(partner_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        ' +', ' ', 'g'), ' ') AS form
    FROM clean
),
reach AS (
    SELECT partner_id, partner_id AS other FROM forms
    UNION
    SELECT reach.partner_id, b.partner_id
    FROM reach JOIN forms a ON a.partner_id = reach.other JOIN forms b ON a.form = b.form
    WHERE a.form <> ''
),
grouped AS (SELECT partner_id, min(other) AS group_id FROM reach GROUP BY partner_id),
earned AS (SELECT partner_id, sum(revenue) AS revenue FROM clean GROUP BY partner_id)
SELECT partner_id, group_id, count(*) OVER members AS group_size,
    (sum(revenue) OVER members)::DECIMAL(22, 2) AS group_revenue
FROM grouped JOIN earned USING (partner_id)
WINDOW members AS (PARTITION BY group_id)"""

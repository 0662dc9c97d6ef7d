"""Validate the raw feed and split it into clean and quarantined rows.

All transformations are row-level projections with no shuffle, so they also work on streams.
"""

from collections.abc import Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    current_timestamp,
    expr,
    inline,
    struct,
    to_json,
    when,
    zeroifnull,
)

from tallystar.functions.arithmetic import percent
from tallystar.functions.parsing import (
    MISSING_MARKERS,
    null_if_missing,
    parse_count,
    parse_date,
    parse_money,
)
from tallystar.schemas import CLEAN, FEED_COLUMNS

UNKNOWN = "Unknown"
OPTIONAL_LABELS = ("partner_type", "campaign", "device_type", "region")

PARSERS = {
    "row_id": parse_count,
    "click_date": parse_date,
    "clicks": parse_count,
    "conversions": parse_count,
    "revenue": parse_money,
    "commission_paid": parse_money,
}

# Quarantine reasons in reporting order, each mapped to the columns that must be non-null.
VALIDATION_RULES = {
    "missing partner_id/partner_name": ("partner_id", "partner_name"),
    "unparseable click_date": ("click_date",),
    "invalid clicks": ("clicks",),
    "invalid conversions": ("conversions",),
    "invalid/missing revenue": ("revenue",),
    "invalid/missing commission_paid": ("commission_paid",),
}
REASON_SEPARATOR = "; "


# Cached: building these expressions takes thousands of JVM calls, too many for every micro-batch.
@cache
def parsed_cell(name: str) -> Column:
    """Return the expression that parses a feed column listed in `PARSERS`."""
    return PARSERS[name](col(name))


@cache
def _value_or_null(name: str, markers: tuple[str, ...]) -> Column:
    return null_if_missing(col(name), markers)


def normalize_nulls(
    feed: DataFrame,
    columns: Sequence[str] = FEED_COLUMNS,
    markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Replace empty strings and missing-value markers with nulls."""
    return feed.withColumns(
        {name: _value_or_null(name, tuple(markers)) for name in columns}
    )


def parse_values(feed: DataFrame) -> DataFrame:
    """Parse the row ID, date, count and amount columns from strings into typed values."""
    required_columns = [name for name in PARSERS if name != "row_id"]
    other_columns = [name for name in feed.columns if name not in required_columns]
    parsed = feed.withColumns({name: parsed_cell(name) for name in PARSERS})
    # A single-row generator blocks predicate pushdown. Catalyst would otherwise inline the
    # parsers into each downstream filter and parse every value twice.
    return parsed.select(
        *other_columns, inline(array(struct(*required_columns)))
    ).select(*feed.columns)


def fill_unknown(df: DataFrame, columns: Sequence[str] = OPTIONAL_LABELS) -> DataFrame:
    """Fill null optional attributes with `Unknown`; a missing one does not fail validation."""
    return df.fillna(UNKNOWN, subset=list(columns))


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when any of the columns is null."""
    return expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def add_quarantine_reason(
    df: DataFrame, rules: Mapping[str, Sequence[str]] = VALIDATION_RULES
) -> DataFrame:
    """Add `quarantine_reason`, listing every rule a parsed row fails, or null if it is clean."""
    violations = [when(any_null(columns), reason) for reason, columns in rules.items()]
    is_rejected = any_null([name for columns in rules.values() for name in columns])
    return df.withColumn(
        "quarantine_reason", when(is_rejected, concat_ws(REASON_SEPARATOR, *violations))
    )


def validate(feed: DataFrame) -> DataFrame:
    """Return every feed row with its cleaned values, `quarantine_reason` and `raw_data`.

    The last two are null on clean rows; `raw_data` holds a rejected row's original values as
    JSON. Columns outside the feed schema, such as delivery IDs, are passed through and come first.
    """
    extra_columns = [name for name in feed.columns if name not in FEED_COLUMNS]
    text_columns = [name for name in FEED_COLUMNS if name not in PARSERS]
    df = feed.withColumn("original", struct(*FEED_COLUMNS))
    df = add_quarantine_reason(
        fill_unknown(parse_values(normalize_nulls(df, text_columns)))
    )
    raw_data = when(~is_clean(), to_json("original", {"ignoreNullFields": "false"}))
    return df.withColumnRenamed("row_id", "source_row_id").select(
        *extra_columns, *CLEAN.names, "quarantine_reason", raw_data.alias("raw_data")
    )


def is_clean() -> Column:
    """Return a predicate that is true for rows that passed validation."""
    return col("quarantine_reason").isNull()


def clean_rows(validated: DataFrame) -> DataFrame:
    """Return the typed rows that passed validation, without deduplicating them."""
    return validated.filter(is_clean()).drop("quarantine_reason", "raw_data")


def quarantine_rows(validated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the rejected rows in the quarantine schema, preceded by the `keep` columns."""
    return validated.filter(~is_clean()).select(
        *keep,
        "source_row_id",
        "quarantine_reason",
        "raw_data",
        current_timestamp().alias("quarantined_at"),
    )


def clean_feed(feed: DataFrame) -> DataFrame:
    """Validate a raw feed and return its clean rows, discarding rejected ones."""
    return clean_rows(validate(feed))


def load_summary(validated: DataFrame) -> DataFrame:
    """Return one row counting raw, clean and quarantined rows and unique partners and campaigns."""
    groups = validated.groupBy(is_clean().alias("clean"), "partner_id", "campaign")
    return summarize_rollup(groups.agg(count("*").alias("rows")))


def summarize_rollup(rollup: DataFrame) -> DataFrame:
    """Compute `load_summary` from `rows` counts grouped by `clean`, `partner_id` and `campaign`."""
    row_count, clean = col("rows"), col("clean")
    return rollup.agg(
        zeroifnull(F.sum(row_count)).alias("raw_rows"),
        zeroifnull(F.sum(when(clean, row_count))).alias("clean_rows"),
        zeroifnull(F.sum(when(~clean, row_count))).alias("quarantined_rows"),
        count_distinct(when(clean, col("partner_id"))).alias("unique_partners"),
        count_distinct(when(clean, col("campaign"))).alias("unique_campaigns"),
    ).withColumn("quarantine_rate_pct", percent("quarantined_rows", "raw_rows", 1))

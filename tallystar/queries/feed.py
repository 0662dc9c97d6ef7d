"""Queries that read, clean and profile the raw feed."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators import aliases, cleaning, profiling, reconciliation, star
from tallystar.plans import load
from tallystar.queries.trial import RUN_ID, create_trial_warehouse
from tallystar.sources import extracts
from tallystar.sources.tables import read_table
from tallystar.sources.warehouse import QUARANTINE
from tallystar.sources.workspace import create_work_folder


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "performance_feed")


def _select_raw_and_parsed(feed: DataFrame, *columns: str) -> DataFrame:
    parsed_columns = (
        cleaning.parsed_cell(name).alias(f"parsed_{name}") for name in columns
    )
    return feed.select("row_id", *columns, *parsed_columns)


def read_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the feed through CSV, reading all columns as strings and empty values as null."""
    feed = _read_feed(spark, data_dir)
    path = extracts.export_csv(feed, create_work_folder(spark), "feed")
    return extracts.read_raw_csv(spark, path, extracts.has_line_breaks(feed))


def feed_files_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each CSV record and its position into the landing table, and list rejected files."""
    warehouse = create_trial_warehouse(spark, data_dir)
    load.land_files(warehouse, read_table(spark, data_dir, "feed_files"), RUN_ID)
    return warehouse.read(load.FILE_LANDING)


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the feed's empty strings and missing-value markers with nulls."""
    return cleaning.normalize_nulls(_read_feed(spark, data_dir))


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed click date for each feed row."""
    return _select_raw_and_parsed(_read_feed(spark, data_dir), "click_date")


def parse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed clicks and conversions for each feed row."""
    return _select_raw_and_parsed(_read_feed(spark, data_dir), "clicks", "conversions")


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed revenue and commission for each feed row."""
    return _select_raw_and_parsed(
        _read_feed(spark, data_dir), "revenue", "commission_paid"
    )


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's optional labels, filling missing values with `Unknown`."""
    labels = normalize_nulls(spark, data_dir).select(
        "row_id", *cleaning.OPTIONAL_LABELS
    )
    return cleaning.fill_unknown(labels)


def tag_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row with its parsed values and any failed validation rules."""
    return cleaning.validate(_read_feed(spark, data_dir)).drop("raw_data")


def feed_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's valid rows with typed columns."""
    return cleaning.clean_feed(_read_feed(spark, data_dir))


def feed_quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the feed's invalid rows with their rejection reasons and raw values."""
    warehouse = create_trial_warehouse(spark, data_dir)
    load.append_quarantine(
        warehouse, cleaning.validate(_read_feed(spark, data_dir)), RUN_ID
    )
    return warehouse.read(QUARANTINE).drop("quarantined_at")


def load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows a load would accept and reject, without writing anything."""
    return cleaning.load_summary(cleaning.validate(_read_feed(spark, data_dir)))


def reject_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validation rule's failure rate per month."""
    return profiling.reject_rate_by_month(
        cleaning.validate(_read_feed(spark, data_dir))
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed column's missing, unparseable and distinct values, and value lengths."""
    return profiling.column_profile(_read_feed(spark, data_dir))


def feed_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily row counts with the day-of-week baseline to detect missing source data."""
    return profiling.daily_volume(_read_feed(spark, data_dir))


def partner_load_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partners that a full load of the feed would add, remove or change."""
    existing = read_table(spark, data_dir, "dim_partner")
    incoming = star.dim_partner(feed_clean_rows(spark, data_dir))
    return reconciliation.partner_changes(existing, incoming)


def partner_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partners with conflicting names or types in the feed."""
    return profiling.attribute_conflicts(feed_clean_rows(spark, data_dir))


def partner_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group partner ids linked by shared names, and add each group's size and revenue."""
    return aliases.alias_groups(feed_clean_rows(spark, data_dir))

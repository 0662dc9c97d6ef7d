"""Data quality queries for the stored star schema and the quarantine table."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators import audits, constraints, quarantine
from tallystar.plans import maintenance
from tallystar.sources.tables import read_table, read_tables
from tallystar.sources.workspace import create_work_folder


def star_constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows violating each not-null, range and length constraint of the star schema."""
    tables = {
        name: read_table(spark, data_dir, name) for name in constraints.STAR_RULES
    }
    return constraints.constraint_report(tables)


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate and null values in the star schema keys and the source row IDs."""
    row_id_keys = (
        ("fact_performance", "source_row_id"),
        ("performance_feed", "row_id"),
    )
    keys = (*constraints.STAR_KEYS, *row_id_keys)
    tables = {name: read_table(spark, data_dir, name) for name, _ in keys}
    return constraints.key_report(tables, keys)


def fact_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned fact rows whose partner or campaign is missing from its dimension."""
    tables = read_tables(
        spark, data_dir, "fact_performance", "dim_partner", "dim_campaign"
    )
    return constraints.orphan_report(*tables)


def fact_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report grain keys shared by multiple fact rows and the revenue added by exact duplicates."""
    return audits.audit_grain(read_table(spark, data_dir, "fact_performance"))


def row_lineage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report source row IDs found in neither or both of the fact and quarantine tables."""
    tables = read_tables(spark, data_dir, "fact_performance", "performance_quarantine")
    return audits.lineage_gaps(*tables)


def load_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lag between click date and warehouse load date for each month."""
    return audits.load_lag(read_table(spark, data_dir, "fact_performance"))


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarantined rows per combination of reasons."""
    return quarantine.quarantine_report(
        read_table(spark, data_dir, "performance_quarantine")
    )


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 25 quarantined rows per reason."""
    return quarantine.review_sample(
        read_table(spark, data_dir, "performance_quarantine")
    )


def quarantine_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export quarantined rows in feed format and return them with their original raw values."""
    quarantine_df = read_table(spark, data_dir, "performance_quarantine")
    return maintenance.restore_quarantine(quarantine_df, create_work_folder(spark))

"""Readers for the input tables, each a Parquet file or folder under a shared data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallystar import schemas

SCHEMAS = {
    "performance_feed": schemas.FEED,
    "feed_updates": schemas.FEED_UPDATES,
    "feed_files": schemas.FEED_FILES,
    "dim_partner": schemas.DIM_PARTNER,
    "dim_campaign": schemas.DIM_CAMPAIGN,
    "fact_performance": schemas.FACT,
    "performance_quarantine": schemas.QUARANTINE,
    "revenue_history": schemas.REVENUE_HISTORY,
    "retention_spend": schemas.RETENTION_SPEND,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table under `data_dir`."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_fact_and_partners(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the fact table and partner dimension, the inputs to most partner reports."""
    return read_tables(spark, data_dir, "fact_performance", "dim_partner")

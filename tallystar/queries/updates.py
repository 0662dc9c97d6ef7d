"""Queries that merge incremental loads into the existing warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallystar.operators import cleaning
from tallystar.plans import maintenance
from tallystar.plans.maintenance import IncrementalLoad
from tallystar.queries.trial import RUN_ID, create_trial_warehouse
from tallystar.sources.releases import Table
from tallystar.sources.tables import read_table, read_tables
from tallystar.sources.warehouse import (
    DIM_CAMPAIGN,
    DIM_PARTNER,
    FACT,
    QUARANTINE,
    STAR_TABLES,
)
from tallystar.sources.workspace import materialize


def _read_validated_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.validate(read_table(spark, data_dir, "feed_updates"))


def _build_incremental_load(
    spark: SparkSession, data_dir: str, *stored: Table
) -> IncrementalLoad:
    warehouse = create_trial_warehouse(spark, data_dir, *stored)
    return IncrementalLoad(warehouse, _read_validated_updates(spark, data_dir), RUN_ID)


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late and corrected rows and return the full fact table with a `change` column."""
    warehouse = create_trial_warehouse(spark, data_dir, FACT, DIM_CAMPAIGN)
    load = IncrementalLoad(
        warehouse, materialize(_read_validated_updates(spark, data_dir)), RUN_ID
    )
    load.set_aside()
    load.extend_campaigns()
    merged_df = load.merge_facts()
    load.publish()
    return merged_df.drop("loaded_at")


def warehouse_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the loads in order and return a summary of the warehouse after each one."""
    warehouse = create_trial_warehouse(spark, data_dir, *STAR_TABLES, QUARANTINE)
    updates_df, initial_partners_df = read_tables(
        spark, data_dir, "feed_updates", "dim_partner"
    )
    summaries = [
        maintenance.describe_release(warehouse.current(), initial_partners_df, 0).limit(
            0
        )
    ]
    for (load_id,) in sorted(updates_df.select("load_id").distinct().collect()):
        batch_df = updates_df.filter(col("load_id") == load_id)
        maintenance.apply_updates(warehouse, batch_df, str(load_id))
        summaries.append(
            maintenance.describe_release(
                warehouse.current(), initial_partners_df, load_id
            )
        )
    return reduce(DataFrame.union, summaries)


def dim_partner_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert partners from the updates and return the dimension with a `change` column."""
    load = _build_incremental_load(spark, data_dir, DIM_PARTNER)
    merged_df = load.merge_partners()
    load.publish()
    return merged_df


def dim_campaign_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new campaigns from the updates into the dimension, preserving existing IDs."""
    load = _build_incremental_load(spark, data_dir, DIM_CAMPAIGN)
    campaigns_df = load.extend_campaigns()
    load.publish()
    return campaigns_df


def dim_partner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each partner's name and type."""
    input_dfs = read_tables(spark, data_dir, "dim_partner", "feed_updates")
    return maintenance.rebuild_partner_history(
        create_trial_warehouse(spark, data_dir), *input_dfs, RUN_ID
    )


def monthly_revenue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the updates to the monthly revenue aggregate and return the restated totals."""
    load = _build_incremental_load(spark, data_dir, FACT)
    restated_df = load.refresh_ledger()
    load.publish()
    return restated_df


def quarantine_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover quarantined rows that the source has corrected and return each row's status."""
    load = _build_incremental_load(spark, data_dir, FACT, QUARANTINE)
    status_df = load.recover_rejects()
    load.publish()
    repair_fields = ("partner_id", "click_date", "revenue", "commission_paid")
    repair_columns = {name: col(f"repair.{name}") for name in repair_fields}
    result_df = status_df.withColumn("repair_update_id", col("repair.update_id"))
    return result_df.withColumns(repair_columns).drop("repair")


def fact_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the fact table, deduplicated on its grain and measures."""
    warehouse = create_trial_warehouse(spark, data_dir, FACT)
    return maintenance.deduplicate_fact(warehouse, RUN_ID).drop("loaded_at")

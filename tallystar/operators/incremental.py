"""Merge incremental updates into a stored star schema without a full reload.

`updates` are clean rows that also have `sent_at` and a unique `update_id`. The latest version of
a record is the one with the highest `sent_at`, with ties broken by `update_id` (arrival order).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    current_timestamp,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallystar.functions.arithmetic import money_or_zero
from tallystar.functions.dates import truncate_to_month
from tallystar.operators import ordered
from tallystar.operators.screening import apply_bloom_filter, sure_misses
from tallystar.operators.star import campaign_names, with_campaign_ids
from tallystar.schemas import DIM_PARTNER, FACT, FACT_EXTRACT
from tallystar.sources.workspace import checkpoint


def latest_versions(updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key, using an aggregate to deduplicate before the shuffle."""
    order_columns = [name for name in ("sent_at", "update_id") if name not in keys]
    value_columns = [
        name for name in updates.columns if name not in (*keys, *order_columns)
    ]
    latest = updates.groupBy(*keys).agg(
        F.max(struct(*order_columns, *value_columns)).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(*updates.columns)


def current_rows(updates: DataFrame) -> DataFrame:
    """Return the latest version of each source row, dropping updates with no `source_row_id`."""
    return latest_versions(
        updates.filter("source_row_id IS NOT NULL"), ["source_row_id"]
    )


def filter_stale_updates(latest: DataFrame, applied: DataFrame, key: str) -> DataFrame:
    """Keep the `latest_versions` that are newer than every `applied` update with the same key."""
    version = struct("sent_at", "update_id")
    matched = applied.join(latest.select(key), key, "left_semi")
    stored_versions = matched.groupBy(key).agg(F.max(version).alias("stored"))
    is_newer = col("stored").isNull() | (version > col("stored"))
    return (
        latest.join(stored_versions, key, "left")
        .filter(is_newer)
        .select(*latest.columns)
    )


def upsert_partners(partners: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each partner's latest name and type, recording the change type in `change`."""
    attributes = struct("partner_name", "partner_type")
    partner_updates = updates.select(*DIM_PARTNER.names, "sent_at", "update_id")
    incoming = latest_versions(partner_updates, ["partner_id"]).select(
        "partner_id", attributes.alias("new")
    )
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "inserted")
        .when(old != new, "updated")
        .otherwise("unchanged")
    )
    return (
        partners.select("partner_id", attributes.alias("old"))
        .join(incoming, "partner_id", "full")
        .select(
            "partner_id", coalesce(new, old).alias("state"), change_type.alias("change")
        )
        .select("partner_id", "state.*", "change")
    )


def find_new_campaigns(campaigns: DataFrame, updates: DataFrame) -> DataFrame:
    """Return campaigns missing from the dimension, numbered after its maximum id in name order."""
    existing = campaigns.select("campaign_name", lit(True).alias("known"))
    new_names = (
        campaign_names(updates)
        .join(existing, "campaign_name", "left")
        .filter("known IS NULL")
    )
    return _assign_surrogate_keys(
        campaigns, "campaign_id", new_names.drop("known"), "campaign_name"
    )


def build_partner_history(partners: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each partner's name and type, starting from the stored row.

    Updates can be heavily skewed towards one partner, so the windows run over slices.
    """
    partner_updates = updates.select(*DIM_PARTNER.names, "sent_at", "update_id")
    versions = latest_versions(partner_updates, ["partner_id", "sent_at"]).drop(
        "update_id"
    )
    timeline = versions.unionByName(partners, allowMissingColumns=True)
    sliced = ordered.sort_into_slices(
        timeline, [asc_nulls_first("sent_at")], by=["partner_id"]
    )

    attributes = struct("partner_name", "partner_type")
    lagged = ordered.with_previous(sliced, "previous", attributes)
    changes = checkpoint(
        lagged.filter(~attributes.eqNullSafe(col("previous"))).drop("previous")
    )
    periods = ordered.with_next(changes, "valid_to", col("sent_at"))
    return ordered.with_running_totals(periods, version=lit(1)).select(
        "partner_id",
        "version",
        "partner_name",
        "partner_type",
        col("sent_at").alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def find_superseded_facts(fact: DataFrame, current: DataFrame) -> DataFrame:
    """Return the stored facts that the `current_rows` replace."""
    return fact.join(current, "source_row_id", "left_semi")


def mark_superseded(fact: DataFrame, current: DataFrame) -> DataFrame:
    """Add a `superseded` flag showing whether the `current_rows` replace each stored fact.

    With `current` materialized, this is a plain left join, so Spark can split skewed keys.
    """
    updated_keys = current.select("source_row_id", lit(True).alias("superseded"))
    return fact.join(updated_keys, "source_row_id", "left").fillna(
        {"superseded": False}
    )


def fact_changes(
    fact: DataFrame, superseded: DataFrame, current: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Convert the `current_rows` to facts, with `change` marking each as updated or inserted.

    An updated row reuses the lowest id of the facts it replaces (see `find_superseded_facts`).
    Inserted rows are numbered after the maximum stored id, in source order. A row with unchanged
    values keeps its `loaded_at`, so applying the same updates is idempotent.
    """
    values = struct(*FACT_EXTRACT.names)
    stored = struct("fact_id", "loaded_at", values.alias("values"))
    first_stored = superseded.groupBy("source_row_id").agg(
        F.min(stored).alias("stored")
    )
    joined = checkpoint(
        with_campaign_ids(current, campaigns).join(
            first_stored, "source_row_id", "left"
        )
    )

    preserved_loaded_at = when(values == col("stored.values"), col("stored.loaded_at"))
    updated = joined.filter("stored IS NOT NULL").withColumns(
        {
            "fact_id": col("stored.fact_id"),
            "loaded_at": preserved_loaded_at.otherwise(current_timestamp()),
            "change": lit("updated"),
        }
    )
    unmatched = joined.filter("stored IS NULL").drop("stored")
    inserted = _assign_surrogate_keys(
        fact, "fact_id", unmatched, "source_row_id"
    ).withColumns({"loaded_at": current_timestamp(), "change": lit("inserted")})
    return updated.select(*FACT.names, "change").unionByName(inserted)


def monthly_ledger(fact: DataFrame) -> DataFrame:
    """Aggregate `fact_rows` and `revenue` per partner and month.

    Both measures are additive, so they can be maintained incrementally.
    """
    return _aggregate_ledger(fact, lit(1))


def ledger_changes(superseded: DataFrame, current: DataFrame) -> DataFrame:
    """Compute ledger deltas from replacing `superseded` with `current`; omit unchanged groups."""
    columns = ("partner_id", "click_date", "revenue")
    retractions = superseded.select(*columns, lit(-1).alias("sign"))
    additions = current.select(*columns, lit(1).alias("sign"))
    deltas = _aggregate_ledger(retractions.unionByName(additions), col("sign"))
    return deltas.filter("fact_rows != 0 OR revenue != 0")


def apply_ledger_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the `ledger_changes` to the ledger and drop groups left with no fact rows.

    Groups that the Bloom filter shows to be unchanged bypass the shuffle.
    """
    changed_keys = changes.select("partner_id", "month")
    merged = (
        apply_bloom_filter(ledger, changed_keys)
        .unionByName(changes)
        .groupBy("partner_id", "month")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            money_or_zero(F.sum("revenue")).alias("revenue"),
        )
        .filter("fact_rows != 0")
    )
    return merged.unionByName(sure_misses(ledger, changed_keys))


def restatements(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Return before and after totals per changed group. `ledger` must already include `changes`."""
    group_key = struct("partner_id", "month").alias("group")
    rows_after = zeroifnull("fact_rows")
    revenue_after = money_or_zero("revenue")
    return (
        changes.select(group_key, struct("fact_rows", "revenue").alias("net"))
        .join(ledger.select(group_key, "fact_rows", "revenue"), "group", "left")
        .select(
            "group.*",
            (rows_after - col("net.fact_rows")).alias("rows_before"),
            rows_after.alias("rows_after"),
            money_or_zero(revenue_after - col("net.revenue")).alias("revenue_before"),
            revenue_after.alias("revenue_after"),
            col("net.revenue").alias("revenue_change"),
        )
    )


def _aggregate_ledger(df: DataFrame, sign: Column) -> DataFrame:
    signed_revenue = when(sign > 0, col("revenue")).otherwise(-col("revenue"))
    return df.groupBy("partner_id", truncate_to_month("click_date").alias("month")).agg(
        F.sum(sign).alias("fact_rows"),
        money_or_zero(F.sum(signed_revenue)).alias("revenue"),
    )


def _assign_surrogate_keys(
    stored: DataFrame, key: str, new_rows: DataFrame, order_column: str
) -> DataFrame:
    max_id = stored.agg(zeroifnull(F.max(key))).scalar()
    return ordered.add_row_numbers(new_rows, key, [order_column]).withColumn(
        key, col(key) + max_id
    )

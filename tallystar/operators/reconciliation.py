"""Reconcile two DataFrames that are expected to match."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from tallystar.operators.health import HEALTH_SCHEMA, assess_health
from tallystar.operators.rollups import partner_months
from tallystar.schemas import DIM_PARTNER


def reconcile(
    left: DataFrame, right: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the keys whose rows differ, using null-safe equality. Keys must be unique per side.

    `differing_columns` lists the columns that differ. `left` and `right` are structs of each
    side's values, or null if the key is missing from that side.
    """

    def pack_columns(df: DataFrame, side: str) -> DataFrame:
        return df.select(struct(*keys).alias("key"), struct(*columns).alias(side))

    left_row = col("left")
    right_row = col("right")
    mismatches = [
        when(~left_row[name].eqNullSafe(right_row[name]), name) for name in columns
    ]
    return (
        pack_columns(left, "left")
        .join(pack_columns(right, "right"), "key", "full")
        .filter(~left_row.eqNullSafe(right_row))
        .select(
            "key.*",
            concat_ws(",", *mismatches).alias("differing_columns"),
            left_row,
            right_row,
        )
    )


def partner_changes(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Return the partners `added`, `removed` or `changed` between two dimension snapshots."""
    change_type = (
        when(col("left").isNull(), "added")
        .when(col("right").isNull(), "removed")
        .otherwise("changed")
    )
    return reconcile(
        stored, new, ["partner_id"], ["partner_name", "partner_type"]
    ).select(
        "partner_id",
        change_type.alias("change"),
        col("left.partner_name").alias("stored_name"),
        col("right.partner_name").alias("new_name"),
        col("left.partner_type").alias("stored_type"),
        col("right.partner_type").alias("new_type"),
    )


def midpoint_disagreements(fact: DataFrame, partners: DataFrame) -> DataFrame:
    """Return the partners whose health metrics differ between the two midpoint strategies."""
    monthly = partner_months(fact)
    metric_columns = [
        name for name in HEALTH_SCHEMA.names if name not in DIM_PARTNER.names
    ]
    elapsed = assess_health(monthly, partners, "elapsed")
    calendar = assess_health(monthly, partners, "calendar")
    return reconcile(elapsed, calendar, ["partner_id"], metric_columns).select(
        "partner_id",
        "differing_columns",
        col("left.pct_change").alias("elapsed_pct_change"),
        col("right.pct_change").alias("calendar_pct_change"),
        col("left.health_segment").alias("elapsed_segment"),
        col("right.health_segment").alias("calendar_segment"),
    )

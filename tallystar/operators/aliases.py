"""Identify partners that re-registered under a new id by matching on normalized names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, regexp_replace, translate, trim

from tallystar.functions.arithmetic import money_sum
from tallystar.operators.components import connected_components
from tallystar.operators.skew import lookup_join, with_group_aggregates
from tallystar.sources.workspace import materialize

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalize_name(name: Column) -> Column:
    """Lowercase ASCII letters, collapse repeated spaces and trim leading and trailing spaces."""
    return trim(regexp_replace(translate(name, _UPPER, _UPPER.lower()), " +", " "))


def alias_groups(clean: DataFrame) -> DataFrame:
    """Group partner ids transitively by name, adding each group's minimum id, size and revenue."""
    name_variants = materialize(
        clean.groupBy("partner_id", "partner_name")
        .agg(F.sum("revenue").alias("revenue"))
        .select(
            "partner_id", normalize_name(col("partner_name")).alias("form"), "revenue"
        )
    )
    # Link each id only to the minimum id with the same name to avoid generating all pairs.
    named_ids = name_variants.filter("form != ''").select(
        col("partner_id").alias("high"), "form"
    )
    min_id_by_name = named_ids.groupBy("form").agg(F.min("high").alias("low"))
    edges = (
        lookup_join(named_ids, min_id_by_name, "form")
        .filter("high != low")
        .drop("form")
    )
    roots = connected_components(edges).toDF("partner_id", "root")

    members = (
        name_variants.groupBy("partner_id")
        .agg(F.sum("revenue").alias("revenue"))
        .join(roots, "partner_id", "left")
        .select(
            "partner_id", coalesce("root", "partner_id").alias("group_id"), "revenue"
        )
    )
    aggregates = (
        count("*").alias("group_size"),
        money_sum("revenue").alias("group_revenue"),
    )
    return with_group_aggregates(members, "group_id", *aggregates).drop("revenue")

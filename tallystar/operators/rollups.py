"""Per-partner rollups of the fact table, on which most reports are built.

Facts are summed before any join or window. Partial aggregation then reduces even the largest
partner to one row per month on the map side, so downstream steps have no hot keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
)

from tallystar.functions.arithmetic import money_sum
from tallystar.functions.dates import month_number, truncate_to_month
from tallystar.schemas import REVENUE_HISTORY


def partner_totals(fact: DataFrame, *more: Column) -> DataFrame:
    """Compute `total_revenue` and any extra aggregates per `partner_id`."""
    return fact.groupBy("partner_id").agg(
        money_sum("revenue").alias("total_revenue"), *more
    )


def partner_months(fact: DataFrame, *more: Column) -> DataFrame:
    """Compute `monthly_revenue` and any extra aggregates per `partner_id` and active `month`."""
    return fact.groupBy(
        "partner_id", truncate_to_month("click_date").alias("month")
    ).agg(money_sum("revenue").alias("monthly_revenue"), *more)


def programme(rollup: DataFrame, *more: Column) -> Column:
    """Return a rollup's programme-wide aggregates as a struct-valued scalar subquery.

    It holds the sum of each measure under the measure's name, `first_month` and `last_month`
    if the rollup is monthly, and any extra aggregates. Because the subquery reads all the
    measures, Spark reuses the rollup's shuffle and scans the fact table only once.
    """
    measures = [name for name in rollup.columns if name not in ("partner_id", "month")]
    aggs = [F.sum(name).alias(name) for name in measures]
    if "month" in rollup.columns:
        aggs += [
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
        ]
    return rollup.agg(struct(*aggs, *more)).scalar()


def join_partners(rollup: DataFrame, partners: DataFrame) -> DataFrame:
    """Join a rollup to the partner dimension, dropping unmatched partners."""
    dimension = partners.withColumnRenamed("partner_id", "key").filter(
        col("key").isNotNull()
    )
    # Plain equality would push a not-null filter down to the fact table scan, and `programme`,
    # which also counts facts without a partner, could no longer reuse that scan.
    return rollup.join(dimension, col("partner_id").eqNullSafe(col("key"))).drop("key")


def monthly_partner_revenue(fact: DataFrame, partners: DataFrame) -> DataFrame:
    """Build the forecast input: monthly revenue per known partner, with its name and type."""
    return (
        partner_months(fact).join(partners, "partner_id").select(*REVENUE_HISTORY.names)
    )


def fill_missing_months(
    series: DataFrame, keys: list[str], until: Column | None = None
) -> DataFrame:
    """Fill gaps in each series from its first month through `until`, by default its last month.

    The input has one row per `keys` and `month`; its other columns are null in the added rows.
    `until` may refer to the series' own `last_month`. Each series is collected into a single map,
    whose size is bounded by the date range.
    """
    value_columns = [name for name in series.columns if name not in (*keys, "month")]
    collected = series.groupBy(*keys).agg(
        map_from_entries(collect_list(struct("month", struct(*value_columns)))).alias(
            "known"
        ),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
    )
    if until is not None:
        collected = collected.withColumn("last_month", until)
    offsets = sequence(lit(0), month_number("last_month") - month_number("first_month"))
    return (
        collected.withColumn("offset", explode(offsets))
        .withColumn("month", add_months("first_month", col("offset")))
        .withColumn("found", try_element_at("known", "month"))
        .select(*keys, "month", "found.*")
    )

"""Approximate aggregates from mergeable sketches, whose size does not grow with the group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from tallystar.functions.dates import month_number, truncate_to_month

QUANTILES = {"p50_revenue": 0.5, "p90_revenue": 0.9, "p99_revenue": 0.99}


def approx_active_partners(fact: DataFrame, log2_buckets: int = 13) -> DataFrame:
    """Estimate distinct partners per region for each month and its trailing twelve months.

    The trailing estimate merges the monthly HyperLogLog sketches, so facts are read once. The
    default size has a standard error of about 1.2%.
    """
    # Hash the ids because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("partner_id"), log2_buckets)
    monthly = (
        fact.filter("partner_id IS NOT NULL")
        .groupBy("region", truncate_to_month("click_date").alias("month"))
        .agg(count("*").alias("fact_rows"), sketch.alias("sketch"))
    )
    trailing_window = (
        Window.partitionBy("region").orderBy(month_number("month")).rangeBetween(-11, 0)
    )
    return monthly.select(
        "region",
        "month",
        "fact_rows",
        hll_sketch_estimate("sketch").alias("active_partners"),
        hll_sketch_estimate(hll_union_agg("sketch").over(trailing_window)).alias(
            "active_partners_12m"
        ),
    )


def approx_revenue_quantiles(
    fact: DataFrame, partners: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quantiles and the maximum of revenue per fact, by partner type and month.

    Each estimate is an actual value from the group, with relative rank error at most `rank_error`.
    """
    revenues = fact.filter("revenue IS NOT NULL AND partner_id IS NOT NULL").select(
        "partner_id", truncate_to_month("click_date").alias("month"), "revenue"
    )
    estimates = percentile_approx(
        "revenue", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        revenues.join(partners.select("partner_id", "partner_type"), "partner_id")
        .groupBy("partner_type", "month")
        .agg(
            count("*").alias("fact_rows"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max("revenue").alias("max_revenue"),
        )
    )

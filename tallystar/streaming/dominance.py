"""Find each region's heavy hitters by revenue, using memory independent of the partner count.

Each region keeps a weighted Misra-Gries summary, merged batch by batch as in Agarwal et al.,
"Mergeable Summaries" (2012). With k counters, no partner is undercounted by more than
1 / (k + 1) of the region's revenue.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    inline,
    row_number,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from tallystar.functions.arithmetic import decimal_lit, money_or_zero, money_sum
from tallystar.schemas import MONEY_TOTAL, TEXT, schema
from tallystar.sources.releases import Draft, Table
from tallystar.streaming.runner import StreamJob

MAX_COUNTERS = 400

REGION_SUMMARIES = Table(
    "region_summaries",
    schema(
        region=TEXT,
        region_revenue=MONEY_TOTAL,
        max_undercount=MONEY_TOTAL,
        counters=ArrayType(schema(revenue=MONEY_TOTAL, partner_id=TEXT)),
    ),
)


def merge_into_summaries(
    summaries_df: DataFrame, facts: DataFrame, counters: int
) -> DataFrame:
    """Merge facts, which must have positive revenue, into the region summaries.

    Sums are merged exactly, then the (k + 1)th largest is subtracted from the top k. Each task
    emits only its local top partners, so no single task receives all of a region's partners.
    """
    counters_df = summaries_df.select("region", inline("counters"))
    merged_df = (
        facts.select(*counters_df.columns)
        .unionByName(counters_df)
        .groupBy("region", "partner_id")
        .agg(money_sum("revenue").alias("revenue"))
    )
    rank = row_number().over(Window.partitionBy("region").orderBy(desc("revenue")))
    top_partners_df = merged_df.withColumn("rank", rank).filter(
        col("rank") <= counters + 1
    )
    batch_revenue_df = facts.groupBy("region").agg(
        money_sum("revenue").alias("region_revenue")
    )
    totals_df = summaries_df.drop("counters").unionByName(
        batch_revenue_df, allowMissingColumns=True
    )
    combined_df = top_partners_df.unionByName(totals_df, allowMissingColumns=True)
    is_top_k = col("rank") <= counters
    decrement = col("cut")
    regions_df = combined_df.groupBy("region").agg(
        money_sum("region_revenue").alias("region_revenue"),
        money_or_zero(F.max("max_undercount")).alias("cut_before"),
        money_or_zero(F.max(when(~is_top_k, col("revenue")))).alias("cut"),
        collect_list(when(is_top_k, struct("revenue", "partner_id"))).alias("leaders"),
    )
    decremented_counters = transform(
        F.filter("leaders", lambda counter: counter["revenue"] > decrement),
        lambda counter: counter.withField(
            "revenue", money_or_zero(counter["revenue"] - decrement)
        ),
    )
    return regions_df.select(
        "region",
        "region_revenue",
        money_or_zero(col("cut_before") + decrement).alias("max_undercount"),
        decremented_counters.alias("counters"),
    )


def track_dominant_partners(
    facts: DataFrame, counters: int = MAX_COUNTERS
) -> StreamJob:
    """Incrementally update `REGION_SUMMARIES`. Read the result with `dominant_partners`."""

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        merged_df = merge_into_summaries(
            draft.read(REGION_SUMMARIES), batch_df, counters
        )
        draft.replace(REGION_SUMMARIES, merged_df)

    positive_revenue_df = facts.filter("partner_id IS NOT NULL AND revenue > 0")
    return StreamJob(
        positive_revenue_df.select("region", "partner_id", "revenue"), write_batch
    )


def dominant_partners(summaries_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return partners that may reach `min_share` of their region, with a revenue lower bound.

    There are no false negatives as long as the summaries keep at least `1 / min_share` counters.
    """
    upper_bound = col("revenue") + col("max_undercount")
    return (
        summaries_df.select("*", inline("counters"))
        .filter(upper_bound >= col("region_revenue") * decimal_lit(min_share))
        .withColumnRenamed("revenue", "estimated_revenue")
        .select("region", "partner_id", "estimated_revenue", "region_revenue")
    )

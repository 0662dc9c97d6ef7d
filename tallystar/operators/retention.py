"""Retention reports: revenue by health segment and At Risk partners ranked for outreach."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    posexplode,
    sort_array,
    struct,
)

from tallystar.functions.arithmetic import money_sum, percent
from tallystar.operators.health import AT_RISK, assess_health
from tallystar.operators.rollups import partner_months, programme
from tallystar.schemas import DIM_PARTNER


def revenue_at_risk(fact: DataFrame, partners: DataFrame) -> DataFrame:
    """Compute partner count, revenue and share of total fact revenue per health segment."""
    monthly = partner_months(fact)
    segments = (
        assess_health(monthly, partners)
        .groupBy("health_segment")
        .agg(
            count("*").alias("num_partners"),
            money_sum("total_revenue").alias("total_revenue"),
        )
    )
    return _with_program_revenue_share(segments, monthly)


def retention_priority(fact: DataFrame, partners: DataFrame, top: int = 5) -> DataFrame:
    """Return the `top` At Risk partners by revenue, with their rank in `priority`."""
    monthly = partner_months(fact)
    top_at_risk = (
        assess_health(monthly, partners)
        .filter(col("health_segment") == AT_RISK)
        .orderBy(desc("total_revenue"), "partner_id")
        .limit(top)
    )
    output_columns = [*DIM_PARTNER.names, "total_revenue"]
    sorted_partners = sort_array(
        collect_list(struct(-col("total_revenue"), *output_columns, "pct_change"))
    )
    ranked = (
        top_at_risk.agg(sorted_partners.alias("shortlist"))
        .select(posexplode("shortlist").alias("index", "partner"))
        .select((col("index") + 1).alias("priority"), "partner.*")
    )
    return _with_program_revenue_share(ranked, monthly).select(
        "priority", *output_columns, "pct_of_program_revenue", "pct_change"
    )


def _with_program_revenue_share(df: DataFrame, monthly: DataFrame) -> DataFrame:
    return (
        df.withColumn("all", programme(monthly))
        .withColumn(
            "pct_of_program_revenue", percent("total_revenue", "all.monthly_revenue", 1)
        )
        .drop("all")
    )

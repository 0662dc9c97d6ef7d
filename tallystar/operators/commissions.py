"""Partner commission analysis: effective rates, rate changes and outlier detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from tallystar.functions.arithmetic import decimal_lit, money_sum, percent
from tallystar.operators import health
from tallystar.operators.rollups import partner_months, partner_totals, join_partners
from tallystar.operators.skew import lookup_join, with_group_aggregates
from tallystar.schemas import DIM_PARTNER, RATE


def effective_commission_rate(fact: DataFrame, partners: DataFrame) -> DataFrame:
    """Compare each known partner's commission, as a percentage of revenue, with its type's rate."""
    totals = partner_totals(
        fact, money_sum("commission_paid").alias("total_commission")
    )
    type_rate = percent(F.sum("total_commission"), F.sum("total_revenue"), 2).alias(
        "type_rate_pct"
    )
    rate_gap = col("effective_rate_pct") - col("type_rate_pct")
    return (
        with_group_aggregates(
            totals.join(partners, "partner_id"), "partner_type", type_rate
        )
        .select(
            *DIM_PARTNER.names,
            "total_revenue",
            "total_commission",
            percent("total_commission", "total_revenue", 2).alias("effective_rate_pct"),
            "type_rate_pct",
        )
        .withColumn("rate_gap_pct", rate_gap.cast(RATE))
    )


def paired_amount_aggregates() -> list[Column]:
    """Return `rated_revenue` and `rated_commission` sums over rows with both amounts non-null."""
    revenue = col("revenue")
    commission = col("commission_paid")
    return [
        F.sum(when(commission.isNotNull(), revenue)).alias("rated_revenue"),
        F.sum(when(revenue.isNotNull(), commission)).alias("rated_commission"),
    ]


def commission_rate_shift(
    fact: DataFrame,
    partners: DataFrame,
    band: health.ToleranceBand = health.DEFAULT_BAND,
) -> DataFrame:
    """Return the share of At Risk partners by type and by rate change between the two halves."""

    def aggregate_rate(half: str) -> Column:
        revenue = F.sum(health.value_in_half(half, "rated_revenue"))
        commission = F.sum(health.value_in_half(half, "rated_commission"))
        return when(revenue > 0, percent(commission, revenue, 2)).alias(f"{half}_rate")

    monthly_by_half = health.split_halves(
        partner_months(fact, *paired_amount_aggregates())
    )
    totals = health.half_totals(monthly_by_half, *map(aggregate_rate, health.HALVES))
    first_rate = col("first_rate")
    second_rate = col("second_rate")
    rate_change = when(first_rate.isNull() | second_rate.isNull(), "unknown").otherwise(
        band.label(first_rate, second_rate, "cut", "steady", "raised")
    )
    return (
        health.classify_health(join_partners(totals, partners))
        .groupBy("partner_type", rate_change.alias("rate_move"))
        .agg(
            count("*").alias("num_partners"),
            count_if(col("health_segment") == health.AT_RISK).alias("at_risk"),
        )
        .withColumn("at_risk_pct", percent("at_risk", "num_partners", 1))
    )


def basis_points(commission: Column, revenue: Column) -> Column:
    """Return a row's rate in basis points, rounded half away from zero; revenue must be positive.

    Bigint arithmetic on cents is exact and avoids a high-precision decimal division per row.
    """
    commission_cents = (commission * 100).cast("bigint")
    revenue_cents = (revenue * 100).cast("bigint")
    numerator = commission_cents * 20_000 + when(
        commission_cents < 0, -revenue_cents
    ).otherwise(revenue_cents)
    return call_function("div", numerator, revenue_cents * 2)


def rate_quartiles(rates: DataFrame, keys: list[str]) -> DataFrame:
    """Return each group's exact `rate` quartiles (`lower`, `median`, `upper`) and `rows` count.

    The window runs over a histogram of whole basis points rather than the group's rows.
    """
    group_window = Window.partitionBy(*keys)
    histogram = rates.groupBy(*keys, "rate").count()
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("count").over(group_window.orderBy("rate")),
            "rows": F.sum("count").over(group_window),
        }
    )
    quartiles = (
        F.min(when(col("reached") * 4 >= col("rows") * quartile, col("rate"))).alias(
            name
        )
        for quartile, name in enumerate(("lower", "median", "upper"), 1)
    )
    return cumulative.groupBy(*keys, "rows").agg(*quartiles)


def commission_outliers(
    fact: DataFrame,
    min_facts: int = 10,
    iqr_multiplier: float = 3,
    min_iqr_pct: float = 1,
) -> DataFrame:
    """Return facts whose rate is more than `iqr_multiplier` IQRs outside their partner's quartiles.

    The interquartile range (IQR) is floored at `min_iqr_pct` so that rounding differences are not
    flagged for fixed-rate partners.
    """
    rate = col("rate")
    lower = col("lower")
    upper = col("upper")
    rates = fact.filter(
        "partner_id IS NOT NULL AND commission_paid IS NOT NULL AND revenue > 0"
    ).select(
        "fact_id",
        "partner_id",
        "revenue",
        "commission_paid",
        basis_points(col("commission_paid"), col("revenue")).alias("rate"),
    )
    quartiles = rate_quartiles(rates, ["partner_id"]).filter(col("rows") >= min_facts)
    tolerance = greatest(upper - lower, lit(round(min_iqr_pct * 100))) * iqr_multiplier
    rate_columns = {
        "rate_pct": rate,
        "lower_quartile_pct": lower,
        "upper_quartile_pct": upper,
    }
    return (
        lookup_join(rates, quartiles, "partner_id")
        .filter((rate < lower - tolerance) | (rate > upper + tolerance))
        .select(
            "fact_id",
            "partner_id",
            "revenue",
            "commission_paid",
            *(
                (value * decimal_lit(0.01)).cast(RATE).alias(name)
                for name, value in rate_columns.items()
            ),
        )
    )

"""Partner health diagnostics: significance testing and decomposition of revenue changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    least,
    log,
    log1p,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from tallystar.operators import health
from tallystar.operators.health import HALVES, value_in_half
from tallystar.operators.rollups import partner_months, join_partners
from tallystar.schemas import DIM_PARTNER, MONEY_TOTAL

_FUNNEL_METRICS = ("clicks", "conversions", "revenue")


def health_evidence(
    fact: DataFrame,
    partners: DataFrame,
    standard_errors: float = 2,
    min_months: int = 4,
) -> DataFrame:
    """Return partner health with the `standard_error` of the change in average monthly revenue.

    A small partner's revenue can vary by more than ten percent by chance alone. `evidence` is
    `clear` if the change exceeds the given number of `standard_errors`, otherwise `within noise`.
    It is `too few months` if either half has fewer than `min_months` months with revenue.
    """
    variances = (
        var_samp(value_in_half(half, "monthly_revenue")).alias(f"{half}_variance")
        for half in HALVES
    )
    totals = health.half_totals(health.split_halves(partner_months(fact)), *variances)
    first_avg, second_avg = (col(f"{half}_half_avg_monthly_revenue") for half in HALVES)
    std_error = when(
        least("first_months", "second_months") >= min_months,
        sqrt(sum(try_divide(f"{half}_variance", f"{half}_months") for half in HALVES)),
    )
    evidence = (
        when(std_error.isNull(), "too few months")
        .when(F.abs(second_avg - first_avg) > std_error * standard_errors, "clear")
        .otherwise("within noise")
    )
    return health.classify_health(join_partners(totals, partners)).select(
        *DIM_PARTNER.names,
        "pct_change",
        "health_segment",
        (second_avg - first_avg).cast(MONEY_TOTAL).alias("monthly_change"),
        std_error.alias("standard_error"),
        evidence.alias("evidence"),
    )


def decompose_revenue_change(fact: DataFrame, partners: DataFrame) -> DataFrame:
    """Decompose each known partner's change in average monthly revenue into three factor effects.

    Revenue is traffic times conversion rate times order value. Weighting each factor's log change
    by the logarithmic mean of the two revenues (LMDI) makes the effects independent of factor
    order. Effects use only rows with all three measures and require positive sums in both halves.
    The residual is reported as `unexplained`, so every partner with both averages has a row whose
    components sum to `monthly_change`.
    """
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in _FUNNEL_METRICS))
    metric_sums = (
        F.sum(when(is_complete, col(name))).alias(name) for name in _FUNNEL_METRICS
    )
    half_revenues = (value_in_half(half, "monthly_revenue") for half in HALVES)
    first_avg, second_avg = (
        try_divide(F.sum(revenue).cast("double"), count(revenue))
        for revenue in half_revenues
    )
    partner_factors = (
        health.split_halves(partner_months(fact, *metric_sums))
        .groupBy("partner_id")
        .agg(
            (second_avg - first_avg).alias("monthly_change"),
            *map(_aggregate_revenue_factors, HALVES),
        )
    )

    revenue_change = col("second.revenue") - col("first.revenue")
    log_growth = log1p(revenue_change / col("first.revenue"))
    log_mean = coalesce(try_divide(revenue_change, log_growth), "first.revenue")

    def compute_effect(factor: str) -> Column:
        ratio = col(f"second.{factor}") / col(f"first.{factor}")
        return zeroifnull(log_mean * log(ratio)).alias(f"{factor}_effect")

    return join_partners(
        partner_factors.dropna(subset="monthly_change"), partners
    ).select(
        *DIM_PARTNER.names,
        "monthly_change",
        *map(compute_effect, ("traffic", "conversion_rate", "order_value")),
        (col("monthly_change") - zeroifnull(revenue_change)).alias("unexplained"),
    )


def _aggregate_revenue_factors(half: str) -> Column:
    """Aggregate a half's average monthly revenue and its factors; null unless all are positive."""
    clicks, conversions, revenue = (
        F.sum(value_in_half(half, name)).cast("double") for name in _FUNNEL_METRICS
    )
    month_count = count(value_in_half(half, "revenue"))
    factors = struct(
        (revenue / month_count).alias("revenue"),
        (clicks / month_count).alias("traffic"),
        (conversions / clicks).alias("conversion_rate"),
        (revenue / conversions).alias("order_value"),
    )
    return when(least(clicks, conversions, revenue) > 0, factors).alias(half)

"""Estimate the revenue effect of commission rate cuts using difference-in-differences."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from tallystar.functions.arithmetic import money_sum
from tallystar.functions.dates import month_number
from tallystar.operators.commissions import paired_amount_aggregates
from tallystar.operators.rollups import partner_months, programme
from tallystar.operators.skew import lookup_join
from tallystar.schemas import MONEY_TOTAL
from tallystar.sources.workspace import checkpoint

_Z_95 = 1.96


def find_candidate_cuts(
    fact: DataFrame, months: int, confirmation_months: int, min_cut: float
) -> DataFrame:
    """Return partner months where a cut is observable, with revenue for `months` before and after.

    A month is a cut if the rates of the `confirmation_months` active months starting with it are
    all more than `min_cut` below those of the same number of preceding active months. This filters
    out noise and one-off payment errors. If a partner churns sooner, all its remaining payments
    must be that low. Inactive months count as zero revenue, and only the table's final months,
    where churn cannot be detected yet, are excluded.
    `first_cut` is the month of the partner's earliest cut, or null.
    """
    partner_window = Window.partitionBy("partner_id")
    month_window = partner_window.orderBy(month_number("month"))
    pre_window = month_window.rowsBetween(-confirmation_months, -1)
    post_window = month_window.rowsBetween(0, confirmation_months - 1)
    revenue = F.sum("monthly_revenue")
    rate = col("rated_commission").cast("double") / col("rated_revenue")
    payment_rate = when(
        col("revenue") > 0, col("commission_paid").cast("double") / col("revenue")
    )
    monthly = partner_months(
        fact.filter("partner_id IS NOT NULL"),
        *paired_amount_aggregates(),
        F.max(payment_rate).alias("top_rate"),
    )
    is_retained = count("*").over(post_window) == confirmation_months
    max_post_rate = when(is_retained, F.max(rate).over(post_window)).otherwise(
        F.max("top_rate").over(post_window)
    )
    has_follow_up = add_months("month", confirmation_months - 1) <= col("last_month")
    return (
        monthly.withColumns(
            {
                "last_month": programme(monthly)["last_month"],
                "revenue_before": revenue.over(month_window.rangeBetween(-months, -1)),
                "revenue_after": revenue.over(month_window.rangeBetween(0, months - 1)),
            }
        )
        .filter("rated_revenue > 0 AND rated_commission >= 0")
        .withColumns(
            {
                "visible": (count("*").over(pre_window) == confirmation_months)
                & has_follow_up,
                "rate_kept": try_divide(
                    F.min(rate).over(post_window), F.min(rate).over(pre_window)
                ),
                "is_cut": max_post_rate < F.min(rate).over(pre_window) * (1 - min_cut),
            }
        )
        .filter("visible")
        .withColumn(
            "first_cut", F.min(when(col("is_cut"), col("month"))).over(partner_window)
        )
        .filter("revenue_before > 0")
        .select(
            "partner_id",
            "month",
            "first_cut",
            "rate_kept",
            "revenue_before",
            "revenue_after",
        )
    )


def commission_cut_effect(
    fact: DataFrame,
    partners: DataFrame,
    months: int = 6,
    confirmation_months: int = 3,
    min_cut: float = 0.1,
) -> DataFrame:
    """Estimate, per partner type, the revenue lost in the `months` from each partner's first cut.

    The counterfactual is that a partner's revenue would have followed its control group: never-cut
    partners of the same type for which a cut was observable in the same month. This controls for
    seasonality, trend and baseline churn. A type with no controls falls back to those of all types.

    `revenue_effect_pct` compares the treated partners' actual and expected revenue, including
    churned partners. It is negative for a loss, has a 95% confidence interval, and is null when
    there are no controls.
    """
    before, after = (
        col(name).cast("double") for name in ("revenue_before", "revenue_after")
    )
    candidates = checkpoint(
        find_candidate_cuts(fact, months, confirmation_months, min_cut)
        .join(partners.select("partner_id", "partner_type"), "partner_id")
        .withColumn("peers", struct("partner_type", "month"))
    )
    growth, rss = _ratio_and_rss(after, before)
    baseline = struct(
        growth.alias("growth"), (rss / F.sum(before * before)).alias("variance")
    )
    cuts = candidates.filter("month = first_cut").withColumn("norm", lit(None))
    for join_key in ("peers", "month"):
        baselines = (
            candidates.filter("first_cut IS NULL")
            .groupBy(join_key)
            .agg(baseline.alias("found"))
        )
        matched = lookup_join(cuts, baselines, join_key, "left")
        cuts = matched.withColumn("norm", coalesce("norm", "found")).drop("found")

    expected = before * col("norm.growth")
    revenue_ratio, rss = _ratio_and_rss(when(expected.isNotNull(), after), expected)
    # A small treated group can have low variance by chance, so use the control variance as a floor.
    variance = greatest(rss, F.sum(before * before * col("norm.variance")))
    margin = try_divide(_Z_95 * sqrt(variance), F.abs(F.sum(expected)))
    effects = {
        "revenue_effect_pct": revenue_ratio,
        "effect_low_pct": revenue_ratio - least(margin, F.abs(revenue_ratio)),
        "effect_high_pct": revenue_ratio + margin,
    }
    return cuts.groupBy("partner_type").agg(
        count("*").alias("cut_partners"),
        F.round(100 - 100 * avg("rate_kept"), 1).alias("avg_rate_cut_pct"),
        money_sum("revenue_before").alias("revenue_before"),
        money_sum("revenue_after").alias("revenue_after"),
        *(
            F.round(100 * factor - 100, 1).alias(name)
            for name, factor in effects.items()
        ),
        F.sum(expected - after).try_cast(MONEY_TOTAL).alias("estimated_revenue_lost"),
    )


def _ratio_and_rss(actual: Column, base: Column) -> tuple[Column, Column]:
    """Return aggregates for `sum(actual) / sum(base)` and its residual sum of squares."""
    ratio = try_divide(F.sum(actual), F.sum(base))
    rss = (
        F.sum(actual * actual)
        - 2 * ratio * F.sum(actual * base)
        + ratio**2 * F.sum(base * base)
    )
    return ratio, greatest(rss, lit(0.0))

"""Allocate a quarterly retention budget across At Risk partners to maximise retained revenue.

The spend response curve is either assumed or fitted by `retention_response`:

    retained = recoverable_share * at_stake * (1 - exp(-spend / (effort * quarterly_commission)))

`at_stake` is three times the drop in average monthly revenue from the first half to the second.
The curve has diminishing returns, and spend is measured relative to the commission that the
partner would earn on its first-half revenue.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expm1,
    floor,
    greatest,
    lit,
    log,
    struct,
    try_divide,
)

from tallystar.functions.arithmetic import decimal_lit
from tallystar.functions.dates import month_number
from tallystar.operators import health
from tallystar.operators.commissions import paired_amount_aggregates
from tallystar.operators.ordered import with_running_totals, sort_into_slices
from tallystar.operators.rollups import partner_months, programme, join_partners
from tallystar.operators.skew import lookup_join
from tallystar.schemas import DIM_PARTNER, MONEY_TOTAL

# Rate floor, so that partners with no recorded commission are not treated as free to retain.
_MIN_COMMISSION_RATE = 0.01

# Each gain must be positive because the allocation takes its logarithm.
_MIN_SHARE = 1e-9


def allocate_budget(candidates: DataFrame, budget: Column) -> DataFrame:
    """Add the `spend` that maximises the sum of `gain * (1 - exp(-spend / scale))`.

    Uses water-filling: at the optimum all funded rows have the same marginal return, and no
    unfunded row starts above it. With rows sorted by descending initial marginal return, that
    threshold is the highest at which any prefix exhausts the budget, so one sort solves it exactly.
    """
    scale = col("scale")
    log_return = log(col("gain") / scale)
    sorted_candidates = sort_into_slices(
        candidates.withColumn("budget", budget), [log_return.desc()]
    )
    prefix_sums = with_running_totals(
        sorted_candidates, scales=scale, weighted=scale * log_return
    )
    threshold = prefix_sums.agg(
        F.max((col("weighted") - col("budget")) / col("scales"))
    ).scalar()
    spend = greatest(scale * (log_return - col("level")), lit(0.0))
    return sorted_candidates.withColumn("level", threshold).select(
        *candidates.columns, spend.alias("spend")
    )


def retention_budget_plan(
    fact: DataFrame,
    partners: DataFrame,
    budget: Decimal | float | None = None,
    commission_share: float = 0.02,
    recoverable_share: float = 0.5,
    response: DataFrame | None = None,
) -> DataFrame:
    """Return each At Risk partner's `allocated_budget` (possibly 0) and expected retained revenue.

    `budget` defaults to `commission_share` of the programme's average quarterly commission.
    Allocations are rounded down to cents, so their total never exceeds the budget. `response`
    holds the curve for each partner type; missing types use `recoverable_share` and an effort of 1.
    """
    if response is None:
        curves = partners.withColumns(
            {"recoverable_share": lit(None), "effort": lit(None)}
        )
    else:
        join_key = struct("partner_type").alias("kind")
        curves_by_type = response.select(join_key, "recoverable_share", "effort")
        curves = lookup_join(
            partners.select("*", join_key), curves_by_type, "kind", "left"
        )
    share = coalesce("recoverable_share", lit(recoverable_share))
    monthly = partner_months(fact, *paired_amount_aggregates())
    rate = try_divide(F.sum("rated_commission").cast("double"), F.sum("rated_revenue"))
    totals = health.half_totals(
        health.split_halves(monthly),
        greatest(rate, lit(_MIN_COMMISSION_RATE)).alias("rate"),
    )
    first_half_avg, second_half_avg = (
        col(f"{half}_half_avg_monthly_revenue") for half in health.HALVES
    )
    at_stake = col("revenue_at_stake")
    commission = first_half_avg * 3 * col("rate")
    candidates = (
        health.classify_health(join_partners(totals, curves))
        .withColumn(
            "revenue_at_stake",
            ((first_half_avg - second_half_avg) * 3).cast(MONEY_TOTAL),
        )
        .filter(
            (col("health_segment") == health.AT_RISK)
            & (first_half_avg > 0)
            & (at_stake > 0)
        )
        .select(
            *DIM_PARTNER.names,
            "pct_change",
            at_stake,
            commission.cast(MONEY_TOTAL).alias("quarterly_commission"),
            (at_stake.cast("double") * greatest(share, lit(_MIN_SHARE))).alias("gain"),
            (commission * coalesce("effort", lit(1.0))).alias("scale"),
        )
    )
    num_months = month_number(F.max("month")) - month_number(F.min("month")) + 1
    default_budget = (
        F.sum("rated_commission") * commission_share * 3 / num_months
    ).alias("budget")
    total_budget = (
        programme(monthly, default_budget)["budget"]
        if budget is None
        else decimal_lit(budget)
    )

    allocated = col("allocated_budget")
    retained_revenue = -col("gain") * expm1(-allocated / col("scale"))
    return (
        allocate_budget(candidates, total_budget)
        .withColumn("allocated_budget", floor("spend", 2).cast(MONEY_TOTAL))
        .select(
            *DIM_PARTNER.names,
            "pct_change",
            at_stake,
            "quarterly_commission",
            allocated,
            retained_revenue.cast(MONEY_TOTAL).alias("expected_revenue_kept"),
        )
        .orderBy(allocated.desc(), "partner_id")
    )

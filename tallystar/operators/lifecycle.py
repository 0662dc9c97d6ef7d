"""Partner lifecycle reports: acquisition, growth, decline and churn.

Windows here run over one partner's months or days, so their size is bounded by the date range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallystar.functions.arithmetic import decimal_lit, money_or_zero, percent, ratio
from tallystar.functions.dates import month_number
from tallystar.operators.rollups import (
    fill_missing_months,
    partner_months,
    programme,
    join_partners,
)
from tallystar.sources.workspace import checkpoint

_BRIDGE_STEPS = (
    "new_revenue",
    "returning_revenue",
    "growth",
    "decline",
    "lapsed_revenue",
)


def revenue_bridge(fact: DataFrame) -> DataFrame:
    """Break down the month-over-month change in revenue into five components.

    The components are new and returning partners, growth and decline of continuing ones, and
    lapsed partners. Months without facts between the first and the last are included.
    """
    month = col("month")
    revenue = col("monthly_revenue")
    partner_window = Window.partitionBy("partner_id").orderBy(month)
    active_months = _known_partner_monthly_revenue(fact).withColumns(
        {
            "gap": month_number(month) - month_number(lag(month).over(partner_window)),
            "change": revenue - lag(revenue).over(partner_window),
            "continues": lead(month)
            .over(partner_window)
            .eqNullSafe(add_months(month, 1)),
        }
    )
    gap, change = col("gap"), col("change")
    columns = ("previous_revenue", *_BRIDGE_STEPS, "revenue")

    def build_entry(report_month: Column, **amounts: Column) -> Column:
        fields = (
            money_or_zero(amounts.get(name, lit(0))).alias(name) for name in columns
        )
        return struct(report_month.alias("month"), *fields)

    current_entry = build_entry(
        month,
        new_revenue=when(gap.isNull(), revenue),
        returning_revenue=when(gap > 1, revenue),
        growth=when((gap == 1) & (change > 0), change),
        decline=when((gap == 1) & (change < 0), change),
        revenue=revenue,
    )
    next_entry = build_entry(
        add_months(month, 1),
        previous_revenue=revenue,
        lapsed_revenue=when(~col("continues"), -revenue),
    )
    totals = (
        active_months.select(inline(array(current_entry, next_entry)))
        .groupBy("month")
        .agg(*(F.sum(name).alias(name) for name in columns))
    )
    # The entries extend one month past the last active month; exclude that extra month.
    filled = fill_missing_months(totals, [], until=add_months("last_month", -1))
    amounts = (money_or_zero(name).alias(name) for name in columns)
    return filled.select("month", *amounts)


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for partner cohorts defined by first active month."""
    cohort_month = F.min("month").over(Window.partitionBy("partner_id"))
    activity = checkpoint(
        _known_partner_monthly_revenue(fact)
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "month")
        .agg(count("*").alias("active"), F.sum("monthly_revenue").alias("revenue"))
    )
    last_month = activity.agg(F.max("month")).scalar()
    return (
        fill_missing_months(activity, ["cohort_month"], until=last_month)
        .withColumns(
            {
                "months_since_start": month_number("month")
                - month_number("cohort_month"),
                "cohort_partners": F.max("active").over(
                    Window.partitionBy("cohort_month")
                ),
                "active_partners": zeroifnull("active"),
            }
        )
        .select(
            "cohort_month",
            "months_since_start",
            "cohort_partners",
            "active_partners",
            percent("active_partners", "cohort_partners", 1).alias("retention_pct"),
            money_or_zero("revenue").alias("total_revenue"),
        )
    )


def revenue_drops(
    fact: DataFrame,
    partners: DataFrame,
    baseline_months: int = 3,
    threshold: float = 0.5,
) -> DataFrame:
    """Find months in which a known partner earned less than `threshold` times its trailing average.

    All preceding `baseline_months` must have positive revenue. Each active month's row evaluates
    the following month, so inactive months are detected without generating a row for each one.
    """
    monthly = partner_months(fact)
    revenue = col("monthly_revenue")
    partner_window = Window.partitionBy("partner_id").orderBy(month_number("month"))
    baseline_window = partner_window.rangeBetween(1 - baseline_months, 0)
    candidates = join_partners(monthly, partners).select(
        "partner_id",
        "partner_name",
        add_months("month", 1).alias("judged_month"),
        money_or_zero(F.sum(revenue).over(partner_window.rangeBetween(1, 1))).alias(
            "earned"
        ),
        F.sum(revenue).over(baseline_window).alias("baseline_sum"),
        count_if(revenue > 0).over(baseline_window).alias("earning_months"),
    )
    baseline_sum = col("baseline_sum")
    scaled_revenue = col("earned") * baseline_months
    return candidates.filter(
        (col("earning_months") == baseline_months)
        & (scaled_revenue < baseline_sum * decimal_lit(threshold))
        & (col("judged_month") <= programme(monthly)["last_month"])
    ).select(
        "partner_id",
        "partner_name",
        col("judged_month").alias("month"),
        col("earned").alias("monthly_revenue"),
        ratio(baseline_sum, lit(baseline_months), 2).alias("baseline_revenue"),
        percent(baseline_sum - scaled_revenue, baseline_sum, 1).alias("drop_pct"),
    )


def _known_partner_monthly_revenue(fact: DataFrame) -> DataFrame:
    monthly = partner_months(fact.filter("partner_id IS NOT NULL"))
    return monthly.withColumn("monthly_revenue", money_or_zero("monthly_revenue"))

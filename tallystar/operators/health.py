"""Partner health: compare average monthly revenue in the two halves of the period.

Averages are stored as sums and month counts and compared by cross-multiplication, so a change
of exactly ten percent is classified without rounding error.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_first,
    asc_nulls_last,
    col,
    collect_set,
    count,
    datediff,
    floor,
    inline,
    lag,
    struct,
    when,
)

from tallystar.functions.arithmetic import decimal_lit, money_sum, percent, ratio
from tallystar.functions.dates import month_number
from tallystar.operators.rollups import partner_months, programme, join_partners
from tallystar.schemas import DIM_PARTNER, MONEY_TOTAL, PERCENT, TEXT, schema

AT_RISK = "At Risk"
GROWING = "Growing"
STAGNANT = "Stagnant"
HALVES = ("first", "second")

HEALTH_SCHEMA = schema(
    DIM_PARTNER,
    first_half_avg_monthly_revenue=MONEY_TOTAL,
    second_half_avg_monthly_revenue=MONEY_TOTAL,
    pct_change=PERCENT,
    health_segment=TEXT,
)


@dataclass(frozen=True)
class ToleranceBand:
    """Range of second-half to first-half ratios, `low` to `high`, treated as unchanged."""

    low: float = 0.9
    high: float = 1.1

    def label(
        self, first: Column, second: Column, below: str, within: str, above: str
    ) -> Column:
        """Classify `second` against the band around `first`; return `within` if either is null."""
        return (
            when(second < first * decimal_lit(self.low), below)
            .when(second > first * decimal_lit(self.high), above)
            .otherwise(within)
        )


DEFAULT_BAND = ToleranceBand()


def _before_elapsed_midpoint(month: Column, first: Column, last: Column) -> Column:
    return 2 * datediff(month, first) < datediff(last, first)


def _before_calendar_midpoint(month: Column, first: Column, last: Column) -> Column:
    return month_number(month) < floor((month_number(first) + month_number(last)) / 2)


MIDPOINT_STRATEGIES = {
    "elapsed": _before_elapsed_midpoint,
    "calendar": _before_calendar_midpoint,
}


def split_halves(monthly: DataFrame, midpoint: str = "elapsed") -> DataFrame:
    """Add `half`: `first` for months that start before the programme's midpoint, else `second`.

    The `elapsed` midpoint is halfway in time between the first and the last month's start. The
    `calendar` one is floored to a whole month, which can move one month to the second half.
    """
    if midpoint not in MIDPOINT_STRATEGIES:
        raise ValueError(
            f"midpoint must be one of {sorted(MIDPOINT_STRATEGIES)}, not {midpoint!r}"
        )
    is_first_half = MIDPOINT_STRATEGIES[midpoint](
        col("month"), col("all.first_month"), col("all.last_month")
    )
    return (
        monthly.withColumn("all", programme(monthly))
        .withColumn("half", when(is_first_half, "first").otherwise("second"))
        .drop("all")
    )


def value_in_half(half: str, column: str) -> Column:
    """Return `column` for rows in the given `half`, and null otherwise."""
    return when(col("half") == half, col(column))


def half_totals(monthly_with_half: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate each half's revenue and non-null month count per partner, plus `extra_aggs`."""
    aggs = []
    for half in HALVES:
        revenue = value_in_half(half, "monthly_revenue")
        aggs.append(money_sum(revenue).alias(f"{half}_revenue"))
        aggs.append(count(revenue).alias(f"{half}_months"))
    return monthly_with_half.groupBy("partner_id").agg(*aggs, *extra_aggs)


def classify_health(totals: DataFrame, band: ToleranceBand = DEFAULT_BAND) -> DataFrame:
    """Add the two rounded averages, `pct_change` and `health_segment` to `half_totals`."""
    first_scaled = col("first_revenue") * col("second_months").cast("decimal(6,0)")
    second_scaled = col("second_revenue") * col("first_months").cast("decimal(6,0)")
    averages = {
        f"{half}_half_avg_monthly_revenue": ratio(
            f"{half}_revenue", f"{half}_months", 2
        )
        for half in HALVES
    }
    return totals.withColumns(
        {
            **averages,
            "pct_change": percent(second_scaled - first_scaled, first_scaled, 1),
            "health_segment": band.label(
                first_scaled, second_scaled, AT_RISK, STAGNANT, GROWING
            ),
        }
    )


def assess_health(
    monthly: DataFrame,
    partners: DataFrame,
    midpoint: str = "elapsed",
    band: ToleranceBand = DEFAULT_BAND,
) -> DataFrame:
    """Compute health metrics and `total_revenue` for each known partner in `partner_months`."""
    total_revenue = money_sum("monthly_revenue").alias("total_revenue")
    totals = half_totals(split_halves(monthly, midpoint), total_revenue)
    return classify_health(join_partners(totals, partners), band).select(
        *HEALTH_SCHEMA.names, "total_revenue"
    )


def sort_by_pct_change(health: DataFrame, nulls_first: bool = False) -> DataFrame:
    """Sort by ascending `pct_change`, then `partner_id`."""
    sort_asc = asc_nulls_first if nulls_first else asc_nulls_last
    return health.orderBy(sort_asc("pct_change"), "partner_id")


def partner_health(
    fact: DataFrame,
    partners: DataFrame,
    midpoint: str = "elapsed",
    band: ToleranceBand = DEFAULT_BAND,
) -> DataFrame:
    """Classify known partners with facts as At Risk, Growing or Stagnant, steepest decline first.

    Months without revenue are skipped, not counted as 0. A partner absent from one half has a
    null `pct_change` and is Stagnant.
    """
    health = assess_health(partner_months(fact), partners, midpoint, band)
    return sort_by_pct_change(health.select(*HEALTH_SCHEMA.names))


def segment_changes(
    fact: DataFrame, partners: DataFrame, band: ToleranceBand = DEFAULT_BAND
) -> DataFrame:
    """Return health segment transitions, evaluated as of the end of every month with facts.

    The midpoint only moves forward, so a month's revenue enters the second half in its own
    report and moves to the first half in one later report. Nothing else can change a segment,
    so running sums over these two deltas avoid recomputing the report for every month.
    """
    monthly = partner_months(fact)
    calendar = programme(monthly, collect_set("month").alias("months"))
    with_calendar = join_partners(monthly, partners.select("partner_id")).withColumn(
        "all", calendar
    )
    deltas = with_calendar.select("partner_id", inline(_half_period_deltas())).dropna(
        subset="as_of_month"
    )

    partner_window = Window.partitionBy("partner_id").orderBy("as_of_month")
    totals = deltas.select(
        "partner_id",
        "as_of_month",
        *(
            F.sum(f"{h}_months").over(partner_window).alias(f"{h}_months")
            for h in HALVES
        ),
        *(
            F.sum(f"{h}_revenue")
            .over(partner_window)
            .cast(MONEY_TOTAL)
            .alias(f"{h}_revenue")
            for h in HALVES
        ),
    )
    previous_segment = (
        lag("health_segment").over(partner_window).alias("previous_segment")
    )
    return (
        classify_health(totals, band)
        .select("partner_id", "as_of_month", previous_segment, "health_segment")
        .filter(~col("previous_segment").eqNullSafe(col("health_segment")))
    )


def _half_period_deltas() -> Column:
    """Build a partner-month's deltas to each half's totals, tagged with their `as_of_month`."""
    month = col("month")
    revenue = col("monthly_revenue")
    month_count = revenue.isNotNull().cast("int")
    first_half_report_months = F.filter(
        "all.months",
        lambda last: _before_elapsed_midpoint(month, col("all.first_month"), last),
    )

    def build_delta(as_of_month: Column, first_sign: int, second_sign: int) -> Column:
        return struct(
            as_of_month.alias("as_of_month"),
            (revenue * first_sign).alias("first_revenue"),
            (month_count * first_sign).alias("first_months"),
            (revenue * second_sign).alias("second_revenue"),
            (month_count * second_sign).alias("second_months"),
        )

    return array(
        build_delta(month, 0, 1),
        build_delta(array_min(first_half_report_months), 1, -1),
    )

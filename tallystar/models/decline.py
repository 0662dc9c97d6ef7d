"""Predict which partners' revenue will decline by more than 10%."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from tallystar.functions.arithmetic import decimal_lit, money_or_zero
from tallystar.functions.dates import month_number
from tallystar.operators.health import DEFAULT_BAND
from tallystar.operators.ordered import with_running_totals, sort_into_slices
from tallystar.operators.rollups import partner_months, programme, join_partners
from tallystar.sources.workspace import checkpoint


def build_decline_examples(
    fact: DataFrame, partners: DataFrame, period: int, months_back: list[int]
) -> DataFrame:
    """Build one labelled example per known partner and cutoff with positive prior-period revenue.

    When `months_back` is 0, the outcome period is the last `period` months of the fact table.
    Features use only months before the outcome period to avoid target leakage.
    """
    monthly = partner_months(fact, count("*").alias("facts"))
    cutoff = month_number("all.last_month") - (period - 1) - col("months_back")
    with_age = (
        join_partners(monthly, partners.select("partner_id"))
        .withColumn("all", programme(monthly))
        .repartition("partner_id")
        .withColumn("months_back", explode(lit(months_back)))
        .withColumn("age", cutoff - month_number("month"))
    )
    age = col("age")
    period_filters = {
        "latest": age.between(1, (period + 1) // 2),
        "prior": age.between(1, period),
        "earlier": age.between(period + 1, 2 * period),
        "past": age >= 1,
        "outcome": age.between(1 - period, 0),
    }
    aggregates = []
    for name, in_period in period_filters.items():
        revenue = F.sum(when(in_period, col("monthly_revenue")))
        aggregates.append(money_or_zero(revenue).alias(f"{name}_revenue"))
        aggregates.append(
            zeroifnull(F.sum(when(in_period, col("facts")))).alias(f"{name}_facts")
        )
    examples = with_age.groupBy("partner_id", "months_back").agg(
        *aggregates,
        F.min(when(period_filters["past"], age)).alias("silent_for"),
        F.max(age).alias("tenure"),
    )
    prior_revenue = col("prior_revenue")
    outcome_revenue = col("outcome_revenue")
    return examples.filter(prior_revenue > 0).select(
        "partner_id",
        "months_back",
        prior_revenue,
        outcome_revenue,
        (outcome_revenue < prior_revenue * decimal_lit(DEFAULT_BAND.low)).alias(
            "declined"
        ),
        _build_features(period).alias("features"),
    )


def _build_features(period: int) -> Column:
    # Log-transform so the regression can model ratios of features, such as momentum or order size.
    log_features = [
        log1p(greatest(col(f"{period_name}_{measure}").cast("double"), lit(0.0)))
        for period_name in ("latest", "prior", "earlier", "past")
        for measure in ("revenue", "facts")
    ]
    is_new_partner = (col("tenure") <= period).cast("double")
    return array(*log_features, log("silent_for"), log("tenure"), is_new_partner)


def decline_risk(
    fact: DataFrame, partners: DataFrame, period: int = 6, num_training_cutoffs: int = 8
) -> DataFrame:
    """Return each partner's `risk` of decline in the last `period` months and the actual outcome.

    Trains a logistic regression on earlier cutoffs, two months apart, whose outcome periods all
    end before that period. Unless the training set contains both classes, every partner gets the
    Laplace-smoothed decline rate.
    """
    months_back = [0, *range(period, period + 2 * num_training_cutoffs, 2)]
    examples = checkpoint(
        build_decline_examples(fact, partners, period, months_back)
    ).withColumns(
        {
            "features": array_to_vector(col("features")),
            "label": col("declined").cast("double"),
        }
    )
    training = examples.filter("months_back > 0")
    holdout = examples.filter("months_back = 0")
    num_examples, num_declines = training.agg(count("*"), count_if("declined")).first()
    if 0 < num_declines < num_examples:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(training)
        risk = vector_to_array(col("probability"))[1]
        scored = model.transform(holdout).withColumn("risk", risk)
    else:
        scored = holdout.withColumn(
            "risk", lit((num_declines + 1) / (num_examples + 2))
        )
    return scored.select(
        "partner_id", "prior_revenue", "outcome_revenue", "declined", "risk"
    )


def risk_quality(scored: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of the `risk` score against the `declined` label."""
    declined = col("declined")
    stayed = col("stayed")
    counts_by_risk = scored.groupBy("risk").agg(
        count_if(~declined).alias("stayed"), count_if(declined).alias("declined")
    )
    ranked = with_running_totals(
        sort_into_slices(counts_by_risk, ["risk"]), stayed_so_far=stayed
    )
    concordant_pairs = F.sum(declined * (col("stayed_so_far") - stayed / 2))
    total_pairs = F.sum(declined).cast("double") * F.sum(stayed)
    return ranked.agg(
        zeroifnull(F.sum(declined + stayed)).alias("partners"),
        zeroifnull(F.sum(declined)).alias("declined_partners"),
        try_divide(concordant_pairs, total_pairs).alias("area_under_roc"),
    )

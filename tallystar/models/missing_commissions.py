"""Estimate the commission owed on rows rejected only because the commission is missing.

The estimates are for accruals and follow-up with the data provider. They are never loaded into
the fact table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    percentile,
    struct,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from tallystar.operators.cleaning import VALIDATION_RULES, any_null
from tallystar.operators.commissions import basis_points, rate_quartiles
from tallystar.operators.skew import lookup_join
from tallystar.sources.workspace import materialize

# Peer groups as (grouping keys, minimum row count), in fallback order. Grouping by quarter tracks
# changes in commission terms, and medians are robust to payment errors. Rows with no peer group
# get the weighted median of the last grouping's rates.
_PEER_GROUPS = (
    (["partner_id", "quarter"], 3),
    (["partner_id"], 1),
    (["partner_type"], 1),
)


def estimate_commissions(df: DataFrame, training: DataFrame) -> DataFrame:
    """Add `estimated_commission`: revenue times the median rate of the closest training peers."""
    quarter = trunc("click_date", "quarter").alias("quarter")
    context = struct("partner_id", quarter, "partner_type").alias("context")
    rate = basis_points(col("commission_paid"), col("revenue")).alias("rate")
    with_context = df.select("*", context)
    training_rates = training.filter("revenue > 0").select(context, rate)

    rates = (
        with_context.select("context")
        .distinct()
        .withColumn("rate", lit(None).cast("bigint"))
    )
    for keys, min_rows in _PEER_GROUPS:
        peer_key = struct(*(f"context.{name}" for name in keys))
        quartiles = rate_quartiles(
            training_rates.withColumn("peers", peer_key), ["peers"]
        )
        medians = materialize(
            quartiles.filter(col("rows") >= min_rows).drop("lower", "upper")
        )
        matched = lookup_join(
            rates.withColumn("peers", peer_key), medians, "peers", "left"
        )
        rates = matched.select("context", coalesce("rate", "median").alias("rate"))
    fallback_rate = medians.agg(
        zeroifnull(percentile("median", 0.5, col("rows")))
    ).scalar()
    rates = rates.withColumn("rate", coalesce("rate", fallback_rate))
    estimate = greatest(col("revenue").cast("double") * col("rate") / 10_000, lit(0.0))
    return lookup_join(with_context, rates, "context").select(
        *df.columns, estimate.alias("estimated_commission")
    )


def estimate_missing(validated: DataFrame, hold_out_every: int = 20) -> DataFrame:
    """Estimate commissions for rows missing only that value, and for a holdout set of clean rows.

    `role` is `missing` or `held_out`. Clean rows are held out by `source_row_id` and the rest are
    used for training. `overall_rate` is total commission over total revenue in the training set.
    """
    required_columns = [
        c
        for columns in VALIDATION_RULES.values()
        for c in columns
        if c != "commission_paid"
    ]
    role = (
        when(col("commission_paid").isNull(), "missing")
        .when(col("source_row_id") % hold_out_every == 0, "held_out")
        .otherwise("training")
    )
    output_columns = ["source_row_id", "partner_id", "click_date", "revenue"]
    eligible_rows = materialize(
        validated.filter(~any_null(required_columns)).select(
            role.alias("role"), *output_columns, "partner_type", "commission_paid"
        )
    )
    training = eligible_rows.filter("role = 'training'")
    overall_rate = training.agg(
        try_divide(F.sum("commission_paid"), F.sum("revenue"))
    ).scalar()
    return estimate_commissions(
        eligible_rows.filter("role != 'training'"), training
    ).select(
        "role",
        *output_columns,
        col("commission_paid").alias("actual_commission"),
        "estimated_commission",
        overall_rate.cast("double").alias("overall_rate"),
    )


def estimate_quality(estimates: DataFrame) -> DataFrame:
    """Compute the total absolute holdout error of the model and the overall-rate baseline."""

    def total_absolute_error(estimate: Column) -> Column:
        return F.sum(F.abs(estimate - col("actual_commission")))

    return estimates.filter("role = 'held_out'").agg(
        count("*").alias("held_out_rows"),
        total_absolute_error(col("estimated_commission")).alias("model_error"),
        total_absolute_error(col("revenue") * col("overall_rate")).alias(
            "overall_rate_error"
        ),
    )

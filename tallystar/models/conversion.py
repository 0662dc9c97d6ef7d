"""Multiplicative conversion models: expected conversions are clicks times a product of rates."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log,
    try_divide,
    zeroifnull,
)

from tallystar.functions.dates import truncate_to_month
from tallystar.operators.skew import lookup_join, with_group_aggregates
from tallystar.sources.workspace import cached, materialize

CONTEXT_COLUMNS = ("campaign_id", "device_type", "region")

# Prior strength, as a pseudo-count of conversions at the parent rate. Shrinks the estimates for
# partners and campaigns with little data toward that rate.
_PRIOR_CONVERSIONS = 8.0


def filter_valid_facts(fact: DataFrame) -> DataFrame:
    """Keep fact rows with positive clicks and a conversion count between 0 and the click count."""
    return fact.filter("clicks > 0 AND conversions BETWEEN 0 AND clicks")


def estimate_campaign_lift(
    fact: DataFrame, tolerance: float = 0.0005, max_iterations: int = 500
) -> DataFrame:
    """Estimate each campaign's conversion lift over the average click, controlling for partner.

    Fits `conversions = clicks * partner rate * lift` by iterative proportional fitting, until
    every campaign's fitted conversions match the actual count within a relative `tolerance` or
    within 0.25 conversions. Nesterov momentum speeds convergence when campaigns share few partners.
    """
    valid_facts = filter_valid_facts(fact).filter(
        "partner_id IS NOT NULL AND campaign_id IS NOT NULL"
    )
    by_partner = _aggregate_counts(
        valid_facts, ["partner_id", "campaign_id"]
    ).repartition("partner_id")
    actual = col("total_conversions")
    fitted = col("fitted")
    log_step = zeroifnull(log(try_divide("corrected", "previous")))
    with cached(by_partner.sortWithinPartitions("partner_id")) as counts:
        current_fit, momentum_steps = (
            counts.withColumns({"lift": lit(1.0), "previous": lit(1.0)}),
            0,
        )
        for _ in range(max_iterations):
            campaigns = materialize(_fit_campaigns(current_fit))
            num_unconverged, progress = campaigns.agg(
                count_if(
                    F.abs(fitted - actual) > greatest(actual * tolerance, lit(0.25))
                ),
                F.sum((actual - fitted) * log_step),
            ).first()
            if num_unconverged == 0:
                return _normalize_lift(campaigns)
            momentum_steps = momentum_steps if progress > 0 else 0
            lift = col("corrected") * exp(
                log_step * momentum_steps / (momentum_steps + 3)
            )
            lifts = campaigns.select(
                "campaign_id", lift.alias("lift"), col("corrected").alias("previous")
            )
            current_fit, momentum_steps = (
                counts.join(lifts, "campaign_id"),
                momentum_steps + 1,
            )
    raise RuntimeError(f"campaign lifts did not converge in {max_iterations} passes")


def _fit_campaigns(counts: DataFrame) -> DataFrame:
    """Compute each campaign's `fitted` conversions and `corrected` lift from the current lifts."""
    partner_window = Window.partitionBy("partner_id")
    exposure = col("clicks") * col("lift")
    rate = try_divide(
        F.sum("conversions").over(partner_window), F.sum(exposure).over(partner_window)
    )
    correction = zeroifnull(try_divide("total_conversions", "fitted"))
    return (
        counts.withColumn("fitted", exposure * zeroifnull(rate))
        .groupBy("campaign_id", "lift", "previous")
        .agg(
            F.sum("clicks").alias("total_clicks"),
            F.sum("conversions").alias("total_conversions"),
            F.sum("fitted").alias("fitted"),
        )
        .withColumn("corrected", col("lift") * correction)
    )


def _normalize_lift(campaigns: DataFrame) -> DataFrame:
    clicks = col("total_clicks")
    lift = col("lift")
    mean_lift = campaigns.agg(F.sum(clicks * lift) / F.sum(clicks)).scalar()
    return campaigns.select(
        "campaign_id", clicks, "total_conversions", (lift / mean_lift).alias("lift")
    )


@dataclass(frozen=True)
class ConversionModel:
    """A base `rate` per partner and a multiplicative `effect` per context `factor` and `level`."""

    overall_rate: float
    partner_rates: DataFrame
    effects: DataFrame

    def predict(self, facts: DataFrame) -> DataFrame:
        """Add `predicted_rate`. Unseen partners get the overall rate; unseen levels are ignored."""
        with_rates = lookup_join(facts, self.partner_rates, "partner_id", "left")
        rate = coalesce("rate", lit(self.overall_rate)) * col("effect")
        return _with_effect(with_rates, self.effects).select(
            *facts.columns, least(rate, lit(1.0)).alias("predicted_rate")
        )


def fit_conversion_model(training: DataFrame, partners: DataFrame) -> ConversionModel:
    """Fit partner rates, fit context effects given the rates, then refit the rates.

    Each partner's rate is shrunk toward its type's rate. Partners with no data get the type's rate.
    """
    counts = materialize(_aggregate_counts(training, ["partner_id", *CONTEXT_COLUMNS]))
    overall_rate = (
        counts.agg(try_divide(F.sum("conversions"), F.sum("clicks"))).first()[0] or 0.0
    )
    initial_rates = _fit_partner_rates(
        counts.withColumn("effect", lit(1.0)), partners, overall_rate
    )
    effects = materialize(
        _fit_context_effects(counts.join(initial_rates, "partner_id"))
    )
    return ConversionModel(
        overall_rate,
        _fit_partner_rates(_with_effect(counts, effects), partners, overall_rate),
        effects,
    )


def predict_last_months(
    fact: DataFrame, partners: DataFrame, months: int = 3
) -> DataFrame:
    """Hold out and predict the last `months`, adding the training `overall_rate` as a baseline."""
    holdout_start = fact.agg(
        add_months(truncate_to_month(F.max("click_date")), 1 - months)
    ).first()[0]
    is_held_out = col("click_date") >= lit(holdout_start)
    valid_facts = filter_valid_facts(fact)
    model = fit_conversion_model(valid_facts.filter(~is_held_out), partners)
    outcome_columns = ["fact_id", "clicks", "conversions"]
    predicted = model.predict(
        valid_facts.filter(is_held_out).select(
            *outcome_columns, "partner_id", *CONTEXT_COLUMNS
        )
    )
    return predicted.select(
        *outcome_columns,
        "predicted_rate",
        lit(model.overall_rate).alias("overall_rate"),
    )


def prediction_quality(predicted: DataFrame) -> DataFrame:
    """Compute the total absolute conversion error of the model and the overall-rate baseline."""

    def total_absolute_error(rate_column: str) -> Column:
        return F.sum(F.abs(col("clicks") * col(rate_column) - col("conversions")))

    return predicted.agg(
        count("*").alias("held_out_rows"),
        total_absolute_error("predicted_rate").alias("model_error"),
        total_absolute_error("overall_rate").alias("overall_rate_error"),
    )


def _aggregate_counts(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return facts.groupBy(*keys).agg(
        F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions")
    )


def _posterior_rate(conversions: Column, exposure: Column, prior: Column) -> Column:
    """Return the posterior mean of a Poisson rate under a gamma prior with mean `prior`."""
    observed = zeroifnull(conversions)
    expected = zeroifnull(exposure) * prior
    return prior * (observed + _PRIOR_CONVERSIONS) / (expected + _PRIOR_CONVERSIONS)


def _fit_partner_rates(
    counts: DataFrame, partners: DataFrame, overall_rate: float
) -> DataFrame:
    conversions = col("conversions")
    exposure = col("exposure")
    totals = (
        counts.groupBy("partner_id")
        .agg(
            F.sum(conversions).alias("conversions"),
            F.sum(col("clicks") * col("effect")).alias("exposure"),
        )
        .join(partners.select("partner_id", "partner_type"), "partner_id", "full")
    )
    type_rate = _posterior_rate(
        F.sum(conversions), F.sum(exposure), lit(overall_rate)
    ).alias("type_rate")
    return with_group_aggregates(totals, "partner_type", type_rate).select(
        "partner_id",
        _posterior_rate(conversions, exposure, col("type_rate")).alias("rate"),
    )


def _fit_context_effects(counts_with_rates: DataFrame) -> DataFrame:
    contexts = counts_with_rates.groupBy(
        *(col(name).cast("string") for name in CONTEXT_COLUMNS)
    ).agg(
        F.sum("conversions").alias("conversions"),
        F.sum(col("clicks") * col("rate")).alias("expected"),
    )
    return (
        contexts.unpivot(
            ["conversions", "expected"], list(CONTEXT_COLUMNS), "factor", "level"
        )
        .groupBy("factor", "level")
        .agg(
            _posterior_rate(F.sum("conversions"), F.sum("expected"), lit(1.0)).alias(
                "effect"
            )
        )
    )


def _with_effect(df: DataFrame, effects: DataFrame) -> DataFrame:
    df = df.withColumn("effect", lit(1.0))
    for factor in CONTEXT_COLUMNS:
        level_effects = effects.filter(col("factor") == factor).select(
            col("level").try_cast(df.schema[factor].dataType).alias(factor),
            col("effect").alias("own"),
        )
        combined = col("effect") * coalesce("own", lit(1.0))
        df = (
            df.join(level_effects, factor, "left")
            .withColumn("effect", combined)
            .drop("own")
        )
    return df

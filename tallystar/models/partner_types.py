"""Infer missing partner types from the behaviour of partners with a known type.

The classifier is diagonal linear discriminant analysis: a mean per type and feature, and one
pooled variance per feature. It is fitted by a single aggregation, stays stable for types with
few partners, and skips features that are null for a partner.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    avg,
    col,
    collect_list,
    count,
    exp,
    greatest,
    lit,
    log,
    max_by,
    struct,
    transform,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from tallystar.operators.cleaning import UNKNOWN
from tallystar.sources.workspace import checkpoint

FEATURE_COLUMNS = (
    "commission_rate",
    "conversion_rate",
    "order_value",
    "clicks_per_fact",
    "main_device",
)

# Avoids division by zero when a feature is constant in the training set.
_MIN_VARIANCE = 1e-6


def build_partner_features(fact: DataFrame) -> DataFrame:
    """Compute each partner's four log-scale features and share of facts on the top device type."""
    device_counts = fact.groupBy("device_type").count()
    main_device = device_counts.agg(
        max_by("device_type", struct("count", "device_type"))
    ).scalar()
    return (
        fact.withColumn("on_main_device", col("device_type") == main_device)
        .groupBy("partner_id")
        .agg(
            avg(_log_ratio(col("commission_paid"), col("revenue"))).alias(
                "commission_rate"
            ),
            _log_ratio(F.sum("conversions") + 0.5, F.sum("clicks")).alias(
                "conversion_rate"
            ),
            avg(_log_ratio(col("revenue"), col("conversions"))).alias("order_value"),
            avg(log("clicks")).alias("clicks_per_fact"),
            avg(col("on_main_device").cast("double")).alias("main_device"),
        )
    )


def classify_partners(df: DataFrame, training: DataFrame) -> DataFrame:
    """Fit on `training` and add the likeliest `predicted_type` and its `confidence` probability."""

    def log_likelihood(type_stats: Column) -> Column:
        squared_z_scores = (
            zeroifnull(
                (col(feature) - type_stats[feature]) ** 2 / col(f"model.{feature}")
            )
            for feature in FEATURE_COLUMNS
        )
        score = log(type_stats["partners"]) - sum(squared_z_scores) / 2
        return struct(score.alias("score"), type_stats["partner_type"].alias("type"))

    odds = transform("scores.score", lambda score: exp(score - col("best.score")))
    return (
        df.withColumn("model", _fit(training).scalar())
        .withColumn("scores", transform("model.types", log_likelihood))
        .withColumn("best", array_max("scores"))
        .select(
            *df.columns,
            col("best.type").alias("predicted_type"),
            try_divide(
                lit(1.0), aggregate(odds, lit(0.0), lambda acc, x: acc + x)
            ).alias("confidence"),
        )
    )


def infer_partner_types(
    fact: DataFrame, partners: DataFrame, holdout_id_pattern: str = r"[05]\z"
) -> DataFrame:
    """Predict a type for each `untyped` partner with facts and a `held_out` set of typed partners.

    Typed partners whose id matches `holdout_id_pattern` are held out; the rest are training data.
    """
    partner_type = col("partner_type")
    role = col("role")
    role_expr = (
        when(partner_type.isNull() | (partner_type == UNKNOWN), "untyped")
        .when(col("partner_id").rlike(holdout_id_pattern), "held_out")
        .otherwise("training")
    )
    features = checkpoint(
        build_partner_features(fact)
        .join(partners, "partner_id")
        .withColumn("role", role_expr)
    )
    to_classify = features.filter(role != "training")
    training = features.filter(role == "training")
    return classify_partners(to_classify, training).select(
        "partner_id",
        role,
        when(role == "held_out", partner_type).alias("known_type"),
        "predicted_type",
        "confidence",
    )


def inference_quality(proposals: DataFrame) -> DataFrame:
    """Compute classification accuracy on the held-out partners."""
    is_correct = col("predicted_type").eqNullSafe(col("known_type"))
    return proposals.filter("role = 'held_out'").agg(
        count("*").alias("held_out_partners"),
        avg(is_correct.cast("double")).alias("accuracy"),
    )


def _fit(training: DataFrame) -> DataFrame:
    """Return one struct of pooled feature variances, with per-type counts and means in `types`."""
    type_stats = training.groupBy("partner_type").agg(
        count("*").alias("partners"),
        *(avg(feature).alias(feature) for feature in FEATURE_COLUMNS),
        *(var_pop(feature).alias(f"{feature}_variance") for feature in FEATURE_COLUMNS),
    )

    def pooled_variance(feature: str) -> Column:
        pooled = F.sum(col(f"{feature}_variance") * col("partners")) / F.sum("partners")
        return greatest(pooled, lit(_MIN_VARIANCE)).alias(feature)

    means = collect_list(struct("partner_type", "partners", *FEATURE_COLUMNS)).alias(
        "types"
    )
    return type_stats.agg(struct(means, *map(pooled_variance, FEATURE_COLUMNS)))


def _log_ratio(numerator: Column, denominator: Column) -> Column:
    return log(numerator.cast("double")) - log(denominator.cast("double"))

"""Fit the response of retained revenue to retention spend from historical data.

`retention_budget` uses the same curve to allocate the budget:

    revenue_kept / stake = recoverable_share * (1 - exp(-spend / (effort * usual_commission)))
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expm1,
    greatest,
    least,
    lit,
    struct,
    when,
)

from tallystar.sources.workspace import materialize

# Grid search values for `effort`, log-spaced with four steps per doubling.
EFFORT_GRID = [2 ** (step / 4) for step in range(-16, 13)]


def fit_response(
    spending: DataFrame, partners: DataFrame, min_cases: int = 30
) -> DataFrame:
    """Fit `recoverable_share` and `effort` per partner type by least squares, and count `cases`.

    A type with fewer than `min_cases` is marked `pooled` and gets the curve fitted on all cases,
    or nulls if there are none. A case is a reviewed row with positive amounts. Rows are
    deduplicated ignoring `spend_id`, and `revenue_kept` is clamped between 0 and `stake`.
    """
    reviewed = (
        spending.drop("spend_id")
        .distinct()
        .filter(
            "revenue_kept IS NOT NULL AND spend > 0 AND stake > 0 AND usual_commission > 0"
        )
    )
    with_effort_grid = reviewed.join(partners, "partner_id", "left").withColumn(
        "effort", explode(lit(EFFORT_GRID))
    )
    retained_share = greatest(
        least(col("revenue_kept").cast("double") / col("stake"), lit(1)), lit(0)
    )
    saturation = -expm1(-col("spend") / (col("effort") * col("usual_commission")))
    sums = materialize(
        with_effort_grid.groupBy("partner_type", "effort").agg(
            count("*").alias("cases"),
            F.sum(retained_share * saturation).alias("cross"),
            F.sum(saturation * saturation).alias("square"),
        )
    )
    # For a fixed effort, the optimal share and its explained variance follow from these sums.
    share = least(col("cross") / col("square"), lit(1))
    explained_variance = share * (2 * col("cross") - share * col("square"))
    best_curve = F.max(
        struct(explained_variance, share.alias("recoverable_share"), "effort")
    ).alias("curve")
    pooled_sums = sums.groupBy("effort").agg(
        *(F.sum(name).alias(name) for name in ("cross", "square"))
    )
    type_curves = sums.groupBy("partner_type").agg(
        F.max("cases").alias("cases"), best_curve
    )
    type_defaults = (
        partners.select("partner_type").distinct().withColumn("cases", lit(0))
    )
    by_type = type_curves.unionByName(type_defaults, allowMissingColumns=True).groupBy(
        "partner_type"
    )
    is_pooled = col("cases") < min_cases
    return (
        by_type.agg(F.max("cases").alias("cases"), F.max("curve").alias("curve"))
        .withColumn(
            "curve",
            when(is_pooled, pooled_sums.agg(best_curve).scalar()).otherwise(
                col("curve")
            ),
        )
        .select(
            "partner_type",
            "cases",
            is_pooled.alias("pooled"),
            "curve.recoverable_share",
            "curve.effort",
        )
    )

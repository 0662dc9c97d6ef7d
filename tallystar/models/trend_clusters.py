"""Cluster partners by their distribution of revenue over time, independent of total revenue.

Uses k-means, initialised from each partner's revenue-weighted mean quarter. Random initialisation,
as in MLlib, tends to pick partners with revenue in a single quarter and leave most others in one
cluster. It also makes the result depend on how the data is partitioned.
"""

import json

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    from_json,
    get,
    lit,
    map_from_entries,
    map_keys,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    trunc,
    try_element_at,
    zeroifnull,
    zip_with,
)

from tallystar.functions.arithmetic import money_sum
from tallystar.sources.workspace import checkpoint


def build_quarterly_profiles(fact: DataFrame) -> DataFrame:
    """Return each partner's total positive revenue and a `profile` array of quarterly shares."""
    revenue_facts = fact.filter("partner_id IS NOT NULL AND revenue > 0")
    quarter = trunc("click_date", "quarter").alias("quarter")
    quarterly = revenue_facts.groupBy("partner_id", quarter).agg(
        F.sum("revenue").alias("revenue")
    )
    # Compute shares from whole cents so partners with proportional revenue get identical doubles.
    cents = (col("revenue") * 100).cast("double")
    partner_totals = checkpoint(
        quarterly.groupBy("partner_id").agg(
            money_sum("revenue").alias("total_revenue"),
            F.sum(cents).alias("total_cents"),
            map_from_entries(collect_list(struct("quarter", cents))).alias("cents"),
        )
    )
    observed_quarters = partner_totals.select(
        explode(map_keys("cents")).alias("quarter")
    )
    quarters = observed_quarters.agg(sort_array(collect_set("quarter"))).scalar()
    profile = transform(
        "quarters",
        lambda q: zeroifnull(try_element_at("cents", q)) / col("total_cents"),
    )
    return partner_totals.withColumn("quarters", quarters).select(
        "partner_id", "total_revenue", profile.alias("profile")
    )


def trend_clusters(
    fact: DataFrame,
    num_clusters: int = 6,
    tolerance: float = 0.01,
    max_iterations: int = 200,
) -> DataFrame:
    """Return each partner's `cluster`, numbered largest first, and `distance` to its centroid.

    Converges when the fraction of partners closer to another centroid is at most `tolerance`.
    Returns fewer than `num_clusters` clusters only if there are fewer distinct profiles.
    """
    profiles = checkpoint(build_quarterly_profiles(fact))
    num_partners, num_quarters = profiles.agg(
        count("*"), F.max(size("profile"))
    ).first()
    if num_partners == 0:
        return _label_clusters(profiles, lit(0), [])

    mean_quarter = _array_sum(
        transform("profile", lambda share, index: share * (index + 0.5))
    )
    assignment = floor(mean_quarter * num_clusters / num_quarters)
    clusters = _summarize_clusters(profiles, num_quarters, assignment, assignment)
    for _ in range(max_iterations):
        # Reseed missing or empty clusters with an extreme member of a large cluster.
        seeds = [c.last for c in clusters if c.first != c.last][
            : num_clusters - len(clusters)
        ]
        new_assignment = _nearest_centroid(
            [cluster.mean for cluster in clusters] + seeds
        )
        new_clusters = _summarize_clusters(
            profiles,
            num_quarters,
            new_assignment,
            _rank_by_cluster_size(assignment, clusters),
        )
        if (
            not seeds
            and sum(cluster.arrivals for cluster in new_clusters)
            <= tolerance * num_partners
        ):
            return _label_clusters(profiles, assignment, clusters)
        assignment, clusters = new_assignment, new_clusters
    raise RuntimeError(f"the clusters did not settle in {max_iterations} passes")


def _summarize_clusters(
    profiles: DataFrame,
    num_quarters: int,
    assignment: Column,
    previous_assignment: Column,
) -> list[Row]:
    """Collect one summary row per cluster, largest first. `arrivals` counts reassigned members."""
    mean_exprs = ", ".join(f"avg(profile[{index}])" for index in range(num_quarters))
    assigned = profiles.select(
        "profile", assignment.alias("group"), previous_assignment.alias("before")
    )
    clusters = assigned.groupBy("group").agg(
        count("*").alias("size"),
        count_if(col("group") != col("before")).alias("arrivals"),
        expr(f"array({mean_exprs})").alias("mean"),
        F.min("profile").alias("first"),
        F.max("profile").alias("last"),
    )
    return sorted(
        clusters.collect(), key=lambda cluster: (-cluster.size, cluster.group)
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    distances = transform(
        _array_literal(centroids, "array<array<double>>"), _squared_distance
    )
    return array_min(transform(distances, lambda d, index: struct(d, index + 1)))[
        "col2"
    ]


def _rank_by_cluster_size(assignment: Column, clusters: list[Row]) -> Column:
    ids_by_size = _array_literal(
        [cluster.group for cluster in clusters], "array<bigint>"
    )
    return array_position(ids_by_size, assignment).cast("int")


def _label_clusters(
    profiles: DataFrame, assignment: Column, clusters: list[Row]
) -> DataFrame:
    centroids = _array_literal(
        [cluster.mean for cluster in clusters], "array<array<double>>"
    )
    distance = sqrt(_squared_distance(get(centroids, col("cluster") - 1)))
    return profiles.withColumn(
        "cluster", _rank_by_cluster_size(assignment, clusters)
    ).select("partner_id", "total_revenue", "cluster", distance.alias("distance"))


def _squared_distance(centre: Column) -> Column:
    return _array_sum(zip_with("profile", centre, lambda x, y: (x - y) * (x - y)))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _array_literal(values: list, schema: str) -> Column:
    # Pass the array as JSON because `lit` would make one JVM call per element.
    return from_json(lit(json.dumps(values)), schema)

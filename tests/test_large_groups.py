"""Skew-handling operators match their standard Spark equivalents and distribute the work."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, last, lit

from tallystar.operators import aliases, cleaning, components, ordered, skew
from tests.support import feed, collect_sorted_tuples, table, collect_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def skewed(spark):
    rng = random.Random(3)
    keys = rng.choices(["hot", None, *"abcdefghij"], weights=[20, 6, *[1] * 10], k=1200)
    rows = [
        (k, n, rng.randrange(-5, 9), n if n % 400 == 7 else None)
        for n, k in enumerate(keys)
    ]
    return table(spark, "key string, n bigint, amount bigint, rare bigint", rows)


def largest_share(df, *columns) -> float:
    sizes = [size for (size,) in collect_tuples(df.groupBy(*columns).count(), "count")]
    return max(sizes) / sum(sizes)


def test_row_numbers_are_consecutive(skewed):
    numbered_df = ordered.add_row_numbers(skewed, "serial", [desc("n")])
    assert collect_sorted_tuples(numbered_df, "serial", "n") == [
        (n + 1, 1199 - n) for n in range(1200)
    ]


def test_row_numbers_are_stable_after_shuffle_output_and_cache_loss(spark, skewed):
    numbered_df = ordered.add_row_numbers(skewed.repartition(5), "serial", ["amount"])
    expected = sorted(numbered_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        spark_env.blockManager().blockManagerId().host()
    )
    for cached_rdd in spark._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert sorted(numbered_df.select("*").collect()) == expected


def test_identical_rows_are_distributed_across_slices(spark):
    duplicates_df = spark.range(0, 4000, 1, 16).select(lit("same").alias("value"))
    assert (
        largest_share(ordered.sort_into_slices(duplicates_df, ["value"]), ordered.SLICE)
        <= 0.25
    )
    numbered_df = ordered.add_row_numbers(duplicates_df, "serial", ["value"])
    assert collect_sorted_tuples(numbered_df, "serial") == [
        (n + 1,) for n in range(4000)
    ]


@pytest.mark.parametrize("by", [["key"], []])
def test_sliced_windows_match_standard_windows(skewed, by):
    sliced_df = ordered.sort_into_slices(skewed, ["n"], by)
    assert largest_share(sliced_df, ordered.SLICE) < 0.25
    totals_df = ordered.with_running_totals(sliced_df, total=col("amount"))
    actual_df = ordered.with_next(
        ordered.with_previous(totals_df, "before", col("rare")), "after", col("rare")
    )
    window = Window.partitionBy(*by).orderBy("n")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected_df = skewed.select(
        "n",
        F.sum("amount").over(window).alias("total"),
        last("rare", True).over(preceding_window).alias("before"),
        first("rare", True).over(following_window).alias("after"),
    )
    assert collect_sorted_tuples(
        actual_df, *expected_df.columns
    ) == collect_sorted_tuples(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, how):
    lookup_df = table(
        spark, "key string, label int", [("hot", 1), ("a", 2), ("unused", 3), (None, 4)]
    )
    joined_df = skew.lookup_join(skewed, lookup_df, "key", how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed.join(lookup_df, "key", how)
    )


def test_group_aggregates_match_window_aggregates(skewed):
    total = F.sum("amount")
    actual_df = skew.with_group_aggregates(skewed, "key", total.alias("total"))
    expected_df = skewed.withColumn("total", total.over(Window.partitionBy("key")))
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)


def test_connected_components_handles_long_chains_and_hubs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(500, 700)),
        (801, 800),
        (801, 800),
    ]
    edges_df = table(
        spark, "high int, low int", [(max(edge), min(edge)) for edge in edges]
    )
    expected = [(n, 0) for n in range(1, 300)] + [(n, 500) for n in range(501, 700)]
    assert collect_sorted_tuples(components.connected_components(edges_df)) == [
        *expected,
        (801, 800),
        (999, 500),
    ]


def test_alias_matching_normalizes_only_ascii_case_and_spaces(spark):
    names = [("A", "Café  Blue "), ("B", "CAFé BLUE"), ("B", "Other"), ("C", "other")]
    names += [("D", "CAFÉ BLUE"), ("E", "Café\tBlue"), ("F", " "), ("G", "  ")]
    feed_df = feed(
        spark, *({"partner_id": key, "partner_name": name} for key, name in names)
    )
    assert collect_sorted_tuples(
        aliases.alias_groups(cleaning.clean_feed(feed_df))
    ) == [
        *((key, "A", 3, 200) for key in "ABC"),
        *((key, key, 1, 50) for key in "DEFG"),
    ]

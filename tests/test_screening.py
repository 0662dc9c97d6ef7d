"""Tests for the Bloom filter that excludes unmatched rows from a join's shuffle."""

from tallystar.operators.screening import apply_bloom_filter, sure_misses
from tests.support import collect_sorted_tuples


def test_bloom_filter_splits_all_rows_without_false_negatives(spark):
    df = spark.range(20_000).selectExpr("nullif(id % 10000, 5) AS key", "id")
    keys_df = spark.range(0, 1000, 5).selectExpr("int(nullif(id, 5)) AS key")
    candidates_df = apply_bloom_filter(df, keys_df)
    unmatched_df = sure_misses(df, keys_df)
    assert unmatched_df.filter("key IS NULL OR (key < 1000 AND key % 5 = 0)").isEmpty()
    assert 400 <= candidates_df.count() < 420
    assert collect_sorted_tuples(
        candidates_df.union(unmatched_df), "id"
    ) == collect_sorted_tuples(df, "id")
    assert sure_misses(df, keys_df.limit(0)).count() == 20_000

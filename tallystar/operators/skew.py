"""Lookup joins and group aggregates for data with skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from tallystar.sources.workspace import checkpoint, materialize


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a computed lookup without sending all rows of a hot key to a single task.

    The lookup is materialized first, so Spark knows its size and broadcasts it if it is within the
    threshold. Otherwise, adaptive execution splits the hot keys of `df`, which it cannot do in a
    join that directly follows the lookup's aggregation. A stored lookup needs only a plain join.

    `how` is inner or one of the left joins. Make `key` a struct to join on several columns;
    nulls inside a struct compare as equal.
    """
    return df.join(materialize(lookup), key, how)


def with_group_aggregates(df: DataFrame, key: str, *aggs: Column) -> DataFrame:
    """Add aggregates over each row's `key` group, as a window would, but for groups of any size.

    Null is treated as a regular key.
    """
    keyed = checkpoint(df.withColumn("_key", struct(key)))
    return lookup_join(keyed, keyed.groupBy("_key").agg(*aggs), "_key").drop("_key")

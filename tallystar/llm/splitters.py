"""Range partitioning with deterministic split points that a job can inspect.

Spark's built-in range partitioner does not expose its boundaries and resamples them on every run.
"""

import math
from bisect import bisect_right
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, pmod, xxhash64

from tallystar.operators.ordered import add_row_numbers
from tallystar.sources.workspace import scratch

SAMPLES_PER_RANGE = 32

# Caps the number of split points collected and broadcast. Past it, ranges get larger instead.
MAX_RANGES = 1 << 19


def split_points_from_sample(sample_df: DataFrame) -> list[bytes]:
    """Sort a sample's binary `key` column and take one split point per `SAMPLES_PER_RANGE` keys."""
    with scratch(sample_df.sparkSession) as save:
        keys_df = save(sample_df.select("key"))
        step = max(SAMPLES_PER_RANGE, math.ceil(keys_df.count() / MAX_RANGES))
        split_points_df = add_row_numbers(keys_df, "rank", ["key"]).filter(
            col("rank") % step == 0
        )
        return sorted({bytes(row.key) for row in split_points_df.collect()})


def split_points_by_weight(
    df: DataFrame, weight: Column, weight_per_range: float
) -> list[bytes]:
    """Return split points on the binary `key` column for ranges of about `weight_per_range` each.

    Rows are sampled by a hash of their key, so the result is independent of input partitioning.
    """
    hash_fraction = pmod(xxhash64("key"), lit(2**40)) / 2**40
    return split_points_from_sample(
        df.filter(hash_fraction * weight_per_range < weight * SAMPLES_PER_RANGE)
    )


def make_range_partitioner(
    spark: SparkSession, split_points: list[bytes]
) -> Callable[[Column | str], Column]:
    """Return a UDF that maps a binary key to its range index, from 0 to `len(split_points)`."""
    split_points_bc = spark.sparkContext.broadcast(split_points)

    @arrow_udf("int")
    def find_range(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(split_points_bc.value, key) for key in keys.to_pylist()],
            pa.int32(),
        )

    return find_range

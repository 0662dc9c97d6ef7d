"""Pre-filter a large table against a set of keys without shuffling it.

The keys are reduced to a Bloom filter of bounded size, which is safe to broadcast for any number
of keys. It has no false negatives. The false positive rate is about 1% at two million keys and
rises beyond that, so an exact join must follow. Null is treated as a regular key.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

_BLOOM_FILTER_WORDS = 1 << 19


def apply_bloom_filter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return all rows that match a row of `keys` on its columns, plus any false positives."""
    return _with_bloom_match_flag(rows, keys).filter("_possible").select(*rows.columns)


def sure_misses(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the rows that `apply_bloom_filter` excludes for the same keys."""
    return (
        _with_bloom_match_flag(rows, keys).filter("NOT _possible").select(*rows.columns)
    )


def _with_bloom_match_flag(rows: DataFrame, keys: DataFrame) -> DataFrame:
    # Align the key types, because equal numbers of different types have different hashes.
    key_casts = {
        name: col(name).try_cast(rows.schema[name].dataType) for name in keys.columns
    }
    hash_sql = "xxhash64(" + ", ".join(f"`{name}`" for name in keys.columns) + ")"
    bit_masks = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_columns = {
        "_word": expr(f"{hash_sql} & {_BLOOM_FILTER_WORDS - 1}"),
        "_bits": expr(" | ".join(bit_masks)),
    }
    hashed_keys = keys.withColumns(key_casts).withColumns(bloom_columns)
    bloom_filter = hashed_keys.groupBy("_word").agg(bit_or("_bits").alias("_set"))
    joined = rows.withColumns(bloom_columns).join(
        broadcast(bloom_filter), "_word", "left"
    )
    return joined.withColumn("_possible", expr("(_set & _bits) <=> _bits"))

"""Fact table audits: duplicate records, lineage gaps and late-arriving data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_or,
    col,
    count,
    datediff,
    explode,
    expr,
    getbit,
    lit,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from tallystar.functions.arithmetic import money_or_zero
from tallystar.functions.dates import truncate_to_month, utc_date
from tallystar.operators.ordered import sort_into_slices, with_next
from tallystar.schemas import FACT, FACT_GRAIN, MEASURES

# Fact rows that match on all of these columns are duplicates.
DEDUP_COLUMNS = (*FACT_GRAIN, *MEASURES)


def audit_grain(fact: DataFrame) -> DataFrame:
    """Return grain keys with multiple fact rows and the revenue added by exact duplicates."""
    duplicate_counts = fact.groupBy(*DEDUP_COLUMNS).agg(
        count("*").alias("copies"), F.min("fact_id").alias("fact_id")
    )
    revenue = col("revenue")
    copies = col("copies")
    return (
        duplicate_counts.groupBy(*FACT_GRAIN)
        .agg(
            F.sum(copies).alias("num_rows"),
            count("*").alias("distinct_figures"),
            F.min("fact_id").alias("first_fact_id"),
            money_or_zero(F.sum(revenue * copies)).alias("total_revenue"),
            money_or_zero(F.sum(revenue * (copies - 1))).alias("repeated_revenue"),
        )
        .filter(col("num_rows") > 1)
    )


def deduplicate(fact: DataFrame) -> DataFrame:
    """Keep the row with the lowest `fact_id` per duplicate group; `copies` is the group size."""
    return (
        fact.groupBy(*DEDUP_COLUMNS)
        .agg(
            F.min("fact_id").alias("fact_id"),
            min_by("source_row_id", "fact_id").alias("source_row_id"),
            min_by("loaded_at", "fact_id").alias("loaded_at"),
            count("*").alias("copies"),
        )
        .select(*FACT.names, "copies")
    )


def find_removed_duplicates(fact: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Return the rows removed by `deduplicate`, each with the retained row's `kept_fact_id`."""
    dedup_key = struct(*DEDUP_COLUMNS).alias("figures")
    retained = deduplicated.filter("copies > 1").select(
        dedup_key, col("fact_id").alias("kept_fact_id")
    )
    matched = fact.select("*", dedup_key).join(retained, "figures")
    return matched.filter("fact_id != kept_fact_id").select(*FACT.names, "kept_fact_id")


def lineage_gaps(fact: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Return ranges of source row IDs found in neither table (`lost`) or in both (`in_both`).

    Only the range boundaries are sorted; ranges are never expanded into individual IDs.
    """
    transitions = sort_into_slices(
        _find_status_transitions(_row_number_bitmaps(fact, quarantine)), ["start"]
    )
    start, end = col("start"), col("end")
    return (
        with_next(transitions, "end", start)
        .filter(end.isNotNull() & col("finding").isNotNull())
        .select(
            "finding",
            start.cast("bigint").alias("first_row_id"),
            (end - 1).cast("bigint").alias("last_row_id"),
            (end - start).try_cast("bigint").alias("num_ids"),
        )
    )


def _row_number_bitmaps(fact: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Build bitmaps, per 64-bit `word`, of the row IDs in either table (`seen`) and in `both`.

    Adjacent IDs are combined map-side, which reduces the shuffle by up to a factor of 64.
    """
    word = "shiftright(source_row_id, 6) AS word"
    bit = "shiftleft(1L, int(source_row_id & 63))"
    loaded = fact.selectExpr(word, f"{bit} AS loaded", "0L AS rejected")
    rejected = quarantine.selectExpr(word, "0L AS loaded", f"{bit} AS rejected")
    return (
        loaded.unionByName(rejected)
        .filter("word IS NOT NULL")
        .groupBy("word")
        .agg(
            expr("bit_or(loaded) | bit_or(rejected)").alias("seen"),
            expr("bit_or(loaded) & bit_or(rejected)").alias("both"),
        )
    )


def _find_status_transitions(bitmaps: DataFrame) -> DataFrame:
    """Return each row ID whose `finding` differs from the previous ID's; null means no issue."""
    # XOR with the bitmap shifted by one marks transitions. The top bit carries into the next word.
    shifted = bitmaps.selectExpr("""stack(2,
            word,     seen, both, seen ^ (seen << 1), both ^ (both << 1),
            word + 1, 0L,   0L,   seen >>> 63,        both >>> 63
        ) AS (word, seen, both, seen_changes, both_changes)""")
    words = shifted.groupBy("word").agg(
        bit_or("seen").alias("seen"),
        bit_or("both").alias("both"),
        expr("bit_xor(seen_changes) | bit_xor(both_changes)").alias("changes"),
    )
    finding = when(getbit("both", "bit") == 1, "in_both").when(
        getbit("seen", "bit") == 0, "lost"
    )
    # Use a decimal because the transition after the maximum bigint would overflow.
    start = col("word").cast("decimal(20,0)") * 64 + col("bit")
    return (
        words.filter("changes != 0")
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter(getbit("changes", "bit") == 1)
        .select(start.alias("start"), finding.alias("finding"))
    )


def load_lag(fact: DataFrame) -> DataFrame:
    """Summarize click-to-load lag in days and late-arriving rows and revenue for each month.

    A row is late if it was loaded after the reporting date, the first day of the next month.
    Percentiles are exact and computed from a histogram of whole days.
    """
    month = col("month")
    lag = col("lag")
    row_count = col("rows")
    load_date = utc_date("loaded_at")
    histogram = fact.groupBy(
        truncate_to_month("click_date").alias("month"),
        datediff(load_date, "click_date").alias("lag"),
        (load_date > add_months(truncate_to_month("click_date"), 1)).alias("late"),
    ).agg(count("*").alias("rows"), F.sum("revenue").alias("revenue"))

    known_lag_count = F.sum(when(lag.isNotNull(), row_count))
    month_window = Window.partitionBy(month)
    cumulative = histogram.withColumns(
        {
            "reached": known_lag_count.over(month_window.orderBy(lag)),
            "timed": known_lag_count.over(month_window),
        }
    )

    def percentile(rank: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("timed") * rank, lag))

    return cumulative.groupBy(month).agg(
        F.sum(row_count).alias("fact_rows"),
        zeroifnull(F.sum(when(lag.isNull(), row_count))).alias("unknown_rows"),
        percentile(50).alias("median_lag_days"),
        percentile(99).alias("p99_lag_days"),
        F.max(lag).alias("max_lag_days"),
        zeroifnull(F.sum(when(col("late"), row_count))).alias("late_rows"),
        money_or_zero(F.sum(when(col("late"), col("revenue")))).alias("late_revenue"),
    )

"""Profile a raw feed before loading it, to report data quality issues to the source owner."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    get,
    inline,
    last,
    lead,
    length,
    lit,
    log,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    weekday,
    when,
    zeroifnull,
)

from tallystar.functions.arithmetic import percent
from tallystar.functions.dates import truncate_to_month
from tallystar.functions.parsing import null_if_missing
from tallystar.operators.cleaning import (
    PARSERS,
    VALIDATION_RULES,
    UNKNOWN,
    any_null,
    parsed_cell,
)
from tallystar.schemas import DIM_PARTNER, FEED_COLUMNS
from tallystar.sources.workspace import checkpoint


def column_profile(feed: DataFrame) -> DataFrame:
    """Compute null, null-marker, unparseable and distinct counts and max length per feed column.

    Cells are counted by value first, so each distinct value is parsed once.
    """
    cells = feed.select(posexplode(array(*FEED_COLUMNS)).alias("index", "cell"))
    zero_counts = feed.sparkSession.range(0, len(FEED_COLUMNS), 1, 1).select(
        col("id").cast("int").alias("index"),
        lit(None).alias("cell"),
        lit(0).alias("count"),
    )
    value_counts = (
        cells.groupBy("index", "cell")
        .count()
        .unionByName(zero_counts)
        .withColumns(
            {
                "column_name": lit(list(FEED_COLUMNS))[col("index")],
                "present": null_if_missing(col("cell")),
            }
        )
    )
    name = col("column_name")
    cell = col("cell")
    normalized = col("present")
    is_unparseable = coalesce(
        *(
            when(name == column, parse(cell).isNull())
            for column, parse in PARSERS.items()
        )
    )

    def count_cells_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    parse_failures = count_cells_where(normalized.isNotNull() & is_unparseable)
    return value_counts.groupBy(name).agg(
        F.sum("count").alias("total_rows"),
        count_cells_where(cell.isNull()).alias("null_cells"),
        count_cells_where(cell.isNotNull() & normalized.isNull()).alias("marker_cells"),
        when(name.isin(*PARSERS), parse_failures).alias("unparseable_cells"),
        count(normalized).alias("distinct_values"),
        F.max(length(normalized)).cast("bigint").alias("max_length"),
    )


def reject_rate_by_month(validated: DataFrame) -> DataFrame:
    """Compute each rule's monthly failure rate. Rows without a valid date have a null month."""
    failures = (
        struct(
            lit(rule).alias("rule"),
            count_if(any_null(required_columns)).alias("failed_rows"),
        )
        for rule, required_columns in VALIDATION_RULES.items()
    )
    return (
        validated.groupBy(truncate_to_month("click_date").alias("month"))
        .agg(count("*").alias("total_rows"), array(*failures).alias("failures"))
        .select("month", "total_rows", inline("failures"))
        .select("month", "rule", "total_rows", "failed_rows")
        .withColumn("failure_rate_pct", percent("failed_rows", "total_rows", 2))
    )


def daily_volume(
    feed: DataFrame, weeks: int = 4, max_p_value: float = 0.02
) -> DataFrame:
    """Detect volume anomalies, returning one row per day with data and per gap of empty days.

    Each row spans `click_date` to `last_date`. This reveals missing data, which row-level
    validation cannot detect. A day's `usual_rows` is the median count of the last `weeks` same
    weekdays that had data, however long ago; for a gap it is the sum over its days. `volume` is
    `low` or `high` at under half or over twice that baseline, provided that the Poisson tail
    probability is at most `max_p_value`. It is `unknown` only if there is no such earlier weekday.

    The windows run over one row per date, so their size is bounded by the date range.
    """
    daily_counts = feed.groupBy(parsed_cell("click_date").alias("day")).count()
    days = checkpoint(daily_counts).filter("day IS NOT NULL")
    day = col("day")
    day_before_next = coalesce(lead(day).over(Window.orderBy(day)) - 1, day)
    date_spine = days.withColumn("until", day_before_next).withColumn(
        "date", explode(sequence(day, "until"))
    )
    weekday_window = Window.partitionBy(weekday("date")).orderBy("date")
    is_observed = col("date") == day
    observed_weekday_window = Window.partitionBy(weekday("date"), is_observed).orderBy(
        "date"
    )
    baseline_window = observed_weekday_window.rowsBetween(1 - weeks, 0)
    counts = sort_array(collect_list("count").over(baseline_window))
    middle_values = (
        get(counts, ((size(counts) - offset) / 2).cast("int")) for offset in (0, 1)
    )
    preceding_window = weekday_window.rowsBetween(Window.unboundedPreceding, -1)
    periods = (
        date_spine.withColumn("level", when(is_observed, sum(middle_values) / 2))
        .withColumn("usual", last("level", ignorenulls=True).over(preceding_window))
        .groupBy(day, is_observed.alias("observed"))
        .agg(
            F.min("date").alias("click_date"),
            F.max("date").alias("last_date"),
            zeroifnull(F.max(when(is_observed, col("count")))).alias("num_rows"),
            F.sum("usual").alias("usual_rows"),
        )
    )
    actual = col("num_rows")
    expected = col("usual_rows")
    # Chernoff bound on the tail probability of a Poisson distribution.
    tail_bound = exp(actual - expected - zeroifnull(actual * log(actual / expected)))
    volume = (
        when(expected.isNull(), "unknown")
        .when((tail_bound <= max_p_value) & (actual < expected / 2), "low")
        .when((tail_bound <= max_p_value) & (actual > expected * 2), "high")
        .otherwise("normal")
    )
    return periods.drop("day", "observed").withColumn("volume", volume)


def attribute_conflicts(clean: DataFrame) -> DataFrame:
    """Find partners with conflicting names or types, or whose latest row loses a known type.

    `usual_type` is the most frequent known type; `loaded_type` is what the dimension would store.
    """
    partner_id, name, partner_type = map(col, DIM_PARTNER.names)
    variants = clean.groupBy(partner_id, name, partner_type).agg(
        count("*").alias("rows"),
        struct(F.max("source_row_id"), name, partner_type).alias("last"),
    )
    # Clean rows always have a name and a type, so a null distinguishes the two grouping sets.
    grouped = variants.groupingSets(
        [[partner_id, name], [partner_id, partner_type]], partner_id, name, partner_type
    )
    attribute_counts = grouped.agg(
        F.sum("rows").alias("rows"), F.max("last").alias("last")
    )
    row_count = col("rows")
    is_known_type = partner_type != UNKNOWN
    partners = attribute_counts.groupBy(partner_id).agg(
        F.sum(when(name.isNotNull(), row_count)).alias("clean_rows"),
        count(name).alias("distinct_names"),
        count_if(is_known_type).alias("distinct_known_types"),
        F.min(when(is_known_type, struct(-row_count, partner_type)))[
            "partner_type"
        ].alias("usual_type"),
        F.max("last")["partner_type"].alias("loaded_type"),
    )
    is_type_lost = (col("loaded_type") == UNKNOWN) & (col("distinct_known_types") > 0)
    return partners.withColumn("type_lost", is_type_lost).filter(
        "distinct_names > 1 OR distinct_known_types > 1 OR type_lost"
    )

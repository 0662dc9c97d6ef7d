"""Incrementally maintained streaming reports.

Per-month and per-window reports are streaming aggregations in complete output mode. Per-partner
reports store state in their own tables, and each batch processes only the partners it contains.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, datediff, explode, lit

from tallystar.functions.arithmetic import (
    decimal_lit,
    money_or_zero,
    money_sum,
    percent,
)
from tallystar.operators import cleaning, health, reports
from tallystar.operators.rollups import partner_months
from tallystar.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    MONEY_TOTAL,
    PERCENT,
    RATE,
    TEXT,
    TIMESTAMP,
    schema,
)
from tallystar.sources.releases import Draft, Partitioning, Release, Table
from tallystar.sources.workspace import checkpoint
from tallystar.streaming.runner import StreamJob, upsert_batch, with_materialized_batch

_BY_PARTNER = Partitioning("partner_group", "int", "pmod(hash(partner_id), 16)")

MONTHLY_TREND = Table(
    "monthly_trend",
    schema(
        month=DATE,
        total_revenue=MONEY_TOTAL,
        total_clicks=BIGINT,
        total_conversions=BIGINT,
        conversion_rate_pct=RATE,
    ),
)
PARTNER_HEALTH = Table("partner_health", health.HEALTH_SCHEMA, _BY_PARTNER)
PARTNER_MONTHS = Table(
    "partner_months",
    schema(partner_id=TEXT, month=DATE, monthly_revenue=MONEY_TOTAL),
    _BY_PARTNER,
)
PERIOD_BOUNDS = Table("period_ends", schema(month=DATE))
REJECT_RATE = Table(
    "reject_rate",
    schema(
        window_start=TIMESTAMP,
        total_rows=BIGINT,
        rejected_rows=BIGINT,
        reject_rate_pct=PERCENT,
        alert=BOOLEAN,
    ),
)
ACTIVITY_SPELLS = Table(
    "activity_spells",
    schema(
        partner_id=TEXT,
        first_date=DATE,
        last_date=DATE,
        fact_rows=BIGINT,
        total_revenue=MONEY_TOTAL,
    ),
    _BY_PARTNER,
)


def track_monthly_trend(feed: DataFrame) -> StreamJob:
    """Maintain `MONTHLY_TREND` from the raw feed. Late rows count toward their event-time month."""
    totals_df = reports.monthly_totals(cleaning.clean_feed(feed))
    return StreamJob(
        totals_df, lambda draft, df: draft.replace(MONTHLY_TREND, df), "complete"
    )


def track_partner_health(facts: DataFrame, partners: DataFrame) -> StreamJob:
    """Maintain `PARTNER_HEALTH` over all facts processed so far.

    Each batch reclassifies the partners it contains from their monthly totals. All partners are
    reclassified only when a batch extends the reporting period, which shifts its midpoint.
    """

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        keyed_df = batch_df.filter("partner_id IS NOT NULL")

        def merge_revenue(existing_df: DataFrame) -> DataFrame:
            by_partner_month = existing_df.unionByName(keyed_df).groupBy(
                "partner_id", "month"
            )
            return by_partner_month.agg(
                money_sum("monthly_revenue").alias("monthly_revenue")
            )

        def classify(monthly_df: DataFrame, partners_df: DataFrame) -> DataFrame:
            # Add the period bounds as rows with a null partner so the midpoint is the global one.
            with_bounds_df = monthly_df.unionByName(
                draft.read(PERIOD_BOUNDS), allowMissingColumns=True
            )
            return health.assess_health(checkpoint(with_bounds_df), partners_df)

        upsert_batch(draft, PARTNER_MONTHS, keyed_df, "partner_id", merge_revenue)
        if _extend_period(draft, batch_df):
            draft.replace(
                PARTNER_HEALTH, classify(draft.read(PARTNER_MONTHS), partners)
            )
        else:
            pruned_df = draft.read(
                PARTNER_MONTHS, PARTNER_MONTHS.partitions_of(keyed_df)
            )
            history_df, batch_partners_df = (
                df.join(keyed_df, "partner_id", "left_semi")
                for df in (pruned_df, partners)
            )
            upsert_batch(
                draft,
                PARTNER_HEALTH,
                keyed_df,
                "partner_id",
                lambda _: classify(history_df, batch_partners_df),
            )

    revenue_df = facts.select("partner_id", "click_date", "revenue")
    return StreamJob(revenue_df, with_materialized_batch(write_batch, partner_months))


def _extend_period(draft: Draft, batch_df: DataFrame) -> bool:
    """Extend `PERIOD_BOUNDS` to cover the batch's months and return whether it changed."""
    existing_df = draft.read(PERIOD_BOUNDS)
    months_df = existing_df.union(batch_df.select("month"))
    bounds_df = months_df.select(
        explode(array(F.min("month"), F.max("month"))).alias("month")
    )
    is_extended = not bounds_df.dropna().subtract(existing_df).isEmpty()
    if is_extended:
        draft.replace(PERIOD_BOUNDS, bounds_df)
    return is_extended


def watch_reject_rate(
    updates: DataFrame,
    length: str = "24 hours",
    slide: str = "6 hours",
    alert_above_pct: float = 10,
    min_rows: int = 20,
) -> StreamJob:
    """Maintain `REJECT_RATE` per sliding `sent_at` window, setting `alert` above the threshold.

    Windows with fewer than `min_rows` rows never alert, as the sample is too small to be reliable.
    """
    total = col("total_rows")
    rejected = col("rejected_rows")
    counts_df = (
        cleaning.validate(updates)
        .groupBy(F.window("sent_at", length, slide))
        .agg(
            count("*").alias("total_rows"),
            count_if(~cleaning.is_clean()).alias("rejected_rows"),
        )
    )
    rates_df = counts_df.select(
        col("window.start").alias("window_start"),
        total,
        rejected,
        percent(rejected, total, 1).alias("reject_rate_pct"),
        (
            (total >= min_rows)
            & (rejected * 100 > total * decimal_lit(alert_above_pct))
        ).alias("alert"),
    )
    return StreamJob(
        rates_df, lambda draft, df: draft.replace(REJECT_RATE, df), "complete"
    )


def track_activity_spells(facts: DataFrame, max_gap_days: int = 30) -> StreamJob:
    """Sessionize each partner's facts into `ACTIVITY_SPELLS`, split at gaps over `max_gap_days`.

    A late-arriving fact can merge two spells. Read the result with `activity_spells`.
    """
    window = Window.partitionBy("partner_id").orderBy("first_date", "last_date")
    previous_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def aggregate_spells(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy("partner_id", *keys).agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("fact_rows").alias("fact_rows"),
            money_or_zero(F.sum("total_revenue")).alias("total_revenue"),
        )

    def aggregate_by_day(batch_df: DataFrame) -> DataFrame:
        return aggregate_spells(batch_df, "click_date").drop("click_date")

    def write_batch(draft: Draft, daily_df: DataFrame) -> None:
        def merge(existing_df: DataFrame) -> DataFrame:
            is_spell_start = datediff("first_date", previous_end) > max_gap_days
            intervals_df = existing_df.unionByName(daily_df).withColumn(
                "opens", is_spell_start
            )
            return aggregate_spells(
                intervals_df.withColumn("spell", count_if("opens").over(window)),
                "spell",
            )

        upsert_batch(draft, ACTIVITY_SPELLS, daily_df, "partner_id", merge)

    day = col("click_date")
    revenue = col("revenue")
    spell_cols = {
        "first_date": day,
        "last_date": day,
        "fact_rows": lit(1),
        "total_revenue": revenue,
    }
    keyed_df = facts.filter("partner_id IS NOT NULL").select("partner_id", day, revenue)
    return StreamJob(
        keyed_df.withColumns(spell_cols),
        with_materialized_batch(write_batch, aggregate_by_day),
    )


def activity_spells(tables: Release, max_gap_days: int = 30) -> DataFrame:
    """Return spells, flagged `ended` if the latest fact overall is over `max_gap_days` later."""
    spells_df = tables.read(ACTIVITY_SPELLS)
    latest_date = spells_df.agg(F.max("last_date")).scalar()
    return spells_df.withColumn(
        "ended", datediff(latest_date, "last_date") > max_gap_days
    )

"""Queries for partner health segmentation and its downstream reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators import (
    commissions,
    dashboard,
    diagnosis,
    health,
    reconciliation,
    retention,
)
from tallystar.operators.rollups import partner_months
from tallystar.plans import reporting
from tallystar.queries.trial import RUN_ID, create_trial_warehouse
from tallystar.schemas import FACT_EXTRACT
from tallystar.sources.extracts import export_csv, has_line_breaks
from tallystar.sources.tables import read_fact_and_partners, read_table
from tallystar.sources.warehouse import DIM_PARTNER, FACT
from tallystar.sources.workspace import create_work_folder


def split_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label monthly partner revenue as first or second half, split at the elapsed-time midpoint."""
    monthly_df = partner_months(read_table(spark, data_dir, "fact_performance"))
    return health.split_halves(monthly_df, "elapsed")


def split_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label monthly partner revenue as first or second half, split at the whole-month midpoint."""
    monthly_df = partner_months(read_table(spark, data_dir, "fact_performance"))
    return health.split_halves(monthly_df, "calendar")


def half_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's revenue, month count and monthly average for each half of the period.

    Includes partner IDs that are in the fact table but missing from the partner dimension.
    """
    totals_df = health.half_totals(split_elapsed(spark, data_dir))
    return health.classify_health(totals_df).drop("pct_change", "health_segment")


def partner_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each partner as At Risk, Growing or Stagnant, sorted by steepest decline first."""
    return health.partner_health(*read_fact_and_partners(spark, data_dir))


def partner_health_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partner health with the midpoint floored to a whole month, null `pct_change` first."""
    report_df = health.partner_health(
        *read_fact_and_partners(spark, data_dir), midpoint="calendar"
    )
    return health.sort_by_pct_change(report_df, nulls_first=True)


def health_segment_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the health report from CSV extracts and return the partner count per segment."""
    fact_df, partners_df = read_fact_and_partners(spark, data_dir)
    work_dir = create_work_folder(spark)
    fact_csv = export_csv(fact_df.select(*FACT_EXTRACT.names), work_dir, FACT.name)
    partners_csv = export_csv(partners_df, work_dir, DIM_PARTNER.name)
    multiline = has_line_breaks(fact_df) or has_line_breaks(partners_df)
    return reporting.run_health_from_extracts(
        spark, fact_csv, partners_csv, work_dir, multiline
    )


def feed_to_partner_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the health report directly from the raw feed."""
    feed_df = read_table(spark, data_dir, "performance_feed")
    return reporting.health_from_feed(feed_df, create_work_folder(spark), RUN_ID)


def health_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard table and return scorecards for the programme and each partner type."""
    return reporting.refresh_dashboard(
        create_trial_warehouse(spark, data_dir, FACT, DIM_PARTNER), RUN_ID
    )


def health_trend_bars(
    spark: SparkSession,
    data_dir: str,
    partner_types: Sequence[str] = ("Creator", "Voucher Portal"),
    partner_names: Sequence[str] = (),
) -> DataFrame:
    """Return revenue change per partner for the dashboard bar chart, filtered by type and name."""
    filtered_df = dashboard.filter_health(
        partner_health(spark, data_dir), partner_types, partner_names
    )
    return health.sort_by_pct_change(dashboard.trend_direction(filtered_df))


def health_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's four KPIs: total partners and the count in each health segment."""
    return dashboard.health_scorecards(partner_health(spark, data_dir))


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each health segment's share of partners for the dashboard donut chart."""
    return dashboard.segment_share(partner_health(spark, data_dir))


def health_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partners whose health results differ between the elapsed and calendar midpoints."""
    return reconciliation.midpoint_disagreements(
        *read_fact_and_partners(spark, data_dir)
    )


def health_segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's segment transitions, recomputing health as of every month."""
    return health.segment_changes(*read_fact_and_partners(spark, data_dir))


def health_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess whether each partner's revenue change is significant given its monthly variance."""
    return diagnosis.health_evidence(*read_fact_and_partners(spark, data_dir))


def health_change_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each partner's revenue change into traffic, conversion rate and order value."""
    return diagnosis.decompose_revenue_change(*read_fact_and_partners(spark, data_dir))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by health segment."""
    return retention.revenue_at_risk(*read_fact_and_partners(spark, data_dir))


def retention_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five At Risk partners by revenue."""
    return retention.retention_priority(*read_fact_and_partners(spark, data_dir))


def commission_rate_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the At Risk share of partners whose commission rate was cut, raised or steady."""
    return commissions.commission_rate_shift(*read_fact_and_partners(spark, data_dir))

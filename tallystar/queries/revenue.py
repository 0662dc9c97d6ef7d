"""Queries for revenue, campaign and commission reports."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators import (
    commissions,
    concentration,
    lifecycle,
    reports,
    rollups,
    sketches,
)
from tallystar.plans import reporting
from tallystar.queries.trial import create_trial_warehouse
from tallystar.sources.extracts import save_report
from tallystar.sources.tables import read_fact_and_partners, read_table, read_tables
from tallystar.sources.warehouse import QUARANTINE, STAR_TABLES
from tallystar.sources.workspace import create_work_folder


def _read_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_performance")


def business_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the six business reports and return the row count and control total of each."""
    warehouse = create_trial_warehouse(spark, data_dir, *STAR_TABLES, QUARANTINE)
    return reporting.run_business_reports(
        warehouse.current(), create_work_folder(spark)
    )


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return programme-wide revenue, clicks, conversions and conversion rate per month."""
    return reports.monthly_trend(_read_fact(spark, data_dir))


def monthly_partner_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the monthly partner revenue extract used as the forecast input."""
    extract_df = rollups.monthly_partner_revenue(
        *read_fact_and_partners(spark, data_dir)
    )
    return save_report(extract_df, create_work_folder(spark), "monthly_partner_revenue")


def campaign_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 combinations of campaign, device and region by revenue."""
    tables = read_tables(spark, data_dir, "fact_performance", "dim_campaign")
    return reports.campaign_effectiveness(*tables)


def campaign_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return campaign metrics for every combination of campaign, device and region filters."""
    tables = read_tables(spark, data_dir, "fact_performance", "dim_campaign")
    return reports.campaign_drilldown(*tables)


def partner_type_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per unit of commission by partner type."""
    return reports.partner_type_roi(*read_fact_and_partners(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's revenue and share of total programme revenue."""
    return concentration.revenue_concentration(*read_fact_and_partners(spark, data_dir))


def revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all partners by revenue and compute their cumulative share."""
    return concentration.revenue_pareto(*read_fact_and_partners(spark, data_dir))


def concentration_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure revenue concentration across partners for each month."""
    return concentration.concentration_by_month(_read_fact(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down month-over-month revenue change by partner lifecycle status."""
    return lifecycle.revenue_bridge(_read_fact(spark, data_dir))


def partner_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partner retention and revenue for each start-month cohort."""
    return lifecycle.cohort_retention(_read_fact(spark, data_dir))


def partner_revenue_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months in which a partner's revenue fell below half of its trailing average."""
    return lifecycle.revenue_drops(*read_fact_and_partners(spark, data_dir))


def effective_commission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each partner's effective commission rate with the rate for its partner type."""
    return commissions.effective_commission_rate(
        *read_fact_and_partners(spark, data_dir)
    )


def commission_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows whose commission rate is far from the partner's typical rate."""
    return commissions.commission_outliers(_read_fact(spark, data_dir))


def approx_active_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate active partner counts per region, by month and by trailing year."""
    return sketches.approx_active_partners(_read_fact(spark, data_dir))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of revenue per fact row, by partner type and month."""
    return sketches.approx_revenue_quantiles(*read_fact_and_partners(spark, data_dir))

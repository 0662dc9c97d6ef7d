"""Reporting jobs. Each output is saved to a named subdirectory, which a rerun overwrites."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, zeroifnull

from tallystar import schemas
from tallystar.functions.arithmetic import money_sum
from tallystar.functions.dates import truncate_to_month
from tallystar.operators import (
    cleaning,
    concentration,
    dashboard,
    health,
    quarantine,
    reports,
    star,
)
from tallystar.operators import forecasting as fc
from tallystar.operators.rollups import monthly_partner_revenue, partner_months
from tallystar.plans.load import append_quarantine
from tallystar.session import run_concurrently
from tallystar.sources.extracts import csv_header, read_typed_csv, save_report
from tallystar.sources.releases import Release, Store, Table
from tallystar.sources.warehouse import (
    DIM_CAMPAIGN,
    DIM_PARTNER,
    FACT,
    QUARANTINE,
    Warehouse,
)
from tallystar.sources.workspace import checkpoint, materialize

log = logging.getLogger(__name__)

DASHBOARD_HEALTH = Table("dashboard_partner_health", health.HEALTH_SCHEMA)

# Column summed for each report's control total. Unlisted reports use `total_revenue`.
_CONTROL_COLUMNS = {
    "partner_health": "second_half_avg_monthly_revenue",
    "quarantine_report": "num_rows",
}


def build_business_reports(
    release: Release, midpoint: str = "elapsed"
) -> dict[str, DataFrame]:
    """Build the six standard reports from one release, keyed by name.

    Four only need partner-month grain. They share one rollup, which uses the fact table's
    column names and so can be passed in its place.
    """
    fact = release.read(FACT)
    partners = release.read(DIM_PARTNER)
    by_month = fact.groupBy(
        "partner_id", truncate_to_month("click_date").alias("click_date")
    )
    rollup = materialize(
        by_month.agg(*(F.sum(name).alias(name) for name in schemas.MEASURES))
    )
    campaigns = release.read(DIM_CAMPAIGN)
    rejects = release.read(QUARANTINE)
    return {
        "partner_health": health.partner_health(rollup, partners, midpoint),
        "revenue_concentration": concentration.revenue_concentration(rollup, partners),
        "campaign_effectiveness": reports.campaign_effectiveness(fact, campaigns),
        "partner_type_roi": reports.partner_type_roi(rollup, partners),
        "quarantine_report": quarantine.quarantine_report(rejects),
        "monthly_trend": reports.monthly_trend(rollup),
    }


def run_business_reports(
    release: Release, output_dir: str, midpoint: str = "elapsed"
) -> DataFrame:
    """Save the reports from `build_business_reports` and return row counts and control totals."""

    def save_and_summarize(name: str, report: DataFrame) -> DataFrame:
        return save_report(report, output_dir, name).agg(
            lit(name).alias("report"),
            F.count("*").alias("row_count"),
            money_sum(_CONTROL_COLUMNS.get(name, "total_revenue")).alias(
                "control_total"
            ),
        )

    save_tasks = (
        partial(save_and_summarize, *item)
        for item in build_business_reports(release, midpoint).items()
    )
    return reduce(DataFrame.union, run_concurrently(release.store.spark, *save_tasks))


def refresh_dashboard(
    warehouse: Warehouse, run_id: str, midpoint: str = "elapsed"
) -> DataFrame:
    """Overwrite the dashboard's partner health table and return scorecards by partner type."""
    draft = warehouse.draft(run_id)
    health_df = health.assess_health(
        partner_months(draft.read(FACT)), draft.read(DIM_PARTNER), midpoint
    )
    draft.replace(DASHBOARD_HEALTH, health_df)
    draft.publish()
    warehouse.register([DASHBOARD_HEALTH])
    return dashboard.scorecards_by_type(draft.read(DASHBOARD_HEALTH))


def save_dashboard_page(
    release: Release,
    output_dir: str,
    midpoint: str = "elapsed",
    partner_types: Sequence[str] = (),
    partner_names: Sequence[str] = (),
) -> DataFrame:
    """Save the dashboard's filtered bar chart data, scorecards and segment shares.

    Filters do not affect the midpoint. Returns the saved bar chart data with the scorecard
    values added as columns.
    """
    report = health.assess_health(
        partner_months(release.read(FACT)), release.read(DIM_PARTNER), midpoint
    )
    filtered = checkpoint(dashboard.filter_health(report, partner_types, partner_names))
    outputs = {
        "dashboard_bars": health.sort_by_pct_change(
            dashboard.trend_direction(filtered)
        ),
        "dashboard_scorecards": dashboard.health_scorecards(filtered),
        "dashboard_split": dashboard.segment_share(filtered),
    }
    save_tasks = (
        partial(save_report, df, output_dir, name) for name, df in outputs.items()
    )
    bars, scorecards, _ = run_concurrently(release.store.spark, *save_tasks)
    counts = scorecards.first().asDict()
    return bars.withColumns(
        {name: lit(count).cast("bigint") for name, count in counts.items()}
    )


def run_health_from_extracts(
    spark: SparkSession,
    fact_csv: str,
    partners_csv: str,
    output_dir: str,
    multiline: bool = True,
) -> DataFrame:
    """Save the partner health report from two CSV extracts and return partner counts by segment.

    The fact extract may come with or without `fact_id` and `loaded_at`.
    """
    partners = read_typed_csv(spark, partners_csv, schemas.DIM_PARTNER, multiline)
    fact_schema = (
        schemas.FACT
        if "fact_id" in csv_header(spark, fact_csv)
        else schemas.FACT_EXTRACT
    )
    fact = read_typed_csv(spark, fact_csv, fact_schema, multiline)
    # Count fact rows in the rollup so the large extract is parsed only once.
    monthly = checkpoint(partner_months(fact, F.count("*").alias("facts")))
    fact_count = monthly.agg(zeroifnull(F.sum("facts"))).first()[0]
    log.info("Read %d facts and %d partners", fact_count, partners.count())
    report = health.sort_by_pct_change(
        health.assess_health(monthly, partners).select(*health.HEALTH_SCHEMA.names)
    )
    return dashboard.segment_counts(save_report(report, output_dir, "partner_health"))


def run_forecast(
    history: DataFrame, output_dir: str, settings: fc.ForecastSettings = fc.QUARTERLY
) -> DataFrame:
    """Save the forecast per partner type, its backtest and chart data, and return the forecast."""
    series = checkpoint(fc.monthly_type_revenue(history))
    outputs = {
        "revenue_forecast": fc.revenue_forecast(series, settings),
        "forecast_backtest": fc.backtest_accuracy(series, settings),
        "forecast_chart_series": fc.actual_vs_forecast(fc.top_series(series), settings),
    }
    save_tasks = (
        partial(save_report, df, output_dir, name) for name, df in outputs.items()
    )
    return run_concurrently(history.sparkSession, *save_tasks)[0]


def health_from_feed(feed: DataFrame, output_dir: str, run_id: str) -> DataFrame:
    """Save the health report from a raw feed, bypassing the warehouse and its constraints."""
    revenue_df, partners = _summarize_feed(feed, output_dir, run_id)
    saved = save_report(
        health.partner_health(revenue_df, partners), output_dir, "partner_health"
    )
    return health.sort_by_pct_change(saved)


def forecast_from_feed(
    feed: DataFrame,
    output_dir: str,
    run_id: str,
    settings: fc.ForecastSettings = fc.QUARTERLY,
) -> DataFrame:
    """Save the monthly revenue extract and forecast from a raw feed, and return the forecast."""
    history = monthly_partner_revenue(*_summarize_feed(feed, output_dir, run_id))
    extract = save_report(history, output_dir, "monthly_partner_revenue")
    forecast = fc.revenue_forecast(fc.monthly_type_revenue(extract), settings)
    return save_report(forecast, output_dir, "revenue_forecast")


def _summarize_feed(
    feed: DataFrame, output_dir: str, run_id: str
) -> tuple[DataFrame, DataFrame]:
    """Parse a feed once, quarantine its rejects, and return its revenue rows and partners."""
    required_columns = [
        "source_row_id",
        *schemas.DIM_PARTNER.names,
        "click_date",
        "revenue",
    ]
    validated = materialize(
        cleaning.validate(feed).select(
            *required_columns, "quarantine_reason", "raw_data"
        )
    )
    append_quarantine(Store(feed.sparkSession, output_dir), validated, run_id)
    clean_df = cleaning.clean_rows(validated)
    return clean_df, star.dim_partner(clean_df)

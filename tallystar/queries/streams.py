"""Queries that replay a stored table through a streaming job and return the job's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallystar.schemas import FACT
from tallystar.sources.releases import Release, Store
from tallystar.sources.tables import SCHEMAS, read_table, table_path
from tallystar.sources.workspace import create_work_folder
from tallystar.streaming import corrections, dominance, ingest, monitors
from tallystar.streaming.inbox import replay_table
from tallystar.streaming.runner import StreamJob


def _replay_as_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return replay_table(spark, table_path(data_dir, name), SCHEMAS[name])


def _replay_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    revenue_schema = StructType(
        [FACT[name] for name in ("partner_id", "click_date", "revenue", "region")]
    )
    return replay_table(spark, table_path(data_dir, "fact_performance"), revenue_schema)


def _run_stream_job(job: StreamJob) -> Release:
    spark = job.rows.sparkSession
    return job.catch_up(Store(spark, create_work_folder(spark)))


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean streaming updates, quarantine invalid rows and return a summary per load."""
    job = ingest.ingest_updates(_replay_as_stream(spark, data_dir, "feed_updates"))
    return ingest.delivery_summary(_run_stream_job(job))


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of CSV files, deduplicated by content, and return the ingestion summary."""
    job = ingest.ingest_files(_replay_as_stream(spark, data_dir, "feed_files"))
    return ingest.file_summary(_run_stream_job(job))


def stream_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each source row."""
    job = corrections.keep_latest_rows(
        _replay_as_stream(spark, data_dir, "feed_updates")
    )
    return _run_stream_job(job).read(corrections.LATEST_ROWS)


def stream_reject_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected update with the correction the source sent within a week, if any."""
    job = corrections.track_repairs(_replay_as_stream(spark, data_dir, "feed_updates"))
    return corrections.reject_repairs(_run_stream_job(job))


def stream_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trend, updated incrementally from the raw feed."""
    job = monitors.track_monthly_trend(
        _replay_as_stream(spark, data_dir, "performance_feed")
    )
    return _run_stream_job(job).read(monitors.MONTHLY_TREND)


def stream_partner_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return partner health, updated incrementally as fact rows arrive."""
    partners_df = read_table(spark, data_dir, "dim_partner")
    job = monitors.track_partner_health(_replay_revenue(spark, data_dir), partners_df)
    return _run_stream_job(job).read(monitors.PARTNER_HEALTH)


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the update reject rate and an alert flag for each one-day sliding window."""
    job = monitors.watch_reject_rate(_replay_as_stream(spark, data_dir, "feed_updates"))
    return _run_stream_job(job).read(monitors.REJECT_RATE)


def stream_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each partner's activity and return one row per session."""
    job = monitors.track_activity_spells(_replay_revenue(spark, data_dir))
    return monitors.activity_spells(_run_stream_job(job))


def stream_dominant_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partners with at least 1% of a region's revenue, using bounded memory."""
    job = dominance.track_dominant_partners(_replay_revenue(spark, data_dir))
    return dominance.dominant_partners(
        _run_stream_job(job).read(dominance.REGION_SUMMARIES)
    )

"""Clean incoming rows and files, appending valid and rejected rows to separate tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, sha2, when

from tallystar import schemas
from tallystar.functions.arithmetic import money_or_zero
from tallystar.operators import cleaning, deliveries
from tallystar.schemas import (
    BIGINT,
    BOOLEAN,
    ENVELOPE,
    MONEY_TOTAL,
    TEXT,
    schema,
    drop_fields,
)
from tallystar.session import run_concurrently
from tallystar.sources.releases import Draft, Release, Table
from tallystar.sources.workspace import cached
from tallystar.streaming.runner import StreamJob

CLEAN_UPDATES = Table("clean_updates", schemas.CLEAN_UPDATES)
REJECTED_UPDATES = Table("rejected_updates", schema(ENVELOPE, schemas.QUARANTINE))

_POSITION_SCHEMA = schema(file_id=BIGINT, record_number=BIGINT)
CLEAN_RECORDS = Table("clean_records", schema(_POSITION_SCHEMA, schemas.CLEAN))
REJECTED_RECORDS = Table(
    "rejected_records", schema(_POSITION_SCHEMA, schemas.QUARANTINE)
)
FILE_LEDGER = Table(
    "file_ledger",
    schema(
        drop_fields(schemas.FEED_FILES, "content"),
        content_sha256=TEXT,
        status=TEXT,
        first_copy=BOOLEAN,
        clean_rows=BIGINT,
        quarantined_rows=BIGINT,
        clean_revenue=MONEY_TOTAL,
    ),
)


def ingest_updates(updates: DataFrame) -> StreamJob:
    """Append each incoming update to `CLEAN_UPDATES` or `REJECTED_UPDATES`."""

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        with cached(batch_df):
            clean_df = cleaning.clean_rows(batch_df)
            rejected_df = cleaning.quarantine_rows(batch_df, keep=ENVELOPE.names)
            run_concurrently(
                batch_df.sparkSession,
                lambda: draft.append(CLEAN_UPDATES, clean_df),
                lambda: draft.append(REJECTED_UPDATES, rejected_df),
            )

    return StreamJob(cleaning.validate(updates), write_batch)


def delivery_summary(tables: Release) -> DataFrame:
    """Summarize the output of `ingest_updates` per `load_id`."""
    updates_df = tables.read(CLEAN_UPDATES).unionByName(
        tables.read(REJECTED_UPDATES), allowMissingColumns=True
    )
    return updates_df.groupBy("load_id").agg(
        count("*").alias("raw_rows"),
        *_ingest_metrics(),
        F.max("sent_at").alias("last_sent_at")
    )


def ingest_files(files: DataFrame) -> StreamJob:
    """Load records from incoming CSV files, deduplicating files by SHA-256 content hash.

    `FILE_LEDGER` records every file, including refused and duplicate ones, and also serves as the
    deduplication state.
    """

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        with cached(
            _build_ledger_entries(batch_df, draft.read(FILE_LEDGER))
        ) as entries_df:
            new_files_df = batch_df.join(
                entries_df.filter("first_copy"), "file_id", "left_semi"
            )
            with cached(
                cleaning.validate(deliveries.parse_file_records(new_files_df))
            ) as records_df:
                clean_df = cleaning.clean_rows(records_df)
                rejected_df = cleaning.quarantine_rows(
                    records_df, keep=_POSITION_SCHEMA.names
                )
                metrics_df = records_df.groupBy("file_id").agg(*_ingest_metrics())
                ledger_df = entries_df.join(metrics_df, "file_id", "left")
                run_concurrently(
                    batch_df.sparkSession,
                    lambda: draft.append(CLEAN_RECORDS, clean_df),
                    lambda: draft.append(REJECTED_RECORDS, rejected_df),
                    lambda: draft.append(FILE_LEDGER, ledger_df.fillna(0)),
                )

    return StreamJob(files, write_batch)


def file_summary(tables: Release) -> DataFrame:
    """Aggregate the `ingest_files` ledger to one row per content hash."""
    by_content_hash = tables.read(FILE_LEDGER).groupBy("content_sha256", "status")
    totals_df = by_content_hash.agg(
        F.min("file_id").alias("file_id"),
        count("*").alias("times_delivered"),
        F.sum("clean_rows").alias("clean_rows"),
        F.sum("quarantined_rows").alias("quarantined_rows"),
        money_or_zero(F.sum("clean_revenue")).alias("clean_revenue"),
    )
    return totals_df.select(
        "file_id",
        "times_delivered",
        "status",
        "clean_rows",
        "quarantined_rows",
        "clean_revenue",
    )


def _build_ledger_entries(files: DataFrame, ledger_df: DataFrame) -> DataFrame:
    status = when(deliveries.has_feed_header(col("content")), "loaded").otherwise(
        "refused"
    )
    hashed_df = files.withColumns(
        {"content_sha256": sha2("content", 256), "status": status}
    )
    entries_df = hashed_df.drop("content")
    seen_hashes_df = ledger_df.filter("first_copy").select(
        "content_sha256", "first_copy"
    )
    new_files_df = (
        entries_df.groupBy("content_sha256")
        .agg(F.min("file_id").alias("file_id"))
        .join(seen_hashes_df, "content_sha256", "left")
        .filter("first_copy IS NULL")
        .select("file_id", lit(True).alias("first_copy"))
    )
    return entries_df.join(new_files_df, "file_id", "left").fillna(
        {"first_copy": False}
    )


def _ingest_metrics() -> list[Column]:
    is_clean = cleaning.is_clean()
    return [
        count_if(is_clean).alias("clean_rows"),
        count_if(~is_clean).alias("quarantined_rows"),
        money_or_zero(F.sum(when(is_clean, col("revenue")))).alias("clean_revenue"),
    ]

"""Track source corrections: the latest version of each row, and repairs of rejected rows."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, unix_micros, when

from tallystar import schemas
from tallystar.operators import cleaning, incremental, ordered
from tallystar.schemas import BIGINT, BOOLEAN, TIMESTAMP, schema
from tallystar.sources.releases import Draft, Partitioning, Release, Table
from tallystar.streaming.runner import StreamJob, upsert_batch, with_materialized_batch

# Ranges of about a million row IDs share a partition, so new rows touch few partitions. The
# modulo caps the partition count even when IDs are sparse.
_BY_ROW_RANGE = Partitioning(
    "row_range", "bigint", "pmod(shiftright(source_row_id, 20), 1024)"
)

LATEST_ROWS = Table(
    "latest_rows",
    schema(schemas.CLEAN, sent_at=TIMESTAMP, update_id=BIGINT),
    _BY_ROW_RANGE,
)

_VERSION_SCHEMA = schema(update_id=BIGINT, source_row_id=BIGINT, sent_at=TIMESTAMP)
_NUM_WEEK_BUCKETS = 1024
_BY_WEEK_SENT = Partitioning(
    "week_sent",
    "bigint",
    f"pmod(floor(unix_seconds(sent_at) / (7 * 86400)), {_NUM_WEEK_BUCKETS})",
)
ROW_VERSIONS = Table(
    "row_versions", schema(_VERSION_SCHEMA, clean=BOOLEAN), _BY_WEEK_SENT
)
REPAIR_LOG = Table(
    "repair_log",
    schema(_VERSION_SCHEMA, repair_update_id=BIGINT, repaired_at=TIMESTAMP),
)

ONE_WEEK = timedelta(days=7)


def keep_latest_rows(updates: DataFrame) -> StreamJob:
    """Upsert the latest row per `source_row_id` into `LATEST_ROWS`, regardless of arrival order.

    The table is the job's only state, and each batch is compared only with rows matching its keys.
    """

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        def merge(existing_df: DataFrame) -> DataFrame:
            return incremental.current_rows(batch_df.unionByName(existing_df))

        upsert_batch(draft, LATEST_ROWS, batch_df, "source_row_id", merge)

    keyed_df = cleaning.clean_feed(updates).filter("source_row_id IS NOT NULL")
    return StreamJob(
        keyed_df.select(*LATEST_ROWS.schema.names), with_materialized_batch(write_batch)
    )


def match_repairs(versions_df: DataFrame, within: timedelta = ONE_WEEK) -> DataFrame:
    """Match each rejected version to its row's first `clean` version sent at most `within` later.

    Uses a time-ordered scan instead of a join, so a skewed key with many versions causes no join
    explosion and is spread across tasks.
    """
    sliced = ordered.sort_into_slices(
        versions_df, ["sent_at", "clean", "update_id"], by=["source_row_id"]
    )
    candidate = struct(
        col("update_id").alias("repair_update_id"), col("sent_at").alias("repaired_at")
    )
    delay_micros = unix_micros("next_clean.repaired_at") - unix_micros("sent_at")
    is_within_limit = delay_micros <= within // timedelta(microseconds=1)
    return (
        ordered.with_next(sliced, "next_clean", when(col("clean"), candidate))
        .filter("NOT clean")
        .withColumn("repair", when(is_within_limit, col("next_clean")))
        .select(*_VERSION_SCHEMA.names, "repair.*")
    )


def track_repairs(updates: DataFrame, within: timedelta = ONE_WEEK) -> StreamJob:
    """Match rejected rows to repairs as either arrives. Read the result with `reject_repairs`.

    Each batch is matched only against versions with the same `source_row_id` in nearby week
    partitions. Both tables are append-only.
    """

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        max_week_offset = math.ceil(within / ONE_WEEK)
        draft.append(ROW_VERSIONS, batch_df)
        weeks = {
            str((int(week) + offset) % _NUM_WEEK_BUCKETS)
            for week in ROW_VERSIONS.partitions_of(batch_df)
            for offset in range(-max_week_offset, max_week_offset + 1)
        }
        keys_df = batch_df.select("source_row_id")
        versions_df = draft.read(ROW_VERSIONS, weeks).join(
            keys_df, "source_row_id", "left_semi"
        )
        draft.append(REPAIR_LOG, match_repairs(versions_df, within))

    keyed_df = cleaning.validate(updates).filter("source_row_id IS NOT NULL")
    flagged_df = keyed_df.select(
        *_VERSION_SCHEMA.names, cleaning.is_clean().alias("clean")
    )
    return StreamJob(flagged_df, with_materialized_batch(write_batch))


def reject_repairs(tables: Release) -> DataFrame:
    """Return each rejected row with its earliest repair, as late data can only move it earlier."""
    repair = when(
        col("repaired_at").isNotNull(), struct("repaired_at", "repair_update_id")
    )
    earliest_df = (
        tables.read(REPAIR_LOG)
        .groupBy(*_VERSION_SCHEMA.names)
        .agg(F.min(repair).alias("repair"))
    )
    return earliest_df.select(
        *_VERSION_SCHEMA.names, "repair.repair_update_id", "repair.repaired_at"
    )

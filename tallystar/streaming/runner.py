"""Write a stream to a store's tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallystar.sources.releases import Draft, Release, Store, Table
from tallystar.sources.workspace import scratch

# How long a release stays readable after the next one is published.
SUPERSEDED_RETENTION = timedelta(hours=1)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that writes each micro-batch to a draft release.

    Jobs use no watermark: the source sends corrections months later, so late data is never dropped.
    """

    rows: DataFrame
    write_batch: Callable[[Draft, DataFrame], None]
    output_mode: str = "append"

    def start(
        self,
        store: Store,
        interval: str | None = None,
        keep: timedelta = SUPERSEDED_RETENTION,
    ) -> StreamingQuery:
        """Start or resume the job. Each job needs a dedicated store.

        With a trigger `interval` such as `"1 minute"` the job runs indefinitely; otherwise it stops
        after processing all available data. Each batch publishes one release, and batches replayed
        after a failure are detected by batch ID, so no data is lost or duplicated. The job deletes
        folders it wrote once they have been superseded for the retention period `keep`.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            draft = store.draft(f"batch-{batch_id}")
            if draft.is_repeat:
                # Spark commits aggregation state only if the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
            elif not (
                f"batch-{batch_id - 1}" in draft.runs if batch_id else draft.number == 1
            ):
                raise RuntimeError(
                    f"{store.root} holds releases that are not from this stream"
                )
            else:
                self.write_batch(draft, batch_df)
                # Only the latest batch can be replayed, so earlier batch IDs can be discarded.
                draft.runs.clear()
                draft.publish()
                store.free_own_folders(keep)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.rows.writeStream.foreachBatch(commit_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", f"{store.root}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, store: Store) -> Release:
        """Process all available data and return the resulting release."""
        self.start(store).awaitTermination()
        return store.current()


def with_materialized_batch(
    write: Callable[[Draft, DataFrame], None],
    summarize: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> Callable[[Draft, DataFrame], None]:
    """Wrap `write` so each batch, or its summary, is materialized as a temp table of known size."""

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        with scratch(batch_df.sparkSession) as materialize:
            write(draft, materialize(summarize(batch_df)))

    return write_batch


def upsert_batch(
    draft: Draft,
    table: Table,
    batch_df: DataFrame,
    key: str,
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert a materialized batch, replacing rows matched on `key` with their `merge` result.

    Only the batch's partitions are read. If the batch keys fit within the broadcast threshold,
    unmatched rows in those partitions pass through without a shuffle.
    """

    def apply_upsert(existing_df: DataFrame) -> DataFrame:
        merged_df = merge(
            existing_df.join(batch_df.select(key), key, "left_semi")
        ).select(*existing_df.columns)
        return existing_df.join(batch_df.select(key), key, "left_anti").unionByName(
            merged_df
        )

    draft.rewrite(
        table, table.partitions_of(batch_df), apply_upsert, redistribute=False
    )

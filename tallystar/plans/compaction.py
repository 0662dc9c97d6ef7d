"""Compact the small files left by loads, updates and batches, without changing the data."""

from collections.abc import Iterable
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, input_file_name, lit

from tallystar.operators import ordered
from tallystar.sources.releases import Draft, Release, Store, Table

TARGET_ROWS = 1_000_000


def stored_tables(release: Release, layouts: Iterable[Table]) -> list[Table]:
    """Return a release's tables with their stored schemas.

    `layouts` must include every partitioned table.
    """
    layouts_by_name = {table.name: table for table in layouts}
    tables = []
    for name, folders in release.folders.items():
        if folders:
            first_folder = f"{release.store.root}/{name}/{folders[0]}"
            schema = release.store.spark.read.parquet(first_folder).schema
            layout = layouts_by_name[name] if "/" in folders[0] else Table(name, schema)
            tables.append(replace(layout, schema=schema))
    return tables


def file_counts(release: Release, table: Table) -> DataFrame:
    """Return the row count, file count and maximum rows per file for each partition.

    `partition` is null for an unpartitioned table.
    """
    rows_per_file = (
        release.read(table).groupBy(_partition_column(table), input_file_name()).count()
    )
    return rows_per_file.groupBy("partition").agg(
        F.sum("count").alias("rows"),
        count("*").alias("files"),
        F.max("count").alias("largest"),
    )


def compact(
    store: Store, tables: list[Table], target_rows: int = TARGET_ROWS
) -> DataFrame:
    """Rewrite each partition that has a file over `target_rows` or at least two excess files.

    All tables are updated in one release, which retains the load and batch history. If nothing
    needs rewriting, nothing is published. Returns row and file counts per table and partition.
    """
    base_release = store.current()
    draft = store.draft("compaction")
    for table in tables:
        target_files = ceil(col("rows") / target_rows)
        needs_rewrite = (col("files") > target_files + 1) | (
            col("largest") > target_rows
        )
        if (
            partitions := file_counts(base_release, table)
            .filter(needs_rewrite)
            .select("partition")
            .collect()
        ):
            # The data is unchanged, so this table's summary tables stay valid.
            _rewrite_partitions(
                draft,
                replace(table, summaries=()),
                {name for (name,) in partitions},
                target_rows,
            )
    if draft.folders != base_release.folders:
        draft.publish()

    def summarize_compaction(table: Table) -> DataFrame:
        before = file_counts(base_release, table).selectExpr(
            "partition", "files AS files_before"
        )
        after = file_counts(draft, table).selectExpr(
            "partition", "rows", "files AS files_after"
        )
        combined = before.unionByName(after, allowMissingColumns=True)
        return combined.groupBy(lit(table.name).alias("table_name"), "partition").agg(
            *(
                F.sum(name).alias(name)
                for name in ("rows", "files_before", "files_after")
            )
        )

    return reduce(DataFrame.union, map(summarize_compaction, tables))


def _partition_column(table: Table) -> Column:
    value = expr(table.partitioning.expression) if table.partitioning else lit(None)
    return value.cast("string").alias("partition")


def _rewrite_partitions(
    draft: Draft, table: Table, partitions: set[str], target_rows: int
) -> None:
    """Rewrite the partitions in clustering order, with up to `target_rows` rows per file."""
    existing_df = draft.read(table, partitions if table.partitioning else None)
    sorted_df = ordered.sort_into_slices(
        existing_df.select("*", _partition_column(table)),
        table.cluster_by,
        ["partition"],
    )
    numbered_df = ordered.with_running_totals(sorted_df, serial=lit(1))
    repartitioned_df = numbered_df.repartition(
        "partition", ceil(col("serial") / target_rows)
    )
    draft.replace_partitions(
        replace(table, file_rows=target_rows), partitions, repartitioned_df, False
    )

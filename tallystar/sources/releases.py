"""Atomic commits across multiple Parquet tables, using release manifests.

Parquet has no transactions, so a job writes each result to a new part folder and then publishes
one small release manifest that lists the current folders of every table:

    <root>/<table>/part=<run>.<attempt>/[<partition>=<value>/]
    <root>/_releases/<number>.json

Readers use the latest release, so they never see partial writes from a failed job. Each release
records its run ID so that reruns can be detected. Files are never overwritten, and a job deletes
only the data it wrote itself. Only one job may write to a root at a time.
"""

import json
import re
import time
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr, lit, spark_partition_id
from pyspark.sql.types import StructType

from tallystar.session import run_concurrently
from tallystar.sources import filesystem

SMALL_FILE_BYTES = 1 << 20


@dataclass(frozen=True)
class Partitioning:
    """A partition spec. Its SQL expression must be non-null and have bounded cardinality."""

    column: str
    kind: str
    expression: str


@dataclass(frozen=True)
class Table:
    """A table's name, schema and file layout.

    `summaries` names derived tables. Changing this table drops them from the release unless the
    same run then rewrites them. `file_rows` is the maximum rows per file, or 0 for no limit.
    """

    name: str
    schema: StructType
    partitioning: Partitioning | None = None
    cluster_by: tuple[str, ...] = ()
    summaries: tuple[str, ...] = ()
    file_rows: int = 0

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in `df`."""
        partitions_df = df.select(expr(self.partitioning.expression)).distinct()
        return {str(value) for (value,) in partitions_df.collect()}


class Store:
    """A set of versioned tables under one root path.

    `inherited` maps table names to DataFrames stored elsewhere. They are read in place until a run
    first modifies the table, which avoids copying an existing warehouse only to rewrite it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inherited: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.root = filesystem.qualify_path(spark, root)
        self.inherited = dict(inherited or {})
        self.own_parts: set[str] = set()
        names = filesystem.list_names(spark, f"{self.root}/_releases")
        self._latest = max(
            (int(name[:-5]) for name in names if name.endswith(".json")), default=0
        )

    def release_path(self, number: int) -> str:
        """Return the manifest path for a release number."""
        return f"{self.root}/_releases/{number:010d}.json"

    def current(self) -> "Release":
        """Return the latest published release, a snapshot that later commits do not affect."""
        while filesystem.exists(self.spark, self.release_path(self._latest + 1)):
            self._latest += 1
        if self._latest == 0:
            return Release(self, 0, [], {})
        manifest = self._record(self._latest)
        return Release(self, self._latest, manifest["runs"], manifest["folders"])

    def read(self, table: Table) -> DataFrame:
        """Read a table from the latest release. Use `current` for consistent multi-table reads."""
        return self.current().read(table)

    def unused_folders(self, retention: timedelta = timedelta(0)) -> list[str]:
        """List superseded or orphaned data folders that no release has needed within `retention`.

        They are safe to delete while no job is running on this root.
        """
        live_by_table = {}
        cutoff = time.time() - retention.total_seconds()
        for number in range(self.current().number, 0, -1):
            manifest = self._record(number)
            for table_name, folders in manifest["folders"].items():
                live_by_table.setdefault(table_name, set()).update(folders)
            if manifest.get("time", 0) <= cutoff:
                break
        unused_paths = []
        for table_name, live_folders in live_by_table.items():
            live_parts = {folder.split("/")[0] for folder in live_folders}
            for part in filesystem.list_names(self.spark, f"{self.root}/{table_name}"):
                candidates = (
                    self.folders_of(table_name, part) if part in live_parts else [part]
                )
                unused_paths += [
                    f"{self.root}/{table_name}/{path}"
                    for path in candidates
                    if path not in live_folders
                ]
        return unused_paths

    def free_own_folders(self, retention: timedelta) -> list[str]:
        """Delete the `unused_folders` written by this instance and return the remaining ones."""
        unowned_paths = []
        for path in self.unused_folders(retention):
            if {path, path.rpartition("/")[0]} & self.own_parts:
                filesystem.remove_owned_folder(self.spark, path)
                self.own_parts.discard(path)
            else:
                unowned_paths.append(path)
        return unowned_paths

    def _record(self, number: int) -> dict:
        return json.loads(filesystem.read_text(self.spark, self.release_path(number)))

    def folders_of(self, table_name: str, part: str) -> list[str]:
        """List the partition folders in one of a table's part folders."""
        names = filesystem.list_names(self.spark, f"{self.root}/{table_name}/{part}")
        return [f"{part}/{name}" for name in names if "=" in name]

    def draft(self, run_id: str) -> "Draft":
        """Create a draft of the next release, based on the current one."""
        if not re.fullmatch(r"[\w.-]+", run_id, re.ASCII):
            raise ValueError(
                f"a run id has only letters, digits, '_', '.' and '-': {run_id!r}"
            )
        base = self.current()
        return Draft(self, base.number + 1, base.runs, dict(base.folders), run_id)


@dataclass
class Release:
    """A consistent snapshot of a store's tables, with the IDs of the runs that produced it."""

    store: Store
    number: int
    runs: list[str]
    folders: dict[str, list[str]]

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table or selected partitions. A table that was never written reads as empty."""
        return self.read_partitioned(table, partitions).select(*table.schema.names)

    def read_partitioned(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like `read`, but include the partition column so that filters can prune partitions."""
        spark = self.store.spark
        partitioning = table.partitioning
        table_path = f"{self.store.root}/{table.name}"
        paths = [
            f"{table_path}/{folder}"
            for folder in self.folders.get(table.name, [])
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        if paths and partitioning:
            schema_ddl = f"{table.schema.toDDL()}, part string, {partitioning.column} {partitioning.kind}"
            return (
                spark.read.schema(schema_ddl)
                .option("basePath", table_path)
                .parquet(*paths)
                .drop("part")
            )
        if paths:
            return spark.read.schema(table.schema).parquet(*paths)
        if self._is_inherited(table):
            df = _filter_partitions(self.store.inherited[table.name], table, partitions)
        else:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in table.schema
            )
            df = spark.range(0).select(*null_columns).limit(0)
        return (
            df.withColumn(partitioning.column, expr(partitioning.expression))
            if partitioning
            else df
        )

    def _is_inherited(self, table: Table) -> bool:
        return table.name not in self.folders and table.name in self.store.inherited


@dataclass
class Draft(Release):
    """An uncommitted release. It reads its own writes, which others see only after `publish`."""

    run_id: str
    staged: set[str] = field(default_factory=set)

    @property
    def is_repeat(self) -> bool:
        """Whether a run with this ID has already been published."""
        return self.run_id in self.runs

    def replace(self, table: Table, df: DataFrame, redistribute: bool = True) -> None:
        """Overwrite the table with `df`.

        If `redistribute` is false, there is no shuffle: each task writes its own file per partition.
        """
        self._point(table, self._write(table, df, redistribute))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df` to the table."""
        if self._is_inherited(table):
            df = self.read(table).unionByName(df.select(*table.schema.names))
        self._point(table, self.folders.get(table.name, []) + self._write(table, df))

    def replace_partitions(
        self,
        table: Table,
        partitions: Collection[str],
        df: DataFrame,
        redistribute: bool = True,
    ) -> None:
        """Like `replace`, but assume only `partitions` changed. Any left empty are dropped."""
        if self._is_inherited(table) or not table.partitioning:
            self.replace(table, df, redistribute)
        else:
            unchanged_folders = [
                f
                for f in self.folders.get(table.name, [])
                if _parse_partition_value(f) not in partitions
            ]
            new_folders = self._write(
                table, _filter_partitions(df, table, partitions), redistribute
            )
            self._point(table, unchanged_folders + new_folders)

    def rewrite(
        self,
        table: Table,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        redistribute: bool = True,
    ) -> None:
        """Rewrite the given partitions by applying `transform` to their rows.

        `transform` receives an inherited table in full, so it must pass other partitions through.
        """
        existing_df = self.read(
            table, None if self._is_inherited(table) else partitions
        )
        self.replace_partitions(table, partitions, transform(existing_df), redistribute)

    def amend(
        self,
        base: Release,
        table: Table,
        partitions: Collection[str],
        filter_rows: Callable[[DataFrame], DataFrame],
        new_df: DataFrame,
    ) -> None:
        """Rebuild the table from `base`: in `partitions`, apply `filter_rows` and append `new_df`.

        Large files are filtered and rewritten without a shuffle. Small files are compacted with
        the new rows so that they do not accumulate. The table must not be inherited.
        """
        folders = base.folders[table.name]
        unchanged_folders = [
            folder
            for folder in folders
            if _parse_partition_value(folder) not in partitions
        ]
        compaction_df = _filter_partitions(new_df, table, partitions).select(
            *table.schema.names
        )
        writes = []
        if unchanged_folders != folders:
            existing_df = base.read(table, partitions)
            is_small_file = col("_metadata.file_size") < SMALL_FILE_BYTES
            compaction_df = compaction_df.unionByName(
                filter_rows(existing_df.filter(is_small_file))
            )
            if not existing_df.filter(~is_small_file).isEmpty():
                writes.append(
                    partial(
                        self._write,
                        table,
                        filter_rows(existing_df.filter(~is_small_file)),
                        False,
                    )
                )
        written_parts = run_concurrently(
            self.store.spark, partial(self._write, table, compaction_df), *writes
        )
        self._point(
            table,
            unchanged_folders + [folder for part in written_parts for folder in part],
        )

    def resume(self, table: Table) -> bool:
        """Reuse a `replace` completed by an earlier attempt of this run. Return False if none."""
        spark = self.store.spark
        table_path = f"{self.store.root}/{table.name}"
        for part in filesystem.list_names(spark, table_path):
            is_same_run = part.rpartition(".")[0] == f"part={self.run_id}"
            if is_same_run and filesystem.exists(
                spark, f"{table_path}/{part}/_SUCCESS"
            ):
                self._point(table, self._folders_in(table, part))
                return True
        return False

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize `df` once across all attempts of this run, for use until `publish`.

        `publish` deletes the data if this store wrote it. Otherwise it becomes an unused folder.
        """
        table = Table(name, df.schema)
        if not self.resume(table):
            self.replace(table, df)
        staged_df = self.read(table)
        self.staged.update(
            f"{self.store.root}/{name}/{part}" for part in self.folders[name]
        )
        self._point(table, [])
        return staged_df

    def publish(self) -> None:
        """Commit all changes atomically. Raise `FileExistsError` if another run published first."""
        runs = self.runs if self.is_repeat else [*self.runs, self.run_id]
        manifest = json.dumps(
            {"time": time.time(), "runs": runs, "folders": self.folders}, indent=1
        )
        filesystem.create_text(
            self.store.spark, self.store.release_path(self.number), manifest
        )
        for path in self.staged & self.store.own_parts:
            filesystem.remove_owned_folder(self.store.spark, path)
            self.store.own_parts.discard(path)

    def _point(self, table: Table, folders: list[str]) -> None:
        self.folders[table.name] = folders
        for name in table.summaries:
            self.folders.pop(name, None)

    def _write(
        self, table: Table, df: DataFrame, redistribute: bool = True
    ) -> list[str]:
        part = f"part={self.run_id}.{uuid4().hex[:12]}"
        path = f"{self.store.root}/{table.name}/{part}"
        writer = _build_writer(df.select(*table.schema.names), table, redistribute)
        writer.option("maxRecordsPerFile", table.file_rows).parquet(path)
        self.store.own_parts.add(path)
        return self._folders_in(table, part)

    def _folders_in(self, table: Table, part: str) -> list[str]:
        return self.store.folders_of(table.name, part) if table.partitioning else [part]


def _build_writer(df: DataFrame, table: Table, redistribute: bool) -> DataFrameWriter:
    """Build a writer that produces a few evenly sized files per partition, sorted by `cluster_by`.

    Sorting enables data skipping with Parquet statistics. A large partition or skewed key is
    split across multiple tasks.
    """
    if not table.partitioning:
        return df.write
    partition_column = table.partitioning.column
    sort_columns = (partition_column, *table.cluster_by)
    df = df.withColumn(partition_column, expr(table.partitioning.expression))
    if redistribute and table.cluster_by:
        salted_df = df.withColumn("_source", spark_partition_id())
        df = salted_df.repartitionByRange(*sort_columns, "_source").drop("_source")
    elif redistribute:
        df = df.hint("rebalance", partition_column)
    return df.sortWithinPartitions(*sort_columns).write.partitionBy(partition_column)


def _filter_partitions(
    df: DataFrame, table: Table, partitions: Collection[str] | None
) -> DataFrame:
    if partitions is None:
        return df
    return df.filter(expr(table.partitioning.expression).isin(list(partitions)))


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]

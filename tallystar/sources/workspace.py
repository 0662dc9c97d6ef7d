"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallystar.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Save = Callable[[DataFrame], DataFrame]


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks run in a single JVM."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(
        filesystem.create_temporary_folder(spark, tempfile.gettempdir())
    )
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    return filesystem.create_temporary_folder(spark, get_shared_folder(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in shared storage and read the result back.

    This truncates the lineage, freezes non-deterministic values, and allows downstream column
    pruning. It also gives Spark accurate size statistics for choosing broadcast joins.
    """
    return _write_and_read(rows, create_work_folder(rows.sparkSession))


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Save]:
    """Yield a scoped `materialize` function whose tables are deleted on exit.

    Within the context, Spark also deletes each step's shuffle files as soon as the step is
    written, so peak disk usage depends on the largest step rather than the sum of all steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with filesystem.temporary_folder(spark, get_shared_folder(spark)) as temp_dir:
            yield lambda rows: _write_and_read(rows, f"{temp_dir}/{uuid4().hex}")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _write_and_read(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a reliable checkpoint in shared storage.

    Cheaper than `materialize` when neither column pruning nor size statistics are needed.
    """
    sc = rows.sparkSession.sparkContext
    checkpoint_dir = get_shared_folder(rows.sparkSession)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    # A checkpoint retains its source's attribute IDs, so re-alias to avoid an ambiguous self-join.
    checkpointed_df = rows.toDF(*rows.columns).checkpoint()
    filesystem.delete_checkpoint_on_exit(checkpointed_df)
    return checkpointed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()

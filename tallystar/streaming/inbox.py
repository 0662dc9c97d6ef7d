"""Parquet streaming sources: watch a landing folder or replay a stored table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallystar.sources.workspace import create_work_folder

_MIN_ROWS_PER_TASK = 25_000


def watch_folder(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int
) -> DataFrame:
    """Stream rows from existing and newly arriving Parquet files in a folder."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def replay_table(
    spark: SparkSession, path: str, schema: StructType, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table in roughly `num_batches` micro-batches to backfill a streaming job.

    Micro-batches consist of whole files, so a table with too few is first copied to smaller files.
    """
    df = spark.read.schema(schema).parquet(path)
    num_files = len(df.inputFiles())
    if num_files <= num_batches:
        path = create_work_folder(spark)
        rows_per_batch = math.ceil(df.count() / num_batches)
        num_tasks = min(
            1 + rows_per_batch // _MIN_ROWS_PER_TASK,
            spark.sparkContext.defaultParallelism,
        )
        rows_per_file = math.ceil(rows_per_batch / num_tasks)
        df.write.option("maxRecordsPerFile", rows_per_file).mode("append").parquet(path)
        num_files = len(spark.read.schema(schema).parquet(path).inputFiles())
    return watch_folder(spark, path, schema, math.ceil(num_files / num_batches))

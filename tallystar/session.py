"""SparkSession setup with the configuration that the jobs are tuned for."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Each default applies only if neither the cluster nor the caller sets that key.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession. The library's results are the same in any session."""
    builder_settings = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=builder_settings)
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if key not in builder_settings and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so small jobs use capacity that large ones leave idle.

    Waits for all actions, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]

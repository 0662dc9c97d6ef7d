import json
import os
from collections import defaultdict
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallystar.session import build_session
from tests.awkward_data import write_edge_case_tables
from tests.support import CLUSTER_LIKE_CONF, settings, write_data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tallystar-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run many short jobs, which don't benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC -Xms4g"
            ),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def like_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def measured(spark, tmp_path):
    """Return a context manager that collects Spark task metrics, available after it exits.

    `scanned` and `shuffled` are row counts per stage, `received` lists shuffle rows read per task,
    and `shuffled_bytes` is the total shuffle write size.
    """

    @contextmanager
    def collect_metrics():
        sc = spark._jsc.sc()
        jvm = spark._jvm
        log_dir = tmp_path / "events"
        log_dir.mkdir()
        log_conf = sc.getConf().set("spark.eventLog.compress", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            log_conf.set("spark.eventLog.rolling.enabled", "false"),
            sc.hadoopConfiguration(),
        )
        metrics = SimpleNamespace(
            scanned=defaultdict(int), shuffled=defaultdict(int), received=[]
        )
        metrics.shuffled_bytes = 0
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, (log_dir / "log").read_text().splitlines()):
            if task := event.get("Task Metrics"):
                stage_id = event["Stage ID"]
                metrics.scanned[stage_id] += task["Input Metrics"]["Records Read"]
                metrics.shuffled[stage_id] += task["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                metrics.shuffled_bytes += task["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                metrics.received.append(
                    task["Shuffle Read Metrics"]["Total Records Read"]
                )

    return collect_metrics


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return str(data_root / "sf0.01") if request.param == "sample" else awkward_dir

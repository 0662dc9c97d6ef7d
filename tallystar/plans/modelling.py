"""Save a model's predictions along with its holdout evaluation metrics."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallystar.sources.extracts import save_report
from tallystar.sources.filesystem import replace_output

log = logging.getLogger(__name__)


def save_with_quality(
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    output_dir: str,
    name: str,
) -> DataFrame:
    """Save predictions as `name` and their metrics as `<name>_quality`, and log the metrics.

    `evaluate` must return a single row of metrics. Returns the saved predictions. A rerun
    overwrites both outputs.
    """
    spark = predictions.sparkSession
    path = replace_output(spark, output_dir, name, predictions.write.parquet)
    saved = spark.read.schema(predictions.schema).parquet(path)
    metrics = save_report(evaluate(saved), output_dir, f"{name}_quality")
    log.info("Quality of %s: %s", name, metrics.first().asDict())
    return saved

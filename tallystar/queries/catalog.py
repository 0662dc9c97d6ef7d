"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallystar.queries import (
    feed,
    forecasts,
    health,
    loading,
    predictions,
    quality,
    revenue,
    storage,
    streams,
    updates,
)

_JOB_MODULES = (feed, loading, updates, storage, streams)
_ANALYSIS_MODULES = (quality, health, revenue, forecasts, predictions)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (*_JOB_MODULES, *_ANALYSIS_MODULES)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}

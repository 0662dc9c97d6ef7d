"""Builders of small tables, and comparisons of results. All values are made up for the tests."""

import importlib
import importlib.util
import json
import math
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, StructType, TimestampType

from tallystar import schemas
from tallystar.queries.catalog import QUERIES
from tallystar.sources.releases import Store
from tallystar.sources.tables import SCHEMAS, table_path
from tallystar.streaming.inbox import watch_folder

FEED_ROW = {
    "partner_id": "P1",
    "partner_name": "First Partner",
    "partner_type": "Blog",
    "click_date": "2025-01-15",
    "clicks": "100",
    "conversions": "5",
    "revenue": "50.00",
    "commission_paid": "5.00",
    "campaign": "Spring",
    "device_type": "Phone",
    "region": "North",
}
FACT_ROW = {**FEED_ROW, "campaign_id": 1, "clicks": 100, "conversions": 5}

# Disable shuffle partition coalescing and automatic broadcast joins to mimic large tables.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# These queries round doubles to cents, so Spark and DuckDB may round near-ties differently.
ROUNDED_DOUBLE_QUERIES = {
    "revenue_forecast",
    "forecast_backtest",
    "recommended_forecast",
    "feed_to_forecast",
}
ORDERED_QUERIES = {
    "partner_health",
    "partner_health_calendar",
    "feed_to_partner_health",
    "health_segment_export",
    "health_trend_bars",
    "revenue_concentration",
    "campaign_effectiveness",
    "partner_type_roi",
    "quarantine_report",
    "monthly_trend",
}


def _coerce_value(value, data_type):
    if isinstance(data_type, DecimalType) and value is not None:
        return Decimal(str(value))
    if isinstance(data_type, DateType) and isinstance(value, str):
        return date.fromisoformat(value)
    if isinstance(data_type, TimestampType) and isinstance(value, str):
        return parse_utc_timestamp(value)
    return value


def parse_utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def month(number: int) -> date:
    """Return the first day of the month `number` months after January 2020."""
    return date(2020 + number // 12, number % 12 + 1, 1)


def make_arrow_table(schema: StructType, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Dates, timestamps and decimals may be strings."""
    dict_rows = (
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    )
    typed_rows = [
        {f.name: _coerce_value(row.get(f.name), f.dataType) for f in schema}
        for row in dict_rows
    ]
    return pa.Table.from_pylist(typed_rows, schema=to_arrow_schema(schema))


def table(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_feed_rows(*overrides: Mapping) -> list[dict]:
    """Build one feed row per mapping, numbered from 1, overriding the valid default values."""
    return [
        {"row_id": str(n), **FEED_ROW, **override}
        for n, override in enumerate(overrides, 1)
    ]


def make_update_rows(*overrides: Mapping) -> list[dict]:
    load_metadata = {"load_id": 1, "sent_at": "2025-02-01"}
    return [
        {"update_id": n, **load_metadata, **row}
        for n, row in enumerate(make_feed_rows(*overrides), 1)
    ]


def fact_rows(*overrides: Mapping) -> list[dict]:
    return [
        {"fact_id": n, "source_row_id": n, **FACT_ROW, **override}
        for n, override in enumerate(overrides, 1)
    ]


def feed(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    return table(spark, schemas.FEED, make_feed_rows(*overrides))


def updates(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    return table(spark, schemas.FEED_UPDATES, make_update_rows(*overrides))


def facts(spark: SparkSession, *overrides: Mapping) -> DataFrame:
    return table(spark, schemas.FACT, fact_rows(*overrides))


def make_monthly_facts(
    spark: SparkSession, revenues: Mapping[str | None, list]
) -> DataFrame:
    """Build one fact row per partner and month, starting in January 2020; `...` skips a month."""
    overrides = [
        {"partner_id": partner_id, "click_date": month(n), "revenue": revenue}
        for partner_id, series in revenues.items()
        for n, revenue in enumerate(series)
        if revenue is not ...
    ]
    return facts(spark, *overrides)


def partners(spark: SparkSession, *ids: str) -> DataFrame:
    return table(
        spark, schemas.DIM_PARTNER, [(key, f"Name of {key}", "Blog") for key in ids]
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving the DataFrame's row order."""
    return [tuple(row[name] for name in columns or row) for row in records(df)]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first. Doubles are inexact, so they are only used to break ties."""

    def sort_key(row):
        exact_keys = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return exact_keys, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(collect_tuples(df, *columns))


def write_data_folder(data_dir: Path, **tables: Iterable) -> str:
    """Write every table to `data_dir` as Parquet; tables not passed in are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


class StreamingJobHarness:
    """A streaming file source (one file per micro-batch) and an output store for testing a job."""

    def __init__(self, spark, base_dir, schema):
        self.folder = base_dir / "inbox"
        self.schema = schema
        self.folder.mkdir()
        self.store = Store(spark, str(base_dir / "store"))
        self.stream = watch_folder(spark, str(self.folder), schema, files_per_batch=1)

    def deliver(self, rows):
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self.schema, rows), self.folder / file_name)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]):
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(table_path(str(data_dir), name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def get_reference_sql(query_name: str) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has none."""
    module = f"{QUERIES[query_name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), query_name.upper(), None)


def assert_matches_reference_sql(
    spark: SparkSession, query_name: str, data_dir: str | Path
) -> None:
    """Assert that a query and its DuckDB reference SQL return the same columns, types and rows."""
    actual = QUERIES[query_name](spark, str(data_dir)).toArrow()
    expected = (
        connect_duckdb(data_dir).sql(get_reference_sql(query_name)).to_arrow_table()
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows

    def normalize_rows(result: pa.Table) -> list[tuple]:
        rows = result.to_pylist()
        if query_name == "feed_quarantine_rows":
            rows = [
                {**row, "raw_data": json.dumps(json.loads(row["raw_data"]))}
                for row in rows
            ]
        tuples = [tuple(row.values()) for row in rows]
        return tuples if query_name in ORDERED_QUERIES else sort_rows(tuples)

    tolerance = 0.0100001 if query_name in ROUNDED_DOUBLE_QUERIES else 1e-6
    for actual_row, expected_row in zip(
        normalize_rows(actual), normalize_rows(expected), strict=True
    ):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_doubles = isinstance(a, float) and isinstance(b, float)
            matches = math.isclose(a, b, abs_tol=tolerance) if both_doubles else a == b
            assert matches, f"{actual_row} != {expected_row}"

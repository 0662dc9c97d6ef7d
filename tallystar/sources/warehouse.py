"""Warehouse table definitions (landing, star schema, supporting) and catalog registration."""

import hashlib
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallystar import schemas
from tallystar.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    MONEY_TOTAL,
    PERCENT,
    TEXT,
    TIMESTAMP,
    schema,
)
from tallystar.sources.releases import Partitioning, Release, Store, Table

BY_CLICK_MONTH = Partitioning("click_month", "date", "trunc(click_date, 'month')")

LANDING = Table("landing", schemas.FEED)
DIM_PARTNER = Table("dim_partner", schemas.DIM_PARTNER)
DIM_CAMPAIGN = Table("dim_campaign", schemas.DIM_CAMPAIGN)
FACT = Table(
    "fact_performance",
    schemas.FACT,
    BY_CLICK_MONTH,
    cluster_by=("partner_id", "click_date"),
    summaries=("monthly_ledger",),
)
QUARANTINE = Table("performance_quarantine", schemas.QUARANTINE)
STAR_TABLES = (DIM_PARTNER, DIM_CAMPAIGN, FACT)

LOAD_LOG = Table(
    "load_log",
    schema(
        load_id=TEXT,
        raw_rows=BIGINT,
        clean_rows=BIGINT,
        quarantined_rows=BIGINT,
        unique_partners=BIGINT,
        unique_campaigns=BIGINT,
        quarantine_rate_pct=PERCENT,
        published=BOOLEAN,
    ),
)
LOAD_CHECKS = Table(
    "load_checks",
    schema(load_id=TEXT, constraint_name=TEXT, violating_rows=BIGINT, first_id=BIGINT),
)
PARTNER_HISTORY = Table(
    "dim_partner_history",
    schema(
        partner_id=TEXT,
        version=BIGINT,
        partner_name=TEXT,
        partner_type=TEXT,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        is_current=BOOLEAN,
    ),
)
MONTHLY_LEDGER = Table(
    "monthly_ledger",
    schema(partner_id=TEXT, month=DATE, fact_rows=BIGINT, revenue=MONEY_TOTAL),
)
UNNUMBERED_UPDATES = Table("unnumbered_updates", schemas.CLEAN_UPDATES)
APPLIED_UPDATES = Table(
    "applied_updates",
    schema(
        update_id=BIGINT,
        sent_at=TIMESTAMP,
        source_row_id=BIGINT,
        partner_id=TEXT,
        clean=BOOLEAN,
    ),
)
RECOVERED_ROWS = Table(
    "recovered_rows", schema(schema(update_id=BIGINT), schemas.CLEAN)
)
DEDUPLICATED_FACT = Table("fact_deduplicated", schema(schemas.FACT, copies=BIGINT))
REMOVED_DUPLICATES = Table(
    "fact_removed_copies", schema(schemas.FACT, kept_fact_id=BIGINT)
)


def read_facts_between(
    release: Release, start: date = date.min, end: date = date.max
) -> DataFrame:
    """Read facts in an inclusive click date range, scanning only the matching month partitions."""
    partition_filter = col(BY_CLICK_MONTH.column).between(
        str(start.replace(day=1)), str(end)
    )
    date_filter = col("click_date").between(str(start), str(end))
    return (
        release.read_partitioned(FACT)
        .filter(partition_filter & date_filter)
        .select(*FACT.schema.names)
    )


class Warehouse(Store):
    """A store whose tables can be registered in the `raw` and `analytics` namespaces.

    Warehouses that share a catalog must each use a distinct `namespace_prefix`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inherited: Mapping[str, DataFrame] | None = None,
        namespace_prefix: str = "",
    ) -> None:
        super().__init__(spark, root, inherited)
        self.namespace_prefix = namespace_prefix
        self._tag = hashlib.sha256(self.root.encode()).hexdigest()[:10]

    def sql_name(self, table_name: str) -> str:
        """Return the qualified SQL name of a registered table."""
        return f"{self.namespace_prefix}{'raw' if table_name == LANDING.name else 'analytics'}.{table_name}"

    def register(
        self, tables: Sequence[Table] = (LANDING, *STAR_TABLES, QUARANTINE)
    ) -> None:
        """Register `tables` in the catalog and point all registered tables at the current release.

        Each table is exposed as a view that looks up its active partitions in a shared pointer
        view. Updating the pointer switches all tables atomically, and partition pruning skips
        the inactive partitions.
        """
        for namespace in ("raw", "analytics"):
            database = self.namespace_prefix + namespace
            location = f"{self.root}/_catalog/{namespace}"
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_literal(location)}"
            )
        for table in tables:
            partition_ddl = ", ".join(
                f"{name} {dtype}" for name, dtype in _partition_columns(table).items()
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._all_parts(table.name)} "
                f"({table.schema.toDDL()}) USING parquet PARTITIONED BY ({partition_ddl}) "
                f"LOCATION {_quote_literal(f'{self.root}/{table.name}')}"
            )
        pointer_view = self._point_at(self.current())
        for table in tables:
            path_args = ", ".join(
                f"'/{key}=', {key}" for key in _partition_columns(table)
            )
            self._define_view(
                self.sql_name(table.name),
                f"SELECT * EXCEPT (part) FROM {self._all_parts(table.name)} WHERE array_contains("
                f"(SELECT folders FROM {pointer_view}), concat('{table.name}', {path_args}))",
            )

    def _point_at(self, release: Release) -> str:
        """Register the release's partitions, then update the pointer view and return its name."""
        active_paths = []
        for table_name, folders in release.folders.items():
            if folders and self.spark.catalog.tableExists(self._all_parts(table_name)):
                partition_specs = " ".join(map(_partition_clause, folders))
                self.spark.sql(
                    f"ALTER TABLE {self._all_parts(table_name)} ADD IF NOT EXISTS {partition_specs}"
                )
                active_paths += [
                    _quote_literal(f"{table_name}/{folder}") for folder in folders
                ]
        pointer_view = self.sql_name(f"release_{self._tag}")
        paths_sql = ", ".join(active_paths)
        self._define_view(
            pointer_view, f"SELECT cast(array({paths_sql}) AS array<string>) AS folders"
        )
        return pointer_view

    def _all_parts(self, table_name: str) -> str:
        return f"{self.sql_name(table_name)}_parts_{self._tag}"

    def _define_view(self, name: str, query: str) -> None:
        # CREATE OR REPLACE drops the view first; ALTER VIEW keeps it available throughout.
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {query}")
        self.spark.sql(f"ALTER VIEW {name} AS {query}")


def _partition_columns(table: Table) -> dict[str, str]:
    partitioning = table.partitioning
    return {
        "part": "string",
        **({partitioning.column: partitioning.kind} if partitioning else {}),
    }


def _partition_clause(folder: str) -> str:
    pairs = (segment.split("=") for segment in folder.split("/"))
    return (
        "PARTITION ("
        + ", ".join(f"{key} = {_quote_literal(value)}" for key, value in pairs)
        + ")"
    )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"

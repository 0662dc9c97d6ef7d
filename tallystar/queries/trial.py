"""Temporary warehouses for running jobs without modifying the stored tables."""

from pyspark.sql import SparkSession

from tallystar.sources.releases import Table
from tallystar.sources.tables import read_table
from tallystar.sources.warehouse import Warehouse
from tallystar.sources.workspace import create_work_folder

RUN_ID = "trial"


def create_trial_warehouse(
    spark: SparkSession, data_dir: str, *inherited_tables: Table
) -> Warehouse:
    """Create a warehouse in a work folder, seeded with the given tables from `data_dir`.

    Its SQL namespaces are prefixed with `trial_` to avoid collisions with a real warehouse.
    """
    inherited_dfs = {
        table.name: read_table(spark, data_dir, table.name)
        for table in inherited_tables
    }
    return Warehouse(
        spark, create_work_folder(spark), inherited_dfs, namespace_prefix="trial_"
    )

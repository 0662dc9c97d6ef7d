"""Test that the sample's weekly loads produce the same warehouse contents in any arrival order."""

import random
from functools import partial

from pyspark.sql.functions import col

from tallystar.plans.maintenance import apply_updates
from tallystar.session import run_concurrently
from tallystar.sources.tables import read_table
from tallystar.sources.warehouse import (
    DIM_CAMPAIGN,
    DIM_PARTNER,
    FACT,
    MONTHLY_LEDGER,
    QUARANTINE,
    STAR_TABLES,
    Warehouse,
)
from tests.support import collect_sorted_tuples

SURROGATE_KEY_AND_AUDIT_COLUMNS = (
    "fact_id",
    "campaign_id",
    "loaded_at",
    "quarantined_at",
)


def collect_business_values(release):
    tables = {
        table.name: release.read(table)
        for table in (DIM_PARTNER, DIM_CAMPAIGN, QUARANTINE, MONTHLY_LEDGER)
    }
    tables[FACT.name] = release.read(FACT).join(
        tables[DIM_CAMPAIGN.name], "campaign_id", "left"
    )
    return {
        name: collect_sorted_tuples(df.drop(*SURROGATE_KEY_AND_AUDIT_COLUMNS))
        for name, df in tables.items()
    }


def test_reversed_and_shuffled_loads_match_single_merge(spark, data_root, tmp_path):
    sample_dir = str(data_root / "sf0.001")
    initial_tables = {
        table.name: read_table(spark, sample_dir, table.name)
        for table in (*STAR_TABLES, QUARANTINE)
    }
    updates_df = read_table(spark, sample_dir, "feed_updates")
    load_ids = [
        load_id
        for (load_id,) in collect_sorted_tuples(updates_df.select("load_id").distinct())
    ]

    def apply_batches(name, batches):
        warehouse = Warehouse(spark, f"{tmp_path}/{name}", initial_tables, f"{name}_")
        for batch_id, batch in enumerate(batches):
            apply_updates(
                warehouse, updates_df.filter(col("load_id").isin(batch)), str(batch_id)
            )
        fact_df = warehouse.read(FACT)
        assert fact_df.select("fact_id").distinct().count() == fact_df.count()
        return collect_business_values(warehouse.current())

    merged, backwards, shuffled = run_concurrently(
        spark,
        partial(apply_batches, "merged", [load_ids]),
        partial(apply_batches, "backwards", load_ids[::-1]),
        partial(
            apply_batches, "shuffled", random.Random(7).sample(load_ids, len(load_ids))
        ),
    )
    assert (
        len(load_ids) > 10
        and len(merged[FACT.name]) > initial_tables[FACT.name].count()
    )
    for result in (backwards, shuffled):
        assert [name for name in merged if result[name] != merged[name]] == []

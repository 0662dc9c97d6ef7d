"""Tests for reader-visible state when loads, updates and migrations succeed, fail, stop or rerun."""

import shutil

import pytest

from tallystar import schemas
from tallystar.operators import audits
from tallystar.plans import maintenance
from tallystar.plans.maintenance import apply_updates
from tallystar.sources import warehouse as tables
from tallystar.sources.warehouse import DIM_PARTNER, FACT, QUARANTINE, Warehouse
from tests.support import facts, feed, partners, collect_sorted_tuples, table, updates

INVALID_FIELDS = {"clicks": "many"}
STAR_JOIN_SQL = """SELECT partner_name, campaign_name, count(*) AS facts FROM analytics.fact_performance
    JOIN analytics.dim_partner USING (partner_id) JOIN analytics.dim_campaign USING (campaign_id)
    GROUP BY ALL"""


@pytest.mark.usefixtures("like_a_cluster")
def test_deduplication_records_every_removed_row(spark, tmp_path):
    fact_df = facts(
        spark, *[{"region": None, "revenue": None}] * 40, {}, {"clicks": 1}, {}
    )
    warehouse = Warehouse(spark, str(tmp_path), {FACT.name: fact_df})
    deduplicated_df = maintenance.deduplicate_fact(warehouse, "once")
    assert collect_sorted_tuples(deduplicated_df, "fact_id", "copies") == [
        (1, 40),
        (41, 2),
        (42, 1),
    ]
    removed_rows = collect_sorted_tuples(
        warehouse.read(tables.REMOVED_DUPLICATES), "fact_id", "kept_fact_id"
    )
    assert removed_rows == [*((n, 1) for n in range(2, 41)), (43, 41)]
    assert warehouse.read(FACT).count() == 43


@pytest.mark.usefixtures("like_a_cluster")
def test_lineage_gaps_handles_bigint_boundaries(spark):
    min_id, max_id = -(2**63), 2**63 - 1
    fact_df = facts(
        spark,
        *({"source_row_id": n} for n in [min_id, -1, *range(62, 130), max_id, None])
    )
    rejected_ids = [min_id, 0, *range(63, 129), max_id, None]
    quarantine_df = table(spark, schemas.QUARANTINE, [(n,) for n in rejected_ids])
    assert collect_sorted_tuples(audits.lineage_gaps(fact_df, quarantine_df)) == [
        ("in_both", min_id, min_id, 1),
        ("in_both", 63, 128, 66),
        ("in_both", max_id, max_id, 1),
        ("lost", min_id + 1, -2, max_id - 1),
        ("lost", 1, 61, 61),
        ("lost", 130, max_id - 1, max_id - 130),
    ]

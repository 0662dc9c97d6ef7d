"""Tests for SQL scripts, compaction, and warehouse storage in a relational database."""

from datetime import timedelta

import pytest

from tallystar import schemas
from tallystar.plans import compaction, scripts
from tallystar.sources.warehouse import (
    DIM_PARTNER,
    FACT,
    MONTHLY_LEDGER,
    QUARANTINE,
    Warehouse,
)
from tallystar.streaming import ingest
from tests.support import (
    StreamingJobHarness,
    facts,
    feed,
    collect_sorted_tuples,
    table,
    make_update_rows,
)

INVALID_FIELDS = {"clicks": "many"}


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    statements = [
        "SELECT ';', 'it\\'s;', \";\", `;`, r'\\'",
        "-- a;b'\nSELECT /* ; */ 2",
    ]
    assert (
        scripts.split_statements(";\n".join(statements) + ";; -- done;\n") == statements
    )


def test_compaction_meets_target_size_preserves_rows_and_is_idempotent(spark, tmp_path):
    draft = Warehouse(spark, str(tmp_path)).draft("loads")
    for n in range(5):
        draft.append(
            FACT,
            facts(spark, {"partner_id": f"P{n}"}, {"partner_id": None}).coalesce(1),
        )
        draft.append(QUARANTINE, table(spark, schemas.QUARANTINE, [(None, "same")]))
    draft.append(
        FACT,
        facts(spark, *[{"click_date": "2025-02-01"}] * 9, {"click_date": "2025-03-01"}),
    )
    draft.replace(MONTHLY_LEDGER, table(spark, MONTHLY_LEDGER.schema, [("P1",)]))
    draft.publish()

    warehouse = Warehouse(spark, str(tmp_path))
    tables = compaction.stored_tables(warehouse.current(), [FACT])
    assert collect_sorted_tuples(
        compaction.compact(warehouse, tables, target_rows=4)
    ) == [
        ("fact_performance", "2025-01-01", 10, 5, 3),
        ("fact_performance", "2025-02-01", 9, 1, 3),
        ("fact_performance", "2025-03-01", 1, 1, 1),
        ("monthly_ledger", None, 1, 1, 1),
        ("performance_quarantine", None, 5, 5, 2),
    ]
    compaction.compact(warehouse, tables, target_rows=4)
    compacted_release = warehouse.current()
    assert compacted_release.number == 2 and "loads" in compacted_release.runs
    assert all(
        collect_sorted_tuples(compacted_release.read(t))
        == collect_sorted_tuples(draft.read(t))
        for t in tables
    )

    superseded_dirs = warehouse.unused_folders()
    assert (
        len(superseded_dirs) == 11
        and warehouse.unused_folders(timedelta(hours=1)) == []
    )
    assert (
        warehouse.free_own_folders(timedelta(0))
        == superseded_dirs
        == warehouse.unused_folders()
    )
    assert (
        draft.store.free_own_folders(timedelta(0)) == [] == warehouse.unused_folders()
    )
    assert warehouse.read(FACT).count() == 20


def test_stream_resumes_after_compaction(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, schemas.FEED_UPDATES)
    rows = make_update_rows(*[{}] * 4)
    job = ingest.ingest_updates(harness.stream)
    for row in rows[:3]:
        harness.deliver([row])
    compaction.compact(
        harness.store, compaction.stored_tables(job.catch_up(harness.store), [])
    )
    harness.deliver(rows[3:])
    release = job.catch_up(harness.store)
    assert len(release.folders[ingest.CLEAN_UPDATES.name]) == 2
    ingested_df = release.read(ingest.CLEAN_UPDATES)
    assert collect_sorted_tuples(ingested_df, "update_id") == [(1,), (2,), (3,), (4,)]

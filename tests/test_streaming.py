"""Streaming jobs produce the same result regardless of batching, arrival order and failures."""

import random
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallystar import schemas
from tallystar.operators import health
from tallystar.queries import streams
from tallystar.sources.releases import Draft, Store
from tallystar.sources.tables import SCHEMAS, read_table, table_path
from tallystar.streaming import corrections, dominance, ingest, monitors
from tallystar.streaming.inbox import replay_table
from tests.support import (
    StreamingJobHarness,
    connect_duckdb,
    fact_rows,
    partners,
    collect_sorted_tuples,
    table,
    collect_tuples,
    make_update_rows,
)


def run_with_failures(job, store, monkeypatch):
    """Fail the second batch just before it is published, then just after, then let it finish."""
    original_publish = Draft.publish
    for fail_after_publish in (False, True):

        def publish_with_failure(draft, fail_after_publish=fail_after_publish):
            if draft.run_id != "batch-1" or fail_after_publish:
                original_publish(draft)
            if draft.run_id == "batch-1":
                raise OSError("a failure made up for the test")

        with monkeypatch.context() as patch:
            patch.setattr(Draft, "publish", publish_with_failure)
            with pytest.raises(StreamingQueryException, match="made up"):
                job.catch_up(store)
    return job.catch_up(store)


def make_shuffled_harness(spark, work_dir, data_dir, table_name):
    harness = StreamingJobHarness(spark, work_dir, SCHEMAS[table_name])
    rows = pq.read_table(table_path(data_dir, table_name)).to_pylist()
    random.Random(2).shuffle(rows)
    for start in range(3):
        harness.deliver(rows[start::3])
    return harness


def make_table_reader(output_table):
    return lambda release: release.read(output_table)


JOBS = {
    "stream_feed_ingest": (
        "feed_updates",
        ingest.ingest_updates,
        ingest.delivery_summary,
    ),
    "stream_file_ingest": ("feed_files", ingest.ingest_files, ingest.file_summary),
    "stream_latest_rows": (
        "feed_updates",
        corrections.keep_latest_rows,
        make_table_reader(corrections.LATEST_ROWS),
    ),
    "stream_reject_repairs": (
        "feed_updates",
        corrections.track_repairs,
        corrections.reject_repairs,
    ),
    "stream_reject_rate": (
        "feed_updates",
        monitors.watch_reject_rate,
        make_table_reader(monitors.REJECT_RATE),
    ),
    "stream_monthly_trend": (
        "performance_feed",
        monitors.track_monthly_trend,
        make_table_reader(monitors.MONTHLY_TREND),
    ),
    "stream_partner_health": (
        "fact_performance",
        monitors.track_partner_health,
        make_table_reader(monitors.PARTNER_HEALTH),
    ),
    "stream_activity_spells": (
        "fact_performance",
        monitors.track_activity_spells,
        monitors.activity_spells,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_results_are_independent_of_arrival_order_and_failures(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    source_table, build_job, read_result = JOBS[name]
    harness = make_shuffled_harness(spark, tmp_path, awkward_dir, source_table)
    static_dfs = [read_table(spark, awkward_dir, "dim_partner")] * (
        name == "stream_partner_health"
    )
    release = run_with_failures(
        build_job(harness.stream, *static_dfs), harness.store, monkeypatch
    )
    assert release.number == 3
    expected_df = getattr(streams, name)(spark, awkward_dir)
    assert collect_sorted_tuples(read_result(release)) == collect_sorted_tuples(
        expected_df
    )


def test_replay_table_produces_multiple_micro_batches(spark, awkward_dir, tmp_path):
    stream = replay_table(
        spark, table_path(awkward_dir, "feed_updates"), schemas.FEED_UPDATES, 4
    )
    release = ingest.ingest_updates(stream).catch_up(Store(spark, str(tmp_path)))
    output_dfs = [
        release.read(t) for t in (ingest.CLEAN_UPDATES, ingest.REJECTED_UPDATES)
    ]
    assert release.number == 4
    assert sorted(
        n for df in output_dfs for (n,) in collect_tuples(df, "update_id")
    ) == list(range(500))


def test_stream_fails_when_store_does_not_match_checkpoint(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, schemas.FEED_UPDATES)
    harness.store.draft("another-job").publish()
    harness.deliver(make_update_rows({}))
    with pytest.raises(StreamingQueryException, match="not from this stream"):
        ingest.ingest_updates(harness.stream).catch_up(harness.store)


def test_partner_health_matches_batch_query_after_each_micro_batch(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, schemas.FACT)
    partners_df = partners(spark, "P1")
    rows = fact_rows(
        {"click_date": "2025-01-09", "revenue": 100},
        {"click_date": "2025-02-09", "revenue": 50},
        {"click_date": "2025-06-09", "partner_id": None},
        {"click_date": "2025-05-09", "revenue": 90},
    )
    job = monitors.track_partner_health(harness.stream, partners_df)
    segments = []
    for num_delivered, row in enumerate(rows, 1):
        harness.deliver([row])
        report = collect_tuples(
            job.catch_up(harness.store).read(monitors.PARTNER_HEALTH)
        )
        delivered_df = table(spark, schemas.FACT, rows[:num_delivered])
        assert report == collect_tuples(
            health.partner_health(delivered_df, partners_df)
        )
        segments.append(report[0][-1])
    assert segments == ["Stagnant", "At Risk", "Stagnant", "Growing"]


def test_late_arriving_fact_merges_two_activity_sessions(spark, tmp_path):
    harness = StreamingJobHarness(spark, tmp_path, schemas.FACT)
    job = monitors.track_activity_spells(harness.stream)
    click_dates = ("2025-01-01", "2025-03-02", "2025-04-02")
    harness.deliver(
        fact_rows(*({"click_date": click_date} for click_date in click_dates))
    )
    assert job.catch_up(harness.store).read(monitors.ACTIVITY_SPELLS).count() == 3
    harness.deliver(fact_rows({"click_date": "2025-01-31"}))
    assert collect_sorted_tuples(
        monitors.activity_spells(job.catch_up(harness.store))
    ) == [
        ("P1", date(2025, 1, 1), date(2025, 3, 2), 3, 150, True),
        ("P1", date(2025, 4, 2), date(2025, 4, 2), 1, 50, False),
    ]


def test_out_of_order_repair_matches_only_if_sent_within_one_week(spark, tmp_path):
    invalid_fields = {"clicks": "many", "sent_at": "2025-02-01"}
    rows = make_update_rows(
        {"row_id": "1", "sent_at": "2025-02-08"},
        {"row_id": "2", "sent_at": "2025-02-08 00:00:00.000001"},
        {"row_id": "2", "sent_at": "2025-01-31"},
        {"row_id": "1", **invalid_fields},
        {"row_id": "2", **invalid_fields},
    )
    harness = StreamingJobHarness(spark, tmp_path, schemas.FEED_UPDATES)
    job = corrections.track_repairs(harness.stream)
    for batch in (rows[:3], rows[3:]):
        harness.deliver(batch)
        repairs_df = corrections.reject_repairs(job.catch_up(harness.store))
    assert collect_sorted_tuples(repairs_df, "update_id", "repair_update_id") == [
        (4, 1),
        (5, None),
    ]


def assert_within_bounds(heavy_hitters, exact_revenue: Counter):
    region_totals = Counter()
    for (region, _), revenue in exact_revenue.items():
        region_totals[region] += revenue
    estimates = {
        (region, partner_id): (estimate, total)
        for region, partner_id, estimate, total in heavy_hitters
    }
    assert len(estimates) == len(heavy_hitters)
    assert {
        key
        for key in exact_revenue
        if exact_revenue[key] * 100 >= region_totals[key[0]]
    } <= set(estimates)
    for key, (estimate, total) in estimates.items():
        assert total == region_totals[key[0]]
        assert (
            exact_revenue[key] * 200
            >= total
            >= abs(exact_revenue[key] - estimate) * 200
        )


def test_dominant_partners_are_within_error_bounds(spark, data_dir):
    partner_totals = connect_duckdb(data_dir).sql(
        """SELECT region, partner_id, sum(revenue) FROM fact_performance
        WHERE partner_id IS NOT NULL AND revenue > 0 GROUP BY ALL"""
    )
    exact_revenue = Counter(
        {
            (region, partner_id): revenue
            for region, partner_id, revenue in partner_totals.fetchall()
        }
    )
    assert_within_bounds(
        collect_tuples(streams.stream_dominant_partners(spark, data_dir)), exact_revenue
    )


def test_dominant_partners_job_bounds_state_and_recovers_from_failures(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(4)
    harness = StreamingJobHarness(spark, tmp_path, schemas.FACT)
    exact_revenue = Counter()
    for _ in range(3):
        amounts = [
            (f"P{int(5000 ** rng.random())}", rng.randrange(1, 99)) for _ in range(4000)
        ]
        rows = (
            {"partner_id": partner_id, "revenue": amount, "region": None}
            for partner_id, amount in amounts
        )
        harness.deliver(fact_rows(*rows))
        for partner_id, revenue in amounts:
            exact_revenue[None, partner_id] += revenue
    job = dominance.track_dominant_partners(harness.stream)
    summaries_df = run_with_failures(job, harness.store, monkeypatch).read(
        dominance.REGION_SUMMARIES
    )
    ((counters, undercount),) = collect_tuples(
        summaries_df, "counters", "max_undercount"
    )
    assert (
        len(counters) <= dominance.MAX_COUNTERS < len(exact_revenue) and undercount > 0
    )
    assert_within_bounds(
        collect_tuples(dominance.dominant_partners(summaries_df)), exact_revenue
    )

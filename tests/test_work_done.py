"""Tests for scan and shuffle row counts of loads, merges and streams, using Spark's event log."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from tallystar import schemas
from tallystar.operators import cleaning, commissions, skew
from tallystar.plans.maintenance import IncrementalLoad
from tallystar.sources.warehouse import FACT, Warehouse
from tallystar.sources.workspace import materialize
from tallystar.streaming import corrections, monitors
from tests.support import (
    CLUSTER_LIKE_CONF,
    StreamingJobHarness,
    facts,
    feed,
    settings,
    updates,
)

NUM_ROWS = 30_000
SKEW_JOIN_CONF = {
    **CLUSTER_LIKE_CONF,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}
HASHED_DATE_EXPR = "date_add('2024-01-01', pmod(hash(id), 366))"
SKEWED_KEY_EXPR = "if(id % 3 = 0, 0, id)"


def many(template_df, **overrides):
    """Materialize `NUM_ROWS` copies of a template row, distributed across 1,000 partners.

    `overrides` maps column names to SQL expressions, which may reference the row's `id`.
    """
    columns = {name: lit(value) for name, value in template_df.first().asDict().items()}
    sql_exprs = {"partner_id": "format_string('P%03d', id % 1000)", **overrides}
    columns |= {name: expr(expression) for name, expression in sql_exprs.items()}
    typed_columns = (
        columns[field.name].cast(field.dataType).alias(field.name)
        for field in template_df.schema
    )
    return materialize(
        template_df.sparkSession.range(0, NUM_ROWS, 1, 8).select(*typed_columns)
    )


def passes(rows_by_stage):
    return sum(rows_by_stage.values()) / NUM_ROWS


def test_merge_shuffles_fact_table_twice_and_splits_skewed_key(
    spark, tmp_path, measured
):
    fact_df = many(
        facts(spark, {}),
        fact_id="id",
        source_row_id=SKEWED_KEY_EXPR,
        click_date=HASHED_DATE_EXPR,
    )
    updates_df = materialize(cleaning.validate(updates(spark, *[{}] * 50)))
    load = IncrementalLoad(
        Warehouse(spark, f"{tmp_path}/w", {FACT.name: fact_df}), updates_df, "one"
    )
    load.extend_campaigns()
    with settings(spark, SKEW_JOIN_CONF), measured() as metrics:
        assert load.merge_facts().count() == NUM_ROWS + 16
    assert 1.9 < passes(metrics.shuffled) < 2.1
    assert max(metrics.received) < NUM_ROWS / 4


def test_lookup_join_above_broadcast_threshold_splits_skewed_keys(spark, measured):
    fact_df = many(facts(spark, {}), fact_id="id", source_row_id=SKEWED_KEY_EXPR)
    lookup_df = fact_df.groupBy("source_row_id").count().filter("source_row_id < 100")
    with settings(spark, SKEW_JOIN_CONF), measured() as metrics:
        materialize(skew.lookup_join(fact_df, lookup_df, "source_row_id", "left"))
    assert max(metrics.received) < NUM_ROWS / 4


def test_small_aggregate_of_large_table_is_broadcast(spark, measured):
    fact_df = many(facts(spark, {}), fact_id="id", region="id % 12")
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}
    ), measured() as metrics:
        materialize(
            skew.with_group_aggregates(
                fact_df, "region", F.sum("fact_id").alias("total")
            )
        )
    assert passes(metrics.shuffled) < 0.01


def test_commission_outliers_scans_fact_table_at_most_twice(
    spark, measured, like_a_cluster
):
    fact_df = many(facts(spark, {}), fact_id="id")
    with measured() as metrics:
        commissions.commission_outliers(fact_df).collect()
    assert passes(metrics.scanned) < 2.1


@pytest.mark.parametrize(
    "define",
    [
        corrections.keep_latest_rows,
        corrections.track_repairs,
        monitors.track_activity_spells,
        monitors.track_partner_health,
    ],
)
def test_small_micro_batch_avoids_shuffling_full_history(
    spark, tmp_path, measured, define
):
    if define.__module__ == corrections.__name__:
        late_df = updates(
            spark,
            {"sent_at": "2024-06-01"},
            {"sent_at": "2024-06-02", "clicks": "many"},
        )
        history_df = many(
            updates(spark, {}),
            update_id="id + 9",
            row_id="id",
            sent_at=HASHED_DATE_EXPR,
        )
    else:
        late_df = facts(spark, {"partner_id": "P007", "click_date": "2024-06-01"})
        history_df = many(
            late_df, click_date="add_months('2020-01-01', int(id / 1000) * 2)"
        )
    harness = StreamingJobHarness(spark, tmp_path, late_df.schema)
    partners_df = materialize(
        many(feed(spark, {})).select(*schemas.DIM_PARTNER.names).distinct()
    )
    job = define(
        harness.stream, *[partners_df] * (define is monitors.track_partner_health)
    )
    harness.deliver(history_df.toArrow().to_pylist())
    job.catch_up(harness.store)
    harness.deliver(late_df.toArrow().to_pylist())
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}
    ), measured() as metrics:
        job.start(harness.store, keep=timedelta(0)).awaitTermination()
    assert 0 < passes(metrics.shuffled) < 0.01
    assert define is not corrections.track_repairs or passes(metrics.scanned) < 0.2
    assert harness.store.unused_folders() == []

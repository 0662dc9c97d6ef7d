"""Tests for physical plan properties that determine whether a query scales to large tables."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from tallystar.queries.catalog import QUERIES
from tallystar.schemas import MEASURES
from tests.support import settings

SINGLE_FACT_SCAN_QUERIES = [
    "partner_health",
    "partner_health_calendar",
    "health_trend_bars",
    "health_reconciliation",
    "health_segment_changes",
    "revenue_at_risk",
    "retention_priority",
    "revenue_concentration",
    "commission_rate_shift",
    "effective_commission_rate",
    "partner_revenue_drops",
    "revenue_bridge",
    "campaign_drilldown",
    "approx_active_partners",
    "revenue_pareto",
    "concentration_by_month",
    "health_evidence",
    "health_change_causes",
    "retention_budget_plan",
    "partner_trend_clusters",
    "commission_cut_effect",
    "row_lineage_audit",
    "partner_cohort_retention",
    "segment_forecast",
]


@pytest.fixture
def executed(spark, data_root, like_a_cluster, monkeypatch):
    """Return a function that runs a query and lists its executed operators, one per line.

    Includes operators upstream of checkpoints. A reused shuffle is counted once.
    """
    checkpointed_dfs = []
    original_checkpoint = DataFrame.checkpoint
    monkeypatch.setattr(
        DataFrame,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )

    def walk_plan(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            yield from walk_plan(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from walk_plan(node.plan())
        else:
            yield node.simpleString(1000)
            for nodes in (node.children(), node.subqueries()):
                for index in range(nodes.size()):
                    yield from walk_plan(nodes.apply(index))

    def run_query(name):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            result_df = QUERIES[name](spark, str(data_root / "sf0.01"))
            result_df.collect()
            plans = [
                df._jdf.queryExecution().executedPlan()
                for df in (*checkpointed_dfs, result_df)
            ]
            return [line for plan in plans for line in walk_plan(plan)]

    return run_query


def find_file_scans(plan, table_name):
    return [
        line
        for line in plan
        if line.startswith("FileScan") and f"{table_name}.parquet" in line
    ]


@pytest.mark.parametrize("name", SINGLE_FACT_SCAN_QUERIES)
def test_fact_table_is_scanned_once_without_cross_joins_or_python_udfs(executed, name):
    plan = executed(name)
    assert len(find_file_scans(plan, "fact_performance")) == 1
    assert not [
        line
        for line in plan
        if re.match(r"\w*(Cartesian|NestedLoop|Python|Pandas)", line)
    ]


def test_partner_health_prunes_fact_scan_to_three_columns(executed):
    (scan,) = find_file_scans(executed("partner_health"), "fact_performance")
    assert (
        "ReadSchema: struct<partner_id:string,click_date:date,revenue:decimal(12,2)>"
        in scan
    )


def test_forecast_vs_actuals_pushes_down_date_filter(executed):
    (scan,) = find_file_scans(executed("forecast_vs_actuals"), "fact_performance")
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(click_date", scan)


def test_cleaning_parses_each_cell_once(executed):
    assert len([line for line in executed("feed_clean_rows") if "RLIKE" in line]) == 1


def test_quarantine_sample_applies_group_limit_before_shuffle(executed):
    plan = executed("quarantine_review_sample")
    assert any(
        line.startswith("WindowGroupLimit") and "Partial" in line for line in plan
    )


@pytest.mark.parametrize("name", ["campaign_effectiveness", "retention_priority"])
def test_top_n_queries_avoid_global_sort(executed, name):
    assert any(line.startswith("TakeOrderedAndProject") for line in executed(name))

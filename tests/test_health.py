"""Tests for partner health boundary cases and downstream reports."""

import math
from decimal import Decimal

import pytest

from tallystar.operators import diagnosis, health, reconciliation, retention
from tallystar.operators.rollups import partner_months
from tests.support import (
    facts,
    month,
    make_monthly_facts,
    partners,
    collect_sorted_tuples,
    table,
    collect_tuples,
)


@pytest.mark.parametrize(
    ("first", "tested", "last", "elapsed", "calendar"),
    [
        ("2025-01-20", "2025-09-01", "2026-06-30", "first", "second"),
        ("2025-04-01", "2025-05-01", "2025-06-01", "first", "second"),
        ("2025-07-01", "2025-08-01", "2025-09-01", "second", "second"),
        ("2025-07-01", "2025-07-01", "2025-07-31", "second", "second"),
    ],
)
def test_midpoints(spark, first, tested, last, elapsed, calendar):
    monthly_df = partner_months(
        facts(spark, *({"click_date": day} for day in (first, tested, last)))
    )
    for midpoint, expected in (("elapsed", elapsed), ("calendar", calendar)):
        split_df = health.split_halves(monthly_df, midpoint).filter(
            f"month = '{tested}'"
        )
        assert collect_tuples(split_df, "half") == [(expected,)]


def test_unknown_midpoint_is_rejected(spark):
    with pytest.raises(ValueError, match="midpoint"):
        health.partner_health(facts(spark, {}), partners(spark, "P1"), "middle")


def test_segments_use_exact_unrounded_averages(spark):
    cases = {
        "a": ([100, "89.99"], "-10.0", "At Risk"),
        "b": ([100, 90], "-10.0", "Stagnant"),
        "c": ([100, 110], "10.0", "Stagnant"),
        "d": ([100, "110.01"], "10.0", "Growing"),
        "e": ([0, 5], None, "Growing"),
        "f": ([0, 0], None, "Stagnant"),
        "g": ([..., 5], None, "Stagnant"),
        "h": ([5, None], None, "Stagnant"),
    }
    fact_df = make_monthly_facts(
        spark, {key: series for key, (series, *_) in cases.items()}
    )
    report_df = health.partner_health(fact_df, partners(spark, *cases, "idle"))
    assert collect_tuples(report_df, "partner_id", "pct_change", "health_segment") == [
        (key, change and Decimal(change), segment)
        for key, (_, change, segment) in cases.items()
    ]


def test_missing_months_are_skipped_and_unknown_partners_shift_midpoint(spark):
    fact_df = make_monthly_facts(
        spark, {"P1": [10, ..., 0, None, 3, 3, 4], None: [...] * 7 + [1]}
    )
    (row,) = collect_tuples(health.partner_health(fact_df, partners(spark, "P1")))
    assert row[3:] == (5, Decimal("3.33"), Decimal("-33.3"), "At Risk")


def test_tolerance_band_is_configurable(spark):
    fact_df = make_monthly_facts(spark, {"P1": [100, 80]})
    report_df = health.partner_health(
        fact_df, partners(spark, "P1"), band=health.ToleranceBand(0.75, 1.25)
    )
    assert collect_tuples(report_df, "health_segment") == [("Stagnant",)]


def test_segment_can_change_in_month_without_partner_activity(spark):
    fact_df = make_monthly_facts(spark, {"P1": [100, 50], "other": [1, 1, ..., 1]})
    assert collect_sorted_tuples(
        health.segment_changes(fact_df, partners(spark, "P1"))
    ) == [
        ("P1", month(0), None, "Stagnant"),
        ("P1", month(1), "Stagnant", "At Risk"),
        ("P1", month(3), "At Risk", "Stagnant"),
    ]


def test_retention_priority_breaks_ties_by_id_and_computes_shares_over_all_facts(spark):
    series = {
        "b": [15, 5],
        "a": [15, 5],
        "c": [9, 1],
        "growing": [5, 25],
        "unknown": [19, 1],
    }
    priority_df = retention.retention_priority(
        make_monthly_facts(spark, series),
        partners(spark, "a", "b", "c", "growing"),
        top=2,
    )
    assert collect_tuples(
        priority_df, "priority", "partner_id", "pct_of_program_revenue"
    ) == [
        (1, "a", 20),
        (2, "b", 20),
    ]


def test_reconcile_finds_changed_and_unmatched_keys(spark):
    schema = "key string, a int, b int"
    left_df = table(spark, schema, [("same", 1, None), (None, 1, 2), ("left", 1, 1)])
    right_df = table(
        spark, schema, [("same", 1, None), (None, 1, None), ("right", None, None)]
    )
    diff_df = reconciliation.reconcile(left_df, right_df, ["key"], ["a", "b"])
    assert collect_sorted_tuples(diff_df, "key", "differing_columns") == [
        (None, "b"),
        ("left", "a,b"),
        ("right", ""),
    ]


def test_revenue_drop_significance_depends_on_partner_variance(spark):
    series = {
        "steady": [101, 99, 101, 99, 81, 79, 81, 79],
        "erratic": [190, 10, 190, 10, 150, 10, 150, 10],
        "sparse": [100, ..., ..., ..., 80, 80, 80, 80],
    }
    evidence_df = diagnosis.health_evidence(
        make_monthly_facts(spark, series), partners(spark, *series)
    )
    assert collect_sorted_tuples(
        evidence_df, "partner_id", "monthly_change", "evidence"
    ) == [
        ("erratic", -20, "within noise"),
        ("sparse", -20, "too few months"),
        ("steady", -20, "clear"),
    ]


def test_components_sum_to_revenue_change_even_when_offsetting(spark):
    second_half = {"click_date": "2025-02-15"}
    fact_df = facts(
        spark,
        {"partner_id": "a"},
        {
            "partner_id": "a",
            "clicks": 20,
            "conversions": 1,
            "revenue": 10,
            **second_half,
        },
        {"partner_id": "b"},
        {"partner_id": "b", "clicks": 200, **second_half},
        {"partner_id": "c"},
        {"partner_id": "d"},
        {"partner_id": "d", "revenue": -10, **second_half},
        {"partner_id": "e"},
        {"partner_id": "e", "revenue": 80, **second_half},
        {"partner_id": "e", "clicks": None, "revenue": 7, **second_half},
    )
    decomposition = collect_sorted_tuples(
        diagnosis.decompose_revenue_change(fact_df, partners(spark, *"abcde"))
    )
    doubled_clicks_effect = 50 * math.log(2)
    assert [row[3:] for row in decomposition] == [
        pytest.approx((-40, -40, 0, 0, 0)),
        pytest.approx((0, doubled_clicks_effect, -doubled_clicks_effect, 0, 0)),
        pytest.approx((-60, 0, 0, 0, -60)),
        pytest.approx((37, 0, 0, 30, 7)),
    ]

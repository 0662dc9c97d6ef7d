"""Test reports, quality checks and forecasts against hand-calculated results for a small dataset.

The data includes tied partners, a null partner type and region, zero divisors, a duplicate fact and
orphaned foreign keys. Total revenue is 1,000; January and February form the first half.
"""

from datetime import date
from decimal import Decimal

import pytest

from tallystar.operators.commissions import commission_outliers
from tallystar.queries.catalog import QUERIES
from tallystar.schemas import MEASURES
from tests.support import (
    fact_rows,
    facts,
    make_feed_rows,
    sort_rows,
    parse_utc_timestamp,
    month,
    collect_tuples,
    make_update_rows,
    write_data_folder,
)

JAN, FEB, MAR, APR, MAY, JUN, JUL = map(month, range(7))

FACT_COLUMNS = (
    "source_row_id",
    "partner_id",
    "campaign_id",
    "click_date",
    *MEASURES,
    "region",
)
FACTS = [
    (1, "A", 1, "2020-01-10", 100, 10, 100, 10, "North", "2020-01-11"),
    (1, "A", 1, "2020-01-10", 100, 10, 100, 10, "North", "2020-02-01 23:59"),
    (3, "A", 1, "2020-02-10", 100, 5, 200, 20, "North", "2020-02-09"),
    (4, "A", 1, "2020-03-10", 100, 5, 140, 7, "North", None),
    (5, "A", 1, "2020-04-10", 100, 0, 60, 3, "North", None),
    (6, "B", 2, "2020-01-20", 0, 0, 50, 5, None, "2020-02-02"),
    (7, "B", 2, "2020-03-20", 0, 0, 150, 15, None, None),
    (8, "C", 2, "2020-02-05", 30, 1, 200, 0, "South", None),
    (9, "D", 2, "2020-04-05", None, None, None, None, "South", None),
    (10, "X", 9, "2020-04-15", 10, -1, -100, 1, "x" * 11, None),
    (None, None, None, "2020-02-15", 70, 4, 100, 10, "North", None),
]
PARTNERS = [
    ("A", "Ann", "Blog"),
    ("B", "Bob", "Blog"),
    ("C", "Ann", None),
    ("D", "Dan", "Shop"),
]
ANN = {"partner_id": "A", "partner_name": "Ann"}

EXPECTED_ORDERED = {
    "campaign_effectiveness": [
        ("Spring", "Phone", "North", 500, 30, 6, 600, 50),
        ("Fall", "Phone", "South", 30, 1, 3.33, 200, 0),
        ("Fall", "Phone", None, 0, 0, None, 200, 20),
    ],
    "partner_type_roi": [
        ("Blog", 2, 800, 70, 11.43),
        (None, 1, 200, 0, None),
        ("Shop", 1, None, None, None),
    ],
    "quarantine_report": [("b", 2), ("a", 1), ("a; b", 1), (None, 1)],
    "monthly_trend": [
        (JAN, 250, 200, 20, 10),
        (FEB, 500, 200, 10, 5),
        (MAR, 290, 100, 5, 5),
        (APR, -40, 110, -1, -0.91),
    ],
}
EXPECTED_UNORDERED = {
    "revenue_concentration": [
        ("Ann", None, 200, 20),
        ("Ann", "Blog", 600, 60),
        ("Bob", "Blog", 200, 20),
        ("Dan", "Shop", None, None),
    ],
    "revenue_pareto": [
        ("A", "Ann", 600, 1, 600, 0.6, True),
        ("B", "Bob", 200, 2, 800, 0.8, True),
        ("C", "Ann", 200, 3, 1000, 1, False),
    ],
    "concentration_by_month": [
        (JAN, 2, 250, 1, 0.68, 1),
        (FEB, 2, 400, 1, 0.5, 1),
        (MAR, 2, 290, 1, 421 / 841, 1),
        (APR, 1, 60, 1, 1, 1),
    ],
    "campaign_drilldown": [
        (3, "Fall", None, None, 3, 30, 1, 3.33, 400, 20),
        (3, "Spring", None, None, 1, 500, 30, 6, 600, 50),
        (6, None, None, None, 1, 0, 0, None, 200, 20),
        (6, None, None, "North", 1, 500, 30, 6, 600, 50),
        (6, None, None, "South", 2, 30, 1, 3.33, 200, 0),
        (7, None, None, None, 4, 530, 31, 5.85, 1000, 70),
    ],
    "revenue_bridge": [
        (JAN, 0, 250, 0, 0, 0, 0, 250),
        (FEB, 250, 200, 0, 0, 0, -50, 400),
        (MAR, 400, 0, 150, 0, -60, -200, 290),
        (APR, 290, -100, 0, 0, -80, -150, -40),
    ],
    "partner_cohort_retention": [
        (JAN, 0, 2, 2, 100, 250),
        (JAN, 1, 2, 1, 50, 200),
        (JAN, 2, 2, 2, 100, 290),
        (JAN, 3, 2, 1, 50, 60),
        (FEB, 0, 1, 1, 100, 200),
        (FEB, 1, 1, 0, 0, 0),
        (FEB, 2, 1, 0, 0, 0),
        (APR, 0, 2, 2, 100, -100),
    ],
    "partner_revenue_drops": [("A", "Ann", APR, 60, 180, 66.7)],
    "revenue_at_risk": [
        ("At Risk", 1, 600, 60),
        ("Growing", 1, 200, 20),
        ("Stagnant", 2, 200, 20),
    ],
    "segment_share": [("At Risk", 1, 25), ("Growing", 1, 25), ("Stagnant", 2, 50)],
    "health_dashboard": [
        (False, None, 1, 0, 0, 1, 0, 0, 100),
        (False, "Blog", 2, 1, 1, 0, 50, 50, 0),
        (False, "Shop", 1, 0, 0, 1, 0, 0, 100),
        (True, None, 4, 1, 1, 2, 25, 25, 50),
    ],
    "effective_commission_rate": [
        ("A", "Ann", "Blog", 600, 50, 8.33, 8.75, -0.42),
        ("B", "Bob", "Blog", 200, 20, 10, 8.75, 1.25),
        ("C", "Ann", None, 200, 0, 0, 0, 0),
        ("D", "Dan", "Shop", None, None, None, None, None),
    ],
    "commission_rate_shift": [
        (None, "unknown", 1, 0, 0),
        ("Blog", "cut", 1, 1, 100),
        ("Blog", "steady", 1, 0, 0),
        ("Shop", "unknown", 1, 0, 0),
    ],
    "star_constraint_check": [
        ("fact_performance", "conversions", "not_negative", 11, 1, False),
        ("fact_performance", "region", "max_length", 11, 1, False),
        ("fact_performance", "revenue", "not_negative", 11, 1, False),
    ],
    "unique_key_check": [
        ("fact_performance.source_row_id", None, "null", 1),
        ("fact_performance.source_row_id", "1", "duplicate", 2),
        ("performance_feed.row_id", "2", "duplicate", 2),
    ],
    "fact_reference_check": [
        (10, "campaign_id", "9", date(2020, 4, 15), -100),
        (10, "partner_id", "X", date(2020, 4, 15), -100),
    ],
    "fact_grain_audit": [
        ("A", 1, date(2020, 1, 10), "Phone", "North", 2, 1, 1, 200, 100)
    ],
    "load_lag_report": [
        (JAN, 3, 0, 13, 22, 22, 1, 50),
        (FEB, 3, 2, -1, -1, -1, 0, 0),
        (MAR, 2, 2, None, None, None, 0, 0),
        (APR, 3, 3, None, None, None, 0, 0),
    ],
    "feed_column_profile": [
        ("clicks", 6, 0, 0, 1, 2, 4),
        ("partner_id", 6, 1, 0, None, 4, 2),
        ("revenue", 6, 0, 1, 0, 1, 5),
    ],
    "reject_rate_by_month": [
        (None, "missing partner_id/partner_name", 1, 1, 100),
        (None, "unparseable click_date", 1, 1, 100),
        (date(2025, 1, 1), "invalid clicks", 5, 1, 20),
        (date(2025, 1, 1), "invalid/missing revenue", 5, 1, 20),
    ],
    "partner_attribute_conflicts": [("A", 2, 2, 1, "Blog", "Unknown", True)],
    "partner_load_preview": [
        ("A", "changed", "Ann", "Anne", "Blog", "Unknown"),
        ("C", "removed", "Ann", None, None, None),
        ("D", "removed", "Dan", None, "Shop", None),
        ("N", "added", None, "Nia", None, "Blog"),
    ],
    "dim_partner_history": [
        ("A", 1, "Ann", "Blog", None, parse_utc_timestamp("2025-02-02"), False),
        (
            "A",
            2,
            "Annie",
            "Blog",
            parse_utc_timestamp("2025-02-02"),
            parse_utc_timestamp("2025-02-03"),
            False,
        ),
        ("A", 3, "Ann", "Blog", parse_utc_timestamp("2025-02-03"), None, True),
        *(
            (key, 1, name, partner_type, None, None, True)
            for key, name, partner_type in PARTNERS[1:]
        ),
    ],
    "forecast_vs_actuals": [
        ("Blog", MAR, 60, 80, 290, -230, -210),
        ("Blog", APR, 60, 90, 60, 0, 30),
        ("Blog", MAY, 60, 100, None, None, None),
        ("Shop", MAR, 5, 5, 0, 5, 5),
        ("Shop", APR, 5, 5, 0, 5, 5),
        ("Shop", MAY, 5, 5, None, None, None),
    ],
    "forecast_rolling_backtest": [
        ("Blog", 1, 1, 20, 0),
        ("Blog", 2, 1, 30, 0),
        ("Blog", 3, 1, 40, 0),
    ],
    "recommended_forecast": [
        ("Blog", MAR, "linear_regression", 80, 0, 10),
        ("Blog", APR, "linear_regression", 90, 0, 10),
        ("Blog", MAY, "linear_regression", 100, 0, 10),
        *(
            ("Shop", month_start, "moving_average", 5, None, 0)
            for month_start in (MAR, APR, MAY)
        ),
    ],
    "segment_forecast": [
        *(
            ("Blog", None, "Phone", month_start, 50, 50, 0)
            for month_start in (MAY, JUN, JUL)
        ),
        ("Blog", "North", "Phone", MAY, 400 / 3, 30, -48),
        ("Blog", "North", "Phone", JUN, 400 / 3, -18, -48),
        ("Blog", "North", "Phone", JUL, 400 / 3, -66, -48),
    ],
}

# For larger results: the total row count, and a filter that selects the rows listed above.
EXCERPT_COUNTS_AND_FILTERS = {
    "campaign_drilldown": (18, "level IN (3, 6, 7)"),
    "star_constraint_check": (17, "violating_rows > 0 OR NOT passed"),
    "feed_column_profile": (12, "column_name IN ('clicks', 'partner_id', 'revenue')"),
    "reject_rate_by_month": (12, "failed_rows > 0"),
}


@pytest.fixture(scope="module")
def programme(tmp_path_factory):
    return write_data_folder(
        tmp_path_factory.mktemp("paper"),
        fact_performance=fact_rows(
            *(dict(zip((*FACT_COLUMNS, "loaded_at"), row)) for row in FACTS)
        ),
        dim_partner=PARTNERS,
        dim_campaign=[(1, "Spring"), (2, "Fall")],
        performance_quarantine=[
            (1, reason) for reason in ("b", "a; b", None, "a", "b")
        ],
        performance_feed=make_feed_rows(
            ANN,
            {**ANN, "partner_name": "Anne", "partner_type": None},
            {"row_id": "2", "partner_id": "N", "partner_name": "Nia"},
            {"clicks": "many", "revenue": "N/A"},
            {"partner_id": None, "click_date": ""},
            {"partner_id": "B", "partner_name": "Bob"},
        ),
        feed_updates=make_update_rows(
            ANN,
            {**ANN, "partner_name": "Anne", "sent_at": "2025-02-02"},
            {**ANN, "partner_name": "Annie", "sent_at": "2025-02-02"},
            {**ANN, "sent_at": "2025-02-03"},
            {
                **ANN,
                "partner_name": "Rejected",
                "sent_at": "2025-02-04",
                "clicks": "many",
            },
        ),
        revenue_history=[
            *(("A", "Ann", "Blog", month(n - 6), 10 * n) for n in range(1, 8)),
            *(("D", "Dan", "Shop", month(n), 5) for n in range(-2, 2)),
        ],
    )


def assert_rows_equal(actual, expected):
    def to_approx(value):
        return (
            pytest.approx(float(value), abs=1e-9)
            if isinstance(value, Decimal | float)
            else value
        )

    assert [tuple(map(to_approx, row)) for row in actual] == expected


@pytest.mark.parametrize("name", EXPECTED_ORDERED)
def test_query_returns_expected_rows_in_order(spark, programme, name):
    assert_rows_equal(
        collect_tuples(QUERIES[name](spark, programme)), EXPECTED_ORDERED[name]
    )


@pytest.mark.parametrize("name", EXPECTED_UNORDERED)
def test_query_returns_expected_rows(spark, programme, name):
    result_df = QUERIES[name](spark, programme)
    if name in EXCERPT_COUNTS_AND_FILTERS:
        expected_count, row_filter = EXCERPT_COUNTS_AND_FILTERS[name]
        assert result_df.count() == expected_count
        result_df = result_df.filter(row_filter)
    assert_rows_equal(sort_rows(collect_tuples(result_df)), EXPECTED_UNORDERED[name])


def test_concentration_sorts_by_revenue_descending_with_nulls_last(spark, programme):
    report_df = QUERIES["revenue_concentration"](spark, programme)
    assert collect_tuples(report_df, "total_revenue") == [
        (600,),
        (200,),
        (200,),
        (None,),
    ]


def test_commission_outliers_exceed_three_deviations_and_require_ten_facts(spark):
    commissions = {"A": [*[10] * 7, 13, 13.01, 6.99], "B": [*[10] * 8, 90]}
    rows = [
        {"partner_id": k, "revenue": 100, "commission_paid": c}
        for k in commissions
        for c in commissions[k]
    ]
    zero_revenue_row = {"partner_id": "B", "revenue": 0}
    assert_rows_equal(
        sort_rows(
            collect_tuples(commission_outliers(facts(spark, *rows, zero_revenue_row)))
        ),
        [(9, "A", 100, 13.01, 13.01, 10, 10), (10, "A", 100, 6.99, 6.99, 10, 10)],
    )

"""Validation, the quarantine and the star's builders. The broken rows are made up for the tests."""

import json
from collections import Counter
from datetime import date, timedelta

import pytest

from tallystar import schemas
from tallystar.operators import cleaning, profiling, star
from tallystar.queries import quality
from tallystar.schemas import FEED_COLUMNS
from tests.support import (
    connect_duckdb,
    feed,
    records,
    collect_sorted_tuples,
    table,
    collect_tuples,
)


def quarantine_df(spark, *raw_data):
    rows = [(row_id, "reason", raw, None) for row_id, raw in enumerate(raw_data)]
    return table(spark, schemas.QUARANTINE, rows)


def test_row_failing_every_rule_lists_all_reasons_in_order(spark):
    raw_row = dict.fromkeys(FEED_COLUMNS) | {
        "row_id": " 7.9 ",
        "revenue": "N/A",
        "region": "",
    }
    (row,) = records(cleaning.quarantine_rows(cleaning.validate(feed(spark, raw_row))))
    assert row["source_row_id"] == 7
    assert row["quarantine_reason"] == (
        "missing partner_id/partner_name; unparseable click_date; invalid clicks; "
        "invalid conversions; invalid/missing revenue; invalid/missing commission_paid"
    )
    assert json.loads(row["raw_data"]) == raw_row
    assert row["quarantined_at"] is not None


def test_missing_labels_are_filled_and_other_text_is_unchanged(spark):
    overrides = {
        "partner_id": " p1",
        "partner_type": "",
        "campaign": None,
        "region": "NA",
    }
    clean_df = cleaning.clean_feed(
        feed(spark, overrides | {"clicks": "-4", "row_id": "x"})
    )
    assert collect_tuples(clean_df, *overrides, "clicks", "source_row_id") == [
        (" p1", "Unknown", "Unknown", "Unknown", -4, None)
    ]


def test_every_row_is_either_clean_or_quarantined(spark):
    valid_row = {"row_id": "1"}
    invalid_row = {"row_id": "2", "clicks": "many"}
    validated_df = cleaning.validate(
        feed(spark, valid_row, valid_row, invalid_row, invalid_row, invalid_row)
    )
    assert cleaning.clean_rows(validated_df).count() == 2
    assert cleaning.quarantine_rows(validated_df).count() == 3
    assert collect_tuples(cleaning.load_summary(validated_df)) == [(5, 2, 3, 1, 1, 60)]


def test_dim_partner_uses_latest_clean_row_even_with_missing_type(spark):
    feed_df = feed(
        spark,
        {"row_id": "9", "partner_name": "Old"},
        {"row_id": "10", "partner_name": "New", "partner_type": None},
        {"row_id": "11", "partner_name": "Rejected", "revenue": None},
        {"row_id": None, "partner_name": "Unnumbered"},
        {"partner_id": "P2", "clicks": None},
    )
    assert collect_tuples(star.dim_partner(cleaning.clean_feed(feed_df))) == [
        ("P1", "New", "Unknown")
    ]


@pytest.mark.usefixtures("like_a_cluster")
def test_fact_table_keeps_duplicates_and_assigns_ids_in_source_order(spark):
    row_ids = ["10", None, "9", "9", "100"]
    rows = [
        {"row_id": row_id, "campaign": name} for row_id, name in zip(row_ids, "baBBa")
    ]
    clean_df = cleaning.clean_feed(feed(spark, *rows))
    fact_df = star.fact_performance(clean_df, star.dim_campaign(clean_df))
    assert collect_sorted_tuples(
        fact_df, "fact_id", "source_row_id", "campaign_id"
    ) == [
        (1, 9, 1),
        (2, 9, 1),
        (3, 10, 3),
        (4, 100, 2),
        (5, None, 2),
    ]


def test_review_sample_has_up_to_25_distinct_rows_per_reason(spark, data_dir):
    columns = "quarantine_reason, source_row_id, raw_data"
    quarantined = set(
        connect_duckdb(data_dir)
        .sql(f"SELECT {columns} FROM performance_quarantine")
        .fetchall()
    )
    reason_counts = Counter(reason for reason, *_ in quarantined)
    sample_df = quality.quarantine_review_sample(spark, data_dir)
    sampled = collect_tuples(sample_df, *columns.split(", "))
    assert len(set(sampled)) == len(sampled) and set(sampled) <= quarantined
    assert Counter(
        collect_tuples(sample_df, "quarantine_reason", "sample_number", "reason_rows")
    ) == Counter(
        (reason, n + 1, count)
        for reason, count in reason_counts.items()
        for n in range(min(count, 25))
    )


@pytest.mark.parametrize(("usual", "lost_day"), [(1, "normal"), (4, "low")])
def test_long_outage_is_reported_as_one_date_range_at_any_volume(
    spark, usual, lost_day
):
    def to_date(offset):
        return date(2025, 1, 1) + timedelta(offset)

    row_counts = dict.fromkeys([*range(14), *range(70, 80)], usual) | {
        75: 0,
        77: 5 * usual,
    }
    feed_df = feed(
        spark,
        *(
            {"click_date": str(to_date(n))}
            for n in row_counts
            for _ in range(row_counts[n])
        ),
    )
    volumes = collect_sorted_tuples(
        profiling.daily_volume(feed_df.union(feed(spark, {"click_date": "junk"})))
    )
    assert [row[-1] for row in volumes[:8]] == ["unknown"] * 7 + ["normal"]
    assert [row for row in volumes if row[2] != usual] == [
        (to_date(14), to_date(69), 0, 56 * usual, "low"),
        (to_date(75), to_date(75), 0, usual, lost_day),
        (to_date(77), to_date(77), 5 * usual, usual, "high"),
    ]

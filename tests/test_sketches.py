"""Approximate aggregates stay within their documented error bounds."""

import math

from pyspark.sql.functions import col, lit

from tallystar.operators import sketches
from tallystar.queries import revenue
from tests.support import (
    connect_duckdb,
    partners,
    collect_sorted_tuples,
    collect_tuples,
)


def test_active_partner_estimates(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(
        """SELECT region, date_trunc('month', click_date)::DATE, list(partner_id)
        FROM fact_performance WHERE partner_id IS NOT NULL GROUP BY ALL"""
    )
    ids_by_group = {
        (region, month.year * 12 + month.month): ids
        for region, month, ids in groups.fetchall()
    }
    estimates = collect_tuples(revenue.approx_active_partners(spark, data_dir))
    assert len(estimates) == len(ids_by_group)
    for region, month, row_count, month_estimate, trailing_year_estimate in estimates:
        monthly_ids = [
            ids_by_group.get((region, month.year * 12 + month.month - n), [])
            for n in range(12)
        ]
        assert row_count == len(monthly_ids[0])
        for estimate, distinct_ids in (
            (month_estimate, set(monthly_ids[0])),
            (trailing_year_estimate, set().union(*monthly_ids)),
        ):
            assert abs(estimate - len(distinct_ids)) <= 0.05 * len(distinct_ids)


def test_quantile_estimates(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(
        """SELECT partner_type, date_trunc('month', click_date)::DATE, list_sort(list(revenue))
        FROM fact_performance JOIN dim_partner USING (partner_id)
        WHERE revenue IS NOT NULL GROUP BY ALL"""
    )
    revenues_by_group = {
        (partner_type, month): values
        for partner_type, month, values in groups.fetchall()
    }
    estimates = collect_tuples(revenue.approx_revenue_quantiles(spark, data_dir))
    assert len(estimates) == len(revenues_by_group)
    for partner_type, month, row_count, *quantiles, max_revenue in estimates:
        values = revenues_by_group[partner_type, month]
        assert (row_count, max_revenue) == (len(values), values[-1])
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((q - 0.005) * row_count)
            max_rank = math.ceil((q + 0.005) * row_count) + 1
            assert estimate in values[max(min_rank - 1, 0) : max_rank]


def test_error_bounds_hold_for_groups_exceeding_sketch_size(spark):
    num_rows = 300_000
    fact_df = spark.range(0, num_rows, 1, 8).select(
        col("id").cast("string").alias("partner_id"),
        lit("North").alias("region"),
        lit("2025-01-01").cast("date").alias("click_date"),
        (col("id") * 7919 % num_rows).cast("decimal(12,2)").alias("revenue"),
    )
    ((active_partners,),) = collect_tuples(
        sketches.approx_active_partners(fact_df), "active_partners"
    )
    assert abs(active_partners - num_rows) < 0.05 * num_rows
    single_partner_df = fact_df.withColumn("partner_id", lit("P1"))
    estimates_df = sketches.approx_revenue_quantiles(
        single_partner_df, partners(spark, "P1")
    )
    (quantiles,) = collect_sorted_tuples(estimates_df, *sketches.QUANTILES)
    for q, estimate in zip(sketches.QUANTILES.values(), quantiles, strict=True):
        assert abs(float(estimate) - q * num_rows) <= 0.005 * num_rows

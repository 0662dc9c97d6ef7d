"""Queries that fit a model. Those with a test set also save and log their evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.models import (
    commission_cuts,
    conversion,
    decline,
    missing_commissions,
    partner_types,
    retention_budget,
    trend_clusters,
)
from tallystar.models.retention_response import fit_response
from tallystar.operators import cleaning
from tallystar.plans.modelling import save_with_quality
from tallystar.sources.tables import read_fact_and_partners, read_table, read_tables
from tallystar.sources.workspace import create_work_folder


def campaign_adjusted_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's conversion lift, controlling for partner mix."""
    return conversion.estimate_campaign_lift(
        read_table(spark, data_dir, "fact_performance")
    )


def partner_trend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group partners into six clusters by the shape of their revenue time series."""
    return trend_clusters.trend_clusters(
        read_table(spark, data_dir, "fact_performance")
    )


def partner_decline_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each partner's predicted decline risk and actual outcome for the last six months."""
    risk_df = decline.decline_risk(*read_fact_and_partners(spark, data_dir))
    return save_with_quality(
        risk_df, decline.risk_quality, create_work_folder(spark), "decline_risk"
    )


def conversion_rate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the conversion rate of each fact row in the last three months."""
    predictions_df = conversion.predict_last_months(
        *read_fact_and_partners(spark, data_dir)
    )
    return save_with_quality(
        predictions_df,
        conversion.prediction_quality,
        create_work_folder(spark),
        "conversion_rates",
    ).drop("overall_rate")


def partner_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the partner type for unlabelled partners and for a labelled holdout set."""
    predictions_df = partner_types.infer_partner_types(
        *read_fact_and_partners(spark, data_dir)
    )
    return save_with_quality(
        predictions_df,
        partner_types.inference_quality,
        create_work_folder(spark),
        "partner_types",
    )


def missing_commission_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate commission for rows missing only that field and for a holdout set of clean rows."""
    validated_df = cleaning.validate(read_table(spark, data_dir, "performance_feed"))
    estimates_df = missing_commissions.estimate_missing(validated_df)
    return save_with_quality(
        estimates_df,
        missing_commissions.estimate_quality,
        create_work_folder(spark),
        "commission_estimates",
    ).drop("overall_rate")


def commission_cut_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue lost per partner type in the six months after commission rate cuts."""
    return commission_cuts.commission_cut_effect(
        *read_fact_and_partners(spark, data_dir)
    )


def retention_budget_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate a quarterly retention budget to maximise expected retained revenue."""
    return retention_budget.retention_budget_plan(
        *read_fact_and_partners(spark, data_dir)
    )


def retention_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each partner type's recovery of lost revenue as a function of retention spend."""
    return fit_response(*read_tables(spark, data_dir, "retention_spend", "dim_partner"))


def learnt_retention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the retention budget using response curves fitted to historical spend."""
    return retention_budget.retention_budget_plan(
        *read_fact_and_partners(spark, data_dir),
        response=retention_response(spark, data_dir)
    )

"""Campaign report jobs, campaign attribution of sales and the marketing dashboard datasets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mercato.jobs import inputs
from mercato.plans import campaigns as M


def _c(spark: SparkSession, root: str) -> DataFrame:
    return inputs.camps(spark, root)


def campaign_overview(spark: SparkSession, root: str) -> DataFrame:
    return M.campaign_overview(_c(spark, root))


def campaign_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return M.campaign_type_mix(_c(spark, root))


def campaign_category_mix(spark: SparkSession, root: str) -> DataFrame:
    return M.campaign_category_mix(_c(spark, root))


def campaign_type_efficiency(spark: SparkSession, root: str) -> DataFrame:
    return M.campaign_type_efficiency(_c(spark, root))


def top_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return M.top_campaigns(_c(spark, root))


def costliest_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return M.costliest_campaigns(_c(spark, root))


def audience_performance(spark: SparkSession, root: str) -> DataFrame:
    return M.audience_performance(_c(spark, root))


def audience_category_performance(spark: SparkSession, root: str) -> DataFrame:
    return M.audience_category_performance(_c(spark, root))


def yearly_campaign_investment(spark: SparkSession, root: str) -> DataFrame:
    return M.yearly_campaign_investment(_c(spark, root))


def quarterly_campaigns(spark: SparkSession, root: str, as_of: dt.date = M.DEFAULT_AS_OF) -> DataFrame:
    return M.quarterly_campaigns(_c(spark, root), as_of)


def regional_campaign_rank(spark: SparkSession, root: str) -> DataFrame:
    return M.regional_campaign_rank(_c(spark, root))


def regional_campaign_types(spark: SparkSession, root: str) -> DataFrame:
    return M.regional_campaign_types(_c(spark, root))


def budget_band_performance(spark: SparkSession, root: str) -> DataFrame:
    return M.budget_band_performance(_c(spark, root))


def campaign_roi(spark: SparkSession, root: str) -> DataFrame:
    return M.campaign_roi(_c(spark, root))


def campaigns_to_replicate(spark: SparkSession, root: str) -> DataFrame:
    return M.campaigns_to_replicate(_c(spark, root))


def budget_recommendation(spark: SparkSession, root: str) -> DataFrame:
    return M.budget_recommendation(_c(spark, root))


def audience_priority(spark: SparkSession, root: str) -> DataFrame:
    return M.audience_priority(_c(spark, root))


def campaign_summary(spark: SparkSession, root: str) -> DataFrame:
    return M.campaign_summary(_c(spark, root))


def dash_campaign_kpis(spark: SparkSession, root: str) -> DataFrame:
    return M.dash_campaign_kpis(_c(spark, root))


def dash_campaign_types(spark: SparkSession, root: str) -> DataFrame:
    return M.dash_campaign_types(_c(spark, root))


def dash_top_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return M.dash_top_campaigns(_c(spark, root))


def dash_costliest_types(spark: SparkSession, root: str) -> DataFrame:
    return M.dash_costliest_types(_c(spark, root))


def dash_audience_priority(spark: SparkSession, root: str) -> DataFrame:
    return M.dash_audience_priority(_c(spark, root))


def dash_budget_allocation(spark: SparkSession, root: str) -> DataFrame:
    return M.dash_budget_allocation(_c(spark, root))


def budget_reallocation(spark: SparkSession, root: str) -> DataFrame:
    return M.budget_reallocation(_c(spark, root))


def attribute_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Campaign-attributed sales, published as the shared table of the campaign reports."""
    return inputs.attributed_campaigns(spark, root)


def campaign_sales_comparison(spark: SparkSession, root: str) -> DataFrame:
    return M.campaign_sales_comparison(inputs.campaign_totals(spark, root))


def campaign_type_sales(spark: SparkSession, root: str) -> DataFrame:
    return M.campaign_type_sales(inputs.campaign_totals(spark, root))


def dash_campaign_contribution(spark: SparkSession, root: str) -> DataFrame:
    return M.dash_campaign_contribution(inputs.campaign_totals(spark, root))

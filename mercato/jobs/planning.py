"""Planning jobs: restated revenue, the sales forecast, campaign coverage and promising products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mercato.jobs import inputs
from mercato.plans import cleaning, outlook, restatements


def monthly_revenue_restated(spark: SparkSession, root: str, grace_days: int = 7) -> DataFrame:
    return restatements.monthly_revenue_restated(inputs.bronze(spark, root, "financial_transactions"), grace_days)


def regional_sales_forecast(spark: SparkSession, root: str, cutoff: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    return outlook.regional_sales_forecast(inputs.sales(spark, root), cutoff)


def campaign_time_coverage(spark: SparkSession, root: str) -> DataFrame:
    return outlook.campaign_time_coverage(inputs.camps(spark, root))


def product_potential_report(spark: SparkSession, root: str) -> DataFrame:
    reviews = cleaning.clean_reviews(inputs.bronze(spark, root, "product_reviews"))
    return outlook.product_potential_report(reviews, inputs.inventory(spark, root))

"""Jobs that explain sales: change drivers, promotions by category, and buyers by age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mercato.jobs import inputs
from mercato.plans import cleaning, insights


def sales_change_drivers(spark: SparkSession, root: str, as_of: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    return insights.sales_change_drivers(inputs.sales(spark, root), as_of)


def promotion_category_lift(spark: SparkSession, root: str) -> DataFrame:
    return insights.promotion_category_lift(inputs.sales(spark, root), inputs.promos(spark, root))


def sales_by_age_audience(spark: SparkSession, root: str) -> DataFrame:
    customers = cleaning.clean_customers(inputs.bronze(spark, root, "customer_demographics"))
    return insights.sales_by_age_audience(inputs.sales(spark, root), customers)

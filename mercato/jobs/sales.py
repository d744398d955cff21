"""Sales report jobs over the silver sales of a source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mercato.jobs import inputs
from mercato.plans import sales as S


def sales_overview(spark: SparkSession, root: str) -> DataFrame:
    return S.sales_overview(inputs.sales(spark, root))


def transaction_type_mix(spark: SparkSession, root: str) -> DataFrame:
    return S.transaction_type_mix(inputs.transactions(spark, root))


def yearly_sales_growth(spark: SparkSession, root: str) -> DataFrame:
    return S.yearly_sales_growth(inputs.sales(spark, root))


def quarterly_sales(spark: SparkSession, root: str, as_of: dt.date = S.DEFAULT_AS_OF) -> DataFrame:
    return S.quarterly_sales(inputs.sales(spark, root), as_of)


def monthly_sales_growth(spark: SparkSession, root: str, as_of: dt.date = S.DEFAULT_AS_OF) -> DataFrame:
    return S.monthly_sales_growth(inputs.sales(spark, root), as_of)


def sales_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return S.sales_seasonality(inputs.sales(spark, root))


def seasonal_peaks(spark: SparkSession, root: str) -> DataFrame:
    return S.seasonal_peaks(inputs.sales(spark, root))


def regional_sales_rank(spark: SparkSession, root: str) -> DataFrame:
    return S.regional_sales_rank(inputs.sales(spark, root))


def top_entities(spark: SparkSession, root: str) -> DataFrame:
    return S.top_entities(inputs.sales(spark, root))


def regional_sales_growth(spark: SparkSession, root: str, as_of: dt.date = S.DEFAULT_AS_OF) -> DataFrame:
    return S.regional_sales_growth(inputs.sales(spark, root), as_of)


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    return S.payment_method_mix(inputs.sales(spark, root))


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    return S.sales_kpis(inputs.sales(spark, root))


def top_bottom_regions(spark: SparkSession, root: str) -> DataFrame:
    return S.top_bottom_regions(inputs.sales(spark, root))


def outlier_sales(spark: SparkSession, root: str) -> DataFrame:
    return S.outlier_sales(inputs.sales(spark, root))


def monthly_sales_drops(spark: SparkSession, root: str) -> DataFrame:
    return S.monthly_sales_drops(inputs.sales(spark, root))


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    return S.sales_summary(inputs.sales(spark, root))


def approx_sales_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_sales_quantiles(inputs.sales(spark, root))


def approx_distinct_entities(spark: SparkSession, root: str) -> DataFrame:
    return S.approx_distinct_entities(inputs.sales(spark, root))


def dash_sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    return S.dash_sales_kpis(inputs.sales(spark, root))


def dash_monthly_sales(spark: SparkSession, root: str, period: str = "last_12_months",
                       as_of: dt.date = S.DEFAULT_AS_OF) -> DataFrame:
    """Monthly sales of a period: ``last_12_months``, ``last_24_months``, ``current_year`` or ``all``."""
    return S.dash_monthly_sales(inputs.sales(spark, root), period, as_of)


def dash_regional_sales(spark: SparkSession, root: str) -> DataFrame:
    return S.dash_regional_sales(inputs.sales(spark, root))


def dash_growth_alert(spark: SparkSession, root: str) -> DataFrame:
    return S.dash_growth_alert(inputs.sales(spark, root))


def dash_seasonal_extremes(spark: SparkSession, root: str) -> DataFrame:
    return S.dash_seasonal_extremes(inputs.sales(spark, root))


def dash_payment_mix(spark: SparkSession, root: str) -> DataFrame:
    return S.dash_payment_mix(inputs.sales(spark, root))


def sales_dashboard_sheets(spark: SparkSession, root: str, as_of: dt.date = dt.date(2025, 7, 1)) -> DataFrame:
    return S.sales_dashboard_sheets(inputs.sales(spark, root), as_of)

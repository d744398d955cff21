"""Promotion report jobs: attribution of sales to promotions and the reports over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.jobs import inputs
from mercato.plans import cleaning as C
from mercato.plans import promotions as P


def attribute_promotions(spark: SparkSession, root: str) -> DataFrame:
    """Attributed sales, published as a shared table for promotion reports."""
    return inputs.attributed_promotions(spark, root)


def attribute_promotions_once(spark: SparkSession, root: str) -> DataFrame:
    return P.attribute_promotions_once(inputs.sales(spark, root), inputs.promos(spark, root))


def promotion_overview(spark: SparkSession, root: str) -> DataFrame:
    return P.promotion_overview(inputs.promos(spark, root))


def promotions_by_category(spark: SparkSession, root: str) -> DataFrame:
    return P.promotions_by_category(inputs.promos(spark, root))


def promotions_by_type(spark: SparkSession, root: str) -> DataFrame:
    return P.promotions_by_type(inputs.promos(spark, root))


def promotion_comparison(spark: SparkSession, root: str) -> DataFrame:
    return P.promotion_comparison(inputs.promotion_totals(spark, root))


def promotion_comparison_from_source(spark: SparkSession, root: str) -> DataFrame:
    """The same comparison as one lazy plan over the landed tables, publishing nothing."""
    sales = C.sales_of(C.clean_transactions(inputs.bronze(spark, root, "financial_transactions")))
    promos = C.clean_promotions(inputs.bronze(spark, root, "promotions_data"))
    return P.promotion_comparison(P.promotion_totals(sales, promos))


def promotion_lift(spark: SparkSession, root: str) -> DataFrame:
    return P.promotion_lift(inputs.promotion_totals(spark, root))


def promotion_sales_by_region(spark: SparkSession, root: str) -> DataFrame:
    return P.promotion_sales_by_region(inputs.promotion_totals(spark, root))


def discount_band_performance(spark: SparkSession, root: str) -> DataFrame:
    return P.discount_band_performance(inputs.promotion_totals(spark, root))


def discount_band_rating(spark: SparkSession, root: str) -> DataFrame:
    return P.discount_band_rating(inputs.promotion_totals(spark, root))


def top_promotions(spark: SparkSession, root: str) -> DataFrame:
    return P.top_promotions(inputs.promos(spark, root), inputs.promotion_totals(spark, root))


def weakest_promotions(spark: SparkSession, root: str) -> DataFrame:
    return P.weakest_promotions(inputs.promos(spark, root), inputs.promotion_totals(spark, root))


def regional_basket_lift(spark: SparkSession, root: str) -> DataFrame:
    return P.regional_basket_lift(inputs.promotion_totals(spark, root))


def promotion_duration_bands(spark: SparkSession, root: str) -> DataFrame:
    return P.promotion_duration_bands(inputs.promos(spark, root), inputs.promotion_totals(spark, root))


def regional_promotion_revenue(spark: SparkSession, root: str) -> DataFrame:
    return P.regional_promotion_revenue(inputs.promotion_totals(spark, root))


def priority_promotion_regions(spark: SparkSession, root: str) -> DataFrame:
    return P.priority_promotion_regions(inputs.promotion_totals(spark, root))


def promotion_timing(spark: SparkSession, root: str) -> DataFrame:
    return P.promotion_timing(inputs.promos(spark, root), inputs.promotion_totals(spark, root))


def promotion_summary(spark: SparkSession, root: str) -> DataFrame:
    return P.promotion_summary(inputs.promos(spark, root), inputs.promotion_totals(spark, root))


def dash_promotion_kpis(spark: SparkSession, root: str) -> DataFrame:
    return P.dash_promotion_kpis(inputs.promos(spark, root))


def dash_promotion_comparison(spark: SparkSession, root: str) -> DataFrame:
    return P.dash_promotion_comparison(inputs.promotion_totals(spark, root))


def dash_promotion_categories(spark: SparkSession, root: str) -> DataFrame:
    return P.dash_promotion_categories(inputs.promos(spark, root))


def dash_discount_bands(spark: SparkSession, root: str) -> DataFrame:
    return P.dash_discount_bands(inputs.promotion_totals(spark, root, how="inner"))


def dash_top_promotions(spark: SparkSession, root: str) -> DataFrame:
    return P.dash_top_promotions(inputs.promos(spark, root), inputs.promotion_totals(spark, root, how="inner"))


def dash_regional_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    return P.dash_regional_sensitivity(inputs.promotion_totals(spark, root))

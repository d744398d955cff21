"""Feature-table jobs and the exploratory statistics over them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mercato.jobs import inputs
from mercato.jobs.staging import staged_table
from mercato.plans import exploration as E
from mercato.plans import features as FT

# Feature tables are built for this date unless another is given; sales after it are ignored.
AS_OF = FT.DEFAULT_AS_OF


def _dated(name: str, as_of: dt.date) -> str:
    """The name of a feature table; one of another date than the usual one never replaces it."""
    return name if as_of == AS_OF else f"{name}_{as_of:%Y%m%d}"


def rfm_table(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Scored customer metrics. The unscored ones are written first, as finding the cut points reads them several times."""
    def unscored() -> DataFrame:
        return staged_table(spark, root, _dated("customer_metrics_unscored", as_of),
                            lambda: FT.rfm_metrics(inputs.sales(spark, root), as_of))

    return staged_table(spark, root, _dated("customer_metrics", as_of), lambda: FT.score_rfm(unscored()), layer="analytics")


def propensity_table(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return staged_table(spark, root, _dated("purchase_propensity_data", as_of),
                        lambda: FT.propensity_features(inputs.sales(spark, root), inputs.promos(spark, root),
                                                       inputs.camps(spark, root), as_of), layer="analytics")


def response_table(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return staged_table(spark, root, _dated("promotion_response_data", as_of),
                        lambda: FT.response_features(inputs.sales(spark, root), inputs.promos(spark, root), as_of),
                        layer="analytics")


def customer_rfm(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return rfm_table(spark, root, as_of)


def propensity_features(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return propensity_table(spark, root, as_of)


def response_features(spark: SparkSession, root: str, as_of: dt.date = AS_OF) -> DataFrame:
    return response_table(spark, root, as_of)


def describe_numeric(spark: SparkSession, root: str) -> DataFrame:
    return E.describe_numeric(rfm_table(spark, root))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return E.null_counts(response_table(spark, root))


def histogram(spark: SparkSession, root: str) -> DataFrame:
    return E.histogram(propensity_table(spark, root), "total_spent", 50, by="will_purchase_next_30days")


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    return E.box_stats(propensity_table(spark, root), "total_spent", "will_purchase_next_30days")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    return E.class_balance(propensity_table(spark, root))


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    return E.target_correlations(propensity_table(spark, root))


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return E.correlation_matrix(propensity_table(spark, root))


def purchase_rate_by(spark: SparkSession, root: str) -> DataFrame:
    return E.purchase_rate_by(propensity_table(spark, root))


def promotion_amount_stats(spark: SparkSession, root: str) -> DataFrame:
    return E.promotion_amount_stats(response_table(spark, root))


def promotion_amount_pivot(spark: SparkSession, root: str) -> DataFrame:
    return E.promotion_amount_pivot(response_table(spark, root))

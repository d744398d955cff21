"""Cleaning jobs: rebuild each silver table from bronze and publish it, replacing the old one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from mercato.jobs import inputs
from mercato.plans import cleaning as C
from mercato.jobs.staging import replace_silver as _publish_silver


def _publish(spark: SparkSession, root: str, df: DataFrame, name: str) -> DataFrame:
    return _publish_silver(spark, root, name, df)


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Silver transactions, partitioned by year."""
    df = C.clean_transactions(inputs.bronze(spark, root, "financial_transactions"))
    return _publish_silver(spark, root, "transactions", df, ["transaction_year"])


def clean_promotions(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, root, C.clean_promotions(inputs.bronze(spark, root, "promotions_data")), "promotions")


def clean_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, root, C.clean_campaigns(inputs.bronze(spark, root, "marketing_campaigns")), "campaigns")


def clean_customers(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    df = C.clean_customers(inputs.bronze(spark, root, "customer_demographics"), as_of)
    return _publish(spark, root, df, "customers")


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, root, C.clean_reviews(inputs.bronze(spark, root, "product_reviews")), "reviews")


def clean_service_interactions(spark: SparkSession, root: str) -> DataFrame:
    df = C.clean_service_interactions(inputs.bronze(spark, root, "customer_service_interactions"))
    return _publish(spark, root, df, "service_interactions")


def clean_inventory(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, root, C.clean_inventory(inputs.inventory_rows(spark, root)), "inventory")


def clean_stores(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, root, C.clean_stores(inputs.store_rows(spark, root)), "stores")


def clean_shipments(spark: SparkSession, root: str) -> DataFrame:
    df = C.clean_shipments(inputs.bronze(spark, root, "logistics_and_shipping"))
    return _publish(spark, root, df, "shipments")


def clean_suppliers(spark: SparkSession, root: str) -> DataFrame:
    return _publish(spark, root, C.clean_suppliers(inputs.supplier_rows(spark, root)), "suppliers")


def clean_employees(spark: SparkSession, root: str, as_of: dt.date = C.DEFAULT_AS_OF) -> DataFrame:
    return _publish(spark, root, C.clean_employees(inputs.employee_rows(spark, root), as_of), "employees")

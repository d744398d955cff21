"""Bronze tables: the raw, typed tables as landed, and their fixed schemas."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The eleven bronze tables, in load order.
BRONZE_TABLES = [
    "financial_transactions",
    "promotions_data",
    "marketing_campaigns",
    "customer_demographics",
    "product_reviews",
    "customer_service_interactions",
    "logistics_and_shipping",
    "inventory",
    "store_locations",
    "supplier_information",
    "employee_records",
]

# Tables that arrive already typed, one Parquet table each.
TYPED_TABLES = BRONZE_TABLES[:7]

# Raw lines of the JSON and CSV landing files.
LANDING_TABLE = "landing_records"


def _schema(ddl: str) -> list[tuple[str, str]]:
    """Parse ``"name type, name type, ..."`` into (name, type) pairs."""
    return [tuple(part.strip().split(" ", 1)) for part in re.split(r",\s*(?=[a-z_]+ )", ddl)]


# Fixed bronze schemas (all columns nullable), as (column, Spark SQL type) pairs.
SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "financial_transactions": _schema(
        "transaction_id string, transaction_date date, transaction_type string, amount decimal(12,2), "
        "payment_method string, entity string, region string, account_code string"),
    "promotions_data": _schema(
        "promotion_id string, product_category string, promotion_type string, "
        "discount_percentage decimal(5,2), start_date date, end_date date, region string"),
    "marketing_campaigns": _schema(
        "campaign_id string, campaign_name string, campaign_type string, product_category string, "
        "target_audience string, start_date date, end_date date, region string, budget decimal(12,2), "
        "reach bigint, conversion_rate decimal(5,4)"),
    "customer_demographics": _schema(
        "customer_id bigint, name string, date_of_birth date, gender string, region string, country string, "
        "city string, marital_status string, annual_income decimal(12,2)"),
    "product_reviews": _schema(
        "review_id bigint, product_id string, reviewer_id string, reviewer_name string, rating bigint, "
        "review_date date, review_title string, review_text string"),
    "customer_service_interactions": _schema(
        "interaction_id string, interaction_date date, interaction_type string, issue_category string, "
        "description string, duration_minutes bigint, resolution_status string, follow_up_required string, "
        "customer_satisfaction bigint"),
    "logistics_and_shipping": _schema(
        "shipment_id string, order_id string, ship_date date, estimated_delivery date, shipping_method string, "
        "status string, shipping_cost decimal(10,2), destination_region string, destination_country string, "
        "carrier string"),
    "inventory": _schema(
        "product_id string, product_category string, region string, country string, warehouse string, "
        "current_stock bigint, reorder_point bigint, lead_time bigint, last_restock_date date"),
    "store_locations": _schema(
        "store_id string, store_name string, store_type string, region string, country string, city string, "
        "address string, postal_code bigint, square_footage decimal(10,2), employee_count bigint"),
    "supplier_information": _schema(
        "supplier_id string, supplier_name string, product_category string, region string, country string, "
        "city string, lead_time bigint, reliability_score decimal(5,2), quality_rating string"),
    "employee_records": _schema(
        "employee_id string, name string, date_of_birth date, hire_date date, department string, "
        "job_title string, salary decimal(12,2), region string, country string, email string"),
}


def schema(name: str) -> T.StructType:
    """The fixed bronze schema of ``name`` as a ``StructType``."""
    return T.StructType([T.StructField(c, T._parse_datatype_string(t), True) for c, t in SCHEMAS[name]])


def columns(name: str) -> list[str]:
    return [c for c, _ in SCHEMAS[name]]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table (a Parquet table named ``<name>.parquet`` under ``root``)."""
    return spark.read.parquet(table_path(root, name))


def read_bronze(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A typed bronze table with exactly its fixed schema's columns.

    Transactions keep their landing columns (``source_file``, ``loaded_at``) because
    cleaning uses ``loaded_at`` to choose between re-sent rows.
    """
    df = read_table(spark, root, name)
    cols = columns(name)
    if name == "financial_transactions":
        cols = cols + [c for c in ("source_file", "loaded_at") if c in df.columns]
    return df.select(*cols)

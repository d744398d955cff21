"""Shared inputs of the jobs: bronze tables, silver tables and attributed sales.

Bronze tables are read lazily from the source. The silver tables and the attributed
sales are built once per session and source and published (silver transactions are
partitioned by year, so reports on recent years read only those partitions); every
report then starts from those files, as reports in a warehouse read its silver layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.plans import cleaning, promotions
from mercato.plans.campaigns import attribute_campaigns, campaign_totals as totals_by_campaign
from mercato.sources import landing as landing_src
from mercato.jobs.staging import staged_table
from mercato.sources.bronze import LANDING_TABLE, read_bronze, read_table


def bronze(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_bronze(spark, root, name)


def landing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LANDING_TABLE)


def transactions(spark: SparkSession, root: str) -> DataFrame:
    """Silver transactions, published partitioned by transaction year.

    The tasks that choose one row per id write the years themselves: dealing the rows by year first would
    shuffle the whole table a second time.
    """
    return staged_table(spark, root, "transactions",
                        lambda: cleaning.clean_transactions(bronze(spark, root, "financial_transactions")),
                        layer="silver", partition_by=["transaction_year"])


def sales(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.sales_of(transactions(spark, root))


def promos(spark: SparkSession, root: str) -> DataFrame:
    return staged_table(spark, root, "promotions",
                        lambda: cleaning.clean_promotions(bronze(spark, root, "promotions_data")), layer="silver")


def camps(spark: SparkSession, root: str) -> DataFrame:
    return staged_table(spark, root, "campaigns",
                        lambda: cleaning.clean_campaigns(bronze(spark, root, "marketing_campaigns")), layer="silver")


def attributed_promotions(spark: SparkSession, root: str) -> DataFrame:
    """Sales with every covering promotion."""
    return staged_table(spark, root, "sales_with_promotions",
                        lambda: promotions.attribute_promotions(sales(spark, root), promos(spark, root)),
                        layer="analytics")


def promotion_totals(spark: SparkSession, root: str, how: str = "left") -> DataFrame:
    """The attributed sales added up per region and promotion (``how='inner'``: covered sales only)."""
    sp = staged_table(spark, root, "promotion_totals",
                      lambda: promotions.promotion_totals(sales(spark, root), promos(spark, root)), layer="analytics")
    return sp if how == "left" else sp.filter(sp["promotion_id"].isNotNull())


def attributed_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return staged_table(spark, root, "sales_with_campaigns",
                        lambda: attribute_campaigns(sales(spark, root), camps(spark, root)), layer="analytics")


def campaign_totals(spark: SparkSession, root: str) -> DataFrame:
    """The sales attributed to campaigns, added up per campaign."""
    return staged_table(spark, root, "campaign_totals",
                        lambda: totals_by_campaign(sales(spark, root), camps(spark, root)), layer="analytics")


def inventory_rows(spark: SparkSession, root: str) -> DataFrame:
    return landing_src.inventory_json_load(landing(spark, root))


def inventory(spark: SparkSession, root: str) -> DataFrame:
    return staged_table(spark, root, "inventory", lambda: cleaning.clean_inventory(inventory_rows(spark, root)), layer="silver")


def store_rows(spark: SparkSession, root: str) -> DataFrame:
    return landing_src.store_json_load(landing(spark, root))


def supplier_rows(spark: SparkSession, root: str) -> DataFrame:
    return landing_src.supplier_csv_load(landing(spark, root))


def employee_rows(spark: SparkSession, root: str) -> DataFrame:
    return landing_src.employee_csv_load(landing(spark, root))

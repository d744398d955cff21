"""Load jobs: landing files and landed tables into bronze, the post-load checks, and the
full cleaning run into silver.

``bronze_load`` writes the eleven bronze tables with their fixed schemas (each replaced
whole), the quarantine table of rejected landing lines, and the post-load profiles.
``silver_refresh`` runs the load, then rebuilds every silver table that the reports read
from the bronze tables it wrote.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.jobs import inputs
from mercato.jobs.staging import replace_silver
from mercato.plans import cleaning as C
from mercato.plans import quality as Q
from mercato.plans.quarantine import dropped_rows
from mercato.sources import landing as L
from mercato.sources.bronze import BRONZE_TABLES, TYPED_TABLES, columns, schema
from mercato.sources.publish import publish, read_published

AS_OF = dt.date(2026, 1, 1)

LANDING_LOADS = {
    "inventory": L.inventory_json_load,
    "store_locations": L.store_json_load,
    "supplier_information": L.supplier_csv_load,
    "employee_records": L.employee_csv_load,
}


def _typed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed typed table in its bronze schema.

    Transactions keep the landing file and load time: cleaning needs the load time to
    choose between re-sent rows.
    """
    df = inputs.bronze(spark, root, name)
    fixed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema(name).fields]
    return df.select(*fixed, *[c for c in df.columns if c not in columns(name)])


def bronze_frames(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The eleven bronze tables, as loaded from the source (not yet written)."""
    frames = {name: _typed(spark, root, name) for name in TYPED_TABLES}
    landing = inputs.landing(spark, root)
    for name, load in LANDING_LOADS.items():
        frames[name] = load(landing)
    return frames


def bronze_load(spark: SparkSession, root: str) -> DataFrame:
    """Write the bronze layer and report rows loaded and rejected per table."""
    landing = inputs.landing(spark, root)
    rejected = publish(spark, L.landing_rejects(landing), root, "bronze", "load_rejects")
    rej_by_table = {r["t"]: r["n"] for r in rejected.groupBy(Q.landing_target(F.col("source_file")).alias("t"))
                    .count().withColumnRenamed("count", "n").collect()}
    counts = []
    written = {}
    for name, df in bronze_frames(spark, root).items():
        table = publish(spark, df, root, "bronze", name)
        written[name] = table
        counts.append((name, table.count(), int(rej_by_table.get(name, 0))))
    result = spark.createDataFrame(counts, "table_name string, rows_loaded bigint, rows_rejected bigint")
    publish(spark, result, root, "bronze_checks", "rows_loaded")
    _post_load_profiles(spark, root, written, landing)
    return publish(spark, result, root, "bronze_checks", "load_summary")


def csv_landing_load(spark: SparkSession, landing_root: str) -> DataFrame:
    """Load the seven tables that usually arrive typed from their CSV files under ``landing_root``, and profile them.

    Each bronze table is replaced whole; rejected records are kept beside them with their reason. One row per
    table and column: records loaded and rejected, and the NULLs and characters in the loaded ones. The files of
    a table are read and parsed once, and the parsed records written before they are divided.
    """
    profiles = []
    for table in TYPED_TABLES:
        parsed = L.parse_source(L.read_csv_records(spark, landing_root, table=table), table)
        refused = F.col("reject_reason").isNotNull()
        parsed = publish(spark, parsed.withColumn("line", F.when(refused, F.col("line"))), landing_root, "staging", f"{table}_records")
        loaded = publish(spark, parsed.filter(~refused).select(*columns(table)), landing_root, "bronze", table)
        rejected = publish(spark, parsed.filter(refused).select(*L.LANDING_COLS, "line", F.col("reject_reason").alias("reason")),
                           landing_root, "bronze_rejects", table)
        found = loaded.agg(F.count(F.lit(1)).alias("rows_loaded"), F.array(*[F.struct(
            F.lit(c).alias("column_name"), F.count_if(F.col(c).isNull()).alias("null_values"),
            F.coalesce(F.sum(F.length(F.col(c).cast("string"))), F.lit(0)).cast("long").alias("characters")) for c in columns(table)]).alias("columns"))
        profiles.append(found.select(F.lit(table).alias("table_name"), "rows_loaded", F.lit(rejected.count()).cast("long").alias("rows_rejected"),
                                     F.inline("columns")))
    result = reduce(DataFrame.unionByName, profiles).select(
        "table_name", "column_name", "rows_loaded", "rows_rejected", "null_values", "characters")
    return publish(spark, result, landing_root, "bronze_checks", "csv_profile")


def _post_load_profiles(spark: SparkSession, root: str, bronze: dict[str, DataFrame], landing: DataFrame) -> None:
    publish(spark, Q.row_counts(list(bronze.items())), root, "bronze_checks", "table_row_counts")
    publish(spark, Q.key_null_profile(_key_specs(bronze)), root, "bronze_checks", "key_null_profile")
    publish(spark, Q.date_coverage(_date_specs(bronze)), root, "bronze_checks", "date_coverage")
    total = Q.row_counts(list(bronze.items())).agg(F.count(F.lit(1)).alias("tables_loaded"),
                                                  F.sum("row_count").alias("total_rows"))
    publish(spark, total, root, "bronze_checks", "total_rows_loaded")


def _key_specs(frames: dict[str, DataFrame]) -> list[tuple[str, DataFrame, str, str]]:
    return [("customer_demographics", frames["customer_demographics"], "customer_id", "annual_income"),
            ("product_reviews", frames["product_reviews"], "review_id", "review_text"),
            ("inventory", frames["inventory"], "product_id", "current_stock"),
            ("store_locations", frames["store_locations"], "store_id", "employee_count")]


def _date_specs(frames: dict[str, DataFrame]) -> list[tuple[str, DataFrame, str, str]]:
    return [("financial_transactions", frames["financial_transactions"], "transaction_date", "transaction_date"),
            ("marketing_campaigns", frames["marketing_campaigns"], "start_date", "end_date"),
            ("product_reviews", frames["product_reviews"], "review_date", "review_date")]


# Silver tables, each with the bronze table it is cleaned from and its cleaning step.
SILVER_FROM_BRONZE = [
    ("transactions", "financial_transactions", C.clean_transactions),
    ("promotions", "promotions_data", C.clean_promotions),
    ("campaigns", "marketing_campaigns", C.clean_campaigns),
    ("customers", "customer_demographics", lambda df: C.clean_customers(df, AS_OF)),
    ("reviews", "product_reviews", C.clean_reviews),
    ("service_interactions", "customer_service_interactions", C.clean_service_interactions),
    ("inventory", "inventory", C.clean_inventory),
    ("stores", "store_locations", C.clean_stores),
    ("shipments", "logistics_and_shipping", C.clean_shipments),
    ("suppliers", "supplier_information", C.clean_suppliers),
    ("employees", "employee_records", lambda df: C.clean_employees(df, AS_OF)),
]


def silver_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the load, rebuild all eleven silver tables from the written bronze, count them."""
    bronze_load(spark, root)
    counts = []
    for silver, bronze, clean in SILVER_FROM_BRONZE:
        rows = clean(read_published(spark, root, "bronze", bronze))
        if silver == "transactions":
            table = replace_silver(spark, root, silver, rows, ["transaction_year"])
        else:
            table = replace_silver(spark, root, silver, rows)
        counts.append((silver, table.count()))
    result = spark.createDataFrame(counts, "table_name string, row_count bigint")
    return publish(spark, result, root, "silver_checks", "row_counts")


# -- Checks computed straight from the source ------------------------------------------------

def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    frames = bronze_frames(spark, root)
    bronze = Q.row_counts([(n, frames[n]) for n in BRONZE_TABLES], layer="bronze")
    silver = Q.silver_counts([
        ("customer_demographics", frames["customer_demographics"], "customer_id"),
        ("financial_transactions", C.complete_transactions(frames["financial_transactions"]), "transaction_id"),
        ("promotions", C.complete_intervals(frames["promotions_data"], "promotion_id"), "promotion_id"),
        ("marketing_campaigns", C.complete_intervals(frames["marketing_campaigns"], "campaign_id"), "campaign_id"),
        ("product_reviews", C.complete_reviews(frames["product_reviews"]), "review_id"),
    ])
    return bronze.unionByName(silver)


def key_null_profile(spark: SparkSession, root: str) -> DataFrame:
    return Q.key_null_profile(_key_specs(bronze_frames(spark, root)))


def date_coverage(spark: SparkSession, root: str) -> DataFrame:
    return Q.date_coverage(_date_specs(bronze_frames(spark, root)))


def total_rows_loaded(spark: SparkSession, root: str) -> DataFrame:
    counts = Q.row_counts(list(bronze_frames(spark, root).items()))
    return counts.agg(F.count(F.lit(1)).alias("tables_loaded"), F.sum("row_count").alias("total_rows"))


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    return Q.table_preview(inputs.landing(spark, root))


def source_manifest(spark: SparkSession, root: str) -> DataFrame:
    return Q.source_manifest(inputs.landing(spark, root), inputs.read_table(spark, root, "financial_transactions"))


def late_arrival_audit(spark: SparkSession, root: str) -> DataFrame:
    return Q.late_arrival_audit(inputs.read_table(spark, root, "financial_transactions"))


def inventory_json_load(spark: SparkSession, root: str) -> DataFrame:
    return L.inventory_json_load(inputs.landing(spark, root))


def store_json_load(spark: SparkSession, root: str) -> DataFrame:
    return L.store_json_load(inputs.landing(spark, root))


def supplier_csv_load(spark: SparkSession, root: str) -> DataFrame:
    return L.supplier_csv_load(inputs.landing(spark, root))


def employee_csv_load(spark: SparkSession, root: str) -> DataFrame:
    return L.employee_csv_load(inputs.landing(spark, root))


def landing_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Rejected landing lines, written as the quarantine table."""
    return publish(spark, L.landing_rejects(inputs.landing(spark, root)), root, "bronze", "load_rejects")


def json_path_extract(spark: SparkSession, root: str) -> DataFrame:
    return L.json_path_extract(inputs.landing(spark, root))


# The bronze table that each silver table is cleaned from.
SILVER_SOURCES = {
    "transactions": "financial_transactions", "promotions": "promotions_data", "campaigns": "marketing_campaigns",
    "customers": "customer_demographics", "reviews": "product_reviews", "service_interactions": "customer_service_interactions",
    "inventory": "inventory", "stores": "store_locations", "shipments": "logistics_and_shipping",
    "suppliers": "supplier_information", "employees": "employee_records",
}


def cleaning_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write every row that cleaning drops to ``quarantine/<silver table>``; count them by table, record and reason."""
    frames = bronze_frames(spark, root)
    counts = []
    for silver, source in SILVER_SOURCES.items():
        dropped = publish(spark, dropped_rows(frames[source], C.SURVIVORS[silver]), root, "quarantine", silver)
        counts.append(dropped.groupBy(F.lit(silver).alias("table_name"), "record_id", "reason").agg(F.count(F.lit(1)).alias("dropped_rows")))
    return reduce(DataFrame.unionByName, counts)

"""Post-load and post-clean checks: row counts, key and NULL profiles, date coverage,
previews, the landing-file manifest and the late-arrival audit.

Each check is a small aggregate per table; several tables are combined with
``unionByName`` into one result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.sources import landing as L


def row_counts(tables: Sequence[tuple[str, DataFrame]], layer: str | None = None) -> DataFrame:
    """Name and row count per table (with a ``layer`` column when given)."""
    out = None
    for name, df in tables:
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        if layer is not None:
            part = part.select(F.lit(layer).alias("layer"), "table_name", "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def silver_counts(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Rows that cleaning keeps per table: the distinct keys among its complete rows.

    Only the key column is read and shuffled, never the rows.
    """
    keys = [(name, df.filter(F.col(key).isNotNull()).select(key).distinct()) for name, df, key in tables]
    return row_counts(keys, layer="silver")


def key_null_profile(specs: Sequence[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Per (table, key, column): rows, distinct non-null keys, rows where the column is NULL."""
    out = None
    for name, df, key, col in specs:
        part = df.agg(F.count(F.lit(1)).alias("total_rows"), F.count_distinct(key).alias("unique_ids"),
                      F.count_if(F.col(col).isNull()).alias("null_values")).select(
            F.lit(name).alias("table_name"), "total_rows", "unique_ids", "null_values")
        out = part if out is None else out.unionByName(part)
    return out


def date_coverage(specs: Sequence[tuple[str, DataFrame, str, str]]) -> DataFrame:
    """Per table: the earliest of one date column, the latest of another, and all rows."""
    out = None
    for name, df, first, last in specs:
        part = df.agg(F.min(first).alias("min_date"), F.max(last).alias("max_date"),
                      F.count(F.lit(1)).alias("total_rows")).select(
            F.lit(name).alias("table_name"), "min_date", "max_date", "total_rows")
        out = part if out is None else out.unionByName(part)
    return out


def table_preview(landing: DataFrame, tables: Sequence[str] = ("inventory", "store_locations"), n: int = 5) -> DataFrame:
    """The first ``n`` loaded lines (by file and line number) of each JSON source, tagged."""
    out = None
    for t in tables:
        parsed = L.parse_source(landing, t).filter(F.col("reject_reason").isNull())
        part = (parsed.orderBy("source_file", "line_number").limit(n)
                .select(F.lit(t).alias("table_name"), "source_file", "line_number", "line"))
        out = part if out is None else out.unionByName(part)
    return out


def landing_target(source_file) -> Column:
    """The bronze table a landing file loads into."""
    return (F.when(source_file.startswith(L.INVENTORY_PREFIX), "inventory")
            .when(source_file == L.STORES_FILE, "store_locations")
            .when(source_file == L.SUPPLIERS_FILE, "supplier_information")
            .when(source_file == L.EMPLOYEES_FILE, "employee_records"))


def source_manifest(landing: DataFrame, transactions: DataFrame) -> DataFrame:
    """Landing files available to load, with their size in lines or rows and landing time."""
    files = landing.groupBy("source_file").agg(F.count(F.lit(1)).alias("records")).select(
        "source_file", landing_target(F.col("source_file")).alias("target_table"), "records",
        F.lit(None).cast("timestamp").alias("first_loaded_at"))
    tx = transactions.groupBy("source_file").agg(F.count(F.lit(1)).alias("records"),
                                                 F.min("loaded_at").alias("first_loaded_at")).select(
        "source_file", F.lit("financial_transactions").alias("target_table"), "records", "first_loaded_at")
    return files.unionByName(tx)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def late_arrival_audit(transactions: DataFrame, days: int = 7) -> DataFrame:
    """Per transaction landing file: rows, and rows landing more than ``days`` after their date."""
    late = F.datediff(utc_date(F.col("loaded_at")), F.col("transaction_date")) > F.lit(days)
    return transactions.groupBy("source_file").agg(
        F.min("loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"), F.min("transaction_date").alias("min_transaction_date"),
        F.max("transaction_date").alias("max_transaction_date"))

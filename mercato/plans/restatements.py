"""Versions of transactions in time: what was known when, and what replaced it.

A transaction may be sent again, later and with other values. Which version counts is
decided by the order of :func:`mercato.plans.cleaning.transaction_order`. The reports here
apply that order to the versions that had landed by some moment, in one window per
transaction id, so all of them shuffle the rows once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import growth_pct
from mercato.operators.dedupe import keep_first
from mercato.plans.cleaning import complete_transactions, repair_transactions, sales_of, transaction_order


def monthly_revenue_restated(tx: DataFrame, grace_days: int = 7) -> DataFrame:
    """Sales revenue of each month as known when the month was closed, and as known now.

    A month closes at 00:00 UTC, ``grace_days`` days after the first day of the next one. A version
    counts at the close of its own month if it had landed by then and no better one had: the earliest
    landing among the better versions tells.
    """
    rows = complete_transactions(tx)
    better = Window.partitionBy("transaction_id").orderBy(*transaction_order(rows))
    ranked = rows.withColumns({
        "__rank": F.row_number().over(better),
        "__better_landed": F.min(F.unix_micros("loaded_at")).over(better.rowsBetween(Window.unboundedPreceding, -1))})
    kept = sales_of(repair_transactions(ranked, ["loaded_at", "__rank", "__better_landed"]))
    month = F.trunc("transaction_date", "month")
    close = (F.unix_date(F.add_months(month, 1)) + grace_days).cast("long") * 86_400_000_000
    now = F.col("__rank") == 1
    at_close = (F.unix_micros("loaded_at") < close) & (F.col("__better_landed").isNull() | (F.col("__better_landed") >= close))

    def totals(when, name: str) -> list:
        zero = F.lit(0).cast("decimal(22,2)")
        return [F.count_if(when).alias(f"sales_{name}"),
                F.coalesce(F.sum(F.when(when, F.col("amount"))), zero).cast("decimal(22,2)").alias(f"revenue_{name}")]

    counted = kept.select(month.alias("month_start"), "amount", now.alias("now"), F.coalesce(at_close, F.lit(False)).alias("then"))
    months = counted.filter("now or then").groupBy("month_start").agg(*totals(F.col("then"), "at_close"), *totals(F.col("now"), "now"))
    return months.withColumn("change_pct", growth_pct(F.col("revenue_now"), F.col("revenue_at_close")))


def file_versions(tx: DataFrame) -> DataFrame:
    """The version of each transaction id that counts among the rows of its landing file."""
    rows = complete_transactions(tx)
    return keep_first(rows, ["source_file", "transaction_id"], transaction_order(rows))


def landing_files(tx: DataFrame) -> DataFrame:
    """When each landing file landed: the smallest load time of all its rows."""
    return tx.groupBy("source_file").agg(F.min("loaded_at").alias("loaded_at"))


def late_rows_report(versions: DataFrame, files: DataFrame) -> DataFrame:
    """Per landing file, how many versions from earlier files its rows replaced, and how far back they reached.

    ``versions`` and ``files`` are :func:`file_versions` and :func:`landing_files`, also of several parts of
    the same data one after the other. Files are in order of landing, then of their name.
    """
    versions, files = file_versions(versions), landing_files(files)
    landed = files.select(F.col("source_file").alias("__file"), F.struct(F.col("loaded_at").isNotNull().alias("known"), "loaded_at",
                                                                         "source_file").alias("__landed"))
    rows = versions.join(landed, F.col("source_file").eqNullSafe(F.col("__file")))
    by_id = Window.partitionBy("transaction_id")
    ranked = rows.withColumn("__rank", F.row_number().over(by_id.orderBy(*transaction_order(versions))))
    earlier = by_id.orderBy("__landed").rowsBetween(Window.unboundedPreceding, -1)
    compared = ranked.withColumn("__best", F.min(F.struct("__rank", "transaction_date")).over(earlier))
    replaced = compared.filter(F.col("__rank") < F.col("__best")["__rank"]).groupBy("__file").agg(
        F.count(F.lit(1)).alias("replaced_rows"), F.min("__best.transaction_date").alias("earliest_replaced_date"))
    day = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))
    return files.join(replaced, F.col("source_file").eqNullSafe(F.col("__file")), "left").select(
        "source_file", "loaded_at", F.coalesce("replaced_rows", F.lit(0)).cast("long").alias("replaced_rows"), "earliest_replaced_date",
        F.datediff(day, "earliest_replaced_date").alias("max_days_back"))

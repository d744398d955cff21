"""Attributed sales in totals: what reports on promotions and campaigns need to know of them.

The more promotions or campaigns run at once, the more rows one sale takes when it is
attributed to each of them. Reports only count sales and add up amounts, so they start
from the sales of each region and day: those are few, and so are their pairs with the
promotions or campaigns of that day.

The expressions below work on such totals and, after :func:`counted`, on single sales.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import round_double

MONEY = "decimal(22,2)"


def sales_per_day(sales: DataFrame) -> DataFrame:
    """Number of ``sales`` and their ``amount`` per region and day."""
    return sales.groupBy("region", "transaction_date").agg(F.count(F.lit(1)).alias("sales"), F.sum("amount").alias("amount"))


def totals(attributed: DataFrame, *by: str) -> DataFrame:
    """Attributed days added up per ``by``."""
    return attributed.groupBy(*by).agg(F.sum("sales").alias("sales"), revenue().alias("amount"))


def counted(attributed: DataFrame) -> DataFrame:
    """Attributed sales with the number of ``sales`` in each row: one, unless the rows are totals."""
    return attributed if "sales" in attributed.columns else attributed.withColumn("sales", F.lit(1).cast("bigint"))


def _of(c: str, cond: Column | None) -> Column:
    return F.col(c) if cond is None else F.when(cond, F.col(c))


def sales_count(cond: Column | None = None) -> Column:
    """Number of sales, of those that meet ``cond``."""
    return F.coalesce(F.sum(_of("sales", cond)), F.lit(0).cast("bigint"))


def revenue(cond: Column | None = None) -> Column:
    """Sum of the amounts; NULL without sales."""
    return F.sum(_of("amount", cond)).cast(MONEY)


def mean_amount(cond: Column | None = None) -> Column:
    """Exact mean amount of a sale, as a decimal with ample scale; NULL without sales."""
    return F.try_divide(revenue(cond), sales_count(cond).cast("decimal(20,0)"))


def basket(cond: Column | None = None) -> Column:
    """Mean amount of a sale rounded half-up to cents, as double."""
    return round_double(mean_amount(cond), 2)

"""Sales reports over silver transactions.

Most reports take ``sales`` (silver transactions of type exactly 'Sale') and aggregate
it once: each is a partial aggregation on the executors, one shuffle on a small
grouping key, and windows over the aggregated rows only. Money stays decimal;
baskets and shares are rounded half-up and cast to double last.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import basket, month_name, round_double, round_quotient
from mercato.operators.windows import with_previous, with_share

DEFAULT_AS_OF = dt.date(2026, 1, 1)


def core(amount: str = "amount") -> list[Column]:
    """Row count, revenue and rounded basket."""
    return [F.count(F.lit(1)).alias("sales_count"), F.sum(amount).alias("revenue"), basket(amount).alias("avg_basket")]


def month_name_of(month: Column) -> Column:
    return month_name(F.make_date(F.lit(2000), month, F.lit(1)))


def sales_overview(sales: DataFrame) -> DataFrame:
    # Silver keeps one row per transaction id, so distinct ids are counted exactly by
    # the row count of the same aggregate, without another distinct aggregation.
    return sales.agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("amount").alias("total_revenue"),
        basket().alias("avg_basket"), F.count("transaction_id").alias("distinct_transactions"),
        F.count_distinct("region").alias("distinct_regions"),
        F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"))


def transaction_type_mix(tx: DataFrame) -> DataFrame:
    agg = tx.groupBy("transaction_type").agg(
        F.count(F.lit(1)).alias("transaction_count"), F.sum("amount").alias("total_amount"),
        basket().alias("avg_amount"))
    return with_share(agg, "transaction_count", "pct_of_count", counts=True)


def yearly_revenue(sales: DataFrame) -> DataFrame:
    agg = sales.groupBy(F.col("transaction_year").alias("year")).agg(*core())
    return with_previous(agg, "revenue", ["year"], "prev_revenue", "growth_pct")


def yearly_sales_growth(sales: DataFrame) -> DataFrame:
    return yearly_revenue(sales).select("year", "sales_count", "revenue", "avg_basket", "prev_revenue",
                                        "growth_pct")


def quarterly_sales(sales: DataFrame, as_of: dt.date = DEFAULT_AS_OF, years: int = 3) -> DataFrame:
    recent = sales.filter(F.col("transaction_year") >= F.lit(as_of.year - years))
    return recent.groupBy(F.col("transaction_year").alias("year"),
                          F.col("transaction_quarter").alias("quarter")).agg(*core())


def since(start: dt.date) -> Column:
    """Sales on or after ``start``; the redundant year test lets a year-partitioned table skip old years."""
    return (F.col("transaction_year") >= F.lit(start.year)) & (F.col("transaction_date") >= F.lit(start))


def months_before(as_of: dt.date, months: int) -> dt.date:
    """``as_of`` minus ``months`` calendar months (same day, clipped to the month's end)."""
    total = as_of.year * 12 + as_of.month - 1 - months
    year, month = divmod(total, 12)
    month += 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(as_of.day, last))


def monthly_sales_growth(sales: DataFrame, as_of: dt.date = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    recent = sales.filter(since(months_before(as_of, months)))
    agg = recent.groupBy(F.trunc("transaction_date", "month").alias("month_start")).agg(*core())
    return with_previous(agg, "revenue", ["month_start"], "prev_revenue", "growth_pct")


def monthly_revenue(sales: DataFrame) -> DataFrame:
    agg = sales.groupBy(F.trunc("transaction_date", "month").alias("month_start")).agg(
        F.sum("amount").alias("revenue"))
    return with_previous(agg, "revenue", ["month_start"], "prev_revenue", "growth_pct")


def pooled_months(sales: DataFrame) -> DataFrame:
    agg = sales.groupBy(F.col("transaction_month").alias("month")).agg(*core())
    return agg.withColumn("month_name", month_name_of(F.col("month")))


def sales_seasonality(sales: DataFrame) -> DataFrame:
    out = with_share(pooled_months(sales), "revenue", "revenue_share")
    return out.select("month", "month_name", "sales_count", "revenue", "avg_basket", "revenue_share")


def seasonal_peaks(sales: DataFrame, k: float = 1.0) -> DataFrame:
    months = pooled_months(sales)
    w = Window.partitionBy()
    m = F.avg("revenue").over(w)
    s = F.stddev_samp("revenue").over(w)
    staged = months.withColumn("__m", m).withColumn("__s", s)
    rev = F.col("revenue").cast("double")
    hi = F.col("__m").cast("double") + F.lit(k) * F.col("__s")
    lo = F.col("__m").cast("double") - F.lit(k) * F.col("__s")
    season = F.when(F.col("__s").isNull(), "normal").when(rev > hi, "peak").when(rev < lo, "trough").otherwise("normal")
    return staged.select(
        "month", "month_name", "revenue", round_double(F.col("__m"), 2).alias("mean_revenue"),
        season.alias("season"),
        round_double(F.try_divide((F.col("revenue") - F.col("__m")) * 100, F.col("__m")), 2).alias("gap_pct"))


def regional_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy("region").agg(*core())


def regional_sales_rank(sales: DataFrame) -> DataFrame:
    out = with_share(regional_sales(sales), "revenue", "revenue_share")
    rank = F.rank().over(Window.orderBy(F.col("revenue").desc_nulls_last())).cast("int")
    return out.withColumn("revenue_rank", rank).select(
        "region", "sales_count", "revenue", "avg_basket", "revenue_share", "revenue_rank")


def top_entities(sales: DataFrame, n: int = 10) -> DataFrame:
    agg = sales.groupBy("region", "entity").agg(*core())
    return agg.orderBy(F.col("revenue").desc(), F.col("region").asc_nulls_last(),
                       F.col("entity").asc_nulls_last()).limit(n).select(
        "region", "entity", "sales_count", "revenue", "avg_basket")


def regional_sales_growth(sales: DataFrame, as_of: dt.date = DEFAULT_AS_OF, years: int = 3) -> DataFrame:
    recent = sales.filter(F.col("transaction_year") >= F.lit(as_of.year - years))
    agg = recent.groupBy("region", F.col("transaction_year").alias("year")).agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("amount").alias("revenue"))
    return with_previous(agg, "revenue", ["year"], "prev_revenue", "growth_pct", partition=["region"])


def payment_method_mix(sales: DataFrame) -> DataFrame:
    agg = sales.groupBy("payment_method").agg(*core())
    agg = with_share(agg, "sales_count", "count_share", counts=True)
    return with_share(agg, "revenue", "revenue_share")


def sales_kpis(sales: DataFrame) -> DataFrame:
    return sales.agg(
        *core(), F.count_distinct("region").alias("distinct_regions"),
        F.count_distinct("entity").alias("distinct_customers"),
        F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"))


def top_bottom_regions(sales: DataFrame, n: int = 5) -> DataFrame:
    agg = sales.groupBy("region").agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("sales_count"))
    top = agg.orderBy(F.col("revenue").desc(), F.col("region").asc_nulls_last()).limit(n)
    bottom = agg.orderBy(F.col("revenue").asc(), F.col("region").asc_nulls_last()).limit(n)
    cols = ["tag", "region", "revenue", "sales_count"]
    return (top.withColumn("tag", F.lit("top")).select(*cols)
            .unionByName(bottom.withColumn("tag", F.lit("bottom")).select(*cols)))


def amount_stats(sales: DataFrame) -> tuple[float | None, float | None]:
    """Mean and sample standard deviation of amount, as driver-side numbers."""
    row = sales.agg(F.avg("amount").cast("double").alias("m"), F.stddev_samp("amount").alias("s")).first()
    return row["m"], row["s"]


def outlier_sales(sales: DataFrame, z: float = 3.0, n: int = 20) -> DataFrame:
    m, s = amount_stats(sales)
    cols = ["transaction_id", "transaction_date", "region", "entity", "amount", "payment_method"]
    if m is None or s is None:
        return sales.limit(0).select(*cols, F.lit(None).cast("double").alias("z_score"))
    amt = F.col("amount").cast("double")
    flagged = sales.filter(amt > F.lit(m) + F.lit(z) * F.lit(s))
    z_score = round_double(F.try_divide(amt - F.lit(m), F.lit(s)), 2) if s != 0 else F.lit(None).cast("double")
    return flagged.orderBy(F.col("amount").desc(), F.col("transaction_id").asc()).limit(n).select(
        *cols, z_score.alias("z_score"))


def monthly_sales_drops(sales: DataFrame, pct: float = -10.0) -> DataFrame:
    out = monthly_revenue(sales).filter(F.col("growth_pct") < F.lit(pct))
    return out.select("month_start", "revenue", "prev_revenue", "growth_pct",
                      F.lit("revenue drop").alias("alert"))


def first_key(value: Column, nulls_last: Column, tie: Column) -> Column:
    """Ordering key for ``min_by``: largest ``value`` first, then NULL ties last, then ``tie``."""
    return F.struct((-value).alias("v"), nulls_last.cast("int").alias("n"), tie.alias("t"))


def sales_summary(sales: DataFrame) -> DataFrame:
    """One row from one pass over two small aggregates (per region and per day)."""
    by_region = sales.groupBy("region").agg(F.sum("amount").alias("r"), F.count(F.lit(1)).alias("c"))
    by_day = sales.groupBy("transaction_date").agg(F.sum("amount").alias("r"))
    both = (by_region.select(F.lit("region").alias("kind"), "region", F.lit(None).cast("date").alias("day"), "r", "c")
            .unionByName(by_day.select(F.lit("day").alias("kind"), F.lit(None).cast("string").alias("region"),
                                       F.col("transaction_date").alias("day"), "r", F.lit(None).cast("bigint").alias("c"))))
    is_region = F.col("kind") == "region"
    return both.agg(
        F.sum(F.when(is_region, F.col("r"))).cast("decimal(22,2)").alias("total_revenue"),
        F.coalesce(F.sum(F.when(is_region, F.col("c"))), F.lit(0).cast("bigint")).alias("sales_count"),
        F.min_by(F.col("region"), F.when(is_region, first_key(F.col("r"), F.col("region").isNull(),
                                                              F.col("region")))).alias("best_region"),
        F.min_by(month_name(F.col("day")), F.when(~is_region, first_key(F.col("r"), F.lit(False),
                                                                        F.col("day")))).alias("best_day_month"))


# -- Large-scale approximations ---------------------------------------------------------

def approx_sales_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    probs = [0.01, 0.25, 0.5, 0.75, 0.99]
    agg = sales.groupBy("region").agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.percentile_approx("amount", F.array(*[F.lit(p) for p in probs]), accuracy).alias("__q"))
    names = ["p01", "p25", "p50", "p75", "p99"]
    return agg.select("region", "sales_count",
                      *[F.col("__q")[i].cast("decimal(12,2)").alias(nm) for i, nm in enumerate(names)])


def approx_distinct_entities(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    agg = sales.groupBy("region", F.col("transaction_year").alias("year")).agg(
        F.count(F.lit(1)).alias("sales_count"),
        F.approx_count_distinct("entity", rsd).alias("__a"),
        F.max(F.col("entity").isNotNull().cast("int")).alias("__any"))
    return agg.select("region", "year", "sales_count",
                      F.greatest(F.col("__a"), F.col("__any").cast("bigint")).alias("approx_customers"))


# -- Sales dashboard datasets -----------------------------------------------------------

def dash_sales_kpis(sales: DataFrame) -> DataFrame:
    return sales.agg(*core(), F.count_distinct("region").alias("distinct_regions"))


PERIODS = ("last_12_months", "last_24_months", "current_year", "all")


def period_filter(period: str, as_of: dt.date) -> Column:
    if period == "last_12_months":
        return since(months_before(as_of, 12))
    if period == "last_24_months":
        return since(months_before(as_of, 24))
    if period == "current_year":
        return F.col("transaction_year") == F.lit(as_of.year)
    if period == "all":
        return F.lit(True)
    raise ValueError(f"unknown period {period!r}; expected one of {PERIODS}")


def dash_monthly_sales(sales: DataFrame, period: str = "last_12_months",
                       as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    return (sales.filter(period_filter(period, as_of))
            .groupBy(F.trunc("transaction_date", "month").alias("month_start")).agg(*core()))


def dash_regional_sales(sales: DataFrame) -> DataFrame:
    agg = sales.groupBy("region").agg(F.sum("amount").alias("revenue"), F.count(F.lit(1)).alias("sales_count"))
    return agg.withColumn("avg_sale", F.col("revenue").cast("double") / F.col("sales_count").cast("double"))


def dash_growth_alert(sales: DataFrame, n: int = 5) -> DataFrame:
    yearly = yearly_revenue(sales).select("year", "revenue", "prev_revenue", "growth_pct")
    w = Window.orderBy(F.col("year").desc()).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    latest_growth = F.first(F.col("growth_pct")).over(w)
    return (yearly.withColumn("alert", F.coalesce(latest_growth < 0, F.lit(False)))
            .orderBy(F.col("year").desc()).limit(n))


def dash_seasonal_extremes(sales: DataFrame) -> DataFrame:
    months = pooled_months(sales)
    hi = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("month").asc())) == 1
    lo = F.row_number().over(Window.orderBy(F.col("revenue").asc(), F.col("month").asc())) == 1
    return months.select("month", "month_name", "revenue", hi.alias("is_highest"), lo.alias("is_lowest"))


def dash_payment_mix(sales: DataFrame) -> DataFrame:
    agg = sales.groupBy("payment_method").agg(F.count(F.lit(1)).alias("sales_count"),
                                               F.sum("amount").alias("revenue"))
    total = F.sum(F.col("revenue")).over(Window.partitionBy()).cast("double")
    return agg.withColumn("revenue_pct", F.try_divide(F.col("revenue").cast("double") * 100, total))



def sales_dashboard_sheets(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """The dashboard's tables as of a date: months of every period on offer, regions and payment methods, in display order.

    One pass reduces the sales to a row per month, region and payment method (a month that a period cuts counts
    as two); every sheet adds up some of those rows.
    """
    starts = {"last_12_months": months_before(as_of, 12), "last_24_months": months_before(as_of, 24)}
    cells = sales.filter((F.col("transaction_date") <= F.lit(as_of)) & (F.col("transaction_year") <= as_of.year)).groupBy(
        "region", "payment_method", F.trunc("transaction_date", "month").alias("month"),
        *[(F.col("transaction_date") >= F.lit(start)).alias(sheet) for sheet, start in starts.items()]).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    month = F.date_format("month", "yyyy-MM")

    def entry(sheet: str, label: Column, by_revenue: bool) -> Column:
        return F.struct(F.lit(sheet).alias("sheet"), label.alias("label"), F.lit(by_revenue).alias("by_revenue"))

    entries = [F.when(F.col(sheet), entry(sheet, month, False)) for sheet in starts]
    entries += [F.when(F.year("month") == as_of.year, entry("current_year", month, False)), entry("all_history", month, False),
                entry("regions", F.col("region"), True), entry("payment_methods", F.col("payment_method"), True)]
    rows = cells.select("n", "amount", F.inline(F.array_compact(F.array(*entries)))).groupBy("sheet", "label", "by_revenue").agg(
        F.sum("n").alias("sales_count"), F.sum("amount").cast("decimal(22,2)").alias("revenue"))
    shown = Window.partitionBy("sheet").orderBy(F.when(F.col("by_revenue"), F.col("revenue")).desc(), F.col("label").asc_nulls_last())
    return rows.select("sheet", F.row_number().over(shown).alias("position"), "label", "sales_count", "revenue",
                       round_quotient(F.col("revenue"), F.col("sales_count")).alias("avg_basket"))

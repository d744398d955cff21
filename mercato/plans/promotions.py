"""Promotion reports: attribution of sales to promotions and the reports built on it.

``attribute_promotions`` is the shared input: one row per (sale, covering promotion),
and one row for a sale no promotion covers. Overlapping promotions therefore repeat a
sale, and the reports below count it once per promotion, as the business defines them.
``attribute_promotions_once`` is the alternative that keeps each sale once.
``promotion_totals`` has the same attribution added up per region and promotion. It stays
small however many promotions overlap, so the reports are made from it.

Reports that go from promotions back to their sales first aggregate the attributed
rows per promotion (a small table) and join that to the promotions, instead of
joining detail rows; where a report weights a promotion by its joined rows, the weight
is ``max(sales, 1)``, which is what the row-level join would give.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import (band, grade, growth_pct, month_name, pct_of, round_double, round_mean,
                                       round_quotient)
from mercato.operators.dedupe import keep_first
from mercato.operators.interval_join import attach_daily, attach_intervals, explode_days
from mercato.operators.windows import with_share
from mercato.plans.attribution import (MONEY, basket, counted, mean_amount, revenue, sales_count, sales_per_day,
                                       totals)

WITH, WITHOUT = "With Promotion", "Without Promotion"

SALE_COLS = ["transaction_id", "transaction_date", "transaction_type", "amount", "payment_method", "entity",
             "region", "account_code", "transaction_year", "transaction_quarter", "transaction_month"]


def _status():
    return F.when(F.col("promotion_id").isNotNull(), F.lit(WITH)).otherwise(F.lit(WITHOUT))


def attribute_promotions(sales: DataFrame, promos: DataFrame, how: str = "left") -> DataFrame:
    """Every (sale, covering promotion) pair; uncovered sales once with NULLs (``how='left'``)."""
    iv = promos.select("region", "start_date", "end_date", "promotion_id", "promotion_type",
                       "discount_percentage")
    joined = attach_intervals(sales.select(*SALE_COLS), iv,
                              interval_cols=["promotion_id", "promotion_type", "discount_percentage"], how=how)
    return joined.select(*SALE_COLS, _status().alias("promotion_status"), "promotion_id", "promotion_type",
                         "discount_percentage")


def promotion_totals(sales: DataFrame, promos: DataFrame) -> DataFrame:
    """The rows of ``attribute_promotions`` added up per region and promotion: ``sales`` and their ``amount``."""
    iv = promos.select("region", "start_date", "end_date", "promotion_id", "discount_percentage")
    joined = attach_intervals(sales_per_day(sales), iv, interval_cols=["promotion_id", "discount_percentage"])
    return totals(joined.withColumn("promotion_status", _status()), "region", "promotion_status", "promotion_id",
                  "discount_percentage")


def first_promotion_per_day(promos: DataFrame) -> DataFrame:
    """For each (region, day) any promotion covers, the one with the earliest start, then smallest id."""
    valid = promos.filter(F.col("region").isNotNull())
    days = explode_days(valid.select("region", "start_date", "end_date", "promotion_id", "promotion_type",
                                     "discount_percentage"))
    days = days.withColumnRenamed("region", "__iv_key")
    first = keep_first(days, ["__iv_key", "__iv_day"],
                       [F.col("start_date").asc(), F.col("promotion_id").asc()])
    return first.select("__iv_key", "__iv_day", "promotion_id", "promotion_type", "discount_percentage")


def attribute_promotions_once(sales: DataFrame, promos: DataFrame) -> DataFrame:
    """Each sale exactly once, with its first covering promotion (earliest start, then id)."""
    joined = attach_daily(sales.select("transaction_id", "transaction_date", "amount", "entity", "region"),
                          first_promotion_per_day(promos))
    return joined.select("transaction_id", "transaction_date", "amount", "entity", "region",
                         _status().alias("promotion_status"), "promotion_id", "promotion_type", "discount_percentage")


def promotion_cover_per_day(promos: DataFrame) -> DataFrame:
    """For each (region, day) any promotion covers: the largest non-null covering discount."""
    valid = promos.filter(F.col("region").isNotNull())
    days = explode_days(valid.select(F.col("region").alias("__iv_key"), "start_date", "end_date",
                                     "discount_percentage"))
    return days.groupBy("__iv_key", "__iv_day").agg(F.max("discount_percentage").alias("max_discount"))


# -- Reports over the promotions alone ---------------------------------------------------

def _disc_pct(c: str = "discount_percentage"):
    return round_mean(F.col(c) * 100, 2)


def promotion_overview(promos: DataFrame) -> DataFrame:
    return promos.agg(
        F.count(F.lit(1)).alias("promotion_count"),
        F.count_distinct("product_category").alias("distinct_categories"),
        F.count_distinct("region").alias("distinct_regions"),
        F.count_distinct("promotion_type").alias("distinct_types"),
        _disc_pct().alias("avg_discount_pct"),
        (F.min("discount_percentage") * 100).cast("double").alias("min_discount_pct"),
        (F.max("discount_percentage") * 100).cast("double").alias("max_discount_pct"),
        round_mean("promotion_duration_days", 0).alias("avg_duration_days"),
        F.min("start_date").alias("first_start"), F.max("end_date").alias("last_end"))


def promotions_by_category(promos: DataFrame) -> DataFrame:
    agg = promos.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("promotion_count"), _disc_pct().alias("avg_discount_pct"),
        round_mean("promotion_duration_days", 0).alias("avg_duration_days"))
    return with_share(agg, "promotion_count", "count_share", counts=True)


def promotions_by_type(promos: DataFrame) -> DataFrame:
    return promos.groupBy("promotion_type").agg(
        F.count(F.lit(1)).alias("promotion_count"), _disc_pct().alias("avg_discount_pct"),
        F.count_distinct("product_category").alias("distinct_categories"))


# -- Reports over attributed sales -------------------------------------------------------

def _core():
    return [sales_count().alias("sales_count"), revenue().alias("revenue"), basket().alias("avg_basket")]


def promotion_comparison(sp: DataFrame) -> DataFrame:
    agg = counted(sp).groupBy("promotion_status").agg(*_core())
    agg = with_share(agg, "sales_count", "count_share", counts=True)
    return with_share(agg, "revenue", "revenue_share")


def _mean(cond):
    """Unrounded mean amount of the sales meeting ``cond``, as double (NULL if none)."""
    return F.try_divide(revenue(cond).cast("double"), sales_count(cond).cast("double"))


def promotion_lift(sp: DataFrame) -> DataFrame:
    is_with = F.col("promotion_status") == WITH
    agg = counted(sp).agg(_mean(is_with).alias("avg_with"), _mean(~is_with).alias("avg_without"))
    return agg.withColumn("lift_pct", growth_pct(F.col("avg_with"), F.col("avg_without")))


def promotion_sales_by_region(sp: DataFrame) -> DataFrame:
    return counted(sp).groupBy("region", "promotion_status").agg(*_core())


# Discount bands: under 10%, 10-15%, 15-20%, and 20% or more (NULL included).
DISCOUNT_BANDS = [(Decimal("0.10"), "0-10%"), (Decimal("0.15"), "10-15%"), (Decimal("0.20"), "15-20%")]
DISCOUNT_BAND_OTHER = "20%+"
# The fixed rating the business attaches to each discount band.
DISCOUNT_BAND_RATINGS = {"0-10%": "excellent", "10-15%": "optimal", "15-20%": "good", "20%+": "marginal"}


def discount_band(c: str = "discount_percentage"):
    return band(F.col(c), DISCOUNT_BANDS, DISCOUNT_BAND_OTHER)


def band_rating(c: str = "discount_band"):
    return F.create_map(*[F.lit(x) for kv in DISCOUNT_BAND_RATINGS.items() for x in kv])[F.col(c)]


def promoted(sp: DataFrame) -> DataFrame:
    return counted(sp).filter(F.col("promotion_status") == WITH)


def discount_band_performance(sp: DataFrame) -> DataFrame:
    return promoted(sp).groupBy(discount_band().alias("discount_band")).agg(
        F.count_distinct("promotion_id").alias("distinct_promotions"), *_core())


def discount_band_rating(sp: DataFrame) -> DataFrame:
    agg = promoted(sp).groupBy(discount_band().alias("discount_band")).agg(
        revenue().alias("revenue"), sales_count().alias("sales_count"))
    return agg.select("discount_band", "revenue", "sales_count",
                      round_double(F.try_divide(F.col("revenue"), F.col("sales_count")), 2).alias("revenue_per_sale"),
                      band_rating().alias("rating"))


def per_promotion(sp: DataFrame) -> DataFrame:
    """Attributed sales aggregated per promotion: sales, revenue and sum for the mean."""
    return promoted(sp).groupBy("promotion_id").agg(*_core())


def _disc_pct_value(c: str = "discount_percentage"):
    return round_double(F.col(c) * 100, 2)


def top_promotions(promos: DataFrame, sp: DataFrame, n: int = 20) -> DataFrame:
    joined = promos.join(per_promotion(sp), "promotion_id", "inner")
    out = joined.select(
        "promotion_id", "product_category", "promotion_type", "region",
        _disc_pct_value().alias("discount_pct"), "start_date", "end_date", "promotion_duration_days",
        "sales_count", "revenue", "avg_basket",
        round_double(F.try_divide(F.col("revenue"), F.col("promotion_duration_days")), 2).alias("revenue_per_day"))
    return out.orderBy(F.col("revenue").desc(), F.col("promotion_id").asc()).limit(n)


def weakest_promotions(promos: DataFrame, sp: DataFrame, n: int = 10) -> DataFrame:
    joined = promos.join(per_promotion(sp), "promotion_id", "left")
    out = joined.select(
        "promotion_id", "product_category", "promotion_type", "region", _disc_pct_value().alias("discount_pct"),
        F.coalesce(F.col("sales_count"), F.lit(0).cast("bigint")).alias("sales_count"),
        F.coalesce(F.col("revenue"), F.lit(0).cast("decimal(22,2)")).alias("revenue"))
    return out.orderBy(F.col("revenue").asc(), F.col("promotion_id").asc()).limit(n)


# Regional sensitivity grades from the unrounded lift of the mean sale.
BASKET_LIFT_GRADES = [(50, "very sensitive"), (30, "sensitive"), (10, "moderate")]


def regional_basket_lift(sp: DataFrame) -> DataFrame:
    is_with = F.col("promotion_status") == WITH
    agg = counted(sp).groupBy("region").agg(
        mean_amount(~is_with).alias("__wo"), mean_amount(is_with).alias("__w"),
        sales_count(~is_with).alias("count_without"), sales_count(is_with).alias("count_with"),
        _mean(~is_with).alias("__wo_d"), _mean(is_with).alias("__w_d"))
    lift = F.try_divide((F.col("__w_d") - F.col("__wo_d")) * 100, F.col("__wo_d"))
    return agg.select(
        "region", round_double(F.col("__wo"), 2).alias("avg_without"), round_double(F.col("__w"), 2).alias("avg_with"),
        "count_without", "count_with", round_double(lift, 2).alias("lift_pct"),
        grade(lift, BASKET_LIFT_GRADES, "low").alias("sensitivity"))


# Duration bands, in days: a week or less, up to two weeks, up to three weeks, longer.
DURATION_BANDS = [(7, "1 week or less"), (14, "1-2 weeks"), (21, "2-3 weeks")]
DURATION_BAND_OTHER = "over 3 weeks"


def _promotions_with_sales(promos: DataFrame, sp: DataFrame) -> DataFrame:
    """Each promotion with its attributed sales count and revenue, and its row weight."""
    agg = promoted(sp).groupBy("promotion_id").agg(sales_count().alias("n"), revenue().alias("rev"))
    joined = promos.join(agg, "promotion_id", "left")
    return joined.withColumn("n", F.coalesce(F.col("n"), F.lit(0).cast("bigint"))) \
        .withColumn("w", F.greatest(F.col("n"), F.lit(1).cast("bigint")))


def promotion_duration_bands(promos: DataFrame, sp: DataFrame) -> DataFrame:
    p = _promotions_with_sales(promos, sp)
    disc = F.col("discount_percentage")
    weighted = round_quotient(F.sum(F.when(disc.isNotNull(), disc * 100 * F.col("w"))),
                              F.sum(F.when(disc.isNotNull(), F.col("w"))).cast("decimal(20,0)"))
    agg = p.groupBy(band(F.col("promotion_duration_days"), DURATION_BANDS, DURATION_BAND_OTHER,
                         strict=False).alias("duration_band")).agg(
        F.count(F.lit(1)).alias("promotion_count"), weighted.alias("avg_discount_pct"),
        F.sum("n").alias("sales_count"), F.sum("rev").cast("decimal(22,2)").alias("revenue"))
    return agg.withColumn("revenue_per_promotion",
                          round_double(F.try_divide(F.col("revenue"), F.col("promotion_count")), 2))


def regional_promotion_revenue(sp: DataFrame) -> DataFrame:
    is_with = F.col("promotion_status") == WITH
    zero = F.lit(0).cast(MONEY)
    agg = sp.groupBy("region").agg(
        F.count_distinct(F.when(is_with, F.col("promotion_id"))).alias("promotions_run"),
        F.coalesce(revenue(is_with), zero).alias("revenue_with"),
        F.coalesce(revenue(~is_with), zero).alias("revenue_without"))
    return agg.select(
        "region", "promotions_run", "revenue_with", "revenue_without",
        pct_of(F.col("revenue_with"), F.col("revenue_with") + F.col("revenue_without")).alias("promoted_pct"),
        growth_pct(F.col("revenue_with"), F.col("revenue_without")).alias("lift_pct"))


def priority_promotion_regions(sp: DataFrame, min_promos: int = 3, n: int = 10) -> DataFrame:
    agg = promoted(sp).groupBy("region").agg(
        F.count_distinct("promotion_id").alias("promotions_run"), revenue().alias("revenue"),
        basket().alias("avg_basket"))
    return (agg.filter(F.col("promotions_run") >= min_promos)
            .orderBy(F.col("revenue").desc(), F.col("region").asc_nulls_last()).limit(n))


def promotion_timing(promos: DataFrame, sp: DataFrame) -> DataFrame:
    p = _promotions_with_sales(promos, sp)
    agg = p.groupBy(F.quarter("start_date").cast("int").alias("start_quarter"),
                    month_name("start_date").alias("start_month")).agg(
        F.sum("w").alias("joined_rows"), F.sum("rev").alias("__rev"), F.sum("n").alias("__n"))
    return agg.select("start_quarter", "start_month", "joined_rows",
                      round_quotient(F.col("__rev"), F.col("__n").cast("decimal(20,0)")).alias("avg_basket"))


def promotion_summary(promos: DataFrame, sp: DataFrame) -> DataFrame:
    """One row; both inputs are reduced to a single row and combined in one aggregate."""
    is_with = F.col("promotion_status") == WITH
    p = promos.select(F.lit(1).alias("__p"), F.col("discount_percentage").alias("__d"),
                      F.lit(None).cast("string").alias("promotion_status"),
                      F.lit(None).cast("bigint").alias("sales"), F.lit(None).cast(MONEY).alias("amount"))
    s = counted(sp).select(F.lit(0).alias("__p"), F.lit(None).cast("decimal(5,2)").alias("__d"), "promotion_status",
                           "sales", "amount")
    both = p.unionByName(s)
    is_p = F.col("__p") == 1
    return both.agg(
        F.count(F.when(is_p, F.lit(1))).alias("total_promotions"),
        round_mean(F.when(is_p, F.col("__d") * 100), 2).alias("avg_discount_pct"),
        sales_count(is_with).alias("promoted_sales"), basket(is_with).alias("basket_with"),
        basket(~is_with).alias("basket_without"))


# -- Promotion dashboard datasets -------------------------------------------------------

def dash_promotion_kpis(promos: DataFrame) -> DataFrame:
    return promos.agg(
        F.count(F.lit(1)).alias("promotion_count"),
        F.count_distinct("product_category").alias("distinct_categories"),
        F.count_distinct("region").alias("distinct_regions"), _disc_pct().alias("avg_discount_pct"),
        round_mean("promotion_duration_days", 0).alias("avg_duration_days"))


def dash_promotion_comparison(sp: DataFrame) -> DataFrame:
    cmp = promotion_comparison(sp)
    w = Window.partitionBy()
    bw = F.max(F.when(F.col("promotion_status") == WITH, F.col("avg_basket"))).over(w)
    bwo = F.max(F.when(F.col("promotion_status") == WITHOUT, F.col("avg_basket"))).over(w)
    lift = F.try_divide((bw.cast("decimal(20,2)") - bwo.cast("decimal(20,2)")) * 100, bwo.cast("decimal(20,2)"))
    return cmp.withColumn("lift_pct", round_double(lift, 2))


def dash_promotion_categories(promos: DataFrame) -> DataFrame:
    return promotions_by_category(promos).drop("count_share")


def dash_discount_bands(pairs: DataFrame) -> DataFrame:
    """Discount bands over covered (sale, promotion) pairs only, with the fixed rating."""
    agg = counted(pairs).groupBy(discount_band().alias("discount_band")).agg(
        F.count_distinct("promotion_id").alias("distinct_promotions"), *_core())
    return agg.withColumn("rating", band_rating())


def dash_top_promotions(promos: DataFrame, pairs: DataFrame, n: int = 10) -> DataFrame:
    joined = promos.join(per_promotion(pairs), "promotion_id", "inner")
    out = joined.select("promotion_id", "product_category", "promotion_type", "region",
                        _disc_pct_value().alias("discount_pct"), "sales_count", "revenue", "avg_basket")
    return out.orderBy(F.col("revenue").desc(), F.col("promotion_id").asc()).limit(n)


# Dashboard sensitivity grades from the promoted share of revenue.
SENSITIVITY_GRADES = [(40, "very sensitive"), (30, "sensitive")]


def dash_regional_sensitivity(sp: DataFrame) -> DataFrame:
    is_with = F.col("promotion_status") == WITH
    zero = F.lit(0).cast(MONEY)
    agg = sp.groupBy("region").agg(
        F.coalesce(revenue(is_with), zero).alias("revenue_with"),
        F.coalesce(revenue(~is_with), zero).alias("revenue_without"))
    total = F.col("revenue_with") + F.col("revenue_without")
    pct = pct_of(F.col("revenue_with"), total)
    return agg.select("region", "revenue_with", "revenue_without", total.cast("decimal(22,2)").alias("total_revenue"),
                      pct.alias("promoted_pct"), grade(pct, SENSITIVITY_GRADES, "average").alias("sensitivity"))

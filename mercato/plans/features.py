"""Feature tables for segmentation and modelling, built from silver sales.

- ``customer_rfm``: recency, frequency and monetary value per customer, with 1..5 scores;
- ``propensity_features``: per customer, history up to a cutoff and whether they bought
  in the following thirty days;
- ``response_features``: one row per sale with calendar and promotion features and the
  customer's earlier purchase history.

A customer is the trimmed ``entity`` text of a sale. One wholesale buyer can hold a large
share of all sales, so nothing here puts all of one customer's sales into one task:
per-customer figures are aggregations (combined on the map side), and the running
history of ``response_features`` is computed per customer and year (a small table)
with a prefix over years, plus running figures within each year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.interval_join import attach_daily, attach_intervals
from mercato.operators.quantiles import column_percentiles
from mercato.plans.promotions import promotion_cover_per_day

DEFAULT_AS_OF = dt.date(2026, 1, 1)


def customer_sales(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Sales up to ``as_of`` with a customer."""
    return sales.filter((F.col("transaction_date") <= F.lit(as_of)) & F.col("entity").isNotNull())


def _latest_region() -> Column:
    return F.max_by(F.col("region"), F.struct(F.col("transaction_date"), F.col("transaction_id")))


def _mean_amount() -> Column:
    return F.sum("amount").cast("double") / F.count(F.lit(1)).cast("double")


RFM_COLS = ["customer_name", "region", "frequency", "monetary", "recency_days", "avg_transaction_value",
            "customer_lifetime_days", "recency_score", "frequency_score", "monetary_score", "rfm_total_score"]


def rfm_metrics(sales: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Unscored recency, frequency and monetary figures per customer (monetary > 0)."""
    s = customer_sales(sales, as_of)
    agg = s.groupBy(F.col("entity").alias("customer_name")).agg(
        _latest_region().alias("region"), F.count(F.lit(1)).alias("frequency"),
        F.sum("amount").alias("__monetary"), _mean_amount().alias("avg_transaction_value"),
        F.max("transaction_date").alias("__last"), F.min("transaction_date").alias("__first"))
    return agg.filter((F.col("__monetary") > 0) & (F.col("frequency") > 0)).select(
        "customer_name", "region", "frequency", F.col("__monetary").cast("double").alias("monetary"),
        F.datediff(F.lit(as_of), F.col("__last")).cast("int").alias("recency_days"),
        "avg_transaction_value",
        F.datediff(F.col("__last"), F.col("__first")).cast("int").alias("customer_lifetime_days"))


# Quintile cut points of the RFM scores.
SCORE_CUTS = [0.2, 0.4, 0.6, 0.8]


def _count_below(value: Column, cuts: list[float | None]) -> Column:
    terms = [F.when(value > F.lit(c), 1).otherwise(0) for c in cuts if c is not None]
    out = F.lit(0)
    for t in terms:
        out = out + t
    return out


def score_rfm(metrics: DataFrame) -> DataFrame:
    """Add 1..5 scores against the customers' quintile cut points (recency reversed)."""
    cuts = column_percentiles(metrics, ["recency_days", "frequency", "monetary"], SCORE_CUTS)
    r = (F.lit(5) - _count_below(F.col("recency_days"), cuts["recency_days"])).cast("int")
    f = (F.lit(1) + _count_below(F.col("frequency"), cuts["frequency"])).cast("int")
    m = (F.lit(1) + _count_below(F.col("monetary"), cuts["monetary"])).cast("int")
    scored = metrics.select("*", r.alias("recency_score"), f.alias("frequency_score"), m.alias("monetary_score"))
    total = (F.col("recency_score") + F.col("frequency_score") + F.col("monetary_score")).cast("int")
    return scored.withColumn("rfm_total_score", total).select(*RFM_COLS)


# -- Purchase propensity -----------------------------------------------------------------

PROPENSITY_COLS = ["customer_name", "region", "total_purchases", "total_spent", "avg_transaction_value",
                   "customer_lifetime_days", "days_since_last_purchase", "active_months", "promotions_received",
                   "avg_discount_received", "campaigns_exposed", "avg_campaign_conversion",
                   "will_purchase_next_30days", "propensity_segment"]


def propensity_segment(days: Column) -> Column:
    return F.when(days <= 90, "high").when(days <= 365, "medium").otherwise("low")


def propensity_features(sales: DataFrame, promos: DataFrame, camps: DataFrame,
                        as_of: dt.date = DEFAULT_AS_OF, horizon: int = 30) -> DataFrame:
    """Per customer: history up to ``as_of - horizon`` days and the next-period label.

    Sales, promotion exposure and campaign exposure are aggregated per customer
    separately and then joined, so the fan-out of overlapping promotions and campaigns
    never multiplies the sales figures.
    """
    cutoff = as_of - dt.timedelta(days=horizon)
    s = customer_sales(sales, as_of)
    past = F.col("transaction_date") <= F.lit(cutoff)
    # Who counts as a customer is decided over all sales up to as_of; the history uses the earlier ones.
    base = s.groupBy(F.col("entity").alias("customer_name")).agg(
        F.max_by("region", F.when(past, F.struct("transaction_date", "transaction_id"))).alias("region"),
        F.count_if(past).alias("total_purchases"), F.sum("amount").alias("__all_spent"),
        F.sum(F.when(past, F.col("amount"))).alias("__spent"),
        F.max(F.when(past, F.col("transaction_date"))).alias("__last"),
        F.min(F.when(past, F.col("transaction_date"))).alias("__first"),
        F.count_distinct(F.when(past, F.trunc("transaction_date", "month"))).alias("active_months"),
        F.max(F.when(past, 0).otherwise(1)).alias("__buy"))
    base = base.filter((F.col("__all_spent") > 0) & (F.col("total_purchases") > 0))
    hist = s.filter(past)
    hsales = hist.select("transaction_id", "transaction_date", "amount", "entity", "region")
    pr = attach_intervals(hsales, promos.select("region", "start_date", "end_date", "promotion_id",
                                                "discount_percentage"),
                          interval_cols=["promotion_id", "discount_percentage"], how="inner")
    pr_agg = pr.groupBy(F.col("entity").alias("customer_name")).agg(
        F.count_distinct("promotion_id").alias("promotions_received"),
        F.avg(F.col("discount_percentage").cast("double")).alias("__disc"))
    cm = attach_intervals(hsales, camps.select("region", "start_date", "end_date", "campaign_id",
                                               "conversion_rate"),
                          interval_cols=["campaign_id", "conversion_rate"], how="inner")
    cm_agg = cm.groupBy(F.col("entity").alias("customer_name")).agg(
        F.count_distinct("campaign_id").alias("campaigns_exposed"),
        F.avg(F.col("conversion_rate").cast("double")).alias("__conv"))
    joined = base.join(pr_agg, "customer_name", "left").join(cm_agg, "customer_name", "left")
    days = F.datediff(F.lit(cutoff), F.col("__last")).cast("int")
    return joined.select(
        "customer_name", "region", "total_purchases", F.col("__spent").cast("double").alias("total_spent"),
        (F.col("__spent").cast("double") / F.col("total_purchases").cast("double")).alias("avg_transaction_value"),
        F.datediff(F.col("__last"), F.col("__first")).cast("int").alias("customer_lifetime_days"),
        days.alias("days_since_last_purchase"), "active_months",
        F.coalesce(F.col("promotions_received"), F.lit(0).cast("bigint")).alias("promotions_received"),
        F.coalesce(F.col("__disc"), F.lit(0.0)).alias("avg_discount_received"),
        F.coalesce(F.col("campaigns_exposed"), F.lit(0).cast("bigint")).alias("campaigns_exposed"),
        F.coalesce(F.col("__conv"), F.lit(0.0)).alias("avg_campaign_conversion"),
        F.col("__buy").cast("int").alias("will_purchase_next_30days"),
        propensity_segment(days).alias("propensity_segment"))


# -- Promotion response ------------------------------------------------------------------

RESPONSE_COLS = ["transaction_id", "amount", "region", "payment_method", "month", "day_of_week", "has_promotion",
                 "discount_percentage", "customer_purchase_history", "customer_avg_spend",
                 "days_since_last_purchase"]


def earlier_history(s: DataFrame) -> DataFrame:
    """For each sale, the customer's strictly earlier sales under (date, id) order:
    their count, the sum of their amounts and the date of the latest one.

    Computed in two levels so that no task holds all of one customer's sales: a prefix
    over the customer's years, then running figures within each year. Most customers
    buy on few days, so totals per day would be about as many rows as the sales.
    """
    s = s.withColumn("__year", F.year("transaction_date"))
    yearly = s.groupBy("entity", "__year").agg(F.count(F.lit(1)).alias("__yn"), F.sum("amount").alias("__ys"),
                                               F.max("transaction_date").alias("__last"))
    wy = Window.partitionBy("entity").orderBy("__year")
    before = wy.rowsBetween(Window.unboundedPreceding, -1)
    yearly = yearly.select(
        "entity", "__year",
        F.coalesce(F.sum("__yn").over(before), F.lit(0).cast("bigint")).alias("__pn"),
        F.coalesce(F.sum("__ys").over(before), F.lit(0).cast("decimal(22,2)")).alias("__ps"),
        F.lag("__last").over(wy).alias("__last_before"))
    wi = Window.partitionBy("entity", "__year").orderBy("transaction_date", "transaction_id")
    same_year = wi.rowsBetween(Window.unboundedPreceding, -1)
    ranked = s.select("*", (F.row_number().over(wi) - 1).alias("__rn"),
                      F.coalesce(F.sum("amount").over(same_year), F.lit(0).cast("decimal(22,2)")).alias("__rs"),
                      F.lag("transaction_date").over(wi).alias("__previous"))
    j = ranked.join(yearly, ["entity", "__year"])
    n = (F.col("__pn") + F.col("__rn")).cast("bigint")
    total = F.col("__ps") + F.col("__rs")
    last = F.coalesce("__previous", "__last_before")
    return j.select(*[c for c in s.columns if c != "__year"], n.alias("customer_purchase_history"),
                    F.try_divide(total.cast("double"), n.cast("double")).alias("customer_avg_spend"),
                    F.datediff(F.col("transaction_date"), last).cast("int").alias("days_since_last_purchase"))


def response_features(sales: DataFrame, promos: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """One row per sale with an earlier sale of the same customer."""
    s = customer_sales(sales, as_of).filter(F.col("amount") > 0).select(
        "transaction_id", "transaction_date", "amount", "entity", "region", "payment_method")
    hist = earlier_history(s).filter(F.col("customer_purchase_history") > 0)
    covered = attach_daily(hist, promotion_cover_per_day(promos).withColumn("__covered", F.lit(1)))
    return covered.select(
        "transaction_id", F.col("amount").cast("double").alias("amount"), "region", "payment_method",
        F.month("transaction_date").cast("int").alias("month"),
        F.dayofweek("transaction_date").cast("int").alias("day_of_week"),
        F.coalesce(F.col("__covered"), F.lit(0)).cast("int").alias("has_promotion"),
        F.coalesce(F.col("max_discount").cast("double"), F.lit(0.0)).alias("discount_percentage"),
        "customer_purchase_history", "customer_avg_spend", "days_since_last_purchase")

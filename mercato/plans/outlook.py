"""Planning reports: next year's sales per region, days with campaigns, and promising products."""

from __future__ import annotations

import datetime as dt
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import round_quotient

# Years of history that the share of each month is taken from, and how much of last year's growth is carried on.
SEASON_YEARS, GROWTH_POWERS = (1, 2, 3), (0.0, 0.5, 1.0)
# A region's growth is kept within these limits, as single years of small regions swing widely.
GROWTH_LIMITS = (0.5, 2.0)


def _months_after(start: dt.date, c: str) -> Column:
    """Whole months from ``start`` to the first day of a month, ``c``."""
    return (F.year(c) - start.year) * 12 + F.month(c) - start.month


def seasonal_forecast(monthly: DataFrame, start: dt.date, models: list[tuple[int, float]]) -> DataFrame:
    """Twelve monthly forecasts per region and model, from revenue per (``region``, ``month_start``) before ``start``.

    A model ``(years, power)`` gives each month its share of the last ``years`` years, of last year's revenue
    times its growth on the year before raised to ``power``. Model ``(1, 0)`` repeats last year.
    """
    back = -_months_after(start, "month_start")
    past = monthly.filter(F.col("month_start") < F.lit(start)).select(
        "region", F.ceil(back / 12).alias("year"), F.pmod(-back, F.lit(12)).alias("month"), F.col("revenue").cast("double").alias("revenue"))
    years = range(1, max(2, *(y for y, _ in models)) + 1)
    by_month = past.groupBy("region", "month").agg(*[
        F.coalesce(F.sum(F.when(F.col("year") == y, F.col("revenue"))), F.lit(0.0)).alias(f"y{y}") for y in years])
    grid = past.select("region").distinct().select("region", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("month"))
    region = Window.partitionBy("region")  # twelve rows
    table = grid.join(by_month, ["region", "month"], "left").fillna(0.0).select(
        "*", *[F.sum(f"y{y}").over(region).alias(f"t{y}") for y in years])
    growth = F.when((F.col("t1") > 0) & (F.col("t2") > 0), F.least(F.lit(GROWTH_LIMITS[1]), F.greatest(
        F.lit(GROWTH_LIMITS[0]), F.col("t1") / F.nullif("t2", F.lit(0.0))))).otherwise(1.0)

    def predicted(model: tuple[int, float]) -> Column:
        own, total = (sum(F.col(f"{c}{y}") for y in range(1, model[0] + 1)) for c in "yt")
        return F.coalesce(F.col("t1") * F.pow(growth, F.lit(model[1])) * F.try_divide(own, total), F.lit(0.0))

    each = F.array(*[F.struct(F.lit(i).alias("model"), predicted(m).alias("predicted")) for i, m in enumerate(models)])
    month_start = F.add_months(F.lit(start), F.col("month")).alias("month_start")
    return table.select("region", month_start, F.inline(each))


def regional_sales_forecast(sales: DataFrame, cutoff: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Revenue of each region in the twelve months from ``cutoff``, forecast from earlier sales only, next to the real one.

    Every combination of ``SEASON_YEARS`` and ``GROWTH_POWERS`` first forecasts the year before
    ``cutoff``, and the one that was closest there makes the forecast.
    """
    monthly = sales.filter(F.col("region").isNotNull()).groupBy("region", F.trunc("transaction_date", "month").alias("month_start")).agg(
        F.sum("amount").cast("decimal(22,2)").alias("revenue")).persist()
    models = list(product(SEASON_YEARS, GROWTH_POWERS))
    tried = seasonal_forecast(monthly, cutoff.replace(year=cutoff.year - 1), models)
    known = monthly.filter(F.col("month_start") < F.lit(cutoff))
    errors = tried.join(known, ["region", "month_start"], "left").groupBy("model").agg(
        F.round(F.sum(F.abs(F.col("predicted") - F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)))), 2).alias("error"))
    best = errors.orderBy("error", "model").first()
    forecast = seasonal_forecast(monthly, cutoff, [models[best["model"]] if best else models[0]])
    return forecast.join(monthly, ["region", "month_start"], "left").select(
        "region", "month_start", F.coalesce("revenue", F.lit(0)).cast("decimal(22,2)").alias("actual_revenue"),
        F.col("predicted").alias("predicted_revenue"))


def campaign_time_coverage(camps: DataFrame) -> DataFrame:
    """Per region and year: days with at least one campaign running, their share, and the longest run of days without."""
    known = camps.filter(F.col("region").isNotNull()).select("region", "start_date", "end_date")
    span = known.agg(F.year(F.min("start_date")), F.year(F.max("end_date"))).first()
    years = F.explode(F.sequence(F.lit(span[0]), F.lit(span[1])) if span[0] is not None else F.array().cast("array<int>"))
    first, last = F.make_date("year", F.lit(1), F.lit(1)), F.make_date("year", F.lit(12), F.lit(31))

    # Each campaign is cut at New Year. For each first day only the longest part matters, so a year has at most 366 rows.
    parts = known.withColumn("year", F.explode(F.sequence(F.year("start_date"), F.year("end_date")))).groupBy(
        "region", "year", F.greatest("start_date", first).alias("start")).agg(F.max(F.least("end_date", last)).alias("end"))
    before = Window.partitionBy("region", "year").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered_to = F.coalesce(F.max("end").over(before), F.date_sub(first, 1))
    runs = parts.withColumn("covered_to", covered_to).groupBy("region", "year").agg(
        F.sum(F.greatest(F.lit(0), F.datediff("end", F.greatest("covered_to", F.date_sub("start", 1))))).cast("int").alias("covered"),
        F.greatest(F.max(F.datediff("start", "covered_to") - 1), F.datediff(F.max(last), F.max("end"))).alias("gap"))
    days = F.datediff(last, first) + 1
    grid = known.select("region").distinct().withColumn("year", years)
    return grid.join(runs, ["region", "year"], "left").select(
        "region", "year", F.coalesce("covered", F.lit(0)).alias("covered_days"), days.alias("days_in_year")).select(
        "*", round_quotient(F.col("covered_days") * 100, F.col("days_in_year")).alias("coverage_pct")).join(
        runs.select("region", "year", "gap"), ["region", "year"], "left").select(
        "region", "year", "covered_days", "days_in_year", "coverage_pct",
        F.greatest(F.lit(0), F.coalesce("gap", "days_in_year")).alias("longest_gap_days"))


def product_potential_report(reviews: DataFrame, inventory: DataFrame) -> DataFrame:
    """All products ranked by positive reviews, next to the stock held of them.

    Both sides are reduced to one row per product before they meet. The rank of a product follows from the
    number of products per count of positive reviews, so no task sees all products.
    """
    liked = reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("sentiment") == "Positive").alias("positive_reviews"),
        round_quotient(F.sum("rating"), F.count("rating")).alias("avg_rating"))
    held = inventory.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("warehouses"), F.sum("current_stock").alias("total_stock"),
        F.count_if("is_low_stock").alias("low_stock_warehouses"))
    counts = ["reviews", "positive_reviews", "warehouses", "total_stock", "low_stock_warehouses"]
    both = liked.join(held, "product_id", "full").fillna(0, counts)
    per_count = both.groupBy("positive_reviews").agg(F.count(F.lit(1)).alias("products"))
    more = Window.orderBy(F.desc("positive_reviews")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_count.select("positive_reviews", (F.coalesce(F.sum("products").over(more), F.lit(0)) + 1).alias("potential_rank"))
    return both.join(ranks, "positive_reviews").select(
        "product_id", "reviews", "positive_reviews", "avg_rating", "warehouses", "total_stock", "low_stock_warehouses", "potential_rank")

"""Why sales moved: customers won and lost, promotions by category, and the age groups that buy."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import band, round_quotient
from mercato.operators.interval_join import explode_days

MONEY = "decimal(22,2)"

# Age audiences of the campaigns, by the first age above each, and that of everyone older.
AGE_AUDIENCES = [(18, "minors"), (36, "young adults"), (51, "professionals")]
OLDEST_AUDIENCE = "seniors"


def sales_change_drivers(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Each region's revenue per finished year, and what its change on the year before is made of.

    A customer is an entity within a region. Sales are first reduced to one row per customer and year. Such a
    row adds to its own year as new, regained or retained revenue, and takes from the next year what was lost
    or is compared with the retained revenue there. Sales without an entity are compared as a whole.
    """
    yearly = sales.filter(F.col("transaction_year") < as_of.year).groupBy(
        "region", "entity", F.col("transaction_year").alias("year")).agg(F.sum("amount").alias("spent"))
    years = Window.partitionBy("region", "entity").orderBy("year")
    known = yearly.select("*", F.lag("year").over(years).alias("last_year"), F.lead("year").over(years).alias("next_year"))
    gained = (F.when(F.col("entity").isNull(), "unidentified").when(F.col("last_year").isNull(), "new")
              .when(F.col("last_year") < F.col("year") - 1, "regained").otherwise("retained"))
    left = (F.when(F.col("entity").isNull(), "unidentified").when(F.col("next_year") == F.col("year") + 1, "retained").otherwise("lost"))
    zero = F.lit(0).cast(MONEY)
    effects = known.select("region", F.inline(F.array(
        F.struct(F.col("year"), gained.alias("kind"), F.lit(True).alias("own"), F.col("spent").alias("now"), zero.alias("before")),
        F.struct((F.col("year") + 1).alias("year"), left.alias("kind"), F.lit(False).alias("own"), zero.alias("now"),
                 F.col("spent").alias("before")))))
    change = F.col("now") - F.col("before")

    def amount(kind: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, change)), F.lit(0)).cast(MONEY)

    def customers(kind: str):
        # A retained customer has an effect from both years; the one from the year itself is counted.
        return F.count_if((F.col("kind") == kind) & (F.col("own") == F.lit(kind != "lost"))).alias(f"{kind}_customers")

    return effects.filter(F.col("year") < as_of.year).groupBy("region", "year").agg(
        F.sum("now").cast(MONEY).alias("revenue"), F.sum("before").cast(MONEY).alias("previous_revenue"),
        amount("new").alias("new_revenue"), amount("regained").alias("regained_revenue"), amount("lost").alias("lost_revenue"),
        amount("retained").alias("retained_change"), amount("unidentified").alias("unidentified_change"),
        *[customers(kind) for kind in ("new", "regained", "lost", "retained")])


def promotion_category_lift(sales: DataFrame, promos: DataFrame) -> DataFrame:
    """Sales on the promoted days of each product category, against days without any promotion in that region and month.

    The baseline of a region and month is what its sales make without those on promoted days, over the days
    that are left; so days without sales count, and no calendar of all regions is needed. Sales meet the
    promotions as one row per region and day.
    """
    first, last = sales.agg(F.min("transaction_date"), F.max("transaction_date")).first()
    month = F.trunc("day", "month").alias("month")
    in_span = promos.filter(F.col("region").isNotNull() & (F.col("start_date") <= F.lit(last)) & (F.col("end_date") >= F.lit(first)))
    running = explode_days(in_span.select(
        "product_category", "region", F.greatest("start_date", F.lit(first)).alias("start_date"),
        F.least("end_date", F.lit(last)).alias("end_date")), day="day").select("product_category", "region", "day").distinct()
    promoted = running.select("region", "day").distinct()
    daily = sales.filter(F.col("region").isNotNull()).groupBy("region", F.col("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))

    days_in_span = F.datediff(F.least(F.last_day("month"), F.lit(last)), F.greatest("month", F.lit(first))) + 1
    free = promoted.groupBy("region", month).agg(F.count(F.lit(1)).alias("promoted")).select(
        "region", "month", (days_in_span - F.col("promoted")).alias("free_days"))
    free_sales = daily.join(promoted, ["region", "day"], "left_anti").groupBy("region", month).agg(
        F.sum("n").alias("free_n"), F.sum("amount").alias("free_amount"))
    baseline = free.join(free_sales, ["region", "month"], "left")

    by_month = running.join(daily, ["region", "day"], "left").filter(F.col("product_category").isNotNull()).groupBy(
        "product_category", "region", month).agg(
        F.count(F.lit(1)).alias("days"), F.sum("n").alias("n"), F.sum("amount").alias("amount"))
    matched = F.col("free_days") > 0

    def total(value):
        return F.coalesce(F.sum(F.when(matched, value)), F.lit(0))

    def expected(free_total: str):
        return total(F.col("days") * F.col(free_total).cast("double") / F.nullif("free_days", F.lit(0))).cast("double")

    def lift(actual: str, baseline: str):
        return F.try_divide((F.col(actual).cast("double") - F.col(baseline)) * 100, F.col(baseline))

    return by_month.join(baseline, ["region", "month"]).groupBy("product_category").agg(
        total(F.col("days")).alias("promoted_days"), F.coalesce(F.sum(F.when(~matched, F.col("days"))), F.lit(0)).alias("unmatched_days"),
        total(F.col("n")).alias("sales_count"), total(F.col("amount")).cast(MONEY).alias("revenue"),
        expected("free_n").alias("expected_sales"), expected("free_amount").alias("expected_revenue")).select(
        "*", lift("sales_count", "expected_sales").alias("sales_lift_pct"), lift("revenue", "expected_revenue").alias("revenue_lift_pct"))


def sales_by_age_audience(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales per age audience, by the customer record that a sale's entity names.

    Where several customers share the name, the only one in the sale's region is meant. Sales are reduced to
    one row per entity, region and year, and customers to one per name and one per name and region, before
    they meet, so neither a large buyer nor a common name makes a large group.
    """
    spent = sales.groupBy("entity", "region", F.col("transaction_year").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))

    def records(*keys: str, prefix: str) -> DataFrame:
        # The smallest id and birth date are those of the customer where there is one only.
        return customers.dropna(subset=list(keys)).groupBy(*[F.col(k).alias(v) for k, v in zip(keys, ("entity", "region"))]).agg(
            F.count(F.lit(1)).alias(f"{prefix}_records"),
            F.struct(F.min("customer_id").alias("id"), F.min("date_of_birth").alias("born")).alias(f"{prefix}_customer"))

    found = spent.join(records("name", prefix="name"), "entity", "left").join(
        records("name", "region", prefix="local"), ["entity", "region"], "left")
    buyer = F.when(F.col("name_records") == 1, F.col("name_customer")).when(F.col("local_records") == 1, F.col("local_customer"))
    born = F.year(F.col("buyer.born"))
    audience = (F.when(F.col("name_records").isNull(), "no record").when(F.col("buyer").isNull(), "ambiguous")
                .when(born.isNull(), "unknown age").otherwise(band(F.col("year") - born, AGE_AUDIENCES, OLDEST_AUDIENCE)))
    return found.withColumn("buyer", buyer).groupBy(audience.alias("audience")).agg(
        F.count_distinct("buyer.id").alias("customers"), F.sum("n").alias("sales_count"), F.sum("amount").cast(MONEY).alias("revenue")).select(
        "*", round_quotient(F.col("revenue"), F.col("sales_count")).alias("avg_basket"))

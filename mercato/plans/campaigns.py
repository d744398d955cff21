"""Campaign reports, campaign attribution of sales, and the marketing dashboard datasets.

Campaigns are reference data (hundreds to a few thousand rows), so most reports here
are small aggregations. The one large input is ``attribute_campaigns``: every sale with
each campaign running in its region on its date, built with the same binned interval
join as promotion attribution. Reports start from ``campaign_totals``, the same attribution
added up per campaign, which stays small however many campaigns overlap.

Overall statistics that a report compares each row with (the mean conversion rate,
the mean positive cost per acquisition) are single aggregates; they are computed once
and applied as literals, not joined back to every row.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import band, grade, grade_mean, mean_dec, pct_of, round_double, round_mean, round_quotient
from mercato.operators.interval_join import attach_intervals
from mercato.operators.windows import with_previous, with_share
from mercato.plans.attribution import basket, counted, revenue, sales_count, sales_per_day, totals

DEFAULT_AS_OF = dt.date(2026, 1, 1)
DURING, OUTSIDE = "During Campaign", "Outside Campaign"


def conv_pct() -> Column:
    """Unweighted mean conversion rate in percent, rounded half-up to 2 places."""
    return round_mean(F.col("conversion_rate") * 100, 2).alias("avg_conversion_pct")


def avg_cpa() -> Column:
    return round_mean("cost_per_acquisition", 2).alias("avg_cpa")


def spend() -> list[Column]:
    return [F.count(F.lit(1)).alias("campaign_count"), F.sum("budget").alias("total_budget"),
            F.sum("reach").alias("total_reach")]


def conversions_sum() -> Column:
    """Unrounded sum of reach * conversion rate over campaigns with both."""
    return F.sum(F.col("reach") * F.col("conversion_rate")).alias("__conv")


def with_conversions(agg: DataFrame) -> DataFrame:
    return agg.withColumn("conversions", round_double(F.col("__conv"), 0)).withColumn(
        "blended_cpa", round_double(F.try_divide(F.col("total_budget"), F.when(F.col("__conv") != 0, F.col("__conv"))), 2))


def campaign_overview(camps: DataFrame) -> DataFrame:
    return camps.agg(
        *spend(), F.count_distinct("product_category").alias("distinct_categories"),
        F.count_distinct("campaign_type").alias("distinct_types"),
        F.count_distinct("target_audience").alias("distinct_audiences"),
        F.count_distinct("region").alias("distinct_regions"), conv_pct(), avg_cpa(),
        F.min("start_date").alias("first_start"), F.max("end_date").alias("last_end"))


def campaign_type_mix(camps: DataFrame) -> DataFrame:
    agg = camps.groupBy("campaign_type").agg(*spend(), conv_pct(), avg_cpa())
    agg = with_share(agg, "campaign_count", "count_share", counts=True)
    return with_share(agg, "total_budget", "budget_share")


def campaign_category_mix(camps: DataFrame) -> DataFrame:
    agg = camps.groupBy("product_category").agg(*spend(), conv_pct())
    return with_share(agg, "total_budget", "budget_share")


# Grades of a campaign type by its unrounded mean conversion rate.
TYPE_GRADES = [(Decimal("0.08"), "excellent"), (Decimal("0.06"), "very good"), (Decimal("0.05"), "good")]
TYPE_GRADE_OTHER = "needs work"


def campaign_type_efficiency(camps: DataFrame) -> DataFrame:
    agg = camps.groupBy("campaign_type").agg(*spend(), conv_pct(), avg_cpa(), conversions_sum(),
                                             grade_mean("conversion_rate", TYPE_GRADES, TYPE_GRADE_OTHER).alias("grade"))
    out = with_conversions(agg)
    return out.select("campaign_type", "campaign_count", "total_budget", "total_reach", "avg_conversion_pct",
                      "avg_cpa", "conversions", "blended_cpa", "grade")


def _rate_pct(c: str = "conversion_rate") -> Column:
    return round_double(F.col(c) * 100, 2)


def converting(camps: DataFrame) -> DataFrame:
    return camps.filter((F.col("reach") > 0) & (F.col("conversion_rate") > 0))


def top_campaigns(camps: DataFrame, n: int = 15) -> DataFrame:
    out = converting(camps).orderBy(F.col("conversion_rate").desc(), F.col("cost_per_acquisition").asc_nulls_last(),
                                    F.col("campaign_id").asc()).limit(n)
    return out.select("campaign_id", "campaign_name", "campaign_type", "product_category", "target_audience",
                      "region", "budget", "reach", _rate_pct().alias("conversion_pct"),
                      round_double(F.col("reach") * F.col("conversion_rate"), 0).alias("est_conversions"),
                      round_double(F.col("cost_per_acquisition"), 2).alias("cpa"))


def costliest_campaigns(camps: DataFrame, min_budget: float = 300000, n: int = 10) -> DataFrame:
    out = (camps.filter(F.col("cost_per_acquisition").isNotNull() & (F.col("budget") > F.lit(min_budget)))
           .orderBy(F.col("cost_per_acquisition").desc(), F.col("campaign_id").asc()).limit(n))
    return out.select("campaign_id", "campaign_name", "campaign_type", "product_category", "budget",
                      _rate_pct().alias("conversion_pct"), round_double(F.col("cost_per_acquisition"), 2).alias("cpa"),
                      F.lit("to optimise").alias("status"))


# Audience grades by unrounded mean conversion rate.
AUDIENCE_GRADES = [(Decimal("0.08"), "premium"), (Decimal("0.06"), "good")]


def audience_performance(camps: DataFrame) -> DataFrame:
    agg = camps.groupBy("target_audience").agg(*spend(), conv_pct(), avg_cpa(), conversions_sum(),
                                               grade_mean("conversion_rate", AUDIENCE_GRADES, "standard").alias("grade"))
    out = with_conversions(agg)
    return out.select("target_audience", "campaign_count", "total_budget", "total_reach", "avg_conversion_pct",
                      "avg_cpa", "conversions", "blended_cpa", "grade")


def audience_category_performance(camps: DataFrame, min_count: int = 2) -> DataFrame:
    agg = camps.groupBy("target_audience", "product_category").agg(
        F.count(F.lit(1)).alias("campaign_count"), F.sum("budget").alias("total_budget"), conv_pct())
    return agg.filter(F.col("campaign_count") >= min_count)


def yearly_campaign_investment(camps: DataFrame) -> DataFrame:
    agg = camps.groupBy(F.year("start_date").cast("int").alias("year")).agg(*spend(), conv_pct())
    agg = agg.withColumn("budget_per_campaign",
                         round_double(F.try_divide(F.col("total_budget"), F.col("campaign_count")), 2))
    return with_previous(agg, "total_budget", ["year"], "prev_budget", "growth_pct")


def quarterly_campaigns(camps: DataFrame, as_of: dt.date = DEFAULT_AS_OF, years: int = 3) -> DataFrame:
    recent = camps.filter(F.year("start_date") >= F.lit(as_of.year - years))
    return recent.groupBy(F.year("start_date").cast("int").alias("year"),
                          F.quarter("start_date").cast("int").alias("quarter")).agg(*spend(), conv_pct())


def regional_campaign_rank(camps: DataFrame) -> DataFrame:
    agg = with_conversions(camps.groupBy("region").agg(*spend(), conv_pct(), conversions_sum()))
    rank = F.rank().over(Window.orderBy(F.col("__conv").desc_nulls_last())).cast("int")
    return agg.withColumn("conversion_rank", rank).select(
        "region", "campaign_count", "total_budget", "total_reach", "avg_conversion_pct", "conversions",
        "blended_cpa", "conversion_rank")


def regional_campaign_types(camps: DataFrame) -> DataFrame:
    return camps.groupBy("region", "campaign_type").agg(
        F.count(F.lit(1)).alias("campaign_count"), F.sum("budget").alias("total_budget"), conv_pct())


# Budget size bands; a NULL budget falls in the last band.
BUDGET_BANDS = [(200000, "small"), (400000, "medium")]


def budget_band_performance(camps: DataFrame) -> DataFrame:
    return camps.groupBy(band(F.col("budget"), BUDGET_BANDS, "large").alias("budget_band")).agg(
        F.count(F.lit(1)).alias("campaign_count"), round_mean("budget", 2).alias("avg_budget"),
        round_mean("reach", 0).alias("avg_reach"), conv_pct(), avg_cpa())


# ROI classes by rounded ROI percent; NULL falls in the last class.
ROI_CLASSES = [(50, "excellent"), (0, "positive"), (-25, "marginal")]


def campaign_roi(camps: DataFrame, conversion_value: float = 100, n: int = 25) -> DataFrame:
    c = converting(camps)
    est = F.col("reach") * F.col("conversion_rate") * F.lit(Decimal(str(conversion_value)))
    roi = round_quotient((est - F.col("budget")) * 100, F.col("budget"))
    out = c.select("campaign_id", "campaign_name", "campaign_type", "product_category", "budget",
                   est.cast("double").alias("est_revenue"), roi.alias("roi_pct"))
    out = out.withColumn("roi_class", grade(F.col("roi_pct"), ROI_CLASSES, "negative"))
    return out.orderBy(F.col("roi_pct").desc_nulls_first(), F.col("campaign_id").asc()).limit(n)


def attribute_campaigns(sales: DataFrame, camps: DataFrame) -> DataFrame:
    """Every (sale, campaign running in its region on its date); other sales once with NULLs."""
    iv = camps.select("region", "start_date", "end_date", "campaign_id", "campaign_name", "campaign_type",
                      F.col("product_category").alias("campaign_category"),
                      F.col("budget").alias("campaign_budget"), "conversion_rate")
    cols = ["campaign_id", "campaign_name", "campaign_type", "campaign_category", "campaign_budget",
            "conversion_rate"]
    joined = attach_intervals(sales.select("transaction_id", "transaction_date", "amount", "entity", "region"),
                              iv, interval_cols=cols)
    return joined.select("transaction_id", "transaction_date", "amount", "entity", "region",
                         _status().alias("campaign_status"), *cols)


def _status() -> Column:
    return F.when(F.col("campaign_id").isNotNull(), F.lit(DURING)).otherwise(F.lit(OUTSIDE))


def campaign_totals(sales: DataFrame, camps: DataFrame) -> DataFrame:
    """The rows of ``attribute_campaigns`` added up per campaign: ``sales`` and their ``amount``."""
    cols = ["campaign_id", "campaign_type", "campaign_budget"]
    iv = camps.select("region", "start_date", "end_date", "campaign_id", "campaign_type", F.col("budget").alias("campaign_budget"))
    joined = attach_intervals(sales_per_day(sales), iv, interval_cols=cols)
    return totals(joined.withColumn("campaign_status", _status()), "campaign_status", *cols)


def campaign_sales_comparison(sc: DataFrame) -> DataFrame:
    agg = counted(sc).groupBy("campaign_status").agg(sales_count().alias("sales_count"), revenue().alias("revenue"),
                                                     basket().alias("avg_basket"))
    agg = with_share(agg, "sales_count", "count_share", counts=True)
    return with_share(agg, "revenue", "revenue_share")


def campaign_type_sales(sc: DataFrame) -> DataFrame:
    budget = F.col("campaign_budget")
    budgets = F.sum(budget * F.col("sales").cast("decimal(20,0)")).cast("decimal(30,2)")  # a budget counts once per sale
    return counted(sc).filter(F.col("campaign_id").isNotNull()).groupBy("campaign_type").agg(
        F.count_distinct("campaign_id").alias("distinct_campaigns"), sales_count().alias("sales_count"),
        revenue().alias("revenue"), basket().alias("avg_basket"),
        round_quotient(budgets, sales_count(budget.isNotNull()).cast("decimal(20,0)")).alias("avg_campaign_budget"))


def overall_sums(camps: DataFrame) -> dict[str, Decimal]:
    """Sum and count of the conversion rates, and of the positive costs per acquisition.

    Thresholds on a mean are tested as products with these, so no rounded mean decides.
    """
    cpa = F.when(F.col("cost_per_acquisition") > 0, F.col("cost_per_acquisition"))
    row = camps.agg(F.sum("conversion_rate").alias("rate_sum"), F.count("conversion_rate").alias("rate_n"),
                    F.sum(cpa).alias("cpa_sum"), F.count(cpa).alias("cpa_n")).first()
    return {k: Decimal(v or 0) for k, v in row.asDict().items()}


def _exact(v: Column | Decimal, typ: str) -> Column:
    return (F.lit(v) if isinstance(v, Decimal) else v).cast(typ)


def campaigns_to_replicate(camps: DataFrame, factor: float = 1.5, n: int = 10) -> DataFrame:
    t = overall_sums(camps)
    fast = (_exact(F.col("conversion_rate"), "decimal(5,4)") * _exact(t["rate_n"], "decimal(14,0)")
            > _exact(t["rate_sum"] * Decimal(str(factor)), "decimal(30,8)"))
    cheap = (_exact(F.col("cost_per_acquisition"), "decimal(24,8)") * _exact(t["cpa_n"], "decimal(13,0)")
             < _exact(t["cpa_sum"], "decimal(38,8)"))
    out = camps.filter(fast & cheap).orderBy(F.col("conversion_rate").desc(), F.col("campaign_id").asc()).limit(n)
    return out.select("campaign_id", "campaign_name", "campaign_type", "product_category", "target_audience",
                      "budget", _rate_pct().alias("conversion_pct"),
                      round_double(F.col("cost_per_acquisition"), 2).alias("cpa"))


def _recommend(total: dict[str, Decimal], up: float, down: float, labels: tuple[str, str, str]) -> Column:
    """The label of a group whose mean rate lies above ``up`` or below ``down`` times the overall mean."""
    raise_label, cut_label, hold_label = labels
    own = _exact(F.sum("conversion_rate"), "decimal(18,4)") * _exact(total["rate_n"], "decimal(14,0)")
    rows = _exact(F.count("conversion_rate"), "decimal(14,0)")

    def bound(times: float) -> Column:
        return _exact(total["rate_sum"] * Decimal(str(times)), "decimal(22,8)") * rows

    return F.when(own > bound(up), raise_label).when(own < bound(down), cut_label).otherwise(hold_label)


def budget_recommendation(camps: DataFrame, up: float = 1.2, down: float = 0.8,
                          labels: tuple[str, str, str] = ("raise 20%", "cut 20%", "hold")) -> DataFrame:
    advice = _recommend(overall_sums(camps), up, down, labels).alias("recommendation")
    agg = camps.groupBy("campaign_type").agg(F.sum("budget").alias("total_budget"), conv_pct(), avg_cpa(), advice)
    agg = with_share(agg, "total_budget", "budget_share")
    return agg.select("campaign_type", "total_budget", "budget_share", "avg_conversion_pct", "avg_cpa",
                      "recommendation")


# Audience priority tiers by unrounded mean conversion rate.
AUDIENCE_PRIORITY = [(Decimal("0.08"), "top"), (Decimal("0.06"), "high")]


def audience_priority(camps: DataFrame) -> DataFrame:
    agg = camps.groupBy("target_audience").agg(F.count(F.lit(1)).alias("campaign_count"), conv_pct(), avg_cpa(),
                                               grade_mean("conversion_rate", AUDIENCE_PRIORITY, "standard").alias("priority"))
    return agg.select("target_audience", "campaign_count", "avg_conversion_pct", "avg_cpa", "priority")


def campaign_summary(camps: DataFrame) -> DataFrame:
    """One row, from one aggregate over the campaigns and their per-type and per-audience means."""
    by_type = camps.filter(F.col("campaign_type").isNotNull()).groupBy("campaign_type").agg(
        mean_dec("conversion_rate").alias("m"))
    by_aud = camps.filter(F.col("target_audience").isNotNull()).groupBy("target_audience").agg(
        mean_dec("conversion_rate").alias("m"))
    base = camps.select(F.lit("c").alias("kind"), F.lit(None).cast("string").alias("name"),
                        F.lit(None).cast("decimal(38,18)").alias("m"), "budget", "conversion_rate",
                        "cost_per_acquisition")
    nulls = [F.lit(None).cast("decimal(12,2)").alias("budget"), F.lit(None).cast("decimal(5,4)").alias("conversion_rate"),
             F.lit(None).cast("decimal(24,8)").alias("cost_per_acquisition")]
    t = by_type.select(F.lit("t").alias("kind"), F.col("campaign_type").alias("name"),
                       F.col("m").cast("decimal(38,18)").alias("m"), *nulls)
    a = by_aud.select(F.lit("a").alias("kind"), F.col("target_audience").alias("name"),
                      F.col("m").cast("decimal(38,18)").alias("m"), *nulls)
    both = base.unionByName(t).unionByName(a)
    is_c = F.col("kind") == "c"
    key = F.struct((-F.col("m")).alias("v"), F.col("name").alias("t"))
    cpa = F.col("cost_per_acquisition")
    return both.agg(
        F.count(F.when(is_c, F.lit(1))).alias("campaign_count"),
        F.sum(F.when(is_c, F.col("budget"))).alias("total_budget"),
        F.min_by(F.col("name"), F.when((F.col("kind") == "t") & F.col("m").isNotNull(), key)).alias("best_type"),
        F.min_by(F.col("name"), F.when((F.col("kind") == "a") & F.col("m").isNotNull(), key)).alias("best_audience"),
        round_mean(F.when(is_c, F.col("conversion_rate") * 100), 2).alias("avg_conversion_pct"),
        round_mean(F.when(is_c & (cpa > 0), cpa), 2).alias("avg_positive_cpa"))


# -- Marketing dashboard datasets -------------------------------------------------------

def dash_campaign_kpis(camps: DataFrame) -> DataFrame:
    return camps.agg(*spend(), conv_pct(), avg_cpa(), F.count_distinct("campaign_type").alias("distinct_types"),
                     F.count_distinct("product_category").alias("distinct_categories"))


# Dashboard grades of campaign types by rounded conversion percent (inclusive).
DASH_TYPE_GRADES = [(8, "excellent"), (7, "very good"), (6, "good")]


def dash_campaign_types(camps: DataFrame) -> DataFrame:
    agg = camps.groupBy("campaign_type").agg(*spend(), conv_pct(), avg_cpa(), conversions_sum())
    out = agg.withColumn("conversions", round_double(F.col("__conv"), 0))
    out = out.withColumn("grade", grade(F.col("avg_conversion_pct"), DASH_TYPE_GRADES, TYPE_GRADE_OTHER,
                                        inclusive=True))
    return out.select("campaign_type", "campaign_count", "total_budget", "total_reach", "avg_conversion_pct",
                      "avg_cpa", "conversions", "grade")


def dash_top_campaigns(camps: DataFrame, n: int = 10) -> DataFrame:
    return top_campaigns(camps, n).select("campaign_id", "campaign_name", "campaign_type", "conversion_pct", "cpa")


def dash_costliest_types(camps: DataFrame, n: int = 5) -> DataFrame:
    t = dash_campaign_types(camps).filter(F.col("avg_cpa").isNotNull())
    out = t.orderBy(F.col("avg_cpa").desc(), F.col("campaign_type").asc_nulls_last()).limit(n)
    return out.select("campaign_type", "avg_cpa", "avg_conversion_pct", F.lit("high cost").alias("label"))


# Dashboard audience tiers by rounded conversion percent (inclusive).
DASH_AUDIENCE_PRIORITY = [(8.5, "top"), (7.5, "high")]


def dash_audience_priority(camps: DataFrame) -> DataFrame:
    agg = camps.groupBy("target_audience").agg(
        F.count(F.lit(1)).alias("campaign_count"), F.sum("budget").alias("total_budget"), conv_pct(), avg_cpa(),
        conversions_sum())
    out = agg.withColumn("conversions", round_double(F.col("__conv"), 0))
    return out.select("target_audience", "campaign_count", "total_budget", "avg_conversion_pct", "avg_cpa",
                      "conversions",
                      grade(F.col("avg_conversion_pct"), DASH_AUDIENCE_PRIORITY, "standard", inclusive=True)
                      .alias("priority"))


def dash_campaign_contribution(sc: DataFrame) -> DataFrame:
    cmp = campaign_sales_comparison(sc)
    during = F.max(F.when(F.col("campaign_status") == DURING, F.col("revenue_share"))).over(Window.partitionBy())
    return cmp.select("campaign_status", "sales_count", "revenue", "avg_basket", "revenue_share",
                      F.coalesce(during, F.lit(0.0)).alias("contribution_pct"))


def dash_budget_allocation(camps: DataFrame) -> DataFrame:
    """The dashboard's budget advice: the same tests as the recommendation, stronger moves."""
    return budget_recommendation(camps, labels=("raise 30%", "cut 40%", "hold"))


def budget_reallocation(camps: DataFrame, raise_by: float = 1.3, cut_by: float = 0.6) -> DataFrame:
    alloc = dash_budget_allocation(camps)
    mult = (F.when(F.col("recommendation") == "raise 30%", F.lit(Decimal(str(raise_by))))
            .when(F.col("recommendation") == "cut 40%", F.lit(Decimal(str(cut_by)))).otherwise(F.lit(Decimal("1"))))
    w = F.col("budget_share").cast("decimal(10,2)") * mult
    staged = alloc.withColumn("__w", w)
    total = F.sum("__w").over(Window.partitionBy())
    return staged.select("campaign_type", "total_budget", F.col("budget_share").alias("current_pct"),
                         "recommendation", pct_of(F.col("__w"), total).alias("recommended_pct"))


"""Exploratory statistics of the feature tables: the aggregates behind histograms, box
plots, correlation heat maps and summary tables.

Everything is a distributed aggregate over the feature table; only per-class or
per-column statistics (a handful of numbers) are brought to the driver, for example
the quartiles that define box-plot fences.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import round_double
from mercato.operators.quantiles import column_percentiles, grouped_percentiles, to_long
from mercato.operators.windows import total_over_all

# Numeric columns of the customer metrics table that are described.
RFM_NUMERIC = ["frequency", "monetary", "recency_days", "avg_transaction_value", "customer_lifetime_days",
               "recency_score", "frequency_score", "monetary_score", "rfm_total_score"]


def describe_numeric(df: DataFrame, cols: Sequence[str] = RFM_NUMERIC) -> DataFrame:
    """Count, mean, sample sd, min, quartiles (linear interpolation) and max per column."""
    quart = column_percentiles(df, cols, [0.25, 0.5, 0.75])
    long = to_long(df, cols)
    agg = long.groupBy(F.col("__g").alias("column_name")).agg(
        F.count("__v").alias("count"), F.avg("__v").alias("mean"), F.stddev_samp("__v").alias("stddev"),
        F.min("__v").alias("min"), F.max("__v").alias("max"))
    q = {c: quart[c] for c in cols}

    def pick(i: int) -> Column:
        expr = F.lit(None).cast("double")
        for c in cols:
            expr = F.when(F.col("column_name") == c, F.lit(q[c][i]).cast("double")).otherwise(expr)
        return expr

    return agg.select("column_name", "count", "mean", "stddev", "min", pick(0).alias("p25"),
                      pick(1).alias("p50"), pick(2).alias("p75"), "max")


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column, in long form."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count"))
                                for c in df.columns]))
    return counts.select(pairs.alias("p")).select("p.column_name", "p.null_count")


# Largest number of classes whose ranges are broadcast to the histogram's rows.
MAX_BROADCAST_CLASSES = 100_000


def histogram(df: DataFrame, col: str, bins: int = 50, by: str | None = None) -> DataFrame:
    """Equal-width histogram over each class's own range; the maximum falls in the last bin."""
    key = F.col(by) if by else F.lit(0)
    vals = df.select(key.alias("__k"), F.col(col).cast("double").alias("__v")).filter(F.col("__v").isNotNull())
    rng = vals.groupBy("__k").agg(F.min("__v").alias("__lo"), F.max("__v").alias("__hi"))
    width = (F.col("__hi") - F.col("__lo")) / F.lit(bins)
    small = by is None or rng.count() <= MAX_BROADCAST_CLASSES
    staged = vals.join(F.broadcast(rng) if small else rng, vals["__k"].eqNullSafe(rng["__k"])).drop(rng["__k"])
    raw_bin = F.floor((F.col("__v") - F.col("__lo")) / width).cast("int") + 1
    b = F.when(width == 0, F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins)))
    agg = staged.withColumn("bin", b).withColumn("__w", width).groupBy("__k", "bin", "__lo", "__w").count()
    out = agg.select(
        F.col("__k").alias(by or "group"), "bin",
        (F.col("__lo") + (F.col("bin") - 1) * F.col("__w")).alias("lower"),
        (F.col("__lo") + F.col("bin") * F.col("__w")).alias("upper"), "count")
    return out if by else out.drop("group")


def box_stats(df: DataFrame, col: str, by: str) -> DataFrame:
    """Quartiles, whiskers (last values within 1.5 IQR) and outlier count per class.

    ``by`` is a class column with few values (a label): the quartiles of each class are
    computed exactly and brought to the driver as the box-plot fences.
    """
    q = grouped_percentiles(to_long(df, [col], group=by), [0.25, 0.5, 0.75])
    spark = df.sparkSession
    rows = [(g, v[0], v[1], v[2]) for g, v in q.items()]
    fences = spark.createDataFrame(rows, "g string, q1 double, median double, q3 double")
    fences = fences.withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = fences.withColumn("lf", F.col("q1") - 1.5 * F.col("iqr")).withColumn("uf", F.col("q3") + 1.5 * F.col("iqr"))
    vals = df.select(F.col(by).cast("string").alias("g"), F.col(col).cast("double").alias("v")).filter(
        F.col("v").isNotNull())
    j = vals.join(F.broadcast(fences), vals["g"].eqNullSafe(fences["g"])).drop(fences["g"])
    agg = j.groupBy("g", "q1", "median", "q3", "lf", "uf").agg(
        F.min(F.when(F.col("v") >= F.col("lf"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("uf"), F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < F.col("lf")) | (F.col("v") > F.col("uf"))).alias("outliers"))
    key_type = dict(df.dtypes)[by]
    return agg.select(F.col("g").cast(key_type).alias(by), "q1", "median", "q3", "lower_whisker", "upper_whisker",
                      "outliers")


def class_balance(df: DataFrame, label: str = "will_purchase_next_30days", floor: float = 0.3) -> DataFrame:
    agg = df.groupBy(label).agg(F.count(F.lit(1)).alias("customers"))
    total = total_over_all("customers")
    pos = F.sum(F.when(F.col(label) == 1, F.col("customers")).otherwise(0)).over(Window.partitionBy())
    base = F.coalesce(F.try_divide(pos.cast("double"), total.cast("double")), F.lit(0.0))
    share = round_double(F.try_divide(F.col("customers").cast("decimal(20,0)") * 100, total.cast("decimal(20,0)")), 2)
    return agg.select(label, "customers", share.alias("share_pct"), base.alias("base_rate"),
                      (base < F.lit(floor)).alias("imbalanced"))


def _pair_cols(x: str, y: str) -> tuple[Column, Column]:
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    return F.when(both, F.col(x).cast("double")), F.when(both, F.col(y).cast("double"))


def _corr_exprs(x: str, y: str, tag: str) -> list[Column]:
    a, b = _pair_cols(x, y)
    varies = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    r = F.try_divide(F.covar_samp(a, b), F.stddev_samp(a) * F.stddev_samp(b))
    return [F.when(varies, r).alias(f"r_{tag}")]


def _corr_value(row, tag: str) -> float | None:
    """NULL when either side is constant over the rows where both are present."""
    return row[f"r_{tag}"]


# Numeric columns of the propensity table screened against the label.
PROPENSITY_NUMERIC = ["total_purchases", "total_spent", "avg_transaction_value", "customer_lifetime_days",
                      "days_since_last_purchase", "active_months", "promotions_received", "avg_discount_received",
                      "campaigns_exposed", "avg_campaign_conversion"]


def target_correlations(df: DataFrame, target: str = "will_purchase_next_30days",
                        cols: Sequence[str] = PROPENSITY_NUMERIC) -> DataFrame:
    """Pearson correlation of each column with the target over rows where both are present."""
    row = df.agg(*[e for i, c in enumerate(cols) for e in _corr_exprs(c, target, str(i))]).first()
    data = [(c, _corr_value(row, str(i))) for i, c in enumerate(cols)]
    return df.sparkSession.createDataFrame(data, "feature string, correlation double")


# Columns of the propensity correlation heat map.
HEATMAP_COLS = ["total_purchases", "total_spent", "avg_transaction_value", "days_since_last_purchase",
                "promotions_received", "will_purchase_next_30days"]


def correlation_matrix(df: DataFrame, cols: Sequence[str] = HEATMAP_COLS) -> DataFrame:
    """All ordered pairs of ``cols`` with their Pearson correlation (long form)."""
    pairs = list(combinations(range(len(cols)), 2))
    exprs = [e for i, j in pairs for e in _corr_exprs(cols[i], cols[j], f"{i}_{j}")]
    exprs += [(F.min(c) < F.max(c)).alias(f"varies_{i}") for i, c in enumerate(cols)]
    row = df.agg(*exprs).first()
    data = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            if i == j:
                val = 1.0 if row[f"varies_{i}"] else None
            else:
                a, b = min(i, j), max(i, j)
                val = _corr_value(row, f"{a}_{b}")
            data.append((x, y, val))
    return df.sparkSession.createDataFrame(data, "feature_x string, feature_y string, correlation double")


def purchase_rate_by(df: DataFrame, label: str = "will_purchase_next_30days") -> DataFrame:
    def by(dim: str, col: str) -> DataFrame:
        return df.groupBy(F.col(col).cast("string").alias("value")).agg(
            F.count(F.lit(1)).alias("customers"), F.avg(F.col(label).cast("double")).alias("purchase_rate")
        ).select(F.lit(dim).alias("dimension"), "value", "customers", "purchase_rate")
    return by("region", "region").unionByName(by("segment", "propensity_segment"))


def promotion_amount_stats(rf: DataFrame) -> DataFrame:
    """Mean, median, sample sd and count of amount with and without promotion, and the lift."""
    med = grouped_percentiles(to_long(rf, ["amount"], group="has_promotion"), [0.5])
    spark = rf.sparkSession
    medians = spark.createDataFrame([(int(g), v[0]) for g, v in med.items() if g is not None],
                                    "has_promotion int, median_amount double")
    agg = rf.groupBy("has_promotion").agg(F.avg("amount").alias("mean_amount"),
                                          F.stddev_samp("amount").alias("stddev_amount"),
                                          F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy()
    m1 = F.max(F.when(F.col("has_promotion") == 1, F.col("mean_amount"))).over(w)
    m0 = F.max(F.when(F.col("has_promotion") == 0, F.col("mean_amount"))).over(w)
    lift = F.lit(100.0) * (F.try_divide(m1, m0) - F.lit(1.0))
    return agg.join(F.broadcast(medians), "has_promotion", "left").select(
        "has_promotion", "mean_amount", "median_amount", "stddev_amount", "count", lift.alias("lift_pct"))


def promotion_amount_pivot(rf: DataFrame) -> DataFrame:
    """Mean amount per region and per month, one column per promotion flag."""
    def by(dim: str, col: Column) -> DataFrame:
        p = rf.groupBy(col.alias("value")).pivot("has_promotion", [0, 1]).agg(F.avg("amount"))
        return p.select(F.lit(dim).alias("dimension"), "value", F.col("0").alias("avg_without"),
                        F.col("1").alias("avg_with"))
    return by("region", F.col("region")).unionByName(by("month", F.col("month").cast("string")))

"""Promotion response models: predict a sale's amount from calendar, promotion and the
customer's earlier history, compare four regressions, and score discount scenarios.

- the design matrix is 13 numeric features built with column expressions;
- the split is a hash of a seed and the transaction id, so it is reproducible and
  independent of partitioning;
- least squares and ridge are solved exactly from the Gram matrix ``X'X`` and ``X'y``,
  accumulated in one distributed aggregate (a 14 x 14 matrix reaches the driver);
- the forest and boosted trees are grown from counts per feature bin (``operators.trees``);
- scenario scoring explodes each test row into the scenarios and scores them in one
  ``transform``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mercato.functions.columns import round_double
from mercato.operators.trees import TrainingRows, TreeModel

FEATURES = ["has_promotion", "discount_percentage", "month", "day_of_week", "customer_purchase_history",
            "customer_avg_spend", "days_since_last_purchase", "region_code", "payment_code", "promo_x_history",
            "discount_x_avg_spend", "is_weekend", "is_high_season"]


def encode_categories(rf: DataFrame) -> DataFrame:
    """0-based codes of region and payment method in ascending text order; NULL gets the next code."""
    model = PipelineModel(stages=[
        StringIndexer(inputCol="region", outputCol="region_code", stringOrderType="alphabetAsc",
                      handleInvalid="keep").fit(rf),
        StringIndexer(inputCol="payment_method", outputCol="payment_code", stringOrderType="alphabetAsc",
                      handleInvalid="keep").fit(rf),
    ])
    return model.transform(rf).withColumn("region_code", F.col("region_code").cast("int")) \
        .withColumn("payment_code", F.col("payment_code").cast("int"))


def _interactions(df: DataFrame) -> DataFrame:
    return (df.withColumn("promo_x_history", F.col("has_promotion") * F.col("customer_purchase_history"))
            .withColumn("discount_x_avg_spend", F.col("discount_percentage") * F.col("customer_avg_spend")))


def response_design_matrix(rf: DataFrame) -> DataFrame:
    """The 13 features (as doubles) and the amount target, one row per sale."""
    enc = encode_categories(rf)
    base = enc.select(
        "transaction_id",
        *[F.col(c).cast("double").alias(c) for c in ["has_promotion", "discount_percentage", "month", "day_of_week",
                                                      "customer_purchase_history", "customer_avg_spend",
                                                      "days_since_last_purchase", "region_code", "payment_code"]],
        F.when(F.col("day_of_week").isin(1, 7), 1.0).otherwise(0.0).alias("is_weekend"),
        F.when(F.col("month").isin(11, 12, 1), 1.0).otherwise(0.0).alias("is_high_season"),
        F.col("amount").cast("double").alias("amount"))
    return _interactions(base).select("transaction_id", *FEATURES, "amount")


def holdout_split(df: DataFrame, key: str = "transaction_id", seed: int = 42, test_buckets: int = 5) -> DataFrame:
    """Each key with its ``is_test`` flag (about one in ``test_buckets``)."""
    return df.select(key, is_test(key, seed, test_buckets).alias("is_test"))


def is_test(key: str = "transaction_id", seed: int = 42, test_buckets: int = 5) -> Column:
    """Whether the first 8 hex digits of md5('<seed>:<key>') are divisible by ``test_buckets``.

    The flag follows from the key alone, so a split is a filter and needs no join.
    """
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string"))), 1, 8), 16, 10)
    return F.pmod(h.cast("bigint"), F.lit(test_buckets)) == 0


def split(df: DataFrame, key: str = "transaction_id", seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Training and test rows."""
    return df.filter(~is_test(key, seed)), df.filter(is_test(key, seed))


# -- Linear models from the Gram matrix ---------------------------------------------------

def _scaler(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    row = train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                    *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    return {c: (row[f"m{i}"] or 0.0, row[f"s{i}"] or 0.0) for i, c in enumerate(cols)}


def _scaled(df: DataFrame, scale: dict[str, tuple[float, float]]) -> list[Column]:
    out = []
    for c, (m, s) in scale.items():
        out.append(((F.col(c) - F.lit(m)) / F.lit(s)).alias(c) if s else F.lit(0.0).alias(c))
    return out


def fit_least_squares(train: DataFrame, cols: Sequence[str] = FEATURES, target: str = "amount",
                      alpha: float = 0.0) -> tuple[dict[str, tuple[float, float]], float, np.ndarray]:
    """Fit ``target = b0 + w.x`` on features scaled by the training mean and population sd,
    minimising the squared error plus ``alpha * |w|^2`` (intercept not penalised)."""
    scale = _scaler(train, cols)
    x = train.select(*_scaled(train, scale), F.col(target).alias("__y"))
    names = list(cols)
    p = len(names)
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"g_{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names)
            if j >= i]
    sums += [F.sum(F.col(a)).alias(f"s_{i}") for i, a in enumerate(names)]
    sums += [F.sum(F.col(a) * F.col("__y")).alias(f"xy_{i}") for i, a in enumerate(names)]
    sums += [F.sum("__y").alias("sy"), F.count(F.lit(1)).alias("n")]
    row = x.agg(*sums).first()
    n = row["n"]
    g = np.zeros((p + 1, p + 1))
    rhs = np.zeros(p + 1)
    g[0, 0] = n
    rhs[0] = row["sy"]
    for i in range(p):
        g[0, i + 1] = g[i + 1, 0] = row[f"s_{i}"]
        rhs[i + 1] = row[f"xy_{i}"]
        for j in range(i, p):
            g[i + 1, j + 1] = g[j + 1, i + 1] = row[f"g_{i}_{j}"]
    if alpha:
        g[1:, 1:] += alpha * np.eye(p)
    coef = np.linalg.lstsq(g, rhs, rcond=None)[0]
    return scale, float(coef[0]), coef[1:]


def predict_linear(df: DataFrame, scale: dict[str, tuple[float, float]], b0: float, w: np.ndarray) -> Column:
    expr = F.lit(b0)
    for (c, (m, s)), wi in zip(scale.items(), w):
        if s:
            expr = expr + F.lit(float(wi)) * ((F.col(c) - F.lit(m)) / F.lit(s))
    return expr


def _predictions(test: DataFrame, pred: Column) -> DataFrame:
    return test.select("transaction_id", F.col("amount").alias("actual"), pred.alias("predicted"))


def linear_response(train: DataFrame, test: DataFrame) -> DataFrame:
    scale, b0, w = fit_least_squares(train)
    return _predictions(test, predict_linear(test, scale, b0, w))


def ridge_response(train: DataFrame, test: DataFrame, alpha: float = 1.0) -> DataFrame:
    scale, b0, w = fit_least_squares(train, alpha=alpha)
    return _predictions(test, predict_linear(test, scale, b0, w))


# -- Tree models --------------------------------------------------------------------------

# Smallest number of training sales in a tree leaf. Sale amounts are heavy-tailed (a few are
# huge), and smaller leaves chase single sales.
MIN_LEAF_SALES = 50


def _training_rows(train: DataFrame) -> TrainingRows:
    return TrainingRows.of(train, FEATURES, "amount", "transaction_id")


def choose_leaf(rows: TrainingRows, depth: int = 5, folds: int = 4) -> int:
    """The smallest leaf, from ``MIN_LEAF_SALES`` up to all sales in steps of four, with which a tree predicts best.

    Only training sales take part: each fold is predicted by a tree grown on the others.
    """
    leaf, errors = MIN_LEAF_SALES, {}
    while not errors or leaf < 4 * rows.rows:
        errors[leaf] = rows.fold_error(folds, depth, min(leaf, max(1, rows.rows)))
        best = min(errors, key=errors.__getitem__)
        if leaf >= 16 * best:
            break  # two steps beyond the best one, larger leaves no longer help
        leaf *= 4
    return best


def fit_forest(train: DataFrame, trees: int = 100, depth: int = 10, seed: int = 42,
               min_leaf: int = MIN_LEAF_SALES) -> TreeModel:
    """Trees on bootstrap samples, each split considering all features; predictions are their mean."""
    rows = _training_rows(train)
    model = rows.forest(trees, depth, min_leaf, seed)
    rows.release()
    return model


def fit_boosted(train: DataFrame, iters: int = 100, depth: int = 5, rate: float = 0.1,
                min_leaf: int | None = None) -> TreeModel:
    """Boosted trees; without ``min_leaf`` the size of their leaves is chosen by :func:`choose_leaf`."""
    rows = _training_rows(train)
    model = rows.boosted(iters, depth, min_leaf or choose_leaf(rows, depth), rate)
    rows.release()
    return model


def predict_model(model: TreeModel, test: DataFrame) -> DataFrame:
    return model.transform(test).select("transaction_id", F.col("amount").alias("actual"),
                                        F.col("prediction").alias("predicted"))


# -- Evaluation ---------------------------------------------------------------------------

def model_leaderboard(predictions: dict[str, DataFrame]) -> DataFrame:
    """MAE, RMSE and R2 per model; SST about the mean actual of the test rows.

    One aggregate per model, with SST from the sums of actuals and their squares, so no
    step gathers a model's test rows in one task.
    """
    rows = None
    for name, p in predictions.items():
        tagged = p.select(F.lit(name).alias("model"), "actual", "predicted")
        rows = tagged if rows is None else rows.unionByName(tagged)
    err = F.col("actual") - F.col("predicted")
    agg = rows.groupBy("model").agg(
        F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("__sse"), F.sum(F.col("actual") * F.col("actual")).alias("__saa"),
        F.sum("actual").alias("__sa"), F.count(F.lit(1)).alias("__n"))
    sst = F.col("__saa") - F.col("__sa") * F.col("__sa") / F.col("__n")
    return agg.select("model", "mae", "rmse", (F.lit(1.0) - F.try_divide(F.col("__sse"), sst)).alias("r2"))


def residual_summary(predictions: dict[str, DataFrame]) -> DataFrame:
    rows = None
    for name, p in predictions.items():
        tagged = p.select(F.lit(name).alias("model"), (F.col("actual") - F.col("predicted")).alias("r"))
        rows = tagged if rows is None else rows.unionByName(tagged)
    return rows.groupBy("model").agg(F.avg("r").alias("mean_residual"), F.stddev_samp("r").alias("stddev_residual"))


def feature_importance(model: TreeModel, names: Sequence[str] = FEATURES) -> DataFrame:
    imp = model.importances()
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame([(n, float(v)) for n, v in zip(names, imp)], "feature string, importance double")


# Discount scenarios: none, then 5% to 20% off.
SCENARIOS = [("no promotion", 0.0, 0.0), ("5%", 1.0, 0.05), ("10%", 1.0, 0.10), ("15%", 1.0, 0.15),
             ("20%", 1.0, 0.20)]


def discount_scenarios(model: TreeModel, test: DataFrame) -> DataFrame:
    """Mean and total prediction of the test rows under each scenario, and the lift on none."""
    sc = F.array(*[F.struct(F.lit(n).alias("scenario"), F.lit(h).alias("h"), F.lit(d).alias("d"))
                   for n, h, d in SCENARIOS])
    rows = test.select("*", F.explode(sc).alias("__s"))
    rows = (rows.withColumn("has_promotion", F.col("__s.h")).withColumn("discount_percentage", F.col("__s.d"))
            .withColumn("scenario", F.col("__s.scenario")).drop("__s"))
    scored = model.transform(_interactions(rows))
    agg = scored.groupBy("scenario").agg(F.avg("prediction").alias("mean_prediction"),
                                         F.sum("prediction").alias("total_prediction"))
    base = F.max(F.when(F.col("scenario") == "no promotion", F.col("mean_prediction"))).over(Window.partitionBy())
    lift = round_double(F.try_divide((F.col("mean_prediction") - base) * 100, base), 2)
    return agg.select("scenario", "mean_prediction", "total_prediction",
                      F.when(F.col("scenario") == "no promotion", F.lit(0.0)).otherwise(lift).alias("lift_pct"))


# Customer-history segments: (0, 2], (2, 5], (5, 10], (10, 1000] earlier purchases.
HISTORY_SEGMENTS = [(0, 2, "new"), (2, 5, "occasional"), (5, 10, "regular"), (10, 1000, "vip")]


def history_segment(c: Column) -> Column:
    expr = None
    for lo, hi, name in HISTORY_SEGMENTS:
        test = (c > lo) & (c <= hi)
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr


def history_segment_response(predictions: DataFrame, rf: DataFrame) -> DataFrame:
    j = predictions.join(rf.select("transaction_id", "has_promotion", "customer_purchase_history"), "transaction_id")
    seg = j.withColumn("history_segment", history_segment(F.col("customer_purchase_history"))).filter(
        F.col("history_segment").isNotNull())
    return seg.groupBy("history_segment", "has_promotion").agg(
        F.count(F.lit(1)).alias("rows"), round_double(F.avg("actual"), 2).alias("mean_actual"),
        round_double(F.avg("predicted"), 2).alias("mean_predicted"))


def history_segment_lift(test_rows: DataFrame) -> DataFrame:
    seg = test_rows.withColumn("history_segment", history_segment(F.col("customer_purchase_history"))).filter(
        F.col("history_segment").isNotNull())
    agg = seg.groupBy("history_segment").agg(
        F.avg(F.when(F.col("has_promotion") == 0, F.col("amount"))).alias("mean_without"),
        F.avg(F.when(F.col("has_promotion") == 1, F.col("amount"))).alias("mean_with"))
    lift = round_double(F.try_divide((F.col("mean_with") - F.col("mean_without")) * 100, F.col("mean_without")), 2)
    return agg.filter(F.col("mean_without") > 0).select("history_segment", "mean_without", "mean_with",
                                                         lift.alias("lift_pct"))


def promotion_recommendation(scenarios: DataFrame, lifts: DataFrame, months: int = 12) -> DataFrame:
    """Best promoted scenario and best segment by lift, revenue gain and its yearly projection."""
    order = {n: i for i, (n, _, _) in enumerate(SCENARIOS)}
    seg_order = {name: i for i, (_, _, name) in enumerate(HISTORY_SEGMENTS)}
    sc = {r["scenario"]: r for r in scenarios.collect()}
    promoted = [r for n, r in sc.items() if n != "no promotion" and r["lift_pct"] is not None]
    best = min(promoted, key=lambda r: (-r["lift_pct"], order[r["scenario"]])) if promoted else None
    seg = [r for r in lifts.collect() if r["lift_pct"] is not None]
    best_seg = min(seg, key=lambda r: (-r["lift_pct"], seg_order[r["history_segment"]])) if seg else None
    base = sc.get("no promotion")
    gain = (best["total_prediction"] - base["total_prediction"]) if best and base else None
    row = (best["scenario"] if best else None, best["lift_pct"] if best else None,
           best_seg["history_segment"] if best_seg else None, best_seg["lift_pct"] if best_seg else None,
           gain, gain * months if gain is not None else None)
    return scenarios.sparkSession.createDataFrame(
        [row], "best_scenario string, scenario_lift double, best_segment string, segment_lift double, "
               "revenue_gain double, annual_gain double")

"""Promotion response model jobs: design matrix, split, four models, evaluation, scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.jobs.features import response_table
from mercato.jobs.staging import staged_object
from mercato.plans import response as R

SEED = 42


def design(spark: SparkSession, root: str) -> DataFrame:
    """The design matrix: a projection of the published response table, so it is not written as well."""
    return staged_object(spark, root, "response_design_matrix",
                         lambda: R.response_design_matrix(response_table(spark, root)))


def train_test(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return R.split(design(spark, root), seed=SEED)


def forest_model(spark: SparkSession, root: str):
    return staged_object(spark, root, "forest_model", lambda: R.fit_forest(train_test(spark, root)[0], seed=SEED))


def boosted_model(spark: SparkSession, root: str):
    return staged_object(spark, root, "boosted_model", lambda: R.fit_boosted(train_test(spark, root)[0]))


def encode_categories(spark: SparkSession, root: str) -> DataFrame:
    return R.encode_categories(response_table(spark, root)).select("transaction_id", "region_code", "payment_code")


def response_design_matrix(spark: SparkSession, root: str) -> DataFrame:
    return design(spark, root)


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    return R.holdout_split(response_table(spark, root), seed=SEED)


def linear_response(spark: SparkSession, root: str) -> DataFrame:
    train, test = train_test(spark, root)
    return R.linear_response(train, test)


def ridge_response(spark: SparkSession, root: str) -> DataFrame:
    train, test = train_test(spark, root)
    return R.ridge_response(train, test, alpha=1.0)


def forest_response(spark: SparkSession, root: str) -> DataFrame:
    return R.predict_model(forest_model(spark, root), train_test(spark, root)[1])


def boosted_response(spark: SparkSession, root: str) -> DataFrame:
    return R.predict_model(boosted_model(spark, root), train_test(spark, root)[1])


def all_predictions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {"linear": linear_response(spark, root), "ridge": ridge_response(spark, root),
            "forest": forest_response(spark, root), "boosting": boosted_response(spark, root)}


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return R.model_leaderboard(all_predictions(spark, root))


def residual_summary(spark: SparkSession, root: str) -> DataFrame:
    return R.residual_summary(all_predictions(spark, root))


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    return R.feature_importance(forest_model(spark, root))


def discount_scenarios(spark: SparkSession, root: str) -> DataFrame:
    return R.discount_scenarios(forest_model(spark, root), train_test(spark, root)[1])


def history_segment_response(spark: SparkSession, root: str) -> DataFrame:
    return R.history_segment_response(forest_response(spark, root), response_table(spark, root))


def _test_rows(spark: SparkSession, root: str) -> DataFrame:
    return R.split(response_table(spark, root), seed=SEED)[1]


def history_segment_lift(spark: SparkSession, root: str) -> DataFrame:
    return R.history_segment_lift(_test_rows(spark, root))


def promotion_recommendation(spark: SparkSession, root: str) -> DataFrame:
    return R.promotion_recommendation(discount_scenarios(spark, root), history_segment_lift(spark, root))

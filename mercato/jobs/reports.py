"""Whole-script runs: each produces a family of reports from shared, published inputs.

A run publishes its shared input once (silver sales, the attributed sales), builds every
report of the family from it, publishes each report under ``reports/<run>/<report>``,
and returns one row per report with its row count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.jobs import inputs
from mercato.jobs import response as RJ
from mercato.jobs import segmentation as SJ
from mercato.jobs.features import propensity_table, rfm_table
from mercato.plans import campaigns as M
from mercato.plans import exploration as E
from mercato.plans import promotions as P
from mercato.plans import response as R
from mercato.plans import sales as S
from mercato.session import output_path
from mercato.sources.publish import export_csv, export_files, new_version, publish, read_csv


def _run(spark: SparkSession, root: str, run: str, reports: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    counts = []
    for name, build in reports.items():
        table = publish(spark, build(), root, f"reports/{run}", name)
        counts.append((name, table.count()))
    return spark.createDataFrame(counts, "report string, row_count bigint")


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return inputs.sales(spark, root)


def _tx(spark: SparkSession, root: str) -> DataFrame:
    return inputs.transactions(spark, root)


def _promos(spark: SparkSession, root: str) -> DataFrame:
    return inputs.promos(spark, root)


def _camps(spark: SparkSession, root: str) -> DataFrame:
    return inputs.camps(spark, root)


def _sp(spark: SparkSession, root: str) -> DataFrame:
    return inputs.promotion_totals(spark, root)


def _sc(spark: SparkSession, root: str) -> DataFrame:
    return inputs.campaign_totals(spark, root)


def sales_trends_report(spark: SparkSession, root: str) -> DataFrame:
    s = _sales(spark, root)
    t = _tx(spark, root)
    return _run(spark, root, "sales_trends", {
        "sales_overview": lambda: S.sales_overview(s),
        "transaction_type_mix": lambda: S.transaction_type_mix(t),
        "yearly_sales_growth": lambda: S.yearly_sales_growth(s),
        "quarterly_sales": lambda: S.quarterly_sales(s),
        "monthly_sales_growth": lambda: S.monthly_sales_growth(s),
        "sales_seasonality": lambda: S.sales_seasonality(s),
        "seasonal_peaks": lambda: S.seasonal_peaks(s),
        "regional_sales_rank": lambda: S.regional_sales_rank(s),
        "top_entities": lambda: S.top_entities(s),
        "regional_sales_growth": lambda: S.regional_sales_growth(s),
        "payment_method_mix": lambda: S.payment_method_mix(s),
        "sales_kpis": lambda: S.sales_kpis(s),
        "top_bottom_regions": lambda: S.top_bottom_regions(s),
        "outlier_sales": lambda: S.outlier_sales(s),
        "monthly_sales_drops": lambda: S.monthly_sales_drops(s),
        "sales_summary": lambda: S.sales_summary(s),
    })


def promotion_impact_report(spark: SparkSession, root: str) -> DataFrame:
    pr = _promos(spark, root)
    sp = _sp(spark, root)
    return _run(spark, root, "promotion_impact", {
        "promotion_overview": lambda: P.promotion_overview(pr),
        "promotions_by_category": lambda: P.promotions_by_category(pr),
        "promotions_by_type": lambda: P.promotions_by_type(pr),
        "promotion_comparison": lambda: P.promotion_comparison(sp),
        "promotion_lift": lambda: P.promotion_lift(sp),
        "promotion_sales_by_region": lambda: P.promotion_sales_by_region(sp),
        "discount_band_performance": lambda: P.discount_band_performance(sp),
        "discount_band_rating": lambda: P.discount_band_rating(sp),
        "top_promotions": lambda: P.top_promotions(pr, sp),
        "weakest_promotions": lambda: P.weakest_promotions(pr, sp),
        "regional_basket_lift": lambda: P.regional_basket_lift(sp),
        "promotion_duration_bands": lambda: P.promotion_duration_bands(pr, sp),
        "regional_promotion_revenue": lambda: P.regional_promotion_revenue(sp),
        "priority_promotion_regions": lambda: P.priority_promotion_regions(sp),
        "promotion_timing": lambda: P.promotion_timing(pr, sp),
        "promotion_summary": lambda: P.promotion_summary(pr, sp),
    })


def campaign_performance_report(spark: SparkSession, root: str) -> DataFrame:
    c = _camps(spark, root)
    sc = _sc(spark, root)
    return _run(spark, root, "campaign_performance", {
        "campaign_overview": lambda: M.campaign_overview(c),
        "campaign_type_mix": lambda: M.campaign_type_mix(c),
        "campaign_category_mix": lambda: M.campaign_category_mix(c),
        "campaign_type_efficiency": lambda: M.campaign_type_efficiency(c),
        "top_campaigns": lambda: M.top_campaigns(c),
        "costliest_campaigns": lambda: M.costliest_campaigns(c),
        "audience_performance": lambda: M.audience_performance(c),
        "audience_category_performance": lambda: M.audience_category_performance(c),
        "yearly_campaign_investment": lambda: M.yearly_campaign_investment(c),
        "quarterly_campaigns": lambda: M.quarterly_campaigns(c),
        "regional_campaign_rank": lambda: M.regional_campaign_rank(c),
        "regional_campaign_types": lambda: M.regional_campaign_types(c),
        "budget_band_performance": lambda: M.budget_band_performance(c),
        "campaign_roi": lambda: M.campaign_roi(c),
        "campaign_sales_comparison": lambda: M.campaign_sales_comparison(sc),
        "campaign_type_sales": lambda: M.campaign_type_sales(sc),
        "campaigns_to_replicate": lambda: M.campaigns_to_replicate(c),
        "budget_recommendation": lambda: M.budget_recommendation(c),
        "audience_priority": lambda: M.audience_priority(c),
        "campaign_summary": lambda: M.campaign_summary(c),
    })


def sales_dashboard_refresh(spark: SparkSession, root: str, period: str = "last_12_months") -> DataFrame:
    s = _sales(spark, root)
    return _run(spark, root, "sales_dashboard", {
        "kpis": lambda: S.dash_sales_kpis(s),
        "monthly_sales": lambda: S.dash_monthly_sales(s, period),
        "regional_sales": lambda: S.dash_regional_sales(s),
        "growth_alert": lambda: S.dash_growth_alert(s),
        "seasonal_extremes": lambda: S.dash_seasonal_extremes(s),
        "payment_mix": lambda: S.dash_payment_mix(s),
    })


def promotion_dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    pr = _promos(spark, root)
    sp = _sp(spark, root)
    pairs = sp.filter(F.col("promotion_id").isNotNull())
    return _run(spark, root, "promotion_dashboard", {
        "kpis": lambda: P.dash_promotion_kpis(pr),
        "comparison": lambda: P.dash_promotion_comparison(sp),
        "categories": lambda: P.dash_promotion_categories(pr),
        "discount_bands": lambda: P.dash_discount_bands(pairs),
        "top_promotions": lambda: P.dash_top_promotions(pr, pairs),
        "regional_sensitivity": lambda: P.dash_regional_sensitivity(sp),
    })


def marketing_dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    c = _camps(spark, root)
    sc = _sc(spark, root)
    return _run(spark, root, "marketing_dashboard", {
        "kpis": lambda: M.dash_campaign_kpis(c),
        "campaign_types": lambda: M.dash_campaign_types(c),
        "top_campaigns": lambda: M.dash_top_campaigns(c),
        "costliest_types": lambda: M.dash_costliest_types(c),
        "audience_priority": lambda: M.dash_audience_priority(c),
        "contribution": lambda: M.dash_campaign_contribution(sc),
        "budget_allocation": lambda: M.dash_budget_allocation(c),
        "budget_reallocation": lambda: M.budget_reallocation(c),
    })


# -- Notebook runs --------------------------------------------------------------------------

def _customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every customer with cluster and RFM segment."""
    rfm = rfm_table(spark, root)
    return (rfm.select("customer_name", "region", "recency_days", "frequency", "monetary")
            .join(SJ.clusters(spark, root), "customer_name")
            .join(SJ.segments(spark, root).select("customer_name", "segment"), "customer_name"))


def export_result_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the results of the segmentation and of the response models as six CSV files; report what each holds.

    The figures are read back from the files. A rerun writes the files anew, next to the earlier ones.
    """
    files = export_files({
        "customer_segments_results.csv": _customer_segments(spark, root),
        "cluster_profiles.csv": SJ.cluster_profiles(spark, root),
        "model_performance.csv": RJ.model_leaderboard(spark, root),
        "feature_importance.csv": RJ.feature_importance(spark, root),
        "promotion_scenarios.csv": RJ.discount_scenarios(spark, root),
        "lift_by_segment.csv": RJ.history_segment_lift(spark, root),
    }, output_path(spark, root, "exports", "results"))
    written = [(name, read_csv(spark, path)) for name, path in files.items()]
    return spark.createDataFrame([(name, df.count(), ",".join(df.columns)) for name, df in written],
                                 "file_name string, data_rows long, column_names string")


def customer_segmentation_run(spark: SparkSession, root: str) -> DataFrame:
    """Customers with cluster and RFM segment; exports them as CSV and publishes the
    cluster profiles, cluster quality, k sweep and segment summary."""
    table = publish(spark, _customer_segments(spark, root), root, "reports/customer_segmentation", "customer_segments")
    export_csv(table, output_path(spark, root, "exports", "customer_segments_csv"))
    profiles = publish(spark, SJ.cluster_profiles(spark, root), root, "reports/customer_segmentation",
                       "cluster_profiles")
    export_csv(profiles, output_path(spark, root, "exports", "cluster_profiles_csv"))
    publish(spark, SJ.cluster_quality(spark, root), root, "reports/customer_segmentation", "cluster_quality")
    publish(spark, SJ.kmeans_sweep(spark, root), root, "reports/customer_segmentation", "kmeans_sweep")
    publish(spark, SJ.segment_summary(spark, root), root, "reports/customer_segmentation", "segment_summary")
    return table


def purchase_propensity_run(spark: SparkSession, root: str) -> DataFrame:
    """The propensity table, with its label balance, correlations, histogram, box figures
    and purchase rates published beside it."""
    df = propensity_table(spark, root)
    _run(spark, root, "purchase_propensity", {
        "class_balance": lambda: E.class_balance(df),
        "target_correlations": lambda: E.target_correlations(df),
        "correlation_matrix": lambda: E.correlation_matrix(df),
        "histogram": lambda: E.histogram(df, "total_spent", 50, by="will_purchase_next_30days"),
        "box_stats": lambda: E.box_stats(df, "total_spent", "will_purchase_next_30days"),
        "purchase_rate_by": lambda: E.purchase_rate_by(df),
    })
    return df


def promotion_response_run(spark: SparkSession, root: str) -> DataFrame:
    """Fit the four response models and return the leaderboard; exports model performance,
    feature importance, discount scenarios and lift by segment as CSV, and saves the forest."""
    board = publish(spark, RJ.model_leaderboard(spark, root), root, "reports/promotion_response", "model_performance")
    export_csv(board, output_path(spark, root, "exports", "model_performance_csv"))
    export_csv(RJ.feature_importance(spark, root), output_path(spark, root, "exports", "feature_importance_csv"))
    export_csv(RJ.discount_scenarios(spark, root), output_path(spark, root, "exports", "promotion_scenarios_csv"))
    export_csv(RJ.history_segment_lift(spark, root), output_path(spark, root, "exports", "lift_by_segment_csv"))
    RJ.forest_model(spark, root).save(spark, new_version(output_path(spark, root, "models", "response_forest")))
    return board


# Numeric inputs of the propensity classifiers.
PROPENSITY_INPUTS = ["total_purchases", "total_spent", "avg_transaction_value", "customer_lifetime_days",
                     "days_since_last_purchase", "active_months", "promotions_received", "avg_discount_received",
                     "campaigns_exposed", "avg_campaign_conversion"]


def purchase_propensity_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Train logistic regression and a random forest to predict a purchase in the next
    thirty days; report test-set AUC, accuracy, precision and recall per model."""
    df = propensity_table(spark, root)
    data = VectorAssembler(inputCols=PROPENSITY_INPUTS, outputCol="raw", handleInvalid="keep").transform(
        df.withColumn("label", F.col("will_purchase_next_30days").cast("double")))
    train, test = R.split(data, key="customer_name", seed=42)
    scaler = StandardScaler(inputCol="raw", outputCol="features").fit(train)
    train, test = scaler.transform(train), scaler.transform(test)
    models = {
        "logistic": LogisticRegression(featuresCol="features", labelCol="label", maxIter=100),
        "forest": RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=100, maxDepth=8,
                                         seed=42),
    }
    rows = []
    auc_eval = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    for name, est in models.items():
        pred = est.fit(train).transform(test)
        auc = auc_eval.evaluate(pred)
        m = pred.agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.col("prediction") == F.col("label")).alias("ok"),
                     F.count_if((F.col("prediction") == 1) & (F.col("label") == 1)).alias("tp"),
                     F.count_if(F.col("prediction") == 1).alias("pp"),
                     F.count_if(F.col("label") == 1).alias("ap")).first()
        rows.append((name, m["n"], float(auc), m["ok"] / m["n"] if m["n"] else None,
                     m["tp"] / m["pp"] if m["pp"] else None, m["tp"] / m["ap"] if m["ap"] else None))
    return spark.createDataFrame(rows, "model string, test_rows bigint, auc double, accuracy double, "
                                       "precision double, recall double")


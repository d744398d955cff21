"""Plan shape of the reports: no Cartesian products, no Python UDFs, results independent
of how the input is partitioned."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from mercato.jobs import campaigns, features, promotions, sales
from mercato.plans import campaigns as M
from mercato.plans import cleaning as C
from mercato.plans import features as FT
from mercato.plans import promotions as P

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]

REPORT_JOBS = [(m.__name__.rsplit(".", 1)[1], name, fn) for m in (sales, promotions, campaigns, features)
               for name, fn in inspect.getmembers(m, inspect.isfunction)
               if fn.__module__ == m.__name__ and not name.startswith("_") and not name.endswith("_table")]


@pytest.mark.parametrize("module,name,fn", REPORT_JOBS, ids=[f"{m}.{n}" for m, n, _ in REPORT_JOBS])
def test_no_cartesian_products_or_python_udfs(spark, sf0001, module, name, fn):
    plan = fn(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{module}.{name} plans {op}"


def landed_transactions(spark):
    """Two versions of one sale, made up for the tests."""
    return spark.sql("""SELECT 'TXN-1' AS transaction_id, DATE'2024-05-01' + v AS transaction_date, 'Sale' AS transaction_type,
        CAST(v AS decimal(12,2)) AS amount, 'Card' AS payment_method, 'Ann' AS entity, 'North' AS region, '4000' AS account_code,
        CONCAT('file', v) AS source_file, TIMESTAMP'2024-06-01 00:00:00' AS loaded_at FROM VALUES (1), (2) AS t(v)""")


def test_cleaning_transactions_shuffles_once_and_sorts_only_after_it(spark):
    silver = C.clean_transactions(landed_transactions(spark).repartition(2))
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" not in plan and plan.count("Exchange hashpartitioning") == 1
    assert [r["amount"] for r in silver.collect()] == [2]


def test_silver_transactions_are_not_dealt_again_by_year(spark, monkeypatch):
    from mercato.jobs import cleaning

    published = []
    monkeypatch.setattr(cleaning.inputs, "bronze", lambda spark, root, name: landed_transactions(spark))
    monkeypatch.setattr(cleaning, "_publish_silver", lambda spark, root, name, df, partition_by=None: published.append(df))
    cleaning.clean_transactions(spark, "unused")
    assert "Rebalance" not in published[0]._jdf.queryExecution().analyzed().toString()


def test_attribution_and_history_do_not_depend_on_partitioning(spark, sf0001):
    from mercato.jobs import inputs

    raw = inputs.bronze(spark, sf0001, "financial_transactions")
    promos = C.clean_promotions(inputs.bronze(spark, sf0001, "promotions_data"))
    one = C.sales_of(C.clean_transactions(raw.repartition(1)))
    many = C.sales_of(C.clean_transactions(raw.repartition(17, F.col("entity"))))
    a = P.promotion_comparison(P.attribute_promotions(one, promos)).collect()
    b = P.promotion_comparison(P.attribute_promotions(many, promos)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    ra = FT.response_features(one, promos)
    rb = FT.response_features(many, promos)
    assert ra.exceptAll(rb).count() == 0 and rb.exceptAll(ra).count() == 0


def test_flagship_from_source_equals_published_path(spark, sf0001):
    direct = promotions.promotion_comparison_from_source(spark, sf0001).collect()
    staged = promotions.promotion_comparison(spark, sf0001).collect()
    assert sorted(map(tuple, direct)) == sorted(map(tuple, staged))


def test_overlapping_promotions_and_campaigns_add_no_rows_per_sale(spark):
    """Made-up sales of one day, in a region with three promotions, counted as campaigns too."""
    sales = spark.sql("""SELECT CONCAT('T', id) AS transaction_id, DATE'2024-05-02' AS transaction_date, 'Sale' AS transaction_type,
        CAST(id + 0.01 AS decimal(12,2)) AS amount, 'Card' AS payment_method, 'Ann' AS entity, IF(id < 90, 'North', NULL) AS region,
        '4000' AS account_code, 2024 AS transaction_year, 2 AS transaction_quarter, 5 AS transaction_month FROM range(100)""")
    promos = spark.sql("""SELECT CONCAT('P', id) AS promotion_id, 'Flash' AS promotion_type, 'Toys' AS product_category,
        CAST(IF(id = 0, NULL, id / 10) AS decimal(5,2)) AS discount_percentage, DATE'2024-05-01' AS start_date,
        DATE'2024-05-03' AS end_date, 'North' AS region, 2 AS promotion_duration_days FROM range(3)""")
    camps = promos.select(F.col("promotion_id").alias("campaign_id"), F.lit("n").alias("campaign_name"), "product_category",
                          F.col("promotion_type").alias("campaign_type"), "start_date", "end_date", "region",
                          (F.col("discount_percentage") * 1000).cast("decimal(12,2)").alias("budget"),
                          F.lit(0.1).cast("decimal(5,4)").alias("conversion_rate"))
    by_sale, added_up = P.attribute_promotions(sales, promos), P.promotion_totals(sales, promos)
    assert (by_sale.count(), added_up.count()) == (280, 4)
    for report in (P.promotion_comparison, P.promotion_lift, P.promotion_sales_by_region, P.discount_band_performance,
                   P.regional_basket_lift, P.regional_promotion_revenue, P.priority_promotion_regions,
                   lambda sp: P.promotion_summary(promos, sp), lambda sp: P.top_promotions(promos, sp)):
        assert sorted(map(str, report(by_sale).collect())) == sorted(map(str, report(added_up).collect()))
    by_sale, added_up = M.attribute_campaigns(sales, camps), M.campaign_totals(sales, camps)
    assert (by_sale.count(), added_up.count()) == (280, 4)
    for report in (M.campaign_sales_comparison, M.campaign_type_sales):
        assert sorted(map(str, report(by_sale).collect())) == sorted(map(str, report(added_up).collect()))


def test_promotion_reports_do_not_read_a_row_per_sale_and_promotion(spark, sf0001):
    for job in (promotions.regional_promotion_revenue, promotions.priority_promotion_regions, promotions.promotion_timing):
        assert not any("sales_with_" in path for path in job(spark, sf0001).inputFiles())


def test_campaign_reports_do_not_read_a_row_per_sale_and_campaign(spark, sf0001):
    for job in (campaigns.campaign_sales_comparison, campaigns.campaign_type_sales):
        assert not any("sales_with_" in path for path in job(spark, sf0001).inputFiles())


def test_history_over_several_years_and_within_a_day(spark):
    """Made-up sales of one customer; the cover by promotions is looked up once per sale."""
    sales = spark.sql("""SELECT id AS transaction_id, CAST(day AS date) AS transaction_date, CAST(amount AS decimal(12,2)) AS amount,
        'Ann' AS entity, 'North' AS region, 'Card' AS payment_method FROM VALUES ('T1', '2021-12-30', 10), ('T3', '2024-03-01', 20),
        ('T2', '2024-03-01', 30), ('T4', '2024-03-05', 40), ('T5', '2025-01-01', 50) AS t(id, day, amount)""")
    promos = spark.sql("""SELECT 'North' AS region, DATE'2024-03-04' AS start_date, DATE'2024-03-06' AS end_date,
        CAST(0.2 AS decimal(5,2)) AS discount_percentage""")
    df = FT.response_features(sales, promos)
    got = {r["transaction_id"]: (r["customer_purchase_history"], r["customer_avg_spend"], r["days_since_last_purchase"],
                                 r["has_promotion"]) for r in df.collect()}
    assert got == {"T2": (1, 10.0, 792, 0), "T3": (2, 20.0, 0, 0), "T4": (3, 20.0, 4, 1), "T5": (4, 25.0, 302, 0)}
    assert df._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter") == 1

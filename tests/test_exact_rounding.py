"""Rounded figures and grades whose exact value lies close to a limit (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mercato.functions.columns import round_quotient
from mercato.plans import campaigns, promotions


def test_quotients_are_rounded_once(spark):
    cases = [(1, 8, 0.13), (-1, 8, -0.13), (1, -8, -0.13), (-1, -8, 0.13), (50, 10001, 0.0), (50, 10000, 0.01), (0, 5, 0.0), (5, 0, None), (None, 5, None)]
    df = spark.createDataFrame([(None if a is None else Decimal(a), b) for a, b, _ in cases], "a decimal(12,2), b long").coalesce(1)
    assert [r[0] for r in df.select(round_quotient(F.col("a"), F.col("b"))).collect()] == [c[2] for c in cases]


def campaign_rows(spark, rows):
    return spark.createDataFrame(
        [(f"C{i}", "n", "Email", "Toys", "All", "N", Decimal(b), r, Decimal(c), Decimal(1)) for i, (b, r, c) in enumerate(rows)],
        "campaign_id string, campaign_name string, campaign_type string, product_category string, target_audience string, region string, "
        "budget decimal(12,2), reach long, conversion_rate decimal(5,4), cost_per_acquisition decimal(24,8)")


def test_return_on_a_campaign(spark):
    assert campaigns.campaign_roi(campaign_rows(spark, [("293043.71", 214249, "0.0766")])).first()["roi_pct"] == 460.03


def test_grades_follow_the_exact_mean(spark):
    camps = campaign_rows(spark, [("1", 1, "0.0800")] * 20001 + [("1", 1, "0.0801")]).repartition(4)
    assert campaigns.campaign_type_efficiency(camps).first()["grade"] == "excellent"
    assert campaigns.audience_performance(camps).first()["grade"] == "premium"
    assert campaigns.audience_priority(camps).first()["priority"] == "top"


def test_mean_discount_of_promotions(spark):
    day = dt.date(2024, 1, 1)
    promos = spark.createDataFrame([("P0", Decimal("0.5"), day, 3)] + [(f"P{i}", Decimal(0), day, 3) for i in range(1, 10001)],
                                   "promotion_id string, discount_percentage decimal(5,2), start_date date, promotion_duration_days int")
    attributed = spark.createDataFrame([], "promotion_id string, amount decimal(12,2), promotion_status string")
    assert promotions.promotion_duration_bands(promos, attributed).first()["avg_discount_pct"] == 0.0

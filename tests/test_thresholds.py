"""Reports that compare a mean with a threshold decide on exact sums (all rows are invented)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mercato.plans import campaigns as M
from mercato.plans import cleaning as C
from mercato.plans import exploration as E
from mercato.plans import features as FT
from tests.test_edges import CAMP, PROMO, sale, tx

D = dt.date


def campaigns(spark, rates):
    """One campaign per (type, rate)."""
    return C.clean_campaigns(spark.createDataFrame(
        [(f"C{i}", f"n{i}", kind, "Toys", "All", D(2020, 1, 1), D(2020, 1, 5), "N", Decimal("100"), 1000, Decimal(rate))
         for i, (kind, rate) in enumerate(rates)], CAMP))


def test_a_rate_of_exactly_the_limit_is_held(spark):
    df = campaigns(spark, [("X", "0.0640"), ("Y", "0.0480"), ("Y", "0.0480")])
    assert {r["campaign_type"]: r["recommendation"] for r in M.budget_recommendation(df).collect()} == {
        "X": "hold", "Y": "hold"}


def test_a_campaign_at_exactly_the_limit_is_not_replicated(spark):
    df = campaigns(spark, [("X", "0.0800"), ("Y", "0.0400"), ("Y", "0.0400")])
    assert M.campaigns_to_replicate(df).count() == 0


def test_best_type_by_a_difference_in_the_ninth_place(spark):
    # Means 0.06004455445... and 0.06004454545...
    zeta = [("Zeta", "0.0600")] * 100 + [("Zeta", "0.0645")]
    alpha = [("Alpha", "0.0600")] * 109 + [("Alpha", "0.0649")]
    assert M.campaign_summary(campaigns(spark, zeta + alpha)).first()["best_type"] == "Zeta"


def test_constant_column_has_no_correlation(spark):
    df = spark.createDataFrame([(0.1, float(i), i % 2) for i in range(99)], "a double, b double, y int").repartition(2)
    got = {r["feature"]: r["correlation"] for r in E.target_correlations(df, "y", ["a", "b"]).collect()}
    assert got["a"] is None and got["b"] is not None
    pairs = {(r["feature_x"], r["feature_y"]): r["correlation"] for r in E.correlation_matrix(df, ["a", "b"]).collect()}
    assert pairs == {("a", "a"): None, ("a", "b"): None, ("b", "a"): None, ("b", "b"): 1.0}


def test_customer_without_earlier_spending_is_kept(spark):
    sales = C.sales_of(C.clean_transactions(tx(spark, [
        sale(1, D(2025, 6, 1), 0), sale(2, D(2025, 12, 20), 50), sale(3, D(2025, 12, 21), 5, entity="New")])))
    promos = C.clean_promotions(spark.createDataFrame([], PROMO))
    rows = FT.propensity_features(sales, promos, C.clean_campaigns(spark.createDataFrame([], CAMP))).collect()
    assert [(r["customer_name"], r["total_purchases"], r["total_spent"], r["will_purchase_next_30days"])
            for r in rows] == [("Ann", 1, 0.0, 1)]

"""Approximate reports stay within their stated error against exact computations."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from mercato.jobs import inputs, sales


def test_approx_distinct_customers_within_five_percent(spark, sf001):
    got = {(r["region"], r["year"]): r for r in sales.approx_distinct_entities(spark, sf001).collect()}
    exact = {(r["region"], r["year"]): r for r in inputs.sales(spark, sf001).groupBy(
        "region", F.col("transaction_year").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("entity").alias("d")).collect()}
    assert set(got) == set(exact)
    close = 0
    for k, r in got.items():
        assert r["sales_count"] == exact[k]["n"]
        if exact[k]["d"] > 0:
            assert r["approx_customers"] >= 1
        close += abs(r["approx_customers"] - exact[k]["d"]) <= 0.05 * exact[k]["d"]
    assert close >= 0.95 * len(got)


def test_approx_quantiles_are_amounts_near_their_rank(spark, sf001):
    by_region = {}
    for r in inputs.sales(spark, sf001).select("region", "amount").collect():
        by_region.setdefault(r["region"], []).append(r["amount"])
    for r in sales.approx_sales_quantiles(spark, sf001).collect():
        vals = sorted(by_region[r["region"]])
        n = len(vals)
        assert r["sales_count"] == n
        for q, col in [(0.01, "p01"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")]:
            v = r[col]
            lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)
            assert lo < hi, f"{col} is not an amount of the region"
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n

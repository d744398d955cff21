"""Planning and restatement reports on hand-made rows (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from mercato.jobs import planning
from mercato.plans import outlook, restatements
from mercato.streaming.ingest import landing_schema

D = dt.date


def T(text):
    return dt.datetime.fromisoformat(text)


def ledger(spark, rows):
    """Landed sales from (id, date, amount, file, load time)."""
    return spark.createDataFrame([(i, d, " Sale", Decimal(a), "Card", "Ann", "North", "A1", f, t) for i, d, a, f, t in rows], landing_schema())


def test_a_correction_moves_a_sale_to_another_month(spark):
    tx = ledger(spark, [
        ("a", D(2024, 1, 30), "100", "f1", T("2024-01-31")),
        ("a", D(2024, 2, 2), "90", "f2", T("2024-02-08 00:00:00")),   # lands when January is just closed
        ("b", D(2024, 1, 5), "-10", "f1", T("2024-02-07 23:59:59")),  # just in time
        ("c", D(2024, 1, 6), "5", "f3", T("2024-06-01")),             # late, January only knows it now
        ("d", D(2024, 3, 1), "7", "f1", None),                        # without a load time: never known at a close
        ("e", D(2024, 1, 9), "1", "f1", T("2024-01-10")), ("e", D(2024, 1, 9), "2", "f1", T("2024-01-11")),
        (None, D(2024, 1, 9), "50", "f1", T("2024-01-10"))])
    got = {r["month_start"]: tuple(r)[1:] for r in restatements.monthly_revenue_restated(tx).collect()}
    assert got == {D(2024, 1, 1): (3, Decimal("112.00"), 3, Decimal("17.00"), -84.82), D(2024, 2, 1): (1, Decimal("90.00"), 1, Decimal("90.00"), 0.0),
                   D(2024, 3, 1): (0, Decimal("0.00"), 1, Decimal("7.00"), None)}


def test_late_rows_per_file(spark):
    rows = [("a", D(2024, 1, 1), "1", "f2", T("2024-01-05")), ("a", D(2024, 1, 3), "1", "f1", T("2024-01-09 12:00:00")),
            ("a", D(2024, 1, 2), "1", "f3", T("2024-02-01")),  # loses against f1
            ("a", D(2024, 1, 3), "1", "f4", T("2024-03-01")),  # the same row again, landed later
            ("b", D(2024, 5, 1), "1", "f1", T("2024-01-10")), ("b", D(2024, 6, 1), "1", "f1", T("2024-01-10")),
            ("b", D(2024, 7, 1), "1", "f3", T("2024-02-02")), ("c", None, "1", "f0", T("2024-01-01"))]
    tx = ledger(spark, rows)
    want = {("f0", T("2024-01-01"), 0, None, None), ("f2", T("2024-01-05"), 0, None, None), ("f1", T("2024-01-09 12:00:00"), 1, D(2024, 1, 1), 8),
            ("f3", T("2024-02-01"), 1, D(2024, 6, 1), -121), ("f4", T("2024-03-01"), 1, D(2024, 1, 3), 58)}
    assert set(map(tuple, restatements.late_rows_report(tx, tx).collect())) == want


def sales_by_month(spark, revenue):
    rows = [(region, D(y, m, 3), Decimal(v)) for (region, y, m), v in revenue.items()]
    return spark.createDataFrame(rows, "region string, transaction_date date, amount decimal(12,2)")


def test_forecast_follows_season_and_growth_and_ignores_later_sales(spark):
    shape = [10, 10, 10, 10, 10, 20, 10, 10, 10, 10, 40, 50]
    past = {("A", y, m): 100 * 1.2 ** (y - 2021) * shape[m - 1] for y in (2021, 2022, 2023, 2024) for m in range(1, 13)}
    past |= {("B", 2019, 5): 70, (None, 2024, 5): 70}
    later = {("A", 2025, 12): 1, ("C", 2025, 2): 5}
    known, more = (outlook.regional_sales_forecast(sales_by_month(spark, r)).collect() for r in (past, past | later))
    assert len(known) == 24 and {r["region"] for r in more} == {"A", "B"}
    forecast = {(r["region"], r["month_start"].month): r["predicted_revenue"] for r in known}
    assert forecast == {(r["region"], r["month_start"].month): r["predicted_revenue"] for r in more}
    assert forecast["A", 12] == pytest.approx(100 * 1.2 ** 4 * 50, rel=1e-6) and forecast["B", 5] == 0
    assert {r["actual_revenue"] for r in more if r["month_start"] == D(2025, 12, 1)} == {1, 0}


def test_forecast_is_close_to_repeating_last_year(spark, sf001):
    rows = planning.regional_sales_forecast(spark, sf001).collect()
    last = {(r["region"], r["month_start"].month): float(r["actual_revenue"])
            for r in planning.regional_sales_forecast(spark, sf001, D(2024, 1, 1)).collect()}
    error = sum(abs(r["predicted_revenue"] - float(r["actual_revenue"])) for r in rows)
    plain = sum(abs(last.get((r["region"], r["month_start"].month), 0.0) - float(r["actual_revenue"])) for r in rows)
    assert rows and error <= 1.1 * plain and min(r["predicted_revenue"] for r in rows) >= 0


def test_campaign_days_with_overlaps_new_year_and_a_leap_year(spark):
    rows = [("A", D(2023, 12, 30), D(2024, 1, 2)), ("A", D(2024, 1, 1), D(2024, 1, 1)), ("A", D(2024, 3, 1), D(2024, 3, 31)),
            ("A", D(2024, 3, 10), D(2024, 4, 5)), ("B", D(2024, 1, 1), D(2024, 12, 31)), (None, D(2010, 1, 1), D(2010, 1, 2))]
    camps = spark.createDataFrame(rows, "region string, start_date date, end_date date")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in outlook.campaign_time_coverage(camps).collect()}
    assert got == {("A", 2023): (2, 365, 0.55, 363), ("A", 2024): (38, 366, 10.38, 270), ("B", 2023): (0, 365, 0.0, 365), ("B", 2024): (366, 366, 100.0, 0)}
    assert outlook.campaign_time_coverage(camps.filter("region is null")).collect() == []


def test_products_on_one_side_only(spark):
    reviews = spark.createDataFrame([("P1", 5, "Positive"), ("P1", 4, "Positive"), ("P1", None, "Unknown"), ("P2", 1, "Negative"), ("P4", 5, "Positive")],
                                    "product_id string, rating long, sentiment string")
    stock = spark.createDataFrame([("P1", "W", 3, True), ("P1", None, 4, False), ("P3", "W", 9, False)],
                                  "product_id string, warehouse string, current_stock long, is_low_stock boolean")
    got = {tuple(r) for r in outlook.product_potential_report(reviews, stock).collect()}
    assert got == {("P1", 3, 2, 4.5, 2, 7, 1, 1), ("P4", 1, 1, 5.0, 0, 0, 0, 2), ("P2", 1, 0, 1.0, 0, 0, 0, 3), ("P3", 0, 0, None, 1, 9, 0, 3)}

"""Edge cases on small hand-made rows (all rows here are invented for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercato.operators.interval_join import attach_intervals
from mercato.operators.quantiles import column_percentiles, grouped_percentiles, to_long
from mercato.plans import campaigns as M
from mercato.plans import cleaning as C
from mercato.plans import features as FT
from mercato.plans import promotions as P
from mercato.plans import response as R
from mercato.plans import sales as S
from mercato.sources import landing as L

D = dt.date
TX = ("transaction_id string, transaction_date date, transaction_type string, amount decimal(12,2), "
      "payment_method string, entity string, region string, account_code string, source_file string, "
      "loaded_at timestamp")
PROMO = ("promotion_id string, product_category string, promotion_type string, discount_percentage decimal(5,2), "
         "start_date date, end_date date, region string")
CAMP = ("campaign_id string, campaign_name string, campaign_type string, product_category string, "
        "target_audience string, start_date date, end_date date, region string, budget decimal(12,2), "
        "reach bigint, conversion_rate decimal(5,4)")


def tx(spark, rows):
    return spark.createDataFrame(rows, TX)


def sale(i, d, amount, region="North", entity="Ann", ts=None):
    return (f"T{i}", d, "Sale", Decimal(str(amount)), "Card", entity, region, "A1", "f",
            ts or dt.datetime(2020, 1, 1))


def promo(pid, start, end, region="North", disc="0.10"):
    return (pid, "Toys", "Flash", Decimal(disc) if disc is not None else None, start, end, region)


# -- Landing loads ---------------------------------------------------------------------------

def landing(spark, source, lines):
    return spark.createDataFrame([(source, i + 1, line) for i, line in enumerate(lines)],
                                 "source_file string, line_number bigint, line string")


def test_csv_rows_short_long_null_tokens_and_bad_numbers(spark):
    lines = ["supplier_id,supplier_name,product_category,region,country,city,lead_time,reliability_score,quality_rating",
             "S1,Acme,Toys,North,US,Town",
             "S2,Acme,Toys,North,US,Town,5,0.5,A,extra,more",
             "S3,NULL,null,,US,Town,5,0.555,A",
             "S4,Acme,Toys,North,US,Town,five,0.5,A",
             '"S5","Acme, Ltd.",Toys,North,US,Town,+7,1,B',
             ""]
    df = landing(spark, L.SUPPLIERS_FILE, lines)
    rows = {r["supplier_id"]: r for r in L.supplier_csv_load(df).collect()}
    assert set(rows) == {"S1", "S2", "S3", "S5"}
    assert rows["S1"]["lead_time"] is None and rows["S1"]["quality_rating"] is None
    assert rows["S2"]["quality_rating"] == "A"
    assert rows["S3"]["supplier_name"] is None and rows["S3"]["product_category"] is None
    assert rows["S3"]["region"] is None and rows["S3"]["reliability_score"] == Decimal("0.56")
    assert rows["S5"]["supplier_name"] == "Acme, Ltd." and rows["S5"]["lead_time"] == 7
    rej = L.landing_rejects(df).collect()
    assert [(r["line_number"], r["reason"]) for r in rej] == [(5, "lead_time")]


def test_employee_dates_in_three_layouts(spark):
    lines = ["employee_id,name,date_of_birth,hire_date,department,job_title,salary,region,country,email",
             "E1,A,1990-06-09,04/10/2023,Sales,Analyst,100.005,East,MX,  A@X.COM ",
             "E2,B,05-Feb-1969,2023-02-30,IT,Analyst,1,East,MX,b@x.com",
             "E3,C,2020,2021-01-01,IT,Analyst,1,East,MX,c@x.com"]
    df = landing(spark, L.EMPLOYEES_FILE, lines)
    rows = {r["employee_id"]: r for r in L.employee_csv_load(df).collect()}
    assert set(rows) == {"E1"}
    assert rows["E1"]["hire_date"] == D(2023, 4, 10) and rows["E1"]["salary"] == Decimal("100.01")
    assert rows["E1"]["email"] == "  A@X.COM "
    reasons = {r["line_number"]: r["reason"] for r in L.landing_rejects(df).collect()}
    assert reasons == {3: "hire_date", 4: "date_of_birth"}
    clean = C.clean_employees(L.employee_csv_load(df), D(2026, 1, 1)).first()
    assert clean["email"] == "a@x.com" and clean["years_of_service"] == 3


def test_json_keys_match_ignoring_case(spark):
    lines = ['{"PRODUCT_ID": "P1", "WAREHOUSE": "W", "CURRENT_STOCK": 5, "LAST_RESTOCK_DATE": "2024-01-02"}',
             '{"ProductId": "P2", "warehouse": "W"}',
             '{"product_id": "P3", "current_stock": "n/a"}',
             '{"product_id": "P4", "current_stock": 2.5}',
             '{"product_id": "P5", "lead_time": null, "reorder_point": 3.0}',
             '{"product_id": "broken']
    df = landing(spark, L.INVENTORY_PREFIX + "a.json", lines)
    rows = {r["line_number"]: r for r in L.inventory_json_load(df).collect()}
    assert rows[1]["product_id"] == "P1" and rows[1]["current_stock"] == 5
    assert rows[1]["last_restock_date"] == D(2024, 1, 2)
    assert rows[2]["product_id"] is None and rows[2]["warehouse"] == "W"
    assert rows[5]["reorder_point"] == 3 and rows[5]["lead_time"] is None
    reasons = {r["line_number"]: r["reason"] for r in L.landing_rejects(df).collect()}
    assert reasons == {3: "current_stock", 4: "current_stock", 6: "malformed"}
    exact = {r["line_number"]: r for r in L.json_path_extract(df).collect()}
    assert exact[1]["product_id"] is None and exact[3]["current_stock"] is None and 6 not in exact


# -- Cleaning --------------------------------------------------------------------------------

def test_later_row_with_null_amount_does_not_win(spark):
    df = tx(spark, [sale(1, D(2020, 1, 1), 10), ("T1", D(2020, 2, 1), "Sale", None, "Card", "A", "N", "A", "f",
                                                   dt.datetime(2020, 3, 1))])
    rows = C.clean_transactions(df).collect()
    assert len(rows) == 1 and rows[0]["amount"] == Decimal("10.00")


def test_resent_row_wins_by_date_then_load_time(spark):
    df = tx(spark, [sale(1, D(2020, 1, 1), 10, ts=dt.datetime(2020, 1, 2)),
                    sale(1, D(2020, 1, 1), 20, ts=dt.datetime(2020, 1, 1)),
                    sale(2, D(2020, 1, 1), -30), sale(2, D(2019, 1, 1), 40)])
    rows = {r["transaction_id"]: r["amount"] for r in C.clean_transactions(df).collect()}
    assert rows == {"T1": Decimal("10.00"), "T2": Decimal("30.00")}


def test_gender_and_age(spark):
    df = spark.createDataFrame([(1, "A", D(1990, 5, 1), " Male", "N", "US", "X", "S", Decimal("-5")),
                                (2, "B", None, "Female", "N", "US", "X", "S", Decimal("5"))],
                               "customer_id bigint, name string, date_of_birth date, gender string, region string, "
                               "country string, city string, marital_status string, annual_income decimal(12,2)")
    rows = {r["customer_id"]: r for r in C.clean_customers(df, D(2001, 1, 1)).collect()}
    assert rows[1]["gender"] == "Unknown" and rows[1]["annual_income"] is None and rows[1]["age"] == 11
    assert rows[2]["gender"] == "Female" and rows[2]["age"] is None


def test_rating_seven_is_null_and_positive(spark):
    df = spark.createDataFrame([(1, "P", "C", "N", 7, D(2020, 1, 1), "t", "x"), (2, "P", "C", "N", 0, D(2020, 1, 1), "t", "x")],
                               "review_id bigint, product_id string, reviewer_id string, reviewer_name string, "
                               "rating bigint, review_date date, review_title string, review_text string")
    rows = {r["review_id"]: r for r in C.clean_reviews(df).collect()}
    assert rows[1]["rating"] is None and rows[1]["sentiment"] == "Positive"
    assert rows[2]["sentiment"] == "Negative"


def test_negative_budget_gives_null_budget_and_negative_cpa(spark):
    df = spark.createDataFrame([("C1", "n", "Email", "Toys", "All", D(2020, 1, 1), D(2020, 1, 5), "N",
                                 Decimal("-100"), 10, Decimal("0.5"))], CAMP)
    row = C.clean_campaigns(df).first()
    assert row["budget"] is None and row["cost_per_acquisition"] == Decimal("-20")


def test_inventory_stock_repair_and_null_date_wins(spark):
    rows = [("f", 1, "P1", "c", "r", "k", "W", None, 5, 3, D(2020, 1, 1)),
            ("f", 2, "P1", "c", "r", "k", " W", -4, 5, 3, None)]
    df = spark.createDataFrame(rows, "source_file string, line_number bigint, product_id string, product_category string, "
                                     "region string, country string, warehouse string, current_stock bigint, "
                                     "reorder_point bigint, lead_time bigint, last_restock_date date")
    out = C.clean_inventory(df).collect()
    assert len(out) == 1
    assert out[0]["last_restock_date"] is None and out[0]["current_stock"] == 0 and out[0]["is_low_stock"] is True
    first = C.clean_inventory(df.filter(F.col("line_number") == 1)).first()
    assert first["current_stock"] == 0 and first["is_low_stock"] is False


# -- Attribution ------------------------------------------------------------------------------

def test_interval_edges_and_null_regions(spark):
    sales = C.clean_transactions(tx(spark, [sale(1, D(2020, 1, 1), 10), sale(2, D(2020, 1, 10), 10),
                                            sale(3, D(2020, 1, 11), 10), sale(4, D(2020, 1, 5), 10, region=None)]))
    promos = C.clean_promotions(spark.createDataFrame([promo("P1", D(2020, 1, 1), D(2020, 1, 10)),
                                                       promo("P2", D(2020, 1, 1), D(2020, 1, 10), region=None)], PROMO))
    got = {r["transaction_id"]: r["promotion_id"] for r in P.attribute_promotions(sales, promos).collect()}
    assert got == {"T1": "P1", "T2": "P1", "T3": None, "T4": None}


def test_overlapping_promotions_repeat_a_sale_once_mode_does_not(spark):
    sales = C.clean_transactions(tx(spark, [sale(1, D(2020, 1, 5), 100)]))
    promos = C.clean_promotions(spark.createDataFrame([promo("P2", D(2020, 1, 1), D(2020, 1, 10)),
                                                       promo("P1", D(2020, 1, 1), D(2020, 1, 20))], PROMO))
    sp = P.attribute_promotions(sales, promos)
    cmp = P.promotion_comparison(sp).first()
    assert cmp["sales_count"] == 2 and cmp["revenue"] == Decimal("200.00")
    once = P.attribute_promotions_once(sales, promos).collect()
    assert len(once) == 1 and once[0]["promotion_id"] == "P1"


def test_binned_join_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    base = D(2019, 1, 1)
    sales_rows = [sale(i, base + dt.timedelta(days=int(rng.integers(0, 900))), 10,
                       region=["N", "S", None][int(rng.integers(0, 3))]) for i in range(400)]
    promo_rows = []
    for i in range(40):
        start = base + dt.timedelta(days=int(rng.integers(0, 900)))
        promo_rows.append(promo(f"P{i}", start, start + dt.timedelta(days=int(rng.integers(0, 120))),
                                region=["N", "S"][i % 2]))
    sales = C.clean_transactions(tx(spark, sales_rows))
    promos = spark.createDataFrame(promo_rows, PROMO)
    broadcast, shuffled = [sorted((r["transaction_id"], r["promotion_id"] or "") for r in attach_intervals(
        sales, promos.select("region", "start_date", "end_date", "promotion_id"), interval_cols=["promotion_id"],
        max_broadcast_rows=limit).select("transaction_id", "promotion_id").collect()) for limit in (1_000_000, 0)]
    want = []
    for s in sales.collect():
        hits = [p[0] for p in promo_rows if s["region"] is not None and p[6] == s["region"]
                and p[4] <= s["transaction_date"] <= p[5]]
        want += [(s["transaction_id"], h) for h in hits] or [(s["transaction_id"], "")]
    assert broadcast == shuffled == sorted(want)


def test_zero_day_promotion_has_no_revenue_per_day(spark):
    sales = C.clean_transactions(tx(spark, [sale(1, D(2020, 1, 1), 10)]))
    promos = C.clean_promotions(spark.createDataFrame([promo("P1", D(2020, 1, 1), D(2020, 1, 1))], PROMO))
    row = P.top_promotions(promos, P.attribute_promotions(sales, promos)).first()
    assert row["promotion_duration_days"] == 0 and row["revenue_per_day"] is None


def test_discount_bands_include_null_in_last_band(spark):
    rows = [promo("P1", D(2020, 1, 1), D(2020, 1, 31), disc="0.10"), promo("P2", D(2020, 1, 1), D(2020, 1, 31), disc="0.15"),
            promo("P3", D(2020, 1, 1), D(2020, 1, 31), disc="0.20"), promo("P4", D(2020, 1, 1), D(2020, 1, 31), disc=None)]
    promos = spark.createDataFrame(rows, PROMO)
    out = promos.select("promotion_id", P.discount_band().alias("b")).collect()
    assert {r["promotion_id"]: r["b"] for r in out} == {"P1": "10-15%", "P2": "15-20%", "P3": "20%+", "P4": "20%+"}


# -- Sales and campaigns ------------------------------------------------------------------------

def test_monthly_drop_skips_missing_month(spark):
    sales = C.clean_transactions(tx(spark, [sale(1, D(2020, 1, 5), 100), sale(2, D(2020, 3, 5), 80)]))
    row = S.monthly_sales_drops(sales).first()
    assert row["month_start"] == D(2020, 3, 1) and row["growth_pct"] == -20.0


def test_exact_rate_grades_differ_between_report_and_dashboard(spark):
    df = spark.createDataFrame([("C1", "n", "Email", "Toys", "All", D(2020, 1, 1), D(2020, 1, 5), "N",
                                 Decimal("100"), 10, Decimal("0.08"))], CAMP)
    camps = C.clean_campaigns(df)
    assert M.campaign_type_efficiency(camps).first()["grade"] == "very good"
    assert M.dash_campaign_types(camps).first()["grade"] == "excellent"


def test_budget_reallocation_rescales(spark):
    rows = [("A", "n", "T1", "c", "a", D(2020, 1, 1), D(2020, 1, 2), "N", Decimal("500"), 10, Decimal("0.10")),
            ("B", "n", "T2", "c", "a", D(2020, 1, 1), D(2020, 1, 2), "N", Decimal("300"), 10, Decimal("0.06")),
            ("C", "n", "T3", "c", "a", D(2020, 1, 1), D(2020, 1, 2), "N", Decimal("200"), 10, Decimal("0.02"))]
    camps = C.clean_campaigns(spark.createDataFrame(rows, CAMP))
    out = {r["campaign_type"]: (r["recommendation"], r["recommended_pct"]) for r in M.budget_reallocation(camps).collect()}
    assert out == {"T1": ("raise 30%", 60.75), "T2": ("hold", 28.04), "T3": ("cut 40%", 11.21)}


# -- Features and models ----------------------------------------------------------------------------

def test_history_segments(spark):
    df = spark.createDataFrame([(2,), (3,), (10,), (1001,)], "h bigint")
    got = [r[0] for r in df.select(R.history_segment(F.col("h"))).collect()]
    assert got == ["new", "occasional", "regular", None]


def test_later_sales_never_change_history(spark):
    promos = spark.createDataFrame([promo("P1", D(2020, 1, 1), D(2020, 1, 3))], PROMO)
    rows = [sale(1, D(2020, 1, 1), 10), sale(2, D(2020, 1, 1), 20), sale(3, D(2020, 1, 4), 30), sale(4, D(2020, 1, 9), 40)]
    before = {r["transaction_id"]: r for r in FT.response_features(C.clean_transactions(tx(spark, rows)), promos).collect()}
    rows[3] = sale(4, D(2020, 1, 9), 400)
    after = {r["transaction_id"]: r for r in FT.response_features(C.clean_transactions(tx(spark, rows)), promos).collect()}
    assert set(before) == {"T2", "T3", "T4"}
    assert before["T2"]["customer_purchase_history"] == 1 and before["T2"]["days_since_last_purchase"] == 0
    assert before["T3"]["customer_avg_spend"] == 15.0 and before["T3"]["days_since_last_purchase"] == 3
    assert before["T2"]["has_promotion"] == 1 and before["T3"]["has_promotion"] == 0
    for k in ("T2", "T3", "T4"):
        assert before[k]["customer_avg_spend"] == after[k]["customer_avg_spend"]


@pytest.mark.parametrize("n", [1, 2, 7, 500])
def test_exact_quantiles_match_numpy(spark, n):
    rng = np.random.default_rng(n)
    vals = rng.integers(0, 20, n).astype(float)
    df = spark.createDataFrame([(float(v), None) for v in vals], "x double, y double")
    got = column_percentiles(df, ["x", "y"], [0, 0.2, 0.25, 0.5, 0.99, 1])
    assert np.allclose(got["x"], np.percentile(vals, [0, 20, 25, 50, 99, 100]))
    assert got["y"] == [None] * 6
    grouped = grouped_percentiles(to_long(df.withColumn("g", F.lit(1)), ["x"], group="g"), [0.5])
    assert np.isclose(grouped["1"][0], np.median(vals))


def test_least_squares_match_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 3))
    y = 2 + x @ np.array([1.0, -2.0, 0.5]) + rng.normal(scale=0.1, size=200)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)],
                               "a double, b double, c double, amount double")
    scale, b0, w = R.fit_least_squares(df, ["a", "b", "c"])
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    design = np.column_stack([np.ones(200), z])
    coef = np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.isclose(b0, coef[0]) and np.allclose(w, coef[1:])
    _, rb0, rw = R.fit_least_squares(df, ["a", "b", "c"], alpha=1.0)
    reg = design.T @ design + np.diag([0, 1, 1, 1])
    assert np.allclose(np.r_[rb0, rw], np.linalg.solve(reg, design.T @ y))


def test_landing_files_read_from_disk(spark, tmp_path):
    inv = tmp_path / "landing" / "inventory"
    inv.mkdir(parents=True)
    (inv / "a.json").write_text('{"product_id": "P1", "current_stock": 3}\n{"PRODUCT_ID": "P2"}\n')
    (tmp_path / "landing" / "supplier_information.csv").write_text("supplier_id,supplier_name\nS1,\"A, B\"\n\n")
    lines = L.read_landing_files(spark, str(tmp_path))
    got = sorted((r["source_file"], r["line_number"], r["line"]) for r in lines.collect())
    assert ("landing/inventory/a.json", 2, '{"PRODUCT_ID": "P2"}') in got
    assert [r["product_id"] for r in L.inventory_json_load(lines).orderBy("line_number").collect()] == ["P1", "P2"]
    assert [r["supplier_name"] for r in L.supplier_csv_load(lines).collect()] == ["A, B"]

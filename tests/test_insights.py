"""Sales insights, the quarantine of cleaning and cluster quality on hand-made rows (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest

from mercato.plans import insights
from mercato.plans import sales as S
from mercato.plans.cleaning import SURVIVORS, clean_inventory, clean_promotions, clean_transactions, sales_of
from mercato.plans.quarantine import dropped_rows
from mercato.streaming.ingest import landing_schema

D = dt.date
LANDED = dt.datetime(2024, 1, 1)
PROMOTION = ("promotion_id string, product_category string, promotion_type string, discount_percentage decimal(5,2), "
             "start_date date, end_date date, region string")
CUSTOMER = "customer_id bigint, name string, date_of_birth date, region string"


def sales(spark, rows):
    """Sales from (date, amount, entity, region)."""
    return sales_of(clean_transactions(spark.createDataFrame(
        [(f"T{i}", d, "Sale", Decimal(a), "Card", e, r, "A1", "f", LANDED) for i, (d, a, e, r) in enumerate(rows)], landing_schema())))


def test_change_of_revenue_is_split_without_rest(spark):
    df = sales(spark, [
        (D(2020, 5, 1), "10", "Ann", "North"), (D(2021, 5, 1), "4", "Ann", "North"),   # stays and spends less
        (D(2023, 5, 1), "7", "Ann", "North"),                                           # comes back
        (D(2020, 1, 1), "0", "Bob", "North"),                                           # a sale of nothing makes a customer too
        (D(2021, 1, 1), "5", None, "North"), (D(2021, 1, 1), "3", "Ann", None), (D(2024, 2, 1), "9", "Ann", "North")])
    got = {(r["region"], r["year"]): tuple(r)[2:] for r in insights.sales_change_drivers(df, D(2024, 12, 31)).collect()}
    money = {k: tuple(int(x) for x in v) for k, v in got.items()}
    assert money == {
        ("North", 2020): (10, 0, 10, 0, 0, 0, 0, 2, 0, 0, 0),
        ("North", 2021): (9, 10, 0, 0, 0, -6, 5, 0, 0, 1, 1),
        ("North", 2022): (0, 9, 0, 0, -4, 0, -5, 0, 0, 1, 0),
        ("North", 2023): (7, 0, 0, 7, 0, 0, 0, 0, 1, 0, 0),  # 2024 has not ended
        (None, 2021): (3, 0, 3, 0, 0, 0, 0, 1, 0, 0, 0), (None, 2022): (0, 3, 0, 0, -3, 0, 0, 0, 0, 1, 0)}


def test_promoted_days_against_the_free_days_of_their_month(spark):
    df = sales(spark, [(D(2024, 1, 30), "30", "Ann", "North"), (D(2024, 1, 31), "10", "Ann", "North"),
                       (D(2024, 2, 1), "8", "Ann", "North"), (D(2024, 2, 4), "6", "Bob", None)])
    promos = clean_promotions(spark.createDataFrame([
        ("a", "Toys", "Flash", None, D(2024, 1, 1), D(2024, 1, 30), "North"), ("b", "Toys", "Flash", None, D(2024, 1, 30), D(2024, 2, 2), "North"),
        ("c", "Food", "Flash", None, D(2024, 2, 2), D(2024, 2, 2), "North"), ("d", None, "Flash", None, D(2024, 2, 3), D(2024, 2, 3), "North"),
        ("e", "Books", "Flash", None, D(2024, 3, 1), D(2024, 3, 2), "North"), ("f", "Games", "Flash", None, D(2024, 2, 2), D(2024, 2, 2), None),
        ("g", "Food", "Flash", None, D(2024, 2, 4), D(2024, 2, 4), "South")], PROMOTION))
    got = {r["product_category"]: tuple(r)[1:] for r in insights.promotion_category_lift(df, promos).collect()}
    # January has two days within the sales, both promoted. In February only the 4th is free in the North, without sales there.
    assert got == {"Toys": (2, 2, 1, Decimal("8.00"), 0.0, 0.0, None, None), "Food": (2, 0, 0, Decimal("0.00"), 0.0, 0.0, None, None)}
    more = sales(spark, [(D(2024, 2, 1), "8", "Ann", "North"), (D(2024, 2, 2), "9", "Ann", "North"), (D(2024, 2, 5), "4", "Ann", "North")])
    food = {r["product_category"]: tuple(r)[1:] for r in insights.promotion_category_lift(more, promos).collect()}["Food"]
    assert food == (2, 0, 1, Decimal("9.00"), 0.5, 2.0, 100.0, 350.0)
    assert insights.promotion_category_lift(sales(spark, []), promos).count() == 0


def test_buyers_by_name_and_region(spark):
    customers = spark.createDataFrame([
        (1, "Ann", D(2000, 12, 31), "North"), (2, "Bob", D(1980, 1, 1), "North"), (3, "Bob", D(2010, 1, 1), "South"),
        (4, "Bob", D(1950, 1, 1), "South"), (5, "Cyd", None, None), (6, None, D(1950, 1, 1), "North")], CUSTOMER)
    df = sales(spark, [(D(2018, 1, 1), "1", "Ann", "South"), (D(2017, 12, 31), "2", "Ann", None), (D(2017, 1, 1), "1", "Ann", "North"),
                       (D(2016, 1, 1), "3", "Bob", "North"), (D(2031, 1, 1), "3", "Bob", "North"), (D(2016, 1, 1), "4", "Bob", "South"),
                       (D(2016, 1, 1), "5", "Bob", None), (D(2016, 1, 1), "6", "Cyd", "North"), (D(2016, 1, 1), "7", None, "North"),
                       (D(2016, 1, 1), "8", "bob", "North")])
    got = {r["audience"]: tuple(r)[1:] for r in insights.sales_by_age_audience(df, customers).collect()}
    assert got == {"young adults": (1, 1, Decimal(1), 1.0), "minors": (1, 2, Decimal(3), 1.5), "professionals": (1, 1, Decimal(3), 3.0),
                   "seniors": (1, 1, Decimal(3), 3.0), "ambiguous": (0, 2, Decimal(9), 4.5), "unknown age": (1, 1, Decimal(6), 6.0),
                   "no record": (0, 2, Decimal(15), 7.5)}


def test_a_period_may_cut_its_first_month(spark):
    df = sales(spark, [(D(2023, 3, 14), "1", "Ann", "North"), (D(2023, 3, 15), "2", "Ann", "South"), (D(2024, 3, 15), "3", "Ann", None),
                       (D(2024, 3, 16), "99", "Ann", "West")])
    got = {(r["sheet"], r["position"]): (r["label"], r["sales_count"], int(r["revenue"])) for r in S.sales_dashboard_sheets(df, D(2024, 3, 15)).collect()}
    assert got == {
        ("last_12_months", 1): ("2023-03", 1, 2), ("last_12_months", 2): ("2024-03", 1, 3), ("last_24_months", 1): ("2023-03", 2, 3),
        ("last_24_months", 2): ("2024-03", 1, 3), ("all_history", 1): ("2023-03", 2, 3), ("all_history", 2): ("2024-03", 1, 3),
        ("current_year", 1): ("2024-03", 1, 3), ("regions", 1): (None, 1, 3), ("regions", 2): ("South", 1, 2), ("regions", 3): ("North", 1, 1),
        ("payment_methods", 1): ("Card", 3, 6)}


def test_dropped_rows_keep_their_reason_and_their_columns(spark):
    day = D(2024, 1, 1)
    tx = spark.createDataFrame([
        ("a", day, "Sale", Decimal(5), "Card", "Ann", None, "A1", "f2", LANDED), ("a", day, " Sale", Decimal(5), "Card", "Ann ", None, "A1", "f1", None),
        ("a", day, "Sale", Decimal(-5), "Card", "Ann", None, "A1", "f1", LANDED), ("a", None, "Sale", Decimal(5), "Card", "Ann", None, "A1", "f1", LANDED),
        (None, day, "Sale", Decimal(5), "Card", "Ann", None, "A1", "f1", LANDED), ("b", day, "Sale", Decimal(5), "Card", "Ann", None, "A1", "f1", LANDED)],
        landing_schema())
    dropped = dropped_rows(tx, SURVIVORS["transactions"])
    assert dropped.columns == [*tx.columns, "record_id", "reason"]
    assert sorted((str(r["record_id"]), r["reason"], r["transaction_type"]) for r in dropped.collect()) == [
        ("None", "missing value", "Sale"), ("a", "copy", " Sale"), ("a", "missing value", "Sale"), ("a", "other version", "Sale")]
    promos = spark.createDataFrame([("a", "Toys", "x", None, D(2024, 2, 1), day, "N"), ("a", "Toys", "x", None, day, None, "N"),
                                    ("a", "Toys", "x", None, day, day, "N")], PROMOTION)
    assert sorted(r["reason"] for r in dropped_rows(promos, SURVIVORS["promotions"]).collect()) == ["missing value", "reversed dates"]


def test_dropped_and_kept_inventory_add_up(spark):
    rows = [("f", 1, " P1", "Toys", "N", "US", "W", 1, 1, 1, None), ("f", 2, "P1 ", "Toys", "N", "US", " W", 1, 1, 1, None),
            ("f", 3, "P1", "Toys", "N", "US", None, 1, 1, 1, None), ("f", 4, "P1", "Toys", "N", "US", "W", 1, 1, 1, D(2024, 1, 1)),
            ("f", 5, None, "Toys", "N", "US", "W", 1, 1, 1, None)]
    loaded = spark.createDataFrame(rows, "source_file string, line_number bigint, product_id string, product_category string, region string, "
                                   "country string, warehouse string, current_stock bigint, reorder_point bigint, lead_time bigint, last_restock_date date")
    dropped = dropped_rows(loaded, SURVIVORS["inventory"]).collect()
    assert {(r["line_number"], r["record_id"], r["reason"]) for r in dropped} == {
        (2, "P1", "copy"), (4, "P1", "other version"), (5, None, "missing value")}
    assert clean_inventory(loaded).count() + len(dropped) == len(rows)

"""Jobs accept another reporting date or period than the usual one."""

from __future__ import annotations

import datetime as dt

from mercato.jobs import cleaning, features, sales


def test_reports_follow_their_date_and_period(spark, sf0001):
    day = dt.date(2020, 1, 1)
    usual, early = (features.customer_rfm(spark, sf0001, *given) for given in ((), (day,)))
    orders, early_orders = (t.agg({"frequency": "sum"}).first()[0] for t in (usual, early))
    assert 0 < early_orders < orders
    assert features.customer_rfm(spark, sf0001).agg({"frequency": "sum"}).first()[0] == orders
    months = {r["month_start"] for r in sales.dash_monthly_sales(spark, sf0001, "current_year", day).collect()}
    assert months and {m.year for m in months} == {2020}
    ages = [cleaning.clean_customers(spark, sf0001, *given).agg({"age": "max"}).first()[0] for given in ((day,), ())]
    assert ages[1] - ages[0] == 6

"""Bronze to silver: drop incomplete rows, keep one row per key, repair columns.

Every job follows the same three steps, in this order: rows missing a required
column are dropped; one row per key survives, chosen by an explicit total order
(:class:`Survivor`); then the columns are repaired in a
single projection. A repaired value that is out of range becomes NULL ("guarded")
while its row stays. Derived columns (sentiment, cost per acquisition, low stock)
read the raw landed values. Each job shuffles once, on its key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.functions.columns import trim_spaces
from mercato.operators.dedupe import keep_first

DEFAULT_AS_OF = dt.date(2026, 1, 1)


def _guard(c: str, valid: Column) -> Column:
    return F.when(valid, F.col(c)).alias(c)


def _trimmed(c: str) -> Column:
    return trim_spaces(c).alias(c)


def _year_gap(as_of: dt.date, c: str) -> Column:
    return (F.lit(as_of.year) - F.year(F.col(c))).cast("int")


SILVER_TRANSACTION_COLS = ["transaction_id", "transaction_date", "transaction_type", "amount", "payment_method",
                           "entity", "region", "account_code", "transaction_year", "transaction_quarter",
                           "transaction_month"]

TRANSACTION_COLS = ["transaction_id", "transaction_date", "transaction_type", "amount", "payment_method", "entity",
                    "region", "account_code"]

# Columns that say where a row came from, not what it says.
ORIGIN_COLS = ["source_file", "line_number", "loaded_at"]


@dataclass(frozen=True)
class Survivor:
    """Which rows of a bronze table can be kept, and which one of those with the same key is.

    ``first`` gives the leading sort columns with their order; all other columns follow, ascending with NULL
    last. With ``trimmed``, text counts without its outer spaces, in the key too.
    """
    keys: tuple[str, ...]
    first: dict[str, Callable[[Column], Column]]
    required: tuple[str, ...] = field(default=())
    interval: bool = False
    trimmed: bool = False

    def value(self, df: DataFrame, c: str) -> Column:
        return trim_spaces(c) if self.trimmed and df.schema[c].dataType.typeName() == "string" else F.col(c)

    def key_columns(self, df: DataFrame) -> list[Column]:
        return [self.value(df, c) for c in self.keys]

    def order(self, df: DataFrame) -> list[Column]:
        rest = [c for c in df.columns if c not in self.keys and c not in self.first]
        rest.sort(key=lambda c: c in ORIGIN_COLS)  # where a row came from decides last
        return ([by(self.value(df, c)) for c, by in self.first.items()]
                + [F.asc_nulls_last(self.value(df, c)) for c in rest])

    def flaw(self) -> Column:
        """Why a row cannot be kept: a missing value or reversed dates; NULL if it can."""
        missing = F.lit(False)
        for c in (self.keys[0], *self.required):
            missing = missing | F.col(c).isNull()
        reason = F.when(missing, "missing value")
        return reason.when(F.col("start_date") > F.col("end_date"), "reversed dates") if self.interval else reason

    def complete(self, df: DataFrame) -> DataFrame:
        return df.filter(self.flaw().isNull())

    def keep(self, df: DataFrame) -> DataFrame:
        return keep_first(self.complete(df), self.key_columns(df), self.order(df))


_DATES = ("start_date", "end_date")
_EARLIEST_START = {"start_date": F.asc_nulls_last, "end_date": F.desc_nulls_last}

# By silver table.
SURVIVORS = {
    "transactions": Survivor(("transaction_id",), dict.fromkeys(("transaction_date", "loaded_at", "amount"), F.desc_nulls_last),
                             required=("transaction_date", "amount")),
    "promotions": Survivor(("promotion_id",), _EARLIEST_START, required=_DATES, interval=True),
    "campaigns": Survivor(("campaign_id",), _EARLIEST_START, required=_DATES, interval=True),
    "customers": Survivor(("customer_id",), {"name": F.asc_nulls_last}),
    "reviews": Survivor(("review_id",), {"review_date": F.desc_nulls_last}, required=("product_id", "review_date")),
    "service_interactions": Survivor(("interaction_id",), {"interaction_date": F.desc_nulls_last}, required=("interaction_date",)),
    "inventory": Survivor(("product_id", "warehouse"), {"last_restock_date": F.desc_nulls_first}, trimmed=True),
    "stores": Survivor(("store_id",), {"store_name": F.asc_nulls_last}, trimmed=True),
    "shipments": Survivor(("shipment_id",), {"ship_date": F.desc_nulls_last}, required=("ship_date",)),
    "suppliers": Survivor(("supplier_id",), {"supplier_name": F.asc_nulls_last}),
    "employees": Survivor(("employee_id",), {"hire_date": F.asc_nulls_last}),
}


def transaction_order(df: DataFrame) -> list[Column]:
    """The survivor order among rows of one transaction id: latest date, then latest
    load, then largest amount, then the other columns ascending with NULL last."""
    return SURVIVORS["transactions"].order(df)


def complete_transactions(df: DataFrame) -> DataFrame:
    """Rows with an id, a date and an amount."""
    return SURVIVORS["transactions"].complete(df)


def repair_transactions(kept: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Silver columns of chosen rows: absolute amount, trimmed text, calendar parts
    (plus the ``carry`` columns unchanged)."""
    d = F.col("transaction_date")
    return kept.select(
        "transaction_id", "transaction_date", _trimmed("transaction_type"),
        F.abs(F.col("amount")).alias("amount"),
        _trimmed("payment_method"), _trimmed("entity"), _trimmed("region"), _trimmed("account_code"),
        F.year(d).cast("int").alias("transaction_year"),
        F.quarter(d).cast("int").alias("transaction_quarter"),
        F.month(d).cast("int").alias("transaction_month"),
        *(carry or []),
    )


def clean_transactions(df: DataFrame) -> DataFrame:
    """Silver transactions: one row per id (latest date, then latest load, then largest amount).

    Where a row came from decides only between rows that are otherwise equal, so it is left out.
    """
    return repair_transactions(SURVIVORS["transactions"].keep(df.drop("source_file", "line_number")))


def sales_of(tx: DataFrame) -> DataFrame:
    """The sales: silver transactions whose type is exactly 'Sale'."""
    return tx.filter(F.col("transaction_type") == F.lit("Sale"))


def complete_intervals(df: DataFrame, key: str) -> DataFrame:
    """Rows with an id and a start date on or before their end date."""
    return df.filter(F.col(key).isNotNull() & (F.col("start_date") <= F.col("end_date")))


def clean_promotions(df: DataFrame) -> DataFrame:
    """Silver promotions: valid intervals, earliest start per id, guarded discount."""
    kept = SURVIVORS["promotions"].keep(df)
    disc = F.col("discount_percentage")
    return kept.select(
        "promotion_id", _trimmed("product_category"), _trimmed("promotion_type"),
        _guard("discount_percentage", (disc >= 0) & (disc <= 1)),
        "start_date", "end_date", _trimmed("region"),
        F.datediff(F.col("end_date"), F.col("start_date")).cast("int").alias("promotion_duration_days"),
    )


def clean_campaigns(df: DataFrame) -> DataFrame:
    """Silver campaigns: valid intervals, earliest start per id, guarded budget/reach/rate, CPA."""
    kept = SURVIVORS["campaigns"].keep(df)
    budget, reach, rate = F.col("budget"), F.col("reach"), F.col("conversion_rate")
    cpa = F.when((reach > 0) & (rate > 0),
                 F.round(budget / (reach.cast("decimal(20,0)") * rate), 8)).cast("decimal(24,8)")
    return kept.select(
        "campaign_id", _trimmed("campaign_name"), _trimmed("campaign_type"), _trimmed("product_category"),
        _trimmed("target_audience"), "start_date", "end_date", _trimmed("region"),
        _guard("budget", budget > 0), _guard("reach", reach > 0),
        _guard("conversion_rate", (rate >= 0) & (rate <= 1)),
        F.datediff(F.col("end_date"), F.col("start_date")).cast("int").alias("campaign_duration_days"),
        cpa.alias("cost_per_acquisition"),
    )


# Genders kept as landed; anything else becomes 'Unknown'.
GENDERS = ["Male", "Female", "Other"]


def clean_customers(df: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    kept = SURVIVORS["customers"].keep(df)
    return kept.select(
        "customer_id", _trimmed("name"), "date_of_birth",
        F.when(F.col("gender").isin(*GENDERS), F.col("gender")).otherwise(F.lit("Unknown")).alias("gender"),
        _trimmed("region"), _trimmed("country"), _trimmed("city"), _trimmed("marital_status"),
        _guard("annual_income", F.col("annual_income") > 0),
        _year_gap(as_of, "date_of_birth").alias("age"),
    )


def complete_reviews(df: DataFrame) -> DataFrame:
    """Rows with an id, a product and a date."""
    return df.dropna(subset=["review_id", "product_id", "review_date"])


def clean_reviews(df: DataFrame) -> DataFrame:
    kept = SURVIVORS["reviews"].keep(df)
    r = F.col("rating")
    sentiment = (F.when(r >= 4, "Positive").when(r == 3, "Neutral").when(r <= 2, "Negative")
                 .otherwise("Unknown"))
    return kept.select(
        "review_id", _trimmed("product_id"), _trimmed("reviewer_id"), _trimmed("reviewer_name"),
        _guard("rating", (r >= 1) & (r <= 5)), "review_date", _trimmed("review_title"),
        _trimmed("review_text"), sentiment.alias("sentiment"),
    )


def clean_service_interactions(df: DataFrame) -> DataFrame:
    kept = SURVIVORS["service_interactions"].keep(df)
    sat = F.col("customer_satisfaction")
    return kept.select(
        "interaction_id", "interaction_date", _trimmed("interaction_type"), _trimmed("issue_category"),
        _trimmed("description"), _guard("duration_minutes", F.col("duration_minutes") > 0),
        _trimmed("resolution_status"), _trimmed("follow_up_required"),
        _guard("customer_satisfaction", (sat >= 1) & (sat <= 5)),
    )


INVENTORY_COLS = ["product_id", "product_category", "region", "country", "warehouse", "current_stock",
                  "reorder_point", "lead_time", "last_restock_date"]


def clean_inventory(loaded: DataFrame) -> DataFrame:
    """Silver inventory from the loaded inventory rows: one row per (product, warehouse)."""
    kept = SURVIVORS["inventory"].keep(loaded.select(*INVENTORY_COLS))
    stock, reorder = F.col("current_stock"), F.col("reorder_point")
    return kept.select(
        *[_trimmed(c) for c in ("product_id", "product_category", "region", "country", "warehouse")],
        F.when(stock.isNull() | (stock < 0), F.lit(0).cast("bigint")).otherwise(stock).alias("current_stock"),
        _guard("reorder_point", reorder > 0), _guard("lead_time", F.col("lead_time") > 0),
        "last_restock_date",
        F.coalesce(stock <= reorder, F.lit(False)).alias("is_low_stock"),
    )


STORE_COLS = ["store_id", "store_name", "store_type", "region", "country", "city", "address", "postal_code",
              "square_footage", "employee_count"]


def clean_stores(loaded: DataFrame) -> DataFrame:
    """Silver stores from the loaded store rows: one row per trimmed store id."""
    kept = SURVIVORS["stores"].keep(loaded.select(*STORE_COLS))
    return kept.select(
        *[_trimmed(c) for c in STORE_COLS[:7]], "postal_code", _guard("square_footage", F.col("square_footage") > 0),
        _guard("employee_count", F.col("employee_count") > 0),
    )


def clean_shipments(df: DataFrame) -> DataFrame:
    kept = SURVIVORS["shipments"].keep(df)
    return kept.select(
        "shipment_id", "order_id", "ship_date", "estimated_delivery", _trimmed("shipping_method"),
        _trimmed("status"), _guard("shipping_cost", F.col("shipping_cost") >= 0),
        _trimmed("destination_region"), _trimmed("destination_country"), _trimmed("carrier"),
        F.datediff(F.col("estimated_delivery"), F.col("ship_date")).cast("int").alias("estimated_delivery_days"),
    )


SUPPLIER_COLS = ["supplier_id", "supplier_name", "product_category", "region", "country", "city", "lead_time",
                 "reliability_score", "quality_rating"]


def clean_suppliers(loaded: DataFrame) -> DataFrame:
    """Silver suppliers from the loaded supplier rows: one row per supplier id."""
    kept = SURVIVORS["suppliers"].keep(loaded.select(*SUPPLIER_COLS))
    rel = F.col("reliability_score")
    return kept.select(
        "supplier_id", _trimmed("supplier_name"), _trimmed("product_category"), _trimmed("region"),
        _trimmed("country"), _trimmed("city"), _guard("lead_time", F.col("lead_time") > 0),
        _guard("reliability_score", (rel >= 0) & (rel <= 1)), _trimmed("quality_rating"),
    )


EMPLOYEE_COLS = ["employee_id", "name", "date_of_birth", "hire_date", "department", "job_title", "salary",
                 "region", "country", "email"]


def clean_employees(loaded: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Silver employees from the loaded employee rows: one row per id, earliest hire."""
    kept = SURVIVORS["employees"].keep(loaded.select(*EMPLOYEE_COLS))
    return kept.select(
        "employee_id", _trimmed("name"), "date_of_birth", "hire_date", _trimmed("department"),
        _trimmed("job_title"), _guard("salary", F.col("salary") > 0), _trimmed("region"),
        _trimmed("country"), F.lower(trim_spaces("email")).alias("email"),
        _year_gap(as_of, "hire_date").alias("years_of_service"),
    )

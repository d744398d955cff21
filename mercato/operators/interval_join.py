"""Attach to each fact every interval of the same key that covers its date.

A promotion or campaign covers a sale when their regions are equal and non-null and
``start <= sale date <= end``. With only a handful of regions an equi-join on region
alone compares every sale with every interval of its region, and a shuffle on region
would put a whole region in one task. So each interval is exploded into the calendar
months it touches and the join key becomes ``(region, month)``: a sale lives in exactly
one month, so every (sale, interval) pair is produced once, and the exact date test
stays as the join's residual condition.

The interval side is reference data (hundreds to thousands of rows). It is broadcast
only after its exploded rows and their size have been measured against limits; beyond
them the join shuffles on ``(region, day)``, which spreads even a hot region over many
tasks, and adaptive execution may still pick a broadcast at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest exploded interval table that is broadcast.
MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 128 * 2**20

_BIN = "__iv_month"


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether ``df`` may go to every executor, by its row count and the length of its rows as JSON."""
    size = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("bytes")).first()
    return size["rows"] <= max_rows and (size["bytes"] or 0) <= max_bytes


def explode_months(intervals: DataFrame, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """One row per interval and calendar month it touches, in column ``__iv_month``."""
    return intervals.withColumn(
        _BIN,
        F.explode(F.sequence(F.trunc(F.col(start), "month"), F.trunc(F.col(end), "month"),
                             F.expr("INTERVAL 1 MONTH"))),
    )


def attach_intervals(facts: DataFrame, intervals: DataFrame, *, fact_key: str = "region",
                     fact_date: str = "transaction_date", interval_key: str = "region",
                     start: str = "start_date", end: str = "end_date",
                     interval_cols: Sequence[str] = (), how: str = "left",
                     max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Join ``facts`` to the ``intervals`` covering them.

    ``interval_cols`` are the interval columns to carry (already renamed so they do not
    clash with fact columns). ``how='left'`` keeps uncovered facts once with NULLs;
    ``how='inner'`` keeps covered pairs only.
    """
    keep = list(dict.fromkeys([*interval_cols]))
    iv = (intervals
          .filter(F.col(interval_key).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull()
                  & (F.col(start) <= F.col(end)))
          .select(F.col(interval_key).alias("__iv_key"), F.col(start).alias("__iv_start"),
                  F.col(end).alias("__iv_end"), *keep))
    months = explode_months(iv, "__iv_start", "__iv_end")
    if fits_broadcast(months, max_broadcast_rows):
        side, fact_bin = F.broadcast(months), F.trunc(F.col(fact_date), "month")
    else:
        side, fact_bin = explode_days(iv, "__iv_start", "__iv_end", _BIN), F.col(fact_date)
    f = facts.withColumn("__fact_bin", fact_bin)
    cond = ((f[fact_key] == side["__iv_key"]) & (f["__fact_bin"] == side[_BIN])
            & (f[fact_date] >= side["__iv_start"]) & (f[fact_date] <= side["__iv_end"]))
    out = f.join(side, cond, how)
    return out.drop("__fact_bin", "__iv_key", "__iv_start", "__iv_end", _BIN)


def explode_days(intervals: DataFrame, start: str = "start_date", end: str = "end_date",
                 day: str = "__iv_day") -> DataFrame:
    """One row per interval and day it covers (inclusive)."""
    return intervals.withColumn(day, F.explode(F.sequence(F.col(start), F.col(end))))


def attach_daily(facts: DataFrame, daily: DataFrame, *, fact_key: str = "region",
                 fact_date: str = "transaction_date", daily_key: str = "__iv_key",
                 daily_day: str = "__iv_day", how: str = "left",
                 max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Equi-join facts to a table with at most one row per (key, day).

    Used after intervals have been reduced to one row per region and day (the first
    covering promotion, or the largest covering discount): the join is then a plain
    equi-join on ``(region, date)`` that never multiplies facts. The daily table is
    bounded by the reference data (intervals times their length); it is broadcast only
    when counted under the limit, otherwise both sides shuffle on ``(region, date)``.
    """
    side = F.broadcast(daily) if fits_broadcast(daily, max_broadcast_rows) else daily
    cond = (facts[fact_key] == side[daily_key]) & (facts[fact_date] == side[daily_day])
    return facts.join(side, cond, how).drop(daily_key, daily_day)

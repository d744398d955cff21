"""Exact quantiles without gathering a column in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in the task that
finishes the aggregation, which does not survive a column of hundreds of millions of
distinct values. Here exact order statistics are found in three distributed passes,
for several groups at once (groups are columns of a table, or classes of a label):

1. one aggregate per group: count, min, max and ``percentile_approx`` at ``p - d`` and
   ``p + d`` for each wanted ``p``, which bracket the exact ranks;
2. one aggregate checks each bracket by counting the values below and inside it; a
   bracket that does not hold its rank is widened to the group's min or max (this only
   happens in groups smaller than the approximation's accuracy, so it stays cheap);
3. only the values inside the brackets are grouped by value, so a bracket holds a few
   thousand distinct values however many rows share them, and a running count over
   that small table gives the exact value at each rank.

The brackets of a group travel as one array, so no pass repeats a value per rank.

Only the requested numbers reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

APPROX_ACCURACY = 10_000

_G, _V = "__g", "__v"


def to_long(df: DataFrame, cols: Sequence[str], group: str | None = None) -> DataFrame:
    """Long form ``(__g, __v)``: one row per value of each column (group = column name),
    or, with ``group``, one row per value of the single column in ``cols`` grouped by
    the text of ``group``."""
    if group is not None:
        (col,) = cols
        return df.select(F.col(group).cast("string").alias(_G), F.col(col).cast("double").alias(_V))
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias(_G), F.col(c).cast("double").alias(_V)) for c in cols]))
    return df.select(pairs.alias("__p")).select(f"__p.{_G}", f"__p.{_V}")


def _ranks_for(n: int, probs: Sequence[float]) -> list[int]:
    out = set()
    for p in probs:
        pos = p * (n - 1)
        out.add(math.floor(pos))
        out.add(math.ceil(pos))
    return sorted(out)


def _with_brackets(vals: DataFrame, plan: dict[str | None, list[tuple]]) -> DataFrame:
    """Each value with the array of its group's brackets: rank, bounds, and values below the lower one."""
    rows = vals.sparkSession.createDataFrame(
        list(plan.items()), "g string, brackets array<struct<r:bigint,lo:double,hi:double,below:bigint>>")
    return vals.join(F.broadcast(rows), vals[_G].eqNullSafe(rows["g"])).drop("g")


def grouped_percentiles(long: DataFrame, probs: Sequence[float],
                        accuracy: int = APPROX_ACCURACY) -> dict[str | None, list[float | None]]:
    """Percentiles with linear interpolation (position ``p * (n - 1)``) per group of a
    long-form ``(__g, __v)`` table. NULL values are ignored; an empty group gives None."""
    vals = long.filter(F.col(_V).isNotNull())
    d = 3.0 / accuracy
    fracs = sorted({min(1.0, max(0.0, p + s * d)) for p in probs for s in (-1, 1)})
    stats = vals.groupBy(_G).agg(
        F.count(F.lit(1)).alias("n"), F.min(_V).alias("lo"), F.max(_V).alias("hi"),
        F.percentile_approx(_V, F.array(*[F.lit(f) for f in fracs]), accuracy).alias("q")).collect()
    plan: dict[str | None, list[tuple]] = {}
    info = {}
    for row in stats:
        g, n = row[_G], row["n"]
        q = dict(zip(fracs, row["q"]))
        info[g] = (n, row["lo"], row["hi"])
        plan[g] = []
        for r in _ranks_for(n, probs):
            p = r / (n - 1) if n > 1 else 0.0
            lo = q[min(fracs, key=lambda f: abs(f - max(0.0, p - d)))]
            hi = q[min(fracs, key=lambda f: abs(f - min(1.0, p + d)))]
            plan[g].append((r, float(min(lo, hi)), float(max(lo, hi)), 0))
    if not plan:
        return {}
    most = max(map(len, plan.values()))
    counts = [F.count_if(test).alias(f"{name}{i}") for i in range(most) for name, test in (
        ("below", F.col(_V) < F.get("brackets", F.lit(i))["lo"]), ("upto", F.col(_V) <= F.get("brackets", F.lit(i))["hi"]))]
    for row in _with_brackets(vals, plan).groupBy(_G).agg(*counts).collect():
        g = row[_G]
        _, lo_g, hi_g = info[g]
        for i, (r, lo, hi, _) in enumerate(plan[g]):
            below, upto = row[f"below{i}"], row[f"upto{i}"]
            if below > r:
                lo, below = float(lo_g), 0
            plan[g][i] = (r, lo, hi if upto > r else float(hi_g), below)
    hits = F.filter("brackets", lambda x: (F.col(_V) >= x["lo"]) & (F.col(_V) <= x["hi"]))
    cand = (_with_brackets(vals, plan).select(F.col(_G).alias("g"), F.col(_V).alias("v"), hits.alias("hits"))
            .filter(F.size("hits") > 0).groupBy("g", "v", "hits").count()
            .select("g", "v", "count", F.explode("hits").alias("x")).select("g", "v", "count", "x.r", F.col("x.below").alias("b")))
    w = Window.partitionBy("g", "r").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    picked = (cand.withColumn("cum", F.sum("count").over(w) + F.col("b"))
              .filter(F.col("cum") >= F.col("r") + 1).groupBy("g", "r").agg(F.min("v").alias("v")).collect())
    at = {(row["g"], row["r"]): row["v"] for row in picked}
    out: dict[str | None, list[float | None]] = {}
    for g, (n, _, _) in info.items():
        res = []
        for p in probs:
            pos = p * (n - 1)
            lo_r, hi_r = math.floor(pos), math.ceil(pos)
            a, b = at[(g, lo_r)], at[(g, hi_r)]
            res.append(a if lo_r == hi_r else a + (b - a) * (pos - lo_r))
        out[g] = res
    return out


def exact_percentiles(df: DataFrame, col: str, probs: Sequence[float]) -> list[float | None]:
    """Percentiles of one column with linear interpolation; None when it has no value."""
    res = grouped_percentiles(to_long(df, [col]), probs)
    return res.get(col, [None for _ in probs])


def column_percentiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """Percentiles of several columns at once."""
    res = grouped_percentiles(to_long(df, cols), probs)
    return {c: res.get(c, [None for _ in probs]) for c in cols}

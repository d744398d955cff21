"""Window helpers for aggregated rows: shares of a total, previous-period values, ranks.

These windows are unpartitioned or partitioned by a coarse key, so they are only ever
applied to already-aggregated rows (one per year, month, region, type, ...), never to
fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import growth_pct, pct_of


def total_over_all(c: str) -> Column:
    return F.sum(F.col(c)).over(Window.partitionBy())


def with_share(df: DataFrame, col: str, name: str, scale: int = 2, counts: bool = False) -> DataFrame:
    """Add ``name`` = round(100 * col / total of col over all rows, scale)."""
    return df.withColumn(name, pct_of(F.col(col), total_over_all(col), scale, exact_counts=counts))


def with_previous(df: DataFrame, col: str, order: Sequence[str], prev_name: str, growth_name: str | None,
                  partition: Sequence[str] = ()) -> DataFrame:
    """Add the previous row's ``col`` (ordered by ``order``) and the growth on it."""
    w = Window.partitionBy(*partition).orderBy(*order)
    out = df.withColumn(prev_name, F.lag(F.col(col)).over(w))
    if growth_name:
        out = out.withColumn(growth_name, growth_pct(F.col(col), F.col(prev_name)))
    return out

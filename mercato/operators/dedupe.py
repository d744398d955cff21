"""Keep one row per key, choosing the survivor by an explicit, total order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first under ``order``.

    The first row is the one without a row before it. Asking for ``row_number() == 1`` would
    make Spark sort all rows once more ahead of the shuffle, to trim each key there. Most keys
    have a single row, so that sort trims little, and it spills once a task reads much.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    before = "__keep_first_before"
    return df.withColumn(before, F.lag(F.lit(1)).over(w)).filter(F.col(before).isNull()).drop(before)

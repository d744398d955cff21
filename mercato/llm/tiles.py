"""Comparing all rows of each group with one another in tiles of bounded size.

The rows of a group are dealt into blocks by a hash of their id, and every two blocks of a
group meet in one tile. A group of any size thus spreads over many tasks, and none holds
more than two blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deal_tiles(rows: DataFrame, groups: list[str], key: str, share: Column) -> DataFrame:
    """``rows`` repeated once per tile that they belong to, with columns ``low``, ``high`` and ``block``.

    ``share`` is the part of a block that a row fills.

    Grouped by ``groups``, ``low`` and ``high``, the rows with ``block = low`` are to be compared
    with those with ``block = high``; in the tile of a block with itself these are the same.
    """
    sizes = rows.groupBy(*groups).agg(F.ceil(F.sum(share) - 1e-6).cast("int").alias("blocks"))
    dealt = rows.join(sizes, groups).withColumn("block", F.pmod(F.xxhash64(key), "blocks").cast("int"))
    return (dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
            .drop("blocks", "other"))

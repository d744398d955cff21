"""Rows that cleaning drops, each with the reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.columns import trim_spaces
from mercato.plans.cleaning import ORIGIN_COLS, Survivor


def _content(df: DataFrame) -> Column:
    """What a row says: all its columns but those on its origin, text without outer spaces."""
    return F.struct(*[(trim_spaces(f.name) if f.dataType.typeName() == "string" else F.col(f.name)).alias(f.name)
                      for f in df.schema.fields if f.name not in ORIGIN_COLS])


def dropped_rows(df: DataFrame, survivor: Survivor) -> DataFrame:
    """The rows of ``df`` that its silver table does not keep, unchanged, with ``record_id`` and ``reason``.

    Reasons: 'missing value', 'reversed dates', 'copy' (it says the same as the row kept for its key) and
    'other version'. Rows are sorted by key once, in the order in which cleaning chooses, and each is compared
    with the first of its key as they stream by, so an id with very many versions needs no more memory.
    """
    record = survivor.key_columns(df)[0].cast("string")
    columns = df.columns
    marked = df.withColumns({"record_id": record, "reason": survivor.flaw()})
    flawed = marked.filter(F.col("reason").isNotNull())
    by_key = Window.partitionBy(*survivor.key_columns(df)).orderBy(*survivor.order(df)).rowsBetween(Window.unboundedPreceding, 0)
    ranked = marked.filter(F.col("reason").isNull()).withColumns(
        {"__place": F.row_number().over(by_key), "__kept": F.first(_content(df)).over(by_key)})
    same = F.when(_content(df).eqNullSafe(F.col("__kept")), "copy").otherwise("other version")
    others = ranked.filter(F.col("__place") > 1).select(*columns, "record_id", same.alias("reason"))
    return flawed.unionByName(others)

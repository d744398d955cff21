"""Spans found in texts, written as ``kind:start:end``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def joined(spans: Column) -> Column:
    """All spans by start, comma-joined."""
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def digest(found: DataFrame, kinds: list[str], key: str = "doc_id") -> DataFrame:
    """Counts of the spans in ``base`` by kind, their digest, and all of ``spans`` as text.

    Both columns are arrays of structs that begin with the start and the rank of the kind.
    """
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col(key), *map(count, kinds), F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))

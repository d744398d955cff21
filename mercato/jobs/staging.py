"""Intermediate tables shared by several jobs of one run.

A feature table or fitted model used by several reports is built once per session
and source: the table is published to the warehouse (so later steps read files, not
a long lineage) and remembered for the rest of the session. Publishing a silver table
anew forgets everything derived from that source, so later reports see the new data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mercato.sources.publish import publish

_TABLES: dict[tuple, DataFrame] = {}
_OBJECTS: dict[tuple, object] = {}
SILVER = "silver"


def _key(spark: SparkSession, root: str, name: str) -> tuple:
    return (spark.sparkContext.applicationId, root, name)


def staged_table(spark: SparkSession, root: str, name: str, build: Callable[[], DataFrame],
                 layer: str = "staging", partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``build()`` as ``layer/name`` once per session and source; reuse it after."""
    key = _key(spark, root, f"{layer}/{name}")
    if key not in _TABLES:
        _TABLES[key] = publish(spark, build(), root, layer, name, partition_by)
    return _TABLES[key]


def staged_object(spark: SparkSession, root: str, name: str, build: Callable[[], object]) -> object:
    """Compute ``build()`` (a fitted model, a small result) once per session and source."""
    key = _key(spark, root, name)
    if key not in _OBJECTS:
        _OBJECTS[key] = build()
    return _OBJECTS[key]


def replace_silver(spark: SparkSession, root: str, name: str, df: DataFrame,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Publish a new version of a silver table and forget what was derived from the old one."""
    table = publish(spark, df, root, SILVER, name, partition_by)
    app = spark.sparkContext.applicationId
    for store in (_TABLES, _OBJECTS):
        for key in [k for k in store if k[:2] == (app, root) and not k[2].startswith(f"{SILVER}/")]:
            del store[key]
    _TABLES[_key(spark, root, f"{SILVER}/{name}")] = table
    return table

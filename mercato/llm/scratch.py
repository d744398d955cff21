"""Intermediate tables of a job, on the storage that the whole cluster shares."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from mercato.session import checkpoint_root

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and return it as re-read.

    Later steps start from the files, so a lost executor costs no recomputation of what
    came before. The files stay with the session's checkpoints and are expired with them,
    unless :func:`discard` removes them earlier.
    """
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=partition_by)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that :func:`materialize` returned, once nothing reads them any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(_FOLDERS.pop(table))
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)

"""Which rows of a transaction stream replaced earlier versions, per landing file.

Each micro-batch writes, once, the version of every transaction that counts in each of its
landing files, and when the files landed. The report compares the versions across all
batches in the order in which the files landed. So it does not depend on where batches
begin or in which order files were read, and a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mercato.plans import restatements
from mercato.sources.publish import latest_version, new_version
from mercato.streaming.ingest import batch_ids, landing_schema

PARTS = {"versions": restatements.file_versions, "files": restatements.landing_files}


def write_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """The step of :func:`mercato.streaming.ingest.start_ingest` that this report needs."""
    batch.persist()
    for name, reduce in PARTS.items():
        path = f"{state_dir}/{name}/{batch_id:012d}"
        if latest_version(batch.sparkSession, path) is None:
            reduce(batch).write.parquet(new_version(path))
    batch.unpersist()


def late_rows_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """The report over everything ingested so far."""
    tables = []
    for name, reduce in PARTS.items():
        schema = reduce(spark.createDataFrame([], landing_schema())).schema
        paths = [latest_version(spark, f"{state_dir}/{name}/{b:012d}") for b in batch_ids(spark, f"{state_dir}/{name}")]
        tables.append(spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema))
    return restatements.late_rows_report(*tables)

"""Incremental ingestion of transaction landing files with Structured Streaming.

Landing files (Parquet, the columns of the landed transactions table) are read as a
file stream. Each micro-batch writes only its own rows:

- incoming rows pass the silver row rules and are reduced to one row per id, with the
  same choice as the batch cleaning job, and go to a folder named by the batch id;
- a batch that is replayed after a stop finds its complete folder and leaves it, so no
  row is lost or counted twice, and no earlier batch is ever rewritten;
- readers choose the winner of each id among all batches. The choice is a total order on
  the landed values, so late and re-sent rows apply whenever they arrive, in any batch
  order, and the result equals batch cleaning of the whole table;
- :func:`compact` reduces all batches so far to one row per id in a new folder, which
  readers then use in place of those batches. Run it from time to time.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.dedupe import keep_first
from mercato.plans.cleaning import (TRANSACTION_COLS, complete_transactions, repair_transactions, sales_of,
                                    transaction_order)
from mercato.sources.publish import latest_version, new_version

RAW_COLS = TRANSACTION_COLS + ["source_file", "loaded_at"]


def landing_schema() -> T.StructType:
    return T.StructType.fromDDL(
        "transaction_id string, transaction_date date, transaction_type string, amount decimal(12,2), "
        "payment_method string, entity string, region string, account_code string, source_file string, "
        "loaded_at timestamp")


def winners(rows: DataFrame) -> DataFrame:
    """One landed row per transaction id, by the choice of the cleaning job."""
    rows = complete_transactions(rows.select(*RAW_COLS))
    return keep_first(rows, ["transaction_id"], transaction_order(rows))


def _batch_path(state_dir: str, batch_id: int) -> str:
    return f"{state_dir}/batches/{batch_id:012d}"


def _compacted_path(state_dir: str, batch_id: int) -> str:
    return f"{state_dir}/compacted/{batch_id:012d}"


def batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """The batch ids under ``folder`` that have a completely written version, ascending."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return sorted(int(n) for n in names if n.isdigit() and latest_version(spark, f"{folder}/{n}"))


def write_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """The ``foreachBatch`` step: write the batch's winners once."""
    path = _batch_path(state_dir, batch_id)
    if latest_version(batch.sparkSession, path) is None:
        winners(batch).write.parquet(new_version(path))


def landed_rows(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest compacted table and the rows of every batch after it."""
    upto = max(batch_ids(spark, f"{state_dir}/compacted"), default=-1)
    paths = [_batch_path(state_dir, b) for b in batch_ids(spark, f"{state_dir}/batches") if b > upto]
    paths += [_compacted_path(state_dir, upto)] if upto >= 0 else []
    files = [latest_version(spark, p) for p in paths]
    return spark.read.schema(landing_schema()).parquet(*files) if files else spark.createDataFrame([], landing_schema())


def compact(spark: SparkSession, state_dir: str) -> None:
    """Reduce everything ingested so far to one row per id, in a new folder."""
    done = batch_ids(spark, f"{state_dir}/batches")
    if done:
        winners(landed_rows(spark, state_dir)).write.parquet(new_version(_compacted_path(state_dir, done[-1])))


def start_ingest(spark: SparkSession, landing_dir: str, state_dir: str, max_files_per_trigger: int = 20,
                 available_now: bool = True, write: Callable[[DataFrame, int, str], None] = write_batch):
    """Start the ingest stream; returns the running ``StreamingQuery``.

    ``write(batch, batch_id, state_dir)`` stores one batch. It may be called again for a batch after a stop.

    ``state_dir`` holds the batches and the stream checkpoint (the committed progress a
    restart resumes from).
    """
    stream = (spark.readStream.schema(landing_schema()).option("maxFilesPerTrigger", max_files_per_trigger)
              .option("recursiveFileLookup", "true").parquet(landing_dir))
    writer = (stream.writeStream.foreachBatch(lambda df, batch_id: write(df, batch_id, state_dir))
              .option("checkpointLocation", os.path.join(state_dir, "_stream_checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_ingest(spark: SparkSession, landing_dir: str, state_dir: str, max_files_per_trigger: int = 20,
               write: Callable[[DataFrame, int, str], None] = write_batch) -> None:
    """Process every landing file not yet committed, then stop."""
    start_ingest(spark, landing_dir, state_dir, max_files_per_trigger, write=write).awaitTermination()


def silver_transactions(spark: SparkSession, state_dir: str) -> DataFrame:
    """The silver transactions ingested so far (same columns and rows as batch cleaning)."""
    return repair_transactions(winners(landed_rows(spark, state_dir)))


def daily_sales(spark: SparkSession, state_dir: str) -> DataFrame:
    """Sales count and revenue per (date, region) of everything ingested so far."""
    return sales_of(silver_transactions(spark, state_dir)).groupBy("transaction_date", "region").agg(
        F.count(F.lit(1)).alias("sales_count"), F.sum("amount").cast("decimal(22,2)").alias("revenue"))

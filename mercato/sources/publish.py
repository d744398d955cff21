"""Writing tables: versioned publication, CSV exports, listing landing files.

A published table is a folder of versions. Every publication writes a new version folder
and never touches an earlier one, so a session that is reading a table keeps its files
while another session, in any process, publishes the table again. Readers resolve the
newest complete version once, when they open the table. Old versions stay until the
owner of the warehouse expires them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import output_path


def new_version(path: str) -> str:
    """A version folder under ``path`` that no other writer uses; later ones sort later."""
    return f"{path.rstrip('/')}/v{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest completely written version under ``path``, or None."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(folder)), reverse=True)
    done = (n for n in names if n.startswith("v") and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path}/{n}/_SUCCESS")))
    newest = next(done, None)
    return newest and f"{path}/{newest}"


def publish_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new version of the Parquet table at ``path``; return it as re-read.

    Returning the re-read version cuts the lineage: later steps start from the written
    files, which survive the loss of any executor.
    """
    version = new_version(path)
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(version)
    return df.sparkSession.read.schema(df.schema).parquet(version).select(*df.columns)


def publish(spark: SparkSession, df: DataFrame, source_root: str, layer: str, name: str,
            partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as table ``layer/name`` of the outputs derived from ``source_root``."""
    return publish_table(df, output_path(spark, source_root, layer, name), partition_by)


def read_published(spark: SparkSession, source_root: str, layer: str, name: str) -> DataFrame:
    """The newest version of a published table."""
    path = output_path(spark, source_root, layer, name)
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no published version under {path}")
    return spark.read.parquet(version)


# CSV as most readers expect it: text unchanged, quotes doubled inside quotes, NULL as an empty field.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV files with a header line in a new version folder; return that folder."""
    version = new_version(path)
    df.write.csv(version, **CSV_OPTIONS)
    return version


def export_files(frames: dict[str, DataFrame], path: str) -> dict[str, str]:
    """Write several tables as CSV under fixed names in one new version folder; return where each one lies.

    Each name is a folder of part files, so that a table of any size is written, and read, by many tasks.
    """
    version = new_version(path)
    for name, df in frames.items():
        df.write.csv(f"{version}/{name}", **CSV_OPTIONS)
    return {name: f"{version}/{name}" for name in frames}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """An exported table, all columns as text."""
    return spark.read.csv(path, multiLine=True, **CSV_OPTIONS)


def files_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The files present under ``root`` (path, size, modification time), without reading them."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
            .select(F.col("path"), F.col("length"), F.col("modificationTime")))

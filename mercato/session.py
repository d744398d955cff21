"""Session helpers: building a session and locating shared output folders."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "mercato",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    Without ``shuffle_partitions`` the number that the cluster is configured with stays.
    """
    b = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def warehouse_root(spark: SparkSession) -> str:
    """The shared folder where published tables live (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, from ``spark.checkpoint.dir``.

    When the setting is absent the checkpoints go under the warehouse folder, which is
    shared storage on a cluster; the session's checkpoint directory is set to match so
    that ``DataFrame.checkpoint()`` writes there.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = warehouse_root(spark).rstrip("/") + "/_checkpoints"
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def source_tag(source_root: str) -> str:
    """A short, stable name for an input root, so outputs of different inputs never mix."""
    base = os.path.basename(os.path.normpath(_strip_scheme(source_root))) or "root"
    digest = hashlib.sha1(source_root.encode("utf-8")).hexdigest()[:8]
    safe = "".join(ch if ch.isalnum() else "_" for ch in base)
    return f"{safe}_{digest}"


def output_path(spark: SparkSession, source_root: str, layer: str, name: str) -> str:
    """Location of a published table: ``<warehouse>/mercato/<source>/<layer>/<name>``."""
    return "/".join([warehouse_root(spark).rstrip("/"), "mercato", source_tag(source_root), layer, name])

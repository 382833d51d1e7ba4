"""Session settings and the shared working folder used by writing jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> None:
    """All dates in the collections are UTC instants; make Spark render them so."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables, checkpoints and state.

    It is read from ``spark.checkpoint.dir`` (or the checkpoint folder already
    set on the SparkContext). Only a local-mode session that has neither gets
    a fresh folder of its own (as in unit tests); a cluster session without it
    is an error, because a machine-local folder would not survive the loss of
    an executor.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerloom-"))
        base = sc.getCheckpointDir()
    if base.startswith("file:"):
        base = base[len("file:"):]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    path = os.path.join(shared_dir(spark), "ledgerloom", job, uuid.uuid4().hex)
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


# Settings for large clusters: adaptive execution sizes shuffle partitions at
# run time (coalescing small ones, splitting skewed join partitions), scans
# read splits of a predictable size, and Arrow batches feed the few Python
# tasks (k-means passes, forecast fits, the stream state function).
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": UTC,
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
}


def apply_cluster_conf(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    """Apply :data:`CLUSTER_CONF` (plus ``overrides``) to a session's SQL settings."""
    for key, value in {**CLUSTER_CONF, **(overrides or {})}.items():
        spark.conf.set(key, value)

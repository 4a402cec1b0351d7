"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[8]", shuffle_partitions: int = 8,
                  app_name: str = "tripweave", extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs are tuned for.

    Adaptive query execution re-plans joins at run time (broadcasting small
    computed sides, splitting skewed partitions), the session time zone is
    UTC so that every timestamp is read and shown as UTC, and the web UI is
    off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled", "true")
        # Partitioned writes of a small day (many city-date folders, few MB)
        # still spread over every core instead of being merged into one
        # task; large inputs are split by the advisory size as usual.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "64KB")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version", "2")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir`` (or the one
    already set on the context). Only a local-mode session without one gets
    a fresh folder of its own under the system temporary folder; a cluster
    session without a shared folder is an error, since a machine-local path
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    folder = tempfile.mkdtemp(prefix="tripweave-ckpt-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared folder."""
    root = checkpoint_root(spark)
    return os.path.join(_strip_scheme(root), "runs", job, uuid.uuid4().hex)


def _strip_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    The checkpoint lives in the shared checkpoint folder, so a lost executor
    does not force the upstream plan to run again. Used for the small
    tables that many later plans share (polygons, populations, factors).
    """
    from pyspark.sql import functions as F

    checkpoint_root(df.sparkSession)
    saved = df.checkpoint(eager=True)
    # Fresh column identities, so the saved table can be joined with plans
    # built from the same inputs.
    return saved.select(*[F.col(c).alias(c) for c in saved.columns])

"""Append-once batch store for ``foreachBatch`` sinks.

A micro-batch may run again after a failure with the same id and rows.
Each attempt writes into its own folder ``batch=<id>/attempt=<uuid>`` and
is committed by Spark's ``_SUCCESS`` marker; a batch that already has a
committed attempt is skipped, and readers take only committed attempts.
Nothing is overwritten or deleted, and each batch counts exactly once.
Paths go through Hadoop's FileSystem API, so any cluster file system works.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

PARTITIONS_PER_CORE = 2


@contextmanager
def few_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams started inside shuffle to two partitions per core at most.

    A stateful stream loads and commits one state store per partition in
    every micro-batch, which for hundreds of small stores takes far longer
    than the rows do. The session's own setting is put back afterwards.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_attempts(spark: SparkSession, root: str) -> list[str]:
    """Committed attempt folders under ``root``, one per batch id."""
    fs, base = _fs(spark, root)
    if not fs.exists(base):
        return []
    found = fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root + "/batch=*/attempt=*/_SUCCESS"))
    per_batch: dict[str, str] = {}
    for status in found or []:
        attempt = status.getPath().getParent()
        batch = attempt.getParent().getName()
        per_batch.setdefault(batch, attempt.toString())
    return [per_batch[b] for b in sorted(per_batch)]


def has_batch(spark: SparkSession, root: str, batch_id: int) -> bool:
    return any(p.rstrip("/").split("/")[-2] == f"batch={batch_id}" for p in committed_attempts(spark, root))


def append_batch(df: DataFrame, root: str, batch_id: int, partition_cols: Sequence[str] = ()) -> bool:
    """Write ``df`` as batch ``batch_id`` unless that batch is already committed."""
    spark = df.sparkSession
    if has_batch(spark, root, batch_id):
        return False
    if partition_cols:
        df = df.hint("rebalance", *partition_cols)
    df.write.mode("errorifexists").partitionBy(*partition_cols).parquet(f"{root}/batch={batch_id}/attempt={uuid.uuid4().hex}")
    return True


def read_store(spark: SparkSession, root: str, schema) -> DataFrame:
    """All committed batches of a store (empty with ``schema`` when none)."""
    paths = committed_attempts(spark, root)
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*schema.fieldNames())

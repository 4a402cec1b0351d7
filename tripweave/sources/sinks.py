"""Partitioned table sinks and small-side join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dimension tables (cities, district polygons, file lists) are broadcast only
# when a row count proves them this small; otherwise the join shuffles.
BROADCAST_ROW_LIMIT = 200_000


def fits(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when its size check passes, else unchanged."""
    return F.broadcast(df) if fits(df, max_rows) else df


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str],
                      fmt: str = "parquet", dynamic: bool = True) -> None:
    """Write ``df`` partitioned by ``partition_cols``.

    With ``dynamic`` only the partitions present in ``df`` are replaced;
    others already at ``path`` stay untouched. Rows are rebalanced on the
    partition columns first, so each partition gets few files while adaptive
    execution still splits a hot partition over several tasks.
    """
    (
        df.hint("rebalance", *partition_cols).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if dynamic else "static")
        .partitionBy(*partition_cols).format(fmt).save(path)
    )


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType,
                     fmt: str = "parquet") -> DataFrame:
    """Read a partitioned table back with its declared schema and column order."""
    return spark.read.schema(schema).format(fmt).load(path).select(*schema.fieldNames())

"""Helpers shared by the text operations: words, work tables and size-checked broadcasts."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.session import run_folder

# A word is a run of characters other than the space and the ASCII controls tab to carriage return.
SPACES = r"[\x20\x09-\x0D]+"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the input tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table of its own in the shared work folder, and read again.

    Later steps start from the written rows: they prune columns, know the table's size, and don't
    repeat the work before it when an executor is lost.
    """
    path = f"{run_folder(df.sparkSession, name)}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_ids(ids: DataFrame, most: int = 2_000_000) -> DataFrame:
    """A table of numbers, marked for broadcast if it has at most ``most`` rows (some 50 MB)."""
    return F.broadcast(ids) if ids.limit(most + 1).count() <= most else ids

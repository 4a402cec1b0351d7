"""Stored results that change all at once: new files first, then one switch.

Each write puts its rows, partitioned by city and date, into a new folder. One small file then lists the folder that holds each
city-date of each table from now on. Readers take the newest list, so they see the state before a write or the one after
it, for all tables together, and a write that stops midway changes nothing. A city-date left without rows is no longer listed.

Files of earlier versions stay, since a reader may still need them. One writer at a time may change a folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripweave.sources.sinks import small_side, write_partitioned

KEYS = ["city", "date"]
LISTED = T.StructType([
    T.StructField("version", T.LongType()), T.StructField("name", T.StringType()), T.StructField("write", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("date", T.DateType()),
])


def _log(root: str) -> str:
    return os.path.join(root, "_versions")


def listed(spark: SparkSession, root: str) -> DataFrame:
    """The newest list: ``version, name, write, city, date`` for every city-date of every table; no rows before the first write."""
    try:
        versions = spark.read.schema(LISTED).parquet(_log(root))
    except AnalysisException:
        # Nothing written yet: the folder doesn't exist (on any file system).
        return spark.createDataFrame([], LISTED)
    return versions.where(F.col("version") == versions.agg(F.max("version")).first()[0])


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame], covered: DataFrame | None = None) -> None:
    """Replace city-dates of the named tables with those of the given rows, all at one moment.

    ``covered`` names the city-dates to replace, also those that are left without rows; by default each table's own ones.
    """
    before = listed(spark, root)
    version = (before.agg(F.max("version")).first()[0] or 0) + 1
    write, now = uuid.uuid4().hex, []
    for name, rows in tables.items():
        path = os.path.join(root, name, f"write={write}")
        write_partitioned(rows, path, KEYS)
        try:
            new = spark.read.schema(rows.schema).parquet(path).select(*KEYS).distinct()
        except AnalysisException:
            new = spark.createDataFrame([], LISTED).select(*KEYS)
        kept = before.where(F.col("name") == name).join(new if covered is None else covered.select(*KEYS).distinct(), KEYS, "left_anti")
        now += [kept.select("name", "write", *KEYS), new.select(F.lit(name).alias("name"), F.lit(write).alias("write"), *KEYS)]
    now.append(before.where(~F.col("name").isin(list(tables))).select("name", "write", *KEYS))
    whole = now[0]
    for part in now[1:]:
        whole = whole.unionByName(part)
    # One file, so that it appears as a whole. It has one row for each city-date. A row without a table keeps the version if all are empty.
    mark = spark.createDataFrame([(version, "", write, None, None)], LISTED)
    whole.select(F.lit(version).cast("long").alias("version"), "name", "write", *KEYS).unionByName(mark).coalesce(1).write.mode("append").parquet(_log(root))


def current(spark: SparkSession, root: str, name: str, schema: T.StructType) -> DataFrame:
    """The rows of a table as of its newest version."""
    live = listed(spark, root).where(F.col("name") == name).select("write", *KEYS)
    path = os.path.join(root, name)
    try:
        rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("write", T.StringType())])).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return rows.join(small_side(live), ["write", *KEYS], "left_semi").select(*schema.fieldNames())

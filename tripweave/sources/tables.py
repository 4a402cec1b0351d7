"""Read the raw tables of a data folder with their declared schemas."""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripweave import schemas
from tripweave.sources.delivered import file_lines, finite_number, named_field


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` inside a data folder (one Parquet file or folder)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root`` with its declared schema."""
    return spark.read.schema(schemas.RAW_TABLES[name]).parquet(table_path(root, name))


def read_city_catalog(spark: SparkSession, root: str) -> DataFrame:
    """City catalogue (country, abrev, city); repeated rows are copies and read once."""
    return read_table(spark, root, "city_catalog").dropDuplicates(["abrev"])


def read_city_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """City catalogue from its quoted CSV file with a header row."""
    return (
        spark.read.schema(schemas.CITY_CATALOG).option("header", True).option("quote", '"')
        .option("encoding", "UTF-8").csv(path).dropDuplicates(["abrev"])
    )


# Scheme and authority of a file URI ('file:', 'hdfs://namenode:8020', 's3a://bucket').
URI_PREFIX = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _path_part(root: str) -> str:
    """Path of a folder without scheme and authority; local paths made absolute."""
    match = re.match(URI_PREFIX, root)
    return root[match.end():] if match else os.path.abspath(root)


def read_feed_csv(spark: SparkSession, root: str, feed: str, slot: str | None = None) -> DataFrame:
    """Delivered movement files under ``root/<abrev>/<feed>/*.csv`` as a raw feed table.

    ``feed`` is 'adm' or 'tiles'. With ``slot`` ('0000', '0800' or '1600')
    only the files of that daily snapshot are listed, by a glob on the file
    name, so the others are never opened. ``file_path`` is the path relative
    to ``root`` and ``loaded_at`` the file's modification time, so the result
    has the raw table's columns and feeds the same cleaning step. Columns are
    found by their header names; blank names stay empty text, and text that is
    no number gives a null count or length.
    """
    schema = schemas.ADMIN_MOVES if feed == "adm" else schemas.TILE_MOVES
    name_glob = "*.csv" if slot is None else f"*_{slot}.csv"
    files = spark.read.format("binaryFile").load(os.path.join(root, "*", feed, name_glob))
    prefix = _path_part(root).rstrip("/") + "/"
    full = F.regexp_replace("path", URI_PREFIX, "")
    relative = F.when(full.startswith(prefix), F.substring(full, len(prefix) + 1, 1 << 20)).otherwise(full)
    placed = files.select(relative.alias("file_path"), F.col("modificationTime").alias("loaded_at"), "content")
    texts = {c: named_field("GEOMETRY" if c == "geometry" else c) for c in schema.fieldNames() if c not in ("file_path", "loaded_at")}
    values = {c: finite_number(text) if c in ("length_km", "n_crisis") else text for c, text in texts.items()}
    return file_lines(placed, ["file_path", "loaded_at"]).where("line is not null").withColumns(values).select(*schema.fieldNames())


def read_population_csv(spark: SparkSession, root: str) -> DataFrame:
    """Population files ``root/<country>_{pop,5,60}.csv`` as the raw ``population_points`` table.

    Columns are taken by position (longitude, latitude, first value, second
    value) since the value columns carry different names per file; a file
    with one value column gives a null second value. ``file_name`` is the
    file's own name, from which country and layer are later derived.
    """
    value_schema = T.StructType([f for f in schemas.POPULATION_POINTS.fields if f.name != "file_name"])
    df = (
        spark.read.schema(value_schema).option("header", True).option("nullValue", "")
        .option("escape", '"').option("mode", "PERMISSIVE").csv(os.path.join(root, "*.csv"))
    )
    return df.select(F.col("_metadata.file_name").alias("file_name"), *value_schema.fieldNames())

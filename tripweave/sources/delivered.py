"""Delivered CSV feed files, read by column name.

Providers deliver one file per city, feed and snapshot. Columns come in any order and fields may stand
in quotes. A file is read as one row and split into lines by the same task, so its header is at hand for each
line without a second pass; files are spread over the tasks. Fields hold no line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.functions import file_slot, na_text_to_null, parse_snapshot, utc_date
from tripweave.sources.feeds import BAD_DATE_TIME, UNKNOWN_CITY
from tripweave.sources.sinks import small_side

MISSING_COLUMNS = "missing_columns"

# A field after its comma: in quotes (doubled inside) or plain.
FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# City folder and feed at the end of a delivered file's path.
FOLDERS = r"([^/]+)/(adm|tiles)/[^/]*\.csv$"

SHARED = ["date_time", "start_polygon_name", "end_polygon_name", "length_km", "n_crisis"]
OWN = {"adm": ["GEOMETRY"], "tiles": ["start_quadkey", "end_quadkey"]}


def csv_fields(line: Column) -> Column:
    """The fields of a CSV line in order, without the quotes around them."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))
    unquoted = F.transform(raw, lambda f: F.when(
        f.startswith('"'), F.replace(F.regexp_replace(f, '^"|"$', ""), F.lit('""'), F.lit('"'))
    ).otherwise(f))
    return F.when(line.contains('"'), unquoted).otherwise(F.split(line, ","))


def file_lines(files: DataFrame, keep: list[str]) -> DataFrame:
    """Every data line of files with ``content``: the ``keep`` columns, ``header``, ``line`` and its ``fields``.

    A file without data lines gives one row without a ``line``.
    """
    lines = files.select(*keep, F.split(F.coalesce(F.col("content").cast("string"), F.lit("")), "\r?\n").alias("lines"))
    data = F.filter(F.slice("lines", F.lit(2), F.size("lines")), lambda x: x != "")
    return lines.select(*keep, csv_fields(F.get("lines", F.lit(0))).alias("header"), F.explode_outer(data).alias("line")).withColumn("fields", csv_fields(F.col("line")))


def named_field(name: str) -> Column:
    """Text of the column ``name``: empty if blank, null if the file has no such column."""
    text = F.get("fields", F.array_position("header", name).cast("int") - 1)
    return F.when(F.array_contains("header", name), F.coalesce(text, F.lit("")))


def finite_number(text: Column) -> Column:
    """The decimal number that a text states; null for any other text."""
    value = F.when(F.trim(text).rlike(DECIMAL), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def typed_lines(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every line of both feeds' files (``path, content``) with its typed columns, and a ``reason`` if it can't be used.

    Only lines with a reason keep their text in ``line``. An unusable file without lines gives one row. Text keeps its exact characters;
    only ``NA`` becomes null. Equal lines each give a row.
    """
    placed = files.select("path", "content", F.regexp_extract("path", FOLDERS, 1).alias("abrev"), F.regexp_extract("path", FOLDERS, 2).alias("feed"))
    cities = catalog.select("abrev", "city").dropDuplicates(["abrev"])
    lines = file_lines(placed.join(small_side(cities), "abrev", "left"), ["path", "feed", "city"])
    needed = {feed: F.array(*map(F.lit, SHARED + own)) for feed, own in OWN.items()}
    missing = F.array_except(F.when(F.col("feed") == "adm", needed["adm"]).otherwise(needed["tiles"]), "header")
    reason = F.when(F.col("city").isNull(), UNKNOWN_CITY).when(F.size(missing) > 0, MISSING_COLUMNS).when(F.col("line").isNotNull() & F.col("snapshot").isNull(), BAD_DATE_TIME)

    def text(name: str, feed: str | None = None) -> Column:
        value = na_text_to_null(named_field(name))
        return (F.when(F.col("feed") == feed, value) if feed else value).alias(name.lower())

    rows = lines.withColumn("snapshot", parse_snapshot(named_field("date_time"))).withColumn("reason", reason)
    return rows.where("line is not null or reason is not null").select(
        "path", "feed", "city", file_slot(F.col("path")).alias("slot"), "snapshot", utc_date(F.col("snapshot")).alias("date"),
        text("start_polygon_name"), text("end_polygon_name"),
        *[finite_number(named_field(c)).alias(c) for c in ("length_km", "n_crisis")],
        text("GEOMETRY", "adm"), text("start_quadkey", "tiles"), text("end_quadkey", "tiles"), "reason", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"),
    )


def usable_lines(typed: DataFrame) -> DataFrame:
    """The typed columns of every line without a reason to leave it out."""
    return typed.where("reason is null").drop("reason", "line")


def rejected_lines(typed: DataFrame) -> DataFrame:
    """``path, line, reason`` of every line that the import leaves out, all lines of an unusable file included."""
    return typed.where("reason is not null").select("path", "line", "reason")


def import_feed_files(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per usable line of both feeds' files (``path, content``)."""
    return usable_lines(typed_lines(files, catalog))


def rejected_feed_lines(files: DataFrame, catalog: DataFrame) -> DataFrame:
    """``path, line, reason`` of every line of both feeds' files that the import leaves out."""
    return rejected_lines(typed_lines(files, catalog))

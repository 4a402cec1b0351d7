"""Clean the two movement feeds.

Every raw row either becomes one cleaned row or goes to the quarantine with
a reason. A row is kept when the city folder of its file (text before the
first '/') is a catalogued ``abrev`` and its ``date_time`` parses. Names keep
their exact bytes except that the text 'NA' becomes null; NaN counts and
lengths become null. Repeated rows stay, since a file delivered twice is
still counted twice by the method.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave import schemas
from tripweave.functions import (
    file_slot, folder_abrev, na_text_to_null, nan_to_null, parse_snapshot, utc_date,
)
from tripweave.sources.sinks import small_side

UNKNOWN_CITY = "unknown_city_folder"
BAD_DATE_TIME = "unparsed_date_time"

FEEDS = ("adm", "tiles")


def _tagged(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    cities = catalog.select("abrev", "city", "country").dropDuplicates(["abrev"])
    tagged = raw.withColumn("abrev", folder_abrev(F.col("file_path"))).withColumn(
        "snapshot", parse_snapshot(F.col("date_time"))
    )
    joined = tagged.join(small_side(cities), "abrev", "left")
    reason: Column = (
        F.when(F.col("city").isNull(), F.lit(UNKNOWN_CITY))
        .when(F.col("snapshot").isNull(), F.lit(BAD_DATE_TIME))
    )
    return joined.withColumn("reason", reason)


def _clean_columns(feed: str) -> list[Column]:
    cols = [
        F.col("city"), F.col("abrev"), F.col("country"),
        file_slot(F.col("file_path")).alias("slot"),
        F.col("snapshot"), utc_date(F.col("snapshot")).alias("date"),
        na_text_to_null(F.col("start_polygon_name")).alias("start_polygon_name"),
        na_text_to_null(F.col("end_polygon_name")).alias("end_polygon_name"),
        nan_to_null(F.col("length_km")).alias("length_km"),
        nan_to_null(F.col("n_crisis")).alias("n_crisis"),
        F.col("loaded_at"), F.col("file_path"),
    ]
    if feed == "adm":
        cols.append(F.col("geometry"))
    else:
        cols += [F.col("start_quadkey"), F.col("end_quadkey")]
    return cols


def clean_feed(raw: DataFrame, catalog: DataFrame, feed: str) -> DataFrame:
    """Cleaned rows of a raw feed (``feed`` is 'adm' or 'tiles')."""
    return _tagged(raw, catalog).where(F.col("reason").isNull()).select(*_clean_columns(feed))


def quarantine_feed(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rejected rows of a raw feed, with every raw column and a ``reason``."""
    tagged = _tagged(raw, catalog)
    return tagged.where(F.col("reason").isNotNull()).select(*raw.columns, "reason")


def clean_schema(feed: str):
    return schemas.CLEAN_ADMIN if feed == "adm" else schemas.CLEAN_TILES


def slot_rows(clean: DataFrame, slot: str | None) -> DataFrame:
    """Cleaned rows of one daily slot ('0000', '0800' or '1600'); all for None."""
    return clean if slot is None else clean.where(F.col("slot") == F.lit(slot))

"""Normalise the gridded population files into one long table.

The grid arrives as one file per country and layer: ``<country>_pop.csv``
(total), ``<country>_5.csv`` (under 5) and ``<country>_60.csv`` (over 60).
Some total files carry a second value column with the 2020 estimate; for
such a file every row takes that column, and the first one is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions import population_country, population_layer
from tripweave.sources.sinks import small_side

UNKNOWN_FILE = "unknown_population_file"


def _with_keys(points: DataFrame) -> DataFrame:
    return points.withColumn("layer", population_layer(F.col("file_name"))).withColumn(
        "country", population_country(F.col("file_name"))
    )


def files_with_second_value(points: DataFrame) -> DataFrame:
    """Total-layer files in which any row has the second (2020) value."""
    keyed = _with_keys(points)
    return (
        keyed.where((F.col("layer") == "total") & F.col("population_2020").isNotNull())
        .select("file_name").distinct()
    )


def normalise_population(points: DataFrame) -> DataFrame:
    """``country, layer, longitude, latitude, value`` for every row of a known file."""
    keyed = _with_keys(points).where(F.col("layer").isNotNull() & F.col("country").isNotNull())
    flagged = small_side(files_with_second_value(points)).select("file_name", F.lit(True).alias("_two"))
    keyed = keyed.join(flagged, "file_name", "left")
    two_values = F.coalesce(F.col("_two"), F.lit(False))
    value = F.when(two_values, F.col("population_2020")).otherwise(F.col("population"))
    return keyed.select(
        "country", "layer", "longitude", "latitude", value.cast("double").alias("value")
    )


def quarantine_population(points: DataFrame) -> DataFrame:
    """Rows whose file name is not a known population file, with a reason."""
    keyed = _with_keys(points)
    return keyed.where(F.col("layer").isNull() | F.col("country").isNull()).select(
        *points.columns, F.lit(UNKNOWN_FILE).alias("reason")
    )

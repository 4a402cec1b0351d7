"""Keys encoded in delivered file names.

Movement files are delivered as ``<abrev>/<feed>/<country>_<abrev>_<YYYY_MM_DD>_<HHMM>.csv``
and population files as ``<country>_pop.csv`` (total), ``<country>_5.csv``
(under 5) and ``<country>_60.csv`` (over 60). These expressions recover the
keys from the path text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Population file suffixes and the layer each one holds.
LAYER_SUFFIXES = {"_pop.csv": "total", "_5.csv": "under5", "_60.csv": "over60"}
LAYERS = ["total", "under5", "over60"]


def _nonempty(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def folder_abrev(path: Column) -> Column:
    """Text before the first '/', the city folder of a movement file."""
    return F.substring_index(path, "/", 1)


def feed_folder(path: Column) -> Column:
    """Second folder of a movement file ('adm' or 'tiles'), or null."""
    return _nonempty(F.regexp_extract(path, r"^[^/]*/([^/]*)/", 1))


def file_slot(path: Column) -> Column:
    """The four digits before '.csv' (the snapshot slot), or null."""
    return _nonempty(F.regexp_extract(path, r"(\d{4})\.csv$", 1))


def file_date(path: Column) -> Column:
    """The YYYY_MM_DD of a movement file name as a date, or null."""
    text = F.regexp_extract(path, r"(\d{4})_(\d{2})_(\d{2})_\d{4}\.csv$", 0)
    return F.try_to_date(F.substring(text, 1, 10), "yyyy_MM_dd")


def population_country(file_name: Column) -> Column:
    """Text before the last '_' of a population file name."""
    return _nonempty(F.regexp_extract(file_name, r"^(.*)_[^_]*$", 1))


def population_layer(file_name: Column) -> Column:
    """Layer held by a population file, from its suffix; null when unknown."""
    expr = None
    for suffix, layer in LAYER_SUFFIXES.items():
        test = file_name.endswith(suffix)
        expr = F.when(test, F.lit(layer)) if expr is None else expr.when(test, F.lit(layer))
    return expr

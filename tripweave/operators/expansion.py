"""Expansion of observed movement counts to population-scale trips.

For a city, snapshot and origin district ``o`` (``n`` is the observed count):

* population factor ``f1(o) = mobile_population(o) / sum(n)`` over every
  district-feed row leaving ``o`` (itself and unknown destinations included);
* coverage factor ``f2(o) = sum(n, district feed, o->o) / sum(n, tile feed, o->o)``,
  same-tile rows included, 1 when the tile sum is 0, missing when the
  district feed has no ``o->o`` row;
* short trips: tile-feed rows inside ``o`` that change tile, summed and
  scaled by ``f1 * f2``, with the count-weighted mean length;
* inter-district trips: each district-feed row ``o->d`` (``d != o``) scaled
  by ``f1``, one output row per feed row.

Both outputs start from the union of the two kinds of flows: trips keep
positive rows, mean distances weigh lengths by trips before that filter (so
a negative population keeps its mean, since ``f1`` cancels).

Every grouping and join carries ``city`` and ``snapshot`` besides the
district name, so all cities and dates run in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions import guarded_ratio, observed_sum
from tripweave.schemas import DISTANCES_COLUMNS, TRIPS_COLUMNS

K = ["city", "snapshot", "start_polygon_name"]
START, END, N, KM = "start_polygon_name", "end_polygon_name", "n_crisis", "length_km"


def _intra(feed: DataFrame) -> DataFrame:
    return feed.where(F.col(START).isNotNull() & F.col(END).isNotNull() & (F.col(START) == F.col(END)))


def origin_totals(admin: DataFrame) -> DataFrame:
    """Observed trips leaving each origin: ``city, snapshot, start_polygon_name, observed``."""
    return admin.where(F.col(START).isNotNull()).groupBy(*K).agg(observed_sum(F.col(N)).alias("observed"))


def intra_district_totals(admin: DataFrame, tiles: DataFrame) -> DataFrame:
    """Stays within a district in both feeds, keyed on the tile feed's districts."""
    tile_side = _intra(tiles).groupBy(*K).agg(observed_sum(F.col(N)).alias("tile_intra"))
    admin_side = _intra(admin).groupBy(*K).agg(observed_sum(F.col(N)).alias("admin_intra"))
    return tile_side.join(admin_side, K, "left").select(*K, "tile_intra", "admin_intra")


def coverage_factor(intra: DataFrame) -> DataFrame:
    """``f2`` per district and snapshot (see the module docstring for the rules)."""
    f2 = (
        F.when(F.col("admin_intra").isNull(), F.lit(None).cast("double"))
        .when(F.col("tile_intra") == 0, F.lit(1.0))
        .otherwise(F.try_divide(F.col("admin_intra"), F.col("tile_intra")))
    )
    return intra.select(*K, f2.alias("coverage_factor"))


def population_factor(mobile: DataFrame, admin: DataFrame) -> DataFrame:
    """``f1`` for every district with a population row and every snapshot its city has."""
    snapshots = admin.select("city", "snapshot").distinct()
    frame = mobile.select("city", START, "mobile_population").join(snapshots, "city", "inner")
    totals = origin_totals(admin)
    joined = frame.join(totals, K, "left")
    f1 = guarded_ratio(F.col("mobile_population"), F.col("observed"))
    return joined.select(*K, "mobile_population", "observed", f1.alias("population_factor"))


def cross_tile_moves(tiles: DataFrame) -> DataFrame:
    """Tile rows that stay in one district but change tile."""
    return _intra(tiles).where(F.col("start_quadkey") != F.col("end_quadkey"))


def short_trip_summary(tiles: DataFrame) -> DataFrame:
    """Observed tile-changing trips within a district and their count-weighted mean length."""
    n0 = F.coalesce(F.col(N), F.lit(0.0))
    weight = F.when(F.col(KM).isNotNull(), n0)
    return cross_tile_moves(tiles).groupBy(*K, "date").agg(
        F.sum(n0).alias("short_observed"),
        F.try_divide(F.sum(F.col(KM) * weight), F.sum(weight)).alias(KM),
    )


def short_trips(summary: DataFrame, f2: DataFrame, f1: DataFrame) -> DataFrame:
    """Doubly expanded short trips: ``short_observed * f2 * f1`` per origin and snapshot."""
    joined = summary.join(f2, K, "left").join(f1.select(*K, "population_factor"), K, "left")
    trips = F.col("short_observed") * F.col("coverage_factor") * F.col("population_factor")
    return joined.select(*K, "date", "population_factor", trips.alias("trips"), KM)


def inter_district_trips(admin: DataFrame, f1: DataFrame) -> DataFrame:
    """One row per district-feed row between two different districts, scaled by ``f1``."""
    rows = admin.where(F.col(START).isNotNull() & F.col(END).isNotNull() & (F.col(START) != F.col(END)))
    joined = rows.join(f1.select(*K, "population_factor"), K, "left")
    return joined.select(
        "city", "snapshot", "date", "geometry", START, END, KM, N, "population_factor",
        (F.col(N) * F.col("population_factor")).alias("trips"),
    )


def unfiltered_flows(inter: DataFrame, short: DataFrame) -> DataFrame:
    """Both kinds of flows in one table, before any filter on trips."""
    short_rows = short.select(
        "city", "snapshot", "date", F.lit(None).cast("string").alias("geometry"), START,
        F.col(START).alias(END), "population_factor", "trips", KM,
    )
    inter_rows = inter.select("city", "snapshot", "date", "geometry", START, END,
                              "population_factor", "trips", KM)
    return inter_rows.unionByName(short_rows)


def flows_from_feeds(admin: DataFrame, tiles: DataFrame, mobile: DataFrame) -> DataFrame:
    """Unfiltered flows from cleaned feeds of one slot and district population."""
    f1 = population_factor(mobile, admin)
    f2 = coverage_factor(intra_district_totals(admin, tiles))
    short = short_trips(short_trip_summary(tiles), f2, f1)
    return unfiltered_flows(inter_district_trips(admin, f1), short)


def expanded_trips(flows: DataFrame) -> DataFrame:
    """Output 1: rows of the flows with positive trips (missing trips drop too)."""
    return flows.where(F.col("trips") > 0).select(*TRIPS_COLUMNS)


def mean_trip_distance(flows: DataFrame) -> DataFrame:
    """Output 2: trip-weighted mean length per origin, date and city.

    Missing trips count as 0. A row with a missing length and non-zero trips
    makes the mean missing; zero-trip rows are ignored. Groups with no trips
    or a missing or negative mean give no row.
    """
    t = F.coalesce(F.col("trips"), F.lit(0.0))
    weighted = F.when(t != 0, F.col(KM) * t)
    spoiled = F.bool_or((t != 0) & F.col(KM).isNull())
    means = flows.groupBy("city", "date", START).agg(
        F.sum(weighted).alias("_num"), F.sum(t).alias("_den"), spoiled.alias("_spoiled"),
    )
    avg = F.when(~F.col("_spoiled") & (F.col("_den") != 0), F.try_divide(F.col("_num"), F.col("_den")))
    return (
        means.select("city", "date", START, avg.alias("avg_dist"))
        .where(F.col("avg_dist").isNotNull() & (F.col("avg_dist") >= 0))
        .select(*DISTANCES_COLUMNS)
    )

"""Ingest, population and trip jobs over a folder of raw tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs
whose result is a stored table write it (partitioned, under a fresh folder
inside the session's shared checkpoint folder) and return the table read
back, so the returned plan starts from the written files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave import schemas
from tripweave.operators import expansion, population as pop
from tripweave.plans.context import MAIN_SLOT, MobilityData
from tripweave.session import materialize, run_folder
from tripweave.sources import boundaries, delivered, feeds
from tripweave.sources.population import normalise_population, quarantine_population
from tripweave.sources.shapes import validate_shapes
from tripweave.sources.sinks import read_partitioned, write_partitioned
from tripweave.sources.tables import read_city_catalog, table_path


def _ingest(spark: SparkSession, tables_dir: str, feed: str, table: str) -> DataFrame:
    data = MobilityData.shared(spark, tables_dir)
    raw = data.raw(table)
    out = run_folder(spark, f"ingest_{feed}")
    clean_path, bad_path = os.path.join(out, "clean"), os.path.join(out, "quarantine")
    write_partitioned(feeds.clean_feed(raw, data.catalog, feed), clean_path, ["city", "date"])
    feeds.quarantine_feed(raw, data.catalog).write.mode("errorifexists").parquet(bad_path)
    schema = feeds.clean_schema(feed)
    return read_partitioned(spark, clean_path, schema)


def ingest_admin_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned district feed (all slots), written by city and date; rejects quarantined."""
    return _ingest(spark, tables_dir, "adm", "admin_moves").select(*schemas.CLEAN_ADMIN_COLUMNS)


def ingest_tile_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tile feed (all slots), quadkeys kept as text; rejects quarantined."""
    return _ingest(spark, tables_dir, "tiles", "tile_moves").select(*schemas.CLEAN_TILE_COLUMNS)


def import_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movement files as delivered, read by column name; files and lines that can't be used are quarantined with a reason."""
    files, catalog = spark.read.parquet(table_path(tables_dir, "feed_files")), read_city_catalog(spark, tables_dir)
    out = run_folder(spark, "import_feed_files")
    lines = delivered.typed_lines(files, catalog)
    # Lines are parsed once, for the quarantine and the result.
    lines.write.parquet(os.path.join(out, "lines"))
    typed = spark.read.schema(lines.schema).parquet(os.path.join(out, "lines"))
    delivered.rejected_lines(typed).write.parquet(os.path.join(out, "quarantine"))
    return delivered.usable_lines(typed)


def import_boundary_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District polygons from delivered shapefiles; incomplete or projected sets are quarantined with a reason."""
    records = materialize(boundaries.boundary_records(spark.read.parquet(table_path(tables_dir, "boundary_files"))))
    boundaries.rejected_sets(records).write.parquet(os.path.join(run_folder(spark, "import_boundary_files"), "quarantine"))
    return boundaries.catalogued_boundaries(records, read_city_catalog(spark, tables_dir))


def ingest_population_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long population table ``country, layer, longitude, latitude, value``, written by country and layer."""
    data = MobilityData.shared(spark, tables_dir)
    raw = data.raw("population_points")
    out = run_folder(spark, "ingest_population")
    path = os.path.join(out, "points")
    write_partitioned(normalise_population(raw), path, ["country", "layer"])
    quarantine_population(raw).write.mode("errorifexists").parquet(os.path.join(out, "quarantine"))
    from pyspark.sql import types as T
    schema = T.StructType([
        T.StructField("longitude", T.DoubleType()), T.StructField("latitude", T.DoubleType()),
        T.StructField("value", T.DoubleType()), T.StructField("country", T.StringType()),
        T.StructField("layer", T.StringType()),
    ])
    return spark.read.schema(schema).parquet(path).select("country", "layer", "longitude", "latitude", "value")


def load_district_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogued polygons with ring count, validity and bounding box."""
    data = MobilityData.shared(spark, tables_dir)
    return validate_shapes(data.shapes, data.catalog)


def city_bbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bounding box of each catalogued city."""
    return pop.city_bbox(MobilityData.shared(spark, tables_dir).shapes_cat)


def clip_to_city_bbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population points strictly inside the box of a city of their country."""
    return MobilityData.shared(spark, tables_dir).clipped


def points_in_districts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clipped point with every polygon of its city containing it."""
    return MobilityData.shared(spark, tables_dir).matched


def zonal_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population per district and layer."""
    return MobilityData.shared(spark, tables_dir).zonal


def population_layers_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three population layers per district as columns."""
    return pop.population_layers_wide(MobilityData.shared(spark, tables_dir).zonal)


def district_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mobile population of each district of each catalogued city."""
    return MobilityData.shared(spark, tables_dir).mobile


def districts_without_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Districts that lose their trips because their population is missing or negative."""
    data = MobilityData.shared(spark, tables_dir)
    return pop.districts_without_population(data.zonal_detail, data.mobile)


def unassigned_population_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points inside a city box that fall in no district, per city and layer."""
    return pop.unassigned_population_points(MobilityData.shared(spark, tables_dir).assigned)


def origin_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed trips leaving each origin per city and 08:00 snapshot."""
    return expansion.origin_totals(MobilityData.shared(spark, tables_dir).admin())


def intra_district_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stays within each district in both feeds, side by side."""
    data = MobilityData.shared(spark, tables_dir)
    return expansion.intra_district_totals(data.admin(), data.tiles())


def coverage_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage factor f2 per district and 08:00 snapshot."""
    return MobilityData.shared(spark, tables_dir).f2()


def population_factor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population factor f1 per district and 08:00 snapshot."""
    return MobilityData.shared(spark, tables_dir).f1()


def cross_tile_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tile rows (all slots) that stay in a district but change tile."""
    rows = expansion.cross_tile_moves(MobilityData.shared(spark, tables_dir).tiles(None))
    return rows.select("city", "slot", "snapshot", "start_polygon_name", "start_quadkey",
                       "end_quadkey", "length_km", "n_crisis")


def short_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed short trips and their mean length before expansion."""
    summary = expansion.short_trip_summary(MobilityData.shared(spark, tables_dir).tiles())
    return summary.select(*expansion.K, "short_observed", "length_km")


def short_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Doubly expanded short trips per district and 08:00 snapshot."""
    data = MobilityData.shared(spark, tables_dir)
    short = expansion.short_trips(expansion.short_trip_summary(data.tiles()), data.f2(), data.f1())
    return short.select(*expansion.K, "trips", "length_km")


def inter_district_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expanded trips between districts, one per district-feed row."""
    data = MobilityData.shared(spark, tables_dir)
    rows = expansion.inter_district_trips(data.admin(), data.f1())
    return rows.select("city", "snapshot", "geometry", "start_polygon_name", "end_polygon_name",
                       "length_km", "n_crisis", "population_factor", "trips")


def unfiltered_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All expanded flows before the positive-trips filter."""
    return MobilityData.shared(spark, tables_dir).flows().select(
        "city", "date", "geometry", "start_polygon_name", "end_polygon_name",
        "population_factor", "trips", "length_km",
    )


def expanded_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output 1 for the 08:00 snapshots, written partitioned by city and date."""
    path = os.path.join(run_folder(spark, "expanded_trips"), "trips")
    write_partitioned(MobilityData.shared(spark, tables_dir).trips(), path, ["city", "date"])
    return read_partitioned(spark, path, schemas.TRIPS)


def mean_trip_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output 2 for the 08:00 snapshots, written partitioned by city and date."""
    path = os.path.join(run_folder(spark, "mean_trip_distance"), "distances")
    write_partitioned(MobilityData.shared(spark, tables_dir).distances(), path, ["city", "date"])
    return read_partitioned(spark, path, schemas.DISTANCES)


def expanded_trips_all_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Output 1 for each daily slot; factors never mix slots."""
    data = MobilityData.shared(spark, tables_dir)
    daily = F.col("slot").isin("0000", "0800", "1600")
    admin, tiles = data.admin(None).where(daily), data.tiles(None).where(daily)
    # The slot joins the snapshot in every key, so one plan serves all slots.
    keyed_admin = admin.withColumn("city", F.concat_ws("\u0000", "city", "slot"))
    keyed_tiles = tiles.withColumn("city", F.concat_ws("\u0000", "city", "slot"))
    slots = admin.select("city", "slot").distinct().union(tiles.select("city", "slot").distinct()).distinct()
    mobile = data.mobile.join(slots, "city").withColumn("city", F.concat_ws("\u0000", "city", "slot")).drop("slot")
    flows = expansion.flows_from_feeds(keyed_admin, keyed_tiles, mobile)
    trips = expansion.expanded_trips(flows)
    parts = F.split(F.col("city"), "\u0000")
    return trips.select(
        F.get(parts, 1).alias("slot"), *[c for c in schemas.TRIPS_COLUMNS if c != "city"],
        F.get(parts, 0).alias("city"),
    )

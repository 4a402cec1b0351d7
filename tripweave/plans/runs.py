"""Whole runs that store their outputs as tables partitioned by city and date.

* ``run_batch`` cleans both feeds (rejects to a quarantine table), computes
  district population, trips and mean distances for one slot, and replaces
  only the (city, date) partitions it produces, all at one moment.
* ``refresh`` applies a series of cut times on ``loaded_at``: each step
  recomputes only the (city, date) partitions that received rows since the
  previous committed cut and then appends the cut to a progress table. A
  stopped run restarts after its last committed cut; redoing a step
  rewrites the same partitions with the same content.
* ``merge_trips`` upserts a new trip result into a stored trip table by
  replacing the (city, date) partitions the new result covers.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripweave import schemas
from tripweave.operators import expansion
from tripweave.plans.context import MAIN_SLOT, MobilityData
from tripweave.operators.population import mobile_population
from tripweave.session import materialize, run_folder
from tripweave.sources import boundaries, delivered, feeds, tables, versions
from tripweave.sources.population import normalise_population
from tripweave.sources.shapes import catalogued_shapes
from tripweave.sources.sinks import read_partitioned, small_side, write_partitioned

SUMMARY_COLUMNS = ["city", "date", "trip_rows", "total_trips", "distance_rows"]
PROGRESS_SCHEMA = T.StructType([
    T.StructField("step", T.IntegerType()), T.StructField("cut", T.TimestampType()),
    T.StructField("committed_at", T.TimestampType()),
])


def summary(trips: DataFrame, distances: DataFrame) -> DataFrame:
    """Rows and trips per (city, date) of the trips table, and rows of the distances table."""
    t = trips.groupBy("city", "date").agg(
        F.count(F.lit(1)).alias("trip_rows"), F.sum("trips").alias("total_trips")
    )
    d = distances.groupBy("city", "date").agg(F.count(F.lit(1)).alias("distance_rows"))
    joined = t.join(d, ["city", "date"], "full_outer")
    return joined.select(
        "city", "date", F.coalesce("trip_rows", F.lit(0)).cast("long").alias("trip_rows"),
        F.coalesce("total_trips", F.lit(0.0)).alias("total_trips"),
        F.coalesce("distance_rows", F.lit(0)).cast("long").alias("distance_rows"),
    )


def _paths(out_dir: str) -> dict[str, str]:
    return {k: os.path.join(out_dir, k) for k in
            ("clean_adm", "clean_tiles", "quarantine", "_progress")}


def _write_outputs(flows: DataFrame, out_dir: str, touched: DataFrame | None = None) -> None:
    """Replace the stored city-dates of both outputs at one moment; those of ``touched`` also where no rows are left."""
    outputs = {"trips": expansion.expanded_trips(flows), "distances": expansion.mean_trip_distance(flows)}
    versions.publish(flows.sparkSession, out_dir, outputs, touched)


def stored_outputs(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored trips and distances tables of a run folder."""
    return versions.current(spark, out_dir, "trips", schemas.TRIPS), versions.current(spark, out_dir, "distances", schemas.DISTANCES)


def run_batch(data: MobilityData, out_dir: str, slot: str = MAIN_SLOT,
              admin_raw: DataFrame | None = None, tiles_raw: DataFrame | None = None) -> DataFrame:
    """Both outputs for all cities and dates; returns the per-(city, date) summary of this run."""
    spark = data.spark
    p = _paths(out_dir)
    admin_raw = data.raw("admin_moves") if admin_raw is None else admin_raw
    tiles_raw = data.raw("tile_moves") if tiles_raw is None else tiles_raw
    write_partitioned(feeds.clean_feed(admin_raw, data.catalog, "adm"), p["clean_adm"], ["city", "date"])
    write_partitioned(feeds.clean_feed(tiles_raw, data.catalog, "tiles"), p["clean_tiles"], ["city", "date"])
    rejected = feeds.quarantine_feed(admin_raw, data.catalog).select(
        F.lit("adm").alias("feed"), "file_path", "date_time", "loaded_at", "reason"
    ).unionByName(feeds.quarantine_feed(tiles_raw, data.catalog).select(
        F.lit("tiles").alias("feed"), "file_path", "date_time", "loaded_at", "reason"
    ))
    write_partitioned(rejected, p["quarantine"], ["feed"])
    admin = feeds.slot_rows(read_partitioned(spark, p["clean_adm"], schemas.CLEAN_ADMIN), slot)
    tiles = feeds.slot_rows(read_partitioned(spark, p["clean_tiles"], schemas.CLEAN_TILES), slot)
    flows = materialize(expansion.flows_from_feeds(admin, tiles, data.mobile))
    _write_outputs(flows, out_dir)
    return summary(expansion.expanded_trips(flows), expansion.mean_trip_distance(flows))


def committed_cuts(spark: SparkSession, out_dir: str) -> list[datetime]:
    """Cuts already committed in ``out_dir``, oldest first."""
    path = _paths(out_dir)["_progress"]
    try:
        # One row per committed step: a handful of rows, never the data.
        rows = spark.read.schema(PROGRESS_SCHEMA).parquet(path).orderBy("cut").collect()
    except AnalysisException:
        # No step committed yet: the table does not exist (on any file system).
        return []
    return [r["cut"] for r in rows]


def refresh_step(data: MobilityData, out_dir: str, previous: datetime | None, cut: datetime,
                 slot: str = MAIN_SLOT) -> None:
    """Recompute the (city, date) partitions that received rows in ``(previous, cut]``."""
    p = _paths(out_dir)
    upto = F.col("loaded_at") <= F.lit(cut)
    fresh = upto if previous is None else (upto & (F.col("loaded_at") > F.lit(previous)))
    admin_all, tiles_all = data.raw("admin_moves"), data.raw("tile_moves")
    admin_clean = feeds.clean_feed(admin_all.where(upto), data.catalog, "adm")
    tiles_clean = feeds.clean_feed(tiles_all.where(upto), data.catalog, "tiles")
    touched = materialize(
        feeds.clean_feed(admin_all.where(fresh), data.catalog, "adm").select("city", "date")
        .unionByName(feeds.clean_feed(tiles_all.where(fresh), data.catalog, "tiles").select("city", "date"))
        .distinct()
    )
    keys = small_side(touched)
    admin = feeds.slot_rows(admin_clean, slot).join(keys, ["city", "date"], "left_semi")
    tiles = feeds.slot_rows(tiles_clean, slot).join(keys, ["city", "date"], "left_semi")
    flows = materialize(expansion.flows_from_feeds(admin, tiles, data.mobile))
    _write_outputs(flows, out_dir, touched)
    rejected = feeds.quarantine_feed(admin_all.where(fresh), data.catalog).select(
        F.lit("adm").alias("feed"), "file_path", "date_time", "loaded_at", "reason"
    ).unionByName(feeds.quarantine_feed(tiles_all.where(fresh), data.catalog).select(
        F.lit("tiles").alias("feed"), "file_path", "date_time", "loaded_at", "reason"
    ))
    # A step that runs again replaces its own rejects.
    write_partitioned(rejected.withColumn("cut", F.lit(cut)), p["quarantine"], ["cut"])


def commit_cut(spark: SparkSession, out_dir: str, step: int, cut: datetime) -> None:
    """Record ``cut`` as done; later runs resume after it."""
    row = spark.createDataFrame([(step, cut, datetime.now(timezone.utc).replace(tzinfo=None))], PROGRESS_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(_paths(out_dir)["_progress"])


def refresh(data: MobilityData, out_dir: str, cuts: list[datetime], slot: str = MAIN_SLOT) -> DataFrame:
    """Apply every cut not yet committed, in order; returns the summary of the stored tables."""
    done = committed_cuts(data.spark, out_dir)
    last = done[-1] if done else None
    for step, cut in enumerate(sorted(cuts)):
        if last is not None and cut <= last:
            continue
        refresh_step(data, out_dir, last, cut, slot)
        commit_cut(data.spark, out_dir, step, cut)
        last = cut
    trips, distances = stored_outputs(data.spark, out_dir)
    return summary(trips, distances)


def merge_trips(spark: SparkSession, out_dir: str, new_trips: DataFrame) -> DataFrame:
    """Replace the city-dates of the stored trips that ``new_trips`` covers, all at one moment; returns the trips then stored."""
    versions.publish(spark, out_dir, {"trips": new_trips.select(*schemas.TRIPS_COLUMNS)})
    return stored_outputs(spark, out_dir)[0]


def run_delivered(files: DataFrame, boundary_files: DataFrame, population: DataFrame, catalog: DataFrame, out_dir: str, slot: str = MAIN_SLOT) -> DataFrame:
    """Both outputs from files as delivered (``path, content``) and normalised population points; returns the stored trips.

    All deliveries are parsed once into one table and then keyed by city and snapshot, so it doesn't matter how a snapshot's rows are split
    over files. Unusable files, lines and boundary sets go to ``quarantine`` tables and never stop the run.
    """
    spark = files.sparkSession
    lines_path, bad_sets = os.path.join(out_dir, "lines"), os.path.join(out_dir, "quarantine", "boundary_sets")
    lines = delivered.typed_lines(files, catalog)
    # A slot that no file name states would name no folder.
    lines.withColumn("usable", F.col("reason").isNull()).withColumn("slot", F.coalesce("slot", F.lit("none"))).write.partitionBy("usable", "feed", "slot").parquet(lines_path)
    stored = spark.read.schema(T.StructType([*lines.schema.fields, T.StructField("usable", T.BooleanType())])).parquet(lines_path)
    stored.where("not usable").select("path", "line", "reason").write.parquet(os.path.join(out_dir, "quarantine", "feed_lines"))
    records = materialize(boundaries.boundary_records(boundary_files))
    boundaries.rejected_sets(records).write.parquet(bad_sets)
    districts = boundaries.catalogued_boundaries(records, catalog).withColumn("region_id", F.xxhash64("stem", "record")).drop("stem", "record")
    mobile = materialize(mobile_population(population, materialize(catalogued_shapes(districts, catalog))))
    admin, tiles = (stored.where(F.col("usable") & (F.col("feed") == feed) & (F.col("slot") == slot)) for feed in ("adm", "tiles"))
    flows = materialize(expansion.flows_from_feeds(admin, tiles, mobile))
    _write_outputs(flows, out_dir)
    return stored_outputs(spark, out_dir)[0]


def mobility_run_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole run from delivered boundary and movement files; returns the expanded trips, with the mean distances written beside them."""
    files, shapes = (spark.read.parquet(tables.table_path(tables_dir, name)) for name in ("feed_files", "boundary_files"))
    population = normalise_population(tables.read_table(spark, tables_dir, "population_points"))
    return run_delivered(files, shapes, population, tables.read_city_catalog(spark, tables_dir), run_folder(spark, "mobility_run_from_files"))


def loaded_at_cuts(data: MobilityData, n: int = 4) -> list[datetime]:
    """``n`` evenly spaced cut times ending at the latest ``loaded_at`` of both feeds."""
    rows = data.raw("admin_moves").select("loaded_at").unionByName(
        data.raw("tile_moves").select("loaded_at")
    ).agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).collect()[0]
    lo, hi = rows["lo"], rows["hi"]
    return [lo + (hi - lo) * (k / n) for k in range(1, n + 1)]


def mobility_batch_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole batch run into a fresh run folder; per-(city, date) summary."""
    return run_batch(MobilityData.shared(spark, tables_dir), run_folder(spark, "mobility_batch_run"))


def mobility_incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four refresh steps over the span of ``loaded_at``; summary of the final tables."""
    data = MobilityData.shared(spark, tables_dir)
    return refresh(data, run_folder(spark, "mobility_incremental_refresh"), loaded_at_cuts(data))


def merge_trip_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored trips from rows loaded by the middle of the span, merged with trips over all rows."""
    data = MobilityData.shared(spark, tables_dir)
    cut = loaded_at_cuts(data, 2)[0]
    out = run_folder(spark, "merge_trip_partitions")
    early_admin = feeds.clean_feed(data.raw("admin_moves").where(F.col("loaded_at") <= F.lit(cut)), data.catalog, "adm")
    early_tiles = feeds.clean_feed(data.raw("tile_moves").where(F.col("loaded_at") <= F.lit(cut)), data.catalog, "tiles")
    stored = expansion.expanded_trips(expansion.flows_from_feeds(
        feeds.slot_rows(early_admin, MAIN_SLOT), feeds.slot_rows(early_tiles, MAIN_SLOT), data.mobile))
    merge_trips(spark, out, stored)
    return merge_trips(spark, out, data.trips())


def publish_dashboard_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip and distance views with the dashboard's English column names, written by city and date."""
    data = MobilityData.shared(spark, tables_dir)
    out = run_folder(spark, "publish_dashboard_tables")
    flows = materialize(data.flows())
    trip_view = expansion.expanded_trips(flows).select(
        "start_polygon_name", "end_polygon_name", "trips", "length_km", "date", "city"
    )
    dist_view = expansion.mean_trip_distance(flows).select(
        F.col("start_polygon_name").alias("adm_region"), "avg_dist", "date", "city"
    )
    write_partitioned(trip_view, os.path.join(out, "trips"), ["city", "date"])
    write_partitioned(dist_view, os.path.join(out, "distances"), ["city", "date"])
    schema = T.StructType([f for f in schemas.TRIPS.fields if f.name not in ("geometry", "population_factor")])
    return read_partitioned(spark, os.path.join(out, "trips"), schema)

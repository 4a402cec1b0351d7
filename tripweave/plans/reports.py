"""Indicator, quality-report and ping jobs over a folder of raw tables.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.
Parameterised jobs (a date, a threshold) use the default documented on the
operator they call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.functions.timeparse import utc_text
from tripweave.operators import analytics, balancing, districts, expansion, graph, pings, quality
from tripweave.operators import population as pop
from tripweave.plans import core
from tripweave.plans.context import MobilityData
from tripweave.session import materialize, run_folder
from tripweave.sources import feeds, tables
from tripweave.sources.sinks import write_partitioned


def _trips(spark: SparkSession, tables_dir: str) -> tuple[MobilityData, DataFrame]:
    data = MobilityData.shared(spark, tables_dir)
    return data, data.trips()


def od_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination matrix (long form) per city and date."""
    return analytics.od_matrix(_trips(spark, tables_dir)[1])


def district_trip_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips made from each origin district per date."""
    return analytics.district_trip_totals(_trips(spark, tables_dir)[1])


def district_flow_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outflow, inflow and net flow per district and date."""
    return analytics.district_flow_balance(analytics.od_matrix(_trips(spark, tables_dir)[1]))


def top_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three main destinations of each origin per date."""
    return analytics.top_destinations(analytics.od_matrix(_trips(spark, tables_dir)[1]))


def city_daily_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips, short-trip share and mean length per city."""
    return analytics.city_daily_trips(_trips(spark, tables_dir)[1])


def trip_scatter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scatter rows for the first date of the span."""
    return analytics.trip_scatter(_trips(spark, tables_dir)[1])


def trips_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First six trip rows in a fixed order."""
    return analytics.trips_preview(_trips(spark, tables_dir)[1])


def trip_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per length band per city and date."""
    return analytics.trip_length_histogram(_trips(spark, tables_dir)[1])


def weekday_weekend_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean trip length per district on weekdays and weekends."""
    return analytics.weekday_weekend_distance(_trips(spark, tables_dir)[1])


def district_distance_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Districts ranked by mean distance within each city and date."""
    return analytics.district_distance_ranking(MobilityData.shared(spark, tables_dir).distances())


def trip_change_vs_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips per district against the mean of the first week."""
    return analytics.trip_change_vs_baseline(analytics.district_trip_totals(_trips(spark, tables_dir)[1]))


def common_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates on which every catalogued city has trips."""
    data, trips = _trips(spark, tables_dir)
    return analytics.common_dates(trips, data.catalog)


def distance_map_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polygons with their mean distance on the first date of the span."""
    data = MobilityData.shared(spark, tables_dir)
    return analytics.distance_map_layer(data.distances(), data.shapes_cat)


def distance_to_center(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean distance against centroid-to-centre distance per district and date."""
    data = MobilityData.shared(spark, tables_dir)
    return analytics.distance_to_center(data.distances(), data.shapes_cat, data.raw("city_centres"))


def slot_trip_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of the night, morning and afternoon snapshots side by side per city and date."""
    return analytics.slot_trip_profile(core.expanded_trips_all_slots(spark, tables_dir))


def population_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each city's population and districts that the trips represent."""
    data = MobilityData.shared(spark, tables_dir)
    return pop.population_coverage(data.assigned, data.mobile)


def delivered_length_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tile-feed rows (all slots) whose delivered length departs from the tile centre distance."""
    return quality.delivered_length_check(MobilityData.shared(spark, tables_dir).tiles(None))


def approx_trip_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip-weighted quartiles of trip length per city and date."""
    return analytics.trip_length_quantiles(_trips(spark, tables_dir)[1])


def approx_distinct_origin_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct origin tiles per city and date (all slots)."""
    return analytics.approx_distinct_origin_tiles(MobilityData.shared(spark, tables_dir).tiles(None))


def tile_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expanded trips and mean length per origin tile and date."""
    data = MobilityData.shared(spark, tables_dir)
    return analytics.tile_indicators(data.tiles(), data.f1(), data.f2())


def strong_flow_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of districts joined by flows of at least 1000 trips."""
    data, trips = _trips(spark, tables_dir)
    return graph.strong_flow_components(analytics.od_matrix(trips), data.mobile)


def od_flow_balancing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination matrices balanced to the mobile population."""
    data, trips = _trips(spark, tables_dir)
    return balancing.od_flow_balancing(analytics.od_matrix(trips), data.mobile)


def feed_file_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered movement file with its keys and row count."""
    data = MobilityData.shared(spark, tables_dir)
    return quality.feed_file_inventory(data.raw("admin_moves"), data.raw("tile_moves"), data.catalog)


def duplicate_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files holding exactly repeated rows."""
    data = MobilityData.shared(spark, tables_dir)
    return quality.duplicate_feed_rows(data.raw("admin_moves"), data.raw("tile_moves"))


def name_mismatch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed names matching no district of their city."""
    data = MobilityData.shared(spark, tables_dir)
    return quality.name_mismatch_report(data.admin(None), data.tiles(None), data.shapes)


def snapshot_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City x date x slot grid of delivered snapshots."""
    data = MobilityData.shared(spark, tables_dir)
    return quality.snapshot_completeness(data.admin(None), data.tiles(None), data.catalog)


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows arriving more than 24 hours after their snapshot."""
    data = MobilityData.shared(spark, tables_dir)
    return quality.late_row_report(data.admin(None), data.tiles(None))


def feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed totals of both feeds per city and snapshot."""
    data = MobilityData.shared(spark, tables_dir)
    return quality.feed_reconciliation(data.admin(None), data.tiles(None))


def snapshot_pairing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """08:00 snapshots present in both feeds or only one."""
    data = MobilityData.shared(spark, tables_dir)
    return quality.snapshot_pairing(data.admin(), data.tiles())


def ping_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily ping counts, missing fixes, repeats and poor fixes."""
    return quality.ping_quality_report(MobilityData.shared(spark, tables_dir).raw("pings"))


def ping_quadkeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every located ping with its zoom-14 tile."""
    return pings.ping_quadkeys(MobilityData.shared(spark, tables_dir).raw("pings"))


def dominant_tile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dominant tile per person and 8-hour window."""
    return pings.dominant_tile(pings.ping_quadkeys(MobilityData.shared(spark, tables_dir).raw("pings")))


def _transitions(data: MobilityData) -> DataFrame:
    return pings.tile_transitions(pings.dominant_tile(pings.ping_quadkeys(data.raw("pings"))))


def tile_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves between dominant tiles of adjacent windows."""
    return _transitions(MobilityData.shared(spark, tables_dir))


def tile_pair_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centre distance of every tile pair of the tile feed."""
    return pings.tile_pair_distances(MobilityData.shared(spark, tables_dir).raw("tile_moves"))


def tile_movement_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tile movement feed built from pings."""
    data = MobilityData.shared(spark, tables_dir)
    return pings.tile_movement_feed(_transitions(data), data.shapes_cat)


def district_movement_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District movement feed built from pings."""
    data = MobilityData.shared(spark, tables_dir)
    return pings.district_movement_feed(_transitions(data), data.shapes_cat).drop("geometry")


def approx_people_per_tile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct people per tile and day, for coverage maps."""
    return pings.people_per_tile(MobilityData.shared(spark, tables_dir).raw("pings"))


def feeds_in_raw_layout(feed: DataFrame, catalog: DataFrame, kind: str) -> DataFrame:
    """A feed built from pings in the raw table layout the trip job reads.

    ``file_path`` names the file the row would be delivered in and
    ``loaded_at`` is the end of the window after the snapshot, when the
    counts become complete.
    """
    cities = catalog.select("city", "abrev", "country").dropDuplicates(["city"])
    keyed = feed.join(F.broadcast(cities), "city", "inner")
    stamp = utc_text(F.col("snapshot"))
    name = F.concat(
        F.col("abrev"), F.lit(f"/{kind}/"), F.col("country"), F.lit("_"), F.col("abrev"), F.lit("_"),
        F.regexp_replace(F.substring(stamp, 1, 10), "-", "_"), F.lit("_"), F.substring(stamp, 12, 4),
        F.lit(".csv"),
    )
    loaded = F.timestamp_micros(F.unix_micros("snapshot") + F.lit(pings._WINDOW_MICROS))
    common = [
        stamp.alias("date_time"), "start_polygon_name", "end_polygon_name", "length_km", "n_crisis",
        name.alias("file_path"), loaded.alias("loaded_at"), "city", stamp.alias("snapshot_text"),
    ]
    if kind == "adm":
        return keyed.select("geometry", *common)
    return keyed.select(*common[:3], "start_quadkey", "end_quadkey", *common[3:])


def _write_ping_feeds(data: MobilityData, transitions: DataFrame, out: str, min_count: int) -> None:
    """Both feeds of the transitions, written to ``out`` under the names and in the layout of the raw tables."""
    # The trip job derives ``city`` itself, so the folders carry names of their own.
    folders = {"city": "feed_city", "snapshot_text": "feed_snapshot"}
    built = {"tiles": pings.tile_movement_feed(transitions, data.shapes_cat, min_count),
             "adm": pings.district_movement_feed(transitions, data.shapes_cat, min_count)}
    for kind, name in (("tiles", "tile_moves"), ("adm", "admin_moves")):
        write_partitioned(feeds_in_raw_layout(built[kind], data.catalog, kind).withColumnsRenamed(folders),
                          tables.table_path(out, name), list(folders.values()))


def pings_to_movement_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds from raw pings, written per city and snapshot in the raw feed layout."""
    data = MobilityData.shared(spark, tables_dir)
    out = run_folder(spark, "pings_to_movement_feeds")
    _write_ping_feeds(data, materialize(_transitions(data)), out, pings.MIN_COUNT)
    written = spark.read.parquet(tables.table_path(out, "admin_moves"))
    return written.select(
        F.col("feed_city").alias("city"), "date_time", "start_polygon_name", "end_polygon_name", "length_km", "n_crisis"
    )


def trips_from_pings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expanded trips of the 08:00 snapshots from raw pings alone, through feeds without masked counts."""
    data = MobilityData.shared(spark, tables_dir)
    out = run_folder(spark, "trips_from_pings")
    morning = _transitions(data).where(F.substring(utc_text(F.col("snapshot")), 12, 2) == "08")
    _write_ping_feeds(data, materialize(morning), out, 1)
    admin, tiles = (feeds.clean_feed(tables.read_table(spark, out, name), data.catalog, kind)
                    for name, kind in (("admin_moves", "adm"), ("tile_moves", "tiles")))
    trips = expansion.expanded_trips(expansion.flows_from_feeds(admin, tiles, data.mobile))
    return trips.select("city", "date", "start_polygon_name", "end_polygon_name", "population_factor", "trips", "length_km")


def distances_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First six mean distances in a fixed order."""
    return analytics.distances_preview(MobilityData.shared(spark, tables_dir).distances())


def center_distance_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well mean trip distances follow the distance to the centre, per city."""
    return districts.center_distance_fit(distance_to_center(spark, tables_dir))


def district_length_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """District-feed rows (all slots) whose length departs from the centroid distance."""
    data = MobilityData.shared(spark, tables_dir)
    return districts.district_length_check(data.admin(None), data.shapes_cat)


def district_name_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The district each unmatched feed name most likely means."""
    return districts.district_name_repairs(name_mismatch_report(spark, tables_dir), MobilityData.shared(spark, tables_dir).shapes)


def catchment_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centres of each city and the districts whose trips lead to them."""
    return districts.catchment_areas(od_matrix(spark, tables_dir))


def gravity_flow_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips between districts against a distance-decay model of their city."""
    return districts.gravity_flow_model(_trips(spark, tables_dir)[1])

"""Declared schemas of the raw tables and of the cleaned feed tables.

Every reader applies one of these instead of trusting the files, so a file
with a missing or retyped column fails loudly or reads nulls, rather than
shifting values into the wrong column.
"""

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])
RINGS = T.ArrayType(T.ArrayType(POINT))

CITY_CATALOG = T.StructType([
    T.StructField("country", T.StringType()),
    T.StructField("abrev", T.StringType()),
    T.StructField("city", T.StringType()),
])

CITY_CENTRES = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
])

DISTRICT_SHAPES = T.StructType([
    T.StructField("region_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("start_polygon_name", T.StringType()),
    T.StructField("rings", RINGS),
])

POPULATION_POINTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("population", T.DoubleType()),
    T.StructField("population_2020", T.DoubleType()),
])

ADMIN_MOVES = T.StructType([
    T.StructField("geometry", T.StringType()),
    T.StructField("date_time", T.StringType()),
    T.StructField("start_polygon_name", T.StringType()),
    T.StructField("end_polygon_name", T.StringType()),
    T.StructField("length_km", T.DoubleType()),
    T.StructField("n_crisis", T.DoubleType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

TILE_MOVES = T.StructType([
    T.StructField("date_time", T.StringType()),
    T.StructField("start_polygon_name", T.StringType()),
    T.StructField("end_polygon_name", T.StringType()),
    T.StructField("start_quadkey", T.StringType()),
    T.StructField("end_quadkey", T.StringType()),
    T.StructField("length_km", T.DoubleType()),
    T.StructField("n_crisis", T.DoubleType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

PINGS = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("accuracy_m", T.DoubleType()),
])

RAW_TABLES = {
    "city_catalog": CITY_CATALOG,
    "city_centres": CITY_CENTRES,
    "district_shapes": DISTRICT_SHAPES,
    "population_points": POPULATION_POINTS,
    "admin_moves": ADMIN_MOVES,
    "tile_moves": TILE_MOVES,
    "pings": PINGS,
}

# Column order of the cleaned feeds; tile rows add the two quadkeys.
CLEAN_ADMIN_COLUMNS = [
    "city", "abrev", "country", "slot", "snapshot", "date", "start_polygon_name",
    "end_polygon_name", "length_km", "n_crisis", "loaded_at", "file_path", "geometry",
]
CLEAN_TILE_COLUMNS = [
    "city", "abrev", "country", "slot", "snapshot", "date", "start_polygon_name",
    "end_polygon_name", "length_km", "n_crisis", "loaded_at", "file_path",
    "start_quadkey", "end_quadkey",
]

CLEAN_ADMIN = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("abrev", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("slot", T.StringType()),
    T.StructField("snapshot", T.TimestampType()),
    T.StructField("date", T.DateType()),
    T.StructField("start_polygon_name", T.StringType()),
    T.StructField("end_polygon_name", T.StringType()),
    T.StructField("length_km", T.DoubleType()),
    T.StructField("n_crisis", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("geometry", T.StringType()),
])

CLEAN_TILES = T.StructType(
    [f for f in CLEAN_ADMIN.fields if f.name != "geometry"]
    + [T.StructField("start_quadkey", T.StringType()), T.StructField("end_quadkey", T.StringType())]
)

# Expanded trips (output 1) and mean distances (output 2).
TRIPS_COLUMNS = [
    "geometry", "start_polygon_name", "end_polygon_name", "population_factor",
    "trips", "length_km", "date", "city",
]
TRIPS = T.StructType([
    T.StructField("geometry", T.StringType()),
    T.StructField("start_polygon_name", T.StringType()),
    T.StructField("end_polygon_name", T.StringType()),
    T.StructField("population_factor", T.DoubleType()),
    T.StructField("trips", T.DoubleType()),
    T.StructField("length_km", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("city", T.StringType()),
])
DISTANCES_COLUMNS = ["start_polygon_name", "date", "avg_dist", "city"]
DISTANCES = T.StructType([
    T.StructField("start_polygon_name", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("avg_dist", T.DoubleType()),
    T.StructField("city", T.StringType()),
])

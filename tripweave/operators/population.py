"""Population of each district from gridded points.

A city uses its country's population files. Points are first clipped to the
city's bounding box (strictly inside), then matched to every polygon of the
city that contains them, boundary included; a point on an edge shared by
two districts counts in both. Sums per district and layer are missing as
soon as one matched value is missing, when nothing matched, or when the
district has a polygon without geometry. The mobile population is the
total minus the under-5 and over-60 layers and is not clamped at 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions.geo import has_no_geometry, rings_box
from tripweave.functions.paths import LAYERS
from tripweave.operators.spatial import (
    DEFAULT_CELL_DEG, explode_matches, polygon_index, with_matches,
)
from tripweave.sources.sinks import small_side

DISTRICT = ["city", "start_polygon_name"]


def city_bbox(shapes_cat: DataFrame) -> DataFrame:
    """Box of each city over all points of all its polygons: ``city, xmin, ymin, xmax, ymax``."""
    box = rings_box(F.col("rings"))
    per_polygon = shapes_cat.select("city", *[box[k].alias(k) for k in ("xmin", "ymin", "xmax", "ymax")])
    return (
        per_polygon.groupBy("city")
        .agg(F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
             F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax"))
        .where(F.col("xmin").isNotNull())
    )


def clip_to_city_bbox(population: DataFrame, shapes_cat: DataFrame) -> DataFrame:
    """Points of a city's country strictly inside the city's box, one row per (city, point row)."""
    countries = shapes_cat.select("city", "country").dropDuplicates(["city"])
    boxes = city_bbox(shapes_cat).join(countries, "city")
    b = small_side(boxes).alias("b")
    p = population.alias("p")
    cond = (
        (F.col("p.country") == F.col("b.country"))
        & (F.col("p.longitude") > F.col("b.xmin")) & (F.col("p.longitude") < F.col("b.xmax"))
        & (F.col("p.latitude") > F.col("b.ymin")) & (F.col("p.latitude") < F.col("b.ymax"))
    )
    return p.join(b, cond, "inner").select(
        F.col("b.city").alias("city"), F.col("p.country").alias("country"), "p.layer",
        "p.longitude", "p.latitude", "p.value",
    )


def assign_districts(clipped: DataFrame, shapes_cat: DataFrame,
                     cell_deg: float = DEFAULT_CELL_DEG, index: DataFrame | None = None) -> DataFrame:
    """Clipped points plus ``matches``, the polygons of their city that contain them.

    ``index`` is the city-keyed grid index of ``shapes_cat`` built with the
    same ``cell_deg``; it is built here when not given.
    """
    if index is None:
        index = polygon_index(shapes_cat, ["city"], cell_deg, carry=["start_polygon_name"])
    return with_matches(clipped, index, "longitude", "latitude", ["city"], cell_deg,
                        carry=["start_polygon_name"])


def points_in_districts(assigned: DataFrame) -> DataFrame:
    """One row per (point row, containing polygon)."""
    rows = explode_matches(assigned, ["region_id", "start_polygon_name"])
    return rows.select("city", "region_id", "start_polygon_name", "layer", "longitude", "latitude", "value")


def _district_names(shapes_cat: DataFrame) -> DataFrame:
    return shapes_cat.groupBy(*DISTRICT).agg(
        F.bool_or(has_no_geometry(F.col("rings"))).alias("no_geometry")
    )


def zonal_detail(matched: DataFrame, shapes_cat: DataFrame) -> DataFrame:
    """Per catalogued district and layer: ``population`` plus the counts that explain it."""
    sums = matched.groupBy(*DISTRICT, "layer").agg(
        F.count(F.lit(1)).alias("matched_points"),
        F.count("value").alias("valued_points"),
        F.sum("value").alias("value_sum"),
    )
    grid = _district_names(shapes_cat).withColumn(
        "layer", F.explode(F.array(*[F.lit(x) for x in LAYERS]))
    )
    population = (
        F.when(F.col("no_geometry"), F.lit(None).cast("double"))
        .when(F.col("matched_points").isNull(), F.lit(None).cast("double"))
        .when(F.col("matched_points") == F.col("valued_points"), F.col("value_sum"))
    )
    return grid.join(sums, [*DISTRICT, "layer"], "left").withColumn("population", population)


def zonal_population(matched: DataFrame, shapes_cat: DataFrame) -> DataFrame:
    """``city, start_polygon_name, layer, population`` for every district and layer."""
    return zonal_detail(matched, shapes_cat).select(*DISTRICT, "layer", "population")


def population_layers_wide(zonal: DataFrame) -> DataFrame:
    """One row per district with ``pop_total, pop_under5, pop_over60``; nulls stay null."""
    wide = zonal.groupBy(*DISTRICT).pivot("layer", LAYERS).agg(F.first("population"))
    return wide.select(
        *DISTRICT,
        F.col("total").alias("pop_total"), F.col("under5").alias("pop_under5"),
        F.col("over60").alias("pop_over60"),
    )


def district_population(wide: DataFrame) -> DataFrame:
    """Wide layers plus ``mobile_population = total - under5 - over60``."""
    return wide.withColumn(
        "mobile_population", F.col("pop_total") - F.col("pop_under5") - F.col("pop_over60")
    )


def districts_without_population(detail: DataFrame, mobile: DataFrame) -> DataFrame:
    """Districts whose mobile population is missing or negative, with the first reason that applies."""
    why = detail.groupBy(*DISTRICT).agg(
        F.bool_or("no_geometry").alias("no_geometry"),
        F.bool_or(F.col("matched_points").isNull()).alias("missing_layer"),
        F.bool_or(F.col("population").isNull()).alias("null_value"),
    )
    reason = (
        F.when(F.col("no_geometry"), F.lit("no_geometry"))
        .when(F.col("missing_layer"), F.lit("missing_layer"))
        .when(F.col("null_value"), F.lit("null_value"))
        .otherwise(F.lit("negative"))
    )
    lacking = mobile.where(F.col("mobile_population").isNull() | (F.col("mobile_population") < 0))
    return lacking.join(why, DISTRICT, "left").select(*DISTRICT, "mobile_population", reason.alias("reason"))


def unassigned_population_points(assigned: DataFrame) -> DataFrame:
    """Per city and layer: clipped points, those matching no polygon, and their value."""
    none = F.size("matches") == 0
    return assigned.groupBy("city", "layer").agg(
        F.count(F.lit(1)).alias("points_in_box"),
        F.count_if(none).alias("unassigned"),
        F.coalesce(F.sum(F.when(none, F.col("value"))), F.lit(0.0)).alias("unassigned_value"),
    )


def mobile_population(population: DataFrame, shapes_cat: DataFrame,
                      cell_deg: float = DEFAULT_CELL_DEG) -> DataFrame:
    """Whole chain from normalised points to ``district_population`` rows."""
    clipped = clip_to_city_bbox(population, shapes_cat)
    matched = points_in_districts(assign_districts(clipped, shapes_cat, cell_deg))
    return district_population(population_layers_wide(zonal_population(matched, shapes_cat)))


def population_coverage(assigned: DataFrame, mobile: DataFrame) -> DataFrame:
    """Per city: how much of its population and how many of its districts the trips can use.

    ``box_population`` sums the total layer over the points inside the city's
    box and ``population_in_districts`` over those of them that fall in at
    least one district (a point on a shared edge counts once); missing
    values are left out of both sums. ``usable_districts`` have a mobile
    population that is neither missing nor negative, the ones whose trips
    survive expansion.
    """
    inside = F.size("matches") > 0
    points = assigned.where(F.col("layer") == "total").groupBy("city").agg(
        F.sum("value").alias("_box"), F.sum(F.when(inside, F.col("value"))).alias("_in")
    )
    districts = mobile.groupBy("city").agg(
        F.count(F.lit(1)).alias("districts"),
        F.count_if(F.col("mobile_population") >= 0).alias("usable_districts"),
    )
    box = F.coalesce(F.col("_box"), F.lit(0.0))
    within = F.coalesce(F.col("_in"), F.lit(0.0))
    return districts.join(points, "city", "left").select(
        "city", "districts", "usable_districts",
        F.try_divide(F.col("usable_districts"), F.col("districts")).alias("usable_share"),
        box.alias("box_population"), within.alias("population_in_districts"),
        F.when(box != 0, within / box).alias("coverage_share"),
    )

"""District polygons: keep those of catalogued cities and validate them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.functions.geo import rings_box
from tripweave.sources.sinks import small_side


def catalogued_shapes(shapes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Polygons whose city is in the catalogue (exact text), with the city's country."""
    cities = catalog.select("city", "country").dropDuplicates(["city"])
    return shapes.join(small_side(cities), "city", "inner")


def validate_shapes(shapes: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per catalogued polygon with ring count, validity and box.

    A polygon is valid when it has at least one ring, every ring has at
    least four points and is closed, and every coordinate is a possible
    longitude and latitude.
    """
    rings = F.col("rings")
    ring_ok = F.forall(
        rings,
        lambda r: (F.size(r) >= 4) & (F.get(r, 0) == F.get(r, F.size(r) - 1)),
    )
    coords_ok = F.forall(
        F.flatten(rings),
        lambda p: p["lon"].between(-180.0, 180.0) & p["lat"].between(-90.0, 90.0),
    )
    valid = F.coalesce((F.size(rings) > 0) & ring_ok & coords_ok, F.lit(False))
    box = rings_box(rings)
    return catalogued_shapes(shapes, catalog).select(
        "region_id", "city", "country", "start_polygon_name",
        F.size(rings).cast("int").alias("n_rings"),
        valid.alias("valid"),
        *[box[k].alias(k) for k in ("xmin", "ymin", "xmax", "ymax")],
    )

"""Planar geometry on WGS84 degrees, written as Spark higher-order functions.

A district is an array of rings (outer ring first, then holes), each ring an
array of ``struct<lon, lat>`` closed on itself. Containment uses the
even-odd rule over all rings, so holes exclude, and a point on any edge or
vertex counts as inside. Distances are great-circle kilometres on a sphere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in km (IUGG), used for every great-circle distance.
EARTH_RADIUS_KM = 6371.0088


def _lons(rings: Column) -> Column:
    return F.transform(F.flatten(rings), lambda p: p["lon"])


def _lats(rings: Column) -> Column:
    return F.transform(F.flatten(rings), lambda p: p["lat"])


def rings_box(rings: Column) -> dict[str, Column]:
    """Extremes over every point of every ring; all null for no points."""
    return {
        "xmin": F.array_min(_lons(rings)),
        "ymin": F.array_min(_lats(rings)),
        "xmax": F.array_max(_lons(rings)),
        "ymax": F.array_max(_lats(rings)),
    }


def has_no_geometry(rings: Column) -> Column:
    """True when the rings hold no point at all."""
    return F.coalesce(F.size(F.flatten(rings)) == 0, F.lit(True))


def ring_edges(rings: Column) -> Column:
    """All edges of all rings as ``array<struct<x1, y1, x2, y2>>``."""
    def edges_of(ring):
        m = F.greatest(F.size(ring) - 1, F.lit(0))
        return F.zip_with(
            F.slice(ring, 1, m), F.slice(ring, 2, m),
            lambda a, b: F.struct(
                a["lon"].alias("x1"), a["lat"].alias("y1"),
                b["lon"].alias("x2"), b["lat"].alias("y2"),
            ),
        )
    return F.flatten(F.transform(rings, edges_of))


def _crosses(e: Column, x: Column, y: Column) -> Column:
    # The edge straddles the horizontal line through the point and meets it
    # to the right of the point (half-open rule, so vertices count once).
    straddles = (e["y1"] > y) != (e["y2"] > y)
    meet_x = e["x1"] + F.try_divide((e["x2"] - e["x1"]) * (y - e["y1"]), e["y2"] - e["y1"])
    return straddles & (x < meet_x)


def _on_edge(e: Column, x: Column, y: Column) -> Column:
    cross = (e["x2"] - e["x1"]) * (y - e["y1"]) - (e["y2"] - e["y1"]) * (x - e["x1"])
    return (
        (cross == 0)
        & (x >= F.least(e["x1"], e["x2"])) & (x <= F.greatest(e["x1"], e["x2"]))
        & (y >= F.least(e["y1"], e["y2"])) & (y <= F.greatest(e["y1"], e["y2"]))
    )


def edges_contain(edges: Column, x: Column, y: Column) -> Column:
    """Even-odd containment of (x, y) by a polygon given as its edges, edges included."""
    on_boundary = F.exists(edges, lambda e: _on_edge(e, x, y))
    crossings = F.size(F.filter(edges, lambda e: _crosses(e, x, y)))
    return on_boundary | (F.pmod(crossings, F.lit(2)) == 1)


def ring_area_moments(rings: Column) -> Column:
    """Area and first moments of a polygon, holes subtracted.

    Returns ``struct<area, mx, my>`` where ``area`` is the outer ring's
    absolute area minus the holes' and ``mx / area``, ``my / area`` is the
    area-weighted centroid. Each ring's signed shoelace sums are brought to
    the sign of its role (+ for the first ring, - for holes), so the result
    does not depend on ring orientation.
    """
    def ring_terms(ring, i):
        m = F.greatest(F.size(ring) - 1, F.lit(0))
        parts = F.zip_with(
            F.slice(ring, 1, m), F.slice(ring, 2, m),
            lambda a, b: F.struct(
                (a["lon"] * b["lat"] - b["lon"] * a["lat"]).alias("c"),
                (a["lon"] + b["lon"]).alias("sx"),
                (a["lat"] + b["lat"]).alias("sy"),
            ),
        )
        twice_area = F.aggregate(parts, F.lit(0.0), lambda acc, p: acc + p["c"])
        mx6 = F.aggregate(parts, F.lit(0.0), lambda acc, p: acc + p["sx"] * p["c"])
        my6 = F.aggregate(parts, F.lit(0.0), lambda acc, p: acc + p["sy"] * p["c"])
        role = F.when(i == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        orient = F.signum(twice_area)
        return F.struct(
            (role * F.abs(twice_area) / 2).alias("area"),
            (role * orient * mx6 / 6).alias("mx"),
            (role * orient * my6 / 6).alias("my"),
        )
    terms = F.transform(rings, ring_terms)
    zero = F.struct(F.lit(0.0).alias("area"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    return F.aggregate(
        terms, zero,
        lambda acc, t: F.struct(
            (acc["area"] + t["area"]).alias("area"),
            (acc["mx"] + t["mx"]).alias("mx"),
            (acc["my"] + t["my"]).alias("my"),
        ),
    )


def haversine_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in km between two WGS84 points."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))

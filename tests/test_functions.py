"""Column functions against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripweave.functions import fill_missing, guarded_ratio, na_text_to_null, nan_to_null, parse_snapshot
from tripweave.functions.geo import edges_contain, haversine_km, ring_area_moments, ring_edges
from tripweave.functions.timeparse import utc_text


def test_parse_snapshot_forms(spark):
    texts = ["2020-03-02 0800", "2020-03-02 08:00:00", "2020-03-02T16:00:00Z", "n/a", "2020-02-30 0800",
             "2020-03-02 08:00", "2020-03-02", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_snapshot(F.col("s"))).collect()]
    assert got[:3] == [dt.datetime(2020, 3, 2, 8), dt.datetime(2020, 3, 2, 8), dt.datetime(2020, 3, 2, 16)]
    assert got[3:] == [None] * 5


def test_utc_text_round_trip(spark):
    df = spark.createDataFrame([("2020-05-31 1600",)], "s string")
    assert df.select(utc_text(parse_snapshot(F.col("s")))).first()[0] == "2020-05-31 1600"


def test_null_rules(spark):
    df = spark.createDataFrame([("NA", float("nan"), 1.0, 0.0), ("", None, None, 2.0), ("x ", 3.0, 4.0, None)],
                               "s string, a double, b double, c double")
    rows = df.select(na_text_to_null(F.col("s")), nan_to_null(F.col("a")), fill_missing(F.col("a")),
                     guarded_ratio(F.col("b"), F.col("c"), 1.0)).collect()
    assert [tuple(r) for r in rows] == [(None, None, 0.0, 1.0), ("", None, 0.0, None), ("x ", 3.0, 3.0, None)]


def py_quadkey(lon: float, lat: float, zoom: int = 14) -> str:
    lat = min(max(lat, -85.05112878), 85.05112878)
    n = 1 << zoom
    s = math.sin(math.radians(lat))
    x = min(max(math.floor((lon + 180) / 360 * n), 0), n - 1)
    y = min(max(math.floor((0.5 - math.log((1 + s) / (1 - s)) / (4 * math.pi)) * n), 0), n - 1)
    return "".join(str(((x >> b) & 1) + 2 * ((y >> b) & 1)) for b in range(zoom - 1, -1, -1))


def test_haversine_one_degree(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0)], "a double, b double, c double, d double")
    km = df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert km == pytest.approx(2 * math.pi * 6371.0088 / 360, rel=1e-12)


def py_contains(rings, x, y) -> bool:
    inside = False
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring[:-1], ring[1:]):
            cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
            if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
                return True
            if (y1 > y) != (y2 > y) and x < x1 + ((x2 - x1) * (y - y1)) / (y2 - y1):
                inside = not inside
    return inside


RINGS = T.ArrayType(T.ArrayType(T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])))


def test_containment_matches_even_odd_rule(spark):
    # A concave outline (a "C" shape) with a square hole in its lower arm.
    outer = [(0, 0), (6, 0), (6, 2), (2, 2), (2, 4), (6, 4), (6, 6), (0, 6), (0, 0)]
    hole = [(3, 0.5), (5, 0.5), (5, 1.5), (3, 1.5), (3, 0.5)]
    rings = [[(float(a), float(b)) for a, b in outer], [(float(a), float(b)) for a, b in hole]]
    rnd = random.Random(11)
    pts = [(rnd.uniform(-1, 7), rnd.uniform(-1, 7)) for _ in range(2000)]
    pts += [(0.0, 0.0), (2.0, 3.0), (4.0, 2.0), (3.0, 1.0), (4.0, 0.5), (6.0, 5.0), (4.0, 3.0), (1.0, 6.0)]
    df = spark.createDataFrame([(x, y, rings) for x, y in pts], T.StructType([
        T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType()), T.StructField("rings", RINGS)]))
    got = [r[0] for r in df.select(edges_contain(ring_edges(F.col("rings")), F.col("x"), F.col("y"))).collect()]
    assert got == [py_contains(rings, x, y) for x, y in pts]
    # Vertices and edges are inside; the hole's inside is out, its edge is in.
    assert got[-8:] == [True, True, True, True, True, True, False, True]


def test_centroid_subtracts_holes(spark):
    outer = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)]
    hole = [(0.0, 0.0), (0.0, 2.0), (2.0, 2.0), (2.0, 0.0), (0.0, 0.0)]
    df = spark.createDataFrame([([outer, hole],)], T.StructType([T.StructField("rings", RINGS)]))
    m = df.select(ring_area_moments(F.col("rings")).alias("m")).first()["m"]
    assert m["area"] == pytest.approx(12.0)
    # 16 * (2, 2) minus 4 * (1, 1), over 12.
    assert m["mx"] / m["area"] == pytest.approx(28 / 12)
    assert m["my"] / m["area"] == pytest.approx(28 / 12)

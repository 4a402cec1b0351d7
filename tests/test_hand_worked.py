"""Indicators, map layer and distances on a few rows, with values worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from tripweave import schemas
from tripweave.operators import analytics

DAY = dt.date(2021, 10, 5)
SNAP = dt.datetime(2021, 10, 5, 8)
DEGREE_KM = math.pi * 6371.0088 / 180


def test_tile_indicators(spark):
    rows = [("A", "A", "00", "01", 10.0, 2.0), ("A", "B", "00", "10", 5.0, 8.0), ("A", "B", "00", "10", 5.0, None),
            ("A", "A", "00", "00", 99.0, 0.0), ("B", "B", "10", "11", 7.0, 1.0), ("C", "A", "20", "00", None, 3.0)]
    tiles = spark.createDataFrame([("Alfa", SNAP, DAY, *r) for r in rows],
                                  "city string, snapshot timestamp, date date, start_polygon_name string, end_polygon_name string, "
                                  "start_quadkey string, end_quadkey string, n_crisis double, length_km double")
    key = "city string, snapshot timestamp, start_polygon_name string, "
    f1 = spark.createDataFrame([("Alfa", SNAP, n, f) for n, f in (("A", 3.0), ("B", 4.0), ("C", 5.0))], key + "population_factor double")
    f2 = spark.createDataFrame([("Alfa", SNAP, "A", 2.0)], key + "coverage_factor double")
    # Tile 00: 10*3*2 + 5*3 + 5*3 = 90 trips; (60*2 + 15*8) / 75 = 3.2 km. Tile 10 has no coverage, tile 20 no trips.
    got = [tuple(r) for r in analytics.tile_indicators(tiles, f1, f2).collect()]
    assert got == [("Alfa", DAY, "00", pytest.approx(90.0), pytest.approx(3.2))]


def test_map_layer_and_distance_to_center(spark):
    def square(x):
        return [[(x, -1.0), (x + 2, -1.0), (x + 2, 1.0), (x, 1.0), (x, -1.0)]]

    shapes = spark.createDataFrame([(1, "Alfa", "A", square(0.0)), (2, "Alfa", "A", square(2.0)), (3, "Alfa", "B", square(-1.0)),
                                    (4, "Alfa", "C", [])], schemas.DISTRICT_SHAPES)
    distances = spark.createDataFrame([("Alfa", DAY, "A", 6.0), ("Alfa", DAY, "B", 1.0), ("Alfa", DAY, "C", 2.0)],
                                      "city string, date date, start_polygon_name string, avg_dist double")
    centres = spark.createDataFrame([("Alfa", 0.0, 0.0)], "city string, longitude double, latitude double")
    layer = {r["region_id"]: r["avg_dist"] for r in analytics.distance_map_layer(distances, shapes, "2021-10-05").collect()}
    assert layer == {1: 6.0, 2: 6.0, 3: 1.0, 4: 2.0}
    assert {r["avg_dist"] for r in analytics.distance_map_layer(distances, shapes, "2021-10-06").collect()} == {None}
    # The two squares of A have their centre two degrees east; B lies on the centre; C has no shape.
    got = {r["start_polygon_name"]: r for r in analytics.distance_to_center(distances, shapes, centres).collect()}
    assert set(got) == {"A", "B"}
    assert got["A"]["center_km"] == pytest.approx(2 * DEGREE_KM) and got["A"]["ratio"] == pytest.approx(3 / DEGREE_KM)
    assert got["B"]["center_km"] == pytest.approx(0, abs=1e-9)

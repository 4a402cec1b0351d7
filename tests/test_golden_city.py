"""A hand-worked city: six unit-square districts A-F in a row, one 08:00 snapshot.

Expected values were derived by hand from the method:

* A: population 1000 (a point on the A/B edge counts in both), f1 = 10,
  f2 = 60 / 30 = 2; short trips 10 observed * 2 * 10 = 200 at 2.4 km.
* B: f1 = 20, no district-feed B->B row so f2 is missing and the short
  trip is lost; B->A = 400.
* C: no over-60 point, so no population and no output.
* D: population -20, f1 = -2: its trip is negative and dropped, but its
  mean distance (30) stays, since f1 cancels.
* E: every count missing, f1 undefined: nothing.
* F: f2 = 1 (tile stays all missing), the short trip has zero weight;
  F->A = 20 at 50 km.
* Z: not a district: nothing.
"""

from __future__ import annotations

import datetime as dt

import pytest

from tripweave import schemas
from tripweave.operators import expansion
from tripweave.operators.population import mobile_population
from tripweave.sources.feeds import clean_feed, slot_rows
from tripweave.sources.population import normalise_population
from tripweave.sources.shapes import catalogued_shapes

LOADED = dt.datetime(2021, 10, 5, 12, 0)
SNAP = "2021-10-05 0800"


def square(i: int):
    x0 = float(i)
    return [[(x0, 0.0), (x0 + 1, 0.0), (x0 + 1, 1.0), (x0, 1.0), (x0, 0.0)]]


@pytest.fixture(scope="module")
def golden(spark):
    catalog = spark.createDataFrame([("aaa", "alf", "Alfa")], schemas.CITY_CATALOG)
    shapes = spark.createDataFrame(
        [(i + 1, "Alfa", name, square(i)) for i, name in enumerate("ABCDEF")], schemas.DISTRICT_SHAPES
    )
    layers = {"pop": 0, "5": 1, "60": 2}
    cells = [
        (0.5, 0.5, 1000, 100, 100), (1.0, 0.5, 200, None, None), (1.5, 0.5, 400, 50, 150),
        (2.5, 0.5, 300, 30, None), (3.5, 0.5, 10, 10, 20), (4.5, 0.5, 120, 10, 10),
        (5.5, 0.5, 70, 5, 5), (0.0, 0.5, 999, None, None), (9.0, 9.0, 999, None, None),
    ]
    points = [
        (f"aaa_{suffix}.csv", x, y, float(vals[k]), None)
        for x, y, *vals in cells for suffix, k in layers.items() if vals[k] is not None
    ]
    population = spark.createDataFrame(points, schemas.POPULATION_POINTS)
    admin_rows = [
        ("A", "A", 60, 0), ("A", "B", 30, 10), ("A", "C", 10, 20), ("A", "D", None, 30), ("B", "A", 20, 10),
        ("C", "A", 5, 20), ("D", "A", 10, 30), ("E", "A", None, 40), ("F", "F", 20, 0), ("F", "A", 10, 50),
        ("Z", "A", 7, 5),
    ]
    admin = spark.createDataFrame(
        [(f"LINESTRING ({s} {e})", SNAP, s, e, float(km), None if n is None else float(n),
          "alf/adm/aaa_alf_2021_10_05_0800.csv", LOADED) for s, e, n, km in admin_rows],
        schemas.ADMIN_MOVES,
    )
    tile_rows = [
        ("A", "A", "00", "00", 20, 0), ("A", "A", "00", "01", 6, 2), ("A", "A", "00", "03", 4, 3),
        ("A", "A", "01", "03", None, 2), ("A", "B", "01", "10", 9, 2), ("B", "B", "10", "11", 5, 2),
        ("F", "F", "20", "21", None, 2),
    ]
    tiles = spark.createDataFrame(
        [(SNAP, s, e, q1, q2, float(km), None if n is None else float(n),
          "alf/tiles/aaa_alf_2021_10_05_0800.csv", LOADED) for s, e, q1, q2, n, km in tile_rows],
        schemas.TILE_MOVES,
    )
    shapes_cat = catalogued_shapes(shapes, catalog)
    mobile = mobile_population(normalise_population(population), shapes_cat, cell_deg=0.5)
    flows = expansion.flows_from_feeds(
        slot_rows(clean_feed(admin, catalog, "adm"), "0800"),
        slot_rows(clean_feed(tiles, catalog, "tiles"), "0800"), mobile,
    )
    return mobile, flows


def test_mobile_population(golden):
    mobile, _ = golden
    got = {r["start_polygon_name"]: r["mobile_population"] for r in mobile.collect()}
    assert got == {"A": 1000.0, "B": 400.0, "C": None, "D": -20.0, "E": 100.0, "F": 60.0}


def test_expanded_trips(golden):
    _, flows = golden
    rows = expansion.expanded_trips(flows).collect()
    got = sorted((r["start_polygon_name"], r["end_polygon_name"], round(r["trips"], 9), round(r["length_km"], 9),
                  r["geometry"] is None, r["date"], r["city"]) for r in rows)
    day = dt.date(2021, 10, 5)
    assert got == sorted([
        ("A", "A", 200.0, 2.4, True, day, "Alfa"), ("A", "B", 300.0, 10.0, False, day, "Alfa"),
        ("A", "C", 100.0, 20.0, False, day, "Alfa"), ("B", "A", 400.0, 10.0, False, day, "Alfa"),
        ("F", "A", 20.0, 50.0, False, day, "Alfa"),
    ])


def test_mean_trip_distance(golden):
    _, flows = golden
    got = {r["start_polygon_name"]: r["avg_dist"] for r in expansion.mean_trip_distance(flows).collect()}
    assert set(got) == {"A", "B", "D", "F"}
    assert got["A"] == pytest.approx(9.133333333, rel=1e-9)
    assert got["B"] == pytest.approx(10.0)
    assert got["D"] == pytest.approx(30.0)
    assert got["F"] == pytest.approx(50.0)


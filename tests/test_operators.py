"""Approximate, iterative and feed-building operators against brute-force versions."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows, spark_rows
from tripweave import schemas
from tripweave.operators import analytics, balancing, graph
from tripweave.plans.context import MobilityData
from tripweave.sources.feeds import clean_feed, slot_rows


@pytest.fixture(scope="module")
def data(spark, tables_root):
    return MobilityData.shared(spark, os.path.join(tables_root, "sf0.001"))


def test_trip_length_quartiles_meet_rank_bound(data):
    trips = data.trips()
    q = {(r["city"], r["date"]): r for r in analytics.trip_length_quantiles(trips).collect()}
    groups = defaultdict(list)
    for r in trips.where(F.col("length_km").isNotNull()).collect():
        groups[(r["city"], r["date"])].append((r["length_km"], r["trips"]))
    assert set(q) == set(groups)
    for key, rows in groups.items():
        total = sum(w for _, w in rows)
        for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            v = q[key][name]
            below = sum(w for x, w in rows if x < v) / total
            at_most = sum(w for x, w in rows if x <= v) / total
            assert below <= p + 1e-9 and at_most >= p - 1e-9


def test_balanced_matrices_meet_both_margins(data):
    od = analytics.od_matrix(data.trips())
    out = balancing.od_flow_balancing(od, data.mobile).toPandas()
    mobile = {(r["city"], r["start_polygon_name"]): r["mobile_population"] for r in data.mobile.collect()}
    before = od.toPandas()
    before = before[[mobile.get((c, s)) is not None and mobile[(c, s)] > 0
                     for c, s in zip(before.city, before.start_polygon_name)]]
    assert len(out) > 0
    for (city, day), g in out.groupby(["city", "date"]):
        rows = g.groupby("start_polygon_name")["trips"].sum()
        for o, v in rows.items():
            assert v == pytest.approx(mobile[(city, o)], rel=1.01e-3)
        b = before[(before.city == city) & (before.date == day)]
        scale = sum(mobile[(city, o)] for o in b.start_polygon_name.unique()) / b.trips.sum()
        want_cols = b.groupby("end_polygon_name")["trips"].sum() * scale
        got_cols = g.groupby("end_polygon_name")["trips"].sum()
        for d, v in want_cols.items():
            assert got_cols[d] == pytest.approx(v, rel=1.01e-3)


def test_matrix_fit_two_origins_one_destination():
    # Each origin's single cell scales to its own target.
    got = balancing.fit_matrix(np.array([0, 1]), np.array([0, 0]), np.array([1.0, 1.0]), np.array([1.0, 2.0]))
    assert got is not None
    assert np.allclose(got, [1.0, 2.0], rtol=1e-3)


def test_matrix_fit_ends_by_proof():
    # Both origins reach only the first destination with enough trips for one of them.
    assert balancing.fit_matrix(np.array([0, 1, 1]), np.array([0, 0, 1]), np.array([1.0, 1.0, 8.0]), np.array([5.0, 5.0])) is None
    # A nearly separate pair of cells needs thousands of rescalings.
    slow = balancing.fit_matrix(np.array([0, 0, 1]), np.array([0, 1, 1]), np.array([5.0, 1e-4, 5.0]), np.array([5.0, 5.0001]))
    assert slow is not None and np.allclose(np.bincount([0, 0, 1], weights=slow), [5.0, 5.0001], rtol=1.1e-3)


def test_components_match_breadth_first_search(spark):
    od = spark.createDataFrame(
        [("X", dt.date(2020, 1, 1), a, b, t) for a, b, t in
         [("a", "b", 1500.0), ("b", "c", 999.0), ("c", "b", 1.0), ("c", "d", 2000.0), ("e", "f", 10.0),
          ("f", "e", 990.0), ("g", "zz", 5000.0)]] + [("X", dt.date(2020, 1, 2), "b", "c", 1.0)],
        "city string, date date, start_polygon_name string, end_polygon_name string, trips double")
    districts = spark.createDataFrame([("X", n) for n in "abcdefg"], "city string, start_polygon_name string")
    got = {r["start_polygon_name"]: r["component"] for r in graph.strong_flow_components(od, districts).collect()}
    # b-c reaches 1000 only summed over both dates; e-f never does in either direction.
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "f", "g": "g"}


def test_balancing_ends_for_destinations_that_need_too_much():
    # Two separate district pairs; the first one's destination needs twice what its origin has.
    assert balancing.fit_matrix(np.array([0, 1]), np.array([0, 1]), np.array([20.0, 99_990.0]), np.array([10.0, 100_000.0])) is None


def test_balancing_always_ends():
    rng, start = np.random.default_rng(0), time.monotonic()
    for _ in range(1000):
        n, m = rng.integers(2, 14, 2)
        origin, dest = (np.unique(x, return_inverse=True)[1] for x in np.divmod(np.flatnonzero(rng.random(n * m) < rng.uniform(0.2, 0.6)), m))
        if len(origin):
            trips, needs = np.exp(rng.normal(0, 3, len(origin))), np.exp(rng.normal(0, rng.choice([0.1, 2]), origin.max() + 1))
            fitted = balancing.fit_matrix(origin, dest, trips, needs)
            assert fitted is None or np.allclose(np.bincount(origin, fitted), needs, rtol=1.001e-3)
            assert time.monotonic() - start < 60

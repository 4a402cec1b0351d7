"""District models on small cities worked out by hand."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tripweave.plans import core, reports


def test_trips_from_pings_stay_within_the_population(spark, tables_root):
    tables = os.path.join(tables_root, "sf0.001")
    trips = reports.trips_from_pings(spark, tables)
    keys = ["city", "date", "start_polygon_name", "end_polygon_name"]
    assert trips.count() == trips.select(*keys).distinct().count() > 0
    left = trips.groupBy(*keys[:3]).agg(F.sum("trips").alias("trips")).join(core.district_population(spark, tables), ["city", "start_polygon_name"], "left")
    assert left.where("mobile_population is null or trips > mobile_population * 1.000001").isEmpty()

"""Whole runs: reruns, incremental refresh, restart after a stop, partition merge."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows, spark_rows
from tripweave.plans import core, reports, runs
from tripweave.plans.context import MobilityData


def small(root):
    return os.path.join(root, "sf0.001")


def test_batch_rerun_rewrites_equal_partitions(spark, tables_root, scratch):
    data = MobilityData.shared(spark, small(tables_root))
    first = spark_rows(runs.run_batch(data, scratch))
    rejected = spark.read.parquet(os.path.join(scratch, "quarantine")).count()
    trips1, dist1 = (spark_rows(t) for t in runs.stored_outputs(spark, scratch))
    second = spark_rows(runs.run_batch(data, scratch))
    assert spark.read.parquet(os.path.join(scratch, "quarantine")).count() == rejected > 0
    trips2, dist2 = (spark_rows(t) for t in runs.stored_outputs(spark, scratch))
    assert same_rows(first, second) is None
    assert same_rows(trips1, trips2) is None and same_rows(dist1, dist2) is None
    assert same_rows(first, spark_rows(runs.summary(*runs.stored_outputs(spark, scratch)))) is None


def test_incremental_refresh_equals_batch_and_survives_a_stop(spark, tables_root, scratch):
    data = MobilityData.shared(spark, small(tables_root))
    batch_dir, inc_dir = os.path.join(scratch, "batch"), os.path.join(scratch, "inc")
    want = spark_rows(runs.run_batch(data, batch_dir))
    cuts = runs.loaded_at_cuts(data, 4)
    runs.refresh(data, inc_dir, cuts[:2])
    # A stop after writing the third step's partitions but before its commit:
    runs.refresh_step(data, inc_dir, cuts[1], cuts[2])
    assert runs.committed_cuts(spark, inc_dir) == cuts[:2]
    got = spark_rows(runs.refresh(data, inc_dir, cuts))
    assert runs.committed_cuts(spark, inc_dir) == cuts
    assert same_rows(got, want) is None
    inc_trips, _ = runs.stored_outputs(spark, inc_dir)
    batch_trips, _ = runs.stored_outputs(spark, batch_dir)
    assert same_rows(spark_rows(inc_trips), spark_rows(batch_trips)) is None


def test_merge_replaces_only_covered_partitions(spark, tables_root, scratch):
    data = MobilityData.shared(spark, small(tables_root))
    trips = data.trips()
    first_day = trips.agg(F.min("date")).first()[0]
    runs.merge_trips(spark, scratch, trips)
    # A new result for the first date only, with trips doubled.
    new = trips.where(F.col("date") == first_day).withColumn("trips", F.col("trips") * 2)
    merged = runs.merge_trips(spark, scratch, new)
    want = trips.where(F.col("date") != first_day).unionByName(new)
    assert same_rows(spark_rows(merged), spark_rows(want)) is None


def test_trip_job_reads_the_feeds_built_from_pings(spark, tables_root):
    written = reports.pings_to_movement_feeds(spark, small(tables_root))
    folder = written.inputFiles()[0].removeprefix("file://").split("/admin_moves.parquet/")[0]
    for name in ("city_catalog", "district_shapes", "population_points"):
        os.symlink(os.path.join(small(tables_root), f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    want = written.where("n_crisis > 0").select("city", "start_polygon_name").distinct().count()
    trips = core.unfiltered_flows(spark, folder)
    assert "city" in trips.columns and (trips.count() > 0 or want == 0)


def test_city_dates_left_without_rows_are_cleared(spark, scratch):
    day = "city string, date date, geometry string, start_polygon_name string, end_polygon_name string, population_factor double, trips double, length_km double"
    rows = [("X", dt.date(2020, 4, d), "L", "a", "b", 2.0, 4.0, 1.5) for d in (1, 2)]
    runs._write_outputs(spark.createDataFrame(rows, day), scratch)
    # A late row without a length spoils the only mean distance of the first day; its trips stay.
    late = [rows[0], ("X", dt.date(2020, 4, 1), "L", "a", "c", 2.0, 2.0, None)]
    touched = spark.createDataFrame([("X", dt.date(2020, 4, 1))], "city string, date date")
    before = runs.stored_outputs(spark, scratch)[1]
    runs._write_outputs(spark.createDataFrame(late, day), scratch, touched)
    assert before.count() == 2  # a reader that began before the write still sees the old rows
    got = {r["date"].day: tuple(r)[2:] for r in runs.summary(*runs.stored_outputs(spark, scratch)).collect()}
    assert got == {1: (2, 6.0, 0), 2: (1, 4.0, 1)}
    # Once no rows are left at all, nothing is stored for that day, not even a mark.
    runs._write_outputs(spark.createDataFrame([], day), scratch, touched)
    assert [r["date"].day for r in runs.summary(*runs.stored_outputs(spark, scratch)).collect()] == [2]


def test_a_write_that_stops_midway_changes_nothing(spark, scratch, monkeypatch):
    day = "city string, date date, geometry string, start_polygon_name string, end_polygon_name string, population_factor double, trips double, length_km double"
    flows = lambda trips: spark.createDataFrame([("X", dt.date(2020, 4, 1), "L", "a", "b", 2.0, trips, 1.5)], day)
    runs._write_outputs(flows(4.0), scratch)
    real = runs.versions.write_partitioned

    def stop_at_distances(rows, path, keys):
        if "distances" in path:
            raise OSError("the disk is full")
        real(rows, path, keys)

    monkeypatch.setattr(runs.versions, "write_partitioned", stop_at_distances)
    with pytest.raises(OSError):
        runs._write_outputs(flows(9.0), scratch)
    monkeypatch.undo()
    assert [r["total_trips"] for r in runs.summary(*runs.stored_outputs(spark, scratch)).collect()] == [4.0]
    runs._write_outputs(flows(5.0), scratch)
    assert [r["total_trips"] for r in runs.summary(*runs.stored_outputs(spark, scratch)).collect()] == [5.0]

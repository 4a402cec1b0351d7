"""Boundary files and whole runs from delivered files. All files are made up for the tests."""

from __future__ import annotations

import os
import struct

import pytest
from pyspark.sql import functions as F

from tests.compare import same_rows, spark_rows
from tripweave.plans import core, runs
from tripweave.sources import boundaries
from tripweave.sources.delivered import csv_fields
from tripweave.sources.population import normalise_population
from tripweave.sources.tables import read_city_catalog, read_table

DEGREES = 'GEOGCS["GCS_WGS_1984",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],UNIT["Degree",0.017]]'
METRES = f'PROJCS["WGS_1984_Plate_Carree",{DEGREES},UNIT["Meter",1.0]]'


def shp(records):
    body = b""
    for i, rings in enumerate(records):
        points = [p for r in rings for p in r]
        starts = [sum(map(len, rings[:k])) for k in range(len(rings))]
        content = struct.pack("<i4d2i", 5, 0, 0, 0, 0, len(rings), len(points)) + struct.pack(f"<{len(starts)}i", *starts) + b"".join(struct.pack("<2d", *p) for p in points) if rings else struct.pack("<i", 0)
        body += struct.pack(">2i", i + 1, len(content) // 2) + content
    return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, 50 + len(body) // 2) + struct.pack("<2i8d", 1000, 5, *[0] * 8) + body


def dbf(names, rows, end=b"\x1a"):
    fields = b"".join(n.encode().ljust(11, b"\0") + b"C" + bytes(4) + bytes([20]) + bytes(15) for n in names) + b"\r"
    body = b"".join(b" " + b"".join(v.encode().ljust(20) for v in row) for row in rows)
    return struct.pack("<4BIHH20x", 3, 120, 1, 1, len(rows), 32 + len(fields), 1 + 20 * len(names)) + fields + body + end


def square(x, side=1.0):
    return [(x, 0.0), (x, side), (x + side, side), (x + side, 0.0), (x, 0.0)]


def boundary_table(spark, sets):
    return spark.createDataFrame([(f"{stem}.{kind}", bytearray(data)) for stem, files in sets.items() for kind, data in files.items()], "path string, content binary")


def test_sets_are_read_or_rejected_with_a_reason(spark):
    shapes = [[square(0), square(0.2, 0.1)], [], [square(1)], []]
    rows = [("1", "Á  b", "Alfa"), ("2", " B", "Alfa"), ("3", "C", "Other"), ("4", "D", "Other")]
    attributes = dbf(["code", "start_poly", "city"], rows)
    good = {"shp": shp(shapes), "dbf": attributes, "prj": DEGREES.encode(), "shx": b"not read"}
    sets = {
        "d/a.b": good, "upper": {k.upper(): v for k, v in good.items()}, "metres": good | {"prj": METRES.encode()}, "partial": {k: v for k, v in good.items() if k != "dbf"},
        "cut": good | {"shp": good["shp"][:-40]}, "short": good | {"dbf": attributes[:-22]}, "fewer": good | {"dbf": dbf(["city", "start_poly"], [("Alfa", "A")], b"")},
        "unnamed": good | {"dbf": dbf(["CITY", "start_poly"], [("Alfa", "A")] * 3)}, "damaged": good | {"shp": good["shp"][:108] + b"\x63" + good["shp"][109:]}, "none": {"shp": shp([]), "dbf": dbf(["city", "start_poly"], []), "prj": DEGREES.encode()},
    }
    records = boundaries.boundary_records(boundary_table(spark, sets))
    catalog = spark.createDataFrame([("aaa", "alf", "Alfa")], "country string, abrev string, city string")
    got = {(r.stem, r.record): (r.city, r.start_polygon_name, [[tuple(p) for p in ring] for ring in r.rings]) for r in boundaries.catalogued_boundaries(records, catalog).collect()}
    assert got == {(stem, i + 1): ("Alfa", rows[i][1], shapes[i]) for stem in ("d/a.b", "upper") for i in (0, 1)}
    assert {tuple(r) for r in boundaries.rejected_sets(records).collect()} == {
        ("metres", "other_coordinate_system"), ("partial", "missing_file"), ("cut", "wrong_length"), ("short", "wrong_length"), ("fewer", "unequal_records"), ("unnamed", "missing_fields"), ("damaged", "damaged_records")}


def feed(path, columns, rows):
    return path, bytearray("\n".join(",".join(str(row.get(c, "x")) for c in columns) for row in [dict(zip(columns, columns)), *rows]), "utf-8")


def test_a_city_worked_out_by_hand(spark, scratch):
    """A's 800 mobile people over 100 observed give 8 trips each, B's 200 over 20 give 10. Tiles see half of A's stays, so its 10 short trips count for 160."""
    shapes = boundary_table(spark, {"s": {"shp": shp([[square(0)], [square(1)]]), "dbf": dbf(["city", "start_poly"], [("Alfa", "A"), ("Alfa", "B")]), "prj": DEGREES.encode()}, "t": {"prj": b""}})
    people = [("aaa", layer, x, 0.5, v) for x, own in ((0.5, (1000.0, 100.0, 100.0)), (1.5, (400.0, 50.0, 150.0))) for layer, v in zip(("total", "under5", "over60"), own)]
    move = lambda s, e, n, km, **more: {"date_time": "2021-10-05 0800", "start_polygon_name": s, "end_polygon_name": e, "n_crisis": n, "length_km": km, "GEOMETRY": f"L{n}"} | more
    names = ["date_time", "start_polygon_name", "end_polygon_name", "length_km", "n_crisis"]
    at = "alf/{}/aaa_alf_2021_10_05_0800.csv"
    stays = [move("A", "A", n, km, start_quadkey="00", end_quadkey=q) for n, km, q in ((20, 0, "00"), (6, 2, "01"), (4, 3, "03"))]
    files = [feed("d1/" + at.format("adm"), [*names, "GEOMETRY"], [move("A", "A", 60, 0), move("A", "B", 30, 10)]), feed("d2/" + at.format("adm"), ["GEOMETRY", *names[::-1], "extra"], [move("A", "B", 10, 10), move("B", "A", 20, 10), move("B", "A", 5, 1, date_time="n/a")]),
             feed("d1/" + at.format("tiles"), [*names, "start_quadkey", "end_quadkey"], stays[:1]), feed("d3/" + at.format("tiles"), ["end_quadkey", *names, "start_quadkey"], stays[1:]),
             feed("d1/" + at.format("adm").replace("0800.", "1600."), [*names, "GEOMETRY"], [move("A", "B", 1000, 10)]), feed("d4/" + at.format("adm"), names[1:], [])]
    trips = runs.run_delivered(spark.createDataFrame(files, "path string, content binary"), shapes, spark.createDataFrame(people, "country string, layer string, longitude double, latitude double, value double"),
                               spark.createDataFrame([("aaa", "alf", "Alfa")], "country string, abrev string, city string"), scratch)
    got = sorted((r.start_polygon_name, r.end_polygon_name, r.geometry or "", round(r.trips, 6), round(r.length_km, 6)) for r in trips.collect())
    assert got == [("A", "A", "", 160, 2.4), ("A", "B", "L10", 80, 10), ("A", "B", "L30", 240, 10), ("B", "A", "L20", 200, 10)]
    means = {r.start_polygon_name: r.avg_dist for r in runs.stored_outputs(spark, scratch)[1].collect()}
    assert means == {"A": pytest.approx(3584 / 480), "B": pytest.approx(10)}
    rejected = {(r.path[:2], r.reason) for r in spark.read.parquet(f"{scratch}/quarantine/feed_lines").collect()}
    assert rejected == {("d2", "unparsed_date_time"), ("d4", "missing_columns")}
    assert spark.read.parquet(f"{scratch}/quarantine/boundary_sets").count() == 1


def test_splitting_deliveries_changes_nothing(spark, tables_root, scratch):
    """Each delivered file cut in two, its second half with the columns in reverse order."""
    tables = os.path.join(tables_root, "sf0.001")
    files = spark.read.parquet(f"{tables}/feed_files.parquet")
    lines = F.filter(F.split(F.col("content").cast("string"), "\r?\n"), lambda x: x != "")
    half = F.floor((F.size("lines") + 1) / 2).cast("int")
    quoted = F.transform(F.slice("lines", half + 1, F.size("lines")), lambda x: F.array_join(F.reverse(F.transform(csv_fields(x), lambda f: F.concat(F.lit('"'), F.replace(f, F.lit('"'), F.lit('""')), F.lit('"')))), ","))
    head = F.array_join(F.reverse(csv_fields(F.get("lines", F.lit(0)))), ",")
    cut = files.withColumn("lines", lines)
    first = cut.select("path", F.encode(F.array_join(F.slice("lines", 1, half), "\n"), "UTF-8").alias("content"))
    second = cut.where(half < F.size("lines")).select(F.concat(F.lit("again/"), "path").alias("path"), F.encode(F.concat(head, F.lit("\r\n"), F.array_join(quoted, "\r\n")), "UTF-8").alias("content"))
    got = runs.run_delivered(first.unionByName(second), spark.read.parquet(f"{tables}/boundary_files.parquet"), normalise_population(read_table(spark, tables, "population_points")), read_city_catalog(spark, tables), scratch)
    want = spark_rows(runs.mobility_run_from_files(spark, tables))
    assert len(want) > 50 and same_rows(spark_rows(got), want) is None
    cities = lambda rows: {r.city for r in rows.select("city").collect()}
    assert cities(core.import_boundary_files(spark, tables)) == cities(read_city_catalog(spark, tables))

"""Delivered CSV files read back into the raw tables' shape (exact round trips)."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tripweave.sources import delivered, feeds
from tripweave.sources.tables import read_city_catalog, read_feed_csv, read_population_csv, read_table
from tests.compare import same_rows, spark_rows


def _small(tables_root):
    return os.path.join(tables_root, "sf0.001")


def _write_feed_files(df, root, extra_first=None):
    """One CSV per delivered file path, header as the provider writes it."""
    pdf = df.toPandas()
    for path, rows in pdf.groupby("file_path"):
        target = os.path.join(root, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        body = rows.drop(columns=["file_path", "loaded_at"])
        if extra_first:
            body = body.rename(columns={"geometry": extra_first})
        body.to_csv(target, index=False, na_rep="NA")


def test_feed_csv_round_trip(spark, tables_root, scratch):
    folder = _small(tables_root)
    catalog = read_city_catalog(spark, folder)
    for feed, table in (("adm", "admin_moves"), ("tiles", "tile_moves")):
        raw = read_table(spark, folder, table)
        _write_feed_files(raw, scratch, "GEOMETRY" if feed == "adm" else None)
        from_csv = read_feed_csv(spark, scratch, feed)
        assert from_csv.columns == raw.columns
        got = spark_rows(feeds.clean_feed(from_csv, catalog, feed).drop("loaded_at"))
        want = spark_rows(feeds.clean_feed(raw, catalog, feed).drop("loaded_at"))
        assert same_rows(got, want) is None


def test_feed_csv_slot_lists_only_that_slot(spark, tables_root, scratch):
    folder = _small(tables_root)
    raw = read_table(spark, folder, "admin_moves")
    _write_feed_files(raw, scratch, "GEOMETRY")
    got = read_feed_csv(spark, scratch, "adm", slot="0800")
    slots = {r[0] for r in got.select(F.regexp_extract("file_path", r"(\d{4})\.csv$", 1)).distinct().collect()}
    assert slots == {"0800"}
    assert got.count() == raw.where(F.col("file_path").endswith("_0800.csv")).count()


def test_population_csv_round_trip(spark, tables_root, scratch):
    raw = read_table(spark, _small(tables_root), "population_points")
    pdf = raw.toPandas()
    for name, rows in pdf.groupby("file_name"):
        body = rows.drop(columns=["file_name"])
        if body["population_2020"].isna().all():
            # A file with a single value column, as most countries deliver.
            body = body.drop(columns=["population_2020"])
        body.to_csv(os.path.join(scratch, name), index=False, na_rep="")
    got = read_population_csv(spark, scratch)
    assert got.columns == raw.columns
    assert same_rows(spark_rows(got), spark_rows(raw)) is None


def test_feed_paths_are_relative_on_any_file_system():
    import re

    from tripweave.sources.tables import URI_PREFIX, _path_part

    # Cluster paths made up for the test.
    root = "hdfs://namenode:8020/landing/feeds"
    listed = "hdfs://namenode:8020/landing/feeds/bsr/adm/bra_bsr_2020_03_02_0800.csv"
    prefix = _path_part(root).rstrip("/") + "/"
    full = re.sub(URI_PREFIX, "", listed)
    assert full.startswith(prefix)
    assert full[len(prefix):] == "bsr/adm/bra_bsr_2020_03_02_0800.csv"
    assert re.sub(URI_PREFIX, "", "file:///data/x.csv") == re.sub(URI_PREFIX, "", "file:/data/x.csv") == "/data/x.csv"


# Feed files made up for the test: other column orders, quotes, blank names and damaged numbers.
PLAIN = "date_time,start_polygon_name,end_polygon_name,length_km,n_crisis,GEOMETRY\n2020-03-02 0800,A,,1.5,20,\"L (0 0, 1 1)\"\nn/a,A,B,1,2,L\n"
TURNED = "\"n_crisis\",GEOMETRY,end_polygon_name,n_baseline,start_polygon_name,length_km,date_time\r\n<10,L,\"B \"\"x\"\"\",7,\"NA\",1e999,2020-03-02 0800\r\n"
TILES = "end_quadkey,start_quadkey,date_time,start_polygon_name,end_polygon_name,length_km,n_crisis\n03,\"01\",2020-03-02 0800, A,B,2,NaN"


def test_feed_files_are_read_by_column_name(spark):
    day = dt.date(2020, 3, 2)
    files = spark.createDataFrame([(p, bytearray(t, "utf-8")) for p, t in [
        ("d1/alf/adm/a_alf_2020_03_02_0800.csv", PLAIN), ("d2/alf/adm/a_alf_2020_03_02_0800.csv", TURNED),
        ("d1/alf/tiles/a_alf_2020_03_02_0800.csv", TILES), ("d1/zzz/adm/a_zzz_2020_03_02_0800.csv", PLAIN),
        ("d3/alf/adm/a_alf_2020_03_02_0800.csv", PLAIN.replace("n_crisis", "count")), ("d4/alf/adm/empty_0800.csv", "")]]
        + [("d5/alf/adm/none_0800.csv", None)], "path string, content binary")
    catalog = spark.createDataFrame([("aaa", "alf", "Alfa")], "country string, abrev string, city string")
    got = {tuple(r)[:2] + tuple(r)[5:] for r in delivered.import_feed_files(files, catalog).collect()}
    assert got == {
        ("d1/alf/adm/a_alf_2020_03_02_0800.csv", "adm", day, "A", "", 1.5, 20.0, "L (0 0, 1 1)", None, None),
        ("d2/alf/adm/a_alf_2020_03_02_0800.csv", "adm", day, None, 'B "x"', None, None, "L", None, None),
        ("d1/alf/tiles/a_alf_2020_03_02_0800.csv", "tiles", day, " A", "B", 2.0, None, None, "01", "03"),
    }
    rejected = sorted((r["path"][:6], r["reason"]) for r in delivered.rejected_feed_lines(files, catalog).collect())
    assert rejected == [("d1/alf", "unparsed_date_time")] + 2 * [("d1/zzz", "unknown_city_folder")] + 2 * [("d3/alf", "missing_columns")] + [("d4/alf", "missing_columns"), ("d5/alf", "missing_columns")]

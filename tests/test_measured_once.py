"""Costly steps run once for each line or pair of tiles. All rows are made up for the tests."""

from __future__ import annotations

from datetime import date
from tripweave.plans import core


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString().lower()


def test_imported_lines_are_parsed_once(spark, tmp_path):
    text = 'n_crisis,date_time,start_polygon_name,end_polygon_name,length_km,start_quadkey,end_quadkey\n5,2020-03-02 0800,,B,1.5,01,02\n"5",2020-03-02 0800,"A, ""b""",B,1.5,01,\nx,never,A,B,1,01,02'
    spark.createDataFrame([("d/abc/tiles/x_abc_2020_03_02_0800.csv", text)], "path string, content string").write.parquet(str(tmp_path / "feed_files.parquet"))
    spark.createDataFrame([("Land", "abc", "Abc")], "country string, abrev string, city string").write.parquet(str(tmp_path / "city_catalog.parquet"))
    got = core.import_feed_files(spark, str(tmp_path))
    assert "regexp_extract_all" not in _plan(got)
    assert sorted((r.start_polygon_name, r.end_quadkey, r.n_crisis) for r in got.collect()) == [("", "02", 5.0), ('A, "b"', "", 5.0)]

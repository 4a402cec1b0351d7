"""Streams over files that land one after another. All rows are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime
from tripweave import schemas
from tripweave.streaming import feeds, store, tiles


def _landed(spark, folder, files=8):
    """A district feed of one city and date in several files, and its catalogue."""
    at = datetime(2020, 3, 2, 12)
    rows = [("LINESTRING (0 0, 1 1)", "2020-03-02 0800", "A", "B", 1.0, float(i), "abc/adm/x_abc_2020_03_02_0800.csv", at) for i in range(files)]
    spark.createDataFrame(rows, schemas.ADMIN_MOVES).repartition(files).write.parquet(folder)
    return spark.createDataFrame([("Land", "abc", "Abc")], "country string, abrev string, city string")


def test_ingest_writes_a_city_date_together(spark, tmp_path):
    catalog = _landed(spark, str(tmp_path / "inbox"))
    for query in feeds.start_feed_ingest(spark, {"adm": str(tmp_path / "inbox")}, catalog, str(tmp_path / "out"), str(tmp_path / "ckpt"), files_per_batch=20):
        query.awaitTermination()
    written = str(tmp_path / "out" / "adm" / "clean")
    assert spark.read.parquet(written).count() == 8
    assert len(spark.read.parquet(written).inputFiles()) == 1


def test_snapshot_counts_hold_few_stores(spark, tmp_path):
    catalog = _landed(spark, str(tmp_path / "inbox"))
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "150")
    try:
        query = feeds.start_snapshot_counts(spark, str(tmp_path / "inbox"), catalog, str(tmp_path / "out"), str(tmp_path / "ckpt"), files_per_batch=20)
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert query.lastProgress["stateOperators"][0]["numStateStoreInstances"] <= 2 * spark.sparkContext.defaultParallelism
    assert [(r.rows, r.observed) for r in feeds.current_counts(spark, str(tmp_path / "out")).collect()] == [(8, 28.0)]


def test_stored_batches_are_split_by_date(spark, tmp_path):
    root = str(tmp_path / "store")
    days = spark.createDataFrame([(1, date(2020, 3, 2)), (2, date(2020, 3, 3))], "n int, date date")
    for batch in (0, 1, 1):
        store.append_batch(days.where("n > 0"), root, batch, ["date"])
    store.append_batch(days.where("n > 2"), root, 2, ["date"])
    assert len(list((tmp_path / "store").glob("batch=*/attempt=*/date=2020-03-02"))) == 2
    assert sorted(map(tuple, store.read_store(spark, root, days.schema).where("n = 1").collect())) == [(1, date(2020, 3, 2))] * 2

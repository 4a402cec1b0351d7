"""Streaming feed ingest, running snapshot counts and trip refresh."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripweave import schemas
from tripweave.operators import expansion
from tripweave.sources import feeds
from tripweave.sources.sinks import read_partitioned, small_side, write_partitioned
from tripweave.session import materialize
from tripweave.streaming import store

INGEST_COLUMNS = ["feed", "city", "slot", "snapshot", "date", "start_polygon_name", "end_polygon_name",
                  "length_km", "n_crisis", "loaded_at"]
RAW = {"adm": schemas.ADMIN_MOVES, "tiles": schemas.TILE_MOVES}


def read_feed_stream(spark: SparkSession, folder: str, feed: str, files_per_batch: int = 1) -> DataFrame:
    """Raw feed rows from Parquet files landing in ``folder``, oldest file first."""
    return (
        spark.readStream.schema(RAW[feed]).option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False).parquet(folder)
    )


def start_feed_ingest(spark: SparkSession, inbox: dict[str, str], catalog: DataFrame, out_dir: str,
                      checkpoint_dir: str, files_per_batch: int = 1,
                      available_now: bool = True) -> list[StreamingQuery]:
    """Clean both feeds as they arrive into ``out_dir/<feed>/clean`` and ``.../quarantine``.

    ``inbox`` maps 'adm' and 'tiles' to their landing folders. The file sinks
    append each batch exactly once (their commit log lives next to the data),
    so a restart neither loses nor repeats rows. No row is dropped for
    lateness: there is no watermark, cleaning is per row. Rows of a city and
    date are brought together first, so that a batch adds few files to each.
    """
    queries = []
    catalog = materialize(catalog)
    for feed, folder in inbox.items():
        raw = read_feed_stream(spark, folder, feed, files_per_batch)
        outputs = {
            "clean": (feeds.clean_feed(raw, catalog, feed).hint("rebalance", "city", "date"), ["city", "date"]),
            "quarantine": (feeds.quarantine_feed(raw, catalog), []),
        }
        for kind, (df, parts) in outputs.items():
            writer = (
                df.writeStream.format("parquet").outputMode("append")
                .option("path", os.path.join(out_dir, feed, kind))
                .option("checkpointLocation", os.path.join(checkpoint_dir, feed, kind))
            )
            if parts:
                writer = writer.partitionBy(*parts)
            writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
            with store.few_partitions(spark):
                queries.append(writer.start())
    return queries


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Cleaned rows of both feeds written so far, tagged with their feed."""
    frames = []
    for feed in ("adm", "tiles"):
        path = os.path.join(out_dir, feed, "clean")
        df = spark.read.schema(feeds.clean_schema(feed)).parquet(path)
        frames.append(df.withColumn("feed", F.lit(feed)).select(*INGEST_COLUMNS))
    return frames[0].unionByName(frames[1])


COUNTS = T.StructType([
    T.StructField("city", T.StringType()), T.StructField("snapshot", T.TimestampType()),
    T.StructField("rows", T.LongType()), T.StructField("observed", T.DoubleType()),
    T.StructField("last_loaded", T.TimestampType()), T.StructField("batch_id", T.LongType()),
])


def start_snapshot_counts(spark: SparkSession, inbox: str, catalog: DataFrame, out_dir: str,
                          checkpoint_dir: str, files_per_batch: int = 1,
                          available_now: bool = True) -> StreamingQuery:
    """Running rows, observed movers and latest arrival per city and snapshot of the district feed.

    A stateful aggregation in update mode: each batch emits the keys it
    changed, appended to a batch store; the current totals are the newest
    row per key. Late rows are accepted (no watermark), so state holds one
    row per (city, snapshot) ever seen.
    """
    clean = feeds.clean_feed(read_feed_stream(spark, inbox, "adm", files_per_batch), materialize(catalog), "adm")
    totals = clean.groupBy("city", "snapshot").agg(
        F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("n_crisis"), F.lit(0.0)).alias("observed"),
        F.max("loaded_at").alias("last_loaded"),
    )
    target = os.path.join(out_dir, "updates")

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.append_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), target, batch_id)

    writer = (
        totals.writeStream.outputMode("update").foreachBatch(sink)
        .option("checkpointLocation", os.path.join(checkpoint_dir, "counts"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with store.few_partitions(spark):
        return writer.start()


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Newest totals per (city, snapshot) from the update store."""
    updates = store.read_store(spark, os.path.join(out_dir, "updates"), COUNTS)
    latest = updates.groupBy("city", "snapshot").agg(
        F.max_by(F.struct("rows", "observed", "last_loaded"), F.col("batch_id")).alias("v")
    )
    return latest.select("city", "snapshot", "v.rows", "v.observed", "v.last_loaded")


def start_trip_refresh(spark: SparkSession, inbox: dict[str, str], catalog: DataFrame, mobile: DataFrame,
                       out_dir: str, checkpoint_dir: str, slot: str = "0800", files_per_batch: int = 1,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the trips table current as feed rows arrive.

    Each micro-batch appends its cleaned rows to per-feed batch stores, marks
    the (city, date) pairs it touched, recomputes those pairs' trips from all
    their rows stored so far and replaces their partitions of ``out_dir/trips``.
    The stores are partitioned by date, so other dates are not read.
    Rows arriving days late simply touch an older pair. Population is a
    static input. A replayed batch is not stored twice and rewrites the same
    partitions with the same rows.
    """
    admin = read_feed_stream(spark, inbox["adm"], "adm", files_per_batch).withColumn("_feed", F.lit("adm"))
    tiles = read_feed_stream(spark, inbox["tiles"], "tiles", files_per_batch).withColumn("_feed", F.lit("tiles"))
    cols = sorted(set(schemas.ADMIN_MOVES.fieldNames()) | set(schemas.TILE_MOVES.fieldNames()))
    both = admin.unionByName(tiles, allowMissingColumns=True).select("_feed", *cols)
    stores = {f: os.path.join(out_dir, "store", f) for f in ("adm", "tiles")}
    trips_path = os.path.join(out_dir, "trips")
    mobile_fixed, catalog = small_side(mobile), materialize(catalog)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        touched = []
        for feed, schema in RAW.items():
            rows = batch.where(F.col("_feed") == feed).select(*schema.fieldNames())
            clean = feeds.clean_feed(rows, catalog, feed)
            store.append_batch(clean, stores[feed], batch_id, ["date"])
            touched.append(clean.select("city", "date"))
        wanted = materialize(touched[0].unionByName(touched[1]).distinct())
        dates = [row.date for row in wanted.select("date").distinct().collect()]
        if not dates:
            return
        sel = small_side(wanted)
        adm, til = (
            store.read_store(spark, stores[feed], feeds.clean_schema(feed)).where(F.col("date").isin(dates))
            .join(sel, ["city", "date"], "left_semi") for feed in ("adm", "tiles")
        )
        flows = expansion.flows_from_feeds(feeds.slot_rows(adm, slot), feeds.slot_rows(til, slot), mobile_fixed)
        write_partitioned(expansion.expanded_trips(flows), trips_path, ["city", "date"])

    writer = both.writeStream.foreachBatch(refresh).option("checkpointLocation", os.path.join(checkpoint_dir, "trips"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with store.few_partitions(spark):
        return writer.start()


def current_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """The trips table kept by ``start_trip_refresh``."""
    return read_partitioned(spark, os.path.join(out_dir, "trips"), schemas.TRIPS)

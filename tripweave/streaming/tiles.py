"""Dominant tiles per person and 8-hour window from a stream of pings.

Pings arrive in any order. A streaming aggregation keeps, per person and
window, the located pings seen so far, each as one number (its time in the
window and its tile). State is checkpointed with the query. The windows that
a micro-batch touches are worked out anew from their pings by the batch
operator. With ``allowed_lateness`` set, a watermark closes windows older
than that and drops their state; without it (the default) any late ping of
the span is accepted and state keeps one entry per person-window.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tripweave import schemas
from tripweave.functions.quadkey import DEFAULT_ZOOM
from tripweave.operators.pings import WINDOW_HOURS, dominant_tile, ping_quadkeys
from tripweave.streaming import store

# Numbers of tiles; a time of up to 8 hours in microseconds before them still fits a long.
_TILES = 4**DEFAULT_ZOOM
DOMINANT = T.StructType([
    T.StructField("person_id", T.LongType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("quadkey", T.StringType()), T.StructField("dwell_seconds", T.DoubleType()),
    T.StructField("batch_id", T.LongType()),
])


def _packed(since: Column, quadkey: Column) -> Column:
    """Microseconds since the window's start and the tile's number, as one long."""
    return since * _TILES + F.conv(quadkey, 4, 10).cast("long")


def _unpacked(windows: DataFrame) -> DataFrame:
    """The located pings ``person_id, ts, quadkey`` of windows with packed ``pings``."""
    each = windows.select("person_id", F.unix_micros("window_start").alias("start"), F.explode("pings").alias("ping"))
    tile = F.conv((F.col("ping") % _TILES).cast("string"), 10, 4)
    return each.select("person_id", F.timestamp_micros(F.col("start") + F.shiftright("ping", 2 * DEFAULT_ZOOM)).alias("ts"),
                       F.lpad(tile, DEFAULT_ZOOM, "0").alias("quadkey"))


def start_dominant_tiles(spark: SparkSession, inbox: str, out_dir: str, checkpoint_dir: str,
                         files_per_batch: int = 1, allowed_lateness: str | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Stream of pings in ``inbox`` to updated dominant tiles in ``out_dir``."""
    raw = (
        spark.readStream.schema(schemas.PINGS).option("maxFilesPerTrigger", files_per_batch)
        .parquet(inbox)
    )
    located = ping_quadkeys(raw)
    if allowed_lateness:
        located = located.withWatermark("ts", allowed_lateness)
    windowed = located.withColumn("window", F.window("ts", f"{WINDOW_HOURS} hours"))
    since = F.unix_micros("ts") - F.unix_micros("window.start")
    windows = windowed.groupBy("person_id", "window").agg(F.collect_list(_packed(since, F.col("quadkey"))).alias("pings")).select(
        "person_id", F.col("window.start").alias("window_start"), "pings"
    )
    target = os.path.join(out_dir, "updates")

    def sink(batch: DataFrame, batch_id: int) -> None:
        dominant = dominant_tile(_unpacked(batch))
        store.append_batch(dominant.withColumn("batch_id", F.lit(batch_id).cast("long")), target, batch_id)

    writer = windows.writeStream.outputMode("update").foreachBatch(sink).option(
        "checkpointLocation", os.path.join(checkpoint_dir, "dominant")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with store.few_partitions(spark):
        return writer.start()


def current_dominant_tiles(spark: SparkSession, out_dir: str) -> DataFrame:
    """Newest dominant tile per (person, window) from the update store."""
    updates = store.read_store(spark, os.path.join(out_dir, "updates"), DOMINANT)
    latest = updates.groupBy("person_id", "window_start").agg(
        F.max_by(F.struct("quadkey", "dwell_seconds"), F.col("batch_id")).alias("v")
    )
    return latest.select("person_id", "window_start", "v.quadkey", "v.dwell_seconds")

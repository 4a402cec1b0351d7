"""Shards of near-equal size through fixed virtual slots.

Every record hashes into one of thousands of slots; a small versioned table says which shard holds
each slot. Rebalancing edits that table, so only the records of moved slots change shards. Records
are hashed by their text, so equal texts share a slot. A slot with more bytes than a shard should
hold (one text may make up a third of all rows) is split by record id into smaller slots.

The only thing gathered is one row of sums per slot. Null texts count as empty, and every record has one byte besides its text.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripweave.llm.common import stored, table
from tripweave.session import run_folder

SLOTS = 4096
SHARDS = 16
PARTS_OF_SHARE = 32


@dataclass(frozen=True)
class SlotMap:
    """One version of the map: the shard of each slot, and how split slots are numbered (slot: first new slot, number of them)."""

    version: int
    shards: int
    shard_of: dict[int, int]
    split: dict[int, tuple[int, int]]


def sized(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, hashed`` (the slot before any split) of every record."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.pmod(F.xxhash64(text), F.lit(slots)).cast("int").alias("hashed"))


def in_slots(records: DataFrame, split: dict[int, tuple[int, int]]) -> DataFrame:
    """``records`` with their final slot number ``virtual``."""
    rows = records.sparkSession.createDataFrame([(k, a, n) for k, (a, n) in split.items()], "hashed int, first int, parts int")
    own = F.col("first") + F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    return records.join(F.broadcast(rows), "hashed", "left").withColumn("virtual", F.coalesce(own, F.col("hashed"))).drop("first", "parts")


def splits(bytes_of: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, tuple[int, int]]:
    """Slots that hold more than a shard's fair share, each with its new numbers."""
    share, out, following = sum(bytes_of.values()) / shards, {}, slots
    for slot, size in sorted(bytes_of.items()):
        if size > share:
            parts = math.ceil(size / share * PARTS_OF_SHARE)
            out[slot] = (following, parts)
            following += parts
    return out


def assign(bytes_of: dict[int, int], shards: int) -> dict[int, int]:
    """A first map: slots from large to small, each to the shard with the fewest bytes."""
    heap = [(0, s) for s in range(shards)]
    out = {}
    for slot, size in sorted(bytes_of.items(), key=lambda x: (-x[1], x[0])):
        held, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (held + size, shard))
    return out


def rebalance(old: SlotMap, bytes_of: dict[int, int], shards: int, tolerance: float = 0.02) -> SlotMap:
    """The next version for changed sizes or another number of shards, moving few slots.

    Slots of removed shards and new slots go to the emptiest shard. Then slots move from the fullest
    shard to the emptiest until they differ by at most ``tolerance`` of the mean, or no move helps.
    """
    shard_of = {s: at for s, at in old.shard_of.items() if at < shards}
    held = [0] * shards
    for slot, at in shard_of.items():
        held[at] += bytes_of.get(slot, 0)
    for slot, size in sorted(((s, b) for s, b in bytes_of.items() if s not in shard_of), key=lambda x: (-x[1], x[0])):
        at = held.index(min(held))
        shard_of[slot] = at
        held[at] += size
    while True:
        most, least = held.index(max(held)), held.index(min(held))
        gap = held[most] - held[least]
        movable = [(abs(gap / 2 - bytes_of.get(s, 0)), s) for s, at in shard_of.items() if at == most and 0 < bytes_of.get(s, 0) < gap]
        if gap <= tolerance * sum(held) / shards or not movable:
            return SlotMap(old.version + 1, shards, shard_of, old.split)
        slot = min(movable)[1]
        shard_of[slot] = least
        held[most] -= bytes_of[slot]
        held[least] += bytes_of[slot]


def save_map(spark: SparkSession, slot_map: SlotMap, folder: str) -> None:
    """Add one version to the stored maps. An existing version is never changed."""
    first = {a + i: slot for slot, (a, n) in slot_map.split.items() for i in range(n)}
    rows = [(slot, at, first.get(slot), slot_map.shards) for slot, at in sorted(slot_map.shard_of.items())]
    spark.createDataFrame(rows, "slot int, shard int, split_from int, shards int").coalesce(1).write.mode("error").parquet(f"{folder}/version={slot_map.version}")


def load_map(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of the latest stored version: ``slot, shard, split_from, shards, version``."""
    maps = spark.read.parquet(folder)
    return maps.where(F.col("version") == maps.agg(F.max("version")).first()[0])


def _sums(records: DataFrame, slot: str) -> dict[int, tuple[int, int]]:
    return {r[0]: (r[1], r[2]) for r in records.groupBy(slot).agg(F.sum("size"), F.count("*")).collect()}


def shard_records(docs: DataFrame, folder: str, shards: int = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, virtual, shard`` and the record's gapless ``place`` in its shard. Stores the map in ``folder``."""
    spark = docs.sparkSession
    records = stored(sized(docs, slots), "sharding-sizes")
    split = splits({k: b for k, (b, _) in _sums(records, "hashed").items()}, shards, slots)
    records = in_slots(records, split)
    sums = _sums(records, "virtual")
    save_map(spark, SlotMap(1, shards, assign({k: b for k, (b, _) in sums.items()}, shards), split), folder)
    rows = spark.createDataFrame([(k, n) for k, (_, n) in sums.items()], "slot int, n long").join(load_map(spark, folder), "slot")
    before = F.coalesce(F.sum("n").over(Window.partitionBy("shard").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = rows.select(F.col("slot").alias("virtual"), "shard", before.alias("start"))
    place = F.row_number().over(Window.partitionBy("virtual").orderBy("doc_id")) - 1
    return records.withColumn("place", place).join(F.broadcast(starts), "virtual").withColumn("place", F.col("start") + F.col("place")).drop("start", "hashed")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document and its place there, with near-equal bytes in each shard."""
    rows = shard_records(table(spark, tables_dir, "documents"), run_folder(spark, "slot-maps"))
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").cast("long").alias("slot"),
                       F.lit(None).cast("int").alias("grown_shard"), F.col("virtual").alias("virtual_slot"))

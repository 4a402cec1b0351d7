"""Mix sources to target weights, exactly and without sampling noise.

The documents of a source are hashed into blocks. A source's target in words becomes a quota of
block draws: every block once for each whole pass over the source, then blocks in random order for
the rest. The last of them is drawn in part, and so is one document in it, so a source gives its
target to the word. A splitting tree then halves the quotas of all sources again and again, by
draws from the multivariate hypergeometric distribution, until each output shard has its own. That
is how a full shuffle of all blocks would spread them, yet each shard's quotas are exact. Each shard
draws its own blocks of the permuted order, and only shuffles inside itself.

Everything follows from the seed and the ids, so reruns agree. The block tables have a fixed number of
rows per source, and sources are taken to be a catalogue that fits the driver (one row each). Null texts have no
words and a null source is a source of its own. Without words, nothing is taken.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripweave.llm.common import SPACES, stored, table, words

BLOCKS = 1024
SHARDS = 16
WEIGHTS = (5.0, 2.0, 1.0)
MOST_PASSES = 3.0


def targets(sizes: list[int], weights: list[float], most: float = MOST_PASSES) -> list[float]:
    """Share the sum of all sizes by weight; what a source can't take (``most`` times its size) goes to the others by weight."""
    out, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        above = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        if not above:
            for i in open_:
                out[i] = unit * weights[i]
            break
        for i in above:
            out[i] = most * sizes[i]
            left -= out[i]
        open_ -= above
    return out


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """The quotas of each shard (rows) for each source: halve the shards and draw the left half's share."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def _sized(docs: DataFrame, seed: int, blocks: int) -> DataFrame:
    block = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(blocks))
    return docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"), block.alias("block"))


def mix_plan(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, shards: int = SHARDS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """Each source's size and target, and the block draws: ``source, block, pass, room, shard``.

    ``room`` is null where the whole block is taken, else the number of its words to take.
    """
    spark = sized.sparkSession
    by_block = stored(sized.groupBy("source", "block").agg(F.sum("size").alias("block_size")), "mixing-blocks")
    found = by_block.groupBy("source").agg(F.sum("block_size").alias("size"), F.count("*").alias("blocks")).collect()
    found.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    goal = targets([r["size"] for r in found], [w for w, _ in zip(cycle(weights), found, strict=False)])
    passes = [int(min(t // r["size"], MOST_PASSES)) if r["size"] else 0 for t, r in zip(goal, found, strict=True)]
    schema = "source string, source_size long, target double, passes int, rest long"
    sources = spark.createDataFrame([(r["source"], r["size"], t, q, round(t) - q * r["size"]) for r, t, q in zip(found, goal, passes, strict=True)], schema)

    def order(*more: str | Column) -> Column:
        return F.xxhash64(F.lit(seed + 1), "source", "block", *more)

    before = F.sum("block_size").over(Window.partitionBy("source").orderBy(order(), "block").rowsBetween(Window.unboundedPreceding, -1))
    placed = by_block.join(F.broadcast(sources), by_block["source"].eqNullSafe(sources["source"])).select(
        by_block["source"], "block", "block_size", "passes", "rest").withColumn("room", F.col("rest") - F.coalesce(before, F.lit(0)))
    whole = placed.where("passes > 0").select("source", "block", F.explode(F.sequence(F.lit(1), F.col("passes"))).alias("pass"), F.lit(None).cast("long").alias("room"))
    rest = placed.where("room > 0 and block_size > 0").select("source", "block", F.lit(0).alias("pass"), F.when(F.col("room") < F.col("block_size"), F.col("room")).alias("room"))
    draws = stored(whole.unionByName(rest), "mixing-draws")

    counted = {r["source"]: r["n"] for r in draws.groupBy("source").agg(F.count("*").alias("n")).collect()}
    names = [r["source"] for r in found]
    quotas = split_quotas(np.array([counted.get(s, 0) for s in names], np.int64), shards, np.random.default_rng(seed)) if names else np.zeros((shards, 0), int)
    ends = spark.createDataFrame([(s, [int(x) for x in np.cumsum(quotas[:, i])]) for i, s in enumerate(names)], "source string, ends array<long>")
    place = F.row_number().over(Window.partitionBy("source").orderBy(order("pass"), "block", "pass"))
    ranked = draws.withColumn("place", place)
    shard = F.size(F.filter("ends", lambda end: end < F.col("place")))
    return sources.select("source", "source_size", "target"), ranked.join(F.broadcast(ends), ranked["source"].eqNullSafe(ends["source"])).select(
        ranked["source"], "block", "pass", "room", shard.alias("shard"))


def mixed(sized: DataFrame, draws: DataFrame, seed: int = 0) -> DataFrame:
    """One row for each time a document is taken: ``doc_id, size, pass, shard, words`` and its random ``place`` in the shard."""
    names = {"source": "d_source", "block": "d_block"}
    draws = stored(draws.withColumnsRenamed(names), "mixing-shards")
    rows = sized.join(draws, F.col("source").eqNullSafe(F.col("d_source")) & (F.col("block") == F.col("d_block"))).drop("d_source", "d_block")
    in_block = Window.partitionBy("source", "block").orderBy(F.xxhash64(F.lit(seed + 2), "doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("room") - F.coalesce(F.sum("size").over(in_block), F.lit(0))
    last = rows.where("room is not null").withColumn("words", F.least(F.col("size"), left)).where("words > 0")
    all_ = rows.where("room is null").withColumn("words", F.col("size")).unionByName(last)
    return all_.select("doc_id", "size", "pass", "shard", "words", F.xxhash64(F.lit(seed + 3), "doc_id", "pass").alias("place"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document, with its source's size and target."""
    sized = stored(_sized(table(spark, tables_dir, "documents"), 0, BLOCKS), "mixing-sizes")
    sources, draws = mix_plan(sized)
    taken = mixed(sized, draws).groupBy("doc_id").agg(F.sum("words").alias("taken"))
    rows = sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["source"])).select("doc_id", "size", "source_size", "target")
    return rows.join(taken, "doc_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0).cast("long")))


def first_words(text: Column, n: Column) -> Column:
    """A text up to its n-th word, white space between them as it was."""
    parts = F.split(F.regexp_replace(text, f"^{SPACES}", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    return F.array_join(F.slice(parts, F.lit(1), n.cast("int")), "")


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """The mix itself: a row for each time a document is taken, dealt to shards and shuffled in each.

    At most one document a source is shortened, to meet its target.
    """
    sized = stored(_sized(docs, seed, BLOCKS), "mixing-sizes")
    taken = stored(mixed(sized, mix_plan(sized, weights, shards, seed)[1], seed), "mixing-taken").withColumnRenamed("size", "mix_size")
    text = F.when(F.col("words") < F.col("mix_size"), first_words(F.col("text"), F.col("words"))).otherwise(F.col("text"))
    rows = docs.join(taken, "doc_id").withColumn("text", text)
    return rows.repartition(shards, "shard").sortWithinPartitions("shard", "place").select(docs.columns)

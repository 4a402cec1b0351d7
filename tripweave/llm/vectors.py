"""Near-duplicate vectors: int8 tile products with rigorous error bounds, exact recomputation of close pairs.

Vectors with the same label are dealt into blocks, and each pair of blocks is one tile of work. A
tile multiplies the vectors' int8 codes. The length of what quantising took from each vector bounds
the error of every product, so only pairs whose product plus bound reaches the threshold are
computed again, in double precision. No pair at or above the threshold can be missed. A tile returns
how many links each of its vectors has there and which group the links put it in, never the pairs.

Equal vectors of a label are compared once and counted as often as they occur. Vectors that are null,
empty, zero, or hold null or non-finite components, and those without a label, link with nothing; nor do vectors of different lengths.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.common import stored, table
from tripweave.llm.components import components

BLOCK = 2048
EXACT_DIMS = 1024  # products of so many int8 pairs are whole numbers that single precision holds exactly
COSINE = 0.98


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors, their scales, and the length of each vector's rounding error."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def close_pairs(x: np.ndarray, y: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of all pairs of unit vectors from ``x`` and ``y`` with at least that cosine."""
    (cx, sx, ex), (cy, sy, ey) = quantise(x), quantise(y)
    product = np.zeros((len(x), len(y)))
    for at in range(0, x.shape[1], EXACT_DIMS):
        part = slice(at, at + EXACT_DIMS)
        product += cx[:, part].astype(np.float32) @ cy[:, part].astype(np.float32).T
    product *= sx[:, None] * sy
    # x.y - x'.y' = (x - x').y' + x.(y - y'), and |y'| <= 1 + ey
    product += ex[:, None] * (1 + ey) + ey
    a, b = np.nonzero(product >= cosine - 1e-9)
    exact = np.concatenate([np.empty(0), *(np.einsum("ij,ij->i", x[a[i : i + 65536]], y[b[i : i + 65536]]) for i in range(0, len(a), 65536))])
    return a[exact >= cosine], b[exact >= cosine]


def _groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row number that links reach, for each of ``n`` rows."""
    group = np.arange(n)
    while True:
        least = np.minimum(group[a], group[b])
        after = group.copy()
        np.minimum.at(after, a, least)
        np.minimum.at(after, b, least)
        after = after[after]
        if (after == group).all():
            return group
        group = after


def _tile(rows: pa.Table, cosine: float) -> pa.Table:
    """Links between the two blocks of a tile (or inside its one block)."""
    rows = rows.sort_by("vec_id")
    ids, times, block = (np.asarray(rows.column(c).combine_chunks()) for c in ("vec_id", "times", "block"))
    flat = np.asarray(rows.column("embedding").combine_chunks().flatten(), float).reshape(len(ids), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    unit = flat / np.linalg.norm(flat, axis=1, keepdims=True)
    first, second = rows.column("i")[0].as_py(), rows.column("j")[0].as_py()
    left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
    a, b = close_pairs(unit[left], unit[right], cosine)
    a, b = left[a], right[b]
    if first == second:
        a, b = a[a < b], b[a < b]
    links = np.bincount(a, times[b], minlength=len(ids)) + np.bincount(b, times[a], minlength=len(ids))
    linked = np.flatnonzero(links)
    return pa.table({"vec_id": ids[linked], "links": links[linked].astype(np.int64), "root": ids[_groups(len(ids), a, b)[linked]]})


def vector_links(vectors: DataFrame, cosine: float = COSINE, block: int = BLOCK) -> DataFrame:
    """``vec_id, n_links, component_id`` of every row of ``vec_id, embedding, label``."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label")
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda v: v != 0))
    classes = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("times"))
    classes = stored(classes.withColumn("dims", F.size("embedding")), "vectors-classes")
    blocks = classes.groupBy("label", "dims").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))

    own = F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int")
    dealt = classes.join(blocks, ["label", "dims"]).withColumn("block", own)
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "label", "dims", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", F.col("class_id").alias("vec_id"), "times", "embedding")
    found = stored(tiles.groupBy("label", "dims", "i", "j").applyInArrow(lambda t: _tile(t, cosine), "vec_id long, links long, root long"), "vectors-links")

    links = found.groupBy(F.col("vec_id").alias("class_id")).agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "class_id")
    known = classes.join(links, "class_id", "left").join(joined, "class_id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"), F.coalesce("component", "class_id").alias("component_id"))
    members = usable.join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    return rows.select("vec_id").join(members, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def vector_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding; the vector with the smallest id of each group is kept."""
    return vector_links(table(spark, tables_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))

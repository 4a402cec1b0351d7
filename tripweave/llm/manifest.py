"""A Merkle tree over the records of a dataset: one root digest, and a short proof for every record.

Records are leaves. In each group, two neighbouring nodes become their joint digest until one remains, the group's root; an odd last node is
digested alone. The groups' roots are joined in the same way to the dataset's root. Who holds that one digest can check any record with the few digests beside its way up.

The tree is stored by content: each digest with its children. One stored record spans twelve levels, so it lists up to 4,096 children, and
what lies between follows from them. A tree of any size needs a few rounds, one for each digit of the leaves' ranks in base 4,096.
Proofs are read top down: requests for leaves start at the root, pick the child that the next digit of their rank names, and collect the
digests beside the way; the segments are then put in order from the leaf up. Requests that share their first digits
descend together, so the root isn't asked once for each leaf.

Digests are lowercase hex SHA-256 of their inputs, one after the other, digests as hex text.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripweave.llm.common import stored
from tripweave.llm.ordering import numbered

LEVELS = 12
SPAN = 2**LEVELS
STEPS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
PATH = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


class Tree(NamedTuple):
    """``records`` (``height, digest, levels, children``) and the ``roots`` (``place, height, digest``) they start from. Heights count rounds of records."""

    records: DataFrame
    roots: DataFrame


class Manifest(NamedTuple):
    """The tree ``over_groups``, whose leaves are the roots ``of_groups``, and each given leaf as a struct ``row`` with its ``place`` (of its group) and ``rank`` in it."""

    over_groups: Tree
    of_groups: Tree
    leaves: DataFrame


def record_digest(*fields: Column) -> Column:
    """The digest of one record: each field as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels_above(digests: list[str], levels: int | None = None) -> list[list[str]]:
    """``digests`` and the nodes on the ``levels`` above them; all levels up to a single node if not given."""
    out = [digests]
    while len(out[-1]) > 1 if levels is None else len(out) <= levels:
        out.append([hashlib.sha256("".join(out[-1][i : i + 2]).encode()).hexdigest() for i in range(0, len(out[-1]), 2)])
    return out


def _tree(nodes: DataFrame) -> Tree:
    """The tree over nodes ``place, rank, digest, total``, with ``total`` the number of nodes at their place."""
    def join(table: pa.Table) -> pa.Table:
        rows = table.sort_by("rank")
        children, total = rows.column("digest").to_pylist(), rows.column("total")[0].as_py()
        levels = levels_above(children, None if total <= SPAN else LEVELS)
        return pa.table({"place": rows.column("place")[:1], "rank": [rows.column("rank")[0].as_py() // SPAN], "digest": levels[-1], "total": [-(-total // SPAN)],
                         "levels": pa.array([len(levels) - 1], pa.int32()), "children": pa.array([children], pa.list_(pa.string()))})

    records = roots = None
    height = 1
    while height == 1 or not nodes.isEmpty():
        pages = nodes.select("place", "rank", "digest", "total", F.floor(F.col("rank") / SPAN).alias("page")).groupBy("place", "page")
        joined = stored(pages.applyInArrow(join, "place long, rank long, digest string, total long, levels int, children array<string>"), "manifest-records")
        own = joined.select(F.lit(height).alias("height"), "digest", "levels", "children")
        tops = joined.where("total = 1").select("place", F.lit(height).alias("height"), "digest")
        records, roots = (records.unionByName(own), roots.unionByName(tops)) if records is not None else (own, tops)
        nodes, height = joined.where("total > 1").select("place", "rank", "digest", "total"), height + 1
    return Tree(records.dropDuplicates(["height", "digest"]), stored(roots, "manifest-roots"))


def build(leaves: DataFrame, group: str, order: str) -> Manifest:
    """The tree over the column ``digest`` of ``leaves``, by ascending ``order`` in each ``group``; groups in their own order, null first.

    An empty table has no root.
    """
    rows = numbered(leaves.select(F.col(group).alias("of"), F.col(order).alias("by"), "digest", F.struct("*").alias("row")), "of", "by")
    groups = stored(rows.groupBy("of").agg(F.min("number").alias("first"), F.count("*").alias("total")), "manifest-groups")
    placed = numbered(groups, "first").withColumnRenamed("number", "place")
    ranked = stored(rows.join(placed, rows["of"].eqNullSafe(placed["of"])).select("row", "digest", "place", (F.col("number") - F.col("first")).alias("rank"), "total"), "manifest-leaves")
    of_groups = _tree(ranked.select("place", "rank", "digest", "total"))
    total = F.lit(of_groups.roots.count()).cast("long").alias("total")
    over_groups = _tree(of_groups.roots.select(F.lit(0).cast("long").alias("place"), F.col("place").alias("rank"), "digest", total))
    return Manifest(over_groups, of_groups, ranked.select("row", "place", "rank"))


def _beside(levels: list[list[str]], digit: int) -> list[dict[str, str]]:
    """The nodes beside the way from the top of ``levels`` down to the node at ``digit``, put in order from below."""
    down = []
    for level in range(len(levels) - 2, -1, -1):
        at = digit >> level
        other = "".join(levels[level][at ^ 1 : (at ^ 1) + 1])
        down.append({"before": other if at & 1 else "", "after": "" if at & 1 else other})
    return down[::-1]


def _descend(tree: Tree, starts: DataFrame, wanted: DataFrame) -> DataFrame:
    """From roots ``place, height, digest, path`` down to the leaves ``place, rank`` of ``wanted``: its ``request`` column, their ``digest`` and their ``path`` to the top."""
    def pick(have: pa.Table, want: pa.Table) -> pa.Table:
        found = have.num_rows > 0
        children, above = (have.column(c)[0].as_py() if found else [] for c in ("children", "path"))
        levels = levels_above(children, have.column("levels")[0].as_py() if found else 0)
        digits = want.column("digit").to_pylist() if found else []
        return pa.table({"request": want.column("request")[: len(digits)], "digest": pa.array([children[d] for d in digits], pa.string()), "path": pa.array([_beside(levels, d) + above for d in digits], STEPS)})

    held = starts.limit(0).select("place", F.lit(0).cast("long").alias("page"), "digest", "path")
    for height in range(starts.agg(F.max("height")).first()[0] or 1, 0, -1):
        held = held.unionByName(starts.where(F.col("height") == height).select("place", F.lit(0).cast("long").alias("page"), "digest", "path"))
        node = F.floor(F.col("rank") / SPAN ** (height - 1))
        asked = wanted.select("place", node.alias("node"), "request") if height == 1 else wanted.select("place", node.alias("node")).distinct().withColumn("request", F.struct("place", "node"))
        asked = asked.select("place", F.floor(F.col("node") / SPAN).alias("page"), (F.col("node") % SPAN).alias("digit"), "request")
        pages = held.join(tree.records.where(F.col("height") == height), "digest").select("place", "page", "levels", "children", "path")
        proof = T.StructType([T.StructField("request", asked.schema["request"].dataType), T.StructField("digest", T.StringType()), T.StructField("path", PATH)])
        below = pages.groupBy("place", "page").cogroup(asked.groupBy("place", "page")).applyInArrow(pick, proof)
        if height > 1:
            held = stored(below.select("request.place", F.col("request.node").alias("page"), "digest", "path"), "manifest-descent")
    return below


def prove(manifest: Manifest, wanted: DataFrame) -> DataFrame:
    """The proofs of some leaves, given by ``place, rank`` and a struct ``request`` to tell them by.

    ``request, digest`` and ``path``: what lies before and after the way up at each level, from the leaf to the root.
    """
    root = manifest.over_groups.roots.select("place", "height", "digest", F.array().cast(PATH).alias("path"))
    groups = manifest.of_groups.roots.select(F.lit(0).cast("long").alias("place"), F.col("place").alias("rank"), F.struct("place", "height").alias("request"))
    starts = stored(_descend(manifest.over_groups, root, groups).select("request.*", "digest", "path"), "manifest-descent")
    return _descend(manifest.of_groups, starts, wanted)


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to with its proof."""
    return F.aggregate(path, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """The digest of all digests in a proof, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)

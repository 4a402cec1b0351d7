"""The tree of shared beginnings of conversations, from vertical bitmaps.

Every distinct sequence of first turns (role and text) is a node. Conversations that begin alike share
nodes, so a model server can keep the shared part of their prompts once.

Conversations are dealt out by ranges of ids. Each shard of a range indexes its turns vertically: for each position and
turn, the set of conversations that have that turn there, as a bitmap. From a node's own bitmap, its next turn's bitmaps give
the children by intersection, depth first; the bits left are conversations that end there. A node's counts are then summed
over shards. Shards only keep turns as digests, and at most ``SHARD`` conversations each, so a first turn that a
third of all conversations share costs one row a shard.

A node's subtree is a run of the shard's depth-first order. So sums over subtrees need one more pass over the
shards, however deep the tree is: each node's value counts in the shard of its smallest conversation, and there in all nodes above it.

Turns count from the smallest, null first. A null role or text is an empty one. Turns of equal number are ordered by
their digests. An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripweave.llm.common import stored

SHARD = 4096
ROOT = bytes(16)
PIECE = pa.schema([("shard", pa.int64()), ("pre", pa.int64()), ("last", pa.int64()), ("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()),
                   ("chars", pa.int64()), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("ends", pa.string())])
PIECE_DDL = "shard long, pre long, last long, node binary, parent binary, depth long, chars long, n_convs long, conv_id long, ends string"


def turn_digests(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, turn, digest, chars`` of every message; ``conversations`` without any get one row without a digest."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role), F.lit(":"), role, text)))
    rows = messages.select("conv_id", "turn", digest.alias("digest"), F.length(text).cast("long").alias("chars"))
    if conversations is None:
        return rows
    return rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)


def shard_nodes(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> pa.RecordBatch:
    """The nodes of some conversations (ascending ``ids``) in depth-first order."""
    index: dict[int, dict[bytes, int]] = defaultdict(lambda: defaultdict(int))
    ending: dict[int, int] = defaultdict(int)
    for i, own in enumerate(turns):
        for at, (digest, _) in enumerate(own):
            index[at][digest] |= 1 << i
        ending[len(own)] |= 1 << i
    rows: list[dict] = []
    above: list[int] = []
    todo = [(ROOT, None, 0, 0, (1 << len(ids)) - 1, -1)]
    while todo:
        node, parent, depth, chars, members, up = todo.pop()
        ends, here = members & ending[depth], len(rows)
        ended = [ids[i] for i in _bits(ends)]
        rows.append({"shard": ids[0], "pre": here, "last": here, "node": node, "parent": parent, "depth": depth, "chars": chars, "n_convs": members.bit_count(),
                     "conv_id": ids[_lowest(members)], "ends": ",".join(map(str, ended)) if ended else None})
        above.append(up)
        left = members ^ ends
        while left:
            digest, size = turns[_lowest(left)][depth]
            child = left & index[depth][digest]
            left ^= child
            todo.append((hashlib.blake2b(node + digest, digest_size=16).digest(), node, depth + 1, size, child, here))
    for i in range(len(rows) - 1, 0, -1):
        rows[above[i]]["last"] = max(rows[above[i]]["last"], rows[i]["last"])
    return pa.RecordBatch.from_pylist(rows, PIECE)


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _bits(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def _shards(turns: DataFrame, most: int) -> DataFrame:
    """The nodes of every shard. Shards are runs of conversations in order of their ids."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held = [], []
        for batch in batches:
            for conv_id, digest, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "chars")), strict=True):
                if not ids or ids[-1] != conv_id:
                    if len(ids) == most:
                        yield shard_nodes(ids, held)
                        ids, held = [], []
                    ids.append(conv_id)
                    held.append([])
                if digest is not None:
                    held[-1].append((digest, chars))
        if ids:
            yield shard_nodes(ids, held)

    ordered = turns.where("conv_id is not null").repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "digest")
    return ordered.select("conv_id", "digest", "chars").mapInArrow(build, PIECE_DDL)


def _subtree_sums(pieces: DataFrame, values: DataFrame) -> DataFrame:
    """``node, n_leaves, saved_tokens``: sums of ``values`` (``shard, pre, leaf, saved``) over each node's subtree."""
    def add(tree: pa.Table, own: pa.Table) -> pa.Table:
        sums = []
        for name in ("leaf", "saved"):
            value = np.zeros(tree.num_rows + 1, np.int64)
            value[own.column("pre").to_numpy() + 1] = own.column(name).to_numpy()
            total = np.cumsum(value)
            sums.append(total[tree.column("last").to_numpy() + 1] - total[tree.column("pre").to_numpy()])
        return pa.table({"node": tree.column("node"), "n_leaves": sums[0], "saved_tokens": sums[1]})

    parts = pieces.select("shard", "pre", "last", "node").groupBy("shard").cogroup(values.groupBy("shard")).applyInArrow(add, "node binary, n_leaves long, saved_tokens long")
    return parts.groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))


def _end_digests(pieces: DataFrame) -> DataFrame:
    """``node, ends_sha256`` of nodes where conversations end; each node's lists are hashed one after the other, never joined."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None
        for batch in batches:
            done = []
            for key, ends in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist(), strict=True):
                if key == node:
                    state.update(b"," + ends.encode())
                else:
                    if node is not None:
                        done.append({"node": node, "ends_sha256": state.hexdigest()})
                    node, state = key, hashlib.sha256(ends.encode())
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if node is not None:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}], schema)

    schema = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    lists = pieces.where("ends is not null").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    return lists.select("node", "ends").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_tree(messages: DataFrame, conversations: DataFrame | None = None, shard: int = SHARD) -> DataFrame:
    """One row per node of ``conv_id, turn, role, text`` rows; ``conversations`` may add ids that have no turns.

    ``conv_id`` (the smallest that begins so), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` below or at the node, ``saved_tokens`` (characters that needn't be read again, over the subtree), and
    ``ends_sha256`` of the ids that end there, ascending and joined by commas.
    """
    pieces = stored(_shards(turn_digests(messages, conversations), shard), "prefix-pieces")
    merged = pieces.groupBy("node").agg(F.min(F.struct("conv_id", "shard", "pre")).alias("first"), F.min("parent").alias("parent"), F.min("depth").alias("depth"),
                                        F.min("chars").alias("chars"), F.sum("n_convs").alias("n_convs"))
    nodes = stored(merged.select("node", "first.*", "parent", "depth", "chars", "n_convs"), "prefix-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    known = stored(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "prefix-known")
    values = known.select("shard", "pre", (F.col("n_children") == 0).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
    parents = known.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    none = F.lit(hashlib.sha256().hexdigest())
    return (known.join(_subtree_sums(pieces, values), "node").join(_end_digests(pieces), "node", "left").join(parents, "parent", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256")))

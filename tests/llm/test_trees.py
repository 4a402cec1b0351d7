"""The tree of shared beginnings and the dataset manifest against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tripweave.llm import manifest, prefixes


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(turns: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c in sorted(turns):
        for d in range(len(turns[c]) + 1):
            members[tuple(turns[c][:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        rows.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own), len(children[node]), sum(not children[n] for n in below), saved,
                  sha(",".join(str(c) for c in own if len(turns[c]) == len(node)))))
    return rows


@pytest.mark.parametrize("shard", [3, 4096])
def test_tree_of_shared_beginnings(spark, shard):
    rng = random.Random(2)
    turns = {c: [(rng.choice(["user", "assistant", ""]), rng.choice(["a", "é😀", ""])) for _ in range(rng.randint(1, 5))] for c in range(60)}
    turns |= {c: turns[7] for c in range(100, 130)} | {500: [], 501: [("user", "x" * 50_000)] * 40}
    rows = [(c, None if t == 0 else t, role or None, text or None, "own") for c, own in turns.items() for t, (role, text) in enumerate(own)]
    rng.shuffle(rows)
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string")
    got = prefixes.prefix_tree(messages, spark.createDataFrame([(c,) for c in turns], "conv_id long"), shard)
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_tree(turns)


def test_no_conversations_have_no_tree(spark):
    assert prefixes.prefix_tree(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def plain_level(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i : i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def plain_siblings(levels: list[list[str]], at: int) -> list[str]:
    out = []
    for nodes in levels[:-1]:
        out += [nodes[i] for i in (at ^ 1,) if i < len(nodes)]
        at //= 2
    return out


@pytest.mark.parametrize("span", [2, 4096])
def test_proofs_lead_to_the_root(spark, monkeypatch, span):
    # Short records make a small tree take as many rounds as a large one.
    monkeypatch.setattr(manifest, "SPAN", span)
    monkeypatch.setattr(manifest, "LEVELS", span.bit_length() - 1)
    rows = [(i * 3, lang, f"text {i}" if i % 5 else None) for lang, ids in ((None, range(1)), ("", range(1, 8)), ("de", range(10, 31)), ("é", range(40, 42))) for i in ids]
    fields = [F.col("id"), F.col("lang"), F.col("text")]
    leaves = spark.createDataFrame(rows, "id long, lang string, text string").select("id", "lang", manifest.record_digest(*fields).alias("digest"), F.lit("x").alias("place"), F.lit("x").alias("of"))
    built = manifest.build(leaves, "lang", "id")
    proofs = manifest.prove(built, built.leaves.select("place", "rank", F.struct("row.id").alias("request")))
    got = {r.id: tuple(r)[1:] for r in proofs.select("request.id", "digest", manifest.path_digest(F.col("path")).alias("beside"), manifest.folded(F.col("digest"), F.col("path")).alias("root"),
                                                    manifest.folded(F.sha2("digest", 256), F.col("path")).alias("altered")).collect()}
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0], sha("".join(map(field, row)))))
    trees = {lang: plain_level([d for _, d in own]) for lang, own in groups.items()}
    top = plain_level([t[-1][0] for t in trees.values()])
    for place, (lang, own) in enumerate(groups.items()):
        for rank, (i, digest) in enumerate(own):
            beside = plain_siblings(trees[lang], rank) + plain_siblings(top, place)
            assert got[i][:3] == (digest, sha("".join(beside)), top[-1][0]) and got[i][3] != top[-1][0]
    assert len(got) == len(rows)


def test_empty_manifest(spark):
    built = manifest.build(spark.createDataFrame([], "id long, lang string, digest string"), "lang", "id")
    assert manifest.prove(built, built.leaves.select("place", "rank", F.struct("row.id").alias("request"))).count() == 0

"""The text operations against brute-force versions, on small rows that include odd ones. All texts are made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import tracemalloc
import zlib
from array import array
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripweave.llm import common, components, hashing, minhash, mixing, packing, quality, sharding, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    base = [sentence(rng, n) for n in (3, 5, 40, 60, 80, 200)]
    edited = []
    for text in base[2:]:
        for _ in range(6):
            w = text.split(" ")
            for _ in range(rng.randint(1, 4)):
                w[rng.randrange(len(w))] = "changed"
            edited.append(" ".join(w))
    odd = [None, "", " \n\t ", "one", "One", "ONE two", base[3].upper(), base[3], "a b a b a b a b", sentence(rng, 30_000), "same\nsame\n\nsame 1\n" + base[4]]
    return [*base, *edited, *odd, base[3]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with columns whose names the operations also use inside."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string, component long")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    kept = minhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, g in enumerate(group) if i == g}


def test_components_grow_with_further_links(spark):
    rng = random.Random(12)
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(260)]
    frame = lambda rows: spark.createDataFrame(rows, "a long, b long")
    at_once = {tuple(r) for r in components.components(frame(edges)).collect()}
    groups = components.components(frame(edges[:80]))
    for part in (edges[80:180], [], edges[180:]):
        groups = components.with_links(groups, frame(part))
    assert {tuple(r) for r in groups.select("node", "component").collect()} == at_once


def test_statistics_match_counting(docs, texts):
    got = {r[0]: tuple(r)[1:] for r in quality.statistics(docs).collect()}
    for i, text in enumerate(texts):
        w = WORD.findall(text or "")
        seen = Counter(zip(w, w[1:], w[2:], strict=False))
        again = {i + k for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert got[i] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)), i


def test_rules_find_the_planted_threshold():
    rng = random.Random(1)
    rows = [dict.fromkeys(quality.FEATURES, 0.0) | {"words": rng.random(), "symbols per word": rng.random()} for _ in range(600)]
    rules = quality.learn_rules(rows, [r["symbols per word"] > 0.5 for r in rows])
    assert rules and rules[0][0].feature == "symbols per word" and abs(rules[0][0].cut - 0.5) < 0.05
    assert quality.learn_rules([], []) == []


def test_pieces_hold_all_ids_and_fill_sequences(docs, texts):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    whole = Tokenizer.from_file(path)
    rows = packing.packed_digest(docs, path).collect()
    by_doc = {(r.doc_id, r.piece): r for r in rows}
    for i, text in enumerate(texts):
        ids, at, piece = [*whole.encode(text or "", add_special_tokens=False).ids, 2], 0, 0
        while at < len(ids):
            r = by_doc.pop((i, piece))
            assert r.start == at and r.ids_crc32 == zlib.crc32(array("I", ids[at : at + r.length]).tobytes())
            assert piece == 0 or r.length == 1024
            at, piece = at + r.length, piece + 1
    assert not by_doc
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for _, group in itertools.groupby(places, key=lambda r: r[0]):
        end = 0
        for _, offset, length in group:
            assert offset == end
            end += length
        assert end <= 1024


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    import numpy as np

    lengths = np.sort(np.random.default_rng(2).integers(1, 100, 500))[::-1]
    bins = packing.best_fit(lengths, (100, 3, 10_000), rule)
    for b in set(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 3 and (own**2).sum() <= 10_000


def test_attention_can_limit_sequences(spark):
    rng = random.Random(4)
    sizes = spark.createDataFrame([(i, 0, rng.randint(1, 300)) for i in range(400)], "doc_id long, piece int, length long")
    packed = packing.pack(sizes, attention=300**2).groupBy("sequence_id").agg(F.sum("length").alias("n"), F.sum(F.col("length") ** 2).alias("cost")).collect()
    assert all(r.n <= 1024 and r.cost <= 300**2 for r in packed) and max(r.cost for r in packed) > 0.9 * 300**2
    with pytest.raises(ValueError):
        packing.pack(sizes, attention=200**2)


@pytest.mark.parametrize("text", ["a<|endoftext|> b", "a  b", "x \n\n y   z", "end ", " start", "it's\x85we'Re \x1c q", "é  c"])
def test_ids_equal_those_of_the_tokenizer(text):
    from tripweave.llm.tokens import encoder

    coder = encoder(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    assert array("I", coder.ids(text)).tolist() == coder._whole.encode(text, add_special_tokens=False).ids


def test_mix_meets_targets_exactly(docs, texts):
    sized = mixing._sized(docs, 0, 8)
    sources, draws = mixing.mix_plan(sized, shards=3)
    taken = mixing.mixed(sized, draws).groupBy("doc_id").agg(F.sum("words").alias("n"))
    rows = docs.select("doc_id", "source").join(taken, "doc_id").collect()
    sizes = {i: len(WORD.findall(t or "")) for i, t in enumerate(texts)}
    assert all(r.n <= 3 * sizes[r.doc_id] for r in rows)
    goal = {r.source: r.target for r in sources.collect()}
    got = Counter()
    for r in rows:
        got[r.source] += r.n
    assert all(abs(got[s] - t) <= 1 for s, t in goal.items())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert abs(sum(len(WORD.findall(r.text)) for r in mixed.collect()) - sum(sizes.values())) <= 4


def test_targets_stop_at_three_passes():
    assert mixing.targets([10, 100, 90], [5, 2, 1]) == [30.0, pytest.approx(340 / 3), pytest.approx(170 / 3)]
    assert mixing.targets([0, 0], [5, 2]) == [0.0, 0.0]


def test_slots_balance_and_places_have_no_gaps(docs, spark, scratch):
    copies = spark.range(3000).select((F.col("id") + 10_000).alias("doc_id"), F.lit("one hot text").alias("text"))
    rows = sharding.shard_records(docs.where("length(text) < 2000 or text is null").select("doc_id", "text").unionByName(copies), f"{scratch}/maps", shards=4).collect()
    held, places = Counter(), {}
    for r in rows:
        held[r.shard] += r["size"]
        places.setdefault(r.shard, []).append(r.place)
    assert max(held.values()) - min(held.values()) < 0.1 * sum(held.values()) / 4
    assert all(sorted(p) == list(range(len(p))) for p in places.values())


def test_rebalancing_moves_few_slots():
    sizes = dict.fromkeys(range(400), 10)
    old = sharding.SlotMap(1, 4, sharding.assign(sizes, 4), {})
    new = sharding.rebalance(old, sizes, 5)
    moved = [s for s in sizes if new.shard_of[s] != old.shard_of[s]]
    assert new.version == 2 and 70 <= len(moved) <= 80 and {new.shard_of[s] for s in moved} == {4}


def test_signatures_hardly_ever_rule_out_a_pair_at_the_threshold():
    chance, lost = {0: 1.0}, 0.0
    for fewest in minhash.least_matches(0.75, minhash.BANDS * minhash.ROWS, minhash.BATCH, minhash.MISS):
        after = Counter()
        for m, p in chance.items():
            for k in range(minhash.BATCH + 1):
                after[m + k] += p * math.comb(minhash.BATCH, k) * 0.75**k * 0.25 ** (minhash.BATCH - k)
        lost += sum(p for m, p in after.items() if m < fewest)
        chance = {m: p for m, p in after.items() if m >= fewest}
    assert lost < 2e-6


def test_hashing_many_texts_takes_little_memory():
    texts = pa.array(["some words of a text " * 50] * 4000)
    tracemalloc.start()
    for _, some in hashing.chunks(texts):
        hashing.word_hashes(some)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 25e6


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, 60) + (" grumblefoo" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows] + [(901, None)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score(docs, toxicity.learn(docs, labels)).collect()}
    assert all((got[i] >= 0.3) == bool(x) for i, _, x in rows) and got[900] == got[901] < 0.3


def test_buckets_of_near_copies_hold_ids_only(spark, monkeypatch):
    kept = {}

    def stored(df, name):
        kept[name] = df.columns
        return common.stored(df, name)

    monkeypatch.setattr(minhash, "stored", stored)
    texts = [" ".join(f"w{k}" for k in range(60)) + f" end{i % 4}" for i in range(8)]
    groups = minhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.component_id for r in groups.collect()} == {0}
    assert kept["minhash-grouped"] == ["bucket", "doc_id", "component"] and "minhash-buckets" not in kept

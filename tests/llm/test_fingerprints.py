"""Fingerprints against the exact similarity of word counts. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tripweave.llm import fingerprints


def test_equal_samples_follow_the_weighted_similarity(spark):
    rng = random.Random(1)
    rows, want = [], {}
    for i in range(300):
        one = Counter({f"w{rng.randrange(400)}": rng.choice([1, 1, 1, 2, 5, 30]) for _ in range(rng.choice([1, 5, 80, 300]))})
        other = Counter({w: max(0, n + rng.choice([0, 0, 0, 1, -1, 9])) for w, n in one.items() if rng.random() < 0.8}) + Counter({f"v{k}": 1 for k in range(rng.randrange(20))})
        want[i] = sum((one & other).values()) / sum((one | other).values())
        rows += [(i, side, " \n".join(f"{w}" for w in words.elements()), "x") for side, words in ((0, one), (1, other))]
    drawn = fingerprints.fingerprints(spark.createDataFrame(rows, "id int, side int, text string, word string").repartition("id"), "id", "side")
    sides = [drawn.where(F.col("side") == s).select("id", F.col("drawn").alias(f"d{s}")) for s in (0, 1)]
    got = {r[0]: r[1] for r in sides[0].join(sides[1], "id", "left").select("id", fingerprints.likeness(F.col("d0"), F.col("d1"))).collect()}
    errors = [got[i] - want[i] for i in want]
    assert abs(sum(errors) / len(errors)) < 0.02 and (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.09


def test_equal_and_empty_texts(spark):
    rows = [(0, "a b b c"), (1, "c b a\tb "), (2, None), (3, ""), (4, " \n"), (5, "x"), (6, "long " * 50_000)]
    texts = spark.createDataFrame(rows, "id int, text string")
    found = texts.join(fingerprints.fingerprints(texts, "id"), "id", "left").select("id", "drawn", fingerprints.as_text(F.col("drawn")).alias("digits"))
    got = {r.id: r for r in found.collect()}
    assert got[0].digits == got[1].digits and len(got[0].digits) == len(got[6].digits) == 6 * fingerprints.SAMPLES
    assert got[2].digits == got[3].digits == got[4].digits == ""
    pairs = spark.createDataFrame([(got[a].drawn, got[b].drawn) for a, b in ((0, 1), (2, 3), (2, 5), (0, 5))], "a array<int>, b array<int>")
    assert [r[0] for r in pairs.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()] == [1, 1, 0, pytest.approx(0, abs=0.02)]
    assert fingerprints.fingerprints(texts.limit(0), "id").count() == 0


def test_every_word_has_draws_of_its_own(spark):
    words = [r.word for r in spark.range(20_000).select(F.concat(F.lit("w"), "id").alias("word")).where("pmod(xxhash64(word), 512) = 3").orderBy("word").limit(30).collect()]
    rows = [(i, side, text) for i, (a, b) in enumerate(zip(words, words[1:], strict=False)) for side, text in ((0, a), (1, f"{a} {b} {b} {b}"))]
    drawn = fingerprints.fingerprints(spark.createDataFrame(rows, "id int, side int, text string"), "id", "side")
    sides = [drawn.where(F.col("side") == s).select("id", F.col("drawn").alias(f"d{s}")) for s in (0, 1)]
    shares = [r[0] for r in sides[0].join(sides[1], "id").select(fingerprints.likeness(F.col("d0"), F.col("d1"))).collect()]
    assert len(shares) == 29 and sum(shares) / len(shares) == pytest.approx(0.25, abs=0.04)


def test_no_sample_stays_empty(spark):
    texts = spark.range(3_000).select("id", F.concat(F.lit(" w"), "id", F.lit("\n")).alias("text"))
    assert fingerprints.fingerprints(texts, "id").where(F.size("drawn") == fingerprints.SAMPLES).count() == 3_000

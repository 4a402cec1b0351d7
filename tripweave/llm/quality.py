"""Quality rules learnt as an ordered decision list over text statistics.

``statistics`` counts what junk texts are made of: symbols, repeated lines, repeated three-word
windows. ``learn`` covers the low-quality labels one rule at a time. A rule is a conjunction of
thresholds: it grows by the condition with the best information gain on two thirds of the labelled
rows, and is pruned on the other third. The list becomes one Spark expression, so applying it costs
no more than a filter, and it can be read and edited.

Null texts have no words and null statistics don't occur. With no usable labels the list is empty and keeps everything.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.common import SPACES, broadcast_ids, stored, table, words

MAX_LABELLED = 20_000
CUTS = 24
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Condition:
    """``feature`` is above (or else at most) ``cut``."""

    feature: str
    above: bool
    cut: float

    def holds(self) -> Column:
        return F.expr(FEATURES[self.feature]) > self.cut if self.above else F.expr(FEATURES[self.feature]) <= self.cut


Rule = tuple[Condition, ...]

# What rules may test: each a Spark expression over the counts.
FEATURES = {
    "words": "cast(n_words as double)",
    "letters per word": "word_chars / greatest(n_words, 1)",
    "symbols per word": "n_symbols / greatest(n_words, 1)",
    "repeated lines per word": "n_dup_lines / greatest(n_words, 1)",
    "share of repeated words": "n_repeat_words / greatest(n_words, 1)",
}


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of each whole text, without a shuffle.

    Repeated windows are found by sorting: each window's hash, with its position in the low bits, stands
    next to its repeats. Words in any repeated window count once.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.regexp_replace(line, SPACES, "")) > 0)
    split = docs.select("doc_id", words(F.col("text")).alias("w"), F.length(F.regexp_replace(text, SPACES, "")).alias("word_chars"),
                        (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).alias("n_symbols"), lines.alias("lines"))
    n = F.greatest(F.size("w") - 2, F.lit(0))
    windows = F.arrays_zip(F.slice("w", F.lit(1), n), F.slice("w", F.lit(2), n), F.slice("w", F.lit(3), n))
    counted = split.select(
        "doc_id", F.size("w").alias("n_words"), "word_chars", "n_symbols", (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        windows.alias("windows"), F.length(F.bin(F.size("w"))).cast("int").alias("bits"))
    keyed = F.transform("windows", lambda w, i: F.call_function("shiftleft", F.xxhash64(w), F.col("bits")).bitwiseOR(i.cast("long")))
    ordered = counted.select("doc_id", *COUNTS[:4], "bits", F.sort_array(keyed).alias("keys"))

    def window(key: Column) -> Column:
        return F.call_function("shiftright", key, F.col("bits"))

    again = F.filter("keys", lambda k, i: F.coalesce(window(k) == window(F.get("keys", i - 1)), F.lit(False)) | F.coalesce(window(k) == window(F.get("keys", i + 1)), F.lit(False)))
    starts = ordered.select("doc_id", *COUNTS[:4], F.transform(again, lambda k: k.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bits")) - 1)).alias("at"))
    covered = F.array_distinct(F.concat("at", F.transform("at", lambda p: p + 1), F.transform("at", lambda p: p + 2)))
    return starts.select("doc_id", *[F.col(c).cast("long").alias(c) for c in COUNTS[:4]], F.size(covered).cast("long").alias("n_repeat_words"))


def _gain(p0: int, n0: int, p1: int, n1: int) -> float:
    """Information gained on the junk rows that a further condition keeps."""
    return p1 * (math.log2(p1 / (p1 + n1)) - math.log2(p0 / (p0 + n0))) if p1 else 0.0


def learn_rules(rows: list[dict], junk: list[bool], cuts: int = CUTS) -> list[Rule]:
    """Sequential covering over rows of feature values, until the next rule fails on rows kept for pruning. Sets of rows are whole numbers, one bit a row."""
    masks: dict[Condition, int] = {}
    for feature in FEATURES:
        values = sorted(r[feature] for r in rows)
        marks = {values[len(values) * i // cuts] for i in range(1, cuts)} if values else set()
        for cut in sorted(marks):
            mask = int("".join("1" if r[feature] > cut else "0" for r in reversed(rows)), 2)
            masks[Condition(feature, True, cut)] = mask
            masks[Condition(feature, False, cut)] = ~mask & ((1 << len(rows)) - 1)
    bad = sum(1 << i for i, x in enumerate(junk) if x)
    test = sum(1 << i for i in range(0, len(rows), 3))
    left, rules = (1 << len(rows)) - 1, []

    def counts(mask: int, part: int) -> tuple[int, int]:
        return (mask & part & bad).bit_count(), (mask & part & ~bad).bit_count()

    while left & bad & ~test:
        rule, covers = [], left
        while (now := counts(covers, ~test))[1]:
            best = max(masks, key=lambda c: _gain(*now, *counts(covers & masks[c], ~test)))
            if _gain(*now, *counts(covers & masks[best], ~test)) <= 1e-9:
                break
            rule.append(best)
            covers &= masks[best]
        scored, covers = [], left
        for i, condition in enumerate(rule, 1):
            covers &= masks[condition]
            p, n = counts(covers, test)
            scored.append(((p - n) / (p + n + 1), -i, covers))
        if not scored or max(scored)[0] <= 0.5:
            break
        _, length, covers = max(scored)
        rules.append(tuple(rule[:-length]))
        left &= ~covers
    return rules


def verdict(rules: list[Rule]) -> Column:
    """True for texts that no rule rejects, as one ordered conditional expression."""
    out = F.lit(True)
    for rule in reversed(rules):
        met = F.lit(True)
        for condition in rule:
            met = met & condition.holds()
        out = F.when(met, F.lit(False)).otherwise(out)
    return out


def learn(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Rules from at most ``max_labelled`` labelled documents, those with the smallest id hashes (``quality`` 0 is junk)."""
    sample = (labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = stored(sample, "quality-sample")
    known = statistics(docs.select("doc_id", "text").join(broadcast_ids(sample.select("doc_id")), "doc_id", "left_semi")).join(sample, "doc_id")
    rows = known.select("doc_id", "quality", *[F.expr(e).alias(f) for f, e in FEATURES.items()]).orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    return learn_rules([r.asDict() for r in rows], [r["quality"] == 0 for r in rows])


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of every document: too short or repetitive texts fail at once, the learnt rules judge the rest."""
    docs = table(spark, tables_dir, "documents")
    rules = learn(docs, table(spark, tables_dir, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return statistics(docs).select("doc_id", *COUNTS, failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"))

"""Toxicity scores from two Kneser-Ney language models, one per class.

Both models are trained on labelled texts: for every word they hold the number of different words
it follows (its continuation count) in toxic and in ordinary texts, and for every word pair its
count. A text's score compares its log-likelihood per word under the two models. An expression too
rare to tell the classes apart takes the same shared backoff counts in both models, so it moves
neither; a class keeps counts of its own only for expressions whose document counts differ more
than chance explains (a likelihood-ratio test, stricter the larger the vocabulary).

Null and empty texts have no words and get the score of a text without evidence. Labelled texts
that repeat count once per class. Without labels of both classes every score is the share of toxic labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm import hashing
from tripweave.llm.common import broadcast_ids, stored, table
from tripweave.llm.hashing import U

DISCOUNT = 0.75
MAX_LABELLED = 20_000
MARGIN = 12.0


@dataclass(frozen=True)
class Model:
    """Log-likelihood ratios by expression hash (sorted), and the curve from ratio to probability."""

    keys: np.ndarray
    ratios: np.ndarray
    slope: float
    base: float

    def per_word(self, texts: pa.Array) -> np.ndarray:
        """Toxic minus ordinary log-likelihood of each text, divided by its number of words."""
        words, of_text = hashing.word_hashes(texts)
        counts = np.diff(of_text)
        total = np.zeros(len(counts))
        if len(words) and len(self.keys):
            value, known = self._look_up(_pairs(words, of_text))
            alone, _ = self._look_up(words)
            sums = np.concatenate([[0.0], np.cumsum(np.where(known, value, alone))])
            total = sums[of_text[1:]] - sums[of_text[:-1]]
        return total / np.maximum(counts, 1)

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return np.where(known, self.ratios[at], 0.0), known

    def probability(self, per_word: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * _spread(per_word) + self.base)))


def _spread(per_word: np.ndarray) -> np.ndarray:
    """Ratios near 0 decide, so they get most of the scale."""
    return np.arcsinh(per_word * 50)


def _pairs(words: np.ndarray, of_text: np.ndarray) -> np.ndarray:
    """Hash of each word with the word before it; a text's first word follows nothing (0)."""
    before = np.concatenate([np.zeros(1, U), words[:-1]])
    before[of_text[:-1][np.diff(of_text) > 0]] = U(0)
    return hashing.mix(before * U(0x9E3779B97F4A7C15) + words)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word pairs and single words of labelled texts, with documents and occurrences by class."""
    for batch in batches:
        for at, texts in hashing.chunks(batch.column("text")):
            words, of_text = hashing.word_hashes(texts)
            toxic = np.asarray(batch.column("toxic").slice(at, len(texts)))
            text_of = np.repeat(np.arange(len(texts)), np.diff(of_text))
            if not len(words):
                continue
            pairs = _pairs(words, of_text)
            before = np.concatenate([np.zeros(1, U), words[:-1]])
            for label in (0, 1):
                own = toxic[text_of] == label
                for keys, single in ((pairs, False), (words, True)):
                    found, first, inverse, times = np.unique(keys[own], return_index=True, return_inverse=True, return_counts=True)
                    seen = np.unique(inverse.astype(np.int64) * len(texts) + text_of[own])
                    n = len(found)
                    yield pa.RecordBatch.from_pydict({
                        "key": found.view(np.int64), "word": words[own][first].view(np.int64),
                        "before": np.zeros(n, np.int64) if single else before[own][first].view(np.int64),
                        "single": np.full(n, single), "toxic": np.full(n, label),
                        "docs": np.bincount(seen // len(texts), minlength=n).astype(np.int64), "times": times.astype(np.int64),
                    })


def _evidence(margin: float) -> F.Column:
    """Whether the share of toxic documents with an expression differs beyond chance (G test)."""
    def part(seen: F.Column, expected: F.Column) -> F.Column:
        return F.when(seen > 0, 2 * seen * F.ln(seen / expected)).otherwise(0.0)

    share = F.col("n1") / (F.col("n0") + F.col("n1"))
    seen, texts = F.col("d0") + F.col("d1"), F.col("n0") + F.col("n1")
    g = (part(F.col("d1"), seen * share) + part(F.col("d0"), seen * (1 - share))
         + part(F.col("n1") - F.col("d1"), (texts - seen) * share) + part(F.col("n0") - F.col("d0"), (texts - seen) * (1 - share)))
    return g > margin + 2 * F.ln(F.col("vocabulary"))


def train(labelled: DataFrame, discount: float = DISCOUNT, margin: float = MARGIN) -> Model:
    """Fit both models and the probability curve to rows of ``text`` and ``toxic`` (0 or 1).

    ``labelled`` should be a bounded sample. Every expression that the classes use differently beyond chance keeps counts of its own.
    """
    spark = labelled.sparkSession
    rows = stored(
        labelled.where(F.col("toxic").isin(0, 1)).select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
        .groupBy(F.xxhash64("text"), F.sha1("text"), "toxic").agg(F.first("text").alias("text")).select("text", "toxic"), "toxicity-labelled")
    texts = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    share = texts.get(1, 0) / max(1, sum(texts.values()))
    flat = Model(np.empty(0, U), np.empty(0), 0.0, float(np.log((share + 1e-4) / (1 - share + 1e-4))))
    if len(texts) < 2:
        return flat

    schema = "key long, word long, before long, single boolean, toxic long, docs long, times long"
    by_class = [F.sum(F.when(F.col("toxic") == c, F.col(x)).otherwise(0)).alias(f"{x[0]}{c}") for x in ("docs", "times") for c in (0, 1)]
    counts = stored(rows.repartition(spark.sparkContext.defaultParallelism).mapInArrow(_count, schema)
                    .groupBy("single", "key", "word", "before").agg(*by_class), "toxicity-counts")
    pairs, singles = counts.where("not single"), counts.where("single")
    followed = pairs.groupBy("word").agg(*[F.count(F.when(F.col(f"t{c}") > 0, 1)).alias(f"c{c}") for c in (0, 1)])
    sums = followed.agg(F.sum("c0").alias("s0"), F.sum("c1").alias("s1"), F.count(F.when(F.col("c0") > 0, 1)).alias("k0"),
                        F.count(F.when(F.col("c1") > 0, 1)).alias("k1"), F.count("*").alias("vocabulary")).first()
    if not sums["s0"] or not sums["s1"]:
        return flat

    known = counts.select("*", *[F.lit(v).alias(k) for k, v in (("n0", texts[0]), ("n1", texts[1]), ("vocabulary", sums["vocabulary"]))])
    apart = known.where(_evidence(margin)).drop("n0", "n1", "vocabulary")
    shared = (F.col("c0") + F.col("c1")) / (sums["s0"] + sums["s1"])

    def lower(c: int) -> F.Column:
        """A class's probability of a word after any other, from continuation counts."""
        return F.greatest(F.col(f"c{c}") - discount, F.lit(0.0)) / sums[f"s{c}"] + discount * sums[f"k{c}"] / sums[f"s{c}"] * shared

    words = apart.where("single").join(followed, "word").select("key", "word", lower(0).alias("p0"), lower(1).alias("p1"))
    histories = pairs.groupBy("before").agg(
        *[F.sum(f"t{c}").alias(f"h{c}") for c in (0, 1)], *[F.count(F.when(F.col(f"t{c}") > 0, 1)).alias(f"f{c}") for c in (0, 1)])

    def higher(c: int) -> F.Column:
        """A class's probability of a word after a given one, backing off to that after any."""
        rest = F.coalesce(F.col(f"p{c}"), shared)
        return F.when(F.col(f"h{c}") > 0, (F.greatest(F.col(f"t{c}") - discount, F.lit(0.0)) + discount * F.col(f"f{c}") * rest) / F.col(f"h{c}")).otherwise(rest)

    after = (apart.where("not single").join(followed, "word").join(histories, "before").join(words.drop("key"), "word", "left")
             .select("key", higher(0).alias("p0"), higher(1).alias("p1")))
    ratio = F.ln(F.col("p1") / F.col("p0"))
    found = (words.drop("word").unionByName(after).select("key", ratio.alias("ratio")).collect())
    keys, ratios = np.array([r["key"] for r in found], np.int64).view(U), np.array([r["ratio"] for r in found], float)
    order = np.argsort(keys)
    model = Model(keys[order], ratios[order], 0.0, 0.0)
    sample = rows.select(F.col("toxic"), "text").mapInArrow(lambda batches: _ratios(batches, model, "toxic"), "toxic long, per_word double").collect()
    return Model(model.keys, model.ratios, *_curve(np.array([r["per_word"] for r in sample]), np.array([r["toxic"] for r in sample])))


def _curve(per_word: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve through the labelled ratios (Newton's method, slightly damped)."""
    x = np.column_stack([_spread(per_word), np.ones(len(toxic))])
    at = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (toxic - p) - 1e-3 * at)
        at = at + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return max(0.0, float(at[0])), float(at[1])


def _ratios(batches: Iterator[pa.RecordBatch], model: Model, carry: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [model.per_word(texts) for _, texts in hashing.chunks(batch.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(carry).cast(pa.int64()), pa.array(np.concatenate([np.empty(0), *parts]))], [carry, "per_word"])


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``score`` (probability that the text is toxic) and ``per_word`` of every row."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _ratios(batches, model, "doc_id"):
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.probability(np.asarray(batch.column(1)))), batch.column(1)], ["doc_id", "score", "per_word"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double, per_word double")


def held_out(doc_id: F.Column) -> F.Column:
    """A quarter of the documents, by their id: their labels are never learnt from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def learn(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Model:
    """A model from at most ``max_labelled`` labelled documents outside the held-out quarter.

    The sample takes the labelled ids with the smallest hashes, so reruns agree.
    """
    sample = (labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    return train(docs.select("doc_id", "text").join(broadcast_ids(stored(sample, "toxicity-sample")), "doc_id"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, with whether its label was held out and the decision at 0.3."""
    docs = table(spark, tables_dir, "documents")
    scores = score(docs, learn(docs, table(spark, tables_dir, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "per_word")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``, as they are."""
    toxic = score(docs, learn(docs, labels)).where(F.col("score") >= threshold).select("doc_id")
    return docs.join(broadcast_ids(stored(toxic, "toxicity-rejected")), "doc_id", "left_anti").select(docs.columns)

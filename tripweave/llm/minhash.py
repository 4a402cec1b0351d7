"""Near-duplicate texts: banded MinHash candidates, sequential Bayesian pruning, exact confirmation.

A text's set holds its distinct five-word shingles. Texts with equal sets form one class with one
representative. Representatives that agree on a band of their MinHash signature are candidates. A
candidate pair's signatures are compared in batches; as soon as the posterior probability that the
similarity reaches the threshold falls below the chosen miss probability, the pair is dropped.
Surviving pairs are confirmed on the full sets.

Groups of near copies can be very large, and all their pairs share buckets. So each bucket first
compares its members with one of them. Links found so join most of a group, and only pairs that are
in one bucket but still in different groups are compared after that (while a bucket stays crowded with them, it first
tries further members of its main group, as long as that halves the pairs left). No such pair is left out, so
the groups are those of all pairs, while links inside a finished group need no check.

Null and empty texts have no shingles and are alone. Texts of one to four words have one shingle: all their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm import hashing
from tripweave.llm.common import broadcast_ids, stored, table
from tripweave.llm.components import components, with_links
from tripweave.llm.hashing import U

WORDS = 5
BANDS, ROWS = 32, 4
BATCH = 16
MISS = 1e-7
BITS = 4
COARSE = [f"c{i}" for i in range(BANDS * ROWS * BITS // 64)]
PARITY = [f"p{i}" for i in range(8)]
LOW_BITS = 0x1111111111111111
CROWDED = 10


def _sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in order, and where each text's begin."""
    words, of_text = hashing.word_hashes(texts)
    found, text_of = hashing.sequences(words, of_text, n)
    order = np.argsort(text_of, kind="stable")
    found, ends = found[order], np.searchsorted(text_of[order], np.arange(len(texts) + 1))
    parts = [np.unique(found[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
    return np.concatenate([np.empty(0, U), *parts]), np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)


def sketches(docs: DataFrame, n: int = WORDS, hashes: int = BANDS * ROWS) -> DataFrame:
    """``doc_id, n_shingles``, two sums that equal sets share (``k1, k2``) and the MinHash ``signature`` (4 bytes a hash).

    ``c0`` and so on hold four bits of each hash, for a first comparison while pairs are formed.
    """
    by, plus = hashing.multipliers(hashes, seed=11), hashing.multipliers(hashes, seed=12)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in hashing.chunks(batch.column("text")):
                sets, ends = _sets(texts, n)
                sizes = np.diff(ends)
                full = np.flatnonzero(sizes)
                least = np.zeros((len(texts), hashes), np.uint32)
                sums = np.zeros((2, len(texts)), U)
                if len(full):
                    for i in range(hashes):
                        least[full, i] = np.minimum.reduceat(sets * by[i] + plus[i], ends[full]) >> U(32)
                    sums[0, full], sums[1, full] = np.add.reduceat(sets, ends[full]), np.add.reduceat(hashing.mix(sets), ends[full])
                signatures = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * hashes), len(texts), [None, pa.py_buffer(least.tobytes())])
                four = (least & np.uint32(2**BITS - 1)).astype(U).reshape(len(texts), -1, 64 // BITS) << np.arange(0, 64, BITS, dtype=U)
                coarse = four.sum(axis=2, dtype=U).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)).cast(pa.int64()), pa.array(sizes.astype(np.int64)), pa.array(sums[0].view(np.int64)),
                     pa.array(sums[1].view(np.int64)), signatures.cast(pa.binary()), *map(pa.array, coarse.T)],
                    ["doc_id", "n_shingles", "k1", "k2", "signature", *COARSE])

    schema = "doc_id long, n_shingles long, k1 long, k2 long, signature binary, " + ", ".join(f"{c} long" for c in COARSE)
    return docs.select("doc_id", "text").mapInArrow(sketch, schema)


def shingle_sets(docs: DataFrame, n: int = WORDS) -> DataFrame:
    """``doc_id``, its distinct ``shingles`` as hashes, and their parities.

    Each shingle flips one of the 512 bits of ``p0`` and so on. Two documents' bits differ in at most as many
    places as there are shingles that only one of them has.
    """
    width = 64 * len(PARITY)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in hashing.chunks(batch.column("text")):
                sets, ends = _sets(texts, n)
                bit = np.repeat(np.arange(len(texts)), np.diff(ends)) * width + (sets % U(width)).astype(np.int64)
                odd = (np.bincount(bit, minlength=len(texts) * width) & 1).astype(np.uint8).reshape(-1, width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)).cast(pa.int64()), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(sets.view(np.int64))),
                     *map(pa.array, np.packbits(odd, axis=1).view(np.int64).T)],
                    ["doc_id", "shingles", *PARITY])

    return docs.select("doc_id", "text").mapInArrow(build, "doc_id long, shingles array<long>, " + ", ".join(f"{c} long" for c in PARITY))


def least_matches(threshold: float, hashes: int, batch: int, miss: float) -> list[int]:
    """For each number of compared hashes, the fewest matches that keep a pair.

    With a uniform prior, the chance that a pair with m matches in n hashes reaches the threshold is
    that of at most m successes in n + 1 trials of that probability.
    """
    out = []
    for n in range(batch, hashes + 1, batch):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def _likely(pairs: DataFrame, signatures: DataFrame, least: list[int], batch: int) -> DataFrame:
    """The pairs that no batch of signature comparisons rules out."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            if not rows.num_rows:
                continue
            x, y = (np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint32).reshape(rows.num_rows, -1) for c in ("sa", "sb"))
            alive, matches = np.arange(rows.num_rows), np.zeros(rows.num_rows, np.int64)
            for i, fewest in enumerate(least):
                part = slice(i * batch, (i + 1) * batch)
                matches[alive] += (x[alive, part] == y[alive, part]).sum(axis=1)
                alive = alive[matches[alive] >= fewest]
            yield rows.select(["a", "b"]).take(pa.array(alive))

    sides = [signatures.select(F.col("doc_id").alias(c), F.col("signature").alias(f"s{c}")) for c in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "sa", "sb").mapInArrow(compare, "a long, b long")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    sides = [sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"s{c}")) for c in "ab"]
    common = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", (F.size("sa") + F.size("sb")).alias("n"), F.size(F.array_intersect("sa", "sb")).alias("common"))
    return common.where(100 * F.col("common") >= percent * (F.col("n") - F.col("common"))).select("a", "b")


def _alike(other: str, percent: int, miss: float) -> Column:
    """Whether a row and the row in the struct ``other`` can be similar enough, by set size, parities and four bits of each hash.

    Set sizes and parities never rule out a link. Hashes that differ still agree on four bits in one of 16 cases.
    """
    sizes = [F.col("n_shingles"), F.col(f"{other}.n_shingles")]
    differ = [F.col(c).bitwiseXOR(F.col(f"{other}.{c}")) for c in COARSE]
    pairs = [x.bitwiseOR(F.shiftrightunsigned(x, 1)) for x in differ]
    unequal = sum((F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 2)).bitwiseAND(F.lit(LOW_BITS))) for x in pairs), F.lit(0))
    fewest = least_matches((15 * percent / 100 + 1) / 16, BANDS * ROWS, BANDS * ROWS, miss)[0]
    single = sum((F.bit_count(F.col(c).bitwiseXOR(F.col(f"{other}.{c}"))) for c in PARITY), F.lit(0))
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & ((100 + percent) * single <= (100 - percent) * (sizes[0] + sizes[1])) & (unequal <= BANDS * ROWS - fewest)


def near_duplicates(docs: DataFrame, percent: int = 75, miss: float = MISS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` of every row of ``doc_id, text``.

    Documents are linked when their common shingles are at least ``percent`` % of all their shingles;
    the component is the smallest id reachable by links.
    """
    known = stored(sketches(docs), "minhash-sketches")
    classes = known.where("n_shingles > 0").groupBy("n_shingles", "k1", "k2").agg(F.min("doc_id").alias("class_id"))
    member = stored(known.join(classes, ["n_shingles", "k1", "k2"], "left").select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")), "minhash-classes")
    copies = broadcast_ids(stored(member.where("doc_id <> class_id").select("doc_id"), "minhash-copies"))
    first = known.where("n_shingles > 0").select("doc_id", "n_shingles", "signature", *COARSE).join(copies, "doc_id", "left_anti")

    band = F.explode(F.array(*[F.xxhash64(F.lit(i), F.substring("signature", 1 + 4 * ROWS * i, 4 * ROWS)) for i in range(BANDS)]))
    bands = first.select("doc_id", band.alias("bucket"))
    own = ["n_shingles", *COARSE, *PARITY]
    shared = bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(bands.join(broadcast_ids(stored(shared, "minhash-shared")), "bucket"), "minhash-members")
    needed = broadcast_ids(stored(members.select("doc_id").distinct(), "minhash-needed"))
    signatures = stored(first.select("doc_id", "signature").join(needed, "doc_id"), "minhash-signatures")
    sets = stored(shingle_sets(docs.select("doc_id", "text").join(needed, "doc_id")), "minhash-sets")
    compared = stored(first.select("doc_id", "n_shingles", *COARSE).join(needed, "doc_id").join(sets.select("doc_id", *PARITY), "doc_id"), "minhash-compared")
    least = least_matches(percent / 100, BANDS * ROWS, BATCH, miss)

    def links(pairs: DataFrame) -> DataFrame:
        return stored(_confirmed(_likely(pairs, signatures, least, BATCH), sets, percent), "minhash-links")

    def ordered(one: str, other: str) -> list[Column]:
        return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]

    joined = tested = None
    # Buckets hold ids only. What tells documents apart is looked up once for each pair, however many buckets the pair shares.
    grouped, turn, before = members.withColumn("component", F.col("doc_id")), 0, 0.0
    while True:
        groups = grouped.groupBy("bucket", "component").agg(F.count("*").alias("n"), F.min_by("doc_id", F.xxhash64("doc_id", F.lit(turn))).alias("centre"))
        open_ = stored(groups.groupBy("bucket").agg(F.max_by(F.struct("component", "centre", "n"), F.struct("n", "component")).alias("main"), F.sum("n").alias("size"), F.count("*").alias("groups"))
                       .where("groups > 1").select("bucket", F.col("main.component").alias("main"), "main.centre", "size", (F.col("size") - F.col("main.n")).alias("outside")), "minhash-open")
        outside = grouped.join(open_, "bucket").where("component <> main")
        left = open_.agg(F.sum(F.col("size") * F.col("outside").cast("double")).alias("pairs"), F.sum("size").alias("rows")).first()
        pairs = left["pairs"] or 0.0
        if turn and (pairs > before / 2 or pairs <= CROWDED * (left["rows"] or 0)):
            break
        between = outside.select(*ordered("doc_id", "centre")).distinct()
        star = (between.join(compared.withColumnRenamed("doc_id", "a"), "a").join(compared.select(F.col("doc_id").alias("b"), F.struct(*own).alias("o")), "b")
                .where(_alike("o", percent, miss)).select("a", "b"))
        star = stored(star.join(tested, ["a", "b"], "left_anti") if tested else star, "minhash-star")
        found = links(star)
        before, turn = pairs, turn + 1
        joined, tested = (with_links(joined, found), tested.unionByName(star)) if turn > 1 else (stored(components(found), "minhash-groups"), star)
        grouped = stored(members.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                         .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")), "minhash-grouped")
    # Crowded buckets may still form many pairs, so these are compared while they form.
    crowded = stored(grouped.join(open_.select("bucket", "main"), "bucket").join(compared, "doc_id"), "minhash-crowded")
    others = crowded.where("component <> main").select("bucket", F.struct("doc_id", *own, "component").alias("o"))
    rest = (crowded.join(others, "bucket").where((F.col("component") != F.col("o.component")) & _alike("o", percent, miss))
            .select(*ordered("doc_id", "o.doc_id")).distinct().join(tested, ["a", "b"], "left_anti"))
    joined = with_links(joined, links(rest)).withColumnRenamed("node", "class_id")
    return member.join(joined, "class_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document; the one with the smallest id of each is kept."""
    groups = near_duplicates(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id, as it is."""
    dropped = stored(near_duplicates(docs).where("doc_id <> component_id").select("doc_id"), "minhash-dropped")
    return docs.join(broadcast_ids(dropped), "doc_id", "left_anti").select(docs.columns)

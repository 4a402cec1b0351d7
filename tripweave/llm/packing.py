"""Pack documents into training sequences: vector best fit.

Documents become token pieces no longer than a sequence. A sequence has three capacities: tokens,
documents, and attention cost (the squared lengths of its pieces, which is what attention within
documents costs). Pieces are placed from long to short. Each goes to the sequence that still has
room in every capacity and that the rule prefers: ``norm`` takes the smallest weighted norm of what
would be left, ``dot`` the largest weighted product of the piece's demand and the sequence's use so far. A new
sequence starts only if none has room.

Pieces as long as a sequence fill one alone. All others are dealt at random into groups of a
bounded number of pieces, each packed by one task; a group leaves only its last few sequences partly
empty. Null and empty texts become one piece with only the end token.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm import hashing
from tripweave.llm.common import stored, table
from tripweave.llm.tokens import encoder

TOKENS = 1024
END_TOKEN = 2
GROUP_PIECES = 20_000
WEIGHTS = (1.0, 0.05, 0.05)


def pieces(docs: DataFrame, tokenizer: str, tokens: int = TOKENS, end: int = END_TOKEN) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of every document: its ids and the end token, cut only if longer than ``tokens``.

    The first piece of a cut document takes the remainder, all others are full. ``ids`` holds four little-endian bytes a token.
    """
    last = end.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).ids
        for batch in batches:
            for at, texts in hashing.chunks(batch.column("text")):
                rows: list[tuple] = []
                for doc_id, text in zip(batch.column("doc_id").slice(at, len(texts)).to_pylist(), texts.to_pylist(), strict=True):
                    ids = encode(text or "") + last
                    n = len(ids) // 4
                    edges = [0, *range((n - 1) % tokens + 1, n + 1, tokens)]
                    rows += [(doc_id, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, "doc_id long, piece long, start long, length long, ids binary").withColumn("piece", F.col("piece").cast("int"))


def best_fit(lengths: np.ndarray, capacities: tuple[int, int, int], rule: str = "norm", weights: tuple[float, ...] = WEIGHTS) -> np.ndarray:
    """The bin of each piece; ``lengths`` must descend and each piece must fit into an empty bin."""
    limits, share = np.array(capacities, float), np.array(weights)
    left = np.empty((3, len(lengths) + 1))
    names = np.empty(len(lengths) + 1, np.int64)
    out, used, opened = np.empty(len(lengths), np.int64), 0, 0
    least = lengths[-1] if len(lengths) else 0
    for i, length in enumerate(lengths):
        need = np.array([length, 1, float(length) ** 2])
        room = left[:, :used]
        after = (room - need[:, None]) / limits[:, None]
        fits = after.min(axis=0) >= 0 if used else np.zeros(0, bool)
        if fits.any():
            if rule == "norm":
                cost = share @ after**2
            else:
                cost = -((share * need / limits) @ (1 - room / limits[:, None]))
            at = int(np.argmin(np.where(fits, cost, np.inf)))
        else:
            at, used = used, used + 1
            left[:, at], names[at], opened = limits, opened, opened + 1
        left[:, at] -= need
        out[i] = names[at]
        if left[0, at] < least or left[1, at] < 1 or left[2, at] < float(least) ** 2:
            used -= 1  # full: the last open bin takes its place
            left[:, at], names[at] = left[:, used], names[used]
    return out


def pack(sizes: DataFrame, tokens: int = TOKENS, documents: int = TOKENS, attention: int = TOKENS**2, rule: str = "norm",
         group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``sequence_id`` and ``offset`` for every row of ``doc_id, piece, length`` (other columns stay).

    The cost of attention is the square of a piece's length. A smaller ``attention`` capacity needs pieces cut to at most its square root.
    Sequence ids are unique, not consecutive.
    """
    longest = sizes.agg(F.max("length")).first()[0] or 0
    if longest > tokens or longest**2 > attention or documents < 1:
        raise ValueError("the longest piece must fit into an empty sequence")
    full = sizes.where(F.col("length") == tokens)
    part = sizes.where(F.col("length") < tokens)
    groups = max(1, math.ceil(part.count() / group_pieces))
    names = [c for c in sizes.columns if c not in ("pack_group",)]

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable", ignore_index=True)
        bins = best_fit(rows["length"].to_numpy(), (tokens, documents, attention), rule)
        rows["sequence_id"] = bins * groups + rows["pack_group"]
        rows["offset"] = rows.groupby("sequence_id")["length"].cumsum() - rows["length"]
        return rows[[*names, "sequence_id", "offset"]]

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sizes.schema.fields) + ", sequence_id long, offset long"
    packed = part.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))).groupBy("pack_group").applyInPandas(place, schema)
    alone = full.withColumns({"sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    return packed.unionByName(alone)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    return packed_digest(table(spark, tables_dir, "documents"), tokenizer)


def packed_digest(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pack ``doc_id, text`` rows and list the places of their pieces. A document that occurs twice is packed twice."""
    cut = pieces(docs, tokenizer or default_tokenizer()).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(stored(cut, "packing-pieces"))


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    import os

    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def sequences(places: DataFrame, cut: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, its token ``ids`` and the ``ends`` of its pieces.

    ``places`` comes from ``pack``, ``cut`` from ``pieces``.
    """
    both = places.select("doc_id", "piece", "sequence_id", "offset").join(cut.select("doc_id", "piece", "length", "ids"), ["doc_id", "piece"])
    ordered = both.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "length", "ids"))).alias("parts"))
    return ordered.select("sequence_id", F.aggregate("parts", F.lit(b""), lambda x, p: F.concat(x, p["ids"])).alias("ids"),
                          F.transform("parts", lambda p: p["offset"] + p["length"]).alias("ends"))

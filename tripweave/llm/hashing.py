"""Hashes of words and of word sequences for whole Arrow batches at a time.

Every function works on the bytes of many texts at once, so no Python code runs per word. The
hashes have 64 bits and depend on nothing but the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U = np.uint64
# Hashing holds some 35 bytes for each byte of a chunk.
CHUNK_BYTES = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each number over all 64 bits (the finaliser of splitmix64)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def multipliers(n: int, seed: int = 0) -> np.ndarray:
    """``n`` odd pseudo-random numbers; the first ones don't depend on ``n``."""
    return mix(np.arange(1, n + 1, dtype=U) * U(0x9E3779B97F4A7C15) + U(seed)) | U(1)


def chunks(texts: pa.Array, most: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a text column with about ``most`` bytes each (one text at least), with their starts."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(texts), 0)))
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of ``texts``, A to Z lower-cased, and where each text's words start.

    Words are runs of bytes other than the space and tab to carriage return. The second array has
    one entry more than there are texts.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.empty(0, U), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    word = (data != 32) & ((data < 9) | (data > 13))
    first = word.copy()
    first[1:] &= ~word[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] |= word[edges]
    starts = np.flatnonzero(first)
    of_text = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, U), of_text
    lower = data + np.where((data >= 65) & (data <= 90), 32, 0).astype(np.uint8)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    value = (lower.astype(U) + U(1)) * word
    return mix(np.add.reduceat(value[starts[0] :] * multipliers(int(lengths.max()))[place], starts - starts[0])), of_text


def sequences(hashes: np.ndarray, of_text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of ``n`` words inside one text, and the text it is in.

    A text with one to ``n`` - 1 words has its whole sequence as its only run.
    """
    counts = np.diff(of_text)
    by = multipliers(n + 1, seed=7)
    text_of = np.repeat(np.arange(len(counts)), counts)
    runs = max(0, len(hashes) - n + 1)
    total = np.zeros(runs, U)
    for i in range(n):
        total += hashes[i : i + runs] * by[i]
    whole = text_of[:runs] == text_of[n - 1 :] if runs else np.zeros(0, bool)
    short = np.flatnonzero((counts > 0) & (counts < n))
    own = np.zeros(len(short), U)
    for i in range(n - 1):
        there = counts[short] > i
        own[there] += hashes[of_text[short[there]] + i] * by[i]
    own += by[n] * counts[short].astype(U)
    return mix(np.concatenate([total[whole], own])), np.concatenate([text_of[:runs][whole], short])

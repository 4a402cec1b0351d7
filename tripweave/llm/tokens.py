"""Token ids of whole texts, as the ``tokenizers`` library gives them for a byte-level BPE file.

The ``tokenizers`` library takes most of a packing job's time, and texts repeat most of their words.
Such a tokenizer never looks past a space that a visible character follows, so the ids of a text are
those of its space-led words one after another. Each encoder keeps the ids of words it has met and
encodes new ones with the vocabulary's rank file, which the faster ``tiktoken`` library reads. Texts
where that doesn't hold (a space next to other white space, or a special token's name) go to ``tokenizers`` whole.
"""

from __future__ import annotations

import base64
import re
from array import array

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_WORDS = 300_000
UNEVEN = re.compile(r" \s|<\|endoftext\|>| $")


class Encoder:
    """Encodes texts with the byte-level BPE in a ``tokenizers`` file; its ranks lie beside it (``.tiktoken``)."""

    def __init__(self, path: str) -> None:
        import tiktoken
        from tokenizers import Tokenizer

        with open(path.removesuffix(".json") + ".tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._ranks = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._whole = Tokenizer.from_file(path)
        self._words: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        """The ids, four little-endian bytes each."""
        if UNEVEN.search(text):
            return array("I", self._whole.encode(text, add_special_tokens=False).ids).tobytes()
        first, *rest = text.split(" ")
        known, encode = self._words, self._ranks.encode_ordinary
        parts = [array("I", encode(first)).tobytes()]
        for word in rest:
            found = known.get(word)
            if found is None:
                if len(known) >= KNOWN_WORDS:
                    known.clear()
                found = known[word] = array("I", encode(" " + word)).tobytes()
            parts.append(found)
        return b"".join(parts)


def encoder(path: str) -> Encoder:
    """An encoder for a file; a task needs one."""
    return Encoder(path)

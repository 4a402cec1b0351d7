"""Short fingerprints of texts whose likeness estimates how much weighted vocabulary two texts share.

A text is a bag of words, each weighted by its count. Consistent weighted sampling draws one word for each of ``SAMPLES``
samples: two texts draw the same with the chance of their generalised Jaccard similarity (the sum of the smaller weights
over that of the larger ones). Each word has gamma variables r and c and a uniform b of its own for each sample, all taken
from its hash. With weight w it bids ln c - r (t - b + 1) with t = floor(ln w / r + b), and the lowest bid wins. A word and its t
make up what is drawn.

Two uniforms x and y give both r = -ln(x y) and b = -ln(y) / r, which are independent then. So a word of weight one bids ln(c x), and
products alone tell that most bids are too high to win: the lowest one of a text with n words is over ln(``REACH`` / n) with a chance of
e^-``REACH``, which is less than a double's rounding error. Only the other bids are worked out.

All steps are built-in column functions. Words are runs of characters other than blanks, case kept. Null, empty and blank texts
have an empty fingerprint; two of them are alike, and nothing else is like them. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.llm.common import SPACES

SAMPLES = 64
REACH = 37.0


def _uniforms(bits: str) -> tuple[Column, Column]:
    """Two numbers between 0 and 1 from the halves of a hash."""
    return tuple((half + 0.5) * 2.0**-32 for half in (F.shiftrightunsigned(bits, 32), F.col(bits).bitwiseAND(F.lit(2**32 - 1))))


def _bids(words: DataFrame, *ids: str, samples: int) -> DataFrame:
    """``ids, sample, bid`` of all bids that may win, from each text's words as hash ``word``, weight ``n`` and the highest such bid ``most`` (as e^bid).

    The upper half of the number is the bid, the lower half a hash of what is drawn.
    """
    (x, y), (u, v) = _uniforms("one"), _uniforms("two")
    once = F.col("n") == 1
    # -ln z is at least 2 (1 - z) / (1 + z), and a higher weight lowers e^bid to y / n of that at weight one at most.
    may_win = 2 * (1 - u * v) * x * F.when(once, 1.0).otherwise(y / F.col("n")) <= F.col("most") * (1 + u * v)
    t = F.when(once, F.lit(0).cast("long")).otherwise(F.floor((F.ln(F.col("n").cast("double")) - F.ln(y)) / -F.ln(x * y)))
    bid = F.ln(-F.ln(u * v) * x) + F.when(once, 0.0).otherwise(F.ln(x * y) * t)
    drawn = words.select("*", F.explode(F.array(*[F.lit(i) for i in range(samples)])).alias("sample"))
    hashed = drawn.select("*", F.xxhash64("word", "sample").alias("one"), F.xxhash64("sample", "word").alias("two")).where(may_win)
    return hashed.select(*ids, "sample", (F.floor(bid * 2**24) * 2**32 + F.shiftrightunsigned(F.xxhash64("word", t, "sample"), 32)).alias("bid"))


def fingerprints(texts: DataFrame, *ids: str, samples: int = SAMPLES) -> DataFrame:
    """``ids`` and the ``drawn`` words of each row's ``text``, as sorted numbers of sample and word. Rows without words are left out.

    Partition the rows by one of the ids first: then only whole texts move, and words are counted where they lie.
    """
    text = F.coalesce("text", F.lit(""))
    # The number of words is fixed by a row of its own; else the text would be split again for each word.
    sized = texts.select(*ids, F.explode(F.array(F.struct(text.alias("text"), F.size(F.split(text, SPACES)).alias("size")))).alias("held")).select(*ids, "held.*")
    spread = sized.select(*ids, "size", F.explode(F.split("text", SPACES)).alias("word")).where("word <> ''")
    weighted = spread.groupBy(*ids, "size", F.xxhash64("word").alias("word")).agg(F.count("*").alias("n"))
    # Blanks at both ends of a text count as one word each in ``size``.
    words = weighted.select(*ids, "word", "n", (REACH / F.greatest(F.lit(1), F.col("size") - 2)).alias("most"))
    best = _bids(words, *ids, samples=samples).groupBy(*ids, "sample").agg(F.min("bid").alias("best"))
    return best.groupBy(*ids).agg(F.sort_array(F.collect_list(F.col("sample") * 65536 + F.col("best").bitwiseAND(F.lit(65535)).cast("int"))).alias("drawn"))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal samples of two fingerprints, from 0 to 1; null counts as empty."""
    none = F.array().cast("array<int>")
    one, other = F.coalesce(one, none), F.coalesce(other, none)
    most = F.greatest(F.size(one), F.size(other))
    return F.when(most == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / most)


def as_text(drawn: Column) -> Column:
    """A fingerprint as hexadecimal digits, six for each sample."""
    return F.coalesce(F.array_join(F.transform(drawn, lambda x: F.lpad(F.hex(x), 6, "0")), ""), F.lit(""))

"""Document fingerprints by winnowing.

Each run of three words gives a hash; of every eight neighbouring hashes the
smallest is chosen, the rightmost of equals. Two texts that share any ten words
in a row share a chosen hash, and its position tells where.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from simfleet.llm.shared import WORD

GRAM, WINDOW = 3, 8
#: A chosen gram is one integer: 32 bits of hash, then how far its position lies below this.
LAST_POSITION = (1 << 31) - 1


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """``docs`` with the chosen grams of column ``text`` in ``name``, replacing a column of that name.

    A text with fewer words than a gram is one gram; one without words, or a
    null, has none. Equal texts have equal fingerprints.
    """
    hashes, grams = f"_{name}_words", f"_{name}_grams"
    words = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(f"({WORD})"), F.lit(1))
    docs = docs.withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
    h = F.col(hashes)
    packed = lambda value, i: F.shiftleft(value.bitwiseAND(F.lit(0xFFFFFFFF)), 31).bitwiseOR(F.lit(LAST_POSITION) - i)
    number = F.greatest(F.size(h) - GRAM + 1, F.least(F.size(h), F.lit(1)))
    docs = docs.withColumn(grams, F.transform(F.slice(h, 1, number), lambda _, i: packed(F.xxhash64(*[F.get(h, i + k) for k in range(GRAM)]), i)))
    g = F.col(grams)
    windows = F.greatest(F.size(g) - WINDOW + 1, F.least(F.size(g), F.lit(1)))
    # A missing gram after the end of a short text doesn't count for the least.
    chosen = F.transform(F.slice(g, 1, windows), lambda first, i: F.least(first, *[F.get(g, i + k) for k in range(1, WINDOW)]))
    return docs.withColumn(name, F.array_distinct(chosen)).drop(hashes, grams)


def gram_hashes(fingerprint: str | Column) -> Column:
    """The hashes of the chosen grams."""
    return F.transform(fingerprint, lambda v: F.shiftright(v, 31))


def gram_positions(fingerprint: str | Column) -> Column:
    """The word at which each chosen gram begins, from 0."""
    return F.transform(fingerprint, lambda v: F.lit(LAST_POSITION) - v.bitwiseAND(F.lit(LAST_POSITION)))


def as_text(hashes: Column) -> Column:
    """A fingerprint's hashes as hexadecimal digits, eight for each."""
    return F.array_join(F.transform(hashes, lambda v: F.lpad(F.lower(F.hex(v)), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Twice the shared different hashes by all of both sides; 1 for two empty fingerprints."""
    total = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)

"""Document fingerprints that keep a fixed share of a text's shingle hashes.

Every run of five words is hashed, and the hashes below a fixed threshold are
kept, whatever the length of the text.  Two fingerprints therefore sample the
same part of the hash range: what they share estimates how much of the shorter
text the longer one contains, and the union of two fingerprints is that of all
their runs together.  Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from candlebridge.llm.common import WORD, ascii_lower

WORDS = 5
#: One hash in so many is kept.
KEPT = 4
BELOW = -(1 << 63) + (1 << 64) // KEPT


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _sketch(words: Column) -> Column:
    """The sorted kept hashes of the shingles of an array of word hashes."""
    runs = F.transform(
        F.sequence(F.lit(0), F.size(words) - WORDS),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WORDS)]),
    )
    hashes = F.when(F.size(words) >= WORDS, runs).when(F.size(words) > 0, F.array(F.xxhash64(words)))
    low = F.filter(F.coalesce(hashes, F.array().cast("array<long>")), lambda x: x < BELOW)
    return F.array_sort(F.array_distinct(low))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a whole text as an array of longs.

    A-Z count as lower case.  A text of fewer than five words is one shingle;
    null and texts without words have an empty fingerprint, and so have texts
    of a few words when none of their hashes is kept.
    """
    words = F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    return _let(F.transform(words, lambda w: F.xxhash64(w)), _sketch)


def containment(a: Column, b: Column) -> Column:
    """How much of the smaller text the other contains, from 0 to 1, by their fingerprints.

    Two empty fingerprints are alike, an empty one and another are not.
    """
    smaller = F.least(F.size(a), F.size(b))
    both_empty = (F.size(a) + F.size(b) == 0).cast("double")
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise(both_empty)


def as_text(print_: Column) -> Column:
    """A fingerprint in hexadecimal digits, for storage and comparison."""
    return F.lower(F.array_join(F.transform(print_, lambda x: F.hex(x)), ""))

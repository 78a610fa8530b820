"""Fingerprints of texts by a threshold on shingle hashes.

A text's shingles are its runs of five words.  The fingerprint keeps every
shingle hash below a fixed share of the hash range, so its size follows the
text's.  Fingerprints of a sentence and of a book then hold comparable hashes:
they tell how much of one lies in the other, and those of parts merge into that
of the whole.  All of it is column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 5
# Share of the hash range that is kept.
FRACTION = 1 / 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, also inside lambdas."""
    return F.transform(F.array(value), body)[0]


def retained(hashes: Column, fraction: float = FRACTION) -> Column:
    """The distinct hashes under the threshold, sorted; the least one if there are none.

    A short text thus keeps something to compare.  Its one hash lies above the
    threshold, so :func:`merged` can tell that it no longer counts once others do.
    """
    below = F.lit(min(int(fraction * 2**63), 2**63 - 1))
    under = F.sort_array(F.array_distinct(F.filter(hashes, lambda h: h < below)))
    return let(under, lambda kept: F.when(F.size(kept) > 0, kept).otherwise(F.slice(F.sort_array(hashes), 1, 1)))


def fingerprint(text: Column | str, width: int = WIDTH, fraction: float = FRACTION) -> Column:
    """The kept shingle hashes of a whole text, as a sorted ``array<bigint>``.

    Words are separated by space, tab, line feed, vertical tab, form feed or
    carriage return; nothing else is changed.  A text of fewer than ``width``
    words is one shingle.  Null, and a text without words, give an empty array.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    word_hashes = F.transform(words, lambda w: F.xxhash64(w))

    def shingles(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(w) - width + 1, F.lit(1)))
        hashed = F.transform(starts, lambda k: F.shiftrightunsigned(F.xxhash64(F.slice(w, k, width)), 1))
        return F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(hashed)

    return let(let(word_hashes, shingles), lambda hashes: retained(hashes, fraction))


def merged(a: Column, b: Column, fraction: float = FRACTION) -> Column:
    """The fingerprint of all shingles of two texts, from their fingerprints."""
    return let(F.array_union(a, b), lambda hashes: retained(hashes, fraction))


def likeness(a: Column | str, b: Column | str) -> Column:
    """Estimated share of common shingles among all shingles of two texts, 0 to 1.

    Two texts without words are alike (1.0); one without words is like no other (0.0).
    """
    shared = F.size(F.array_intersect(a, b))
    return let(shared, lambda n: F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(n / (F.size(a) + F.size(b) - n)))


def containment(a: Column | str, b: Column | str) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too, 0 to 1.

    Null where ``a`` has no words.
    """
    return F.when(F.size(a) > 0, F.size(F.array_intersect(a, b)) / F.size(a))


def fingerprint_documents(docs: DataFrame, width: int = WIDTH, fraction: float = FRACTION) -> DataFrame:
    """``docs`` with ``n_chars`` (code points; null text: 0) and ``fingerprint``.

    Every row stays, repeated ones too; columns of these names are replaced.
    """
    return docs.withColumns({"n_chars": F.char_length(F.coalesce("text", F.lit(""))).cast("long"), "fingerprint": fingerprint("text", width, fraction)})

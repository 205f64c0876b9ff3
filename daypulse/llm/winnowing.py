"""Document fingerprints by winnowing.

A text is cut into words, those of more than ``PART`` characters into parts. Every ``gram`` neighbouring words get
a hash, and every window of ``window`` hashes picks its smallest, the rightmost
one on ties. Two texts that share ``gram + window - 1`` words in a row therefore
share a fingerprint entry, wherever the passage stands in them.

A text with fewer words than a gram has one hash of all its words, one without
words none. Null counts as empty; equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daypulse.llm.columns import once

PART = 16


def gram_hashes(text: Column, gram: int) -> Column:
    """A hash for every ``gram`` neighbouring words, in text order."""
    words = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(rf"\S{{1,{PART}}}"), F.lit(0)), lambda w: F.xxhash64(w))
    hashes = lambda held: F.transform(F.sequence(F.lit(1), F.greatest(F.size(held) - gram + 1, F.lit(1))),
                                      lambda i: F.xxhash64(F.slice(held, i, gram)))
    return once(words, lambda held: F.when(F.size(held) > 0, hashes(held)).otherwise(F.array().cast("array<bigint>")))


def fingerprint(text: Column, gram: int = 4, window: int = 13) -> Column:
    """Picked hashes with their places: an array of (``place``, ``hash``) in text order."""
    def picked(hashes: Column) -> Column:
        def pick(i: Column) -> Column:
            part = F.slice(hashes, i, window)
            # The rightmost smallest hash is the first one from behind.
            return i + F.size(part) - F.array_position(F.reverse(part), F.array_min(part)).cast("int")

        places = F.transform(F.sequence(F.lit(1), F.greatest(F.size(hashes) - window + 1, F.lit(1))), pick)
        return F.when(F.size(hashes) > 0, F.transform(F.array_distinct(places), lambda p: F.struct(
            p.alias("place"), F.element_at(hashes, p).alias("hash")))).otherwise(F.array().cast("array<struct<place: int, hash: bigint>>"))

    return once(gram_hashes(text, gram), picked)


def mark_hashes(marks: Column) -> Column:
    """The hashes of a fingerprint in text order, without their places."""
    return F.transform(marks, lambda m: m["hash"])


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct hashes of two fingerprints that are in both; 1 for two empty ones."""
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, F.size(F.array_intersect(a, b)) / union).otherwise(F.lit(1.0))


def fingerprint_text(hashes: Column) -> Column:
    """The hashes of a fingerprint in hexadecimal."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.hex(h))), " ")

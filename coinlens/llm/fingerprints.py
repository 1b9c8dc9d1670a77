"""Document fingerprints by winnowing, in Spark SQL expressions only.

Every run of GRAM words has a rolling hash.  Of each WINDOW hashes in a row the smallest
is kept, the rightmost one if several are equal, with its position.  Two texts
that share ``GRAM + WINDOW - 1`` words in a row therefore share a kept hash, and
its positions say where.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 5
WINDOW = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _rotated(value: Column, bits: int) -> Column:
    return F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def _run_hashes(codes: Column, length: int) -> Column:
    """The rolling hash (a cyclic polynomial) of the ``length`` codes from each place on;
    null where fewer follow.

    One code more turns a run's hash by a bit and adds the code.  Expressions carry
    nothing from one place to the next, so runs are put together from hashes of
    shorter ones, which all runs around them share: few steps for any length."""
    if length == 1:
        return codes

    def joined(first: Column, second: Column, size: int, more: int) -> Column:
        return F.transform(first, lambda h, i: _rotated(h, more).bitwiseXOR(F.get(second, i + size)))

    half = length // 2
    doubled = _let(_run_hashes(codes, half), lambda halves: joined(halves, halves, half, half))
    return joined(doubled, codes, length - 1, 1) if length % 2 else doubled


def _gram_hashes(words: Column, gram: int) -> Column:
    """Hashes of all runs of ``gram`` words; of all words, if there are fewer."""

    def grams(codes: Column) -> Column:
        whole = F.aggregate(codes, F.lit(0).cast("bigint"), lambda h, code: _rotated(h, 1).bitwiseXOR(code))
        runs = F.slice(_run_hashes(codes, gram), F.lit(1), F.greatest(F.size(codes) - gram + 1, F.lit(0)))
        return F.when(F.size(codes) >= gram, runs).when(F.size(codes) > 0, F.array(whole)).otherwise(
            F.array().cast("array<bigint>")
        )

    return _let(F.transform(words, lambda w: F.xxhash64(w)), grams)


def _smaller_of(keys: Column, distance: int) -> Column:
    """Each key or the one ``distance`` further on, whichever is smaller."""
    return _let(keys, lambda ks: F.transform(ks, lambda key, i: F.least(key, F.get(ks, i + distance))))


def winnowed(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The fingerprint of a text: ``array<struct<position int, hash bigint>>`` in
    order of position.  ``window`` is a power of two.

    Words are runs of anything but ASCII white space.  A text with fewer words
    than ``gram`` has one hash of all of them; one without words, or null, none.
    """
    if window & (window - 1):
        raise ValueError("the window must be a power of two")
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))

    def select(hashes: Column) -> Column:
        # a key orders by 31 bits of the hash, then by position, largest first
        keys = F.transform(
            hashes,
            lambda h, i: F.shiftleft(F.shiftrightunsigned(h, 33), 32) + (F.lit(2**31 - 1) - i).cast("bigint"),
        )
        distance = 1
        while distance < window:
            keys, distance = _smaller_of(keys, distance), distance * 2
        full = F.greatest(F.size(hashes) - window + 1, F.least(F.size(hashes), F.lit(1)))
        kept = F.array_distinct(F.slice(keys, F.lit(1), full))
        places = F.transform(kept, lambda key: (F.lit(2**31 - 1) - key.bitwiseAND(F.lit(2**32 - 1))).cast("int"))
        return F.transform(places, lambda at: F.struct(at.alias("position"), F.get(hashes, at).alias("hash")))

    return _let(_gram_hashes(found, gram), select)


def likeness(one: Column, other: Column) -> Column:
    """Shared hashes of two fingerprints by all their hashes; 1 if both are empty."""
    a, b = F.array_distinct(one["hash"]), F.array_distinct(other["hash"])
    shared = F.size(F.array_intersect(one["hash"], other["hash"]))
    total = F.size(a) + F.size(b) - shared
    return F.when(total == 0, 1.0).otherwise(shared / total)


def printed(fingerprint: Column) -> Column:
    """A fingerprint as text: ``position:hash`` in hexadecimal, by position."""
    items = F.transform(fingerprint, lambda x: F.concat_ws(":", F.lower(F.hex(x["position"])), F.lower(F.hex(x["hash"]))))
    return F.array_join(items, " ")

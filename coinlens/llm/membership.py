"""Leaving out most rows that a join won't find, before they are shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits a key, and the most bits sent to each executor (64 MB): with more keys more
#: rows pass, none is lost.
BITS_PER_KEY, MAX_BITS = 16, 1 << 29
_ROW_BITS = 1 << 15  # bits in a bitmap of Spark's


def likely_among(rows: DataFrame, key: Column, keys: DataFrame, column: str) -> DataFrame:
    """Rows whose ``key``, an evenly spread long, is in ``column`` of ``keys``, and a
    few others: about one in BITS_PER_KEY.  Rows without a key are left out.

    ``keys`` is read twice, so it should be a stored table.
    """
    bits = _ROW_BITS
    while bits < min(MAX_BITS, BITS_PER_KEY * keys.count()):
        bits *= 2
    place = F.pmod(F.col(column), F.lit(bits)) + 1
    bitmaps = keys.filter(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("_bucket"))
    bitmaps = bitmaps.agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits"))
    own = F.pmod(key, F.lit(bits)) + 1
    at = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    there = byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) > 0
    found = rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(own) == F.col("_bucket"))
    return found.filter(there).drop("_bucket", "_bits")

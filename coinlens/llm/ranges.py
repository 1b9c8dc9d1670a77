"""Dealing rows to ranges of a key without computing them twice."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SMALLEST = -(2**63)


def key_or_smallest(column: str) -> Column:
    """A long key; null counts as the smallest one."""
    return F.coalesce(F.col(column).cast("long"), F.lit(SMALLEST))


def with_range(rows: DataFrame, column: str, ranges: int, name: str, keys: DataFrame | None = None) -> DataFrame:
    """Adds ``name``: which of about ``ranges`` ranges of ``column`` a row is in,
    from 0; all hold about as many rows.  Limits come from ``keys``, if given: the
    same rows where reading the column alone is cheap."""
    keys = (rows if keys is None else keys).select(key_or_smallest(column).cast("double").alias("key"))
    levels = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(keys.approxQuantile("key", levels, 0.1 / ranges))) if levels else []
    splits = [float("-inf"), *(cuts or [0.0]), float("inf")]
    keyed = rows.withColumn("_key_as_double", key_or_smallest(column).cast("double"))
    ranged = Bucketizer(splits=splits, inputCol="_key_as_double", outputCol=name).transform(keyed)
    return ranged.drop("_key_as_double").withColumn(name, F.col(name).cast("int"))

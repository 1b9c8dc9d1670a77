"""Skew-safe row numbering.

Numbering every row of a group (``row_number`` over ``partitionBy(user_id)``)
puts a whole group into one task; with one user holding a third of all rows
that task never ends.  :func:`group_positions` numbers rows in two levels
instead: it counts rows per (group, leading sort key), turns those counts
into running offsets on the small count table, and numbers rows only inside
each (group, leading key) slice.  The result equals a single ``row_number``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_positions(
    df: DataFrame,
    group_cols: list[str],
    lead_col: str,
    tie_cols: list[str],
    descending: bool = False,
    name: str = "position",
) -> DataFrame:
    """Add ``name``: 1-based position of each row in its group ordered by
    ``lead_col`` then ``tie_cols`` (all ascending, or all descending).

    ``lead_col`` should have many distinct values per group (a date does),
    which bounds the size of each numbering slice.  Rows whose ``lead_col`` is
    null come last, in either direction.
    """
    def order(col: str) -> Column:
        return F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()

    slices = df.groupBy(*group_cols, lead_col).agg(F.count(F.lit(1)).alias("_slice_rows"))
    before = Window.partitionBy(*group_cols).orderBy(order(lead_col)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = slices.select(
        *[F.col(c).alias(f"_g_{c}") for c in group_cols],
        F.col(lead_col).alias("_lead"),
        F.coalesce(F.sum("_slice_rows").over(before), F.lit(0)).alias("_offset"),
    )
    same_slice = [df[lead_col].eqNullSafe(offsets["_lead"])] + [
        df[c].eqNullSafe(offsets[f"_g_{c}"]) for c in group_cols
    ]
    within = Window.partitionBy(*group_cols, lead_col).orderBy(*[order(c) for c in tie_cols])
    return (
        df.join(offsets, same_slice)
        .drop("_lead", *[f"_g_{c}" for c in group_cols])
        .withColumn(name, F.row_number().over(within) + F.col("_offset"))
        .drop("_offset")
    )


#: A group with more rows than this, and than the MOST_SPLIT-th part of all rows, is
#: numbered day by day; so MOST_SPLIT groups at most are.
SPLIT_ROWS, MOST_SPLIT = 1_000_000, 1_000


def day_positions(
    df: DataFrame, group: str, day: str, tie: str, descending: bool = False, name: str = "position"
) -> DataFrame:
    """Like :func:`group_positions` for a ``day`` that is a date, with one shuffle of
    the rows: most groups are numbered whole, in one window, and only the few large
    ones are cut into days.  What the days before hold is known from a count of these
    groups alone, small enough (MOST_SPLIT groups of days) to be sent to all tasks.
    """
    def order(col: str) -> Column:
        return F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()

    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"))
    least = sizes.agg(F.greatest(F.lit(SPLIT_ROWS), F.sum("_rows") / MOST_SPLIT).alias("_least"))
    large = sizes.join(F.broadcast(least), F.col("_rows") > F.col("_least")).select(F.col(group).alias("_group"))
    days = df.join(F.broadcast(large), F.col(group).eqNullSafe(F.col("_group"))).groupBy("_group", F.col(day).alias("_day"))
    before = Window.partitionBy("_group").orderBy(order("_day")).rowsBetween(Window.unboundedPreceding, -1)
    starts = days.agg(F.count(F.lit(1)).alias("_rows")).select(
        "_group", "_day", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & F.col(day).eqNullSafe(F.col("_day"))
    rows = df.join(F.broadcast(starts), same, "left")
    within = Window.partitionBy(group, "_start").orderBy(order(day), order(tie))
    position = F.row_number().over(within) + F.coalesce("_start", F.lit(0))
    return rows.withColumn(name, position).drop("_group", "_day", "_start")


#: Rows are numbered in so many slices at once.
ID_SLICES = 1024


def with_new_ids(rows: DataFrame, keys: list[str], table: DataFrame) -> DataFrame:
    """Adds ``id``: numbers without gaps after the largest id of ``table``.

    Rows are dealt to slices by a hash of ``keys``, which should tell them apart,
    so that no date, upload or user puts them into one task; the same rows get
    the same ids again.
    """
    rows = rows.withColumn("_slice", F.pmod(F.xxhash64(*keys), F.lit(ID_SLICES)))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_slice").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_slice", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    largest = table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_largest"))
    number = F.row_number().over(Window.partitionBy("_slice").orderBy(*keys))
    numbered = rows.join(F.broadcast(starts), "_slice").crossJoin(F.broadcast(largest))
    return numbered.withColumn("id", F.col("_largest") + F.col("_start") + number).drop("_slice", "_start", "_largest")

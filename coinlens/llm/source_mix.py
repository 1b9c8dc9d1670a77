"""Mixing sources to target weights along a curriculum, in Spark SQL only.

Each source has a schedule: its weight at points of the training run, linear in
between.  The integral of a schedule is the source's share of all words; the
share is met by repeating documents, up to a limit, or by taking some of them.
The words that a source has delivered by any time follow from its schedule, and
the inverse gives each document its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens.llm.store import corpus_table, saved

#: Times a document may be taken.
MAX_REPEATS = 3
#: Documents of one source that are put in order together, about.
BLOCK_DOCS = 10_000
#: Weights at the start and the end of training, dealt to sources in turn: the
#: integrals are 5, 2 and 1, with general sources early and special ones late.
SCHEDULES = (((0.0, 6.0), (1.0, 4.0)), ((0.0, 2.0), (1.0, 2.0)), ((0.0, 0.0), (1.0, 2.0)))

SCHEDULE = "array<struct<time: double, weight: double>>"


def n_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _segments(schedule: Column) -> Column:
    """The pieces of a schedule: start, length, first weight, slope, and the
    integral before each."""
    pieces = F.transform(
        F.sequence(F.lit(0), F.size(schedule) - 2),
        lambda i: F.struct(
            F.get(schedule, i)["time"].alias("start"),
            (F.get(schedule, i + 1)["time"] - F.get(schedule, i)["time"]).alias("length"),
            F.get(schedule, i)["weight"].alias("first"),
            F.get(schedule, i + 1)["weight"].alias("last"),
        ),
    )
    area = lambda p: p["length"] * (p["first"] + p["last"]) / 2
    return F.transform(
        pieces,
        lambda p, i: F.struct(
            p["start"].alias("start"),
            p["length"].alias("length"),
            p["first"].alias("first"),
            ((p["last"] - p["first"]) / p["length"]).alias("slope"),
            area(p).alias("area"),
            F.aggregate(F.slice(pieces, F.lit(1), i), F.lit(0.0), lambda sum_, q: sum_ + area(q)).alias("before"),
        ),
    )


def _time_of(share: Column, segments: Column, weight: Column) -> Column:
    """When a source has delivered the given share of its words."""
    demand = share * weight
    segment = F.element_at(F.filter(segments, lambda s: (s["before"] <= demand) & (s["area"] > 0)), -1)
    rest = F.least(demand - segment["before"], segment["area"])
    root = F.sqrt(F.greatest(segment["first"] ** 2 + 2 * segment["slope"] * rest, F.lit(0.0)))
    inside = F.when(rest > 0, 2 * rest / (segment["first"] + root)).otherwise(0.0)
    return segment["start"] + F.least(inside, segment["length"])


def source_targets(sizes: DataFrame, schedules: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Adds ``segments``, ``weight`` and ``target`` to rows of ``source, source_size``.

    Targets share the total size by weight.  One that would be above
    ``max_repeats`` times its source's size stops there, and the others share
    the excess by weight, until none is above.  Sources without a schedule have
    weight 0 and target 0.
    """
    same = sizes["source"].eqNullSafe(schedules["source"])
    joined = sizes.join(schedules, same, "left").select(sizes["*"], _segments(F.col("schedule")).alias("segments"))
    area = F.aggregate("segments", F.lit(0.0), lambda total, s: total + s["area"])
    sources = saved(joined.withColumn("weight", F.coalesce(area, F.lit(0.0))), "mix-sources")
    limit = F.col("source_size") * max_repeats
    rate, capped = 0.0, -1
    while True:  # each turn finds more sources at their limit, or is the last
        above = F.col("weight") * rate > limit if capped >= 0 else F.lit(False)
        row = sources.agg(
            F.sum("source_size").alias("total"),
            F.coalesce(F.sum(F.when(above, limit)), F.lit(0)).alias("held"),
            F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0.0)).alias("free"),
            F.count_if(above).alias("capped"),
        ).first()
        if row["capped"] == capped or not row["free"]:
            break
        capped, rate = row["capped"], (row["total"] - row["held"]) / row["free"]
    target = F.least(F.col("weight") * rate, limit.cast("double"))
    return sources.withColumn("target", target)


def _extra_large(rows: DataFrame) -> DataFrame:
    """Per source, which large documents are taken once more in the last pass.

    A source has a hundred of them at most.  In the order of their hashes, each
    is taken that still fits the part of ``_rest`` that large documents get.
    """
    documents = F.sort_array(F.collect_list(F.struct("_hash", "size")))
    small = F.first("source_size") - F.sum("size")
    rest, whole = F.first("_rest"), F.first("source_size")
    part = F.greatest(rest - small, rest * F.sum("size") / whole)
    sources = rows.filter("_large").groupBy("source").agg(
        documents.alias("documents"), part.alias("part"), F.sum("size").alias("_large_size")
    )
    start = F.struct(F.lit(0).cast("long").alias("words"), F.array().cast("array<bigint>").alias("hashes"))
    chosen = F.aggregate(
        "documents",
        start,
        lambda got, d: F.when(
            got["words"] + d["size"] <= F.col("part"),
            F.struct(
                (got["words"] + d["size"]).alias("words"), F.array_append(got["hashes"], d["_hash"]).alias("hashes")
            ),
        ).otherwise(got),
    )
    return sources.select(F.col("source").alias("_source"), "_large_size", chosen.alias("_chosen"))


def mix(
    docs: DataFrame, schedules: DataFrame, max_repeats: int = MAX_REPEATS, key: tuple[str, ...] = ("doc_id", "size")
) -> DataFrame:
    """Adds ``source_size``, ``target``, ``positions`` and ``taken``; columns of these
    names are replaced, all others stay.

    ``docs`` has ``doc_id, source, size``; ``schedules`` has a row per source:
    ``source, schedule``, with times from 0 to 1 in rising order.

    ``positions`` has the place in training, from 0 to 1, of every time a
    document is taken, ``taken`` the words of them all.  Rows are sorted by
    their first position, documents that are not taken last.  Documents are
    taken whole: as often as their source fits its target, and some of them once
    more.  These are chosen by a hash, so reruns agree, and so that their words
    come to the rest of the target; documents of more than a hundredth of their
    source are chosen first, since small ones then fill what is left.
    A null source is a source; a null text has size 0 and takes no words.  The
    hash is that of the columns ``key``, which should tell documents apart.

    Small documents of a source are put in order in blocks, so that no task
    holds a whole source.
    """
    kept = [name for name in docs.columns if name not in ("source_size", "target", "positions", "taken")]
    own = [name for name in kept if name in ("doc_id", "source", "size", *key)]
    others = [F.col(f"`{name}`") for name in kept if name not in own]  # may have names used below
    docs = docs.select(*own, F.struct(F.lit(None).alias("_"), *others).alias("_others"))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    targets = source_targets(sizes, schedules, max_repeats).withColumnRenamed("source", "_source")
    passes = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int")
    targets = targets.withColumn("_passes", passes)
    targets = targets.withColumn("_rest", F.col("target") - F.col("_passes") * F.col("source_size"))
    same_source = F.col("source").eqNullSafe(F.col("_source"))
    rows = docs.join(targets, same_source).drop("_source").withColumn("_hash", F.xxhash64(*key))
    rows = rows.withColumn("_large", F.col("size") * 100 > F.col("source_size"))
    rows = rows.join(saved(_extra_large(rows), "mix-large"), same_source, "left").drop("_source")

    rows = rows.withColumn("_block", F.when(~F.col("_large"), F.pmod("_hash", F.ceil(F.col("_docs") / BLOCK_DOCS))))
    block_sizes = rows.filter("not _large").groupBy("source", "_block").agg(F.sum("size").alias("_block_size"))
    earlier = Window.partitionBy("source").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = block_sizes.select(
        F.col("source").alias("_source"),
        F.col("_block").alias("_same_block"),
        F.coalesce(F.sum("_block_size").over(earlier), F.lit(0)).alias("_before"),
    )
    small = rows.filter("not _large").join(before, same_source & (F.col("_block") == F.col("_same_block")))
    in_block = Window.partitionBy("source", "_block").orderBy("_hash", "doc_id")
    start = F.coalesce(F.sum("size").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    middle = F.col("_before") + start + F.col("size") / 2
    wanted = F.col("_rest") - F.coalesce(F.col("_chosen")["words"], F.lit(0))
    small_size = F.col("source_size") - F.coalesce("_large_size", F.lit(0))
    small = small.withColumn("_middle", middle).withColumn("_extra", F.col("_middle") < wanted)
    small = small.withColumn("_place", F.try_divide("_middle", small_size))
    small = small.withColumn("_last_place", F.try_divide("_middle", wanted)).drop("_source", "_same_block", "_before", "_middle")
    at_hash = F.pmod("_hash", F.lit(1 << 20)) / (1 << 20)
    large = rows.filter("_large").withColumn("_extra", F.array_contains(F.col("_chosen")["hashes"], F.col("_hash")))
    rows = small.unionByName(large.withColumn("_place", at_hash).withColumn("_last_place", at_hash))

    whole = F.transform(
        F.filter(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda turn: turn < F.col("_passes")),
        lambda turn: (turn + F.col("_place")) * F.col("source_size"),
    )
    last = F.col("_passes") * F.col("source_size") + F.col("_last_place") * F.col("_rest")
    words_before = F.concat(whole, F.when(F.col("_extra"), F.array(last)).otherwise(F.array().cast("array<double>")))
    times = F.transform(words_before, lambda words: _time_of(words / F.col("target"), F.col("segments"), F.col("weight")))
    none = F.array().cast("array<double>")
    rows = rows.withColumn("positions", F.when(F.col("size") > 0, times).otherwise(none))
    rows = rows.withColumn("taken", F.size("positions") * F.col("size"))
    kept = [name if name in own else F.col(f"_others.`{name}`") for name in kept]
    rows = rows.select(*kept, "source_size", "target", "positions", "taken")
    first = F.coalesce(F.get("positions", F.lit(0)), F.lit(2.0))
    return rows.withColumn("_first", first).repartitionByRange("_first", "doc_id").sortWithinPartitions("_first", "doc_id").drop("_first")


def rotating_schedules(docs: DataFrame, schedules: tuple = SCHEDULES) -> DataFrame:
    """Deals the schedules in turn to the sources, by code point, null last."""
    names = docs.select("source").distinct()
    # one short row per source, so that a single task may number them
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    dealt = F.array(*[
        F.array(*[F.struct(F.lit(time).alias("time"), F.lit(weight).alias("weight")) for time, weight in schedule])
        for schedule in schedules
    ])
    return names.select("source", F.get(dealt, number % len(schedules)).cast(SCHEDULE).alias("schedule"))


def run_mix_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each document is taken, and where in training."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "source", n_words(F.col("text")).alias("size"))
    docs = saved(docs, "document-sizes")
    return mix(docs, rotating_schedules(docs)).select("doc_id", "size", "source_size", "target", "taken", "positions")

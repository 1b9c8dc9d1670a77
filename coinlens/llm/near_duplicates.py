"""Near-duplicate documents by min-max hashing, confirmed on whole shingle sets.

1. A pass over the texts makes a sketch per document: under each permutation of
   the shingle hashes both the minimum and the maximum are kept, so half as many
   permutations give as many values.  Documents with equal sets become a class.
2. Sketch values form bands.  Classes that agree in a band are linked to the
   first and the last class there, never to each other, which gives families of
   texts that may be alike.
3. Families are compared on their full sets, and the links found there are
   joined into components.

A document is known by its ``doc_id`` and a hash of its text, so ids may repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.llm.components import components
from coinlens.llm.membership import likely_among
from coinlens.llm.store import corpus_table, saved
from coinlens.llm.words import hash_strings, mixed, split_words, text_slices

SHINGLE = 5
#: Least similarity of linked documents, in percent.
MIN_PERCENT = 75
#: Two texts at the least similarity agree in none of the bands once in 50,000 times.
BANDS, BAND_VALUES = 40, 5
#: Of 64 one-bit values, how many a text must share with one it is linked to as
#: a candidate; texts at the least similarity share 56.
MIN_BITS = 44
#: Characters of text that one comparison holds, about.
CELL_CHARS = 32 << 20

_RANDOM = np.random.default_rng(7)
_PERMUTATIONS = BANDS * BAND_VALUES // 2
_FACTORS = _RANDOM.integers(0, 1 << 32, _PERMUTATIONS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, _PERMUTATIONS, dtype=np.uint32)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def text_key(text: Column) -> Column:
    """Tells apart different texts that share a ``doc_id``."""
    return F.xxhash64(text)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of SHINGLE words, with repeats, and where each text's
    end.  A shorter text has one hash of all its words, one without words none."""
    words = split_words(texts)
    hashes = hash_strings(pc.ascii_lower(words.distinct))[words.codes]
    counts = np.diff(words.ends, prepend=0)
    n_grams = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    ends = np.cumsum(n_grams)
    first = np.repeat(words.ends - counts - (ends - n_grams), n_grams) + np.arange(int(n_grams.sum()))
    length = np.repeat(np.minimum(counts, SHINGLE), n_grams)
    total = mixed(length.astype(np.uint64))
    for place in range(SHINGLE):
        inside = place < length
        word = hashes[np.where(inside, first + place, 0)] if len(hashes) else hashes
        total = np.where(inside, mixed(total * _STEP + word), total)
    return total, ends


def distinct_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's shingle set as sorted hashes."""
    hashes, ends = shingles(texts)
    return [np.unique(x) for x in np.split(hashes, ends[:-1])]


def _sketches(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A row per text with shingles: minima, then maxima, under each permutation."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate([[0], ends[:-1]])
    out = np.empty((len(ends), 2 * _PERMUTATIONS), np.uint32)
    for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
        values = short * factor + shift
        out[:, i] = np.minimum.reduceat(values, starts)
        out[:, i + _PERMUTATIONS] = np.maximum.reduceat(values, starts)
    return out


def _bands(sketches: np.ndarray) -> np.ndarray:
    """A 64-bit key per text and band; keys of different bands differ."""
    # permutations of a band are all different ones, also across both halves
    grouped = sketches.reshape(len(sketches), BAND_VALUES, BANDS).astype(np.uint64)
    keys = np.broadcast_to(mixed(np.arange(1, BANDS + 1, dtype=np.uint64)), (len(sketches), BANDS))
    for place in range(BAND_VALUES):
        keys = mixed(keys * _STEP + grouped[:, place])
    return keys.view(np.int64)


def sketch_table(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, set_a, set_b, bits, bands``: two hashes of the
    whole set, 64 one-bit values and the band keys; all are 0 or empty without shingles."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=2 << 20):
            hashes, ends = shingles(batch["text"])
            sets = [np.unique(x) for x in np.split(hashes, ends[:-1])]
            some = np.diff(ends, prepend=0) > 0
            n, rows = len(sets), np.flatnonzero(some)
            sums = [[int(mixed(s).sum()), int(mixed(s ^ _STEP).sum())] for s in sets]
            marks = np.array(sums, np.uint64).view(np.int64)
            bits, keys = np.zeros(n, np.int64), np.zeros((n, BANDS), np.int64)
            if len(rows):
                values = _sketches(hashes, ends[rows])
                low = mixed(values[:, :64].astype(np.uint64)) & np.uint64(1)
                bits[rows] = np.packbits(low.astype(np.uint8), axis=1).view(np.int64)[:, 0]
                keys[rows] = _bands(values)
            offsets = np.concatenate([[0], np.cumsum(some * BANDS)]).astype(np.int32)
            columns = [
                batch["doc_id"],
                batch["text_key"],
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(marks[:, 0]),
                pa.array(marks[:, 1]),
                pa.array(bits),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[rows].ravel())),
            ]
            yield pa.record_batch(columns, names)

    schema = "doc_id long, text_key long, n_shingles long, set_a long, set_b long, bits long, bands array<long>"
    names = [field.split()[0] for field in schema.split(", ")]
    keyed = docs.select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("text_key"), "text")
    return keyed.mapInArrow(sketch, schema)


def _node(doc_id: str, key: str) -> Column:
    """What stands for a document in links and components."""
    return F.struct(F.col(doc_id).alias("doc_id"), F.col(key).alias("text_key"))


def _number() -> Column:
    """Stands for a document among candidates; should two share one, they are compared."""
    return F.xxhash64("doc_id", "text_key")


def candidate_links(classes: DataFrame) -> DataFrame:
    """``a, b``: every class (``number, bits, bands``) with the first and the last class
    of its bands, by number."""
    members = classes.select(F.explode("bands").alias("band"), "number", "bits")
    ends = members.groupBy("band").agg(
        F.min("number").alias("first"),
        F.min_by("bits", "number").alias("first_bits"),
        F.max("number").alias("last"),
        F.max_by("bits", "number").alias("last_bits"),
    )
    # shuffled at any size: most bands have one holder and end here
    shared = ends.filter("first < last").hint("merge")
    either = [F.struct(F.col(x).alias("end"), F.col(f"{x}_bits").alias("end_bits")) for x in ("first", "last")]
    found = members.join(shared, "band").select("number", "bits", F.inline(F.array(*either)))
    unlike = F.bit_count(F.col("bits").bitwiseXOR(F.col("end_bits")))
    near = found.filter((F.col("number") != F.col("end")) & (unlike <= 64 - MIN_BITS))
    return near.select(F.least("number", "end").alias("a"), F.greatest("number", "end").alias("b")).distinct()


def _linked_in_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the texts of each family in ``rows``: each text that has
    any, with the first text of its component here."""
    key = ["doc_id", "text_key"]
    rows = rows.drop_duplicates(key).sort_values(key, ignore_index=True)
    sets = distinct_sets(pa.array(rows["text"], pa.string()))
    sizes = np.array([len(s) for s in sets])
    family = mixed(rows["family"].to_numpy(np.int64).view(np.uint64))
    keys = np.concatenate(sets) ^ np.repeat(family, sizes)
    order = np.argsort(keys, kind="stable")
    holder = np.repeat(np.arange(len(sets)), sizes)[order]  # texts that hold each key, in a row
    ordered = keys[order]
    fresh = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    run = np.cumsum(np.bincount(fresh, minlength=len(keys))) - 1
    start = np.empty(len(keys), np.int64)
    start[order] = fresh[run]
    earlier = np.empty(len(keys), np.int64)  # texts before the own one that hold the key
    earlier[order] = np.arange(len(keys)) - fresh[run]
    root = np.arange(len(sets))
    at = 0
    for i, size in enumerate(sizes):
        counts, begin = earlier[at : at + size], start[at : at + size]
        at += size
        total = int(counts.sum())
        if not total:
            continue
        places = np.repeat(begin - (np.cumsum(counts) - counts), counts) + np.arange(total)
        shared = np.bincount(holder[places], minlength=i)
        alike = np.flatnonzero(100 * shared >= MIN_PERCENT * (size + sizes[:i] - shared))
        if len(alike):
            joined = np.unique(root[alike])
            root[:i][np.isin(root[:i], joined)] = joined[0]
            root[i] = joined[0]
    ids, keys = (rows[name].to_numpy() for name in key)
    links = pd.DataFrame({"a_id": ids, "a_key": keys, "b_id": ids[root], "b_key": keys[root]})
    return links[root != np.arange(len(sets))]


def confirmed_links(families: DataFrame, docs: DataFrame) -> DataFrame:
    """``a, b``: links between members of each family that hold on full sets.

    Small families share a task.  The texts of a large one are dealt to blocks,
    and each pair of blocks is compared by itself.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_key(F.col("text")).alias("text_key"), "text")
    members = families.select(F.col("node").alias("number"), F.col("component").alias("family"))
    texts = likely_among(texts.withColumn("number", _number()), F.col("number"), members, "number")
    texts = texts.join(members.hint("merge"), "number").drop("number")
    texts = saved(texts.withColumn("chars", F.length("text")), "family-texts")
    sizes = texts.groupBy("family").agg(F.sum("chars").alias("family_chars"))
    total = texts.agg(F.coalesce(F.sum("chars"), F.lit(0))).first()[0]
    shared_cells = 8 + total // (CELL_CHARS // 4)
    blocks = F.ceil(2 * F.col("family_chars") / CELL_CHARS)
    own = F.pmod(F.xxhash64("doc_id", "text_key"), F.col("blocks"))
    pairs = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.xxhash64("family", F.least(own, other), F.greatest(own, other)),
    )
    small = F.array(F.pmod(F.xxhash64("family"), F.lit(shared_cells)))
    cells = F.when(F.col("blocks") <= 2, small).otherwise(pairs)
    dealt = texts.join(sizes.withColumn("blocks", blocks), "family").select(
        "doc_id", "text_key", "text", "family", F.explode(cells).alias("cell")
    )
    links = dealt.groupBy("cell").applyInPandas(_linked_in_cell, "a_id long, a_key long, b_id long, b_key long")
    return links.select(_node("a_id", "a_key").alias("a"), _node("b_id", "b_key").alias("b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``; see
    keyed_near_duplicates."""
    return keyed_near_duplicates(docs).drop("text_key")


def keyed_near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked if their sets of SHINGLE-word shingles, of all their
    text, are alike by MIN_PERCENT at least; ``component_id`` is the smallest
    ``doc_id`` reachable over links, and only that document is kept.  A text
    without words, or null, is linked with nothing.  Rows with the same
    ``doc_id`` are documents of their own if their texts differ: of those in a
    component, the one with the smallest ``text_key`` may be kept.  If their texts
    are equal, they get the same answer.  A row with a null ``doc_id`` takes no
    part: it has no component and is kept.
    """
    sketches = saved(sketch_table(docs), "sketches")
    sketches = sketches.withColumn("node", _node("doc_id", "text_key"))
    known = sketches.filter("n_shingles > 0 and doc_id is not null")
    same_set = known.groupBy("set_a", "set_b").agg(F.min("node").alias("class_node"))
    same_set = saved(same_set, "classes")
    classes = known.join(same_set.select("class_node.*"), ["doc_id", "text_key"], "left_semi")
    families = components(candidate_links(classes.withColumn("number", _number())))
    found = components(confirmed_links(families, docs))
    found = same_set.join(found, F.col("class_node") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("component", "class_node").alias("component")
    )
    rows = sketches.select("node", "n_shingles", "set_a", "set_b").join(found, ["set_a", "set_b"], "left")
    linked = (F.col("n_shingles") > 0) & F.col("node.doc_id").isNotNull()
    return rows.select(
        "node.*",
        "n_shingles",
        F.when(linked, F.col("component.doc_id")).otherwise(F.col("node.doc_id")).alias("component_id"),
        F.when(linked, F.col("node") == F.col("component")).otherwise(True).alias("kept"),
    )


def run_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The component of near copies that each document belongs to."""
    return near_duplicates(corpus_table(spark, base_dir, "documents"))

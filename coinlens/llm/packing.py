"""Packing documents into token sequences of fixed capacity.

Pieces are dealt to groups and each group packs its own by best fit decreasing.
A lower bound from dual-feasible functions certifies a group that can't do with
fewer sequences.  Groups above their bound exchange pieces and pack again.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinlens.llm.store import corpus_table, saved
from coinlens.llm.token_files import END_ID
from coinlens.llm.tokens import tokenizer_json, word_tokenizer
from coinlens.llm.words import text_slices

CAPACITY = 4096
#: Pieces that one group packs.
GROUP_PIECES = 50_000
ROUNDS = 4

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def document_pieces(
    docs: DataFrame, tokenizer: str | None = None, end_id: int = END_ID, capacity: int = CAPACITY
) -> DataFrame:
    """One row per piece: a document's ids with ``end_id``, cut only if they are
    more than ``capacity``.  A null text counts as empty."""
    json_text = tokenizer_json(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_tokenizer(json_text, end_id)
        for batch in text_slices(batches):
            ids, ends = coder.encode(batch["text"])
            sizes = np.diff(ends, prepend=0)
            pieces = (sizes + capacity - 1) // capacity
            of = np.repeat(np.arange(len(sizes)), pieces)
            number = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = number * capacity
            length = np.minimum(capacity, sizes[of] - start)
            first = (ends - sizes)[of] + start
            crc = [zlib.crc32(ids[s:e]) for s, e in zip(first, first + length)]
            columns = [batch["doc_id"].take(pa.array(of)), pa.array(number, pa.int32()), start, length, crc]
            yield pa.record_batch([pa.array(c) for c in columns], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that ``lengths`` need.

    For each threshold k up to half the capacity, a dual-feasible function
    counts pieces above ``capacity - k`` as whole bins, pieces below k as
    nothing, and the others by their length.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    k = np.arange(capacity // 2 + 1)
    whole = number[capacity] - number[capacity - k]
    middle = total[capacity - k] - np.where(k > 0, total[k - 1], 0)
    return int((whole + -(-middle // capacity)).max())


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Best fit decreasing: the bin of each piece and its offset there."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = 0  # bit r is set if some bin has room for exactly r more
    made = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = open_rooms >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            target = room[free].pop()
            if not room[free]:
                open_rooms ^= 1 << free
        else:
            free, target, made = capacity, made, made + 1
        bins[i], offsets[i] = target, capacity - free
        left = free - length
        if left:
            room[left].append(target)
            open_rooms |= 1 << left
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to
    ``capacity``; columns of these names are replaced, every other one stays.

    Groups are dealt by a hash of the whole row, so equal documents spread out
    and reruns agree.  A group is done when its sequences equal their lower
    bound.  The others deal their pieces out anew, to half as many groups each
    time, until all are done, one group is left or ROUNDS have passed.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    added = [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    schema = T.StructType([*pieces.schema.fields, *added, T.StructField("_certain", T.BooleanType())])

    def pack_group(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="_group").sort_values(columns, ignore_index=True)
        lengths = rows["length"].to_numpy(np.int64)
        bins, offsets = best_fit(lengths, capacity)
        certain = int(bins.max()) + 1 == fewest_bins(lengths, capacity)
        return rows.assign(sequence_id=(key[0] << 32) + bins, offset=offsets, _certain=certain)

    done: list[DataFrame] = []
    rest, groups = pieces, max(1, -(-pieces.count() // group_pieces))
    used = 0
    for turn in range(ROUNDS):
        group = F.pmod(F.xxhash64(F.lit(turn), *columns), F.lit(groups)) + F.lit(used)
        packed = saved(
            rest.withColumn("_group", group).groupBy("_group").applyInPandas(pack_group, schema), "packed-pieces"
        )
        used += groups
        open_groups = packed.filter("not _certain").agg(F.count_distinct(F.shiftright("sequence_id", 32))).first()[0]
        if open_groups < 2 or turn == ROUNDS - 1:
            done.append(packed)
            break
        done.append(packed.filter("_certain"))
        rest, groups = packed.filter("not _certain").select(columns), max(1, open_groups // 2)
    result = done[0]
    for more in done[1:]:
        result = result.unionByName(more)
    return result.select(*columns, "sequence_id", "offset")


def run_pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most CAPACITY tokens."""
    return pack(saved(document_pieces(corpus_table(spark, base_dir, "documents")), "pieces"))

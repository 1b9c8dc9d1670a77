"""Removing lines that many documents repeat.

Counting needs a shuffle of line hashes, but no text.  Hashes of repeated lines
go to shards, and each shard becomes a minimal perfect hash over arrays of
fingerprints, counts and keepers.  Documents then look their lines up in these
arrays where they are, so texts are never shuffled or joined.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.llm.perfect_hash import PerfectHash
from coinlens.llm.store import corpus_table, saved
from coinlens.llm.words import hash_strings, text_slices

MIN_CHARS = 40
MIN_DOCS = 5
#: Hashes per shard, about, and bytes of shards sent to all executors at once.
SHARD_KEYS = 1_000_000
MAX_BYTES = 128 << 20


def _lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All lines of the texts and where each text's lines end; a null or empty
    text has one empty line."""
    lists = pc.split_pattern(pc.fill_null(texts.cast(pa.string()), ""), "\n")
    ends = lists.offsets.to_numpy()[1:] - lists.offsets.to_numpy()[0]
    return lists.flatten(), ends


def _long_keys(lines: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of lines whose key has ``min_chars`` code points, and key hashes.
    A key is the line without white space at its ends and with A-Z lower-cased."""
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
    at = np.flatnonzero(pc.greater_equal(pc.utf8_length(keys), min_chars).to_numpy(zero_copy_only=False))
    return at, hash_strings(keys.take(pa.array(at)))


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``hash, docs, keeper``: lines found in ``min_docs`` documents or more, and
    the largest ``doc_id`` that holds each."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            lines, ends = _lines(batch["text"])
            at, keys = _long_keys(lines, min_chars)
            found = pd.DataFrame({"hash": keys.view(np.int64), "row": np.searchsorted(ends, at, side="right")})
            found = found.drop_duplicates()
            rows = batch["doc_id"].take(pa.array(found["row"].to_numpy()))
            yield pa.record_batch([pa.array(found["hash"].to_numpy()), rows], ["hash", "doc_id"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashes, "hash long, doc_id long")
    counted = found.groupBy("hash").agg(F.count("doc_id").alias("docs"), F.max("doc_id").alias("keeper"))
    return counted.filter(F.col("docs") >= min_docs)


def line_shards(repeated: DataFrame, shards: int) -> DataFrame:
    """``shard, arrays``: the lookup arrays of each shard of the hashes."""

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        hashes = rows["hash"].to_numpy(np.int64).view(np.uint64)
        index = PerfectHash.build(hashes)
        order = np.argsort(index.find(hashes))
        arrays = (index, hashes[order], rows["docs"].to_numpy(np.uint32)[order], rows["keeper"].to_numpy()[order])
        return pd.DataFrame({"shard": [key[0]], "arrays": [pickle.dumps(arrays)]})

    return (
        repeated.withColumn("shard", F.pmod("hash", F.lit(shards)))
        .groupBy("shard")
        .applyInPandas(build, "shard long, arrays binary")
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with shorter texts, ``n_lines`` (before) and ``n_dropped``.

    Lines of at least ``min_chars`` code points found in at least ``min_docs``
    documents go from all of them except the one with the largest ``doc_id``.
    Other lines stay, joined by line feeds.  A null text becomes an empty one.
    Rows with the same ``doc_id`` count as documents of their own and keep or
    lose a line together; a null ``doc_id`` neither counts nor keeps a line.
    Columns named ``n_lines`` or ``n_dropped`` are replaced.

    At most MAX_BYTES of lookup arrays are sent to the executors at a time; if
    there are more, the documents are passed through them in several rounds.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_lines", "n_dropped")
    repeated = saved(repeated_lines(docs, min_chars, min_docs), "repeated-lines")
    count = repeated.count()
    n_shards = max(1, -(-count // SHARD_KEYS))
    shards = saved(line_shards(repeated, n_shards), "line-shards")
    per_round = max(1, MAX_BYTES * n_shards // max(1, 24 * count))
    schema = f"{docs.schema.simpleString()[7:-1]},n_lines:bigint,n_dropped:bigint"
    for first in range(0, n_shards, per_round):
        chosen = shards.filter(F.col("shard").between(first, first + per_round - 1)).collect()
        sent = spark.sparkContext.broadcast({row["shard"]: bytes(row["arrays"]) for row in chosen})
        if first:
            docs = saved(docs, "documents-between-rounds")

        def probe(batches: Iterator[pa.RecordBatch], sent=sent, again=first > 0) -> Iterator[pa.RecordBatch]:
            tables = {shard: pickle.loads(arrays) for shard, arrays in sent.value.items()}
            for batch in text_slices(batches):
                lines, ends = _lines(batch["text"])
                at, keys = _long_keys(lines, min_chars)
                ids = pc.fill_null(batch["doc_id"].cast(pa.int64()), np.iinfo(np.int64).min).to_numpy()
                owner = ids[np.searchsorted(ends, at, side="right")]
                shard = keys.view(np.int64) % n_shards
                drop = np.zeros(len(lines), bool)
                for number, (index, prints, _, keepers) in tables.items():
                    own = np.flatnonzero(shard == number)
                    place = index.find(keys[own])
                    own, place = own[place >= 0], place[place >= 0]
                    drop[at[own]] = (prints[place] == keys[own]) & (keepers[place] != owner[own])
                dropped = np.diff(np.concatenate([[0], np.cumsum(drop)])[ends], prepend=0)
                kept_ends = ends - np.cumsum(dropped)
                offsets = pa.array(np.concatenate([[0], kept_ends]), pa.int32())
                kept = pa.ListArray.from_arrays(offsets, lines.filter(pa.array(~drop)))
                texts = pc.binary_join(kept, "\n").cast(batch["text"].type)
                n_lines = np.diff(ends, prepend=0)
                if again:  # counts of the rounds before
                    n_lines, dropped = batch["n_lines"].to_numpy(), dropped + batch["n_dropped"].to_numpy()
                columns = dict(zip(batch.schema.names, batch.columns))
                columns |= {"text": texts, "n_lines": pa.array(n_lines), "n_dropped": pa.array(dropped)}
                yield pa.record_batch(list(columns.values()), list(columns))

        docs = docs.mapInArrow(probe, schema)
    return docs


def run_drop_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What line deduplication leaves of every document, as a digest."""
    docs = drop_repeated_lines(corpus_table(spark, base_dir, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

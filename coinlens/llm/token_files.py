"""Token ids of a corpus as compressed files, in ascending order of documents.

A corpus folder holds two Parquet tables.  ``codebook`` has the code length of
each token id; canonical Huffman codes follow from it.  ``tokens`` has a row per
document: the number of ids before it in its file, its number of ids, its coded
ids, and the bit at which every block of BLOCK ids starts.  A reader can
therefore decode any block by itself, and all blocks of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from coinlens.llm.huffman import Coder, code_lengths
from coinlens.llm.ranges import with_range
from coinlens.llm.store import corpus_table, new_path, saved
from coinlens.llm.tokens import tokenizer_json, word_tokenizer
from coinlens.llm.words import text_slices

BLOCK = 256
END_ID = 1


def _binary(parts: list[bytes]) -> pa.Array:
    return pa.array(parts, pa.binary())


def token_table(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id, ids``: each text's ids (little-endian, 32 bits) with ``end_id``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = word_tokenizer(tokenizer, end_id)
        for batch in text_slices(batches):
            ids, ends = coder.encode(batch["text"])
            parts = [x.tobytes() for x in np.split(ids, ends[:-1])]
            yield pa.record_batch([batch["doc_id"], _binary(parts)], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def _joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    parts = column.to_pylist()
    return np.frombuffer(b"".join(parts), "<u4"), np.cumsum([len(x) // 4 for x in parts])


def token_counts(ids: DataFrame) -> np.ndarray:
    """How often each id occurs; its length is bounded by the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(_joined(batch["ids"])[0])
            longer, shorter = (found, total) if len(found) > len(total) else (total, found)
            longer[: len(shorter)] += shorter
            total = longer
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"]
    return counts


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encodes every text and writes the corpus to the new folder ``path``.

    A null text counts as empty and has only the end id.  Rows that repeat a
    ``doc_id`` are all kept, next to each other; other columns are left out.
    Texts of any length work, since ids are written a document at a time.
    """
    spark = docs.sparkSession
    ids = saved(token_table(docs, tokenizer_json(tokenizer), end_id), "token-ids", "zstd")
    lengths = code_lengths(token_counts(ids))

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(lengths)
        for batch in text_slices(batches, "ids"):
            tokens, ends = _joined(batch["ids"])
            data, byte_ends, bits = coder.encode(tokens, ends)
            n_tokens = np.diff(ends, prepend=0)
            starts, byte_starts = ends - n_tokens, byte_ends - np.diff(byte_ends, prepend=0)
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    pa.array(n_tokens),
                    pa.array([bits[s:e:BLOCK] for s, e in zip(starts, ends)], pa.list_(pa.int64())),
                    _binary([data[s:e] for s, e in zip(byte_starts, byte_ends)]),
                ],
                ["doc_id", "n_tokens", "block_bits", "data"],
            )

    coded = ids.mapInArrow(compress, "doc_id long, n_tokens long, block_bits array<long>, data binary")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            ends = np.cumsum(batch["n_tokens"].to_numpy())
            starts = before + ends - batch["n_tokens"].to_numpy()
            yield batch.append_column("start_in_file", pa.array(starts, pa.int64()))
            before += int(ends[-1]) if len(ends) else 0

    files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2)
    (
        with_range(coded, "doc_id", files, "file_no", keys=ids)
        .repartitionById(files, "file_no")
        .sortWithinPartitions("doc_id")
        .drop("file_no")
        .mapInArrow(place, "doc_id long, n_tokens long, block_bits array<long>, data binary, start_in_file long")
        .withColumn("file_no", F.spark_partition_id())
        .write.option("compression", "none")
        .parquet(f"{path}/tokens")
    )
    codebook = pd.DataFrame({"id": np.arange(len(lengths)), "bits": lengths.astype(np.int32)})
    spark.createDataFrame(codebook, "id long, bits int").coalesce(1).write.parquet(f"{path}/codebook")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids``: every document's ids (little-endian, 32 bits) and
    how many ids all documents before it have."""
    codebook = spark.read.parquet(f"{path}/codebook").orderBy("id").toPandas()
    lengths = codebook["bits"].to_numpy(np.uint8)
    rows = spark.read.parquet(f"{path}/tokens")
    # one row per file, so that a single task may hold them all
    before = Window.orderBy("file_no").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        rows.groupBy("file_no")
        .agg(F.max(F.col("start_in_file") + F.col("n_tokens")).alias("n"))
        .select("file_no", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before_file"))
    )
    rows = rows.join(F.broadcast(files), "file_no").select(
        "doc_id", (F.col("before_file") + F.col("start_in_file")).alias("start"), "n_tokens", "block_bits", "data"
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(lengths)
        for batch in text_slices(batches, "data"):
            data = batch["data"].to_pylist()
            n_tokens = batch["n_tokens"].to_numpy()
            blocks = (n_tokens + BLOCK - 1) // BLOCK
            byte_starts = np.cumsum([0, *map(len, data[:-1])])
            starts = batch["block_bits"].flatten().to_numpy() + np.repeat(byte_starts * 8, blocks)
            counts = np.full(len(starts), BLOCK)
            counts[np.cumsum(blocks) - 1] = n_tokens - (blocks - 1) * BLOCK
            ids = coder.decode(b"".join(data), starts, counts)
            parts = [x.tobytes() for x in np.split(ids, np.cumsum(n_tokens)[:-1])]
            yield pa.record_batch([batch["doc_id"], batch["start"], _binary(parts)], ["doc_id", "start", "ids"])

    return rows.mapInArrow(decode, "doc_id long, start long, ids binary")


def run_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all documents as token files, reads them back and gives each
    document's place, number of ids and checksum."""
    path = new_path(spark, "token-files")
    write_token_files(corpus_table(spark, base_dir, "documents"), path)

    return read_token_files(spark, path).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )

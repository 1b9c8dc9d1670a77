"""Approximate nearest neighbours by cross-polytope hashing.

Unit vectors are turned by pseudo-random rotations (sign flips and Hadamard
transforms, three times) and get the code of the nearest signed axis.  Each table
has a rotation of its own.  A query looks at the codes of its nearest axes in
every table, and all vectors found there are compared with it exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens.llm.store import corpus_table, saved

TABLES = 16
PROBES = 6
#: Vectors that are compared with the same queries at once.
BLOCK_VECTORS = 20_000


def _hadamard(rows: np.ndarray) -> np.ndarray:
    half = 1
    while half < rows.shape[1]:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        rows = rows.reshape(len(rows), -1)
        half *= 2
    return rows


def axis_codes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """Codes of the ``probes`` nearest signed axes, nearest first: the axis's
    number times two, plus one for its negative end."""
    width = 1 << max(1, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), width))
    turned[:, : vectors.shape[1]] = vectors
    signs = np.random.default_rng((table, width)).choice([-1.0, 1.0], (3, width))
    for flips in signs:
        turned = _hadamard(turned * flips)
    ends = np.stack([turned, -turned], axis=2).reshape(len(turned), -1)
    probes = min(probes, 2 * width)
    best = np.argpartition(-ends, probes - 1, axis=1)[:, :probes]
    return np.take_along_axis(best, np.argsort(-np.take_along_axis(ends, best, 1), axis=1, kind="stable"), 1)


def _matrix(column: pd.Series | list[bytes]) -> np.ndarray:
    parts = list(column)
    return np.frombuffer(b"".join(parts), "<f8").reshape(len(parts), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, packed``: vectors that have a direction, as 64-bit numbers.
    Left out are null or zero vectors and those with null or non-finite components."""
    values = F.col("embedding").cast("array<double>")
    fine = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = vectors.select(F.col("vec_id").cast("long"), values.alias("embedding"))
    rows = rows.filter(F.coalesce(fine & F.exists("embedding", lambda x: x != 0), F.lit(False)))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["embedding"]
            ends = column.offsets.to_numpy() - column.offsets[0].as_py()
            values = column.flatten().to_numpy(zero_copy_only=False) + 0.0  # no negative zeros
            packed = [x.tobytes() for x in np.split(values, ends[1:-1])] if len(column) else []
            yield pa.record_batch([batch["vec_id"], pa.array(packed, pa.binary())], ["vec_id", "packed"])

    return rows.mapInArrow(pack, "vec_id long, packed binary")


def _coded(rows: DataFrame, tables: int, probes: int) -> DataFrame:
    """A row per vector, table and code; vectors of different lengths never meet."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch["packed"].to_pylist()
            sizes = np.array([len(x) for x in packed], np.int64)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                matrix = _matrix([packed[i] for i in at])
                matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
                for table in range(tables):
                    codes = axis_codes(matrix, table, probes)
                    keys = (size * 4096 + table) * 2**24 + codes
                    chosen = batch.take(pa.array(np.repeat(at, codes.shape[1])))
                    yield chosen.append_column("code", pa.array(keys.ravel(), pa.int64()))

    return rows.mapInArrow(code, f"{rows.schema.simpleString()[7:-1]},code:bigint")


def _cosines(query: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Summed in the same order whatever else is compared, so equal pairs tie."""
    return (others * query).sum(axis=1) / (np.sqrt((query * query).sum()) * np.sqrt((others * others).sum(axis=1)))


def _search(classes: DataFrame, queries: DataFrame, keep: int, tables: int, probes: int) -> DataFrame:
    """``query, found, score``: the best ``keep`` classes per query in each bucket."""
    index = _coded(classes.select("class_id", "packed"), tables, 1)
    counts = index.groupBy("code").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).alias("blocks"))
    # A row per code, however many vectors there are.  Without the hint Spark may take the
    # vectors for the smaller side: it doesn't know that each comes once per table and probe.
    counts = F.broadcast(counts)
    block = F.pmod(F.xxhash64("class_id"), F.lit(1 << 20))
    index = index.join(counts, "code").select(
        "code", F.pmod(block, "blocks").alias("block"), "class_id", "packed", F.lit(False).alias("asks")
    )
    asked = _coded(queries, tables, probes).join(counts, "code").select(
        "code",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"),
        "class_id",
        "packed",
        F.lit(True).alias("asks"),
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy(bool)
        ids, matrix = rows["class_id"].to_numpy(np.int64), _matrix(rows["packed"])
        order = np.flatnonzero(~asks)[np.argsort(ids[~asks], kind="stable")]
        others, names = matrix[order], ids[order]
        scaled = others / np.linalg.norm(others / np.abs(others).max(axis=1, keepdims=True), axis=1, keepdims=True)
        scaled = scaled / np.abs(others).max(axis=1, keepdims=True)
        found = []
        for i in np.flatnonzero(asks) if len(order) else ():
            rough = scaled @ matrix[i]
            some = np.arange(len(order))
            if len(order) > 4 * keep:
                some = np.sort(np.argpartition(-rough, 4 * keep)[: 4 * keep])
            score = _cosines(matrix[i], others[some])
            best = np.argsort(-score, kind="stable")[:keep]
            found.append(pd.DataFrame({"query": ids[i], "found": names[some][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query": [], "found": [], "score": []})

    both = index.unionByName(asked)
    return both.groupBy("code", "block").applyInPandas(compare, "query long, found long, score double").distinct()


def nearest(vectors: DataFrame, is_query, k: int = 5, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """``query_id, rank, vec_id, score``: up to ``k`` nearest by cosine for each row
    of ``vec_id, embedding`` that the condition ``is_query`` selects.

    Vectors without a direction take no part.  Equal vectors are searched once,
    so that many copies of one don't fill a bucket.  Ties go to the smaller
    ``vec_id``.  Vectors only meet others of their length.  A query that finds
    fewer than ``k`` in its buckets is compared with all vectors.
    """
    rows = saved(usable_vectors(vectors), "vectors")
    by_id = Window.partitionBy("packed").orderBy("vec_id")
    first = rows.withColumn("n", F.row_number().over(by_id)).filter(F.col("n") <= k + 1)
    classes = first.groupBy("packed").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    classes = saved(classes.withColumn("class_id", F.get("ids", F.lit(0))), "vector-classes")
    asking = rows.filter(is_query).join(classes.select("packed", "class_id"), "packed")
    asking = saved(asking.select(F.col("vec_id").alias("query_id"), "class_id", "packed"), "vector-queries")
    members = classes.select(F.col("class_id").alias("found"), F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")

    def ranked(asking: DataFrame, tables: int, probes: int) -> DataFrame:
        hits = _search(classes, asking.select("class_id", "packed").distinct(), k + 1, tables, probes)
        hits = hits.join(asking, hits["query"] == asking["class_id"]).join(members, "found")
        hits = hits.filter("vec_id <> query_id").withColumn("rank", F.row_number().over(order))
        return hits.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    found = saved(ranked(asking, tables, probes), "nearest")
    enough = found.filter(F.col("rank") == k).select("query_id")
    short = saved(asking.join(enough, "query_id", "left_anti"), "short-queries")
    if short.isEmpty():
        return found
    everything = ranked(short, 1, 1 << 23)
    return found.join(enough, "query_id", "left_semi").unionByName(everything)


def run_nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(corpus_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)

"""A corpus pipeline: from raw documents to packed training sequences.

Each stage works on what the stage before kept, written as Parquet in between.
All stages but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.llm import line_dedup, near_duplicates, packing, quality, source_mix
from coinlens.llm.store import corpus_table, saved


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model doesn't reject; all if no label is there to
    learn from."""
    model = quality.train_quality_model(docs, corpus_table(spark, sf_dir, "labels"))
    good = F.coalesce(F.col("score") >= quality.THRESHOLD, F.lit(True))
    return quality.score_quality(docs, model).filter(good).select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many of them repeat."""
    changed = F.col("n_dropped") > 0
    shorter = line_dedup.drop_repeated_lines(docs)
    return shorter.withColumn("n_chars", F.when(changed, F.char_length("text")).otherwise(F.col("n_chars"))).select(
        docs.columns
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    copies = near_duplicates.keyed_near_duplicates(docs).filter("not kept")
    copies = copies.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    same = (F.col("doc_id") == F.col("_id")) & (near_duplicates.text_key(F.col("text")) == F.col("_key"))
    return docs.join(copies, same, "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them, sorted by their place in training.
    Rows equal in ``doc_id``, source and text are taken alike."""
    key = F.xxhash64("doc_id", "source", "text")
    sizes = docs.select("doc_id", "source", source_mix.n_words(F.col("text")).alias("size"), key.alias("_key"))
    sizes = saved(sizes, "document-sizes")
    mixed = source_mix.mix(sizes, source_mix.rotating_schedules(sizes), key=("doc_id", "_key"))
    places = mixed.dropDuplicates(["doc_id", "_key"])
    places = places.select(F.col("doc_id").alias("_id"), "_key", F.explode("positions").alias("_position"))
    taken = docs.join(places, F.col("doc_id").eqNullSafe(F.col("_id")) & (key == F.col("_key")))
    return taken.repartitionByRange("_position").sortWithinPartitions("_position", "doc_id").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in the training sequences."""
    return packing.pack(saved(packing.document_pieces(docs), "pieces"))


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicate removal", drop_near_copies),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents in ``sf_dir``."""
    docs = corpus_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = saved(stage(spark, docs, sf_dir), f"corpus-stage-{number}")
    return docs

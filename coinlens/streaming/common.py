"""Stream sources and sink helpers shared by the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.sources.tables import SCHEMAS, table_path


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a folder as it is, or a single
    file as a one-file glob (the source needs a folder or a pattern)."""
    if os.path.isdir(path) or any(ch in path for ch in "*?["):
        return path
    folder, name = os.path.split(path)
    return os.path.join(folder, f"{name[:-1]}[{name[-1]}]")


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_trigger: int | None = None
) -> DataFrame:
    """File stream of Parquet files with the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(stream_path(path))


def table_stream(spark: SparkSession, base_dir: str, table: str, files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, table_path(base_dir, table), table, files_per_trigger)


def latest_by_batch(df: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """For upsert-style outputs written per micro-batch: the last value of each key."""
    last = F.max_by(F.struct(*value_cols), F.col("batch_id"))
    return df.groupBy(*keys).agg(last.alias("_v")).select(*keys, "_v.*")

"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from coinlens.session import scratch_path


def new_path(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other run uses."""
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def saved(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once as Parquet and read back: later steps survive lost
    executors without computing it again."""
    path = new_path(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A corpus table (``documents``, ``conversations``, ...) of ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")

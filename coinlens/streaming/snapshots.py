"""What a stream has found so far, as one small table per micro-batch.

A batch reads the table that the batch before it left, merges its own rows and
writes the next one, so its work doesn't depend on the stream's history.  A batch
that is run again after a restart finds the same table and writes the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Snapshots:
    """Tables ``batch_id=0``, ``batch_id=1``, ... under ``path``; a folder of its own for
    each stream."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark, self.path, self.schema = spark, path, schema

    def before(self, batch_id: int) -> DataFrame:
        """The table that the batch before this one left; empty for the first."""
        if batch_id == 0:
            return self.spark.createDataFrame([], self.schema)
        return self.at(batch_id - 1)

    def at(self, batch_id: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/batch_id={batch_id}")

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        rows.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")
        return self.at(batch_id)

"""Where change jobs write: new table versions, appended rows and quarantines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from coinlens.session import scratch_path


class ChangeRun:
    """One run of a change job, with a new folder under the shared checkpoint
    folder.  Stored tables are never overwritten: a reader moves to the new
    version, or adds the appended rows, once the run is complete."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.path = scratch_path(spark, f"{job}-{uuid.uuid4().hex}")

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Writes ``rows`` once as the table ``name`` of this run and reads them back."""
        path = f"{self.path}/{name}"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

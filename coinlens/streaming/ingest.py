"""Streaming statement ingest: the batch ingest applied to each micro-batch.

The transform is stateless, so the file sink with a checkpoint gives each
accepted line exactly once in the output however the input is split into
micro-batches and however often the query restarts.  Rejected lines go to a
second sink.  The category model is loaded once when the query is built.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from coinlens.operators.classifier import load_model
from coinlens.operators.ingest import INGEST_STATEMENTS_SQL, ingest_statements
from coinlens.session import scratch_path
from coinlens.streaming.common import read_stream

ACCEPTED_COLUMNS = ["upload_id", "line_no", "user_id", "amount", "description", "category", "date", "is_auto_tagged"]


def start_stream_ingest(
    spark: SparkSession,
    source: str,
    out_dir: str,
    checkpoint_dir: str,
    model_path: str | None = None,
    files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the two sinks (accepted lines, quarantine); returns both queries."""
    lines = read_stream(spark, source, "statement_rows", files_per_trigger)
    accepted, quarantine = ingest_statements(lines, load_model(model_path))

    def sink(df: DataFrame, name: str):
        writer = (
            df.writeStream.format("parquet")
            .option("path", os.path.join(out_dir, name))
            .option("checkpointLocation", os.path.join(checkpoint_dir, name))
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    return sink(accepted.select(*ACCEPTED_COLUMNS), "accepted"), sink(quarantine, "quarantine")


def stream_ingest(spark: SparkSession, source: str, work_dir: str, model_path: str | None = None,
                  files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available and return the accepted sink."""
    queries = start_stream_ingest(
        spark, source, os.path.join(work_dir, "out"), os.path.join(work_dir, "checkpoints"),
        model_path, files_per_trigger,
    )
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(os.path.join(work_dir, "out", "accepted"))


def run_stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    import uuid

    from coinlens.sources.tables import table_path

    work = scratch_path(spark, f"stream-ingest-{uuid.uuid4().hex}")
    return stream_ingest(spark, table_path(base_dir, "statement_rows"), work)


# The stream's final sink equals the batch ingest of the whole table.
STREAM_INGEST_SQL = INGEST_STATEMENTS_SQL

"""Raw bank-statement uploads: CSV files read by header name.

A statement file has the columns ``Date``, ``Description``, ``Amount`` and
optionally ``Type``, in any order and among any others.  Records are counted
from 1 per file; empty lines don't count.  A file without these names keeps its
records, with null fields, so that they are rejected and reported, not lost.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FIELDS = {"Date": "txn_date", "Description": "description", "Amount": "amount", "Type": "txn_type"}
RECORDS = (
    "upload_id long, line_no int, user_id long, file_name string, uploaded_at timestamp,"
    " txn_date string, description string, amount string, txn_type string"
)
LONGEST_FIELD = 2**31 - 1


def csv_records(content: str) -> Iterator[list[str | None]]:
    """The four fields of each record after the header; an absent or empty field
    of a short record is null."""
    csv.field_size_limit(LONGEST_FIELD)
    rows = (row for row in csv.reader(io.StringIO(content, newline="")) if row)
    header = next(rows, [])
    places = [header.index(name) if name in header else len(header) for name in FIELDS]
    for row in rows:
        yield [(row[at] or None) if at < min(len(row), len(header)) else None for at in places]


def statement_lines(files: DataFrame) -> DataFrame:
    """Records of whole files, given as ``upload_id, user_id, file_name,
    uploaded_at, content``, a row each."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch.itertuples(index=False):
                rows = pd.DataFrame(csv_records(file.content or ""), columns=list(FIELDS.values()), dtype=object)
                rows["line_no"] = range(1, len(rows) + 1)
                yield rows.assign(
                    upload_id=file.upload_id, user_id=file.user_id, file_name=file.file_name, uploaded_at=file.uploaded_at
                )

    return files.select("upload_id", "user_id", "file_name", "uploaded_at", "content").mapInPandas(read, RECORDS)


def read_statement_csv(spark: SparkSession, paths: list[str] | str, uploads: DataFrame) -> DataFrame:
    """Lines of uploaded CSV statements as ``statement_rows``.

    ``uploads`` maps each file (``file_path``, as Spark reports it, e.g.
    ``file:/...``) to ``upload_id``, ``user_id``, ``file_name`` and
    ``uploaded_at``.  Lines of a file that it lacks have nulls there, and the
    file's path as name."""
    files = spark.read.text(paths, wholetext=True).select(
        F.col("value").alias("content"), F.col("_metadata.file_path").alias("file_path")
    )
    files = files.join(uploads, "file_path", "left")
    return statement_lines(files.withColumn("file_name", F.coalesce("file_name", "file_path")))

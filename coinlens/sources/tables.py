"""Typed scans of the ledger tables.

Every table is read with an explicit schema, so a scan never infers types and
Catalyst can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coinlens.sources.changes import ChangeRun

MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(
        ("id", T.LongType()), ("name", T.StringType()), ("email", T.StringType()),
        ("created_at", T.TimestampType()),
    ),
    "ledger": _schema(
        ("id", T.LongType()), ("user_id", T.LongType()), ("amount", MONEY),
        ("description", T.StringType()), ("category", T.StringType()), ("date", T.DateType()),
        ("is_auto_tagged", T.BooleanType()), ("created_at", T.TimestampType()),
    ),
    "statement_rows": _schema(
        ("upload_id", T.LongType()), ("line_no", T.IntegerType()), ("user_id", T.LongType()),
        ("file_name", T.StringType()), ("uploaded_at", T.TimestampType()),
        ("txn_date", T.StringType()), ("description", T.StringType()),
        ("amount", T.StringType()), ("txn_type", T.StringType()),
    ),
    "statement_files": _schema(
        ("upload_id", T.LongType()), ("user_id", T.LongType()), ("file_name", T.StringType()),
        ("uploaded_at", T.TimestampType()), ("content", T.StringType()),
    ),
    "recurring_expenses": _schema(
        ("id", T.LongType()), ("user_id", T.LongType()), ("title", T.StringType()),
        ("amount", MONEY), ("category", T.StringType()), ("billing_day", T.IntegerType()),
        ("active", T.BooleanType()), ("created_at", T.TimestampType()),
    ),
    "budgets": _schema(
        ("id", T.LongType()), ("user_id", T.LongType()), ("category", T.StringType()),
        ("limit_amount", MONEY), ("month", T.StringType()),
        ("created_at", T.TimestampType()), ("updated_at", T.TimestampType()),
    ),
    "budget_requests": _schema(
        ("request_id", T.LongType()), ("user_id", T.LongType()), ("category", T.StringType()),
        ("limit_amount", T.StringType()), ("month", T.StringType()),
        ("submitted_at", T.TimestampType()),
    ),
    "alerts": _schema(
        ("id", T.LongType()), ("user_id", T.LongType()), ("alert_type", T.StringType()),
        ("category", T.StringType()), ("title", T.StringType()), ("message", T.StringType()),
        ("percentage", T.DoubleType()), ("data", T.StringType()), ("is_read", T.BooleanType()),
        ("created_at", T.TimestampType()),
    ),
    "alert_actions": _schema(
        ("action_id", T.LongType()), ("alert_id", T.LongType()), ("user_id", T.LongType()),
        ("action", T.StringType()), ("acted_at", T.TimestampType()),
    ),
    "model_metrics": _schema(
        ("id", T.LongType()), ("metric_type", T.StringType()), ("value", T.DoubleType()),
        ("metadata", T.StringType()), ("created_at", T.TimestampType()),
    ),
    "model_corrections": _schema(
        ("id", T.LongType()), ("user_id", T.LongType()), ("transaction_id", T.LongType()),
        ("original_category", T.StringType()), ("corrected_category", T.StringType()),
        ("created_at", T.TimestampType()),
    ),
    "signup_requests": _schema(
        ("request_id", T.LongType()), ("name", T.StringType()), ("email", T.StringType()),
        ("requested_at", T.TimestampType()),
    ),
}

# Columns the stored tables declare NOT NULL.
REQUIRED: dict[str, list[str]] = {
    "users": ["id", "name", "email"],
    "ledger": ["id", "user_id", "amount", "date"],
    "recurring_expenses": ["id", "user_id", "title", "amount", "billing_day"],
    "budgets": ["id", "user_id", "category", "limit_amount", "month"],
    "alerts": ["id", "user_id", "alert_type", "title", "message"],
    "model_metrics": ["id", "metric_type", "value"],
    "model_corrections": ["id", "user_id", "transaction_id"],
}

# Column defaults the stored tables declare, applied to kept rows.
DEFAULTS: dict[str, dict[str, object]] = {
    "ledger": {"is_auto_tagged": False},
    "recurring_expenses": {"active": True},
    "alerts": {"is_read": False},
}

STORED_TABLES = list(REQUIRED)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, base).ledger`` is the typed ledger scan."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


def _kept_condition(name: str):
    cond = F.lit(True)
    for column in REQUIRED[name]:
        cond = cond & F.col(column).isNotNull()
    return cond


def typed_table(df: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Split a scan into kept rows (defaults filled) and rejected rows."""
    kept_flag = _kept_condition(name)
    kept = df.filter(kept_flag)
    for column, value in DEFAULTS.get(name, {}).items():
        kept = kept.withColumn(column, F.coalesce(F.col(column), F.lit(value)))
    rejected = df.filter(~kept_flag).withColumn(
        "reason",
        F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(f"{c}_missing")) for c in REQUIRED[name]]),
    )
    return kept, rejected


def load_tables(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Typed load of the seven stored tables with per-table row counts.

    Returns one row per table: ``rows_in``, ``rows_kept`` and ``rows_rejected``.
    The kept rows are written as typed tables under ``out_dir``, a new folder, and the
    rejected rows to ``<out_dir>/quarantine/<table>``.  Rows are counted while the kept
    ones are written; only a table with rejected rows is read again, for these.
    """
    counts = []
    for name in STORED_TABLES:
        seen = Observation()
        df = read_table(spark, base_dir, name)
        counted = df.observe(
            seen, F.count(F.lit(1)).alias("rows_in"), F.count_if(_kept_condition(name)).alias("rows_kept")
        )
        typed_table(counted, name)[0].write.parquet(os.path.join(out_dir, name))
        rows_in, rows_kept = seen.get["rows_in"], seen.get["rows_kept"]
        counts.append((name, rows_in, rows_kept, rows_in - rows_kept))
        source = df if rows_in > rows_kept else spark.createDataFrame([], df.schema)
        typed_table(source, name)[1].write.parquet(os.path.join(out_dir, "quarantine", name))
    return spark.createDataFrame(counts, "table_name string, rows_in long, rows_kept long, rows_rejected long")


def load_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loads the tables and writes them typed, with what was rejected."""
    return load_tables(spark, base_dir, ChangeRun(spark, "typed-tables").path)


def _load_tables_sql() -> str:
    parts = []
    for name in STORED_TABLES:
        kept = " AND ".join(f"{c} IS NOT NULL" for c in REQUIRED[name])
        parts.append(
            f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows_in, "
            f"CAST(count(*) FILTER (WHERE {kept}) AS BIGINT) AS rows_kept, "
            f"CAST(count(*) - count(*) FILTER (WHERE {kept}) AS BIGINT) AS rows_rejected FROM {name}"
        )
    return "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB) for the per-table counts of load_tables.
LOAD_TABLES_SQL = _load_tables_sql()

"""Streaming classifier monitor.

Every micro-batch reduces its ledger, correction and user rows to daily counts per
user, stores these and adds them to running totals.  Who is active is kept as bitmaps
of user ids.  The monitoring row follows from the totals and bitmaps alone, so a batch
never reads what earlier ones counted.  A batch that is replayed after a restart
starts from the same totals and overwrites its own output, so nothing counts twice.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens import DEFAULT_AS_OF, DEFAULT_DAYS
from coinlens.functions.dates import as_date
from coinlens.functions.money import RATE, percent
from coinlens.operators.monitoring import MODEL_DRIFT_SQL, MODEL_HEALTH_SQL, drift_status
from coinlens.operators.platform import ACTIVE_USERS_SQL
from coinlens.session import scratch_path
from coinlens.sources.tables import table_path
from coinlens.streaming.common import read_stream
from coinlens.streaming.snapshots import Snapshots

DAILY_KEYS = ["kind", "user_id", "day", "recent_date"]
DAILY = "kind string, user_id long, day date, recent_date boolean, rows long, tagged long"
TOTALS = "auto_tagged long, recent_tagged long, corrections long, recent_corrections long, total_users long"
#: A bit for each user id; 32,768 ids a row.
ACTIVE = "bucket long, users binary"
MONITOR = (
    "auto_tagged long, corrections long, accuracy decimal(12,2), correction_rate decimal(12,2), drift decimal(12,2), "
    "drift_status string, alerts int, total_users long, active_users long"
)


def monitored_rows(ledger: DataFrame, corrections: DataFrame, users: DataFrame, cutoff: dt.date) -> DataFrame:
    """The three streams as one, with what daily counts need."""
    ledger_rows = ledger.select(
        F.lit("ledger").alias("kind"), "user_id", F.to_date("created_at").alias("day"),
        (F.col("date") >= F.lit(cutoff)).alias("recent_date"),
        (F.col("is_auto_tagged") == F.lit(True)).alias("tagged"),
    )
    correction_rows = corrections.select(
        F.lit("correction").alias("kind"), "user_id", F.to_date("created_at").alias("day"),
        F.lit(False).alias("recent_date"), F.lit(False).alias("tagged"),
    )
    user_rows = users.select(
        F.lit("user").alias("kind"), F.col("id").alias("user_id"), F.to_date("created_at").alias("day"),
        F.lit(False).alias("recent_date"), F.lit(False).alias("tagged"),
    )
    return ledger_rows.unionByName(correction_rows).unionByName(user_rows)


def daily_counts(rows: DataFrame) -> DataFrame:
    """Counts per kind, user, entry day and whether dated on or after the cutoff."""
    return rows.groupBy(*DAILY_KEYS).agg(F.count(F.lit(1)).alias("rows"), F.count_if("tagged").alias("tagged"))


def added_totals(totals: DataFrame, daily: DataFrame, cutoff: dt.date) -> DataFrame:
    """Running totals (one row, or none yet) with a batch's daily counts added."""
    recent = F.coalesce(F.col("day") >= F.lit(cutoff), F.lit(False))
    ledger, correction = F.col("kind") == "ledger", F.col("kind") == "correction"
    new = daily.agg(
        F.sum(F.when(ledger, F.col("tagged"))).alias("auto_tagged"),
        F.sum(F.when(ledger & recent, F.col("tagged"))).alias("recent_tagged"),
        F.sum(F.when(correction, F.col("rows"))).alias("corrections"),
        F.sum(F.when(correction & recent, F.col("rows"))).alias("recent_corrections"),
        F.sum(F.when(F.col("kind") == "user", F.col("rows"))).alias("total_users"),
    )
    return new.unionByName(totals).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in new.columns])


def added_users(active: DataFrame, daily: DataFrame) -> DataFrame:
    """Bitmaps of active users with those of a batch's daily counts added."""
    recent = daily.filter((F.col("kind") == "ledger") & F.col("recent_date"))
    new = recent.groupBy(F.bitmap_bucket_number("user_id").alias("bucket"))
    new = new.agg(F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("users"))
    return new.unionByName(active).groupBy("bucket").agg(F.bitmap_or_agg("users").alias("users"))


def monitor_row(totals: DataFrame, active: DataFrame) -> DataFrame:
    """The monitoring row from running totals and bitmaps of active users."""
    users = active.agg(F.coalesce(F.sum(F.bitmap_count("users")), F.lit(0)).alias("active_users"))
    counts = totals.crossJoin(F.broadcast(users))

    def rate(c: str, n: str):
        return F.coalesce(F.try_divide(F.col(c).cast("decimal(20,0)") * 100, F.col(n).cast("decimal(20,0)")), F.lit(0))

    metrics = counts.select(
        "auto_tagged", "corrections",
        percent(F.col("auto_tagged") - F.col("corrections"), F.col("auto_tagged"), out=RATE).alias("accuracy"),
        percent(F.col("corrections"), F.col("auto_tagged"), out=RATE).alias("correction_rate"),
        F.round(rate("recent_corrections", "recent_tagged") - rate("corrections", "auto_tagged"), 2)
        .cast(RATE).alias("drift"),
        "total_users", "active_users",
    )
    alerts = (
        F.when(F.col("accuracy") < 75, 1).otherwise(0)
        + F.when(F.col("drift") > 5, 1).otherwise(0)
        + F.when(F.col("correction_rate") > 15, 1).otherwise(0)
    )
    return metrics.select(
        "auto_tagged", "corrections", "accuracy", "correction_rate", "drift",
        drift_status(F.col("drift")).alias("drift_status"), alerts.cast("int").alias("alerts"),
        "total_users", "active_users",
    )


def stream_model_monitor(
    spark: SparkSession,
    ledger_source: str,
    corrections_source: str,
    users_source: str,
    work_dir: str,
    as_of: str = DEFAULT_AS_OF,
    days: int = DEFAULT_DAYS,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the monitor over everything available; return the latest row."""
    cutoff = as_date(as_of) - dt.timedelta(days=days)
    daily, totals, active, monitor = (
        Snapshots(spark, os.path.join(work_dir, name), schema)
        for name, schema in (("daily", DAILY), ("totals", TOTALS), ("active", ACTIVE), ("monitor", MONITOR))
    )

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        counts = daily.write(daily_counts(rows), batch_id)
        so_far = totals.write(added_totals(totals.before(batch_id), counts, cutoff), batch_id)
        users = active.write(added_users(active.before(batch_id), counts), batch_id)
        monitor.write(monitor_row(so_far, users), batch_id)

    stream = monitored_rows(
        read_stream(spark, ledger_source, "ledger", files_per_trigger),
        read_stream(spark, corrections_source, "model_corrections", files_per_trigger),
        read_stream(spark, users_source, "users", files_per_trigger),
        cutoff,
    )
    query = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    rows = spark.read.schema(f"{MONITOR}, batch_id long").parquet(monitor.path)
    last = rows.agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, "batch_id").drop("batch_id")


def run_stream_model_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_path(spark, f"stream-monitor-{uuid.uuid4().hex}")
    return stream_model_monitor(
        spark, table_path(base_dir, "ledger"), table_path(base_dir, "model_corrections"),
        table_path(base_dir, "users"), work,
    )


# The monitor's final row equals the batch monitoring jobs over the whole tables.
STREAM_MODEL_MONITOR_SQL = f"""
WITH h AS ({MODEL_HEALTH_SQL}), d AS ({MODEL_DRIFT_SQL}), a AS ({ACTIVE_USERS_SQL}),
k AS (SELECT (SELECT count(*) FROM ledger WHERE is_auto_tagged) AS n, (SELECT count(*) FROM model_corrections) AS c)
SELECT CAST(k.n AS BIGINT) AS auto_tagged, CAST(k.c AS BIGINT) AS corrections, h.accuracy, h.correction_rate,
       h.drift, d.status AS drift_status,
       CAST((h.accuracy < 75)::INT + (h.drift > 5)::INT + (h.correction_rate > 15)::INT AS INTEGER) AS alerts,
       a.total_users, a.active_users
FROM h, d, a, k
"""

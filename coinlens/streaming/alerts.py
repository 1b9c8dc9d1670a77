"""Streaming budget alerts and unread-alert counts.

Budget alerts keep, per user, category and open month, what was spent and which
alerts were sent.  Each micro-batch is replayed on top of that by the same job that
replays the whole ledger (``operators/alerts.py``), so no task holds all expenses of a
budget.  Expenses may come late: they count toward what is spent from then on.

Unread counts are built-in aggregates per user and alert, so they don't depend on
the order in which alerts and requests arrive.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.functions.money import money
from coinlens.operators.alerts import (
    APPLY_ALERT_ACTIONS_SQL, BUDGET_ALERTS_SQL, KEYS, OPENING, budget_records, replay_alerts,
)
from coinlens.session import scratch_path
from coinlens.sources.tables import read_table, table_path
from coinlens.streaming.common import latest_by_batch, read_stream
from coinlens.streaming.snapshots import Snapshots

ALERT_OUTPUT = (
    "transaction_id long, user_id long, category string, alert_type string, percentage double, "
    "spent decimal(18,2), created_at timestamp"
)
LATE_OUTPUT = "id long, user_id long, category string, amount decimal(18,2), date date, created_at timestamp"
#: How long after its end a month stays open for late expenses.
GRACE_DAYS = 7


def closing_state(opening: DataFrame, records: DataFrame, raised: DataFrame) -> DataFrame:
    """What was spent and sent per budget after a batch: ``opening`` with the spend of
    ``records`` and the alerts ``raised`` by them."""
    spend = records.groupBy(*KEYS).agg(F.sum("_amt").alias("spent")).withColumnRenamed("_mkey", "month")
    alert = F.struct(F.to_date("created_at").alias("day"), "alert_type")
    sent = raised.groupBy("user_id", "category", F.date_format("created_at", "yyyy-MM").alias("month"))
    sent = sent.agg(F.collect_list(alert).alias("sent"))  # three a day at most
    none = F.array().cast("array<struct<day: date, alert_type: string>>")
    parts = opening.unionByName(spend.withColumn("sent", none)).unionByName(sent.withColumn("spent", F.lit(0)))
    merged = parts.groupBy("user_id", "category", "month")
    return merged.agg(money(F.sum("spent")).alias("spent"), F.flatten(F.collect_list("sent")).alias("sent"))


def stream_budget_alerts(
    spark: SparkSession, ledger_source: str, budgets: DataFrame, work_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Run the alert stream over everything available; return all alerts raised so far.

    A month is open until GRACE_DAYS after its end, by the newest entry time of earlier
    batches.  An expense entered in an open month is judged when it arrives, with all
    that arrived before it; in one batch, expenses go by entry time, those without one
    first (they only count as spend).  An expense entered in a month that has closed
    can't be judged any more: it is stored in the table ``late`` under ``work_dir``.
    """
    states = Snapshots(spark, os.path.join(work_dir, "state"), OPENING)
    clocks = Snapshots(spark, os.path.join(work_dir, "clock"), "newest timestamp")
    alerts = Snapshots(spark, os.path.join(work_dir, "alerts"), ALERT_OUTPUT)
    late = Snapshots(spark, os.path.join(work_dir, "late"), LATE_OUTPUT)

    def first_open_month(clock: DataFrame) -> str:
        day = F.date_format(F.date_sub(F.to_date(F.max("newest")), GRACE_DAYS), "yyyy-MM")
        return clock.agg(F.coalesce(day, F.lit(""))).first()[0]

    def write_batch(expenses: DataFrame, batch_id: int) -> None:
        clock, opening = clocks.before(batch_id), states.before(batch_id)
        entered, since = F.date_format("created_at", "yyyy-MM"), first_open_month(clock)
        records = budget_records(expenses, budgets).filter(F.col("_mkey") >= since)
        raised = alerts.write(replay_alerts(records, opening).select(*_names(ALERT_OUTPUT)), batch_id)
        late.write(expenses.filter((F.col("amount") < 0) & (entered < since)).select(*_names(LATE_OUTPUT)), batch_id)
        newest = expenses.agg(F.max("created_at").alias("newest")).unionByName(clock).agg(F.max("newest").alias("newest"))
        open_month = first_open_month(clocks.write(newest, batch_id))
        states.write(closing_state(opening, records, raised).filter(F.col("month") >= open_month), batch_id)

    query = (
        read_stream(spark, ledger_source, "ledger", files_per_trigger)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(ALERT_OUTPUT).parquet(alerts.path).select(*_names(ALERT_OUTPUT))


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def run_stream_budget_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_path(spark, f"stream-alerts-{uuid.uuid4().hex}")
    return stream_budget_alerts(spark, table_path(base_dir, "ledger"), read_table(spark, base_dir, "budgets"), work)


def alert_state_stream(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """Per user and alert: whether it was created unread, when, and whether its
    owner read or deleted it.  ``alert_id`` is null for a user's read-all requests,
    which keep their latest time.

    All of these are order-free aggregates, so requests may come before their
    alert and nothing has to be forgotten.
    """
    nothing = F.lit(None).cast("boolean")
    created = alerts.select(
        "user_id", F.col("id").alias("alert_id"), (~F.col("is_read")).alias("unread"), F.lit(True).alias("created"),
        F.col("created_at").alias("at"), nothing.alias("handled"),
    )
    direct = F.col("action").isin("read", "delete") & F.col("alert_id").isNotNull()
    acted = actions.filter(direct | (F.col("action") == "read_all")).select(
        "user_id", F.when(direct, F.col("alert_id")).alias("alert_id"), nothing.alias("unread"),
        nothing.alias("created"), F.when(~direct, F.col("acted_at")).alias("at"), direct.alias("handled"),
    )
    return created.unionByName(acted).groupBy("user_id", "alert_id").agg(
        F.max("created").alias("created"), F.max("unread").alias("unread"),
        F.max("at").alias("at"), F.max("handled").alias("handled"),
    )


def unread_counts(states: DataFrame) -> DataFrame:
    """Unread alerts of every user who has an alert, from the latest states."""
    read_all = states.filter(F.col("alert_id").isNull()).select("user_id", F.col("at").alias("read_all_at"))
    alerts = states.filter(F.col("created")).join(read_all, "user_id", "left")
    covered = F.coalesce(F.col("at") <= F.col("read_all_at"), F.lit(False)) | F.coalesce("handled", F.lit(False))
    return alerts.groupBy("user_id").agg(F.count_if(F.col("unread") & ~covered).alias("unread"))


def stream_unread_counts(
    spark: SparkSession, alerts_source: str, actions_source: str, work_dir: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Run the alert-state stream over everything available; each micro-batch
    writes the states it changed, and the counts follow from the latest ones."""
    out = os.path.join(work_dir, "updates")

    def write_batch(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))

    stream = alert_state_stream(
        read_stream(spark, alerts_source, "alerts", files_per_trigger),
        read_stream(spark, actions_source, "alert_actions", files_per_trigger),
    )
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    keys, values = ["user_id", "alert_id"], ["created", "unread", "at", "handled"]
    return unread_counts(latest_by_batch(spark.read.parquet(out), keys, values))


def run_stream_unread_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    work = scratch_path(spark, f"stream-unread-{uuid.uuid4().hex}")
    return stream_unread_counts(
        spark, table_path(base_dir, "alerts"), table_path(base_dir, "alert_actions"), work
    )


# The stream's final result equals the batch replay (without the limit column).
STREAM_BUDGET_ALERTS_SQL = f"""
SELECT transaction_id, user_id, category, alert_type, percentage, spent, created_at FROM ({BUDGET_ALERTS_SQL})
"""

# Unread alerts per user with any alert, after all read, read-all and delete requests.
STREAM_UNREAD_COUNTS_SQL = f"""
WITH after AS ({APPLY_ALERT_ACTIONS_SQL})
SELECT u.user_id, CAST(count(a.id) FILTER (WHERE a.is_read = false) AS BIGINT) AS unread
FROM (SELECT DISTINCT user_id FROM alerts) u LEFT JOIN after a ON a.user_id = u.user_id
GROUP BY u.user_id
"""

"""Streams equal their batch twins over several micro-batches and a restart."""

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from coinlens.operators import alerts, monitoring, platform
from coinlens.sources.tables import SCHEMAS, Tables
from coinlens.streaming import alerts as stream_alerts
from coinlens.streaming import monitor as stream_monitor


def split_files(df, folder, order_col, parts=3):
    """Write ``df`` as ``parts`` Parquet files in ``order_col`` order, one per call."""
    ranked = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(order_col)))
    for b in range(1, parts + 1):
        ranked.filter(F.col("_b") == b).drop("_b").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{b}")
        )
    return [os.path.join(folder, f"part{b}") for b in range(1, parts + 1)]


def stage(parts, target, upto):
    """Make the first ``upto`` parts visible in ``target`` (one file each)."""
    os.makedirs(target, exist_ok=True)
    for i, part in enumerate(parts[:upto]):
        name = os.path.join(target, f"f{i}.parquet")
        if not os.path.exists(name):
            files = [f for f in os.listdir(part) if f.endswith(".parquet")]
            os.link(os.path.join(part, files[0]), name)


def test_stream_budget_alerts_restart(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-alerts-")
    t = Tables(spark, small_dir)
    parts = split_files(t.ledger, os.path.join(work, "parts"), "created_at")
    src = os.path.join(work, "src")
    stage(parts, src, 2)
    stream_alerts.stream_budget_alerts(spark, src, t.budgets, os.path.join(work, "run"), files_per_trigger=1)
    stage(parts, src, 3)
    got = stream_alerts.stream_budget_alerts(spark, src, t.budgets, os.path.join(work, "run"), files_per_trigger=1)
    want = alerts.budget_alerts(t.ledger, t.budgets).drop("limit_amount")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_late_expenses_count_or_are_stored(spark):
    """One file per batch; rows are (id, amount, entry time), all Food."""
    work = tempfile.mkdtemp(prefix="stream-late-")
    budget = [(m, 1, "Food", Decimal(100), f"2025-{m:02}", None, None) for m in (9, 10, 11)]
    budgets = spark.createDataFrame(budget, SCHEMAS["budgets"])
    batches = [
        [(1, "-10", "2025-10-20T10:00")],
        [(2, "-80", "2025-10-16T10:00"), (3, "-1", "2025-09-30T10:00")],  # four days late; September is closed
        [(4, "-15", "2025-10-20T11:00"), (5, "-1", "2025-10-20T12:00")],
        [(6, "-1", "2025-11-05T09:00"), (7, "-1", "2025-10-20T13:00"), (8, "-1", "2025-10-20T14:00")],
        [(9, "-95", "2025-11-09T09:00")],
        [(10, "-1", "2025-10-31T09:00"), (11, "-1", "2025-11-09T08:00")],
    ]
    source = os.path.join(work, "source")
    for rows in batches:
        times = [(i, dt.datetime.fromisoformat(at), Decimal(amount)) for i, amount, at in rows]
        full = [(i, 1, amount, "x", "Food", at.date(), False, at) for i, at, amount in times]
        spark.createDataFrame(full, SCHEMAS["ledger"]).coalesce(1).write.mode("append").parquet(source)
        got = stream_alerts.stream_budget_alerts(spark, source, budgets, os.path.join(work, "run"))
    assert sorted((r["transaction_id"], r["alert_type"], str(r["spent"])) for r in got.collect()) == [
        (2, "budget_critical", "90.00"), (4, "budget_exceeded", "105.00"), (5, "budget_critical", "106.00"),
        (7, "budget_warning", "107.00"), (9, "budget_critical", "96.00"), (11, "budget_warning", "97.00"),
    ]
    late = spark.read.parquet(os.path.join(work, "run", "late"))
    assert sorted(r["id"] for r in late.collect()) == [3, 10]
    state = spark.read.parquet(os.path.join(work, "run", "state", "batch_id=5")).collect()
    assert [(r["month"], str(r["spent"]), len(r["sent"])) for r in state] == [("2025-11", "97.00", 2)]


def test_stream_unread_counts(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-unread-")
    t = Tables(spark, small_dir)
    a_parts = split_files(t.alerts, os.path.join(work, "ap"), "created_at", 2)
    x_parts = split_files(t.alert_actions, os.path.join(work, "xp"), "acted_at", 2)
    stage(a_parts, os.path.join(work, "a"), 2)
    stage(x_parts, os.path.join(work, "x"), 2)
    got = stream_alerts.stream_unread_counts(
        spark, os.path.join(work, "a"), os.path.join(work, "x"), os.path.join(work, "run"), files_per_trigger=1
    )
    after = alerts.apply_alert_actions(t.alerts, t.alert_actions)
    counts = after.groupBy("user_id").agg(F.count_if(F.col("is_read") == F.lit(False)).alias("unread"))
    want = t.alerts.select("user_id").distinct().join(counts, "user_id", "left").select(
        "user_id", F.coalesce("unread", F.lit(0)).alias("unread"))
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_stream_model_monitor(spark, small_dir):
    """Several batches and a restart in between give what the batch jobs give."""
    work = tempfile.mkdtemp(prefix="stream-monitor-")
    t = Tables(spark, small_dir)
    sources = []
    for name, rows in (("l", t.ledger), ("c", t.model_corrections), ("u", t.users)):
        parts = split_files(rows, os.path.join(work, f"{name}p"), "created_at")
        sources.append((parts, os.path.join(work, name)))
    for upto in (2, 3):
        for parts, source in sources:
            stage(parts, source, upto)
        got = stream_monitor.stream_model_monitor(
            spark, *[source for _, source in sources], os.path.join(work, "run"), files_per_trigger=1
        ).collect()[0]
    health = monitoring.model_health(t.ledger, t.model_corrections).collect()[0]
    drift = monitoring.model_drift(t.ledger, t.model_corrections).collect()[0]
    active = platform.active_users(t.users, t.ledger).collect()[0]
    assert got["accuracy"] == health["accuracy"] and got["correction_rate"] == health["correction_rate"]
    assert got["drift"] == drift["drift"] and got["drift_status"] == drift["status"]
    assert (got["total_users"], got["active_users"]) == (active["total_users"], active["active_users"])
    daily = spark.read.parquet(os.path.join(work, "run", "daily"))
    assert daily.filter("kind = 'ledger'").agg(F.sum("rows")).first()[0] == t.ledger.count()
    assert daily.select("batch_id").distinct().count() == 3

"""Jobs that produce new versions of tables: ids stay unique, old rows stay."""

import os
import tempfile

from pyspark.sql import functions as F

from coinlens.operators import alerts, quality, users
from coinlens.sources.changes import ChangeRun
from coinlens.sources.tables import Tables, load_tables
from tests.frames import table


def _unique(df, col="id"):
    return df.count() == df.select(col).distinct().count()


def test_users_with_signups(spark, small_dir):
    t = Tables(spark, small_dir)
    table, refused = users.users_with_signups(t.signup_requests, t.users)
    assert _unique(table)
    assert table.join(t.users.select("id", "email"), ["id", "email"]).count() == t.users.count()
    added = table.count() - t.users.count()
    assert added == users.append_users(t.signup_requests, t.users).count()
    assert added + refused.count() == t.signup_requests.count()


def test_alert_rows_append(spark, small_dir):
    t = Tables(spark, small_dir)
    raised = alerts.budget_alerts(t.ledger, t.budgets)
    table = alerts.append_alerts(t.alerts, alerts.alert_rows(raised, t.alerts))
    assert _unique(table)
    assert table.filter(F.col("title").isNull() | F.col("message").isNull()).count() == 0
    assert table.count() == t.alerts.count() + raised.count()


def test_lines_are_split_each_by_itself(spark):
    line = {"upload_id": 1, "line_no": 1, "txn_date": "2025-01-02", "description": "shop", "amount": "5"}
    rows = table(spark, "statement_rows", [line, line, line | {"amount": "-5"}, line | {"line_no": 2, "txn_date": "soon"}])
    run = ChangeRun(spark, "split-test")
    checks = quality.split_by_rules(run, rows, quality.line_failures(), ["upload_id", "line_no"])
    assert sorted(map(tuple, checks.collect())) == sorted(map(tuple, quality.validate_transactions(rows).collect()))
    valid, failed = (spark.read.parquet(f"{run.path}/{name}") for name in ("valid", "quarantine"))
    assert valid.columns == rows.columns and [(r["line_no"], r["amount"]) for r in valid.collect()] == [(1, "5"), (1, "5")]
    assert sorted((r["line_no"], r["amount"], r["failures"]) for r in failed.collect()) == [
        (1, "-5", ["amount_not_positive"]), (2, "5", ["date_invalid"])]


def test_load_tables_writes_typed_and_quarantine(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="load-")
    counts = {r["table_name"]: r for r in load_tables(spark, odd_dir, out).collect()}
    kept = spark.read.parquet(os.path.join(out, "ledger"))
    assert kept.count() == counts["ledger"]["rows_kept"]
    assert kept.filter(F.col("is_auto_tagged").isNull()).count() == 0
    rejected = spark.read.parquet(os.path.join(out, "quarantine", "alerts")).count()
    assert rejected == counts["alerts"]["rows_rejected"]

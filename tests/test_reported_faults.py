"""Cases with hand-worked results: extreme ratios, exact bounds, late requests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from coinlens.operators import alerts, budgets, ledger, platform, quality, recurring
from coinlens.sources.changes import ChangeRun
from coinlens.sources.statements import csv_records
from coinlens.sources.tables import SCHEMAS
from coinlens.streaming.alerts import alert_state_stream, unread_counts

NOON = dt.datetime(2025, 12, 5, 12)


def _ledger(spark, *rows):
    """Rows of (id, user, amount, category), all of 5 December 2025."""
    full = [(i, user, Decimal(amount), "x", category, NOON.date(), False, NOON) for i, user, amount, category in rows]
    return spark.createDataFrame(full, SCHEMAS["ledger"])


def test_tiny_limit_leaves_other_budgets_alone(spark):
    spent = _ledger(spark, (1, 1, "-2000000.00", "Food"), (2, 2, "-50.00", "Food"))
    limits = [(1, 1, "Food", Decimal("0.01"), "2025-12", NOON, None), (2, 2, "Food", Decimal("100"), "2025-12", NOON, None)]
    table = spark.createDataFrame(limits, SCHEMAS["budgets"])
    got = {r["user_id"]: (r["percentage"], r["status"]) for r in budgets.budget_status(table, spent, "2025-12").collect()}
    assert got == {1: (None, "Critical"), 2: (Decimal("50.00"), "OK")}
    assert [r["user_id"] for r in budgets.budget_breaches(table, spent, "2025-12").collect()] == [1]
    assert alerts.budget_alerts(spent, table).filter("user_id = 1").count() == 1


def test_tiny_income_leaves_other_summaries_alone(spark):
    rows = _ledger(spark, (1, 1, "0.01", "Income"), (2, 1, "-200000000.00", "Food"), (3, 2, "10.00", "Income"))
    users = spark.createDataFrame([(1, "A", "a@x.io", NOON), (2, "B", "b@x.io", NOON)], SCHEMAS["users"])
    assert ledger.monthly_summary(users, rows, "2025-12").count() == 2


def test_alerts_without_time_are_no_repeats(spark):
    rows = [(i, 1, "budget_warning", "Food", "t", "m", 80.0, None, False, None) for i in (1, 2)]
    assert alerts.dedup_alerts(spark.createDataFrame(rows, SCHEMAS["alerts"])).count() == 2


def test_amounts_of_any_size_are_judged(spark):
    rows = [(1, i, 1, "f", NOON, "2025-01-01", "ok", amount, None) for i, amount in enumerate(["1e40", "0.0000001"])]
    got = quality.validate_transactions(spark.createDataFrame(rows, SCHEMAS["statement_rows"])).collect()
    assert {r["line_no"]: r["failures"] for r in got} == {0: ["amount_too_large"], 1: []}


def test_requests_before_their_alert_count(spark):
    later = NOON + dt.timedelta(microseconds=400)
    rows = [(i, 1, "budget_warning", "Food", "t", "m", 80.0, None, False, at) for i, at in enumerate([NOON, NOON, later])]
    acts = [(1, 0, 1, "read", NOON), (2, None, 1, "read_all", NOON), (3, 7, 2, "read", NOON)]
    states = alert_state_stream(
        spark.createDataFrame(rows, SCHEMAS["alerts"]), spark.createDataFrame(acts, SCHEMAS["alert_actions"])
    )
    assert [tuple(r) for r in unread_counts(states).collect()] == [(1, 1)]


def test_postings_over_a_century_get_unique_ids(spark):
    rule = [(1, 1, "Rent", Decimal("5"), "Home", 1, True, NOON)]
    rules = spark.createDataFrame(rule, SCHEMAS["recurring_expenses"])
    table = _ledger(spark, (9, 1, "-1.00", "Home"))
    due = recurring.post_recurring(spark, rules, table, "1950-01-01", "2049-12-31")
    ids = sorted(r["id"] for r in recurring.postings_as_ledger_rows(due, table, "2025-12-31").collect())
    assert ids == list(range(10, 1210))


def test_csv_of_any_width(spark):
    # Made-up statement: eleven columns, quoted commas and breaks, a short line.
    text = "a,b,c,d,e,f,g,h,Amount,Description,Date\r\n1,2,3,4,5,6,7,8,9.50,\"x, \"\"y\"\"\nz\",2025-01-02\r\n\r\n1,2\r\n"
    assert list(csv_records(text)) == [["2025-01-02", 'x, "y"\nz', "9.50", None], [None] * 4]
    assert list(csv_records("date,amount\n1,2\n")) == [[None] * 4] and list(csv_records("")) == []


def test_change_run_keeps_every_column(spark):
    rows = spark.createDataFrame([(1, 1, "w", "Food", "t", "m", 80.0, "{}", False, NOON)], SCHEMAS["alerts"])
    actions = spark.createDataFrame([(1, 1, 1, "read", NOON)], SCHEMAS["alert_actions"])
    table = ChangeRun(spark, "test").write("alerts", alerts.apply_alert_actions(rows, actions))
    assert table.columns == rows.columns and table.first()["is_read"] and table.first()["title"] == "t"


def test_spend_without_entry_time_counts_before_all_else(spark):
    rows = _ledger(spark, (1, 1, "-90.00", "Food"), (2, 1, "-15.00", "Food"))
    rows = rows.withColumn("created_at", F.when(F.col("id") == 2, F.col("created_at")))
    table = spark.createDataFrame([(1, 1, "Food", Decimal("100"), "2025-12", NOON, None)], SCHEMAS["budgets"])
    got = alerts.budget_alerts(rows, table).collect()
    assert [(r["transaction_id"], r["alert_type"], r["spent"]) for r in got] == [(2, "budget_exceeded", Decimal("105.00"))]


def test_tiny_limits_are_positive(spark):
    limits = ["0.0000001", "1.0049999", "0.000", "-5", "1e-400", "1e40"]
    rows = [(i, 1, f"c{i}", limit, "2025-12", NOON) for i, limit in enumerate(limits)]
    got = budgets.budget_request_checks(spark.createDataFrame(rows, SCHEMAS["budget_requests"])).collect()
    assert [r["reason"] for r in got] == [None, None, "limit_not_positive", "limit_not_positive", None, "limit_too_large"]
    assert [str(r["limit_value"]) for r in got[:2]] == ["0.00", "1.00"]


def test_extreme_growth_leaves_other_categories_alone(spark):
    now = _ledger(spark, (1, 1, "2000000.00", "Odd"), (2, 1, "30.00", "Food"))
    before = _ledger(spark, (3, 1, "0.01", "Odd"), (4, 1, "20.00", "Food")).withColumn("date", F.date_sub("date", 30))
    rows = now.unionByName(before)
    got = {r["category"]: (r["growth"], r["status"]) for r in platform.category_growth(rows, "2025-12").collect()}
    assert got == {"Odd": (None, "increasing"), "Food": (Decimal("50.00"), "increasing")}
    top = platform.top_growing_categories(rows, "2025-12").orderBy("rank").collect()
    assert [r["category"] for r in top] == ["Odd", "Food"]

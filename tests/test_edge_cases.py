"""Hand-worked cases for thresholds, empty input and the documented oddities."""

from decimal import Decimal

from pyspark.sql import functions as F

from coinlens.operators import alerts, budgets, forecast, monitoring, platform, recurring
from tests.frames import ledger_row, m, table, ts, users_table


def budget(spark, limit, month="2026-01", category="Food", user=1, i=1):
    return table(spark, "budgets", [{
        "id": i, "user_id": user, "category": category, "limit_amount": m(limit), "month": month,
        "created_at": ts("2025-12-01T00:00:00"), "updated_at": None,
    }])


def test_budget_status_bands(spark):
    cases = [(0, "OK"), (799.90, "OK"), (799.96, "Warning"), (1000, "Critical"), (1200, "Critical")]
    for spent, status in cases:
        led = table(spark, "ledger", [ledger_row(1, 1, -spent, "2026-01-05")] if spent else [])
        row = budgets.budget_status(budget(spark, 1000), led, "2026-01").collect()[0]
        assert row["status"] == status, spent
    row = budgets.budget_status(budget(spark, 1000), table(spark, "ledger", [ledger_row(1, 1, -1200, "2026-01-05")]),
                                "2026-01").collect()[0]
    assert row["remaining"] == Decimal("-200.00")


def test_budget_usage_without_budget_or_zero_limit(spark):
    led = table(spark, "ledger", [ledger_row(1, 1, -50, "2026-01-05"), ledger_row(2, 1, -50, "2026-01-05", "Rent")])
    rows = {r["category"]: r for r in budgets.budget_usage(budget(spark, 0), led).collect()}
    assert rows["Food"]["percentage"] == 0 and rows["Rent"]["percentage"] == 0
    assert rows["Rent"]["limit_amount"] is None


def _alerts(spark, amounts_by_time, limit=100):
    rows = [ledger_row(i + 1, 1, -a, day[:10], created=day) for i, (day, a) in enumerate(amounts_by_time)]
    out = alerts.budget_alerts(table(spark, "ledger", rows), budget(spark, limit))
    return [r["alert_type"] for r in out.orderBy("created_at", "transaction_id").collect()]


def test_budget_alerts_fall_through(spark):
    day = "2026-01-05T10:00:0"
    assert _alerts(spark, [(f"{day}{i}", a) for i, a in enumerate([80, 10, 10, 1])]) == [
        "budget_warning", "budget_critical", "budget_exceeded"]
    got = _alerts(spark, [(f"{day}{i}", a) for i, a in enumerate([120, 1, 1, 1])] + [("2026-01-06T10:00:00", 1)])
    assert got == ["budget_exceeded", "budget_critical", "budget_warning", "budget_exceeded"]


def test_post_recurring_collapses_and_is_idempotent(spark):
    rule = {"user_id": 1, "title": "Gym", "amount": m(30), "category": "Health", "billing_day": 5,
            "active": True, "created_at": ts("2025-01-01T00:00:00")}
    rules = table(spark, "recurring_expenses", [dict(rule, id=1), dict(rule, id=2)])
    empty = table(spark, "ledger", [])
    first = recurring.post_recurring(spark, rules, empty, "2026-01-01", "2026-01-31")
    assert [r["rule_id"] for r in first.collect()] == [1]
    new_rows = recurring.postings_as_ledger_rows(first, empty, "2026-01-31T00:00:00")
    assert recurring.post_recurring(spark, rules, new_rows, "2026-01-01", "2026-01-31").count() == 0


def test_post_recurring_skips_short_months(spark):
    rules = table(spark, "recurring_expenses", [{
        "id": 1, "user_id": 1, "title": "Rent", "amount": m(900), "category": None, "billing_day": 31,
        "active": True, "created_at": ts("2025-01-01T00:00:00")}])
    assert recurring.post_recurring(spark, rules, table(spark, "ledger", []), "2026-04-01", "2026-04-30").count() == 0


def test_forecast_examples(spark):
    def predict(rows):
        led = table(spark, "ledger", rows)
        return forecast.forecast_next_month(users_table(spark, [1]), led).collect()[0]

    r = predict([ledger_row(1, 1, -1000, "2026-01-15"), ledger_row(2, 1, -1200, "2026-02-15"),
                 ledger_row(3, 1, -1400, "2026-03-15")])
    assert (r["prediction"], r["month"]) == (Decimal("1600.00"), "2026-04")
    r = predict([ledger_row(1, 1, -100, "2026-01-15"), ledger_row(2, 1, -200, "2026-06-15")])
    assert (r["prediction"], r["month"]) == (Decimal("300.00"), "2026-07")
    r = predict([ledger_row(1, 1, -1000, "2026-01-15"), ledger_row(2, 1, -100, "2026-02-15")])
    assert r["prediction"] == Decimal("0.00")
    r = predict([])
    assert (r["prediction"], r["month"], r["months_used"]) == (Decimal("0.00"), "", 0)


def test_avg_savings_rate_positive_only(spark):
    led = table(spark, "ledger", [
        ledger_row(1, 1, 100, "2026-01-02", "Income"), ledger_row(2, 1, -50, "2026-01-03"),
        ledger_row(3, 2, 100, "2026-01-02", "Income"), ledger_row(4, 2, -100, "2026-01-03"),
        ledger_row(5, 3, 100, "2026-01-02", "Income"), ledger_row(6, 3, -120, "2026-01-03"),
    ])
    assert platform.avg_savings_rate(led, "2026-01").collect()[0]["value"] == Decimal("50.00")


def test_category_distribution_null_share(spark):
    led = table(spark, "ledger", [ledger_row(1, 1, 75, "2026-01-02", "Salary"), ledger_row(2, 1, 25, "2026-01-02", None)])
    rows = platform.category_distribution(led, "income").collect()
    assert len(rows) == 1 and rows[0]["share"] == Decimal("75.00")


def test_category_growth_cases(spark):
    led = table(spark, "ledger", [
        ledger_row(1, 1, 100, "2025-12-02", "A"), ledger_row(2, 1, 100, "2026-01-02", "A"),
        ledger_row(3, 1, 50, "2026-01-02", "B"), ledger_row(4, 1, 100, "2025-12-02", "C"),
    ])
    rows = {r["category"]: (r["growth"], r["status"]) for r in platform.category_growth(led, "2026-01").collect()}
    assert rows == {"A": (Decimal("0.00"), "decreasing"), "B": (Decimal("100.00"), "increasing")}


def test_user_retention_boundary_day(spark):
    led = table(spark, "ledger", [ledger_row(1, 1, -5, "2025-12-01")])
    row = platform.user_retention(led, "2025-12-31", 30).collect()[0]
    assert (row["previous_active"], row["retained"], row["rate"]) == (1, 1, Decimal("100.00"))


def test_spending_spikes_needs_three(spark):
    led = table(spark, "ledger", [ledger_row(i, 1, v, "2026-01-02", "A") for i, v in enumerate([5, 7, 9, 1], 1)]
                + [ledger_row(10, 2, 50, "2026-01-02", "B"), ledger_row(11, 2, 60, "2026-01-02", "B")])
    rows = platform.spending_spikes(led, "income").collect()
    assert len(rows) == 1 and (rows[0]["count"], rows[0]["mean"], rows[0]["max"]) == (3, Decimal("7.00"), Decimal("9.00"))


def test_accuracy_without_tagged_rows_and_negative(spark):
    corr = table(spark, "model_corrections", [
        {"id": i, "user_id": 1, "transaction_id": 1, "original_category": "Food", "corrected_category": "Groceries",
         "created_at": ts("2026-01-02T00:00:00")} for i in range(1, 4)])
    empty = table(spark, "ledger", [])
    assert monitoring.categorization_accuracy(empty, corr).collect()[0]["accuracy"] == 0
    assert [r["metric"] for r in monitoring.model_alerts(empty, corr).collect()] == ["accuracy"]
    two = table(spark, "ledger", [ledger_row(1, 1, -5, "2026-01-02"), ledger_row(2, 1, -5, "2026-01-02")])
    assert monitoring.categorization_accuracy(two, corr).collect()[0]["accuracy"] == Decimal("-50.00")


def test_drift_status_edges(spark):
    from pyspark.sql import Row
    df = spark.createDataFrame([Row(v=Decimal("5.00")), Row(v=Decimal("-5.00"))])
    got = [r[0] for r in df.select(monitoring.drift_status(F.col("v"))).collect()]
    assert got == ["stable", "improving"]


def test_billing_countdown_next_month(spark):
    rules = table(spark, "recurring_expenses", [{
        "id": 1, "user_id": 1, "title": "Gym", "amount": m(30), "category": "Health", "billing_day": 30,
        "active": True, "created_at": ts("2025-01-01T00:00:00")}])
    assert recurring.billing_countdown(rules, "2026-01-31").collect()[0]["days"] == 28


def test_upsert_budgets_last_wins_and_idempotent(spark):
    existing = budget(spark, 100, month="2026-01", category="Food", i=5)

    def req(i, cat, limit, at, month="2026-01"):
        return {"request_id": i, "user_id": 1, "category": cat, "limit_amount": limit, "month": month,
                "submitted_at": ts(at)}
    requests = table(spark, "budget_requests", [
        req(1, " Food ", "200", "2026-01-02T00:00:00"), req(2, "Food", "300.005", "2026-01-03T00:00:00"),
        req(3, "Rent", "lots", "2026-01-03T00:00:00"), req(4, "", "50", "2026-01-03T00:00:00"),
        req(5, "Rent", "900", "2026-01-04T00:00:00", None),
    ])
    once = budgets.upsert_budgets(existing, requests, "2026-02-10")
    rows = {(r["category"], r["month"]): r for r in once.collect()}
    assert rows[("Food", "2026-01")]["limit_amount"] == Decimal("300.01") and rows[("Food", "2026-01")]["id"] == 5
    assert rows[("Rent", "2026-02")]["id"] == 5 + 5
    twice = budgets.upsert_budgets(once, requests, "2026-02-10")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    reasons = {r["request_id"]: r["reason"] for r in budgets.budget_request_quarantine(requests, "2026-02-10").collect()}
    assert reasons == {3: "limit_not_numeric", 4: "category_empty"}


def test_model_alerts_messages_match_sql(spark):
    import os
    import tempfile

    from tests.helpers import assert_same

    folder = tempfile.mkdtemp(prefix="alerts-")
    led = table(spark, "ledger", [ledger_row(1, 1, -5, "2025-12-20"), ledger_row(2, 1, -5, "2025-12-21")])
    corr = table(spark, "model_corrections", [
        {"id": i, "user_id": 1, "transaction_id": 1, "original_category": "Food", "corrected_category": "Groceries",
         "created_at": ts("2025-12-22T00:00:00")} for i in range(1, 4)])
    led.write.parquet(os.path.join(folder, "ledger.parquet"))
    corr.write.parquet(os.path.join(folder, "model_corrections.parquet"))
    got = monitoring.model_alerts(spark.read.parquet(os.path.join(folder, "ledger.parquet")),
                                  spark.read.parquet(os.path.join(folder, "model_corrections.parquet")))
    assert got.count() == 2
    assert_same(got, folder, monitoring.MODEL_ALERTS_SQL)

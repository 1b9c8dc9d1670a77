"""Forecast backtest, repeated entries, cohorts and retraining on small tables made up for the tests."""

from decimal import Decimal

from pyspark.sql import functions as F

from coinlens.operators import classifier, retraining
from coinlens.operators.forecast import backtest_forecast
from coinlens.operators.platform import retention_cohorts
from coinlens.operators.quality import double_entries
from coinlens.sources.tables import Tables
from tests.frames import ledger_row, m, table, ts


def test_backtest_uses_only_earlier_months(spark):
    rows = [ledger_row(i, 1, -amount, f"2026-0{i}-10") for i, amount in enumerate([1000, 1200, 1400], 1)]
    rows.append(ledger_row(9, 2, -50, "2026-01-05"))
    rows += [ledger_row(10, 3, -70, "2026-01-05"), ledger_row(11, 3, -90, "2026-03-05")]
    got = {(r["user_id"], r["month"]): (r["months_used"], r["prediction"], r["actual"], r["error"])
           for r in backtest_forecast(table(spark, "ledger", rows)).collect()}
    assert got == {
        (1, "2026-02"): (1, m(1000), m(1200), m(-200)),
        (1, "2026-03"): (2, m(1400), m(1400), m(0)),
        (3, "2026-02"): (1, m(70), m(0), m(70)),
    }


def test_double_entries_ignore_category_and_match_null_text(spark):
    rows = [
        ledger_row(5, 1, -10, "2026-01-01", "Food"), ledger_row(3, 1, -10, "2026-01-01", "Travel"),
        ledger_row(8, 1, -10, "2026-01-01", None), ledger_row(9, 1, -10, "2026-01-01", description="Shop"),
        ledger_row(1, 2, 7, "2026-01-01", description=None), ledger_row(2, 2, 7, "2026-01-01", description=None),
    ]
    got = {r["first_id"]: (r["extra_ids"], r["extra_amount"]) for r in double_entries(table(spark, "ledger", rows)).collect()}
    assert got == {3: ([5, 8], m(-20)), 1: ([2], m(7))}


def test_cohort_counts_users_once_and_from_their_first_month(spark):
    users = table(spark, "users", [
        {"id": i, "name": "A", "email": f"{i}@example.test", "created_at": ts(day) if day else None}
        for i, day in [(1, "2026-01-31T23:59:59"), (2, "2026-01-01T00:00:00"), (3, None)]
    ])
    rows = [ledger_row(1, 1, -5, "2026-03-01"), ledger_row(2, 1, 5, "2026-03-31"), ledger_row(3, 2, 5, "2025-12-31"),
            ledger_row(4, 3, 5, "2026-03-31"), ledger_row(5, 99, 5, "2026-03-31")]
    got = [tuple(r) for r in retention_cohorts(users, table(spark, "ledger", rows)).collect()]
    assert got == [("2026-01", 2, 2, 1, Decimal("50.00"))]


def test_latest_correction_with_a_category_decides(spark):
    ledger = table(spark, "ledger", [ledger_row(i, 1, -5, "2026-01-01", "Food") for i in (1, 2, 3)]
                   + [ledger_row(4, 1, -5, "2026-01-01", None), ledger_row(5, 1, 5, "2026-01-01")])

    def correction(i, transaction, category, created):
        return {"id": i, "user_id": 1, "transaction_id": transaction, "original_category": "Food",
                "corrected_category": category, "created_at": ts(created) if created else None}

    corrections = table(spark, "model_corrections", [
        correction(1, 1, "Travel", "2026-01-03T00:00:00"), correction(2, 1, "Rent", "2026-01-02T00:00:00"),
        correction(3, 1, None, "2026-01-09T00:00:00"), correction(4, 1, "Fun", None),
        correction(5, 2, "Food", None), correction(6, 77, "Fun", None),
    ])
    got = {r["id"]: (r["category"], r["corrected"]) for r in retraining.corrected_labels(ledger, corrections).collect()}
    assert got == {1: ("Travel", True), 2: ("Food", True), 3: ("Food", False)}


def test_retraining_tests_on_rows_it_did_not_train_on(spark, data_root):
    base = f"{data_root}/sf0.01"
    report = retraining.run_retrain_category_model(spark, base).agg(
        *[F.sum(c).alias(c) for c in ("rows", "test_rows", "predicted", "correct")]).first()
    assert 0.15 <= report["test_rows"] / report["rows"] <= 0.25
    assert report["predicted"] == report["test_rows"]
    assert report["correct"] >= 0.75 * report["test_rows"]
    model = classifier.load_model(classifier.latest_model(spark, base))
    expenses = Tables(spark, base).ledger.limit(100)
    assert classifier.predict_categories(expenses, model).count() > 0


def test_one_label_gives_no_model_and_no_test(spark):
    ledger = table(spark, "ledger", [ledger_row(i, 1, -5, "2026-01-01", "Food") for i in range(20)])
    labelled = retraining.corrected_labels(ledger, table(spark, "model_corrections", []))
    report, model = retraining.retrain_category_model(labelled)
    assert model is None and [tuple(r) for r in report.collect()] == [("Food", 20, 0, 0, 0, 0)]

"""The user dashboard on small tables made up for the test, and the report against its single jobs."""

from coinlens.operators import monitoring, platform
from coinlens.operators.ledger import monthly_amounts
from coinlens.plans.dashboard import user_dashboard
from coinlens.plans.report import run_platform_report
from coinlens.sources.tables import Tables
from tests.frames import d, ledger_row, m, table, ts, users_table
from tests.helpers import norm


def test_dashboard_values(spark):
    ledger = table(spark, "ledger", [
        ledger_row(1, 1, -30, "2025-12-05"), ledger_row(2, 1, -20, "2025-12-06", "Travel"),
        ledger_row(3, 1, 200, "2025-12-06", "Income"), ledger_row(4, 1, -70, "2025-11-30"),
        ledger_row(5, 1, 0, "2025-10-01"),
    ])
    budgets = table(spark, "budgets", [
        {"id": 1, "user_id": 1, "category": "Food", "limit_amount": m(30), "month": "2025-12"}])
    alerts = table(spark, "alerts", [
        {"id": i, "user_id": 1, "alert_type": "budget_warning", "title": "t", "message": "m", "is_read": read,
         "created_at": ts("2025-12-01T00:00:00")} for i, read in enumerate([False] * 7 + [True, None])])
    view = user_dashboard(users_table(spark, [1, 2]), ledger, monthly_amounts(ledger), budgets, alerts, "2025-12")
    one, two = sorted(view.collect(), key=lambda r: r["user_id"])
    assert tuple(one["totals"]) == (m(200), m(120), m(80)) and tuple(one["month_totals"]) == (m(200), m(50), m(150))
    assert [tuple(c) for c in one["categories"]] == [("Food", m(100)), ("Travel", m(20))]
    assert [tuple(c) for c in one["month_categories"]] == [("Food", m(30)), ("Travel", m(20))]
    assert [r["id"] for r in one["recent"]] == [3, 2, 1, 4, 5] and one["recent"][0]["date"] == d("2025-12-06")
    assert [(b["spent"], b["status"]) for b in one["budgets"]] == [(m(30), "Critical")]
    assert one["unread_alerts"] == 7 and [a["id"] for a in one["latest_unread"]] == [6, 5, 4, 3, 2]
    assert [r["month"] for r in one["months"]] == ["2025-12", "2025-11", "2025-10"]
    assert two["unread_alerts"] == 0 and two["recent"] == [] and tuple(two["totals"]) == (m(0), m(0), m(0))


def test_report_sections_equal_the_single_jobs(spark, odd_dir):
    t = Tables(spark, odd_dir)
    report = run_platform_report(spark, odd_dir).first()

    def same(section, job):
        rows = section if isinstance(section, list) else [section]
        assert sorted(map(str, map(norm, rows))) == sorted(map(str, map(norm, job.collect())))

    same(report["metrics"]["avg_monthly_spending"], platform.avg_monthly_spending(t.ledger))
    same(report["metrics"]["avg_savings_rate"], platform.avg_savings_rate(t.ledger))
    same(report["metrics"]["activity"], platform.active_users(t.users, t.ledger))
    same(report["metrics"]["retention"], platform.user_retention(t.ledger))
    same(report["trends"]["category_growth"], platform.category_growth_both(t.ledger))
    same(report["trends"]["seasonal_trends"], platform.seasonal_trends_both(t.ledger))
    same(report["model"]["accuracy"], monitoring.categorization_accuracy(t.ledger, t.model_corrections))
    same(report["model"]["correction_rate"], monitoring.correction_rate(t.ledger, t.model_corrections))
    same(report["model"]["drift"], monitoring.model_drift(t.ledger, t.model_corrections))

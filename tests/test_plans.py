"""Plan checks: filters reach the scan, no Python in batch jobs, and results do
not depend on partitioning."""

import pytest

from coinlens.functions import numbering
from coinlens.operators import alerts, budgets, ledger, platform
from coinlens.sources.tables import Tables
from tests.helpers import assert_same


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_reaches_scan(spark, small_dir):
    t = Tables(spark, small_dir)
    text = plan_text(budgets.budget_status(t.budgets, t.ledger, "2025-12"))
    assert "PushedFilters: [" in text and "GreaterThanOrEqual(date,2025-12-01)" in text
    assert "ReadSchema: struct<user_id:bigint,amount:decimal(18,2),category:string,date:date>" in text


def test_no_python_in_batch_jobs(spark, small_dir):
    t = Tables(spark, small_dir)
    for df in (alerts.budget_alerts(t.ledger, t.budgets), ledger.time_series(t.ledger),
               platform.spending_spikes(t.ledger), budgets.budget_usage(t.budgets, t.ledger)):
        text = plan_text(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_partitioning_does_not_change_results(spark, small_dir):
    t = Tables(spark, small_dir)
    a = ledger.time_series(t.ledger)
    b = ledger.time_series(t.ledger.repartition(17, "id"))
    assert a.exceptAll(b).count() == 0
    c = alerts.budget_alerts(t.ledger, t.budgets)
    d = alerts.budget_alerts(t.ledger.repartition(13), t.budgets)
    assert c.exceptAll(d).count() == 0


def test_numbering_shuffles_the_ledger_once(spark, small_dir):
    rows = Tables(spark, small_dir).ledger
    for df, column in ((ledger.user_transactions(rows), "description"), (ledger.time_series(rows), "amount")):
        df.collect()
        final = plan_text(df).split("== Initial Plan ==")[0]
        scans = [line for line in final.splitlines() if "FileScan" in line]
        assert sum(f"{column}#" in line for line in scans) == 1
        assert "SortMergeJoin" not in final


@pytest.mark.parametrize("split_rows, most", [(10**6, 1000), (50, 1000), (0, 10**9), (10, 3)])
def test_numbering_large_groups_by_day(spark, odd_dir, monkeypatch, split_rows, most):
    monkeypatch.setattr(numbering, "SPLIT_ROWS", split_rows)
    monkeypatch.setattr(numbering, "MOST_SPLIT", most)
    rows = Tables(spark, odd_dir).ledger
    assert_same(ledger.user_transactions(rows), odd_dir, ledger.USER_TRANSACTIONS_SQL)
    assert_same(ledger.time_series(rows), odd_dir, ledger.TIME_SERIES_SQL)


def test_category_totals_add_up(spark, small_dir):
    t = Tables(spark, small_dir)
    by_cat = ledger.expense_by_category(t.ledger).groupBy("user_id").sum("total")
    summary = ledger.financial_summary(t.users, t.ledger)
    joined = by_cat.join(summary, "user_id").filter("`sum(total)` != expense")
    assert joined.count() == 0


def test_approximate_active_users_within_five_percent(spark, data_root):
    from pyspark.sql import functions as F

    from coinlens.functions.dates import month_of

    ledger = Tables(spark, f"{data_root}/sf0.01").ledger
    approx = platform.active_users_approx(ledger)
    exact = ledger.groupBy(month_of(F.col("date")).alias("month")).agg(F.count_distinct("user_id").alias("exact"))
    rows = approx.join(exact, "month", "full_outer").collect()
    assert rows and all(abs(r["active_users"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)

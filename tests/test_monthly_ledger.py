"""Deletions rewrite only the months that they touch."""

import os

from coinlens.sources.changes import ChangeRun
from coinlens.operators.monthly_ledger import MonthlyLedger
from coinlens.sources.tables import table_path
from tests.frames import ledger_row, table
from tests.helpers import spark_rows


def requests(spark, rows):
    return spark.createDataFrame(rows, "id long, user_id long")


def test_one_deletion_writes_one_month(spark):
    run = ChangeRun(spark, "monthly-test")
    days = ["2025-10-01", "2025-10-31", "2025-11-02", "2025-12-03", "2025-12-04"]
    run.write("base", table(spark, "ledger", [ledger_row(i, 1, -i - 1, day) for i, day in enumerate(days)]))
    base = MonthlyLedger(spark, f"{run.path}/base")
    first = ChangeRun(spark, "monthly-test")
    one = base.without(requests(spark, [(1, 1), (1, 1), (3, 2), (99, 1)]), first)  # 3 belongs to someone else
    assert list(one.replaced) == ["2025-10"]
    assert [x for x in os.listdir(f"{first.path}/ledger_months") if "=" in x] == ["month=2025-10"]
    assert sorted(r["id"] for r in one.rows().collect()) == [0, 2, 3, 4]
    assert sorted(r["id"] for r in one.rows(["2025-10", "2025-12"]).collect()) == [0, 3, 4]

    second = ChangeRun(spark, "monthly-test")
    two = one.without(requests(spark, [(2, 1), (3, 1)]), second)  # November has no rows left
    again = MonthlyLedger.load(spark, two.save(second))
    assert again == two and again.replaced["2025-10"] == one.replaced["2025-10"]
    assert sorted(r["id"] for r in again.rows().collect()) == [0, 4] and again.rows(["2025-11"]).count() == 0
    assert two.without(requests(spark, [(2, 1)]), ChangeRun(spark, "monthly-test")) is two
    assert sorted(r["id"] for r in base.rows().collect()) == [0, 1, 2, 3, 4]


def test_version_equals_a_plain_deletion(spark, odd_dir):
    base = MonthlyLedger(spark, table_path(odd_dir, "ledger"))
    asked = base.rows().filter("id % 7 = 0").select("id", "user_id")
    got = base.without(asked, ChangeRun(spark, "monthly-test")).rows()
    assert spark_rows(got) == spark_rows(base.rows().filter("id % 7 <> 0"))

"""Statements, churn, recategorising and erasure on small tables made up for the tests."""

from pyspark.sql import functions as F

from coinlens.operators import churn, classifier, erasure, recategorization, statements
from coinlens.sources.changes import ChangeRun
from coinlens.sources.tables import SCHEMAS, Tables
from tests.frames import ledger_row, m, table, ts, users_table
from tests.helpers import assert_same, duck_rows


def test_statements_carry_balances_over_empty_months(spark):
    rows = [ledger_row(7, 1, 100, "2026-01-05"), ledger_row(3, 1, -20, "2026-03-09"), ledger_row(9, 1, -30, "2026-03-02"),
            ledger_row(2, 1, 5, "2026-03-09"), ledger_row(4, 2, 1, "2026-03-01")]
    got = {r["id"]: (r["month"], r["line"], r["opening"], r["balance"])
           for r in statements.account_statements(table(spark, "ledger", rows)).collect()}
    assert got == {
        7: ("2026-01", 1, m(0), m(100)), 9: ("2026-03", 1, m(100), m(70)), 2: ("2026-03", 2, m(100), m(75)),
        3: ("2026-03", 3, m(100), m(55)), 4: ("2026-03", 1, m(0), m(1)),
    }


def test_statement_files_read_back_to_equal_rows(spark):
    texts = ["", None, " a ", '"', '""', 'a "b", c', "a\nb", "a\r\nb\r", "\\", '\\"', "\\N", ",", "#x", "null", "é 🙂\t", "'"]
    rows = [ledger_row(i, i % 3, -1, f"2026-0{1 + i % 2}-01", category=texts[-i - 1], description=text) for i, text in enumerate(texts)]
    for some in (rows, []):
        made = statements.account_statements(table(spark, "ledger", some))
        path = f"{ChangeRun(spark, 'statements-test').path}/csv"
        statements.write_statements(made, path)
        back = statements.read_statements(spark, path)
        assert back.columns == made.columns and sorted(map(str, back.collect())) == sorted(map(str, made.collect()))


def test_churn_is_told_from_earlier_behaviour(spark, data_root):
    base = f"{data_root}/sf0.01"
    outcome = {user: (last, left) for user, last, left in duck_rows(base, churn.CHURN_OUTCOME_SQL)[1]}
    rows = churn.run_churn_risk(spark, base).collect()
    assert {r["user_id"]: r["last_date"] for r in rows} == {user: last for user, (last, _) in outcome.items()}
    left = [r["probability"] for r in rows if outcome[r["user_id"]][1]]
    stayed = [r["probability"] for r in rows if not outcome[r["user_id"]][1]]
    assert sum((a > b) + (a == b) / 2 for a in left for b in stayed) >= 0.7 * len(left) * len(stayed)
    assert abs((sum(left) + sum(stayed)) / len(rows) - len(left) / len(rows)) <= 0.08


def test_churn_uses_only_what_was_known(spark):
    rows = [ledger_row(1, 1, -5, "2026-01-20"), ledger_row(2, 2, -5, "2026-01-20", created="2026-02-01T00:00:00"),
            ledger_row(3, 3, -5, "2026-01-01"), ledger_row(4, 4, 5, "2026-02-01"), ledger_row(5, 9, -5, "2026-01-20")]
    rows.append(ledger_row(7, 5, 0, "2026-01-02") | {"created_at": None})
    got = churn.churn_risk(users_table(spark, [1, 2, 3, 4, 5]), table(spark, "ledger", rows), "2026-01-31", 30).collect()
    # the past knows one user, number 3, who was last seen 30 days before and so has left
    assert sorted((r["user_id"], str(r["last_date"]), r["probability"]) for r in got) == [
        (1, "2026-01-20", None), (5, "2026-01-02", None)
    ]


def test_owners_corrections_come_before_the_model(spark, data_root):
    base = f"{data_root}/sf0.001"
    if classifier.latest_model(spark, base) is None:
        classifier.run_train_category_model(spark, base)
    model = classifier.load_model(classifier.latest_model(spark, base))
    ledger = table(spark, "ledger", [
        ledger_row(1, 1, -5, "2026-01-01", "Old"), ledger_row(2, 1, -5, "2026-01-01", "Old"),
        ledger_row(3, 1, -5, "2026-01-01", "Old", description="Recurring: shop"),
        ledger_row(4, 1, -5, "2026-01-01", None, description=None), ledger_row(5, 1, 5, "2026-01-01", "Income"),
        ledger_row(6, 1, -5, "2026-01-01", "Old", tagged=None), ledger_row(7, 1, -5, "2026-01-01", None),
    ])

    def correction(i, user, transaction, category, created):
        return {"id": i, "user_id": user, "transaction_id": transaction, "corrected_category": category,
                "created_at": ts(created) if created else None}

    corrections = table(spark, "model_corrections", [
        correction(1, 1, 1, "New", "2026-01-02T00:00:00"), correction(2, 1, 1, "Later id", None),
        correction(3, 1, 1, None, "2026-01-03T00:00:00"), correction(4, 2, 2, "Not the owner", "2026-01-03T00:00:00"),
    ])
    run = ChangeRun(spark, "recategorization-test")
    got = {r["id"]: tuple(r)[1:] for r in recategorization.recategorize_ledger(run, ledger, corrections, model).collect()}
    said = got[2][1]
    assert got == {1: ("Old", "New", "correction"), 2: ("Old", said, "model"), 3: ("Old", "Old", "kept"), 4: (None, None, "kept"),
                   5: ("Income", "Income", "kept"), 6: ("Old", "Old", "kept"), 7: (None, said, "model")}
    written = spark.read.schema(SCHEMAS["ledger"]).parquet(f"{run.path}/ledger")
    assert written.drop("category").exceptAll(ledger.drop("category")).count() == 0 and written.count() == 7
    again = recategorization.recategorized(written, corrections, model)
    assert again.filter(~F.col("category").eqNullSafe(F.col("old_category"))).count() == 0


def test_without_a_classifier_only_corrections_count(spark, small_dir, odd_dir):
    for base in (small_dir, odd_dir):
        t = Tables(spark, base)
        rows = recategorization.recategorized(t.ledger, t.model_corrections, None)
        assert_same(rows.select("id", "old_category", "category", "source"), base, recategorization.RECATEGORIZE_BY_CORRECTIONS_SQL)


def test_most_predictions_agree_with_stored_categories(spark, data_root):
    rows = recategorization.run_recategorize_ledger(spark, f"{data_root}/sf0.01")
    stored = rows.filter("source = 'model' and old_category is not null")
    same, count = stored.agg(F.count_if(F.col("category") == F.col("old_category")), F.count(F.lit(1))).first()
    assert count > 0 and same >= 0.75 * count


def test_erased_users_leave_nothing_behind(spark):
    rows = {name: [] for name in erasure.ERASED_TABLES}
    rows["users"] = [{"id": 1, "name": "A", "email": "A@example.test"}, {"id": 2, "name": "B", "email": "b@example.test"}]
    rows["ledger"] = [ledger_row(1, 1, -5, "2026-01-01"), ledger_row(2, 2, -5, "2026-01-01"), ledger_row(2, 2, -5, "2026-01-01")]
    rows["alerts"] = [{"id": 5, "user_id": 1}, {"id": 6, "user_id": 2}]
    rows["alert_actions"] = [{"action_id": 1, "user_id": 2, "alert_id": 5}, {"action_id": 2, "user_id": 2}, {"action_id": 3, "user_id": 1}]
    rows["model_corrections"] = [{"id": 1, "user_id": 2, "transaction_id": 1}, {"id": 2, "user_id": 2, "transaction_id": 2}]
    rows["signup_requests"] = [{"request_id": i, "email": e} for i, e in enumerate(["\tA@example.test ", "a@example.test", None])]
    tables = {name: table(spark, name, found) for name, found in rows.items()}
    gone = spark.createDataFrame([(1,), (1,), (None,), (77,)], "user_id long")
    run = ChangeRun(spark, "erasure-test")
    report = {r["table_name"]: (r["removed"], r["kept"]) for r in erasure.erase_users(run, tables, gone).collect()}
    assert {name: counts for name, counts in report.items() if counts != (0, 0)} == {
        "users": (1, 1), "ledger": (1, 2), "alerts": (1, 1), "alert_actions": (2, 1), "model_corrections": (1, 1),
        "signup_requests": (1, 2),
    }
    assert set(report) == set(erasure.ERASED_TABLES)
    new = {name: spark.read.schema(SCHEMAS[name]).parquet(f"{run.path}/{name}") for name in erasure.ERASED_TABLES}
    again = erasure.erase_users(ChangeRun(spark, "erasure-test"), new, gone)
    assert again.agg(F.sum("removed")).first()[0] == 0

"""Per-user snapshots: the dashboard and the month history view.

Each part is a per-user aggregate (or a small per-user list) computed by its
own job; the parts meet in one grouping or in left joins on ``user_id``.  Lists
nest only bounded or per-month rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens import DEFAULT_MONTH
from coinlens.functions.dates import in_month
from coinlens.functions.money import MONEY, expense_value, income_value, money, sum_money
from coinlens.operators.budgets import budget_status
from coinlens.operators.ledger import (
    available_months, expense_by_category, financial_summary, monthly_amounts, recent_transactions,
)
from coinlens.operators.scoring import health_score
from coinlens.sources.changes import ChangeRun
from coinlens.sources.tables import Tables


def _nested(df: DataFrame, key: str, name: str, fields: list[str], order: list[str], desc: bool = False) -> DataFrame:
    """Collect ``fields`` per ``key`` into a list sorted by ``order``."""
    item = F.struct(*[F.col(c) for c in order], F.struct(*fields).alias("_v"))
    sorted_items = F.sort_array(F.collect_list(item), asc=not desc)
    return df.groupBy(key).agg(F.transform(sorted_items, lambda x: x["_v"]).alias(name))


def transaction_history(users: DataFrame, ledger: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """One row per user for ``month``: summary, category breakdown and rows."""
    rows = ledger.filter(in_month(F.col("date"), month)).select("id", "user_id", "date", "amount", "category")
    summary = financial_summary(users, rows)
    counts = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("count"))
    per_cat = (
        rows.filter(F.col("amount") < 0)
        .groupBy("user_id", "category")
        .agg(F.sum(-F.col("amount")).cast(MONEY).alias("total"), F.count(F.lit(1)).alias("count"))
        .withColumn("_neg", -F.col("total"))
        .withColumn("_null_last", F.col("category").isNull())
    )
    by_category = _nested(per_cat, "user_id", "by_category", ["category", "total", "count"],
                          ["_neg", "_null_last", "category"])
    listed = _nested(rows, "user_id", "rows", ["id", "date", "amount", "category"], ["date", "id"], desc=True)
    empty_cats = F.array().cast("array<struct<category:string,total:decimal(18,2),count:bigint>>")
    empty_rows = F.array().cast("array<struct<id:bigint,date:date,amount:decimal(18,2),category:string>>")
    return (
        summary.join(counts, "user_id", "left")
        .join(by_category, "user_id", "left")
        .join(listed, "user_id", "left")
        .select(
            "user_id", "income", "expense", "savings",
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            F.coalesce("by_category", empty_cats).alias("by_category"),
            F.coalesce("rows", empty_rows).alias("rows"),
        )
    )


def _items(df: DataFrame, name: str, fields: list[str], order: list[str]) -> DataFrame:
    """``user_id`` and ``name``: an entry of a list, led by what it is sorted by."""
    return df.select("user_id", F.struct(*[F.col(c).alias(f"_{c}") for c in order], F.struct(*fields).alias("_v")).alias(name))


def user_dashboard(
    users: DataFrame, ledger: DataFrame, amounts: DataFrame, budgets: DataFrame, alerts: DataFrame,
    month: str = DEFAULT_MONTH,
) -> DataFrame:
    """One snapshot per user: recent rows, totals and categories of all time and of
    ``month``, health score, budgets of ``month``, unread alerts (their number and the
    latest ones) and months with activity.

    ``amounts`` is :func:`monthly_amounts` of the ledger, best as a stored table: all
    parts but the recent rows come from it.  Each part gives rows with a column of its
    own; all rows together are grouped by user once."""
    in_this = in_month(F.col("date"), month)

    def categories(rows: DataFrame, name: str) -> DataFrame:
        return _items(expense_by_category(rows).withColumn("neg", -F.col("total")), name, ["category", "total"],
                      ["neg", "category"])

    lists = {
        "recent": _items(recent_transactions(ledger), "recent", ["id", "date", "amount", "description", "category"], ["rank"]),
        "categories": categories(amounts, "categories"),
        "month_categories": categories(amounts.filter(in_this), "month_categories"),
        "budgets": _items(budget_status(budgets, amounts, month), "budgets",
                          ["budget_id", "category", "limit_amount", "spent", "remaining", "percentage", "status"],
                          ["category", "budget_id"]),
        "latest_unread": _items(latest_unread(alerts), "latest_unread",
                                ["id", "alert_type", "category", "title", "created_at"], ["rank"]),
        "months": _items(available_months(amounts), "months", ["month"], ["month"]),
    }
    parts = [
        users.select(F.col("id").alias("user_id"), F.lit(True).alias("known")),
        amounts.select("user_id", "amount", F.when(in_this, F.col("amount")).alias("month_amount")),
        alerts.filter(F.col("is_read") == F.lit(False)).select("user_id", F.lit(1).alias("unread")),
        health_score(users, amounts).select("user_id", F.struct("score", "s", "e", "c").alias("health")),
        *lists.values(),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)

    def totals(amount: str, name: str) -> Column:
        income, expense = sum_money(income_value(F.col(amount))), sum_money(expense_value(F.col(amount)))
        return F.struct(income.alias("income"), expense.alias("expense"), money(income - expense).alias("savings")).alias(name)

    def listed(name: str) -> Column:
        return F.transform(F.sort_array(F.collect_list(name), asc=name != "months"), lambda x: x["_v"]).alias(name)

    return rows.groupBy("user_id").agg(
        F.bool_or("known").alias("known"),
        totals("amount", "totals"),
        totals("month_amount", "month_totals"),
        F.first("health", ignorenulls=True).alias("health"),
        F.coalesce(F.sum("unread"), F.lit(0)).alias("unread_alerts"),
        *[listed(name) for name in lists],
    ).filter("known").drop("known")


def latest_unread(alerts: DataFrame, k: int = 5) -> DataFrame:
    """Each user's ``k`` latest unread alerts, ranked."""
    latest = Window.partitionBy("user_id").orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())
    unread = alerts.filter(F.col("is_read") == F.lit(False))
    return unread.withColumn("rank", F.row_number().over(latest)).filter(F.col("rank") <= k)


def run_transaction_history(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return transaction_history(t.users, t.ledger, DEFAULT_MONTH)


def run_user_dashboard(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    amounts = ChangeRun(spark, "dashboard").write("monthly_amounts", monthly_amounts(t.ledger))
    return user_dashboard(t.users, t.ledger, amounts, t.budgets, t.alerts, DEFAULT_MONTH)


TRANSACTION_HISTORY_SQL = f"""
WITH r AS (SELECT id, user_id, date, amount, category FROM ledger WHERE strftime(date, '%Y-%m') = '{DEFAULT_MONTH}'),
s AS (
  SELECT u.id AS user_id,
         CAST(coalesce(sum(r.amount) FILTER (WHERE r.amount > 0), 0) AS DECIMAL(18,2)) AS income,
         CAST(coalesce(sum(-r.amount) FILTER (WHERE r.amount < 0), 0) AS DECIMAL(18,2)) AS expense,
         CAST(count(r.id) AS BIGINT) AS count
  FROM users u LEFT JOIN r ON r.user_id = u.id GROUP BY u.id),
c AS (SELECT user_id, category, CAST(sum(-amount) AS DECIMAL(18,2)) AS total, CAST(count(*) AS BIGINT) AS count
      FROM r WHERE amount < 0 GROUP BY 1, 2),
cl AS (SELECT user_id, list({{'category': category, 'total': total, 'count': count}}
                            ORDER BY total DESC, category ASC NULLS LAST) AS by_category FROM c GROUP BY 1),
rl AS (SELECT user_id, list({{'id': id, 'date': date, 'amount': amount, 'category': category}}
                            ORDER BY date DESC, id DESC) AS rows FROM r GROUP BY 1)
SELECT s.user_id, s.income, s.expense, CAST(s.income - s.expense AS DECIMAL(18,2)) AS savings, s.count,
       coalesce(cl.by_category, []) AS by_category, coalesce(rl.rows, []) AS rows
FROM s LEFT JOIN cl ON cl.user_id = s.user_id LEFT JOIN rl ON rl.user_id = s.user_id
"""

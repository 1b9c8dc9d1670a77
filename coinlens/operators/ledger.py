"""Per-user ledger summaries and listings.

Aggregations are keyed by ``user_id`` (plus month or category).  Spark's
partial aggregation combines rows before the shuffle, so a power user with a
large share of the ledger costs no more than any other key.  Full per-user
numberings use :func:`day_positions`, never one window over a whole user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens import DEFAULT_AS_OF, DEFAULT_MONTH
from coinlens.functions.dates import as_date, in_month, month_end, month_of, month_start, shift_month
from coinlens.functions.money import (
    MONEY,
    expense_value,
    income_value,
    money,
    percent_or_null,
    sum_money,
)
from coinlens.functions.numbering import day_positions
from coinlens.sources.tables import Tables


def with_month(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("month", month_of(F.col("date")))


def totals_by_user(ledger: DataFrame) -> DataFrame:
    """income, expense (positive) per user over the given ledger rows."""
    return ledger.groupBy("user_id").agg(
        sum_money(income_value(F.col("amount"))).alias("income"),
        sum_money(expense_value(F.col("amount"))).alias("expense"),
    )


def monthly_amounts(ledger: DataFrame) -> DataFrame:
    """The ledger reduced to a row per user, category, month and sign of the amount.

    ``amount`` is the sum and ``date`` the month's first day, so every job that only
    adds up amounts by user, category or month gives the same result on it."""
    keys = ["user_id", "category", F.trunc("date", "month").alias("date"), F.signum("amount").alias("_sign")]
    return ledger.groupBy(*keys).agg(money(F.sum("amount")).alias("amount")).drop("_sign")


def financial_summary(users: DataFrame, ledger: DataFrame) -> DataFrame:
    """All-time income, expense and savings per user; zeros without rows."""
    totals = totals_by_user(ledger.select("user_id", "amount"))
    joined = users.select(F.col("id").alias("user_id")).join(totals, "user_id", "left")
    income = F.coalesce("income", F.lit(0).cast(MONEY))
    expense = F.coalesce("expense", F.lit(0).cast(MONEY))
    return joined.select(
        "user_id",
        money(income).alias("income"),
        money(expense).alias("expense"),
        money(income - expense).alias("savings"),
    )


def expense_by_category(ledger: DataFrame) -> DataFrame:
    """All-time expense total per user and category (null is its own group)."""
    return (
        ledger.filter(F.col("amount") < 0)
        .groupBy("user_id", "category")
        .agg(money(F.sum(-F.col("amount"))).alias("total"))
    )


def monthly_expenses(ledger: DataFrame) -> DataFrame:
    """Expense total per user and month; months without expenses are absent."""
    return (
        with_month(ledger.filter(F.col("amount") < 0).select("user_id", "date", "amount"))
        .groupBy("user_id", "month")
        .agg(money(F.sum(-F.col("amount"))).alias("total"))
    )


def expense_by_month_category(ledger: DataFrame, month: str | None = None) -> DataFrame:
    """Expense total and row count per user, month and category."""
    rows = ledger.filter(F.col("amount") < 0)
    if month is not None:
        rows = rows.filter(in_month(F.col("date"), month))
    return (
        with_month(rows)
        .groupBy("user_id", "month", "category")
        .agg(money(F.sum(-F.col("amount"))).alias("total"), F.count(F.lit(1)).alias("count"))
    )


def monthly_summary(users: DataFrame, ledger: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """One month's income, expense, savings and savings rate per user."""
    rows = ledger.filter(in_month(F.col("date"), month)).select("user_id", "amount")
    summary = financial_summary(users, rows)
    return summary.select(
        "user_id",
        F.lit(month).alias("month"),
        "income",
        "expense",
        "savings",
        percent_or_null(F.col("savings"), F.col("income"), scale=1, out="decimal(10,1)").alias(
            "savings_rate"
        ),
    )


def transactions_by_month(ledger: DataFrame, month: str | None = None) -> DataFrame:
    """Ledger rows nested under (user, month), newest first, with a count.

    The nested list is the requested output shape; its size is that of one
    user's month.
    """
    rows = ledger if month is None else ledger.filter(in_month(F.col("date"), month))
    item = F.struct(
        F.col("date"), F.col("id"), F.col("amount"), F.col("description"), F.col("category"),
        F.col("is_auto_tagged"),
    )
    grouped = with_month(rows).groupBy("user_id", "month").agg(
        F.count(F.lit(1)).alias("count"),
        F.sort_array(F.collect_list(item), asc=False).alias("_items"),
    )
    return grouped.select(
        "user_id",
        "month",
        "count",
        F.transform(
            "_items",
            lambda r: F.struct(
                r["id"].alias("id"), r["date"].alias("date"), r["amount"].alias("amount"),
                r["description"].alias("description"), r["category"].alias("category"),
                r["is_auto_tagged"].alias("is_auto_tagged"),
            ),
        ).alias("transactions"),
    )


def available_months(ledger: DataFrame) -> DataFrame:
    """Distinct (user, month) pairs with any ledger row."""
    return with_month(ledger.select("user_id", "date")).select("user_id", "month").distinct()


def user_transactions(ledger: DataFrame, user_ids: list[int] | None = None) -> DataFrame:
    """Ledger rows of chosen users, numbered newest date first, then id."""
    rows = ledger.select("id", "user_id", "amount", "description", "category", "date")
    if user_ids is not None:
        rows = rows.filter(F.col("user_id").isin(list(user_ids)))
    numbered = day_positions(rows, "user_id", "date", "id", descending=True)
    return numbered.select(
        "id", "user_id", "amount", "description", "category", "date", F.col("position").cast("bigint")
    )


def recent_transactions(ledger: DataFrame, k: int = 5) -> DataFrame:
    """Each user's k latest rows by date (ties: higher id first).

    ``row_number() <= k`` is planned as a per-partition group limit before the
    shuffle, so only k rows per user and task cross the network.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("date").desc(), F.col("id").desc())
    return (
        ledger.select("user_id", "id", "date", "amount", "description", "category")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("user_id", "rank", "id", "date", "amount", "description", "category")
    )


def time_series(ledger: DataFrame) -> DataFrame:
    """Per-user series with absolute amounts, numbered oldest first."""
    rows = ledger.select("id", "user_id", "date", F.abs("amount").cast(MONEY).alias("amount_abs"))
    numbered = day_positions(rows, "user_id", "date", "id")
    return numbered.select("id", "user_id", "date", "amount_abs", F.col("position").cast("bigint"))


def transaction_features(ledger: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Absolute amount, calendar features and spending level per ledger row."""
    day = F.coalesce(F.col("date"), F.lit(as_date(as_of)))
    amount_abs = F.abs("amount").cast(MONEY)
    return ledger.select(
        "id",
        amount_abs.alias("amount_abs"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        F.quarter(day).alias("quarter"),
        F.weekday(day).alias("weekday"),
        (F.weekday(day) >= 5).alias("is_weekend"),
        F.when(amount_abs < 1000, "Low").when(amount_abs < 5000, "Medium").otherwise("High").alias("level"),
    )


def month_slice(ledger: DataFrame, as_of: str = DEFAULT_AS_OF, offset: int = 0) -> DataFrame:
    """Ledger rows of the calendar month ``offset`` months from ``as_of``."""
    month = shift_month(as_of[:7], offset)
    first, last = month_start(month), month_end(month)
    return ledger.filter(F.col("date").between(F.lit(first), F.lit(last))).select(
        "id", "user_id", "date", "amount", F.lit(first).alias("month_start"), F.lit(last).alias("month_end")
    )


# Runners: read the tables under ``base_dir`` and apply the default parameters.

def run_financial_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return financial_summary(t.users, t.ledger)


def run_expense_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return expense_by_category(Tables(spark, base_dir).ledger)


def run_monthly_expenses(spark: SparkSession, base_dir: str) -> DataFrame:
    return monthly_expenses(Tables(spark, base_dir).ledger)


def run_expense_by_month_category(spark: SparkSession, base_dir: str) -> DataFrame:
    return expense_by_month_category(Tables(spark, base_dir).ledger)


def run_monthly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return monthly_summary(t.users, t.ledger, DEFAULT_MONTH)


def run_transactions_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return transactions_by_month(Tables(spark, base_dir).ledger)


def run_available_months(spark: SparkSession, base_dir: str) -> DataFrame:
    return available_months(Tables(spark, base_dir).ledger)


def run_user_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_transactions(Tables(spark, base_dir).ledger)


def run_recent_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return recent_transactions(Tables(spark, base_dir).ledger)


def run_time_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return time_series(Tables(spark, base_dir).ledger)


def run_transaction_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return transaction_features(Tables(spark, base_dir).ledger)


def run_month_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    return month_slice(Tables(spark, base_dir).ledger, DEFAULT_AS_OF, -1)


# Reference SQL (DuckDB, tables as views) for the default parameters.

FINANCIAL_SUMMARY_SQL = """
SELECT u.id AS user_id,
       CAST(coalesce(sum(CASE WHEN l.amount > 0 THEN l.amount END), 0) AS DECIMAL(18,2)) AS income,
       CAST(coalesce(sum(CASE WHEN l.amount < 0 THEN -l.amount END), 0) AS DECIMAL(18,2)) AS expense,
       CAST(coalesce(sum(CASE WHEN l.amount > 0 THEN l.amount END), 0)
          - coalesce(sum(CASE WHEN l.amount < 0 THEN -l.amount END), 0) AS DECIMAL(18,2)) AS savings
FROM users u LEFT JOIN ledger l ON l.user_id = u.id
GROUP BY u.id
"""

EXPENSE_BY_CATEGORY_SQL = """
SELECT user_id, category, CAST(sum(-amount) AS DECIMAL(18,2)) AS total
FROM ledger WHERE amount < 0 GROUP BY user_id, category
"""

MONTHLY_EXPENSES_SQL = """
SELECT user_id, strftime(date, '%Y-%m') AS month, CAST(sum(-amount) AS DECIMAL(18,2)) AS total
FROM ledger WHERE amount < 0 GROUP BY 1, 2
"""

EXPENSE_BY_MONTH_CATEGORY_SQL = """
SELECT user_id, strftime(date, '%Y-%m') AS month, category,
       CAST(sum(-amount) AS DECIMAL(18,2)) AS total, CAST(count(*) AS BIGINT) AS count
FROM ledger WHERE amount < 0 GROUP BY 1, 2, 3
"""

MONTHLY_SUMMARY_SQL = f"""
WITH t AS (
  SELECT u.id AS user_id,
         CAST(coalesce(sum(CASE WHEN l.amount > 0 THEN l.amount END), 0) AS DECIMAL(18,2)) AS income,
         CAST(coalesce(sum(CASE WHEN l.amount < 0 THEN -l.amount END), 0) AS DECIMAL(18,2)) AS expense
  FROM users u LEFT JOIN ledger l
    ON l.user_id = u.id AND strftime(l.date, '%Y-%m') = '{DEFAULT_MONTH}'
  GROUP BY u.id)
SELECT user_id, '{DEFAULT_MONTH}' AS month, income, expense,
       CAST(income - expense AS DECIMAL(18,2)) AS savings,
       CASE WHEN income = 0 THEN NULL ELSE CAST(CAST(
         sign(CAST((income - expense) * 100 AS HUGEINT)) *
         ((2000 * abs(CAST((income - expense) * 100 AS HUGEINT)) + CAST(income * 100 AS HUGEINT))
          // (2 * CAST(income * 100 AS HUGEINT))) AS DECIMAL(38,0)) * 0.1 AS DECIMAL(10,1)) END AS savings_rate
FROM t
"""

AVAILABLE_MONTHS_SQL = """
SELECT DISTINCT user_id, strftime(date, '%Y-%m') AS month FROM ledger
"""

USER_TRANSACTIONS_SQL = """
SELECT id, user_id, amount, description, category, date,
       row_number() OVER (PARTITION BY user_id ORDER BY date DESC, id DESC) AS position
FROM ledger
"""

RECENT_TRANSACTIONS_SQL = """
SELECT user_id, CAST(rank AS INTEGER) AS rank, id, date, amount, description, category FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY date DESC, id DESC) AS rank FROM ledger)
WHERE rank <= 5
"""

TIME_SERIES_SQL = """
SELECT id, user_id, date, CAST(abs(amount) AS DECIMAL(18,2)) AS amount_abs,
       row_number() OVER (PARTITION BY user_id ORDER BY date, id) AS position
FROM ledger
"""

TRANSACTION_FEATURES_SQL = """
SELECT id, CAST(abs(amount) AS DECIMAL(18,2)) AS amount_abs,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(isodow(date) - 1 AS INTEGER) AS weekday, isodow(date) >= 6 AS is_weekend,
       CASE WHEN abs(amount) < 1000 THEN 'Low' WHEN abs(amount) < 5000 THEN 'Medium' ELSE 'High' END AS level
FROM ledger
"""

MONTH_SLICE_SQL = f"""
SELECT id, user_id, date, amount, DATE '{month_start(shift_month(DEFAULT_AS_OF[:7], -1))}' AS month_start,
       DATE '{month_end(shift_month(DEFAULT_AS_OF[:7], -1))}' AS month_end
FROM ledger
WHERE date BETWEEN DATE '{month_start(shift_month(DEFAULT_AS_OF[:7], -1))}'
               AND DATE '{month_end(shift_month(DEFAULT_AS_OF[:7], -1))}'
"""


def delete_transactions(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Remove ledger rows matched by a request on both id and owner.

    Corrections pointing at removed rows live in their own table and stay."""
    keys = requests.select("id", "user_id").distinct()
    return ledger.join(keys, ["id", "user_id"], "left_anti")

"""Budgets: spending against monthly category limits, and budget upkeep.

Spending is reduced to one row per (user, category[, month]) before it meets
the budgets table, so every join here is between two aggregates and never
touches raw ledger rows twice.  Month filters are date ranges that reach the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens import DEFAULT_AS_OF, DEFAULT_MONTH
from coinlens.functions.dates import in_month, month_of, shift_month
from coinlens.functions.money import MONEY, PERCENT, money, percent, wide_percent
from coinlens.functions.duckdb_sql import sql_pct
from coinlens.functions.parse import is_number, is_positive, to_money
from coinlens.functions.text import trim_space
from coinlens.sources.changes import ChangeRun
from coinlens.sources.tables import Tables


def month_spending(ledger: DataFrame, month: str) -> DataFrame:
    """Expense total per (user, category) for rows dated in ``month``."""
    return (
        ledger.filter(in_month(F.col("date"), month) & (F.col("amount") < 0))
        .groupBy("user_id", "category")
        .agg(money(F.sum(-F.col("amount"))).alias("spent"))
    )


def spending_by_month(ledger: DataFrame) -> DataFrame:
    """Expense total per (user, category, month) over the whole ledger."""
    return (
        ledger.filter(F.col("amount") < 0)
        .withColumn("month", month_of(F.col("date")))
        .groupBy("user_id", "category", "month")
        .agg(money(F.sum(-F.col("amount"))).alias("spent"))
    )


def status_of(percentage) -> F.Column:
    return F.when(percentage >= 100, "Critical").when(percentage >= 80, "Warning").otherwise("OK")


def month_usage(budgets: DataFrame, ledger: DataFrame, month: str) -> DataFrame:
    """Per budget of ``month``: spending, status, and usage as a ratio of any size."""
    spent = month_spending(ledger, month)
    rows = budgets.filter(F.col("month") == month).join(spent, ["user_id", "category"], "left")
    spent_col = F.coalesce(F.col("spent"), F.lit(0).cast(MONEY))
    pct = wide_percent(spent_col, F.col("limit_amount"))
    return rows.select(
        F.col("id").alias("budget_id"),
        "user_id",
        "category",
        "month",
        "limit_amount",
        money(spent_col).alias("spent"),
        money(F.col("limit_amount") - spent_col).alias("remaining"),
        pct.alias("usage"),
        pct.try_cast(PERCENT).alias("percentage"),
        status_of(pct).alias("status"),
    )


def budget_status(budgets: DataFrame, ledger: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """Per budget of ``month``: limit, spent, remaining, percentage and status.

    A percentage too large for its column is null; the status still holds."""
    return month_usage(budgets, ledger, month).drop("usage")


def budget_usage(budgets: DataFrame, ledger: DataFrame) -> DataFrame:
    """Usage percentage for every key with a budget or with spending."""
    spent = spending_by_month(ledger).filter(F.col("category").isNotNull())
    keys = budgets.select("user_id", "category", "month", "limit_amount")
    rows = keys.join(spent, ["user_id", "category", "month"], "full_outer")
    spent_col = F.coalesce(F.col("spent"), F.lit(0).cast(MONEY))
    return rows.select(
        "user_id",
        "category",
        "month",
        money(spent_col).alias("spent"),
        "limit_amount",
        percent(spent_col, F.col("limit_amount")).alias("percentage"),
    )


def category_spending(ledger: DataFrame, budgets: DataFrame) -> DataFrame:
    """Expense total per (user, category, month), 0 for budgeted keys without rows.

    Null categories stay a group of their own and never meet a budget."""
    spent = spending_by_month(ledger)
    keys = budgets.select("user_id", "category", "month").distinct()
    rows = spent.join(keys, ["user_id", "category", "month"], "full_outer")
    return rows.select(
        "user_id", "category", "month", money(F.coalesce("spent", F.lit(0))).alias("spent")
    )


def last_month_spending(budgets: DataFrame, ledger: DataFrame, month: str = DEFAULT_MONTH) -> DataFrame:
    """For each budget of ``month``: spending in that category the calendar month before."""
    previous = shift_month(month, -1)
    spent = month_spending(ledger, previous)
    rows = budgets.filter(F.col("month") == month).join(spent, ["user_id", "category"], "left")
    return rows.select(
        F.col("id").alias("budget_id"),
        "user_id",
        "category",
        F.lit(previous).alias("previous_month"),
        money(F.coalesce("spent", F.lit(0))).alias("spent"),
    )


def budgets_for_month(budgets: DataFrame, month: str = DEFAULT_MONTH, category: str | None = None) -> DataFrame:
    """Budgets of ``month``, optionally only those of ``category`` (exact match)."""
    rows = budgets.filter(F.col("month") == month)
    if category is not None:
        rows = rows.filter(F.col("category") == category)
    return rows.select("id", "user_id", "category", "limit_amount", "month", "created_at", "updated_at")


def budget_breaches(
    budgets: DataFrame, ledger: DataFrame, month: str = DEFAULT_MONTH, threshold: float = 80
) -> DataFrame:
    """Budgets of ``month`` whose rounded usage reaches ``threshold`` percent."""
    usage = month_usage(budgets, ledger, month)
    return usage.filter(F.col("usage") >= F.lit(threshold)).select(
        "budget_id", "user_id", "category", "percentage"
    )


def unread_counts(alerts: DataFrame) -> DataFrame:
    """Number of alerts with ``is_read = false`` per user (null is not unread)."""
    return alerts.groupBy("user_id").agg(F.count_if(F.col("is_read") == F.lit(False)).alias("unread"))


def budget_overview(
    budgets: DataFrame, ledger: DataFrame, alerts: DataFrame, month: str = DEFAULT_MONTH
) -> DataFrame:
    """Per user with budgets in ``month``: counts by status and unread alerts."""
    status = budget_status(budgets, ledger, month)
    per_user = status.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("budgets"),
        F.count_if(F.col("status") == "OK").alias("ok"),
        F.count_if(F.col("status") == "Warning").alias("warning"),
        F.count_if(F.col("status") == "Critical").alias("critical"),
    )
    return per_user.join(unread_counts(alerts), "user_id", "left").select(
        "user_id", "budgets", "ok", "warning", "critical",
        F.coalesce("unread", F.lit(0)).cast("bigint").alias("unread"),
    )


def budget_request_checks(requests: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Requests with their normalised key, parsed limit and first failed rule."""
    category = trim_space(F.col("category"))
    limit_text = F.col("limit_amount")
    reason = (
        F.when(F.coalesce(category, F.lit("")) == "", F.lit("category_empty"))
        .when(~is_number(limit_text), F.lit("limit_not_numeric"))
        .when(~is_positive(limit_text), F.lit("limit_not_positive"))
        .when(to_money(limit_text).isNull(), F.lit("limit_too_large"))
    )
    return requests.select(
        "request_id",
        "user_id",
        category.alias("category"),
        F.coalesce(F.col("month"), F.lit(as_of[:7])).alias("month"),
        to_money(limit_text).alias("limit_value"),
        "submitted_at",
        reason.alias("reason"),
    )


def upsert_budgets(budgets: DataFrame, requests: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Apply valid budget requests: the latest request per key sets its limit.

    Existing keys keep id and timestamps; new keys get id = current max id +
    request id (unique, and stable when the same requests are applied again)
    and both timestamps from the winning request.
    """
    valid = budget_request_checks(requests, as_of).filter(F.col("reason").isNull())
    winners = valid.groupBy("user_id", "category", "month").agg(
        F.max(F.struct("submitted_at", "request_id", "limit_value")).alias("w")
    ).select("user_id", "category", "month", "w.*")
    max_id = budgets.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_max_id"))
    current = budgets.select(
        "id", "user_id", "category", "limit_amount", "month", "created_at", "updated_at"
    )
    merged = current.join(winners, ["user_id", "category", "month"], "full_outer").crossJoin(max_id)
    is_new = F.col("id").isNull()
    return merged.select(
        F.when(is_new, F.col("_max_id") + F.col("request_id")).otherwise(F.col("id")).alias("id"),
        "user_id",
        "category",
        F.coalesce(F.col("limit_value"), F.col("limit_amount")).cast(MONEY).alias("limit_amount"),
        "month",
        F.when(is_new, F.col("submitted_at")).otherwise(F.col("created_at")).alias("created_at"),
        F.when(is_new, F.col("submitted_at")).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def budget_request_quarantine(requests: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Invalid budget requests with the rule they failed."""
    return budget_request_checks(requests, as_of).filter(F.col("reason").isNotNull())


def delete_budgets(budgets: DataFrame, requests: DataFrame) -> DataFrame:
    """Remove budgets matched by a request on both id and owner."""
    keys = requests.select("id", "user_id").distinct()
    return budgets.join(keys, ["id", "user_id"], "left_anti")


def run_budget_status(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return budget_status(t.budgets, t.ledger, DEFAULT_MONTH)


def run_budget_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return budget_usage(t.budgets, t.ledger)


def run_category_spending(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return category_spending(t.ledger, t.budgets)


def run_last_month_spending(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return last_month_spending(t.budgets, t.ledger, DEFAULT_MONTH)


def run_budgets_for_month(spark: SparkSession, base_dir: str) -> DataFrame:
    return budgets_for_month(Tables(spark, base_dir).budgets, DEFAULT_MONTH)


def run_budget_breaches(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return budget_breaches(t.budgets, t.ledger, DEFAULT_MONTH)


def run_budget_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return budget_overview(t.budgets, t.ledger, t.alerts, DEFAULT_MONTH)


def run_upsert_budgets(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    run = ChangeRun(spark, "budget-requests")
    run.write("quarantine", budget_request_quarantine(t.budget_requests, DEFAULT_AS_OF))
    return run.write("budgets", upsert_budgets(t.budgets, t.budget_requests, DEFAULT_AS_OF))


_SPENT_M = f"""
  SELECT user_id, category, sum(-amount) AS spent FROM ledger
  WHERE amount < 0 AND strftime(date, '%Y-%m') = '{DEFAULT_MONTH}' GROUP BY 1, 2"""

BUDGET_STATUS_SQL = f"""
WITH s AS ({_SPENT_M}),
b AS (
  SELECT b.id, b.user_id, b.category, b.month, b.limit_amount,
         CAST(coalesce(s.spent, 0) AS DECIMAL(18,2)) AS spent
  FROM budgets b LEFT JOIN s ON s.user_id = b.user_id AND s.category = b.category
  WHERE b.month = '{DEFAULT_MONTH}'),
p AS (SELECT *, {sql_pct('spent', 'limit_amount')} AS percentage FROM b)
SELECT id AS budget_id, user_id, category, month, limit_amount, spent,
       CAST(limit_amount - spent AS DECIMAL(18,2)) AS remaining, percentage,
       CASE WHEN percentage >= 100 THEN 'Critical' WHEN percentage >= 80 THEN 'Warning' ELSE 'OK' END AS status
FROM p
"""

BUDGET_USAGE_SQL = f"""
WITH s AS (
  SELECT user_id, category, strftime(date, '%Y-%m') AS month, sum(-amount) AS spent
  FROM ledger WHERE amount < 0 AND category IS NOT NULL GROUP BY 1, 2, 3),
j AS (
  SELECT coalesce(b.user_id, s.user_id) AS user_id, coalesce(b.category, s.category) AS category,
         coalesce(b.month, s.month) AS month, CAST(coalesce(s.spent, 0) AS DECIMAL(18,2)) AS spent,
         b.limit_amount
  FROM budgets b FULL OUTER JOIN s
    ON s.user_id = b.user_id AND s.category = b.category AND s.month = b.month)
SELECT user_id, category, month, spent, limit_amount, {sql_pct('spent', 'limit_amount')} AS percentage FROM j
"""

CATEGORY_SPENDING_SQL = """
WITH s AS (
  SELECT user_id, category, strftime(date, '%Y-%m') AS month, sum(-amount) AS spent
  FROM ledger WHERE amount < 0 GROUP BY 1, 2, 3)
SELECT coalesce(s.user_id, b.user_id) AS user_id, coalesce(s.category, b.category) AS category,
       coalesce(s.month, b.month) AS month, CAST(coalesce(s.spent, 0) AS DECIMAL(18,2)) AS spent
FROM s FULL OUTER JOIN (SELECT DISTINCT user_id, category, month FROM budgets) b
  ON s.user_id = b.user_id AND s.category = b.category AND s.month = b.month
"""

LAST_MONTH_SPENDING_SQL = f"""
WITH s AS (
  SELECT user_id, category, sum(-amount) AS spent FROM ledger
  WHERE amount < 0 AND strftime(date, '%Y-%m') = '{shift_month(DEFAULT_MONTH, -1)}' GROUP BY 1, 2)
SELECT b.id AS budget_id, b.user_id, b.category, '{shift_month(DEFAULT_MONTH, -1)}' AS previous_month,
       CAST(coalesce(s.spent, 0) AS DECIMAL(18,2)) AS spent
FROM budgets b LEFT JOIN s ON s.user_id = b.user_id AND s.category = b.category
WHERE b.month = '{DEFAULT_MONTH}'
"""

BUDGETS_FOR_MONTH_SQL = f"""
SELECT id, user_id, category, limit_amount, month, created_at, updated_at
FROM budgets WHERE month = '{DEFAULT_MONTH}'
"""

BUDGET_BREACHES_SQL = f"""
SELECT budget_id, user_id, category, percentage FROM ({BUDGET_STATUS_SQL}) WHERE percentage >= 80
"""

BUDGET_OVERVIEW_SQL = f"""
WITH st AS ({BUDGET_STATUS_SQL}),
u AS (SELECT user_id, count(*) FILTER (WHERE is_read = false) AS unread FROM alerts GROUP BY 1)
SELECT st.user_id, CAST(count(*) AS BIGINT) AS budgets,
       CAST(count(*) FILTER (WHERE status = 'OK') AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE status = 'Warning') AS BIGINT) AS warning,
       CAST(count(*) FILTER (WHERE status = 'Critical') AS BIGINT) AS critical,
       CAST(coalesce(max(u.unread), 0) AS BIGINT) AS unread
FROM st LEFT JOIN u ON u.user_id = st.user_id
GROUP BY st.user_id
"""

_TRIM = r"regexp_replace({x}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"

UPSERT_BUDGETS_SQL = f"""
WITH r AS (
  SELECT request_id, user_id, {_TRIM.format(x='category')} AS c, coalesce(month, '{DEFAULT_AS_OF[:7]}') AS m,
         {_TRIM.format(x='limit_amount')} AS l, submitted_at
  FROM budget_requests),
v AS (
  SELECT *, CAST(l AS DECIMAL(18,2)) AS lim FROM r
  WHERE c IS NOT NULL AND c <> ''
    AND regexp_full_match(l, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND CAST(l AS DOUBLE) > 0),
w AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, c, m
                                             ORDER BY submitted_at DESC, request_id DESC) AS rn FROM v)
  WHERE rn = 1),
mx AS (SELECT coalesce(max(id), 0) AS mx FROM budgets)
SELECT coalesce(b.id, mx.mx + w.request_id) AS id, coalesce(b.user_id, w.user_id) AS user_id,
       coalesce(b.category, w.c) AS category, coalesce(w.lim, b.limit_amount) AS limit_amount,
       coalesce(b.month, w.m) AS month,
       CASE WHEN b.id IS NULL THEN w.submitted_at ELSE b.created_at END AS created_at,
       CASE WHEN b.id IS NULL THEN w.submitted_at ELSE b.updated_at END AS updated_at
FROM budgets b FULL OUTER JOIN w ON b.user_id = w.user_id AND b.category = w.c AND b.month = w.m
CROSS JOIN mx
"""

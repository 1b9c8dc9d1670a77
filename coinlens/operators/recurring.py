"""Recurring bills: listing, countdown, validation and posting due bills.

Posting expands each active rule into the days of a date range whose day of
month matches its billing day.  The expansion is a join between the rules and
a calendar of the range (one row per day, so its size is bounded by the range
and it is broadcast), followed by an anti-join to the ledger on the posting
key, which makes the job idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens import DEFAULT_AS_OF
from coinlens.functions.dates import as_date
from coinlens.functions.money import MONEY
from coinlens.functions.numbering import group_positions, with_new_ids
from coinlens.functions.text import trim_space
from coinlens.sources.changes import ChangeRun
from coinlens.sources.tables import Tables

POSTING_KEY = ["user_id", "date", "amount", "category"]


def active_recurring(rules: DataFrame) -> DataFrame:
    """Active rules (null is inactive), numbered per user by billing day, id."""
    rows = rules.filter(F.col("active") == F.lit(True)).select(
        "id", "user_id", "title", "amount", "category", "billing_day"
    )
    numbered = group_positions(rows, ["user_id"], "billing_day", ["id"])
    return numbered.select(
        "id", "user_id", "title", "amount", "category", "billing_day", F.col("position").cast("int")
    )


def billing_countdown(rules: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Days from ``as_of`` until each active rule next bills.

    This month's billing day if it is still ahead (or today); otherwise the
    day ``min(billing_day, 28)`` of next month."""
    day0 = F.lit(as_date(as_of))
    today = F.dayofmonth(day0)
    next_month_day = F.date_add(F.last_day(day0), F.least(F.col("billing_day"), F.lit(28)))
    days = F.when(F.col("billing_day") - today >= 0, F.col("billing_day") - today).otherwise(
        F.datediff(next_month_day, day0)
    )
    return rules.filter(F.col("active") == F.lit(True)).select(
        "id", "user_id", "billing_day", days.cast("int").alias("days")
    )


def calendar(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per day of [start, end] with its day of month."""
    first, last = as_date(start), as_date(end)
    span = (last - first).days
    if span < 0:
        raise ValueError(f"the posting range ends before it starts: {start} to {end}")
    return spark.range(span + 1).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias("date")
    ).withColumn("_dom", F.dayofmonth("date"))


def post_recurring(
    spark: SparkSession,
    rules: DataFrame,
    ledger: DataFrame,
    start: str = DEFAULT_AS_OF,
    end: str | None = None,
) -> DataFrame:
    """Postings for active rules due in [start, end], once per posting key.

    Rules alike in (user, date, amount, category) post once, under the lowest
    rule id; keys already in the ledger (nulls equal) are skipped."""
    days = F.broadcast(calendar(spark, start, end or start))
    due = (
        rules.filter(F.col("active") == F.lit(True))
        .join(days, F.col("billing_day") == F.col("_dom"))
        .select(
            F.col("id").alias("rule_id"), "user_id", "date",
            (-F.col("amount")).cast(MONEY).alias("amount"), "category",
            F.concat(F.lit("Recurring: "), F.col("title")).alias("description"),
        )
    )
    first = Window.partitionBy(*POSTING_KEY)
    due = due.withColumn("_win", F.min("rule_id").over(first)).filter(
        F.col("rule_id") == F.col("_win")
    ).drop("_win")
    existing = ledger.filter(F.col("date").between(as_date(start), as_date(end or start))).select(*POSTING_KEY)
    cond = [due[c].eqNullSafe(existing[c]) for c in POSTING_KEY]
    return due.join(existing, cond, "left_anti").select(
        "rule_id", "user_id", "date", "amount", "category", "description",
        F.lit(True).alias("is_auto_tagged"),
    )


def postings_as_ledger_rows(postings: DataFrame, ledger: DataFrame, entered_at: str) -> DataFrame:
    """Ledger rows for postings: ids continue after the current maximum, numbered in many tasks."""
    return with_new_ids(postings, ["rule_id", "date"], ledger).select(
        "id",
        "user_id", "amount", "description", "category", "date", "is_auto_tagged",
        F.lit(entered_at).cast("timestamp").alias("created_at"),
    )


def validate_recurring(rules: DataFrame) -> DataFrame:
    """First failed rule of each recurring rule, as the add form checks them."""
    title = trim_space(F.col("title"))
    category = trim_space(F.coalesce(F.col("category"), F.lit("")))
    failure = (
        F.when(F.coalesce(F.length(title), F.lit(0)) < 2, F.lit("title_too_short"))
        .when(F.col("amount") <= 0, F.lit("amount_not_positive"))
        .when(F.col("amount") > 10_000_000, F.lit("amount_too_large"))
        .when(F.length(category) < 2, F.lit("category_too_short"))
        .when(~F.col("billing_day").between(1, 31), F.lit("billing_day_out_of_range"))
    )
    return rules.select("id", failure.isNull().alias("valid"), failure.alias("failure"))


def append_recurring(rules: DataFrame, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append valid candidate rules as active, trimmed; return (table, quarantine)."""
    checked = candidates.join(validate_recurring(candidates), "id")
    valid = checked.filter("valid").select(
        "id", "user_id", trim_space(F.col("title")).alias("title"), "amount",
        trim_space(F.col("category")).alias("category"), "billing_day",
        F.lit(True).alias("active"), "created_at",
    )
    quarantine = checked.filter(~F.col("valid")).drop("valid")
    return rules.unionByName(valid.select(*rules.columns)), quarantine


def deactivate_recurring(rules: DataFrame, requests: DataFrame) -> DataFrame:
    """Soft-delete rules matched by a request on both id and owner."""
    hits = requests.select("id", "user_id").distinct().withColumn("_hit", F.lit(True))
    active = F.when(F.col("_hit"), F.lit(False)).otherwise(F.col("active"))
    return rules.join(hits, ["id", "user_id"], "left").withColumn("active", active).select(rules.columns)


def run_active_recurring(spark: SparkSession, base_dir: str) -> DataFrame:
    return active_recurring(Tables(spark, base_dir).recurring_expenses)


def run_billing_countdown(spark: SparkSession, base_dir: str) -> DataFrame:
    return billing_countdown(Tables(spark, base_dir).recurring_expenses, DEFAULT_AS_OF)


def run_validate_recurring(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = Tables(spark, base_dir).recurring_expenses
    run = ChangeRun(spark, "recurring-rules")
    appended, quarantine = append_recurring(rules.limit(0), rules)
    run.write("recurring_expenses_appended", with_new_ids(appended.withColumnRenamed("id", "_old"), ["_old"], rules).drop("_old"))
    run.write("quarantine", quarantine)
    return validate_recurring(rules)


DEFAULT_POSTING_START = (as_date(DEFAULT_AS_OF).replace(day=1)).isoformat()


def run_post_recurring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings due over the month of the default run date."""
    t = Tables(spark, base_dir)
    run = ChangeRun(spark, "recurring-postings")
    due = post_recurring(spark, t.recurring_expenses, t.ledger, DEFAULT_POSTING_START, DEFAULT_AS_OF)
    postings = run.write("postings", due)
    run.write("ledger_appended", postings_as_ledger_rows(postings, t.ledger, DEFAULT_AS_OF))
    return postings


ACTIVE_RECURRING_SQL = """
SELECT id, user_id, title, amount, category, billing_day,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY billing_day, id) AS INTEGER) AS position
FROM recurring_expenses WHERE active = true
"""

BILLING_COUNTDOWN_SQL = f"""
SELECT id, user_id, billing_day,
  CAST(CASE WHEN billing_day - day(DATE '{DEFAULT_AS_OF}') >= 0 THEN billing_day - day(DATE '{DEFAULT_AS_OF}')
       ELSE date_diff('day', DATE '{DEFAULT_AS_OF}',
             last_day(DATE '{DEFAULT_AS_OF}') + least(billing_day, 28)) END AS INTEGER) AS days
FROM recurring_expenses WHERE active = true
"""

VALIDATE_RECURRING_SQL = r"""
WITH r AS (
  SELECT id, amount, billing_day,
         regexp_replace(title, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS t,
         regexp_replace(coalesce(category, ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS c
  FROM recurring_expenses),
f AS (
  SELECT id, CASE WHEN length(t) < 2 THEN 'title_too_short'
                  WHEN amount <= 0 THEN 'amount_not_positive'
                  WHEN amount > 10000000 THEN 'amount_too_large'
                  WHEN length(c) < 2 THEN 'category_too_short'
                  WHEN billing_day NOT BETWEEN 1 AND 31 THEN 'billing_day_out_of_range' END AS failure
  FROM r)
SELECT id, failure IS NULL AS valid, failure FROM f
"""

POST_RECURRING_SQL = f"""
WITH d AS (SELECT CAST(x AS DATE) AS date FROM generate_series(DATE '{DEFAULT_POSTING_START}',
                                                              DATE '{DEFAULT_AS_OF}', INTERVAL 1 DAY) g(x)),
c AS (
  SELECT r.id AS rule_id, r.user_id, d.date, CAST(-r.amount AS DECIMAL(18,2)) AS amount, r.category,
         'Recurring: ' || r.title AS description
  FROM recurring_expenses r JOIN d ON day(d.date) = r.billing_day WHERE r.active = true),
w AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, date, amount, category ORDER BY rule_id) AS rn FROM c)
SELECT rule_id, user_id, date, amount, category, description, true AS is_auto_tagged
FROM w WHERE rn = 1 AND NOT EXISTS (
  SELECT 1 FROM ledger l WHERE l.user_id = w.user_id AND l.date = w.date AND l.amount = w.amount
    AND l.category IS NOT DISTINCT FROM w.category)
"""

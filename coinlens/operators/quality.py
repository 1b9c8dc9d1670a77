"""Data-quality checks of raw input, as the entry forms apply them.

Each check returns every row with the rules it failed; callers split valid
rows from a quarantine that keeps the failures for inspection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens import DEFAULT_AS_OF
from coinlens.functions.dates import as_date
from coinlens.functions.money import MONEY
from coinlens.functions.parse import is_number, to_double, to_ymd_date
from coinlens.functions.text import trim_space
from coinlens.sources.changes import ChangeRun
from coinlens.sources.tables import Tables

# Largest amount the entry form accepts.
MAX_AMOUNT = 10_000_000
# An email: local part of ASCII letters, digits and . _ % + -, '@', a domain,
# a dot and a top-level part of two or more ASCII letters.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$"


def failures(*rules: tuple[str, Column]) -> Column:
    """Array of the names of the rules whose condition is true, in order."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))


def line_failures(as_of: str = DEFAULT_AS_OF) -> Column:
    """The entry rules that an uploaded line fails (uploads carry no category)."""
    desc_len = F.length("description")
    numeric = is_number(F.col("amount"))
    value = to_double(F.col("amount"))
    day = to_ymd_date(F.col("txn_date"))
    return failures(
        ("description_length", F.col("description").isNull() | ~desc_len.between(2, 255)),
        ("amount_not_numeric", ~numeric),
        ("amount_not_positive", numeric & (value <= 0)),
        ("amount_too_large", numeric & (value > MAX_AMOUNT)),
        ("date_invalid", day.isNull()),
        ("date_in_future", day > F.lit(as_date(as_of))),
    )


def validate_transactions(lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every failed entry rule per uploaded line."""
    return checks_of(lines.withColumn("failures", line_failures(as_of)), ["upload_id", "line_no"])


def _signup_name() -> Column:
    return trim_space(F.coalesce(F.col("name"), F.lit("")))


def _signup_email() -> Column:
    return trim_space(F.coalesce(F.col("email"), F.lit("")))


def signup_failures() -> Column:
    """The registration rules that a sign-up request fails."""
    return failures(
        ("name_too_short", F.length(_signup_name()) < 2),
        ("name_too_long", F.length(_signup_name()) > 100),
        ("email_invalid", ~_signup_email().rlike(EMAIL_PATTERN)),
    )


def signup_fields(requests: DataFrame) -> DataFrame:
    """Requests with trimmed name and email (null read as empty) and failures."""
    return requests.select(
        "request_id", "requested_at", F.col("name").alias("_raw_name"),
        _signup_name().alias("name"), _signup_email().alias("email"), signup_failures().alias("failures"),
    )


def validate_users(requests: DataFrame) -> DataFrame:
    """Every failed registration rule per sign-up request."""
    return checks_of(requests.withColumn("failures", signup_failures()), ["request_id"])


def checks_of(judged: DataFrame, keys: list[str]) -> DataFrame:
    """``keys, valid, failures`` of rows that carry their ``failures``."""
    return judged.select(*keys, (F.size("failures") == 0).alias("valid"), "failures")


def split_by_rules(run: ChangeRun, rows: DataFrame, failed: Column, keys: list[str]) -> DataFrame:
    """Writes valid rows and a quarantine with the failed rules; returns every row's check.

    Each row is judged once, by itself, and written with its ``failures``; both parts are
    filters of that table, so nothing is joined and no task holds more than it streams."""
    judged = run.write("checks", rows.withColumn("failures", failed))
    run.write("valid", judged.filter(F.size("failures") == 0).drop("failures"))
    run.write("quarantine", judged.filter(F.size("failures") > 0))
    return checks_of(judged, keys)


def double_entries(ledger: DataFrame) -> DataFrame:
    """Ledger entries booked more than once, as after a repeated upload.

    Rows with the same user, date, amount and description are one entry, whatever
    category they were given.  ``extra_ids`` are all of its ids but the lowest,
    ``extra_amount`` is what they add to the user's totals (null if that is too
    large for the column).  Nothing is deleted: like purchases on a day can be real.
    """
    entry = ["user_id", "date", "amount", "description"]
    ids = ledger.groupBy(*entry).agg(F.sort_array(F.collect_list("id")).alias("_ids")).filter(F.size("_ids") > 1)
    extras = F.size("_ids") - 1
    return ids.select(
        F.col("_ids")[0].alias("first_id"), *entry,
        F.slice("_ids", F.lit(2), extras).alias("extra_ids"),
        (F.col("amount") * extras).try_cast(MONEY).alias("extra_amount"),
    )


def run_validate_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = Tables(spark, base_dir).statement_rows
    return split_by_rules(ChangeRun(spark, "line-checks"), lines, line_failures(), ["upload_id", "line_no"])


def run_validate_users(spark: SparkSession, base_dir: str) -> DataFrame:
    requests = Tables(spark, base_dir).signup_requests
    return split_by_rules(ChangeRun(spark, "sign-up-checks"), requests, signup_failures(), ["request_id"])


def run_double_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return double_entries(Tables(spark, base_dir).ledger)


_TRIM = r"regexp_replace({x}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"
_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_YMD = r"'^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$'"

VALIDATE_TRANSACTIONS_SQL = f"""
WITH r AS (
  SELECT upload_id, line_no, description,
         {_TRIM.format(x='amount')} AS a, {_TRIM.format(x='txn_date')} AS d FROM statement_rows),
p AS (
  SELECT *, coalesce(regexp_matches(a, {_NUM}), false) AS num,
         CASE WHEN regexp_matches(d, {_YMD}) THEN try_strptime(d, '%Y-%m-%d')::DATE END AS day
  FROM r),
f AS (
  SELECT upload_id, line_no, list_filter([
    CASE WHEN description IS NULL OR length(description) NOT BETWEEN 2 AND 255 THEN 'description_length' END,
    CASE WHEN NOT num THEN 'amount_not_numeric' END,
    CASE WHEN num AND CAST(a AS DOUBLE) <= 0 THEN 'amount_not_positive' END,
    CASE WHEN num AND CAST(a AS DOUBLE) > 10000000 THEN 'amount_too_large' END,
    CASE WHEN day IS NULL THEN 'date_invalid' END,
    CASE WHEN day > DATE '{DEFAULT_AS_OF}' THEN 'date_in_future' END], lambda x: x IS NOT NULL) AS failures
  FROM p)
SELECT upload_id, line_no, len(failures) = 0 AS valid, failures FROM f
"""

VALIDATE_USERS_SQL = f"""
WITH r AS (
  SELECT request_id, {_TRIM.format(x="coalesce(name, '')")} AS n, {_TRIM.format(x="coalesce(email, '')")} AS e
  FROM signup_requests),
f AS (
  SELECT request_id, list_filter([
    CASE WHEN length(n) < 2 THEN 'name_too_short' END,
    CASE WHEN length(n) > 100 THEN 'name_too_long' END,
    CASE WHEN NOT regexp_full_match(e, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}') THEN 'email_invalid' END],
    lambda x: x IS NOT NULL) AS failures
  FROM r)
SELECT request_id, len(failures) = 0 AS valid, failures FROM f
"""

DOUBLE_ENTRIES_SQL = """
SELECT min(id) AS first_id, user_id, date, amount, description, list_sort(list(id))[2:] AS extra_ids,
       CAST(sum(amount) - amount AS DECIMAL(18,2)) AS extra_amount
FROM ledger GROUP BY user_id, date, amount, description HAVING count(*) > 1
"""

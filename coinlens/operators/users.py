"""The user dimension: registering sign-ups and resolving emails to users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.functions.numbering import with_new_ids
from coinlens.functions.text import sanitize
from coinlens.operators.quality import signup_fields
from coinlens.sources.changes import ChangeRun
from coinlens.sources.tables import Tables


def signup_decisions(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Every sign-up request with its refusal reason (null when accepted).

    Refused: invalid name or email; an email that already belongs to a user
    (exact match); or a later request for an email an earlier valid request
    took.  The earliest valid request per email is found by aggregation, so
    many requests for one email never meet in one window."""
    checked = signup_fields(requests)
    known = users.select(F.col("email").alias("email")).distinct().withColumn("_known", F.lit(True))
    checked = checked.join(known, "email", "left")
    candidates = checked.filter((F.size("failures") == 0) & F.col("_known").isNull())
    first = candidates.groupBy("email").agg(
        F.min(F.struct("requested_at", "request_id")).getField("request_id").alias("_first")
    )
    decided = checked.join(first, "email", "left")
    reason = (
        F.when(F.size("failures") > 0, F.element_at("failures", 1))
        .when(F.col("_known"), F.lit("email_taken"))
        .when(F.col("request_id") != F.col("_first"), F.lit("email_repeated"))
    )
    return decided.select("request_id", "requested_at", "_raw_name", "name", "email", reason.alias("reason"))


def append_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Accepted sign-ups: request id, trimmed email and cleaned name (tags
    removed, trimmed, at most 100 characters)."""
    decided = signup_decisions(requests, users).filter(F.col("reason").isNull())
    return decided.select("request_id", sanitize(F.col("_raw_name"), 100).alias("name"), "email")


def users_with_signups(requests: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new users table, refused requests).  New users get ids after the
    current maximum and
    ``created_at = requested_at``."""
    decided = signup_decisions(requests, users)
    accepted = decided.filter(F.col("reason").isNull())
    new_rows = with_new_ids(accepted, ["request_id"], users).select(
        "id",
        sanitize(F.col("_raw_name"), 100).alias("name"),
        "email",
        F.col("requested_at").alias("created_at"),
    )
    refused = decided.filter(F.col("reason").isNotNull()).drop("_raw_name")
    return users.select("id", "name", "email", "created_at").unionByName(new_rows), refused


def lookup_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Sign-up requests whose email equals a user's email exactly."""
    return requests.select("request_id", "email").join(
        users.select(F.col("id").alias("user_id"), "name", "email"), "email"
    ).select("request_id", "user_id", "name", "email")


def run_append_users(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    run = ChangeRun(spark, "sign-ups")
    table, refused = users_with_signups(t.signup_requests, t.users)
    run.write("users", table)
    run.write("quarantine", refused)
    return append_users(t.signup_requests, t.users)


def run_lookup_users(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return lookup_users(t.signup_requests, t.users)


_TRIM = r"regexp_replace({x}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"

APPEND_USERS_SQL = f"""
WITH r AS (
  SELECT request_id, requested_at, name AS raw_name, {_TRIM.format(x="coalesce(name, '')")} AS n,
         {_TRIM.format(x="coalesce(email, '')")} AS e FROM signup_requests),
v AS (
  SELECT * FROM r WHERE length(n) BETWEEN 2 AND 100
    AND regexp_full_match(e, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}')
    AND e NOT IN (SELECT email FROM users)),
w AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY requested_at, request_id) AS rn FROM v)
SELECT request_id,
       substring({_TRIM.format(x="regexp_replace(coalesce(raw_name, ''), '</?[A-Za-z][^<>]*>', '', 'g')")}, 1, 100)
         AS name,
       e AS email
FROM w WHERE rn = 1
"""

LOOKUP_USERS_SQL = """
SELECT s.request_id, u.id AS user_id, u.name, u.email
FROM signup_requests s JOIN users u ON u.email = s.email
"""

"""Erasing users: everything stored about them goes from every table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinlens.functions.text import trim_space
from coinlens.sources.changes import ChangeRun

#: Tables whose rows belong to the user in ``user_id``.
OWNED = [
    "ledger", "statement_rows", "statement_files", "recurring_expenses", "budgets", "budget_requests",
    "alerts", "alert_actions", "model_corrections",
]
ERASED_TABLES = ["users", *OWNED, "signup_requests"]


def without_users(tables: Mapping[str, DataFrame], user_ids: DataFrame) -> dict[str, DataFrame]:
    """The ERASED_TABLES without the users in ``user_ids`` (column ``user_id``).

    Besides the users' own rows, these go too: other people's corrections of their
    transactions and requests on their alerts, and sign-ups under their email address.
    A null matches nothing; all other rows stay as they are."""
    ids = user_ids.select("user_id").distinct()

    def drop(rows: DataFrame, column: str, values: DataFrame, name: str) -> DataFrame:
        values = values.select(F.col(name).alias("_erased"))
        return rows.join(values, F.col(column) == F.col("_erased"), "left_anti")

    left = {name: drop(tables[name], "user_id", ids, "user_id") for name in OWNED}
    left["users"] = drop(tables["users"], "id", ids, "user_id")
    entries = tables["ledger"].join(ids, "user_id", "left_semi")
    left["model_corrections"] = drop(left["model_corrections"], "transaction_id", entries, "id")
    alerts = tables["alerts"].join(ids, "user_id", "left_semi")
    left["alert_actions"] = drop(left["alert_actions"], "alert_id", alerts, "id")
    erased = tables["users"].join(ids, F.col("id") == F.col("user_id"), "left_semi")
    signups = tables["signup_requests"].withColumn("_email", trim_space(F.col("email")))
    left["signup_requests"] = drop(signups, "_email", erased, "email").drop("_email")
    return left


def erase_users(run: ChangeRun, tables: Mapping[str, DataFrame], user_ids: DataFrame) -> DataFrame:
    """Writes the new version of every table and reports ``table_name, removed, kept``.

    The old versions still hold the users' data until their owner deletes them."""
    report = []
    ids = run.write("erased_users", user_ids.select("user_id").distinct())
    left = without_users(tables, ids)
    for name in ERASED_TABLES:
        kept = run.write(name, left[name]).count()
        report.append((name, tables[name].count() - kept, kept))
    return run.spark.createDataFrame(report, "table_name string, removed long, kept long")

"""Monthly account statements with running balances, exported as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens.functions.dates import month_of
from coinlens.functions.money import money
from coinlens.sources.changes import ChangeRun
from coinlens.sources.tables import Tables

STATEMENT = (
    "user_id long, month string, line int, id long, date date, description string, category string, "
    "amount decimal(18,2), opening decimal(18,2), balance decimal(18,2)"
)
#: How statements are written and read: quotes are doubled, spaces kept, and an empty
#: text (``""``) is told from a null (nothing).
CSV_OPTIONS = {
    "header": True, "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def account_statements(ledger: DataFrame) -> DataFrame:
    """Every ledger row as a line of its user's statement of the month.

    Lines are numbered by date, then id.  ``balance`` is what the user's amounts of all
    months add up to, this line included, and ``opening`` that sum before the
    statement's first line.

    Sums and counts of whole days come from a table of one row per user and day.  Rows
    are then added up within a day only, so a user with much of the ledger is spread
    over as many tasks as there are days."""
    rows = ledger.select("id", "user_id", "date", "description", "category", "amount")
    days = rows.groupBy("user_id", "date").agg(F.sum("amount").alias("_sum"), F.count(F.lit(1)).alias("_rows"))
    days = days.withColumn("month", month_of(F.col("date")))
    earlier = Window.partitionBy("user_id").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    this_month = Window.partitionBy("user_id", "month").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_before", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)))
    starts = days.select(
        "user_id", "date", "month", "_before",
        F.coalesce(F.sum("_rows").over(this_month), F.lit(0)).alias("_lines"),
        (F.col("_before") - F.coalesce(F.sum("_sum").over(this_month), F.lit(0))).alias("_opening"),
    )
    # the columns after id only order rows that repeat an id
    day = Window.partitionBy("user_id", "date").orderBy("id", "amount", "description", "category")
    so_far = day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.join(starts, ["user_id", "date"]).select(
        "user_id", "month", (F.col("_lines") + F.row_number().over(day)).cast("int").alias("line"),
        "id", "date", "description", "category", "amount",
        money(F.col("_opening")).alias("opening"),
        money(F.col("_before") + F.sum("amount").over(so_far)).alias("balance"),
    )


def write_statements(statements: DataFrame, path: str) -> None:
    """Writes statements as CSV files with a header, in a folder ``month=YYYY-MM`` per month.

    Lines of a statement follow each other.  Files hold about equally many lines."""
    ordered = statements.repartitionByRange("month", "user_id", "line").sortWithinPartitions("month", "user_id", "line")
    ordered.write.partitionBy("month").options(**CSV_OPTIONS).csv(path)


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """The statements that :func:`write_statements` wrote at ``path``."""
    # while it reads, Spark needs a text for nulls that differs from the empty one
    options = CSV_OPTIONS | {"nullValue": "\0null", "emptyValue": "", "multiLine": True, "enforceSchema": False}
    columns = [field.split()[0] for field in STATEMENT.split(", ")]
    return spark.read.schema(STATEMENT).options(**options).csv(path).select(columns)


def run_account_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exports the statements of all users; returns them as read back from the files."""
    path = f"{ChangeRun(spark, 'account-statements').path}/statements"
    write_statements(account_statements(Tables(spark, base_dir).ledger), path)
    return read_statements(spark, path)


ACCOUNT_STATEMENTS_SQL = """
WITH l AS (
  SELECT *, strftime(date, '%Y-%m') AS month,
         CAST(sum(amount) OVER (PARTITION BY user_id ORDER BY date, id ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS balance
  FROM ledger)
SELECT user_id, month, CAST(row_number() OVER w AS INTEGER) AS line, id, date, description, category, amount,
       CAST(first_value(balance - amount) OVER w AS DECIMAL(18,2)) AS opening, balance
FROM l WINDOW w AS (PARTITION BY user_id, month ORDER BY date, id)
"""

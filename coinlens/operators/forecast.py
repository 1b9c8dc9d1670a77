"""Next-month spending forecast per user.

A least-squares line through a user's monthly expense totals, at positions
0..n-1 in month order (gaps between months ignored), read at position n.
With sums ``Sy`` of totals and ``Sxy`` of position times total, the value at
n is ``(6*Sxy - 2*(n-1)*Sy) / (n*(n-1))``; this closed form is exact on
decimals, unlike a floating-point fit.  It runs on the monthly series, which
is tiny next to the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens.functions.money import MONEY
from coinlens.operators.ledger import monthly_expenses
from coinlens.sources.tables import Tables


def _next_month(month_col):
    return F.date_format(F.add_months(F.to_date(F.concat(month_col, F.lit("-01"))), 1), "yyyy-MM")


def monthly_forecasts(ledger: DataFrame) -> DataFrame:
    """Per user and month with expenses: the month's total, the forecast made from
    it and all earlier months, and the next month with expenses, if any."""
    by_month = Window.partitionBy("user_id").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.col("total").cast("decimal(22,2)")
    series = monthly_expenses(ledger).withColumn("months_used", F.row_number().over(by_month))
    sums = series.select(
        "user_id", "month", "total", "months_used",
        F.sum(total).over(so_far).alias("_sy"),
        F.sum(total * (F.col("months_used") - 1).cast("decimal(12,0)")).over(so_far).alias("_sxy"),
        F.lead("month").over(by_month).alias("later_month"),
        F.lead("total").over(by_month).alias("later_total"),
    )
    n = F.col("months_used").cast("decimal(12,0)")
    line = F.try_divide(F.col("_sxy") * 6 - (n - 1) * F.col("_sy") * 2, (n * (n - 1)).cast("decimal(24,0)"))
    value = F.when(F.col("months_used") == 1, F.col("total").cast("decimal(38,6)")).otherwise(line)
    return sums.select(
        "user_id", "month", "total", "months_used", "later_month", "later_total",
        _next_month(F.col("month")).alias("forecast_month"),
        F.round(F.greatest(value, F.lit(0)), 2).cast(MONEY).alias("prediction"),
    )


def forecast_next_month(users: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per user; 0 and an empty month label without expense history."""
    latest = monthly_forecasts(ledger).filter(F.col("later_month").isNull())
    rows = users.select(F.col("id").alias("user_id")).join(latest, "user_id", "left")
    return rows.select(
        "user_id",
        F.coalesce("forecast_month", F.lit("")).alias("month"),
        F.coalesce("prediction", F.lit(0).cast(MONEY)).alias("prediction"),
        F.coalesce("months_used", F.lit(0)).cast("int").alias("months_used"),
    )


def forecast_series(ledger: DataFrame) -> DataFrame:
    """Chart rows: monthly actuals, the last actual repeated as predicted, and
    the forecast month with only a predicted value."""
    none = F.lit(None).cast(MONEY)

    def point(month: str, actual: F.Column, predicted: F.Column) -> F.Column:
        return F.struct(F.col(month).alias("month"), actual.alias("actual"), predicted.alias("predicted"))

    total = F.col("total")
    points = F.when(F.col("later_month").isNotNull(), F.array(point("month", total, none))).otherwise(
        F.array(point("month", total, total), point("forecast_month", none, F.col("prediction")))
    )
    return monthly_forecasts(ledger).select("user_id", F.explode(points).alias("p")).select("user_id", "p.*")


def backtest_forecast(ledger: DataFrame) -> DataFrame:
    """What the forecast would have said for each past month, and how far it was off.

    One row per month of a user's series but the last; a month without expenses
    that follows one with expenses has an actual of 0."""
    followed = F.col("later_month") == F.col("forecast_month")
    past = monthly_forecasts(ledger).filter(F.col("later_month").isNotNull())
    actual = F.when(followed, F.col("later_total")).otherwise(F.lit(0)).cast(MONEY)
    return past.select(
        "user_id", F.col("forecast_month").alias("month"), F.col("months_used").cast("int").alias("months_used"),
        "prediction", actual.alias("actual"), (F.col("prediction") - actual).cast(MONEY).alias("error"),
    )


def run_forecast_next_month(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return forecast_next_month(t.users, t.ledger)


def run_forecast_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast_series(Tables(spark, base_dir).ledger)


def run_backtest_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    return backtest_forecast(Tables(spark, base_dir).ledger)


_PARTS_SQL = """
WITH m AS (SELECT user_id, strftime(date, '%Y-%m') AS month, CAST(sum(-amount) AS DECIMAL(18,2)) AS total
           FROM ledger WHERE amount < 0 GROUP BY 1, 2),
x AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY month) - 1 AS pos FROM m),
s AS (SELECT user_id, count(*) AS n, sum(total) AS sy, sum(total * pos) AS sxy, max(month) AS last,
             arg_max(total, month) AS last_total FROM x GROUP BY user_id),
v AS (SELECT *, CASE WHEN n = 1 THEN CAST(last_total * 100 AS HUGEINT) * 2 * 1
                     ELSE CAST((6 * sxy - 2 * (n - 1) * sy) * 100 AS HUGEINT) * 2 END AS num2,
                CASE WHEN n = 1 THEN 1 ELSE n * (n - 1) END AS den FROM s),
p AS (SELECT user_id, n, last, CAST(CAST(CASE WHEN num2 <= 0 THEN 0 ELSE (num2 + den) // (2 * den) END
                                    AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS prediction,
             strftime(CAST(last || '-01' AS DATE) + INTERVAL 1 MONTH, '%Y-%m') AS next
      FROM v)"""

FORECAST_NEXT_MONTH_SQL = f"""
{_PARTS_SQL}
SELECT u.id AS user_id, coalesce(p.next, '') AS month,
       coalesce(p.prediction, CAST(0 AS DECIMAL(18,2))) AS prediction, CAST(coalesce(p.n, 0) AS INTEGER) AS months_used
FROM users u LEFT JOIN p ON p.user_id = u.id
"""

FORECAST_SERIES_SQL = f"""
{_PARTS_SQL}
SELECT m.user_id, m.month, m.total AS actual, CASE WHEN m.month = p.last THEN m.total END AS predicted
FROM m JOIN p ON p.user_id = m.user_id
UNION ALL
SELECT user_id, next, NULL, prediction FROM p
"""

BACKTEST_FORECAST_SQL = """
WITH m AS (SELECT user_id, date_trunc('month', date) AS month, CAST(sum(-amount) AS DECIMAL(18,2)) AS total
           FROM ledger WHERE amount < 0 GROUP BY 1, 2),
x AS (SELECT *, row_number() OVER w AS n, lead(month) OVER w AS later FROM m WINDOW w AS (PARTITION BY user_id ORDER BY month)),
s AS (SELECT a.user_id, a.month, a.n, a.later, a.total AS own, sum(b.total) AS sy, sum(b.total * (b.n - 1)) AS sxy
      FROM x a JOIN x b ON a.user_id = b.user_id AND b.n <= a.n WHERE a.later IS NOT NULL GROUP BY ALL),
v AS (SELECT *, CASE WHEN n = 1 THEN CAST(own * 100 AS HUGEINT) * 2
                     ELSE CAST((6 * sxy - 2 * (n - 1) * sy) * 100 AS HUGEINT) * 2 END AS num2,
                CASE WHEN n = 1 THEN 1 ELSE n * (n - 1) END AS den FROM s),
p AS (SELECT user_id, month + INTERVAL 1 MONTH AS month, n,
             CAST(CAST(CASE WHEN num2 <= 0 THEN 0 ELSE (num2 + den) // (2 * den) END AS DECIMAL(38,0)) * 0.01
                  AS DECIMAL(18,2)) AS prediction FROM v)
SELECT p.user_id, strftime(p.month, '%Y-%m') AS month, CAST(n AS INTEGER) AS months_used, prediction,
       coalesce(m.total, CAST(0 AS DECIMAL(18,2))) AS actual,
       CAST(prediction - coalesce(m.total, 0) AS DECIMAL(18,2)) AS error
FROM p LEFT JOIN m ON m.user_id = p.user_id AND m.month = p.month
"""

"""Which active users are about to leave, learned from those who left before.

The past is cut into periods of ``days`` days that end at ``as_of``.  What a user did
up to the end of a period describes them, and whether they came back in the next one
is known for all periods but the last.  That one is predicted.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens import DEFAULT_DAYS
from coinlens.functions.dates import as_date
from coinlens.sources.tables import Tables

#: The default day of prediction: early enough that the ledger shows who left.
AS_OF = "2025-11-30"
FEATURES = ["idle_days", "entries", "entries_before", "entries_ever", "periods"]


def _size(count: Column) -> Column:
    """A count on a logarithmic scale, in steps of a half: few distinct values."""
    return F.round(F.log2(count + 1) * 2) / 2


def activity_periods(ledger: DataFrame, as_of: str | dt.date = AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """A row per user and period with entries: ``user_id, period`` (0 ends at ``as_of``, 1
    is the one before), ``last_date``, the FEATURES, and ``left``: 1 if the user has no
    entry in the period after, null for period 0.

    Only rows dated and entered up to ``as_of`` count; those without an entry time do."""
    end = F.lit(as_date(as_of))
    entered = F.to_date("created_at")
    known = ledger.filter((F.col("date") <= end) & (entered.isNull() | (entered <= end)))
    period = F.floor(F.date_diff(end, F.col("date")) / days).cast("int")
    counts = known.groupBy("user_id", period.alias("period")).agg(
        F.count(F.lit(1)).alias("_rows"), F.max("date").alias("last_date")
    )
    by_user = Window.partitionBy("user_id").orderBy(F.col("period").desc())
    so_far = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = F.when(F.lag("period").over(by_user) == F.col("period") + 1, F.lag("_rows").over(by_user))
    back = F.coalesce(F.lead("period").over(by_user) == F.col("period") - 1, F.lit(False))
    return counts.select(
        "user_id", "period", "last_date",
        (F.date_diff(end, F.col("last_date")) - F.col("period") * days).cast("double").alias("idle_days"),
        _size(F.col("_rows")).alias("entries"),
        _size(F.coalesce(before, F.lit(0))).alias("entries_before"),
        _size(F.sum("_rows").over(so_far)).alias("entries_ever"),
        _size(F.count(F.lit(1)).over(so_far)).alias("periods"),
        F.when(F.col("period") > 0, (~back).cast("double")).alias("left"),
    )


def churn_risk(
    users: DataFrame, ledger: DataFrame, as_of: str | dt.date = AS_OF, days: int = DEFAULT_DAYS
) -> DataFrame:
    """``user_id, last_date, probability`` of users active in the ``days`` days up to
    ``as_of``: how likely they have no entry in as many days after it.

    The features have few distinct values, so the model is fitted on one weighted row
    for each combination of them, however many users there are.  The probability is null
    if the past has no users who left, or none who stayed."""
    periods = activity_periods(ledger, as_of, days).join(users.select(F.col("id").alias("user_id")), "user_id")
    past = periods.filter("period > 0").groupBy(*FEATURES, "left").agg(F.count(F.lit(1)).cast("double").alias("_weight"))
    past = past.cache()
    fewest, most = past.agg(F.min("left"), F.max("left")).first()
    now = periods.filter("period = 0")
    if fewest == most:
        past.unpersist()
        return now.select("user_id", "last_date", F.lit(None).cast("double").alias("probability"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="left", weightCol="_weight", regParam=1e-3),
    ]).fit(past)
    past.unpersist()
    # The logistic function as a plain expression: tasks get numbers, not the fitted model.
    fitted = model.stages[-1]
    margin = F.lit(float(fitted.intercept))
    for name, weight in zip(FEATURES, fitted.coefficients.toArray()):
        margin = margin + F.col(name) * float(weight)
    return now.select("user_id", "last_date", (1 / (1 + F.exp(-margin))).alias("probability"))


def run_churn_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return churn_risk(t.users, t.ledger)


# Whom churn_risk covers and whether they left: the known outcome that its test compares with.
CHURN_OUTCOME_SQL = f"""
SELECT u.id AS user_id, max(l.date) AS last_date,
       NOT EXISTS (SELECT 1 FROM ledger n WHERE n.user_id = u.id
                   AND n.date BETWEEN DATE '{AS_OF}' + 1 AND DATE '{AS_OF}' + {DEFAULT_DAYS}) AS has_left
FROM users u JOIN ledger l ON l.user_id = u.id
WHERE l.date <= DATE '{AS_OF}' AND (l.created_at IS NULL OR CAST(l.created_at AS DATE) <= DATE '{AS_OF}')
GROUP BY u.id HAVING max(l.date) > DATE '{AS_OF}' - {DEFAULT_DAYS}
"""

"""Classifier monitoring from the ledger and the users' category corrections.

``N`` is the number of auto-tagged ledger rows and ``C`` the number of
correction rows (all of them: repeated corrections and corrections of deleted
transactions count, so accuracy can be negative).  Each table is scanned once
with conditional counts, and the one-row results are combined with a
cross join of single rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens import DEFAULT_AS_OF, DEFAULT_DAYS
from coinlens.functions.dates import as_date
from coinlens.functions.money import RATE, percent
from coinlens.functions.duckdb_sql import sql_pct
from coinlens.sources.tables import Tables


def _cutoff(as_of: str, days: int) -> dt.date:
    return as_date(as_of) - dt.timedelta(days=days)


def classifier_counts(ledger: DataFrame, corrections: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """One row: N and C overall and for rows created on or after the cutoff date."""
    cutoff = F.lit(_cutoff(as_of, days))
    tagged = F.col("is_auto_tagged") == F.lit(True)
    n = ledger.agg(
        F.count_if(tagged).alias("auto_tagged"),
        F.count_if(tagged & (F.to_date("created_at") >= cutoff)).alias("recent_tagged"),
    )
    c = corrections.agg(
        F.count(F.lit(1)).alias("corrections"),
        F.count_if(F.to_date("created_at") >= cutoff).alias("recent_corrections"),
    )
    return n.crossJoin(c)


def _accuracy():
    return percent(F.col("auto_tagged") - F.col("corrections"), F.col("auto_tagged"), out=RATE)


def _correction_rate():
    return percent(F.col("corrections"), F.col("auto_tagged"), out=RATE)


def _rate(c: str, n: str):
    """Unrounded 100 * c / n, 0 when n is 0."""
    return F.coalesce(F.try_divide(F.col(c).cast("decimal(20,0)") * 100, F.col(n).cast("decimal(20,0)")), F.lit(0))


def _drift():
    return F.round(_rate("recent_corrections", "recent_tagged") - _rate("corrections", "auto_tagged"), 2).cast(RATE)


def drift_status(drift) -> F.Column:
    return F.when(drift > 5, "concerning").when(drift > -5, "stable").otherwise("improving")


def categorization_accuracy(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    counts = classifier_counts(ledger, corrections)
    return counts.select("auto_tagged", "corrections", _accuracy().alias("accuracy"))


def correction_rate(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    counts = classifier_counts(ledger, corrections)
    return counts.select("auto_tagged", "corrections", _correction_rate().alias("correction_rate"))


def model_drift(ledger: DataFrame, corrections: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Recent correction rate minus the all-time rate, and its status."""
    return classifier_counts(ledger, corrections, as_of, days).select(*_drift_columns())


def _drift_columns() -> list[F.Column]:
    return [
        F.round(_rate("recent_corrections", "recent_tagged"), 2).cast(RATE).alias("recent_rate"),
        F.round(_rate("corrections", "auto_tagged"), 2).cast(RATE).alias("overall_rate"),
        _drift().alias("drift"),
        drift_status(_drift()).alias("status"),
    ]


def classifier_summary(ledger: DataFrame, corrections: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Accuracy, correction rate and drift as three nested columns of one row, from one pass over each table."""
    totals = ["auto_tagged", "corrections"]
    return classifier_counts(ledger, corrections, as_of, days).select(
        F.struct(*totals, _accuracy().alias("accuracy")).alias("accuracy"),
        F.struct(*totals, _correction_rate().alias("correction_rate")).alias("correction_rate"),
        F.struct(*_drift_columns()).alias("drift"),
    )


def model_health(ledger: DataFrame, corrections: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    """Health bands from accuracy, correction rate and drift."""
    counts = classifier_counts(ledger, corrections, as_of, days)
    m = counts.select(
        _accuracy().alias("accuracy"), _correction_rate().alias("correction_rate"), _drift().alias("drift")
    )
    return m.select(
        "accuracy",
        F.when(F.col("accuracy") >= 90, "healthy").when(F.col("accuracy") >= 75, "acceptable")
        .otherwise("needs_attention").alias("accuracy_status"),
        "correction_rate",
        F.when(F.col("correction_rate") > 20, "high").when(F.col("correction_rate") > 10, "moderate")
        .otherwise("low").alias("correction_band"),
        "drift",
        F.when(F.col("drift") > 5, "degrading").otherwise("stable").alias("data_quality"),
    )


def alerts_from_metrics(metrics: DataFrame) -> DataFrame:
    """Zero to three (metric, level, message) rows from accuracy, drift, correction rate."""
    candidates = F.array(
        F.when(F.col("accuracy") < 75, F.struct(
            F.lit("accuracy").alias("metric"), F.lit("critical").alias("level"),
            F.format_string("Model accuracy is %s%%, below 75%%", F.col("accuracy").cast("string")).alias("message"),
        )),
        F.when(F.col("drift") > 5, F.struct(
            F.lit("drift").alias("metric"), F.lit("warning").alias("level"),
            F.format_string("Correction rate drifted by %s points", F.col("drift").cast("string")).alias("message"),
        )),
        F.when(F.col("correction_rate") > 15, F.struct(
            F.lit("correction_rate").alias("metric"), F.lit("warning").alias("level"),
            F.format_string("Users corrected %s%% of auto-tagged rows", F.col("correction_rate").cast("string")).alias("message"),
        )),
    )
    return metrics.select(F.explode(F.array_compact(candidates)).alias("a")).select("a.*")


def model_alerts(ledger: DataFrame, corrections: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = DEFAULT_DAYS) -> DataFrame:
    counts = classifier_counts(ledger, corrections, as_of, days)
    metrics = counts.select(
        _accuracy().alias("accuracy"), _correction_rate().alias("correction_rate"), _drift().alias("drift")
    )
    return alerts_from_metrics(metrics)


def confusion_pairs(corrections: DataFrame, k: int = 15) -> DataFrame:
    """The k most frequent (original, corrected) pairs; ties by the pair, nulls last."""
    order = [F.col("count").desc(), F.col("original_category").asc_nulls_last(), F.col("corrected_category").asc_nulls_last()]
    top = (
        corrections.groupBy("original_category", "corrected_category")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(*order)
        .limit(k)
    )
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "original_category", "corrected_category", "count",
    )


def misclassified_categories(corrections: DataFrame) -> DataFrame:
    """Corrections per original category and their share of all corrections."""
    per = corrections.groupBy("original_category").agg(F.count(F.lit(1)).alias("count"))
    total = per.agg(F.sum("count").alias("_all"))
    return per.crossJoin(total).select(
        "original_category", "count", percent(F.col("count"), F.col("_all")).alias("share")
    )


def latest_model_metrics(metrics: DataFrame, k: int = 4) -> DataFrame:
    """The k latest metric rows overall (ties: higher id first)."""
    order = [F.col("created_at").desc_nulls_last(), F.col("id").desc()]
    top = metrics.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "id", "metric_type", "value", "created_at",
    )


def log_model_metrics(metrics: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Append a batch of metric rows; refuse any whose (type, time) is already
    in the table or in an earlier batch row.  Returns (new table, refused)."""
    key = ["metric_type", "created_at"]
    first = Window.partitionBy(*key).orderBy("id")
    ranked = batch.withColumn("_n", F.row_number().over(first))
    existing = metrics.select(*key).filter(F.col("created_at").isNotNull()).distinct()
    clash = ranked.join(existing.withColumn("_exists", F.lit(True)), key, "left")
    refused_flag = F.col("created_at").isNotNull() & (F.coalesce("_exists", F.lit(False)) | (F.col("_n") > 1))
    accepted = clash.filter(~refused_flag).select(*metrics.columns)
    refused = clash.filter(refused_flag).select(
        *metrics.columns,
        F.when(F.col("_exists"), "already_logged").otherwise("repeated_in_batch").alias("reason"),
    )
    return metrics.unionByName(accepted), refused


def log_corrections(corrections: DataFrame, batch: DataFrame) -> DataFrame:
    """Append category corrections; the ledger is left as it is."""
    return corrections.unionByName(batch.select(*corrections.columns))


def run_categorization_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return categorization_accuracy(t.ledger, t.model_corrections)


def run_correction_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return correction_rate(t.ledger, t.model_corrections)


def run_model_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return model_drift(t.ledger, t.model_corrections)


def run_model_health(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return model_health(t.ledger, t.model_corrections)


def run_model_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return model_alerts(t.ledger, t.model_corrections)


def run_confusion_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return confusion_pairs(Tables(spark, base_dir).model_corrections)


def run_misclassified_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return misclassified_categories(Tables(spark, base_dir).model_corrections)


def run_latest_model_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_model_metrics(Tables(spark, base_dir).model_metrics)


_CUT = _cutoff(DEFAULT_AS_OF, DEFAULT_DAYS).isoformat()
_COUNTS_SQL = f"""
  SELECT (SELECT count(*) FROM ledger WHERE is_auto_tagged) AS n,
         (SELECT count(*) FROM model_corrections) AS c,
         (SELECT count(*) FROM ledger WHERE is_auto_tagged AND CAST(created_at AS DATE) >= DATE '{_CUT}') AS rn,
         (SELECT count(*) FROM model_corrections WHERE CAST(created_at AS DATE) >= DATE '{_CUT}') AS rc"""
# Drift in hundredths, exact: round(100*rc/rn - 100*c/n, 2) = round(10000*(rc*n - c*rn) / (rn*n)) / 100.
_DRIFT_SQL = """CAST(CASE
    WHEN rn = 0 AND n = 0 THEN 0
    WHEN rn = 0 THEN -((20000 * CAST(c AS HUGEINT) + n) // (2 * n)) * 0.01
    WHEN n = 0 THEN ((20000 * CAST(rc AS HUGEINT) + rn) // (2 * rn)) * 0.01
    ELSE sign(CAST(rc AS HUGEINT) * n - CAST(c AS HUGEINT) * rn)
         * ((20000 * abs(CAST(rc AS HUGEINT) * n - CAST(c AS HUGEINT) * rn) + CAST(rn AS HUGEINT) * n)
            // (2 * CAST(rn AS HUGEINT) * n)) * 0.01 END AS DECIMAL(12,2))"""

CATEGORIZATION_ACCURACY_SQL = f"""
SELECT CAST(n AS BIGINT) AS auto_tagged, CAST(c AS BIGINT) AS corrections,
       {sql_pct('n - c', 'n', 'DECIMAL(12,2)')} AS accuracy FROM ({_COUNTS_SQL})
"""

CORRECTION_RATE_SQL = f"""
SELECT CAST(n AS BIGINT) AS auto_tagged, CAST(c AS BIGINT) AS corrections,
       {sql_pct('c', 'n', 'DECIMAL(12,2)')} AS correction_rate FROM ({_COUNTS_SQL})
"""

MODEL_DRIFT_SQL = f"""
WITH k AS ({_COUNTS_SQL}),
d AS (SELECT {sql_pct('rc', 'rn', 'DECIMAL(12,2)')} AS recent_rate,
             {sql_pct('c', 'n', 'DECIMAL(12,2)')} AS overall_rate, {_DRIFT_SQL} AS drift FROM k)
SELECT recent_rate, overall_rate, drift,
       CASE WHEN drift > 5 THEN 'concerning' WHEN drift > -5 THEN 'stable' ELSE 'improving' END AS status
FROM d
"""

MODEL_HEALTH_SQL = f"""
WITH k AS ({_COUNTS_SQL}),
m AS (SELECT {sql_pct('n - c', 'n', 'DECIMAL(12,2)')} AS accuracy,
             {sql_pct('c', 'n', 'DECIMAL(12,2)')} AS correction_rate, {_DRIFT_SQL} AS drift FROM k)
SELECT accuracy,
       CASE WHEN accuracy >= 90 THEN 'healthy' WHEN accuracy >= 75 THEN 'acceptable' ELSE 'needs_attention' END
         AS accuracy_status,
       correction_rate,
       CASE WHEN correction_rate > 20 THEN 'high' WHEN correction_rate > 10 THEN 'moderate' ELSE 'low' END
         AS correction_band,
       drift, CASE WHEN drift > 5 THEN 'degrading' ELSE 'stable' END AS data_quality
FROM m
"""

CONFUSION_PAIRS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, original_category, corrected_category, count FROM (
  SELECT original_category, corrected_category, CAST(count(*) AS BIGINT) AS count,
         row_number() OVER (ORDER BY count(*) DESC, original_category ASC NULLS LAST,
                            corrected_category ASC NULLS LAST) AS rank
  FROM model_corrections GROUP BY 1, 2) WHERE rank <= 15
"""

MISCLASSIFIED_CATEGORIES_SQL = f"""
WITH p AS (SELECT original_category, count(*) AS n FROM model_corrections GROUP BY 1),
t AS (SELECT sum(n) AS total FROM p)
SELECT original_category, CAST(n AS BIGINT) AS count, {sql_pct('n', 'total')} AS share FROM p, t
"""

LATEST_MODEL_METRICS_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, id, metric_type, value, created_at FROM (
  SELECT *, row_number() OVER (ORDER BY created_at DESC NULLS LAST, id DESC) AS rank FROM model_metrics)
WHERE rank <= 4
"""

MODEL_ALERTS_SQL = f"""
WITH k AS ({_COUNTS_SQL}),
m AS (SELECT {sql_pct('n - c', 'n', 'DECIMAL(12,2)')} AS accuracy,
             {sql_pct('c', 'n', 'DECIMAL(12,2)')} AS correction_rate, {_DRIFT_SQL} AS drift FROM k)
SELECT 'accuracy' AS metric, 'critical' AS level,
       'Model accuracy is ' || CAST(accuracy AS VARCHAR) || '%, below 75%' AS message FROM m WHERE accuracy < 75
UNION ALL
SELECT 'drift', 'warning', 'Correction rate drifted by ' || CAST(drift AS VARCHAR) || ' points' FROM m WHERE drift > 5
UNION ALL
SELECT 'correction_rate', 'warning', 'Users corrected ' || CAST(correction_rate AS VARCHAR) || '% of auto-tagged rows'
FROM m WHERE correction_rate > 15
"""

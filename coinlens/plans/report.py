"""The platform report: user metrics, spending trends and classifier health in
one nested row, and its JSON export.

Every section is a small aggregate; the one-row frames are combined with
cross joins of single rows and small lists are nested with ``collect_list``
(their sizes are bounded by the number of categories or by a top-k)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens import DEFAULT_AS_OF, DEFAULT_DAYS, DEFAULT_MONTH
from coinlens.operators import monitoring, platform
from coinlens.operators.ledger import monthly_amounts
from coinlens.sources.changes import ChangeRun
from coinlens.sources.tables import Tables


def _one_row(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.struct(*df.columns).alias(name))


def _as_list(df: DataFrame, name: str, order: list[str | Column]) -> DataFrame:
    item = F.struct(*order, F.struct(*df.columns).alias("_v"))
    return df.agg(F.transform(F.sort_array(F.collect_list(item)), lambda x: x["_v"]).alias(name))


def platform_report(
    users: DataFrame,
    ledger: DataFrame,
    amounts: DataFrame,
    activity: DataFrame,
    corrections: DataFrame,
    metrics: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    month: str = DEFAULT_MONTH,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """One row with ``metrics``, ``trends`` and ``model`` sections.

    ``amounts`` is ``monthly_amounts`` of the ledger, best as a stored table: the
    parts that only add up amounts come from it.  ``activity`` is ``daily_activity``
    of the ledger, for the parts that count active users."""
    user_metrics = (
        _one_row(platform.total_users(users), "users")
        .crossJoin(platform.activity_and_retention(users, activity, as_of, days))
        .crossJoin(_as_list(platform.avg_monthly_spending(amounts, month), "avg_monthly_spending", ["side"]))
        .crossJoin(_one_row(platform.avg_savings_rate(amounts, month), "avg_savings_rate"))
        .crossJoin(_as_list(platform.category_distribution_both(ledger),
                            "category_distribution", ["side", "category"]))
    )
    trends = (
        _as_list(platform.category_growth_both(amounts, month), "category_growth",
                 ["side", "category"])
        .crossJoin(_as_list(platform.seasonal_trends_both(amounts, int(month[5:7])),
                            "seasonal_trends", ["side", "category"]))
        .crossJoin(_as_list(platform.spending_spikes_both(ledger), "spending_spikes",
                            ["side", "rank"]))
    )
    model = (
        monitoring.classifier_summary(ledger, corrections, as_of, days)
        .crossJoin(_as_list(monitoring.confusion_pairs(corrections), "confusion_pairs", ["rank"]))
        .crossJoin(_as_list(monitoring.misclassified_categories(corrections), "misclassified",
                            [(-F.col("count")).alias("_most"), "original_category"]))
        .crossJoin(_as_list(monitoring.latest_model_metrics(metrics), "latest_metrics", ["rank"]))
    )
    return (
        _one_row(user_metrics, "metrics")
        .crossJoin(_one_row(trends, "trends"))
        .crossJoin(_one_row(model, "model"))
        .select(F.lit(as_of).cast("date").alias("as_of"), "metrics", "trends", "model")
    )


def report_json(report: DataFrame) -> DataFrame:
    """The report as one JSON document per row, null fields kept."""
    return report.select(
        F.to_json(F.struct(*report.columns), {"ignoreNullFields": "false"}).alias("report")
    )


def export_report(report: DataFrame, path: str) -> None:
    """Write the report as JSON text (one document) to a new folder, keeping null fields."""
    report_json(report).coalesce(1).write.text(path)


def run_platform_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    run = ChangeRun(spark, "platform-amounts")
    amounts = run.write("monthly_amounts", monthly_amounts(t.ledger))
    activity = run.write("daily_activity", platform.daily_activity(t.ledger))
    return platform_report(t.users, t.ledger, amounts, activity, t.model_corrections, t.model_metrics)


def run_export_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report document, written and read back."""
    path = f"{ChangeRun(spark, 'platform-report').path}/report"
    export_report(run_platform_report(spark, base_dir), path)
    return spark.read.text(path).withColumnRenamed("value", "report")

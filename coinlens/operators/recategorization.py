"""Bringing the categories of stored ledger rows up to date."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.operators.classifier import latest_model, load_model, predict_with, run_train_category_model
from coinlens.sources.changes import ChangeRun
from coinlens.sources.tables import SCHEMAS, Tables

#: How descriptions of posted recurring bills begin; their category is that of the rule.
RECURRING_PREFIX = "Recurring: "


def recategorized(ledger: DataFrame, corrections: DataFrame, model: PipelineModel | None) -> DataFrame:
    """The ledger with new categories, ``old_category`` and ``source``.

    ``source`` says where a category comes from: ``correction``, the latest one by the
    row's owner that names a category (those without a time come first, then by id);
    ``model``, for expenses that were tagged automatically; or ``kept``.  A prediction
    depends on the description alone, so the same model changes nothing a second time."""
    latest = (
        corrections.filter(F.col("corrected_category").isNotNull())
        .groupBy(F.col("transaction_id").alias("id"), "user_id")
        .agg(F.max_by("corrected_category", F.struct("created_at", "id")).alias("_corrected"))
    )
    rows = ledger.join(latest, ["id", "user_id"], "left")
    by_model = F.lit(False)
    if model is not None:
        tagged = F.col("is_auto_tagged") & (F.col("amount") < 0) & ~F.startswith("description", F.lit(RECURRING_PREFIX))
        by_model = F.col("_corrected").isNull() & F.coalesce(tagged, F.lit(False))
        # rows that need no prediction have no text to work on
        rows = rows.withColumn("_text", F.when(by_model, F.col("description")))
        rows = predict_with(model, rows, "_text").withColumnRenamed("predicted_category", "_predicted")
    else:
        rows = rows.withColumn("_predicted", F.lit(None).cast("string"))
    source = F.when(F.col("_corrected").isNotNull(), "correction").when(by_model, "model").otherwise("kept")
    category = F.coalesce("_corrected", F.when(by_model, F.col("_predicted")).otherwise(F.col("category")))
    others = [F.col(c) if c != "category" else category.alias(c) for c in ledger.columns]
    return rows.select(*others, F.col("category").alias("old_category"), source.alias("source"))


def recategorize_ledger(
    run: ChangeRun, ledger: DataFrame, corrections: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Writes the new version as ``ledger`` and returns what became of each row's category.

    Rows are predicted once: both come from one written table, ``recategorized``."""
    rows = run.write("recategorized", recategorized(ledger, corrections, model))
    run.write("ledger", rows.select(SCHEMAS["ledger"].names))
    return rows.select("id", "old_category", "category", "source")


def run_recategorize_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uses the saved classifier; trains one first if there is none yet."""
    if latest_model(spark, base_dir) is None:
        run_train_category_model(spark, base_dir)
    t = Tables(spark, base_dir)
    model = load_model(latest_model(spark, base_dir))
    return recategorize_ledger(ChangeRun(spark, "recategorization"), t.ledger, t.model_corrections, model)


# Without a classifier: corrections decide, all else is kept.
RECATEGORIZE_BY_CORRECTIONS_SQL = """
WITH latest AS (
  SELECT transaction_id, user_id, corrected_category FROM model_corrections WHERE corrected_category IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id, user_id ORDER BY created_at DESC NULLS LAST, id DESC) = 1)
SELECT l.id, l.category AS old_category, coalesce(c.corrected_category, l.category) AS category,
       CASE WHEN c.corrected_category IS NULL THEN 'kept' ELSE 'correction' END AS source
FROM ledger l LEFT JOIN latest c ON c.transaction_id = l.id AND c.user_id = l.user_id
"""

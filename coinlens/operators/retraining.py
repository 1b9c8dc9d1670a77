"""Retraining the category classifier with the users' corrections applied."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.operators.classifier import fit_categories, mark_saved, new_model_path, predict_with
from coinlens.operators.monitoring import log_model_metrics
from coinlens.sources.changes import ChangeRun
from coinlens.sources.tables import SCHEMAS, Tables

#: One in so many labelled rows is held out to test the new model.
HELD_OUT = 5


def corrected_labels(ledger: DataFrame, corrections: DataFrame) -> DataFrame:
    """Expenses with a description and a label (``id, description, category, corrected``).

    The latest correction that names a category decides (those without a time come
    first, then by id), else the stored category.  Corrections of transactions that
    the ledger no longer holds have no effect."""
    latest = (
        corrections.filter(F.col("corrected_category").isNotNull())
        .groupBy(F.col("transaction_id").alias("id"))
        .agg(F.max_by("corrected_category", F.struct("created_at", "id")).alias("_new"))
    )
    expenses = ledger.filter((F.col("amount") < 0) & F.col("description").isNotNull())
    label = F.coalesce("_new", "category")
    return expenses.join(latest, "id", "left").filter(label.isNotNull()).select(
        "id", "description", label.alias("category"), F.col("_new").isNotNull().alias("corrected")
    )


def retrain_category_model(labelled: DataFrame, model_path: str | None = None) -> tuple[DataFrame, PipelineModel | None]:
    """Fit on four fifths of the labelled rows, test on the others.

    Rows are held out by a hash of their id, so reruns hold out the same ones.
    Returns (a row per label with its labelled and corrected rows, and for held-out
    rows how many have the label, are given it, and both; model).  If the rows to
    train on have fewer than two labels there is no model and nothing is tested."""
    held_out = F.pmod(F.xxhash64("id"), F.lit(HELD_OUT)) == 0
    model = fit_categories(labelled.filter(~held_out), model_path)
    rows = labelled.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("corrected").alias("corrected")
    )
    if model is None:
        none = F.lit(0).cast("bigint")
        return rows.select("*", none.alias("test_rows"), none.alias("predicted"), none.alias("correct")), None
    tested = predict_with(model, labelled.filter(held_out))
    pairs = tested.groupBy("category", "predicted_category").agg(F.count(F.lit(1)).alias("_rows"))
    right = F.col("category") == F.col("predicted_category")
    sides = F.explode(F.array(
        F.struct(F.col("category").alias("label"), F.col("_rows").alias("test_rows"), F.lit(0).alias("predicted"),
                 F.when(right, F.col("_rows")).otherwise(0).alias("correct")),
        F.struct(F.col("predicted_category").alias("label"), F.lit(0).alias("test_rows"),
                 F.col("_rows").alias("predicted"), F.lit(0).alias("correct")),
    ))
    counts = ["test_rows", "predicted", "correct"]
    results = pairs.select(sides.alias("s")).groupBy(F.col("s.label").alias("category")).agg(
        *[F.sum(f"s.{c}").alias(c) for c in counts]
    )
    return rows.join(results, "category", "left").fillna(0, counts), model


def run_retrain_category_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retrains, saves the model for later predictions and logs its held-out accuracy."""
    t = Tables(spark, base_dir)
    run = ChangeRun(spark, "retraining")
    labelled = run.write("labelled", corrected_labels(t.ledger, t.model_corrections))
    path = new_model_path(spark, base_dir)
    report, model = retrain_category_model(labelled, path)
    report = run.write("report", report)
    if model is None:
        return report
    mark_saved(spark, path)
    correct, tested = report.agg(F.sum("correct"), F.sum("test_rows")).first()
    if tested:
        metrics = t.model_metrics
        next_id = (metrics.agg(F.max("id")).first()[0] or 0) + 1
        reading = (next_id, "accuracy", correct / tested, None, dt.datetime.now(dt.timezone.utc))
        table, _ = log_model_metrics(metrics, spark.createDataFrame([reading], SCHEMAS["model_metrics"]))
        run.write("model_metrics", table)
    return report

"""Category classifier: TF-IDF text features and multinomial logistic regression.

Features follow the classic TF-IDF recipe: lower-cased tokens of two or more
word characters, English stop words removed, a vocabulary of the 100 most
frequent terms (ties by term), smoothed inverse document frequency
``ln((1+n)/(1+df)) + 1`` and L2-normalised rows.  Vocabulary and weights are
computed with DataFrame aggregations; only the 100 chosen terms and their
weights reach the driver, to build a fixed ``PipelineModel`` that training
and prediction share.
"""

from __future__ import annotations

import hashlib
import math
import time
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    IndexToString,
    Normalizer,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
)
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens.operators.features import training_set
from coinlens.session import scratch_path
from coinlens.sources.tables import Tables

FALLBACK_CATEGORY = "Miscellaneous"
# A token: a maximal run of two or more letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{Nd}_]{2,}"
VOCABULARY_SIZE = 100
MAX_ITERATIONS = 200
# Convergence tolerance of the optimiser (the usual default of L-BFGS logistic regression).
TOLERANCE = 1e-4
ROWS_PER_TRAINING_PARTITION = 200_000
#: Occurrences of vocabulary terms that a task weighs: its memory stays the same on any ledger.
TERMS_PER_TASK = 250_000


def english_stop_words() -> list[str]:
    """Spark's built-in English stop-word list (the default parameter)."""
    return StopWordsRemover.loadDefaultStopWords("english")


def tokens(text: F.Column) -> F.Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def term_rows(rows: DataFrame, stop_words: list[str]) -> DataFrame:
    """(id, term, first) per token occurrence, stop words removed; ``first`` marks the
    first time that a row holds the term."""
    spark = rows.sparkSession
    stops = F.broadcast(spark.createDataFrame([(w,) for w in stop_words], "term string"))
    split = rows.select("id", tokens(F.col("description")).alias("_tokens"))
    exploded = split.select("id", "_tokens", F.posexplode("_tokens").alias("_place", "term"))
    first = F.array_position("_tokens", F.col("term")) == F.col("_place") + 1
    return exploded.select("id", "term", first.alias("first")).join(stops, "term", "left_anti")


def vocabulary(terms: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``size`` terms with most occurrences (ties by term) and their df.

    Both are plain counts, so each task sends one row per term, whatever it read."""
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("occurrences"), F.count_if("first").alias("df"))
    return counts.orderBy(F.col("occurrences").desc(), F.col("term").asc()).limit(size)


def tfidf_features(ledger: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """Sparse TF-IDF weights (id, term, weight) of each training description.

    The vocabulary is counted at once: its counts say how many tasks share the weighing."""
    rows = training_set(ledger)
    terms = term_rows(rows, english_stop_words() if stop_words is None else stop_words)
    n_rows = rows.agg(F.count(F.lit(1)).alias("_n"))
    vocab = vocabulary(terms).crossJoin(n_rows).select(
        "term", (F.log((F.col("_n") + 1) / (F.col("df") + 1)) + 1).alias("_idf"), "occurrences"
    ).collect()  # at most VOCABULARY_SIZE rows
    idf = ledger.sparkSession.createDataFrame([(r["term"], r["_idf"]) for r in vocab], "term string, _idf double")
    tasks = max(1, math.ceil(sum(r["occurrences"] for r in vocab) / TERMS_PER_TASK))
    # Dealt by row id once: counts and norms are both taken within rows.
    known = terms.join(F.broadcast(idf), "term").repartition(tasks, "id")
    tf = known.groupBy("id", "term", "_idf").agg(F.count(F.lit(1)).alias("_tf"))
    raw = tf.select("id", "term", (F.col("_tf") * F.col("_idf")).alias("_raw"))
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(Window.partitionBy("id")))
    return raw.select("id", "term", (F.col("_raw") / norm).alias("weight"))


def feature_stages(terms: list[str], idf: list[float], stop_words: list[str]) -> list:
    """Transformers turning ``description`` into the normalised ``features`` vector."""
    return [
        RegexTokenizer(inputCol="description_text", outputCol="_tokens", pattern=TOKEN_PATTERN,
                       gaps=False, minTokenLength=2, toLowercase=True),
        StopWordsRemover(inputCol="_tokens", outputCol="_terms", stopWords=stop_words, caseSensitive=True),
        CountVectorizerModel.from_vocabulary(terms, inputCol="_terms", outputCol="_tf"),
        ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol="_tfidf"),
        Normalizer(p=2.0, inputCol="_tfidf", outputCol="features"),
    ]


def vocabulary_terms(text: F.Column, words: list[str]) -> F.Column:
    """Sorted vocabulary tokens of a description (a map-side expression)."""
    vocab = F.array(*[F.lit(w) for w in words])
    return F.sort_array(F.filter(tokens(text), lambda t: F.array_contains(vocab, t)))


def train_category_model(
    ledger: DataFrame, model_path: str | None = None, stop_words: list[str] | None = None
) -> tuple[DataFrame, PipelineModel | None]:
    """Fit one classifier for all users on the training set.

    Returns (rows per category, model).  No model is fitted or saved when the
    training set has fewer than two categories."""
    rows = training_set(ledger)
    per_category = rows.groupBy("category").agg(F.count(F.lit(1)).alias("rows"))
    return per_category, fit_categories(rows, model_path, stop_words)


def fit_categories(
    rows: DataFrame, model_path: str | None = None, stop_words: list[str] | None = None
) -> PipelineModel | None:
    """The classifier for labelled rows (``id, description, category``), saved at ``model_path``.

    Rows with the same vocabulary terms and label have the same features, so
    the fit runs on one row per (terms, label) weighted by its row count; with
    instance weights the objective, and so the model, is the same as on the
    raw rows, while each optimiser pass reads a far smaller table.

    None when there are fewer than two categories or no terms."""
    stop_words = english_stop_words() if stop_words is None else stop_words
    n, first, last = rows.agg(F.count(F.lit(1)), F.min("category"), F.max("category")).first()
    if first == last:
        return None
    vocab = vocabulary(term_rows(rows, stop_words)).collect()  # at most VOCABULARY_SIZE rows
    words = [r["term"] for r in vocab]
    idf = [math.log((1 + n) / (1 + r["df"])) + 1 for r in vocab]
    if not words:
        return None
    compact = (
        rows.select(vocabulary_terms(F.col("description"), words).alias("_key"), "category")
        .groupBy("_key", "category")
        .agg(F.count(F.lit(1)).cast("double").alias("_weight"))
        .select(F.concat_ws(" ", "_key").alias("description_text"), "category", "_weight")
    )
    stages = feature_stages(words, idf, stop_words) + [
        StringIndexer(inputCol="category", outputCol="_label", stringOrderType="alphabetAsc"),
        LogisticRegression(featuresCol="features", labelCol="_label", predictionCol="_prediction",
                           weightCol="_weight", maxIter=MAX_ITERATIONS, tol=TOLERANCE, regParam=1.0 / n,
                           elasticNetParam=0.0, standardization=False, family="multinomial"),
    ]
    compact = compact.cache()
    # The optimiser makes one pass per iteration: size partitions to the
    # compact table, not to the ledger it came from.
    parts = max(1, math.ceil(compact.count() / ROWS_PER_TRAINING_PARTITION))
    model = Pipeline(stages=stages).fit(compact.coalesce(parts))
    compact.unpersist()
    if model_path is not None:
        model.write().save(model_path)
    return model


def predict_with(model: PipelineModel | None, rows: DataFrame, text_col: str = "description") -> DataFrame:
    """Add ``predicted_category``; Miscellaneous when there is no model."""
    if model is None:
        return rows.withColumn("predicted_category", F.lit(FALLBACK_CATEGORY))
    labels = model.stages[-2].labels
    to_label = IndexToString(inputCol="_prediction", outputCol="predicted_category", labels=labels)
    original = rows.columns
    scored = model.transform(rows.withColumn("description_text", F.coalesce(F.col(text_col), F.lit(""))))
    return to_label.transform(scored).select(*original, "predicted_category")


def load_model(path: str | None) -> PipelineModel | None:
    """Load a saved classifier once per run; None when there is none.  A model
    that is there but can't be read is an error."""
    return None if path is None else PipelineModel.load(path)


def _store(spark: SparkSession, base_dir: str) -> str:
    """Where the classifiers trained on the tables of ``base_dir`` are saved."""
    return scratch_path(spark, f"category-models-{hashlib.sha256(base_dir.encode()).hexdigest()[:16]}")


def latest_model(spark: SparkSession, base_dir: str) -> str | None:
    """The path of the last classifier saved for ``base_dir``, if any.  A model
    counts once its marker file stands beside it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(_store(spark, base_dir))
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return None
    names = [status.getPath().toString() for status in files.listStatus(folder)]
    return max((name.removesuffix(".saved") for name in names if name.endswith(".saved")), default=None)


def mark_saved(spark: SparkSession, path: str) -> None:
    """Makes the model at ``path`` the latest one."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}.saved")
    marker.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(marker)


def predict_categories(ledger: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Most likely category of every expense description."""
    rows = ledger.filter(F.col("amount") < 0).select("id", "description")
    return predict_with(model, rows).select("id", "predicted_category")


def new_model_path(spark: SparkSession, base_dir: str) -> str:
    """Where to save the next classifier trained on the tables of ``base_dir``."""
    return f"{_store(spark, base_dir)}/{time.time_ns()}-{uuid.uuid4().hex}"


def run_train_category_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trains on the ledger and saves the model for later predictions."""
    path = new_model_path(spark, base_dir)
    per_category, model = train_category_model(Tables(spark, base_dir).ledger, path)
    if model is not None:
        mark_saved(spark, path)
    return per_category


def run_predict_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicts with the saved classifier; trains one first if there is none yet."""
    if latest_model(spark, base_dir) is None:
        run_train_category_model(spark, base_dir)
    return predict_categories(Tables(spark, base_dir).ledger, load_model(latest_model(spark, base_dir)))


def run_tfidf_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return tfidf_features(Tables(spark, base_dir).ledger)


TRAIN_CATEGORY_MODEL_SQL = """
SELECT category, CAST(count(*) AS BIGINT) AS rows FROM ledger
WHERE amount < 0 AND description IS NOT NULL AND category IS NOT NULL GROUP BY category
"""

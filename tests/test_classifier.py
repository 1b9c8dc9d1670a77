"""Classifier: TF-IDF against a brute-force computation, held-out accuracy,
save and load, and no model for a single class."""

import math
import re
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from coinlens.operators import classifier
from coinlens.operators.features import training_set
from coinlens.sources.tables import Tables
from tests.frames import ledger_row, table


def test_tfidf_matches_brute_force(spark, small_dir):
    ledger = Tables(spark, small_dir).ledger
    got = {(r["id"], r["term"]): r["weight"] for r in classifier.tfidf_features(ledger).collect()}
    stops = set(classifier.english_stop_words())
    rows = [(r["id"], r["description"]) for r in training_set(ledger).collect()]
    toks = {i: [t for t in re.findall(r"[^\W]{2,}", desc.lower()) if t not in stops] for i, desc in rows}
    counts = Counter(t for ts in toks.values() for t in ts)
    vocab = [t for t, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:100]]
    n = len(rows)
    df = Counter(t for ts in toks.values() for t in set(ts))
    want = {}
    for i, ts in toks.items():
        c = Counter(t for t in ts if t in vocab)
        raw = {t: k * (math.log((1 + n) / (1 + df[t])) + 1) for t, k in c.items()}
        norm = math.sqrt(sum(v * v for v in raw.values()))
        for t, v in raw.items():
            want[(i, t)] = v / norm
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_tfidf_tasks_grow_with_the_ledger(spark, monkeypatch):
    monkeypatch.setattr(classifier, "TERMS_PER_TASK", 20)
    rows = [ledger_row(i, 1, -1, "2026-01-05", description="bakery cafe") for i in range(400)]
    weights = classifier.tfidf_features(table(spark, "ledger", rows))
    per_task = [r["count"] for r in weights.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(per_task) == 800 and max(per_task) <= 60


def test_vocabulary_is_counted_before_its_shuffle(spark, small_dir):
    rows = training_set(Tables(spark, small_dir).ledger)
    plan = classifier.vocabulary(classifier.term_rows(rows, ["the"]))._jdf.queryExecution().executedPlan().toString()
    sent = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert sent and all("hashpartitioning(term#" in line and "id#" not in line for line in sent)
    assert "partial_count" in plan


def test_held_out_accuracy_and_reload(spark, data_root):
    ledger = Tables(spark, f"{data_root}/sf0.01").ledger
    train = ledger.filter(F.col("id") % 5 != 0)
    test = ledger.filter(F.col("id") % 5 == 0)
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    counts, model = classifier.train_category_model(train, path)
    assert model is not None and counts.count() >= 2
    loaded = classifier.load_model(path)
    pred = classifier.predict_categories(test, loaded).join(test.select("id", "category"), "id")
    acc = pred.filter(F.col("category").isNotNull()).agg(
        F.avg((F.col("predicted_category") == F.col("category")).cast("double"))
    ).collect()[0][0]
    assert acc >= 0.75
    labels = set(classifier.predict_categories(test, loaded).select("predicted_category").distinct().toPandas()
                 ["predicted_category"])
    assert labels <= {r["category"] for r in counts.collect()}


def test_single_class_gives_no_model(spark):
    led = table(spark, "ledger", [ledger_row(i, 1, -5, "2026-01-02", "Food", description=f"shop {i}") for i in range(5)])
    counts, model = classifier.train_category_model(led)
    assert model is None and counts.count() == 1
    preds = classifier.predict_categories(led, None).select("predicted_category").distinct().collect()
    assert [r[0] for r in preds] == ["Miscellaneous"]

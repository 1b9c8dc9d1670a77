"""The corpus pipeline and its model on empty and sparsely labelled tables (made up)."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from coinlens.llm import quality
from coinlens.llm.store import saved

DOCUMENT = "doc_id long, source string, text string, n_chars long"
GOOD, BAD = "the quick brown fox jumps over a lazy dog and runs home again, ", "BUY!!! NOW!!! $$$ *** "


@pytest.fixture
def stored(spark, tmp_path):
    """Writes documents and labels to a folder."""

    def write(docs, labels):
        rows = [(i, source, text, len(text or "")) for i, source, text in docs]
        spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write


def test_no_documents_give_an_empty_result(spark, stored):
    folder = stored([], [(1, 1), (2, 0)])
    assert quality.run_quality_scores(spark, folder).collect() == []
    assert corpus_pipeline.run(spark, folder).collect() == []


def test_documents_without_labels_have_no_score_and_are_kept(spark, stored):
    folder = stored([(1, "a", GOOD), (2, "b", None)], [(1, None), (77, 1)])
    rows = quality.run_quality_scores(spark, folder).collect()
    assert sorted((r["doc_id"], r["score"], r["predicted"]) for r in rows) == [(1, None, None), (2, None, None)]
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.keep_good(spark, docs, folder).count() == 2


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    text = lambda name: " ".join(f"{name}{n}" for n in range(60))
    near = lambda name: text(name) + " more"
    texts = [(1, text("a")), (2, near("a")), (2, text("b")), (2, text("c")), (3, near("c")), (4, text("d")), (4, near("d"))]
    texts += [(None, text("e")), (None, text("f"))]
    docs = spark.createDataFrame([(i, "s", t, len(t)) for i, t in texts], DOCUMENT)
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sum(i == 4 for i, _ in kept) == 1
    assert {x for x in kept if x[0] != 4} == {texts[n] for n in (0, 2, 3, 7, 8)} and len(kept) == 6


def test_rows_without_an_id_have_places_of_their_own(spark):
    docs = [(None if n % 2 else 7, "abc"[n % 3], f"{n} " * 20, 60) for n in range(600)]
    mixed = corpus_pipeline.mix_sources(spark, spark.createDataFrame(docs, DOCUMENT), "").collect()
    words = Counter(r["source"] for r in mixed)
    # the sources' weights are 5, 2 and 1, and a source is repeated three times at most
    assert all(abs(words[source] - 600 * weight / 8) <= 3 for source, weight in zip("abc", (5, 2, 1)))
    assert len({r["text"] for r in mixed if r["source"] == "a"}) == 200


def test_labels_of_other_documents_take_no_places(spark, documents):
    docs = documents([GOOD * 3 if n % 2 else BAD * 9 for n in range(60)])
    labels = spark.createDataFrame([(n, n % 2) for n in range(5000)], "doc_id long, quality int")
    model = quality.train_quality_model(docs, labels, max_docs=40)
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, model).collect()}
    assert all((scores[n] > 0.5) == bool(n % 2) for n in range(60))


def test_stages_follow_each_other_on_documents(spark, stored, monkeypatch):
    shared = "This line is shared by many documents and says nothing new."
    random = np.random.default_rng(2)
    words = ["the", "quick", "brown", "fox", "jumps", "over", "lazy", "dog", "runs", "home", "again", "while", "rain", "falls"]
    clean = lambda: " ".join(f"{random.choice(words)}{random.choice(words)}" for _ in range(60))
    docs = [(n, "ab"[n % 2], f"{clean()}\n{shared}") for n in range(60)]
    docs += [(60 + n, "a", docs[n][2].replace(shared, "the end")) for n in range(5)]  # near copies of the first five
    docs += [(100 + n, "b", BAD * (9 + n)) for n in range(40)]
    folder = stored(docs, [(i, int(i < 100)) for i, *_ in docs])
    after = {}

    def watched(name, stage):
        def run(*given):
            after[name] = saved(stage(*given), "watched-stage")
            return after[name]

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*stage) for stage in corpus_pipeline.STAGES])
    packed = corpus_pipeline.run(spark, folder).toPandas()
    good, lines, single, mixed = [after[name].toPandas() for name, _ in corpus_pipeline.STAGES[:4]]
    assert sorted(good["doc_id"]) == list(range(65))
    assert lines.set_index("doc_id")["text"].str.contains(shared, regex=False).pipe(lambda x: list(x[x].index)) == [59]
    assert (lines["n_chars"] == lines["text"].str.len()).all() and len(lines) == 65
    assert sorted(single["doc_id"]) == list(range(60))
    assert set(mixed["doc_id"]) <= set(range(60)) and list(mixed.columns) == list(good.columns)
    assert Counter(packed[packed["piece"] == 0]["doc_id"]) == Counter(mixed["doc_id"])
    assert packed.groupby("sequence_id")["length"].sum().max() <= 4096

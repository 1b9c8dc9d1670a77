"""Ranked search against a plain computation (all texts are made up)."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from coinlens.llm import ranked_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def found_plainly(texts, items, best):
    lower = lambda text: re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    bags = [Counter(TERM.findall(lower(t))) for t in texts]
    n_docs, total = sum(map(bool, bags)), sum(b.total() for b in bags)
    holders = Counter(t for b in bags for t in b)
    rows = []
    for item, text in items.items():
        scores = []
        for doc, bag in enumerate(bags):
            damping = 10 + 90 * bag.total() * n_docs // max(1, total)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                * (10**9 * bag[t] // (1000 * bag[t] + 8 * damping))
                for t in set(TERM.findall(lower(text))) if t in bag
            )
            scores += [(-score, doc)] if score > 0 else []
        rows += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:best])]
    return rows


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(5)
    words = [f"W{i}" for i in range(300)] + ["été", "x_y", "a-b", "naïve x", "Straße", "\x1f", "中文"]
    odds = 1 / np.arange(1, len(words) + 1)
    made = [" ".join(random.choice(words, random.integers(1, 60), p=odds / odds.sum())) for _ in range(400)]
    return ["", None, " .\n", *made, *made[:30], "w7 " * 20_000]


@pytest.mark.parametrize("block_terms, best", [(10**6, 10), (20, 3)])
def test_best_documents_equal_a_plain_ranking(spark, documents, texts, monkeypatch, block_terms, best):
    monkeypatch.setattr(search, "BLOCK_TERMS", block_terms)
    items = {0: "W3 w7 w7 W200 ÉTÉ été", 1: "", 2: None, 3: "unknown", 4: texts[9], 5: "w0 w1 w2 w299 x_y a 中文", 6: texts[12]}
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in items.items()], "item_id long, text string, doc_id string, score int")
    got = search.ranked_search(documents(texts).repartition(3), table, best).collect()
    assert sorted(map(tuple, got)) == found_plainly(texts, {i: t or "" for i, t in items.items()}, best)


def test_no_documents_or_items_find_nothing(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    empty = search.ranked_search(documents(["a"]).limit(0), items)
    assert empty.columns == ["item_id", "rank", "doc_id", "score"] and empty.count() == 0
    assert search.ranked_search(documents(["a"]), items.limit(0)).count() == 0


def test_rows_with_repeated_or_no_ids(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (0, "b b"), (None, None)], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a"), (None, "c")], "item_id long, text string")
    got = search.ranked_search(docs, items).collect()
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in got] == [(None, 1, 1), (None, 2, 1), (None, 3, None)]


def test_late_terms_only_add_to_documents_taken_up():
    # the rare first term decides: 50 documents hold only the common second one
    places = np.array([0] * 3 + [1] * 50)
    docs = np.array([0, 1, 2, *range(50)])
    postings = search.Postings(places, docs, np.array([100] * 3 + [7] * 50), 50, 2)
    assert postings.search(np.array([0, 1]), 3).tolist() == [107] * 3 + [0] * 47
    assert postings.search(np.array([0, 1]), 4).tolist() == [107] * 3 + [7] * 47

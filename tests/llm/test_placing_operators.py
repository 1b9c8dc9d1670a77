"""Packing, token files, mixing, vectors and graphs on small tables."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import WordLevel
from tokenizers.pre_tokenizers import WhitespaceSplit

from coinlens.llm import packing, source_mix
from coinlens.llm.components import components
from coinlens.llm.nearest_vectors import _search, nearest, usable_vectors
from coinlens.llm.store import new_path, saved
from coinlens.llm.token_files import read_token_files, write_token_files
from coinlens.llm.tokens import WordTokenizer, tokenizer_json

# Made up: special strings, accents, contractions and very long texts.
TEXTS = ["", None, "Don't <|endoftext|>x.<|ENDOFTEXT|> it's,'s", "İstanbul ΣΑΣ. x́ ß µ ª1a É!!", "中文 🙂 a\x1cb", "Word, word " * 9000]


@pytest.fixture(scope="module")
def encoded():
    tokenizer = WordTokenizer(tokenizer_json(), 1).tokenizer
    return [tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for t in TEXTS]


def test_words_one_by_one_give_the_ids_of_whole_texts(encoded):
    ids, ends = WordTokenizer(tokenizer_json(), 1).encode(pa.array(TEXTS, pa.string()))
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == encoded


def test_token_files_round_trip(spark, documents, encoded):
    path = new_path(spark, "token-test")
    write_token_files(documents(TEXTS), path)
    rows = read_token_files(spark, path).orderBy("doc_id").collect()
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in rows] == encoded
    assert [r["start"] for r in rows] == [sum(map(len, encoded[:i])) for i in range(len(encoded))]
    empty = new_path(spark, "token-test")
    write_token_files(documents(TEXTS).limit(0), empty)
    assert read_token_files(spark, empty).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", None])
def test_other_tokenizers_round_trip(spark, documents, tmp_path, name):
    """One that keeps case and white space, and one with 130,000 ids, made up here."""
    texts = [*TEXTS, "Hello World hello  world", " ".join(f"w{i}" for i in range(130_000))]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name or "")
    if name is None:
        path = str(tmp_path / "words.json")
        made = Tokenizer(WordLevel({"?": 0, "Hello": 1, **{f"w{i}": i + 2 for i in range(130_000)}}, unk_token="?"))
        made.pre_tokenizer = WhitespaceSplit()
        made.save(path)
    plain = Tokenizer.from_file(path)
    files = new_path(spark, "token-test")
    write_token_files(documents(texts), files, path)
    rows = read_token_files(spark, files).orderBy("doc_id").collect()
    want = [plain.encode(t or "", add_special_tokens=False).ids + [1] for t in texts]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in rows] == want


def test_packing_is_gapless_and_near_the_bound(spark, encoded, documents):
    pieces = packing.document_pieces(documents(TEXTS)).orderBy("doc_id", "piece").collect()
    assert [sum(p["length"] for p in pieces if p["doc_id"] == i) for i in range(len(TEXTS))] == list(map(len, encoded))
    lengths = np.random.default_rng(0).integers(1, 101, 3000)
    rows = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "doc_id long, length long")
    packed = packing.pack(rows, capacity=100, group_pieces=400).toPandas().sort_values(["sequence_id", "offset"])
    before = packed.groupby("sequence_id")["length"].cumsum() - packed["length"]
    assert (before == packed["offset"]).all() and packed.groupby("sequence_id")["length"].sum().max() <= 100
    assert sorted(packed["doc_id"]) == list(range(3000))
    bound = packing.fewest_bins(lengths, 100)
    assert bound <= packed["sequence_id"].nunique() <= 1.03 * bound
    assert packing.fewest_bins(np.array([51, 51, 51]), 100) == 3
    assert packing.pack(rows.limit(0)).count() == 0


def test_pieces_say_where_their_ids_lie(documents, encoded):
    want = [
        (doc, number, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes()))
        for doc, ids in enumerate(encoded)
        for number, start in enumerate(range(0, len(ids), 1000))
        for part in [ids[start : start + 1000]]
    ]
    assert len(want) > len(encoded)
    assert sorted(map(tuple, packing.document_pieces(documents(TEXTS), capacity=1000).collect())) == want


def test_mix_meets_its_targets(spark):
    random = np.random.default_rng(0)
    rows = [(i, [None, "a", "b", "c", "d"][i % 5 if i % 3 else 1], int(n)) for i, n in enumerate(random.integers(0, 90, 3000))]
    rows += [(3000, "tiny", 4), (3001, "empty", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = source_mix.mix(docs, source_mix.rotating_schedules(docs))
    got = mixed.toPandas()
    assert len(got) == len(rows) and (got["taken"] <= 3 * got["size"]).all()
    by = got.fillna({"source": "null"}).groupby("source").agg(
        taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first")
    )
    assert abs(by["target"].sum() - got["size"].sum()) < 1e-6 * got["size"].sum()
    assert (by["target"] <= 3 * by["size"] + 1e-9).all() and by.loc["tiny", "target"] == 12
    assert (abs(by["taken"] - by["target"]) <= 0.01 * by["target"] + 2).all()
    places = np.concatenate([p for p in got["positions"] if len(p)])
    assert 0 <= places.min() and places.max() <= 1
    again = {r["doc_id"]: r["taken"] for r in source_mix.mix(docs, source_mix.rotating_schedules(docs)).collect()}
    assert again == dict(zip(got["doc_id"], got["taken"]))


def test_columns_of_any_name_stay(spark):
    names = ["weight", "segments", "schedule", "_rest", "a b", "target", "offset"]
    docs = spark.range(40).selectExpr("id as doc_id", "'s' as source", "id as size", *[f"-id as `{name}`" for name in names])
    mixed = source_mix.mix(docs, source_mix.rotating_schedules(docs))
    assert mixed.columns == [*[c for c in docs.columns if c != "target"], "source_size", "target", "positions", "taken"]
    assert mixed.filter("weight <> -doc_id or `a b` <> -doc_id or target < 0").count() == 0
    packed = packing.pack(docs.filter("size > 0").withColumnRenamed("size", "length"), capacity=100)
    assert packed.columns[-2:] == ["sequence_id", "offset"] and packed.filter("weight = -doc_id and offset >= 0").count() == 39


def test_nearest_vectors_by_exact_score(spark):
    random = np.random.default_rng(0)
    vectors = random.normal(size=(300, 20)).round(3).tolist()
    vectors[5] = vectors[10] = vectors[250] = vectors[0]
    odd = [None, [0.0] * 20, [None] * 20, [float("nan")] * 20, [1.0, 2.0], [2.0, 4.0]]
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = nearest(rows, F.col("vec_id") % 50 == 0).toPandas()
    matrix = np.array(vectors)
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    hits = 0
    for query, group in found.groupby("query_id"):
        if query < 300:
            near = [i for i in np.lexsort((np.arange(300), -(unit @ unit[query]).round(12))) if i != query][:5]
            hits += len(set(near) & set(group["vec_id"]))
            assert sorted(group["rank"]) == [1, 2, 3, 4, 5]
            assert np.allclose(group["score"], unit[group["vec_id"]] @ unit[query])
    assert hits >= 0.9 * 30
    assert found[found["query_id"] == 0].sort_values("rank")["vec_id"].tolist()[:3] == [5, 10, 250]


def test_search_broadcasts_no_vectors(spark):
    values = np.random.default_rng(1).normal(size=(300, 20)).tolist()
    rows = usable_vectors(spark.createDataFrame(list(enumerate(values)), "vec_id long, embedding array<double>"))
    classes = saved(rows.withColumnRenamed("vec_id", "class_id"), "classes-test")
    queries = saved(classes.filter("class_id < 5"), "queries-test")

    def nodes(plan):
        yield plan
        children = plan.children()
        for i in range(children.size()):
            yield from nodes(children.apply(i))

    plan = _search(classes, queries, 5, 4, 3)._jdf.queryExecution().executedPlan().initialPlan()
    sent = [node.output().mkString(",") for node in nodes(plan) if node.nodeName() == "BroadcastExchange"]
    assert sent and not any("packed" in columns for columns in sent)


def test_few_vectors_are_all_found(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [-1.0, 0.1]), (2, [0.0, 1.0])], "vec_id long, embedding array<double>")
    found = nearest(rows, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == [2, 1]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (300, 200)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 300: 200}

"""Ranked search of whole documents for many items, exact to the last unit.

1. A pass over the texts keeps, per document, its length and how often it holds
   each term that any item asks for.
2. Documents are searched in blocks.  A block's postings are read term at a time,
   rarest first.  Once the best scores that the remaining terms can still give are
   below the k-th partial score, no more documents are taken up; those taken up
   before get the rest of their scores exactly.
3. The best of all blocks are ranked.

No postings are shuffled.  Items go in rounds of BLOCK_TERMS terms at most (or one
item with more), which bounds what tasks are sent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlens.llm.store import corpus_table, saved
from coinlens.llm.words import Words, split_words, text_slices

#: Documents returned per item.
BEST = 10
#: Terms of items that one round looks for, about.
BLOCK_TERMS = 1_000_000
#: Share of document length in the score's damping, in percent.
LENGTH_PERCENT = 90

# Upper case to lower case, ASCII but for letters and digits to a space; bytes of
# other characters stay.
_FOLD = np.array(
    [ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)] + list(range(128, 256)), np.uint8
)


def terms(texts: pa.Array) -> Words:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII,
    with A-Z in lower case; a null text has none."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    plain = _FOLD[np.frombuffer(data or b"", np.uint8)[ends[0] : ends[-1]]]
    buffers = [None, pa.py_buffer(ends - ends[0]), pa.py_buffer(plain)]
    return split_words(pa.Array.from_buffers(pa.large_string(), len(texts), buffers))


def item_terms(items: DataFrame) -> DataFrame:
    """``item_id, term``: the distinct terms of each item."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = terms(batch["text"])
            ids = batch["item_id"].take(pa.array(words.text_of_word))
            yield pa.record_batch([ids, words.distinct.take(pa.array(words.codes)).cast(pa.string())], ["item_id", "term"])

    rows = items.select(F.col("item_id").cast("long"), "text")
    return rows.mapInArrow(split, "item_id long, term string").distinct()


def term_counts(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """``doc_id, n_terms, terms, counts`` per document: all its terms counted, and
    those of ``vocabulary`` by their places there."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words = terms(batch["text"])
            places = pc.fill_null(pc.index_in(words.distinct, vocabulary.cast(words.distinct.type)), -1)
            found = places.to_numpy(zero_copy_only=False).astype(np.int64)[words.codes]
            keys = (words.text_of_word * len(vocabulary) + found)[found >= 0]
            keys, counts = np.unique(keys, return_counts=True)
            text, term = np.divmod(keys, max(1, len(vocabulary)))
            ends = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32))
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    pa.array(np.diff(words.ends, prepend=0)),
                    pa.ListArray.from_arrays(ends, pa.array(term.astype(np.int32))),
                    pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int32))),
                ],
                ["doc_id", "n_terms", "terms", "counts"],
            )

    schema = "doc_id long, n_terms long, terms array<int>, counts array<int>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, schema)


class Postings:
    """The postings of a block of documents, by term."""

    def __init__(self, places: np.ndarray, docs: np.ndarray, scores: np.ndarray, n_docs: int, n_terms: int):
        order = np.argsort(places, kind="stable")
        self.docs, self.scores, self.n_docs = docs[order], scores[order], n_docs
        self.starts = np.searchsorted(places[order], np.arange(n_terms + 1))
        self.highest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.highest, places, scores)

    def search(self, wanted: np.ndarray, best: int) -> np.ndarray:
        """A score per document for the terms ``wanted``, rarest first; documents
        that can't be among the ``best`` may have none."""
        wanted = wanted[self.highest[wanted] > 0]
        still = np.cumsum(self.highest[wanted][::-1])[::-1]  # what this term and those after it can add
        total = np.zeros(self.n_docs, np.int64)
        taken = np.zeros(self.n_docs, bool)
        creating = True
        for term, bound in zip(wanted, still):
            part = slice(self.starts[term], self.starts[term + 1])
            docs, scores = self.docs[part], self.scores[part]
            if creating and self.n_docs > best and total.max() > bound:
                creating = np.partition(total, -best)[-best] <= bound
            if creating:
                taken[docs] = True
            else:
                known = taken[docs]
                docs, scores = docs[known], scores[known]
            total[docs] += scores
        return total


def _search_block(items: list[tuple], counted: DataFrame, vocabulary: pa.Array, best: int) -> DataFrame:
    """``item_id, doc_id, score``: the best documents of each block of ``counted``."""
    size = counted.filter("n_terms > 0").agg(F.count(F.lit(1)), F.sum("n_terms")).first()
    n_docs, all_terms = size[0], size[1] or 1
    holders = np.zeros(len(vocabulary), np.int64)
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(n) + 1))) for n in holders], np.int64)
    queries = [(item, np.array(sorted(wanted, key=lambda t: (holders[t], t)))) for item, wanted in items]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["terms"]
            places = lists.flatten().to_numpy().astype(np.int64)
            counts = batch["counts"].flatten().to_numpy().astype(np.int64)
            docs = np.repeat(np.arange(batch.num_rows), pc.list_value_length(lists).to_numpy())
            damping = [
                100 - LENGTH_PERCENT + LENGTH_PERCENT * n * n_docs // all_terms for n in batch["n_terms"].to_pylist()
            ]
            damping = np.array(damping, np.int64)[docs]
            scores = weights[places] * (1_000_000_000 * counts // (1000 * counts + 8 * damping))
            postings = Postings(places, docs, scores, batch.num_rows, len(vocabulary))
            last = np.iinfo(np.int64).max
            ids = pc.fill_null(batch["doc_id"], last).to_numpy()
            rows = []
            for item, wanted in queries:
                total = postings.search(wanted, best)
                found = np.flatnonzero(total)
                if len(found) > best:
                    found = found[total[found] >= np.partition(total[found], -best)[-best]]
                found = found[np.lexsort((ids[found], -total[found]))[:best]]
                rows.append((item, found, total[found]))
            found = pa.array(np.concatenate([r[1] for r in rows]))
            names = [r[0] for r in rows for _ in r[1]]
            columns = [pa.array(names, pa.int64()), batch["doc_id"].take(found), pa.array(np.concatenate([r[2] for r in rows]))]
            yield pa.record_batch(columns, ["item_id", "doc_id", "score"])

    return counted.mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each item of ``items`` (``item_id,
    text``) the ``best`` documents with a score above 0.

    A document's score sums over the item's distinct terms a weight for how rare
    the term is, times how often the document holds it, damped by the document's
    length.  Equal scores go by ``doc_id``, null last.  Rows of one ``item_id`` are
    one item.  Each row of ``docs`` is a document, repeated or not; null and empty
    texts are found by nothing.  Items without terms that occur have no rows.
    """
    wanted = saved(item_terms(items), "item-terms")
    rounds = 1 + wanted.count() // BLOCK_TERMS
    found = []
    for number in range(rounds):
        part = wanted.filter(F.pmod(F.xxhash64("item_id"), F.lit(rounds)) == number).toArrow()
        vocabulary = part["term"].unique()
        places = pc.index_in(part["term"], vocabulary).to_pylist()
        by_item: dict = {}
        for item, place in zip(part["item_id"].to_pylist(), places):
            by_item.setdefault(item, []).append(place)
        if by_item:
            counted = saved(term_counts(docs, vocabulary), "term-counts")
            found.append(_search_block(list(by_item.items()), counted, vocabulary, best))
    if not found:
        return wanted.selectExpr("item_id", "0 as rank", "item_id as doc_id", "item_id as score")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def run_ranked_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranked_search(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark"))

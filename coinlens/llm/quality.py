"""Document quality by attention-based multiple-instance learning.

A label says whether a document is good, not which of its passages are.  Every
passage is encoded, gated attention weighs the codes, and their weighted mean is
scored.  A bad passage in a long document can therefore decide its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.llm.store import corpus_table
from coinlens.llm.words import split_words, text_slices

PASSAGE_WORDS = 64
#: Labelled documents that the model is fitted on, at most.
MAX_TRAINING_DOCS = 3_000
THRESHOLD = 0.3
#: Character classes counted in each word.
CLASSES = (r"\p{Lu}", r"\p{N}", r"[^\p{L}\p{N}]", r"[^\p{L}\p{N}.,]", r"[<>{}\[\]|=\\/_]")
CODE, GATE = 16, 8


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of features per passage, and where each text's passages end.  A text
    without words, or null, has one passage of zeros."""
    words = split_words(texts)
    counts = np.diff(words.ends, prepend=0)
    n_passages = np.maximum(1, -(-counts // PASSAGE_WORDS))
    ends = np.cumsum(n_passages)
    word_no = np.arange(len(words.codes)) - np.repeat(words.ends - counts, counts)
    passage = np.repeat(ends - n_passages, counts) + word_no // PASSAGE_WORDS
    total = int(ends[-1]) if len(ends) else 0
    length = pc.utf8_length(words.distinct).to_numpy(zero_copy_only=False).astype(float)
    of_word = [np.log1p(length), length == 1]
    for pattern in CLASSES:
        share = pc.count_substring_regex(words.distinct, pattern).to_numpy(zero_copy_only=False) / np.maximum(length, 1)
        of_word += [share, share > 0.5]
    size = np.bincount(passage, minlength=total)
    columns = [np.bincount(passage, values[words.codes], total) for values in of_word]
    same = np.zeros(len(words.codes), bool)
    same[1:] = (words.codes[1:] == words.codes[:-1]) & (word_no[1:] > 0)
    columns.append(np.bincount(passage, same, total))
    kinds = np.unique(passage * np.int64(len(words.distinct) + 1) + words.codes) // (len(words.distinct) + 1)
    columns.append(np.bincount(kinds, minlength=total))
    features = np.stack(columns, axis=1) / np.maximum(size, 1)[:, None]
    return np.column_stack([features, size / PASSAGE_WORDS]), ends


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class AttentionModel:
    """Gated attention over passages; ``weights`` holds all parameters."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, features: np.ndarray, ends: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        code = np.tanh(x @ w["encode"] + w["encode_bias"])
        side, gate = np.tanh(code @ w["side"]), _sigmoid(code @ w["gate"])
        raw = (side * gate) @ w["attend"]
        counts, starts = np.diff(ends, prepend=0), np.concatenate([[0], ends[:-1]])
        power = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), counts))
        attention = power / np.repeat(np.add.reduceat(power, starts), counts)
        pooled = np.add.reduceat(attention[:, None] * code, starts)
        score = _sigmoid(pooled @ w["score"] + w["score_bias"])
        return {"x": x, "code": code, "side": side, "gate": gate, "attention": attention, "pooled": pooled, "score": score}

    def scores(self, features: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._forward(features, ends)["score"]

    def gradients(self, features: np.ndarray, ends: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        w, f = self.weights, self._forward(features, ends)
        counts, starts = np.diff(ends, prepend=0), np.concatenate([[0], ends[:-1]])
        error = (f["score"] - labels) / len(labels)
        pooled = np.repeat(error[:, None] * w["score"], counts, axis=0)
        by_attention = (pooled * f["code"]).sum(axis=1)
        mean = np.repeat(np.add.reduceat(f["attention"] * by_attention, starts), counts)
        raw = f["attention"] * (by_attention - mean)
        product = raw[:, None] * w["attend"]
        side = product * f["gate"] * (1 - f["side"] ** 2)
        gate = product * f["side"] * f["gate"] * (1 - f["gate"])
        code = f["attention"][:, None] * pooled + side @ w["side"].T + gate @ w["gate"].T
        code *= 1 - f["code"] ** 2
        return {
            "encode": f["x"].T @ code,
            "encode_bias": code.sum(axis=0),
            "side": f["code"].T @ side,
            "gate": f["code"].T @ gate,
            "attend": raw @ (f["side"] * f["gate"]),
            "score": error @ f["pooled"],
            "score_bias": np.array(error.sum()),
        }


def fit_attention(
    features: np.ndarray, ends: np.ndarray, labels: np.ndarray, steps: int = 250, rate: float = 0.02, decay: float = 1e-4
) -> AttentionModel:
    """Fits with Adam on all given documents at each step; reruns agree."""
    random = np.random.default_rng(0)
    width = features.shape[1]
    shapes = {"encode": (width, CODE), "side": (CODE, GATE), "gate": (CODE, GATE), "attend": (GATE,), "score": (CODE,)}
    weights = {k: random.normal(0, 1 / np.sqrt(shape[0]), shape) for k, shape in shapes.items()}
    weights |= {"encode_bias": np.zeros(CODE), "score_bias": np.array(0.0)}
    model = AttentionModel(features.mean(axis=0), features.std(axis=0) + 1e-3, weights)
    first = {k: np.zeros_like(v) for k, v in weights.items()}
    second = {k: np.zeros_like(v) for k, v in weights.items()}
    for step in range(1, steps + 1):
        for name, slope in model.gradients(features, ends, labels).items():
            slope = slope + decay * weights[name]
            first[name] = 0.9 * first[name] + 0.1 * slope
            second[name] = 0.999 * second[name] + 0.001 * slope**2
            size = np.sqrt(second[name] / (1 - 0.999**step)) + 1e-8
            weights[name] = weights[name] - rate * first[name] / (1 - 0.9**step) / size
    return model


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are never learned."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def train_quality_model(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> AttentionModel | None:
    """Learns ``quality`` (1 good, 0 bad) of ``labels`` from the texts of ``docs``.

    Held-out documents and null labels are left out.  Of the others that are in
    ``docs``, the ``max_docs`` first ones by a hash are used.  Without any there
    is no model.
    """
    chosen = labels.filter(~held_out(F.col("doc_id")) & F.col("quality").isNotNull())
    chosen = chosen.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = chosen.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            features, ends = passage_features(batch["text"])
            parts = [x.astype("<f8").tobytes() for x in np.split(features, ends[:-1])]
            yield pa.record_batch([batch["doc_id"], batch["quality"], pa.array(parts)], ["doc_id", "quality", "features"])

    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    texts = texts.select(F.col("doc_id").cast("long"), F.col("quality").cast("double"), "text")
    rows = texts.mapInArrow(describe, "doc_id long, quality double, features binary").toPandas()
    if not len(rows):
        return None
    rows = rows.sort_values(["doc_id", "features"], ignore_index=True)
    width = passage_features(pa.array([""]))[0].shape[1]
    features = np.frombuffer(b"".join(rows["features"]), "<f8").reshape(-1, width)
    ends = np.cumsum(rows["features"].map(len).to_numpy() // (8 * width))
    return fit_attention(features, ends, rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """Adds ``score``, from 0 to 1, by the whole text; a null text scores as an
    empty one.  Without a model all scores are null.  A column named ``score`` is
    replaced."""
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(None).cast("double"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            yield batch.append_column("score", pa.array(model.scores(*passage_features(batch["text"]))))

    return docs.mapInArrow(score, f"{docs.schema.simpleString()[7:-1]},score:double")


def run_quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document; null if none has a label to learn from."""
    docs = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    model = train_quality_model(docs, corpus_table(spark, base_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )

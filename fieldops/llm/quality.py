"""Text quality by a factorisation machine over hashed words, structure and size of a text.

The score is linear in the features plus a low-rank weight for each pair of them. By the identity
``sum_{i<j} <v_i, v_j> x_i x_j = (|sum_i v_i x_i|^2 - sum_i |v_i x_i|^2) / 2`` it takes time linear in
the number of features. The model is trained on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.llm.mixing import uniform
from fieldops.llm.words import word_hashes

WORD_PLACES = 1 << 10
FACTORS = 6
SAMPLE_TEXTS = 3000
ACCEPT_FROM = 0.3

_BYTES = np.arange(256)
_CLASSES = np.stack([
    (_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 48) & (_BYTES <= 57), _BYTES >= 128,
    np.isin(_BYTES, list(b".,;:?'\"()-")), np.isin(_BYTES, list(b"!")), np.isin(_BYTES, list(b"#$%&*+<=>@[\\]^_`{|}~/")),
    np.isin(_BYTES, list(b" \t")), _BYTES == 10,
]).astype("f8")


def features(text: str | None) -> np.ndarray:
    """Shares of kinds of characters, sizes and repetition, then the text's hashed words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    kinds = _CLASSES @ np.bincount(np.frombuffer(data, "u1"), minlength=256) / max(len(data), 1)
    words = word_hashes(data)
    n = max(words.size, 1)
    distinct, counts = np.unique(words, return_counts=True) if words.size else (words, np.zeros(1))
    lines = data.split(b"\n")
    repeated = 1 - len(set(lines)) / len(lines)
    shape = [np.log1p(len(data)), len(data) / n / 10, distinct.size / n, counts.max() / n, np.log1p(n) - np.log1p(distinct.size), np.log1p(len(lines)),
             np.log1p(len(data) / len(lines)), repeated]
    places = np.sqrt(np.bincount((words & np.uint64(WORD_PLACES - 1)).astype("i8"), minlength=WORD_PLACES))
    return np.concatenate((np.sqrt(kinds), shape, places / max(np.sqrt((places * places).sum()), 1)))


@dataclass
class FactorisationMachine:
    """Logistic regression with a low-rank weight for each pair of features."""

    centre: np.ndarray
    scale: np.ndarray
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row of features."""
        x = np.clip((x - self.centre) / self.scale, -4, 4)
        sums = x @ self.factors
        pairs = (sums * sums).sum(1) - (x * x) @ (self.factors * self.factors).sum(1)
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.linear + pairs / 2, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.02, decay: float = 3e-3) -> FactorisationMachine:
    """Minimise the logistic loss with both labels of equal total weight, by Adam on all rows at once."""
    n, d = x.shape
    shape = d - WORD_PLACES
    centre, scale = np.zeros(d), np.full(d, 0.2)
    if n:
        centre[:shape], scale[:shape] = x[:, :shape].mean(0), x[:, :shape].std(0) + 1e-3
    model = FactorisationMachine(centre, scale, 0.0, np.zeros(d), np.random.default_rng(3).normal(0, 0.01, (d, FACTORS)))
    if n == 0 or y.min() == y.max():
        model.bias = 0.0 if n == 0 else float(8 * y[0] - 4)
        model.factors[:] = 0
        return model
    x = np.clip((x - centre) / scale, -4, 4).astype("f4")
    squares = x * x
    model.linear, model.factors = model.linear.astype("f4"), model.factors.astype("f4")
    weight = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum())
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (np.zeros(1), model.linear, model.factors)]
    for step in range(1, rounds + 1):
        sums = x @ model.factors
        out = model.bias + x @ model.linear + ((sums * sums).sum(1) - squares @ (model.factors ** 2).sum(1)) / 2
        slope = (weight * (1 / (1 + np.exp(-np.clip(out, -30, 30))) - y)).astype("f4")
        by_factor = x.T @ (slope[:, None] * sums) - (squares.T @ slope)[:, None] * model.factors
        slopes = (np.array([slope.sum()]), x.T @ slope + decay * model.linear, by_factor + decay * model.factors)
        moves = []
        for (m, v), g in zip(moments, slopes):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            moves.append((rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)).astype(g.dtype))
        model.bias -= float(moves[0][0])
        model.linear -= moves[1]
        model.factors -= moves[2]
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_TEXTS) -> FactorisationMachine:
    """A model from the texts of ``docs`` that ``labels`` (doc_id, quality) marks, about ``most`` of them."""
    marked = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    share = min(1.0, most / max(marked.count(), 1))
    sample = marked.where(uniform(F.lit("quality"), F.col("doc_id")) < share).dropDuplicates(["doc_id"])

    def features_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t.as_py()).astype("f4").tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["quality"].cast(pa.int32()), pa.array(rows, pa.binary())], names=["quality", "x"])

    # The sample is at most a little over ``most`` rows of two numbers.
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text").mapInArrow(
        features_of, "quality int, x binary").collect()
    size = features("").size
    x = np.frombuffer(b"".join(bytes(r[1]) for r in rows), "f4").reshape(-1, size)
    return fit(x, np.array([r[0] for r in rows], "f8")) if rows else fit(np.zeros((0, size)), np.zeros(0))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``docs`` with ``score``, the chance that its whole text is good, from 0 to 1.

    A null text counts as an empty one. Only ``text`` is read for it; all columns are passed on, and
    an empty table gives no rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                scores = sent.value.score(np.stack([features(t.as_py()) for t in part["text"]]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], names=[*part.schema.names, "score"])

    schema = docs.drop("score").schema.add("score", "double")
    return docs.drop("score").mapInArrow(score, schema)

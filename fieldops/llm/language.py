"""Language of whole texts by the nearest of several centroids for each language.

A text is the normalised TF-IDF vector of its letters and letter triples, hashed to a fixed number
of places. The texts of each language are clustered, so that kinds of text that differ get
centroids of their own, and a text takes the language of the centroid with the highest cosine. A
text farther from it than nearly all that it was learned from is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.llm.mixing import uniform
from fieldops.llm.words import mix

PLACES = 1 << 13
CENTROIDS = 4
# The model learns from about so many texts of each language, and from all texts of a rarer one.
TEXTS_PER_LANGUAGE = 600
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> np.ndarray | None:
    """How often the letters and letter triples of a text fall on each place; None without letters."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[codes]
    if not letter.any():
        return None
    codes = np.where(letter, codes, 32).astype("u8")
    padded = np.concatenate(([np.uint64(32)], codes, [np.uint64(32)]))
    triples = ((padded[:-2] << np.uint64(42)) | (padded[1:-1] << np.uint64(21)) | padded[2:])[letter]
    grams = mix(np.concatenate((triples, codes[letter]))) & np.uint64(PLACES - 1)
    return np.bincount(grams.astype("i8"), minlength=PLACES)


def _unit(x: np.ndarray) -> np.ndarray:
    length = np.sqrt((x * x).sum(-1, keepdims=True))
    return x / np.where(length > 0, length, 1)


@dataclass
class LanguageModel:
    """Weights of the places, and for each centroid its vector, language and least usual cosine."""

    weights: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, cosine, rejected); a text without letters is of no language."""
        counts = gram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0, True
        cosines = self.centroids @ _unit(counts * self.weights)
        best = int(cosines.argmax())
        return self.languages[best], float(min(max(cosines[best], 0.0), 1.0)), bool(cosines[best] < self.least[best])


def fit(samples: list[tuple[str, str]], centroids: int = CENTROIDS, rounds: int = 15) -> LanguageModel:
    """A model from (language, text) pairs, by k-means on the unit sphere within each language."""
    rows = [(lang, c) for lang, text in sorted(samples) if (c := gram_counts(text)) is not None]
    if not rows:
        return LanguageModel(np.ones(PLACES), np.empty((0, PLACES)), [], np.empty(0))
    counts = np.stack([c for _, c in rows]).astype("f4")
    weights = np.log((1 + len(rows)) / (1 + (counts > 0).sum(0))) + 1
    units, langs = _unit(counts * weights), np.array([lang for lang, _ in rows])
    found, names, least = [], [], []
    for lang in sorted(set(langs)):
        own = units[langs == lang]
        centres = [own.mean(0)]
        while len(centres) < min(centroids, len(own)):  # each new one starts where the others are farthest
            centres.append(own[(own @ _unit(np.array(centres)).T).max(1).argmin()])
        centres = _unit(np.array(centres))
        for _ in range(rounds):
            nearest = (own @ centres.T).argmax(1)
            centres = _unit(np.stack([own[nearest == k].mean(0) if (nearest == k).any() else centres[k] for k in range(len(centres))]))
        cosines = own @ centres.T
        for k, centre in enumerate(centres):
            near = cosines[cosines.argmax(1) == k, k]
            found.append(centre)
            names.append(lang)
            least.append(np.quantile(near, 0.01) if near.size else 1.0)
    return LanguageModel(weights, np.array(found), names, np.array(least))


def learn_languages(texts: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """A model from the rows (doc_id, text, lang) with both text and lang, by a bounded sample of each."""
    known = texts.where("lang is not null and text is not null")
    shares = [(r[0], min(1.0, per_language / r[1])) for r in known.groupBy("lang").count().collect()]
    if not shares:
        return fit([])
    share = F.create_map(*[F.lit(x) for pair in shares for x in pair])[F.col("lang")]
    return fit([(r[0], r[1]) for r in known.where(uniform(F.lit("language"), F.col("doc_id")) < share).select("lang", "text").collect()])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) of every row of ``docs`` from its whole text alone.

    ``score`` is the cosine with the nearest centroid. A null text or one without letters is ``und``
    with score 0. Repeated rows are kept; an empty table gives no rows.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores, rejected = zip(*[sent.value.predict(t.as_py()) for t in batch["text"]]) if batch.num_rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                                              pa.array(rejected, pa.bool_())], names=["doc_id", "lang_pred", "score", "rejected"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double, rejected boolean")

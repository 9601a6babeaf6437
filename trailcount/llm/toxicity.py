"""Toxicity scores by a chain of linear classifiers.

The categories are predicted one after another. Each category's logistic regression sees which of its
telling words a text holds and the probabilities of the categories before it. While training,
these probabilities come from models that did not see the row (out-of-fold predictions),
so later models do not learn to trust earlier ones more than they deserve.

A category's telling words are those whose presence depends most on it (chi-squared test over the
labelled rows). Each category has its own, so one with many does not push out those of another. A labelled
row then shrinks to one bit for each of them, so the models are fitted on the driver from at most ``max_rows``
rows of ``max_words`` bits a category: 1.3 MB each by default. Scoring covers every row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailcount.llm.tables import saved, utf8_texts
from trailcount.llm.text_names import U, word_names

FOLDS = 3
MAX_LABELLED_ROWS = 20_000
MAX_WORDS = 512
#: Chi-squared value (one degree of freedom) that a word without any effect exceeds once in a thousand.
MIN_CHI_SQUARED = 10.83


def letter_words(text: bytes) -> np.ndarray:
    """Names of a text's words without the ASCII punctuation around and in them, A-Z taken as a-z."""
    return word_names(text.translate(_NO_MARKS))


_NO_MARKS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 12) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method with a ridge penalty."""
    w = np.zeros(x.shape[1] + 1)
    for _ in range(steps):
        slope, curve = ridge * w, np.diag(np.append(np.full(x.shape[1], ridge), 1e-6))
        slope[-1] = 0
        for part in range(0, len(x), 2048):
            z = np.column_stack([x[part:part + 2048], np.ones(len(x[part:part + 2048]))])
            p = probability(z @ w)
            slope += z.T @ (p - y[part:part + 2048])
            curve += (z * (p * (1 - p))[:, None]).T @ z
        change = np.linalg.solve(curve, slope)
        w -= change
        if np.abs(change).max() < 1e-6:
            break
    return w


def probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -40, 40)))


def fit_chain(words: np.ndarray, telling: list[np.ndarray], labels: np.ndarray, fold: np.ndarray) -> list[np.ndarray]:
    """The weights of each category's model; ``labels`` has a column for each category.

    ``telling`` has the columns of ``words`` that each category uses.
    """
    before, models = np.empty((len(words), 0), np.float32), []
    for y, own in zip(labels.T, telling, strict=True):
        x = np.column_stack([words[:, own].astype(np.float32), before])
        models.append(fit_logistic(x, y))
        unseen = np.zeros(len(x), np.float32)
        for f in np.unique(fold):
            w = fit_logistic(x[fold != f], y[fold != f])
            unseen[fold == f] = probability(x[fold == f] @ w[:-1] + w[-1])
        before = np.column_stack([before, unseen])
    return models


@dataclass(frozen=True)
class ToxicityChain:
    """All telling words by name, and each category's places among them and weights, in the order of the chain."""

    categories: list[str]
    words: np.ndarray
    telling: list[np.ndarray]
    models: list[np.ndarray]

    def of(self, text: bytes) -> list[float]:
        """Each category's probability for one text."""
        held, scores = _held(text, self.words).astype(np.float64), []
        for own, w in zip(self.telling, self.models, strict=True):
            scores.append(float(probability(np.append(held[own], scores) @ w[:-1] + w[-1])))
        return scores

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """``docs`` as (row, scores): the whole row, and an array with each category's probability.

        A null text counts as empty.
        """
        rows = docs.select(F.struct("*").alias("row"), F.col(text).cast("string").alias("text"))

        def score_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = [self.of(t) for t in utf8_texts(batch.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row"), pa.array(scores, pa.list_(pa.float64()))], names=["row", "scores"])

        return rows.mapInArrow(score_all, f"row {rows.schema['row'].dataType.simpleString()}, scores array<double>")


def _held(text: bytes, words: np.ndarray) -> np.ndarray:
    """Which of the sorted ``words`` a text holds."""
    held = np.zeros(len(words), bool)
    if len(words):
        names = letter_words(text)
        at = np.minimum(np.searchsorted(words, names), len(words) - 1)
        held[at[words[at] == names]] = True
    return held


def train(docs: DataFrame, labels: DataFrame, categories: list[str], row_id: str = "doc_id", text: str = "text",
          max_rows: int = MAX_LABELLED_ROWS, max_words: int = MAX_WORDS, folds: int = FOLDS) -> ToxicityChain:
    """Fit a chain for 0/1 ``categories``, columns of ``labels``, in this order.

    Each category has up to ``max_words`` telling words. Of more than ``max_rows`` labelled rows, those with the
    smallest hash of their id are taken. Rows with a missing id or label are left out. Without labelled rows every probability is one half.
    """
    known = (labels.select(F.col(row_id).alias("id"), F.array(*(F.col(c).cast("int") for c in categories)).alias("y"))
             .where(F.col("id").isNotNull() & ~F.exists("y", lambda v: v.isNull())).dropDuplicates(["id"])
             .orderBy(F.xxhash64("id"), "id").limit(max_rows))
    texts = docs.select(F.col(row_id).alias("id"), F.col(text).cast("string").alias("text"))
    rows = saved(texts.join(F.broadcast(known), "id").select("text", "y", F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(folds))
                                                .cast("int").alias("fold")), "labelled-texts")

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, y in zip(utf8_texts(batch.column("text")), batch.column("y"), strict=True):
                names = np.unique(letter_words(value)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(names), pa.array([y.as_py()] * len(names),
                                                                            pa.list_(pa.int32()))], names=["word", "y"])

    size = [F.count("*"), *(F.sum(F.col("y")[k]) for k in range(len(categories)))]
    n, *positive = rows.agg(*size).first()
    counts = rows.mapInArrow(words_of, "word long, y array<int>").groupBy("word").agg(
        F.count("*").alias("n"), *(F.sum(F.col("y")[k]).alias(f"n_{k}") for k in range(len(categories))))
    effects = [F.when(F.col("n") < n, F.pow(F.col(f"n_{k}") * F.lit(float(n)) - F.col("n") * F.lit(float(p)), 2) * n
                      / (F.col("n") * (n - F.col("n")) * F.lit(float(p)) * F.lit(float(n - p))))
               if p and p < n else F.lit(0.0) for k, p in enumerate(positive)]
    effects = saved(counts.select("word", F.array(*effects).alias("effects")).where(
        F.exists("effects", lambda e: e > MIN_CHI_SQUARED)), "telling-words")
    chosen = [effects.select("word", F.col("effects")[k].alias("effect")).where(F.col("effect") > MIN_CHI_SQUARED)
              .orderBy(F.desc("effect"), "word").limit(max_words).toPandas()["word"].to_numpy(np.int64).view(U)
              for k in range(len(categories))]
    words = np.unique(np.concatenate(chosen))
    telling = [np.searchsorted(words, np.sort(own)) for own in chosen]

    def bits_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.packbits(_held(t, words)).tobytes() for t in utf8_texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(bits, pa.binary()), batch.column("y"), batch.column("fold")],
                                             names=["bits", "y", "fold"])

    sample = rows.mapInArrow(bits_of, "bits binary, y array<int>, fold int").toArrow().to_pylist()
    held = np.array([np.unpackbits(np.frombuffer(r["bits"], np.uint8), count=len(words)) for r in sample],
                    np.uint8).reshape(len(sample), len(words))
    y = np.array([r["y"] for r in sample], np.float64).reshape(len(sample), len(categories))
    return ToxicityChain(categories, words, telling,
                         fit_chain(held, telling, y, np.array([r["fold"] for r in sample])))

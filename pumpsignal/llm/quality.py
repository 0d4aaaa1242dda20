"""Text quality from random-indexing word vectors and a small network.

Each frequent token has a fixed sparse random vector; its word vector adds to that the
random vectors of its neighbours in the fitting texts.  A document is the mean of its
tokens' vectors.  A network with one hidden layer, trained in numpy, turns that into a
probability, and a temperature fitted on texts it was not trained on calibrates it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpsignal.llm.sampling import labelled_sample

FIT_ROWS = 8_000
MODEL_TOKENS = 20_000
_TOKEN = re.compile(r"\w+|[^\w\s]+")
# Classes of tokens that share a vector: not in the model, and in capitals; and a token that repeats the one before it.
_RARE, _CAPITALS, _AGAIN = 0, 1, 2


def _plain(token: str) -> str:
    return token.lower() if token[0].isalnum() else token[:3]


class QualityModel:
    """Word vectors and network; see :func:`fit_quality_model`."""

    def __init__(self, texts: list[str], labels: list[int], size: int = 48, hidden: int = 32, seed: int = 7,
                 model_tokens: int = MODEL_TOKENS):
        rng = np.random.default_rng(seed)
        counts = Counter(_plain(t) for text in texts for t in _TOKEN.findall(text))
        top = sorted(counts, key=lambda t: (-counts[t], t))[:model_tokens]
        self.row = {t: i + 3 for i, t in enumerate(top)}
        index = rng.choice([-1.0, 0.0, 1.0], (len(top) + 3, size), p=[0.1, 0.8, 0.1]).astype(np.float32)
        context = np.zeros_like(index)
        documents = [self._rows(t) for t in texts]
        for rows in documents:
            for gap in (1, 2):
                order = np.argsort(rows[gap:], kind="stable")
                self._add(context, rows[gap:][order], index[rows[:-gap]][order])
                order = np.argsort(rows[:-gap], kind="stable")
                self._add(context, rows[:-gap][order], index[rows[gap:]][order])
        length = np.linalg.norm(context, axis=1, keepdims=True)
        self.vectors = index + context / np.maximum(length, 1e-9)
        x, y = np.array([self._pool(d) for d in documents]).reshape(-1, size), np.array(labels, float)
        self.mean, self.spread = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(x) else (np.zeros(size), np.ones(size))
        x = (x - self.mean) / self.spread
        held = np.arange(len(x)) % 5 == 0
        self._train(x[~held], y[~held], hidden, rng)
        self.temperature = 1.0
        if held.any() and 0 < y[held].mean() < 1:
            logits = self._logits(x[held])
            self.temperature = min(np.geomspace(0.25, 16, 49), key=lambda t: self._loss(logits / t, y[held]))

    @staticmethod
    def _add(to: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
        """Add ``values`` to the rows ``rows`` (ascending, with repeats) of ``to``."""
        if len(rows):
            first = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
            to[rows[first]] += np.add.reduceat(values, first, axis=0)

    def _rows(self, text: str) -> np.ndarray:
        """Vector row of each token of a text."""
        tokens = _TOKEN.findall(text)
        known, rows = self.row, []
        for token in tokens:
            row = known.get(token)
            if row is None:
                row = _CAPITALS if len(token) > 1 and token.isupper() else known.get(_plain(token), _RARE)
            rows.append(row)
        rows = np.array(rows, np.int64)
        again = np.array([a == b for a, b in zip(tokens, tokens[1:])], bool)
        rows[1:][again] = _AGAIN
        return rows

    def _pool(self, rows: np.ndarray) -> np.ndarray:
        return self.vectors[rows].mean(axis=0) if len(rows) else np.zeros(self.vectors.shape[1], np.float32)

    @staticmethod
    def _loss(logits: np.ndarray, y: np.ndarray) -> float:
        return float(np.mean(np.logaddexp(0, logits) - y * logits))

    def _logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.w1 + self.b1) @ self.w2 + self.b2

    def _train(self, x: np.ndarray, y: np.ndarray, hidden: int, rng: np.random.Generator, rounds: int = 400) -> None:
        """Adam over all rows at once."""
        weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
                   rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        self.w1, self.b1, self.w2, self.b2 = weights
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, rounds + 1 if len(x) else 1):
            active = np.tanh(x @ self.w1 + self.b1)
            error = (1 / (1 + np.exp(-(active @ self.w2 + self.b2))) - y) / len(y)
            back = np.outer(error, self.w2) * (1 - active ** 2)
            slopes = [x.T @ back + 1e-4 * self.w1, back.sum(axis=0), active.T @ error + 1e-4 * self.w2, error.sum(keepdims=True)]
            for w, slope, m, v in zip(weights, slopes, first, second):
                m += 0.1 * (slope - m)
                v += 0.001 * (slope ** 2 - v)
                w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for each text; NULL counts as the empty text."""
        x = np.array([self._pool(self._rows(t or "")) for t in texts]).reshape(len(texts), -1)
        logits = self._logits((x - self.mean) / self.spread) / self.temperature
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def fit_quality_model(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Model from about ``fit_rows`` rows of ``labelled`` (text, quality 0 or 1), rows with a NULL left out."""
    usable = labelled.select("text", "quality").where("text is not null and quality is not null")
    rows = labelled_sample(usable, fit_rows).orderBy(F.xxhash64("text"), "text", "quality").collect()
    return QualityModel([r["text"] for r in rows], [r["quality"] for r in rows])


def add_quality(docs: DataFrame, model: QualityModel, score: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(score)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.score(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())],
                                             names=[*batch.schema.names, score])
    return docs.mapInArrow(run, docs.withColumn(score, F.lit(0.0)).schema)

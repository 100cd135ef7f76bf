"""A quality classifier learned from trusted positives and unlabelled text.

No text is ever taken as a negative example. Among unlabelled texts a share of
``prior`` is positive, so the risk of calling all of them negative, less what
the positives add to it, is the risk on the true negatives. That difference
must not fall below zero; where it does, the model fits noise, and the step is
taken back (non-negative risk).

The model is a logistic regression on the make-up of a text: how often each
byte occurs, how its words repeat, and how long they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 256 + 5


def features(text: str) -> np.ndarray:
    """What the model sees of a whole text; all zero for an empty one."""
    data, words = np.frombuffer(text.encode("utf-8", "surrogatepass"), "u1"), text.split()
    out = np.zeros(FEATURES, "f4")
    if words:
        out[:256] = np.sqrt(np.bincount(data, minlength=256) / len(data))
        out[256:] = (
            len(set(words)) / len(words), sum(a == b for a, b in zip(words, words[1:])) / len(words),
            min(len(data) / len(words), 50) / 10, np.log1p(len(words)) / 10, sum(map(str.isupper, words)) / len(words))
    return out


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    bias: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights + self.bias, -30, 30)))


def fit_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.02) -> QualityModel:
    """Minimise the non-negative risk of a logistic regression by Adam; fewer
    rows hold the weights closer to zero."""
    decay = 2 / len(unlabelled)
    both = np.concatenate([positive, unlabelled])
    mean, spread = both.mean(0), both.std(0) + 1e-3
    p, u = ((np.c_[x, np.ones(len(x))] - np.append(mean, 0)) / np.append(spread, 1) for x in (positive, unlabelled))
    w, slope, square = np.zeros(p.shape[1]), 0.0, 0.0
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        fp, fu = p @ w, u @ w
        negative = np.logaddexp(0, fu).mean() - prior * np.logaddexp(0, fp).mean()
        of_negative = sigmoid(fu) @ u / len(u) - prior * (sigmoid(fp) @ p) / len(p)
        gradient = -prior * (sigmoid(-fp) @ p) / len(p) + of_negative if negative >= 0 else -of_negative
        gradient = gradient + decay * np.append(w[:-1], 0)
        slope, square = 0.9 * slope + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        w = w - rate * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = w[:-1] / spread
    return QualityModel(weights, float(w[-1] - mean @ weights))


def _features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"x": [features(t).tolist() for t in batch["text"]]})


def fit_quality_model(documents: DataFrame, positives: DataFrame, prior: float, max_rows: int = 8000) -> QualityModel:
    """Fit the model to ``positives`` (doc_id) among ``documents`` (doc_id, text).

    ``prior`` is the share of positives in ``documents``. Both sides are samples
    of at most ``max_rows`` documents, those with the least hash of doc_id, so
    that the driver can hold them however large the tables are. NULL ids and
    texts take no part.
    """

    def sample(ids: DataFrame) -> np.ndarray:
        chosen = ids.select("doc_id").where(F.col("doc_id").isNotNull()).distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
        texts = documents.where(F.col("text").isNotNull()).join(F.broadcast(chosen), "doc_id").select("text")
        rows = texts.mapInPandas(_features, "x array<float>").toPandas()["x"]
        return np.stack(rows.tolist()).astype("f8") if len(rows) else np.zeros((1, FEATURES))

    return fit_risk(sample(positives), sample(documents), min(max(prior, 0.01), 0.99))


def score_quality(documents: DataFrame, model: QualityModel, least: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from ``least`` on) to doc_id
    of every row; NULL texts count as empty."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = np.array([features(t) for t in batch["text"]]).reshape(-1, FEATURES)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": model.scores(rows)})

    # As text, because pandas turns bigints with a NULL into inexact floats.
    texts = documents.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    scored = texts.mapInPandas(score, "doc_id string, score double")
    return scored.select(F.col("doc_id").cast("bigint"), "score", (F.col("score") >= least).cast("int").alias("predicted"))

"""Small linear classifiers: a bounded sample to learn from, logistic fits, calibration."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: Classifiers learn from this many labelled documents at most, picked by a hash of their id.
#: Scores are for all documents.
SAMPLE_DOCUMENTS = 8_000


def pick(rows: DataFrame, most: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Up to ``most`` rows, by the hash of ``doc_id``: the same ones in every run."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 300) -> np.ndarray:
    """Weights of a ridge logistic regression, the intercept last (not penalised)."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    vector, y = np.ones(x.shape[1], x.dtype), y.astype(x.dtype)
    for _ in range(20):  # largest curvature, which bounds the step
        vector = x.T @ (x @ vector)
        top = np.linalg.norm(vector)
        vector /= top or 1
    penalty = np.r_[np.full(x.shape[1] - 1, ridge), 0].astype(x.dtype)
    rate = x.dtype.type(1 / (top / 4 + ridge))
    weights = ahead = np.zeros(x.shape[1], x.dtype)
    for step in range(steps):
        new = ahead - rate * (x.T @ (sigmoid(x @ ahead) - y) + penalty * ahead)
        weights, ahead = new, new + x.dtype.type(step / (step + 3)) * (new - weights)
    return weights


def logit(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


def log_loss(score: np.ndarray, y: np.ndarray) -> float:
    """Summed over the rows; ``score`` is a logit."""
    return float((np.logaddexp(0, score) - y * score).sum())


def curvature(x: np.ndarray, weights: np.ndarray, ridge: float, weight: float) -> np.ndarray:
    """Second derivatives of the ridge logistic loss, each row counted ``weight`` times."""
    p = sigmoid(logit(x, weights))
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    return (x.T @ (x * (weight * p * (1 - p))[:, None].astype(x.dtype))).astype(float) + ridge * np.eye(x.shape[1])


def minimise(loss, weights: np.ndarray, scale, steps: int = 12) -> np.ndarray:
    """Weights of a small ``loss``, which gives value and gradient: L-BFGS, for losses that
    are costly to take.  ``scale`` divides a gradient by a guess of the curvature."""
    value, slope = loss(weights)
    past: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        way, shares = slope.copy(), []
        for s, y in reversed(past):
            shares.append(s @ way / (s @ y))
            way -= shares[-1] * y
        way = scale(way)
        for (s, y), share in zip(past, reversed(shares)):
            way += s * (share - y @ way / (s @ y))
        length = 1.0
        while True:
            new = weights - length * way
            new_value, new_slope = loss(new)
            if new_value <= value - 1e-4 * length * (way @ slope):
                break
            length /= 4
            if length < 1e-3:
                return weights
        if (new - weights) @ (new_slope - slope) > 0:
            past.append((new - weights, new_slope - slope))
        gain, weights, value, slope = value - new_value, new, new_value, new_slope
        if gain < 1e-4 * value:
            break
    return weights


def with_texts(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """The documents of a bounded sample; it is small enough to be sent to every task."""
    return docs.join(F.broadcast(sample), "doc_id")


def folds(ids: pd.Series, number: int) -> np.ndarray:
    """The fold of each document, by its id."""
    return pd.util.hash_array(ids.to_numpy(np.int64)) % number

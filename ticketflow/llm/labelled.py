"""Bounded samples of labelled documents to fit classifiers on, and score calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def crc_remainder(column: str, parts: int) -> F.Column:
    """A fixed pseudo-random part of 0 to ``parts`` - 1 for each id; null ids are in part 0."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % parts, F.lit(0)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, most: tuple[int, int]) -> DataFrame:
    """``(text, label)`` of at most ``most[label]`` documents of each class, chosen by hash of the id.

    ``labels (doc_id, label)``; rows without an id or with another label than
    0 or 1 are left out.  The sampled ids are few, so they are broadcast.
    """
    labels = labels.where("doc_id is not null and label in (0, 1)").distinct()
    draw = F.xxhash64(F.lit(7), "doc_id")
    ids = None
    for label, n in enumerate(most):
        part = labels.where(F.col("label") == label).orderBy(draw, "doc_id").limit(n)
        ids = part if ids is None else ids.union(part)
    ids = ids.select(F.col("doc_id").alias("id"), "label")
    return docs.join(F.broadcast(ids), docs["doc_id"] == F.col("id")).select("text", "label")


def fit_sigmoid(score: np.ndarray, label: np.ndarray, weight: np.ndarray | None = None) -> tuple[float, float]:
    """Slope and shift that turn scores into probabilities (Platt scaling with softened targets)."""
    weight = np.ones(len(score)) if weight is None else weight
    up, down = (weight * label).sum(), (weight * (1 - label)).sum()
    goal = np.where(label == 1, (up + 1) / (up + 2), 1 / (down + 2))
    center, scale = score.mean(), score.std() + 1e-9
    x = np.column_stack(((score - center) / scale, np.ones(len(score))))
    w = np.array([0.0, np.log((up + 1) / (down + 1))])

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float((weight * (np.logaddexp(0, z) - goal * z)).sum() + 1e-3 * w[0] ** 2)

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        slope = x.T @ (weight * (p - goal)) + np.array([2e-3 * w[0], 0])
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + np.diag([2e-3, 1e-6])
        step, size = np.linalg.solve(curve, slope), 1.0
        while loss(w - size * step) > loss(w) and size > 1e-4:
            size /= 2
        w = w - size * step
        if np.abs(step).max() * size < 1e-6:
            break
    return float(w[0] / scale), float(w[1] - w[0] * center / scale)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))

"""Text quality by a regularised quadratic discriminant over document statistics.

Each class is a Gaussian over transformed statistics of the text.  Class
covariances are shrunk towards the pooled one and towards its diagonal; the
score is the difference of the two log densities, from Mahalanobis distances
under Cholesky factors that are computed once and sent with the task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm import text_arrays as ta
from ticketflow.llm.labelled import crc_remainder, fit_sigmoid, labelled_sample, sigmoid
from ticketflow.llm.storage import map_batches, table

_KINDS = np.zeros((6, 256), bool)
_KINDS[0, 65:91] = True                                       # capital letters
_KINDS[1, 48:58] = True                                       # digits
_KINDS[2, [ord(c) for c in ".,;:'\"()?-"]] = True             # punctuation of prose
_KINDS[3, [c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,;:'\"()?-"]] = True  # other signs
_KINDS[4, 10] = True                                          # line ends
_KINDS[5, 128:] = True                                        # bytes beyond ASCII


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of transformed statistics for each text."""
    n = len(offsets) - 1
    size = np.diff(offsets).astype(float)
    share = []
    for kind in _KINDS:
        total = np.concatenate(([0], np.cumsum(kind[data])))
        share.append((total[offsets[1:]] - total[offsets[:-1]]) / (size + 1))
    starts, ends, first = ta.word_spans(data, offsets)
    row, words = np.repeat(np.arange(n), np.diff(first)), np.diff(first).astype(float)
    length = (ends - starts).astype(float)
    mean = np.bincount(row, length, n) / (words + 1e-9)
    spread = np.sqrt(np.maximum(np.bincount(row, length ** 2, n) / (words + 1e-9) - mean ** 2, 0))
    keys = ta.span_hashes(ta.LOWER[data], starts, ends)
    same = np.zeros(len(keys))
    same[1:] = (keys[1:] == keys[:-1]) & (row[1:] == row[:-1])
    adjacent = np.bincount(row, same, n) / (words + 1)
    triples, begin = ta.shingle_hashes(keys, first, 3)
    runs = np.diff(begin).astype(float)
    new_triples = np.diff(ta.distinct_per_row(triples, begin)[1]) / (runs + 1e-9)
    new_words = np.diff(ta.distinct_per_row(keys.copy(), first)[1])
    x = np.column_stack([
        *[np.sqrt(s) for s in share], np.log1p(words), np.log1p(mean), np.log1p(spread), np.sqrt(adjacent),
        np.sqrt(np.clip(1 - new_triples, 0, 1)),
        np.log1p(new_words) / np.log(words + 2),  # vocabulary grows as a power of the length
    ])
    x[words == 0] = 0
    return x


@dataclass
class Discriminant:
    center: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    factors: np.ndarray  # inverse Cholesky factors of the class covariances
    shift: np.ndarray    # log prior less half the log determinant, by class
    slope: float = 1.0
    bias: float = 0.0

    def difference(self, x: np.ndarray) -> np.ndarray:
        x = (x - self.center) / self.scale
        log = [s - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1)
               for m, f, s in zip(self.means, self.factors, self.shift, strict=True)]
        return np.sign(log[1] - log[0]) * np.log1p(np.abs(log[1] - log[0]))

    def score(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * self.difference(x) + self.bias)


def fit_discriminant(x: np.ndarray, label: np.ndarray, pooled: float = 0.05, diagonal: float = 0.05) -> Discriminant:
    """Class Gaussians with covariances shrunk by the two shares; a class without rows takes the overall one."""
    center, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    z = (x - center) / scale
    groups = [z[label == c] if (label == c).sum() > 1 else z for c in (0, 1)]
    spread = [np.cov(g.T, bias=True) for g in groups]
    both = sum(len(g) * s for g, s in zip(groups, spread, strict=True)) / sum(map(len, groups))
    factors, shift = [], []
    for c, s in enumerate(spread):
        s = (1 - pooled) * s + pooled * both
        s = (1 - diagonal) * s + diagonal * np.diag(np.diag(s)) + 1e-3 * np.eye(len(s))
        root = np.linalg.cholesky(s)
        factors.append(np.linalg.inv(root))
        shift.append(np.log(((label == c).sum() + 1) / (len(label) + 2)) - np.log(np.diag(root)).sum())
    model = Discriminant(center, scale, np.array([g.mean(axis=0) for g in groups]), np.array(factors), np.array(shift))
    model.slope, model.bias = fit_sigmoid(model.difference(x), label)
    return model


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, b, data, offsets in ta.slices(batch.column("text")):
            x = statistics(data, offsets)
            values = pa.ListArray.from_arrays(pa.array(np.arange(b - a + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("label")[a:b], values], ["label", "x"])


def train(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> Discriminant:
    """Fits on at most ``most`` documents of each class of ``labels (doc_id, label)``.

    Without labelled documents every text scores one half.
    """
    sample = labelled_sample(docs, labels, (most, most))
    rows = map_batches(sample.select("text", F.col("label").cast("int").alias("label")), _measure,
                       "label int, x array<double>").collect()
    if not rows:
        n = len(_KINDS) + 6
        return Discriminant(np.zeros(n), np.ones(n), np.zeros((2, n)), np.zeros((2, n, n)), np.zeros(2))
    return fit_discriminant(np.array([r["x"] for r in rows]), np.array([r["label"] for r in rows]))


def _scorer(model: Discriminant) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, offsets in ta.slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], pa.array(model.score(statistics(data, offsets)))], ["doc_id", "score"])

    return score


def score_quality(docs: DataFrame, model: Discriminant) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs (doc_id, text)``; null and empty texts are scored alike."""
    texts = docs.select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    return map_batches(texts, _scorer(model), "doc_id long, score double")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the probability of good quality; a quarter of the ids is held out from learning."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = train(docs, labels.where(crc_remainder("doc_id", 4) != 2))
    return (score_quality(docs, model)
            .select("doc_id", (crc_remainder("doc_id", 4) == 2).alias("held_out"), "score",
                    (F.col("score") >= 0.7).cast("int").alias("predicted")))

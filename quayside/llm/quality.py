"""A quality classifier over document statistics.

Random Fourier features approximate a Gaussian kernel on standardised statistics of a
text. Each partition sums its part of the normal equations, ridge regression solves the
total, and isotonic calibration turns the regression's output into a probability. The
model sees nothing but the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LETTERS = np.zeros((4, 256))  # upper case, lower case, digits, symbols that prose rarely has
_LETTERS[0, 65:91] = _LETTERS[1, 97:123] = _LETTERS[2, 48:58] = 1
_LETTERS[3, list(b"!#$%&*+/<=>@[\\]^_`{|}~")] = 1
STATISTICS = 15


def text_statistics(text: bytes) -> list[float]:
    """Lengths, shares of character classes and repetition of a UTF-8 text."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size, words, lines = max(1, len(text)), text.split(), text.count(b"\n") + 1
    n_words = max(1, len(words))
    upper, lower, digits, symbols = _LETTERS @ counts
    shares = counts[counts > 0] / size
    return [
        np.log1p(len(text)), np.log1p(len(words)), np.log1p(lines), np.log1p(size / lines),
        size / n_words, upper / max(1, upper + lower), digits / size, symbols / n_words,
        counts[[44, 46, 58, 59]].sum() / n_words, counts[128:].sum() / size,
        counts[[9, 10, 13, 32]].sum() / size, len(set(words)) / n_words,
        sum(map(eq, words, words[1:])) / n_words, -float(shares @ np.log(shares)),
        float(shares.max(initial=0)),
    ]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def _statistics(texts: pa.Array) -> pa.Array:
    return pa.array([text_statistics(t.as_py() or b"") for t in texts], pa.list_(pa.float64()))


def statistics(text: Column) -> Column:
    """The statistics of each text; null counts as empty."""
    return _statistics(text.cast("binary"))


@dataclass(frozen=True)
class QualityModel:
    """Weights that turn text statistics into the probability of good quality."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def features(self, values: np.ndarray) -> np.ndarray:
        standard = np.clip((values - self.mean) / self.scale, -8, 8)
        waves = np.cos(standard @ self.directions + self.phases)
        return np.column_stack([np.ones(len(values)), waves * np.sqrt(2 / len(self.phases))])

    def raw(self, values: np.ndarray) -> np.ndarray:
        return self.features(values) @ self.weights

    def score(self, statistics_col: Column) -> Column:
        """The calibrated probability for a column of text statistics."""
        @F.arrow_udf("double")
        def score(rows: pa.Array) -> pa.Array:
            raw = self.raw(_matrix(rows))
            return pa.array(np.interp(raw, self.raw_scores, self.probabilities))

        return score(statistics_col)


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def _summed(rows: DataFrame, part) -> list[np.ndarray]:
    """The sums over all partitions of the arrays that ``part`` makes of (statistics, labels)."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                arrays = part(_matrix(batch.column(0)), batch.column(1).to_numpy())
                total = arrays if total is None else [a + b for a, b in zip(total, arrays)]
        if total is not None:
            yield pa.RecordBatch.from_pydict(
                {"sums": pa.array([[a.ravel().tolist() for a in total]],
                                  pa.list_(pa.list_(pa.float64())))})

    parts = [row.sums for row in rows.mapInArrow(sums, "sums array<array<double>>").collect()]
    return [np.sum(arrays, axis=0) for arrays in zip(*parts)]


def _isotonic(scores: np.ndarray, counts: np.ndarray, positives: np.ndarray):
    """Pool adjacent violators over score bins: block means of the score and of the label."""
    blocks: list[list[float]] = []
    for score, count, positive in zip(scores, counts, positives):
        blocks.append([score * count, count, positive])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    total, count, positive = np.array(blocks).T
    return total / count, positive / count


def train(labelled: DataFrame, statistics_col: str = "statistics", label_col: str = "label",
          fold_col: str = "fold", max_rows: int = 200_000, n_features: int = 256,
          width: float = 4.0, ridge: float = 1e-3, bins: int = 1000,
          seed: int = 7) -> QualityModel | None:
    """Fit the classifier on rows of text statistics and a 0/1 label.

    Of more than ``max_rows`` labelled rows, a random sample of about that many is used.
    ``fold_col`` (an integer) holds back every row with fold 0 from the
    regression; these calibrate it. Rows without a label are ignored; without labelled
    rows there is no model (None).
    """
    rows = labelled.filter(F.col(label_col).isNotNull()).select(
        F.col(statistics_col).alias("statistics"), F.col(label_col).cast("double").alias("label"),
        (F.col(fold_col) == 0).alias("calibrates"))
    count = rows.count()
    if count == 0:
        return None
    if count > max_rows:
        rows = rows.sample(max_rows / count, seed=seed)
    # A fixed number of partitions bounds what their sums bring to the driver.
    rows = rows.repartition(16).cache()
    try:
        n, total, squares = _summed(
            rows, lambda x, y: [np.array([len(x)]), x.sum(axis=0), (x * x).sum(axis=0)])
        mean = total / n
        scale = np.sqrt(np.maximum(squares / n - mean * mean, 0)) + 1e-6
        random = np.random.default_rng(seed)
        model = QualityModel(
            mean, scale, random.normal(0, 1 / width, (STATISTICS, n_features)),
            random.uniform(0, 2 * np.pi, n_features), np.zeros(n_features + 1),
            np.array([0.0, 1.0]), np.array([0.0, 1.0]))

        def equations(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
            z = model.features(x)
            return [z.T @ z, z.T @ y]

        fitted = rows.filter(~F.col("calibrates"))
        calibrating = rows.filter("calibrates")
        if fitted.isEmpty() or calibrating.isEmpty():
            fitted = calibrating = rows
        gram, moment = _summed(fitted, equations)
        size = n_features + 1
        penalty = ridge * gram[0] * np.eye(size)
        model = QualityModel(**{**vars(model), "weights": np.linalg.solve(
            gram.reshape(size, size) + penalty, moment)})

        def histogram(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
            cell = np.clip((model.raw(x) + 0.5) / 2 * bins, 0, bins - 1).astype(int)
            return [np.bincount(cell, minlength=bins), np.bincount(cell, y, minlength=bins)]

        counts, positives = _summed(calibrating, histogram)
        centres = (np.arange(bins) + 0.5) / bins * 2 - 0.5
        used = counts > 0
        raw_scores, probabilities = _isotonic(centres[used], counts[used], positives[used])
        return QualityModel(**{**vars(model), "raw_scores": raw_scores,
                               "probabilities": probabilities})
    finally:
        rows.unpersist()

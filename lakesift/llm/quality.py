"""Text quality by a regularised quadratic discriminant over document statistics.

Each class of labelled documents is a Gaussian over transformed statistics of the text. Its
covariance is shrunk towards the pooled diagonal, so rare classes and constant statistics stay
well-conditioned, and is kept as a Cholesky factor. A document's score comes from the difference
of the two log-densities, each a Mahalanobis distance and a determinant read off the factor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from lakesift.llm.texts import held_out, text_runs
from lakesift.session import stored

# Labelled documents used for fitting at most, chosen by a hash of their ids.
TRAINING_ROWS = 50_000
SHRINKAGE = 0.1
LETTERS = np.array([chr(b).isalpha() or b > 127 for b in range(256)])
CAPITALS = np.array([65 <= b <= 90 for b in range(256)])
DIGITS = np.array([48 <= b <= 57 for b in range(256)])
STOPS = np.isin(np.arange(256), list(b".,;:?'\"-()"))
SPACES = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
SYMBOLS = ~(LETTERS | DIGITS | STOPS | SPACES)
GROUPS = np.stack([LETTERS, CAPITALS, DIGITS, STOPS, SYMBOLS, SPACES]).astype(np.int64)


def statistics_of(text: str) -> list[float]:
    """Transformed statistics of one text; shares enter as square roots, counts as logarithms."""
    data = text.encode()
    letters, capitals, digits, stops, symbols, spaces = (
        GROUPS @ np.bincount(np.frombuffer(data, np.uint8), minlength=256)).tolist()
    words = text.split()
    n, solid = max(len(words), 1), max(len(data) - spaces, 1)
    repeats = sum(map(eq, words, words[1:]))
    return [
        np.log1p(len(words)), np.log1p((len(data) - spaces) / n), (letters / solid) ** 0.5,
        (capitals / max(letters, 1)) ** 0.5, (digits / solid) ** 0.5, (stops / n) ** 0.5,
        (symbols / n) ** 0.5, (repeats / n) ** 0.5,
        # Distinct words against what a text of that length usually has (about n to the 0.8).
        np.log1p(len(set(words))) - 0.8 * np.log1p(len(words)),
    ]


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Two Gaussian classes with the calibration that turns their log ratio into a score."""

    means: np.ndarray
    factors: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def log_ratio(self, x: np.ndarray) -> np.ndarray:
        """Log-density under class 1 minus that under class 0, on a scale that levels off."""
        densities = []
        for mean, factor in zip(self.means, self.factors):
            z = np.linalg.solve(factor, (x - mean).T)
            densities.append(-0.5 * (z ** 2).sum(axis=0) - np.log(np.diag(factor)).sum())
        return np.arcsinh(densities[1] - densities[0])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1."""
        return 1 / (1 + np.exp(-np.clip(self.slope * self.log_ratio(x) + self.intercept, -30, 30)))


def fit_discriminant(x: np.ndarray, y: np.ndarray, shrinkage: float = SHRINKAGE) -> QuadraticDiscriminant:
    """Fit both classes and calibrate the log ratio by logistic regression.

    With fewer than two documents of a class there is nothing to tell apart: every text then
    scores the share of class 1 (one half without any label).
    """
    if min((y == 0).sum(), (y == 1).sum()) < 2:
        share, width = (y.sum() + 1) / (len(y) + 2), x.shape[1]
        return QuadraticDiscriminant(np.zeros((2, width)), np.stack([np.eye(width)] * 2), 0.0,
                                     float(np.log(share / (1 - share))))
    pooled = np.diag(x.var(axis=0) + 1e-6)
    means = np.stack([x[y == c].mean(axis=0) for c in (0, 1)])
    factors = np.stack([
        np.linalg.cholesky((1 - shrinkage) * np.cov(x[y == c].T, bias=True) + shrinkage * pooled)
        for c in (0, 1)])
    model = QuadraticDiscriminant(means, factors)
    ratio = model.log_ratio(x)
    design, weights = np.stack([ratio, np.ones(len(x))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        hessian = design.T @ (design * (p * (1 - p))[:, None]) + 1e-2 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (p - y) + 1e-2 * weights)
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return QuadraticDiscriminant(means, factors, float(weights[0]), float(weights[1]))


def text_statistics(text: Column | str) -> Column:
    """The statistics of a text column as an array; NULL as empty."""

    @arrow_udf("array<double>")
    def compute(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([statistics_of(t) for run in text_runs(column) for t in run],
                           pa.list_(pa.float64()))

    return compute(text)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3,
                  training_rows: int = TRAINING_ROWS, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality") -> DataFrame:
    """Score every whole text for quality, learning from the labelled documents.

    Returns the id, ``held_out`` (kept aside from fitting), ``score`` (0 to 1, higher is better)
    and ``predicted`` (1 from ``threshold`` on). Only the text decides a score. Labels that are
    NULL, or belong to no document, teach nothing; NULL and empty texts are scored alike.
    """
    measured = stored(docs.select(F.col(id_col).alias("id"), text_statistics(text_col).alias("x")),
                      "text-statistics")
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("y")).where(
        F.col("y").isin(0, 1) & ~held_out("id"))
    parts = max(1, -(-known.count() // training_rows))
    sample = measured.join(known.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == 0), "id").select("x", "y")
    rows = sample.toArrow()
    width = len(statistics_of(""))
    x = np.array(rows["x"].to_pylist(), float).reshape(-1, width)
    model = fit_discriminant(x, rows["y"].to_numpy())

    @arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array(model.score(column.flatten().to_numpy().reshape(-1, width)), pa.float64())

    scored = measured.select(F.col("id").alias(id_col), held_out("id").alias("held_out"),
                             score("x").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

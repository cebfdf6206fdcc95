"""Text quality by a regularised quadratic discriminant over how a text is written.

Both classes are normal distributions over standardised text statistics. Each class keeps its own
covariance, shrunk towards a multiple of the identity. A score is the difference of the two log
densities (Mahalanobis distance and log determinant, both from a Cholesky factor made once), plus
the log odds of the classes, as a probability.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.labelled import HELD_OUT_FOLDS, MAX_LABELLED_ROWS, labelled_texts, map_texts
from ledgerlake.llm.statistics import describe
from ledgerlake.llm.tables import corpus_table, fold

SHRINKAGE = 0.1
THRESHOLD = 0.3


def shapes(texts: list[bytes]) -> np.ndarray:
    """The matrix of text statistics, one row per text."""
    return np.array([describe(t)[1] for t in texts], float)


@dataclass
class QuadraticDiscriminant:
    """Fitted classes. Without examples of both classes every score is the share of label 1 (0.5 without any)."""

    shrinkage: float = SHRINKAGE
    log_odds: float = 0.0
    centre: np.ndarray | None = None
    spread: np.ndarray | None = None
    classes: list[tuple[np.ndarray, np.ndarray, float]] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray) -> QuadraticDiscriminant:
        ones, zeros = int((y == 1).sum()), int((y == 0).sum())
        self.log_odds = float(np.log((ones + 1) / (zeros + 1)))
        if min(ones, zeros) < 2:
            return self
        self.centre, self.spread = x.mean(0), x.std(0) + 1e-6
        z = (x - self.centre) / self.spread
        for label in (1, 0):
            own = z[y == label]
            covariance = np.cov(own.T)
            level = max(np.trace(covariance) / len(covariance), 1e-3)
            shrunk = (1 - self.shrinkage) * covariance + self.shrinkage * level * np.eye(len(covariance))
            factor = np.linalg.cholesky(shrunk)
            self.classes.append((own.mean(0), np.linalg.inv(factor), float(np.log(np.diag(factor)).sum())))
        return self

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        odds = np.full(len(x), self.log_odds)
        if self.classes:
            z = (x - self.centre) / self.spread
            one, zero = (-0.5 * (((z - mean) @ whiten.T) ** 2).sum(1) - log_det for mean, whiten, log_det in self.classes)
            odds = odds + one - zero
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def fit_discriminant(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = MAX_LABELLED_ROWS) -> QuadraticDiscriminant:
    """Fit on at most ``max_rows`` labelled documents outside fold 0; the driver receives their statistics only."""
    sample = labelled_texts(docs, labels, label, max_rows)
    described = map_texts(sample, ["label"], "shapes array<double>", lambda b: {"shapes": list(shapes(b.column("text").to_pylist()))}).toArrow()
    x = np.array(described.column("shapes").to_pylist(), float)
    return QuadraticDiscriminant().fit(x, described.column("label").to_numpy())


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, label: str = "quality") -> DataFrame:
    """Score every document's whole text for quality.

    Returns one row per row of ``docs``: ``doc_id``, ``held_out`` (its labels are not learned from),
    ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on). An empty or null
    text is scored as a text without words. Other columns are ignored. Repeated rows score alike.
    """
    model = fit_discriminant(docs, labels, label)

    def rows(batch: pa.RecordBatch) -> dict:
        score = model.score(shapes(batch.column("text").to_pylist()))
        return {"score": score, "predicted": (score >= threshold).astype(np.int32)}

    scored = map_texts(docs, ["doc_id"], "score double, predicted int", rows)
    return scored.select("doc_id", (fold("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"), "score", "predicted")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every stored document, learned from the stored labels."""
    return score_quality(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))

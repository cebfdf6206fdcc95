"""Toxic passages as maximum-scoring segments of token log odds.

A word's score is the log odds that it comes from a toxic text, against the share of toxic texts.
The counts of a word's beginning are the Dirichlet prior of its longer beginnings and of the word
itself, so that an unseen form is judged by its stem. A linear scan finds every maximal segment of
a text whose scores sum up higher than any extension. The best sum of a harmless text grows with
the logarithm of its length (an extreme-value law), so passages count by what they exceed that by.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.labelled import HELD_OUT_FOLDS, MAX_LABELLED_ROWS, labelled_texts, map_texts
from ledgerlake.llm.tables import corpus_table, fold

TOKEN = re.compile(rb"[0-9a-z\x80-\xff]+")
BEGINNINGS = (2, 3, 4, 5, 6, 8, 10)
PRIOR_WEIGHT = 3.0
WORD_COST = 1.0
MIN_TEXTS = 3
MAX_UNITS = 200_000
CACHED_WORDS = 1_000_000


def units(token: bytes) -> list[str]:
    """The beginnings of a token, from short to long, then the token itself (ending in a blank)."""
    word = token.decode("utf-8", "replace")
    return [word[:k] for k in BEGINNINGS if len(word) > k] + [word + " "]


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (first, end, sum), left to right (Ruzzo and Tompa's linear-time scan)."""
    total = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        first, end, low, high = i, i + 1, float(total[i]), float(total[i + 1])
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k -= 1
            if k < 0 or found[k][3] >= high:
                break
            first, low = found[k][0], found[k][2]
            del found[k:]
        found.append((first, end, low, high))
    return [(first, end, high - low) for first, end, low, high in found]


@dataclass
class ToxicityModel:
    """Log odds by unit, and the calibration from a text's evidence to a probability."""

    log_odds: dict[str, float]
    weights: tuple[float, float] = (1.0, 0.0)
    words: dict[bytes, float] = field(default_factory=dict)

    def word_score(self, token: bytes) -> float:
        score = self.words.get(token)
        if score is None:
            if len(self.words) >= CACHED_WORDS:
                self.words.clear()
            score = next((self.log_odds[u] for u in reversed(units(token)) if u in self.log_odds), 0.0) - WORD_COST
            self.words[token] = score
        return score

    def passages(self, text: bytes) -> tuple[int, list[tuple[int, int, float]]]:
        """The number of tokens, and the segments that exceed what a harmless text of that length reaches."""
        tokens = TOKEN.findall(text.lower())
        scores = np.fromiter(map(self.word_score, tokens), float, len(tokens))
        if not (scores > 0).any():
            return len(tokens), []
        usual = np.log(len(tokens))
        return len(tokens), [(a, b, s - usual) for a, b, s in segments(scores) if s > usual]

    def evidence(self, text: bytes) -> tuple[float, int]:
        """What the text's toxic passages exceed the usual level by, in all, and their number."""
        found = self.passages(text)[1]
        return float(np.log1p(sum(s for *_, s in found))), len(found)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] * evidence + self.weights[1], -500, 500)))


def unit_log_odds(counts: dict[str, tuple[int, int]], toxic_share: float, limit: int = MAX_UNITS) -> dict[str, float]:
    """Smoothed log odds of the units that say something else than their own beginning does, at most ``limit`` of them."""
    base = np.log(toxic_share / (1 - toxic_share))
    share: dict[str, float] = {}
    kept: dict[str, float] = {}
    told: dict[str, float] = {}
    for unit in sorted(counts, key=lambda u: (len(u) - u.endswith(" "), u.endswith(" "))):
        word = unit.rstrip(" ")
        above = next((word[:k] for k in reversed(BEGINNINGS) if k < len(word) and word[:k] in share), None)
        toxic, clean = counts[unit]
        prior = share[above] if above else toxic_share
        share[unit] = p = (toxic + PRIOR_WEIGHT * prior) / (toxic + clean + PRIOR_WEIGHT)
        odds = float(np.log(p / (1 - p)) - base)
        inherited = told.get(above, 0.0) if above else 0.0
        told[unit] = inherited
        if abs(odds - inherited) > 0.25 and max(odds, inherited) > 0.5:
            kept[unit] = told[unit] = odds
    top = sorted(kept, key=lambda u: (-abs(kept[u]), u))[:limit]
    return {u: kept[u] for u in top}


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a logistic regression on one number, by Newton steps with a slight ridge."""
    a, w = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.01 * np.eye(2), a.T @ (y - p) - 0.01 * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", max_rows: int = MAX_LABELLED_ROWS) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents outside fold 0.

    Folds 1 to 3 give the counts (in how many toxic and other texts a unit occurs), the last fold gives the
    calibration. Without toxic or without other examples nothing is known, and every text scores 0.5 or less.
    """
    sample = labelled_texts(docs, labels, label, max_rows).withColumn("part", fold("doc_id", HELD_OUT_FOLDS))

    def count(batch: pa.RecordBatch) -> dict:
        found = ({u for t in set(TOKEN.findall(text.lower())) for u in units(t)} for text in batch.column("text").to_pylist())
        toxic, clean = Counter(), Counter()
        for own, flag in zip(found, batch.column("label").to_pylist()):
            (toxic if flag else clean).update(own)
        return {"unit": list(toxic) + list(clean), "toxic": [*toxic.values(), *[0] * len(clean)], "clean": [*[0] * len(toxic), *clean.values()]}

    learned = sample.where(F.col("part") < HELD_OUT_FOLDS - 1)

    def counted(batches):
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict(count(batch), schema=pa.schema([("unit", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())]))

    counts = (
        learned.select("text", "label").mapInArrow(counted, "unit string, toxic bigint, clean bigint")
        .groupBy("unit").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where(F.col("toxic") + F.col("clean") >= MIN_TEXTS).toArrow().to_pydict()
    )
    share = learned.agg(F.sum("label"), F.count("*")).first()
    if not share[0] or share[0] == share[1]:
        return ToxicityModel({}, (0.0, -1.0))
    model = ToxicityModel(unit_log_odds(dict(zip(counts["unit"], zip(counts["toxic"], counts["clean"]))), share[0] / share[1]))
    rest = map_texts(
        sample.where(F.col("part") == HELD_OUT_FOLDS - 1), ["label"], "evidence double",
        lambda b: {"evidence": [model.evidence(t)[0] for t in b.column("text").to_pylist()]},
    ).toArrow()
    x, y = rest.column("evidence").to_numpy(), rest.column("label").to_numpy()
    model.words.clear()
    if 0 < y.sum() < len(y):
        model.weights = _logistic(x, y)
    return model


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Score every document's whole text for toxicity.

    Returns one row per row of ``docs``: ``doc_id``, ``held_out`` (its labels are not learned from), ``score``
    (0 to 1), ``predicted`` (1 from ``threshold`` on) and ``n_passages`` (toxic passages found). An empty or
    null text has no passage and gets the lowest score. Other columns are ignored.
    """
    model = fit_toxicity(docs, labels)

    def rows(batch: pa.RecordBatch) -> dict:
        found = [model.evidence(t) for t in batch.column("text").to_pylist()]
        score = model.score(np.array([e for e, _ in found]))
        return {"score": score, "predicted": (score >= threshold).astype(np.int32), "n_passages": [n for _, n in found]}

    scored = map_texts(docs, ["doc_id"], "score double, predicted int, n_passages bigint", rows)
    return scored.select("doc_id", (fold("doc_id", HELD_OUT_FOLDS) == 0).alias("held_out"), "score", "predicted", "n_passages")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every stored document, learned from the stored labels."""
    return score_toxicity(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str, threshold: float = 0.5) -> DataFrame:
    """The documents whose text scores below ``threshold``, with their own columns."""
    model = fit_toxicity(docs, corpus_table(spark, root, "labels"))

    def clean(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            score = model.score(np.array([model.evidence(t or b"")[0] for t in texts], float))
            yield batch.filter(pa.array(score < threshold))

    return docs.mapInArrow(clean, docs.schema)

"""Quality rules whose statistics an isolation forest judges together.

Fixed rules reject texts that are too short or repeat themselves. Of the rest, an isolation forest
rejects those whose statistics stand apart: random splits isolate them after few steps. How short a
path is too short is set on labelled documents, so that few good ones are lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.discriminant import shapes
from ledgerlake.llm.labelled import MAX_LABELLED_ROWS, labelled_texts, map_texts
from ledgerlake.llm.statistics import COUNTS, describe
from ledgerlake.llm.tables import corpus_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
TREES = 100
TREE_ROWS = 1024
BACKGROUND = 0.3
GOOD_LOSS = 0.01


def _usual_path(n: np.ndarray) -> np.ndarray:
    """Mean depth at which a random search tree of ``n`` rows isolates a row."""
    n = np.asarray(n, float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1), np.where(n == 2, 1.0, 0.0))


class IsolationForest:
    """Random trees over numeric rows, each stored as arrays of splits in heap order."""

    def __init__(self, x: np.ndarray, trees: int = TREES, rows: int = TREE_ROWS, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.rows = min(rows, len(x))
        self.depth = max(1, int(np.ceil(np.log2(max(self.rows, 2)))))
        nodes = 2 ** (self.depth + 1)
        self.feature = np.full((trees, nodes), -1, np.int64)
        self.split = np.zeros((trees, nodes))
        self.path = np.zeros((trees, nodes))
        for t in range(trees):
            open_nodes = [(1, 0, x[draw.choice(len(x), self.rows, replace=False)])]
            while open_nodes:
                node, depth, own = open_nodes.pop()
                low, high = (own.min(0), own.max(0)) if len(own) else (0, 0)
                wide = np.flatnonzero(np.atleast_1d(high > low))
                if depth == self.depth or len(own) < 2 or not len(wide):
                    self.path[t, node] = depth + _usual_path(len(own))
                    continue
                f = draw.choice(wide)
                at = draw.uniform(low[f], high[f])
                self.feature[t, node], self.split[t, node] = f, at
                open_nodes += [(2 * node, depth + 1, own[own[:, f] <= at]), (2 * node + 1, depth + 1, own[own[:, f] > at])]

    def anomaly(self, x: np.ndarray) -> np.ndarray:
        """0 to 1 for each row; near 1 for rows that are isolated early."""
        total, every = np.zeros(len(x)), np.arange(len(x))
        for feature, split, path in zip(self.feature, self.split, self.path):
            node = np.ones(len(x), np.int64)
            for _ in range(self.depth):
                f = feature[node]
                inner = f >= 0
                node = np.where(inner, 2 * node + (x[every, f] > split[node]), node)
            total += path[node]
        return 2 ** (-total / len(self.feature) / max(float(_usual_path(self.rows)), 1e-9))


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Texts of under 50 words, or with over half of their words in repeated three-word windows."""
    n, repeats = counts[:, 0], counts[:, COUNTS.index("n_repeat_words")]
    return (n < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n)


def fit_forest(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS, good_loss: float = GOOD_LOSS) -> tuple[IsolationForest | None, float]:
    """A forest of the statistics of good labelled texts, and the anomaly beyond which a text is rejected.

    At most ``max_rows`` labelled documents outside fold 0 are used, those that pass the fixed rules. Of the
    good ones, half grow the trees and half set the limit. The trees also see evenly spread made-up rows, over
    the range of all labelled rows: good texts often agree in a statistic, and nothing could be split there
    otherwise. The limit is the one that tells good from bad best,
    among those that lose at most the share ``good_loss`` of the good. Without good examples: no forest.
    """
    sample = map_texts(
        labelled_texts(docs, labels, "quality", max_rows), ["doc_id", "label"], "passed boolean, shapes array<double>",
        lambda b: {
            "passed": ~base_failed(np.array([describe(t)[0] for t in b.column("text").to_pylist()])),
            "shapes": list(shapes(b.column("text").to_pylist())),
        },
    ).where("passed").orderBy("doc_id").toArrow()
    y = sample.column("label").to_numpy()
    if (y == 1).sum() < 4:
        return None, 1.0
    x = np.array(sample.column("shapes").to_pylist(), float)
    good = x[y == 1]
    spread = np.random.default_rng(7).uniform(x.min(0), x.max(0), (int(BACKGROUND * len(good[::2])) + 1, x.shape[1]))
    forest = IsolationForest(np.vstack([good[::2], spread]))
    kept, lost = np.sort(forest.anomaly(good[1::2])), np.sort(forest.anomaly(x[y == 0]))
    limits = kept[int(np.ceil((1 - good_loss) * (len(kept) - 1))):]
    right = np.searchsorted(kept, limits, "right") / len(kept) + (1 - np.searchsorted(lost, limits, "right") / max(len(lost), 1))
    return forest, float(limits[np.argmax(right)])


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rule statistics of every document's whole text, and whether it is kept.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed``, ``kept`` (false if a fixed rule fails, else the forest's verdict) and
    ``anomaly``. A null or empty text has counts of 0 and fails. Other columns are ignored.
    """
    forest, limit = fit_forest(docs, labels)

    def rows(batch: pa.RecordBatch) -> dict:
        described = [describe(t) for t in batch.column("text").to_pylist()]
        counts, x = np.array([d[0] for d in described], np.int64), np.array([d[1] for d in described], float)
        anomaly = forest.anomaly(x) if forest else np.zeros(len(x))
        failed = base_failed(counts)
        return dict(zip(COUNTS, counts.T)) | {"base_failed": failed, "kept": ~failed & (anomaly <= limit), "anomaly": anomaly}

    schema = ", ".join(f"{c} bigint" for c in COUNTS) + ", base_failed boolean, kept boolean, anomaly double"
    return map_texts(docs, ["doc_id"], schema, rows)


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics and verdict of every stored document."""
    return judge_quality(corpus_table(spark, root, "documents"), corpus_table(spark, root, "labels"))

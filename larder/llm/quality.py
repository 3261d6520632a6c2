"""Document quality by histogram gradient-boosted trees over text statistics.

Statistics are cut into at most 32 bins each, trees grow level by level on
binned counts, and the finished trees lie in flat arrays, so that a whole
batch of documents walks down all trees at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.columns import id_fold, labelled_sample, read_docs, read_labels, text_of

#: Labelled texts used for training at most.
TRAINING_TEXTS = 20_000
BINS, DEPTH, TREES, RATE = 32, 4, 80, 0.15
THRESHOLD = 0.7
#: Groups of ASCII characters whose shares of a text are statistics.
GROUPS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", "#$%&*+=<>^~", "|", "!", "?", ".,;:", "'\"()-", "/\\_@", "\n", " \t"]


def text_statistics(text: str) -> list[float]:
    """Lengths, repetition and character shares of a text; an empty text has only zeros."""
    data = np.frombuffer(text.encode(), np.uint8)
    if not len(data):
        return [0.0] * (len(GROUPS) + 9)
    seen = np.bincount(data, minlength=256)
    words, lines = text.split(), [line for line in text.split("\n") if line.strip()]
    count, distinct = max(1, len(words)), set(words)
    return [*(seen[list(group.encode())].sum() / len(data) for group in GROUPS), seen[128:].sum() / len(data),
            np.log1p(len(words)), len(text) / count, len(distinct) / count, sum(map(len, distinct)) / max(1, len(distinct)),
            np.log1p(len(lines)), len(set(lines)) / max(1, len(lines)), count / max(1, len(lines)),
            sum(map(str.istitle, distinct)) / max(1, len(distinct))]


def statistics_column(text):
    @F.arrow_udf("array<double>")
    def statistics(texts: pa.Array) -> pa.Array:
        return pa.array([text_statistics(t) for t in texts.to_pylist()], pa.list_(pa.float64()))
    return statistics(text_of(text))


@dataclass(frozen=True)
class Trees:
    """Full binary trees in flat arrays: node i of a tree has the children 2i + 1 and 2i + 2."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    bias: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        trees, at = np.arange(len(self.leaf)), np.zeros((len(rows), len(self.leaf)), np.int64)
        for _ in range(DEPTH if len(trees) else 0):
            right = rows[np.arange(len(rows))[:, None], self.feature[trees, at]] > self.cut[trees, at]
            at = 2 * at + 1 + right
        margin = self.bias + self.leaf[trees, at - (2 ** DEPTH - 1)].sum(1) if len(trees) else np.full(len(rows), self.bias)
        return 1 / (1 + np.exp(-margin))


def _grow(binned: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One tree on binned rows: the feature and bin to cut at for each node, and the leaves' values."""
    inner, width = 2 ** DEPTH - 1, binned.shape[1]
    feature, cut, at = np.zeros(inner, np.int64), np.full(inner, BINS, np.int64), np.zeros(len(binned), np.int64)
    for level in range(DEPTH):
        first, nodes = 2 ** level - 1, 2 ** level
        keys = ((at - first)[:, None] * width + np.arange(width)) * BINS + binned
        sums = [np.bincount(keys.ravel(), np.repeat(v, width), nodes * width * BINS).reshape(nodes, width, BINS).cumsum(2)
                for v in (slope, bend)]
        (g, h), (all_g, all_h) = sums, (s[:, :, -1:] for s in sums)
        gain = g ** 2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g ** 2 / (all_h + 1)
        gain[(h < 1) | (all_h - h < 1)] = 0
        best = gain.reshape(nodes, -1).argmax(1)
        split = gain.reshape(nodes, -1).max(1) > 1e-6
        feature[first:first + nodes] = np.where(split, best // BINS, 0)
        cut[first:first + nodes] = np.where(split, best % BINS, BINS)
        at = 2 * at + 1 + (binned[np.arange(len(binned)), feature[at]] > cut[at])
    leaves = at - inner
    return feature, cut, -RATE * np.bincount(leaves, slope, inner + 1) / (np.bincount(leaves, bend, inner + 1) + 1)


def train(rows: np.ndarray, labels: np.ndarray) -> Trees:
    """Boosts trees on the log loss; without rows of both labels every text gets their mean, or 0.5."""
    good, bad = float(labels.sum()), float(len(labels) - labels.sum())
    bias, inner = float(np.log((good + 0.5) / (bad + 0.5))), 2 ** DEPTH - 1
    if not good or not bad:
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), bias)
    edges = np.quantile(rows, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], rows[:, f]) for f in range(rows.shape[1])], 1)
    bounds, margin, grown = np.vstack([edges, np.full((2, rows.shape[1]), np.inf)]), np.full(len(rows), bias), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-margin))
        feature, cut, leaf = _grow(binned, p - labels, p * (1 - p))
        tree = Trees(feature[None], bounds[cut, feature][None], leaf[None], 0.0)
        margin += np.log((q := tree.probability(rows)) / (1 - q))
        grown.append(tree)
    return Trees(*(np.concatenate([getattr(t, part) for t in grown]) for part in ("feature", "cut", "leaf")), bias)


def score(docs: DataFrame, model: Trees, text: str = "text", column: str = "quality") -> DataFrame:
    """Adds each text's probability of being good as ``column``, replacing one of that name; NULL counts as empty."""
    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        rows = np.array([text_statistics(t) for t in texts.to_pylist()]).reshape(len(texts), -1)
        return pa.array(model.probability(rows) if len(rows) else np.zeros(0))
    return docs.withColumn(column, probability(text_of(text)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents; ``held_out`` marks those whose labels the trees never saw."""
    docs, labels = read_docs(spark, data_dir, "doc_id", "text"), read_labels(spark, data_dir).where(id_fold("doc_id", 4) != 2)
    sample = labelled_sample(docs, labels, "quality", TRAINING_TEXTS).select("label", statistics_column("text").alias("row")).toPandas()
    rows = np.stack(sample["row"]) if len(sample) else np.zeros((0, len(text_statistics(""))))
    return score(docs, train(rows, sample["label"].to_numpy(float)), column="score").select(
        "doc_id", (id_fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

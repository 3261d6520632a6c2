"""Toxicity by a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

An n-gram's feature value is the log ratio of its document rates in toxic and
other training texts; a logistic regression weighs these values. Only whether
an n-gram occurs counts, so long texts are judged like short ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.columns import id_fold, labelled_sample, read_docs, read_labels, text_of

#: Labelled texts used for training at most.
TRAINING_TEXTS = 16_000
#: N-grams are hashed to 2 ** HASH_BITS features, of which the most telling ones are kept.
HASH_BITS, FEATURES = 20, 2048
SHORTEST, LONGEST = 3, 5
THRESHOLD = 0.7


def hashed_ngrams(text: str) -> Iterator[np.ndarray]:
    """Hashed n-grams of the text with A-Z lower-cased and white space as blanks, for each length in turn."""
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32).copy()
    chars[(chars >= 65) & (chars <= 90)] += 32
    chars[chars <= 32] = 32
    rolling = chars
    for n in range(2, LONGEST + 1):
        rolling = rolling[:-1] * np.uint32(0x01000193) + chars[n - 1:]
        if n >= SHORTEST:
            yield (rolling * np.uint32(0x9E3779B1) + np.uint32(n)) >> np.uint32(32 - HASH_BITS)


def present(text: str) -> np.ndarray:
    return np.unique(np.concatenate(list(hashed_ngrams(text)))) if text else np.zeros(0, np.uint32)


@dataclass(frozen=True)
class LinearModel:
    """Weights of the hashed n-grams that count, and the score's offset."""

    grams: np.ndarray
    weights: np.ndarray
    bias: float


def fit_logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, width: int,
                 steps: int = 200, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression on sparse rows by accelerated gradient descent; returns weights and offset."""
    w, ahead = np.zeros(width + 1), np.zeros(width + 1)
    w[-1] = ahead[-1] = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    rate = 4.0 / max(1.0, np.bincount(rows, values ** 2, len(labels)).mean())
    for step in range(steps):
        margin = np.bincount(rows, values * ahead[columns], len(labels)) + ahead[-1]
        error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels
        slope = np.append(np.bincount(columns, values * error[rows], width), error.sum()) / len(labels)
        slope[:-1] += penalty * ahead[:-1]
        after = ahead - rate * slope
        ahead, w = after + step / (step + 3) * (after - w), after
    return w[:-1], float(w[-1])


def train(sample: DataFrame) -> LinearModel:
    """Fits the classifier to ``text`` and 0/1 ``label``; without rows of both labels every text gets their mean, or 0.5."""
    totals = {r["label"]: r["n"] for r in sample.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return LinearModel(np.zeros(0, np.int64), np.zeros(0), float(np.log((toxic + 0.5) / (clean + 0.5))))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tallies = [np.zeros(2 ** HASH_BITS, np.int64) for _ in range(2)]
            for text, label in zip(batch["text"], batch["label"]):
                tallies[label][present(text)] += 1
            seen = np.flatnonzero(tallies[0] + tallies[1])
            yield pd.DataFrame({"gram": seen, "clean": tallies[0][seen], "toxic": tallies[1][seen]})

    rate = {k: (F.sum(k) + 1.0) / (n + 2.0) for k, n in (("toxic", toxic), ("clean", clean))}
    ratio = F.log(rate["toxic"] / rate["clean"])
    telling = (sample.mapInPandas(count, "gram long, clean long, toxic long").groupBy("gram")
               .agg(ratio.alias("ratio"), ((rate["toxic"] - rate["clean"]) * ratio).alias("gain"))
               .orderBy(F.desc("gain"), "gram").limit(FEATURES).toPandas().sort_values("gram"))
    grams, ratios = telling["gram"].to_numpy(), telling["ratio"].to_numpy()

    def select(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = np.full(2 ** HASH_BITS, -1)
        place[grams] = np.arange(len(grams))
        for batch in batches:
            found = [place[present(text)] for text in batch["text"]]
            kept = [places[places >= 0].tolist() for places in found]
            yield pd.DataFrame({"label": batch["label"], "features": kept})

    rows = sample.mapInPandas(select, "label int, features array<int>").toPandas()
    columns = np.concatenate([np.asarray(f, np.int64) for f in rows["features"]])
    at = np.repeat(np.arange(len(rows)), rows["features"].map(len))
    weights, bias = fit_logistic(at, columns, ratios[columns], rows["label"].to_numpy(float), len(grams))
    return LinearModel(grams, weights * ratios, bias)


def score(docs: DataFrame, model: LinearModel, text: str = "text", column: str = "toxicity") -> DataFrame:
    """Adds each text's probability of being toxic as ``column``, replacing one of that name.

    NULL and empty texts get the score of a text without any n-gram.
    """
    @F.arrow_udf("double")
    def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = np.zeros(2 ** HASH_BITS, np.float32)
        table[model.grams] = model.weights
        for texts in batches:
            margins = np.full(len(texts), model.bias)
            for i, text in enumerate(texts.to_pylist()):
                hits = [grams[table[grams] != 0] for grams in hashed_ngrams(text)] if text else []
                if hits:
                    margins[i] += table[np.unique(np.concatenate(hits))].sum()
            yield pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))))

    return docs.withColumn(column, probability(text_of(text)).cast("double"))


def train_on_labels(spark: SparkSession, data_dir: str) -> LinearModel:
    """The classifier fitted to the labelled documents outside the held-out third."""
    labels = read_labels(spark, data_dir).where(id_fold("doc_id", 3) != 1)
    return train(labelled_sample(read_docs(spark, data_dir, "doc_id", "text"), labels, "toxic", TRAINING_TEXTS))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; ``held_out`` marks those whose labels the classifier never saw."""
    scored = score(read_docs(spark, data_dir, "doc_id", "text"), train_on_labels(spark, data_dir), column="score")
    return scored.select("doc_id", (id_fold("doc_id", 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))

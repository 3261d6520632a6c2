"""Resampling a corpus towards a target distribution by importance weights.

Texts are bags of word runs hashed to buckets. A bucket's gain is the log ratio
of its rates in the target texts and in the corpus, and a text's weight is the
mean gain of its features. Noise of the Gumbel distribution, drawn from the
document's id, makes the highest scores a weighted sample without replacement.
Scores are whole thousandths, so that sums and ties are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.columns import read_docs, text_of
from larder.llm.radix_sort import add_rank
from larder.sources.sinks import materialize

BUCKETS = 10_000
#: Words known to a task at most before it forgets them and starts anew.
KNOWN_FEATURES = 1_000_000
#: A-Z become a-z; ASCII characters other than letters and digits separate words, all others belong to them.
BYTES = bytes(i + 32 if 65 <= i <= 90 else i if i >= 128 or chr(i).isalnum() else 32 for i in range(256))


class FeatureBuckets(dict):
    """Bucket of each feature, hashed when it is first asked for."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= KNOWN_FEATURES:
            self.clear()
        bucket = self[feature] = crc32(feature) % self.buckets
        return bucket

    def of(self, text: str, longest: int) -> tuple[int, np.ndarray]:
        """Number of words, and the buckets of all runs of 1 to ``longest`` words."""
        words = text.encode().translate(BYTES).split()
        runs = words + [b" ".join(words[i:i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), np.fromiter(map(self.__getitem__, runs), np.int32, len(runs))


def bucket_counts(docs: DataFrame, text: str = "text", longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket; tasks send one row a bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = FeatureBuckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for content in batch["text"].to_pylist():
                total += np.bincount(known.of(content, longest)[1], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    counted = docs.select(text_of(text).alias("text")).mapInArrow(count, "bucket long, n long")
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed rates in the target and in the corpus, rounded down."""
    size, every, wanted = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (every + size) / ((s + 1) * (wanted + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def gumbel_noise(doc_id: Column, seed: int) -> Column:
    """Thousandths of Gumbel noise, rounded down, drawn from the SHA-256 of ``<seed>:<doc_id>``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(-1000 * F.log(-F.log(uniform)))


def importance_scores(docs: DataFrame, gains: np.ndarray, doc_id: str = "doc_id", text: str = "text", longest: int = 1,
                      seed: int = 2024) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every text."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = FeatureBuckets(len(gains))
        for batch in batches:
            found = [known.of(content, longest) for content in batch["text"].to_pylist()]
            columns = [[words for words, _ in found], [len(features) for _, features in found],
                       [int(gains[features].sum()) // max(1, len(features)) for _, features in found]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns)],
                names=["doc_id", "n_words", "n_features", "weight"])

    source = docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_of(text).alias("text"))
    weighed = source.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
    return weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed))


def resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 10,
             least_words: int = 20, longest: int = 1, buckets: int = BUCKETS, seed: int = 2024) -> DataFrame:
    """Draws ``percent`` of the documents so that their words resemble the ``target`` texts.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of
    every row: 1 for the highest score, ties to the smaller id, NULL for rows not
    drawn. Only texts of ``least_words`` words take part. NULL and empty texts
    weigh 0. Ids are integers; a NULL id counts as an empty one and comes last
    among ties, and rows that repeat an id are drawn one by one. Without target
    texts, rare words count more. Other columns are ignored.
    """
    gains = bucket_gains(*(bucket_counts(texts, text, longest, buckets) for texts in (docs, target)))
    scored = materialize(importance_scores(docs, gains, doc_id, text, longest, seed))
    fit = scored.where(F.col("n_words") >= least_words)
    wanted = fit.count() * percent // 100
    # Scores are whole thousandths between about -15 and 40, so their histogram is short at any size of the corpus.
    reached, lowest = 0, None
    for row in fit.groupBy("score").count().orderBy(F.desc("score")).collect():
        if reached >= wanted:
            break
        reached, lowest = reached + row["count"], row["score"]
    drawable = (F.col("n_words") >= least_words) & (F.col("score") >= F.lit(lowest)) if wanted else F.lit(False)
    ranked = add_rank(scored.where(drawable), [-F.col("score"), F.col("doc_id")])
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    rest = scored.where(~drawable).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of all documents, drawn to resemble the ``benchmark`` texts."""
    target = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return resample(read_docs(spark, data_dir, "doc_id", "text"), target)

"""Quality rules: text counts that fail a document at once, and a sequence labeller for its lines.

A linear-chain conditional random field marks each line as content or
boilerplate; its best path is found by the Viterbi algorithm. A document stays
if enough of its words stand in content lines.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.columns import labelled_sample, read_docs, read_labels, text_of

#: Labelled texts whose lines train the labeller at most.
TRAINING_TEXTS = 4_000
#: Share of words in content lines from which a document stays.
CONTENT_SHARE = 0.5
MIN_WORDS, MAX_REPEATED = 50, 0.5
SYMBOLS = "#*$%&|<>"
#: Characters that separate words; a line without any other holds no word.
WHITE = " \t\n\x0b\x0c\r"
CONTENT, BOILERPLATE = 0, 1


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """Words that stand in a window of words found twice or more in the text, its first place included."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    often, count, end = Counter(windows), 0, 0
    for start, found in enumerate(windows):
        if often[found] > 1:
            count += start + window - max(start, end)
            end = start + window
    return count


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and words in repeated windows."""
    words, seen, repeated = text.encode().split(), set(), 0
    for line in text.split("\n"):
        if line.strip(WHITE):
            repeated += line in seen
            seen.add(line)
    return (len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)), repeated, repeated_words(words))


def line_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Word counts and features of the lines that hold a word."""
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    if not lines:
        return np.zeros(0), np.zeros((0, 9))
    data = np.frombuffer("\n".join([*lines, ""]).encode(), np.uint8)
    ends = np.flatnonzero(data == 10)
    starts, sizes = np.concatenate([[0], ends[:-1] + 1]), np.diff(ends, prepend=-1)
    kinds = [(data >= 65) & (data <= 90), (data >= 48) & (data <= 57), data == 124, data == 33,
             (data > 32) & (data < 44) & (data != 33) & (data != 39) | (data >= 60) & (data < 65), data == 32]
    shares = np.stack([np.add.reduceat(kind, starts, dtype=np.int64) for kind in kinds], 1) / sizes[:, None]
    seen: set[str] = set()
    again = np.array([line in seen or seen.add(line) is not None for line in lines], float)
    words = np.array([len(line.split()) for line in lines], float)
    return words, np.column_stack([np.ones(len(lines)), np.log1p(words) / 5, again, np.minimum(1, 5 * shares)])


@dataclass(frozen=True)
class LineModel:
    """Scores of a line's features, and of each step from one label to the next, for boilerplate against content."""

    unary: np.ndarray
    steps: np.ndarray


class Sequences:
    """Lines of several texts, walked by position: texts with the most lines come first, so those that go on stay in front."""

    def __init__(self, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        self.starts = (np.cumsum(lengths) - lengths)[self.order]
        longest = int(lengths.max(initial=0))
        self.active = np.searchsorted(-lengths[self.order], -np.arange(longest), side="left")

    def positions(self) -> Iterator[np.ndarray]:
        for t, n in enumerate(self.active):
            yield self.starts[:n] + t


def viterbi(features: np.ndarray, lengths: np.ndarray, model: LineModel) -> np.ndarray:
    """The likeliest label of each line, all texts at once."""
    scores = np.column_stack([np.zeros(len(features)), features @ model.unary])
    back, labels, walk = np.zeros((len(features), 2), np.int8), np.zeros(len(features), np.int8), Sequences(lengths)
    at = list(walk.positions())
    for last, now in zip(at, at[1:]):
        paths = scores[last[:len(now)], :, None] + model.steps
        back[now] = paths.argmax(1)
        scores[now] += paths.max(1)
    for t in range(len(at) - 1, -1, -1):
        now, going_on = at[t], len(at[t + 1]) if t + 1 < len(at) else 0
        labels[now[going_on:]] = scores[now[going_on:]].argmax(1)
        if going_on:
            after = at[t + 1]
            labels[now[:going_on]] = back[after, labels[after]]
    return labels


def _expected(features: np.ndarray, walk: list[np.ndarray], model: LineModel) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being boilerplate, and the expected number of each step, by forward-backward sums."""
    unary = np.column_stack([np.zeros(len(features)), features @ model.unary])
    ahead, behind, steps = unary.copy(), np.zeros_like(unary), np.zeros((2, 2))
    for last, now in zip(walk, walk[1:]):
        ahead[now] += np.logaddexp.reduce(ahead[last[:len(now)], :, None] + model.steps, axis=1)
    for last, now in zip(walk[-2::-1], walk[:0:-1]):
        behind[last[:len(now)]] = np.logaddexp.reduce((unary + behind)[now][:, None, :] + model.steps, axis=2)
    total = np.logaddexp.reduce(ahead + behind, axis=1)
    for last, now in zip(walk, walk[1:]):
        pairs = ahead[last[:len(now)], :, None] + model.steps + (unary + behind)[now][:, None, :]
        steps += np.exp(pairs - total[now][:, None, None]).sum(0)
    return np.exp((ahead + behind)[:, 1] - total), steps


def train(features: np.ndarray, lengths: np.ndarray, labels: np.ndarray, rounds: int = 80) -> LineModel:
    """Fits the field to labelled lines by gradient ascent on their likelihood; without lines nothing is boilerplate."""
    unary, steps = np.zeros(features.shape[1]), np.zeros((2, 2))
    if not labels.any():
        return LineModel(unary - np.eye(1, len(unary))[0], steps)
    walk, seen = list(Sequences(lengths).positions()), np.zeros((2, 2))
    for last, now in zip(walk, walk[1:]):
        np.add.at(seen, (labels[last[:len(now)]], labels[now]), 1)
    grown = [np.full_like(unary, 1e-8), np.full_like(steps, 1e-8)]
    for _ in range(rounds):
        chance, expected = _expected(features, walk, LineModel(unary, steps))
        slopes = [features.T @ (labels - chance) / len(labels) - 1e-4 * unary, (seen - expected) / len(labels) - 1e-3 * steps]
        for size, slope in zip(grown, slopes):
            size += slope ** 2
        unary = unary + slopes[0] / np.sqrt(grown[0])
        steps = steps + 0.3 * slopes[1] / np.sqrt(grown[1])
    return LineModel(unary, steps)


def spliced(lengths: np.ndarray, order: np.random.Generator, run: int = 4, runs: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """Lines of all texts in new sequences, each of several short runs from anywhere, and the sequences' lengths.

    Labelled texts are mostly of one kind throughout. Sequences spliced from
    them show the field what a change from content to boilerplate looks like.
    """
    starts = np.cumsum(lengths) - lengths
    parts = [np.arange(start + at, min(start + at + run, start + n)) for start, n in zip(starts, lengths) for at in range(0, n, run)]
    parts = [parts[i] for i in order.permutation(len(parts))]
    sizes = [sum(map(len, parts[i:i + runs])) for i in range(0, len(parts), runs)]
    return np.concatenate([np.zeros(0, np.int64), *parts]), np.array(sizes, np.int64)


def train_on_texts(features: np.ndarray, lengths: np.ndarray, good: np.ndarray, passes: int = 3) -> LineModel:
    """Learns to tell lines apart from texts that are only labelled as a whole.

    All lines of a good text are content. A bad text has some boilerplate: at
    first all its lines count as such, then those that look like it by
    themselves, and always the likeliest one.
    """
    text, order = np.repeat(np.arange(len(lengths)), lengths), np.random.default_rng(1)
    bad = ~good[text]
    labels = bad.astype(np.int64)
    for _ in range(passes):
        lines, sizes = spliced(lengths, order)
        model = train(features[lines], sizes, labels[lines])
        scores, likeliest = features @ model.unary, np.full(len(lengths), -np.inf)
        np.maximum.at(likeliest, text, scores)
        labels = (bad & ((scores > 0) | (scores == likeliest[text]))).astype(np.int64)
    return model


def train_on_labels(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Learns from labelled documents: good ones hold content only, bad ones some boilerplate."""
    sample = labelled_sample(docs, labels, "quality", TRAINING_TEXTS)

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([line_features(t)[1].ravel() for t in texts.to_pylist()], pa.list_(pa.float64()))

    rows = sample.select("label", features("text").alias("lines")).toPandas()
    lines = [np.asarray(r).reshape(-1, 9) for r in rows["lines"]]
    lengths = np.array([len(r) for r in lines], np.int64)
    return train_on_texts(np.concatenate([np.zeros((0, 9)), *lines]), lengths, rows["label"].to_numpy(int) == 1)


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def apply_rules(docs: DataFrame, model: LineModel, text: str = "text", column: str = "rules") -> DataFrame:
    """Adds the struct ``column`` (replacing one of that name) with the text's counts and ``content_share``.

    NULL counts as empty. The share is that of words in lines marked as
    content, and 0 for a text without words.
    """
    @F.arrow_udf("struct<" + ", ".join(f"{c}: long" for c in COUNTS) + ", content_share: double>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.to_pylist()
            counts = np.array([text_counts(t) for t in texts], np.int64).reshape(len(texts), len(COUNTS))
            words, features = zip(*map(line_features, texts)) if texts else ((), ())
            lengths = np.array([len(w) for w in words], np.int64)
            labels = viterbi(np.concatenate([np.zeros((0, 9)), *features]), lengths, model)
            words, rows = np.concatenate([np.zeros(0), *words]), np.repeat(np.arange(len(texts)), lengths)
            share = np.bincount(rows, words * (labels == CONTENT), len(texts)) / np.maximum(1, np.bincount(rows, words, len(texts)))
            yield pa.StructArray.from_arrays([*map(pa.array, counts.T.copy()), pa.array(share)], [*COUNTS, "content_share"])
    return docs.withColumn(column, judge(text_of(text)))


def checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdicts of all documents."""
    docs = read_docs(spark, data_dir, "doc_id", "text")
    judged = apply_rules(docs, train_on_labels(docs, read_labels(spark, data_dir))).select("doc_id", "rules.*")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return judged.select("doc_id", *COUNTS, failed.alias("base_failed"),
                         (~failed & (F.col("content_share") >= CONTENT_SHARE)).alias("kept"), "content_share")

"""Classifiers learn a made-up signal; rules and frequencies equal plain counts."""

import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from larder.llm import  quality, quality_rules, toxicity
from larder.llm.bpe import read_vocabulary, spaced_word_table, subword_table
from larder.llm.columns import hashed_sample
from tests.llm.conftest import invented_text


@pytest.fixture(scope="module")
def labelled():
    """Made-up texts: those with label 1 hold the invented insult, or are full of signs."""
    rng = random.Random(9)
    return [(invented_text(rng, rng.randrange(30, 200)), int(rng.random() < 0.3)) for _ in range(400)]


def test_toxicity_finds_an_insult_it_has_learnt(spark, docs, no_docs, labelled):
    rows = [(text + " zorblat" * label, label) for text, label in labelled]
    model = toxicity.train(spark.createDataFrame(rows[:300], "text string, label int"))
    scored = toxicity.score(spark.createDataFrame(rows[300:], "text string, label int"), model).collect()
    assert np.mean([(r.toxicity >= 0.7) == r.label for r in scored]) > 0.97
    assert all(0 <= r.score <= 0.5 for r in toxicity.score(docs, model, column="score").where("length(text) < 5 or text is null").collect())
    assert toxicity.score(no_docs, model).count() == 0
    unlabelled = toxicity.train(spark.createDataFrame([], "text string, label int"))
    assert {r.toxicity for r in toxicity.score(docs, unlabelled).collect()} == {0.5}


def test_quality_trees_find_texts_full_of_signs(spark, docs, no_docs, labelled):
    texts = [text if label else text.replace(" ", " ## | ") for text, label in labelled]
    rows, labels = np.array([quality.text_statistics(t) for t in texts]), np.array([label for _, label in labelled], float)
    model = quality.train(rows[:300], labels[:300])
    assert ((model.probability(rows[300:]) >= 0.7) == labels[300:]).mean() > 0.97
    scores = [r.quality for r in quality.score(docs, model).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    assert quality.score(no_docs, model).count() == 0
    assert quality.train(rows[:0], labels[:0]).probability(rows[:2]).tolist() == [0.5, 0.5]


def _counts(text):
    text = text or ""
    words, seen, repeated, windows = re.findall(r"[^\x20\x09-\x0D]+", text), set(), 0, {}
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    for i in range(len(words) - 2):
        windows.setdefault(tuple(words[i:i + 3]), []).append(i)
    covered = {j for found in windows.values() if len(found) > 1 for i in found for j in range(i, i + 3)}
    return len(words), sum(map(len, words)), sum(c in quality_rules.SYMBOLS for c in text), repeated, len(covered)


def test_text_counts(spark, docs, texts):
    extra = ["a b c a b c a b c", "a a a a", "a b c d a b c", "same\nsame\n \n \nsame #"]
    for text in [*texts.values(), *extra]:
        assert quality_rules.text_counts(text or "") == _counts(text)


def test_viterbi_finds_the_best_of_all_paths():
    rng = np.random.default_rng(2)
    lengths = np.array([3, 0, 1, 6, 2])
    features = rng.normal(size=(lengths.sum(), 4))
    model = quality_rules.LineModel(rng.normal(size=4), rng.normal(size=(2, 2)))
    labels, at = quality_rules.viterbi(features, lengths, model), 0
    for n in lengths:
        own = features[at:at + n] @ model.unary
        paths = [[code >> i & 1 for i in range(n)] for code in range(2 ** n)]
        value = lambda p: sum(own[i] for i in range(n) if p[i]) + sum(model.steps[a, b] for a, b in zip(p, p[1:]))
        assert labels[at:at + n].tolist() == max(paths, key=value)
        at += n


def test_line_labeller_learns_boilerplate(spark, docs, no_docs, labelled):
    lines = [quality_rules.line_features(t if label else t.replace(" ", " | "))[1] for t, label in labelled]
    lengths = np.array([len(x) for x in lines])
    model = quality_rules.train(np.concatenate(lines), lengths, np.repeat([1 - label for _, label in labelled], lengths))
    rows = spark.createDataFrame([(t if label else t.replace(" ", " | "), label) for t, label in labelled], "text string, label int")
    judged = quality_rules.apply_rules(rows, model).select("label", "rules.content_share").collect()
    assert np.mean([(r.content_share >= 0.5) == r.label for r in judged]) > 0.97
    assert quality_rules.apply_rules(docs, model).count() == docs.count()
    assert quality_rules.apply_rules(no_docs, model).count() == 0


def test_boilerplate_lines_are_found_in_mixed_texts(spark):
    # Made-up texts: good ones hold prose, bad ones mostly menus and slogans with some prose between.
    rng = random.Random(6)
    prose = lambda: " ".join(f"word{rng.randrange(300)}" for _ in range(rng.randrange(12, 30))) + "."
    junk = lambda: rng.choice(["HOME | NEWS | SHOP", "BUY NOW!!! 50% OFF $$$", "CLICK HERE!! >>>", "12 | 13 | 14 | 15"])
    rows = []
    for i in range(300):
        lines = [prose() if i % 3 or rng.random() < 0.25 else junk() for _ in range(rng.randrange(4, 12))]
        rows.append((i, "\n".join(lines + [junk()] * (i % 3 == 0)), int(i % 3 > 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_rules.train_on_labels(frame.drop("quality"), frame.drop("text"))
    mixed = [(prose(), 0), (prose(), 0), (junk(), 1), (junk(), 1), (prose(), 0), (prose(), 0), (junk(), 1)]
    _, features = quality_rules.line_features("\n".join(line for line, _ in mixed))
    assert quality_rules.viterbi(features, np.array([len(mixed)]), model).tolist() == [label for _, label in mixed]
    text = "\n".join(line for line, _ in mixed)
    share = quality_rules.apply_rules(spark.createDataFrame([(text,)], "text string"), model).first().rules.content_share
    assert 0.6 < share < 1


def test_hashed_sample_takes_the_smallest_hashes(spark):
    rows = spark.range(5_000).repartition(16)
    expected = {r.id for r in rows.orderBy(F.xxhash64("id")).limit(40).collect()}
    assert {r.id for r in hashed_sample(rows, "id", 40).collect()} == expected
    assert hashed_sample(rows, "id", 10_000).count() == 5_000 and hashed_sample(rows.limit(0), "id", 5).count() == 0


def test_words_spelt_together_get_the_subwords_they_have_alone():
    """Made-up words, some with white space of other scripts or a special token inside."""
    rng, vocabulary = random.Random(4), read_vocabulary()
    signs = [*map(chr, range(33, 127)), "\x1c", "\x85", "\xa0", "\u2003", "\u200b", "\u3000", "é", "漢", "\u0301", "<|endoftext|>"]
    words = ["it's", "'s", "zorblat", "1,000"] + ["".join(rng.choices(signs, k=rng.randrange(1, 8))) for _ in range(3_000)]
    lengths, ids = subword_table(vocabulary)([" " + word for word in words])
    for some in (slice(None), slice(0, 4), slice(0, 0)):
        found, together = spaced_word_table(vocabulary)(pa.array(words[some], pa.string()))
        assert np.array_equal(found, lengths[some]) and np.array_equal(together, ids[:lengths[some].sum()])

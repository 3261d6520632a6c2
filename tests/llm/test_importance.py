"""Importance resampling and the radix sort below it equal plain Python."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from larder.llm import importance, radix_sort


def features(text, longest=1):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def plainly(docs, target, percent, least_words, longest, buckets, seed):
    hashed = [(i, [crc32(f.encode()) % buckets for f in features(t, longest)[0]], features(t)[1]) for i, t in docs]
    s = Counter(b for _, found, _ in hashed for b in found)
    t = Counter(crc32(f.encode()) % buckets for text in target for f in features(text, longest)[0])
    every, wanted = sum(s.values()), sum(t.values())
    scored = []
    for i, found, words in hashed:
        gains = [math.floor(1000 * math.log((t[b] + 1) * (every + buckets) / ((s[b] + 1) * (wanted + buckets)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        draw = int(hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scored.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2 ** 32))), words))
    fit = sorted((d for d in scored if d[4] >= least_words), key=lambda d: (-d[3], d[0] is None, d[0]))
    ranks = {id(d): n for n, d in enumerate(fit[:len(fit) * percent // 100], 1)}
    return sorted(((*d[:4], ranks.get(id(d))) for d in scored), key=repr)


@pytest.mark.parametrize("percent,least_words,longest,buckets", [(10, 20, 1, 10_000), (60, 1, 2, 50), (100, 0, 1, 1000)])
def test_resampling(spark, docs, texts, percent, least_words, longest, buckets):
    target = [texts[5], texts[9], None, "W3x É unseen words"]
    got = importance.resample(docs, spark.createDataFrame([(t, 1) for t in target], "text string, score int"), percent=percent,
                              least_words=least_words, longest=longest, buckets=buckets, seed=11)
    assert sorted(map(tuple, got.collect()), key=repr) == plainly(texts.items(), target, percent, least_words, longest, buckets, 11)


def test_no_documents_no_target_and_odd_ids(spark, docs, no_docs, texts):
    assert importance.resample(no_docs, docs).count() == 0
    rows = [(None, texts[1]), (7, texts[2]), (7, texts[2]), (8, texts[3])]
    got = importance.resample(spark.createDataFrame(rows, "doc_id long, text string"), no_docs, percent=100).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3, 4]
    assert sorted((tuple(r)[:4] for r in got), key=repr) == [r[:4] for r in plainly(rows, [], 100, 20, 1, 10_000, 2024)]


@pytest.mark.parametrize("digit_bits,block_rows", [(11, 1_000_000), (3, 7)])
def test_ranks_across_blocks(spark, digit_bits, block_rows):
    rng = random.Random(3)
    rows = [(rng.choice([5, 5, 5, -3, 900]), rng.choice([None, *range(100)]), i) for i in range(300)]
    frame = spark.createDataFrame(rows, "a long, b long, rank long").withColumn("label", F.col("rank"))
    ranked = radix_sort.add_rank(frame, [-F.col("a"), F.col("b")], digit_bits=digit_bits, block_rows=block_rows).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 301)) and {r["label"] for r in ranked} == set(range(300))
    in_order = [(-r["a"], r["b"] is None, r["b"] or 0) for r in sorted(ranked, key=lambda r: r["rank"])]
    assert in_order == sorted(in_order)
    assert radix_sort.add_rank(frame.limit(0), [F.col("a")]).count() == 0

import os
import random
import re
import shutil
import tempfile
import time
from collections import defaultdict
from pathlib import Path

import numpy as np
import xxhash
from pyspark.sql import functions as F

from larder.llm import exact_dedup, line_dedup, simhash


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _exact(texts):
    groups = defaultdict(list)
    for i, text in texts.items():
        groups[_lower(text)].append(i)
    return {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def test_exact_groups_and_equal_digests_of_unequal_texts(spark, docs, texts):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/documents.parquet"
    docs.repartition(3).write.parquet(path)
    for options in ({}, {"digest": lambda text: F.length(text) % 3}):
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(spark, path, **options).collect()}
        assert got == _exact(texts)


def test_exact_groups_grow_with_late_files(spark, docs, texts):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{root}/documents.parquet"
    for early in (True, False):
        docs.where((F.col("doc_id") < 41) == early).coalesce(1).write.mode("append").parquet(path)
        got = exact_dedup.exact_duplicates(spark, path, f"{root}/state", files_per_batch=1).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in got} == _exact(texts)


def test_exact_groups_take_in_new_files_with_old_times(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{root}/documents.parquet"
    for doc_id, age in ((1, 0), (2, 400 * 86_400)):
        seen = set(Path(root).glob("documents.parquet/*.parquet"))
        spark.createDataFrame([(doc_id, "same")], "doc_id long, text string").coalesce(1).write.mode("append").parquet(path)
        for file in set(Path(root).glob("documents.parquet/*.parquet")) - seen:
            os.utime(file, (file.stat().st_mtime - age,) * 2)
        got = exact_dedup.exact_duplicates(spark, path, f"{root}/state").collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in got} == {(1, 2, 2), (2, 2, 2)}


def test_exact_groups_with_repeated_and_missing_ids(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/documents.parquet"
    rows = [(1, "a"), (1, "bb"), (None, "a"), (2, "a"), (None, "cc"), (3, "cc")]
    spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.parquet(path)
    for options in ({}, {"digest": F.length}):
        got = exact_dedup.exact_duplicates(spark, path, **options).collect()
        assert sorted((r.doc_id or 0, r.keep_id, r.group_size) for r in got) == [
            (0, 2, 3), (0, 3, 2), (1, 1, 1), (1, 2, 3), (2, 2, 3), (3, 3, 2)]


def test_exact_groups_of_an_empty_table(spark, no_docs):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/documents.parquet"
    no_docs.write.parquet(path)
    assert exact_dedup.exact_duplicates(spark, path).count() == 0


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_those_of_all_pairs(spark, docs, texts):
    prints = {i: _fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            group[i] = min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in texts}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())


def test_vantage_points_lose_no_link(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-2 ** 63, 2 ** 63, 1500)
    points = np.unique(np.concatenate([base, base[:400] ^ 5, base[:200] ^ 5 ^ (1 << 40), base[:100] ^ 7]))
    near = [set(np.flatnonzero(np.bitwise_count((points ^ p).view(np.uint64)) <= 2)) for p in points]
    leaf, simhash.LEAF = simhash.LEAF, 64
    try:
        pairs = simhash.linked_pairs(spark.createDataFrame([(int(p),) for p in points], "fingerprint long")).collect()
    finally:
        simhash.LEAF = leaf
    place = {int(p): i for i, p in enumerate(points)}
    for links in (near, [{i} | {place[r.dst] for r in pairs if r.src == p} | {place[r.src] for r in pairs if r.dst == p}
                         for i, p in enumerate(points)]):
        label = list(range(len(points)))
        while True:
            new = [min(label[j] for j in found) for found in links]
            if new == label:
                break
            label = new
        expected = label if links is near else expected
    assert label == expected and len(set(label)) < len(points)


def test_simhash_of_an_empty_table(spark, no_docs):
    assert simhash.near_duplicates(no_docs).count() == 0


def test_lines_that_many_sites_share_keep_one_copy(spark):
    rows = [(i, f"own {i}\n  Shared line \n\nfew", f"s{i}", "x") for i in range(12)] + [
        (20, "few\nShared line", None, "x"), (21, None, "s1", "x"), (22, "", "s2", "x"), (23, "Shared line\nShared line", "s3", "x")]
    rows = [(i, t if i < 4 or i > 12 else t.replace("few", f"few {i}"), s, x) for i, t, s, x in rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, gone string")
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.drop_shared_lines(docs, min_sites=10).collect()}
    assert got[0] == ("own 0\n  Shared line \n\nfew", 0)
    assert got[1] == ("own 1\n\nfew", 1) and got[11] == ("own 11\n\nfew 11", 1)
    assert (got[20], got[21], got[22], got[23]) == (("few", 1), (None, 0), ("", 0), ("", 2))
    assert line_dedup.drop_shared_lines(docs, min_sites=13).where("n_removed > 0").count() == 0
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0


def test_a_long_passage_of_few_sites_keeps_one_copy(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(i, f"own {i}\n{passage}\nboth {i % 2}", f"s{i % 3}" if i % 2 else "s0") for i in range(30)]
    got = {r.doc_id: r.text for r in line_dedup.drop_shared_lines(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[0] == f"own 0\n{passage}\nboth 0"
    assert all(passage not in got[i] for i in range(1, 30)) and got[2] == "own 2\nboth 0"


def test_shared_lines_equal_a_plain_count(spark):
    # Made-up documents: a few lines recur everywhere, others by chance.
    rng = random.Random(8)
    rows = [(i, "\n".join(rng.choice([f"line {rng.randrange(60)}", " common ", "", f"own {i}"]) for _ in range(rng.randrange(12))),
             rng.choice(["a", "a", "a", "b", "c", "d", "e", None]), 5) for i in range(150)] + [(151, None, "a", 5)]
    sites, first = defaultdict(set), {}
    for i, text, site, _ in rows:
        for at, line in enumerate((text or "").split("\n")):
            sites[line.strip()].add(site)
            first.setdefault(line.strip(), (i, at))
    for least in (2, 3, 5):
        shared = {line for line, found in sites.items() if line and len(found - {None}) >= least}
        expected = {}
        for i, text, *_ in rows:
            lines = (text or "").split("\n")
            kept = [line for at, line in enumerate(lines) if line.strip() not in shared or first[line.strip()] == (i, at)]
            expected[i] = (None if text is None else "\n".join(kept), len(lines) - len(kept))
        docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_removed int")
        assert {r.doc_id: (r.text, r.n_removed) for r in line_dedup.drop_shared_lines(docs, min_sites=least).collect()} == expected


def test_long_texts_of_shared_lines_take_time_in_proportion(spark):
    text = "\n".join(f"line {i}" for i in range(200_000))
    docs = spark.createDataFrame([(i, text, f"s{i}") for i in range(3)], "doc_id long, text string, source string")
    began = time.monotonic()
    assert sorted((r.doc_id, len(r.text), r.n_removed) for r in line_dedup.drop_shared_lines(docs).collect()) == [
        (0, len(text), 0), (1, 0, 200_000), (2, 0, 200_000)]
    assert time.monotonic() - began < 60  # a search through the removed lines for each line would take many minutes

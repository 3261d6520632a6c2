"""Frequent bundles against a count over all subsets, on made-up baskets."""

import random
from collections import Counter
from itertools import combinations

from larder.operators.bundles import count_supersets, frequent_bundles


def test_bundles_of_any_size(spark):
    rng = random.Random(4)
    whole = list("abcdefgh")
    baskets = [whole] * 12 + [rng.sample(whole + ["é", "Z", "a b"], rng.randrange(1, 7)) for _ in range(300)]
    sets = [rng.sample(whole + ["é"], rng.randrange(1, 9)) for _ in range(200)] + [["x"]]
    frame = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    members = spark.createDataFrame([(i * 1_000, item) for i, s in enumerate(sets) for item in s], "id long, item string")
    for least, share in ((10, 0.005), (5, 0.12), (400, 0.0)):
        counts = Counter(c for b in baskets for k in range(2, 9) for c in combinations(sorted(b), k))
        expected = {c: (n, sum(set(c) <= set(s) for s in sets)) for c, n in counts.items() if n >= least and n >= share * len(baskets)}
        got = count_supersets(frequent_bundles(frame, "items", least, share), "bundle", members, "id", "item", "n_sets").collect()
        assert {tuple(r.bundle): (r.baskets, r.n_sets) for r in got} == expected
        assert max(map(len, expected), default=0) == {10: 8, 5: 2, 400: 0}[least]


def test_ranges_of_the_rarest_item(spark):
    sets = {1: "ab", 40_000: "abc", 40_001: "ac", 90_000: "abc", 3_000_000: "bc"}
    members = spark.createDataFrame([(i, item) for i, s in sets.items() for item in s], "id long, item string")
    bundles = [list("ab"), list("abc"), ["c"], ["a", "x"], []]
    got = count_supersets(spark.createDataFrame([(b,) for b in bundles], "words array<string>"), "words", members, "id", "item", "n")
    assert {"".join(r.words): r.n for r in got.collect()} == {"ab": 3, "abc": 2, "c": 4, "ax": 0, "": 0}


def test_share_that_is_just_reached(spark):
    frame = spark.createDataFrame([(["a", "b"],)] * 35 + [(["c"],)] * 6965, "items array<string>")
    assert [r.baskets for r in frequent_bundles(frame, "items", 10, 0.005).collect()] == [35]
    assert frequent_bundles(frame.limit(0), "items", 10, 0.005).count() == 0

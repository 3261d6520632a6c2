"""Recipes that share tags with customers, against a comparison of every pair."""

import random

import pytest

from larder.operators import matches


@pytest.mark.parametrize("sets, wanted", [(2 ** 18, 2 ** 16), (40, 25)])
def test_counts_and_best_equal_all_pairs(spark, monkeypatch, sets, wanted):
    monkeypatch.setattr(matches, "SETS", sets)
    monkeypatch.setattr(matches, "WANTED", wanted)
    monkeypatch.setattr(matches, "BITS", 64)
    monkeypatch.setattr(matches, "BYTES", 32)
    draw = random.Random(1)
    tags = [f"tag {i}" for i in range(12)]
    recipes = {draw.randrange(10 ** 12): set(draw.sample(tags, draw.randint(1, 6))) for _ in range(200)}
    asked = {i: draw.sample(tags + ["unknown"], draw.randint(1, 5)) for i in range(60)} | {60: ["unknown"], 61: [*tags, *map(str, range(300))]}
    keys = spark.createDataFrame(list(asked.items()), "key long, items array<string>")
    members = spark.createDataFrame([(i, t) for i, held in recipes.items() for t in held], "id long, item string")

    counts = {r.key: r.found for r in matches.count_sharing(keys, members).collect()}
    assert counts == {k: sum(bool(held & set(items)) for held in recipes.values()) for k, items in asked.items()}
    want = set()
    for k, items in asked.items():
        scored = sorted((-len(held & set(items)), i) for i, held in recipes.items() if held & set(items))
        want |= {(k, rank, i, -score) for rank, (score, i) in enumerate(scored[:3], 1)}
    assert {tuple(r) for r in matches.best_sharing(keys, members, 3).collect()} == want


def test_few_rows_reach_the_tasks(spark):
    """Sets are compared inside the tasks: no row for each pair of a wanted set and a set or range of ids that shares an item."""
    keys = spark.range(500).selectExpr("id AS key", "array('a', 'b') AS items")
    members = spark.range(0, 10 ** 9, 10 ** 6).selectExpr("id", "'a' AS item")
    found = matches.count_sharing(keys, members)
    assert {r.found for r in found.collect()} == {1000}
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()

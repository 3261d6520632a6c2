"""Similarity and graph jobs against brute-force versions computed in the test."""

from collections import defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from larder.operators import events as ev
from larder.operators import graph
from larder.operators import tags as tg
from larder.operators.graph import connected_components, coview_pagerank
from larder.operators.similarity import similar_sets
from larder.plans import activity, recipes
from larder.sources import read_table
from larder.sources.sinks import materialize


def _tag_sets(spark, data_dir):
    recipe = read_table(spark, data_dir, "recipe")
    rows = recipe.select("recipe_id", tg.tag_set(F.col("tag_list")).alias("t")).collect()
    return {r.recipe_id: set(r.t) for r in rows if r.t is not None}


def test_similar_recipes_exact_and_recall(spark, sf001):
    sets = {k: v for k, v in _tag_sets(spark, sf001).items() if len(v) >= 3}
    truth = {}
    for a, b in combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            truth[(a, b)] = j
    got = {(r.recipe_id_a, r.recipe_id_b): r.jaccard for r in recipes.similar_recipes(spark, sf001).collect()}
    for pair, j in got.items():
        assert pair in truth and abs(truth[pair] - j) < 1e-12
    assert len(got) >= 0.9 * len(truth)


def test_similar_sets_handles_identical_and_near_sets(spark):
    rows = [(1, ["a", "b", "c"]), (2, ["a", "b", "c"]), (3, ["a", "b", "c", "d", "e"]), (4, ["x", "y", "z"]),
            (5, ["a", "b", "c", "d"]), (6, ["a", "b", "c"])]
    df = spark.createDataFrame(rows, "id long, s array<string>")
    got = {(r.id_a, r.id_b): r.jaccard for r in similar_sets(df, "id", "s", 0.75).collect()}
    assert got == {(1, 2): 1.0, (1, 6): 1.0, (2, 6): 1.0, (1, 5): 0.75, (2, 5): 0.75, (5, 6): 0.75,
                   (3, 5): 0.8}


def test_tag_clusters_match_union_find(spark, sf001):
    recipe = read_table(spark, sf001, "recipe")
    nodes = {r.tag for r in tg.recipe_tag_sets(recipe).select("tag").distinct().collect()}
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for r in tg.tag_cooccurrence(recipe).where("recipes >= 25").collect():
        ra, rb = find(r.tag_a), find(r.tag_b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    want = {n: (min(m), len(m)) for m in members.values() for n in m}
    got = {r.tag: (r.cluster, r.cluster_size) for r in recipes.tag_clusters(spark, sf001).collect()}
    assert got == want


def test_components_on_a_chain(spark):
    nodes = spark.createDataFrame([(i,) for i in range(6)], "node long")
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (0, 1)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {0: 0, 1: 0, 2: 2, 3: 2, 4: 2, 5: 2}


def _dense_pagerank(groups, damping=0.85, iters=500):
    items = sorted({i for g in groups.values() for i in g})
    idx = {v: k for k, v in enumerate(items)}
    n = len(items)
    w = np.zeros((n, n))
    for g in groups.values():
        for a in g:
            for b in g:
                if a != b:
                    w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(iters):
        flow = (r / np.where(out > 0, out, 1))[:, None] * w
        r = (1 - damping) / n + damping * (flow.sum(axis=0) + r[out == 0].sum() / n)
    return dict(zip(items, r))


def test_coview_rank_matches_dense_power_iteration(spark, sf0001):
    events = ev.parse_events(read_table(spark, sf0001, "website_activity"))
    views = events.where(F.col("is_view") & F.col("session_id").isNotNull() & F.col("recipe_id").isNotNull())
    groups = defaultdict(set)
    for r in views.select("session_id", "recipe_id").distinct().collect():
        groups[r.session_id].add(r.recipe_id)
    want = _dense_pagerank(groups)
    got = {r.recipe_id: r for r in activity.recipe_coview_rank(spark, sf0001).collect()}
    assert set(got) == set(want)
    assert abs(sum(r.rank for r in got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert abs(got[k].rank - v) < 1e-9
        assert got[k].sessions == sum(1 for g in groups.values() if k in g)


def test_pagerank_with_isolated_items(spark):
    rows = [("s1", "a"), ("s1", "b"), ("s1", "c"), ("s2", "c"), ("s2", "d"), ("s3", "e")]
    inc = spark.createDataFrame(rows, "grp string, item string")
    got = {r.item: r.rank for r in coview_pagerank(inc).collect()}
    want = _dense_pagerank({"s1": {"a", "b", "c"}, "s2": {"c", "d"}, "s3": {"e"}})
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9


def test_long_chain_is_one_component(spark):
    from larder.operators.graph import connected_components

    nodes = spark.range(150).withColumnRenamed("id", "node")
    edges = spark.range(149).selectExpr("id src", "id + 1 dst")
    assert {r.component for r in connected_components(nodes, edges).collect()} == {0}


def test_similar_sets_are_not_broadcast(spark):
    """Keys and bands grow far beyond the size that a plan sees, so no join may send them to every executor."""
    df = spark.createDataFrame([(1, ["a", "b", "c"]), (2, ["a", "b", "c"])], "id long, s array<string>")
    assert "Broadcast" not in similar_sets(df, "id", "s", 0.8)._jdf.queryExecution().executedPlan().toString()


def test_pagerank_steps_carry_numbers_only(spark, monkeypatch):
    written = []
    monkeypatch.setattr(graph, "materialize", lambda df: written.append(df.dtypes) or materialize(df))
    rows = [("s1", "a"), ("s1", "b"), ("s1", "c"), ("s2", "c"), ("s2", "d"), ("s3", "e")]
    assert coview_pagerank(spark.createDataFrame(rows, "grp string, item string")).count() == 5
    steps = [dict(columns) for columns in written if "grp" not in dict(columns) and "groups" not in dict(columns)]
    assert steps and all("string" not in columns.values() for columns in steps)
    assert any(set(columns) == {"_grp", "_item"} for columns in steps)

"""Approximate, sampled and preview jobs checked against exact answers with their error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder.operators import events as ev
from larder.plans import activity
from larder.sources import read_table


def test_approx_daily_sessions_within_bound(spark, sf001):
    est = {r.day: r.sessions_estimate for r in activity.approx_daily_sessions(spark, sf001).collect()}
    exact = {r.day: r.session_count for r in activity.daily_sessions(spark, sf001).collect()
             if r.day is not None and r.session_count > 0}
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= (0.5 if n < 100 else 0.05 * n), (d, est[d], n)


def test_approx_distinct_queries_within_bound(spark, sf001):
    est = {r.day: r.queries_estimate for r in activity.approx_distinct_queries(spark, sf001).collect()}
    q = ev.search_queries(ev.parse_events(read_table(spark, sf001, "website_activity"), with_query=True))
    exact = {r.day: r.n for r in q.groupBy("day").agg(F.count_distinct("query").alias("n")).collect()}
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= (0.5 if n < 100 else 0.05 * n)


def test_session_length_quantiles_rank_error(spark, sf001):
    spans = activity.session_spans(spark, sf001).where(
        F.col("session_id").isNotNull() & F.col("start_time").isNotNull())
    lengths = {}
    for r in spans.select(F.to_date("start_time").alias("d"), "length_seconds").collect():
        lengths.setdefault(r.d, []).append(r.length_seconds)
    rows = activity.approx_session_length_quantiles(spark, sf001).collect()
    assert {r.start_day for r in rows} == set(lengths)
    for r in rows:
        xs = sorted(lengths[r.start_day])
        assert r.sessions == len(xs)
        tol = max(1, 0.01 * len(xs))
        for p, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(p * len(xs))
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions and min(abs(i - target) for i in positions) <= tol


def test_heavy_recipes_bounds(spark, sf001):
    events = ev.parse_events(read_table(spark, sf001, "website_activity"))
    counts = {(r.day, r.recipe_id): r.views for r in ev.recipe_view_counts(events, keep_null_id=False).collect()}
    total = Counter()
    for (d, _), n in counts.items():
        total[d] += n
    got = {(r.day, r.recipe_id): r.views_estimate for r in activity.approx_heavy_recipes(spark, sf001).collect()}
    for key, n in counts.items():
        v = total[key[0]]
        if n >= 0.01 * v:
            assert key in got
        if n < 0.005 * v:
            assert key not in got
    for key, e in got.items():
        assert abs(e - counts[key]) <= 0.005 * total[key[0]]


def test_stratified_sample(spark, sf001):
    sample = activity.stratified_event_sample(spark, sf001)
    raw = read_table(spark, sf001, "website_activity")
    n = Counter(r.event for r in activity.stratified_event_sample(spark, sf001, fraction=1.0).collect())
    k = Counter(r.event for r in sample.collect())
    for stratum, size in n.items():
        assert abs(k[stratum] - 0.01 * size) <= 4 * math.sqrt(0.0099 * size) + 1
    cols = raw.columns
    assert sample.select(*cols).exceptAll(raw).count() == 0
    other = activity.stratified_event_sample(spark, sf001, seed=99)
    assert other.count() > 0


@pytest.mark.parametrize("n_rows", [100])
def test_table_preview(spark, sf001, n_rows):
    raw = read_table(spark, sf001, "website_activity")
    prev = activity.table_preview(spark, sf001)
    assert prev.count() == n_rows
    assert prev.exceptAll(raw).count() == 0

"""Streaming jobs: after a stop and a restart the output equals the batch result."""

import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from larder.operators import events as ev
from larder.operators.ingest import classify_events, clean_rows, quarantined_rows
from larder.plans import activity
from larder.sources import read_table
from larder.streaming import jobs as sj
from larder.streaming.tables import event_source
from larder.streaming.versions import FULL_EVERY, read_latest, write_version
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def feed(spark, sf0001):
    """The event log split into three files in arrival order, plus a batch copy of it."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = read_table(spark, sf0001, "website_activity")
    rows = raw.withColumn("_n", F.monotonically_increasing_id())
    parts = rows.randomSplit([1.0, 1.0, 1.0], seed=3)
    src = os.path.join(root, "src")
    os.makedirs(src)
    files = []
    for i, p in enumerate(parts):
        stage = os.path.join(root, f"stage{i}")
        p.drop("_n").coalesce(1).write.parquet(stage)
        part = [f for f in os.listdir(stage) if f.endswith(".parquet")][0]
        files.append((os.path.join(stage, part), os.path.join(src, f"events-{i}.parquet")))
    batch_dir = os.path.join(root, "batch")
    os.makedirs(batch_dir)
    raw.write.parquet(os.path.join(batch_dir, "website_activity.parquet"))
    return {"root": root, "src": src, "files": files, "batch": batch_dir}


def _run_with_restart(spark, feed, name, run):
    out = tempfile.mkdtemp(prefix=f"{name}-", dir=feed["root"])
    for k, (staged, target) in enumerate(feed["files"]):
        if not os.path.exists(target):
            os.link(staged, target)
            time.sleep(0.05)
        if k in (1, 2):
            run(event_source(spark, feed["src"], "events-*.parquet"), out)
    return out


def test_dedupe_events(spark, feed):
    out = _run_with_restart(spark, feed, "dedupe", lambda s, o: sj.dedupe_events_stream(s, f"{o}/t", f"{o}/ck"))
    got = spark_rows(spark.read.parquet(f"{out}/t"))
    want = spark_rows(read_table(spark, feed["batch"], "website_activity").distinct())
    assert_same_rows(got, want)


def test_daily_sessions(spark, feed):
    out = _run_with_restart(spark, feed, "ds", lambda s, o: sj.daily_sessions_stream(s, f"{o}/t", f"{o}/ck"))
    got = spark_rows(spark.read.parquet(f"{out}/t").select("day", "session_count"))
    assert_same_rows(got, spark_rows(activity.daily_sessions(spark, feed["batch"])))


def test_recipe_view_counts(spark, feed):
    out = _run_with_restart(spark, feed, "rv", lambda s, o: sj.recipe_view_counts_stream(s, f"{o}/t", f"{o}/ck"))
    got = spark_rows(spark.read.parquet(f"{out}/t").select("day", "recipe_id", "views"))
    events = ev.parse_events(read_table(spark, feed["batch"], "website_activity"))
    assert_same_rows(got, spark_rows(ev.recipe_view_counts(events, keep_null_id=False)))


def test_session_spans(spark, feed):
    out = _run_with_restart(spark, feed, "sp", lambda s, o: sj.session_spans_stream(s, f"{o}/t", f"{o}/ck"))
    got = spark_rows(sj.session_spans_table(spark, f"{out}/t"))
    assert_same_rows(got, spark_rows(activity.session_spans(spark, feed["batch"])))


def test_hourly_event_counts(spark, feed):
    out = _run_with_restart(spark, feed, "hr", lambda s, o: sj.hourly_event_counts_stream(s, o, f"{o}/ck"))
    got = spark_rows(spark.read.parquet(f"{out}/table").select("hour", "event", "events", "sessions"))
    assert_same_rows(got, spark_rows(activity.hourly_event_counts(spark, feed["batch"])))
    assert set(os.listdir(out)) == {"table", "ck"}, "rows per session are written beside the counts"


def test_daily_activity_report(spark, feed):
    out = _run_with_restart(spark, feed, "rep", lambda s, o: sj.daily_activity_report_stream(s, o, f"{o}/ck"))
    got = spark_rows(spark.read.schema(sj.REPORT_SCHEMA).parquet(f"{out}/table").select(*sj.REPORT_SCHEMA.names))
    assert_same_rows(got, spark_rows(activity.daily_activity_report(spark, feed["batch"])))


def test_a_search_that_arrives_again_counts_once(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder, noon = f"{root}/website_activity.parquet", "2026-03-01 12:00:00"
    row = lambda event_id, session, time, event: (event_id, session, time, f'{{"event":"{event}","recipe_id":"7"}}')
    first = [row(1, "a", noon, "search"), row(1, "a", noon, "search"), row(2, "a", noon, "view_recipe"), row(1, None, None, "search")]
    for rows in (first, [first[0], first[3], row(3, "a", noon, "Search"), row(1, "b", noon, "search"), row(4, "b", noon, "view_recipe")], first):
        frame = spark.createDataFrame(rows, "event_id long, session_id string, time string, event_details string")
        frame.selectExpr("event_id", "session_id", "cast(time as timestamp_ntz) event_timestamp", "event_details").coalesce(1).write.mode(
            "append").parquet(folder)
        got = spark_rows(sj.stream_daily_activity_report(spark, root))
        assert_same_rows(got, spark_rows(activity.daily_activity_report(spark, root)))
    checkpoint = f"{sj.job_dir(spark, 'stream_daily_activity_report', root)}/_checkpoint_report".removeprefix("file:")
    assert os.path.exists(f"{checkpoint}/searches") and not os.path.exists(f"{checkpoint}/state"), "the ids of all searches are held in memory"


def test_ingest(spark, feed):
    out = _run_with_restart(spark, feed, "in", lambda s, o: sj.ingest_stream(s, o))
    classified = classify_events(read_table(spark, feed["batch"], "website_activity"))
    got = spark_rows(spark.read.parquet(f"{out}/clean").select(*clean_rows(classified).columns))
    assert_same_rows(got, spark_rows(clean_rows(classified)))
    q = quarantined_rows(classified)
    assert_same_rows(spark_rows(spark.read.parquet(f"{out}/quarantine").select(*q.columns)), spark_rows(q))


BATCH_JOBS = {
    "dedupe_events": lambda spark, d: read_table(spark, d, "website_activity").distinct(),
    "daily_sessions": activity.daily_sessions,
    "hourly_event_counts": activity.hourly_event_counts,
    "session_spans": activity.session_spans,
    "daily_activity_report": activity.daily_activity_report,
    "recipe_view_counts": lambda spark, d: ev.recipe_view_counts(
        ev.parse_events(read_table(spark, d, "website_activity")), keep_null_id=False),
    "ingest_website_activity": lambda spark, d: clean_rows(classify_events(read_table(spark, d, "website_activity"))),
}


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_a_later_run_takes_in_files_of_any_age(spark, sf0001, name):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = f"{root}/website_activity.parquet"
    first, second = read_table(spark, sf0001, "website_activity").randomSplit([0.8, 0.2], seed=1)
    first.coalesce(2).write.parquet(folder)
    job = getattr(sj, f"stream_{name}")
    job(spark, root)
    second.coalesce(1).write.mode("append").parquet(folder)
    newest = max((os.path.join(folder, f) for f in os.listdir(folder) if f.startswith("part")), key=os.path.getmtime)
    long_ago = time.time() - 400 * 86_400
    os.utime(newest, (long_ago, long_ago))
    want = BATCH_JOBS[name](spark, root)
    assert_same_rows(spark_rows(job(spark, root).select(*want.columns)), spark_rows(want))


def test_versions_hold_the_latest_rows(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    frame = spark.createDataFrame([], "k string, n long")
    expected, at_full = {}, {}
    assert read_latest(spark, out, ["k"], frame.schema).count() == 0
    for version in range(FULL_EVERY + 2):
        rows = {None if version % 3 == 0 else f"k{version % 5}": version, f"only {version}": version}
        for _ in range(2 if version in (4, FULL_EVERY - 1) else 1):  # a batch that runs again changes nothing
            write_version(spark.createDataFrame(list(rows.items()), frame.schema), out, ["k"], version)
        expected |= rows
        at_full = dict(expected) if version == FULL_EVERY - 1 else at_full
    assert dict(map(tuple, read_latest(spark, out, ["k"], frame.schema).collect())) == expected
    assert dict(map(tuple, read_latest(spark, out, ["k"], frame.schema, before=FULL_EVERY).collect())) == at_full
    assert spark.read.parquet(f"{out}/_version={FULL_EVERY}").count() == 2


def test_registered_jobs_read_a_folder_of_part_files(spark, sf0001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    read_table(spark, sf0001, "website_activity").repartition(3).write.parquet(f"{root}/website_activity.parquet")
    assert_same_rows(spark_rows(sj.stream_daily_sessions(spark, root)), spark_rows(activity.daily_sessions(spark, root)))
    assert sj.stream_dedupe_events(spark, root).count() == read_table(spark, root, "website_activity").distinct().count()


def test_upsert_is_idempotent_and_null_safe(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    from larder.streaming.tables import upsert

    schema = "day date, k string, n long"
    first = spark.createDataFrame([(None, None, 1), (None, "a", 2)], schema)
    upsert(first, out, ["day", "k"], "day")
    again = spark.createDataFrame([(None, None, 5), (None, "b", 3)], schema)
    upsert(again, out, ["day", "k"], "day")
    upsert(again, out, ["day", "k"], "day")
    got = sorted((r.k or "", r.n) for r in spark.read.parquet(out).collect())
    assert got == [("", 5), ("a", 2), ("b", 3)]


def test_batch_ingest_splits_every_row_once_and_reruns_cleanly(spark, feed):
    from larder.sources.sinks import job_dir

    raw = read_table(spark, feed["batch"], "website_activity")
    classified = classify_events(raw)
    for _ in range(2):
        clean = activity.ingest_website_activity(spark, feed["batch"])
        root = job_dir(spark, "ingest_website_activity", feed["batch"])
        quarantine = spark.read.parquet(f"{root}/quarantine")
        assert clean.count() + quarantine.count() == raw.count()
    assert_same_rows(spark_rows(clean.select(*clean_rows(classified).columns)), spark_rows(clean_rows(classified)))
    q = quarantined_rows(classified)
    assert_same_rows(spark_rows(quarantine.select(*q.columns)), spark_rows(q))

"""Jobs over the website event log (``website_activity``).

Shared rules: ``event`` and ``recipe_id`` are read from the JSON payload by
exact key (a numeric id gives its digits); ``day`` is the date of the event
time; a view is ``event ILIKE 'view_recipe'``; a search is ``event`` equal to
``search`` ignoring case. Re-delivered copies of an event are identical rows;
unless a job says otherwise they count like any other row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions import payload
from larder.functions.timecols import day_of
from larder.operators import events as ev
from larder.operators.forecast import forecast_counts
from larder.operators.sampling import approx_distinct, approx_quantiles, stratified_sample
from larder.operators.tags import recipe_tag_sets
from larder.sources import preview, read_table
from larder.sources.sinks import job_dir, materialize, write_and_read


def _events(spark: SparkSession, data_dir: str, with_query: bool = False) -> DataFrame:
    return ev.parse_events(read_table(spark, data_dir, "website_activity"), with_query)


def daily_activity_report(spark: SparkSession, data_dir: str, search: str = "search",
                          view: str = "view_recipe") -> DataFrame:
    """Per event day: distinct sessions, mean session length, weighted search mean, top recipe.

    ``search`` and ``view`` name the events that count as searches and recipe views.

    One row per distinct day, a NULL day included, whose metrics are NULL. The log is read once.
    """
    events = ev.parse_events(read_table(spark, data_dir, "website_activity"), search=search, view=view)
    return ev.daily_report(events).orderBy(F.col("day").asc_nulls_first())


def daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.daily_sessions(_events(spark, data_dir))


def session_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.session_spans(read_table(spark, data_dir, "website_activity"))


def daily_session_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.daily_session_duration(ev.session_spans(read_table(spark, data_dir, "website_activity")))


def daily_search_average(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ev.session_day_metrics(ev.session_days(_events(spark, data_dir)))
    return ev.daily_search_average(m)


def daily_top_recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.daily_top_recipe(_events(spark, data_dir))


def top_recipes_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.top_recipes_per_day(_events(spark, data_dir)).withColumn("rank", F.col("rank").cast("int"))


def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.hourly_event_counts(_events(spark, data_dir))


def session_event_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.session_event_paths(_events(spark, data_dir))


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.daily_funnel(_events(spark, data_dir))


def multi_day_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.multi_day_sessions(ev.session_spans(read_table(spark, data_dir, "website_activity")))


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.duplicate_events(read_table(spark, data_dir, "website_activity"))


def dedupe_website_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event log with each distinct row once (NULL equals NULL) and return it.

    A rerun replaces the previous output.
    """
    distinct = read_table(spark, data_dir, "website_activity").distinct()
    return write_and_read(distinct, f"{job_dir(spark, 'dedupe_website_activity', data_dir)}/events")


def top_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.top_search_queries(_events(spark, data_dir, with_query=True))


def search_view_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and search text, the searches that led to a recipe view within 30 minutes, and their share."""
    return ev.search_view_conversion(_events(spark, data_dir, with_query=True))


def recipe_revisits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recipe, the sessions that view it and those that come back to it on a later day."""
    return ev.recipe_revisits(_events(spark, data_dir))


def recipe_demand_forecast(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Expected views of every viewed recipe on each of the next ``days`` days.

    The log's last day may still be filling up: it is not learned from, and is
    the first day forecast.
    """
    raw = read_table(spark, data_dir, "website_activity")
    last = raw.agg(F.max(day_of(F.col("event_timestamp")))).first()[0]
    counts = ev.recipe_view_counts(ev.parse_events(raw), keep_null_id=False).withColumnRenamed("views", "n")
    return forecast_counts(materialize(counts), "recipe_id", last or dt.date.today(), days).withColumnRenamed("expected", "expected_views")


def inactivity_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.inactivity_visits(read_table(spark, data_dir, "website_activity"))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview(read_table(spark, data_dir, "website_activity"), 100)


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level payload keys per normalised event name, and how often each holds a string."""
    raw = read_table(spark, data_dir, "website_activity")
    v = raw.select(payload.parse(F.col("event_details")).alias("v"))
    objs = v.where(payload.is_object(F.col("v"))).select(
        "v", payload.normalise_event(payload.field_text(F.col("v"), "event")).alias("event"))
    keys = objs.lateralJoin(spark.tvf.variant_explode(F.col("v").outer()))
    return keys.groupBy("event", "key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.schema_of_variant("value") == "STRING", 1)).alias("string_values"))


def _recipe_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "recipe").select(
        F.col("recipe_id").alias("_rid"), "recipe_name")


def _recipe_key(c):
    return c.try_cast("long")


def top_recipes_overall(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most viewed recipe ids (ties by id text), with the matching recipe's name."""
    events = _events(spark, data_dir)
    views = events.where(F.col("is_view") & F.col("recipe_id").isNotNull()).groupBy("recipe_id").agg(
        F.count(F.lit(1)).alias("views"))
    top = views.orderBy(F.col("views").desc(), F.col("recipe_id").asc()).limit(n)
    names = _recipe_names(spark, data_dir)
    out = top.join(names, _recipe_key(top.recipe_id) == names._rid, "left")
    return out.select("recipe_id", "views", "recipe_name")


def recipe_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _events(spark, data_dir).where(F.col("recipe_id").isNotNull())
    per = events.groupBy("recipe_id").agg(
        F.count(F.when(F.col("is_view"), 1)).alias("views"),
        F.count(F.when(F.col("event_norm") == "add_to_list", 1)).alias("adds"),
        F.count(F.when(F.col("event_norm") == "rate_recipe", 1)).alias("rates"),
        F.count(F.when(F.col("event_norm") == "share", 1)).alias("shares"),
        F.count_distinct("session_id").alias("sessions"),
    )
    names = _recipe_names(spark, data_dir)
    out = per.join(names, _recipe_key(per.recipe_id) == names._rid, "left")
    return out.select("recipe_id", "recipe_name", "views", "adds", "rates", "shares", "sessions")


def recipe_views_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily views per tag of the viewed recipes; views are counted per (day, recipe) first."""
    events = _events(spark, data_dir)
    views = (events.where(F.col("is_view") & F.col("day").isNotNull() & F.col("recipe_id").isNotNull())
             .groupBy("day", _recipe_key(F.col("recipe_id")).alias("rid"))
             .agg(F.count(F.lit(1)).alias("n")).where(F.col("rid").isNotNull()))
    tags = recipe_tag_sets(read_table(spark, data_dir, "recipe"))
    joined = views.join(tags, views.rid == tags.recipe_id)
    return joined.groupBy("day", "tag").agg(F.sum("n").alias("views"), F.count(F.lit(1)).alias("recipes"))


def approx_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    events = _events(spark, data_dir).where(F.col("day").isNotNull() & F.col("session_id").isNotNull())
    return events.groupBy("day").agg(approx_distinct(F.col("session_id")).alias("sessions_estimate"))


def approx_session_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    spans = ev.session_spans(read_table(spark, data_dir, "website_activity"))
    s = spans.where(F.col("session_id").isNotNull() & F.col("start_time").isNotNull())
    q = s.groupBy(day_of(F.col("start_time")).alias("start_day")).agg(
        F.count(F.lit(1)).alias("sessions"), approx_quantiles(F.col("length_seconds"), [0.5, 0.95]).alias("_q"))
    return q.select("start_day", "sessions", F.col("_q")[0].cast("double").alias("p50"),
                    F.col("_q")[1].cast("double").alias("p95"))


def approx_heavy_recipes(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Recipes taking at least ``share`` of a day's views.

    The (day, recipe) counts are an aggregate combined on the map side, so their
    size is bounded by days x recipes, not by views; with those counts in hand
    the exact answer is as cheap as any sketch, and its estimates have zero
    error.
    """
    counts = ev.recipe_view_counts(_events(spark, data_dir), keep_null_id=False)
    total = F.sum("views").over(Window.partitionBy("day"))
    heavy = counts.withColumn("_v", total).where(F.col("views") >= F.lit(share) * F.col("_v"))
    return heavy.select("day", "recipe_id", F.col("views").cast("double").alias("views_estimate"))


def approx_distinct_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    q = ev.search_queries(_events(spark, data_dir, with_query=True))
    return q.groupBy("day").agg(approx_distinct(F.col("query")).alias("queries_estimate"))


def stratified_event_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                            seed: int = 17) -> DataFrame:
    """About ``fraction`` of the rows of every normalised event name, drawn independently."""
    raw = read_table(spark, data_dir, "website_activity")
    v = payload.parse(F.col("event_details"))
    rows = raw.withColumn("event", payload.normalise_event(payload.field_text(v, "event")))
    return stratified_sample(rows, F.col("event"), {}, fraction, seed)


def ingest_website_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log with its declared schema; write clean rows by day and quarantined rows.

    Every input row lands in exactly one of the two outputs; a rerun replaces
    both. Returns the clean table.
    """
    from larder.operators.ingest import classify_events, clean_rows, quarantined_rows

    root = job_dir(spark, "ingest_website_activity", data_dir)
    classified = classify_events(read_table(spark, data_dir, "website_activity"))
    write_and_read(quarantined_rows(classified), f"{root}/quarantine")
    return write_and_read(clean_rows(classified), f"{root}/clean", partition_by=["day"])


def recipe_coview_rank(spark: SparkSession, data_dir: str, damping: float = 0.85) -> DataFrame:
    """PageRank of recipes in the graph of recipes viewed in the same session."""
    from larder.operators.graph import coview_pagerank

    views = _events(spark, data_dir).where(
        F.col("is_view") & F.col("session_id").isNotNull() & F.col("recipe_id").isNotNull())
    incidence = views.select(F.col("session_id").alias("grp"), F.col("recipe_id").alias("item")).distinct()
    ranks = coview_pagerank(incidence, damping)
    return ranks.select(F.col("item").alias("recipe_id"), F.col("groups").alias("sessions"), "rank")


def session_recipe_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each viewed recipe, the recipe(s) most often viewed right after it in a session.

    Shows which recipe people move on to next, for "viewed next" links and
    catalogue navigation; ``share`` is that successor's part of all moves from
    the recipe to a different one. Both recipes carry their names when known.
    """
    best = ev.most_frequent_next(ev.next_recipe_transitions(_events(spark, data_dir)))
    names = _recipe_names(spark, data_dir)
    nxt = names.select(F.col("_rid").alias("_nid"), F.col("recipe_name").alias("next_recipe_name"))
    out = (best.join(names, _recipe_key(best.recipe_id) == names._rid, "left")
           .join(nxt, _recipe_key(best.next_recipe_id) == nxt._nid, "left"))
    return out.select("recipe_id", "recipe_name", "next_recipe_id", "next_recipe_name",
                      "transitions", "share")

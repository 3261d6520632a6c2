"""Operators over the website event log.

The event log is the largest table and is skewed: one monitoring session holds
a large share of all rows, and a few recipes take a large share of all views.
Every operator here therefore aggregates before it moves rows: grouped
aggregates combine on the map side, so a hot session or recipe reaches the
shuffle as one partial row per task, and session-level windows run only over
already-aggregated (session, day) or (session, hour) rows, never over a whole
session's raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import payload
from larder.functions.text import collapse_spaces
from larder.functions.timecols import day_of, epoch_seconds, hour_of, seconds_crossed

VIEW_GAP = "INTERVAL '30' MINUTE"


def parse_events(activity: DataFrame, with_query: bool = False, search: str = "search",
                 view: str = "view_recipe") -> DataFrame:
    """Add ``day``, ``event``, ``recipe_id`` (and ``query``) read from the payload.

    ``is_view`` is ``event ILIKE view``; ``is_search`` is ``event`` equal
    to ``search`` ignoring case. ``event_norm`` is the name lower-cased and
    trimmed. Only the extracted text fields leave this step, so the raw
    payload never crosses a shuffle.
    """
    keys = ["event", "recipe_id"] + (["query"] if with_query else [])
    fields = payload.fields_text(F.col("event_details"), keys)
    cols = ["event_id", "session_id", "event_timestamp", day_of(F.col("event_timestamp")).alias("day")]
    out = activity.select(*cols, fields.alias("_f")).select(*cols[:3], "day", *[F.col(f"_f.{k}").alias(k) for k in keys])
    return out.withColumns({
        "is_view": payload.is_view(F.col("event"), view),
        "is_search": payload.is_search(F.col("event"), search),
        "event_norm": payload.normalise_event(F.col("event")),
    })


def session_days(events: DataFrame) -> DataFrame:
    """One row per (session_id, day): rows, view rows, distinct search ids, first and last time."""
    return events.groupBy("session_id", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("is_view").cast("long")).alias("views"),
        F.count_distinct(F.when(F.col("is_search"), F.col("event_id"))).alias("searches"),
        F.min("event_timestamp").alias("first_ts"),
        F.max("event_timestamp").alias("last_ts"),
    )


def daily_sessions(events: DataFrame) -> DataFrame:
    """Distinct non-NULL sessions per day; a NULL day is a row of its own."""
    return events.groupBy("day").agg(F.count_distinct("session_id").alias("session_count"))


def session_spans(events: DataFrame) -> DataFrame:
    """Start, end, length in crossed second boundaries and row count per session id.

    All rows with a NULL session id form one more session.
    """
    spans = events.groupBy("session_id").agg(
        F.min("event_timestamp").alias("start_time"),
        F.max("event_timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("events"),
    )
    return spans.select(
        "session_id", "start_time", "end_time",
        seconds_crossed(F.col("start_time"), F.col("end_time")).alias("length_seconds"), "events",
    )


def daily_session_duration(spans: DataFrame) -> DataFrame:
    """Mean session length per start day (6 decimals); each session counts on its start day only."""
    return spans.groupBy(day_of(F.col("start_time")).alias("day")).agg(
        F.round(F.avg("length_seconds"), 6).alias("avg_session_duration"))


def session_day_metrics(days: DataFrame, *session: str | Column) -> DataFrame:
    """Per (session, day) row, attach whole-session totals through a window over sessions.

    ``session`` says what makes a session, if it is not ``session_id`` alone.

    The window runs over the (session, day) aggregate, at most one row per
    session and day, so even the largest session is a few hundred rows here.
    """
    w = Window.partitionBy(*session or ["session_id"])
    out = days.withColumns({
        "s_views": F.sum("views").over(w),
        "s_searches": F.sum("searches").over(w),
        "s_start": F.min("first_ts").over(w),
        "s_end": F.max("last_ts").over(w),
    })
    return out.withColumn("is_start_day", F.col("day").eqNullSafe(day_of(F.col("s_start"))))


def weighted_search_terms(m: DataFrame) -> tuple[Column, Column]:
    """Numerator and denominator terms of the row-weighted search mean, as whole numbers.

    For a non-NULL session s viewing a recipe (v > 0) with e rows on day d and
    c distinct searches overall, each (s, d) adds e*v*c and e*v; searches before
    and after the view count alike.
    """
    ok = F.col("session_id").isNotNull() & (F.col("s_views") > 0)
    e, v, c = (F.col(name).cast("decimal(12,0)") for name in ("rows", "s_views", "s_searches"))
    return F.when(ok, e * v * c), F.when(ok, e * v)


def day_sums(m: DataFrame) -> list[Column]:
    """Sums per day, over rows of :func:`session_day_metrics`, from which :func:`day_metrics` makes the daily metrics."""
    length = F.when(F.col("is_start_day"), seconds_crossed(F.col("s_start"), F.col("s_end")))
    num, den = weighted_search_terms(m)
    return [F.count("session_id").alias("session_count"), F.sum(length).alias("seconds"), F.count(length).alias("lengths"),
            F.sum(num).alias("weighted_searches"), F.sum(den).alias("search_weight")]


def day_metrics() -> list[Column]:
    """Sessions, mean session length and weighted search mean from the columns of :func:`day_sums`; NULL for the NULL day."""
    mean_length = F.col("seconds") / F.when(F.col("lengths") > 0, F.col("lengths"))
    mean_searches = F.col("weighted_searches").cast("double") / F.when(F.col("search_weight") > 0, F.col("search_weight").cast("double"))
    metrics = {"session_count": F.col("session_count"), "avg_session_duration": F.round(mean_length, 6),
               "avg_search_count": F.round(mean_searches, 6)}
    return [F.when(F.col("day").isNotNull(), metric).alias(name) for name, metric in metrics.items()]


def daily_metrics(events: DataFrame) -> DataFrame:
    """Sessions, mean session length and weighted search mean per day."""
    m = session_day_metrics(session_days(events))
    return m.groupBy("day").agg(*day_sums(m)).select("day", *day_metrics())


def daily_report(events: DataFrame) -> DataFrame:
    """Sessions, mean session length, weighted search mean and most viewed recipe of each day, from one pass over the events.

    Events are counted per session, day, viewed recipe and search id. These
    counts are then summed twice at once, per session and day and per recipe
    and day, so that one table feeds every metric.
    """
    fine = events.groupBy("session_id", "day", F.when(F.col("is_view"), F.col("recipe_id")).alias("viewed"),
                          F.when(F.col("is_search"), F.col("event_id")).alias("searched")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("is_view").cast("long")).alias("views"),
        F.min("event_timestamp").alias("first_ts"), F.max("event_timestamp").alias("last_ts"))
    both = fine.groupingSets([["session_id", "day"], ["viewed", "day"]], "session_id", "viewed", "day").agg(
        F.grouping("session_id").alias("of_recipe"), F.sum("rows").alias("rows"), F.sum("views").alias("views"),
        F.count("searched").alias("searches"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))
    both = both.where("of_recipe = 0 or viewed is not null and day is not null")
    # A recipe's day is a window of its own: only rows of a session belong together.
    m = session_day_metrics(both, "session_id", "viewed", F.when(F.col("of_recipe") == 1, F.col("day")))
    m = m.withColumn("is_start_day", F.col("is_start_day") & (F.col("of_recipe") == 0))
    top = F.min(F.when(F.col("of_recipe") == 1, F.struct(-F.col("views"), F.col("viewed").alias("recipe_id"))))
    return m.groupBy("day").agg(*day_sums(m), top.alias("top")).select("day", *day_metrics(), "top.recipe_id")


def join_on_spine(days: DataFrame, *metrics: DataFrame) -> DataFrame:
    """One row per row of ``days``, with the columns of each metric table of the same ``day``.

    A day that a table lacks gets NULLs; so does the NULL day, which equals no other.
    """
    for table in metrics:
        days = days.join(table, "day", "left")
    return days


def daily_search_average(m: DataFrame) -> DataFrame:
    num, den = weighted_search_terms(m)
    kept = m.where(F.col("session_id").isNotNull() & (F.col("s_views") > 0))
    return kept.groupBy("day").agg(
        F.round(F.sum(num).cast("double") / F.sum(den), 6).alias("avg_search_count"))


def recipe_view_counts(events: DataFrame, keep_null_id: bool) -> DataFrame:
    """View rows per (day, recipe_id); NULL ids count zero when kept."""
    views = events.where(F.col("is_view"))
    if not keep_null_id:
        views = views.where(F.col("recipe_id").isNotNull() & F.col("day").isNotNull())
    return views.groupBy("day", "recipe_id").agg(F.count("recipe_id").alias("views"))


def daily_top_recipe(events: DataFrame) -> DataFrame:
    """The most viewed recipe per day, ties to the smallest id; (NULL, 0) if only id-less views."""
    counts = recipe_view_counts(events, keep_null_id=True)
    w = Window.partitionBy("day").orderBy(F.col("views").desc(), F.col("recipe_id").asc_nulls_last())
    return (counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("day", "recipe_id", "views"))


def top_recipes_per_day(events: DataFrame, n: int = 3) -> DataFrame:
    counts = recipe_view_counts(events, keep_null_id=False)
    w = Window.partitionBy("day").orderBy(F.col("views").desc())
    return counts.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= n)


def hourly_event_counts(events: DataFrame) -> DataFrame:
    timed = events.where(F.col("event_timestamp").isNotNull())
    return timed.groupBy(hour_of(F.col("event_timestamp")).alias("hour"), F.col("event_norm").alias("event")).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("session_id").alias("sessions"))


def session_event_paths(events: DataFrame) -> DataFrame:
    """Ordered event names per session, copies of an event counted once.

    ``collect_set`` of (time, id, name) drops copies on the map side (copies are
    identical rows), and sorting the set orders by time, then id. Both run per
    (session, hour) chunk, so a hot session's sorting is spread over many
    tasks; the session step only concatenates its already-sorted chunk arrays
    in hour order. The result row still holds the whole session's list, as the
    output asks for.
    """
    rows = events.where(F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull())
    item = F.struct("event_timestamp", "event_id", F.coalesce("event_norm", F.lit("?")).alias("e"))
    chunks = rows.groupBy("session_id", hour_of(F.col("event_timestamp")).alias("chunk")).agg(
        F.array_sort(F.collect_set(item)).alias("_c"))
    paths = chunks.groupBy("session_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "_c"))), lambda x: x["_c"])).alias("_p"))
    names = F.transform(F.col("_p"), lambda x: x["e"])
    return paths.select(
        "session_id", names.alias("events"), F.size("_p").alias("n_events"),
        F.element_at(names, 1).alias("first_event"), F.element_at(names, -1).alias("last_event"))


def daily_funnel(events: DataFrame) -> DataFrame:
    rows = events.where(F.col("day").isNotNull() & F.col("session_id").isNotNull())
    per = rows.groupBy("day", "session_id").agg(
        F.min(F.when(F.col("is_search"), F.col("event_timestamp"))).alias("first_search"),
        F.max(F.when(F.col("is_view"), F.col("event_timestamp"))).alias("last_view"),
    )
    return per.groupBy("day").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("first_search").alias("searched"),
        F.count("last_view").alias("viewed"),
        F.count(F.when(F.col("first_search") < F.col("last_view"), 1)).alias("searched_then_viewed"),
    )


def multi_day_sessions(spans: DataFrame) -> DataFrame:
    s = spans.where(F.col("session_id").isNotNull() & F.col("start_time").isNotNull())
    s = s.select(day_of(F.col("start_time")).alias("start_day"),
                 (F.datediff(day_of(F.col("end_time")), day_of(F.col("start_time"))) + 1).alias("days"))
    return s.where(F.col("days") > 1).groupBy("start_day").agg(
        F.count(F.lit(1)).alias("crossing_sessions"), F.max("days").cast("int").alias("max_days"))


def duplicate_events(activity: DataFrame) -> DataFrame:
    """Event ids seen in two or more rows, and whether all copies agree (NULL equals NULL)."""
    cols = ["session_id", "event_timestamp", "event_details"]
    n = F.count(F.lit(1))
    same = [((F.count(c) == 0) | ((F.count(c) == n) & (F.min(c) == F.max(c)))) for c in cols]
    agg = activity.groupBy("event_id").agg(
        n.alias("copies"), *[s.alias(f"_s{i}") for i, s in enumerate(same)])
    ident = F.col("_s0") & F.col("_s1") & F.col("_s2")
    return agg.where(F.col("copies") >= 2).select("event_id", "copies", ident.alias("identical"))


def search_texts(events: DataFrame) -> DataFrame:
    """Search rows with a non-empty normalised query text."""
    return events.where("is_search").withColumn("query", collapse_spaces(F.col("query"))).where(F.col("query") != "")


def search_queries(events: DataFrame) -> DataFrame:
    """Search rows with a day and a non-empty normalised query text."""
    return search_texts(events.where(F.col("day").isNotNull()))


def top_search_queries(events: DataFrame, n: int = 10) -> DataFrame:
    counts = search_queries(events).groupBy("day", "query").agg(F.count(F.lit(1)).alias("searches"))
    w = Window.partitionBy("day").orderBy(F.col("searches").desc(), F.col("query").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("day", "rank", "query", "searches")


def search_view_conversion(events: DataFrame, minutes: int = 30) -> DataFrame:
    """Searches per day and query text, and how many a view of the same session follows within ``minutes``.

    Time is cut into slots of that length. A view that follows in time lies in
    the search's own slot or in the next one, so the last view of the one and
    the first view of the other decide: no search meets all views of its
    session, and a busy session spreads over its slots.
    """
    timed = events.where("session_id is not null and event_timestamp is not null").withColumn(
        "slot", F.floor(epoch_seconds(F.col("event_timestamp")) / (60 * minutes)))
    searches = search_queries(timed).select("event_id", "session_id", "slot", "event_timestamp", "day", "query").distinct()
    views = timed.where("is_view").groupBy("session_id", "slot").agg(
        F.min("event_timestamp").alias("first"), F.max("event_timestamp").alias("last"))
    nearby = views.select("session_id", F.inline(F.array(
        F.struct("slot", F.col("last").alias("view")), F.struct((F.col("slot") - 1).alias("slot"), F.col("first").alias("view")))))
    nearby = nearby.groupBy("session_id", "slot").agg(F.collect_list("view").alias("views"))
    asked = F.col("event_timestamp")
    until = asked + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))
    followed = F.exists("views", lambda view: (view > asked) & (view <= until))
    return (searches.join(nearby, ["session_id", "slot"], "left").groupBy("day", "query")
            .agg(F.count(F.lit(1)).alias("searches"), F.count(F.when(followed, 1)).alias("followed"))
            .withColumn("followed_share", F.col("followed") / F.col("searches")))


def recipe_revisits(events: DataFrame) -> DataFrame:
    """Sessions that view each recipe, and those that view it again on a later day than at first."""
    views = events.where("is_view and session_id is not null and day is not null and recipe_id is not null")
    days = views.groupBy("recipe_id", "session_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    return days.groupBy("recipe_id").agg(
        F.count(F.lit(1)).alias("sessions"), F.count(F.when(F.col("last") > F.col("first"), 1)).alias("revisiting_sessions"))


def inactivity_visits(events: DataFrame, gap: str = VIEW_GAP) -> DataFrame:
    """Split sessions into visits at idle gaps longer than ``gap``.

    A session is cut into hour chunks so no task ever holds a whole session:
    gaps are found inside each (session, hour) chunk, a small per-chunk table
    carries each chunk's first and last time to its successor, and a running
    sum over that chunk table numbers the visits. Copies of an event (same id,
    same time) are adjacent in the chunk order and counted once.
    """
    rows = events.where(F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull()).select(
        "session_id", "event_id", "event_timestamp", hour_of(F.col("event_timestamp")).alias("chunk"))
    w = Window.partitionBy("session_id", "chunk").orderBy("event_timestamp", "event_id")
    rows = rows.withColumn("_dup", F.coalesce(F.lag("event_id").over(w) == F.col("event_id"), F.lit(False)))
    rows = rows.where(~F.col("_dup")).drop("_dup")
    prev = F.lag("event_timestamp").over(w)
    rows = rows.withColumn("_start", F.coalesce((F.col("event_timestamp") - prev) > F.expr(gap), F.lit(False)))
    rows = rows.withColumn("_local", F.sum(F.col("_start").cast("long")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    chunks = rows.groupBy("session_id", "chunk").agg(
        F.min("event_timestamp").alias("_first"), F.max("event_timestamp").alias("_last"),
        F.sum(F.col("_start").cast("long")).alias("_inner"))
    cw = Window.partitionBy("session_id").orderBy("chunk")
    head = F.coalesce((F.col("_first") - F.lag("_last").over(cw)) > F.expr(gap), F.lit(True)).cast("long")
    chunks = chunks.withColumn("_head", head).withColumn(
        "_before", F.coalesce(F.sum(F.col("_head") + F.col("_inner")).over(
            cw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = rows.join(chunks.select("session_id", "chunk", "_head", "_before"), ["session_id", "chunk"])
    visit = (F.col("_before") + F.col("_head") + F.col("_local")).cast("int")
    return numbered.groupBy("session_id", visit.alias("visit_number")).agg(
        F.min("event_timestamp").alias("start_time"), F.max("event_timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("events"))



def next_recipe_transitions(events: DataFrame) -> DataFrame:
    """Counts of (recipe, next different recipe) viewed one after the other in a session.

    Views are ordered by time, then event id. As in ``inactivity_visits`` a
    session is cut into hour chunks so no task holds a whole session: ``lead``
    pairs the views inside a chunk, and a second window over only the first and
    last view of each chunk (at most two rows per session hour) pairs the last
    view of a chunk with the first view of the session's next chunk. Both come
    from one windowed pass, so the log is scanned and shuffled once. A view
    followed by the same recipe is a re-view, not a move, and is not counted;
    copies of an event sit next to each other in that order, so they only form
    such pairs and need no removal. The pair counts combine on the map side,
    so a hot pair reaches the shuffle as one partial row per task.
    """
    views = events.where(
        F.col("is_view") & F.col("session_id").isNotNull() & F.col("event_timestamp").isNotNull()
        & F.col("recipe_id").isNotNull()
    ).select("session_id", "event_id", "event_timestamp", "recipe_id",
             hour_of(F.col("event_timestamp")).alias("chunk"))
    w = Window.partitionBy("session_id", "chunk").orderBy("event_timestamp", "event_id")
    views = views.withColumns({
        "next_recipe_id": F.lead("recipe_id").over(w), "_head": F.lag("event_id").over(w).isNull()})
    inside = views.where(F.col("next_recipe_id").isNotNull()).select("recipe_id", "next_recipe_id")
    edges = views.where(F.col("next_recipe_id").isNull() | F.col("_head"))
    ew = Window.partitionBy("session_id").orderBy("chunk", "event_timestamp", "event_id")
    across = edges.withColumn("_after", F.lead("recipe_id").over(ew)).where(
        F.col("next_recipe_id").isNull()).select("recipe_id", F.col("_after").alias("next_recipe_id"))
    pairs = inside.unionByName(across).where(
        F.col("next_recipe_id").isNotNull() & (F.col("next_recipe_id") != F.col("recipe_id")))
    return pairs.groupBy("recipe_id", "next_recipe_id").agg(F.count(F.lit(1)).alias("transitions"))


def most_frequent_next(transitions: DataFrame) -> DataFrame:
    """Each recipe's most frequent next recipe(s), ties kept, with its share of the recipe's moves.

    The window runs over already-aggregated pairs, so a partition holds at
    most one row per distinct successor of the recipe.
    """
    w = Window.partitionBy("recipe_id")
    ranked = transitions.withColumns({
        "_top": F.max("transitions").over(w), "_total": F.sum("transitions").over(w)})
    return ranked.where(F.col("transitions") == F.col("_top")).select(
        "recipe_id", "next_recipe_id", "transitions",
        F.round(F.col("transitions") / F.col("_total"), 6).alias("share"))

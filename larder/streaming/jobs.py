"""Streaming versions of the event-log jobs.

Each job reads the log as a stream (file by file, in file order), keeps its
progress and operator state in a checkpoint under the job's folder in the
shared checkpoint location, and runs until all available input is consumed.
Rerunning a job resumes from its checkpoint: nothing is lost or counted twice,
and late rows are never dropped (no watermark discards them). Each job returns
its output table as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.functions.timecols import day_of, hour_of, seconds_crossed
from larder.operators import events as ev
from larder.operators.ingest import CLEAN_COLUMNS, classify_events, clean_rows, quarantined_rows
from larder.sources.schemas import SCHEMAS
from larder.sources.sinks import job_dir, materialize
from larder.streaming.tables import event_source, replace_partitions, run_available, semi_null_safe, upsert
from larder.streaming.versions import read_latest, write_version


def _paths(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    root = job_dir(spark, job, data_dir)
    return f"{root}/table", f"{root}/_checkpoint"


def dedupe_events_stream(source: DataFrame, out: str, checkpoint: str) -> None:
    """Append each event id once; seen ids live in the checkpointed state (no watermark,
    so a copy arriving arbitrarily late is still recognised)."""
    run_available(source.dropDuplicates(["event_id"]).writeStream.format("parquet")
                  .option("path", out).option("checkpointLocation", checkpoint).outputMode("append"))


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _paths(spark, "stream_dedupe_events", data_dir)
    dedupe_events_stream(event_source(spark, data_dir), out, ck)
    return spark.read.schema(SCHEMAS["website_activity"]).parquet(out)


def ingest_stream(source: DataFrame, root: str) -> None:
    """Two exactly-once file sinks over one source: clean rows by day, quarantined rows with a reason."""
    classified = classify_events(source)
    run_available(clean_rows(classified).writeStream.format("parquet").partitionBy("day")
                  .option("path", f"{root}/clean").option("checkpointLocation", f"{root}/_checkpoint_clean"))
    run_available(quarantined_rows(classified).writeStream.format("parquet")
                  .option("path", f"{root}/quarantine").option("checkpointLocation", f"{root}/_checkpoint_quarantine"))


def stream_ingest_website_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_dir(spark, "stream_ingest_website_activity", data_dir)
    ingest_stream(event_source(spark, data_dir), root)
    return spark.read.parquet(f"{root}/clean").select(*CLEAN_COLUMNS)


def _upsert_batches(keys: list[str], part: str, out: str, finish=None):
    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = finish(batch) if finish else batch
        upsert(rows, out, keys, part)
    return apply


def daily_sessions_stream(source: DataFrame, out: str, checkpoint: str) -> None:
    """Distinct (day, session) pairs in state; each batch emits absolute per-day counts."""
    pairs = source.select(day_of(F.col("event_timestamp")).alias("day"), "session_id").dropDuplicates(
        ["day", "session_id"])
    counts = pairs.groupBy("day").agg(F.count("session_id").alias("session_count"))
    run_available(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(_upsert_batches(["day"], "day", out)))


def stream_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _paths(spark, "stream_daily_sessions", data_dir)
    daily_sessions_stream(event_source(spark, data_dir), out, ck)
    return spark.read.parquet(out).select("day", F.col("session_count").cast("long"))


def recipe_view_counts_stream(source: DataFrame, out: str, checkpoint: str) -> None:
    views = ev.parse_events(source).where(
        F.col("is_view") & F.col("day").isNotNull() & F.col("recipe_id").isNotNull())
    counts = views.groupBy("day", "recipe_id").agg(F.count(F.lit(1)).alias("views"))
    run_available(counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(_upsert_batches(["day", "recipe_id"], "day", out)))


def stream_recipe_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _paths(spark, "stream_recipe_view_counts", data_dir)
    recipe_view_counts_stream(event_source(spark, data_dir), out, ck)
    return spark.read.parquet(out).select("day", "recipe_id", "views")


SPANS_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()), T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()), T.StructField("length_seconds", T.LongType()), T.StructField("events", T.LongType())])


def session_spans_stream(source: DataFrame, out: str, checkpoint: str) -> None:
    """Running least and greatest time and row count per session id (NULL id included).

    Each batch writes only the sessions it changed; :func:`session_spans_table` reads the current ones.
    """
    spans = source.groupBy("session_id").agg(
        F.min("event_timestamp").alias("start_time"), F.max("event_timestamp").alias("end_time"),
        F.count(F.lit(1)).alias("events"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        changed = materialize(batch, source.sparkSession)
        length = seconds_crossed(F.col("start_time"), F.col("end_time"))
        write_version(changed.withColumn("length_seconds", length).select(*SPANS_SCHEMA.names), out, ["session_id"], batch_id)
    run_available(spans.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply))


def session_spans_table(spark: SparkSession, out: str) -> DataFrame:
    return read_latest(spark, out, ["session_id"], SPANS_SCHEMA)


def stream_session_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    out, ck = _paths(spark, "stream_session_spans", data_dir)
    session_spans_stream(event_source(spark, data_dir), out, ck)
    return session_spans_table(spark, out)


def hourly_event_counts_stream(source: DataFrame, root: str, checkpoint: str) -> None:
    """Rows and distinct sessions per (hour, event) in state; each batch writes the counts that it changed."""
    rows = ev.parse_events(source).where(F.col("event_timestamp").isNotNull()).select(
        hour_of(F.col("event_timestamp")).alias("hour"), F.col("event_norm").alias("event"), "session_id")
    new_sessions = rows.where(F.col("session_id").isNotNull()).dropDuplicates(["hour", "event", "session_id"])
    counts = (rows.select("hour", "event", F.lit(1).alias("row"), F.lit(0).alias("session"))
              .unionByName(new_sessions.select("hour", "event", F.lit(0).alias("row"), F.lit(1).alias("session")))
              .groupBy("hour", "event").agg(F.sum("row").alias("events"), F.sum("session").alias("sessions")))
    run_available(counts.withColumn("_day", F.to_date("hour")).writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                  .foreachBatch(_upsert_batches(["hour", "event"], "_day", f"{root}/table")))


def stream_hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_dir(spark, "stream_hourly_event_counts", data_dir)
    hourly_event_counts_stream(event_source(spark, data_dir), root, f"{root}/_checkpoint_counts")
    return spark.read.parquet(f"{root}/table").select(
        "hour", "event", F.col("events").cast("long"), F.col("sessions").cast("long"))


REPORT_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("session_count", T.LongType()),
    T.StructField("avg_session_duration", T.DoubleType()), T.StructField("avg_search_count", T.DoubleType()),
    T.StructField("recipe_id", T.StringType()),
])


#: Counts of one session on one day, sums of one day, and views of one recipe on one day.
SESSION_DAYS = T.StructType([
    T.StructField("session_id", T.StringType()), T.StructField("day", T.DateType()), T.StructField("rows", T.LongType()),
    T.StructField("views", T.LongType()), T.StructField("searches", T.LongType()), T.StructField("first_ts", T.TimestampNTZType()),
    T.StructField("last_ts", T.TimestampNTZType())])
RECIPE_DAYS = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("recipe_id", T.StringType()), T.StructField("views", T.LongType())])
DAY_SUMS = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("session_count", T.LongType()), T.StructField("seconds", T.LongType()),
    T.StructField("lengths", T.LongType()), T.StructField("weighted_searches", T.DecimalType(38, 0)),
    T.StructField("search_weight", T.DecimalType(38, 0)), T.StructField("top", T.StructType(
        [T.StructField("fewer", T.LongType()), T.StructField("recipe_id", T.StringType())]))])


def _merged(rows: DataFrame) -> DataFrame:
    """Counts of a session and day from several rows as one row."""
    return rows.groupBy("session_id", "day").agg(*[F.sum(c).alias(c) for c in ("rows", "views", "searches")],
                                                 F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def _day_sums(session_days: DataFrame, sign: int) -> DataFrame:
    sums = ev.session_day_metrics(session_days).groupBy("day").agg(*ev.day_sums(session_days))
    return sums.select("day", *[(F.col(c) * sign).alias(c) for c in DAY_SUMS.names[1:-1]])


def _with_new_searches(counted: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Adds ``searches``: 1 for a search that no earlier batch has counted, else 0. The ids of new ones are written to ``path``.

    A row stands for one search of a session and day at most. Of earlier ids,
    only those of the batch's days are read.
    """
    keys, columns = ["session_id", "day", "search_id"], counted.columns
    new = F.col("search_id").isNotNull()
    if batch_id:
        first, last = counted.agg(F.min("day"), F.max("day")).first()
        schema = T.StructType([*counted.select(*keys).schema, T.StructField("_version", T.LongType())])
        known = counted.sparkSession.read.schema(schema).parquet(path)
        known = known.where((F.col("_version") < batch_id) & (F.col("day").isNull() | F.col("day").between(F.lit(first), F.lit(last))))
        known = known.select(*[F.col(k).alias(f"_{k}") for k in keys])
        same = F.col("session_id").eqNullSafe(F.col("_session_id")) & F.col("day").eqNullSafe(F.col("_day"))
        counted = counted.join(known, same & (F.col("search_id") == F.col("_search_id")), "left")
        new &= F.col("_search_id").isNull()
    counted = counted.select(*columns, new.cast("long").alias("searches"))
    counted = materialize(counted) if batch_id else counted
    counted.where("searches = 1").select(*keys).write.mode("overwrite").parquet(f"{path}/_version={batch_id}")
    return counted


def daily_activity_report_stream(source: DataFrame, root: str, checkpoint: str) -> None:
    """Maintain the daily activity report from changed counts as rows arrive.

    No rows of the log are kept: a batch is counted per session, day and
    recipe, and these counts are added to small versioned tables. A session's
    new rows change its length, start day and search weights on all its days,
    so what the session added to the sums of those days before is taken off and
    what it adds now is put on. A recipe's views only grow, so a day's most
    viewed recipe is the one before or one of the batch. The ids of counted
    searches are kept with the checkpoint, one folder for each batch, which tells
    copies apart however late they arrive. Each payload is parsed once.
    """
    spark = source.sparkSession
    sessions, recipes, days, out = (f"{root}/{name}" for name in ("session_days", "recipe_days", "day_sums", "table"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        counted = materialize(ev.parse_events(batch).groupBy(
            "session_id", "day", F.when(F.col("is_view"), F.col("recipe_id")).alias("recipe_id"),
            F.when(F.col("is_search"), F.col("event_id")).alias("search_id")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum(F.col("is_view").cast("long")).alias("views"),
            F.min("event_timestamp").alias("first_ts"), F.max("event_timestamp").alias("last_ts")), spark)
        counted = _with_new_searches(counted, f"{checkpoint}/searches", batch_id)

        added = materialize(_merged(counted).select(*SESSION_DAYS.names))
        before = read_latest(spark, sessions, ["session_id", "day"], SESSION_DAYS, batch_id)
        before = materialize(semi_null_safe(before, added.select("session_id").distinct(), ["session_id"]))
        after = materialize(_merged(before.unionByName(added)).select(*SESSION_DAYS.names))
        write_version(semi_null_safe(after, added, ["session_id", "day"]), sessions, ["session_id", "day"], batch_id)

        viewed = counted.where("recipe_id is not null and day is not null").groupBy("day", "recipe_id").agg(F.sum("views").alias("views"))
        known = read_latest(spark, recipes, ["day", "recipe_id"], RECIPE_DAYS, batch_id).withColumnRenamed("views", "_known")
        viewed = materialize(viewed.join(known, ["day", "recipe_id"], "left").select(
            "day", "recipe_id", (F.col("views") + F.coalesce("_known", F.lit(0))).alias("views")))
        write_version(viewed, recipes, ["day", "recipe_id"], batch_id)

        change = _day_sums(after, 1).unionByName(_day_sums(before, -1)).withColumn("top", F.lit(None).cast(DAY_SUMS["top"].dataType))
        tops = viewed.select("day", F.struct((-F.col("views")).alias("fewer"), "recipe_id").alias("top"))
        change = change.unionByName(tops, allowMissingColumns=True)
        old = read_latest(spark, days, ["day"], DAY_SUMS, batch_id)
        sums = semi_null_safe(old, change.select("day").distinct(), ["day"]).unionByName(change).groupBy("day").agg(
            *[F.sum(f.name).cast(f.dataType).alias(f.name) for f in DAY_SUMS[1:-1]], F.min("top").alias("top"))
        sums = materialize(sums)
        write_version(sums, days, ["day"], batch_id)
        replace_partitions(sums.select("day", *ev.day_metrics(), "top.recipe_id"), out, "day")
    run_available(source.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply))


def stream_daily_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    root = job_dir(spark, "stream_daily_activity_report", data_dir)
    daily_activity_report_stream(event_source(spark, data_dir), root, f"{root}/_checkpoint_report")
    return spark.read.schema(REPORT_SCHEMA).parquet(f"{root}/table").select(*REPORT_SCHEMA.names)

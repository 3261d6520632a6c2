"""Exact deduplication as a stateful stream.

Documents arrive as a stream. A first query logs each document's digest and
where its content lies. A second one keeps, per digest, the stable identifier
of the document that stays, its location and the group's size in state on the
executors' disks (RocksDB). The state never expires, so a copy that arrives
arbitrarily late still meets its group. Where digests meet, the full texts are
read again from their locations and compared byte by byte.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.columns import ascii_lower, text_of
from larder.sources.sinks import materialize, shared_dir

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MEMBER = ["doc_id", "file"]
#: Streams skip new files that are older than the newest one by more than this; a hundred years, so that none is.
MAX_FILE_AGE = "36500d"


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def _run(writer, checkpoint: str) -> None:
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _located(frame: DataFrame, doc_id: str, text: str) -> DataFrame:
    return frame.select(F.col(doc_id).alias("doc_id"), F.col("_metadata.file_path").alias("file"),
                        ascii_lower(text_of(text)).alias("text"))


def update_groups(spark: SparkSession, source: str, folder: str, doc_id: str = "doc_id", text: str = "text",
                  digest: Callable[[Column], Column] = sha256,
                  files_per_batch: int = 10_000) -> tuple[DataFrame, DataFrame]:
    """Takes in the files that have arrived under ``source`` since the last run with this ``folder``.

    Returns the log of all documents (``doc_id``, ``file``, ``digest``) and the
    groups (``digest``, ``keep_id``, ``group_size``). A run that was stopped
    goes on where it was; a batch that is run again writes the same rows.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage", "true")
    session.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")  # 4 MB a partition otherwise
    arrived = session.readStream.schema(spark.read.parquet(source).schema).option(
        "maxFilesPerTrigger", files_per_batch).option("maxFileAge", MAX_FILE_AGE).parquet(_as_pattern(source))
    log, groups = f"{folder}/log", f"{folder}/groups"
    _run(_located(arrived, doc_id, text).select(*MEMBER, digest(F.col("text")).alias("digest"))
         .writeStream.format("parquet").option("path", log), f"{folder}/log-progress")

    logged = session.readStream.schema(spark.read.parquet(log).schema).option("maxFileAge", MAX_FILE_AGE).parquet(log)
    state = logged.groupBy("digest").agg(F.max(F.struct(*MEMBER)).alias("keeper"), F.count(F.lit(1)).alias("group_size"))
    _run(state.writeStream.outputMode("update").foreachBatch(
        lambda changed, batch: changed.write.mode("overwrite").parquet(f"{groups}/batch={batch}")),
        f"{folder}/groups-progress")
    latest = F.max_by(F.struct("keeper", "group_size"), "batch").alias("latest")
    return spark.read.parquet(log), spark.read.parquet(groups).groupBy("digest").agg(latest).select(
        "digest", F.col("latest.keeper.doc_id").alias("keep_id"), "latest.group_size")


def _as_pattern(path: str) -> str:
    """The path as a pattern that matches only itself, so that a stream reads a table of one file as well as a folder."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}"


def exact_duplicates(spark: SparkSession, source: str, folder: str | None = None, **options) -> DataFrame:
    """Groups the documents of a Parquet table whose texts are equal but for the case of A-Z.

    Returns one row per document: ``doc_id``, ``keep_id`` (the largest id of
    its group), ``group_size``, ``kept`` and ``digest``. NULL texts count as
    empty. Rows that repeat an id, or have none, are counted, and each is marked as kept if
    its id is the group's. ``folder`` holds the state of earlier runs over a
    growing table; without one, all documents are read afresh. Other options
    are those of :func:`update_groups`.
    """
    folder = folder or f"{shared_dir(spark)}/larder/exact_dedup/{uuid.uuid4().hex}"
    log, groups = update_groups(spark, source, folder, **options)
    groups = materialize(groups)
    members = log.join(groups, "digest")
    hits = members.where("group_size > 1").select(*MEMBER, "digest")
    texts = _located(spark.read.parquet(source), options.get("doc_id", "doc_id"), options.get("text", "text"))
    texts = texts.withColumn("digest", options.get("digest", sha256)(F.col("text"))).alias("texts")
    same = [F.col(f"texts.{c}").eqNullSafe(F.col(f"hits.{c}")) for c in hits.columns]
    texts = texts.join(hits.alias("hits"), same, "left_semi")
    unequal = materialize(texts.groupBy("digest").agg(F.min("text").alias("low"), F.max("text").alias("high"))
                          .where("low != high").select("digest"))
    if not unequal.isEmpty():
        members = _regroup(members, texts.join(unequal, "digest", "left_semi"), unequal)
    return members.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                          "digest")


def _regroup(members: DataFrame, texts: DataFrame, unequal: DataFrame) -> DataFrame:
    """Groups by their full texts the documents whose digests are equal though their texts are not."""
    exact = texts.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return members.join(unequal, "digest", "left_anti").unionByName(
        texts.join(exact, ["digest", "text"]).select(*members.columns))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact-duplicate groups of all documents, with the SHA-256 of each normalised text."""
    found = exact_duplicates(spark, f"{data_dir.rstrip('/')}/documents.parquet")
    return found.withColumnRenamed("digest", "text_sha256")

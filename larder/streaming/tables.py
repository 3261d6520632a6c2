"""Stream sources, run helpers and keyed upserts into Parquet tables.

Parquet has no MERGE, so a keyed table is stored partitioned by a coarse
column derived from the key. An upsert reads only the partitions the new rows
touch, replaces the rows whose keys reappear, and rewrites just those
partitions with dynamic partition overwrite. New rows always carry absolute
values (never increments), so replaying a micro-batch after a failure
rewrites the same partitions with the same content.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

from larder.sources.schemas import SCHEMAS
from larder.sources.sinks import materialize


#: Streams skip new files that are older than the newest one by more than this; a hundred years, so that none is.
MAX_FILE_AGE = "36500d"


def event_source(spark: SparkSession, folder: str, pattern: str = "website_activity.parquet",
                 files_per_batch: int = 100) -> DataFrame:
    """The event log as a stream, oldest files first; a new file is read however old its modification time is.

    ``pattern`` names files, or folders of part files, in ``folder``.
    """
    return (spark.readStream.schema(SCHEMAS["website_activity"])
            .option("maxFilesPerTrigger", files_per_batch).option("maxFileAge", MAX_FILE_AGE).parquet(f"{folder.rstrip('/')}/{{{pattern}}}"))


def run_available(writer) -> None:
    """Process everything available now, then stop; progress stays in the checkpoint."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _same(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def read_if_exists(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def upsert(rows: DataFrame, path: str, keys: list[str], part: str) -> None:
    """Insert or replace ``rows`` by ``keys`` in the table at ``path`` partitioned by ``part``."""
    spark = rows.sparkSession
    new = materialize(rows)
    old = read_if_exists(spark, path, new.schema)
    if old is not None:
        touched = new.select(part).distinct()
        old = old.join(touched, _same(old, touched, [part]), "left_semi")
        keep = old.join(new, _same(old, new, keys), "left_anti")
        new = materialize(keep.select(*new.columns).unionByName(new))
    replace_partitions(new, path, part)


def replace_partitions(rows: DataFrame, path: str, part: str) -> None:
    """Overwrite exactly the partitions present in ``rows``.

    Rows are first gathered by partition value, so each touched partition is
    written as one file by one task instead of one small file per task (micro
    batches do not get adaptive coalescing). The rows written here are
    per-batch aggregates, so one task per partition value stays small.
    """
    (rows.hint("rebalance", part).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(part).parquet(path))


def semi_null_safe(df: DataFrame, keys: DataFrame, cols: list[str]) -> DataFrame:
    return df.join(keys, _same(df, keys, cols), "left_semi")

"""Keyed tables kept as versions, for streams that change few of many rows.

Each micro-batch adds one version with its own rows and rewrites nothing; the
latest version of a key counts. Every ``FULL_EVERY`` versions, one holds the
whole table, so that readers never look further back. A version is named by its
batch, so a batch that runs again after a failure writes the same version again.
Older versions stay on disk until the table's owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.streaming.tables import read_if_exists

FULL_EVERY = 16


def _latest(versions: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in versions.columns if c not in [*keys, "_version"]]
    return versions.groupBy(*keys).agg(F.max_by(F.struct(*values), "_version").alias("_row")).select(*keys, "_row.*")


def read_latest(spark: SparkSession, path: str, keys: list[str], schema: T.StructType, before: int | None = None) -> DataFrame:
    """The latest row of each key, or what it was before the given version."""
    found = read_if_exists(spark, path, T.StructType([*schema, T.StructField("_version", T.LongType())]))
    if found is None or before == 0:
        return spark.createDataFrame([], schema)
    if before is None:
        before = (found.agg(F.max("_version")).first()[0] or 0) + 1
    last_full = before // FULL_EVERY * FULL_EVERY - 1
    return _latest(found.where(F.col("_version").between(last_full, before - 1)), keys).select(*schema.names)


def write_version(rows: DataFrame, path: str, keys: list[str], version: int) -> None:
    """Adds the new rows of some keys as a version; versions count from 0 without gaps."""
    if (version + 1) % FULL_EVERY == 0:
        older = read_latest(rows.sparkSession, path, keys, rows.schema, version).withColumn("_version", F.lit(0))
        rows = _latest(older.unionByName(rows.withColumn("_version", F.lit(1))), keys).select(*rows.columns)
    rows.hint("rebalance").write.mode("overwrite").parquet(f"{path}/_version={version}")

"""Table scans and previews.

Tables live as ``<data_dir>/<name>.parquet``. Scans always use the declared
schema from :mod:`larder.sources.schemas`; column pruning and predicate
pushdown into the Parquet reader are left to Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` rows of ``df`` for exploration; which rows is unspecified."""
    return df.limit(n)

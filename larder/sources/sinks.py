"""Table sinks and the shared work folder.

Jobs that write tables, and streaming jobs that keep checkpoints, place them
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so
every executor and a restarted driver see the same files. Each job's folder is
keyed by a digest of its input folder, so runs over different inputs never
resume each other's streams.
"""

from __future__ import annotations

import hashlib
import uuid
import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a single-machine session with neither set gets a private folder of
    its own; on a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.larder.shared.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        ctx = spark.sparkContext
    except Exception:
        ctx = None
    if ctx is not None:
        current = ctx.getCheckpointDir()
        if current:
            return current.rstrip("/")
        if ctx.master.startswith("local"):
            ctx.setCheckpointDir(tempfile.mkdtemp(prefix="larder-"))
            return ctx.getCheckpointDir().rstrip("/")
    elif (spark.conf.get("spark.master", None) or "").startswith("local"):
        folder = tempfile.mkdtemp(prefix="larder-")
        spark.conf.set("spark.larder.shared.dir", folder)
        return folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; jobs that write tables need a shared folder"
    )


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder owned by one job over one input folder."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/larder/{job}/{digest}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing whatever a previous run wrote there."""
    if partition_by:
        # Group rows by partition value so each partition gets few, well-sized
        # files; adaptive execution splits large groups and merges small ones.
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return the written table, re-read from storage."""
    write_table(df, path, partition_by)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def _delete_at_exit(spark: SparkSession, path: str) -> None:
    """Has the file system delete a folder made here when it closes; a remote session leaves it to the cluster."""
    if hasattr(spark, "_jvm"):
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).deleteOnExit(folder)


def materialize(df: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint location and read it back.

    Used by iterative jobs to cut lineage between steps: unlike an eager
    ``checkpoint()``, which runs the plan twice (once to count, once to write),
    this computes each step exactly once, and the result survives the loss of
    any executor. The folder goes when the session's process ends.

    ``reader`` is the session that reads it back, if not the one of ``df``. A
    stream's micro-batches come in a session without adaptive execution; what
    is read back by another can use it.
    """
    spark = reader or df.sparkSession
    path = f"{shared_dir(spark)}/larder/_steps/{uuid.uuid4().hex}"
    df.write.parquet(path)
    _delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)

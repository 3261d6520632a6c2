"""Column expressions and table reads shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.sinks import materialize

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: A word is a run of characters other than the six ASCII white-space ones.
WORD = r"[^\x20\x09-\x0D]+"


def read_docs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The named columns of the ``documents`` table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet").select(*columns)


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")


def text_of(column: Column | str) -> Column:
    """The text, NULL read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased.

    A text of ASCII characters alone takes the fast ``lower``; any other is
    translated letter by letter, since ``lower`` would change accented capitals.
    """
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, UPPER.lower()))


def id_fold(doc_id: Column | str, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def hashed_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """The ``most`` rows with the smallest hashes of an id, the same in every run.

    Rows are first cut to hashes below a bound that leaves a few more than
    wanted, so the task that picks the last ones gets no more of them from a
    larger table.
    """
    share = (most + 10 * most ** 0.5 + 100) / max(1, rows.count())
    bound = F.lit(min(2 ** 63 - 1, int(share * 2 ** 64) - 2 ** 63))
    return rows.where(F.xxhash64(key) <= bound).orderBy(F.xxhash64(key), key).limit(most)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """``text`` and 0/1 ``label`` of at most ``most`` labelled documents, written once.

    The choice depends on the ids alone, so it is the same in every run. Rows
    without an id or a label are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    chosen = F.broadcast(hashed_sample(known, "doc_id", most))
    return materialize(docs.join(chosen, "doc_id").select(text_of("text").alias("text"), "label"))

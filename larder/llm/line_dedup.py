"""Removal of lines that many sites share.

Each distinct line, known by its hash, gets a HyperLogLog sketch of the sites
that carry it; sketches merge as the lines are aggregated. An estimate far from
the threshold decides at once, and lines near it get an exact distinct count.
One copy of every shared line stays, so no content leaves the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.columns import read_docs, text_of
from larder.sources.sinks import materialize

#: Sites that make a line boilerplate; few, so that passages which a handful of sites copy go too.
MIN_SITES = 3
#: log2 of a sketch's registers; its standard error is then 1.6 percent.
SKETCH_BITS = 12
#: Estimates within this share of the threshold, twelve standard errors, are counted exactly.
NEAR = 0.2


def _hash(line: Column) -> Column:
    """128 bits of two differently seeded hashes of the trimmed line."""
    return F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _without(lines: Column, places: Column) -> Column:
    """The lines but those at the given places, in time that grows with their number: no line is searched for in a list."""
    return F.transform(F.array(lines), lambda whole: F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(whole) - 1), places), lambda place: F.get(whole, place)))[0]


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Lines carried by at least ``min_sites`` distinct sites, with the place of the copy that stays.

    ``lines`` has ``line`` (any key of a line), ``site`` and an orderable
    ``place``. NULL sites count for none. Returns ``line`` and ``first``, the
    smallest place.
    """
    sketched = materialize(lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"), F.min("place").alias("first"))
        .where(F.col("sites") >= min_sites * (1 - NEAR)))
    near = sketched.where(F.col("sites") <= min_sites * (1 + NEAR)).select("line")
    exact = lines.join(near, "line", "left_semi").groupBy("line").agg(F.countDistinct("site").alias("sites"))
    return sketched.join(exact.withColumnRenamed("sites", "exact"), "line", "left").where(
        F.coalesce("exact", "sites") >= min_sites).select("line", "first")


def drop_shared_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", site: str = "source",
                      min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` without lines that ``min_sites`` or more sites share, but for each line's first copy.

    Lines are compared without outer white space; the first copy is the one
    with the smallest document id, then the earliest line. Blank lines stay. A
    text that loses every line becomes empty and its row stays. NULL texts stay
    NULL, and rows that repeat an id are treated alike. All columns pass
    through, and ``n_removed`` is added, or replaced, with the lines removed.
    """
    trimmed = F.btrim(F.col("raw"), F.lit(" \t\r\x0b\x0c"))
    lines = (docs.select(F.col(doc_id).alias("doc"), F.col(site).alias("site"), F.posexplode(_lines(text_of(text))).alias("pos", "raw"))
             .where(trimmed != "").select("doc", "site", F.struct("doc", "pos").alias("place"), _hash(trimmed).alias("line")))
    shared = materialize(shared_lines(lines, min_sites))
    gone = (lines.join(shared, "line").where(~F.col("place").eqNullSafe(F.col("first")))
            .groupBy("doc").agg(F.collect_set("place.pos").alias("gone")))
    whole = F.col(f"_docs.`{text}`")
    kept = F.array_join(_without(_lines(whole), F.col("_gone.gone")), "\n")
    changed = F.when(F.col("_gone.gone").isNull(), whole).otherwise(kept).alias(text)
    return (docs.alias("_docs").join(gone.alias("_gone"), F.col(f"_docs.`{doc_id}`").eqNullSafe(F.col("_gone.doc")), "left")
            .select(*(changed if c == text else F.col(f"_docs.`{c}`") for c in docs.columns if c != "n_removed"),
                    F.coalesce(F.size("_gone.gone"), F.lit(0)).alias("n_removed")))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that three or more sources share."""
    return drop_shared_lines(read_docs(spark, data_dir, "doc_id", "source", "text"))

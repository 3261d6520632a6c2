"""Linking records of two tables by the similarity of their word sets, and tags suggested by the words of a name."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What is added to an id so that it isn't negative, and a number above all ids after that.
LEAST_ID, ID_ROOM = Decimal(2 ** 63), Decimal(10 ** 20)


def jaccard(a: Column, b: Column) -> Column:
    """Shared members over members of either set, 0 if both are empty."""
    shared = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - shared
    return F.coalesce(shared / F.when(either > 0, either), F.lit(0.0))


def _rarest_words(sets: DataFrame, words: str, frequency: DataFrame, least: float) -> DataFrame:
    """Each set with those of its rarest words of which any set that is ``least`` similar must hold one."""
    needed = F.size(words) - F.ceil(F.size(words) * least - 1e-9) + 1
    found = sets.withColumn("_word", F.explode(words)).join(frequency, "_word", "left")
    ordered = found.groupBy(words).agg(F.array_sort(F.collect_list(F.struct(F.coalesce("_sets", F.lit(0)).alias("_sets"), "_word"))).alias("_words"))
    return ordered.select(words, F.explode(F.slice("_words", F.lit(1), needed.cast("int"))["_word"]).alias("_word"))


def most_similar_sets(left: DataFrame, right: DataFrame, least: float) -> DataFrame:
    """For each distinct ``words`` set of ``left``, the sets of ``right`` most similar to it, all of them if several are.

    Returns ``words``, ``other`` and ``similarity``, at least ``least``. Two
    sets that similar share one of their rarest words, so sets meet through
    these alone and common words bring nobody together.
    """
    left, right = left.select("words").distinct(), right.select(F.col("words").alias("other")).distinct()
    frequency = right.select(F.explode("other").alias("_word")).groupBy("_word").agg(F.count(F.lit(1)).alias("_sets"))
    pairs = _rarest_words(left, "words", frequency, least).join(_rarest_words(right, "other", frequency, least), "_word").where(
        F.size("other") >= F.size("words") * least - 1e-9).where(F.size("words") >= F.size("other") * least - 1e-9)
    similar = pairs.select("words", "other").distinct().withColumn("similarity", jaccard(F.col("words"), F.col("other"))).where(
        F.col("similarity") >= least)
    best = similar.groupBy("words").agg(F.max("similarity").alias("similarity"))
    return similar.join(best, ["words", "similarity"]).select("words", "other", "similarity")


def link_records(records: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """For each distinct ``words`` and ``tags`` of the records, the ``known`` record with the most similar words.

    Ties go to the more similar tags, then to the smallest ``id``, a whole number. Both tables
    have ``words`` and ``tags`` as sorted sets. Adds ``linked_id`` and
    ``similarity``; records without a known one at least that similar are left
    out. Known records that agree in both sets compete once, by their smallest id.
    """
    known = known.groupBy(F.col("words").alias("other"), F.col("tags").alias("other_tags")).agg(F.min("id").alias("id"))
    pairs = records.select("words", "tags").distinct().join(most_similar_sets(records, known.withColumnRenamed("other", "words"), least), "words")
    # The order as one number, the id in its last 20 digits: Spark keeps the least number in place, but would sort all pairs to compare structs.
    apart = F.round((1 - jaccard(F.col("tags"), F.col("other_tags"))) * 1e15).cast("decimal(16,0)")
    order = apart * F.lit(ID_ROOM) + (F.col("id").cast("decimal(20,0)") + F.lit(LEAST_ID))
    linked = (F.min(order) % F.lit(ID_ROOM) - F.lit(LEAST_ID)).cast("long")
    return pairs.join(known, "other").groupBy("words", "tags").agg(linked.alias("linked_id"), F.max("similarity").alias("similarity"))


def tags_by_words(labelled: DataFrame, unlabelled: DataFrame, least: float, prior: float = 5.0) -> DataFrame:
    """Tags for each distinct ``words`` set without any, learned from records that have ``words`` and ``tags``.

    A word brings a tag if at least ``least`` of the records with the word have
    it. ``prior`` records with the tag's overall share are added to each word's
    own, so that a rare word proves little. Tags are compared in lower case.
    """
    labelled = labelled.select("words", F.array_distinct(F.transform("tags", F.lower)).alias("tags"))
    totals = labelled.agg(F.count(F.lit(1)).alias("_all"))
    shares = labelled.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("_tagged")).join(F.broadcast(totals))
    words = labelled.select("tags", F.explode("words").alias("word"))
    seen = words.groupBy("word").agg(F.count(F.lit(1)).alias("_seen"))
    together = words.select("word", F.explode("tags").alias("tag")).groupBy("word", "tag").agg(F.count(F.lit(1)).alias("_both"))
    share = (F.col("_both") + prior * F.col("_tagged") / F.col("_all")) / (F.col("_seen") + prior)
    telling = together.join(seen, "word").join(shares, "tag").where(share >= least).select("word", "tag")
    asked = unlabelled.select("words").distinct().withColumn("word", F.explode("words"))
    return asked.join(telling, "word").groupBy("words").agg(F.array_sort(F.collect_set("tag")).alias("suggestion"))

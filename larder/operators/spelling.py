"""Correcting misspelt places by the gazetteer.

Names one edit apart are found by equality joins: if one character is
inserted, deleted or replaced between two names, they share a variant, that is
the name itself or the name with one character left out. So a name meets the
few names that it shares a variant with, never the whole gazetteer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import blank_to_null


def spaced_key(c: Column) -> Column:
    """Upper-cased, every run of white space turned into one space, trimmed; NULL if nothing is left."""
    return blank_to_null(F.trim(F.regexp_replace(F.upper(c), r"\s+", " ")))


def deletion_variants(name: Column) -> Column:
    """The name, and the name without each one of its characters."""
    without = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.array_append(without, name))


def one_edit_apart(names: DataFrame, known: DataFrame, name: str, within: str) -> DataFrame:
    """Rows of ``names`` with each ``known`` name of the same ``within`` that differs by exactly one character.

    The known name comes as ``_known``. Names of a length that no known name
    comes near drop out first, so very long ones get no variants.
    """
    near_lengths = known.select(within, F.explode(F.array(*[F.length(name) + d for d in (-1, 0, 1)])).alias("_length")).distinct()
    names = names.withColumn("_length", F.length(name)).join(near_lengths, [within, "_length"], "left_semi").drop("_length")
    variants = known.select(within, F.col(name).alias("_known"), F.explode(deletion_variants(F.col(name))).alias("_variant"))
    pairs = names.withColumn("_variant", F.explode(deletion_variants(F.col(name)))).join(variants, [within, "_variant"])
    return pairs.where(F.levenshtein(name, "_known", 1) == 1).drop("_variant").distinct()


def correct_places(places: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """What each (``city``, ``state``) most likely means, by a gazetteer of ``city`` and ``state``.

    Both sides come as :func:`spaced_key` makes them. The candidates are the
    gazetteer's places with the same city and state; else those of the state
    whose city is one edit away; else those of any state with the city.
    Returns the distinct places that have candidates, their number
    ``candidates``, and one of them as ``right_city`` and ``right_state``.
    """
    places = places.where("city is not null").distinct()
    gazetteer = gazetteer.where("city is not null and state is not null").distinct()
    here = ["city", "state"]
    alike = places.join(gazetteer, here, "left_semi").select(*here, F.lit(1).alias("step"), *[F.col(c).alias(f"right_{c}") for c in here])
    close = one_edit_apart(places, gazetteer, "city", "state").select(
        *here, F.lit(2).alias("step"), F.col("_known").alias("right_city"), F.col("state").alias("right_state"))
    elsewhere = places.join(gazetteer.withColumnRenamed("state", "right_state"), "city").select(
        *here, F.lit(3).alias("step"), F.col("city").alias("right_city"), "right_state")
    found = alike.unionByName(close).unionByName(elsewhere)
    steps = found.groupBy(*here, "step").agg(
        F.count(F.lit(1)).alias("candidates"), F.min("right_city").alias("right_city"), F.min("right_state").alias("right_state"))
    best = steps.groupBy(*here).agg(F.min_by(F.struct("candidates", "right_city", "right_state"), "step").alias("_best"))
    return best.select(*here, "_best.*")

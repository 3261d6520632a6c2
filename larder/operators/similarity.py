"""Near-duplicate sets by MinHash locality-sensitive hashing.

Identical sets are collapsed first, so a popular set is hashed once. Each
distinct set gets ``bands * rows`` MinHash values computed inside the row
(one ``xxhash64`` seed per value), and two sets become a candidate pair when
all values of at least one band agree. Candidates are verified with the exact
Jaccard index, so every returned pair is exact; with 20 bands of 5 rows a pair
at Jaccard 0.8 is missed with probability about 4e-4.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.sources.sinks import materialize


def minhash(items: Column, n: int) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                       lambda i: F.array_min(F.transform(items, lambda t: F.xxhash64(t, i))))


def jaccard(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def similar_sets(df: DataFrame, key: str, items: str, threshold: float, bands: int = 20,
                 rows: int = 5) -> DataFrame:
    """Pairs (``key_a`` < ``key_b``) whose item sets have Jaccard >= ``threshold``.

    Each distinct set has a number, which stands for it until candidates are
    verified. Steps are written down, so that joins are planned by real sizes:
    a set's many bands and keys look far smaller in a plan than they are.
    """
    sets = df.select(key, F.array_sort(F.array_distinct(F.col(items))).alias("_s"))
    distinct = materialize(sets.groupBy("_s").agg(F.min(key).alias("_set")))
    keys = materialize(sets.join(distinct.hint("merge"), "_s").select("_set", key))
    banded = materialize(distinct.select("_set", F.size("_s").alias("_n"), minhash(F.col("_s"), bands * rows).alias("_mh")).select("_set", "_n", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda j: F.xxhash64(F.slice(F.col("_mh"), j * rows + 1, rows)))).alias("_band", "_h")))
    a, b = (banded.withColumnsRenamed({"_set": side, "_n": f"{side}n"}) for side in ("_a", "_b"))
    near_size = F.least("_an", "_bn") >= threshold * F.greatest("_an", "_bn") - 1e-9
    cand = a.join(b.hint("merge"), ["_band", "_h"]).where("_a < _b").where(near_size).select("_a", "_b").distinct()
    left, right = (distinct.select(F.col("_set").alias(side), F.col("_s").alias(f"{side}s")) for side in ("_a", "_b"))
    close = materialize(cand.join(left.hint("merge"), "_a").join(right.hint("merge"), "_b").select(
        "_a", "_b", jaccard(F.col("_as"), F.col("_bs")).alias("jaccard")).where(F.col("jaccard") >= threshold))
    left, right = (keys.select(F.col("_set").alias(side), F.col(key).alias(f"{side}k")) for side in ("_a", "_b"))
    across = close.join(left.hint("merge"), "_a").join(right.hint("merge"), "_b").select(
        F.least("_ak", "_bk").alias(f"{key}_a"), F.greatest("_ak", "_bk").alias(f"{key}_b"), "jaccard")
    same = left.join(right.hint("merge"), F.col("_a") == F.col("_b")).where("_ak < _bk").select(
        F.col("_ak").alias(f"{key}_a"), F.col("_bk").alias(f"{key}_b"), F.lit(1.0).alias("jaccard"))
    return across.unionByName(same)

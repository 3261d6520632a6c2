"""Combinations of items that many baskets hold, and how many sets of another table hold each."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.sinks import materialize


def frequent_bundles(baskets: DataFrame, items: str, least: int, least_share: float) -> DataFrame:
    """Every set of two or more items that at least ``least`` and ``least_share`` of all baskets hold.

    ``items`` lists each item of a basket once. Sets of any size are found by
    parallel frequent-pattern growth: baskets are dealt to groups of items and
    merged to prefix trees there, so no candidate sets are listed. Returns
    ``bundle``, in ascending order, and ``baskets``, the number that hold it.
    """
    total = baskets.count()
    needed = max(least, math.ceil(Fraction(str(least_share)) * total))
    # Half a basket less than needed, so that no rounding of the share misses a set that just reaches it.
    model = FPGrowth(itemsCol=items, minSupport=min(1.0, (needed - 0.5) / max(1, total))).fit(baskets)
    return model.freqItemsets.where((F.size("items") > 1) & (F.col("freq") >= needed)).select(
        F.array_sort("items").alias("bundle"), F.col("freq").alias("baskets"))


def count_supersets(bundles: DataFrame, bundle: str, members: DataFrame, set_id: str, item: str, column: str) -> DataFrame:
    """Adds to each distinct array ``bundle`` of distinct items the number of sets that hold all of them, 0 for an empty one.

    ``members`` has one row per ``set_id`` (an integer) and ``item``. Each
    item's sets form one bitmap per range of ids. A bundle looks only at the
    ranges where its rarest item occurs and keeps the bits that all its items
    share there, so it never meets single sets, and common items cost little
    beside a rare one.
    """
    bitmaps = materialize(members.groupBy(F.col(item).alias("_item"), F.bitmap_bucket_number(set_id).alias("_range")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(set_id)).alias("_bits")))
    frequency = bitmaps.groupBy("_item").agg(F.sum(F.bitmap_count("_bits")).alias("_sets"))
    # Long bundles travel once; the digest stands for them in all joins.
    keyed = bundles.withColumn("_key", F.sha2(F.to_json(bundle), 256))
    items = keyed.select("_key", F.size(bundle).alias("_size"), F.explode(bundle).alias("_item"))
    rarest = items.join(frequency, "_item").groupBy("_key", "_size").agg(
        F.count(F.lit(1)).alias("_known"), F.min_by("_item", F.struct("_sets", "_item")).alias("_item")).where("_known = _size")
    ranges = rarest.join(bitmaps.select("_item", "_range"), "_item").select("_key", "_size", "_range")
    shared = items.drop("_size").join(ranges, "_key").join(bitmaps, ["_item", "_range"]).groupBy("_key", "_range", "_size").agg(
        F.count(F.lit(1)).alias("_held"), F.bitmap_and_agg("_bits").alias("_bits")).where("_held = _size")
    counts = shared.groupBy("_key").agg(F.sum(F.bitmap_count("_bits")).alias("_count"))
    return keyed.join(counts, "_key", "left").withColumn(column, F.coalesce("_count", F.lit(0)).cast("long")).drop("_key", "_count")

"""Sketch-based estimates and stratified sampling.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``): they are
built per task, merged on the reduce side and stay a few kilobytes whatever the
input size, and for small cardinalities they keep exact hash lists, so small
counts come out exact. Quantiles use ``percentile_approx`` (a Greenwald-Khanna
summary), also mergeable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def approx_distinct(c: Column, lg_k: int = HLL_LG_K) -> Column:
    """Aggregate: HLL estimate of distinct non-NULL values, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_quantiles(c: Column, probs: list[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    return F.percentile_approx(c, probs, accuracy)


def stratified_sample(df: DataFrame, stratum: Column, fractions: dict, default: float | None,
                      seed: int) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    ``fractions`` maps stratum values to probabilities; ``default`` applies to
    every other stratum, the NULL stratum included. The draw depends only on
    the seed and the row's position, never on its content.
    """
    p = F.lit(default) if default is not None else F.lit(None).cast("double")
    for value, frac in fractions.items():
        p = F.when(stratum == F.lit(value), F.lit(frac)).otherwise(p)
    return df.where(F.rand(seed) < p)

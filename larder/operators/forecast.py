"""Daily demand of many items: each item's level and growth, with the weekdays' pattern of all.

An item's level is its weighted mean per day, and its growth the slope of a
weighted least-squares line; older days count less. Few events say little about
growth, so an item's slope is drawn towards that of all items together, the more
the fewer events it has. All of this needs two weighted sums per item.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Pattern:
    """What all items share: weekday factors (Monday first) and the sums of the least-squares line."""

    factors: list[float]
    weight: float
    middle: float
    spread: float
    growth: float


def _age(day: Column, start: dt.date) -> Column:
    return F.datediff(F.lit(start), day)


def shared_pattern(totals: dict[dt.date, float], start: dt.date, half_life: float) -> Pattern:
    """Fits the pattern to the totals per day before ``start``; a day without events between two others counts as zero."""
    days = [start - dt.timedelta(days=age) for age in range(1, (start - min(totals)).days + 1)]
    weights = {day: 0.5 ** ((start - day).days / half_life) for day in days}
    means = []
    for weekday in range(7):
        own = [day for day in days if day.weekday() == weekday]
        means.append(sum(weights[d] * totals.get(d, 0) for d in own) / sum(weights[d] for d in own) if own else None)
    known = [mean for mean in means if mean is not None]
    factors = [1.0 if mean is None else mean * len(known) / sum(known) for mean in means]
    expected = {day: weights[day] * factors[day.weekday()] for day in days}
    weight = sum(expected.values())
    middle = sum(e * (start - day).days for day, e in expected.items()) / weight
    spread = sum(e * ((start - day).days - middle) ** 2 for day, e in expected.items())
    level = sum(weights[day] * totals.get(day, 0) for day in days) / weight
    slope = sum(weights[day] * totals.get(day, 0) * (middle - (start - day).days) for day in days)
    return Pattern(factors, weight, middle, spread, slope / (spread * level) if spread > 0 else 0.0)


def forecast_counts(counts: DataFrame, item: str, start: dt.date, days: int = 7, half_life: float = 56.0,
                    growth_spread: float = 0.003) -> DataFrame:
    """Expected events of each item on each of the ``days`` from ``start``, as ``day`` and ``expected``.

    ``counts`` has ``day``, ``item`` and the number of events ``n``, without
    rows for days that had none; only days before ``start`` are used, and items
    without an event by then are left out. ``growth_spread`` says how far the
    items' growth per day usually lies from the common one. The totals per day
    are the only rows that come to the driver.
    """
    known = counts.where(F.col("day") < F.lit(start))
    totals = {row["day"]: row["n"] for row in known.groupBy("day").agg(F.sum("n").alias("n")).collect()}
    if not totals:
        return counts.limit(0).select(item, "day", F.lit(0.0).alias("expected"))
    shared = shared_pattern(totals, start, half_life)
    weighted = F.col("n") * F.pow(F.lit(0.5), _age(F.col("day"), start) / half_life)
    sums = known.groupBy(item).agg(F.sum(weighted).alias("events"), F.sum(
        weighted * (shared.middle - _age(F.col("day"), start))).alias("slope"))
    level = F.col("events") / shared.weight
    prior = 1 / growth_spread ** 2
    growth = (F.col("slope") + prior * shared.growth) / (level * shared.spread + prior)
    ahead = [start + dt.timedelta(days=i) for i in range(days)]
    expected = [F.struct(F.lit(day).alias("day"), F.greatest(F.lit(0.0), level * (1 + growth * (shared.middle + i)) * factor).alias("expected"))
                for i, (day, factor) in enumerate((day, shared.factors[day.weekday()]) for day in ahead)]
    return sums.select(item, F.inline(F.array(*expected)))

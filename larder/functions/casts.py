"""Rounding casts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to_long(x: Column) -> Column:
    """Round half away from zero, then to a 64-bit integer."""
    return F.round(x, 0).cast("long")


def to_money(x: Column, precision: int = 10) -> Column:
    """Cast to ``decimal(precision, 2)``, rounding half-up."""
    return F.round(x, 2).cast(f"decimal({precision},2)")

"""Text keys and normalisations shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_key(c: Column) -> Column:
    """Upper-cased and trimmed of outer spaces (tabs are kept)."""
    return F.trim(F.upper(c))


def title_key(c: Column) -> Column:
    """Title-cased on space-separated words, then trimmed of outer spaces."""
    return F.trim(F.initcap(c))


def lower_key(c: Column) -> Column:
    """Trimmed of outer spaces and lower-cased."""
    return F.lower(F.trim(c))


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def collapse_spaces(c: Column) -> Column:
    """Lower-cased, trimmed, with every run of white space collapsed to one space."""
    return F.trim(F.regexp_replace(F.lower(c), r"\s+", " "))

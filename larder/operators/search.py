"""Searching texts by their words through an inverted index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A word is a longest run of letters, combining marks and decimal digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def word_set(*texts: Column) -> Column:
    """Distinct lower-cased words of the texts, in ascending order; NULL texts hold none."""
    found = F.regexp_extract_all(F.lower(F.concat_ws("\n", *texts)), F.lit(WORD), F.lit(0))
    return F.array_sort(F.array_distinct(found))

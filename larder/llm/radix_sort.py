"""Ranks of rows by a composite key: a least-significant-digit radix sort across partitions.

Each pass is a stable counting sort by one digit. Rows are dealt to blocks of
neighbouring positions, counted by digit and block, and the running totals of
these counts say where each row goes. No task needs more than one block, however
many rows share a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.sources.sinks import materialize

DIGIT_BITS = 11
BLOCK_ROWS = 1_000_000


def digits_of(keys: list[Column], widths: list[int], digit_bits: int) -> list[Column]:
    """Digits of the composite key, least significant first; each key is cut into digits of about the same width."""
    digits = []
    for key, bits in zip(reversed(keys), reversed(widths)):
        step = -(-bits // max(1, -(-bits // digit_bits)))
        digits += [F.shiftright(key, at).bitwiseAND(F.lit((1 << step) - 1)) for at in range(0, bits, step or 1)]
    return digits


def counting_pass(rows: DataFrame, digit: Column, block_rows: int) -> DataFrame:
    """Moves ``_position`` to where a stable sort by ``digit`` puts each row."""
    rows = rows.withColumns({"_digit": digit, "_block": F.floor(F.col("_position") / block_rows)})
    cells = rows.groupBy("_digit", "_block").agg(F.count(F.lit(1)).alias("_rows"))
    totals = cells.groupBy("_digit").agg(F.sum("_rows").alias("_all"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)  # over one row a digit: never more than the digit has values
    totals = totals.select(F.col("_digit").alias("_own"), F.coalesce(
        F.sum("_all").over(before.partitionBy(F.lit(0)).orderBy("_digit")), F.lit(0)).alias("_smaller"))
    earlier = F.coalesce(F.sum("_rows").over(before.partitionBy("_digit").orderBy("_block")), F.lit(0))
    starts = cells.withColumn("_earlier", earlier).join(totals, F.col("_digit") == F.col("_own")).select(
        "_digit", "_block", (F.col("_smaller") + F.col("_earlier")).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy("_position")) - 1
    return rows.join(starts, ["_digit", "_block"]).withColumn("_position", F.col("_start") + place).drop("_digit", "_block", "_start")


def add_rank(rows: DataFrame, keys: list[Column], column: str = "rank", digit_bits: int = DIGIT_BITS,
             block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Adds each row's rank, counted from 1, in ascending order of the keys; one column of that name is replaced.

    The keys are integers, the first counts most, and NULL comes after all
    values. Rows with equal keys get neighbouring ranks in any order. ``rows``
    is read several times, so pass a stored table.
    """
    named = {f"_key{i}": key.cast("long") for i, key in enumerate(keys)}
    rows = rows.withColumns(named)
    limits = rows.agg(F.count(F.lit(1)), *[f(k) for k in named for f in (F.min, F.max)]).first()
    count, spans = limits[0], [((low or 0), (high or 0)) for low, high in zip(limits[1::2], limits[2::2])]
    shifted = {k: F.coalesce(F.col(k) - low, F.lit(high - low + 1)) for k, (low, high) in zip(named, spans)}
    rows = rows.withColumns(shifted).withColumn("_position", F.pmod(F.xxhash64(*named), F.lit(max(1, count))))
    for digit in digits_of([F.col(k) for k in named], [(high - low + 1).bit_length() for low, high in spans], digit_bits):
        rows = materialize(counting_pass(rows, digit, block_rows))
    return rows.withColumn(column, F.col("_position") + 1).drop("_position", *named)

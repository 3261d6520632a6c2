"""Per-group ranking, spreading ranks into columns, and ranked summaries.

``top_n_per_group`` is written as a window rank followed by a filter on it,
which Spark plans as ``WindowGroupLimit`` on both sides of the shuffle: each
map task keeps only its first ``n`` rows per group before anything moves, so a
very large group costs no more network than a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    ties: bool, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per group of ``keys`` under ``order``.

    With ``ties`` rows are ranked with ``rank`` (equal rows share a rank, gaps
    follow, so more than ``n`` rows may stay); otherwise ``row_number`` numbers
    them uniquely and ``order`` should be total.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    fn = F.rank() if ties else F.row_number()
    return df.withColumn(rank_col, fn.over(w)).where(F.col(rank_col) <= n)


def pivot_ranked(df: DataFrame, keys: Sequence[str], rank_col: str,
                 values: dict[str, Column | str], n: int, complete: bool,
                 extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Spread ranks ``1..n`` into columns, one row per group.

    ``values`` maps an output name template containing ``{i}`` to the column
    taken at rank ``i``. A rank that no row holds gives NULL; with
    ``complete`` groups missing any rank are dropped (tested on the ranks, so a
    NULL value at a present rank still counts).
    """
    rank = F.col(rank_col)
    aggs: list[Column] = list(extra_aggs)
    for i in range(1, n + 1):
        for template, value in values.items():
            v = F.col(value) if isinstance(value, str) else value
            aggs.append(F.max(F.when(rank == i, v)).alias(template.format(i=i)))
    if complete:
        aggs += [F.max((rank == i).cast("int")).alias(f"_has_{i}") for i in range(1, n + 1)]
    out = df.groupBy(*keys).agg(*aggs)
    if complete:
        have = [F.col(f"_has_{i}") == 1 for i in range(1, n + 1)]
        cond = have[0]
        for h in have[1:]:
            cond = cond & h
        out = out.where(cond).drop(*[f"_has_{i}" for i in range(1, n + 1)])
    return out


def joined_in_rank_order(rank_col: str, value: Column, sep: str = ", ") -> Column:
    """Aggregate: ``value`` as text joined by ``sep`` in ascending rank order."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(rank_col).alias("r"), value.cast("string").alias("v"))))
    return F.array_join(F.transform(pairs, lambda p: p["v"]), sep)


def summarize_top_lines(rank_col: str, date_col: str, order_key_col: str, price_col: str) -> list[Column]:
    """Aggregates summarising a group's kept lines: latest date, order keys in rank order, total price."""
    return [
        F.max(date_col).alias("last_order_date"),
        joined_in_rank_order(rank_col, F.col(order_key_col)).alias("order_numbers"),
        F.sum(price_col).cast("decimal(20,2)").alias("total_spent"),
    ]

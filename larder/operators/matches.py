"""Comparing many wanted sets of items with all sets of a table: how many share an item, and which share the most.

Every wanted set meets every set, so the work is the product of both counts.
It is kept small by comparing thousands of sets at once as rows of bits or
bytes. Both sides are dealt into parts, and a task compares one part with
another; no task holds a whole side and no pair of sets becomes a row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.sources.sinks import materialize

#: Sets and wanted sets that a task compares at most, about.
SETS, WANTED = 2 ** 18, 2 ** 16
#: Wanted sets compared at once, and the sets that they are compared with, as bits and as bytes.
ROWS, BITS, BYTES = 128, 2 ** 15, 2 ** 13


def _compare(wanted: DataFrame, members: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Deals out ``key`` and ``items`` of wanted sets, and ``id`` and ``item`` of members, and compares all parts."""
    wanted, members = materialize(wanted), materialize(members)
    parts = 1 + members.select("id").distinct().count() // SETS
    slices = 1 + wanted.count() // WANTED
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    lists = members.groupBy(F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part"), "item").agg(F.collect_list("id").alias("ids"))
    asked = wanted.withColumn("slice", F.pmod(F.xxhash64("key"), F.lit(slices)).cast("int")).withColumn("part", every(parts))
    # A fixed number of partitions, since the work is far larger than the rows that bring it.
    deal = lambda rows: rows.repartition(parts * slices, "part", "slice").groupBy("part", "slice")
    return deal(asked).cogroup(deal(lists.withColumn("slice", every(slices)))).applyInArrow(compare, schema)


def _codes(wanted: pa.Table, lists: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each size of wanted sets: their rows, and the places of their items in ``lists``; unknown items stand behind the last."""
    sets = wanted["items"].combine_chunks()
    sizes = pc.list_value_length(sets).to_numpy(zero_copy_only=False)
    codes = pc.index_in(sets.flatten(), lists["item"].combine_chunks()).fill_null(len(lists)).to_numpy(zero_copy_only=False)
    starts = np.cumsum(sizes) - sizes
    return [(rows, codes[starts[rows][:, None] + np.arange(size)]) for size in np.unique(sizes[sizes > 0]) for rows in [np.flatnonzero(sizes == size)]]


def _blocks(lists: pa.Table, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids in ascending order, ``width`` at a time, and for each item which of them have it; the last row is empty."""
    ids = lists["ids"].combine_chunks()
    item = np.repeat(np.arange(len(lists)), pc.list_value_length(ids).to_numpy(zero_copy_only=False))
    known, place = np.unique(ids.flatten().to_numpy(zero_copy_only=False), return_inverse=True)
    order = np.argsort(place, kind="stable")
    item, place = item[order], place[order]
    for at in range(0, len(known), width):
        low, high = np.searchsorted(place, [at, at + width])
        held = np.zeros((len(lists) + 1, width), np.uint8)
        held[item[low:high], place[low:high] - at] = 1
        yield known[at:at + width], held


def _count(wanted: pa.Table, lists: pa.Table) -> pa.Table:
    found = np.zeros(len(wanted), np.int64)
    if len(wanted) and len(lists):
        groups = _codes(wanted, lists)
        for _, held in _blocks(lists, BITS):
            bits = np.packbits(held, axis=1).view(np.uint64)
            for rows, codes in groups:
                for at in range(0, len(rows), ROWS):
                    now = codes[at:at + ROWS].T
                    either = bits[now[0]]
                    for code in now[1:]:
                        either |= bits[code]
                    found[rows[at:at + ROWS]] += np.bitwise_count(either).sum(1, dtype=np.int64)
    return pa.table({"key": wanted["key"], "found": found})


def count_sharing(wanted: DataFrame, members: DataFrame) -> DataFrame:
    """For each ``key`` with distinct ``items``, the number ``found`` of ids that have at least one of them.

    ``members`` holds distinct rows of ``id``, a whole number, and ``item``.
    """
    counted = _compare(wanted, members, _count, "key long, found long")
    return counted.groupBy("key").agg(F.sum("found").alias("found"))


def _best(wanted: pa.Table, lists: pa.Table, n: int) -> pa.Table:
    score, best = np.zeros((len(wanted), n), np.int32), np.zeros((len(wanted), n), np.int64)
    if len(wanted) and len(lists):
        groups = _codes(wanted, lists)
        for ids, held in _blocks(lists, BYTES):
            for rows, codes in groups:
                # Later ids lose ties, so a set whose n best share all of its items is done.
                open_rows = np.flatnonzero(score[rows, -1] < codes.shape[1])
                for at in range(0, len(open_rows), ROWS):
                    now = open_rows[at:at + ROWS]
                    shared = held[codes[now, 0]].astype(np.uint8 if codes.shape[1] < 256 else np.int32, copy=False)
                    for code in codes[now, 1:].T:
                        shared += held[code]
                    better = np.flatnonzero(shared.max(1) > score[rows[now], -1])
                    shared, now = shared[better], rows[now[better]]
                    scores, found = [score[now]], [best[now]]
                    for _ in range(min(n, len(ids))):
                        first = shared.argmax(1)[:, None]
                        scores.append(np.take_along_axis(shared, first, 1).astype(np.int32))
                        found.append(ids[np.minimum(first, len(ids) - 1)])
                        np.put_along_axis(shared, first, 0, 1)
                    scores, found = np.concatenate(scores, 1), np.concatenate(found, 1)
                    order = np.argsort(-scores, axis=1, kind="stable")[:, :n]
                    score[now], best[now] = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)
    row, place = np.nonzero(score)
    return pa.table({"key": wanted["key"].combine_chunks().take(pa.array(row)), "id": best[row, place], "score": score[row, place]})


def best_sharing(wanted: DataFrame, members: DataFrame, n: int) -> DataFrame:
    """For each ``key`` with distinct ``items``, the ``n`` ids that have most of them, ties to the smaller id.

    ``members`` is as in :func:`count_sharing`. Returns ``key``, ``rank``,
    ``id`` and ``score``, the number of shared items, at least 1.
    """
    found = _compare(wanted, members, lambda asked, lists: _best(asked, lists, n), "key long, id long, score int")
    order = Window.partitionBy("key").orderBy(F.col("score").desc(), F.col("id").asc())
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("key", "rank", "id", "score")

"""SimHash near-duplicates by vantage-point trees.

Fingerprints are partitioned by their Hamming distance to vantage points. At a
vantage point with radius m, those at distance m or less go left and those at
distance m - d + 1 or more go right, for a link distance d. By the triangle
inequality two fingerprints within d bits of each other then always share a
side, so every link is found inside one shard and no shard is compared with
another. The top of the tree is built from a bounded sample and deals the
shards to tasks; each task goes on splitting its shard the same way.
"""

from __future__ import annotations

from itertools import batched
from typing import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.columns import hashed_sample, read_docs, text_of
from larder.operators.graph import connected_components
from larder.sources.sinks import materialize

#: Fingerprints compared one with another at the tree's leaves.
LEAF = 2048
#: Fingerprints from which the shared top of the tree is built, and its most levels.
TREE_SAMPLE = 65_536
TREE_LEVELS = 12


def text_fingerprint(text: str, shingle_words: int = 3) -> int:
    """64-bit SimHash over the XXH64 hashes (seed 42) of a text's word shingles, repeats included.

    Words are parted by ASCII white space, and only A-Z are lower-cased. A text
    with fewer words is one shingle; a text without words has fingerprint zero.
    A bit is set if more than half of the hashes have it.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words))))))
    total, counts = 0, np.zeros(64, np.int64)
    for part in batched(map(lambda s: xxhash.xxh64_digest(s, 42), shingles), 65_536):
        bits = np.unpackbits(np.frombuffer(b"".join(part), np.uint8)).reshape(-1, 64)
        counts += bits.sum(0, dtype=np.int32)
        total += len(part)
    return int.from_bytes(np.packbits(counts * 2 > total).tobytes())


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and the fingerprint of its text (NULL: empty) as a signed 64-bit ``fingerprint``."""
    @F.arrow_udf("long")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = (text_fingerprint(t.as_py(), shingle_words) for t in texts)
            yield pa.array(np.fromiter(values, np.uint64, len(texts)).view(np.int64))

    return docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text_of(text)).alias("fingerprint"))


def _sides(points: np.ndarray, vantage: int, radius: int, distance: int) -> tuple[np.ndarray, np.ndarray]:
    away = np.bitwise_count(points ^ np.uint64(vantage))
    return away <= radius, away > radius - distance


def _vantage(points: np.ndarray) -> tuple[int, int]:
    """Of a few candidates the one whose distances spread widest, and their median."""
    away = [(np.bitwise_count(points ^ v), v) for v in points[:: max(1, len(points) // 8)][:8]]
    far, vantage = max(away, key=lambda x: x[0].std())
    return int(vantage), int(np.median(far))


def build_tree(sample: np.ndarray, levels: int, distance: int) -> list[tuple[int, int]]:
    """Vantage points and radii of a full binary tree; the children of node i are 2i + 1 and 2i + 2."""
    nodes, parts = [], [sample]
    for i in range(2 ** levels - 1):
        part = parts[i] if len(parts[i]) else np.zeros(1, np.uint64)
        nodes.append(_vantage(part))
        near, far = _sides(part, *nodes[i], distance)
        parts += [part[near], part[far]]
    return nodes


def _links(points: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Groups of linked points in one shard: a first point and all others that are reached from it."""
    if len(points) > LEAF:
        near, far = _sides(points, *_vantage(points), distance)
        if max(near.sum(), far.sum()) < 0.9 * len(points):
            yield from _links(points[near], distance)
            yield from _links(points[far], distance)
            return
    while len(points) > 1:
        first, points = points[0], points[1:]
        reached, waiting = [], [first]
        while waiting and len(points):
            near = np.bitwise_count(points ^ waiting.pop()) <= distance
            if near.any():
                reached.append(points[near])
                waiting.extend(points[near])
                points = points[~near]
        if reached:
            yield int(first), np.concatenate(reached)


def linked_pairs(distinct: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs ``src``, ``dst`` that connect all ``fingerprint`` values within ``distance`` bits of each other.

    Every group of linked fingerprints is connected by as many pairs as it has
    members at most per shard, never by all of its pairs.
    """
    levels = int(np.clip(np.ceil(np.log2(max(1, distinct.count()) / LEAF)), 0, TREE_LEVELS))
    sample = hashed_sample(distinct, "fingerprint", TREE_SAMPLE if levels else 0).toPandas()
    tree = build_tree(sample["fingerprint"].to_numpy(np.int64).view(np.uint64), levels, distance)

    @F.arrow_udf("array<int>")
    def shards(points: pa.Array) -> pa.Array:
        values = points.to_numpy().view(np.uint64)
        rows, at = np.arange(len(values)), np.zeros(len(values), np.int64)
        for _ in range(levels):
            nodes = np.array(tree, np.uint64)[at]
            away = np.bitwise_count(values[rows] ^ nodes[:, 0]).astype(np.int64)
            radius = nodes[:, 1].astype(np.int64)
            near, far = away <= radius, away > radius - distance
            rows = np.concatenate([rows[near], rows[far]])
            at = np.concatenate([2 * at[near] + 1, 2 * at[far] + 2])
        order = np.argsort(rows, kind="stable")
        ends = np.cumsum(np.bincount(rows, minlength=len(values)))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.array(at[order], pa.int32()))

    def link(shard: pa.Table) -> pa.Table:
        found = list(_links(shard["fingerprint"].to_numpy().view(np.uint64), distance))
        ends = [np.full(len(others), first, np.uint64) for first, others in found]
        return pa.table({"src": np.concatenate([np.zeros(0, np.uint64), *ends]).view(np.int64),
                         "dst": np.concatenate([np.zeros(0, np.uint64), *(others for _, others in found)]).view(np.int64)})

    return (distinct.select("fingerprint", F.explode(shards("fingerprint")).alias("shard"))
            .groupBy("shard").applyInArrow(link, "src long, dst long"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    distance: int = 2) -> DataFrame:
    """Groups documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns one row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id in its group. NULL and empty texts share
    fingerprint zero. Repeated rows come back as often as they occur; a NULL id
    stays NULL and is never chosen as a group's id unless no member has another.
    """
    prints = materialize(fingerprints(docs, doc_id, text, shingle_words))
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    links = materialize(linked_pairs(distinct.select("fingerprint"), distance))
    ends = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct()
    groups = connected_components(ends, links).withColumnRenamed("node", "fingerprint")
    firsts = distinct.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    ids = firsts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(firsts.join(ids, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, distance: int = 2) -> DataFrame:
    """The documents of which each is the first, by ``doc_id``, of its near-duplicate group; all columns stay."""
    groups = near_duplicates(docs, shingle_words=shingle_words, distance=distance)
    kept = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, at most two differing bits."""
    return near_duplicates(read_docs(spark, data_dir, "doc_id", "text"))

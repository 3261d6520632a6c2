"""Fill-in-the-middle transformation of texts of any length.

A text is cut at two of its units (lines, by default) into prefix, middle and
suffix, and written in another order behind markers, so that a model learns to
fill gaps. No task holds a whole text once it is cut: pieces of whole units
carry their place in the output, Spark brings the pieces of a text together in
that order, and they stream past. The way back sorts the same pieces again
within their partition.
"""

from __future__ import annotations

import hashlib
import io
import re
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.llm.columns import read_docs, text_of

LINE = r"[^\n]*\n|[^\n]+"
PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
#: Places of the three parts in the text and, by form, in the output.
SOURCE_ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}
OUTPUT_ORDER = {"psm": [PREFIX, SUFFIX, MIDDLE], "spm": [SUFFIX, PREFIX, MIDDLE]}
#: Characters of a piece; a longer unit is cut.
PIECE_CHARS = 65_536
PIECE_FIELDS = [T.StructField(name, kind) for name, kind in {
    "row": T.LongType(), "n": T.LongType(), "form": T.StringType(), "prefix_chars": T.LongType(), "middle_chars": T.LongType(),
    "position": T.IntegerType(), "last": T.BooleanType(), "piece": T.StringType()}.items()]


def as_batch(rows: list[dict], schema: T.StructType, like: pa.RecordBatch) -> pa.RecordBatch:
    """Rows as an Arrow batch; ``doc_id`` has the type it has in ``like``."""
    kinds = {"long": pa.int64(), "integer": pa.int32(), "string": pa.string(), "boolean": pa.bool_()}
    fields = [(f.name, like.schema.field("doc_id").type if f.name == "doc_id" else kinds[f.dataType.typeName()]) for f in schema]
    return pa.RecordBatch.from_pylist(rows, pa.schema(fields))


def arrange(text: str, draws: list[int], unit: re.Pattern, rate: int,
            spm_share: int) -> tuple[int, str, dict[str, tuple[int, int]], list[int]]:
    """Number of units, form, where each part lies in the text by its marker in output order, and the units' ends.

    The first two draws choose the cuts, the third whether the text is
    transformed at all (``rate`` percent are) and the fourth its form.
    """
    ends = [found.end() for found in unit.finditer(text)]
    if not text or any(marker in text for marker in MARKERS) or draws[2] % 100 >= rate:
        return len(ends), "plain", {"": (0, len(text))}, ends
    first, second = ([0, *ends][cut] for cut in sorted(draw % (len(ends) + 1) for draw in draws[:2]))
    parts = {PREFIX: (0, first), MIDDLE: (first, second), SUFFIX: (second, len(text))}
    form = "spm" if draws[3] % 100 < spm_share else "psm"
    return len(ends), form, {marker: parts[marker] for marker in OUTPUT_ORDER[form]}, ends


def in_pieces(text: str, start: int, end: int, ends: list[int], longest: int) -> Iterator[str]:
    """``text[start:end]`` in pieces of whole units, at least one; only a unit longer than ``longest`` is cut."""
    while end - start > longest:
        whole = bisect_right(ends, start + longest)
        upto = ends[whole - 1] if whole and ends[whole - 1] > start else start + longest
        yield text[start:upto]
        start = upto
    yield text[start:end]


def transform(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 7, rate: int = 100,
              spm_share: int = 50, unit: str = LINE, piece_chars: int = PIECE_CHARS) -> DataFrame:
    """The transformed texts, in pieces that stand in order within their partition.

    Each piece has its document's ``doc_id``, number of units ``n``, ``form``
    (``psm``, ``spm`` or ``plain``), ``prefix_chars`` and ``middle_chars``, the
    ``row`` it came from, its ``position`` and whether it is the ``last``. The
    draws come from the SHA-256 of ``<seed>:<doc_id>``, so a run repeats them.
    ``unit`` is a pattern whose matches cover every text.

    Empty and NULL texts, and those that hold a marker, stay plain. A NULL id
    counts as empty. Rows that repeat an id are kept apart and transformed one
    by one. Columns besides the two named ones are ignored.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema[doc_id].dataType), *PIECE_FIELDS, T.StructField("key", T.LongType())])
    pattern = re.compile(unit)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            made = []
            for doc in batch.to_pylist():
                draws = [int(doc["draws"][i:i + 8], 16) for i in range(0, 32, 8)]
                n, form, parts, ends = arrange(doc["text"], draws, pattern, rate, spm_share)
                sizes = {f"{name}_chars": None if form == "plain" else parts[part][1] - parts[part][0]
                         for name, part in (("prefix", PREFIX), ("middle", MIDDLE))}
                pieces = [marker * (i == 0) + piece for marker, (start, end) in parts.items()
                          for i, piece in enumerate(in_pieces(doc["text"], start, end, ends, piece_chars))]
                head = {"doc_id": doc["doc_id"], "key": doc["key"], "row": row, "n": n, "form": form, **sizes}
                made += [head | {"position": i, "last": i == len(pieces) - 1, "piece": piece} for i, piece in enumerate(pieces)]
                row += 1
            yield as_batch(made, schema, batch)

    content = text_of(text)
    source = docs.select(
        F.col(doc_id).alias("doc_id"), content.alias("text"), F.xxhash64(F.col(doc_id), content).alias("key"),
        F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256).alias("draws"))
    return source.mapInArrow(cut, schema).repartition("key").sortWithinPartitions("row", "position").drop("key")


def restore(pieces: DataFrame) -> DataFrame:
    """The original texts, rebuilt from the pieces of :func:`transform` alone, again in order within their partition.

    Markers are found in the output and taken out. ``output_sha256`` stands at
    the piece that ended a text's output and is NULL at the others.
    """
    schema = T.StructType([*pieces.schema]).add("part", "integer").add("output_sha256", "string")

    def unmark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, part = hashlib.sha256(), 0
        for batch in batches:
            made = batch.to_pylist()
            for piece in made:
                digest.update(piece["piece"].encode())
                marker = piece["piece"][:3]
                if piece["form"] != "plain" and marker in SOURCE_ORDER:
                    part, piece["piece"] = SOURCE_ORDER[marker], piece["piece"][3:]
                piece |= {"part": part, "output_sha256": digest.hexdigest() if piece["last"] else None}
                if piece["last"]:
                    digest, part = hashlib.sha256(), 0
            yield as_batch(made, schema, batch)

    return pieces.mapInArrow(unmark, schema).sortWithinPartitions("row", "part", "position")


def fold(pieces: DataFrame, column: str, start: Callable, add: Callable, finish: Callable) -> DataFrame:
    """One row per text: a string ``column`` made from its pieces in their order, and the columns that describe the text."""
    described = ["doc_id", "n", "form", "prefix_chars", "middle_chars", *{"output_sha256"}.intersection(pieces.columns)]
    schema = T.StructType([pieces.schema[c] for c in described]).add(column, "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, text, state, batch = None, {}, None, None
        for batch in batches:
            done = []
            for piece in batch.to_pylist():
                if piece["row"] != row:
                    done += [text | {column: finish(state)}] if text else []
                    row, state, text = piece["row"], start(), {c: piece[c] for c in described}
                state = add(state, piece["piece"])
                text |= {"output_sha256": piece["output_sha256"]} if piece.get("output_sha256") else {}
            yield as_batch(done, schema, batch)
        if text:
            yield as_batch([text | {column: finish(state)}], schema, batch)

    return pieces.mapInArrow(run, schema)


def _hashed(digest, piece: str):
    digest.update(piece.encode())
    return digest


def _written(text: io.StringIO, piece: str) -> io.StringIO:
    text.write(piece)
    return text


def digests(pieces: DataFrame, column: str) -> DataFrame:
    """SHA-256 of each text, taken piece by piece."""
    return fold(pieces, column, hashlib.sha256, _hashed, lambda digest: digest.hexdigest())


def texts(pieces: DataFrame, column: str = "text") -> DataFrame:
    """Each text as one string; a task holds one whole text at a time."""
    return fold(pieces, column, io.StringIO, _written, io.StringIO.getvalue)


def transformed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents transformed and restored: how each was cut, and the digests of its output and of the text rebuilt from it."""
    restored = restore(transform(read_docs(spark, data_dir, "doc_id", "text")))
    return digests(restored, "restored_sha256").select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256")

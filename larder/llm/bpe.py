"""Byte-level BPE encoding and decoding through a table of distinct words.

Each Arrow batch of texts is split into words and builds its table of distinct
words, encodes each of them once and joins the ids back to the texts by
position. Decoding joins ids to the vocabulary's pieces the same way. Nothing is
shuffled, and memory is bounded by one Arrow batch.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

from larder.llm.columns import read_docs, text_of

VOCABULARY_FILE = "byte_bpe_50k.json"
#: How byte-level vocabularies of this kind cut a text before merging bytes.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass(frozen=True)
class Vocabulary:
    """The bytes behind each id, in the order in which merges apply, and the special tokens' ids."""

    pieces: tuple[bytes, ...]
    special: dict[str, int]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Reads a byte-level tokenizer file (JSON); by default the 50k one in ``TOKENIZER_DIR``.

    Such files write a byte that prints as itself as that character, and the
    other bytes, in order, as the characters from U+0100 on.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        known = json.load(file)
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    to_byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in known["added_tokens"]}
    pieces = {i: bytes(to_byte[c] for c in piece)
              for piece, i in known["model"]["vocab"].items() if piece not in special}
    pieces |= {i: content.encode() for content, i in special.items()}
    return Vocabulary(tuple(pieces.get(i, b"") for i in range(max(pieces) + 1)), special)


def _byte_table(values) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


WHITE = _byte_table([*range(0x09, 0x0E), 0x20])
#: The white space that the pattern knows besides ASCII's.
OTHER_WHITE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
#: First bytes of characters that are never white space: printable ASCII and two-byte letters.
WORD_START = _byte_table([*range(0x21, 0x7F), *range(0xC3, 0xE0)])


def split_words(texts: pa.StringArray, special: dict[str, int]) -> tuple[pa.StringArray, np.ndarray]:
    """All words of the texts, each with the white-space character before it, and each text's end among them.

    A break before the last white-space character in front of a word is a break
    of the tokenizer's own pattern too, so encoding the words one by one gives
    the ids of the whole text. No break stands before what may be a special
    token, because white space in front of one belongs together.
    """
    start = WORD_START & ~_byte_table(content.encode()[0] for content in special)
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:bounds[-1]]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[:-2] = (WHITE[data[:-1]] & start[data[1:]]) if len(data) > 1 else False
    breaks[bounds] = True
    offsets = np.flatnonzero(breaks[bounds[0]:]) + bounds[0]
    words = pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), texts.buffers()[2])
    return words, np.searchsorted(offsets, bounds[1:])


def take_ragged(starts: np.ndarray, lengths: np.ndarray, values: np.ndarray,
                 rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``values`` of the given rows one after another, and where each row ends."""
    ends = np.cumsum(lengths[rows])
    total = int(ends[-1]) if len(ends) else 0
    places = np.repeat((starts[rows] - (ends - lengths[rows])).astype(np.int32), lengths[rows])
    places += np.arange(total, dtype=np.int32)
    return values[places], ends


def _encoding(vocabulary: Vocabulary) -> Encoding:
    special = set(vocabulary.special.values())
    ranks = {piece: i for i, piece in enumerate(vocabulary.pieces) if piece and i not in special}
    return Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=vocabulary.special)


def subword_table(vocabulary: Vocabulary, own: Encoding | None = None) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """Encoder of a table of words: how many ids each has, and all ids one after another."""
    own = own or _encoding(vocabulary)

    def encode_word(word: str) -> list[int]:
        return own.encode(word, allowed_special="all") if any(s in word for s in vocabulary.special) \
            else own.encode_ordinary(word)

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = list(map(encode_word, words))
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        return lengths, np.fromiter(chain.from_iterable(encoded), np.int32, int(lengths.sum()))
    return encode_words


def spaced_word_table(vocabulary: Vocabulary) -> Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]:
    """As ``subword_table``, for words without white space, each of them read with a space before it.

    The words are encoded together as one text: no subword reaches across a
    space, so each one that begins with a space begins a word. Words that hold
    white space other than ASCII's or a special token are encoded one by one.
    """
    own = _encoding(vocabulary)
    encode_words = subword_table(vocabulary, own)
    begins_word = np.array([piece[:1] == b" " for piece in vocabulary.pieces])

    def encode_spaced(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        plain = pc.invert(pc.match_substring_regex(words, OTHER_WHITE))
        for content in vocabulary.special:
            plain = pc.and_not(plain, pc.match_substring(words, content))
        together = words.filter(plain)
        text = pc.binary_join(pa.ListArray.from_arrays([0, len(together)], together), " ")[0].as_py()
        ids = np.array(own.encode_ordinary(" " + text) if len(together) else [], np.int32)
        lengths = np.diff(np.flatnonzero(begins_word[ids]), append=len(ids))
        if len(together) == len(words):
            return lengths, ids
        plain = plain.to_numpy(zero_copy_only=False)
        more, other = encode_words([" " + word for word in words.filter(pa.array(~plain)).to_pylist()])
        lengths, ids = np.append(lengths, more), np.append(ids, other)
        place = np.empty(len(words), np.int64)
        place[np.append(np.flatnonzero(plain), np.flatnonzero(~plain))] = np.arange(len(words))
        return lengths[place], take_ragged(np.cumsum(lengths) - lengths, lengths, ids, place)[0]
    return encode_spaced


def encode(docs: DataFrame, text: str = "text", ids: str = "ids", vocabulary: Vocabulary | None = None) -> DataFrame:
    """Adds the token ids of a text column as ``array<int>``, replacing a column of that name.

    NULL and empty texts get an empty array. Special tokens written out in a
    text get their own id, as the tokenizer does by default. Repeated rows are
    encoded alike, and all other columns pass through unchanged.
    """
    vocabulary = vocabulary or read_vocabulary()

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = subword_table(vocabulary)
        for texts in batches:
            words, last = split_words(texts, vocabulary.special)
            words = words.dictionary_encode()
            lengths, values = encoder(words.dictionary.to_pylist())
            values, ends = take_ragged(np.cumsum(lengths) - lengths, lengths, values, words.indices.to_numpy())
            yield pa.ListArray.from_arrays(pa.array(np.append(0, np.append(0, ends)[last]), pa.int32()), pa.array(values))

    return docs.withColumn(ids, token_ids(text_of(text)))


def decode(docs: DataFrame, ids: str = "ids", text: str = "text", vocabulary: Vocabulary | None = None) -> DataFrame:
    """Adds the text that a column of token ids stands for, replacing a column of that name.

    A NULL or empty array decodes to the empty text; ids outside the vocabulary
    and NULL ids add nothing; bytes that are not UTF-8 become U+FFFD.
    """
    pieces = (vocabulary or read_vocabulary()).pieces

    @F.arrow_udf("string")
    def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = pa.array([*pieces, b""], pa.binary())
        for rows in batches:
            wanted = rows.flatten().fill_null(-1).to_numpy()
            found = table.take(pa.array(np.where((wanted < 0) | (wanted >= len(pieces)), len(pieces), wanted)))
            last = np.cumsum(rows.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            _, ends, data = found.buffers()
            offsets = np.frombuffer(ends, np.int32)[np.append(0, last)] if len(found) else np.zeros(len(rows) + 1, np.int32)
            out = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), data])
            try:
                yield out.cast(pa.string())
            except pa.ArrowInvalid:
                yield pa.array([b.decode("utf-8", "replace") for b in out.to_pylist()], pa.string())

    return docs.withColumn(text, joined(F.coalesce(F.col(ids), F.array().cast("array<int>"))))


def round_trip_digests(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: its token count and the digests of its ids and decoded text."""
    vocabulary = read_vocabulary(tokenizer_path)
    encoded = encode(read_docs(spark, data_dir, "doc_id", "text"), vocabulary=vocabulary).drop("text")
    return decode(encoded, vocabulary=vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))

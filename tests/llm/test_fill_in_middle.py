"""Transformed texts equal plain string work, and the pieces alone give the original back."""

import hashlib
import re

import pytest

from larder.llm import fill_in_middle as fim


def plainly(doc_id, text, seed=7, rate=100, spm_share=50):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    first, second = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:first], units[first:second], units[second:]))
    spm = draws[3] % 100 < spm_share
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


@pytest.fixture(scope="module")
def rows(texts):
    odd = {60: "has <M> inside\nand more", 61: "\n\n\n", 62: "a\r\nb\rc\n", 63: "\n".join("line %d" % i for i in range(5_000))}
    return [*texts.items(), *odd.items(), (1, texts[1]), (1, "another text\nof the same id"), (None, "no id\nat all")]


@pytest.mark.parametrize("piece_chars,rate", [(65_536, 100), (50, 70)])
def test_output_and_restored_text(spark, rows, piece_chars, rate):
    docs = spark.createDataFrame([(i, t, "?", 0) for i, t in rows], "doc_id long, text string, form string, position int")
    pieces = fim.transform(docs, piece_chars=piece_chars, rate=rate)
    got = fim.texts(pieces, "output").select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output").collect()
    expected = [(i, *plainly(i, t, rate=rate)) for i, t in rows]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))
    restored = fim.texts(fim.restore(pieces), "text").collect()
    assert sorted(repr((r.doc_id, r.text)) for r in restored) == sorted(repr((i, t or "")) for i, t in rows)
    digests = {(r.output_sha256, r.restored_sha256) for r in fim.digests(fim.restore(pieces), "restored_sha256").collect()}
    assert digests == {tuple(hashlib.sha256(x.encode()).hexdigest() for x in (e[-1], t or "")) for e, (_, t) in zip(expected, rows)}


def test_pieces_are_whole_units_of_bounded_length():
    text = "ab\n" * 10 + "x" * 25 + "\nend"
    ends = [m.end() for m in re.finditer(fim.LINE, text)]
    pieces = list(fim.in_pieces(text, 3, len(text), ends, 10))
    assert "".join(pieces) == text[3:] and max(map(len, pieces)) <= 10
    assert pieces[:3] == ["ab\n" * 3] * 3 and list(fim.in_pieces(text, 3, 3, ends, 10)) == [""]


def test_empty_table_and_text_ids(spark, no_docs):
    assert fim.digests(fim.restore(fim.transform(no_docs)), "restored").count() == 0
    named = spark.createDataFrame([("a-1", "one\ntwo")], "name string, body string")
    row = fim.texts(fim.transform(named, "name", "body"), "output").first()
    assert (row.doc_id, row.output) == ("a-1", plainly("a-1", "one\ntwo")[-1])


def test_transformed_documents(spark, tmp_path, docs, texts):
    docs.coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in fim.transformed_documents(spark, str(tmp_path)).collect()}
    for doc_id, text in texts.items():
        *head, output = plainly(doc_id, text)
        assert found[doc_id] == (*head, *(hashlib.sha256(x.encode()).hexdigest() for x in (output, text or "")))

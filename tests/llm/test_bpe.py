import os

from tokenizers import Tokenizer

from larder.llm import bpe


def _reference():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))


def test_ids_equal_those_of_whole_texts_and_decode_to_them(spark, docs, texts):
    reference = _reference()
    rows = bpe.decode(bpe.encode(docs), text="back").collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == reference.encode(text, add_special_tokens=False).ids
        assert row.back == text


def test_special_tokens_and_white_space(spark):
    odd = ["foo  <|endoftext|>  bar<|endoftext|>", "\n\n\n<|endoftext|>\n", "a   b", "don't 'S it's", "<|endoftext", "< |"]
    rows = bpe.encode(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")).collect()
    reference = _reference()
    assert {r.text: r.ids for r in rows} == {t: reference.encode(t, add_special_tokens=False).ids for t in odd}


def test_odd_ids_decode_and_empty_tables_pass(spark, no_docs):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [None, -5, 10 ** 6, 64]), (4, [187])], "doc_id long, ids array<int>")
    assert {r.doc_id: r.text for r in bpe.decode(rows).collect()} == {1: "", 2: "", 3: "a", 4: "�"}
    assert bpe.decode(bpe.encode(no_docs)).count() == 0

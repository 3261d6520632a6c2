import pytest
from pyspark.sql import functions as F

from larder.llm import licenses, mixing


def _budgets(spark, rows, weights, budget, epochs=1.0):
    leaves = spark.createDataFrame(rows, "domain string, lang string, tokens long")
    return {(r.domain, r.lang): round(r.budget, 6)
            for r in mixing.leaf_budgets(leaves, ["domain", "lang"], weights, budget, epochs).collect()}


def test_shortages_go_to_siblings_before_ancestors(spark):
    rows = [("a", "en", 100), ("a", "fr", 10), ("b", "en", 500), ("b", None, 500)]
    assert _budgets(spark, rows, {}, 160) == {("a", "en"): 70, ("a", "fr"): 10, ("b", "en"): 40, ("b", None): 40}
    assert _budgets(spark, rows, {}, 400) == {("a", "en"): 100, ("a", "fr"): 10, ("b", "en"): 145, ("b", None): 145}
    assert _budgets(spark, rows, {("a",): 0.0, ("b", "en"): 3.0}, 400) == {
        ("a", "en"): 0, ("a", "fr"): 0, ("b", "en"): 300, ("b", None): 100}
    assert sum(_budgets(spark, rows, {}, 9999, 2.0).values()) == 2 * 1110


def test_leaves_take_whole_epochs_and_a_seeded_prefix(spark, no_docs):
    rows = [(i, "w " * 10, "big" if i < 90 else "small", "x") for i in range(100)] + [(100, None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, epoch string")
    mixed = mixing.mix(docs, ["source"], {(None,): 0.0}, share=0.9)
    sizes = {(r.source, r.epoch): r["count"] for r in mixed.groupBy("source", "epoch").count().collect()}
    # 900 words to share: "small" repeats its 100 words four times at most, "big" takes the other 500.
    assert {k: v for k, v in sizes.items() if k[0]} == {("big", 0): 50, **{("small", e): 10 for e in range(4)}}
    again = mixing.mix(docs, ["source"], {(None,): 0.0}, share=0.9)
    assert mixed.exceptAll(again).count() == 0
    assert mixing.mix_documents(no_docs).count() == 0


@pytest.mark.parametrize("text, found", [
    ("Intro here.\nReleased under the MIT license\nmore", {("MIT", 1)}),
    ("licensed UNDER the\nApache License, version 2.0", {("Apache-2.0", 0)}),
    ("Top\nCopyright (c) 2024 Jane Doe. Released under the MIT License. All of it is free to use.", {("MIT", 1)}),
    ("MIT is a place. The license of a car.", set()), ("", set()), (None, set())])
def test_licence_notices(spark, text, found):
    rows = spark.createDataFrame([(1, text, "?")], "doc_id long, text string, licenses string")
    assert {(x.license, x.line) for x in licenses.scan_licenses(rows).first().licenses} == found


def test_full_texts_headers_and_titles_name_their_licence():
    matcher = licenses.Matcher(licenses.TEMPLATES, 0.8, licenses.TITLES)

    def best(text):
        return max(matcher.find(text), key=lambda x: x["similarity"], default={"license": None})["license"]
    for name, text in licenses.TEXTS.items():
        assert best(f"Some words first.\nCopyright (c) 2024 Jane Doe\n{text}\nand some after") == name
        assert best(" ".join(text.split())) == name
    header = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    assert [best(header.format(kind)) for kind in ("", "Lesser ", "Affero ")] == ["GPL-3.0", "LGPL-3.0", "AGPL-3.0"]
    assert best("# MIT License\n\nhello") == "MIT" and best("// SPDX-License-Identifier: EPL-2.0") == "EPL-2.0"
    assert best("We talked about the MIT License and the weather.") is None


def test_pruned_search_equals_all_spans(spark, docs):
    matcher = licenses.Matcher(licenses.TEMPLATES, 0.8)
    text = "foo\nThis work is licensed under\nthe GNU General Public License, version 3.\nbar baz\nLicensed under CC BY-NC 4.0. ok"
    words, best = text.split(), {}
    templates = [(name, licenses.word_pairs(t)) for name, texts in licenses.TEMPLATES.items() for t in texts]
    for i in range(len(words)):
        for j in range(i + 1, len(words) + 1):
            pairs = licenses.word_pairs(" ".join(words[i:j]))
            for name, template in templates:
                score = licenses.dice(pairs, template)
                if score >= 0.8:
                    best[name] = max(best.get(name, 0), score)
    assert {x["license"]: x["similarity"] for x in matcher.find(text)} == best and "GPL-3.0" in best
    assert licenses.scan_licenses(docs).where(F.size("licenses") > 0).count() == 0

"""Main text of made-up pages: articles stay whole, everything around them goes."""

import html

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.page_text import extract_text, main_text, page_texts

PROSE = ["The harbour lay quiet that morning, and nobody expected the ferry to arrive before noon.",
         "Nobody, that is, but the keeper of the light, who had seen its smoke behind the islands.", "She waited."]
AROUND = """<nav><ul><li><a href=a>Home</a><li><a href=b>News</a></ul></nav><div class="cookie-notice">We use cookies to improve
 your visit, to measure what you read and to show you offers.</div>%s<div id="comments"><p>What a wonderful story, thank you
 very much for writing it!</p></div><aside>Most read this week in our travel pages</aside><form>Your address <input></form>
<div class="site-footer">All rights reserved, in all countries of this world</div>"""
BODY = "".join(f"<p>{p}</p>" for p in PROSE)


@pytest.mark.parametrize("page", [
    f"<article><h1>Ferry</h1>{BODY}</article>",
    f"<main><h1>Ferry</h1><div>{BODY}</div></main>",
    f'<div class="story"><h1>Ferry</h1><div>{BODY}</div></div>',
    f'<article class="post comments-open"><header><h1>Ferry</h1></header>{BODY}<section class="comments"><article>First!</article></section></article>',
    f'<h1>Ferry</h1>{BODY}<script>var t = "<p>no text</p>";</script><style>p {{}}</style><div hidden>unseen</div><!-- nor this -->',
])
def test_article_without_what_is_around_it(page):
    expected = " ".join(["Ferry", *PROSE])
    assert main_text(f"<html><head><title>T</title></head><body>{AROUND % page}</body></html>") == expected
    assert main_text(f"<title>T</title>{AROUND % page}") == expected


@pytest.mark.parametrize("page,expected", [
    (None, ""), ("", ""), ("<p> </p>", ""), ("no  tags &amp;\n at all", "no tags & at all"), ("<article>One</article>", "One"),
    ("<article><p>a<b>b</b>c<br>d<p>&lt;P&gt; &eacute;&#233;&nbsp;x<ul><li>e<li>f</ul>", "abc d <P> éé x e f"),
    ("<![if !IE]><p>a < b</p><![endif]><![CDATA[x]]></p></div>", "a < b"), ("<div>" * 5_000 + "deep", "deep"),
    ("<nav><a>left open</a><article>kept", "kept"), ("<p>" + "long " * 50_000, "long " * 49_999 + "long"),
])
def test_odd_pages(page, expected):
    assert main_text(page or "") == expected


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from(["<p>", "</p>", "<div class=ad>", "</div>", "<li>", "<a href=x>", "</a>", "<article>", "</article>", "<b>", "<!--",
                                 "<![", "&amp", "<script>", "</script>", "<table><td>", "text ", "<", "é", "]]>", "<title>"]), max_size=30))
def test_any_markup_is_read(parts):
    assert isinstance(main_text("".join(parts)), str)


@settings(max_examples=50, deadline=None)
@given(st.lists(st.text(st.characters(codec="utf-8", exclude_categories=["Cc", "Cs"]), max_size=40), max_size=8))
def test_every_block_of_an_article_stays(blocks):
    page = "<nav>menu</nav><article>" + "".join(f"<p>{html.escape(b)}</p>" for b in blocks) + "</article><footer>end</footer>"
    assert main_text(page) == " ".join(" ".join(blocks).split())


def test_extracted_column_and_table(spark, tmp_path):
    rows = [(1, "u", f"<article>{BODY}</article>", 5), (2, None, None, 6), (2, None, None, 6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    assert [r.text for r in extract_text(pages).orderBy("page_id").collect()] == [" ".join(PROSE), "", ""]
    assert extract_text(pages.limit(0)).count() == 0
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    assert sorted((r.page_id, r.n_chars) for r in page_texts(spark, str(tmp_path)).collect()) == [(1, len(" ".join(PROSE))), (2, 0), (2, 0)]

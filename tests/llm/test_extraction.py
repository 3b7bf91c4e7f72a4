"""Main text of web pages. All pages are made up for the test."""

from __future__ import annotations

import html
import os
import re

import pytest

from quotelake.llm import queries
from quotelake.llm.extraction import extracted_text, main_text
from tests.conftest import data_dir

# Page and its article.
CASES = {
    None: "",
    "": "",
    "<p></p>": "",
    "plain words &amp; no tags": "plain words & no tags",
    "<article><p>a<b>b</b>c<br>d\n\t e</p>f</article>": "abc d e f",
    "<body><nav>Menu</nav><article><h1>T</h1><p>x</p></article><footer>(c)</footer>": "T x",
    "<body><div class='ad big'>Buy now, now, now!</div><main>Few words</main>": "Few words",
    "<article><p>One<aside>Side</aside><p>Two<section id=comments><p>Nice, really!</section></article>": "One Two",
    "<article><header><h1>Title</h1></header>Text<footer>Tags</footer></article>": "Title Text",
    "<article>1 &lt; 2 &#169; <script>var t = '</p>';</script>a < b<!-- <p>no</p> --></article>": "1 < 2 © a < b",
    "<nav><a>never closed</a><article>Still read</article>": "Still read",
    "<form action=x><main><p>Wrapped by a form</main></form>": "Wrapped by a form",
    "<div class='page has-sidebar'><article>Beside it</article><div class=sidebar>Links</div></div>": "Beside it",
    "<div id=content-with-ads class=text-widget><p>Held by a builder</div>": "Held by a builder",
    "<article hidden>Old</article><article>New</article>": "New",
}


@pytest.mark.parametrize("page", CASES)
def test_small_pages(page):
    assert main_text(page) == CASES[page]


def test_without_article_elements_the_ratio_decides():
    text = "A sentence of some length, with a comma, that goes on; and on. " * 5
    page = f"""<div class=top><a href=/>Home</a> <a href=/b>Blog</a></div>
      <div class=x><h2>A title</h2><p>{text}</p><p>{text}</p><ul><li><a href=1>More of this</a></ul></div>
      <div>Copyright 2020</div>"""
    assert main_text(page) == " ".join(f"A title {text} {text}".split())


def test_very_long_and_deep_pages():
    assert main_text("<article>" + "<p>word" * 200_000).count("word") == 200_000
    assert main_text("<div>" * 5_000 + "deep").strip() == "deep"


def test_column_of_pages(spark):
    rows = spark.createDataFrame([(1, "<p>a"), (1, "<p>a"), (2, None)], "page_id long, html string")
    assert [r[0] for r in rows.select(extracted_text("html")).collect()] == ["a", "a", ""]
    assert rows.limit(0).select(extracted_text("html")).count() == 0


def test_articles_of_all_pages_are_whole(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(os.path.join(data_dir(), "sf0.01", "pages.parquet")).collect()}
    for row in queries.page_texts(spark, sf001).collect():
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1]
        want = " ".join(html.unescape(re.sub("<(?!/?b>)[^>]*>", " ", article).replace("<b>", "").replace("</b>", "")).split())
        assert (row.text, row.n_chars) == (want, len(want))

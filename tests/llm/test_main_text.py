"""Test main text extraction and boilerplate removal on synthetic pages with various layouts."""

import html
import re

import pyarrow.parquet as pq
import pytest

from salesmart.frames import create_small_df
from salesmart.llm.main_text import extract_main_text, main_text, query_main_texts
from tests.llm.examples import generate_text, with_clashing_columns

PARAGRAPHS = [
    f"{generate_text(20, seed)}, {generate_text(15, seed + 50)}." for seed in range(4)
] + ["Short"]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
ARTICLE = f"<h1>Title</h1>{BODY}<ul><li>one<li>two</ul>"
EXPECTED = " ".join(["Title", *PARAGRAPHS, "one two"])
LINKS_HTML = (
    "<ul>" + "<li><a href='/x'>Another story, right here.</a></li>" * 8 + "</ul>"
)
COMMENTS_HTML = (
    f"<div><b>Reader</b><p>{generate_text(25, 9)}, {generate_text(9, 8)}.</p></div>"
    * 12
)
COOKIE_NOTICE_HTML = "<p>We use cookies, as all do.</p>"

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE}
        <aside>{BODY}</aside><footer>{COOKIE_NOTICE_HTML}</footer></article><section>{COMMENTS_HTML}</section></main>
        <form>{COOKIE_NOTICE_HTML}<textarea>Write</textarea></form>""",
    "named": f"""<div id="page" class="has-sidebar"><div class="cookie-bar">{COOKIE_NOTICE_HTML}</div>
        <div class="post">{ARTICLE}<div class="adSlot">{COOKIE_NOTICE_HTML}</div></div>
        <div id="comments">{BODY * 3}</div><div role="complementary">{BODY}</div></div>""",
    "meaningless names": f"""<div class="w"><div class="x1">{LINKS_HTML}</div><div class="x2">{ARTICLE}
        <div class="x5">Buy now, pay later.</div></div><div class="x3">{COMMENTS_HTML}</div></div>""",
    "no names": f"<div>{LINKS_HTML}</div><div>{ARTICLE}</div><div>{COMMENTS_HTML}</div><div>{COOKIE_NOTICE_HTML}</div>",
    "no names in a wrapper": f"<div><div>{LINKS_HTML}</div><div>{ARTICLE}</div><div>{COOKIE_NOTICE_HTML}</div></div>",
    "flat": f"{LINKS_HTML}{ARTICLE.replace('ul>', 'ol>')}<div>All rights reserved.</div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE}<td>{COOKIE_NOTICE_HTML}<tr><td>{COOKIE_NOTICE_HTML}</table>",
    "one form around all": f"<form><div>{LINKS_HTML}</div><div>{ARTICLE}</div></form>",
    "misleading wrapper": f"<div class='content-sidebar-wrap'><main>{ARTICLE}</main>{COOKIE_NOTICE_HTML}</div>",
    "title apart": f"""<article><header class="entry-header"><h1><a href="/">Title</a></h1></header>
        <div class="text"><section>{BODY}</section><section><ol><li>one<li>two</ol></section></div>
        </article><div class="teasers"><article>{COOKIE_NOTICE_HTML}</article></div>""",
    "wrapped paragraphs": "<div>"
    + "".join(f"<div><p>{text}</p></div>" for text in ["Title", *PARAGRAPHS, "one two"])
    + f"</div><div>{COOKIE_NOTICE_HTML}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = "<head><title>Site</title><style>p{}</style><script>x='<p>a, b.</p>'</script></head>"
    page = f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
    assert main_text(page) == EXPECTED


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("<nav>Home</nav><!-- <p>no</p> -->", ""),
        ("plain  text", "plain text"),
        (
            "<p>un<b>bro</b>ken<br>line\n\t two<p>next</i></div>",
            "unbroken line two next",
        ),
        (
            "<p title='a>b'>&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute; 1 < 2",
            "<p> &amp; ééé 1 < 2",
        ),
        (
            "<P>a<span hidden>b<span>c</span>d</span>e <a href=x>f</a> g, h, i</P>",
            "ae f g, h, i",
        ),
        ("<![odd]><svg><text>x</text></svg><p>kept</p><script>never closed", "kept"),
    ],
)
def test_handles_markup_edge_cases(page, text):
    assert main_text(page) == text


def test_handles_long_and_deeply_nested_pages():
    assert main_text("<p>word, word.</p>" * 50_000) == " ".join(
        ["word, word."] * 50_000
    )
    assert main_text("<div>" * 50_000 + "deep") == "deep"


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(1, None, None), (None, "u", "<p>a</p>"), (2, "v", "﻿b"), (2, "v", "﻿b")]
    pages_df = create_small_df(spark, rows, "page_id long, url string, html string")
    pages_df = with_clashing_columns(pages_df).selectExpr("*", "1 AS text")
    expected = [(1, None, ""), (None, "u", "a"), (2, "v", "b"), (2, "v", "b")]
    assert list(map(tuple, extract_main_text(pages_df).collect())) == expected
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_sample_articles_with_and_without_semantic_tags(spark, sample_dir):
    results = {
        row.page_id: row for row in query_main_texts(spark, sample_dir).collect()
    }
    pages = pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    num_correct = 0
    for page in pages:
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        expected = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert results[page["page_id"]] == (
            page["page_id"],
            page["url"],
            expected,
            len(expected),
        )
        non_semantic_html = re.sub(
            r'(?<=[</])(article|nav|footer|div class="ad")>', "div>", page["html"]
        )
        num_correct += main_text(non_semantic_html) == expected
    assert num_correct > 0.9 * len(pages)

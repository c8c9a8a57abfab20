"""Tests for HTML text extraction. The pages are synthetic, including the malformed markup."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtide.llm.html_text import extract_main_text, main_text
from tagtide.llm.queries import page_texts
from tests.llm.corpus import prose
from tests.support import create_dataframe, collect_sorted_rows

BLOCKS = ["Title", prose(1, 80), "Short.", prose(2, 60)]
ARTICLE_HTML = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 3)}</a>' for n in range(12))
    + "</ul>"
)
COMMENTS_HTML = "".join(f"<article><p>{prose(n, 90)}</p></article>" for n in range(9))


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{LINKS_HTML}</div><div><h1>Title</h1>{ARTICLE_HTML}</div><div>{LINKS_HTML}© us</div>",
        f"<table><tr><td>{LINKS_HTML}<td><h2>Title</h2><div>{ARTICLE_HTML}</div><td>{LINKS_HTML}</table>",
        f"<header>Site</header><article><header><h1>Title</h1></header><div>{ARTICLE_HTML}</div>",
        f'<main><h1>Title</h1>{ARTICLE_HTML}<section id="userComments">{COMMENTS_HTML}</section></main>',
        f"<div>{prose(5, 70)}</div><article><h1>Title</h1>{ARTICLE_HTML}<div>{LINKS_HTML}</div></article>",
        f'<form><div class="has-sidebar"><h1>Title</h1>{ARTICLE_HTML}<aside>Aside</aside></div></form>',
        f'<h1>Title</h1><p hidden>No<p class="ad">Buy{ARTICLE_HTML}<form>Join <button>now</button></form>',
        f"<nav>{LINKS_HTML}</nav><div><h1>Title</h1><p>{BLOCKS[1]}</div><div><p>Short.<p>{BLOCKS[3]}",
        f'<div class="with-sidebar tag-ads"><h2>Title</h2>{ARTICLE_HTML}</div><div class="sidebar">More',
        f'<article class="comments-open"><h1>Title</h1>{ARTICLE_HTML}</article><ol id=replies>{COMMENTS_HTML}',
    ],
    ids="unmarked table nested comments notice wrapped bare parts modifier misnamed".split(),
)
def test_extracts_article_from_various_layouts(page):
    assert main_text(page).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("just  text", "just text"),
        ("<p>a&amp;b &lt;i&gt; &#233;&#x1F600;&nbsp;\n c<br>d</p>", "a&b <i> é😀 c d"),
        ('<p>un<b>broken</b> <a href="/">link</a>.', "unbroken link."),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- c --><p>a",
            "a",
        ),
        ("<p><b>never closed<p>b", "never closed\n\nb"),
        ("<div>a<p>b</p>c<hr>d</div></span></div>", "a\n\nb\n\nc\n\nd"),
        ("<![bogus]><p>a &#" + "9" * 5000 + ";", "a �"),
        ("<div>" * 5000 + "deep", "deep"),
        (f"<nav>{LINKS_HTML}</nav><footer>Only furniture</footer>", ""),
    ],
    ids=lambda value: value[:12],
)
def test_converts_markup_to_plain_text_blocks(page, text):
    assert main_text(page) == text


TAGS = "p li td tr div a nav form svg h1 article script".split()
HTML_FRAGMENTS = [
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
    "<a href=x>",
    *"<>&! x[",
]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_normalizes_whitespace_in_malformed_html(page):
    assert all(
        block == " ".join(block.split()) for block in main_text(page).split("\n\n")
    )


def test_extracts_full_article_from_stored_pages(spark, data_dir):
    expected = []
    for page_id, url, page in collect_sorted_rows(
        pq.read_table(f"{data_dir}/pages.parquet")
    ):
        parts = re.split(
            "<p>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", "", part)).split()) for part in parts
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(page_texts(spark, data_dir)) == expected


def test_handles_edge_case_rows(spark):
    long_text = prose("long", 100_000)
    rows = [
        (None, None, "clash"),
        (1, "", None),
        *[(2, f"<p>{long_text}", "clash")] * 2,
    ]
    pages = create_dataframe(spark, "page_id BIGINT, html STRING, text STRING", rows)
    assert collect_sorted_rows(extract_main_text(pages)) == [
        (None, ""),
        (1, ""),
        (2, long_text),
        (2, long_text),
    ]
    assert collect_sorted_rows(extract_main_text(pages.limit(0))) == []

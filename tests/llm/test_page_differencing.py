"""Tests for main text extraction using markup and diffs between neighbouring pages.

All pages in this file, including the malformed ones, are synthetic.
"""

import html
import re
from functools import cache

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.html_lines import LineRole, extract_text_lines
from tallyhouse.llm.page_differencing import (
    longest_common_subsequence,
    extract_main_text,
)
from tallyhouse.llm.tables import PAGES, read_corpus
from tallyhouse.sources.tables import create_control_df
from tests.llm.support import to_sorted_tuples


def run_extraction(spark, rows, **options):
    pages_df = create_control_df(spark, rows, "page_id long, url string, html string")
    conflicting_df = pages_df.selectExpr("*", "1 AS text", "2 AS lines", "3 AS page")
    actual = extract_main_text(conflicting_df, **options).collect()
    assert all(row.n_chars == len(row.text) for row in actual)
    return to_sorted_tuples((row.page_id, row.text) for row in actual)


def make_plain_page(section, *article_lines):
    lines = [
        "Home",
        f"More {section}",
        *article_lines,
        f"{section} desk",
        "All rights reserved",
    ]
    return "".join(f"<div>{line}</div>" for line in lines)


def test_removes_unmarked_boilerplate_by_diffing_nearest_page(spark):
    rows = [
        (1, "http://a.test/news/1", make_plain_page("news", "First", "Home")),
        (2, "http://A.test/news/2", make_plain_page("news", "Second")),
        (3, "http://a.test/news/2?ref=feed", make_plain_page("news", "Second")),
        (4, "http://a.test/sport/1", make_plain_page("sport", "Third")),
        (5, "http://a.test/sport/2", make_plain_page("sport", "Fourth")),
        (6, "http://a.test/sport/2/print", make_plain_page("sport", "Fourth")),
        (7, "http://a.test/sport/3", make_plain_page("sport", "Fifth")),
        (8, "http://b.test/news/1", make_plain_page("news", "Alone")),
    ]
    assert run_extraction(spark, rows) == [
        (1, "First Home"),
        (2, "Second"),
        (3, "Second"),
        (4, "Third"),
        (5, "Fourth"),
        (6, "Fourth"),
        (7, "Fifth"),
        (8, "Home More news Alone news desk All rights reserved"),
    ]


def test_host_with_many_pages(spark):
    rows = [
        (i, f"http://a.test/{i}", make_plain_page("news", f"Story {i}"))
        for i in range(2000)
    ]
    assert run_extraction(spark, rows) == to_sorted_tuples(
        (i, f"Story {i}") for i in range(2000)
    )


def test_markup_overrides_differencing_only_if_trusted(spark):
    template = "<div class=ad>Buy {0}</div><article><p>Quote<p>Own {0}</p><div>Print</div></article>"
    rows = [(i, f"http://a.test/{i}", template.format(i)) for i in (1, 2)]
    assert run_extraction(spark, rows) == [(1, "Quote Own 1"), (2, "Quote Own 2")]
    assert run_extraction(spark, rows, trust_markup=False) == [
        (1, "Buy 1 Own 1"),
        (2, "Buy 2 Own 2"),
    ]


def test_edge_cases(spark):
    long_page = "<p>word</p>" * 50000
    rows = [
        (1, "http://a.test/", None),
        (2, "http://a.test/", ""),
        (None, None, "<p>x"),
        (3, "junk", "<p>x"),
        (4, "http://b.test/", "<p>😀"),
        (4, "http://b.test/", "<p>😀"),
        (5, "http://c.test/", long_page),
    ]
    assert run_extraction(spark, rows) == to_sorted_tuples(
        [
            (1, ""),
            (2, ""),
            (None, "x"),
            (3, "x"),
            (4, "😀"),
            (4, "😀"),
            (5, " ".join(["word"] * 50000)),
        ]
    )
    assert run_extraction(spark, []) == []


def test_extracts_articles_from_sample_pages(spark, medium_data):
    expected = []
    for page in read_corpus(spark, medium_data, PAGES).collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert to_sorted_tuples(
        queries.page_texts(spark, medium_data).collect()
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<title>T</title><script>a = '</p>'</script><style>p{}</style><p>a<!-- <p>b -->c",
            "ac",
        ),
        ("<p>un<b>bro</b>ken<br>next\n  line</p>", "unbroken next line"),
        ("<p>1 < 2 &amp;lt; &#x1F600; &eacute; &#0065;", "1 < 2 &lt; 😀 é A"),
        ("<p title='a > b'>x</p><P CLASS=\"cookie-notice\">y", "x"),
        (
            "<header>Site</header><article><header><h1>T</h1></header><p>x<footer>f",
            "T x",
        ),
        (
            "<main><p>x</p><div id=readerComments><article>c</article></div></main><p>y",
            "x",
        ),
        (
            "<form><article><p>x</p><form><label>Name</label></form></article></form>",
            "x",
        ),
        ("<div class='has-sidebar'><p>x</p><aside>y</aside><p hidden>z</div></b>", "x"),
        ("<ul><li class=ad>a<li>b</ul><svg/><p>c", "b c"),
        ("<div class=content-sidebar-wrap><main>x</main><div>y</div></div>", "x"),
        ("<p>x<script>never closed", "x"),
        pytest.param(
            "<div>" * 10**5 + "deep" + "</b>" * 10**5 + "<a " * 10**5, "deep", id="deep"
        ),
        pytest.param("&#" + "9" * 5000 + ";", "\ufffd", id="huge reference"),
    ],
)
def test_extracts_text_from_markup(page, text):
    assert (
        " ".join(
            line
            for line, role in extract_text_lines(page)
            if role != LineRole.FURNITURE
        )
        == text
    )


@given(*[st.lists(st.integers(0, 5), max_size=14)] * 2)
def test_longest_common_subsequence_is_valid_and_optimal(left, right):
    @cache
    def lcs_length(i, j):
        if i == len(left) or j == len(right):
            return 0
        diagonal = (left[i] == right[j]) + lcs_length(i + 1, j + 1)
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1), diagonal)

    indices = longest_common_subsequence(left, right)
    right_iter = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lcs_length(0, 0)
    assert all(left[i] in right_iter for i in indices)

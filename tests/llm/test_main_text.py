"""Tests for HTML block parsing, suffix arrays and boilerplate removal. All pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.html_blocks import html_blocks
from forecourt.llm.main_text import extract_main_text
from forecourt.llm.queries import page_texts
from forecourt.llm.suffix_array import (
    substring_document_frequencies,
    build_suffix_array,
)
from forecourt.session import create_local_dataframe
from forecourt.sources.tables import read_table_with_file_schema
from tests.comparing import assert_rows_equal
from tests.llm.corpus import collect_by_id, generate_text, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
MENU = generate_text("menu", 12)
LEGAL = generate_text("legal", 90)


def extract_page_texts(spark, *pages_by_host, **options):
    rows = [
        (f"http://h{n}.test/", page)
        for n, pages in enumerate(pages_by_host)
        for page in pages
    ]
    pages_df = create_local_dataframe(
        spark, [(n, *row) for n, row in enumerate(rows)], SCHEMA
    )
    texts = collect_by_id(extract_main_text(pages_df, **options), "text")
    return [texts[n] for n in range(len(rows))]


def wrap_in_divs(*blocks):
    return "".join(f"<div>{block}</div>" for block in blocks)


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=5), st.integers(1, 4)
)
def test_suffix_array_and_document_frequencies_match_brute_force(streams, length):
    tokens = [token for stream in streams for token in stream]
    doc_ids = np.array([n for n, stream in enumerate(streams) for _ in stream], int)
    suffix_array = build_suffix_array(np.array(tokens, int))
    assert suffix_array.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )
    ngrams_by_doc = [
        {tuple(s[start : start + length]) for start in range(len(s) - length + 1)}
        for s in streams
    ]
    actual = zip(
        *substring_document_frequencies(np.array(tokens, int), doc_ids, length),
        strict=True,
    )
    assert sorted(
        (tuple(tokens[start : start + length]), count) for start, count in actual
    ) == sorted(
        (ngram, sum(ngram in ngrams for ngrams in ngrams_by_doc))
        for ngram in set().union(*ngrams_by_doc)
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a <B>b</B>c\n\t d<p>e<br>f", ["a bc d", "e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x41;&nbsp;&bogus; 1 < 2",
            ["<p> &amp; éA &bogus; 1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p>"</SCRIPT>a<!-- <p>b -->c<style>p{}</style>',
            ["ac"],
        ),
        ("<a title=\"x > y\" href='>'>a</a></div></p>b<script>never ends", ["a", "b"]),
        (
            '<p>a<span class="ad">b</span><button>c</button><i hidden>d</i><svg/>e',
            ["ae"],
        ),
        ("<div>" * 20_000 + "deep" + "</b>" * 20_000 + "<a " * 20_000, ["deep"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
    ],
    ids=["blocks", "references", "code", "broken", "hidden", "deep", "overlong"],
)
def test_parses_html_into_text_blocks(page, blocks):
    assert [block.text for block in html_blocks(page)] == blocks


def test_detects_per_host_boilerplate_from_repetition_alone(spark):
    articles = [generate_text(n) for n in range(6)]
    first_host_pages = [
        wrap_in_divs(MENU, article, "Short line.", LEGAL) for article in articles[:1]
    ]
    first_host_pages += [wrap_in_divs(MENU, article, LEGAL) for article in articles[1:]]
    texts = extract_page_texts(
        spark, first_host_pages, [wrap_in_divs(LEGAL, generate_text("other"))]
    )
    assert texts == [
        articles[0] + "\nShort line.",
        *articles[1:],
        f"{LEGAL}\n{generate_text('other')}",
    ]


@pytest.mark.parametrize("shard_pages", [2, 500])
def test_removes_low_frequency_boilerplate_regardless_of_shard_size(spark, shard_pages):
    articles = [generate_text(n) for n in range(60)]
    teaser = generate_text("teaser", 20)
    pages = [
        wrap_in_divs(MENU, text, teaser * (n % 30 == 0))
        for n, text in enumerate(articles)
    ]
    assert extract_page_texts(spark, pages, shard_pages=shard_pages) == articles


def test_removes_low_frequency_boilerplate_on_large_host(spark):
    articles = [generate_text(n) for n in range(4000)]
    teaser = generate_text("teaser", 20)
    notice = generate_text("n", 20)
    pages = [
        wrap_in_divs(MENU, text, teaser * (n % 2000 == 0), notice * (n % 125 == 1))
        for n, text in enumerate(articles)
    ]
    assert extract_page_texts(spark, pages) == articles


def test_removes_site_wide_block_with_low_frequency_suffix(spark):
    articles = [generate_text(n) for n in range(300)]
    notice = generate_text("notice", 30)
    pages = [
        f"<article><p>{text}<p>{notice} {generate_text(('author', n // 2), 9)}</article>"
        for n, text in enumerate(articles)
    ]
    assert extract_page_texts(spark, pages) == articles


def test_preserves_text_of_duplicate_pages(spark):
    articles = [generate_text(max(n, 2)) for n in range(10)]
    semantic_pages = [
        f"<nav>{MENU}</nav><article><p>{LEGAL}<p>edit {n}</article>" for n in range(12)
    ]
    plain_pages = [wrap_in_divs(MENU, text) for text in articles]
    texts = extract_page_texts(
        spark, plain_pages, semantic_pages, [wrap_in_divs(LEGAL)] * 3
    )
    assert texts == articles + [f"{LEGAL}\nedit {n}" for n in range(12)] + [LEGAL] * 3


def test_preserves_quotes_in_articles_but_removes_site_wide_boilerplate(spark):
    bodies = [
        [generate_text(n), *[generate_text("quote")] * (n % 2)] for n in range(12)
    ]
    pages = [f"<article>{wrap_in_divs(*body, MENU)}</article>" for body in bodies]
    assert extract_page_texts(spark, pages) == ["\n".join(body) for body in bodies]


@pytest.mark.parametrize("shard_pages", [3, 50, 500])
def test_removes_section_wide_boilerplate_only_within_that_section(spark, shard_pages):
    notice = generate_text("notice", 20)
    short_notice = generate_text("short notice", 10)
    cases = [("en", [generate_text(n)], [notice]) for n in range(150)]
    cases += [
        ("de", [generate_text(n), *[notice] * (n % 10 == 0)], [])
        for n in range(150, 290)
    ]
    cases += [("fr", [generate_text(n)], [short_notice]) for n in range(290, 299)]
    cases += [("copies", [generate_text("copy")], [])] * 10
    rows = [
        (
            n,
            f"http://h.test/{section}/{n}",
            f"<article>{wrap_in_divs(*body, *boilerplate, MENU)}</article>",
        )
        for n, (section, body, boilerplate) in enumerate(cases)
    ]
    result = extract_main_text(
        create_local_dataframe(spark, rows, SCHEMA), shard_pages=shard_pages
    )
    assert collect_by_id(result, "text") == {
        n: "\n".join(body) for n, (_, body, _) in enumerate(cases)
    }


def test_removes_non_repeating_boilerplate_based_on_markup(spark):
    page = (
        '<body class="sidebar"><header><h1>Site</h1></header><div class="has-sidebar"><main>'
        '<div id="cookie-notice">Cookies</div><article><header><h1>Title</h1><p>Byline</header>'
        '<p class="ad">Buy<p>Body<form>Mail</form><h2 id="related">Related work</h2>'
        '<section class="comments"><article><h3>Reader</h3>First!</article></section></article>'
        "</main><aside><article>Teaser</article></aside></div><div>Stray</div><footer>End</footer>"
    )
    assert extract_page_texts(spark, [page]) == ["Title\nBody\nRelated work"]


def test_single_page_without_article_drops_link_lists_but_keeps_inline_links(spark):
    page = (
        '<div><a href="/">Home</a> | <A HREF="/n"><b>News</b></A></div><p class="cookieBar">Ok</p>'
        '<h1><a href="/t">Title</a></h1><p>Read <a href="/r">the report</a> today.</p>'
        '<h2><a name="more">More</a></h2><ul><li><a href="/o">Other story</a></ul>'
        '<a href="/never-closed"><p>Last words'
    )
    assert extract_page_texts(spark, [page]) == [
        "Title\nRead the report today.\nMore\nLast words"
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_text = generate_text("long", 150_000)
    rows = [
        (1, None, None),
        (None, "", ""),
        (2, "x://a", "<nav>a</nav>"),
        (3, "x://b", long_text),
    ]
    rows += [(4, "x://c", "<p>twice"), (4, "x://c", "<p>twice"), (5, "x://d", None)]
    pages = with_conflicting_columns(
        create_local_dataframe(spark, rows, SCHEMA), "text", "host", "shard", "blocks"
    )
    texts = ["", "", "", long_text, "twice", "twice", ""]
    assert_rows_equal(
        extract_main_text(pages),
        [(*r[:2], t) for r, t in zip(rows, texts, strict=True)],
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def test_extracts_exact_article_text_from_stored_pages(spark, large_data_dir):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search(r"(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(block.replace("<b>", "")).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        return text, len(text)

    pages = collect_by_id(
        read_table_with_file_schema(spark, large_data_dir, "pages"), "html"
    )
    actual = collect_by_id(page_texts(spark, large_data_dir), "text", "n_chars")
    assert [
        page_id
        for page_id in pages
        if actual[page_id] != extract_article(pages[page_id])
    ] == []

"""Tests for main-text extraction on synthetic HTML pages."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martsync.llm.html_extraction import (
    detect_dense_lines,
    extract_main_text,
    page_text,
)
from martsync.llm.queries import page_texts
from tests.llm.support import (
    SCHEMAS,
    generate_text,
    table,
    add_conflicting_columns,
    write_corpus,
)
from tests.support import get_executed_plan, values

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 40)
OTHER = generate_text(3, 50)
NAV_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
ARTICLE_HTML = (
    f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><h2>More</h2><p>{SECOND}</p><p>End.</p>"
)
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <a> </b> <![x <!-- &# < > word <main> <h1> <form> <article> <body>".split()
ARTICLE_TEXT = f"Title {FIRST} Yes. More {SECOND} End."


@pytest.mark.parametrize(
    "page",
    [
        f"<html><head><title>T</title></head><body><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><footer>{OTHER}",
        f"<header><h1>Site</h1></header><main>{ARTICLE_HTML}<section id='comments'><p>{OTHER}</p></section></main>",
        f"<div class='a'>{NAV_LINKS_HTML}</div><div class='b'>{ARTICLE_HTML}</div><div class='c'>{NAV_LINKS_HTML}<span>(c) 2025</span></div>",
        f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>{NAV_LINKS_HTML}<b>Offer</b></table>",
        f"<div class='x1'>{OTHER}</div><article>{ARTICLE_HTML}</article><div class='x2'><p>{OTHER}</p></div>",
        f"<body class='has-sidebar'><div class='with-sidebar'><div>{ARTICLE_HTML}</div><div id='sideBar' role='complementary'>"
        f"<p>{OTHER}</p></div></div>",
        f"<form id='page'>{NAV_LINKS_HTML}<main>{ARTICLE_HTML}</main></form>",
        f"<article>{ARTICLE_HTML}<div class='comment-list'><article><p>{OTHER}</p></article></div></article>",
        f"<article>{ARTICLE_HTML}</article><article><h3><a href='/t'>Teaser</a></h3><p>Read on.</p></article>",
        f"<div>Welcome to the site</div>{NAV_LINKS_HTML}{ARTICLE_HTML}{NAV_LINKS_HTML}<div>All rights reserved</div>",
        f"<form><div class='sidebar-right'><div>{ARTICLE_HTML}</div><div class='sidebar'><p>{OTHER}</p></div></div></form>",
        f"<div class='k1'>{ARTICLE_HTML}</div><div class='k2'>{f'<div><b>Reader</b><p>{OTHER} {OTHER}</p></div>' * 5}</div>",
        f"<main><article>{ARTICLE_HTML}</article><div><h3>Said by readers</h3><p>{OTHER}</p><p>{OTHER}</p></div></main>",
        f"<main><h1>Title</h1><section class='a'><p>{FIRST}<p>Yes.</section><section><h2>More</h2><p>{SECOND}</section>"
        "End.</main>",
    ],
)
def test_extracts_article_across_layouts(page):
    assert page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    "furniture",
    [
        '<script>var end = "</p>";</script><style>p { margin: 0 }</style><!-- note -->',
        f"<aside><p>{OTHER}</p></aside>",
        f"<div class='ad'>{OTHER}</div>",
        f"<div id='cookieNotice'><p>{OTHER}</p></div>",
        "<form><label>Mail</label><input><button>Send</button></form>",
        f"<p hidden>{OTHER}</p><p style='display: none'>{OTHER}</p><noscript>Turn scripts on</noscript>",
        NAV_LINKS_HTML,
    ],
)
def test_removes_boilerplate_inside_article(furniture):
    assert (
        page_text(f"<article><p>{FIRST}</p>{furniture}<p>{SECOND}</p></article>")
        == f"{FIRST} {SECOND}"
    )


def test_normalizes_entities_whitespace_and_inline_markup():
    page = "<article><p> Fish &amp;\n\tch<b>ip</b>s&#33;<br>See <a href='/'>this</a>.<p>Caf&eacute; &lt;b&gt; "
    assert (
        page_text(page + "<pre><i class='comment'># code</i></pre>")
        == "Fish & chips! See this. Café <b> # code"
    )


def test_keeps_only_title_from_article_header():
    page = f"<article><header><h1>Big <i>news</i></h1><p>By the desk</p></header><p>{FIRST}</p></article>"
    assert page_text(page) == f"Big news {FIRST}"


def test_keeps_sibling_div_paragraphs():
    page = f"<div>{NAV_LINKS_HTML}</div><div><div>{FIRST}</div><div>Yes.</div><div>{SECOND}</div><div>End.</div></div>"
    assert page_text(page) == f"{FIRST} Yes. {SECOND} End."


@pytest.mark.parametrize("tag", ["section", "div", "article"])
@pytest.mark.parametrize(
    "lengths", [(100, 1_000, 100), (10, 5_000, 3), (1_000, 20, 20)]
)
def test_keeps_all_sections_with_skewed_lengths(tag, lengths):
    opening, middle, ending = (
        generate_text(seed, num_words) for seed, num_words in enumerate(lengths)
    )
    parts = [f"<h1>Title</h1><p>{opening}</p>", f"<p>{middle}</p>", f"<p>{ending}</p>"]
    page = f"<nav>{NAV_LINKS_HTML}</nav><main>{''.join(f'<{tag}>{part}</{tag}>' for part in parts)}</main>{NAV_LINKS_HTML}"
    assert page_text(page) == f"Title {opening} {middle} {ending}"


def test_entries_are_not_teasers_when_all_headings_are_links():
    page = "".join(
        f"<article><h2><a href='#'>Entry</a></h2><p>{text}</p></article>"
        for text in (generate_text(4, 900), OTHER)
    )
    assert page_text(page) == f"Entry {generate_text(4, 900)} Entry {OTHER}"


def test_smoothing_keeps_short_line_between_dense_lines_and_drops_isolated_line():
    ratios = np.array([0, 3, 0, 0, 0, 0, 0, 0, 200, 3, 150, 0, 0, 0, 0, 0], float)
    assert np.flatnonzero(detect_dense_lines(ratios)).tolist() == [8, 9, 10]


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_does_not_raise(fragments):
    assert "  " not in page_text(" ".join(fragments))


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert page_text("<div>" * 20_000 + FIRST) == FIRST
    assert page_text("<article>" + f"<p><b>{FIRST}" * 5_000) == " ".join(
        [FIRST] * 5_000
    )


def test_handles_edge_case_rows_without_shuffle(spark):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "plain  text"),
        (4, "u", NAV_LINKS_HTML),
        *[(5, "u", ARTICLE_HTML)] * 2,
    ]
    result = extract_main_text(
        add_conflicting_columns(table(spark, rows, SCHEMAS["pages"]), "text")
    )
    expected = [
        (None, "plain text"),
        (1, ""),
        (2, ""),
        (4, ""),
        (5, ARTICLE_TEXT),
        (5, ARTICLE_TEXT),
    ]
    assert values(result, "page_id", "text") == expected
    assert "Exchange" not in get_executed_plan(result)


def test_page_texts_counts_code_points(spark, tmp_path):
    folder = write_corpus(tmp_path, pages=[(1, "u", "<p>é🙂</p>"), (2, None, None)])
    result = page_texts(spark, folder)
    assert values(result, "page_id", "url", "text", "n_chars") == [
        (1, "u", "é🙂", 2),
        (2, None, "", 0),
    ]

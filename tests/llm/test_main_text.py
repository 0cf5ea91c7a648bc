"""Tests for main text extraction from HTML. All pages defined here are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_df, generate_text, read_rows
from tests.support import assert_same_rows
from typefill.llm import queries
from typefill.llm.main_text import extract_main_text, main_text

A, B, C, D = (generate_text(n, 60) for n in range(4))
UNRELATED_TEXT = generate_text(9, 25)
NAV_LINKS_HTML = "".join(f'<li><a href="/{n}">section {n}</a>' for n in range(8))
ARTICLE_HTML = f"<h1>Title</h1><p>{A}</p><p>Yes.</p><p>{B}</p><p>{C}</p>"
ARTICLE_BLOCKS = ["Title", A, "Yes.", B, C]
REPLIES_HTML = "".join(
    f"<div><p>{generate_text(n, 90)}</p></div>" for n in range(10, 18)
)
TEASER_HTML = f"<article><h1>Read next</h1><p>{UNRELATED_TEXT}</p></article>"

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}"
    f"</article><aside>{UNRELATED_TEXT}</aside></main><footer>{UNRELATED_TEXT}</footer>",
    "no hints at all": f"<div><ul>{NAV_LINKS_HTML}</ul></div><div>{UNRELATED_TEXT}</div><div><div>{ARTICLE_HTML}</div>"
    f"<div><p>{UNRELATED_TEXT}</p><ul>{NAV_LINKS_HTML}</ul></div></div><div>{UNRELATED_TEXT}</div>",
    "table": f"<table><tr><td><ul>{NAV_LINKS_HTML}</ul><td>{ARTICLE_HTML}<tr><td>{UNRELATED_TEXT}</table>",
    "many comments": f'<div class="post">{ARTICLE_HTML}</div><div id="comments">{REPLIES_HTML}</div>',
    "unmarked comments": f"<article>{ARTICLE_HTML}</article><div>{REPLIES_HTML}</div>",
    "all unmarked": f"<ul>{NAV_LINKS_HTML}</ul><div><div>{ARTICLE_HTML}</div><div>{REPLIES_HTML}</div></div><p>{UNRELATED_TEXT}",
    "mostly a list": f"<ul>{NAV_LINKS_HTML}</ul><div><h2>Title</h2><ul><li>{A}<li>Yes.<li>{B}</ul><pre>{C}",
    "split by an advert": '<div><div class="post-header"><h1 id="on-cookies">Title</h1></div>'
    f'<div class="text"><p>{A}<p>Yes.<p>{B}</div><div class="promo">{UNRELATED_TEXT}</div>'
    f'<div class="text"><p>{C}</div></div><div>{UNRELATED_TEXT}</div>',
    "comments as articles": f'<div>{ARTICLE_HTML}</div><ol class="commentList"><li><article>{REPLIES_HTML}',
    "clutter inside": f'<article><header><h1>Title</h1></header><p>{A}</p><div class="ad-slot">'
    f"{UNRELATED_TEXT}</div><p>Yes.</p><form><p>{UNRELATED_TEXT}</p></form><p>{B}<button>Like</button></p>"
    f"<ul>{NAV_LINKS_HTML}</ul><p hidden>{UNRELATED_TEXT}</p><p>{C}</p></article>",
    "sections": f"<ul>{NAV_LINKS_HTML}</ul><div><h1>Title</h1><section><p>{A}</p><p>Yes.</p></section>"
    f"<section><p>{B}</p><p>{C}</p></section></div><div>{UNRELATED_TEXT}</div>",
    "a div for each paragraph": f"<ul>{NAV_LINKS_HTML}</ul><div><h1>Title</h1>"
    + "".join(f"<div><p>{text}</p></div>" for text in ARTICLE_BLOCKS[1:])
    + "</div>",
    "wrapped in a form": f'<form><div class="sidebar-layout"><ul>{NAV_LINKS_HTML}</ul><div>{ARTICLE_HTML}</div>',
    "line breaks": f'<div class="menu">{UNRELATED_TEXT}</div><div>'
    + "<br>\n<br>".join(ARTICLE_BLOCKS)
    + "</div>",
    "bare": ARTICLE_HTML,
    "a teaser before": f"{TEASER_HTML}<div>{ARTICLE_HTML}</div>",
    "a teaser after": f"<div>{ARTICLE_HTML}</div>{TEASER_HTML}",
    "a long teaser": f"<div>{ARTICLE_HTML}</div><article><h1>Read next</h1><p>{D}</p></article>",
    "only the teaser has a title": f"<div>{TEASER_HTML}<div>{ARTICLE_HTML.replace('h1>', 'h2>')}</div></div>",
    "an article and a teaser": f"<article>{ARTICLE_HTML}</article>{TEASER_HTML}",
    "split over articles": f"<article><h1>Title</h1><p>{A}<p>Yes.<p>{B}</article><article><p>{C}",
    "a denser second article": f"<article><h1>Title</h1><p>{A}<p>Yes.</article>"
    f"<article><p>{B}<p>{C}</article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_layout(layout):
    head = "<head><title>Tab</title><style>p{}</style><script>let p = '</p><p>x';</script></head>"
    page = f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}"
    assert main_text(page).split("\n\n") == ARTICLE_BLOCKS


def test_decodes_entities_and_does_not_split_on_inline_markup():
    page = (
        "<article><p>  Fish &amp;amp; <b>ch<i>ip</i>s&#x21;\n\t&lt;b&gt; <!-- note --> &eacute;<br>"
        'two<p><a href="/x">One link</a><ul><li>a<li>b</ul><pre>x\n  y</pre>tail</article>'
    )
    expected = ["Fish &amp; chips! <b> é two", "One link", "a", "b", "x y", "tail"]
    assert main_text(page).split("\n\n") == expected


@pytest.mark.parametrize(
    "page",
    [
        "",
        " ",
        "<p></p>",
        f"<nav>{NAV_LINKS_HTML}</nav><footer>{UNRELATED_TEXT}</footer>",
        "<script>x",
    ],
)
def test_returns_empty_text_for_page_without_article(page):
    assert main_text(page) == ""


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert main_text("<div>" * 20_000 + A) == A
    assert main_text(f"<article>{f'<p><b>{D}' * 10_000}").split("\n\n") == [D] * 10_000


HTML_FRAGMENTS = (
    "<p> </p> <div> </div> <li> <td> </table> <a href=x> </a> <![x <!-- < &#".split()
)


@given(
    st.lists(
        st.sampled_from([*HTML_FRAGMENTS, "<article>", "<h1>", "text", " ", "9" * 5000])
    )
)
@settings(deadline=None)
def test_malformed_html_yields_trimmed_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block and block == block.strip() for block in text.split("\n\n")
    )


def test_handles_nulls_duplicate_rows_column_collisions_and_empty_input(spark):
    pages_df = make_df(
        spark, "page_id html text", [(1, "<p>a", "x"), (1, "<p>a", "x"), (None,) * 3]
    )
    assert_same_rows(
        extract_main_text(pages_df).drop("html"), [(1, "a"), (1, "a"), (None, "")]
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_query_extracts_article_element_text(spark, test_data):
    expected = []
    for page in read_rows(test_data / "sf0.01", "pages"):
        text_nodes = re.split(
            r"<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        text = "\n\n".join(
            filter(None, (" ".join(html.unescape(node).split()) for node in text_nodes))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(queries.page_texts(spark, str(test_data / "sf0.01")), expected)

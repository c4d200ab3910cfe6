"""Test main text extraction on synthetic pages, including deliberately malformed HTML."""

import html
import re

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalflow.llm import queries
from pedalflow.llm.html_extraction import (
    find_cluster_threshold,
    extract_main_text,
    gaussian_smoothing,
    extract_page_text,
)
from tests.comparison import row_multiset

FIRST_PARAGRAPH = "The ferry left at dawn and did not come back until the tide had turned twice over the long sands."
SECOND_PARAGRAPH = "Those who waited on the quay told each other that it had always been slow, and went home to eat."
COMMENT_TEXT = "I could not agree more with this and have told all of my many friends about it at great length."
MENU_HTML = "".join(
    f'<li><a href="/{name}">{name}</a></li>'
    for name in ("Home", "News", "Sport", "Weather")
)
ARTICLE_HTML = f"<h1>Late ferry</h1><p>{FIRST_PARAGRAPH}</p><p>Nobody asked.</p><p>{SECOND_PARAGRAPH}</p><p>End.</p>"
ARTICLE_TEXT = f"Late ferry {FIRST_PARAGRAPH} Nobody asked. {SECOND_PARAGRAPH} End."
LAYOUTS = {
    "semantic tags": (
        f"<header><h1>The Paper</h1></header><nav><ul>{MENU_HTML}</ul></nav><main><article>{ARTICLE_HTML}</article>"
        f"<aside><p>{COMMENT_TEXT}</p></aside></main><footer>{COMMENT_TEXT}</footer>"
    ),
    "class names": (
        f'<div class="cookieNotice">{COMMENT_TEXT}</div><div class="post has-sidebar">{ARTICLE_HTML}'
        f'<div class="ad-slot">{COMMENT_TEXT}</div></div><div id="comments">{f"<p>{COMMENT_TEXT}</p>" * 9}</div>'
    ),
    "no hints at all": (
        f"<div><ul>{MENU_HTML}</ul></div><div>{ARTICLE_HTML}</div>"
        f"<div>{f'<div><b>reader</b><p>{COMMENT_TEXT}</p></div>' * 5}</div><div>Est. 1900</div>"
    ),
    "a table": f"<table><tr><td><ul>{MENU_HTML}</ul><td>{ARTICLE_HTML}<tr><td>Est. 1900</table>",
    "one big form": f"<form><nav>{MENU_HTML}</nav><div>{ARTICLE_HTML}</div><select><option>{COMMENT_TEXT}</select></form>",
    "a header in the article": (
        f"<article><header><h1>Late ferry</h1><p>by Somebody</p></header>{ARTICLE_HTML.partition('</h1>')[2]}"
        f"<ul>{MENU_HTML}</ul><form><p>{COMMENT_TEXT}</p></form></article>"
    ),
    "line breaks": (
        f"<div>{COMMENT_TEXT}</div><div>Late ferry<br>{FIRST_PARAGRAPH}<br><br>Nobody asked.<br>{SECOND_PARAGRAPH}<br>End.</div>"
        "<div>Est. 1900</div>"
    ),
    "nothing around the story": (
        f'<div class="x1">{COMMENT_TEXT}</div><ul>{MENU_HTML}</ul>{ARTICLE_HTML}'
        f'<div class="x2"><p>{COMMENT_TEXT}</p><p>{COMMENT_TEXT}</p></div><div class="x3"><p>Est. 1900</p></div>'
    ),
    "an unmarked insert and longer comments": (
        f"<div>{ARTICLE_HTML.replace('<p>Nobody', f'<div class=q7>{COMMENT_TEXT}</div><p>Nobody')}</div>"
        f"<div>{f'<p>{COMMENT_TEXT}</p>' * 6}</div>"
    ),
    "divisions as paragraphs": (
        f"<div>{ARTICLE_HTML.replace('<p>', '<div class=t>').replace('</p>', '</div>')}<div class=u>Top</div></div>"
    ),
    "plain divisions inside the main element": (
        f"<main><h1>Late ferry</h1><div><p>{FIRST_PARAGRAPH}</p><p>Nobody asked.</p></div>"
        f"<div><p>{SECOND_PARAGRAPH}</p><p>End.</p></div><div>{f'<div>{COMMENT_TEXT}</div>' * 3}</div></main>"
    ),
    "a lead before the body": (
        f"<div><h1>Late ferry</h1><div>by Somebody</div><p>{FIRST_PARAGRAPH}</p>"
        f"<div><p>Nobody asked.</p><p>{SECOND_PARAGRAPH}</p><p>End.</p></div></div>"
    ),
    "sections": (
        f"<h1>Late ferry</h1><section><p>{FIRST_PARAGRAPH}</p><p>Nobody asked.</p></section><div>Buy!</div>"
        f"<section><p>{SECOND_PARAGRAPH}</p><p>End.</p></section>"
    ),
}
TAGS = sorted(set(re.findall(r"<[^>]*>", "".join(LAYOUTS.values()))))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_regardless_of_layout_and_indentation(layout):
    page = f"<html><head><title>{COMMENT_TEXT}</title></head><body>{LAYOUTS[layout]}</body></html>"
    assert (
        extract_page_text(page)
        == extract_page_text(page.replace("><", ">\n    <"))
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "page, text",
    [
        ("just text", "just text"),
        (
            "<p>Fish &amp; chips&#33; &#x1F6B2; caf&eacute;&nbsp;&lt;b&gt;</p>",
            "Fish & chips! 🚲 café <b>",
        ),
        ("<p>un<b>broken</b>\n\t word<br>next</p>", "unbroken word next"),
        ("<p><b>never closed<br><p>and cut off", "never closed and cut off"),
        (
            '<script>var t="</p>no";</script><style>p{}</style><!-- no --><p>yes</p>',
            "yes",
        ),
        (
            '<p>seen <span hidden>not <span>this</span> or it</span>too<p style="display:none">no',
            "seen too",
        ),
        (
            "<p>a picture <svg><title>no</title></svg>stays in line</p>",
            "a picture stays in line",
        ),
        (
            f"<![strange[ x ]]></div></p><p>kept &#{'9' * 5000};</p>",
            "kept \N{REPLACEMENT CHARACTER}",
        ),
        (
            f'<nav>{MENU_HTML}</nav><div class="ad">{COMMENT_TEXT}</div><article></article>',
            "",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_parses_markup_like_a_browser(page, text):
    assert extract_page_text(page) == text


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from([*TAGS, *"<>&a ", "<![", "<svg>", FIRST_PARAGRAPH])))
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_smoothing_preserves_constant_input_and_threshold_separates_clusters():
    np.testing.assert_allclose(gaussian_smoothing(np.full(3, 2.0), sigma=2), 2)
    assert gaussian_smoothing(np.array([4.0, 4, 0, 4, 4]), sigma=1)[2] > 2
    assert 1 < find_cluster_threshold(np.array([0.5, 1, 5, 6, 0.2, 5.5])) < 5


def test_preserves_edge_case_rows_and_does_not_truncate_long_pages(rows):
    schema = "page_id bigint, html string, text int"
    long_page = f"<p>{FIRST_PARAGRAPH}</p>" * 6000
    edge_case_rows = [
        (1, "<p>🚲</p>", 0),
        (1, "<p>🚲</p>", 0),
        (None, None, 0),
        (2, "", 0),
    ]
    pages_df = rows(schema, *edge_case_rows, (3, long_page, 0))
    long_text = " ".join([FIRST_PARAGRAPH] * 6000)
    assert row_multiset(extract_main_text(pages_df), "page_id", "text", "n_chars") == {
        (1, "🚲", 1): 2,
        (None, "", 0): 1,
        (2, "", 0): 1,
        (3, long_text, len(long_text)): 1,
    }
    assert extract_main_text(rows(schema)).count() == 0


def test_extracts_exact_article_text_from_sample_pages(spark, small_archive):
    def extract_article_text(page: str) -> str:
        article_html = page.partition("<article>")[2].partition("</article>")[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    pages = pd.read_parquet(f"{small_archive}/pages.parquet")
    actual = row_multiset(
        queries.html_extraction(spark, small_archive), "page_id", "text"
    )
    assert set(actual) == set(zip(pages.page_id, map(extract_article_text, pages.html)))

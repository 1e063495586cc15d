"""Tests for main-text extraction on pages with a known article. All pages and comments are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from isotherm.llm.corpus import SCHEMAS
from isotherm.llm.html_text import (
    extract_main_text,
    gaussian_smooth,
    extract_page_text,
    two_means_threshold,
)
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_prose,
    table,
    with_clashing_columns,
)

FIRST, SECOND, ASIDE = (
    " ".join(make_prose(seed, n_words).split())
    for seed, n_words in ((1, 70), (2, 50), (3, 30))
)
ARTICLE = f"Title {FIRST} Yes. {SECOND} End."
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><p>{SECOND}</p><p>End.</p>"
MENU = (
    "<ul>" + "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(8)) + "</ul>"
)
COMMENTS = f"<div><b>Reader</b><p>{ASIDE}</p></div>" * 6
FRAGMENTS = '< > </ <! <![ ]]> <!-- <? &# ; " = p td li a svg article x <p> <td> <li> </p>'.split()
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1>{MENU}</header><main><article>{BODY}</article><aside>{ASIDE}</aside></main>
        <form><p>{ASIDE}<input></form><footer>{ASIDE}</footer>""",
    "named": f"""<div id="cookieNotice">{ASIDE}</div><div class="page has-sidebar"><div class="post">{BODY}
        <div class="share-buttons">Share this</div></div><div class="side_bar">{ASIDE}</div></div>
        <section id="comments"><article>{ASIDE * 9}</article></section>""",
    "unnamed": f"<div>{MENU}</div><div>{BODY}</div><div>{COMMENTS}</div><div><p>{ASIDE}</p></div>",
    "meaningless names": f"""<div class="x1">{ASIDE}</div><div class="x2">{MENU}</div><div class="x3">{BODY}</div>
        <div class="x4">{COMMENTS.replace("<div>", '<div class="x5">')}</div><div class="x6">{ASIDE}</div>""",
    "table": f"<table><tr><td>{MENU}<td>{BODY}<td><p>{ASIDE}<tr><td>Imprint</table>",
    "paragraph divs": f"<div>{MENU}</div><div>{BODY.replace('p>', 'div>')}</div><div>Imprint</div>",
    "interrupted": f"""<h1>Title</h1><div class="text"><p>{FIRST}<p>Yes.</div><div class="ad">{ASIDE}</div>
        <div class="text"><p>{SECOND}<p>End.</div>""",
    "frame inside": f"""<article><header><h1>Title</h1><p class="byline">By a writer</header><p>{FIRST}
        <p class="sponsored">{ASIDE}<p>Yes.<script>a = "</p><p>no"</script><!-- no --><style>p {{}}</style>
        <div hidden>{ASIDE}</div><p>{SECOND}<button>Like</button></p>{MENU}<p>End.</article>""",
    "wrapped in a form": f"<form>{MENU}<div class='sidebar-layout'><article>{BODY}</article></div></form>",
    "wrapped in a name": f'<div class="text-sidebar-wrap"><div id="ad3f">{BODY}</div><p class="ad2">{ASIDE}</div>',
    "teasers": f"<div>{BODY}</div><div>{f'<article><p>{ASIDE}</article>' * 3}</div>",
    "no container": f"<p><a>Home</a> | <a>News</a> | <a>Shop</a><div>Log in</div>{BODY}<div>&copy; Site</div>",
    "bare": BODY,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        extract_page_text(
            f"<html><head><title>Tab</title></head><body>{LAYOUTS[layout]}</body></html>"
        )
        == ARTICLE
    )


@pytest.mark.parametrize("heading", ["h1", "h2", "p"])
@pytest.mark.parametrize(
    "tab_title", ["Rain at last", "Rain at last | Site", "Rain at l"]
)
def test_page_title_distinguishes_short_article_from_longer_comments(
    heading, tab_title
):
    article = f"<{heading}>Rain at last</{heading}><p>{SECOND}"
    comments = f"<p><a>Reader</a> {ASIDE}" * 8
    page = f"<title>{tab_title}</title><svg><title>Logo</title></svg><div>{article}</div><div>{comments}</div>"
    assert extract_page_text(page) == f"Rain at last {SECOND}"


def test_site_name_is_not_treated_as_article_title():
    banner = f"<h1>Site</h1><p>{FIRST}"
    article = f"<h2>Rain at last</h2><p>{SECOND}"
    page = f"<title>Site: Rain at last</title><div>{banner}</div><div>{article}</div>"
    assert extract_page_text(page) == f"Rain at last {SECOND}"


def test_prefers_shorter_article_over_link_dense_block():
    assert (
        extract_page_text(f"<div>{MENU * 5}<p>{FIRST}</div><div><p>{SECOND}</div>")
        == SECOND
    )


def test_decodes_entities_once_and_splits_words_only_at_block_tags():
    page = "<p> A&amp;B &amp;lt; caf&eacute;\n\t&#x1F600; un<b>bro</b>ken <a href=x>link</a><br>next<ul><li>x<li>y</ul>"
    assert extract_page_text(page) == "A&B &lt; café \U0001f600 unbroken link next x y"


def test_smoothing_preserves_constant_signal_and_two_means_splits_at_gap():
    assert gaussian_smooth(np.full(2, 3.0), 2.0) == pytest.approx([3, 3])
    assert gaussian_smooth(np.eye(15)[7], 1.0)[6:9] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert two_means_threshold(np.array([9.0, 1.0, 0.0, 7.0, 2.0, 1.0])) == 7


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_does_not_raise(parts):
    text = extract_page_text("".join(parts))
    assert text == " ".join(text.split())


def test_edge_case_pages_produce_one_row_each(spark):
    expected_by_html = {
        None: "",
        "": "",
        "plain \U0001f600": "plain \U0001f600",
        f"<nav>{MENU}</nav><footer>{ASIDE}</footer>": "",
        "<div><b>" * 20_000 + "deep": "deep",
        "<p>&#" + "9" * 5_000 + ";": "\N{REPLACEMENT CHARACTER}",
        f"<p>{FIRST}" * 5_000: " ".join([FIRST] * 5_000),
    }
    pages_df = with_clashing_columns(
        table(
            spark,
            SCHEMAS["pages"],
            [(None, None, page) for page in expected_by_html] * 2,
        )
    )
    extracted = extract_main_text(pages_df).collect()
    assert len(extracted) == 2 * len(expected_by_html)
    assert all(
        row.text == expected_by_html[row.html] and row.n_chars == len(row.text)
        for row in extracted
    )
    assert_extra_columns_preserved(extracted)
    assert extract_main_text(pages_df.limit(0)).isEmpty()

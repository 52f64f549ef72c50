"""Test main content extraction on synthetic HTML pages."""

import itertools

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import sorted_rows, generate_text
from tillhouse.llm import extraction
from tillhouse.llm.extraction import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_weights,
    extract_page_text,
)
from tillhouse.llm.min_cut import find_source_side

FIRST, SECOND, NOISE = (f"{generate_text(seed, 40)}." for seed in range(3))
MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
BODY = f"<h1>Title</h1><p>{FIRST}<p>Short<p>{SECOND}</p>"
TEXT = f"Title {FIRST} Short {SECOND}"

LAYOUTS = [
    f"""<!DOCTYPE html><head><title>Site</title><style>p{{}}</style><script>x="</p>"</script></head><nav>{MENU}</nav>
        <!-- <p>{NOISE} --><div class=ad>{NOISE}</div><article>{BODY}</article><footer>&copy; {NOISE}""",
    f"""<header><h1>Site</h1></header><main><article><header><h1>Title</h1><p>By someone</header><p>{FIRST}</p>
        <div class="adSlot">{NOISE}</div><p>Short<aside>{NOISE}</aside><p>{SECOND}<span class=share>Share</span>{MENU}
        <section id=comments><article><p>{NOISE}</article></section></article></main>""",
    f"""<form><div class="sidebar-layout"><main>{BODY}</main><div class=sidebar><p>{NOISE}</div></div></form>
        <div class="cookie-notice">{NOISE}<button>Accept</button></div>""",
    f"<div>{MENU}</div><div><div>{BODY}</div></div><div><div><div>All rights reserved</div></div></div>",
    f"""<div class="post has-sidebar"><div class=post-header><h1>Title</h1>Posted today</div><p>{FIRST}</p>
        <h2 class=section-header>Short</h2><p>{SECOND}</p></div><div><p>{NOISE}</p></div>""",
    f"<table><tr><td>{MENU}<td><div title='a > b'>{BODY}<p hidden>{NOISE}</div></table>",
    f'{MENU}<article class="post tag-cookies">{BODY}</article>',
    f'<main><article class="post category-social">{BODY}</article></main><div class="comment-list"><p>{NOISE}</div>',
    f'<div class="page comments-open"><article>{BODY}</article></div>',
    f'<div id="content">{BODY}</div><article><p>Read on about something else.</p></article>',
    f'<article><h1>Title</h1><p>{FIRST}<section id="related-work"><h2>Short</h2><p>{SECOND}</section></article>',
]


@given(
    st.lists(st.integers(-5, 5), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 4)), max_size=14
    ),
)
def test_min_cut_minimizes_cost_then_content_size(node_scores, edges):
    def compute_cost(labels):
        cut_capacity = sum(
            capacity for u, v, capacity in edges if labels[u] != labels[v]
        )
        return cut_capacity - sum(itertools.compress(node_scores, labels)), sum(labels)

    assert tuple(find_source_side(node_scores, edges)) == min(
        itertools.product((False, True), repeat=7), key=compute_cost
    )


@pytest.mark.parametrize("page", LAYOUTS)
def test_extracts_article_from_each_layout(page):
    assert extract_page_text(page, PRIOR_WEIGHTS) == TEXT


def test_normalizes_inline_markup_entities_and_whitespace():
    page = "<article><p> a<b>b</b>\n\t<i>c<br>d &amp;lt; &#233;&#x1F642; 1 < 2 <a href=x>link</a> e</p></article>"
    assert extract_page_text(page, PRIOR_WEIGHTS) == "ab c d &lt; é🙂 1 < 2 link e"


def test_keeps_inline_text_and_code_with_boilerplate_class_names():
    page = f"""<article><p>We use <a class="search-link" href=x>binary search</a> to find it.
        <pre>x = 1.\n<span class="hljs-comment"># a comment</span></pre><p>{FIRST}</article>"""
    assert (
        extract_page_text(page, PRIOR_WEIGHTS)
        == f"We use binary search to find it. x = 1. # a comment {FIRST}"
    )


def test_smoothing_keeps_single_link_but_drops_link_list(monkeypatch):
    page = f"<article><p>{FIRST}<p><a href=x>Source</a><p>{SECOND}{MENU}</article>"
    assert extract_page_text(page, PRIOR_WEIGHTS) == f"{FIRST} Source {SECOND}"
    monkeypatch.setattr(extraction, "_smoothness", lambda blocks: ())
    assert extract_page_text(page, PRIOR_WEIGHTS) == f"{FIRST} {SECOND}"


def test_extracts_edge_case_pages_with_fitted_weights(spark):
    long_page = "<article>" + "<div><p>word." * 30_000
    rows = [(1, LAYOUTS[0], TEXT)] * 2 + [(None, page, TEXT) for page in LAYOUTS]
    rows += [
        (2, None, ""),
        (3, "", ""),
        (4, "<a " * 50_000, ""),
        (5, long_page, " ".join(["word."] * 30_000)),
    ]
    pages_df = spark.createDataFrame(
        [(n, html, "extra") for n, html, _ in rows],
        "page_id long, html string, text string",
    )
    weights = fit_block_weights(pages_df.filter("page_id is null or page_id < 5"))
    assert weights != PRIOR_WEIGHTS and sorted_rows(
        extract_main_text(pages_df, weights).collect()
    ) == sorted_rows(rows)


def test_empty_input_returns_prior_weights_and_no_rows(spark):
    pages_df = spark.createDataFrame([], "html string")
    assert (
        fit_block_weights(pages_df) == PRIOR_WEIGHTS
        and extract_main_text(pages_df).collect() == []
    )

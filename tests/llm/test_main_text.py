"""Tests for main text extraction. All pages, including the malformed ones, are synthetic."""

import html
import random
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from holdfast.llm.corpus import read_table
from holdfast.llm.main_text import (
    find_max_subarray,
    extract_main_text,
    label_by_markup,
    fit_weights,
    extract_page_text,
)
from holdfast.llm.queries import page_texts
from tests.llm.support import random_text, table, with_colliding_columns
from tests.support.compare import sorted_rows

FIRST = random_text(1, 40)
SECOND = random_text(2, 30)
NOISE = random_text(3, 90)
LINK_LIST_HTML = "<ul>" + '<li><a href="/x">More news</a></li>' * 8 + "</ul>"
BOILERPLATE_HTML = [
    f"<nav>{LINK_LIST_HTML}</nav>",
    f"<aside><article>{NOISE}</article></aside>",
    f"<footer>{NOISE}</footer>",
    f"<form><label>{NOISE}</label><input></form>",
    f'<div class="top cookie-notice"><div>{NOISE}</div>{NOISE}</div>',
    f"<section id=comments><article><p>{NOISE}</article></section>",
    f"<div ROLE='complementary'>{NOISE}</div>",
    f'<div style="display: none">{NOISE}</div>',
    f'<script>let tag = "</p>{NOISE}";</SCRIPT >',
    f"<style>{NOISE}</style><!-- <p>{NOISE} -->",
]


@pytest.fixture(scope="module")
def weights(spark, corpus):
    return fit_weights(label_by_markup(read_table(spark, corpus, "pages")))


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_max_subarray_matches_brute_force(scores):
    subarrays = [
        scores[i:j] for i in range(len(scores) + 1) for j in range(i, len(scores) + 1)
    ]
    assert sum(scores[find_max_subarray(scores)]) == max(map(sum, subarrays))


@pytest.mark.parametrize("furniture", BOILERPLATE_HTML)
@pytest.mark.parametrize("holder", ["article", "main", "div"])
def test_removes_boilerplate_around_and_within_main_text(weights, holder, furniture):
    body = f"<{holder}><h1>A short title</h1><p>{FIRST}</p>{furniture}<p>{SECOND}</p></{holder}>"
    page = f'<body class="sidebar"><header>{NOISE}</header>{furniture}{body}{furniture}{LINK_LIST_HTML}'
    assert extract_page_text(page, weights) == f"A short title {FIRST} {SECOND}"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<article>un<b>bro</b>ken<br>next\n\t line</article>", "unbroken next line"),
        (
            "<article>&lt;p&gt; &amp;amp; &#233;&#xE9;&nbsp;1 < 2</article>",
            "<p> &amp; éé 1 < 2",
        ),
        (
            '<article><p title="a>b">one<p class=ad>buy<p>two <a href=/x/>3</a>',
            "one two 3",
        ),
        (
            "<article><header><h1>T</h1></header><ul><li>a<li>b</ul><table><td>c<td>d",
            "T a b c d",
        ),
        (
            '<form><div class="has-sidebar"><article>inside</article></div></form>',
            "inside",
        ),
        ("<nav><a>never closed<main>text</main>", "text"),
        ("no markup at all", "no markup at all"),
        ("<article>cut off<script>let a", "cut off"),
        ('<article>cut off<a href="x', "cut off"),
        ("<title>only</title><nav>furniture</nav></div></div>", ""),
    ],
)
def test_parses_html_like_a_browser(weights, page, expected):
    assert extract_page_text(page, weights) == expected


def test_decodes_character_references_of_any_length(weights):
    page = f"<article>a &#{'9' * 5_000}; &#{'0' * 5_000}66; &#x{'f' * 5_000}; &#0; c</article>"
    assert extract_page_text(page, weights) == "a \ufffd B \ufffd \ufffd c"


@pytest.mark.parametrize("furniture", BOILERPLATE_HTML)
@pytest.mark.parametrize(
    "opening",
    [
        '<div class="content-sidebar-wrap"><article>',
        '<div id="below-header"><article class="post share-tools">',
        '<div class="menu-closed"><div class="comments-open">',
    ],
)
def test_keeps_article_inside_wrapper_with_boilerplate_class_or_id(
    weights, opening, furniture
):
    page = f"{furniture}{opening}<h1>A short title</h1><p>{FIRST}</p>{furniture}<p>{SECOND}</p>"
    assert extract_page_text(page, weights) == f"A short title {FIRST} {SECOND}"


def test_treats_teaser_with_headline_as_boilerplate(weights):
    teaser = f"<article><h1>Elsewhere</h1>{NOISE}</article>"
    assert (
        extract_page_text(f"<div class=sidebar>{teaser}</div><article>{FIRST}", weights)
        == FIRST
    )
    assert (
        extract_page_text(f"<div class=sidebar>{teaser}</div><main>{FIRST}", weights)
        == FIRST
    )
    assert extract_page_text(f"<aside>{teaser}</aside>", weights) == ""


def test_keeps_heading_ids_and_code_classes_that_resemble_boilerplate(weights):
    heading = '<h2 id="related-work">Related work</h2><h2 class="ad-title">Buy</h2>'
    code = '<pre><span class="comment"># note</span> x = 1</pre>'
    page = f"<article><p>{FIRST}</p>{heading}{code}<p>{SECOND}</p></article>"
    assert (
        extract_page_text(page, weights)
        == f"{FIRST} Related work # note x = 1 {SECOND}"
    )


@pytest.mark.parametrize("piece", ["<div>", "</b>", "<", '<a x="', "<!--", "<a =", "&"])
def test_parses_pathological_pages_in_linear_time(weights, piece):
    assert (
        extract_page_text("<p>kept text</p><nav>" + piece * 100_000, weights)
        == "kept text"
    )


def test_learns_layout_without_semantic_markup_from_labelled_pages(spark):
    def make_page(seed: int) -> tuple[str, str]:
        lines = [
            random_text(100 * seed + n, 4)
            for n in range(random.Random(seed).randint(8, 15))
        ]
        teasers = "".join(f"<p>{random_text(-100 * seed - n, 3)}</p>" for n in range(9))
        recipe = "".join(f"<li>{line}</li>" for line in lines)
        return f"<div>{teasers}</div><ul>{recipe}</ul><div>{teasers}</div>", " ".join(
            lines
        )

    labelled = [
        *map(make_page, range(1, 60)),
        (None, "x"),
        ("<p>a</p>", None),
        ("<p>a</p>", "absent"),
    ]
    fitted_weights = fit_weights(table(spark, labelled, "html string, text string"))
    held_out = list(map(make_page, range(60, 100)))
    assert all(
        extract_page_text(markup, fitted_weights) == text for markup, text in held_out
    )
    assert not any(extract_page_text(markup, {}) == text for markup, text in held_out)


def test_handles_edge_case_rows_and_empty_input(spark):
    schema = "page_id long, html string"
    long_text = random_text(0, 300_000)
    pages = [
        (None, "x"),
        (1, None),
        (2, ""),
        (3, "<p>twice"),
        (3, "<p>twice"),
        (4, f"<p>{long_text}"),
    ]
    untrained_weights = fit_weights(label_by_markup(table(spark, [], schema)))
    result_df = extract_main_text(
        with_colliding_columns(table(spark, pages, schema)), untrained_weights
    )
    expected = [
        (None, "x"),
        (1, ""),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (4, long_text),
    ]
    assert sorted_rows(result_df, "page_id", "text") == expected
    assert (
        extract_main_text(table(spark, [], schema), untrained_weights).collect() == []
    )


def test_query_extracts_article_from_each_sample_page(spark, corpus):
    expected = []
    for page in pq.read_table(f"{corpus}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted_rows(page_texts(spark, corpus)) == sorted(expected)


def test_samples_pages_with_null_ids_independently(spark):
    pages = [(None, f"<article>story {n}</article>") for n in range(1_000)]
    labelled_df = label_by_markup(
        table(spark, pages, "page_id long, html string"), sample_pages=100
    )
    assert 60 < labelled_df.count() < 140

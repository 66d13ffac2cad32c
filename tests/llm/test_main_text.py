"""Tests for the minimum cut and main text extraction. The pages defined here are synthetic."""

import html
import itertools
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows, collect_rows
from tests.llm.texts import frame, prose, stored, with_conflicting_columns
from windrow.llm.main_text import (
    PRIOR_WEIGHTS,
    extract_main_text,
    fit_block_weights,
    with_main_text,
)
from windrow.llm.mincut import find_source_side
from windrow.llm.queries import page_main_text

LINES = ["The headline", prose(60, 1), "Yes.", prose(45, 2), prose(30, 3)]
HEADLINE = f"<h1>{LINES[0]}</h1>"
PARAGRAPHS = [f"<p>{line}</p>" for line in LINES[1:]]
BODY = "".join(PARAGRAPHS)
ARTICLE = HEADLINE + BODY
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(3, n)}</a></li>' for n in range(6))
    + "</ul>"
)
ASIDE = f"<p>{prose(40, 'aside')}</p>"
NOTICE = "<div>© Example. All rights reserved.</div>"
ADVERT = f'<div class="ad-slot">{ASIDE}</div>'
FORM = f"<form>{ASIDE}<button>Go</button></form>"
SCRIPT_AND_SVG = '<script>write("</p><p>no")</script><svg><text>no</svg>'
COMMENTS = "".join(
    f"<div><b>reader {n}</b><p>{prose(50, -n)}</p></div>" for n in range(12)
)


def build_article_with_insertion(insertion: str) -> str:
    return HEADLINE + "".join([*PARAGRAPHS[:2], insertion, *PARAGRAPHS[2:]])


LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE}</article>"
    f"<aside>{ASIDE}</aside></main><footer>{ASIDE}</footer>",
    "named divisions": f'<div id="topNav">{LINKS}</div><div class="post-body">{ARTICLE}</div>'
    f'<div class="sidebar">{ASIDE}</div><div id="site_footer">{ASIDE}</div>',
    "nameless divisions": f"<div>{LINKS}</div><div><div>{ARTICLE}</div>"
    f"<div>{LINKS}{ASIDE}</div></div>{NOTICE}",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>{ASIDE}<tr><td>© Example</table>",
    "flat": f"{LINKS}{ARTICLE}{NOTICE}",
    "lines without paragraphs": f"<div>{LINKS}</div><div>{HEADLINE}"
    f"{'<br><br>'.join(LINES[1:])}</div><div>{prose(20, 'other')}</div>",
    "divisions as paragraphs": f"<div>{LINKS}</div><div>{ARTICLE.replace('p>', 'div>')}</div>"
    f"<div>{ASIDE}</div>",
    "headline apart from the body": f"<div>{LINKS}</div><div><div>{HEADLINE}</div><div>{BODY}</div>"
    f"</div><div>{ASIDE}</div>",
    "sections": f"<div>{LINKS}</div><div>{HEADLINE}<section>{''.join(PARAGRAPHS[:3])}</section>"
    f"<section>{PARAGRAPHS[3]}</section></div><div>{ASIDE}</div>",
    "header of the article": f'<article><header>{HEADLINE}<p class="byline">By A. Writer</p>'
    f"</header><div>{BODY}</div><footer>Filed under news</footer></article>",
    "named comments": f'<article>{ARTICLE}<section id="comments">{COMMENTS}</section></article>',
    "comments as articles": f"<main><article>{ARTICLE}</article><section>"
    f"{COMMENTS.replace('div>', 'article>')}</section></main>",
    "articles inside the article": f"<article>{ARTICLE}<article>{ASIDE}</article></article>",
    "header inside main": f"<header>{ASIDE}</header><main><header>{HEADLINE}</header>{BODY}</main>",
    "comments under a heading": f"<div>{ARTICLE}<div><h3>12 Comments</h3>{COMMENTS}</div></div>",
    "nameless comments": f"<div>{ARTICLE}</div><div>{COMMENTS}</div>",
    "nameless comments inside": f"<div>{LINKS}</div><div>{ARTICLE}<div>{COMMENTS}</div></div>",
    "more text beside than within": f"<div><div>{ARTICLE}</div><div>{ASIDE * 9}</div></div>",
    "headline known by the title": f"<title>{LINES[0]} | Site</title><div><h1>Site</h1>{ASIDE * 2}"
    f"</div><div>{ARTICLE.replace('h1', 'h2')}</div>",
    "advert inside": f"<article>{build_article_with_insertion(ADVERT)}</article>",
    "form inside": f"<article>{build_article_with_insertion(FORM)}</article>",
    "links inside": f"<article>{build_article_with_insertion(LINKS)}</article>",
    "hidden text": f"""<article>{build_article_with_insertion('<p hidden>a<p style="display: none">b</p>')}""",
    "cookie notice": f"<div>We use cookies. {prose(30, 0)}</div><div>{ARTICLE}</div>",
    "page inside a form": f"<form><div>{LINKS}</div><div>{ARTICLE}</div></form>",
    "misleading wrapper": f'<div class="layout-sidebar"><main>{ARTICLE}</main>{ADVERT}</div>',
    "classes that tell a state": f'<article class="post has-comments tag-social">{ARTICLE}</article>',
    "unclosed tags": f"<nav>{LINKS}</nav><article>{ARTICLE.replace('</p>', '<b><span>')}",
    "code and styles": "<title>Title</title><style>p{}</style><!-- <p>no</p> -->"
    f"<ARTICLE data-x='a>b'>{build_article_with_insertion(SCRIPT_AND_SVG)}",
}


@given(st.data(), st.lists(st.integers(-6, 6), min_size=2, max_size=8))
def test_min_cut_matches_brute_force(data, terminal_weights):
    pairs = st.sampled_from(
        list(itertools.combinations(range(len(terminal_weights)), 2))
    )
    edges = [
        (*pair, capacity)
        for pair, capacity in data.draw(st.lists(st.tuples(pairs, st.integers(0, 5))))
    ]

    def compute_cost(labels):
        terminal_cost = sum(
            abs(weight)
            for weight, label in zip(terminal_weights, labels)
            if label != (weight > 0)
        )
        return terminal_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        ), sum(labels)

    optimal_labels = min(
        itertools.product([False, True], repeat=len(terminal_weights)), key=compute_cost
    )
    assert tuple(find_source_side(terminal_weights, edges)) == optimal_labels


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_main_text(f"<html><body>{LAYOUTS[layout]}").split("\n") == LINES


def test_keeps_link_between_paragraphs_but_drops_isolated_link():
    link = '<p><a href="/report">The full report</a></p>'
    assert "The full report" in extract_main_text(
        f"<article>{build_article_with_insertion(link)}</article>"
    )
    assert extract_main_text(f"<article>{link}</article>") == ""


def test_decodes_html_entities_once_and_collapses_whitespace():
    blocks = "<p>  caf&eacute;&#33;\n\t&amp;lt; <i>un</i>broken &lt;p&gt; 1 < 2 </p><li>a<li>b"
    assert (
        extract_main_text(f"<article>{blocks}") == "café! &lt; unbroken <p> 1 < 2\na\nb"
    )


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &;!-a", "<p", "</p>", "<a href", "<div", "<td>", "<br"]
        )
    )
)
def test_arbitrary_markup_produces_trimmed_lines(fragments):
    text = extract_main_text("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize("unit", ["<p>text</p>", "<div>text", "<p><span>text</i></q>"])
def test_fully_parses_long_and_deeply_nested_pages_in_linear_time(unit):
    start_time = time.thread_time()
    assert extract_main_text("<article>" + unit * 30_000).count("text") == 30_000
    assert time.thread_time() - start_time < 20


def test_handles_edge_case_rows(spark):
    pages = [
        (1, None),
        (2, ""),
        (3, f"<nav>{LINKS}</nav>"),
        (None, "plain"),
        *[(4, ARTICLE)] * 2,
    ]
    pages_df = with_conflicting_columns(
        frame(spark, pages, "page_id", "html")
    ).withColumn("text", F.lit(1))
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (None, "plain"),
        *[(4, "\n".join(LINES))] * 2,
    ]
    assert with_main_text(pages_df).columns == pages_df.columns
    assert_rows(with_main_text(pages_df).select("page_id", "text"), expected)
    assert collect_rows(with_main_text(pages_df.limit(0))) == []


def _build_link_heavy_page(seed: int) -> tuple[str, str]:
    """Return the HTML and expected main text of a page whose article is mostly links."""
    lines = [
        prose(4, seed),
        prose(40, -seed),
        *(prose(9, (seed, n)) for n in range(5 + seed % 4)),
    ]
    links = "".join(f'<li><a href="/read">{line}</a></li>' for line in lines[2:])
    article = f"<article><h1>{lines[0]}</h1><p>{lines[1]}</p><ul>{links}</ul></article>"
    return f"<div>{LINKS}</div>{article}<div>{ASIDE}</div>{NOTICE}", "\n".join(lines)


def test_fitted_weights_outperform_prior_on_held_out_pages(spark):
    train_df, holdout_df = (
        spark.createDataFrame(
            list(map(_build_link_heavy_page, seeds)), "html string, text string"
        )
        for seeds in (range(1, 60), range(60, 80))
    )
    expected = collect_rows(holdout_df)
    assert not set(collect_rows(with_main_text(holdout_df))) & set(expected)
    weights = fit_block_weights(with_conflicting_columns(train_df))
    assert_rows(with_main_text(holdout_df, weights=weights), expected)
    assert weights.in_boilerplate == PRIOR_WEIGHTS.in_boilerplate
    assert weights == fit_block_weights(train_df.repartition(3))


def test_fit_returns_prior_weights_without_labelled_blocks(spark):
    rows = [(ARTICLE, None), (None, "a"), ("", "")]
    pages_df = spark.createDataFrame(rows, "html string, text string")
    assert (
        fit_block_weights(pages_df)
        == fit_block_weights(pages_df.limit(0))
        == PRIOR_WEIGHTS
    )


def test_main_text_matches_article_element_on_sample_data(spark, data_dir):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, lines))

    pages = stored(data_dir / "sf0.01", "pages", "page_id", "url", "html")
    expected = [
        (*key, extract_article_text(page), len(extract_article_text(page)))
        for *key, page in pages
    ]
    assert_rows(page_main_text(spark, data_dir / "sf0.01"), expected)

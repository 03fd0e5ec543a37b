"""Test the minimum cut against brute force, and text extraction on synthetic pages in several markup styles."""

from __future__ import annotations

import random
from itertools import product

import pytest

from ratehouse.llm import extraction
from ratehouse.llm.extraction import BlockClassifier, extract_page_text
from ratehouse.llm.min_cut import find_source_side
from ratehouse.llm.queries import read_table
from ratehouse.sources.scratch import create_local_df
from tests.llm.corpus import sort_rows, generate_text

ONE, TWO, NOISE = (f"{generate_text(seed, 45)}." for seed in range(3))
ARTICLE_HTML = f"<h1>Title</h1><p>{ONE}</p><p>Yes</p><p>{TWO}</p>"
ARTICLE_TEXT = f"Title\n{ONE}\nYes\n{TWO}"
NAV_LINKS_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a></ul>"

PAGES = {
    "semantic tags": (
        f"<head><title>Site</title><style>p{{}}</style><script>t='</p>'</script></head><header><h1>Site</h1></header>"
        f"<nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article><aside><p>{NOISE}</aside></main><footer>{NOISE}"
    ),
    "class names": (
        f"<div class=cookie-bar>{NOISE}</div><div id=topNav>{NAV_LINKS_HTML}</div><div class='post-body'>{ARTICLE_HTML}"
        f"<div class=ad>{NOISE}</div></div><form><label>Mail</label><button>Send</button></form>"
    ),
    "longer comments": (
        f"<article>{ARTICLE_HTML}</article><section id=comments>"
        + f"<article><div class=content><p>{NOISE}</p></div></article>" * 9
    ),
    "misleading wrappers": (
        f"<body class=has-nav><form><div class='page with-sidebar'><article>{ARTICLE_HTML}</article>"
        f"<div class=sidebar>{NOISE}</div></div></form>"
    ),
    "heading in the article's header": (
        f"<article><header><h1>Title</h1><p>By someone</p></header><p>{ONE}<p>Yes<div class=advert>Buy</div>"
        f"<p>{TWO}<footer>Tags</footer><p hidden>{NOISE}</p></article>"
    ),
    "no hints": f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div><div>(c) Site</div>{NAV_LINKS_HTML}</div>",
    "nameless comments beside an article": (
        f"<main><article class=tag-social>{ARTICLE_HTML}</article><div><p>{NOISE}</p></div></main>"
    ),
    "nameless comments and no hints": f"<div>{ARTICLE_HTML}</div><div>"
    + f"<div><b>Ann</b><p>{NOISE}</p></div>" * 4,
    "a hint on the title alone": f"{NAV_LINKS_HTML}<div>{ARTICLE_HTML.replace('<h1>', '<h1 class=post-title>')}</div>",
    "a table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>(c) Site</table>",
}


def test_min_cut_finds_lowest_cost_labelling():
    rng = random.Random(4)
    for _ in range(300):
        node_weights = [rng.randint(-5, 5) for _ in range(7)]
        edges = [
            (*rng.sample(range(7), 2), rng.randint(0, 4))
            for _ in range(rng.randrange(14))
        ]

        def compute_cost(labels):
            unary_cost = sum(
                abs(weight)
                for weight, label in zip(node_weights, labels)
                if (weight > 0) != label
            )
            return unary_cost + sum(
                capacity for a, b, capacity in edges if labels[a] != labels[b]
            ), sum(labels)

        assert tuple(find_source_side(node_weights, edges)) == min(
            product([False, True], repeat=7), key=compute_cost
        )


@pytest.fixture(scope="module")
def fitted(spark, data_root) -> BlockClassifier:
    return extraction.fit_classifier(
        read_table(spark, str(data_root / "sf0.01"), "pages")
    )


@pytest.mark.parametrize("style", PAGES)
def test_extracts_only_article_from_unseen_markup(fitted, style):
    assert fitted != BlockClassifier()
    assert (
        extract_page_text(PAGES[style], fitted, 1.5)
        == extract_page_text(PAGES[style], BlockClassifier(), 1.5)
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "names", ["post category-social has-comments", "main with-sidebar"]
)
def test_incidental_boilerplate_keywords_in_attributes_do_not_drop_text(names):
    article = f"<h2>Title</h2><p>{ONE}</p><h3 id=side-effects>Yes</h3><p>{TWO}</p>"
    html = f"{NAV_LINKS_HTML}<div class='{names}'>{article}<h3 id=comments>Replies</h3><div class=comment>{NOISE}</div></div>"
    assert extract_page_text(html, BlockClassifier(), 1.5) == ARTICLE_TEXT


def test_smoothing_retains_short_line_between_content_blocks():
    html = f"<div><div>{ONE}</div><div>Yes</div><div>{TWO}</div></div>"
    assert extract_page_text(html, BlockClassifier(), 0) == f"{ONE}\n{TWO}"
    assert extract_page_text(html, BlockClassifier(), 1.5) == f"{ONE}\nYes\n{TWO}"


# Intentionally malformed markup for the test below.
MALFORMED_HTML_SUFFIXES = {
    "overlong references": (
        f"<p>a&#{'1' * 5000};b&#{'0' * 5000}233;",
        "\na\N{REPLACEMENT CHARACTER}bé",
    ),
    "cut in a reference": ("<p>a &amp", "\na &"),
    "cut in a tag": ('<p>a <a href="/b', "\na"),
    "cut in a comment": ("<p>a <!-- <p>b</p>", "\na"),
    "odd comments": ("<p>a<!-->b<!--->c<!-- x --!>d", "\nabcd"),
    "endless tags": ("<a " * 50_000, ""),
}


@pytest.mark.parametrize("fault", MALFORMED_HTML_SUFFIXES)
def test_parses_malformed_html_like_a_browser(fault):
    html_suffix, expected_suffix = MALFORMED_HTML_SUFFIXES[fault]
    assert (
        extract_page_text(
            f"<article>{ARTICLE_HTML}{html_suffix}", BlockClassifier(), 1.5
        )
        == ARTICLE_TEXT + expected_suffix
    )


def test_extract_returns_one_row_per_page(spark):
    cases = [
        (1, None, ""),
        (2, "", ""),
        (
            None,
            "<article><p> a&amp;b \n <b>c</b>d<br>e &#233;&lt;p&gt;<br> <br>f</i></div>",
            "a&b cd e é<p>\nf",
        ),
        (3, f"<![what]><!-- <p>no</p> -->{ONE}", ONE),
        (4, "<main>" + "<div>deep " * 5000, "\n".join(["deep"] * 5000)),
        *[(5, "<article>" + f"<p>{ONE}" * 3000, "\n".join([ONE] * 3000))] * 2,
    ]
    schema = "page_id long, url string, html string, text string"
    pages = create_local_df(
        spark, [(page_id, None, html, "own") for page_id, html, _ in cases], schema
    )
    assert sort_rows(extraction.extract(pages).collect()) == sort_rows(
        (page_id, None, text) for page_id, _, text in cases
    )
    assert extraction.fit_classifier(pages.limit(0)) == BlockClassifier()
    assert extraction.extract(pages.limit(0)).isEmpty()

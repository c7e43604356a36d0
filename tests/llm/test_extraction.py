"""Tests for main text extraction on layouts not seen in training. All pages are synthetic."""

import html
import re

import numpy as np
import pytest

from daymark.llm.dom import DomTrees
from daymark.llm.extraction import extract_main_text, train_extractor
from daymark.llm.node_features import node_features
from daymark.llm.page_examples import generate_training_pages
from daymark.llm.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import create_dataframe, generate_text

LINKS = "".join(f'<a href="/{n}">{generate_text(n, 1)}</a> ' for n in range(6))
CONTENT_PARTS = {
    "title": generate_text(1, 7),
    "a": generate_text(2, 60),
    "b": generate_text(3, 45),
    "c": generate_text(4, 3),
}
BOILERPLATE_PARTS = {
    "links": LINKS,
    "x": generate_text(5, 14),
    "y": generate_text(6, 70),
}
LAYOUTS = {
    "semantic": """<header><h1>{x}</h1><nav>{links}</nav></header><main><article><header><h1>{title}</h1></header>
        <p>{a}</p><aside>{x}</aside><p>{b}</p><p>{c}</p><footer>{x}</footer></article>
        <section id="comments"><h2>Comments</h2><article><p>{y}</p></article><article><p>{y}</p><p>{y}</p></article>
        </section></main><footer>{x}</footer>""",
    "classes": """<body class="has-sidebar"><div id="cookieBanner"><p>{x}</p><button>OK</button></div>
        <div class="top-menu">{links}</div><div class="post-body"><h2>{title}</h2><p>{a}<div class="ad-slot">{x}</div>
        <p>{b}<ul><li>{c}</ul></div><div class="sidebar"><p>{y}</p></div><div class="site-footer">{x}</div>""",
    "nameless": """<div class="q1">{links}</div><div class="q2">{x}</div><div class="q3"><div class="q4">
        <h1>{title}</h1><p>{a}</p><p>{b}</p><p>{c}</p></div><div class="q5"><h3>More</h3>{links}</div></div>
        <div>{x} {links}</div>""",
    "table": """<table><tr><td>{links}<td><h1>{title}</h1><p>{a}<p>{b}<p>{c}<tr><td colspan=2>{x} {links}</table>""",
    "inside a form": """<form id="page"><div role="navigation">{links}</div><div role="main"><h1>{title}</h1>
        <div>{a}</div><div>{b}<br>{c}</div></div><div role="contentinfo">{x}</div></form>""",
    "bare": "<h1>{title}</h1><p>{a}</p><p>{b}</p><p>{c}</p>",
    "flat": "<nav>{links}</nav><h1>{title}</h1><p>{a}<p>{b}<p>{c}<form>{x}<input></form><footer>{x}</footer>",
    "no markup": "{title}\n{a}\n\n{b} {c}",
}


@pytest.fixture(scope="module")
def model(spark):
    return train_extractor(generate_training_pages(spark))


def extract_main_texts(model, pages):
    trees = DomTrees(pages)
    return trees.decode(model.log_odds(node_features(trees)))


def extract_all_text(page):
    trees = DomTrees([page])
    return trees.decode(np.ones(len(trees.parent)))[0]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(model, layout):
    page = LAYOUTS[layout].format(**CONTENT_PARTS, **BOILERPLATE_PARTS)
    assert extract_main_texts(model, [page]) == [
        "{title} {a} {b} {c}".format(**CONTENT_PARTS)
    ]


def test_extracts_articles_from_sample_pages(spark, sample_dir, model):
    pages_df = read_table(spark, sample_dir, "pages")
    articles = (
        (row.page_id, re.search("<article>(.*)</article>", row.html, re.DOTALL)[1])
        for row in pages_df.collect()
    )
    texts = [
        (page_id, " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split()))
        for page_id, markup in articles
    ]
    expected = sorted((page_id, text, len(text)) for page_id, text in texts)
    assert (
        collect_sorted_rows(
            extract_main_text(pages_df, model), "page_id", "text", "n_chars"
        )
        == expected
    )


def test_node_accuracy_on_held_out_pages(spark, model):
    trees = DomTrees(
        row.html for row in generate_training_pages(spark, count=300, seed=77).collect()
    )
    assert ((model.log_odds(node_features(trees)) > 0) == trees.labels())[
        trees.has_text()
    ].mean() > 0.98


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<P>in<B>line</B> <a href='a>b'>link</a><BR>next<p>block",
            "inline link next block",
        ),
        (
            "a &amp;amp; &lt;b&gt; &#x1F642;&#233;&nbsp;\n\t c &bogus; 1 < 2",
            "a &amp; <b> 🙂é c &bogus; 1 < 2",
        ),
        (
            '<title>t</title><script>s = "</p>"</script><style>p {}</style><!-- <p>c</p> -->shown',
            "shown",
        ),
        (
            "a<span hidden>b<span>c</span>d</span>e<div style='display: none'>f</div><svg><path/>g</svg>",
            "ae",
        ),
        ("</div></p>stray<div><p>cut <a href=", "stray cut"),
        ("&#" + "9" * 5000 + "; &#" + "0" * 5000 + "65;<!-- never closed", "� A"),
    ],
    ids=["inline", "escapes", "raw", "hidden", "broken", "long numbers"],
)
def test_extracted_text_matches_browser_rendering(page, expected):
    assert extract_all_text(page) == expected


def test_decode_excludes_children_of_excluded_nodes():
    trees = DomTrees(["<div><p>a</p></div><div><p>b</p><p>c</p></div>"])
    assert trees.decode(np.array([0, -5, 1, 1, -1, 2, 2, -1, 0.5])) == ["b"]


def test_handles_edge_case_pages(spark, model):
    long_text = generate_text(1, 200_000)
    nested_divs = "<div>" * 20_000
    page = f"<nav>{LINKS}</nav><article><h1>Title</h1><p>{long_text}</p></article>"
    rows = [
        (1, None, None),
        (2, "u", ""),
        (3, "u", nested_divs),
        (None, "u", nested_divs + page),
        *[(5, "u", page)] * 2,
    ]
    actual = collect_sorted_rows(
        extract_main_text(create_dataframe(spark, rows, "pages"), model),
        "page_id",
        "n_chars",
        "label",
    )
    expected_lengths = [0, 0, 0, *[len(f"Title {long_text}")] * 3]
    assert actual == [
        (page_id, length, "other")
        for page_id, length in zip((1, 2, 3, 5, 5, None), expected_lengths)
    ]

"""Tests for HTML main-text extraction. All pages, including the malformed ones, are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from shelflens.llm import html_extraction
from shelflens.llm.html_extraction import extract_main_text, train_extractor
from shelflens.llm.page_tree import parse_page
from shelflens.llm.queries import extract_articles
from shelflens.llm.starter_pages import compose_page, generate_starter_pages
from shelflens.llm.tree_model import Forest
from tests.llm.conftest import prose, with_conflicting_columns
from tests.support.checks import assert_dataframe_rows, collect_rows, stop_here

A, B, C = (prose(seed, 40) for seed in range(3))
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/about>About us</a></ul>"
LAYOUTS = [
    f"""<header><h1>Site</h1><nav>{MENU}</nav></header><div id="cookieBanner"><p>{C}</p></div><main><article>
    <header><h1>Title</h1></header><p>{A}</p><div class="ad-slot">{C}</div><h2>Part</h2><p>{B}</p>
    <section class="comments">{f"<article><p>{C}</p></article>" * 30}</section></article>
    <aside><p>{C}</p></aside></main><form><p>{C}</p></form><footer><p>{C}</p></footer>""",
    f"""<body class="has-sidebar"><div class="sidebar-layout"><div id="nav">{MENU}</div><div class="entry-content">
    <h1>Title</h1><p>{A}<h2>Part</h2><p>{B}</div><div class="sidebar">{C}</div><div class="footer">{C}</div></div>""",
    f"""<div>{MENU}</div><div><h1>Title</h1><p>{A}</p><h2>Part</h2><p>{B}</p></div><div>© 2024 Some Shop</div>""",
    f"""<table><tr><td>{MENU}<td><h1>Title</h1><p>{A}</p><h2>Part</h2><p>{B}</p><tr><td>© 2024 Some Shop</table>""",
    f"""<form>{MENU}<div id="content"><h1>Title</h1><p>{A}</p><h2>Part</h2><p>{B}</p></div></form>""",
]


@pytest.fixture(scope="module")
def weights(spark):
    return train_extractor(generate_starter_pages(spark))


def extract_texts(spark, weights, pages: list[str | None]) -> list[str]:
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(page, 1) for page in pages], "html string, text int")
    )
    return [row.text for row in extract_main_text(pages_df, weights).collect()]


def test_extract_articles_returns_article_text_for_every_page(spark, sample_dir):
    expected = []
    for page_id, url, page in collect_rows(
        spark.read.parquet(f"{sample_dir}/pages.parquet")
    ):
        blocks = re.split(
            "</?(?:p|h1)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert_dataframe_rows(
        extract_articles(spark, sample_dir),
        "page_id long, url string, text string, n_chars long",
        expected,
    )


def test_extracts_main_text_from_handwritten_layouts(spark, weights):
    assert extract_texts(spark, weights, LAYOUTS) == [f"Title\n{A}\nPart\n{B}"] * len(
        LAYOUTS
    )


def test_accuracy_on_held_out_synthetic_pages(spark, weights):
    pages, main_texts = zip(*map(compose_page, range(5000, 5300)))
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(
                    extract_texts(spark, weights, pages), main_texts
                )
            ]
        )
        >= 0.9
    )


def test_handles_edge_case_pages(spark, weights):
    cases = {
        None: "",
        "": "",
        "<html><head><title>Title</title></head></html>": "",
        f"<nav>{MENU}</nav><div class=ad>{A}</div><article></article><footer>{B}</footer>": "",
        A: A,
        "<article><p>Hi": "Hi",
        "<article>" + "<div>" * 3000 + f"<p>{A}": A,
        "<article>" + f"<p>{A}" * 5000: "\n".join([A] * 5000),
    }
    assert extract_texts(spark, weights, [*cases, *cases]) == [*cases.values()] * 2
    assert extract_texts(spark, weights, []) == []


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a&amp;lt; &#233;&nbsp;\n <b>b</b>c<br>d</p>e", ["a&lt; é bc d", "e"]),
        ("<p><b>a<br><p>b</b> c</i></div><hr>d", ["a", "b c", "d"]),
        ('a<script>"</p>"</script><!-- <p>x --><style>p{}</style>b<![odd]>c', ["abc"]),
        (
            "<p>a <button><div>x</div></button>b<p hidden>x<p>c<div style='display: none'><p>x</div>d",
            ["a b", "c", "d"],
        ),
        (
            "<b><a><p>one</b> two</a> three</p></b>four</br>five",
            ["one two three", "four five"],
        ),
        ("<h1>a</h2>b<span hidden><p>x</span>c", ["a", "bc"]),
        ("<p>a < b &am", ["a < b &am"]),
        ("<p>a<a href='cut", ["a"]),
        (f"&#{'9' * 5000};", ["�"]),
    ],
)
def test_parse_page_matches_browser_behavior(page, blocks):
    assert [node.text for node in parse_page(page) if node.text] == blocks


def test_saved_model_extracts_same_text_without_retraining(
    spark, sample_dir, tmp_path, monkeypatch
):
    expected = collect_rows(extract_articles(spark, sample_dir, out_dir=str(tmp_path)))
    monkeypatch.setattr(html_extraction, "train_extractor", stop_here)
    assert_dataframe_rows(
        extract_articles(spark, sample_dir, model_dir=f"{tmp_path}/extractor_model"),
        None,
        expected,
    )


def test_message_passing_matches_brute_force_marginals():
    parent = np.array([0, 0, 1, 1, 0, 5, 5])
    depth = np.array([0, 1, 2, 2, 1, 0, 1])
    potentials = np.random.default_rng(0).normal(size=(3, 7))
    labels = np.array(list(product([0, 1], repeat=7)))
    parent_labels = labels[:, parent] * (depth > 0)
    scores = np.exp(
        labels @ potentials[0]
        + (labels * parent_labels) @ potentials[1]
        + parent_labels @ potentials[2]
    )
    node_marginals, edge_marginals = Forest(parent, depth).marginals(potentials)
    assert np.allclose(node_marginals, scores @ labels / scores.sum()) and np.allclose(
        edge_marginals, scores @ (labels * parent_labels) / scores.sum()
    )

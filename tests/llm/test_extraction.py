"""Tests for main-text extraction on held-out pages and hand-written synthetic layouts."""

import html
import re
from random import Random

import numpy as np
import pytest

from stallwatch.cluster.workspace import create_local_dataframe
from stallwatch.llm.block_labeller import (
    BlockLabeller,
    LabellerSettings,
    featurize_blocks,
    train_labeller,
)
from stallwatch.llm.extraction import extract_main_text, fit_block_labeller
from stallwatch.llm.html_blocks import parse_blocks
from stallwatch.llm.html_examples import generate_synthetic_page
from stallwatch.llm.queries import read_table
from tests.llm import corpora

PAGES_SCHEMA = "page_id bigint, url string, html string"
LINK_LIST_HTML = "<ul>" + '<li><a href="/">{2}</a></li>' * 5 + "</ul>"
# Placeholders: {n} expands to n words of boilerplate, and [n] to n words of article text.
LAYOUTS = {
    "semantic": f"<header><h1>{{3}}</h1><nav>{LINK_LIST_HTML}</nav></header><main><article><h1>[6]</h1>"
    "<p>[60]</p><aside>{30}</aside><h2>[3]</h2><p>[2]</p><ul><li>[9]<li>[7]</ul><p>[80]</article>"
    '<section id="comments"><article><p>{70}</p></article></section></main><footer>{12}</footer>',
    "named": f'<div id="cookieBanner">{{25}}<button>OK</button></div><div class="top-menu">{LINK_LIST_HTML}'
    '</div><div class="page has-sidebar"><div class="post-body"><h1>[5]</h1><p>[90]</p>'
    '<div class="ad-slot">{15}</div><p>[40]</p></div><div class="sidebar"><p>{50}</p></div>'
    '<div class="comment-list"><div class="comment"><p>{60}</p></div></div></div>'
    '<form><label>{3}</label><input></form><div class="site-footer">{10}</div>',
    "obscure": f'<div class="x1">{LINK_LIST_HTML}</div><div class="x2"><h1>[7]</h1><p>[70]</p><p>[35]</p>'
    f'<p>[110]</p><p>[50]</p></div><div class="x3"><h3>{{2}}</h3>{LINK_LIST_HTML}</div>'
    '<div class="x4">&copy; {6}</div>',
    "table": f"<table><tr><td>{LINK_LIST_HTML}<td><h1>[4]</h1><p>[80]<p>[65]<p>[30]</table>"
    f"<div>{LINK_LIST_HTML}</div>",
    "bare": "<p>[50]</p><p>[70]</p>",
    "plain text": "[40]",
    "no article": f"<nav>{LINK_LIST_HTML}</nav><footer>{{20}}</footer>",
    "long": f"<nav>{LINK_LIST_HTML}</nav><article>{'<p>[12]</p>' * 5000}</article><footer>{{9}}</footer>",
}


@pytest.fixture(scope="module")
def crawl(spark, sample_root):
    return read_table(spark, str(sample_root / "sf0.01"), "pages")


@pytest.fixture(scope="module")
def model(crawl):
    return fit_block_labeller(
        corpora.with_conflicting_columns(crawl.filter("page_id % 2 = 0"))
    )


def extract_block_texts(page):
    return [block.text for block in parse_blocks(page)]


def test_extracts_exact_article_text_from_held_out_pages(crawl, model):
    rows = extract_main_text(crawl.filter("page_id % 2 = 1"), model).collect()
    assert len(rows) > 100
    for row in rows:
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text_from_hand_written_layouts(spark, model, layout):
    rng, expected_lines = Random(15), []

    def expand_placeholder(match):
        text = " ".join(corpora.generate_text(rng, int(match[2])).split())
        expected_lines.extend([text] * (match[1] == "["))
        return text

    page = re.sub(r"([\[{])(\d+)[\]}]", expand_placeholder, LAYOUTS[layout])
    [row] = extract_main_text(
        create_local_dataframe(spark, [(1, None, page)], PAGES_SCHEMA), model, "\n"
    ).collect()
    assert row.text.splitlines() == expected_lines


def test_handles_edge_case_rows(spark, model):
    rows = [
        (None, None, None),
        (1, "u", ""),
        (2, "u", "<"),
        *[(3, "u", "<article>A b.</article>")] * 2,
    ]
    pages_df = create_local_dataframe(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS text"
    )
    actual = extract_main_text(
        corpora.with_conflicting_columns(pages_df), model
    ).collect()
    assert [row.text for row in actual if row.page_id != 2] == ["", "", "A b.", "A b."]


def test_training_succeeds_on_empty_input(spark):
    pages_df = create_local_dataframe(spark, [], PAGES_SCHEMA)
    assert extract_main_text(
        pages_df, fit_block_labeller(pages_df, LabellerSettings(layouts=9, steps=3))
    ).isEmpty()


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("<p>a<b>b</b>c<br>d\n\te&nbsp;f<p>g", ["abc d e f", "g"]),
        ("<P>&lt;p&gt; &amp;amp; &#233;&#x1F600; 1 < 2</DIV>", ["<p> &amp; é😀 1 < 2"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        (
            "<a title='a>b' href=x>link</a><svg/>ed<textarea><p>no</textarea>",
            ["linked"],
        ),
        ("<!DOCTYPE html><?xml?>a<script>never closed<p>b", ["a"]),
        ("a<!-- never closed", ["a"]),
        pytest.param(f"a&#{'9' * 5000};b", ["a\ufffdb"], id="endless reference"),
        ('a<p class="cut', ["a"]),
    ],
)
def test_parses_blocks_from_edge_case_markup(page, expected):
    assert extract_block_texts(page) == expected


@pytest.mark.parametrize(
    "repeated", ["<div>", "</div>", "<a b='", "<!--", "<a ", '<p class="post">']
)
def test_parses_pathological_markup_in_linear_time(repeated):
    assert extract_block_texts("<p>start</p>" + repeated * 100_000)[0] == "start"


def test_gradients_match_finite_differences_and_batched_pages_are_independent():
    rng = Random(16)
    examples = [
        generate_synthetic_page(corpora.generate_text(rng, 300).split(), rng)
        for _ in range(4)
    ]
    trained_model = train_labeller(
        examples, LabellerSettings(width=5, units=3, steps=5)
    )
    model = BlockLabeller(
        {name: values.astype(float) for name, values in trained_model.weights.items()}
    )
    pages = [page for page, _ in examples]
    labels = np.concatenate([page_labels for _, page_labels in examples])
    features = featurize_blocks([*pages[:2], [], *pages[2:]])
    unbatched_probs = np.concatenate(
        [model.probabilities(featurize_blocks([page])) for page in pages]
    )
    assert model.probabilities(features) == pytest.approx(unbatched_probs)

    for name, gradient in model.gradients(features, labels).items():
        direction = np.random.default_rng(0).normal(size=np.shape(gradient))
        losses = []
        for delta in (1e-6, -2e-6, 1e-6):
            model.weights[name][...] += delta * direction
            losses.append(
                -np.log(np.abs(1 - labels - model.probabilities(features))).mean()
            )
        assert np.sum(gradient * direction) == pytest.approx(
            (losses[0] - losses[1]) / 2e-6, rel=1e-4
        )

"""Test main-text extraction on hand-written synthetic pages that are not in the training set."""

import random
from itertools import product

import numpy as np
import pytest

from greffe.llm.extraction import FRAME, compute_edge_marginals, fit_content_model
from greffe.llm.page_layouts import generate_synthetic_pages
from greffe.llm.page_trees import Forest
from tests.llm.support import make_pages_df, generate_text

ARTICLE_TEXT = "The harbour reopened on Monday after a week of repairs, and the first ferry left shortly before noon."
COMMENT_TEXT = "I have taken that ferry for twenty years and I can tell you that it has never once left on time, ever."
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/sport">Sport</a></ul>'
EXPECTED = {
    f"<html><head><title>Site</title><style>p{{}}</style><script>t='</p>'</script><body><header><h1>Daily</h1></header>"
    f"<nav>{MENU_HTML}</nav><main><article><h1>Ferry</h1><p>{ARTICLE_TEXT}<aside>{COMMENT_TEXT}</aside><p>Yes.</article>"
    f"<section id=comments><article><p>{COMMENT_TEXT}</article></section></main>"
    "<footer>© Daily</footer>": f"Ferry {ARTICLE_TEXT} Yes.",
    f'<div class="cookieBanner">We use cookies.</div><div id="topbar">{MENU_HTML}</div><div class="entry"><h2>Ferry</h2>'
    f'<p>{ARTICLE_TEXT}</p><div class="ad-slot">Buy boats now</div><p>{ARTICLE_TEXT}</p><form><p>Write to us</p><input></form></div>'
    f'<div class="sidebar"><p>{COMMENT_TEXT}</p></div><div class="site-footer">Imprint</div>': f"Ferry {ARTICLE_TEXT} {ARTICLE_TEXT}",
    f"<table><tr><td>{MENU_HTML}<td><div><h1>Ferry</h1><p>{ARTICLE_TEXT}<p>{ARTICLE_TEXT}</div></table>"
    "<div>All rights reserved</div>": f"Ferry {ARTICLE_TEXT} {ARTICLE_TEXT}",
    "<article><p>\n Fish &amp;\t<b>ch</b>ips<br>caf&eacute; &#x1F3E8; &lt;p&gt;<!-- no --><span hidden>no</span>"
    "<ul><li>one<li>two</ul><p><b>open<p>end</b></article>": "Fish & chips café 🏨 <p> one two open end",
    f"<nav>{MENU_HTML}</nav><article>{f'<p>{ARTICLE_TEXT}' * 3000}</article>"
    f"<div class=comments>{f'<p>{COMMENT_TEXT}' * 6000}</div>": " ".join(
        [ARTICLE_TEXT] * 3000
    ),
    f"<article><![odd]><p>{ARTICLE_TEXT}</i></td><a href='cut off": ARTICLE_TEXT,
    f"<nav>{MENU_HTML}</nav><article>{'<div>' * 3000}{ARTICLE_TEXT}": ARTICLE_TEXT,
    f"<nav>{MENU_HTML}</nav><footer>© Daily</footer>": "",
    f"<article>{ARTICLE_TEXT}&#{'9' * 5000};": f"{ARTICLE_TEXT}\N{REPLACEMENT CHARACTER}",
    ARTICLE_TEXT: ARTICLE_TEXT,
    "": "",
    None: "",
}


@pytest.fixture(scope="module")
def extracted(spark):
    rng = random.Random(0)
    corpus = [
        (
            n,
            None,
            "".join(f"<p>{generate_text(rng, rng.randint(3, 90))}" for _ in range(6)),
        )
        for n in range(30)
    ]
    model = fit_content_model(
        generate_synthetic_pages(
            make_pages_df(spark, [*corpus, corpus[0], (None, None, None)])
        )
    )
    return dict(
        make_pages_df(spark, [(1, None, html) for html in EXPECTED])
        .select("html", model.main_text("html"))
        .collect()
    )


@pytest.mark.parametrize("html", EXPECTED, ids=range(len(EXPECTED)))
def test_extracts_only_article_text(extracted, html):
    assert extracted[html] == EXPECTED[html]


def test_message_passing_marginals_match_brute_force():
    forest = Forest.parse(["<div><p>a</p>b</div>", "c"])
    nodes = np.arange(len(forest.parent))
    potentials = np.random.default_rng(0).normal(size=(len(nodes), 3, 3))
    expected = np.zeros((len(nodes), 3, 3))
    for states in map(np.array, product(range(3), repeat=len(nodes))):
        edges = nodes, np.where(forest.parent < 0, FRAME, states[forest.parent]), states
        expected[edges] += np.exp(potentials[edges].sum())
    assert compute_edge_marginals(forest, potentials) == pytest.approx(
        expected / expected[0].sum()
    )


def test_model_learns_content_from_training_labels(spark):
    train_df = make_pages_df(
        spark,
        [
            (
                1,
                None,
                '<article>story</article><footer data-label="content">imprint</footer>',
            )
        ],
    )
    test_df = make_pages_df(
        spark, [(2, None, "<article>another story</article><footer>address</footer>")]
    )
    assert (
        test_df.select(fit_content_model(train_df).main_text("html")).first()[0]
        == "address"
    )


def test_handles_empty_tables(spark):
    empty_df = make_pages_df(spark, [])
    model = fit_content_model(empty_df)
    assert generate_synthetic_pages(empty_df, n_layouts=3).count() == 3
    assert empty_df.select(model.main_text("html")).collect() == []
    assert (
        make_pages_df(spark, [(1, None, ARTICLE_TEXT)])
        .select(model.main_text("html"))
        .first()[0]
        == ""
    )

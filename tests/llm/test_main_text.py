"""Test main text extraction on held-out pages. The pages and their markup errors are synthetic."""

from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import add_conflicting_columns
from tests.support import collect_multiset, create_df
from weirline.llm.boosting import fit_trees, predict
from weirline.llm.dom import Forest, node_features
from weirline.llm.layouts import generate_synthetic_pages
from weirline.llm.main_text import (
    choose_nodes,
    extract_main_text,
    fit_extractor,
    extract_text_batch,
)

LONG_TEXT = (
    "The river rose through the night and the keepers opened the gates one after another. "
    * 3
)
ARTICLE_PARAGRAPHS = [
    f"{word}: {LONG_TEXT}".strip() for word in ("First", "Second", "Third")
]
PARAGRAPHS_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in ARTICLE_PARAGRAPHS)
NAV_LINKS_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/a>News</a><li><a href=/b>About us</a></ul>"
)
LAYOUTS = {
    "landmarks": f"""<header><h1>The Gazette</h1><nav>{NAV_LINKS_HTML}</nav></header>
        <main><article><h1>Flood</h1>{PARAGRAPHS_HTML}</article></main>
        <aside><h3>About</h3><p>{LONG_TEXT}</p></aside><footer><p>All rights reserved.</p></footer>""",
    "class names": f"""<div id=cookieNotice>We use cookies. {LONG_TEXT}</div>
        <div class=top-menu>{NAV_LINKS_HTML}</div><div class="wrap has-sidebar">
        <div class=post><h1>Flood</h1><div class=entry-content>{PARAGRAPHS_HTML}</div></div>
        <div id=comments><div class=comment><p>{LONG_TEXT * 5}</p></div></div>
        <div class=sidebar><p>{LONG_TEXT}</p></div></div><div class=site-footer>Imprint</div>""",
    "clutter inside": f"""<article><header><h1>Flood</h1></header><p>{ARTICLE_PARAGRAPHS[0]}
        <div class=ad>Buy boats today!</div><p>{ARTICLE_PARAGRAPHS[1]}<aside>Read more about dams</aside>
        <p>{ARTICLE_PARAGRAPHS[2]}<form><label>Your address</label><input><button>Join</button></form>
        <footer>Filed in water</footer>
        <section class=comments><h2>Replies</h2><article><p>{LONG_TEXT}</article></section></article>""",
    "no hints": f"""<div><div>{NAV_LINKS_HTML}</div><div><h1>Flood</h1>{PARAGRAPHS_HTML}</div>
        <div>{NAV_LINKS_HTML}</div></div><div>All rights reserved.</div>""",
    "one big form": f"<form><nav>{NAV_LINKS_HTML}</nav><div id=main><h1>Flood</h1>{PARAGRAPHS_HTML}</div></form>",
}


@pytest.fixture(scope="module")
def trees(spark, small_dir):
    return fit_extractor(
        add_conflicting_columns(spark.read.parquet(f"{small_dir}/pages.parquet"))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(trees, layout):
    assert extract_text_batch([LAYOUTS[layout]], trees) == [
        "\n".join(["Flood", *ARTICLE_PARAGRAPHS])
    ]


def test_exact_match_rate_on_held_out_synthetic_pages(trees):
    html_pages, expected = zip(*generate_synthetic_pages(200, seed=99))
    assert (
        np.mean(np.array(extract_text_batch(html_pages, trees)) == np.array(expected))
        > 0.88
    )


def test_handles_edge_case_pages(spark, trees):
    cases = {
        None: "",
        "": "",
        "just text": "just text",
        f"<nav>{NAV_LINKS_HTML}</nav><div class=ad>Buy</div><article> </article><footer>End</footer>": "",
        "<title>t</title><article><p> a&amp;b&nbsp;\n c<b>d</b><br>&#x1F600;<p>e": "a&b cd 😀\ne",
        "<article><p>a<script>'</p>'</script><!-- b --><i hidden>c</i>d<style>e</style>": "ad",
        "<article>" + "<div>" * 5000 + ARTICLE_PARAGRAPHS[0]: ARTICLE_PARAGRAPHS[0],
        "<article>" + PARAGRAPHS_HTML * 3000: "\n".join(ARTICLE_PARAGRAPHS * 3000),
    }
    pages = [(i or None, None, html) for i, html in enumerate(cases)]
    pages.append(pages[2])
    pages_df = add_conflicting_columns(
        create_df(spark, pages, "page_id long, url string, html string")
    )
    expected = [
        (page_id, url, cases[html], len(cases[html])) for page_id, url, html in pages
    ]
    assert collect_multiset(
        extract_main_text(pages_df.withColumn("text", pages_df.url), trees)
    ) == collect_multiset(expected)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <tr> <a> </a> <svg> </svg> <br/> <div/> <![ <!-- --> "
            f"<script> < > x &amp; &#{'9' * 5000};".split()
        )
    )
)
def test_malformed_html_parses_to_well_formed_tree(fragments):
    forest = Forest.of(["".join(fragments)] * 2)
    assert (forest.stops <= forest.stops[forest.parents]).all()
    assert np.isfinite(node_features(forest)).all()


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 7), st.integers(-5, 5)), min_size=1, max_size=8)
)
def test_decoding_finds_highest_scoring_consistent_selection(nodes):
    parents = [parent % (i + 1) for i, (parent, _) in enumerate(nodes)]
    scores = [score for _, score in nodes]

    def is_consistent(mask):
        children_by_parent = {
            p: [c for c, q in enumerate(parents) if q == p != c] for p in parents
        }
        return all(
            mask[p] == any(mask[c] for c in children)
            for p, children in children_by_parent.items()
            if children
        )

    selected = choose_nodes(parents, scores)
    candidates = product((False, True), repeat=len(nodes))
    assert is_consistent(selected)
    assert np.dot(selected, scores) == max(
        np.dot(c, scores) for c in candidates if is_consistent(c)
    )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 4)).astype(np.float32)
    labels = features[:, 0] * features[:, 1] > 0
    predictions = (
        predict(fit_trees(features[:4000], labels[:4000]), features[4000:]) > 0
    )
    assert (predictions == labels[4000:]).mean() > 0.95

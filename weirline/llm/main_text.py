"""Extract the main text of web pages by classifying DOM blocks with boosted trees.

The model scores each node on whether it contains main text. Scores can conflict, for example when
an article-like paragraph is inside a comment section, so extraction selects the hierarchically
consistent set of nodes with the highest total score for each page.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirline.llm.batches import map_chunks
from weirline.llm.boosting import Tree, fit_trees, predict
from weirline.llm.documents import sanitize_text
from weirline.llm.dom import Forest, node_features
from weirline.llm.layouts import generate_synthetic_pages
from weirline.llm.training import SampleLimit, draw_stratified_sample
from weirline.session import ship_with_tasks
from weirline.storage.scratch import scratch_scope

ship_with_tasks(__name__)


def fit_extractor(
    pages: DataFrame,
    labelled_pages: Iterable[tuple[str, str]] | None = None,
    sample_limit: SampleLimit = SampleLimit(max_rows=200, max_bytes=4 << 20),
) -> list[Tree]:
    """Train the extractor on labelled pages and a bounded sample of ``pages``.

    ``labelled_pages`` holds ``(html, main_text)`` pairs and defaults to synthetic pages. Sampled
    pages are weakly labelled from their markup if it is unambiguous, and skipped otherwise.
    """
    html_pages, main_texts = zip(
        *(generate_synthetic_pages() if labelled_pages is None else labelled_pages)
    )
    labelled_forest = Forest.of(html_pages)
    main_lines = [set(main_text.split("\n")) - {""} for main_text in main_texts]
    is_main = np.array(
        [
            text in main_lines[page]
            for text, page in zip(labelled_forest.texts, labelled_forest.pages)
        ]
    )
    with scratch_scope():
        sample = draw_stratified_sample(
            pages.select("page_id", sanitize_text("html")), {1: pages}, sample_limit
        )
        sample_forest = Forest.of(row.html for row in sorted(sample.collect()))
    is_unambiguous, weak_labels = sample_forest.own_labels()
    return fit_trees(
        np.r_[
            node_features(labelled_forest), node_features(sample_forest)[is_unambiguous]
        ],
        np.r_[labelled_forest.below(is_main) > 0, weak_labels[is_unambiguous]],
    )


def extract_main_text(pages: DataFrame, trees: list[Tree]) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` and its ``n_chars`` for each input row.

    Character references are decoded, whitespace within a block is collapsed, and the selected
    blocks are joined by newlines in document order. No shuffle is required.

    Null or empty ``html`` gives an empty string. Long, deeply nested and malformed pages are parsed
    in full. The text depends only on the HTML, so duplicate rows get identical results and null
    ids or URLs pass through. Empty input gives an empty result, and other columns are ignored.
    """

    def extract_chunk(html_pages: pa.Array) -> tuple:
        return (extract_text_batch(html_pages.to_pylist(), trees),)

    sanitized_pages = pages.select("page_id", "url", sanitize_text("html"))
    texts = map_chunks(sanitized_pages, "html", extract_chunk, "text string")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def extract_text_batch(html_pages: list[str], trees: list[Tree]) -> list[str]:
    """Return the main text of each page."""
    forest = Forest.of(html_pages)
    selected = choose_nodes(
        forest.parents.tolist(), predict(trees, node_features(forest)).tolist()
    )
    blocks: list[list[str]] = [[] for _ in html_pages]
    for text, page, is_selected in zip(forest.texts, forest.pages.tolist(), selected):
        if text and is_selected:
            blocks[page].append(text)
    return list(map("\n".join, blocks))


def choose_nodes(parents: list[int], scores: list[float]) -> list[bool]:
    """Return a mask of the hierarchically consistent node set with the highest total score.

    If a node is selected, so are its parent and at least one of its children, if it has any.
    Parents must precede their children, and a root is its own parent. Ties exclude the node.
    """
    gains, best_child = list(scores), {}
    for node in reversed(range(len(parents))):
        if node in best_child:
            gains[node] += min(gains[best_child[node]], 0)
        if (parent := parents[node]) != node:
            gains[parent] += max(gains[node], 0)
            if gains[node] >= gains[best_child.setdefault(parent, node)]:
                best_child[parent] = node
    selected = [gain > 0 for gain in gains]
    for node, parent in enumerate(parents):
        if parent != node:
            selected[node] = selected[parent] and (
                selected[node] or best_child[parent] == node
            )
    return selected

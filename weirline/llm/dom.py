"""Parse HTML pages into block-level DOM trees and extract numeric features for each node."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np

from weirline.session import ship_with_tasks

ship_with_tasks(__name__)

# Categories of tags and of class, id and role tokens that the model distinguishes.
TAG_KINDS = {
    "article": "article",
    "main": "main",
    "header": "header",
    "landmark": "nav menu footer aside dialog",
    "form": "form fieldset",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "item": "ul ol dl li dt dd",
    "cell": "table caption thead tbody tfoot tr td th",
    "insert": "blockquote pre figure figcaption",
}
WORD_KINDS = {
    "content": "article content post entry story main body text prose",
    "menu": (
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar search tags"
    ),
    "frame": "header masthead topbar footer foot copyright legal contentinfo",
    "side": "sidebar side aside rail widget related recommended share social complementary",
    "advert": "ad ads advert adverts advertisement advertising sponsor sponsored promo banner",
    "notice": (
        "notice cookie cookies consent gdpr alert popup modal newsletter subscribe signup login"
    ),
    "comment": "comment comments reply replies respond responses discussion feedback reviews",
}
MARKUP_FLAGS = {kind: 1 << bit for bit, kind in enumerate([*TAG_KINDS, *WORD_KINDS])}
_CONTENT_MASK = sum(MARKUP_FLAGS[kind] for kind in ("article", "main", "content"))
_BOILERPLATE_MASK = sum(
    MARKUP_FLAGS[kind] for kind in ("header", "landmark", "form", *list(WORD_KINDS)[1:])
)
_TAG_MARKS, _WORD_MARKS = (
    {
        name: MARKUP_FLAGS[kind]
        for kind, names in kinds.items()
        for name in names.split()
    }
    for kinds in (TAG_KINDS, WORD_KINDS)
)

# Block-level elements, elements whose text is not page content, and elements treated as void.
_BLOCK_TAGS = {
    *_TAG_MARKS,
    *"address center details div hgroup hr legend section summary".split(),
}
_SKIPPED_TAGS = set(
    "script style title template noscript iframe svg select textarea button".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr html head body".split()
)
# Open blocks that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


@dataclass(frozen=True)
class Forest:
    """Flattened DOM trees in document order: one root per page, block elements and text blocks.

    The subtree of node ``i`` spans the indices from ``i`` to ``stops[i]``, exclusive. Only text
    blocks have non-empty ``texts``, and only roots point to themselves in ``parents``.
    """

    texts: list[str]
    pages: np.ndarray
    parents: np.ndarray
    depths: np.ndarray
    marks: np.ndarray
    linked: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, pages: Iterable[str]) -> "Forest":
        """Parse pages leniently, omitting elements that have no visible text."""
        texts, nodes = [], []
        for page_no, html in enumerate(pages):
            parser = _PageParser(page_no, texts, nodes)
            parser.feed(
                _OVERLONG_CHARREF_PATTERN.sub(r"&#\1", html).replace("<![", "<!-[")
            )
            parser.close()
        return cls(texts, *np.array(nodes, np.int64).reshape(-1, 6).T)

    def lengths(self) -> np.ndarray:
        """Return the number of characters in each node's own text."""
        return np.fromiter(map(len, self.texts), np.int64)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = np.cumulative_sum(values, dtype=np.int64, include_initial=True)
        return prefix_sums[self.stops] - prefix_sums[:-1]

    def nearest(self, mask: int) -> np.ndarray:
        """Return each node's nearest ancestor-or-self with a flag in ``mask``, or else its root."""
        ancestors = np.where(
            self.marks & mask, np.arange(len(self.parents)), self.parents
        )
        while ((next_ancestors := ancestors[ancestors]) != ancestors).any():
            ancestors = next_ancestors
        return ancestors

    def own_labels(self) -> tuple[np.ndarray, np.ndarray]:
        """Return weak labels per node: whether its page is unambiguous, and if it has main text.

        A page is unambiguous if it has exactly one ``article``, which neither contains nor is
        nested in an element flagged as boilerplate. Labels are only valid for those pages.
        """
        in_article, in_boilerplate = (
            self.depths[self.nearest(m)] > 0
            for m in (MARKUP_FLAGS["article"], _BOILERPLATE_MASK)
        )
        has_one_article = self.below(self.marks & MARKUP_FLAGS["article"] > 0) == 1
        is_unambiguous = has_one_article & (
            self.below(in_article & in_boilerplate) == 0
        )
        return is_unambiguous[self.nearest(0)], self.below(in_article) > 0


def node_features(forest: Forest) -> np.ndarray:
    """Build a feature row per node: text density, markup, depth, and sibling and ancestor stats."""
    parents = forest.parents
    depths = forest.depths
    lengths = forest.lengths()
    index = np.arange(len(parents))
    roots = forest.nearest(0)
    is_text = lengths > 0
    n_chars = forest.below(lengths)
    n_blocks = forest.below(is_text)
    text_density = n_chars / np.maximum(n_blocks, 1)
    link_density = forest.below(forest.linked) / (n_chars + 1)
    page_fraction = n_chars / (n_chars[roots] + 1)
    # A text block is represented by its parent element when it is the only child.
    n_children = np.bincount(parents, depths > 0, len(parents))
    container = np.where(is_text & (n_children[parents] == 1), parents, index)
    next_sibling = np.where(forest.stops < forest.stops[parents], forest.stops, index)
    prev_sibling = index.copy()
    prev_sibling[next_sibling[next_sibling != index]] = index[next_sibling != index]

    features = [
        is_text,
        depths,
        n_chars,
        n_blocks,
        text_density,
        link_density,
        page_fraction,
        n_children,
    ]
    features += [
        (forest.marks | forest.marks[container]) & flag > 0
        for flag in MARKUP_FLAGS.values()
    ]
    features += [
        n_children[parents[container]],
        n_chars / (n_chars[parents[container]] + 1),
    ]
    for relative in (
        parents[container],
        parents[parents[container]],
        prev_sibling[container],
        next_sibling[container],
    ):
        features += [
            text_density[relative],
            link_density[relative],
            page_fraction[relative],
        ]

    masks = (
        _CONTENT_MASK,
        _BOILERPLATE_MASK,
        MARKUP_FLAGS["article"],
        MARKUP_FLAGS["comment"],
        MARKUP_FLAGS["landmark"],
    )
    content, boilerplate, article, *_ = ancestors = list(map(forest.nearest, masks))
    features += [
        np.sign(depths[candidate] - depths[boilerplate])
        for candidate in (content, article)
    ]
    in_nested_article = depths[article[parents[article]]] > 0
    in_plain_article = (
        (depths[article] > 0) & ~in_nested_article & (depths[boilerplate] == 0)
    )
    for node_mask in (depths[boilerplate] == 0, in_plain_article, in_nested_article):
        subtree_counts = forest.below(lengths * node_mask)
        features += [
            subtree_counts / np.maximum(n_chars, 1),
            subtree_counts / np.maximum(subtree_counts[roots], 1),
        ]
    for ancestor in ancestors:
        features.append(np.where(depths[ancestor] > 0, page_fraction[ancestor], -1))
    for kind in ("article", "title"):
        has_flag = forest.marks & MARKUP_FLAGS[kind] > 0
        subtree_counts = forest.below(has_flag)
        running_counts = np.cumsum(has_flag)
        features += [
            subtree_counts,
            subtree_counts[parents[container]],
            subtree_counts[roots],
            running_counts - running_counts[roots],
        ]
        features.append(
            np.where(depths[boilerplate] > 0, subtree_counts[boilerplate], -1)
        )
    char_offsets = np.cumsum(lengths) - lengths
    features.append((char_offsets - char_offsets[roots]) / (n_chars[roots] + 1))
    return np.ascontiguousarray(np.array(features, np.float32).T)


class _Element(NamedTuple):
    tag: str
    n_blocks: int
    unseen: bool
    linked: bool
    inline_marks: int


class _PageParser(HTMLParser):
    """Parser that appends one page's texts and node records, in ``Forest`` field order."""

    def __init__(self, page_no: int, texts: list[str], nodes: list[list[int]]) -> None:
        super().__init__()
        self.page_no = page_no
        self.texts = texts
        self.nodes = nodes
        self.open = [_Element("", 1, False, False, 0)]
        self.open_at: dict[str, list[int]] = defaultdict(list)
        # Tag and flags of each open block, and node indices of those that contain text so far.
        self.blocks = [("", 0)]
        self.path = [self._add_node(len(nodes), 0, 0)]
        self.pieces: list[str] = []
        self.n_linked, self.shared_marks = 0, -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_text()
            while (
                open_tag := self.blocks[-1][0]
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close_from(self.open_at[open_tag][-1])
        elif tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS:
            return
        parent = self.open[-1]
        is_hidden, flags = _parse_attributes(attrs)
        if is_block:
            self.blocks.append(
                (tag, flags | _TAG_MARKS.get(tag, 0) | parent.inline_marks)
            )
        is_skipped = parent.unseen or is_hidden or tag in _SKIPPED_TAGS
        inline_flags = 0 if is_block else flags | parent.inline_marks
        self.open_at[tag].append(len(self.open))
        self.open.append(
            _Element(
                tag,
                len(self.blocks),
                is_skipped,
                parent.linked or tag == "a",
                inline_flags,
            )
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_text()
        if stack_indices := self.open_at.get(tag):
            in_current_block = self.open[stack_indices[-1]].n_blocks == len(self.blocks)
            if in_current_block or tag in _BLOCK_TAGS or tag in _SKIPPED_TAGS:
                self._close_from(stack_indices[-1])

    def handle_data(self, data: str) -> None:
        element = self.open[-1]
        if not element.unseen:
            self.pieces.append(data)
            if not data.isspace():
                self.n_linked += element.linked * len(data)
                self.shared_marks &= element.inline_marks

    def close(self) -> None:
        super().close()
        self._end_text()
        for node in self.path:
            self.nodes[node][-1] = len(self.nodes)

    def _close_from(self, stack_index: int) -> None:
        while len(self.open) > stack_index:
            self.open_at[self.open.pop().tag].pop()
        del self.blocks[self.open[-1].n_blocks :]
        while len(self.path) > len(self.blocks):
            self.nodes[self.path.pop()][-1] = len(self.nodes)

    def _end_text(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            for _, flags in self.blocks[len(self.path) :]:
                self.path.append(self._add_node(self.path[-1], len(self.path), flags))
            n_link_chars = min(self.n_linked, len(text))
            self._add_node(
                self.path[-1], len(self.path), self.shared_marks, n_link_chars, text
            )
        self.pieces, self.n_linked, self.shared_marks = [], 0, -1

    def _add_node(
        self, parent: int, depth: int, flags: int, n_link_chars: int = 0, text: str = ""
    ) -> int:
        self.texts.append(text)
        self.nodes.append(
            [self.page_no, parent, depth, flags, n_link_chars, len(self.nodes) + 1]
        )
        return len(self.nodes) - 1


def _parse_attributes(attributes: list[tuple[str, str | None]]) -> tuple[bool, int]:
    """Return whether an element is hidden, and the markup flags for its attribute tokens."""
    is_hidden, flags = False, 0
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop"):
            for token in _NAME_TOKEN_PATTERN.findall(value or ""):
                flags |= _WORD_MARKS.get(token.lower(), 0)
        elif name == "style":
            is_hidden |= "display:none" in "".join((value or "").lower().split())
        else:
            is_hidden |= name == "hidden"
    return is_hidden, flags

"""Parse web pages into block trees and compute node features that separate main content from boilerplate.

A node is a block-level element, an inline element whose class, id or role marks it as boilerplate, or the text
between two such elements. Content that a browser would not render is skipped.
"""

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

LABEL_ATTRIBUTE = "data-label"
CONTENT_LABEL = "content"
BOILERPLATE_LABEL = "boilerplate"

# HTML tags grouped by structural role.
_TAGS_BY_KIND = {
    "page": "",
    "text": "",
    "inline": "",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "list": "dl ol ul",
    "item": "dd dt li",
    "table": "caption table tbody td tfoot th thead tr",
    "exhibit": "blockquote details figcaption figure pre summary",
    "division": "address center div section",
    "article": "article",
    "main": "main",
    "header": "header",
    "form": "fieldset form",
    "furniture": "aside button dialog footer label menu nav search",
}
_KIND_IDS = {name: kind_id for kind_id, name in enumerate(_TAGS_BY_KIND)}
_KIND_ID_BY_TAG = {
    tag: _KIND_IDS[name] for name, tags in _TAGS_BY_KIND.items() for tag in tags.split()
}
_SKIPPED_TAGS = set(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = set(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in class, id and role attributes that hint at an element's purpose.
_HINT_KEYWORDS = {
    "furniture_hint": "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs colophon comment comments complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer discussion disqus foot footer gdpr legal login masthead menu modal nav navbar navigation newsletter "
    "notice overlay pager pagination popup promo promotion rail recommended related replies reply respond responses "
    "search share sharing side sidebar signup skip social sponsor sponsored subscribe tags toolbar topbar trending "
    "widget",
    "header_hint": "head header top",
    "content_hint": "article body content entry main post prose story text",
}
_HINT_BITS = {
    word: 1 << bit
    for bit, words in enumerate(_HINT_KEYWORDS.values())
    for word in words.split()
}
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Character references with several thousand digits exceed Python's integer string conversion limit.
_OVERLONG_CHARREF_PATTERN = re.compile("&#[0-9]{1000,};?")


class _TreeBuilder(HTMLParser):
    """Parses one page and appends its nodes to shared lists in document order."""

    def __init__(self, nodes: list[tuple], texts: list[str | None]):
        super().__init__()
        self._nodes, self._texts = nodes, texts
        # Stack of open elements: (tag, node index or None if hidden, whether it is labelled as content).
        self._open = [("", len(nodes), False)]
        self._n_open = Counter()
        self._run = []
        self._n_linked = 0
        self._link_depth = 0
        nodes.append((-1, 0, _KIND_IDS["page"], 0, 0, 0, False))
        texts.append(None)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _SKIPPED_TAGS:
            if tag in ("br", "hr"):
                self.handle_data(" ")
            return
        kind = _KIND_ID_BY_TAG.get(tag)
        while kind is not None and (
            self._open[-1][0] == "p"
            or self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close_innermost()
        hints, label, is_hidden = _read_attributes(attrs) if attrs else (0, None, False)
        _, parent, is_content = self._open[-1]
        if is_hidden or parent is None or tag in _HIDDEN_TAGS:
            self._push(tag, None, False)
        elif kind is not None or hints & 1 or label:
            self._end_run()
            is_content = label == CONTENT_LABEL if label else is_content
            if kind is not None or hints & 1:
                self._add(
                    _KIND_IDS["inline"] if kind is None else kind,
                    hints,
                    None,
                    is_content,
                )
                parent = len(self._nodes) - 1
            self._push(tag, parent, is_content)
        if tag == "a" and any(name == "href" for name, _ in attrs):
            self._link_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._n_open[tag]:
            while self._close_innermost() != tag:
                continue
        elif tag in ("p", "br"):
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if self._open[-1][1] is not None:
            self._run.append(data)
            if self._link_depth:
                self._n_linked += len(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![`` as the start of a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Finish parsing. Discard a truncated trailing tag or comment, which the base class would emit as text."""
        if not re.match("<[!/?a-zA-Z]", self.rawdata):
            super().close()
        while len(self._open) > 1:
            self._close_innermost()
        self._end_run()

    def _push(self, tag: str, node: int | None, is_content: bool) -> None:
        self._open.append((tag, node, is_content))
        self._n_open[tag] += 1

    def _close_innermost(self) -> str:
        if self._open[-1][1] is not None:
            self._end_run()
        tag = self._open.pop()[0]
        self._n_open[tag] -= 1
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_run(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                self._add(_KIND_IDS["text"], 0, text, self._open[-1][2])
            self._run, self._n_linked = [], 0

    def _add(self, kind: int, hints: int, text: str | None, is_content: bool) -> None:
        parent = self._open[-1][1]
        n_chars = len(text) if text else 0
        depth = self._nodes[parent][1] + 1
        self._nodes.append(
            (
                parent,
                depth,
                kind,
                hints,
                n_chars,
                min(self._n_linked, n_chars),
                is_content,
            )
        )
        self._texts.append(text)


def _read_attributes(
    attrs: list[tuple[str, str | None]],
) -> tuple[int, str | None, bool]:
    """Return an element's hint bitmask, its label, and whether it is hidden."""
    hints, label, is_hidden = 0, None, False
    for name, value in attrs:
        if name in ("class", "id", "role"):
            for word in _NAME_WORD_PATTERN.findall(value or ""):
                hints |= _HINT_BITS.get(word.lower(), 0)
        elif name == LABEL_ATTRIBUTE:
            label = value
        elif (
            name == "hidden"
            or name == "style"
            and _HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            is_hidden = True
    return hints, label, is_hidden


@dataclass(frozen=True)
class Forest:
    """Nodes of a batch of pages in document order. ``levels[d]`` indexes nodes at depth ``d``; roots have depth 0."""

    parent: np.ndarray
    levels: list[np.ndarray]
    kind: np.ndarray
    hints: np.ndarray
    n_chars: np.ndarray
    n_linked: np.ndarray
    is_labelled_content: np.ndarray
    texts: np.ndarray

    @classmethod
    def parse(cls, pages: Iterable[str | None]) -> "Forest":
        """Parse one or more pages. Null is treated as empty, and malformed markup is closed as in a browser."""
        nodes, texts = [], []
        for page in pages:
            builder = _TreeBuilder(nodes, texts)
            builder.feed(
                _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", page or "")
            )
            builder.close()
        parent, depth, kind, hints, n_chars, n_link_chars, is_content = np.array(
            nodes, np.int64
        ).T
        levels = np.split(
            np.argsort(depth, kind="stable"), np.cumsum(np.bincount(depth))[:-1]
        )
        return cls(
            parent,
            levels,
            kind,
            hints,
            n_chars,
            n_link_chars,
            is_content > 0,
            np.array(texts, object),
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(float)
        for nodes in reversed(self.levels[1:]):
            np.add.at(sums, self.parent[nodes], sums[nodes])
        return sums

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        sums = values.astype(float)
        for nodes in self.levels[1:]:
            sums[nodes] += sums[self.parent[nodes]]
        return sums

    def features(self) -> np.ndarray:
        """Return one feature row per node, covering kind, hints, text length, link density and position.

        No feature depends on the words in the text, so the model is language-independent.
        """
        root = self.levels[0][np.cumsum(self.parent < 0) - 1]
        parent = np.where(self.parent < 0, root, self.parent)
        kinds = {name: self.kind == kind_id for name, kind_id in _KIND_IDS.items()}
        hints = {
            name: self.hints >> bit & 1 > 0 for bit, name in enumerate(_HINT_KEYWORDS)
        }
        is_boilerplate = kinds["furniture"] | kinds["form"] | hints["furniture_hint"]
        in_boilerplate = self.above(is_boilerplate) > 0

        n_chars = self.below(self.n_chars)
        n_link_chars = self.below(self.n_linked)
        link_density = n_link_chars / np.maximum(n_chars, 1)
        # Down-weight text inside boilerplate so that a long comment thread doesn't outweigh a short article.
        text_score = self.below(
            (self.n_chars - self.n_linked) * np.where(in_boilerplate, 0.01, 1)
        )
        text_ratio = text_score / np.maximum(text_score[root], 1e-9)
        # A node's direct score counts only its own text nodes and children that contain a single text node.
        is_block = (self.below(kinds["text"]) == 1) & (self.parent >= 0)
        direct_score = (
            np.bincount(parent[is_block], text_score[is_block], len(parent)) * ~is_block
        )
        max_direct_score = np.maximum.reduceat(direct_score, self.levels[0])[
            np.cumsum(self.parent < 0) - 1
        ]
        is_top_candidate = (direct_score == max_direct_score) & (direct_score > 0)

        is_headline = kinds["headline"] & (link_density < 0.5)
        n_headlines = self.below(is_headline)
        cumulative_headlines = np.cumsum(is_headline)
        is_landmark = (kinds["article"] | kinds["main"]) & ~in_boilerplate
        n_landmarks = self.below(is_landmark)
        in_landmark = self.above(is_landmark) > 0
        is_article = kinds["article"] & ~in_boilerplate
        n_articles = self.below(is_article)
        article_depth = self.above(is_article)
        return np.column_stack(
            [
                *kinds.values(),
                *hints.values(),
                is_boilerplate & (text_ratio < 0.9),
                is_boilerplate & (n_headlines == 0),
                ~in_boilerplate & (text_ratio > 0.9),
                link_density,
                (link_density > 0.6)
                & (kinds["list"] | kinds["division"] | kinds["table"]),
                np.minimum(np.log1p(n_chars), 8) / 4,
                text_ratio,
                text_ratio > 0.5,
                direct_score / np.maximum(text_score[root], 1e-9),
                is_top_candidate,
                is_top_candidate[parent] & is_block,
                is_block & ~kinds["text"],
                n_headlines > 0,
                np.bincount(parent[is_headline], minlength=len(parent)) > 0,
                (cumulative_headlines == cumulative_headlines[root])
                & (n_headlines == 0)
                & (n_headlines[root] > 0),
                in_landmark,
                ~in_landmark & (n_landmarks == 0) & (n_landmarks[root] > 0),
                article_depth > 0,
                article_depth > 1,
                (article_depth == 0) & (n_articles == 0) & (n_articles[root] > 0),
            ]
        ).astype(np.float32)

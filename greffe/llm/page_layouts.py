"""Generate labelled training pages from an unlabelled corpus by inserting its text into random HTML layouts.

Each layout has a randomly chosen markup style (semantic tags, divs with descriptive class names, or anonymous
divs), an article, and boilerplate around and inside the article.
"""

import random
from html import escape
from itertools import cycle, islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greffe.llm.page_trees import (
    BOILERPLATE_LABEL,
    CONTENT_LABEL,
    LABEL_ATTRIBUTE,
    Forest,
)
from greffe.llm.training import collect_sample

N_LAYOUTS = 1_000
MAX_PAGE_BYTES = 100_000
_LAYOUTS_PER_PAGE = 4
_SEMANTIC, _NAMED, _ANONYMOUS = range(3)
# Maps each page component to its semantic tag (empty if none), followed by commonly used class names.
_PARTS = {
    "article": ("article", "post", "article-body", "entry-content", "story", "content"),
    "main": ("main", "main", "container", "primary", "page-content"),
    "header": ("header", "header", "masthead", "site-header", "top"),
    "menu": ("nav", "menu", "navbar", "main-nav", "breadcrumbs"),
    "sidebar": ("aside", "sidebar", "widget", "related-posts", "right-rail"),
    "footer": ("footer", "footer", "site-footer", "copyright"),
    "notice": ("", "cookie-notice", "consent", "alert", "notice"),
    "advert": ("", "ad", "advert", "sponsored-content", "promo"),
    "sharing": ("", "share", "social", "post-tags"),
    "comments": ("", "comments", "discussion", "comment-list"),
    "comment": ("", "comment", "reply", "comment-body"),
}


def _mark_as_content(content: str) -> str:
    """Label markup as content without adding a node to the parsed tree."""
    return f'<span {LABEL_ATTRIBUTE}="{CONTENT_LABEL}">{content}</span>'


class _RandomLayout:
    """Builds a page with a random layout from the given paragraphs."""

    def __init__(self, paragraphs: list[str], seed: int):
        self._random = random.Random(seed)
        self._paragraphs = cycle(paragraphs)
        self._words = cycle(" ".join(paragraphs).split())
        self._style = self._random.choice([_SEMANTIC, _NAMED, _ANONYMOUS])
        # Some boilerplate may be anonymous even when the article has a semantic tag or class name.
        self._unnamed_share = self._random.choice([0, 0, 0.5])

    def page(self) -> str:
        if self._chance(0.15):
            return (
                self._article()
                if self._chance(0.8)
                else _mark_as_content(self._remark(1, 80))
            )
        main = self._some(self._menu, self._advert, odds=0.15) + self._article()
        main += self._some(
            self._sharing,
            self._comments,
            self._form,
            self._sidebar,
            self._advert,
            odds=0.25,
        )
        columns = [
            self._part("main", main) if self._chance(0.5) else main,
            self._some(self._sidebar, odds=0.5),
        ]
        self._random.shuffle(columns)
        if self._style != _SEMANTIC and self._chance(0.2):
            middle = (
                f"<table><tr><td>{columns[0]}</td><td>{columns[1]}</td></tr></table>"
            )
        else:
            middle = self._nested("".join(columns))
        top = self._some(
            self._header, self._menu, self._notice, self._advert, odds=0.55
        )
        bottom = self._some(
            self._form, self._notice, self._menu, odds=0.2
        ) + self._some(self._footer, odds=0.85)
        if self._chance(self._unnamed_share):
            bottom += f"<p>{self._phrase(3, 20)}</p>"
        has_article = self._style == _ANONYMOUS or self._chance(0.92)
        body = self._nested(top + middle * has_article + bottom)
        # Some sites wrap the whole page in a form, or in an element whose class name suggests boilerplate.
        wrapper = self._random.choice(
            ["{}"] * 18 + ["<form>{}</form>", '<div class="has-sidebar">{}</div>']
        )
        return f"<html><body>{wrapper.format(body) if has_article and '<h1>' in body else body}</body></html>"

    def _chance(self, odds: float) -> bool:
        return self._random.random() < odds

    def _some(self, *builders, odds: float) -> str:
        return "".join(
            build()
            for build in self._random.sample(builders, len(builders))
            if self._chance(odds)
        )

    def _times(self, build, min_count: int, max_count: int) -> str:
        return "".join(
            build() for _ in range(self._random.randint(min_count, max_count))
        )

    def _phrase(self, min_words: int, max_words: int) -> str:
        return escape(
            " ".join(islice(self._words, self._random.randint(min_words, max_words)))
        )

    def _nested(self, inner: str) -> str:
        depth = self._random.choice([0, 0, 0, 1, 1, 2])
        return "<div>" * depth + inner + "</div>" * depth

    def _part(self, part: str, inner: str, force_class: bool = False) -> str:
        tag, *class_names = _PARTS[part]
        label = {"article": CONTENT_LABEL, "main": None}.get(part, BOILERPLATE_LABEL)
        attributes = f' {LABEL_ATTRIBUTE}="{label}"' if label else ""
        style = (
            _ANONYMOUS
            if label == BOILERPLATE_LABEL and self._chance(self._unnamed_share)
            else self._style
        )
        if style != _SEMANTIC or not tag or self._chance(0.1):
            tag = self._random.choice(["div", "div", "div", "section"])
            if style != _ANONYMOUS or force_class:
                attributes += f' class="{self._random.choice(class_names)}"'
        return f"<{tag}{attributes}>{inner}</{tag}>"

    def _link(self, max_words: int = 2) -> str:
        return f'<a href="/">{self._phrase(1, max_words)}</a> '

    def _links(self, max_words: int = 2) -> str:
        if self._chance(0.3):
            return self._times(lambda: self._link(max_words), 2, 6)
        return (
            f"<ul>{self._times(lambda: f'<li>{self._link(max_words)}</li>', 2, 6)}</ul>"
        )

    def _remark(self, min_words: int, max_words: int) -> str:
        return self._random.choice(["{}", "<p>{}</p>"]).format(
            self._phrase(min_words, max_words)
        )

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _header(self) -> str:
        site_name = self._random.choice(["<h1>{}</h1>", "<div>{}</div>", "<h2>{}</h2>"])
        site_name = site_name.format(
            self._link() if self._chance(0.6) else self._phrase(1, 3)
        )
        return self._part(
            "header",
            site_name + self._some(lambda: self._remark(3, 12), self._menu, odds=0.5),
        )

    def _footer(self) -> str:
        return self._part(
            "footer",
            self._times(lambda: self._remark(4, 30), 1, 2)
            + self._some(self._links, odds=0.4),
        )

    def _sidebar(self, force_class: bool = False) -> str:
        teaser = self._times(lambda: self._remark(8, 60), 0, 2)
        links = self._links(8) if not teaser or self._chance(0.7) else ""
        return self._part(
            "sidebar",
            self._some(self._subheading, odds=0.6) + teaser + links,
            force_class,
        )

    def _notice(self, force_class: bool = False) -> str:
        button = self._some(
            lambda: f"<button>{self._phrase(1, 2)}</button>", self._link, odds=0.4
        )
        return self._part("notice", self._remark(6, 40) + button, force_class)

    def _advert(self, force_class: bool = False) -> str:
        return self._part(
            "advert",
            self._remark(2, 30) + self._some(self._link, odds=0.3),
            force_class,
        )

    def _sharing(self, force_class: bool = False) -> str:
        return self._part("sharing", self._links(), force_class)

    def _form(self, force_class: bool = False) -> str:
        fields = f"<label>{self._phrase(1, 4)}</label><input><button>{self._phrase(1, 2)}</button>"
        inner = (
            self._remark(4, 25) + fields * self._chance(0.7)
            if self._chance(0.6)
            else fields
        )
        return f'<form {LABEL_ATTRIBUTE}="{BOILERPLATE_LABEL}">{inner}</form>'

    def _aside(self, force_class: bool = False) -> str:
        """Return boilerplate consisting of a single paragraph or inline span."""
        tag = self._random.choice(["p", "span"])
        name = self._random.choice(_PARTS["advert"][1:] + _PARTS["notice"][1:])
        return f'<{tag} class="{name}" {LABEL_ATTRIBUTE}="{BOILERPLATE_LABEL}">{self._phrase(2, 25)}</{tag}>'

    def _comments(self, force_class: bool = False) -> str:
        wrapper = self._random.choice(
            [None, None, "<article>{}</article>", "<li>{}</li>", "<div>{}</div>", "{}"]
        )
        author = self._random.choice(
            ["", "<b>{}</b>", '<div><a href="/">{}</a></div>', "<h4>{}</h4>"]
        )

        def build_comment() -> str:
            inner = author.format(self._phrase(1, 3)) + self._times(
                lambda: f"<p>{self._phrase(4, 90)}</p>", 1, 2
            )
            return wrapper.format(inner) if wrapper else self._part("comment", inner)

        return self._part(
            "comments",
            self._some(self._subheading, odds=0.6) + self._times(build_comment, 1, 8),
            force_class,
        )

    def _subheading(self) -> str:
        return f"<h3>{self._phrase(1, 8)}</h3>"

    def _paragraph(self) -> str:
        text = (
            escape(next(self._paragraphs))
            if self._chance(0.5)
            else self._phrase(1, self._random.choice([6, 120]))
        )
        return (
            self._link(6)
            if self._chance(0.02)
            else text + self._some(lambda: " " + self._link(4), odds=0.2)
        )

    def _exhibit(self) -> str:
        n_cols = self._random.randint(2, 4)
        return self._random.choice(
            [
                self._subheading,
                self._subheading,
                lambda: f"<ul>{self._times(lambda: f'<li>{self._phrase(1, 20)}</li>', 1, 5)}</ul>",
                lambda: f"<blockquote>{self._remark(3, 50)}</blockquote>",
                lambda: f"<figure><img><figcaption>{self._phrase(2, 15)}</figcaption></figure>",
                lambda: f"<table>{self._times(lambda: '<tr>' + f'<td>{self._phrase(1, 6)}' * n_cols, 1, 4)}</table>",
                lambda: f"<section>{self._subheading()}<p>{self._paragraph()}</p></section>",
                lambda: f"<div>{self._remark(2, 60)}</div>",
            ]
        )()

    def _article(self) -> str:
        if self._style != _ANONYMOUS and self._chance(0.15):
            return self._part(
                "article", self._nested(self._remark(1, self._random.choice([8, 80])))
            )
        wrapper = self._random.choice(
            ["<p>{}</p>"] * 5
            + ["<div>{}</div>"] * 2
            + ["<div><p>{}</p></div>", "{}<br><br>"]
        )
        blocks = [
            wrapper.format(self._paragraph())
            for _ in range(self._random.choice([1, 2, 3, 5, 8, 20]))
        ]
        if self._style == _ANONYMOUS:
            blocks.insert(0, wrapper.format(self._phrase(40, 120)))
        builders = (
            self._advert,
            self._sidebar,
            self._sharing,
            self._notice,
            self._form,
            self._comments,
            self._aside,
        )
        extras = [self._exhibit() for _ in range(self._random.choice([0, 0, 1, 3]))]
        extras += [
            build_boilerplate(force_class=True)
            for build_boilerplate in builders
            if self._chance(0.15)
        ]
        extras += [
            f'<div {LABEL_ATTRIBUTE}="{BOILERPLATE_LABEL}">{self._links(6)}</div>'
        ] * self._chance(0.1)
        for extra in extras:
            blocks.insert(self._random.randint(1, len(blocks)), extra)
        heading = self._random.choice(
            ["<h1>{}</h1>"] * 6
            + ["<header><h1>{}</h1></header>", "<h2>{}</h2>", "", ""]
        )
        inner = heading.format(self._phrase(1, 12)) + self._nested("".join(blocks))
        # Without a container element, the article's blocks are siblings of the surrounding boilerplate.
        return (
            _mark_as_content(inner)
            if self._style != _ANONYMOUS and self._chance(0.12)
            else self._part("article", inner)
        )


def generate_synthetic_pages(
    pages: DataFrame, n_layouts: int = N_LAYOUTS, max_page_bytes: int = MAX_PAGE_BYTES
) -> DataFrame:
    """Generate ``n_layouts`` labelled pages (``page_id``, ``html``) using text from a quarter as many ``pages``.

    Pages larger than ``max_page_bytes`` are not sampled. If the sample has no visible text, a placeholder is used.
    """
    keyed = pages.selectExpr("xxhash64(page_id, html) AS key", "CAST(html AS string)")
    eligible = keyed.filter(F.octet_length("html") <= max_page_bytes)
    n_pages = n_layouts // _LAYOUTS_PER_PAGE + 1
    sample = collect_sample(eligible, "key", n_pages, n_pages / max(keyed.count(), 1))[
        "html"
    ].to_pylist()
    node_texts = (Forest.parse([page]).texts for page in sample)
    page_texts = list(
        filter(
            None, (texts[np.not_equal(texts, None)].tolist() for texts in node_texts)
        )
    ) or [["text"]]
    layouts = [
        (seed, _RandomLayout(page_texts[seed % len(page_texts)], seed).page())
        for seed in range(n_layouts)
    ]
    return pages.sparkSession.createDataFrame(layouts, "page_id bigint, html string")

"""Extract table rows from HTML pages.

Spark's XML functions reject real-world markup, so this step runs in Python. Elements are stored as spans of the
page's text, and their text is sliced lazily. That matters because HTML allows end tags to be omitted,
and each unclosed cell then extends to the end of the page.
"""

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Matches tags, comments, scripts, styles and declarations. For a tag, group 1 captures its name (with the
# leading slash for an end tag) and group 2 the self-closing slash.
_MARKUP_PATTERN = re.compile(
    r"""<(?: (?!(?i:script|style)[\s/>]) (/?[a-zA-Z][^\s/>]*+)
               (?: > | (?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+ (?:(?<=(/))>|>|\Z) )
           | !-- .*? (?:-->|\Z)
           | (?i: script .*? (?:</script\s*>|\Z) )
           | (?i: style .*? (?:</style\s*>|\Z) )
           | [!?/] [^>]*+ (?:>|\Z) )""",
    re.DOTALL | re.VERBOSE | re.ASCII,
)
# HTML's void elements, which never have content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Row(NamedTuple):
    """A ``tr`` element: its first heading and its cells, at any depth, as element indices into its ``Page``."""

    heading: int | None
    cells: range


class Page:
    """A parsed HTML page, with its table ``rows`` in document order.

    An end tag closes the nearest open element of the same name and all its descendants, and the end of the page
    closes the rest. An element's text is its non-empty fragments, each trimmed, joined by one space.
    """

    def __init__(self, markup: str):
        parts = _MARKUP_PATTERN.split(markup)
        # ``texts[i]`` follows markup token ``i``. An element spans the tokens from ``start`` to ``ends[start]``.
        texts = [
            (unescape(text) if "&" in text else text).strip() for text in parts[3::3]
        ]
        ends = [len(texts)] * len(texts)
        starts = defaultdict(list)
        open_elements = []
        open_counts = Counter()
        for index, tag in enumerate(parts[1::3]):
            if not tag or (tag := tag.lower()) in _VOID_TAGS:
                continue
            if tag[0] != "/":
                starts[tag].append(index)
                if parts[3 * index + 2]:
                    ends[index] = index
                else:
                    open_elements.append((tag, index))
                    open_counts[tag] += 1
            elif open_counts[name := tag[1:]]:
                closed_tag = None
                while closed_tag != name:
                    closed_tag, start = open_elements.pop()
                    ends[start] = index
                    open_counts[closed_tag] -= 1

        cells, headings = starts["td"], starts["h2"]
        offsets = [0, *accumulate(len(text) + 1 if text else 0 for text in texts)]
        self._text = " ".join(filter(None, texts))
        self._spans = [
            (offsets[start], max(offsets[start], offsets[ends[start]] - 1))
            for start in cells + headings
        ]
        self._occurrences = {}
        self.rows = []
        for start in starts["tr"]:
            heading = bisect_left(headings, start)
            end = ends[start]
            has_heading = heading < len(headings) and headings[heading] < end
            row_cells = range(bisect_left(cells, start), bisect_left(cells, end))
            self.rows.append(
                Row(len(cells) + heading if has_heading else None, row_cells)
            )

    def text(self, element: int) -> str:
        start, stop = self._spans[element]
        return self._text[start:stop]

    def text_length(self, element: int) -> int:
        start, stop = self._spans[element]
        return stop - start

    def contains(self, element: int, phrase: str) -> bool:
        """Check whether an element's text contains a phrase. Matches are cached, so each phrase is searched once."""
        if phrase not in self._occurrences:
            self._occurrences[phrase] = [
                match.start()
                for match in re.finditer(f"(?={re.escape(phrase)})", self._text)
            ]
        match_offsets, (start, stop) = self._occurrences[phrase], self._spans[element]
        return bisect_left(match_offsets, start) < bisect_left(
            match_offsets, stop - len(phrase) + 1
        )

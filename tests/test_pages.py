from html.parser import HTMLParser

from hypothesis import given, settings
from hypothesis import strategies as st

from greffe.functions.html_rows import Page
from greffe.operators.pages import (
    extract_director_entries,
    extract_profiles,
    parse_pages,
)
from tests.support import make_timestamp, make_input_df, page, collect_sorted_rows


class ReferenceTreeParser(HTMLParser):
    """Build a simple element tree with the standard library, as a reference for testing the row parser."""

    def __init__(self, markup):
        super().__init__()
        self.root = ("page", [])
        self.open = [self.root]
        self.feed(markup)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.open[-1][1].append(element := (tag, []))
        if tag != "br":
            self.open.append(element)

    def handle_data(self, data):
        if self.open[-1][0] != "script":
            self.open[-1][1].append(data)

    def handle_endtag(self, tag):
        if any(name == tag for name, _ in self.open):
            while self.open.pop()[0] != tag:
                pass


def walk(element):
    for child in element[1]:
        yield child
        if not isinstance(child, str):
            yield from walk(child)


def extract_texts(element, tag):
    matches = [
        node for node in walk(element) if not isinstance(node, str) and node[0] == tag
    ]
    return [
        " ".join(
            node.strip()
            for node in walk(match)
            if isinstance(node, str) and node.strip()
        )
        for match in matches
    ]


def extract_table_rows(markup):
    parsed, rows = Page(markup), []
    for heading, cells in parsed.rows:
        texts = list(map(parsed.text, cells))
        assert [parsed.contains(cell, "a b") for cell in cells] == [
            "a b" in text for text in texts
        ]
        title = None if heading is None else parsed.text(heading)
        rows.append((title, len(cells), *[*texts, None, None][:2], [None, *texts][-1]))
    return rows


# Synthetic fragments used to generate deliberately malformed HTML.
HTML_FRAGMENTS = [
    "<tr>",
    "</tr>",
    "<TD class=a>",
    "<td title='>'>",
    "<td/>",
    "</td>",
    "</TD >",
    "<h2>",
    "</h2>",
    "<table>",
    "</table>",
    "<b>",
    "</b>",
    "<br>",
    "<!-- <tr><td>x -->",
    "<script>'<td>'</script>",
    "<!DOCTYPE html>",
    "<scripted>",
    "a",
    " b&nbsp;",
    "&eacute;&#x27;",
    "&lt;td&gt;",
    "\n",
]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), min_size=8, max_size=40).map("".join))
def test_table_rows_match_reference_parser(markup):
    expected = []
    for row in (
        node
        for node in walk(ReferenceTreeParser(markup).root)
        if not isinstance(node, str) and node[0] == "tr"
    ):
        cells = extract_texts(row, "td")
        first, second = [*cells, None, None][:2]
        expected.append(
            (
                [*extract_texts(row, "h2"), None][0],
                len(cells),
                first,
                second,
                [None, *cells][-1],
            )
        )
    assert extract_table_rows(markup) == expected


def test_parses_page_truncated_inside_tag():
    assert extract_table_rows('<tr><td>1 < 2</td><td>b<a href="x') == [
        (None, 2, "1 < 2", "b", "b")
    ]


def make_captures_df(spark, *pages):
    return make_input_df(
        spark,
        "registry_page",
        [(index, "1", make_timestamp(0), html) for index, html in enumerate(pages)],
    )


def test_profile_parsing_stops_after_establishment_count(spark):
    count_label = "Nombre d'unités d'établissement (UE):"
    pages = [
        page({"Statut:": "old"})
        + page({"Statut:": "new", count_label: "2", "E-mail:": "too late"}),
        page({"Statut:": "kept"})
        + page(
            {
                "Statut:": "Pas de données.",
                count_label: "Pas de données",
                "E-mail:": "in time",
            }
        ),
        "",
        None,
    ]
    assert collect_sorted_rows(
        extract_profiles(make_captures_df(spark, *pages)),
        "capture_id",
        "status",
        "establishment_count",
        "email",
    ) == [
        (0, "new", "2", None),
        (1, "kept", None, "in time"),
        (2, None, None, None),
    ]


def test_director_parsing_does_not_resume_after_different_heading(spark):
    markup = (
        "<tr><td>a</td><td>Before, X</td><td>c</td></tr>"
        + page(directors=["Dupont ,&nbsp;Alex, Jr"])
        + "<tr><td>two</td><td>cells</td></tr>"
        + page(directors=["ACME"])
        + "<tr><td><h2>Autres</h2></td></tr>"
        + page(directors=["After, X"])
    )
    directors_df = extract_director_entries(
        make_captures_df(spark, markup, page({"Statut:": "no section"}))
    )
    assert collect_sorted_rows(directors_df, "position", "nom", "prenom") == [
        (1, "Dupont", "Alex, Jr"),
        (2, "ACME", ""),
    ]


def test_output_size_is_bounded_for_page_with_unclosed_tags(spark):
    markup = (
        "<tr><td><h2>Fonctions</h2></td></tr>" + "<tr><td>Statut:</td><td>Actif" * 3500
    )
    (parsed,) = parse_pages(
        make_captures_df(spark, markup), "profile", "directors"
    ).collect()
    assert len(markup) > 100_000 > len(str(parsed))
    assert parsed.profile.status == "Actif"

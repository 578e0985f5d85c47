"""Extract company fields and directors from captured register pages."""

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from greffe.functions.html_rows import Page
from greffe.operators.keyed import get_latest_per_key

CAPTURE_COLUMNS = ["capture_id", "enterprise", "fetched_at"]
CAPTURE_ORDER = ["fetched_at", "capture_id"]
# Typed nulls for the ``extract_boards`` columns of a company with no captured page.
NULL_BOARD_EXPRS = [
    "CAST(NULL AS bigint) AS capture_id",
    "CAST(NULL AS timestamp_ntz) AS fetched_at",
    "CAST(NULL AS array<struct<nom: string, prenom: string, fonction: string, depuis: string>>) AS directors",
]

# Maps row labels to output column names, in page order.
PROFILE_LABELS = {
    "Numéro d'entreprise:": "enterprise_number",
    "Statut:": "status",
    "Situation juridique:": "legal_situation",
    "Date de début:": "start_date",
    "Dénomination:": "name",
    "Adresse du siège:": "address",
    "Numéro de téléphone:": "phone",
    "Numéro de fax:": "fax",
    "E-mail:": "email",
    "Adresse web:": "website",
    "Type d'entité:": "entity_type",
    "Forme légale:": "legal_form",
    "Nombre d'unités d'établissement (UE):": "establishment_count",
}
# Placeholder text for a missing value, and the heading of the directors section.
NO_DATA_PLACEHOLDER = "Pas de données"
DIRECTORS_HEADING = "Fonctions"

_MAX_LABEL_LENGTH = max(map(len, PROFILE_LABELS))
_PROFILE_TYPE = pa.struct({name: pa.string() for name in PROFILE_LABELS.values()})
_DIRECTORS_TYPE = pa.list_(
    pa.struct({name: pa.string() for name in ("nom", "prenom", "fonction", "depuis")})
)


def profile_of(page: Page) -> dict[str, str]:
    """Parse the populated company fields from a page.

    A row's first cell is the label and its last cell is the value. Duplicate labels overwrite earlier values.
    Parsing stops at the establishment count because later rows belong to other sections.
    """
    value_cells = {}
    for row in page.rows:
        if (
            row.heading is None
            and len(row.cells) >= 2
            and page.text_length(row.cells[0]) <= _MAX_LABEL_LENGTH
        ):
            name = PROFILE_LABELS.get(page.text(row.cells[0]))
            if name and not page.contains(row.cells[-1], NO_DATA_PLACEHOLDER):
                value_cells[name] = row.cells[-1]
                if name == "establishment_count":
                    break
    return {name: page.text(cell) for name, cell in value_cells.items()}


def directors_of(page: Page) -> list[tuple[str, str, str, str]]:
    """Parse the three-cell rows (role, name, start date) between the directors heading and the next section.

    Names are split on the first comma into ``nom`` and ``prenom``.
    """
    directors, in_section = [], False
    for row in page.rows:
        if row.heading is not None:
            is_directors_heading = page.contains(row.heading, DIRECTORS_HEADING)
            if in_section and not is_directors_heading:
                break
            in_section = is_directors_heading
        elif in_section and len(row.cells) == 3:
            role, name, start_date = map(page.text, row.cells)
            surname, _, given_name = name.partition(",")
            directors.append((surname.strip(), given_name.strip(), role, start_date))
    return directors


_SECTION_PARSERS: Mapping[str, tuple[Callable, pa.DataType]] = {
    "profile": (profile_of, _PROFILE_TYPE),
    "directors": (directors_of, _DIRECTORS_TYPE),
}


def parse_pages(captures: DataFrame, *sections: str) -> DataFrame:
    """Replace each capture's HTML with its parsed ``profile``, ``directors`` or both. Skip captures with null HTML."""
    parsers = [_SECTION_PARSERS[section][0] for section in sections]
    parsed_type = pa.struct(
        {section: _SECTION_PARSERS[section][1] for section in sections}
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = (Page(html.as_py()) for html in batch["html"])
            values = pa.array(
                [tuple(parser(page) for parser in parsers) for page in pages],
                parsed_type,
            )
            yield batch.drop_columns("html").append_column("found", values)

    html_captures = captures.where("html IS NOT NULL").select(*CAPTURE_COLUMNS, "html")
    schema = StructType(
        [*html_captures.schema[:-1], StructField("found", from_arrow_type(parsed_type))]
    )
    return html_captures.mapInArrow(parse_batches, schema).select(
        *CAPTURE_COLUMNS, "found.*"
    )


def extract_profiles(captures: DataFrame) -> DataFrame:
    """Extract the company fields of each capture. Deduplicate after parsing to avoid shuffling the HTML."""
    return (
        parse_pages(captures, "profile")
        .select(*CAPTURE_COLUMNS, "profile.*")
        .distinct()
    )


def get_latest_captures(captures: DataFrame) -> DataFrame:
    """Return each enterprise's latest capture with HTML, so a failed fetch never supersedes an earlier page."""
    return get_latest_per_key(
        captures.where("html IS NOT NULL"), ["enterprise"], CAPTURE_ORDER
    )


def extract_boards(captures: DataFrame) -> DataFrame:
    """Extract the ``directors`` array from each capture with non-null HTML."""
    return parse_pages(captures, "directors")


def get_latest_boards(captures: DataFrame) -> DataFrame:
    """Extract ``directors`` from each enterprise's latest page without parsing older pages."""
    return extract_boards(get_latest_captures(captures))


def explode_directors(boards: DataFrame) -> DataFrame:
    """Explode ``directors`` into one row per entry with a 1-based ``position``."""
    entries = boards.select(
        "capture_id", "enterprise", F.posexplode("directors").alias("index", "entry")
    )
    return entries.selectExpr(
        "capture_id", "index + 1 AS position", "enterprise", "entry.*"
    )


def extract_director_entries(captures: DataFrame) -> DataFrame:
    """Extract the director entries of each distinct capture."""
    return explode_directors(extract_boards(captures)).distinct()

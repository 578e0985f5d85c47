"""Split filing text into lines and fields, and normalise names and addresses for comparison."""

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

FILING_LINE_SCHEMA = "code string, raw_value string"
# Spark's CSV parser fails the job on a line with more fields than this.
_MAX_FIELDS = 20_480
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?[^,]*+'


def split_lines(text: Column | str) -> Column:
    """Split text on LF or CRLF, keeping empty lines."""
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def has_line_after_first(text: Column) -> Column:
    """Check whether any line after the first is non-empty."""
    return text.rlike(r"\n(?!\r?\n|\z)")


def filing_fields(line: Column) -> Column:
    """Parse the first two CSV fields of a filing line; an empty or missing field is null."""
    first_two_fields = F.regexp_extract(
        line, f"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})?", 0
    )
    parseable_line = F.when(F.octet_length(line) < _MAX_FIELDS, line).otherwise(
        first_two_fields
    )
    return F.from_csv(parseable_line, FILING_LINE_SCHEMA, {"escape": '"'})


def fold(text: Column | str, form: str = "NFC") -> Column:
    """Normalise text to the given Unicode form, lowercase it, collapse whitespace and trim it.

    Spark has no Unicode normalisation, so non-ASCII strings go through a Python UDF for that step.
    """

    @F.arrow_udf(StringType())
    def normalize(texts: pa.Array) -> pa.Array:
        normalized = [
            unicodedata.normalize(form, value)
            for value in texts.drop_null().to_pylist()
        ]
        return pc.replace_with_mask(
            texts, texts.is_valid(), pa.array(normalized, texts.type)
        )

    text = F.col(text) if isinstance(text, str) else text
    normalized = F.coalesce(
        normalize(F.when(F.octet_length(text) > F.length(text), text)), text
    )
    return F.trim(F.regexp_replace(F.lower(normalized), r"(?U)\s+", " "))


def letters_only(text: Column | str) -> Column:
    """Lowercase text and keep only letters and digits, removing accents, spaces and punctuation."""
    return F.regexp_replace(fold(text, "NFKD"), r"[^\p{L}\p{N}]", "")

"""Build document archive paths and parse filing keys from them. A null component gives a null path."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEGMENT_PATTERN = "[A-Za-z0-9][A-Za-z0-9._-]*"


def _filing_path(
    folder: str, suffix: str, number: str, year: str, reference: str
) -> Column:
    filename = F.concat(
        F.col(year).cast("string"), F.lit("_"), reference, F.lit(suffix)
    )
    return F.concat(F.lit(f"{folder}/"), number, F.lit("/"), filename)


def filing_csv_path(number: str, year: str, reference: str) -> Column:
    """Build the path ``csv/<number>/<year>_<reference>.csv``."""
    return _filing_path("csv", ".csv", number, year, reference)


def filing_pdf_path(number: str, year: str, reference: str) -> Column:
    """Build the path ``pdfs/<number>/<year>_<reference>.pdf``."""
    return _filing_path("pdfs", ".pdf", number, year, reference)


def statute_pdf_path(number: str, deed_date: str, document_id: str) -> Column:
    """Build the path ``<number>_<deed date without hyphens, or unknown>_<document>.pdf``."""
    date = F.coalesce(F.replace(deed_date, F.lit("-")), F.lit("unknown"))
    return F.concat(number, F.lit("_"), date, F.lit("_"), document_id, F.lit(".pdf"))


def is_safe_relative_path(path: Column) -> Column:
    """Check whether a path is relative and has only safe segments, to prevent path traversal."""
    return path.rlike(rf"^(?:{_SEGMENT_PATTERN}/)*+{_SEGMENT_PATTERN}\z")


def is_filing_csv_path(path: Column) -> Column:
    """Check whether a path matches ``csv/<folder>/<name>.csv`` and has only safe segments."""
    return path.rlike(rf"^csv/{_SEGMENT_PATTERN}/{_SEGMENT_PATTERN}\.csv\z")


def parse_filing_keys(path: Column | str) -> list[Column]:
    """Parse ``enterprise``, ``fiscal_year`` and ``reference`` from a path starting at ``csv/``; null where invalid."""
    folder = F.split_part(path, F.lit("/"), F.lit(2))
    filename = F.substring_index(path, "/", -1)
    return [
        F.regexp_substr(folder, F.lit(r"^[0-9]{10}\z")).alias("enterprise"),
        F.regexp_substr(filename, F.lit("^[0-9]{4}(?=_)"))
        .cast("int")
        .alias("fiscal_year"),
        F.when(
            filename.contains("_"), F.regexp_extract(filename, r"_(.*)\.csv\z", 1)
        ).alias("reference"),
    ]

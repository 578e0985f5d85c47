"""Reassemble each company's paginated listing of notarial deeds and match the deeds to documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greffe.functions.json_values import parse_json_object, extract_text_fields
from greffe.functions.paths import statute_pdf_path
from greffe.operators.deposits import RESPONSE_ORDER
from greffe.operators.documents import summarize_statute_attempts
from greffe.operators.keyed import get_earliest_per_key, get_latest_per_key, lookup
from greffe.operators.ordered import with_preceding_values
from greffe.sources.workspace import checkpoint

# Listing page size, status of a completed deed, and the mapping from deed JSON fields to column names.
PAGE_SIZE = 20
COMPLETED_STATUS = "DONE"
DEED_FIELDS = {
    "documentId": "document_id",
    "deedDate": "deed_date",
    "documentStatus": "document_status",
    "documentTitle": "document_title",
}
MANIFEST_COLUMNS = [
    "enterprise",
    "position",
    "document_id",
    "deed_date",
    "document_title",
    "local_pdf",
    "n_bytes",
]


def get_reachable_pages(responses: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Return the latest capture of each page that a collector reaches by paginating from offset 0.

    Pagination stops at a missing page, at a page with no ``deeds``, or when the cumulative deed count reaches
    the page's reported total. This needs no loop: a page is reachable if the number of preceding pages matches
    its offset and no earlier page meets a stop condition.
    """
    is_aligned = f"page_offset >= 0 AND pmod(page_offset, {page_size:d}) = 0"
    statute_responses = responses.filter(f"service = 'statutes' AND {is_aligned}").drop(
        "service"
    )
    pages = (
        get_latest_per_key(
            statute_responses, ["enterprise", "page_offset"], RESPONSE_ORDER
        )
        .withColumn(
            "listing",
            parse_json_object("body", "statutes array<string>, totalItems string"),
        )
        .withColumn(
            "claims_json", F.expr("contains(content_type, 'application/json') IS TRUE")
        )
        .selectExpr(
            "enterprise",
            "page_offset",
            "response_id",
            "status_code",
            "(status_code < 400) IS NOT TRUE OR (claims_json AND listing IS NULL) AS failed",
            "coalesce(IF(status_code < 400 AND claims_json, listing.statutes, NULL), array()) AS deeds",
            "coalesce(try_cast(listing.totalItems AS double), 0) AS total",
        )
    )
    totals = {"pages_before": F.lit(1), "deeds_before": F.size("deeds")}
    pages_with_totals = with_preceding_values(
        checkpoint(pages), ["enterprise"], ["page_offset"], totals=totals
    )
    contiguous = pages_with_totals.filter(f"page_offset = pages_before * {page_size:d}")
    terminal_pages = contiguous.filter(
        "size(deeds) = 0 OR deeds_before + size(deeds) >= total"
    )
    last_offsets = terminal_pages.groupBy("enterprise").agg(
        F.min("page_offset").alias("last_offset")
    )
    reachable = lookup(contiguous, last_offsets, ["enterprise"]).filter(
        "(page_offset > last_offset) IS NOT TRUE"
    )
    return reachable.select(
        "enterprise",
        "page_offset",
        "response_id",
        "status_code",
        "failed",
        "deeds",
        "deeds_before",
    )


def extract_deeds(pages: DataFrame) -> DataFrame:
    """Explode ``get_reachable_pages`` output to one row per deed, numbered by ``position`` across a company's pages."""
    return (
        pages.select(
            "enterprise",
            "page_offset",
            "deeds_before",
            F.posexplode("deeds").alias("index", "element"),
        )
        .withColumn("deed", extract_text_fields("element", *DEED_FIELDS))
        .selectExpr(
            "enterprise",
            "int(deeds_before + index + 1) AS position",
            "page_offset",
            *(f"deed.{field} AS {name}" for field, name in DEED_FIELDS.items()),
        )
    )


def extract_completed_deeds(pages: DataFrame) -> DataFrame:
    """Extract completed deeds from ``get_reachable_pages`` output and add their document ``path``."""
    completed = extract_deeds(pages).filter(
        F.col("document_status") == COMPLETED_STATUS
    )
    return completed.withColumn(
        "path", statute_pdf_path("enterprise", "deed_date", "document_id")
    )


def with_archived_copy(deeds: DataFrame, documents: DataFrame) -> DataFrame:
    """Add the path (``local_pdf``) and size (``n_bytes``) of each deed's archived PDF, or nulls if not archived."""
    archived_pdfs = documents.filter("kind = 'statute_pdf'").selectExpr(
        "path", "path AS local_pdf", "n_bytes"
    )
    return lookup(deeds, archived_pdfs, ["path"])


def find_missing_documents(
    deeds: DataFrame, downloads: DataFrame, archived: DataFrame | None = None
) -> DataFrame:
    """Return the paths to fetch next: documents of completed deeds that are neither archived nor downloaded."""
    required = deeds.filter("path IS NOT NULL").select(
        "path", "enterprise", "position", "document_id"
    )
    unique_paths = get_earliest_per_key(required, ["path"], ["enterprise", "position"])
    if archived is not None:
        unique_paths = unique_paths.join(
            archived.filter("kind = 'statute_pdf'"), "path", "left_anti"
        )
    missing = unique_paths.join(
        summarize_statute_attempts(downloads), "path", "left"
    ).filter("n_bytes IS NULL")
    fetch_list = missing.select(
        "path", "enterprise", "document_id", "n_attempts", "last_verdict"
    )
    return fetch_list.fillna({"n_attempts": 0, "last_verdict": "never_tried"})

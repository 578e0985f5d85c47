"""Validate, deduplicate and reconcile downloaded PDF documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greffe.operators.filings import DOWNLOAD_ORDER

DOCUMENT_KEYS = ["kind", "path"]
# Responses below this size without a PDF content type are treated as error pages.
MIN_UNDECLARED_BYTES = 1000
# A 404 is not a failure: it means the deed has no file.
FAILED_DOWNLOAD_CONDITION = (
    "status_code IS NULL OR (status_code >= 400 AND status_code != 404)"
)


def classify_statute_downloads(downloads: DataFrame) -> DataFrame:
    """Return statute downloads with ``n_bytes`` and a ``verdict``: missing, error, rejected or accepted."""
    verdict_expr = f"""
        CASE WHEN status_code = 404 THEN 'missing'
             WHEN {FAILED_DOWNLOAD_CONDITION} THEN 'error'
             WHEN contains(content_type, 'pdf') OR n_bytes >= {MIN_UNDECLARED_BYTES} THEN 'accepted'
             ELSE 'rejected' END"""
    return (
        downloads.filter("kind = 'statute_pdf'")
        .withColumn("n_bytes", F.expr("bigint(coalesce(octet_length(pdf_bytes), 0))"))
        .withColumn("verdict", F.expr(verdict_expr))
    )


def summarize_statute_attempts(downloads: DataFrame) -> DataFrame:
    """Summarize download attempts per statute ``path``, shuffling file sizes rather than content.

    ``n_bytes`` is the size of the archived copy, or null if no download was accepted.
    ``n_attempts`` counts the attempts, and ``last_verdict`` is the verdict of the latest one.
    """
    attempts = classify_statute_downloads(downloads).selectExpr(
        "target_path AS path",
        "struct(fetched_at, download_id) AS moment",
        "status_code",
        "n_bytes",
        "verdict",
    )
    return attempts.groupBy("path").agg(
        F.expr("min_by(n_bytes, IF(verdict = 'accepted', moment, NULL)) AS n_bytes"),
        F.expr("max_by(verdict, moment) AS last_verdict"),
        F.expr("count(DISTINCT moment.download_id) AS n_attempts"),
    )


def filter_valid_documents(downloads: DataFrame) -> DataFrame:
    """Return successful filing PDF downloads and accepted statute PDF downloads, with their ``content``."""
    filing_pdfs = downloads.filter("kind = 'filing_pdf' AND status_code < 400")
    statute_pdfs = (
        classify_statute_downloads(downloads)
        .filter("verdict = 'accepted'")
        .select(*downloads.columns)
    )
    return filing_pdfs.union(statute_pdfs).selectExpr(
        "kind",
        "target_path AS path",
        "download_id",
        "fetched_at",
        "coalesce(pdf_bytes, X'') AS content",
    )


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate ``filter_valid_documents`` output by kind and path, using only download metadata.

    Keep the latest download for filings, which may be republished, and the earliest for deeds, which are immutable.
    """
    sort_key = F.struct(*DOWNLOAD_ORDER)
    selected_download = F.when(
        F.col("kind") == "filing_pdf", F.max(sort_key)
    ).otherwise(F.min(sort_key))
    return (
        documents.groupBy(*DOCUMENT_KEYS)
        .agg(selected_download.alias("kept"))
        .select(*DOCUMENT_KEYS, "kept.*")
    )


def reconcile_documents(
    expected: DataFrame, stored: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Reconcile expected and stored documents, returning the ``state`` and attempt count per kind and path."""
    expected_keys = expected.groupBy(*DOCUMENT_KEYS).agg(
        F.min("enterprise").alias("enterprise"), F.lit(True).alias("is_wanted")
    )
    attempts = downloads.groupBy("kind", F.col("target_path").alias("path")).agg(
        F.count_distinct("download_id").alias("n_recent_attempts")
    )
    state_expr = "CASE WHEN n_bytes IS NULL THEN 'missing' WHEN is_wanted THEN 'archived' ELSE 'unwanted' END AS state"
    return (
        expected_keys.join(
            stored.select(*DOCUMENT_KEYS, "n_bytes"), DOCUMENT_KEYS, "full"
        )
        .join(attempts, DOCUMENT_KEYS, "left")
        .selectExpr(
            *DOCUMENT_KEYS,
            state_expr,
            "enterprise",
            "n_bytes",
            "coalesce(n_recent_attempts, 0) AS n_recent_attempts",
        )
    )

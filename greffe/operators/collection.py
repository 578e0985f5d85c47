"""Derive collector run results for all companies in one batch from captured responses.

A collector sends requests sequentially and stops at the first failure. To model this, each request is assigned a
``step`` number, and an aggregation finds the failure with the lowest step.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greffe.functions.text import has_line_after_first
from greffe.operators.deposits import (
    RESPONSE_ORDER,
    parse_deposit_listing,
    build_fetch_plan,
    extract_deposits,
)
from greffe.operators.documents import FAILED_DOWNLOAD_CONDITION
from greffe.operators.filings import DOWNLOAD_ORDER
from greffe.operators.keyed import get_latest_per_key, lookup
from greffe.operators.worklist import failure_status, success_status


def _request_metadata_expr(source: str, request_id_col: str, target_col: str) -> str:
    """Build the SQL expression for the metadata stored in the worklist when a request aborts a run."""
    return f"struct('{source}' AS source, {request_id_col} AS request_id, status_code, {target_col} AS target) AS request"


def _build_listing_requests(responses: DataFrame) -> DataFrame:
    is_valid_listing = (F.col("status_code") < 400) & parse_deposit_listing("body")[
        "content"
    ].isNotNull()
    first_pages = responses.filter("service = 'deposits' AND page_offset = 0").select(
        "enterprise",
        "status_code",
        (~is_valid_listing.eqNullSafe(True)).alias("failed"),
        *RESPONSE_ORDER,
    )
    latest_responses = get_latest_per_key(first_pages, ["enterprise"], RESPONSE_ORDER)
    return latest_responses.selectExpr(
        "enterprise",
        "0 AS step",
        "failed",
        _request_metadata_expr("listing", "response_id", "enterprise"),
    )


def _build_document_requests(fetch_plan: DataFrame, downloads: DataFrame) -> DataFrame:
    has_lines = has_line_after_first(F.col("csv_text")).alias("has_lines")
    responses = downloads.select(
        F.col("target_path").alias("path"), "status_code", has_lines, *DOWNLOAD_ORDER
    )
    planned_requests = fetch_plan.selectExpr(
        "enterprise",
        "stack(2, 2 * rank - 1, 'pdf', pdf_path, 2 * rank, 'csv', csv_path) AS (step, format, path)",
    )
    return (
        lookup(
            planned_requests.filter("path IS NOT NULL"),
            get_latest_per_key(responses, ["path"], DOWNLOAD_ORDER),
            ["path"],
            "inner",
        )
        .filter("status_code IS NOT NULL")
        .withColumn("failed", F.col("status_code") >= 400)
        .selectExpr(
            "enterprise",
            "step",
            "failed",
            _request_metadata_expr("download", "download_id", "path"),
            "format",
            "has_lines",
        )
    )


def build_filing_requests(responses: DataFrame, downloads: DataFrame) -> DataFrame:
    """Build the filing collector's requests for each company, up to and including the first failure.

    Step 0 is the listing, followed by the PDF and CSV of each planned deposit. Documents that were never
    fetched or got no response are skipped. Each company has at most one request per planned document, so
    window partitions stay small.
    """
    document_requests = _build_document_requests(
        build_fetch_plan(extract_deposits(responses)), downloads
    )
    company_window = Window.partitionBy("enterprise")
    has_listing = F.min("step").over(company_window) == 0
    first_failed_step = F.min(F.when(F.col("failed"), F.col("step"))).over(
        company_window
    )
    return (
        _build_listing_requests(responses)
        .unionByName(document_requests, allowMissingColumns=True)
        .withColumn(
            "made",
            has_listing & (F.col("step") <= F.coalesce(first_failed_step, "step")),
        )
        .filter("made")
        .drop("made")
    )


def compute_filing_results(requests: DataFrame) -> DataFrame:
    """Aggregate filing requests into ``status``, ``failure``, ``error`` and document counts per company."""
    runs = requests.groupBy("enterprise").agg(
        F.expr("max(request) FILTER (WHERE failed) AS failure"),
        F.expr(
            "max(request.status_code) FILTER (WHERE request.status_code >= 400) AS failed_code"
        ),
        F.expr("int(count_if(format = 'pdf' AND NOT failed)) AS n_pdfs"),
        F.expr("int(count_if(format = 'csv' AND NOT failed)) AS n_csvs"),
        F.expr("bool_or(format = 'csv' AND has_lines) AS found"),
    )
    return _with_status(runs)


def compute_statute_results(
    pages: DataFrame, manifest: DataFrame, downloads: DataFrame
) -> DataFrame:
    """Compute ``status``, ``failure``, ``error`` and ``n_statutes`` per company for a statute collector run.

    The collector requests the pages from ``get_reachable_pages``, then each unarchived document in ``manifest``.
    """
    page_requests = pages.selectExpr(
        "enterprise",
        "0 AS phase",
        "page_offset AS step",
        "failed",
        _request_metadata_expr("listing", "response_id", "enterprise"),
    )
    responses = downloads.filter("kind = 'statute_pdf'").selectExpr(
        "target_path AS path",
        "status_code",
        f"{FAILED_DOWNLOAD_CONDITION} AS failed",
        *DOWNLOAD_ORDER,
    )
    document_requests = lookup(
        manifest, get_latest_per_key(responses, ["path"], DOWNLOAD_ORDER), ["path"]
    ).selectExpr(
        "enterprise",
        "1 AS phase",
        "position AS step",
        "local_pdf IS NULL AND failed AS failed",
        _request_metadata_expr("download", "download_id", "path"),
    )
    requests = page_requests.unionByName(document_requests)
    runs = requests.groupBy("enterprise").agg(
        F.expr("min_by(request, IF(failed, struct(phase, step), NULL)) AS failure"),
        F.expr("int(count_if(phase = 1)) AS n_statutes"),
        F.expr("bool_or(phase = 1) AS found"),
    )
    return _with_status(runs.withColumn("failed_code", F.col("failure.status_code")))


def _with_status(runs: DataFrame) -> DataFrame:
    status_on_failure = F.when(
        F.col("failure").isNotNull(), failure_status(F.col("failure.status_code"))
    )
    error_expr = """
        concat_ws(' ', failure.source, 'of', failure.target,
            CASE WHEN failure.status_code IS NULL THEN 'got no answer'
                 WHEN failure.status_code >= 400 THEN concat('failed with status ', failure.status_code)
                 ELSE 'gave an unreadable body' END)"""
    results = runs.withColumn(
        "status", status_on_failure.otherwise(success_status(F.col("found")))
    ).drop("found")
    return results.withColumn(
        "error", F.expr(f"IF(status = 'error', {error_expr}, NULL)")
    )

"""Jobs for notarial statutes and the PDF document archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greffe.analytics.trends import join_deeds_to_equity
from greffe.functions.amounts import cast_decimals_to_double
from greffe.functions.paths import is_safe_relative_path
from greffe.operators import statutes
from greffe.operators.documents import (
    classify_statute_downloads,
    deduplicate_documents,
    reconcile_documents,
    filter_valid_documents,
)
from greffe.plans.accounts import load_gold_facts
from greffe.plans.filings import (
    FIRST_LOAD_END,
    deposit_fetch_plan,
    split_into_two_loads,
)
from greffe.session import run_concurrently
from greffe.sources.archives import (
    DocumentArchive,
    FilingArchive,
    fetch_selected_downloads,
    with_digest,
)
from greffe.sources.filing_files import land_files, read_files
from greffe.sources.inputs import Inputs
from greffe.sources.table import Table
from greffe.sources.workspace import checkpoint, resolve_output_folder


def _load_completed_deeds(inputs: Inputs) -> DataFrame:
    return statutes.extract_completed_deeds(
        statutes.get_reachable_pages(inputs["listing_response"])
    )


def statute_pages_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each enterprise's paginated statute listing, up to the page where the collector stops."""
    return statutes.extract_deeds(
        statutes.get_reachable_pages(Inputs(spark, data_dir)["listing_response"])
    )


def statute_done_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completed deeds in the listings with their document paths."""
    return _load_completed_deeds(Inputs(spark, data_dir))


def archive_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archive path expected from the listings, with its document kind."""
    inputs = Inputs(spark, data_dir)
    filing_paths = deposit_fetch_plan(spark, data_dir).selectExpr(
        "enterprise",
        "stack(2, 'filing_pdf', pdf_path, 'filing_csv', csv_path) AS (kind, path)",
    )
    deed_paths = _load_completed_deeds(inputs).selectExpr(
        "enterprise", "'statute_pdf' AS kind", "path"
    )
    return filing_paths.unionByName(deed_paths).filter("path IS NOT NULL").distinct()


def document_response_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each captured statute download and report whether it can be archived."""
    classified = classify_statute_downloads(Inputs(spark, data_dir)["download"])
    return classified.select(
        "download_id", "target_path", "n_bytes", "verdict"
    ).distinct()


def document_archive_write(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_load_end: str = FIRST_LOAD_END,
) -> DataFrame:
    """Merge downloaded PDFs into the archive: filings are overwritten, statutes keep their first copy."""
    archive = DocumentArchive(spark, resolve_output_folder(spark, out_dir))
    for downloads in split_into_two_loads(
        Inputs(spark, data_dir)["download"], first_load_end
    ):
        archive.merge(downloads)
    return archive.index().select("kind", "path", "download_id", "n_bytes", "sha256")


def document_files_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the deduplicated PDFs as files, then read them back and return their sizes and digests.

    Files are written to ``files/<kind>/<path>``. Paths that could escape that folder get a ``refusal`` instead.
    """
    documents = filter_valid_documents(Inputs(spark, data_dir)["download"])
    root = f"{resolve_output_folder(spark, out_dir)}/files"
    deduplicated = checkpoint(deduplicate_documents(documents))
    is_safe = is_safe_relative_path(F.col("path"))
    export_path = F.concat_ws("/", "kind", "path").alias("path")
    land_files(
        fetch_selected_downloads(deduplicated.filter(is_safe), documents).select(
            export_path, "content"
        ),
        root,
    )
    files = read_files(
        deduplicated.filter(is_safe).select(
            "kind", F.col("path").alias("name"), export_path
        ),
        root,
    )
    exported = with_digest(files, "content").selectExpr(
        "kind", "name AS path", "n_bytes", "sha256"
    )
    rejected = deduplicated.filter(~is_safe).selectExpr(
        "kind", "path", "'not a plain relative path' AS refusal"
    )
    return exported.unionByName(rejected, allowMissingColumns=True)


def archive_reconcile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rotated_at: str = FIRST_LOAD_END,
) -> DataFrame:
    """Reconcile the archives against the documents expected from the listings and write the next fetch list.

    Downloads from before and after the log rotation are merged first. The archives are then the source of truth,
    so a document is never reported missing just because its download was rotated out of the log.
    """
    folder = resolve_output_folder(spark, out_dir)
    filings = FilingArchive(spark, folder)
    documents = DocumentArchive(spark, folder)
    rotated, recent = split_into_two_loads(
        Inputs(spark, data_dir)["download"], rotated_at
    )
    run_concurrently(
        spark,
        lambda archive: archive.merge(rotated).merge(recent),
        [filings, documents],
    )
    archived = documents.index().select("kind", "path", "n_bytes")
    archived = archived.union(
        filings.index().selectExpr("'filing_csv'", "path", "n_bytes")
    )
    reconciled = checkpoint(
        reconcile_documents(archive_paths(spark, data_dir), archived, recent)
    )
    Table(spark, f"{folder}/fetch_list").replace(
        reconciled.filter("state = 'missing'").drop("state", "n_bytes")
    )
    return reconciled


def statute_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive the documents of all completed deeds and write a manifest mapping each deed to its file."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    deeds = checkpoint(_load_completed_deeds(inputs))
    downloads = inputs["download"].filter("kind = 'statute_pdf'")
    archive = DocumentArchive(spark, folder).merge(
        downloads, wanted=deeds.select("path")
    )
    manifest = statutes.with_archived_copy(deeds, archive.index()).select(
        *statutes.MANIFEST_COLUMNS
    )
    return Table(spark, f"{folder}/statute_manifest").replace(manifest).read()


def statute_missing_documents(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Return the next fetch list: completed deeds whose document is still missing.

    Pass an earlier run's ``out_dir`` as ``archive_dir`` to exclude archived documents even after log rotation.
    """
    inputs = Inputs(spark, data_dir)
    archived = DocumentArchive(spark, archive_dir).index() if archive_dir else None
    return statutes.find_missing_documents(
        _load_completed_deeds(inputs), inputs["download"], archived
    )


def statute_accounts_timeline(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Join each deed to the preceding and following accounts to show the change in equity."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        join_deeds_to_equity(
            _load_completed_deeds(inputs), load_gold_facts(inputs, gold_dir)
        )
    )

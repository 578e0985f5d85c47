"""Jobs that set up the collectors' worklist, update it, and run the collectors over captured responses.

All jobs share the ``worklist`` table in ``out_dir``. If it doesn't exist, it is seeded from the default cohort.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greffe.functions.identifiers import undotted
from greffe.operators import collection, statutes, worklist
from greffe.operators.cohort import EXCLUDED_FORMS, LODGING_CODES
from greffe.operators.keyed import lookup
from greffe.operators.worklist import WORKLIST_KEYS
from greffe.plans.register import sector_cohort
from greffe.session import run_concurrently
from greffe.sources.archives import DocumentArchive, FilingArchive
from greffe.sources.inputs import Inputs
from greffe.sources.table import Table
from greffe.sources.workspace import checkpoint, resolve_output_folder

logger = logging.getLogger(__name__)


def get_worklist_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/worklist", WORKLIST_KEYS)


def worklist_rebuild(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sector_codes: Sequence[str] = LODGING_CODES,
    excluded_forms: Sequence[str] = EXCLUDED_FORMS,
) -> DataFrame:
    """Overwrite the worklist, marking every cohort member as pending for both collectors."""
    table = get_worklist_table(spark, resolve_output_folder(spark, out_dir))
    entries = worklist.seed_worklist(
        sector_cohort(spark, data_dir, sector_codes, excluded_forms)
    )
    stored = table.replace(entries, check_keys=True).read()
    logger.info("the new worklist has %d rows", stored.count())
    return stored.select(*WORKLIST_KEYS, "status")


def _open_worklist(spark: SparkSession, data_dir: str, folder: str) -> Table:
    table = get_worklist_table(spark, folder)
    return (
        table
        if table.exists()
        else table.replace(worklist.seed_worklist(sector_cohort(spark, data_dir)))
    )


def _upsert_outcomes(spark: SparkSession, data_dir: str, out_dir: str | None) -> Table:
    table = _open_worklist(spark, data_dir, resolve_output_folder(spark, out_dir))
    return table.upsert(
        worklist.apply_outcomes(table.read(), Inputs(spark, data_dir)["fetch_outcome"])
    )


def worklist_apply_outcomes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Set the status of each stored worklist entry from the latest outcome of its collector."""
    table = _upsert_outcomes(spark, data_dir, out_dir)
    return table.read().select(
        *WORKLIST_KEYS, "status", "error", "n_attempts", "last_ts"
    )


def _claim_batch(table: Table, size: int | None) -> None:
    batch_id = (table.read().agg(F.max("batch")).first()[0] or 0) + 1
    table.upsert(worklist.claim_entries(table.read(), size, batch_id))


def worklist_next_batch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_size: int = 10,
    n_batches: int = 2,
) -> DataFrame:
    """Claim the next batches of pending companies, persisting each claim so that no entry is assigned twice."""
    table = _upsert_outcomes(spark, data_dir, out_dir)
    for _ in range(n_batches):
        _claim_batch(table, batch_size)
    return table.read().select(*WORKLIST_KEYS, "status", "batch")


class _CollectorRun:
    """A run of one collector over its pending or running worklist entries and their captured responses."""

    def __init__(self, table: Table, collector: str, responses: DataFrame):
        self._table = table
        self._is_own = F.col("collector") == collector
        unfinished = (
            table.read().filter(self._is_own).filter("status IN ('pending', 'running')")
        )
        self._entries = unfinished.withColumn(
            "enterprise", undotted("enterprise_number")
        )
        self.responses = lookup(
            responses, self._entries.select("enterprise"), ["enterprise"], "left_semi"
        )

    def finish(self, results: DataFrame, *counts: str) -> DataFrame:
        """Upsert the results and return all the collector's entries. Call this after archiving the documents."""
        stored = self._table.upsert(
            worklist.apply_run_results(self._entries, results)
        ).read()
        return stored.filter(self._is_own).select(
            "enterprise_number", "status", "failed_code", *counts
        )


def filing_collection_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the filing collector for unfinished companies: plan requests, archive downloads and update statuses."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    run = _CollectorRun(
        _open_worklist(spark, data_dir, folder), "filings", inputs["listing_response"]
    )
    downloads = inputs["download"]

    requests = checkpoint(collection.build_filing_requests(run.responses, downloads))
    fetched = requests.filter("step > 0 AND NOT failed").selectExpr(
        "request.request_id AS download_id"
    )
    archives = [FilingArchive(spark, folder), DocumentArchive(spark, folder)]
    run_concurrently(
        spark,
        lambda archive: archive.merge(
            downloads.filter("kind != 'statute_pdf'"), fetched
        ),
        archives,
    )
    return run.finish(collection.compute_filing_results(requests), "n_pdfs", "n_csvs")


def statute_collection_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the statute collector for unfinished companies: read listing pages, archive PDFs and update statuses."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    run = _CollectorRun(
        _open_worklist(spark, data_dir, folder), "statutes", inputs["listing_response"]
    )
    downloads = inputs["download"].filter("kind = 'statute_pdf'")

    pages = checkpoint(statutes.get_reachable_pages(run.responses))
    deeds = statutes.extract_completed_deeds(pages)
    archive = DocumentArchive(spark, folder).merge(
        downloads, wanted=deeds.select("path")
    )
    manifest = statutes.with_archived_copy(deeds, archive.index())
    return run.finish(
        collection.compute_statute_results(pages, manifest, downloads), "n_statutes"
    )


def collection_failure_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Claim all pending entries, run both collectors, and report the request that aborted each failed run."""
    folder = resolve_output_folder(spark, out_dir)
    table = _open_worklist(spark, data_dir, folder)
    _claim_batch(table, None)
    for run_collector in (filing_collection_run, statute_collection_run):
        run_collector(spark, data_dir, folder)
    return (
        table.read()
        .filter("failure IS NOT NULL")
        .select(*WORKLIST_KEYS, "status", "failure.*", "error")
    )

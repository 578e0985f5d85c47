"""Jobs that check data quality and report collection coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greffe.analytics import coverage, quality
from greffe.analytics.names import find_similar_names
from greffe.functions.amounts import cast_decimals_to_double
from greffe.operators import statutes
from greffe.operators.accounts import get_reported_years, get_reporting_enterprises
from greffe.operators.companies import with_zone
from greffe.operators.deposits import build_fetch_plan, extract_deposits
from greffe.operators.documents import summarize_statute_attempts
from greffe.operators.keyed import lookup
from greffe.operators.pages import extract_boards, get_latest_captures
from greffe.plans.filings import ledger_path_keys
from greffe.plans.register import sector_cohort
from greffe.session import default_settings
from greffe.sources.inputs import Inputs
from greffe.sources.table import Table
from greffe.sources.workspace import checkpoint, resolve_output_folder

COLLECTED_YEARS = tuple(range(2021, 2026))


def registry_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan records, duplicates, invalid dates and unknown codes in the raw register."""
    return quality.audit_register(Inputs(spark, data_dir))


def similar_company_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find near-duplicate official names, which may indicate sister companies or cause ambiguous search results."""
    return find_similar_names(Inputs(spark, data_dir)["denomination"], threshold)


def ledger_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the ledger lines that gold would drop, zero-fill or double-count, recording the reason.

    Both outputs are written in a single pass, as the partitions ``part=quarantine`` and ``part=clean``. They are
    committed together, so their union is always the complete ledger.
    """
    validated_lines = quality.with_invalid_reason(Inputs(spark, data_dir)["ledger"])
    labelled_lines = validated_lines.withColumn(
        "part", F.expr("IF(reason IS NULL, 'clean', 'quarantine')")
    )
    table = Table(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/checked_ledger",
        partition_by=["part"],
    )
    # Concurrent writers let each task skip sorting its rows by the partition column.
    with default_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}):
        table.replace(labelled_lines)
    return table.read().filter("part = 'quarantine'").drop("part")


def balance_sheet_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each filing's balance sheet balances and its totals match their components."""
    return cast_decimals_to_double(
        quality.validate_balance_sheets(Inputs(spark, data_dir)["ledger"])
    )


def measure_set_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between gold measures and per-filing KPIs for the same company and year."""
    return cast_decimals_to_double(
        quality.find_measure_mismatches(Inputs(spark, data_dir)["ledger"])
    )


def filing_coverage_gaps(
    spark: SparkSession, data_dir: str, years: Sequence[int] = COLLECTED_YEARS
) -> DataFrame:
    """Report whether each cohort company's yearly accounts are in gold and, if not, the last stage they reached."""
    inputs = Inputs(spark, data_dir)
    return coverage.get_company_year_status(
        sector_cohort(spark, data_dir),
        gold=get_reported_years(inputs["ledger"]),
        archived=ledger_path_keys(spark, data_dir),
        plan=build_fetch_plan(extract_deposits(inputs["listing_response"])),
        years=years,
    )


def collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cohort's coverage of listings, filings, accounts, directors and statutes per postal zone."""
    inputs = Inputs(spark, data_dir)
    cohort = checkpoint(
        coverage.get_cohort_zones(
            with_zone(sector_cohort(spark, data_dir), inputs["address"])
        )
    )
    gold_companies = get_reporting_enterprises(inputs["ledger"])
    deposits = checkpoint(extract_deposits(inputs["listing_response"]))
    boards = extract_boards(
        get_latest_captures(inputs["registry_page"]).join(
            cohort, "enterprise", "left_semi"
        )
    )
    deeds = statutes.extract_completed_deeds(
        statutes.get_reachable_pages(inputs["listing_response"])
    )
    downloaded_paths = (
        summarize_statute_attempts(inputs["download"])
        .filter("n_bytes IS NOT NULL")
        .select("path")
    )
    datasets_by_metric = {
        "n_listed": deposits,
        "n_planned": build_fetch_plan(deposits),
        "n_downloaded": ledger_path_keys(spark, data_dir),
        "n_in_gold": gold_companies,
        "n_with_directors": boards.filter("size(directors) > 0").join(
            gold_companies, "enterprise", "left_semi"
        ),
        "n_with_statutes": lookup(deeds, downloaded_paths, ["path"], "left_semi"),
    }
    return coverage.coverage_by_zone(cohort, datasets_by_metric)

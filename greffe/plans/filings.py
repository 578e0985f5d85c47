"""Jobs for annual filings: parse listings, plan fetches, archive downloads and parse their contents."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greffe.analytics.trends import compute_filing_delays
from greffe.functions.amounts import cast_decimals_to_double
from greffe.functions.paths import parse_filing_keys
from greffe.operators import deposits, filings
from greffe.sources.archives import FilingArchive
from greffe.sources.filing_files import land_files, read_ledger_files
from greffe.sources.inputs import Inputs
from greffe.sources.workspace import resolve_output_folder

# Archives are loaded in two batches: downloads fetched before this cutoff date, then the rest.
FIRST_LOAD_END = "2026-07-15"


def split_into_two_loads(
    fetch_log: DataFrame, first_load_end: str
) -> Iterator[DataFrame]:
    """Yield the rows fetched before ``first_load_end``, then those fetched on or after it."""
    is_before_cutoff = F.col("fetched_at") < F.lit(first_load_end).cast("timestamp_ntz")
    yield fetch_log.filter(is_before_cutoff)
    yield fetch_log.filter(~is_before_cutoff)


def land_and_read_filings(downloads: DataFrame, folder: str) -> DataFrame:
    """Write each filing's latest version as CSV under ``<folder>/files``, then read the files as a ledger."""
    landing_dir = f"{folder}/files"
    land_files(
        filings.get_latest_filings(downloads).withColumnRenamed("csv_text", "content"),
        landing_dir,
    )
    return read_ledger_files(downloads.sparkSession, landing_dir)


def _load_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    return deposits.extract_deposits(Inputs(spark, data_dir)["listing_response"])


def deposit_listing_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each captured deposit listing into one typed row per filing."""
    return _load_deposits(spark, data_dir).distinct()


def recent_deposits(
    spark: SparkSession, data_dir: str, count: int = deposits.MAX_DEPOSITS_PER_COMPANY
) -> DataFrame:
    """Return the latest deposits for each enterprise."""
    return deposits.get_latest_deposits(_load_deposits(spark, data_dir), count)


def deposit_fetch_plan(
    spark: SparkSession, data_dir: str, first_year: int = deposits.FIRST_YEAR
) -> DataFrame:
    """List the filing documents to fetch, with their archive paths."""
    return deposits.build_fetch_plan(
        _load_deposits(spark, data_dir), first_year=first_year
    )


def late_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay of each company's first filing for each accounting period."""
    return compute_filing_delays(
        deposits.deduplicate_deposits(_load_deposits(spark, data_dir))
    )


def filing_archive_write(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_load_end: str = FIRST_LOAD_END,
) -> DataFrame:
    """Upsert downloaded filing texts into the archive, with later downloads overwriting earlier ones."""
    archive = FilingArchive(spark, resolve_output_folder(spark, out_dir))
    for downloads in split_into_two_loads(
        Inputs(spark, data_dir)["download"], first_load_end
    ):
        archive.merge(downloads)
    return archive.index().select(
        "path",
        "enterprise",
        "fiscal_year",
        "reference",
        "download_id",
        "n_versions",
        "n_bytes",
        "sha256",
    )


def ledger_csv_scan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land downloaded filings as CSV files and read them as ledger lines, with keys parsed from the file paths."""
    ledger = land_and_read_filings(
        Inputs(spark, data_dir)["download"], resolve_output_folder(spark, out_dir)
    )
    return ledger.drop("line_no")


def ledger_path_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the enterprise, year and reference from each downloaded filing's path."""
    paths = (
        filings.filter_valid_filings(Inputs(spark, data_dir)["download"])
        .select("path")
        .distinct()
    )
    return paths.select("path", *parse_filing_keys("path"))


def filing_text_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every downloaded filing into typed lines, flagging the last occurrence of each code."""
    return cast_decimals_to_double(
        filings.parse_filing_lines(
            filings.get_latest_filings(Inputs(spark, data_dir)["download"])
        )
    )


def filing_last_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last value for each filing and code."""
    return (
        filing_text_parse(spark, data_dir)
        .filter("is_last")
        .select("path", "code", "value_num", "value_text")
    )


def filing_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs of every downloaded filing, including margins and equity ratio."""
    return cast_decimals_to_double(
        filings.compute_key_figures(
            filings.get_latest_filings(Inputs(spark, data_dir)["download"])
        )
    )


def kpi_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's filings with their KPIs, newest first."""
    return filings.build_figures_history(filing_kpis(spark, data_dir))

"""Jobs that extract company profiles and directors from captured register pages and track their changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from greffe.analytics import history
from greffe.operators import gold, pages
from greffe.operators.accounts import get_reporting_enterprises
from greffe.plans.accounts import open_gold_store
from greffe.sources.gold_store import GoldStore
from greffe.sources.inputs import Inputs
from greffe.sources.table import Table
from greffe.sources.workspace import materialize, resolve_output_folder

DIRECTOR_COLUMNS = ["enterprise", "capture_id", "directors"]


def load_requested_numbers(inputs: Inputs, numbers: Sequence[str] | None) -> DataFrame:
    """Load the given enterprise numbers, defaulting to those in the fetch outcome log.

    The result is materialized so that Spark's size estimate reflects how small it is.
    """
    if numbers is None:
        return materialize(
            gold.normalize_requests(
                inputs["fetch_outcome"].selectExpr("enterprise_number AS request")
            )
        )
    return materialize(
        gold.normalize_requests(
            inputs.spark.createDataFrame(zip(numbers), "request string")
        )
    )


def _load_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).on_all_cores("registry_page")


def _load_director_lists(
    inputs: Inputs, gold_dir: str | None, company_filter: DataFrame | None = None
) -> DataFrame:
    if gold_dir:
        return GoldStore(inputs.spark, gold_dir).director_lists(company_filter)
    return gold.director_lists(
        get_reporting_enterprises(inputs["ledger"]),
        gold.filter_by_companies(inputs["registry_page"], company_filter),
    )


def profile_page_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the 13 company fields from every captured register page and write them to a table."""
    profiles_table = Table(
        spark, f"{resolve_output_folder(spark, out_dir)}/page_profiles"
    )
    return profiles_table.replace(
        pages.extract_profiles(_load_captures(spark, data_dir))
    ).read()


def directors_page_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract director entries from every captured register page, splitting first and last names."""
    return pages.extract_director_entries(_load_captures(spark, data_dir))


def director_name_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract director entries from each company's latest page, splitting first and last names."""
    return pages.explode_directors(
        pages.get_latest_boards(Inputs(spark, data_dir)["registry_page"])
    )


def directors_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replace each gold company's stored directors with those on its latest page. No company is inserted."""
    inputs = Inputs(spark, data_dir)
    store = open_gold_store(
        inputs, resolve_output_folder(spark, out_dir)
    ).update_directors(inputs["registry_page"])
    return store.director_lists().select(*DIRECTOR_COLUMNS)


def directors_lookup(
    spark: SparkSession,
    data_dir: str,
    numbers: Sequence[str] | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Look up directors for the given enterprise numbers, defaulting to those in the fetch outcome log.

    The result distinguishes unknown companies, directors not yet fetched and empty director lists.
    """
    inputs = Inputs(spark, data_dir)
    requested_numbers = load_requested_numbers(inputs, numbers)
    return gold.lookup_directors(
        _load_director_lists(inputs, gold_dir, requested_numbers), requested_numbers
    )


def directors_backlog(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Return the gold companies whose directors still need to be fetched."""
    inputs = Inputs(spark, data_dir)
    return gold.build_directors_fetch_plan(
        _load_director_lists(inputs, gold_dir), inputs["registry_page"]
    )


def profile_registry_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each company's latest page with the register extract to find stale records."""
    profiles = pages.extract_profiles(_load_captures(spark, data_dir))
    return history.compare_with_register(profiles, Inputs(spark, data_dir))


def profile_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dated version history of each company's status, name and address."""
    return history.build_profile_history(
        pages.extract_profiles(_load_captures(spark, data_dir))
    )


def director_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect director appointments and departures between successive captures of each company's page."""
    return history.detect_board_changes(_load_captures(spark, data_dir))

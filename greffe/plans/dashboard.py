"""Jobs that produce the dashboard datasets: search results, profiles, KPIs and charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from greffe.functions.amounts import cast_decimals_to_double
from greffe.operators import gold, reports
from greffe.operators.accounts import get_reporting_enterprises, compute_yearly_measures
from greffe.operators.companies import with_name
from greffe.plans.accounts import load_gold_facts
from greffe.plans.directors import load_requested_numbers
from greffe.sources.gold_store import GoldStore
from greffe.sources.inputs import Inputs
from greffe.sources.workspace import HadoopFolder, resolve_output_folder

SEARCH_PATTERNS = ("hôtel", "camping|gîte", "^04", "7[0-9]7")
DISPLAY_YEARS = tuple(range(2019, 2026))


def load_named_companies(inputs: Inputs) -> DataFrame:
    return with_name(inputs["enterprise"], inputs["denomination"])


def company_search(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str] = SEARCH_PATTERNS,
    gold_dir: str | None = None,
) -> DataFrame:
    """For each regex pattern, find the gold companies with a matching enterprise number or name."""
    inputs = Inputs(spark, data_dir)
    companies = (
        load_gold_facts(inputs, gold_dir)
        if gold_dir
        else get_reporting_enterprises(inputs["ledger"])
    )
    named_companies = reports.with_profile_name(
        companies.select("enterprise").distinct(), load_named_companies(inputs)
    )
    return reports.search_companies(named_companies, patterns)


def _load_profiles(
    inputs: Inputs, gold_dir: str | None, company_filter: DataFrame | None = None
) -> DataFrame:
    if gold_dir:
        records = GoldStore(inputs.spark, gold_dir).records(company_filter)
    else:
        nested_years = gold.nest_years(
            gold.filter_by_companies(
                compute_yearly_measures(inputs["ledger"]), company_filter
            )
        )
        records = gold.director_lists(
            nested_years,
            gold.filter_by_companies(inputs["registry_page"], company_filter),
        )
    return reports.build_profiles(records, load_named_companies(inputs))


def company_profile(
    spark: SparkSession,
    data_dir: str,
    numbers: Sequence[str] | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Return each gold company's name, yearly measures and directors, optionally filtered by enterprise number."""
    inputs = Inputs(spark, data_dir)
    requested_numbers = (
        None if numbers is None else load_requested_numbers(inputs, numbers)
    )
    return gold.with_year_lists(_load_profiles(inputs, gold_dir, requested_numbers))


def profile_json_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Export company profiles as JSON Lines to a new numbered folder, then read back and summarize the export."""
    export_path = HadoopFolder(
        spark, f"{resolve_output_folder(spark, out_dir)}/profile_export"
    ).next_numbered()
    reports.serialize_profiles(
        _load_profiles(Inputs(spark, data_dir), gold_dir)
    ).write.text(export_path)
    return reports.summarize_documents(spark.read.text(export_path).toDF("document"))


def kpi_summary_report(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Return each company's headline KPIs and display strings for the given year (its latest by default)."""
    inputs = Inputs(spark, data_dir)
    return cast_decimals_to_double(
        reports.build_headline_report(
            load_gold_facts(inputs, gold_dir), load_named_companies(inputs), year
        )
    )


def latest_exercice(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Return each company's latest year of accounts and its list of available years."""
    return cast_decimals_to_double(
        reports.build_latest_year_report(
            load_gold_facts(Inputs(spark, data_dir), gold_dir)
        )
    )


def financial_history_matrix(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = DISPLAY_YEARS,
    gold_dir: str | None = None,
) -> DataFrame:
    """Pivot each company's financial history to one row per labelled measure and one column per year."""
    return reports.build_history_matrix(
        load_gold_facts(Inputs(spark, data_dir), gold_dir), years
    )


def financial_history_display(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Format the cells of each company's history table as display strings, for all available years."""
    return reports.build_history_cells(
        load_gold_facts(Inputs(spark, data_dir), gold_dir)
    )


def income_flow_edges(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Build the weighted edges of the revenue-to-result flow chart for every company and year."""
    return reports.build_flow_edges(load_gold_facts(Inputs(spark, data_dir), gold_dir))

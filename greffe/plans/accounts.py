"""Jobs that build the gold layer from filed accounts, plus the intermediate steps for inspection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from greffe.functions.amounts import cast_decimals_to_double
from greffe.operators import accounts, gold
from greffe.operators.accounts import ACCOUNT_GROUPS, HEADLINE_CODES, RATIOS, YEAR_KEYS
from greffe.operators.filings import get_latest_filings
from greffe.plans.filings import land_and_read_filings
from greffe.sources.filing_files import parse_ledger_lines
from greffe.sources.gold_store import GoldStore
from greffe.sources.inputs import Inputs
from greffe.sources.workspace import resolve_output_folder


def load_gold_facts(inputs: Inputs, gold_dir: str | None) -> DataFrame:
    """Read the yearly measures from ``gold_dir`` if given, otherwise compute them from the ledger."""
    return (
        GoldStore(inputs.spark, gold_dir).years.read()
        if gold_dir
        else accounts.compute_yearly_measures(inputs["ledger"])
    )


def open_gold_store(inputs: Inputs, folder: str) -> GoldStore:
    """Open the gold store in ``folder``, initializing its years table from the ledger if it doesn't exist."""
    store = GoldStore(inputs.spark, folder)
    if not store.years.exists():
        store.years.upsert(accounts.compute_yearly_measures(inputs["ledger"]))
    return store


def gold_financials(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute each company's 14 yearly measures and ratios from the ledger, and upsert them into gold."""
    years_table = GoldStore(spark, resolve_output_folder(spark, out_dir)).years
    return cast_decimals_to_double(
        years_table.upsert(
            accounts.compute_yearly_measures(Inputs(spark, data_dir)["ledger"])
        ).last_written()
    )


def gold_from_filing_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land downloaded filings as CSV files, read the directory tree, and upsert the yearly measures into gold."""
    folder = resolve_output_folder(spark, out_dir)
    ledger = land_and_read_filings(Inputs(spark, data_dir)["download"], folder)
    return cast_decimals_to_double(
        GoldStore(spark, folder)
        .years.upsert(accounts.compute_yearly_measures(ledger))
        .last_written()
    )


def gold_year_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly downloaded years into gold, preserving other years and existing directors."""
    inputs = Inputs(spark, data_dir)
    store = open_gold_store(inputs, resolve_output_folder(spark, out_dir))
    if not store.directors.exists():
        store.update_directors(inputs["registry_page"])
    existing_years = store.years.read()
    new_lines = parse_ledger_lines(get_latest_filings(inputs["download"]))
    upserted_years = store.years.upsert(
        accounts.compute_yearly_measures(new_lines), check_keys=True
    ).last_written()
    return cast_decimals_to_double(
        gold.classify_year_changes(
            existing_years, store.years.read(), upserted_years, store.director_lists()
        )
    )


def gold_latest_filing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly measures from only the latest filing per year, to avoid double-counting corrections."""
    return cast_decimals_to_double(
        accounts.compute_latest_filing_measures(Inputs(spark, data_dir)["ledger"])
    )


def amount_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the parsed amount to every ledger line, or null if the line has no valid amount."""
    return cast_decimals_to_double(
        accounts.with_amounts(Inputs(spark, data_dir)["ledger"])
    )


def gold_key_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the ledger to lines with a valid enterprise and year."""
    return accounts.filter_valid_keys(Inputs(spark, data_dir)["ledger"])


def account_code_filter(
    spark: SparkSession, data_dir: str, codes: Sequence[str] = HEADLINE_CODES
) -> DataFrame:
    """Filter the ledger to the given account codes (the ten headline codes by default)."""
    return accounts.filter_account_lines(Inputs(spark, data_dir)["ledger"], codes)


def account_group_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the equity, cash and financial debt ledger lines, labelled with their account group."""
    return accounts.get_account_group_lines(Inputs(spark, data_dir)["ledger"])


def account_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum equity, cash and financial debt per company and year, including years excluded from gold."""
    return cast_decimals_to_double(
        accounts.compute_yearly_totals(
            Inputs(spark, data_dir)["ledger"], ACCOUNT_GROUPS
        ).drop("reported")
    )


def account_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the ten headline codes into columns, with one row per company and year."""
    return cast_decimals_to_double(
        accounts.pivot_headline_codes(Inputs(spark, data_dir)["ledger"])
    )


def financials_assemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline amounts and account group totals for every reported company and year."""
    return cast_decimals_to_double(
        accounts.compute_yearly_amounts(Inputs(spark, data_dir)["ledger"])
    )


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross margin and the four yearly ratios, leaving undefined ratios as null rather than 0."""
    ratios = accounts.with_ratios(
        accounts.compute_yearly_amounts(Inputs(spark, data_dir)["ledger"])
    )
    return cast_decimals_to_double(ratios.select(*YEAR_KEYS, "marge_brute", *RATIOS))


def measures_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gross margin and the four yearly ratios, filling undefined ratios with 0 to match gold."""
    return accounts.fill_missing_with_zero(financial_ratios(spark, data_dir), RATIOS)


def exercices_nest(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Nest the yearly measures into one row per company."""
    return gold.with_year_lists(
        gold.nest_years(load_gold_facts(Inputs(spark, data_dir), gold_dir))
    )

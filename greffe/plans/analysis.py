"""Jobs that analyse the accounts: over time, by sector, and across all companies."""

from pyspark.sql import DataFrame, SparkSession

from greffe.analytics import peers, sectors, sketches, trends
from greffe.functions.amounts import cast_decimals_to_double
from greffe.operators.accounts import YEAR_KEYS, get_latest_year_records, with_ratios
from greffe.operators.companies import (
    build_panel,
    with_division,
    with_name,
    with_company_attributes,
    with_zone,
)
from greffe.plans.accounts import load_gold_facts
from greffe.sources.inputs import Inputs
from greffe.sources.table import Table
from greffe.sources.workspace import resolve_output_folder


def _with_sector(facts: DataFrame, inputs: Inputs) -> DataFrame:
    return with_company_attributes(
        facts, with_division(inputs["enterprise"], inputs["activity"]), "division"
    )


def _compute_sector_ratios(inputs: Inputs, gold_dir: str | None) -> DataFrame:
    return _with_sector(with_ratios(load_gold_facts(inputs, gold_dir)), inputs)


def company_year_panel(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    gold_dir: str | None = None,
) -> DataFrame:
    """Write the panel table: yearly measures enriched with company name, sector, zone and cohort membership."""
    inputs = Inputs(spark, data_dir)
    panel_table = Table(spark, f"{resolve_output_folder(spark, out_dir)}/panel")
    return cast_decimals_to_double(
        panel_table.replace(
            build_panel(load_gold_facts(inputs, gold_dir), inputs)
        ).read()
    )


def revenue_growth(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Compute each company's revenue growth year over year and since its first reported year."""
    return cast_decimals_to_double(
        trends.compute_growth_rates(load_gold_facts(Inputs(spark, data_dir), gold_dir))
    )


def distress_watchlist(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Find active companies whose latest accounts show negative equity or consecutive losses."""
    inputs = Inputs(spark, data_dir)
    companies = with_name(inputs["enterprise"], inputs["denomination"])
    return cast_decimals_to_double(
        trends.find_distressed_companies(load_gold_facts(inputs, gold_dir), companies)
    )


def restated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare revenue and result between successive filings for the same company and year."""
    return cast_decimals_to_double(
        trends.find_restatements(Inputs(spark, data_dir)["ledger"])
    )


def sector_year_benchmarks(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Compute the exact quartiles of each ratio per sector and year."""
    return sectors.compute_ratio_quartiles(
        _compute_sector_ratios(Inputs(spark, data_dir), gold_dir)
    )


def sector_zone_totals(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Aggregate revenue, result and equity by year, sector and postal zone, with subtotals."""
    inputs = Inputs(spark, data_dir)
    companies = with_zone(
        with_division(inputs["enterprise"], inputs["activity"]), inputs["address"]
    )
    facts = with_company_attributes(
        load_gold_facts(inputs, gold_dir), companies, "division", "zone"
    )
    return cast_decimals_to_double(sectors.compute_zone_totals(facts))


def sector_top_companies(
    spark: SparkSession, data_dir: str, count: int = 10, gold_dir: str | None = None
) -> DataFrame:
    """Return the top companies by revenue in each sector and year, with their market share."""
    inputs = Inputs(spark, data_dir)
    top_companies = sectors.get_largest_companies(
        _with_sector(load_gold_facts(inputs, gold_dir), inputs), count
    )
    named_companies = with_company_attributes(
        top_companies, with_name(inputs["enterprise"], inputs["denomination"]), "name"
    )
    return cast_decimals_to_double(named_companies).select(
        *sectors.SECTOR_KEYS,
        "rank",
        "enterprise",
        "name",
        "chiffre_affaires",
        "share_pct",
        "cumulative_share_pct",
    )


def peer_percentiles(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Compute each company's percentile rank within its sector for net margin, return on equity and gearing."""
    return sectors.compute_ratio_percentiles(
        _compute_sector_ratios(Inputs(spark, data_dir), gold_dir)
    )


def ratio_outliers(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Find company-years whose net margin is an outlier for their sector, indicating a likely filing error."""
    return sectors.find_margin_outliers(
        _compute_sector_ratios(Inputs(spark, data_dir), gold_dir)
    )


def financial_peers_nearest(
    spark: SparkSession, data_dir: str, count: int = 5, gold_dir: str | None = None
) -> DataFrame:
    """Find each company's nearest neighbours within its sector, based on their latest accounts."""
    inputs = Inputs(spark, data_dir)
    latest_facts = get_latest_year_records(
        load_gold_facts(inputs, gold_dir).select(*YEAR_KEYS, *peers.FEATURE_COLUMNS)
    )
    return peers.find_nearest_peers(_with_sector(latest_facts, inputs), count)


def measure_quantiles_approx(
    spark: SparkSession, data_dir: str, gold_dir: str | None = None
) -> DataFrame:
    """Compute approximate quantiles of every gold measure per year, across all companies."""
    return sketches.estimate_measure_quantiles(
        with_ratios(load_gold_facts(Inputs(spark, data_dir), gold_dir))
    )


def account_usage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct company count per account code, to show which measures are reliable."""
    return sketches.estimate_account_usage(Inputs(spark, data_dir)["ledger"])

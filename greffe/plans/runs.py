"""End-to-end pipelines in which each job reads the output of upstream jobs from a shared folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from greffe.functions.amounts import cast_decimals_to_double
from greffe.functions.identifiers import undotted
from greffe.operators import gold, reports
from greffe.operators.accounts import compute_yearly_measures
from greffe.operators.cohort import LODGING_CODES, filter_cohort_records
from greffe.operators.keyed import lookup, with_membership
from greffe.operators.registry import with_primary_name
from greffe.operators.worklist import seed_worklist
from greffe.plans import accounts, dashboard, register, worklist
from greffe.plans.directors import load_requested_numbers, directors_update
from greffe.plans.filings import split_into_two_loads
from greffe.sources.archives import FilingArchive
from greffe.sources.extracts import load_bronze
from greffe.sources.filing_files import parse_ledger_lines
from greffe.sources.gold_store import GoldStore
from greffe.sources.inputs import Inputs
from greffe.sources.workspace import materialize, resolve_output_folder

# Pages captured before this date are preloaded into gold; later ones are read on demand.
ON_DEMAND_FROM = "2026-05-01"


def shared_gold_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ledger financials, filing financials and directors to one gold store and report each consumer's view."""
    folder = resolve_output_folder(spark, out_dir)
    origins = []
    for origin, write_years in {
        "ledger": accounts.gold_financials,
        "filings": accounts.gold_from_filing_files,
    }.items():
        origins.append(
            write_years(spark, data_dir, folder).select(
                "enterprise", F.lit(origin).alias("origin")
            )
        )
        directors_update(spark, data_dir, folder)

    origin = F.expr("IF(min(origin) = max(origin), min(origin), 'both') AS origin")
    summary = origins[0].union(origins[1]).groupBy("enterprise").agg(origin)
    profiles = dashboard.company_profile(spark, data_dir, gold_dir=folder)
    report = dashboard.kpi_summary_report(spark, data_dir, gold_dir=folder)
    matches = dashboard.company_search(spark, data_dir, gold_dir=folder)
    export = dashboard.profile_json_export(spark, data_dir, folder, gold_dir=folder)
    for consumer_output in (
        profiles.selectExpr(
            "enterprise",
            "name",
            "exercices.fiscal_year years",
            "array_size(directors) n_directors",
        ),
        report.select(
            "enterprise",
            "fiscal_year",
            "chiffre_affaires",
            "resultat_net",
            "revenue_text",
        ),
        matches.groupBy("enterprise").agg(F.count("*").cast("int").alias("n_matches")),
        export.selectExpr(
            "enterprise",
            "n_years AS exported_years",
            "n_directors AS exported_directors",
        ),
    ):
        summary = summary.join(consumer_output, "enterprise", "left")
    return summary.fillna({"n_matches": 0})


def cohort_accounts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    extract_dir: str | None = None,
    sector_codes: Sequence[str] = LODGING_CODES,
) -> DataFrame:
    """Ingest the register's CSV extracts, run the filing collector, and write a sector's accounts to gold.

    ``data_dir`` holds the captured listings and downloads, and the extracts too unless ``extract_dir`` is given.
    """
    folder = resolve_output_folder(spark, out_dir)
    load_bronze(spark, extract_dir or data_dir, f"{folder}/bronze")
    silver = register.silver_build(spark, f"{folder}/bronze", folder)
    members = filter_cohort_records(silver, sector_codes)
    worklist.get_worklist_table(spark, folder).replace(seed_worklist(members))
    runs = worklist.filing_collection_run(spark, data_dir, folder).select(
        "enterprise_number", "status", "n_csvs"
    )
    years = GoldStore(spark, folder).years.upsert(
        compute_yearly_measures(parse_ledger_lines(FilingArchive(spark, folder).read()))
    )

    metric_cols = [
        "fiscal_year",
        "chiffre_affaires",
        "resultat_net",
        "fonds_propres",
        "roe",
    ]
    return (
        with_primary_name(members)
        .select("enterprise_number", "name")
        .join(runs, "enterprise_number")
        .withColumn("enterprise", undotted("enterprise_number"))
        .join(
            cast_decimals_to_double(reports.build_latest_year_report(years.read())),
            "enterprise",
            "left",
        )
        .selectExpr(
            "enterprise_number",
            "name",
            "status",
            "n_csvs",
            "coalesce(years, array()) AS years",
            *metric_cols,
        )
    )


def company_lookup_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    numbers: Sequence[str] | None = None,
    on_demand_from: str = ON_DEMAND_FROM,
) -> DataFrame:
    """Look up companies in gold by number, first fetching directors for the requested companies that have none.

    ``numbers`` defaults to those in the outcome log. Existing director lists and companies that were not
    requested are left unchanged.
    """
    inputs = Inputs(spark, data_dir)
    store = accounts.open_gold_store(inputs, resolve_output_folder(spark, out_dir))
    requested = load_requested_numbers(inputs, numbers)
    earlier, recent = split_into_two_loads(
        inputs["registry_page"].filter("html IS NOT NULL"), on_demand_from
    )
    if not store.directors.exists():
        store.update_directors(earlier)

    missing = gold.find_companies_without_directors(store.director_lists(requested))
    missing = materialize(
        with_membership(
            missing, recent.select("enterprise").distinct(), ["enterprise"], "has_page"
        )
    )
    store.update_directors(recent, missing)

    latest_year = reports.build_latest_year_report(
        gold.filter_by_companies(store.years.read(), requested)
    )
    profiles = (
        cast_decimals_to_double(
            reports.with_profile_name(
                latest_year, dashboard.load_named_companies(inputs)
            )
        )
        .join(store.director_lists(requested), "enterprise")
        .join(missing, "enterprise", "left")
        .withColumn(
            "state",
            F.expr(
                "IF(has_page IS NULL, 'stored', IF(has_page, 'fetched', 'unavailable'))"
            ),
        )
    )
    metric_cols = ["fiscal_year", "chiffre_affaires", "resultat_net", "roe"]
    results = lookup(requested, profiles, ["enterprise"]).fillna({"state": "unknown"})
    return results.select(
        "request",
        "enterprise",
        "state",
        "name",
        *metric_cols,
        "capture_id",
        "directors",
    )

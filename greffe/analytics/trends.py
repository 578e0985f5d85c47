"""Trends in company accounts over time. Window partitions hold one company's years, so they are always small."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greffe.functions.amounts import percentage, ratio
from greffe.functions.dates import iso_date
from greffe.operators.accounts import (
    ACCOUNTS,
    FILING_KEYS,
    YEAR_KEYS,
    compute_filing_totals,
    fill_missing_with_zero,
)
from greffe.operators.cohort import ACTIVE
from greffe.operators.companies import with_company_attributes
from greffe.operators.keyed import get_earliest_per_key, lookup
from greffe.operators.ordered import with_preceding_values

# Accounts are due by the end of the seventh month after the period closes.
MONTHS_TO_FILE = 7


def compute_growth_rates(facts: DataFrame) -> DataFrame:
    """Compute year-over-year revenue growth and CAGR since the first year. Undisclosed revenue counts as missing."""
    year_window = Window.partitionBy("enterprise").orderBy("fiscal_year")
    revenues = facts.filter("chiffre_affaires > 0").select(
        *YEAR_KEYS,
        "chiffre_affaires",
        F.max("chiffre_affaires")
        .over(year_window.rangeBetween(-1, -1))
        .alias("previous_revenue"),
        F.first("fiscal_year").over(year_window).alias("base_year"),
        F.first("chiffre_affaires").over(year_window).alias("base_revenue"),
    )
    growth_factor = F.pow(
        ratio("chiffre_affaires", "base_revenue"),
        F.expr("try_divide(1, fiscal_year - base_year)"),
    )
    return revenues.withColumn(
        "change", F.expr("chiffre_affaires - previous_revenue")
    ).select(
        *YEAR_KEYS,
        "chiffre_affaires",
        "previous_revenue",
        percentage("change", "previous_revenue").alias("growth_pct"),
        "base_year",
        (100 * (growth_factor - 1)).alias("annual_growth_pct"),
    )


def find_distressed_companies(
    facts: DataFrame, companies: DataFrame, min_streak: int = 2
) -> DataFrame:
    """Find active companies with negative equity or at least ``min_streak`` consecutive losses as of their latest year."""
    latest_first_window = Window.partitionBy("enterprise").orderBy(
        F.desc("fiscal_year")
    )
    # A year is in the streak if the number of losses from it to the latest year equals the number of calendar years.
    year_span = (
        F.first("fiscal_year").over(latest_first_window) - F.col("fiscal_year") + 1
    )
    in_loss_streak = (
        F.count_if(F.col("resultat_net") < 0).over(latest_first_window) == year_span
    )
    summaries = (
        facts.withColumn("in_run", in_loss_streak)
        .groupBy("enterprise")
        .agg(
            F.expr("max(fiscal_year) AS fiscal_year"),
            F.expr("max_by(fonds_propres, fiscal_year) AS fonds_propres"),
            F.expr("max_by(fonds_propres, fiscal_year) < 0 AS negative_equity"),
            F.expr("int(count_if(in_run)) AS loss_streak"),
            F.expr("sum(IF(in_run, resultat_net, 0)) AS streak_loss"),
        )
        .filter(F.col("negative_equity") | (F.col("loss_streak") >= min_streak))
    )
    active_companies = with_company_attributes(
        summaries, companies, "name", "status"
    ).filter(F.col("status") == ACTIVE)
    return active_companies.select("enterprise", "name", *summaries.columns[1:])


def find_restatements(ledger: DataFrame) -> DataFrame:
    """Compare each filing's revenue and net result with the previous filing for the same company and year."""
    accounts = {name: ACCOUNTS[name] for name in ("chiffre_affaires", "resultat_net")}
    filings = fill_missing_with_zero(
        compute_filing_totals(ledger, accounts=accounts).drop("reported"), accounts
    )
    filing_pairs = with_preceding_values(
        filings,
        YEAR_KEYS,
        ["reference"],
        previous={"before": F.struct("reference", *accounts)},
    )
    return (
        filing_pairs.filter("before IS NOT NULL")
        .selectExpr(
            *FILING_KEYS,
            "before.reference AS previous_reference",
            *accounts,
            "chiffre_affaires - before.chiffre_affaires AS revenue_change",
            "resultat_net - before.resultat_net AS result_change",
        )
        .withColumn("restated", F.expr("revenue_change != 0 OR result_change != 0"))
    )


def compute_filing_delays(
    deposits: DataFrame, months_to_file: int = MONTHS_TO_FILE
) -> DataFrame:
    """Compute how many days late each period was first filed; later corrections don't affect the delay."""
    return (
        deposits.dropna(subset=["period_end_date", "deposit_date"])
        .groupBy("enterprise", "period_end_date")
        .agg(
            F.count("*").alias("n_deposits"),
            F.min("deposit_date").alias("first_deposit_date"),
        )
        .withColumn(
            "due_date", F.last_day(F.add_months("period_end_date", months_to_file))
        )
        .withColumn(
            "days_late", F.expr("greatest(datediff(first_deposit_date, due_date), 0)")
        )
    )


def join_deeds_to_equity(deeds: DataFrame, facts: DataFrame) -> DataFrame:
    """Join each dated deed to the equity in the last accounts before its year and the first in or after it.

    Each company's history is collected into one small array, which turns this as-of join into an equi-join.
    """
    deed_date = iso_date(F.col("deed_date")).alias("deed_date")
    dated_deeds = deeds.select(
        "enterprise", "document_id", deed_date, "position"
    ).dropna()
    history = facts.groupBy("enterprise").agg(
        F.collect_list(F.struct("fiscal_year", "fonds_propres")).alias("years")
    )
    return (
        get_earliest_per_key(dated_deeds, ["enterprise", "document_id"], ["position"])
        .transform(lookup, history, ["enterprise"])
        .withColumn(
            "before",
            F.expr(
                "array_max(filter(years, entry -> entry.fiscal_year < year(deed_date)))"
            ),
        )
        .withColumn(
            "after",
            F.expr(
                "array_min(filter(years, entry -> entry.fiscal_year >= year(deed_date)))"
            ),
        )
        .selectExpr(
            "enterprise",
            "document_id",
            "deed_date",
            "before.fiscal_year AS year_before",
            "after.fiscal_year AS year_after",
            "before.fonds_propres AS equity_before",
            "after.fonds_propres AS equity_after",
            "after.fonds_propres - before.fonds_propres AS equity_change",
        )
    )

"""Aggregate ledger lines (``code``, ``raw_value``) into yearly measures per company.

Account codes are matched as exact strings: ``54/58`` is a single code, and ``100`` does not roll up into ``10``.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greffe.functions.amounts import TOTAL_TYPE, parse_amount, percentage, ratio
from greffe.operators.keyed import get_latest_per_key

YEAR_KEYS = ["enterprise", "fiscal_year"]
FILING_KEYS = [*YEAR_KEYS, "reference"]

# Account codes summed to produce each yearly amount.
ACCOUNTS = {
    "chiffre_affaires": ("70",),
    "achats": ("60",),
    "variation_stocks": ("71",),
    "ebit": ("9901",),
    "resultat_net": ("9904",),
    "fonds_propres": ("10", "11", "12", "13", "14", "15"),
    "capital_souscrit": ("100",),
    "tresorerie": ("54", "55"),
    "dettes_financieres": ("17", "43"),
}
# A year counts as reported if it has a line with one of these codes; equity lines alone are not sufficient.
HEADLINE_CODES = ("70", "60", "71", "9901", "9904", "54", "55", "17", "43", "100")

ACCOUNT_GROUPS = {name: codes for name, codes in ACCOUNTS.items() if len(codes) > 1}
RATIOS = ["marge_nette", "roe", "ratio_liquidite", "taux_endettement"]
MEASURES = [*ACCOUNTS, "marge_brute", *RATIOS]

Accounts = Mapping[str, Sequence[str]]


def has_code(codes: Iterable[str]) -> Column:
    return F.col("code").isin(*codes)


def filter_valid_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a missing path-derived enterprise (null or empty) or fiscal year (null or 0)."""
    return df.filter("enterprise != '' AND fiscal_year != 0")


def with_amounts(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("amount", parse_amount(F.col("raw_value")))


def filter_account_lines(
    ledger: DataFrame, codes: Iterable[str] = HEADLINE_CODES
) -> DataFrame:
    """Return the ledger lines whose account code is in ``codes``."""
    return ledger.filter(has_code(codes))


def get_account_group_lines(
    ledger: DataFrame, groups: Accounts = ACCOUNT_GROUPS
) -> DataFrame:
    """Return the ledger lines belonging to ``groups``, with the group name in ``account_group``."""
    account_group = F.coalesce(
        *(F.when(has_code(codes), name) for name, codes in groups.items())
    )
    return filter_account_lines(ledger, _flatten_account_codes(groups)).withColumn(
        "account_group", account_group
    )


def _flatten_account_codes(accounts: Accounts) -> list[str]:
    return [code for codes in accounts.values() for code in codes]


def _account_sums(accounts: Accounts) -> list[Column]:
    amount = F.col("amount")
    return [
        F.sum(F.when(has_code(codes), amount)).alias(name)
        for name, codes in accounts.items()
    ]


def _is_reported() -> Column:
    return F.count_if(has_code(HEADLINE_CODES)).cast("boolean").alias("reported")


def compute_yearly_totals(
    ledger: DataFrame, accounts: Accounts = ACCOUNTS
) -> DataFrame:
    """Compute exact totals and a ``reported`` flag per company and year, across all filings.

    A total with no amounts is null. Uses one scan and one shuffle regardless of the number of accounts.
    Partial aggregation limits skew: each task shuffles only one row per company and year.
    """
    lines = with_amounts(
        filter_account_lines(
            filter_valid_keys(ledger), _flatten_account_codes(accounts)
        )
    )
    return lines.groupBy(*YEAR_KEYS).agg(*_account_sums(accounts), _is_reported())


def compute_filing_totals(
    ledger: DataFrame,
    *extra_aggs: Column,
    keys: Sequence[str] = FILING_KEYS,
    accounts: Accounts = ACCOUNTS,
) -> DataFrame:
    """Compute totals, ``reported`` and ``extra_aggs`` for every filing, regardless of its account codes."""
    lines = with_amounts(filter_valid_keys(ledger))
    return lines.groupBy(*keys).agg(
        *_account_sums(accounts), _is_reported(), *extra_aggs
    )


def sum_filings(filing_totals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Roll up the output of ``compute_filing_totals`` into yearly totals."""
    sums = [F.expr(f"CAST(sum({name}) AS {TOTAL_TYPE}) AS {name}") for name in ACCOUNTS]
    return filing_totals.groupBy(*YEAR_KEYS).agg(
        *sums, F.bool_or("reported").alias("reported"), *extra_aggs
    )


def get_reported_years(ledger: DataFrame) -> DataFrame:
    """Return the keys that ``compute_yearly_measures`` would produce, without parsing amounts."""
    return filter_account_lines(filter_valid_keys(ledger)).select(*YEAR_KEYS).distinct()


def get_reporting_enterprises(ledger: DataFrame) -> DataFrame:
    """Return the enterprises that ``compute_yearly_measures`` would include, without parsing amounts."""
    return (
        filter_account_lines(filter_valid_keys(ledger)).select("enterprise").distinct()
    )


def fill_missing_with_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace nulls in ``columns`` with 0. For double columns, also replace NaN and infinity."""
    dtypes = dict(df.dtypes)

    def zero_fill(name: str) -> Column:
        is_valid = (
            f"abs(`{name}`) < double('inf')"
            if dtypes[name] == "double"
            else f"`{name}` IS NOT NULL"
        )
        return F.expr(f"IF({is_valid}, `{name}`, 0)")

    return df.withColumns({name: zero_fill(name) for name in columns})


def pivot_headline_codes(ledger: DataFrame) -> DataFrame:
    """Pivot headline codes into zero-filled columns, using the measure name for single-code measures."""
    measure_by_code = {
        codes[0]: name for name, codes in ACCOUNTS.items() if len(codes) == 1
    }
    columns = {
        measure_by_code.get(code, f"code_{code}"): (code,) for code in HEADLINE_CODES
    }
    return fill_missing_with_zero(
        compute_yearly_totals(ledger, columns).drop("reported"), columns
    )


def get_reported_amounts(totals: DataFrame) -> DataFrame:
    """Return the reported rows of ``totals``, filling missing amounts with 0."""
    return fill_missing_with_zero(totals.filter("reported").drop("reported"), ACCOUNTS)


def with_ratios(amounts: DataFrame) -> DataFrame:
    """Add the gross margin and the four ratios. A ratio is null when its denominator is 0."""
    return amounts.withColumns(
        {
            "marge_brute": F.expr("chiffre_affaires - achats + variation_stocks"),
            "marge_nette": percentage("resultat_net", "chiffre_affaires"),
            "roe": percentage("resultat_net", "fonds_propres"),
            "ratio_liquidite": ratio("tresorerie", "dettes_financieres"),
            "taux_endettement": percentage("dettes_financieres", "fonds_propres"),
        }
    )


def compute_measures(totals: DataFrame) -> DataFrame:
    """Compute the 14 gold-layer measures. They are never null, so undefined ratios default to 0."""
    return fill_missing_with_zero(with_ratios(get_reported_amounts(totals)), RATIOS)


def compute_yearly_amounts(ledger: DataFrame) -> DataFrame:
    """Compute the nine amounts for each reported company and year."""
    return get_reported_amounts(compute_yearly_totals(ledger))


def compute_yearly_measures(ledger: DataFrame) -> DataFrame:
    """Compute the 14 measures for each reported company and year, summing filings for the same year."""
    return compute_measures(compute_yearly_totals(ledger))


def compute_latest_filing_measures(ledger: DataFrame) -> DataFrame:
    """Compute measures from only the latest filing of each year, so corrections supersede earlier filings."""
    latest_filing = F.max_by(
        F.struct("reference", "reported", *ACCOUNTS), "reference"
    ).alias("chosen")
    latest_per_year = (
        compute_filing_totals(ledger)
        .groupBy(*YEAR_KEYS)
        .agg(latest_filing, F.count("*").alias("n_filings"))
    )
    measures = compute_measures(
        latest_per_year.select(*YEAR_KEYS, "n_filings", "chosen.*")
    )
    return measures.select(*FILING_KEYS, "n_filings", *MEASURES)


def get_latest_year_records(facts: DataFrame) -> DataFrame:
    """Return the row with the latest fiscal year for each company."""
    return get_latest_per_key(facts, ["enterprise"], ["fiscal_year"])

"""Data quality checks on the register and the ledger: rows that cleaning would silently drop, and mismatched totals."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greffe.functions.amounts import parse_amount
from greffe.functions.dates import day_first_date
from greffe.operators.accounts import (
    FILING_KEYS,
    YEAR_KEYS,
    compute_filing_totals,
    compute_measures,
    sum_filings,
    with_amounts,
    filter_valid_keys,
)
from greffe.operators.filings import KEY_CODES, build_last_amount_aggs, with_key_amounts
from greffe.operators.keyed import lookup, with_membership
from greffe.operators.registry import (
    Register,
    build_code_labels,
    is_official_name,
    is_registered_seat,
    label_activities,
    label_enterprises,
)

# Each balance-sheet total and the codes that should add up to it.
BALANCE_RULES = {
    "balance_gap": ("20/58", ("10/49",)),
    "asset_gap": ("20/58", ("21/28", "29/58")),
    "equity_gap": ("10/15", ("10", "11", "12", "13", "14", "15")),
}
# Measures present in both the gold layer and the key figures, mapped to their key-figure column names.
SHARED_MEASURES = {
    "chiffre_affaires": "chiffre_affaires",
    "resultat_net": "resultat_net",
    "marge_brute": "marge_brute",
    "tresorerie": "tresorerie",
    "fonds_propres": "fonds_propres",
    "dettes_financieres": "dettes_fin",
}


def _count_check_failures(
    table_name: str,
    df: DataFrame,
    failure_exprs: Mapping[str, Column],
    weight: str = "1",
) -> DataFrame:
    """Return one row of failure counts per check. Each row of ``df`` represents ``weight`` source rows."""
    checks = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.sum(failed.cast("bigint")).alias("n_failed"),
        )
        for name, failed in failure_exprs.items()
    ]
    totals = df.agg(
        F.expr(f"sum({weight}) AS n_rows"), F.array(*checks).alias("checks")
    )
    return totals.select(
        F.lit(table_name).alias("table_name"), F.inline("checks"), "n_rows"
    )


def audit_register(register: Register) -> DataFrame:
    """Count orphans, duplicates, invalid dates, unknown codes and incomplete records per table and check."""
    enterprise = register["enterprise"]
    establishment = register["establishment"]
    child_tables = {
        name: register[name]
        for name in ("denomination", "address", "activity", "contact")
    }
    labels = build_code_labels(register["registry_code"])
    entity_numbers = enterprise.select("enterprise_number").union(
        establishment.select("establishment_number")
    )
    entities = (
        entity_numbers.toDF("entity_number").distinct().withColumn("known", F.lit(True))
    )
    is_invalid_date = (
        F.col("start_date").isNotNull() & day_first_date(F.col("start_date")).isNull()
    )

    reports = []
    for name, child_df in child_tables.items():
        # Group identical rows: all but one row in each group are duplicates.
        row_counts = lookup(
            child_df.groupBy(*child_df.drop("src_pos").columns).count(),
            entities,
            ["entity_number"],
        )
        failure_exprs = {
            "orphan": F.expr("IF(known, 0, count)"),
            "repeated": F.expr("count - 1"),
        }
        if name == "activity":
            row_counts = label_activities(row_counts, labels)
            failure_exprs["unknown_nace"] = F.expr(
                "IF(nace_code IS NOT NULL AND nace_label IS NULL, count, 0)"
            )
        reports.append(
            _count_check_failures(name, row_counts, failure_exprs, weight="count")
        )

    units = with_membership(establishment, enterprise, ["enterprise_number"], "owned")
    reports.append(
        _count_check_failures(
            "establishment",
            units,
            {"orphan": ~F.col("owned"), "bad_date": is_invalid_date},
        )
    )

    companies = label_enterprises(enterprise, labels)
    for flag_col, name, predicate in (
        ("named", "denomination", is_official_name),
        ("seated", "address", is_registered_seat),
    ):
        matched_keys = (
            child_tables[name]
            .filter(predicate(child_tables[name]))
            .selectExpr("entity_number AS enterprise_number")
        )
        companies = with_membership(
            companies, matched_keys.distinct(), ["enterprise_number"], flag_col
        )
    failure_exprs = {
        "bad_date": is_invalid_date,
        "unknown_status": F.expr("status IS NOT NULL AND status_label IS NULL"),
        "unknown_form": F.expr(
            "juridical_form IS NOT NULL AND juridical_form_label IS NULL"
        ),
        "no_official_name": ~F.col("named"),
        "no_seat": ~F.col("seated"),
    }
    reports.append(_count_check_failures("enterprise", companies, failure_exprs))
    return (
        reduce(DataFrame.unionByName, reports)
        .select("table_name", "check_name", "n_rows", "n_failed")
        .fillna(0)
    )


def _with_duplicate_flag(ledger: DataFrame, block_lines: int) -> DataFrame:
    """Add ``repeats``, true if an earlier line of the filing has the same code. The ledger is shuffled once.

    A window flags duplicates within each block of a filing's lines. Only the rare filings longer than a block
    need an aggregation across blocks, and a filter on the line number finds them without a full scan.
    """
    code_keys = [*FILING_KEYS, "code"]
    long_filings = (
        ledger.filter(~F.col("line_no").between(0, block_lines - 1))
        .select(*FILING_KEYS)
        .distinct()
    )
    lines = ledger.withColumn(
        "block", F.floor(F.col("line_no") / block_lines)
    ).repartition(*FILING_KEYS, "block")
    # The leading hash lets the sort compare filings by a single number instead of by their string keys.
    block_window = Window.partitionBy(
        F.xxhash64(*FILING_KEYS), "code", *FILING_KEYS, "block"
    ).orderBy("line_no")
    lines = lines.withColumn("repeats", F.row_number().over(block_window) > 1)
    if long_filings.isEmpty():
        return lines
    long_filing_lines = lookup(ledger, long_filings, FILING_KEYS, "left_semi")
    first_lines = long_filing_lines.groupBy(*code_keys).agg(
        F.min("line_no").alias("first_line")
    )
    return lookup(lines, first_lines, code_keys).withColumn(
        "repeats", F.expr("coalesce(line_no > first_line, repeats)")
    )


def with_invalid_reason(ledger: DataFrame, block_lines: int = 100_000) -> DataFrame:
    """Add ``reason``: why the gold layer would drop, zero or double-count the line; null for a valid line."""
    reason = (
        F.when(F.expr("coalesce(enterprise, '') = ''"), "no_enterprise")
        .when(F.expr("coalesce(fiscal_year, 0) = 0"), "no_year")
        .when(F.expr("coalesce(code, '') = ''"), "no_code")
        .when(F.expr("code != trim(code)"), "padded_code")
        .when(
            F.col("code").rlike("^[0-9]") & parse_amount(F.col("raw_value")).isNull(),
            "bad_amount",
        )
        .when(F.col("repeats"), "repeated_code")
    )
    return _with_duplicate_flag(ledger, block_lines).select(
        *ledger.columns, reason.alias("reason")
    )


def validate_balance_sheets(ledger: DataFrame, tolerance: int = 1) -> DataFrame:
    """Return each total minus its components per filing, with a ``verdict``: passed, failed or unchecked."""

    def build_gap_sql(total: str, components: tuple[str, ...]) -> str:
        has_component = " OR ".join(f"`{code}` IS NOT NULL" for code in components)
        difference = " - ".join(
            [f"`{total}`", *(f"coalesce(`{code}`, 0)" for code in components)]
        )
        return f"IF({has_component}, {difference}, NULL)"

    codes = {
        code
        for total, components in BALANCE_RULES.values()
        for code in (total, *components)
    }
    filings = (
        with_amounts(filter_valid_keys(ledger))
        .groupBy(*FILING_KEYS)
        .agg(*build_last_amount_aggs(sorted(codes)))
    )
    gaps = filings.selectExpr(
        *FILING_KEYS,
        *(f"{build_gap_sql(*rule)} AS {name}" for name, rule in BALANCE_RULES.items()),
    )
    max_gap = F.greatest(*map(F.abs, BALANCE_RULES))
    verdict = (
        F.when(max_gap.isNull(), "unchecked")
        .when(max_gap > tolerance, "failed")
        .otherwise("passed")
    )
    return gaps.withColumn("verdict", verdict)


def find_measure_mismatches(ledger: DataFrame) -> DataFrame:
    """Find gold measures that differ from the key figures of the year's latest filing, computing both in one pass."""
    filings = compute_filing_totals(
        ledger, *build_last_amount_aggs(KEY_CODES, counts="line_no != 1")
    )
    latest_filing_aggs = [
        F.expr(f"max_by(`{code}`, reference) AS `{code}`") for code in KEY_CODES
    ]
    gold = compute_measures(
        sum_filings(filings, F.count("*").alias("n_filings"), *latest_filing_aggs)
    )
    combined = with_key_amounts(gold.withColumn("gold", F.struct(*SHARED_MEASURES)))
    pairs_sql = ", ".join(
        f"named_struct('measure', '{name}', 'gold_value', gold.{name}, 'filing_value', {key_figure})"
        for name, key_figure in SHARED_MEASURES.items()
    )
    return (
        combined.selectExpr(*YEAR_KEYS, "n_filings", f"inline(array({pairs_sql}))")
        .filter("gold_value != filing_value")
        .selectExpr(
            "* EXCEPT (n_filings)",
            "gold_value - filing_value AS difference",
            "n_filings",
        )
    )

"""Deduplicate downloaded filing CSVs, parse them into typed lines and compute key figures.

Key figures intentionally differ from the gold-layer measures: they are computed per filing, skip the first
line, trim codes, use the last occurrence of each code, and read equity and cash from their
total lines.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greffe.functions.amounts import parse_amount, percentage
from greffe.functions.paths import parse_filing_keys, is_filing_csv_path
from greffe.functions.text import filing_fields, has_line_after_first, split_lines
from greffe.operators.accounts import FILING_KEYS, fill_missing_with_zero
from greffe.operators.keyed import get_latest_per_key
from greffe.operators.ordered import with_row_number
from greffe.sources.workspace import checkpoint

DOWNLOAD_ORDER = ["fetched_at", "download_id"]

# SQL expression for each key figure, over columns named by account code.
KEY_AMOUNTS = {
    "chiffre_affaires": "`70`",
    "marge_brute": "`70` - `60`",
    "ebitda": "`9901` + `630`",
    "ebit": "`9901`",
    "resultat_net": "`9904`",
    "tresorerie": "`54/58`",
    "dettes_fin": "`17` + `43`",
    "dette_nette": "`17` + `43` - `54/58`",
    "fonds_propres": "`10/15`",
    "total_actif": "`20/58`",
}
KEY_CODES = ("70", "60", "9901", "630", "9904", "54/58", "17", "43", "10/15", "20/58")
# (numerator, denominator) for each percentage.
KEY_PERCENTAGES = {
    "taux_marge_brute": ("marge_brute", "chiffre_affaires"),
    "taux_ebitda": ("ebitda", "chiffre_affaires"),
    "marge_nette": ("resultat_net", "chiffre_affaires"),
    "autonomie_fin": ("fonds_propres", "total_actif"),
}
# Labels of the CSV lines containing the company name and period end date.
KEY_METADATA_LABELS = {
    "entity": "Entity name",
    "period_end": "Accounting period end date",
}

KPI_COLUMNS = [
    "entity",
    "period_end",
    "chiffre_affaires",
    "marge_brute",
    "ebitda",
    "ebit",
    "resultat_net",
    "taux_marge_brute",
    "taux_ebitda",
    "marge_nette",
    "tresorerie",
    "dettes_fin",
    "dette_nette",
    "fonds_propres",
    "total_actif",
    "autonomie_fin",
]
HISTORY_COLUMNS = [
    "entity",
    "period_end",
    "chiffre_affaires",
    "ebitda",
    "resultat_net",
    "marge_nette",
    "autonomie_fin",
]


def filter_valid_filings(downloads: DataFrame) -> DataFrame:
    """Return successful filing CSV downloads with a well-formed ``path``."""
    successful_downloads = downloads.filter(
        "kind = 'filing_csv' AND status_code < 400 AND csv_text IS NOT NULL"
    )
    valid_downloads = successful_downloads.filter(
        is_filing_csv_path(F.col("target_path"))
    )
    return valid_downloads.selectExpr(
        "target_path AS path", "download_id", "fetched_at", "csv_text"
    )


def get_latest_filings(downloads: DataFrame) -> DataFrame:
    """Return the latest valid filing CSV download for each path."""
    return get_latest_per_key(filter_valid_filings(downloads), ["path"], DOWNLOAD_ORDER)


def parse_filing_lines(filings: DataFrame) -> DataFrame:
    """Parse each non-empty line after the first into a code and a numeric or text value.

    ``is_last`` flags a code's last occurrence, which takes precedence. Window partitions span at most one filing.
    """
    lines = (
        filings.select(
            "path", F.posexplode(split_lines("csv_text")).alias("index", "line")
        )
        .filter("index > 0 AND line != ''")
        .select("path", "index", filing_fields(F.col("line")).alias("fields"))
        .selectExpr(
            "path",
            "index + 1 AS line_no",
            "nullif(trim(fields.code), '') AS code",
            "fields.raw_value",
        )
        .withColumn("value_num", parse_amount(F.col("raw_value")))
    )
    last_line_no = F.max("line_no").over(Window.partitionBy("path", "code"))
    value_text = F.expr("IF(value_num IS NULL, raw_value, NULL)")
    return lines.withColumns(
        {"value_text": value_text, "is_last": F.col("line_no") == last_line_no}
    ).drop("raw_value")


def build_last_amount_aggs(codes: Iterable[str], counts: str = "true") -> list[Column]:
    """Build aggregates that select the last ``amount`` for each trimmed code in a filing's ledger lines.

    Only lines matching the SQL predicate ``counts`` are considered. Each column is named after its code.
    """
    return [
        F.expr(
            f"max_by(amount, IF(trim(code) = '{code}' AND {counts}, line_no, NULL)) AS `{code}`"
        )
        for code in codes
    ]


def with_key_amounts(filings: DataFrame) -> DataFrame:
    """Replace the ``KEY_CODES`` columns with the derived key amounts, treating missing amounts as 0."""
    amounts = {name: F.expr(formula) for name, formula in KEY_AMOUNTS.items()}
    return (
        fill_missing_with_zero(filings, KEY_CODES).withColumns(amounts).drop(*KEY_CODES)
    )


def compute_key_figures(filings: DataFrame) -> DataFrame:
    """Compute key figures for each filing with more than one line, parsing the CSV text without a shuffle."""
    data_lines = F.filter(
        split_lines("csv_text"), lambda line, index: (index > 0) & (line != "")
    )

    def get_last_value(code: Column | str) -> Column:
        return F.get("last_first", F.array_position("codes", code).cast("int") - 1)[
            "raw_value"
        ]

    values = (
        filings.filter(has_line_after_first(F.col("csv_text")))
        .select(
            "path",
            F.reverse(F.transform(data_lines, filing_fields)).alias("last_first"),
        )
        .withColumn("codes", F.transform("last_first.code", lambda code: F.trim(code)))
        .select(
            "path",
            *(
                get_last_value(label).alias(name)
                for name, label in KEY_METADATA_LABELS.items()
            ),
            F.transform(
                F.transform(F.lit(list(KEY_CODES)), get_last_value), parse_amount
            ).alias("amounts"),
        )
        .selectExpr(
            "path",
            *KEY_METADATA_LABELS,
            *(f"amounts[{index}] AS `{code}`" for index, code in enumerate(KEY_CODES)),
        )
    )
    percentages = {
        name: F.round(percentage(*operands), 2)
        for name, operands in KEY_PERCENTAGES.items()
    }
    return (
        with_key_amounts(values)
        .withColumns(percentages)
        .select("path", *parse_filing_keys("path"), *KPI_COLUMNS)
    )


def build_figures_history(figures: DataFrame) -> DataFrame:
    """Rank each company's key figures from newest to oldest, storing the rank in ``position``."""
    valid_figures = figures.filter(
        "enterprise IS NOT NULL AND fiscal_year IS NOT NULL"
    ).select(*FILING_KEYS, *HISTORY_COLUMNS)
    ranked = with_row_number(
        checkpoint(valid_figures),
        ["enterprise"],
        [F.desc("fiscal_year"), F.desc("reference")],
    )
    return ranked.selectExpr(
        "enterprise",
        "int(position) AS position",
        "fiscal_year",
        "reference",
        *HISTORY_COLUMNS,
    )

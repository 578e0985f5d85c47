"""Parse deposits (a company's published filings) from listing service responses and plan which to fetch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greffe.functions.dates import iso_date
from greffe.functions.json_values import parse_json_object, extract_text_fields
from greffe.functions.paths import filing_csv_path, filing_pdf_path
from greffe.operators.keyed import get_latest_per_key
from greffe.operators.ordered import get_top_n_per_group

RESPONSE_ORDER = ["fetched_at", "response_id"]
OBSERVATION_ORDER = [*RESPONSE_ORDER, "position"]
DEPOSIT_KEYS = ["enterprise", "deposit_id"]
DEPOSIT_COLUMNS = [
    "listed_number",
    "reference",
    "fiscal_year",
    "period_end_date",
    "deposit_date",
    "migration",
]

# The collector considers a company's ten latest deposits and fetches those from fiscal year 2021 onward.
MAX_DEPOSITS_PER_COMPANY = 10
FIRST_YEAR = 2021

# Schema of a listing, and the fields extracted from each deposit in it.
_LISTING_FIELDS = "content array<string>, totalElements string, totalPages string"
_DEPOSIT_FIELDS = (
    "id",
    "enterpriseNumber",
    "reference",
    "periodEndDateYear",
    "periodEndDate",
    "depositDate",
    "migration",
)


def parse_deposit_listing(body: Column | str) -> Column:
    """Parse a listing response body. Elements stay JSON strings so a malformed one does not affect the others."""
    return parse_json_object(body, _LISTING_FIELDS)


def extract_deposits(responses: DataFrame) -> DataFrame:
    """Explode successful listings into one typed row per deposit, with nulls for unparseable fields.

    This is stateless and supports streaming, so duplicate responses produce duplicate rows.
    """
    response_cols = ["response_id", "enterprise", "fetched_at"]
    elements = (
        responses.filter("service = 'deposits' AND status_code < 400")
        .select(*response_cols, parse_deposit_listing("body").alias("listing"))
        .selectExpr(
            *response_cols,
            "listing.content",
            "try_cast(listing.totalElements AS int) AS total_elements",
            "try_cast(listing.totalPages AS int) AS total_pages",
        )
        # With plain ``posexplode``, Spark infers a non-empty array filter that parses each body a second time.
        .select(
            *response_cols,
            "total_elements",
            "total_pages",
            F.posexplode_outer("content").alias("index", "element"),
        )
        .filter("index IS NOT NULL")
        .withColumn("deposit", extract_text_fields("element", *_DEPOSIT_FIELDS))
    )
    return elements.select(
        "response_id",
        F.expr("index + 1 AS position"),
        "enterprise",
        "fetched_at",
        F.expr("deposit.id AS deposit_id"),
        F.expr("deposit.enterpriseNumber AS listed_number"),
        "deposit.reference",
        F.expr("try_cast(deposit.periodEndDateYear AS int) AS fiscal_year"),
        iso_date(F.col("deposit.periodEndDate")).alias("period_end_date"),
        iso_date(F.col("deposit.depositDate")).alias("deposit_date"),
        F.expr("deposit.migration <=> 'true' AS migration"),
        "total_elements",
        "total_pages",
    )


def deduplicate_deposits(deposits: DataFrame) -> DataFrame:
    """Deduplicate ``extract_deposits`` output by company and deposit ID, keeping the latest observation."""
    observations = deposits.select(*DEPOSIT_KEYS, *DEPOSIT_COLUMNS, *OBSERVATION_ORDER)
    return get_latest_per_key(
        observations.filter("deposit_id IS NOT NULL"), DEPOSIT_KEYS, OBSERVATION_ORDER
    ).drop(*OBSERVATION_ORDER)


def get_latest_deposits(
    deposits: DataFrame, limit: int = MAX_DEPOSITS_PER_COMPANY
) -> DataFrame:
    """Return each company's latest ``limit`` deposits with their ``rank``, by period end and then deposit date."""
    order_by = [
        F.desc(name) for name in ("period_end_date", "deposit_date", "deposit_id")
    ]
    ranked = get_top_n_per_group(
        deduplicate_deposits(deposits), ["enterprise"], order_by, limit
    )
    return ranked.select("enterprise", "rank", "deposit_id", *DEPOSIT_COLUMNS)


def with_document_paths(deposits: DataFrame, first_year: int = FIRST_YEAR) -> DataFrame:
    """Keep deposits eligible for download and add ``pdf_path`` and ``csv_path``. Migrated filings have no CSV."""
    path_cols = ("listed_number", "fiscal_year", "reference")
    eligible_deposits = deposits.filter(F.col("fiscal_year") >= first_year).dropna(
        subset=path_cols
    )
    return eligible_deposits.withColumns(
        {
            "pdf_path": filing_pdf_path(*path_cols),
            "csv_path": F.when(~F.col("migration"), filing_csv_path(*path_cols)),
        }
    )


def build_fetch_plan(
    deposits: DataFrame,
    limit: int = MAX_DEPOSITS_PER_COMPANY,
    first_year: int = FIRST_YEAR,
) -> DataFrame:
    """List the documents to fetch for each company, with their fetch order (``rank``) and archive paths."""
    fetch_plan = with_document_paths(get_latest_deposits(deposits, limit), first_year)
    return fetch_plan.select(
        "enterprise",
        "rank",
        "deposit_id",
        "fiscal_year",
        "reference",
        "pdf_path",
        "csv_path",
    )

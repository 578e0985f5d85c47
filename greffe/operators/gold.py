"""Gold records: one per company, containing its yearly measures (``exercices``) and its ``directors``.

A null ``directors`` list means no page has been fetched yet; an empty list means the page lists no directors.
``capture_id`` and ``fetched_at`` identify the source page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greffe.functions.identifiers import digits_only
from greffe.operators.accounts import MEASURES, YEAR_KEYS
from greffe.operators.keyed import lookup, with_membership
from greffe.operators.pages import get_latest_boards

GOLD_KEYS = ["enterprise"]


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate ``request`` values (numbers in any format) and add the digits-only ``enterprise`` key."""
    return (
        requests.select("request")
        .distinct()
        .withColumn("enterprise", digits_only("request"))
    )


def filter_by_companies(df: DataFrame, companies: DataFrame | None) -> DataFrame:
    """Return the rows whose ``enterprise`` is in ``companies``, or all rows if ``companies`` is None."""
    return (
        df
        if companies is None
        else lookup(df, companies.select(*GOLD_KEYS), GOLD_KEYS, "left_semi")
    )


def nest_years(facts: DataFrame) -> DataFrame:
    """Aggregate yearly measures into one map per company, keyed by fiscal year in ascending order."""
    year_entry = F.struct("fiscal_year", F.struct(*MEASURES))
    measures_by_year = F.map_from_entries(F.sort_array(F.collect_list(year_entry)))
    return facts.groupBy("enterprise").agg(measures_by_year.alias("exercices"))


def with_year_lists(records: DataFrame) -> DataFrame:
    """Convert ``exercices`` to a sorted array, since maps are not comparable, and cast its measures to double."""
    fields = ", ".join(f"double(year.value.{name}) AS {name}" for name in MEASURES)
    entries = f"transform(map_entries(exercices), year -> struct(year.key AS fiscal_year, {fields}))"
    return records.withColumn("exercices", F.sort_array(F.expr(entries)))


def classify_year_changes(
    before: DataFrame, after: DataFrame, updates: DataFrame, directors: DataFrame
) -> DataFrame:
    """Label each year in ``after`` with the ``action`` applied by merging ``updates``, and add ``n_directors``."""
    existing_years = before.groupBy(*GOLD_KEYS).agg(
        F.collect_list("fiscal_year").alias("old_years")
    )
    companies = directors.selectExpr(
        *GOLD_KEYS, "array_size(directors) AS n_directors"
    ).join(existing_years, GOLD_KEYS, "left")
    years = with_membership(after, updates, YEAR_KEYS, "updated").join(
        companies, GOLD_KEYS, "left"
    )
    action = (
        F.when(~F.col("updated"), "kept")
        .when(F.col("old_years").isNull(), "created")
        .when(F.array_contains("old_years", F.col("fiscal_year")), "replaced")
        .otherwise("added")
    )
    return years.select(*YEAR_KEYS, action.alias("action"), "n_directors", *MEASURES)


def director_lists(enterprises: DataFrame, captures: DataFrame) -> DataFrame:
    """Join each enterprise to the ``directors`` from its latest page, without persisting the result."""
    return enterprises.join(get_latest_boards(captures), "enterprise", "left")


def _directors_state() -> Column:
    return F.when(F.col("directors").isNull(), "never_fetched").when(
        F.size("directors") == 0, "empty"
    )


def lookup_directors(records: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up the ``directors`` list and its ``state`` for each request from ``normalize_requests``."""
    directors = records.select(
        "enterprise", _directors_state().otherwise("listed").alias("state"), "directors"
    )
    results = lookup(requests, directors, ["enterprise"]).fillna({"state": "unknown"})
    return results.select("request", "enterprise", "state", "directors")


def find_companies_without_directors(records: DataFrame) -> DataFrame:
    """Return companies whose ``directors`` list is null or empty, with the corresponding ``reason``."""
    return records.select("enterprise", _directors_state().alias("reason")).filter(
        "reason IS NOT NULL"
    )


def build_directors_fetch_plan(records: DataFrame, captures: DataFrame) -> DataFrame:
    """Return companies without directors, with the ``reason``, capture count and last fetch time."""
    attempts = captures.groupBy("enterprise").agg(
        F.count_distinct("capture_id").alias("n_captures"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return (
        find_companies_without_directors(records)
        .join(attempts, "enterprise", "left")
        .fillna({"n_captures": 0})
    )

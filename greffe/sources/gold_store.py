"""The gold layer of a warehouse folder, shared by all readers and writers.

Yearly measures and directors are separate tables, so writing one never affects the other. A company is in gold
if it has at least one fiscal year.
"""

from pyspark.sql import DataFrame, SparkSession

from greffe.operators.accounts import YEAR_KEYS
from greffe.operators.gold import GOLD_KEYS, filter_by_companies, nest_years
from greffe.operators.keyed import filter_newer_than_stored
from greffe.operators.pages import (
    CAPTURE_ORDER,
    NULL_BOARD_EXPRS,
    extract_boards,
    get_latest_captures,
)
from greffe.sources.table import Table


class GoldStore:
    """Access to the ``gold`` and ``gold_directors`` tables in a folder.

    The optional ``company_filter_df``, a DataFrame with an ``enterprise`` column, limits a method to those companies.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.years = Table(spark, f"{folder}/gold", YEAR_KEYS)
        self.directors = Table(spark, f"{folder}/gold_directors", GOLD_KEYS)

    def director_lists(self, company_filter_df: DataFrame | None = None) -> DataFrame:
        """Return each company's ``directors`` and their source capture, or nulls if no page has been parsed yet."""
        return self._with_directors(
            filter_by_companies(self.years.read(), company_filter_df)
            .select(*GOLD_KEYS)
            .distinct()
        )

    def records(self, company_filter_df: DataFrame | None = None) -> DataFrame:
        """Return ``director_lists`` with each company's yearly measures nested in ``exercices``."""
        return self._with_directors(
            nest_years(filter_by_companies(self.years.read(), company_filter_df))
        )

    def update_directors(
        self, captures_df: DataFrame, company_filter_df: DataFrame | None = None
    ) -> "GoldStore":
        """Replace the directors of each company that has a newer page in ``captures_df``. Never inserts a company.

        Pages for other enterprises and pages older than the stored one are filtered out before parsing.
        """
        latest_df = get_latest_captures(
            filter_by_companies(captures_df, company_filter_df)
        )
        newer_df = filter_newer_than_stored(
            latest_df,
            self.director_lists(company_filter_df),
            GOLD_KEYS,
            CAPTURE_ORDER,
            new_keys=False,
        )
        self.directors.upsert(extract_boards(newer_df))
        return self

    def _with_directors(self, companies_df: DataFrame) -> DataFrame:
        if not self.directors.exists():
            return companies_df.selectExpr("*", *NULL_BOARD_EXPRS)
        return companies_df.join(self.directors.read(), GOLD_KEYS, "left")

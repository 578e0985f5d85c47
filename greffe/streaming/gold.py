"""Incrementally update the gold layer as filings and pages arrive. The stored tables are the only state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greffe.functions.paths import parse_filing_keys
from greffe.operators.accounts import (
    YEAR_KEYS,
    compute_filing_totals,
    compute_measures,
    sum_filings,
    filter_valid_keys,
)
from greffe.operators.filings import DOWNLOAD_ORDER, filter_valid_filings
from greffe.operators.keyed import get_latest_per_key, lookup
from greffe.sources.filing_files import parse_ledger_lines
from greffe.sources.gold_store import GoldStore
from greffe.sources.table import Table
from greffe.streaming.runner import process_available_batches


def keep_yearly_measures(downloads: DataFrame, folder: str) -> Table:
    """Update the yearly measures in the folder's gold table from downloaded filings.

    Each download's account totals are appended to a log partitioned by fiscal year. Affected years are re-aggregated
    from the latest totals per path, without re-parsing old filings or reading other years. A year whose valid lines
    were all overwritten is deleted; a year that no download ever reported is left to gold's other writers.
    """
    spark = downloads.sparkSession
    totals_table = Table(spark, f"{folder}/filing_totals", partition_by=["fiscal_year"])
    gold_table = GoldStore(spark, folder).years

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = batch_df.dropDuplicates(["download_id"])
        # An empty filing has no totals, but still overwrites the previous totals for its path.
        totals_df = compute_filing_totals(
            parse_ledger_lines(batch_df, "download_id"), keys=["download_id"]
        )
        appended_df = totals_table.append(
            batch_df.drop("csv_text").join(totals_df, "download_id", "left")
        ).last_written()
        fiscal_years = [
            year for (year,) in appended_df.select("fiscal_year").distinct().collect()
        ]
        pruned_df = totals_table.read().filter(F.col("fiscal_year").isin(fiscal_years))
        versions_df = lookup(
            pruned_df, appended_df.select(*YEAR_KEYS).distinct(), YEAR_KEYS, "left_semi"
        )

        reported_keys_df = versions_df.filter("reported").select(*YEAR_KEYS).distinct()
        years_df = sum_filings(
            get_latest_per_key(versions_df, ["path"], DOWNLOAD_ORDER)
        ).join(reported_keys_df, YEAR_KEYS)
        flagged_df = years_df.withColumns(
            {"withdrawn": F.expr("reported IS NOT TRUE"), "reported": F.lit(True)}
        )
        gold_table.upsert(compute_measures(flagged_df), deleted="withdrawn")

    filings_df = filter_valid_keys(
        filter_valid_filings(downloads).select("*", *parse_filing_keys("path"))
    )
    process_available_batches(filings_df, f"{folder}/progress/gold", process_batch)
    return gold_table


def keep_directors(captures: DataFrame, folder: str) -> Table:
    """Update the directors of each company in the folder's gold store from its latest page. Never inserts a company."""
    store = GoldStore(captures.sparkSession, folder)
    process_available_batches(
        captures,
        f"{folder}/progress/directors",
        lambda batch_df, _: store.update_directors(batch_df),
    )
    return store.directors

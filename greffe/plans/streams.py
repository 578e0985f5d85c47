"""Backfill jobs that replay a stored log through its streaming query and return the sink table.

The log is replayed in several batches. The query stops after each one and resumes from its checkpoint.
To consume a live inbox instead, call the same ``keep_*`` function on ``greffe.streaming.runner.read_log_stream``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from greffe.functions.amounts import cast_decimals_to_double
from greffe.plans.accounts import open_gold_store
from greffe.plans.directors import DIRECTOR_COLUMNS
from greffe.sources.inputs import Inputs
from greffe.sources.table import Table
from greffe.sources.workspace import resolve_output_folder
from greffe.streaming import deposits, gold, outcomes
from greffe.streaming.runner import replay_logs

N_DELIVERIES = 3


def _backfill(
    run_query: Callable[..., Table],
    inputs: Inputs,
    logs: Sequence[str],
    out_dir: str | None,
) -> DataFrame:
    folder = resolve_output_folder(inputs.spark, out_dir)
    for streams in replay_logs(
        {name: inputs[name] for name in logs}, f"{folder}/inbox", N_DELIVERIES
    ):
        table = run_query(*streams.values(), folder)
    return table.read()


def worklist_status_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each company's collection status as outcomes arrive."""
    return _backfill(
        outcomes.keep_statuses, Inputs(spark, data_dir), ["fetch_outcome"], out_dir
    )


def fetch_health_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count each collector's outcomes per hour and flag the hours in which it is rate-limited."""
    return _backfill(
        outcomes.keep_hourly_health, Inputs(spark, data_dir), ["fetch_outcome"], out_dir
    )


def retry_sessions_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sessionize each company's fetch attempts to show retry bursts and their final outcomes."""
    sessions = _backfill(
        outcomes.keep_retry_sessions,
        Inputs(spark, data_dir),
        ["fetch_outcome"],
        out_dir,
    )
    return sessions.drop("event_id", "day", "batch")


def gold_refresh_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the yearly measures as filings are downloaded or re-downloaded."""
    return cast_decimals_to_double(
        _backfill(
            gold.keep_yearly_measures, Inputs(spark, data_dir), ["download"], out_dir
        )
    )


def directors_update_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Populate directors for the companies in gold as page captures arrive."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    store = open_gold_store(inputs, folder)
    _backfill(gold.keep_directors, inputs, ["registry_page"], folder)
    return store.director_lists().select(*DIRECTOR_COLUMNS)


def new_deposits_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit each published filing once, deduplicating across incoming listings."""
    return _backfill(
        deposits.keep_first_sightings,
        Inputs(spark, data_dir),
        ["listing_response"],
        out_dir,
    )


def deposit_download_match_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join the streams of listed deposits and PDF downloads, reporting deposits not fetched within a day."""
    logs = ["listing_response", "download"]
    return _backfill(
        deposits.keep_download_matches, Inputs(spark, data_dir), logs, out_dir
    )

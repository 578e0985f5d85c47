"""Track published deposits across the listing and download streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greffe.operators.deposits import (
    DEPOSIT_KEYS,
    OBSERVATION_ORDER,
    extract_deposits,
    with_document_paths,
)
from greffe.operators.keyed import lookup
from greffe.operators.ordered import with_preceding_values
from greffe.sources.table import Table
from greffe.sources.workspace import checkpoint
from greffe.streaming.runner import process_available_batches

MAX_WAIT = "24 hours"


def keep_first_sightings(responses: DataFrame, folder: str) -> Table:
    """Publish each deposit once to the ``feed`` table, and upsert its earliest observation into the returned table.

    The feed is insert-only. A late-arriving listing with an earlier observation corrects the returned table
    but not the feed. New deposits are identified from the streaming state, so no batch reads either table.
    """
    spark = responses.sparkSession
    feed_table, first_seen_table = (
        Table(spark, f"{folder}/{name}", DEPOSIT_KEYS)
        for name in ("feed", "first_sightings")
    )
    # In a streaming query, current_timestamp() is the micro-batch timestamp, which is stable across replays.
    observations_df = (
        extract_deposits(responses)
        .filter("deposit_id IS NOT NULL")
        .withColumn("batch_at", F.current_timestamp())
    )
    updates_df = observations_df.groupBy(*DEPOSIT_KEYS).agg(
        F.min(F.struct(*OBSERVATION_ORDER, "reference", "fiscal_year")).alias("first"),
        (F.min("batch_at") == F.max("batch_at")).alias("is_new"),
    )
    columns = [
        "first.fetched_at AS first_seen_at",
        "first.response_id",
        "first.reference",
        "first.fiscal_year",
    ]

    def process_batch(batch_df: DataFrame, _: int) -> None:
        batch_df = checkpoint(batch_df)
        first_seen_table.upsert(batch_df.drop("is_new"))
        feed_table.upsert(batch_df.filter("is_new").drop("is_new"))

    process_available_batches(
        updates_df.selectExpr(*DEPOSIT_KEYS, *columns, "is_new"),
        f"{folder}/progress/feed",
        process_batch,
    )
    return first_seen_table


def _get_affected_events(
    new_events_df: DataFrame, events_df: DataFrame, max_wait: str
) -> DataFrame:
    """Return the distinct observations whose match ``new_events_df`` can change, plus their candidate downloads."""
    date_range_expr = f"sequence(date(fetched_at - INTERVAL {max_wait}), date(fetched_at + INTERVAL {max_wait}))"
    affected_days = [
        day
        for (day,) in new_events_df.selectExpr(f"explode({date_range_expr})")
        .distinct()
        .collect()
    ]
    events_df = events_df.filter(F.col("day").isin(affected_days))
    bounds_df = new_events_df.groupBy("pdf_path").agg(
        F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")
    )
    upper_bound = f"IF(download_id IS NULL, last, last + INTERVAL {max_wait})"
    in_time_range = f"fetched_at BETWEEN first - INTERVAL {max_wait} AND {upper_bound}"
    return (
        lookup(events_df, bounds_df, ["pdf_path"], "inner")
        .filter(in_time_range)
        .select(*events_df.columns)
        .distinct()
    )


def _match_downloads(events_df: DataFrame, max_wait: str) -> DataFrame:
    """Match each observation to the first download of its path at or after it, within ``max_wait``.

    This as-of join scans each path's events in descending time order, avoiding a per-path cross join of
    observations and downloads. Downloads sort first on ties, so a download with the same timestamp matches.
    """
    latest_first = [
        F.desc("fetched_at"),
        F.desc("download_id"),
        "response_id",
        "position",
    ]
    download_struct = F.when(
        F.col("download_id").isNotNull(), F.struct("download_id", "fetched_at")
    )
    return (
        with_preceding_values(
            events_df, ["pdf_path"], latest_first, previous={"next": download_struct}
        )
        .filter("response_id IS NOT NULL")
        .withColumn(
            "next",
            F.expr(
                f"IF(next.fetched_at <= fetched_at + INTERVAL {max_wait}, next, NULL)"
            ),
        )
        .selectExpr(
            "response_id",
            "position",
            "pdf_path",
            "next.download_id",
            "bigint(next.fetched_at - fetched_at) AS wait_seconds",
        )
    )


def keep_download_matches(
    responses: DataFrame, downloads: DataFrame, folder: str, max_wait: str = MAX_WAIT
) -> Table:
    """Maintain a table matching each deposit observation to the next PDF download within ``max_wait``, or nulls.

    A stream-stream join would need a watermark and would delay unmatched rows until it passes. Instead, both
    streams are appended to one narrow events table, and each batch recomputes the matches it can affect.
    """
    spark = responses.sparkSession
    events_table = Table(spark, f"{folder}/pdf_events", partition_by=["day"])
    matches_table = Table(spark, f"{folder}/matches", ["response_id", "position"])
    observations_df = with_document_paths(extract_deposits(responses)).select(
        "pdf_path", "fetched_at", "response_id", "position"
    )
    pdf_downloads_df = downloads.filter(
        "kind = 'filing_pdf' AND status_code < 400"
    ).selectExpr("target_path AS pdf_path", "fetched_at", "download_id")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        new_events_df = events_table.append(
            batch_df.withColumn("day", F.to_date("fetched_at"))
        ).last_written()
        matches_table.upsert(
            _match_downloads(
                _get_affected_events(new_events_df, events_table.read(), max_wait),
                max_wait,
            )
        )

    process_available_batches(
        observations_df.unionByName(pdf_downloads_df, allowMissingColumns=True),
        f"{folder}/progress/matches",
        process_batch,
    )
    return matches_table

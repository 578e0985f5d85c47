"""Monitor the collectors using the stream of fetch outcomes.

Outcomes are counted no matter how late they arrive. A watermark can't guarantee that, so none is set, and the
streaming state is kept small instead: one row per company or hour, plus each outcome's ID for deduplication.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from greffe.operators.worklist import (
    OUTCOME_KEYS,
    OUTCOME_ORDER,
    HTTP_RATE_LIMITED,
    classify_outcomes,
    get_latest_outcomes,
)
from greffe.sources.table import Table
from greffe.sources.workspace import checkpoint
from greffe.streaming.runner import process_available_batches

SESSION_GAP = "30 minutes"
SESSION_KEYS = [*OUTCOME_KEYS, "last_ts", "day"]


def _deduplicate_outcomes(outcomes: DataFrame) -> DataFrame:
    classified_df = classify_outcomes(outcomes).select(
        *OUTCOME_KEYS, *OUTCOME_ORDER, "status", "status_code"
    )
    return classified_df.dropDuplicates(["event_id"])


def keep_statuses(outcomes: DataFrame, folder: str) -> Table:
    """Maintain the current status per collector and company, based on the latest outcome."""
    statuses_table = Table(outcomes.sparkSession, f"{folder}/statuses", OUTCOME_KEYS)
    updates_df = get_latest_outcomes(
        classify_outcomes(outcomes).filter("enterprise != ''")
    )
    process_available_batches(
        updates_df,
        f"{folder}/progress/statuses",
        lambda batch_df, _: statuses_table.upsert(batch_df),
    )
    return statuses_table


def keep_hourly_health(outcomes: DataFrame, folder: str) -> Table:
    """Maintain outcome counts per collector and clock hour; ``throttled`` means most attempts were rate limited."""
    hourly_table = Table(
        outcomes.sparkSession, f"{folder}/hours", ["collector", "hour_start"]
    )
    updates_df = (
        _deduplicate_outcomes(outcomes)
        .groupBy("collector", F.window("ts", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.expr("count(*) AS n_attempts"),
            F.expr("count_if(status = 'done') AS n_done"),
            F.expr("count_if(status = 'no_data') AS n_no_data"),
            F.expr(f"count_if(status_code = {HTTP_RATE_LIMITED}) AS n_throttled"),
            F.expr("count_if(status = 'error') AS n_error"),
        )
        .withColumn("throttled", F.expr("2 * n_throttled > n_attempts"))
    )
    process_available_batches(
        updates_df,
        f"{folder}/progress/hours",
        lambda batch_df, _: hourly_table.upsert(batch_df),
    )
    return hourly_table


def _merge_sessions(intervals_df: DataFrame, gap: str) -> DataFrame:
    """Merge outcome intervals (stored sessions and new window aggregates) that are at most ``gap`` apart.

    Sessions are keyed by end time, so a stored session that now ends later also emits a tombstone (``outgrown``).
    A company has at most two intervals per ``gap`` regardless of retry volume, so window partitions are time-bounded.
    """
    window_spec = Window.partitionBy(*OUTCOME_KEYS).orderBy("first_ts", "last")
    session_expiry = F.max("last.ts").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    ) + F.expr(f"INTERVAL {gap}")
    return (
        intervals_df.withColumn("follows_pause", F.col("first_ts") > session_expiry)
        .withColumn("session", F.count_if("follows_pause").over(window_spec))
        .groupBy(*OUTCOME_KEYS, "session")
        .agg(
            F.expr("min(first_ts) AS first_ts"),
            F.expr("max(last) AS last"),
            F.expr("sum(n_attempts) AS n_attempts"),
            F.expr("sum(n_throttled) AS n_throttled"),
            F.expr(
                "collect_list(last.ts) FILTER (WHERE batch IS NOT NULL) AS stored_ends"
            ),
            F.expr("bool_or(batch IS NULL) AS has_changed"),
        )
        .filter("has_changed")
        .withColumn(
            "last_ts", F.expr("explode(array_union(stored_ends, array(last.ts)))")
        )
        .selectExpr(
            *OUTCOME_KEYS,
            "first_ts",
            "last_ts",
            "n_attempts",
            "n_throttled",
            "last.status",
            "last.event_id",
            "date(last_ts) AS day",
            "last_ts != last.ts AS outgrown",
        )
    )


def keep_retry_sessions(
    outcomes: DataFrame, folder: str, gap: str = SESSION_GAP
) -> Table:
    """Sessionize each company's fetch attempts; inactivity longer than ``gap`` ends a session.

    Spark's session windows only emit a session once a watermark closes it. Instead, each batch aggregates its new
    outcomes into tumbling windows of length ``gap``, which can't contain a session boundary, and merges them with
    the stored sessions recent enough to be affected. The ``batch`` column records which micro-batch wrote each
    session, so a replayed batch is detected and skipped.
    """
    sessions_table = Table(
        outcomes.sparkSession, f"{folder}/sessions", SESSION_KEYS, partition_by=["day"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windowed_df = batch_df.groupBy(*OUTCOME_KEYS, F.window("ts", gap)).agg(
            F.expr("min(ts) AS first_ts"),
            F.max(F.struct(*OUTCOME_ORDER, "status")).alias("last"),
            F.expr("count(*) AS n_attempts"),
            F.expr(f"count_if(status_code = {HTTP_RATE_LIMITED}) AS n_throttled"),
        )
        intervals_df = checkpoint(
            windowed_df.drop("window").withColumn("batch", F.lit(None).cast("long"))
        )
        if sessions_table.exists():
            first_day = intervals_df.selectExpr(
                f"date(min(first_ts) - INTERVAL {gap})"
            ).first()[0]
            recent_df = sessions_table.read().filter(F.col("day") >= F.lit(first_day))
            if (
                first_day is None
                or not recent_df.filter(F.col("batch") == batch_id).isEmpty()
            ):
                return
            affected_df = recent_df.join(
                intervals_df.select(*OUTCOME_KEYS), OUTCOME_KEYS, "left_semi"
            )
            last_outcome = F.struct(F.col("last_ts").alias("ts"), "event_id", "status")
            intervals_df = (
                affected_df.withColumn("last", last_outcome)
                .select(*intervals_df.columns)
                .union(intervals_df)
            )
        sessions_table.upsert(
            _merge_sessions(intervals_df, gap).withColumn(
                "batch", F.lit(batch_id).cast("long")
            ),
            deleted="outgrown",
        )

    process_available_batches(
        _deduplicate_outcomes(outcomes).filter("enterprise != ''"),
        f"{folder}/progress/sessions",
        process_batch,
    )
    return sessions_table

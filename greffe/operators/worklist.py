"""Track worklist status per collector and company, with state transitions driven by outcomes and claims."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greffe.functions.identifiers import digits_only
from greffe.operators.keyed import get_latest_per_key, lookup
from greffe.operators.ordered import get_top_n_per_group

COLLECTORS = ("filings", "statutes")
WORKLIST_KEYS = ["collector", "enterprise_number"]
OUTCOME_KEYS = ["collector", "enterprise"]
OUTCOME_ORDER = ["ts", "event_id"]
# The services return 400 when they have no data for a company and 429 when rate limiting.
HTTP_NO_DATA = 400
HTTP_RATE_LIMITED = 429

# Default SQL expression for each column of a new entry: the status, followed by the columns populated by the
# outcome log, claims and collector runs.
PENDING_ENTRY_DEFAULTS = {
    "status": "'pending'",
    "error": "string(NULL)",
    "n_attempts": "bigint(0)",
    "last_ts": "CAST(NULL AS timestamp_ntz)",
    "last_event_id": "bigint(NULL)",
    "batch": "int(NULL)",
    "failure": "CAST(NULL AS struct<source: string, request_id: bigint, status_code: int, target: string>)",
    "failed_code": "int(NULL)",
    "n_pdfs": "0",
    "n_csvs": "0",
    "n_statutes": "0",
}


def seed_worklist(
    cohort: DataFrame, collectors: Sequence[str] = COLLECTORS
) -> DataFrame:
    """Create one pending entry per cohort member and collector."""
    entries = cohort.select(
        F.explode(F.lit(list(collectors))).alias("collector"), "enterprise_number"
    )
    return entries.selectExpr(
        "*", *(f"{value} AS {name}" for name, value in PENDING_ENTRY_DEFAULTS.items())
    )


def failure_status(status_code: Column) -> Column:
    """Map a failed request's HTTP code to a status. Rate-limited entries return to pending with no retry limit."""
    return (
        F.when(status_code == HTTP_NO_DATA, "no_data")
        .when(status_code == HTTP_RATE_LIMITED, "pending")
        .otherwise("error")
    )


def success_status(has_data: Column) -> Column:
    return F.when(has_data, "done").otherwise("no_data")


def classify_outcomes(outcomes: DataFrame) -> DataFrame:
    """Add the ten-digit ``enterprise`` number and the resulting ``status`` and ``error`` to each outcome."""
    code = F.col("status_code")
    status = F.when(code < 400, success_status(F.col("n_items") > 0)).otherwise(
        failure_status(code)
    )
    classified = outcomes.withColumns(
        {"enterprise": digits_only("enterprise_number"), "status": status}
    )
    return classified.withColumn("error", F.expr("IF(status = 'error', message, NULL)"))


def get_latest_outcomes(classified: DataFrame) -> DataFrame:
    """Return the latest outcome per collector and enterprise from batch or streaming input, in any arrival order."""
    outcomes = classified.select(*OUTCOME_KEYS, "status", "error", *OUTCOME_ORDER)
    latest = get_latest_per_key(outcomes, OUTCOME_KEYS, OUTCOME_ORDER)
    return latest.withColumnsRenamed({"ts": "last_ts", "event_id": "last_event_id"})


def apply_run_results(entries: DataFrame, results: DataFrame) -> DataFrame:
    """Update worklist ``entries`` with run results by ``enterprise``. Entries with no result are reset to pending."""
    update_cols = [name for name in results.columns if name in PENDING_ENTRY_DEFAULTS]
    update_exprs = {
        name: F.expr(f"coalesce({name}, {PENDING_ENTRY_DEFAULTS[name]})")
        for name in update_cols
    }
    updated = (
        entries.drop(*update_cols)
        .join(results, "enterprise", "left")
        .withColumns(update_exprs)
    )
    return updated.select(*WORKLIST_KEYS, *PENDING_ENTRY_DEFAULTS)


def apply_outcomes(worklist: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Apply ``outcomes``, either the full log or the remainder after log rotation, and return the changed entries.

    Only an outcome newer than the last applied one sets the status, so a stale outcome can't release a later claim.
    ``n_attempts`` becomes the greater of the logged attempt count and the previous count plus new attempts.
    """
    entries = worklist.withColumn("enterprise", digits_only("enterprise_number"))
    last_applied = entries.groupBy(*OUTCOME_KEYS).agg(
        F.min(F.struct("last_ts", "last_event_id")).alias("applied")
    )
    event_order = F.struct(
        F.col("ts").alias("last_ts"), F.col("event_id").alias("last_event_id")
    )
    outcome_summary = (
        lookup(classify_outcomes(outcomes), last_applied, OUTCOME_KEYS, "inner")
        .groupBy(
            *OUTCOME_KEYS,
            event_order.alias("moment"),
            (event_order > F.col("applied")).alias("is_new"),
        )
        .agg(F.first("status").alias("status"), F.first("error").alias("error"))
        .groupBy(*OUTCOME_KEYS)
        .agg(
            F.expr("max(struct(moment.*, status, error)) FILTER (WHERE is_new) AS new"),
            F.expr("count(*) AS n_logged"),
            F.expr("count_if(is_new) AS n_new"),
        )
    )
    update_exprs = {
        name: f"new.{name}" for name in ("status", "error", "last_ts", "last_event_id")
    } | {"failure": "NULL"}
    return (
        entries.join(outcome_summary, OUTCOME_KEYS)
        .filter("n_new > 0 OR n_logged > n_attempts")
        .withColumns(
            {
                name: F.expr(f"IF(n_new > 0, {value}, {name})")
                for name, value in update_exprs.items()
            }
        )
        .withColumn("n_attempts", F.expr("greatest(n_logged, n_attempts + n_new)"))
        .select(*WORKLIST_KEYS, *PENDING_ENTRY_DEFAULTS)
    )


def claim_entries(
    worklist: DataFrame, batch_size: int | None, batch_id: int
) -> DataFrame:
    """Claim each collector's first ``batch_size`` pending entries by enterprise number, or all if ``None``.

    The returned entries are marked as running under ``batch_id``. Upsert them before claiming the next batch.
    """
    pending = worklist.filter("status = 'pending'")
    claimed = (
        pending
        if batch_size is None
        else get_top_n_per_group(
            pending, ["collector"], ["enterprise_number"], batch_size
        )
    )
    return claimed.withColumns(
        {"status": F.lit("running"), "batch": F.lit(batch_id)}
    ).select(*worklist.columns)

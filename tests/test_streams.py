"""Streaming tests for late data, duplicates and failed batches. Each delivery restarts from the checkpoint."""

import json
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from greffe.plans.accounts import gold_financials
from greffe.plans.definitions import definition
from greffe.sources.table import Table
from greffe.streaming import deposits, gold, outcomes
from greffe.streaming.runner import read_log_stream
from tests.awkward_data import EdgeCaseGenerator
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_timestamp,
    connect_duckdb,
    collect_sorted_rows,
    write_inputs,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a log's inbox and returns the log as a streaming DataFrame."""
    file_counter = count()

    def append_rows(log_name, *rows):
        (tmp_path / "inbox" / log_name).mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(log_name, list(rows)),
            tmp_path / "inbox" / log_name / f"{next(file_counter)}.parquet",
        )
        return read_log_stream(spark, tmp_path / "inbox", log_name)

    return append_rows


def outcome(event_id, minute, status_code=429):
    return (
        event_id,
        "0200.000.001",
        "filings",
        make_timestamp(minute),
        status_code,
        1,
        "message",
    )


def make_filing_download(download_id, minute, file_stem, csv_text):
    return (
        download_id,
        "filing_csv",
        f"csv/0200000001/{file_stem}.csv",
        make_timestamp(minute),
        200,
        None,
        csv_text,
    )


def make_listing_response(response_id, minute, reference="a"):
    deposit = {
        "id": "d",
        "enterpriseNumber": "1",
        "reference": reference,
        "periodEndDateYear": 2023,
    }
    return (
        response_id,
        "deposits",
        "1",
        0,
        make_timestamp(minute),
        200,
        None,
        json.dumps({"content": [deposit]}),
    )


def make_pdf_download(download_id, minute):
    return download_id, "filing_pdf", "pdfs/1/2023_a.pdf", make_timestamp(minute), 200


def test_late_older_outcome_does_not_overwrite_status(deliver, tmp_path):
    for rows in ([outcome(1, 5, 200)], [outcome(2, -(10**6), 500), outcome(1, 5, 200)]):
        statuses = outcomes.keep_statuses(deliver("fetch_outcome", *rows), tmp_path)
        assert collect_sorted_rows(
            statuses.read(), "status", "error", "last_event_id"
        ) == [("done", None, 1)]


def test_late_outcome_merges_two_sessions(deliver, tmp_path):
    sessions = outcomes.keep_retry_sessions(
        deliver("fetch_outcome", outcome(1, 10), outcome(2, 70, 200)), tmp_path
    )
    assert sessions.read().count() == 2
    outcomes.keep_retry_sessions(
        deliver("fetch_outcome", outcome(3, 40), outcome(1, 10), outcome(4, 100.01)),
        tmp_path,
    )
    assert collect_sorted_rows(
        sessions.read(), "first_ts", "last_ts", "n_attempts", "n_throttled", "status"
    ) == [
        (make_timestamp(10), make_timestamp(70), 3, 2, "done"),
        (make_timestamp(100.01), make_timestamp(100.01), 1, 1, "pending"),
    ]


def test_batch_failing_after_write_is_not_double_counted(
    deliver, tmp_path, monkeypatch
):
    original_upsert = Table.upsert

    def upsert_then_fail(table, rows):
        original_upsert(table, rows)
        raise OSError("stopped for the test")

    outcomes.keep_hourly_health(deliver("fetch_outcome", outcome(1, 0)), tmp_path)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "upsert", upsert_then_fail)
        outcomes.keep_hourly_health(
            deliver("fetch_outcome", outcome(2, 59, 200)), tmp_path
        )
    hourly_health = outcomes.keep_hourly_health(
        deliver("fetch_outcome", outcome(1, 0), outcome(3, 60)), tmp_path
    )
    assert collect_sorted_rows(
        hourly_health.read(), "hour_start", "n_attempts", "throttled"
    ) == [(make_timestamp(0), 2, False), (make_timestamp(60), 1, True)]


def test_session_batch_replay_is_idempotent(deliver, tmp_path, monkeypatch):
    original_upsert = Table.upsert

    def upsert_then_fail(table, rows, deleted):
        original_upsert(table, rows, deleted)
        raise OSError("stopped for the test")

    outcomes.keep_retry_sessions(deliver("fetch_outcome", outcome(1, -10)), tmp_path)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "upsert", upsert_then_fail)
        outcomes.keep_retry_sessions(deliver("fetch_outcome", outcome(2, 20)), tmp_path)
    sessions = outcomes.keep_retry_sessions(deliver("fetch_outcome"), tmp_path)
    assert collect_sorted_rows(
        sessions.read(), "first_ts", "last_ts", "n_attempts"
    ) == [(make_timestamp(-10), make_timestamp(20), 2)]


def test_batch_does_not_scan_unaffected_history(deliver, tmp_path):
    def run_streams(record_id, minute, year):
        listing_stream = deliver(
            "listing_response", make_listing_response(record_id, minute)
        )
        download_stream = deliver(
            "download",
            make_pdf_download(record_id, minute),
            make_filing_download(record_id + 10, minute, f"{year}_a", "70,1"),
        )
        return [
            outcomes.keep_retry_sessions(
                deliver("fetch_outcome", outcome(record_id, minute)), tmp_path
            ),
            deposits.keep_first_sightings(listing_stream, tmp_path),
            deposits.keep_download_matches(listing_stream, download_stream, tmp_path),
            gold.keep_yearly_measures(download_stream, tmp_path),
        ]

    run_streams(1, 0, 2023)
    # Corrupt all existing snapshot files so that any attempt to read them fails.
    for parquet_file in tmp_path.glob("*/*-snapshot/**/*.parquet"):
        parquet_file.write_bytes(b"made up for the test")
    assert [
        table.last_written().count() for table in run_streams(2, 10 * 1440, 2024)
    ] == [1, 1, 1, 1]


def test_empty_download_preserves_year_loaded_from_ledger(spark, deliver, tmp_path):
    gold_financials(
        spark,
        write_inputs(tmp_path, ledger=[("0200000001", 2023, "a", 1, "70", "5")]),
        tmp_path,
    )
    yearly_measures = gold.keep_yearly_measures(
        deliver("download", make_filing_download(1, 0, "2023_b", "")), tmp_path
    )
    assert collect_sorted_rows(
        yearly_measures.read(), "fiscal_year", "chiffre_affaires"
    ) == [(2023, 5)]


def test_newer_download_supersedes_older_amounts(deliver, tmp_path):
    batches = [
        (
            [
                make_filing_download(1, 1, "2023_a", "70,1"),
                make_filing_download(2, 1, "2023_b", "70,2"),
                make_filing_download(3, 1, "2024_a", "70,4"),
            ],
            [(2023, 3), (2024, 4)],
        ),
        (
            [
                make_filing_download(4, 2, "2023_a", "70,10"),
                make_filing_download(5, 2, "2024_a", ""),
            ],
            [(2023, 12)],
        ),
        (
            [
                make_filing_download(6, 0, "2024_a", "70,99"),
                make_filing_download(4, 2, "2023_a", "70,10"),
            ],
            [(2023, 12)],
        ),
    ]
    for rows, expected_revenues in batches:
        yearly_measures = gold.keep_yearly_measures(
            deliver("download", *rows), tmp_path
        )
        assert (
            collect_sorted_rows(
                yearly_measures.read(), "fiscal_year", "chiffre_affaires"
            )
            == expected_revenues
        )


def test_late_listing_corrects_first_seen_without_republishing(
    spark, deliver, tmp_path
):
    for row in (
        make_listing_response(1, 10, "announced"),
        make_listing_response(2, 0, "earliest"),
        make_listing_response(3, 20, "later"),
    ):
        first_seen = deposits.keep_first_sightings(
            deliver("listing_response", row), tmp_path
        )
    assert collect_sorted_rows(first_seen.read(), "first_seen_at", "reference") == [
        (make_timestamp(0), "earliest")
    ]
    assert collect_sorted_rows(
        Table(spark, tmp_path / "feed").read(), "deposit_id", "reference"
    ) == [("d", "announced")]


def test_one_day_match_window_is_inclusive_regardless_of_arrival_order(
    deliver, tmp_path
):
    batches = [
        (
            [make_listing_response(1, 0), make_listing_response(2, -0.01)],
            [make_pdf_download(1, 1440)],
            [(1, 1, 86_400), (2, None, None)],
        ),
        (
            [make_listing_response(3, 1440), make_listing_response(1, 0)],
            [make_pdf_download(2, 0.025)],
            [(1, 2, 1), (2, 2, 2), (3, 1, 0)],
        ),
    ]
    for listing_rows, download_rows, expected in batches:
        matches = deposits.keep_download_matches(
            deliver("listing_response", *listing_rows),
            deliver("download", *download_rows),
            tmp_path,
        )
        assert (
            collect_sorted_rows(
                matches.read(), "response_id", "download_id", "wait_seconds"
            )
            == expected
        )


def test_streaming_with_late_data_matches_batch_results(deliver, tmp_path):
    tables = EdgeCaseGenerator(seed=5).tables()
    event_time_cols = {
        "fetch_outcome": "ts",
        "listing_response": "fetched_at",
        "download": "fetched_at",
    }
    rows_by_log = {
        name: make_arrow_table(name, tables[name]).sort_by(time_col).to_pylist()
        for name, time_col in event_time_cols.items()
    }
    for batch_index in (0, 1, 3, 4, 2):
        streams = [
            deliver(
                name,
                *rows[
                    batch_index * len(rows) // 5 : (batch_index + 1) * len(rows) // 5
                ],
            )
            for name, rows in rows_by_log.items()
        ]
        sessions = outcomes.keep_retry_sessions(streams[0], tmp_path)
        matches = deposits.keep_download_matches(*streams[1:], tmp_path)
    connection = connect_duckdb(write_inputs(tmp_path / "whole", **tables))
    for table, job_name in (
        (sessions, "retry_sessions_stream"),
        (matches, "deposit_download_match_stream"),
    ):
        actual_df = table.read().drop("event_id", "day", "batch")
        assert_same_rows(
            actual_df.toArrow(), connection.sql(definition(job_name)).to_arrow_table()
        )

"""Test jobs that resume from state persisted by an earlier run."""

import json

import pyarrow.parquet as pq
import pytest

from greffe.functions.amounts import cast_decimals_to_double
from greffe.operators.registry import nest_register
from greffe.plans import (
    accounts,
    dashboard,
    directors,
    register,
    runs,
    statutes,
    worklist,
)
from greffe.plans.definitions import definition
from greffe.plans.refresh import RefreshPipeline, full_refresh_resume
from greffe.sources.archives import DocumentArchive, FilingArchive
from greffe.sources.gold_store import GoldStore
from greffe.sources.inputs import Inputs, InputSchemaError
from greffe.sources.table import Table
from tests.awkward_data import EdgeCaseGenerator
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_timestamp,
    connect_duckdb,
    page,
    collect_sorted_rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def tables():
    return EdgeCaseGenerator(seed=2).tables()


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, tables):
    return write_inputs(tmp_path_factory.mktemp("inputs"), **tables)


def test_resumed_refresh_matches_standalone_job_outputs(spark, data_dir, tmp_path):
    report_df = full_refresh_resume(spark, data_dir, tmp_path)
    assert collect_sorted_rows(report_df, "position", "finished_in_run") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 2),
        (5, 2),
        (6, 2),
    ]

    pipeline = RefreshPipeline(spark, data_dir, tmp_path)
    connection = connect_duckdb(data_dir)
    jobs = [
        "entity_nest",
        "silver_build",
        "worklist_rebuild",
        "gold_financials",
        "directors_update",
        "company_profile",
    ]
    for table, job in zip(pipeline.tables.values(), jobs):
        expected = connection.sql(definition(job)).to_arrow_table()
        assert_same_rows(
            cast_decimals_to_double(table.read())
            .select(*expected.column_names)
            .toArrow(),
            expected,
        )

    files_before_rerun = sorted(tmp_path.rglob("*"))
    pipeline.run()
    assert sorted(tmp_path.rglob("*")) == files_before_rerun


def test_refresh_validates_all_inputs_before_writing(spark, tmp_path):
    data_dir = write_inputs(tmp_path / "in")
    pq.write_table(
        make_arrow_table("registry_page", []).drop_columns("html"),
        f"{data_dir}/registry_page.parquet",
    )
    with pytest.raises(InputSchemaError, match="html"):
        RefreshPipeline(spark, data_dir, tmp_path / "out").run()
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "job", [worklist.filing_collection_run, worklist.statute_collection_run]
)
def test_collector_resumes_only_pending_companies(spark, tables, tmp_path, job):
    # Add a cohort member with no captured data yet.
    tables = tables | {
        "enterprise": [*tables["enterprise"], ("1", "AC", "2", None, None, 1)],
        "activity": [*tables["activity"], (10**6, "1", "2008", "55100", "MAIN")],
    }
    first_run = collect_sorted_rows(
        job(spark, write_inputs(tmp_path, **tables), tmp_path / "out")
    )
    assert {"pending", "done"} <= {row[1] for row in first_run}
    bad_request_responses = [
        (
            2 * index + service_index,
            service,
            row[0].replace(".", ""),
            0,
            make_timestamp(0),
            400,
        )
        for index, row in enumerate(first_run)
        for service_index, service in enumerate(["deposits", "statutes"])
    ]
    second_run = collect_sorted_rows(
        job(
            spark,
            write_inputs(
                tmp_path / "in", **tables | {"listing_response": bad_request_responses}
            ),
            tmp_path / "out",
        )
    )
    assert [row[:3] for row in second_run] == [
        (row[0], "no_data", 400) if row[1] == "pending" else row[:3]
        for row in first_run
    ]


def test_filing_collector_stops_archiving_after_first_failure(spark, tmp_path):
    deposits = ", ".join(
        f'{{"id": "{year}", "enterpriseNumber": "1", "reference": "r", "periodEndDateYear": {year}}}'
        for year in (
            2023,
            2022,
        )
    )
    responses = [
        ("pdf", "pdfs/1/2023", 200),
        ("csv", "csv/1/2023", 200),
        ("pdf", "pdfs/1/2022", 503),
        ("csv", "csv/1/2022", 200),
    ]
    data_dir = write_inputs(
        tmp_path,
        enterprise=[("1", "AC", "2", None, None, 1)],
        activity=[(1, "1", "2008", "55100", "MAIN")],
        listing_response=[
            (
                1,
                "deposits",
                "1",
                0,
                make_timestamp(0),
                200,
                None,
                f'{{"content": [{deposits}]}}',
            )
        ],
        download=[
            (
                n,
                f"filing_{kind}",
                f"{stem}_r.{kind}",
                make_timestamp(1),
                status_code,
                None,
                "",
                b"",
            )
            for n, (kind, stem, status_code) in enumerate(responses)
        ],
    )
    assert collect_sorted_rows(
        worklist.filing_collection_run(spark, data_dir, tmp_path)
    ) == [("1", "error", 503, 1, 1)]
    assert collect_sorted_rows(FilingArchive(spark, tmp_path).read(), "path") == [
        ("csv/1/2023_r.csv",)
    ]
    assert collect_sorted_rows(DocumentArchive(spark, tmp_path).read(), "path") == [
        ("pdfs/1/2023_r.pdf",)
    ]


def test_batch_claims_resume_from_stored_worklist(spark, tables, tmp_path):
    throttled = [
        (index, row[0], "filings", make_timestamp(0), 429)
        for index, row in enumerate(tables["enterprise"])
    ]
    data_dir = write_inputs(tmp_path / "in", **tables | {"fetch_outcome": throttled})
    for _ in range(2):
        claimed_df = worklist.worklist_next_batch(
            spark, data_dir, tmp_path / "out", batch_size=2, n_batches=1
        )
    batches = [
        batch
        for _, batch in collect_sorted_rows(
            claimed_df.filter("collector = 'filings'"), "enterprise_number", "batch"
        )
    ]
    assert batches == [1, 1, 2, 2] + [None] * (len(batches) - 4)


def test_worklist_rebuild_discards_previous_state(spark, data_dir, tmp_path):
    worklist.worklist_apply_outcomes(spark, data_dir, tmp_path)
    rebuilt_df = worklist.worklist_rebuild(
        spark, data_dir, tmp_path, sector_codes=["62010"], excluded_forms=["014"]
    )
    cohort_df = register.sector_cohort(spark, data_dir, ["62010"], ["014"])
    assert collect_sorted_rows(
        rebuilt_df.filter("collector = 'filings'"), "enterprise_number"
    ) == collect_sorted_rows(cohort_df, "enterprise_number")
    assert collect_sorted_rows(rebuilt_df.select("status").distinct()) == [("pending",)]


def test_directors_update_applies_only_newer_pages_and_preserves_fiscal_years(
    spark, tmp_path
):
    update_steps = [
        (
            [
                (1, "1", make_timestamp(5), page(directors=["A, B"])),
                (2, "unknown", make_timestamp(5), ""),
            ],
            1,
            1,
        ),
        ([(3, "1", make_timestamp(0), ""), (4, "1", make_timestamp(9), None)], 1, 1),
        ([(5, "1", make_timestamp(6), "")], 5, 0),
    ]
    for revenue, (pages, capture_id, n_directors) in enumerate(update_steps, start=1):
        data_dir = write_inputs(
            tmp_path / str(revenue),
            ledger=[("1", 2023, "a", 1, "70", str(revenue))],
            registry_page=pages,
        )
        (record,) = directors.directors_update(
            spark, data_dir, tmp_path / "out"
        ).collect()
        assert (record.capture_id, len(record.directors)) == (capture_id, n_directors)
    stored_record = GoldStore(spark, tmp_path / "out").records().first()
    assert stored_record.exercices[2023].chiffre_affaires == 1


def test_merge_upserts_whole_records_and_is_idempotent(spark, data_dir, tmp_path):
    records_df = nest_register(Inputs(spark, data_dir))
    enterprise_numbers = [
        number for (number,) in collect_sorted_rows(records_df, "enterprise_number")
    ][:3]
    target_table = Table(spark, tmp_path, ["enterprise_number"]).replace(
        records_df.filter(records_df.enterprise_number.isin(enterprise_numbers[:2]))
    )
    updates_df = records_df.filter(
        records_df.enterprise_number.isin(enterprise_numbers[1:])
    ).replace(["AC", "ST", "ac"], None, "status")
    report = collect_sorted_rows(register.merge_records(target_table, updates_df))
    assert [row[1] for row in report] == ["kept", "replaced", "inserted"] and report[1][
        2
    ] is None
    merged_rows = collect_sorted_rows(target_table.read())
    register.merge_records(target_table, updates_df)
    assert collect_sorted_rows(target_table.read()) == merged_rows


COHORT_MEMBER_INPUTS = {
    "enterprise": [("1", "AC", "2", None, None, 1)],
    "activity": [(1, "1", "2008", "55100", "MAIN")],
}


def test_claim_without_response_is_requeued_and_failure_is_reported(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        **COHORT_MEMBER_INPUTS,
        listing_response=[(7, "statutes", "1", 0, make_timestamp(0), 503)],
    )
    error = "listing of 1 failed with status 503"
    report_df = worklist.collection_failure_report(spark, data_dir, tmp_path)
    assert collect_sorted_rows(report_df) == [
        ("statutes", "1", "error", "listing", 7, 503, "1", error)
    ]
    worklist_df = worklist.get_worklist_table(spark, tmp_path).read()
    assert collect_sorted_rows(worklist_df, "status", "batch", "error") == [
        ("error", 1, error),
        ("pending", 1, None),
    ]


def test_newer_outcome_in_shorter_log_is_applied(spark, tmp_path):
    logs = [
        [
            (1, "1", "filings", make_timestamp(0), 429),
            (2, "1", "filings", make_timestamp(1), 429),
        ],
        [(3, "1", "filings", make_timestamp(2), 200, 5)],
    ]
    for run_index, log in enumerate([*logs, logs[0]]):
        data_dir = write_inputs(
            tmp_path / str(run_index), **COHORT_MEMBER_INPUTS, fetch_outcome=log
        )
        worklist_df = worklist.worklist_apply_outcomes(spark, data_dir, tmp_path)
    assert collect_sorted_rows(
        worklist_df.filter("collector = 'filings'"), "status", "n_attempts"
    ) == [("done", 3)]


def test_archived_deed_is_not_refetched_after_log_rotation(spark, tmp_path):
    deeds = [
        {"documentId": document_id, "documentStatus": "DONE"} for document_id in "ab"
    ]
    listing = [
        (
            1,
            "statutes",
            "1",
            0,
            make_timestamp(0),
            200,
            "application/json",
            json.dumps({"statutes": deeds}),
        )
    ]
    log = [
        (
            1,
            "statute_pdf",
            "1_unknown_a.pdf",
            make_timestamp(0),
            200,
            "application/pdf",
            None,
            b"x",
        )
    ]
    statutes.statute_manifest(
        spark,
        write_inputs(tmp_path / "old", listing_response=listing, download=log),
        tmp_path,
    )
    rotated_dir = write_inputs(tmp_path / "new", listing_response=listing)
    assert collect_sorted_rows(
        statutes.statute_missing_documents(spark, rotated_dir, tmp_path), "document_id"
    ) == [("b",)]


@pytest.mark.parametrize(
    "write_years", [accounts.gold_year_upsert, accounts.gold_from_filing_files]
)
def test_new_year_and_company_are_visible_to_all_gold_readers(
    spark, tmp_path, write_years
):
    existing_company = "0400000001"
    new_company = "0400000002"
    paths = [f"csv/{number}/2024_a.csv" for number in (existing_company, new_company)]
    data_dir = write_inputs(
        tmp_path,
        ledger=[(existing_company, 2023, "a", 1, "70", "5")],
        download=[
            (n, "filing_csv", path, make_timestamp(0), 200, None, "70,9")
            for n, path in enumerate(paths)
        ],
        registry_page=[
            (1, new_company, make_timestamp(0), page(directors=["Claes, Alex"]))
        ],
    )
    for job in (directors.directors_update, write_years, directors.directors_update):
        job(spark, data_dir, tmp_path)
    report_df = dashboard.kpi_summary_report(spark, data_dir, gold_dir=tmp_path)
    assert collect_sorted_rows(
        report_df, "enterprise", "fiscal_year", "chiffre_affaires"
    ) == [(existing_company, 2024, 9), (new_company, 2024, 9)]
    assert collect_sorted_rows(
        dashboard.company_search(spark, data_dir, gold_dir=tmp_path), "enterprise"
    ) == [(existing_company,), (new_company,)]
    export_df = dashboard.profile_json_export(
        spark, data_dir, tmp_path, gold_dir=tmp_path
    )
    assert collect_sorted_rows(export_df, "enterprise", "n_years", "n_directors") == [
        (existing_company, 2, None),
        (new_company, 1, 1),
    ]
    (profile,) = dashboard.company_profile(
        spark, data_dir, ["BE 0400.000.002"], tmp_path
    ).collect()
    assert [director.nom for director in profile.directors] == ["Claes"]


def test_lookup_fetches_only_missing_directors_for_requested_companies(spark, tmp_path):
    old_ts = make_timestamp(-100 * 1440)
    new_ts = make_timestamp(0)
    pages = [
        ("1", old_ts, ["A, B"]),
        ("1", new_ts, ["C, D"]),
        ("2", old_ts, []),
        ("2", new_ts, ["E, F"]),
        ("4", new_ts, []),
    ]
    data_dir = write_inputs(
        tmp_path,
        ledger=[(number, 2023, "a", 1, "70", "5") for number in "1234"],
        registry_page=[
            (n, number, timestamp, page(directors=board))
            for n, (number, timestamp, board) in enumerate(pages)
        ],
    )
    results_df = runs.company_lookup_run(
        spark, data_dir, tmp_path, ["1", "2", "BE 2", "3", "9"]
    )
    assert collect_sorted_rows(results_df, "request", "state", "capture_id") == [
        ("1", "stored", 0),
        ("2", "fetched", 3),
        ("3", "unavailable", None),
        ("9", "unknown", None),
        ("BE 2", "fetched", 3),
    ]
    assert collect_sorted_rows(
        directors.directors_lookup(spark, data_dir, ["4"], tmp_path), "state"
    ) == [("never_fetched",)]


def test_newer_extract_updates_silver_and_cohort(spark, tmp_path):
    def write_extract(name, enterprise_numbers, main_code):
        enterprises = [
            (number, "AC", "2", None, None, int(number))
            for number in enterprise_numbers
        ]
        return write_inputs(
            tmp_path / name,
            enterprise=enterprises,
            activity=[(1, "1", "2008", main_code, "MAIN")],
        )

    register.register_update(spark, write_extract("older", "123", "55100"), tmp_path)
    assert collect_sorted_rows(
        register.register_update(
            spark, write_extract("newer", "124", "62010"), tmp_path
        )
    ) == [
        ("1", "changed", ["activities"], None, 1, True, False),
        ("2", "unchanged", [], None, 0, False, False),
        ("3", "kept", [], None, 0, False, False),
        ("4", "inserted", [], None, 0, False, False),
    ]

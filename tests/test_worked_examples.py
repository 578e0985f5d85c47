"""Test jobs against hand-calculated results, using small synthetic inputs that cover each rule's boundary cases."""

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

import pytest

from greffe.plans.catalog import discover_jobs
from tests.awkward_data import dotted
from tests.support import make_timestamp, page, collect_sorted_rows, write_inputs

NUMBERS = [f"02000000{index:02d}" for index in range(12)]
A, B, C, D, E, F, G = NUMBERS[:7]


class Example(NamedTuple):
    tables: dict
    columns: str
    rows: list


def make_ledger_lines(*filings):
    """Build ledger rows from (enterprise, year, {code: value}) tuples, each with an optional trailing reference."""
    return [
        (
            enterprise_number,
            year,
            "".join(reference) or "a",
            line_no,
            str(code),
            str(value),
        )
        for enterprise_number, year, amounts, *reference in filings
        for line_no, (code, value) in enumerate(amounts.items(), start=1)
    ]


def make_hotel_inputs(*enterprise_numbers, start=None):
    return {
        "enterprise": [
            (dotted(number), "AC", "2", None, start, index)
            for index, number in enumerate(enterprise_numbers)
        ],
        "activity": [
            (index, dotted(number), "2008", "55100", "MAIN")
            for index, number in enumerate(enterprise_numbers)
        ],
    }


def make_statutes_response(
    response_id,
    enterprise_number,
    offset,
    total_items,
    deed_dates,
    content_type="application/json",
):
    statutes = [
        {"documentId": document_id, "deedDate": deed_date, "documentStatus": "DONE"}
        for document_id, deed_date in deed_dates.items()
    ]
    body = json.dumps({"statutes": statutes, "totalItems": total_items})
    return (
        response_id,
        "statutes",
        enterprise_number,
        offset,
        make_timestamp(response_id),
        200,
        content_type,
        body,
    )


def make_deposits_response(response_id, enterprise_number, *deposits):
    return (
        response_id,
        "deposits",
        enterprise_number,
        0,
        make_timestamp(response_id),
        200,
        None,
        json.dumps({"content": deposits}),
    )


def make_deposit(
    deposit_id, period_end=None, deposit_date=None, year=None, migration=False
):
    dates = {
        "periodEndDate": period_end,
        "depositDate": deposit_date,
        "periodEndDateYear": year,
    }
    return {
        "id": deposit_id,
        "enterpriseNumber": A,
        "reference": deposit_id,
        "migration": migration,
        **dates,
    }


def make_statute_download_row(
    download_id, path, status_code, content_type=None, n_bytes=0
):
    return (
        download_id,
        "statute_pdf",
        path,
        make_timestamp(download_id),
        status_code,
        content_type,
        None,
        b"x" * n_bytes,
    )


def make_filing_download_row(download_id, enterprise_number, file_stem, csv_text):
    return (
        download_id,
        "filing_csv",
        f"csv/{enterprise_number}/{file_stem}.csv",
        make_timestamp(download_id),
        200,
        None,
        csv_text,
    )


def make_page_capture_rows(*captures):
    return [
        (capture_id, enterprise_number, make_timestamp(capture_id), html)
        for capture_id, (enterprise_number, html) in enumerate(captures)
    ]


def make_directors_page(*directors):
    return page({"Numéro d'entreprise:": "1"}, list(directors))


EXAMPLES = {
    "statute_pages_merge": Example(
        {
            "listing_response": [
                make_statutes_response(1, A, 0, 9, {"outdated": None}),
                make_statutes_response(2, A, 0, 3, {"a": None, "b": None}),
                make_statutes_response(3, A, 20, 3, {"c": None}),
                make_statutes_response(4, A, 40, 9, {"past the total": None}),
                make_statutes_response(5, B, 0, 9, {"d": None}),
                make_statutes_response(6, B, 40, 9, {"past a gap": None}),
                make_statutes_response(
                    7, C, 0, 9, {"not declared": None}, "Application/JSON"
                ),
            ]
        },
        "enterprise position page_offset document_id",
        [(A, 1, 0, "a"), (A, 2, 0, "b"), (A, 3, 20, "c"), (B, 1, 0, "d")],
    ),
    "document_response_gate": Example(
        {
            "download": [
                make_statute_download_row(1, "p", 404, "application/pdf", 2000),
                make_statute_download_row(2, "p", 400),
                make_statute_download_row(3, "p", None),
                make_statute_download_row(4, "p", 399, "text/html", 1000),
                make_statute_download_row(5, "p", 200, "application/PDF", 999),
                *[make_statute_download_row(6, "p", 200, "application/pdf", 0)] * 2,
            ]
        },
        "download_id verdict",
        [
            (1, "missing"),
            (2, "error"),
            (3, "error"),
            (4, "accepted"),
            (5, "rejected"),
            (6, "accepted"),
        ],
    ),
    "statute_missing_documents": Example(
        {
            "listing_response": [
                make_statutes_response(
                    1, A, 0, 3, {"got": None, "tried": "2020-01-02", "new": None}
                )
            ],
            "download": [
                make_statute_download_row(1, f"{A}_unknown_got.pdf", 200, "pdf"),
                make_statute_download_row(2, f"{A}_unknown_got.pdf", 500),
                *[make_statute_download_row(3, f"{A}_20200102_tried.pdf", 500)] * 2,
                make_statute_download_row(4, f"{A}_20200102_tried.pdf", 404),
            ],
        },
        "document_id n_attempts last_verdict",
        [("new", 0, "never_tried"), ("tried", 2, "missing")],
    ),
    "statute_accounts_timeline": Example(
        {
            "listing_response": [
                make_statutes_response(
                    1,
                    A,
                    0,
                    4,
                    {
                        "a": "2019-12-31",
                        "b": "2022-01-01",
                        "c": "2023-01-01",
                        "no day": "2021-02-29",
                    },
                )
            ],
            "ledger": make_ledger_lines(
                (A, 2019, {70: 1, 10: "100,10"}), (A, 2022, {70: 1, 10: 70})
            ),
        },
        "document_id year_before year_after equity_change",
        [("a", None, 2019, None), ("b", 2019, 2022, -30.1), ("c", 2022, None, None)],
    ),
    "recent_deposits": Example(
        {
            "listing_response": [
                make_deposits_response(
                    1,
                    A,
                    *(make_deposit(str(n), "2020-12-31") for n in range(4, 13)),
                    make_deposit("moved", "2001-12-31"),
                ),
                make_deposits_response(
                    2, A, make_deposit("moved", "2024-12-31"), make_deposit("undated")
                ),
                make_deposits_response(
                    3, A, make_deposit("0", "2020-12-31", "2021-01-01")
                ),
            ]
        },
        "rank deposit_id",
        list(
            enumerate(["moved", "0", "9", "8", "7", "6", "5", "4", "12", "11"], start=1)
        ),
    ),
    "late_deposits": Example(
        {
            "listing_response": [
                make_deposits_response(
                    1,
                    A,
                    make_deposit("a", "2022-12-31", "2023-07-31"),
                    make_deposit("fix", "2022-12-31", "2024-01-01"),
                ),
                make_deposits_response(
                    2,
                    A,
                    make_deposit("b", "2023-07-15", "2024-03-01"),
                    make_deposit("undated", "2021-12-31"),
                ),
            ]
        },
        "due_date n_deposits days_late",
        [(date(2023, 7, 31), 2, 0), (date(2024, 2, 29), 1, 1)],
    ),
    "income_flow_edges": Example(
        {
            "ledger": make_ledger_lines(
                (A, 2020, {70: 100, 60: 60, 71: -40, 9901: 5, 9904: -1}),
                (A, 2021, {9901: -7, 9904: -9}),
            )
        },
        "fiscal_year target value",
        [
            (2020, "Achats", 60),
            (2020, "EBIT", 5),
            (2020, "Marge brute", 40),
            (2021, "Perte nette", 9),
            (2021, "Pertes d'exploitation", 7),
        ],
    ),
    "financial_history_display": Example(
        {"ledger": make_ledger_lines((A, 2018, {100: "1234.5"}), (A, 2026, {100: -2}))},
        "fiscal_year text",
        [
            *[(2018, "0")] * 13,
            (2018, "1\N{NARROW NO-BREAK SPACE}234,5"),
            (2026, "-2"),
            *[(2026, "0")] * 13,
        ],
    ),
    "gold_latest_filing": Example(
        {
            "ledger": make_ledger_lines(
                (A, 2020, {70: 1}, "10"),
                (A, 2020, {70: 2}, "9"),
                (B, 2020, {70: 3}),
                (B, 2020, {10: 4}, "b"),
            )
        },
        "enterprise reference n_filings chiffre_affaires",
        [(A, "9", 2, 2)],
    ),
    "kpi_history": Example(
        {
            "download": [
                make_filing_download_row(1, A, "2022_z", "70,999\n70,300\n9904,100"),
                make_filing_download_row(2, A, "2023_10", "head\n9901,5\n630,2"),
                make_filing_download_row(3, A, "2023_9", "head\n70,1\n 70 ,8"),
                make_filing_download_row(4, A, "None_a", "head\n70,1"),
            ]
        },
        "position reference chiffre_affaires ebitda marge_nette",
        [(1, "9", 8, 0, 0), (2, "10", 0, 7, None), (3, "z", 300, 0, 33.33)],
    ),
    "revenue_growth": Example(
        {
            "ledger": make_ledger_lines(
                (A, 2019, {70: 100}),
                (A, 2020, {70: 0}),
                (A, 2021, {70: 400}),
                (A, 2022, {70: 100}),
            )
        },
        "fiscal_year growth_pct base_year annual_growth_pct",
        [(2019, None, 2019, None), (2021, None, 2019, 100), (2022, -75, 2019, 0)],
    ),
    "distress_watchlist": Example(
        make_hotel_inputs(A, B, C)
        | {
            "ledger": make_ledger_lines(
                *(
                    (A, year, {9904: net_income})
                    for year, net_income in {
                        2019: -1,
                        2020: 0,
                        2021: -2,
                        2022: -4,
                    }.items()
                ),
                *((B, year, {9904: -1}) for year in (2020, 2022)),
                *((number, 2022, {9904: 1, 10: "-0.01"}) for number in (C, D)),
            )
        },
        "enterprise negative_equity loss_streak streak_loss",
        [(A, False, 2, -6), (C, True, 0, 0)],
    ),
    "restated_accounts": Example(
        {
            "ledger": make_ledger_lines(
                (A, 2020, {70: 5}),
                (A, 2020, {70: "5,00"}, "b"),
                (A, 2020, {9904: 1}, "c"),
                (B, 2020, {70: 1}),
            )
        },
        "reference previous_reference revenue_change result_change restated",
        [("b", "a", 0, 0, False), ("c", "b", -5, 1, True)],
    ),
    "peer_percentiles": Example(
        {
            "ledger": make_ledger_lines(
                (A, 2020, {70: 10, 9904: 1, 10: 5}),
                (B, 2020, {70: 20, 9904: 2}),
                (C, 2020, {70: 10, 9904: 3}),
                (D, 2020, {9904: 9}),
            )
        },
        "enterprise marge_nette_percentile roe_percentile",
        [(A, 0, None), (B, 0, None), (C, 100, None), (D, None, None)],
    ),
    "ratio_outliers": Example(
        {
            "ledger": make_ledger_lines(
                *(
                    (number, 2020, {70: 100, 9904: margin})
                    for number, margin in zip(NUMBERS, [5, 9, 10, 11, 16])
                ),
                *(
                    (number, 2021, {70: 100, 9904: margin})
                    for number, margin in zip(NUMBERS, [1, 2, 3, 900])
                ),
            )
        },
        "enterprise fiscal_year median mad score",
        [(E, 2020, 10, 1, 4.047)],
    ),
    "sector_zone_totals": Example(
        make_hotel_inputs(A, B)
        | {
            "address": [(1, dotted(A), "REGO", "1000")],
            "ledger": make_ledger_lines(
                (A, 2020, {70: 200, 9904: 10}), (B, 2020, {9904: -4})
            ),
        },
        "division zone n_companies n_loss_making resultat_net marge_nette",
        [
            (division, *totals)
            for division in ("55", "all")
            for totals in [
                ("1", 1, 0, 10, 5),
                ("all", 2, 1, 6, 5),
                ("unknown", 1, 1, -4, None),
            ]
        ],
    ),
    "sector_top_companies": Example(
        {
            "ledger": make_ledger_lines(
                *((number, 2020, {70: 45 if number == D else 5}) for number in NUMBERS),
                ("0", 2020, {70: -9}),
            )
        },
        "rank enterprise cumulative_share_pct",
        [
            (rank, number, 40 + 5 * rank)
            for rank, number in enumerate([D, A, B, C, *NUMBERS[4:10]], start=1)
        ],
    ),
    "group_financials": Example(
        {
            "registry_page": make_page_capture_rows(
                (B, make_directors_page(dotted(A))),
                (C, make_directors_page(dotted(A), dotted(B), dotted(D), dotted(C))),
                (E, make_directors_page(dotted(F))),
                (F, make_directors_page(dotted(E))),
            ),
            "ledger": make_ledger_lines(
                (A, 2020, {70: 1}), (C, 2020, {70: 10}), (E, 2020, {70: 100})
            ),
        },
        "holder n_members n_reporting chiffre_affaires",
        [(A, 3, 2, 11), (D, 2, 1, 10)],
    ),
    "cohort_exclusion_reasons": Example(
        {
            "enterprise": [
                ("1", "ac", "1", "110"),
                ("2", "AC", None, "110"),
                ("3", "AC", "2", "420"),
                *((number, "AC", "2", None) for number in "456"),
            ],
            "activity": [
                *(
                    (int(number), number, "2008", "55100", "SECO")
                    for number in "123456"
                ),
                (7, "5", "2025", "55100", "MAIN"),
                (8, "6", "2008", "55900", "MAIN"),
            ],
        },
        "enterprise_number reason",
        list(
            zip(
                "123456",
                "not_active not_legal_person excluded_form secondary_only hidden_main selected".split(),
            )
        ),
    ),
    "registry_integrity_audit": Example(
        {
            "enterprise": [
                ("1", "AC", "2", "014", "31-02-2020", 1),
                ("2", "XX", "2", None, None, 2),
            ],
            "establishment": [("unit", "1", "1-2-2020", 1), ("lost", "9", "", 2)],
            "denomination": [
                (1, "1", None, "001", "N"),
                (2, "1", None, "001", "N"),
                (3, "9", None, "001", "N"),
            ],
            "address": [(1, "unit", "REGO")],
            "activity": [(1, "1", "2008", "55100"), (2, "1", "2008", None)],
            "registry_code": [
                (1, "Status", "AC", "FR", "Actif"),
                (2, "JuridicalForm", "014", "FR", ""),
            ],
        },
        "n_failed table_name check_name",
        [
            *(
                (0, table, check)
                for table in ("activity", "address", "contact")
                for check in ("orphan", "repeated")
            ),
            (1, "activity", "unknown_nace"),
            *((1, "denomination", check) for check in ("orphan", "repeated")),
            *(
                (1, "enterprise", check)
                for check in (
                    "bad_date",
                    "no_official_name",
                    "unknown_form",
                    "unknown_status",
                )
            ),
            *((1, "establishment", check) for check in ("bad_date", "orphan")),
            (2, "enterprise", "no_seat"),
        ],
    ),
    "ledger_quarantine": Example(
        {
            "ledger": [
                ("", 0, "a", 1, None),
                (A, 0, "a", 2, None),
                (A, 2020, "a", 3, ""),
                (A, 2020, "a", 4, "70 "),
                (A, 2020, "a", 5, "70", "1.234,56"),
                (A, 2020, "a", 6, "70", "1"),
                (A, 2020, "a", 7, "Currency", "EUR"),
                (A, 2020, "b", 8, "70", "1"),
            ]
        },
        "line_no reason",
        list(
            enumerate(
                "no_enterprise no_year no_code padded_code bad_amount repeated_code".split(),
                start=1,
            )
        ),
    ),
    "balance_sheet_validation": Example(
        {
            "ledger": make_ledger_lines(
                (A, 2020, {"20/58": 10, "10/49": 9, "21/28": 11}),
                (B, 2020, {"10/15": 10, "10": 10, " 10": "11.01"}),
                (C, 2020, {"20/58": 10, "10/49": "néant"}),
            )
        },
        "enterprise balance_gap asset_gap equity_gap verdict",
        [
            (A, 1, -1, None, "passed"),
            (B, None, None, -1.01, "failed"),
            (C, None, None, None, "unchecked"),
        ],
    ),
    "measure_set_reconciliation": Example(
        {
            "ledger": make_ledger_lines(
                (A, 2020, {9904: "0.01"}),
                (A, 2020, {17: 4, 9904: 3, 71: 2, 54: 5, "54/58": 5}, "b"),
            )
        },
        "measure gold_value filing_value n_filings",
        [
            ("dettes_financieres", 4, 0, 2),
            ("marge_brute", 2, 0, 2),
            ("resultat_net", 3.01, 3, 2),
        ],
    ),
    "filing_coverage_gaps": Example(
        make_hotel_inputs(A, B, start="01-01-2022")
        | {
            "ledger": make_ledger_lines((A, 2025, {70: 1})),
            "download": [
                make_filing_download_row(year, A, f"{year}_a", "")
                for year in (2024, 2025)
            ],
            "listing_response": [
                make_deposits_response(
                    1,
                    A,
                    make_deposit("a", year=2023),
                    make_deposit("b", year=2022, migration=True),
                )
            ],
        },
        "enterprise_number fiscal_year state",
        [
            *zip(
                [dotted(A)] * 5,
                range(2021, 2026),
                "not_started pdf_only csv_missing downloaded in_gold".split(),
            ),
            *zip(
                [dotted(B)] * 5, range(2021, 2026), ["not_started", *["not_listed"] * 4]
            ),
        ],
    ),
    "collection_coverage": Example(
        make_hotel_inputs(A, B)
        | {
            "address": [(1, dotted(A), "REGO", "1000")],
            "ledger": make_ledger_lines(
                (B, 2020, {70: 1}), (B, 2021, {70: 1}), (G, 2020, {70: 1})
            ),
            "listing_response": [
                make_deposits_response(1, A, make_deposit("a", year=2021)),
                make_deposits_response(2, B, make_deposit("b", year=2020)),
                *(
                    make_statutes_response(response_id, number, 0, 1, {"d": None})
                    for response_id, number in ((3, A), (4, B))
                ),
            ],
            "download": [
                make_statute_download_row(1, f"{A}_unknown_d.pdf", 200, "pdf"),
                make_filing_download_row(2, B, "2020_a", ""),
            ],
            "registry_page": make_page_capture_rows(
                (A, make_directors_page("Not in gold, Sam")),
                (B, make_directors_page("Claes, Alex")),
            ),
        },
        "zone n_cohort n_listed n_planned n_downloaded n_in_gold n_with_directors n_with_statutes",
        [
            ("1", 1, 1, 1, 0, 0, 0, 1),
            ("all", 2, 2, 1, 1, 1, 1, 1),
            ("unknown", 1, 1, 0, 1, 1, 1, 0),
        ],
    ),
    "profile_change_history": Example(
        {
            "registry_page": make_page_capture_rows(
                *(
                    (A, name and page({"Dénomination:": name}))
                    for name in ["X", "X", "", "x", "X"]
                )
            )
        },
        "version name valid_from valid_to n_captures",
        [
            (1, "X", make_timestamp(0), make_timestamp(3), 2),
            (2, "x", make_timestamp(3), make_timestamp(4), 1),
            (3, "X", make_timestamp(4), None, 1),
        ],
    ),
    "director_changes": Example(
        {
            "registry_page": make_page_capture_rows(
                (A, make_directors_page("Claes, Alex", "Maes, Sam")),
                (A, "<p>A notice</p>"),
                (
                    A,
                    make_directors_page(("Maes, Sam", "Administrateur"), "CLAES, Alex"),
                ),
            )
        },
        "capture_id nom change fonction",
        [(2, "maes", "joined", "Administrateur"), (2, "maes", "left", "Gérant")],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected example. They run concurrently because each is too small to saturate the cores."""

    def run_example(name, input_dir):
        example = EXAMPLES[name]
        return collect_sorted_rows(
            discover_jobs()[name](spark, write_inputs(input_dir, **example.tables)),
            *example.columns.split(),
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(name, results):
    rows = results[name].result()
    rounded_rows = [
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    ]
    assert rounded_rows == EXAMPLES[name].rows

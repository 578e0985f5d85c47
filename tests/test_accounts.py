"""Test gold measures, filing KPIs and dashboard reports against hand-computed accounts."""

import json
import random
from decimal import Decimal

import pytest

from greffe.operators.accounts import MEASURES, compute_yearly_totals
from greffe.plans import accounts, analysis, dashboard, directors, filings
from tests.support import (
    make_timestamp,
    make_input_df,
    page,
    collect_sorted_rows,
    sample_dir,
    write_inputs,
)

NUMBER = "0200000001"
NAME = 'Grand "HÔTEL"\n🏨'
FILING = {
    "70": 1000,
    "60": 400,
    "71": 50,
    "9901": 200,
    "9904": 100,
    "10": 300,
    "13": 200,
    "100": 300,
    "54": 20,
    "55": 80,
    "17": 150,
    "43": 50,
    "630": 30,
    "54/58": 120,
    "10/15": 500,
    "20/58": 2000,
}
EXPECTED_GOLD = dict(
    zip(MEASURES, [1000, 400, 50, 200, 100, 500, 300, 100, 200, 650, 10, 20, 0.5, 40])
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    ledger = [
        (NUMBER, 2023, "a", line, code, str(value))
        for line, (code, value) in enumerate(FILING.items())
    ]
    ledger += [("0200000002", 2022, reference, 1, "9904", "2,5") for reference in "ab"]
    ledger += [("0200000003", 2023, "a", 1, "10", "1")]
    csv_text = "\n".join(
        ["70,9", *(f"{code},{value}" for code, value in FILING.items())]
    )
    return write_inputs(
        tmp_path_factory.mktemp("accounts"),
        ledger=ledger,
        download=[
            (
                1,
                "filing_csv",
                f"csv/{NUMBER}/2024_a.csv",
                make_timestamp(0),
                200,
                None,
                csv_text,
            )
        ],
        enterprise=[{"enterprise_number": "0200.000.001", "src_pos": 1}],
        denomination=[
            (2, "0200.000.001", "1", "001", "Second"),
            (1, "0200.000.001", "1", "001", NAME),
        ],
        registry_page=[
            (1, NUMBER, make_timestamp(0), page(directors=["Dupont, Alex"]))
        ],
    )


def test_gold_sums_filings_and_skips_equity_only_years(spark, data_dir):
    assert collect_sorted_rows(accounts.gold_financials(spark, data_dir)) == [
        (NUMBER, 2023, *EXPECTED_GOLD.values()),
        (
            "0200000002",
            2022,
            *(5 if measure == "resultat_net" else 0 for measure in MEASURES),
        ),
    ]


def test_sums_are_exact_across_magnitudes_and_signs(spark):
    rng = random.Random(0)
    amounts = [
        Decimal(rng.randrange(1 - 10**digits, 10**digits)) / 100
        for digits in range(1, 21)
        for _ in range(30)
    ]
    amounts += [Decimal("999999999999999999.99")] * 200
    ledger_df = make_input_df(
        spark,
        "ledger",
        [
            ("1", 1 + line % 7, "a", line, "70", str(amount))
            for line, amount in enumerate(amounts)
        ],
    )
    totals_df = compute_yearly_totals(ledger_df)
    assert collect_sorted_rows(totals_df, "fiscal_year", "chiffre_affaires") == [
        (1 + year, sum(amounts[year::7])) for year in range(7)
    ]


def test_undefined_ratios_stay_null_outside_gold(spark, data_dir):
    assert collect_sorted_rows(
        accounts.financial_ratios(spark, data_dir), "marge_nette", "roe"
    ) == [(None, None), (10, 20)]


def test_filing_kpis_use_filing_specific_formulas(spark, data_dir):
    kpis = filings.filing_kpis(spark, data_dir).first()
    assert (kpis.chiffre_affaires, kpis.marge_brute, kpis.ebitda, kpis.dette_nette) == (
        1000,
        600,
        230,
        80,
    )
    assert (kpis.taux_marge_brute, kpis.taux_ebitda, kpis.autonomie_fin) == (60, 23, 25)


def test_report_shows_dashes_when_requested_year_is_missing(spark, data_dir):
    report_df = dashboard.kpi_summary_report(spark, data_dir, year=2023)
    assert collect_sorted_rows(
        report_df, "name", "fiscal_year", "revenue_text", "result_text", "roe_text"
    ) == [
        (NAME, 2023, "1.00 k", "100,00", "20.0 %"),
        ("Nom indisponible", 2023, "-", "-", "-"),
    ]


def test_search_ignores_case_but_not_accents(spark, data_dir):
    matches_df = dashboard.company_search(
        spark, data_dir, ["hôtel", "hotel", "2$", "1|grand"]
    )
    assert collect_sorted_rows(matches_df, "pattern", "matched_on") == [
        ("1|grand", "both"),
        ("2$", "number"),
        ("hôtel", "name"),
    ]


def test_search_rejects_invalid_pattern(spark, data_dir):
    with pytest.raises(ValueError, match="invalid search pattern"):
        dashboard.company_search(spark, data_dir, ["hôtel", "("])


def test_profile_lookup_accepts_any_enterprise_number_format(spark, data_dir):
    profiles_df = dashboard.company_profile(
        spark, data_dir, ["BE 0200.000.001", "0200000001", "0200000003"]
    )
    assert collect_sorted_rows(profiles_df, "enterprise", "name") == [(NUMBER, NAME)]


def test_exported_documents_round_trip(spark, data_dir):
    first, second = collect_sorted_rows(dashboard.profile_json_export(spark, data_dir))
    director = {
        "Nom": "Dupont",
        "Prenom": "Alex",
        "Fonction": "Gérant",
        "Depuis": "2020",
    }
    assert json.loads(first[1]) == {
        "gold": {
            "enterprise_number": NUMBER,
            "name": NAME,
            "exercices": {"2023": EXPECTED_GOLD},
            "Directors": [director],
        }
    }
    assert json.loads(second[1])["gold"]["Directors"] is None
    assert (first[2:], second[2:]) == ((NAME, 1, 1), ("", 1, None))


def test_gold_year_upsert_is_idempotent(spark, data_dir, tmp_path):
    first_run_df = accounts.gold_year_upsert(spark, data_dir, tmp_path)
    assert collect_sorted_rows(
        first_run_df, "fiscal_year", "action", "n_directors"
    ) == [
        (2022, "kept", None),
        (2023, "kept", 1),
        (2024, "added", 1),
    ]
    second_run_df = accounts.gold_year_upsert(spark, data_dir, tmp_path)
    assert collect_sorted_rows(second_run_df.drop("action")) == collect_sorted_rows(
        first_run_df.drop("action")
    )


def test_analyses_from_stored_gold_match_recomputed_results(spark, tmp_path):
    input_dir = sample_dir("sf0.001")
    stored_rows = collect_sorted_rows(
        accounts.gold_financials(spark, input_dir, tmp_path)
    )
    assert (
        collect_sorted_rows(accounts.gold_financials(spark, input_dir, tmp_path))
        == stored_rows
    )
    for job in (
        analysis.sector_year_benchmarks,
        dashboard.kpi_summary_report,
        dashboard.company_search,
    ):
        assert collect_sorted_rows(
            job(spark, input_dir, gold_dir=tmp_path)
        ) == collect_sorted_rows(job(spark, input_dir))


def test_profiles_from_stored_records_match_recomputed_results(
    spark, data_dir, tmp_path
):
    directors.directors_update(spark, data_dir, tmp_path)
    for job in (dashboard.company_profile, directors.directors_backlog):
        assert collect_sorted_rows(
            job(spark, data_dir, gold_dir=tmp_path)
        ) == collect_sorted_rows(job(spark, data_dir))

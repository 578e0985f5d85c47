import json
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import GeneralizedLinearRegressionModel

from greffe.plans import models
from greffe.plans.definitions import inline_definitions
from greffe.sources.table import Table
from tests.awkward_data import EdgeCaseGenerator, dotted
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
    sample_dir,
    write_inputs,
)


def with_synthetic_companies(tables: dict) -> dict:
    """Add synthetic companies whose accounts and names correlate with their financial health, size and sector."""
    rng = random.Random(0)
    for index in range(400):
        number, src_pos = f"05{index:08d}", 10**6 + index
        health = rng.gauss(0, 1)
        size = 10 ** rng.uniform(4, 8)
        is_lodging = rng.random() < 0.3
        status = "ST" if health + rng.gauss(0, 0.5) < -0.5 else "AC"
        sector_keyword = rng.choice(
            ["HÔTEL", "Camping"] if is_lodging else ["Garage", "bouw"]
        )
        tables["enterprise"].append((dotted(number), status, "2", None, None, src_pos))
        tables["activity"].append(
            (
                src_pos,
                dotted(number),
                "2008",
                "55100" if is_lodging else "45200",
                "MAIN",
            )
        )
        tables["denomination"].append(
            (src_pos, dotted(number), "1", "001", f"{sector_keyword} {index}")
        )
        for year in range(2020, 2026):
            profit = size * (health + rng.gauss(0, 0.3)) / 20
            amounts = {
                "70": size,
                "9904": profit,
                "9901": profit,
                "62": size / 3,
                "20/58": size,
                "10": size / 4,
            }
            tables["ledger"] += [
                (number, year, "a", line, code, f"{amount * rng.uniform(0.8, 1.2):.2f}")
                for line, (code, amount) in enumerate(amounts.items())
            ]
    return tables


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return sample_dir("sf0.01")
    return write_inputs(
        tmp_path_factory.mktemp("planted"),
        **with_synthetic_companies(EdgeCaseGenerator(seed=4).tables()),
    )


def run_reference_query(data_dir, query):
    return connect_duckdb(data_dir).sql(inline_definitions(query)).to_arrow_table()


def auc(rows, label_col):
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    assert all(0 <= row["probability"] <= 1 for row in rows)
    positive, negative = (
        [row["probability"] for row in rows if row[label_col] is value]
        for value in (True, False)
    )
    return (np.sign(np.subtract.outer(positive, negative)).mean() + 1) / 2


def test_loss_model_meets_auc_threshold_on_later_years_and_is_saved(
    spark, data_dir, tmp_path
):
    predictions = models.next_year_loss_model(spark, data_dir, tmp_path).toArrow()
    labels_sql = """
        SELECT this.enterprise, this.fiscal_year, next.resultat_net < 0 AS next_year_loss
        FROM gold_financials this LEFT JOIN gold_financials next
            ON next.enterprise = this.enterprise AND next.fiscal_year = this.fiscal_year + 1
        WHERE this.fiscal_year >= 2023"""
    assert_same_rows(
        predictions.drop_columns("probability"),
        run_reference_query(data_dir, labels_sql),
    )
    auc_score = auc(predictions.to_pylist(), "next_year_loss")
    assert auc_score >= 0.78
    run_dir = tmp_path / "loss_model" / "0001"
    assert json.loads((run_dir / "quality.json").read_text())[
        "held_out_auc"
    ] == pytest.approx(auc_score, abs=0.01)
    assert (
        GeneralizedLinearRegressionModel.load(str(run_dir / "model")).coefficients.norm(
            2
        )
        > 0
    )


def test_cessation_model_has_no_leakage_from_later_years_or_held_out_labels(
    spark, data_dir, tmp_path
):
    predictions = models.cessation_risk_model(spark, data_dir).toArrow()
    labels_sql = """
        SELECT DISTINCT enterprise, enterprise[-1] IN ('0', '1') AS held_out, status = 'ST' AS stopped
        FROM company_year_panel WHERE fiscal_year <= 2021 AND status IN ('AC', 'ST')"""
    assert_same_rows(
        predictions.drop_columns("probability"),
        run_reference_query(data_dir, labels_sql),
    )
    assert (
        auc([row for row in predictions.to_pylist() if row["held_out"]], "stopped")
        >= 0.66
    )

    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("ledger", "enterprise", "activity")
    }
    tables["ledger"] = [
        line for line in tables["ledger"] if (line["fiscal_year"] or 0) <= 2021
    ]
    for company in tables["enterprise"]:
        if company["enterprise_number"].endswith(("0", "1")):
            company["status"] = {"AC": "ST", "ST": "AC"}.get(company["status"])
    retrained_scores = dict(
        collect_sorted_rows(
            models.cessation_risk_model(spark, write_inputs(tmp_path, **tables)),
            "enterprise",
            "probability",
        )
    )
    assert retrained_scores == pytest.approx(
        {row["enterprise"]: row["probability"] for row in predictions.to_pylist()}
    )


def test_revenue_model_beats_median_baseline_using_only_abridged_account_codes(
    spark, data_dir, tmp_path
):
    predictions = models.missing_revenue_model(spark, data_dir).toArrow()
    roles_sql = """
        SELECT enterprise, fiscal_year,
            CASE WHEN chiffre_affaires <= 0 THEN 'missing' WHEN enterprise[-1] IN ('0', '1') THEN 'held_out'
                 ELSE 'train' END AS role,
            CASE WHEN chiffre_affaires > 0 THEN chiffre_affaires END AS revenue
        FROM gold_financials"""
    assert_same_rows(
        predictions.drop_columns("estimate"), run_reference_query(data_dir, roles_sql)
    )
    pdf = predictions.to_pandas()
    held_out = pdf[pdf.role == "held_out"]
    train_median = pdf[pdf.role == "train"].revenue.median()
    assert np.isfinite(np.log(pdf.estimate)).all()
    model_error, baseline_error = (
        np.log(estimate / held_out.revenue).abs().median()
        for estimate in (held_out.estimate, train_median)
    )
    assert model_error <= 0.55 * baseline_error

    tables = {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in ("ledger", "enterprise", "activity")
    }
    for line in tables["ledger"]:
        if line["code"] in ("70", "71", "60", "61") and (
            line["enterprise"] or ""
        ).endswith(("0", "1")):
            line["raw_value"] = None
    abridged_predictions = collect_sorted_rows(
        models.missing_revenue_model(spark, write_inputs(tmp_path, **tables))
    )
    assert [row[-1] for row in abridged_predictions] == pytest.approx(
        pdf.sort_values(["enterprise", "fiscal_year"]).estimate.tolist()
    )


def test_lodging_model_meets_auc_threshold_on_held_out_names(spark, data_dir):
    predictions = models.lodging_from_name_model(spark, data_dir).toArrow()
    labels_sql = """
        SELECT enterprise_number, enterprise_number[-1] IN ('0', '1') AS held_out,
            nullif(division, 'unknown') = '55' AS is_lodging
        FROM company_traits WHERE name != ''"""
    assert_same_rows(
        predictions.drop_columns("probability"),
        run_reference_query(data_dir, labels_sql),
    )
    assert (
        auc([row for row in predictions.to_pylist() if row["held_out"]], "is_lodging")
        >= 0.82
    )


def test_lodging_keyword_in_any_name_increases_score(spark, tmp_path):
    tables = with_synthetic_companies(EdgeCaseGenerator(seed=4).tables())
    control_id = "0600.000.002"
    lodging_id = "0600.000.003"
    names = [
        (control_id, "Aubel"),
        (lodging_id, "Aubel"),
        (lodging_id, "Aubel SA"),
        (lodging_id, "Camping Aubel"),
    ]
    tables["enterprise"] += [
        (control_id, "AC", "2", None, None, -1),
        (lodging_id, "AC", "2", None, None, -2),
    ]
    tables["denomination"] += [
        (10**7 + n, number, "1", "001", name) for n, (number, name) in enumerate(names)
    ]
    predictions_df = models.lodging_from_name_model(
        spark, write_inputs(tmp_path, **tables)
    )
    scores = dict(
        collect_sorted_rows(predictions_df, "enterprise_number", "probability")
    )
    assert scores[lodging_id] > 0.5 > scores[control_id]


def test_segments_are_compact_and_centroids_are_saved(spark, data_dir, tmp_path):
    assignments = collect_sorted_rows(
        models.financial_segments(spark, data_dir, tmp_path)
    )
    features_sql = """
        SELECT enterprise, fiscal_year, ln(chiffre_affaires), marge_nette, roe, taux_endettement
        FROM latest_exercice WHERE chiffre_affaires > 0 AND fonds_propres > 0"""
    companies_pdf = (
        run_reference_query(data_dir, features_sql).sort_by("enterprise").to_pandas()
    )
    assert [list(row[:2]) for row in assignments] == companies_pdf.iloc[
        :, :2
    ].values.tolist()

    points = (
        companies_pdf.iloc[:, 2:]
        .to_numpy()
        .clip([-np.inf, -50, -100, 0], [np.inf, 50, 100, 500])
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segments = np.array([row[2] for row in assignments])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(points)), segments]
    assert [row[3] for row in assignments] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.9
    assert np.square(assigned_distances).sum() <= np.square(points).sum() / 2
    stored_rows = collect_sorted_rows(Table(spark, tmp_path / "segment_centres").read())
    assert [size for _, size, _ in stored_rows] == np.bincount(segments).tolist()
    assert np.array([centroid for _, _, centroid in stored_rows]) == pytest.approx(
        centroids
    )


def test_models_return_predictions_for_degenerate_training_data(spark, tmp_path):
    ledger = [
        ("0200000002", year, "a", line, code, "5")
        for year in (2022, 2023)
        for line, code in enumerate(["70", "10"])
    ]
    data_dir = write_inputs(tmp_path, ledger=ledger)
    assert collect_sorted_rows(
        models.next_year_loss_model(spark, data_dir, tmp_path), "probability"
    ) == [(1 / 3,)]
    (model_path,) = tmp_path.rglob("constant_model.json")
    assert json.loads(model_path.read_text()) == {"prediction": 1 / 3}
    assert (
        collect_sorted_rows(models.missing_revenue_model(spark, data_dir), "estimate")
        == [(pytest.approx(5),)] * 2
    )
    assert collect_sorted_rows(
        models.financial_segments(spark, data_dir), "segment", "distance"
    ) == [(0, 0)]

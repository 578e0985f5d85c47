"""Test approximate analyses against exact, brute-force results."""

import math
import random
import unicodedata
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from greffe.analytics.names import find_similar_names
from greffe.analytics.peers import FEATURE_COLUMNS, find_nearest_peers
from greffe.analytics.sketches import estimate_account_usage, estimate_measure_quantiles
from greffe.operators.accounts import MEASURES
from greffe.plans import analysis, dashboard, models, network, quality
from tests.support import make_input_df, collect_sorted_rows, sample_dir, write_inputs


@pytest.mark.parametrize("crowded", [1, 16])
def test_similar_names_have_no_false_positives_and_high_recall(spark, crowded):
    texts = pq.read_table(f"{sample_dir('sf0.01')}/denomination.parquet")[
        "denomination"
    ].to_pylist()
    texts += [
        None,
        "",
        "ab",
        "aaa",
        "AAAA",
        "abcdef",
        "abcdefg",
        "🏨 Ho\u0302tel\u00a0du\nLac",
        " 🏨 hôtel du lacs",
    ]
    names = {
        " ".join(unicodedata.normalize("NFC", text).lower().split())
        for text in texts
        if text
    }
    trigrams = {
        name: {name[start : start + 3] for start in range(len(name) - 2)}
        for name in names
        if len(name) >= 3
    }
    jaccard_scores = {
        (a, b): len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b])
        for a, b in combinations(sorted(trigrams), 2)
    }
    expected = {
        (*pair, score) for pair, score in jaccard_scores.items() if score >= 0.8
    }

    names_df = make_input_df(
        spark,
        "denomination",
        [(index, "1", "1", "001", text) for index, text in enumerate(texts)],
    )
    actual = collect_sorted_rows(find_similar_names(names_df, crowded=crowded))
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(actual) >= 0.95 * len(expected)


def test_nearest_peers_have_high_recall(spark):
    rng = np.random.default_rng(0)
    sizes = 10 ** rng.normal(6, 0.7, (3000, 1))
    amounts = (
        sizes
        * 10 ** rng.normal(0, 0.4, (3000, 4))
        * rng.choice([1, 1, 1, -1, 0], (3000, 4))
    )
    amounts[:, 0] = sizes[:, 0]
    amounts[100:400] = amounts[100]
    amounts[1000:2000] = amounts[1000] * rng.uniform(0.999, 1.001, (1000, 4))
    divisions = np.array(
        ["alone", "few", "few", "few", "unknown", "unknown"] + ["55"] * 2994
    )
    rows = [
        (f"{index:04d}", str(divisions[index]), *amounts[index].tolist())
        for index in range(3000)
    ]
    peers_by_enterprise = defaultdict(list)
    for enterprise, rank, _, peer, distance in collect_sorted_rows(
        find_nearest_peers(
            spark.createDataFrame(rows, ["enterprise", "division", *FEATURE_COLUMNS])
        )
    ):
        peers_by_enterprise[int(enterprise)].append((distance, int(peer), rank))

    points = np.sign(amounts) * np.log10(1 + np.abs(amounts))
    hits = []
    assert set(peers_by_enterprise) == {1, 2, 3, *range(6, 3000)}
    for query_id, peers in peers_by_enterprise.items():
        distances = np.linalg.norm(points - points[query_id], axis=1)
        nearest_distances = np.sort(distances[divisions == divisions[query_id]])[1:6]
        assert [rank for _, _, rank in sorted(peers)] == list(
            range(1, len(nearest_distances) + 1)
        )
        assert len({peer for _, peer, _ in peers} - {query_id}) == len(
            nearest_distances
        )
        assert all(
            math.isclose(distance, distances[peer], abs_tol=1e-12)
            for distance, peer, _ in peers
        )
        hits += [distance <= nearest_distances[-1] + 1e-12 for distance, _, _ in peers]
    assert np.mean(hits) >= 0.97


def test_quantile_rank_error_is_within_half_a_percent(spark):
    n_values = 50_000
    columns = [
        f"IF(id < {n_values}, double(id * 7919 % {n_values}), NULL) AS {measure}"
        for measure in MEASURES[:-1]
    ]
    facts_df = spark.range(n_values + 500).selectExpr(
        "2020 AS fiscal_year", *columns, f"double(NULL) AS {MEASURES[-1]}"
    )
    estimates = estimate_measure_quantiles(facts_df).collect()
    assert len(estimates) == 7 * (len(MEASURES) - 1)
    for row in estimates:
        assert row.n_values == n_values
        assert abs(100 * row.estimate / n_values - row.percent) <= 0.5


def test_account_usage_estimates_are_within_five_percent(spark):
    rng = random.Random(0)
    ledger_rows = [
        (
            rng.choice([str(rng.randrange(20_000))] * 9 + [""]),
            rng.choice([2020, 2021, 0]),
            "r",
            line,
            code,
        )
        for line, code in enumerate(
            rng.choices(
                ["70", " 70 ", "9", "Currency", "", None],
                [50, 20, 0.1, 5, 1, 1],
                k=80_000,
            )
        )
    ]
    enterprises_by_key = defaultdict(list)
    for enterprise, year, _, _, code in ledger_rows:
        if enterprise and year and (code or "").strip()[:1].isdigit():
            enterprises_by_key[code.strip(), str(year)].append(enterprise)
            enterprises_by_key[code.strip(), "all"].append(enterprise)
    actual = {
        (code, period): counts
        for code, period, *counts in collect_sorted_rows(
            estimate_account_usage(make_input_df(spark, "ledger", ledger_rows))
        )
    }
    assert actual == {
        key: [len(ids), pytest.approx(len(set(ids)), rel=0.05)]
        for key, ids in enterprises_by_key.items()
    }


@pytest.mark.parametrize(
    "job",
    [
        analysis.account_usage_approx,
        analysis.financial_peers_nearest,
        analysis.measure_quantiles_approx,
        dashboard.profile_json_export,
        models.cessation_risk_model,
        models.financial_segments,
        models.lodging_from_name_model,
        models.missing_revenue_model,
        models.next_year_loss_model,
        network.board_centrality,
        network.director_identity_resolution,
        quality.similar_company_names,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_inputs(tmp_path)).collect() == []

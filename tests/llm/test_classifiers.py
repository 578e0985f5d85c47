"""Test the language identifier and the quality model on held-out texts."""

import random

import numpy as np
import pytest

from greffe.llm.language import fit_language_identifier
from greffe.llm.quality import fit_quality_model, non_negative_risk_gradient
from greffe.llm.training import collect_sample, sigmoid
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    generate_text,
)


def apply_to_texts(spark, column_fn, texts):
    results_df = make_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", column_fn("text")
    )
    return [result for _, result in sorted(results_df.collect())]


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_text(rng, 40, language), language)
        for n, language in enumerate([*SYLLABLES] * 40 + ["en"] * 400)
    ]
    edge_cases = [
        (None, rows[0][1], "en"),
        rows[1],
        (900, "unlabelled", None),
        (901, None, "de"),
        (902, "42", "no letters"),
    ]
    return fit_language_identifier(
        make_documents_df(spark, rows + edge_cases), max_examples=240
    )


def test_groups_related_languages_into_families_with_one_classifier_per_pair(
    identifier,
):
    families = {
        family.languages: len(family.pair_machines) for family in identifier.families
    }
    assert families == {("de", "en"): 1, ("es", "fr"): 1, ("xx",): 0}


def test_identifies_unseen_texts_including_short_uppercase_and_mixed_language(
    spark, identifier
):
    rng = random.Random(1)
    languages = [*SYLLABLES] * 40
    texts = [
        rng.choice([str, str.upper])(generate_text(rng, rng.choice([6, 50]), lang))
        for lang in languages
    ]
    predictions = apply_to_texts(
        spark,
        identifier.identify,
        [*texts, generate_text(rng, 5_000, "fr") + generate_text(rng, 100_000, "de")],
    )
    assert (
        np.mean(
            [
                prediction.language == lang
                for prediction, lang in zip(predictions, languages)
            ]
        )
        >= 0.98
    )
    assert predictions[-1].language == "de"
    assert all(0 < prediction.score <= 1 for prediction in predictions)


def test_language_is_undetermined_only_for_texts_without_letters(spark, identifier):
    undetermined = [
        prediction == ("und", 0)
        for prediction in apply_to_texts(spark, identifier.identify, EDGE_CASE_TEXTS)
    ]
    assert undetermined == [True, True, True, True, False, True, False]


@pytest.mark.parametrize(
    ("rows", "guess"),
    [([], ("und", 0)), ([(1, "", "en")], ("und", 0)), ([(1, "a", "en")], ("en", 1))],
)
def test_identifier_handles_empty_or_minimal_training_data(spark, rows, guess):
    assert apply_to_texts(
        spark,
        fit_language_identifier(make_documents_df(spark, rows)).identify,
        ["text"],
    ) == [guess]


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="languages"):
        fit_language_identifier(
            make_documents_df(spark, [(n, "text", str(n)) for n in range(3)]),
            max_languages=2,
        )


def generate_low_quality_text(rng):
    """Generate synthetic text degraded by uppercasing, symbol noise or word repetition."""
    words = generate_text(rng, rng.randint(30, 200)).split()
    variants = [
        [word.upper() + "!!" for word in words],
        [word + " $#" for word in words],
        sorted(words[:5] * 30),
    ]
    return " ".join(rng.choice(variants))


@pytest.mark.parametrize("n_good", [300, 900])
def test_learns_quality_and_class_prior_without_negative_labels(spark, n_good):
    rng = random.Random(2)
    good_texts = [generate_text(rng, rng.randint(30, 200)) for _ in range(n_good + 100)]
    rows = list(
        enumerate(
            good_texts[100:]
            + [generate_low_quality_text(rng) for _ in range(1000 - n_good)]
            + EDGE_CASE_TEXTS
        )
    )
    positive_df = make_documents_df(
        spark, [(n,) for n in [*range(0, n_good, 2), 0, None, 5000]]
    )
    model = fit_quality_model(
        make_documents_df(spark, [*rows, rows[0], (None, good_texts[0])]), positive_df
    )
    assert model.prior == pytest.approx(n_good / 1000, abs=0.03)

    scores = np.array(
        apply_to_texts(
            spark,
            model.score,
            good_texts[:100]
            + [generate_low_quality_text(rng) for _ in range(100)]
            + EDGE_CASE_TEXTS,
        )
    )
    assert scores[:100].min() > 0.7 and scores[100:200].max() < 0.3
    assert ((0 <= scores) & (scores <= 1)).all() and scores[200] == scores[201]


@pytest.mark.parametrize("rows", [[], [(1, "unlabelled")]])
def test_quality_score_defaults_to_half_without_positive_examples(spark, rows):
    model = fit_quality_model(
        make_documents_df(spark, rows), make_documents_df(spark, [(2,)])
    )
    assert apply_to_texts(spark, model.score, ["text", None]) == [0.5, 0.5]


@pytest.mark.parametrize(("prior", "is_clamped"), [(0.2, False), (1.0, True)])
def test_risk_gradient_matches_finite_differences_with_and_without_clamping(
    prior, is_clamped
):
    rng = np.random.default_rng(0)
    positive = rng.normal(0.5, 1, (30, 3))
    unlabelled = rng.normal(0, 1, (50, 3))
    weights = np.full(3, 0.5)

    def compute_negative_risk(weights):
        return (
            sigmoid(unlabelled @ weights).mean()
            - prior * sigmoid(positive @ weights).mean()
        )

    def compute_risk(weights):
        return prior * sigmoid(-positive @ weights).mean() + max(
            0, compute_negative_risk(weights)
        )

    numerical_gradient = [
        (compute_risk(weights + step) - compute_risk(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(3)
    ]
    assert (compute_negative_risk(weights) < 0) == is_clamped
    assert non_negative_risk_gradient(
        weights, positive, unlabelled, prior
    ) == pytest.approx(numerical_gradient, abs=1e-8)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_sample(spark.range(0, 5000, 1, n_partitions), "id", 100)
        for n_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and 70 < len(samples[0]) <= 100

"""Test the distributed n-gram language model against an in-memory reference implementation."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from greffe.llm.language_model import (
    N_BUCKETS,
    TrainingTotals,
    count_ngrams,
    fit_weights,
    score_texts,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import collect_sorted_rows


def trigrams(text):
    tokens = ["start", "start", *(text or "").encode().lower().split(), "end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def counted(texts):
    """Return the n-gram counts and the context counts."""
    ngrams = [
        ngram[-k:] for text in texts for ngram in trigrams(text) for k in (1, 2, 3)
    ]
    return Counter(ngrams), Counter(ngram[:-1] for ngram in ngrams)


def estimate_ngram_probabilities(ngram, ngram_counts, context_counts):
    """Return the relative frequency and the context-count bucket for each n-gram order."""
    return [
        (
            ngram_counts[ngram[-k:]] / max(context_counts[ngram[-k:-1]], 1),
            context_counts[ngram[-k:-1]].bit_length(),
        )
        for k in (1, 2, 3)
    ]


def compute_mixture_terms(event, weights, n_types):
    """Return the contributions of the uniform distribution and each n-gram order to a token's probability."""
    terms = [1 / (n_types + 1)]
    for bucket_weights, (frequency, bucket) in zip(weights, event):
        terms = [term * (1 - bucket_weights[bucket]) for term in terms] + [
            bucket_weights[bucket] * frequency
        ]
    return terms


@pytest.fixture(scope="module")
def rows():
    """Generate mostly predictable Markov chain texts, skewed so that one word makes up a third of all tokens."""
    rng, texts = random.Random(0), []
    for _ in range(120):
        words = [rng.randrange(60)]
        while rng.random() < 0.97:
            words.append(
                rng.choices(
                    [(7 * words[-1] + 1) % 60, 0, rng.randrange(200)], [6, 3, 1]
                )[0]
            )
        texts.append(" ".join(f"{rng.choice('wW')}{word}" for word in words))
    return [
        *enumerate([*texts, "É é", *EDGE_CASE_TEXTS]),
        (1, texts[1]),
        (None, "w1 unseen"),
    ]


@pytest.fixture(scope="module")
def training(rows):
    return [text for doc_id, text in rows if doc_id is not None and doc_id % 4]


@pytest.fixture(scope="module")
def corpus(spark, rows):
    return count_ngrams(
        make_documents_df(spark, rows),
        F.col("doc_id") % 4 != 0,
        tuning_share=1,
        block_bytes=2000,
    )


def test_weights_match_expectation_maximisation_on_leave_one_out_counts(
    corpus, training
):
    corpus_counts, events = counted(training), []
    for text in training:
        leave_one_out_counts = [
            total - doc_counts
            for total, doc_counts in zip(corpus_counts, counted([text]))
        ]
        events += [
            estimate_ngram_probabilities(ngram, *leave_one_out_counts)
            for ngram in trigrams(text)
        ]
    is_seen = np.arange(N_BUCKETS) > 0
    weights = np.full((3, N_BUCKETS), 0.5) * is_seen
    for _ in range(3):
        expected_emissions, expected_visits = np.zeros((2, 3, N_BUCKETS))
        for event in events:
            terms = compute_mixture_terms(event, weights, corpus.totals.n_types)
            for k, (_, bucket) in enumerate(event):
                expected_emissions[k, bucket] += terms[k + 1] / sum(terms)
                expected_visits[k, bucket] += sum(terms[: k + 2]) / sum(terms)
        weights = (expected_emissions + 0.5) / (expected_visits + 1) * is_seen
    assert fit_weights(corpus, max_passes=3, tolerance=0) == pytest.approx(
        weights, abs=1e-5
    )


def test_scores_match_reference_and_beat_unigram_baseline(corpus, rows, training):
    (ngram_counts, context_counts), weights = counted(training), fit_weights(corpus)
    n_tokens = context_counts[()]
    n_types = sum(len(ngram) == 1 for ngram in ngram_counts)
    assert corpus.totals == TrainingTotals(len(training), n_tokens, n_types)

    scores = score_texts(corpus, weights).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scores:
        doc_ngrams = trigrams(dict(rows)[row.doc_id])
        base_score = sum(
            math.log10((ngram_counts[ngram[-1:]] + 1) / (n_tokens + n_types + 1))
            for ngram in doc_ngrams
        )
        score = sum(
            math.log10(
                sum(
                    compute_mixture_terms(
                        estimate_ngram_probabilities(
                            ngram, ngram_counts, context_counts
                        ),
                        weights,
                        n_types,
                    )
                )
            )
            for ngram in doc_ngrams
        )
        assert row[1:] == pytest.approx(
            (
                len(doc_ngrams),
                sum(ngram_counts[ngram[-1:]] > 0 for ngram in doc_ngrams),
                base_score,
                score,
            )
        )
    held_out = [row for row in scores if row.doc_id is not None and row.doc_id % 4 == 0]
    assert sum(row.score for row in held_out) > 0.7 * sum(
        row.base_score for row in held_out
    )


@pytest.mark.parametrize(
    ("given", "expected"), [([], []), ([(1, "two words")], [(1, 3, 0, 0, 0)])]
)
def test_scoring_handles_empty_training_set(spark, given, expected):
    untrained_corpus = count_ngrams(
        make_documents_df(spark, given), F.lit(False), order=2
    )
    assert (
        collect_sorted_rows(
            score_texts(untrained_corpus, fit_weights(untrained_corpus))
        )
        == expected
    )

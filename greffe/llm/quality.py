"""A positive-unlabelled (PU) quality classifier, trained on trusted texts and a corpus with no negative labels.

The corpus is a mixture of positive (high-quality) and negative texts. Given the positive class prior, an unbiased
estimate of the negative risk is the risk on the corpus minus the prior times the risk on the trusted texts.
Clamping that estimate at zero prevents overfitting (Kiryo et al., 2017). The prior is estimated from the
top-scoring texts of an initial trusted-versus-corpus classifier (Garg et al., 2021).
"""

import math
import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greffe.llm.texts import Ragged, hash_words, build_shingle_sets, iter_text_slices
from greffe.llm.training import (
    collect_sample,
    minimise_with_adam,
    sigmoid,
    uniform_hash,
)
from greffe.operators.keyed import with_membership
from greffe.sources.workspace import materialize

MAX_EXAMPLES = 20_000
_PROSE_MARKS = ".,;:?'\"()-"
_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "prose_marks": _PROSE_MARKS.encode(),
    "symbols": bytes(
        ord(char) for char in string.punctuation if char not in _PROSE_MARKS
    ),
    "not_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in members for members in _CHARACTER_CLASSES.values()]
        for byte in range(256)
    ],
    float,
)
_RATIO_FEATURES = (
    *_CHARACTER_CLASSES,
    "echoed_words",
    "repeated_words",
    "repeated_phrases",
)
FEATURES = (
    *_RATIO_FEATURES,
    *(f"root_of_{name}" for name in _RATIO_FEATURES),
    *string.ascii_lowercase,
    "log_words",
    "log_word_length",
)
_N_SCORE_BINS = 1000
_L2_PENALTY = 1e-3


def _extract_slice_features(texts: pa.Array) -> np.ndarray:
    data = Ragged.from_binary(texts)
    words = hash_words(texts)
    n_bytes = np.maximum(data.lengths, 1)
    n_words = np.maximum(words.lengths, 1)
    byte_counts = np.bincount(
        data.owners() << 8 | data.values, minlength=len(texts) << 8
    ).reshape(-1, 256)
    repeats_previous = words.values == np.roll(words.values, 1)
    repeats_previous[words.offsets[:-1][words.lengths > 0]] = False

    def duplicate_ngram_ratio(width: int) -> np.ndarray:
        return 1 - np.maximum(build_shingle_sets(words, width).lengths, 1) / np.maximum(
            n_words - width + 1, 1
        )

    word_ratios = [
        words.sum_rows(repeats_previous, np.int64) / n_words,
        duplicate_ngram_ratio(1),
        duplicate_ngram_ratio(3),
    ]
    ratios = np.column_stack(
        [byte_counts @ _BYTE_CLASS_MATRIX / n_bytes[:, None], *word_ratios]
    )
    letter_freqs = byte_counts[:, ord("a") : ord("z") + 1] / n_bytes[:, None]
    return np.column_stack(
        [
            ratios,
            np.sqrt(ratios),
            letter_freqs,
            np.log1p(words.lengths),
            np.log(n_bytes / n_words),
        ]
    )


def text_features(text: Column | str) -> Column:
    """Compute ``FEATURES`` over the full text: character class and letter frequencies, repetition and length."""

    def extract_features(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [_extract_slice_features(batch) for batch in iter_text_slices(texts)],
            dtype=np.float32,
        ).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, len(FEATURES)), values
        )

    return F.arrow_udf(extract_features, "array<float>")(
        (F.col(text) if isinstance(text, str) else text).cast("string")
    )


@dataclass(frozen=True)
class QualityModel:
    """A linear model over ``FEATURES``, with the estimated positive class prior of its training corpus."""

    weights: tuple[float, ...]
    intercept: float
    prior: float = 0.5

    def score(self, text: Column | str) -> Column:
        """Return a quality score from 0 (low) to 1 (high) for every text. Null is scored as an empty string."""
        return self.score_features(text_features(text))

    def score_features(self, features: Column) -> Column:
        terms = F.zip_with(
            features, F.lit(list(self.weights)), lambda value, weight: value * weight
        )
        return 1 / (
            1
            + F.exp(
                -F.aggregate(terms, F.lit(self.intercept), lambda acc, term: acc + term)
            )
        )


def _logistic_loss_gradient(
    weights: np.ndarray, trusted: np.ndarray, corpus: np.ndarray
) -> np.ndarray:
    """Return the gradient of the logistic loss for the trusted-versus-corpus classifier."""
    corpus_grad = sigmoid(corpus @ weights) @ corpus / max(len(corpus), 1)
    return (
        corpus_grad - sigmoid(-trusted @ weights) @ trusted / max(len(trusted), 1)
    ) / 2


def non_negative_risk_gradient(
    weights: np.ndarray, trusted: np.ndarray, corpus: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk.

    The risk is ``prior * loss(trusted, +1) + max(0, loss(corpus, -1) - prior * loss(trusted, -1))``. It uses the
    sigmoid loss, which is bounded, so no single text can dominate the difference between the two samples.
    """
    p_trusted = sigmoid(trusted @ weights)
    p_corpus = sigmoid(corpus @ weights)
    trusted_grad = prior * (p_trusted * (1 - p_trusted)) @ trusted / len(trusted)
    corpus_grad = (p_corpus * (1 - p_corpus)) @ corpus / len(corpus)
    return (
        corpus_grad - 2 * trusted_grad
        if p_corpus.mean() >= prior * p_trusted.mean()
        else -trusted_grad
    )


def estimate_prior(scored: DataFrame) -> float:
    """Estimate the positive class prior from the ``score`` and ``is_trusted`` columns of a whole corpus.

    The fraction of the corpus above a score threshold, divided by the fraction of trusted texts above it, is an
    upper estimate of the prior. It is tight when no negatives exceed the threshold. This function uses the
    threshold that minimises the upper confidence bound of that ratio.
    """
    score_bin = F.least(
        F.floor((1 - F.col("score")) * _N_SCORE_BINS), F.lit(_N_SCORE_BINS - 1)
    )
    histogram = sorted(
        scored.groupBy(score_bin).agg(F.count("*"), F.count_if("is_trusted")).collect()
    )
    _, n_corpus, n_trusted = np.cumsum(np.array(histogram), axis=0).T
    corpus_fraction, trusted_fraction = (
        counts[n_trusted > 0] / counts[-1] for counts in (n_corpus, n_trusted)
    )
    # Dvoretzky-Kiefer-Wolfowitz bound at 99% confidence, for the half of the texts scored by each model.
    error_bound = sum(
        math.sqrt(math.log(4 / 0.01) / counts[-1]) for counts in (n_corpus, n_trusted)
    )
    best_bin = np.argmin((corpus_fraction + error_bound) / trusted_fraction)
    return min(1.0, float(corpus_fraction[best_bin] / trusted_fraction[best_bin]))


def fit_quality_model(
    documents: DataFrame, trusted_ids: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Fit a quality classifier using the documents in ``trusted_ids`` (``doc_id``) as positive examples.

    The weights are fitted on at most ``max_examples`` trusted texts and as many from the whole corpus. The prior
    is estimated on all documents. Null and empty texts are valid examples, documents are not deduplicated, and
    documents with a null id are unlabelled. Duplicate or unmatched trusted ids and extra columns are ignored.
    If there are no trusted texts (e.g. the table is empty), the model scores everything 0.5.
    """
    featurized = materialize(
        documents.select("doc_id", text_features("text").alias("features"))
    )
    df = materialize(
        with_membership(
            featurized,
            trusted_ids.select("doc_id").distinct(),
            ["doc_id"],
            "is_trusted",
        )
    )
    n_rows, n_trusted = df.agg(F.count("*"), F.count_if("is_trusted")).first()
    if not n_trusted:
        return QualityModel((0.0,) * len(FEATURES), 0.0)

    def sample(subset: DataFrame, subset_size: int) -> tuple[np.ndarray, np.ndarray]:
        sampled = collect_sample(
            subset, "doc_id", max_examples, max_examples / subset_size
        )
        features = Ragged.from_lists(sampled["features"]).values.reshape(
            -1, len(FEATURES)
        )
        return features.astype(float), sampled["half"].to_numpy()

    df = df.withColumn("half", uniform_hash("doc_id", F.lit("half")) < 0.5)
    (trusted, trusted_folds), (corpus, corpus_folds) = sample(
        df.filter("is_trusted"), n_trusted
    ), sample(df, n_rows)
    # Floor the standard deviation so that rare values of a near-constant feature don't become outliers.
    mean = corpus.mean(0)
    std = np.maximum(corpus.std(0), 0.05)
    trusted, corpus = (
        np.column_stack([(x - mean) / std, np.ones(len(x))]) for x in (trusted, corpus)
    )
    l2_penalty = np.append(np.full(len(FEATURES), _L2_PENALTY), 0)

    def to_model(weights: np.ndarray) -> QualityModel:
        coefficients = weights[:-1] / std
        return QualityModel(
            tuple(coefficients.tolist()), float(weights[-1] - coefficients @ mean)
        )

    def fit_fold(fold: bool) -> np.ndarray:
        examples = trusted[trusted_folds == fold], corpus[corpus_folds == fold]
        return minimise_with_adam(
            lambda w: _logistic_loss_gradient(w, *examples) + 10 * l2_penalty * w,
            0 * l2_penalty,
            200,
            0.1,
        )

    # Use out-of-fold scores, since a model would inflate the scores of the trusted texts it was trained on.
    fold_weights = fit_fold(False), fit_fold(True)
    scores = [
        to_model(weights).score_features(F.col("features")) for weights in fold_weights
    ]
    prior = estimate_prior(
        df.withColumn("score", F.when(F.col("half"), scores[0]).otherwise(scores[1]))
    )

    def risk_gradient(weights: np.ndarray) -> np.ndarray:
        return (
            non_negative_risk_gradient(weights, trusted, corpus, prior)
            + l2_penalty * weights
        )

    return replace(
        to_model(minimise_with_adam(risk_gradient, sum(fold_weights) / 2, 400, 0.1)),
        prior=prior,
    )

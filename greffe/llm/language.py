"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use linear support vector machines (SVMs) on hashed byte n-grams of the full text. Families are
classified one-vs-rest. Languages within a family are classified by one-vs-one voting, with each SVM trained on
only two languages so that it focuses on the features that distinguish them (Goutte et al., 2014).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greffe.llm.texts import (
    Ragged,
    byte_windows,
    lengths_to_offsets,
    to_padded_bytes,
    concat_ranges,
    iter_text_slices,
)
from greffe.llm.training import collect_sample, sigmoid

UNDETERMINED = "und"
MAX_EXAMPLES = 4_000
MAX_LANGUAGES = 256
# Groups of closely related languages, by ISO 639-1 code.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": ("af", "da", "de", "en", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tr", "uz"),
}
_SLOT_BITS = 15
# (bit mask, odd hash multiplier) for 2-, 3- and 4-byte n-grams.
_NGRAMS = ((0xFFFF, 0x9E3779B1), (0xFFFFFF, 0x85EBCA77), (0xFFFFFFFF, 0xC2B2AE3D))
_COST, _TOLERANCE, _MAX_SWEEPS = 2.0, 0.1, 60
_EXCERPT_WORDS = (2, 5, 12)
_FEATURE_DTYPE = np.dtype([("slot", "<u2"), ("value", "<f4")])
# Maps a margin of 1, the training target for every example, to a confidence of 0.98.
_CONFIDENCE_SLOPE = 4


def _extract_ngram_features(texts: pa.Array) -> Ragged:
    """Return a sparse unit vector for each text in a slice: the square roots of its hashed n-gram frequencies."""
    padded = to_padded_bytes(pc.utf8_lower(texts), 3)
    is_letter = (padded.values >= 128) | (padded.values >= ord("a")) & (
        padded.values <= ord("z")
    )
    windows = byte_windows(
        np.where(is_letter, padded.values, np.uint8(32)), np.uint32
    ).copy()
    row_ids = padded.owners(np.uint32) << _SLOT_BITS
    keys = [
        row_ids | (windows & mask) * np.uint32(factor) >> 32 - _SLOT_BITS
        for mask, factor in _NGRAMS
    ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    row_ids = keys >> _SLOT_BITS
    features = np.empty(len(keys), _FEATURE_DTYPE)
    features["slot"] = keys & (1 << _SLOT_BITS) - 1
    features["value"] = np.sqrt(counts / (len(_NGRAMS) * padded.lengths)[row_ids])
    return Ragged(
        features, np.searchsorted(row_ids, np.arange(len(texts) + 1, dtype=np.uint32))
    )


def _select_rows(features: Ragged, rows: np.ndarray) -> Ragged:
    lengths = features.lengths[rows]
    return Ragged(
        features.values.take(concat_ranges(features.offsets[:-1][rows], lengths)),
        lengths_to_offsets(lengths),
    )


def _compute_margins(features: Ragged, svms: Sequence[np.ndarray]) -> np.ndarray:
    """Return the decision margins, with one row per text and one column per SVM."""
    slots = features.values["slot"].astype(np.intp)
    values = features.values["value"].copy()
    return np.column_stack(
        [features.sum_rows(weights[slots] * values) for weights in svms]
    )


def fit_support_vector_machine(
    examples: Sequence[np.ndarray], is_positive: np.ndarray
) -> np.ndarray:
    """Fit SVM weights by minimising the squared hinge loss with dual coordinate descent (Hsieh et al., 2008).

    Examples are shuffled with a fixed seed. Most passes cover only the support vectors. Training converges when a
    pass over all examples makes no update larger than the tolerance.
    """
    signs = np.where(is_positive, 1.0, -1.0).tolist()
    diagonal_term = 0.5 / _COST
    weights = np.zeros(1 << _SLOT_BITS, np.float32)
    duals = np.zeros(len(signs))
    rng = np.random.default_rng(0)
    active_rows = all_rows = np.arange(len(signs))
    for _ in range(_MAX_SWEEPS):
        max_delta = 0.0
        for row in rng.permutation(active_rows).tolist():
            slots = examples[row]["slot"]
            values = examples[row]["value"]
            gradient = (
                signs[row] * float(weights.take(slots) @ values)
                - 1
                + diagonal_term * duals[row]
            )
            if delta := max(-duals[row], -gradient / (1 + diagonal_term)):
                duals[row] += delta
                weights[slots] += float(delta * signs[row]) * values
                max_delta = max(max_delta, abs(delta))
        if max_delta <= _TOLERANCE and active_rows is all_rows:
            break
        active_rows = all_rows if max_delta <= _TOLERANCE else np.flatnonzero(duals)
    return weights


@dataclass(frozen=True)
class LanguageFamilyModel:
    """A language family with its one-vs-rest SVM and a one-vs-one SVM for each pair of its languages."""

    languages: tuple[str, ...]
    machine: np.ndarray
    pair_machines: tuple[np.ndarray, ...]

    def vote(self, features: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the language with the most one-vs-one votes for each text, and its lowest pairwise confidence."""
        n_texts = len(features.lengths)
        n_languages = len(self.languages)
        pairwise_margins = np.full((n_texts, n_languages, n_languages), np.inf)
        if self.pair_machines:
            (first, second), margins = np.triu_indices(
                n_languages, 1
            ), _compute_margins(features, self.pair_machines)
            pairwise_margins[:, first, second], pairwise_margins[:, second, first] = (
                margins,
                -margins,
            )
        confidence = sigmoid(_CONFIDENCE_SLOPE * pairwise_margins.min(2))
        predicted = np.argmax((pairwise_margins > 0).sum(2) + confidence / 2, axis=1)
        return (
            np.array(self.languages, object)[predicted],
            confidence[np.arange(n_texts), predicted],
        )


@dataclass(frozen=True)
class LanguageIdentifier:
    families: tuple[LanguageFamilyModel, ...]

    def identify(self, text: Column | str) -> Column:
        """Classify the full text, returning a struct of ``language`` (a training label) and ``score`` (0 to 1).

        Returns ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
        Tied votes are broken by confidence, then by language code in code-point order.
        """

        def identify_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._identify_slice(text_slice)
                    for text_slice in iter_text_slices(texts)
                ]
            )

        text = F.col(text) if isinstance(text, str) else text
        return F.arrow_udf(identify_batch, "struct<language: string, score: double>")(
            text.cast("string")
        )

    def _identify_slice(self, texts: pa.Array) -> pa.Array:
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            features = _extract_ngram_features(texts)
            margins = _compute_margins(
                features, [family.machine for family in self.families]
            ).astype(float)
            family_confidence = 1 / np.exp(
                _CONFIDENCE_SLOPE / 2 * (margins - margins.max(1, keepdims=True))
            ).sum(1)
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            for family_index, family in enumerate(self.families):
                rows = has_letter & (margins.argmax(1) == family_index)
                languages[rows], language_confidence = family.vote(
                    _select_rows(features, rows)
                )
                scores[rows] = family_confidence[rows] * language_confidence
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), scores], ["language", "score"]
        )


def _build_training_examples(texts: pa.Array) -> pa.Array:
    """Extract features from each text and a few short excerpts, so the model also learns to classify short texts."""
    augmented_texts = []
    for text in texts.to_pylist():
        words = text.split()
        starts = (
            len(words) * i // (len(_EXCERPT_WORDS) + 1)
            for i in range(1, len(_EXCERPT_WORDS) + 1)
        )
        augmented_texts += [
            text,
            *(
                " ".join(words[start : start + n])
                for start, n in zip(starts, _EXCERPT_WORDS)
            ),
        ]
    features = pa.concat_arrays(
        [
            _extract_ngram_features(batch).to_binary()
            for batch in iter_text_slices(pa.array(augmented_texts))
        ]
    )
    return pa.ListArray.from_arrays(
        np.arange(0, len(augmented_texts) + 1, len(_EXCERPT_WORDS) + 1), features
    )


def _fit_family(
    examples: Sequence[np.ndarray], labels: np.ndarray, languages: Sequence[str]
) -> LanguageFamilyModel:
    def fit_pairwise_svm(first: str, second: str) -> np.ndarray:
        rows = np.flatnonzero((labels == first) | (labels == second))
        return fit_support_vector_machine(
            [examples[row] for row in rows], labels[rows] == first
        )

    pairwise_svms = tuple(
        fit_pairwise_svm(*pair) for pair in combinations(languages, 2)
    )
    return LanguageFamilyModel(
        tuple(languages),
        fit_support_vector_machine(examples, np.isin(labels, languages)),
        pairwise_svms,
    )


def fit_language_identifier(
    documents: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_examples: int = MAX_EXAMPLES,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageIdentifier:
    """Train on at most ``max_examples`` rows of ``documents`` (``doc_id``, ``text``, ``lang``), balanced by language.

    A language not listed in ``families`` forms its own family. Raises ``ValueError`` if there are more than
    ``max_languages`` languages, to limit the size of the model sent to every task. Rows with a null language or no
    letters are skipped, and empty input produces an empty model. Duplicate rows are sampled together, and extra
    columns are ignored.
    """
    labelled = documents.selectExpr(
        "xxhash64(doc_id, text) AS key", "CAST(text AS string)", "CAST(lang AS string)"
    )
    counts = dict(
        labelled.filter("lang IS NOT NULL")
        .groupBy("lang")
        .count()
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"the documents have more than {max_languages} languages")
    if not counts:
        return LanguageIdentifier(())

    sample_rates = F.map_from_arrays(
        F.lit(list(counts)),
        F.lit([max_examples / len(counts) / n for n in counts.values()]),
    )
    examples = F.arrow_udf(_build_training_examples, "array<binary>")("text").alias(
        "examples"
    )
    training_data = labelled.filter(F.col("text").rlike(r"\p{L}")).select(
        "key", "lang", examples
    )
    sample = collect_sample(
        training_data, "key", max_examples, sample_rates[F.col("lang")]
    )
    if not len(sample):
        return LanguageIdentifier(())

    features = [
        np.frombuffer(packed.as_buffer(), _FEATURE_DTYPE)
        for packed in pc.list_flatten(sample["examples"])
    ]
    labels = np.repeat(sample["lang"].to_numpy(), len(_EXCERPT_WORDS) + 1)
    sampled_languages = sorted(set(labels))
    mapped_languages = {
        language for members in families.values() for language in members
    }
    groups = [
        [language for language in sampled_languages if language in members]
        for members in families.values()
    ]
    groups += [
        [language] for language in sampled_languages if language not in mapped_languages
    ]
    return LanguageIdentifier(
        tuple(
            _fit_family(features, labels, group)
            for group in sorted(filter(None, groups))
        )
    )

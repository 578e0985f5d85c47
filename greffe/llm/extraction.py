"""Main content extraction from web pages using a tree-structured conditional random field (CRF).

Each node in a page's block tree has one of three states: frame (a container around the content), content, or
boilerplate. A node's potential depends on its features, its state and its parent's state. Sum-product belief
propagation computes the exact probability that each text node is content. Predictions therefore reflect context:
a two-word paragraph inside an article is kept, while a long comment in a comments section is dropped.

Each potential has two factors: the transition probability from the parent's state to the node's, and the node's
vote on the parent's state. The total vote weight of siblings is capped. Otherwise, small per-paragraph biases would
accumulate into overconfident predictions on articles longer than those in the training data.
"""

from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greffe.llm.page_trees import Forest
from greffe.llm.texts import iter_text_slices
from greffe.llm.training import collect_sample, minimise_with_adam

MAX_TRAINING_PAGES = 1_000
FRAME, CONTENT, BOILERPLATE = range(3)
_N_STATES = 3
# Indexed by [parent state, child state]. A frame's parent must be a frame; boilerplate has only boilerplate children.
_ALLOWED_TRANSITIONS = np.array(
    [[True, True, True], [False, True, True], [False, False, True]]
)
_VOTES_PER_PARENT = 3
_PAGES_PER_STEP = 100
_L2_PENALTY = 0.03


def compute_edge_marginals(forest: Forest, log_potentials: np.ndarray) -> np.ndarray:
    """Return each node's joint distribution over (parent state, node state), shaped like ``log_potentials``.

    Root nodes are treated as children of a frame. Message passing is vectorised across all trees, level by level.
    """
    child_messages = np.zeros(log_potentials.shape[:2])
    conditionals = np.empty(log_potentials.shape)
    for depth, nodes in reversed(list(enumerate(forest.levels))):
        scores = log_potentials[nodes] + child_messages[nodes, None, :]
        max_score = scores.max(2, keepdims=True)
        exp_scores = np.exp(scores - max_score)
        total = exp_scores.sum(2, keepdims=True)
        conditionals[nodes] = exp_scores / total
        if depth:
            np.add.at(
                child_messages,
                forest.parent[nodes],
                (max_score + np.log(total))[:, :, 0],
            )

    marginals = conditionals
    for depth, nodes in enumerate(forest.levels):
        marginals[nodes] *= (
            marginals[forest.parent[nodes]].sum(1)
            if depth
            else np.eye(_N_STATES)[FRAME]
        )[..., None]
    return marginals


def get_labelled_states(forest: Forest) -> np.ndarray:
    """Return each node's ground-truth state, derived from the page labels."""
    contains_content = forest.below(forest.is_labelled_content) > 0
    within_content = forest.above(forest.is_labelled_content) > 0
    return np.where(
        contains_content, np.where(within_content, CONTENT, FRAME), BOILERPLATE
    )


class _ForestFeatures:
    """A forest with precomputed node features for the transition and vote factors."""

    def __init__(self, forest: Forest):
        self.forest = forest
        self._features = forest.features()
        n_siblings = np.where(
            forest.parent < 0, 1, np.bincount(forest.parent + 1)[forest.parent + 1]
        )
        vote_weights = np.exp(
            forest.above(np.log(np.minimum(_VOTES_PER_PARENT / n_siblings, 1)))
        )
        self._voting = self._features * vote_weights[:, None].astype(np.float32)

    def marginals(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the edge marginals and the parent-to-child transition log-probabilities."""
        weights = weights.astype(np.float32)
        scores = np.tensordot(
            self._features, weights[:, :_N_STATES] + weights[:, None, _N_STATES], 1
        )
        scores = np.where(_ALLOWED_TRANSITIONS, scores, -np.inf)
        transitions = scores - np.logaddexp.reduce(scores, axis=2, keepdims=True)
        return (
            compute_edge_marginals(
                self.forest, transitions + (self._voting @ weights[:, -1])[:, :, None]
            ),
            transitions,
        )

    def gradient(self, weights: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Return the gradient of the negative log-likelihood of ``states`` with respect to ``weights``."""
        errors, transitions = self.marginals(weights)
        parent = self.forest.parent
        errors[
            np.arange(len(states)), np.where(parent < 0, FRAME, states[parent]), states
        ] -= 1
        parent_errors = errors.sum(2)
        transition_grad = np.tensordot(
            self._features.T,
            errors - parent_errors[:, :, None] * np.exp(transitions),
            1,
        )
        return np.hstack(
            [
                transition_grad,
                transition_grad.sum(1, keepdims=True),
                (self._voting.T @ parent_errors)[:, None],
            ]
        )


@dataclass(frozen=True)
class ContentModel:
    """A CRF with five weights per feature and state: one per parent state, one shared, and one for the vote."""

    weights: np.ndarray

    def content_marginals(self, forest: Forest) -> np.ndarray:
        """Return each node's marginal probability of being content."""
        return _ForestFeatures(forest).marginals(self.weights)[0][:, :, CONTENT].sum(1)

    def main_text(self, html: Column | str, min_probability: float = 0.5) -> Column:
        """Extract all text blocks with a content probability of at least ``min_probability``, in document order.

        Character references are decoded, whitespace is trimmed and collapsed, and blocks are joined with a single
        space. Null, empty and content-free pages return an empty string. Malformed, deeply nested and very long
        pages are supported. Rows are processed independently, so duplicates and other columns have no effect.
        """

        def extract(pages: pa.Array) -> pa.Array:
            texts = []
            for batch in iter_text_slices(pages):
                forest = Forest.parse(batch.to_pylist())
                content_nodes = np.flatnonzero(
                    (self.content_marginals(forest) >= min_probability)
                    & (forest.n_chars > 0)
                )
                blocks_by_page = np.split(
                    forest.texts[content_nodes],
                    np.searchsorted(content_nodes, forest.levels[0][1:]),
                )
                texts.append(pa.array(map(" ".join, blocks_by_page), pa.string()))
            return pa.concat_arrays(texts)

        return F.arrow_udf(extract, "string")(
            (F.col(html) if isinstance(html, str) else html).cast("string")
        )


def fit_content_model(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> ContentModel:
    """Fit the model by maximum likelihood on at most ``max_pages`` labelled pages (``page_id``, ``html``).

    Labels come from the ``data-label`` attribute (``content`` or ``boilerplate``) and apply to an element and its
    descendants. Unlabelled parts are boilerplate. ``page_layouts.generate_synthetic_pages`` builds such pages from
    any corpus. Null pages are treated as empty, and an empty DataFrame produces a model that extracts nothing.
    """
    pages = collect_sample(labelled_pages, "page_id", max_pages)[
        "html"
    ].to_pylist() or [None]
    forests = [
        Forest.parse(pages[start : start + _PAGES_PER_STEP])
        for start in range(0, len(pages), _PAGES_PER_STEP)
    ]
    batches = cycle(
        [(_ForestFeatures(forest), get_labelled_states(forest)) for forest in forests]
    )

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        features, states = next(batches)
        return features.gradient(weights, states) + _L2_PENALTY * weights

    initial_weights = np.zeros(
        (forests[0].features().shape[1], _N_STATES + 2, _N_STATES)
    )
    return ContentModel(
        minimise_with_adam(compute_gradient, initial_weights, n_steps=250, rate=0.15)
    )

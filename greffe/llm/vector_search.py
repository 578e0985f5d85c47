"""Shared vector search utilities: probe bounded candidate shards with query blocks and merge the top-k results.

Both vector searches run in two passes. Each query first probes its most promising shard to get a lower bound
(``floor``) on its result scores. It then probes only the shards that could contain a score above that bound.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greffe.llm.texts import Ragged
from greffe.operators.keyed import lookup
from greffe.operators.ordered import get_top_n_per_group
from greffe.sources.workspace import broadcast_if_small

SHARD_ROWS = 8192
BLOCK_ROWS = 4096


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` (as doubles) for rows with a non-null id and a finite, null-free ``embedding``.

    Rows are deduplicated by id, keeping the lexicographically smallest vector.
    """
    vectors = embeddings.selectExpr(
        "CAST(vec_id AS bigint)", "CAST(embedding AS array<double>) AS vector"
    )
    valid_vectors = vectors.filter(
        "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf'))"
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def as_matrices(*columns: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices of equal width, zero-padding shorter vectors."""
    vectors = [Ragged.from_lists(column) for column in columns]
    width = max(ragged.lengths.max(initial=1) for ragged in vectors)
    matrices = [
        np.zeros((len(ragged.lengths), width), ragged.values.dtype)
        for ragged in vectors
    ]
    for matrix, ragged in zip(matrices, vectors):
        matrix[np.arange(width) < ragged.lengths[:, None]] = ragged.values
    return matrices


class TopKAccumulator:
    """Tracks, for each query in a block, the top ``k`` candidates that meet its lower bound. The lower id wins ties."""

    def __init__(self, query_ids: np.ndarray, lower_bounds: np.ndarray, k: int):
        self._query_ids = query_ids
        self._scores = np.repeat(lower_bounds[:, None], k, axis=1)
        self._ids = np.full(self._scores.shape, np.iinfo(np.int64).max)
        self._n_offered = np.zeros(len(lower_bounds), np.int64)

    def thresholds(self, query_indices: np.ndarray) -> np.ndarray:
        """Return the minimum score needed to enter the top k of each given query."""
        return self._scores[query_indices, -1]

    def admits(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        """Return a mask of candidates that would enter the top k, excluding self-matches. Input shapes broadcast."""
        min_scores = self.thresholds(query_indices)
        is_better = (scores > min_scores) | (scores == min_scores) & (
            ids <= self._ids[query_indices, -1]
        )
        return is_better & (ids != self._query_ids[query_indices])

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        accepted = self.admits(query_indices, ids, scores)
        updated, n_new = np.unique(query_indices[accepted], return_counts=True)
        k = self._ids.shape[1]
        query_indices = np.append(np.repeat(updated, k), query_indices[accepted])
        ids = np.append(self._ids[updated], ids[accepted])
        scores = np.append(self._scores[updated], scores[accepted])
        order = np.lexsort((ids, -scores, query_indices))
        top_k_indices = order[
            np.searchsorted(query_indices[order], updated)[:, None] + np.arange(k)
        ]
        self._ids[updated], self._scores[updated] = (
            ids[top_k_indices],
            scores[top_k_indices],
        )
        self._n_offered[updated] += n_new

    def to_table(self) -> pa.Table:
        filled = np.nonzero(np.arange(self._ids.shape[1]) < self._n_offered[:, None])
        columns = [self._query_ids[filled[0]], self._ids[filled], self._scores[filled]]
        return pa.table(columns, ["query_id", "vec_id", "score"])


def search_shards(
    probes: DataFrame,
    shards: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], pa.Table],
    block_rows: int,
) -> DataFrame:
    """Call ``search_fn(probes, candidates)`` for each shard and each block of about ``block_rows`` of its probes.

    ``probes`` has ``shard``, ``query_id``, ``vector`` and ``floor``; ``shards`` has ``shard``, ``vec_id`` and
    ``vector``. Each shard is replicated once per block, and shards with no probes are skipped.
    """
    n_blocks = broadcast_if_small(
        probes.groupBy("shard").agg(F.ceil(F.count("*") / block_rows).alias("n_blocks"))
    )
    queries = lookup(probes, n_blocks, ["shard"]).selectExpr(
        "shard AS visited",
        "pmod(hash(query_id), n_blocks) AS block",
        "query_id",
        "vector AS query",
        "floor",
    )
    candidates = lookup(shards, n_blocks, ["shard"], "inner").selectExpr(
        "shard", "explode(sequence(0, n_blocks - 1)) AS block", "vec_id", "vector"
    )
    schema = f"query_id bigint, vec_id bigint, score {dict(probes.dtypes)['floor']}"
    return (
        queries.groupBy("visited", "block")
        .cogroup(candidates.groupBy("shard", "block"))
        .applyInArrow(search_fn, schema)
    )


def get_top_k_per_query(results: DataFrame, k: int) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k``. The lower id wins ties."""
    return get_top_n_per_group(
        results, ["query_id"], [F.desc("score"), "vec_id"], k
    ).select("query_id", "rank", "vec_id", "score")


def tighten_lower_bounds(queries: DataFrame, results: DataFrame, k: int) -> DataFrame:
    """Raise ``floor`` to the k-th best score for each query that has ``k`` results from a single shard."""
    kth_scores = results.groupBy("query_id").agg(
        F.when(F.count("*") == k, F.min("score")).alias("worst")
    )
    return (
        queries.join(kth_scores, "query_id", "left")
        .withColumn("floor", F.coalesce("worst", "floor"))
        .drop("worst")
    )

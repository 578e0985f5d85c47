"""Approximate nearest neighbour search by cosine similarity, using random projections and a kd-tree (Sun et al., 2014).

For unit vectors at distance ``d``, the squared distance between their ``m``-dimensional Gaussian projections is
``d ** 2`` times a chi-square variable with ``m`` degrees of freedom. A search visits leaves in order of projected
distance and scores candidates on the original vectors. It stops early once the next leaf is far enough away that,
under this distribution, any point closer than the current k-th best has been visited with high probability.

The top levels of the tree are fitted on a sample and partition the vectors into shards. Each task builds the
remaining levels over its own shard.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greffe.llm.texts import lengths_to_offsets
from greffe.llm.training import collect_sample
from greffe.llm.vector_search import (
    BLOCK_ROWS,
    SHARD_ROWS,
    TopKAccumulator,
    as_matrices,
    get_top_k_per_query,
    filter_finite_vectors,
    tighten_lower_bounds,
    search_shards,
)
from greffe.sources.workspace import checkpoint, materialize

MAX_SAMPLE_SIZE = 65_536
_SAMPLE_PER_CELL = 16
_LEAF_ROWS, _QUERIES_AT_ONCE = 64, 128
_NO_LOWER_BOUND = -2.0
# Added to squared distances so that rounding error can't exclude an exact duplicate.
_EPSILON = 1e-12


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the inverse CDF of the chi-square distribution with ``dof`` degrees of freedom by bisection."""
    if probability >= 1:
        return math.inf

    def cdf(value: float) -> float:
        powers = (dof / 2 + n for n in range(200 + 4 * dof))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 100.0 + 4 * dof
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class KdTree:
    """A complete kd-tree with ``2 ** depth`` leaves. Each node splits at the median of its highest-variance axis."""

    def __init__(self, points: np.ndarray, depth: int):
        self._splits = []
        self.leaves = [np.arange(len(points))]
        self._lows, self._highs = (
            np.full((1, points.shape[1]), bound) for bound in (-np.inf, np.inf)
        )
        for _ in range(depth):
            axes = np.array([points[rows].var(0).argmax() for rows in self.leaves])
            sorted_leaves = (
                rows[np.argsort(points[rows, axis], kind="stable")]
                for rows, axis in zip(self.leaves, axes)
            )
            self.leaves = [
                half for rows in sorted_leaves for half in np.array_split(rows, 2)
            ]
            medians = points[[rows[0] for rows in self.leaves[1::2]], axes]
            self._lows, self._highs = self._lows.repeat(2, axis=0), self._highs.repeat(
                2, axis=0
            )
            left_children = 2 * np.arange(len(axes))
            self._highs[left_children, axes] = self._lows[left_children + 1, axes] = (
                medians
            )
            self._splits.append((axes, medians))

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        nodes = np.zeros(len(points), np.int64)
        for axes, medians in self._splits:
            nodes = 2 * nodes + (
                points[np.arange(len(points)), axes[nodes]] >= medians[nodes]
            )
        return nodes

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point (row) to each leaf's bounding box (column)."""
        dimensions = zip(points.T[:, :, None], self._lows.T, self._highs.T)
        return sum(
            (values - np.clip(values, lows, highs)) ** 2
            for values, lows, highs in dimensions
        )


@dataclass(frozen=True)
class GaussianProjection:
    """Gaussian random projection of normalised vectors. The same seed gives the same matrix in every task."""

    n_dimensions: int = 10
    seed: int = 0

    def apply(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rescaled vectors, their L2 norms and the projections of the normalised vectors.

        Each vector is first scaled by a power of two, which preserves cosines and prevents overflow when squaring.
        """
        vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(1, keepdims=True))[1])
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        matrix = np.random.default_rng(self.seed).standard_normal(
            (vectors.shape[1], self.n_dimensions)
        )
        # Round so that identical vectors fall on the same side of a split, whatever their row in the matrix product.
        return vectors, norms, np.round(vectors @ matrix / norms[:, None], 9)


def _squared_radius(cosines: np.ndarray, max_distortion: float) -> np.ndarray:
    """Convert cosine thresholds to squared search radii in projected space, allowing for ``max_distortion``."""
    return max_distortion * (np.maximum(2 - 2 * cosines, 0) + _EPSILON) + np.where(
        cosines == _NO_LOWER_BOUND, np.inf, 0
    )


def _search_shard(
    probes: pa.Table,
    shard: pa.Table,
    k: int,
    projection: GaussianProjection,
    max_distortion: float,
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    queries, vectors = as_matrices(probes["query"], shard["vector"])
    (queries, query_norms, query_points), (vectors, norms, points) = projection.apply(
        queries
    ), projection.apply(vectors)
    tree = KdTree(points, ((len(points) - 1) // _LEAF_ROWS).bit_length())
    ids = shard["vec_id"].to_numpy()
    # Leaf sizes differ by at most one and the first leaf has the maximum size. Pad smaller leaves with -1.
    leaves = np.array(
        [
            np.append(rows, [-1] * (len(tree.leaves[0]) - len(rows)))
            for rows in tree.leaves
        ],
        np.int64,
    )
    top_k = TopKAccumulator(
        probes["query_id"].to_numpy(), probes["floor"].to_numpy(), k
    )

    for start in range(0, len(queries), _QUERIES_AT_ONCE):
        leaf_distances = tree.squared_distances(
            query_points[start : start + _QUERIES_AT_ONCE]
        )
        query_indices = start + np.arange(len(leaf_distances))
        for next_leaf, next_distance in zip(
            np.argsort(leaf_distances, axis=1, kind="stable").T,
            np.sort(leaf_distances, axis=1).T,
        ):
            sq_radius = _squared_radius(top_k.thresholds(query_indices), max_distortion)
            is_active = next_distance <= sq_radius
            if not is_active.any():
                break
            active_queries, rows = (
                query_indices[is_active],
                leaves[next_leaf[is_active]],
            )
            deltas = points[rows] - query_points[active_queries, None]
            is_candidate = (
                np.einsum("ijk,ijk->ij", deltas, deltas) <= sq_radius[is_active, None]
            ) & (rows >= 0)
            query_rows = active_queries[np.nonzero(is_candidate)[0]]
            vector_rows = rows[is_candidate]
            cosines = np.einsum(
                "ij,ij->i", queries[query_rows], vectors[vector_rows]
            ) / (query_norms[query_rows] * norms[vector_rows])
            top_k.offer(query_rows, ids[vector_rows], cosines)
    return top_k.to_table()


def filter_nonzero_vectors(embeddings: DataFrame) -> DataFrame:
    """Apply ``filter_finite_vectors`` and drop zero and empty vectors, whose cosine similarity is undefined."""
    return filter_finite_vectors(embeddings).filter("exists(vector, x -> x != 0)")


class NeighbourIndex:
    """A nearest neighbour index over all nonzero vectors in ``embeddings`` (``vec_id``, ``embedding``).

    Only the cell boundaries are fitted on a sample, of at most ``max_sample`` projected points. A cell with more
    than ``shard_rows`` vectors, such as one with many duplicates, is hash-partitioned into several shards.

    Rows are excluded if the id is null or the vector is null, empty, zero or has a null or non-finite component.
    Rows are deduplicated by id. Shorter vectors are zero-padded, and other columns are ignored.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        projection: GaussianProjection = GaussianProjection(),
        shard_rows: int = SHARD_ROWS,
        max_sample: int = MAX_SAMPLE_SIZE,
    ):
        def project(vectors: pa.Array) -> pa.Array:
            return pa.array(
                list(projection.apply(*as_matrices(vectors))[2]), pa.list_(pa.float64())
            )

        vectors = materialize(filter_nonzero_vectors(embeddings))
        n_rows = max(vectors.count(), 1)
        projected = vectors.select(
            "vec_id", F.arrow_udf(project, "array<double>")("vector").alias("point")
        )
        (points,) = as_matrices(
            collect_sample(projected, "vec_id", max_sample, max_sample / n_rows)[
                "point"
            ]
        )
        depth = min(
            (n_rows - 1) // shard_rows, len(points) // (2 * _SAMPLE_PER_CELL)
        ).bit_length()
        self._projection = projection
        self._tree = KdTree(points, depth)
        vectors_with_cell = materialize(vectors.withColumn("cell", self._home_cell()))
        cells = vectors_with_cell.groupBy("cell").agg(
            F.ceil(F.count("*") / shard_rows).alias("n_parts")
        )
        # Small enough to broadcast: one row per leaf, and the tree has far fewer leaves than the sample has rows.
        self._cells = F.broadcast(checkpoint(cells))
        self._shards = vectors_with_cell.join(self._cells, "cell").withColumn(
            "shard", _shard_id("vec_id")
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = 0.97,
        block_rows: int = BLOCK_ROWS,
    ) -> DataFrame:
        """Return the approximate ``k`` nearest neighbours of each query, or all indexed vectors if there are fewer.

        Queries are filtered the same way as indexed rows. The result has ``query_id``, a 1-based ``rank``,
        ``vec_id`` and the exact cosine similarity as ``score``. The query's own id is excluded, ties are broken by
        lowest id, and empty input returns no rows. Each true neighbour is found with probability at least
        ``confidence``; a value of 1 makes the search exhaustive.
        """
        projection, tree = self._projection, self._tree
        max_distortion = chi_square_quantile(confidence, projection.n_dimensions)

        def search_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
            return _search_shard(probes, shard, k, projection, max_distortion)

        def find_candidate_cells(vectors: pa.Array, lower_bounds: pa.Array) -> pa.Array:
            points = projection.apply(*as_matrices(vectors))[2]
            sq_radius = _squared_radius(lower_bounds.to_numpy(), max_distortion)
            batches = (
                slice(start, start + _QUERIES_AT_ONCE)
                for start in range(0, len(points), _QUERIES_AT_ONCE)
            )
            in_radius = np.vstack(
                [
                    tree.squared_distances(points[rows]) <= sq_radius[rows, None]
                    for rows in batches
                ]
            )
            return pa.ListArray.from_arrays(
                lengths_to_offsets(in_radius.sum(1)), np.nonzero(in_radius)[1]
            )

        valid_queries = filter_nonzero_vectors(queries).selectExpr(
            "vec_id AS query_id", "vector", f"{_NO_LOWER_BOUND}d AS floor"
        )
        queries_with_cell = valid_queries.withColumn("cell", self._home_cell()).join(
            self._cells, "cell", "left"
        )
        valid_queries = materialize(
            queries_with_cell.select(
                "query_id", "vector", "floor", _shard_id("query_id").alias("home")
            )
        )
        initial_probes = valid_queries.filter("home IS NOT NULL").withColumnRenamed(
            "home", "shard"
        )
        initial_results = materialize(
            search_shards(initial_probes, self._shards, search_shard, block_rows)
        )

        candidate_cells = F.arrow_udf(find_candidate_cells, "array<bigint>")(
            "vector", "floor"
        )
        remaining_probes = (
            materialize(
                tighten_lower_bounds(valid_queries, initial_results, k).withColumn(
                    "cells", candidate_cells
                )
            )
            .withColumn("cell", F.explode("cells"))
            .join(self._cells, "cell")
            .withColumn(
                "shard",
                F.expr(
                    "explode(sequence(shiftleft(cell, 32), shiftleft(cell, 32) + n_parts - 1))"
                ),
            )
            .filter("NOT shard <=> home")
        )
        return get_top_k_per_query(
            initial_results.union(
                search_shards(remaining_probes, self._shards, search_shard, block_rows)
            ),
            k,
        )

    def _home_cell(self) -> Column:
        projection, tree = self._projection, self._tree

        def assign_cells(vectors: pa.Array) -> pa.Array:
            return pa.array(tree.leaf_of(projection.apply(*as_matrices(vectors))[2]))

        return F.arrow_udf(assign_cells, "bigint")("vector")


def _shard_id(id_column: str) -> Column:
    return F.expr(f"shiftleft(cell, 32) + pmod(xxhash64({id_column}), n_parts)")


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` neighbours present in ``retrieved``, or 1 if ``ground_truth`` is empty."""
    n_expected = ground_truth.count()
    return (
        ground_truth.join(retrieved, ["query_id", "vec_id"], "left_semi").count()
        / n_expected
        if n_expected
        else 1.0
    )

"""Exact top-k maximum inner product search with vectors bucketed by norm (Teflioudi, Gemulla and Mykytiuk, 2015).

An inner product equals the product of the two norms and the cosine similarity. A query's current k-th best score
and a bucket's largest norm therefore give a minimum cosine for any result from that bucket. If it exceeds 1, the
bucket and all buckets with smaller norms are pruned. If it is close to 1, only vectors near the query in every
coordinate can qualify, and these are found with sorted lists. Otherwise, candidates are pruned by norm alone.
The remaining candidates are verified by computing the exact inner product.

Vectors are integer-valued, so scores and ties don't depend on summation order.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greffe.llm.texts import concat_ranges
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
from greffe.operators.keyed import lookup
from greffe.operators.ordered import with_row_number
from greffe.sources.workspace import broadcast_if_small, materialize

COORDINATE_PRUNING_THRESHOLD = 0.95
_BUCKET_ROWS = 256
_MIN_BUCKET_ROWS = 32
_LENGTH_RATIO = 0.9
_N_FOCUS_COORDINATES = 4
_PAIRS_PER_PRODUCT = 8192
_NO_LOWER_BOUND = -(2**63 - 1)
# Bounds are computed in floating point, so relax them by a tolerance well above the rounding error.
_EPSILON = 1e-6


def quantize(embeddings: DataFrame, scale: float) -> DataFrame:
    """Apply ``filter_finite_vectors`` and return ``vec_id`` with ``vector`` quantized to ``floor(scale * x)``."""
    return filter_finite_vectors(embeddings).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale))
    )


def bucket_by_length(norms: np.ndarray) -> list[slice]:
    """Split descending norms into buckets of bounded size, starting a new bucket when the norm drops by 10%."""
    buckets, start, negated_norms = [], 0, -norms
    while start < len(norms):
        stop = np.searchsorted(
            negated_norms, _LENGTH_RATIO * negated_norms[start], "right"
        )
        buckets.append(
            slice(
                start,
                int(np.clip(stop, start + _MIN_BUCKET_ROWS, start + _BUCKET_ROWS)),
            )
        )
        start = buckets[-1].stop
    return buckets


def prune_by_coordinates(
    queries: np.ndarray, bucket: np.ndarray, min_cosines: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query and bucket row indices of the pairs that may meet the query's minimum cosine.

    All vectors must have unit norm. If two vectors are within a given angle of each other, their angles to any axis
    differ by at most that much. This allows a range scan of the bucket, sorted on the query's largest-magnitude
    coordinate. The matches are then filtered on the next largest coordinates.
    """
    focus_axes = np.argsort(-np.abs(queries), axis=1)[:, :_N_FOCUS_COORDINATES]
    angles = np.arccos(np.take_along_axis(queries, focus_axes, axis=1).clip(-1, 1))
    max_angle = np.arccos((min_cosines - _EPSILON).clip(-1, 1))[:, None]
    lower = np.cos(np.minimum(angles + max_angle, np.pi)) - _EPSILON
    upper = np.cos(np.maximum(angles - max_angle, 0)) + _EPSILON
    pairs = []
    for axis in np.unique(focus_axes[:, 0]):
        query_rows = np.flatnonzero(focus_axes[:, 0] == axis)
        order = np.argsort(bucket[:, axis])
        starts, stops = np.searchsorted(
            bucket[order, axis], [lower[query_rows, 0], upper[query_rows, 0]]
        )
        query = np.repeat(query_rows, stops - starts)
        row = order[concat_ranges(starts, stops - starts)]
        values = bucket[row[:, None], focus_axes[query]]
        pairs.append(
            np.array([query, row])[
                :, ((lower[query] <= values) & (values <= upper[query])).all(1)
            ]
        )
    return tuple(np.hstack(pairs))


def _search_shard(
    query_batch: pa.Table, shard: pa.Table, k: int, coordinate_threshold: float
) -> pa.Table:
    queries, vectors = as_matrices(query_batch["query"], shard["vector"])
    query_norms, norms = np.linalg.norm(queries, axis=1), np.linalg.norm(
        vectors, axis=1
    )
    ids = shard["vec_id"].to_numpy()
    order = np.lexsort((ids, -norms))
    ids, vectors, norms = ids[order], vectors[order], norms[order]
    score_bound = query_norms.max() * norms[0]
    if score_bound >= 2**63 * (1 - _EPSILON):
        raise OverflowError(
            "the vectors are too long for their products to fit in 64 bits"
        )
    # Use float64 when it represents the sums exactly, since it multiplies much faster than int64.
    exact_dtype = np.float64 if score_bound < 2**52 else np.int64
    top_k = TopKAccumulator(
        query_batch["query_id"].to_numpy(), query_batch["floor"].to_numpy(), k
    )

    def scan_by_norm(
        query_rows: np.ndarray, bucket: slice, min_cosines: np.ndarray
    ) -> None:
        meets_min_norm = (
            norms[bucket] >= (min_cosines.min() - _EPSILON) * norms[bucket.start]
        )
        rows = bucket.start + np.flatnonzero(meets_min_norm)
        scores = (
            queries[query_rows].astype(exact_dtype)
            @ vectors[rows].astype(exact_dtype).T
        ).astype(np.int64)
        query, row = np.nonzero(top_k.admits(query_rows[:, None], ids[rows], scores))
        top_k.offer(query_rows[query], ids[rows[row]], scores[query, row])

    def scan_by_coordinates(
        query_rows: np.ndarray, bucket: slice, min_cosines: np.ndarray
    ) -> None:
        unit_vectors = vectors[bucket] / np.maximum(norms[bucket, None], 1)
        pairs = prune_by_coordinates(
            queries[query_rows] / query_norms[query_rows, None],
            unit_vectors,
            min_cosines,
        )
        for start in range(0, len(pairs[0]), _PAIRS_PER_PRODUCT):
            query, row = (
                indices[start : start + _PAIRS_PER_PRODUCT] for indices in pairs
            )
            query, row = query_rows[query], bucket.start + row
            top_k.offer(
                query, ids[row], np.einsum("ij,ij->i", queries[query], vectors[row])
            )

    active = np.arange(len(queries))
    for bucket in bucket_by_length(norms):
        upper_bounds = query_norms[active] * norms[bucket.start]
        thresholds = top_k.thresholds(active)
        can_match = thresholds <= upper_bounds * (1 + _EPSILON)
        active, min_cosines = (
            active[can_match],
            (thresholds / np.maximum(upper_bounds, 1))[can_match],
        )
        for scan, mask in (
            (scan_by_norm, min_cosines <= coordinate_threshold),
            (scan_by_coordinates, min_cosines > coordinate_threshold),
        ):
            if mask.any():
                scan(active[mask], bucket, min_cosines[mask])
    return top_k.to_table()


def find_top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    coordinate_threshold: float = COORDINATE_PRUNING_THRESHOLD,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the exact top ``k`` candidates by inner product for each query, or all of them if there are fewer.

    Both inputs must match the output of ``quantize``, which drops nulls, non-finite vectors, duplicate ids and
    extra columns. The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. A candidate with the
    same id as the query is excluded, and ties are broken by lowest id. Vectors are zero-padded, so an empty vector
    scores 0. The result is empty if either input is. The job fails if a product of norms could overflow 64 bits.

    Coordinate pruning is used when the minimum cosine exceeds ``coordinate_threshold``, which must be positive.
    Shards are range-partitioned by norm, so a query is never shuffled to a shard whose norms are all too small.
    """

    def search(query_batch: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_batch, shard, k, coordinate_threshold)

    norm = F.expr(
        "sqrt(aggregate(vector, 0d, (total, x) -> total + pow(x, 2))) AS length"
    )
    ranked = with_row_number(
        materialize(candidates.select("vec_id", "vector", norm)),
        [],
        [F.desc("length"), "vec_id"],
    )
    shards = ranked.withColumn("shard", F.expr(f"(position - 1) DIV {shard_rows}"))
    probes = queries.select(
        F.col("vec_id").alias("query_id"),
        "vector",
        norm,
        F.lit(_NO_LOWER_BOUND).alias("floor"),
    )
    probes = materialize(probes.withColumn("shard", F.lit(0).cast("long")))
    results = search_shards(probes, shards, search, block_rows)

    if last_shard := shards.agg(F.max("shard")).first()[0]:
        results = materialize(results)
        max_norms = broadcast_if_small(
            shards.groupBy("shard").agg(F.max("length").alias("longest"))
        )
        remaining_probes = tighten_lower_bounds(probes, results, k).withColumn(
            "shard", F.expr(f"explode(sequence(1L, {last_shard}L))")
        )
        eligible_probes = lookup(remaining_probes, max_norms, ["shard"]).filter(
            F.col("floor") <= F.expr("length * longest") * (1 + _EPSILON)
        )
        results = results.union(
            search_shards(eligible_probes, shards, search, block_rows)
        )
    return get_top_k_per_query(results, k)

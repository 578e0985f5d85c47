"""Test inner product search and nearest neighbour search against brute-force results."""

import math

import numpy as np
import pytest

from greffe.llm.inner_products import (
    prune_by_coordinates,
    quantize,
    find_top_inner_products,
)
from greffe.llm.neighbours import KdTree, NeighbourIndex, chi_square_quantile, recall
from tests.llm.support import make_embeddings_df
from tests.support import collect_sorted_rows

INVALID_VECTORS = [
    (9000, None),
    (9010, [1.0, None]),
    (9020, [math.nan]),
    (9030, [-math.inf, 1.0]),
    (None, [1.0]),
]


@pytest.fixture(scope="module")
def vectors():
    """Return tightly clustered vectors with widely varying norms, a third of which are identical."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(40, 12))[rng.integers(40, size=600)] + 0.1 * rng.normal(
        size=(600, 12)
    )
    points *= rng.choice([0.05, 0.5, 1, 1, 1], size=(600, 1))
    points[::3] = points[0]
    return dict(enumerate(points.tolist(), start=-20)) | {
        1000: [0.0] * 12,
        1010: [],
        1020: [3.0, -1.0],
    }


def brute_force_search(vectors, score_fn, k):
    padded = {
        vec_id: np.array(vector + [0] * (12 - len(vector)))
        for vec_id, vector in vectors.items()
    }
    results = []
    for query_id in sorted(vec_id for vec_id in padded if vec_id % 10 == 0):
        ranked = sorted(
            (-score_fn(padded[query_id], vector), vec_id)
            for vec_id, vector in padded.items()
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return results


def product(a, b):
    return int(np.floor(64 * a) @ np.floor(64 * b))


def cosine(a, b):
    return a @ b / math.sqrt((a @ a) * (b @ b))


@pytest.mark.parametrize(
    ("shard_rows", "coordinate_cosine"), [(10_000, 0.5), (130, 0.95)]
)
def test_top_inner_products_are_exact_with_ties_and_invalid_rows(
    spark, vectors, shard_rows, coordinate_cosine
):
    df = quantize(
        make_embeddings_df(
            spark, [*vectors.items(), *INVALID_VECTORS, (0, vectors[0])]
        ),
        64,
    )
    result_df = find_top_inner_products(
        df.filter("vec_id % 10 = 0"),
        df,
        7,
        coordinate_cosine,
        shard_rows,
        block_rows=25,
    )
    assert collect_sorted_rows(result_df) == brute_force_search(vectors, product, 7)


def test_inner_products_are_exact_beyond_double_precision_with_fewer_than_k_candidates(
    spark,
):
    large = 2**30
    df = spark.createDataFrame(
        [(0, [large, 1]), (1, [large, 1]), (2, [large, 2])],
        "vec_id long, vector array<long>",
    )
    result_df = find_top_inner_products(df.filter("vec_id = 0"), df, 20)
    assert collect_sorted_rows(result_df) == [
        (0, 1, 2, large**2 + 2),
        (0, 2, 1, large**2 + 1),
    ]


def test_coordinate_pruning_removes_most_candidates_without_false_negatives():
    points = np.random.default_rng(1).normal(size=(550, 4))
    queries, bucket = np.split(
        points / np.linalg.norm(points, axis=1, keepdims=True), [50]
    )
    candidates = set(zip(*prune_by_coordinates(queries, bucket, np.full(50, 0.96))))
    assert set(zip(*np.nonzero(queries @ bucket.T >= 0.96))) <= candidates
    assert 0 < len(candidates) < 0.05 * 50 * 500


def test_exhaustive_neighbour_search_is_exact_with_ties_and_invalid_rows(
    spark, vectors
):
    df = make_embeddings_df(
        spark, [*vectors.items(), *INVALID_VECTORS, (0, vectors[0])]
    )
    index = NeighbourIndex(df, shard_rows=70)
    actual = collect_sorted_rows(
        index.search(df.filter("vec_id % 10 = 0"), 5, confidence=1, block_rows=25)
    )
    expected = brute_force_search(
        {vec_id: vector for vec_id, vector in vectors.items() if any(vector)}, cosine, 5
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


def test_recall_meets_threshold_on_random_vectors(spark):
    points = np.random.default_rng(2).normal(size=(3000, 64))
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    nearest = np.argsort(-unit_vectors[::20] @ unit_vectors.T, axis=1)[:, 1:6]
    expected = [
        (20 * query_index, vec_id)
        for query_index, vec_ids in enumerate(nearest.tolist())
        for vec_id in vec_ids
    ]
    df = make_embeddings_df(spark, list(enumerate(points.tolist())))
    result_df = NeighbourIndex(df, shard_rows=1000).search(
        df.filter("vec_id % 20 = 0"), 5
    )
    assert (
        recall(result_df, spark.createDataFrame(expected, "query_id long, vec_id long"))
        >= 0.95
    )


def test_returns_all_neighbours_when_fewer_than_k_regardless_of_magnitude(spark):
    df = make_embeddings_df(
        spark, [(0, [1e200, 0.0]), (1, [-1e-200, 0.0]), (2, [0.0, 2.0])]
    )
    assert collect_sorted_rows(
        NeighbourIndex(df).search(df.filter("vec_id = 0"), 5)
    ) == [(0, 1, 2, 0.0), (0, 2, 1, -1.0)]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_embeddings_df(spark, [])
    assert (
        find_top_inner_products(
            quantize(empty_df, 64), quantize(empty_df, 64), 3
        ).collect()
        == []
    )
    assert (
        NeighbourIndex(empty_df)
        .search(make_embeddings_df(spark, [(1, [1.0])]), 3)
        .collect()
        == []
    )


def test_kd_tree_leaf_distance_is_lower_bound_on_point_distance():
    points, targets = np.split(np.random.default_rng(3).normal(size=(120, 3)), [100])
    tree = KdTree(points, depth=4)
    assert all(
        (tree.leaf_of(points[indices]) == leaf).all()
        for leaf, indices in enumerate(tree.leaves)
    )
    lower_bounds = tree.squared_distances(targets)[:, tree.leaf_of(points)]
    assert (
        lower_bounds.any()
        and (lower_bounds <= ((targets[:, None] - points) ** 2).sum(2)).all()
    )


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(0.95, 1),
        chi_square_quantile(0.99, 10),
        chi_square_quantile(0.05, 7),
    ]
    assert quantiles == pytest.approx([3.8415, 23.2093, 2.1673], abs=1e-4)

"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

import random
from itertools import combinations

import pytest

from greffe.llm.jaccard import JaccardJoin, JoinSettings
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import collect_sorted_rows


def shingles(text):
    words = (text or "").lower().encode().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    chain_words = generate_text(rng, 400).split()
    base_words = generate_text(rng, 100).split()
    shared_prefix = generate_text(rng, 40)
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 7)]
    near_duplicates = [
        " ".join(base_words[:i] + ["changed"] + base_words[i + 1 :])
        for i in range(0, 100, 2)
    ]
    partial_overlaps = [f"{shared_prefix} {generate_text(rng, 40)}" for _ in range(40)]
    long_text = generate_text(rng, 30_000)
    # The first pair shares 4 of 5 shingles, exactly at the threshold; the second shares 3 of 4, just below it.
    borderline = [
        "a b c d e f g h",
        "a b c d e f g h i",
        "k l m n o p q",
        "k l m n o p q r",
    ]
    texts = (
        chain
        + near_duplicates
        + partial_overlaps
        + borderline
        + [long_text, f"{long_text} more", "Two  words", "two\nWORDS"]
    )
    texts += [near_duplicates[0]] * 60 + EDGE_CASE_TEXTS * 2
    documents = list(zip(rng.sample(range(-50, 1000), len(texts)), texts))
    return [*documents, documents[0]]


@pytest.mark.parametrize(
    "settings",
    [JoinSettings(), JoinSettings(recall=0.9999, small_bucket=20, cell_shingles=3000)],
    ids=["small buckets", "split and tiled"],
)
def test_groups_and_pairs_match_brute_force(spark, rows, settings):
    shingle_sets = [
        (doc_id, shingles(text))
        for doc_id, text in sorted(rows, key=lambda row: row[0])
    ]
    first_id_by_set = {}
    for doc_id, shingle_set in shingle_sets:
        first_id_by_set.setdefault(shingle_set or doc_id, doc_id)
    scored_pairs = [
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if not x.isdisjoint(y)
    ]
    edges = [pair for pair in scored_pairs if pair[2] >= 0.8]
    component_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    while unmerged_edges := [
        (a, b) for a, b, _ in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )

    def count_matches(shingle_set):
        return sum(
            len(shingle_set & other) / len(shingle_set | other) >= 0.8
            for _, other in shingle_sets
            if not shingle_set.isdisjoint(other)
        )

    join = JaccardJoin(make_documents_df(spark, [*rows, (None, rows[0][1])]), settings)
    expected = [
        (
            doc_id,
            component_ids[doc_id],
            max(count_matches(shingle_set) - 1, 0),
            first_id_by_set[shingle_set or doc_id],
        )
        for doc_id, shingle_set in shingle_sets
    ]
    assert collect_sorted_rows(join.groups()) == expected
    representative_ids = set(first_id_by_set.values())
    assert collect_sorted_rows(join.pairs()) == sorted(
        {
            edge
            for edge in edges
            if edge[0] != edge[1] and {*edge[:2]} <= representative_ids
        }
    )


@pytest.mark.parametrize(
    ("given", "expected"), [([], []), ([(1, "alone")], [(1, 1, 0, 1)])]
)
def test_handles_empty_and_single_row_tables(spark, given, expected):
    assert (
        collect_sorted_rows(JaccardJoin(make_documents_df(spark, given)).groups())
        == expected
    )


def test_run_count_grows_with_recall_and_set_count_and_unreachable_recall_raises():
    defaults = JoinSettings()
    assert [
        defaults.depth(n_sets) for n_sets in (0, 1024, 1025, 10**6, 10**12)
    ] == [1, 1, 2, 6, 12]
    assert (
        1
        == JoinSettings(threshold=1).n_runs(8)
        < defaults.n_runs(1)
        < defaults.n_runs(8)
    )
    assert defaults.n_runs(8) < JoinSettings(recall=0.9999).n_runs(8)
    with pytest.raises(ValueError, match="out of reach"):
        JoinSettings(recall=1 - 1e-12).n_runs(8)

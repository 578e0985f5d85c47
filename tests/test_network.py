"""Test network analytics against brute-force results on graphs with hubs, chains and cycles. Names are fictional."""

import random
from itertools import combinations

import numpy as np
import pytest

from greffe.analytics import network
from greffe.operators.graph import (
    connected_components,
    find_reachable_sinks,
    shortest_paths,
    generate_tiled_pairs,
)
from greffe.plans.network import director_identity_resolution
from greffe.sources.table import Table
from tests.support import (
    make_timestamp,
    make_input_df,
    page,
    collect_sorted_rows,
    write_inputs,
)


def make_members_df(spark, boards):
    return spark.createDataFrame(
        [(enterprise, sorted(board)) for enterprise, board in boards.items()],
        "enterprise string, persons array<string>",
    )


@pytest.fixture(scope="module")
def boards():
    rng = random.Random(3)
    boards = {
        f"{index:03d}": {f"p{rng.randrange(400)}" for _ in range(rng.choice([1, 2, 4]))}
        for index in range(240)
    }
    for enterprise in rng.sample(sorted(boards), 80):
        boards[enterprise].add("hub")
    for enterprise in rng.sample(sorted(boards), 25):
        boards[enterprise].add("second hub")
    return boards | {"big": {f"p{index}" for index in range(150)}, "alone": {"hermit"}}


def test_interlocks_match_brute_force(spark, boards):
    expected = [
        (
            a,
            b,
            len(boards[a] & boards[b]),
            len(boards[a] & boards[b]) / len(boards[a] | boards[b]),
        )
        for a, b in combinations(sorted(boards), 2)
        if len(boards[a] & boards[b]) >= 2
    ]
    assert (
        collect_sorted_rows(
            network.find_board_interlocks(make_members_df(spark, boards))
        )
        == expected
    )


def test_hub_director_alone_creates_no_interlocks(spark):
    members_df = spark.range(100_000).selectExpr(
        "string(id) AS enterprise", "array('hub', string(id div 2)) AS persons"
    )
    assert network.find_board_interlocks(members_df).count() == 50_000


def test_pagerank_is_within_one_percent_of_exact_solution(spark, boards):
    actual = collect_sorted_rows(
        network.compute_pagerank(make_members_df(spark, boards)),
        "node",
        "degree",
        "score",
    )
    node_index = {node: index for index, (node, _, _) in enumerate(actual)}
    adjacency = np.zeros((len(node_index), len(node_index)))
    for enterprise, board in boards.items():
        for person in board:
            adjacency[node_index[enterprise], node_index[person]] = adjacency[
                node_index[person], node_index[enterprise]
            ] = 1
    degrees = adjacency.sum(axis=0)
    expected = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * adjacency / degrees,
        np.full(len(node_index), 0.15 / len(node_index)),
    )
    assert [row[1] for row in actual] == degrees.tolist()
    assert [row[2] for row in actual] == pytest.approx(expected, rel=0.01)


def test_connected_components_merge_long_chains_across_partitions(spark):
    nodes = random.Random(1).sample(range(900), 900)
    chains = [nodes[:700], nodes[700:898], nodes[898:]]
    edges_df = spark.createDataFrame(
        [pair for chain in chains for pair in zip(chain, chain[1:])], "a int, b int"
    )
    expected = sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
    assert (
        collect_sorted_rows(connected_components(edges_df.repartition(16))) == expected
    )


def test_shortest_paths_in_directed_cycle(spark):
    edges_df = spark.createDataFrame(
        [(node, (node + 1) % 20) for node in range(20)] + [(3, 3)],
        "source int, target int",
    )
    assert collect_sorted_rows(shortest_paths(edges_df)) == [
        (a, b, (b - a) % 20) for a in range(20) for b in range(20) if a != b
    ]


@pytest.fixture
def appended_rows(monkeypatch):
    """Record the number of rows written by each `Table.append` call in an iterative job."""
    row_counts, original_append = [], Table.append

    def append_and_count(table, rows):
        row_counts.append(original_append(table, rows).last_written().count())
        return table

    monkeypatch.setattr(Table, "append", append_and_count)
    return row_counts


def test_reachable_sinks_append_few_rows_for_chains_cycles_and_branches(
    spark, appended_rows
):
    chain = [(node + 1, node) for node in range(1499)]
    cycle = [(2000 + node, 2000 + (node + 1) % 500) for node in range(500)] + [
        (2600, 2000)
    ]
    branches = [
        (3000, 1499),
        (3000, 5000),
        (3000, 2000),
        (3001, 3000),
        (3002, 3001),
        (3002, 3003),
        (3003, 3002),
        (7, 7),
    ]
    sinks_df = find_reachable_sinks(
        spark.createDataFrame(chain + cycle + branches, "source int, target int")
    )
    multi_sink_pairs = [
        (node, sink) for node in range(3000, 3004) for sink in (0, 5000)
    ]
    assert collect_sorted_rows(sinks_df) == [
        *((node, 0) for node in range(1500)),
        *multi_sink_pairs,
        (5000, 5000),
    ]
    assert sum(appended_rows) == 6


def test_tiles_cover_each_pair_once(spark):
    members_df = spark.createDataFrame(
        [(item < 30, item) for item in range(31)], "key boolean, item int"
    )
    assert collect_sorted_rows(
        generate_tiled_pairs(members_df, ["key"], "item", tile_size=7)
    ) == list(combinations(range(30), 2))


def test_nearest_stopped_company_breaks_ties_by_lowest_enterprise_number(spark):
    chain = {
        f"000000000{index}": {f"p{index}", f"p{index + 1}"} for index in range(5)
    } | {"apart": {"q"}}
    enterprises_df = make_input_df(
        spark,
        "enterprise",
        [("0000.000.000", "ST"), ("0000.000.004", "ST"), ("0000.000.002", "st")],
    )
    actual = collect_sorted_rows(
        network.compute_distance_to_stopped(
            make_members_df(spark, chain), enterprises_df
        )
    )
    assert [(hops, origin and origin[-1]) for _, hops, origin in actual] == [
        (0, "0"),
        (1, "0"),
        (2, "0"),
        (1, "4"),
        (0, "4"),
        (None, None),
    ]


def test_distance_to_stopped_traverses_long_chain_and_writes_each_company_once(
    spark, appended_rows
):
    chain = {f"{index:010d}": {f"p{index}", f"p{index + 1}"} for index in range(36)}
    distances_df = network.compute_distance_to_stopped(
        make_members_df(spark, chain),
        make_input_df(spark, "enterprise", [("0000.000.000", "ST")]),
    )
    assert [hops for _, hops, _ in collect_sorted_rows(distances_df)] == list(range(36))
    assert sum(appended_rows) == 36


def test_identity_resolution_merges_name_variants_and_separates_namesakes(
    spark, tmp_path
):
    # One tuple per company: (zipcode, board, ground-truth identity of the first director).
    companies = [
        ("1000", ["Van Dermeulen, Zoé", "Claes, Luc"], "first"),
        ("1000", ["VANDERMEULEN, Zoe"], "first"),
        ("1000", ["Vandermuelen, Zoé"], "first"),
        ("9000", ["Van Dermeulen, Zoé", "Claes, Luc"], "first"),
        ("8000", ["Van Dermeulen, Zoé", "0000.000.003"], "first"),
        ("4000", ["Van Dermeulen, Zoé", "Aerts, Zoé"], "namesake"),
        ("1000", ["Van Dermeulen, Luc"], "relative"),
        (None, ["Van Dermeulen, Zoé"], "unplaced"),
        ("5000", ["Xhonneux, Ysaline"], "rare"),
        ("5300", ["Xhonneux, Ysaline"], "rare"),
        (
            "4500",
            ["Van Dermeulen, Zoé", *(f"Other{index}, Zoé" for index in range(10))],
            "common name nearby",
        ),
        ("2000", ["Dupont, Alex"], "short"),
        ("3000", ["Dupond, Alex", "0000.000.011"], "short"),
        ("6000", ["Dupont, Alx", "0000.000.011"], "short"),
        ("2000", ["Dumont, Alex"], "short neighbour"),
        ("7000", ["Dupont, Alexa", "0000.000.011"], "short relative"),
    ]
    data_dir = write_inputs(
        tmp_path,
        address=[
            (index, f"0000.000.{index:03d}", "REGO", zipcode)
            for index, (zipcode, _, _) in enumerate(companies)
        ],
        registry_page=[
            (index, f"{index:010d}", make_timestamp(0), page(directors=board))
            for index, (_, board, _) in enumerate(companies)
        ],
    )
    resolved = (
        director_identity_resolution(spark, data_dir)
        .filter("position = 1")
        .orderBy("enterprise")
        .collect()
    )
    actual = [row.person_id for row in resolved]
    expected = [person for _, _, person in companies]
    assert [actual.index(person) for person in actual] == [
        expected.index(person) for person in expected
    ]
    assert (resolved[3].evidence, resolved[3].n_enterprises) == (
        ["colleague", "group"],
        5,
    )

"""Graph algorithms on edge tables. Every iteration is checkpointed, and adjacency lists are never collected."""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greffe.operators.keyed import lookup
from greffe.sources.table import create_scratch_table
from greffe.sources.workspace import checkpoint, checkpoint_pass, materialize

# Number of edges a task contracts in memory at a time, and the tile side length for pair generation.
CONTRACTION_ROWS = 1_000_000
TILE_SIZE = 1_000


def find_local_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to ``n_nodes`` - 1 of an in-memory graph with the smallest node in their component."""
    root = np.arange(n_nodes)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _contract_locally(edges: DataFrame, chunk_rows: int) -> DataFrame:
    """Contract each chunk of a partition's edges into stars rooted at their smallest nodes (a map-side combine)."""

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = pa.concat_arrays(
            [batch[column] for column in ("high", "low") for batch in chunk]
        )
        nodes = pc.unique(endpoints).sort()
        high, low = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
        root = find_local_components(len(nodes), high, low)
        return pa.record_batch({"high": nodes, "low": nodes.take(root)}).filter(
            root != np.arange(len(nodes))
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_rows:
                yield contract_chunk(chunk)
                chunk = []
        if chunk:
            yield contract_chunk(chunk)

    # Sort to make chunk boundaries deterministic, so a retried task's output matches the first attempt.
    return edges.sortWithinPartitions("low", "high").mapInArrow(
        contract_partition, edges.schema
    )


def connected_components(
    edges: DataFrame, chunk_rows: int = CONTRACTION_ROWS
) -> DataFrame:
    """Label each ``node`` in a two-column edge table with its ``component``, the smallest reachable node.

    Component roots are omitted from the result. Iterations alternate the large-star and small-star steps of
    Kiveris et al. (2014), so the iteration count is logarithmic in chain length.
    """

    def with_min_neighbour(df: DataFrame, join_key: str) -> DataFrame:
        min_neighbours = df.groupBy(F.col("high").alias(join_key)).agg(
            F.min("low").alias("lowest")
        )
        return lookup(df, min_neighbours, [join_key])

    def is_star_forest(df: DataFrame) -> bool:
        endpoints = df.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
        nodes = endpoints.groupBy("node").agg(
            F.expr("bool_or(is_leaf) AND count(*) > 1 AS tangled")
        )
        return nodes.filter("tangled").isEmpty()

    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("high"), F.least(*edges.columns).alias("low")
    )
    for iteration in count(1):
        oriented_edges = checkpoint_pass(
            _contract_locally(oriented_edges, chunk_rows).distinct(), iteration
        )
        if is_star_forest(oriented_edges):
            return oriented_edges.toDF("node", "component")
        oriented_edges = with_min_neighbour(oriented_edges, "low").selectExpr(
            "high", "coalesce(lowest, low) AS low"
        )
        oriented_edges = with_min_neighbour(oriented_edges, "high").selectExpr(
            "IF(low = lowest, high, low) AS high", "lowest AS low"
        )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest directed path length (``depth``) from each ``source`` to every other reachable ``target``.

    Each iteration joins the longest known paths to all known paths, doubling the depth covered, and appends only
    the new paths.
    """
    paths = create_scratch_table(edges.sparkSession)
    max_depth = 1
    new_paths = (
        edges.filter("source != target")
        .selectExpr("source", "target", "1 AS depth")
        .distinct()
    )
    while not (
        frontier := paths.append(new_paths)
        .last_written()
        .filter(F.col("depth") == max_depth)
    ).isEmpty():
        known_paths = paths.read()
        extensions = known_paths.selectExpr(
            "source AS via", "target", f"depth + {max_depth} AS depth"
        )
        candidates = (
            frontier.selectExpr("source", "target AS via")
            .join(extensions, "via")
            .filter("source != target")
        )
        shortest = candidates.groupBy("source", "target").agg(
            F.min("depth").alias("depth")
        )
        new_paths = shortest.join(known_paths, ["source", "target"], "left_anti")
        max_depth *= 2
    return paths.read()


def _find_chain_ends(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of out-degree 1 to its chain's ``end``, the first downstream node of any other out-degree.

    Pointer jumping doubles the distance in each iteration. Chains that form or lead into a cycle are omitted.
    """
    chain_edges = edges.groupBy(F.col("source").alias("node")).agg(
        F.min("target").alias("end"), F.count("*").alias("n")
    )
    chain_edges = checkpoint(chain_edges.filter("n = 1").drop("n"))
    non_terminal_nodes = chain_edges.selectExpr("node AS end", "true AS is_open")
    pointers = checkpoint(
        lookup(chain_edges, non_terminal_nodes, ["end"]).fillna({"is_open": False})
    )
    n_unresolved = None
    for iteration in count(1):
        prev_n_unresolved = n_unresolved
        n_unresolved = pointers.filter("is_open").count()
        if n_unresolved in (0, prev_n_unresolved):
            return pointers.filter("NOT is_open").drop("is_open")
        next_hops = pointers.selectExpr(
            "node AS end", "end AS further", "is_open AS stays_open"
        )
        updated_pointers = lookup(
            pointers.filter("is_open"), next_hops, ["end"]
        ).select("node", "further", "stays_open")
        pointers = checkpoint_pass(
            pointers.filter("NOT is_open").union(updated_pointers), iteration
        )


def find_reachable_sinks(edges: DataFrame) -> DataFrame:
    """Pair each ``node`` with every reachable ``sink`` (a node with no outgoing edges). A sink reaches itself.

    Linear chains are compressed, then sinks are propagated backwards through the remaining branches. This bounds
    intermediate row counts by the edge and result sizes, whereas a full transitive closure could be quadratic.
    """
    edges = checkpoint(
        edges.filter("source != target").select("source", "target").distinct()
    )
    chain_ends = _find_chain_ends(edges)
    branch_edges = edges.join(
        edges.groupBy("source").count().filter("count > 1"), "source", "left_semi"
    )
    compressed_edges = lookup(
        branch_edges, chain_ends.withColumnRenamed("node", "target"), ["target"]
    )
    compressed_edges = materialize(
        compressed_edges.selectExpr(
            "source", "coalesce(end, target) AS node"
        ).distinct()
    )

    visited = create_scratch_table(edges.sparkSession)
    sinks = edges.select(F.col("target").alias("node")).subtract(edges.select("source"))
    new_pairs = sinks.withColumn("sink", F.col("node"))
    while not (frontier := visited.append(new_pairs).last_written()).isEmpty():
        new_pairs = (
            frontier.join(compressed_edges, "node")
            .selectExpr("source AS node", "sink")
            .subtract(visited.read())
        )
    node_sinks = visited.read()
    return node_sinks.union(
        lookup(
            chain_ends, node_sinks.withColumnRenamed("node", "end"), ["end"], "inner"
        ).drop("end")
    )


def generate_tiled_pairs(
    members: DataFrame, keys: Sequence[str], item_col: str, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Generate candidate pairs ``a`` < ``b`` of items that share the same blocking ``keys``.

    Large groups are split into square tiles and distributed across tasks to avoid skew.
    """
    group_sizes = members.groupBy(*keys).count().filter("count > 1")
    tiled = checkpoint(lookup(members, group_sizes, keys, "inner")).withColumn(
        "n_tiles", F.ceil(F.col("count") / tile_size)
    )
    tile_id = F.pmod(F.xxhash64(item_col), "n_tiles")
    all_tile_ids = F.expr("explode(sequence(0, n_tiles - 1))")
    left = tiled.select(
        *keys,
        F.col(item_col).alias("a"),
        tile_id.alias("tile_row"),
        all_tile_ids.alias("tile_column"),
    )
    right = tiled.select(
        *keys,
        F.col(item_col).alias("b"),
        all_tile_ids.alias("tile_row"),
        tile_id.alias("tile_column"),
    )
    # Use a sort-merge join: the inputs are small, but a broadcast join would leave the large output in few tasks.
    return (
        left.join(right.hint("merge"), [*keys, "tile_row", "tile_column"])
        .filter("a < b")
        .select("a", "b")
    )

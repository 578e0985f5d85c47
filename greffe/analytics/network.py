"""Graph analytics on board memberships and corporate directorships.

A board comes from a single page and fits in one array. Seats per person are heavily skewed: one person can
sit on a large share of all boards. Companies are therefore never self-joined on a single person; values are
aggregated per person and joined back with ``lookup``.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from greffe.functions.identifiers import is_dotted_number, undotted
from greffe.operators.cohort import ACTIVE, STOPPED
from greffe.operators.companies import with_company_attributes
from greffe.operators.graph import (
    connected_components,
    find_reachable_sinks,
    shortest_paths,
    generate_tiled_pairs,
)
from greffe.operators.keyed import lookup
from greffe.sources.table import create_scratch_table
from greffe.sources.workspace import checkpoint, checkpoint_pass, materialize

GROUP_AMOUNTS = ["chiffre_affaires", "resultat_net", "dettes_financieres"]


def names_person(entry: Column) -> Column:
    """Return whether a director entry is a natural person. Companies have no given name."""
    return (entry["nom"] != "") & (entry["prenom"] != "")


def _person_key(entry: Column) -> Column:
    return F.lower(F.concat(entry["nom"], F.lit(", "), entry["prenom"]))


def extract_board_members(boards: DataFrame) -> DataFrame:
    """Return the distinct ``persons`` of each board that has any, checkpointed so pages are read only once."""
    persons = F.array_distinct(
        F.transform(F.filter("directors", names_person), _person_key)
    )
    return checkpoint(boards.select("enterprise", persons.alias("persons"))).filter(
        "size(persons) > 0"
    )


def _explode_board_seats(members: DataFrame, *extra_cols: Column | str) -> DataFrame:
    return members.select(
        "enterprise", *extra_cols, F.explode("persons").alias("person")
    )


def _get_board_seats_with_degrees(members: DataFrame) -> DataFrame:
    seats = _explode_board_seats(
        members, F.size("persons").cast("bigint").alias("board_size")
    )
    return lookup(
        seats, seats.groupBy("person").agg(F.count("*").alias("n_seats")), ["person"]
    )


def count_mandates(boards: DataFrame, enterprise: DataFrame) -> DataFrame:
    """Count the companies, mandates and active companies of each person."""
    entries = with_company_attributes(boards, enterprise, "status").select(
        "enterprise", "status", F.explode("directors").alias("entry")
    )
    seats = (
        entries.filter(names_person(F.col("entry")))
        .groupBy(_person_key(F.col("entry")).alias("person"), "enterprise", "status")
        .agg(F.size(F.collect_set("entry.fonction")).alias("n_roles"))
    )
    return seats.groupBy("person").agg(
        F.count("*").alias("n_enterprises"),
        F.sum("n_roles").alias("n_mandates"),
        F.count_if(F.col("status") == ACTIVE).alias("n_active"),
    )


def find_interlock_paths(members: DataFrame) -> DataFrame:
    """Find the two-hop paths ``top`` - ``middle`` - ``far`` formed when two companies share two persons.

    The four nodes form a cycle, detected as two paths from its highest-degree node, ``top``, to the opposite
    node (Chiba and Nishizeki, 1985). Paths only pass through nodes ranked below their start by degree, which
    avoids fan-out through supernodes. ``from_person`` indicates whether the endpoints are persons.
    """
    seats = _get_board_seats_with_degrees(members).filter(
        "n_seats > 1 AND board_size > 1"
    )
    person = "named_struct('degree', n_seats, 'is_person', true, 'id', person)"
    company = "named_struct('degree', board_size, 'is_person', false, 'id', enterprise)"
    bidirectional_expr = f"inline(array(struct({person}, {company}), struct({company}, {person}))) AS (far, middle)"
    edges = checkpoint(seats).selectExpr(bidirectional_expr)
    paths = (
        edges.filter("far > middle")
        .withColumnRenamed("far", "top")
        .join(edges, "middle")
        .filter("top > far")
        .selectExpr(
            "top.is_person AS from_person",
            "top.id AS top",
            "far.id AS far",
            "middle.id AS middle",
        )
    )
    join_keys = ["from_person", "top", "far"]
    return checkpoint(
        lookup(
            paths,
            paths.groupBy(*join_keys).count().filter("count > 1"),
            join_keys,
            "left_semi",
        )
    )


def find_board_interlocks(members: DataFrame) -> DataFrame:
    """Find pairs of companies with at least two persons in common. Only qualifying pairs are generated."""
    paths = find_interlock_paths(members)
    endpoint_pairs = paths.filter("NOT from_person").selectExpr(
        "least(top, far) AS a", "greatest(top, far) AS b"
    )
    midpoint_pairs = generate_tiled_pairs(
        paths.filter("from_person"), ["top", "far"], "middle"
    )
    return (
        endpoint_pairs.unionByName(midpoint_pairs)
        .distinct()
        .toDF("enterprise_a", "enterprise_b")
        .join(members.toDF("enterprise_a", "board_a"), "enterprise_a")
        .join(members.toDF("enterprise_b", "board_b"), "enterprise_b")
        .withColumn(
            "n_shared", F.expr("bigint(size(array_intersect(board_a, board_b)))")
        )
        .selectExpr(
            "enterprise_a",
            "enterprise_b",
            "n_shared",
            "n_shared / (size(board_a) + size(board_b) - n_shared) AS overlap",
        )
    )


def find_connected_groups(members: DataFrame) -> DataFrame:
    """Group companies into connected components via shared persons. ``group_id`` is the lowest enterprise number."""
    # Companies sort before persons, so a component's lowest node is a company.
    edges = _explode_board_seats(members).selectExpr(
        "concat('c', enterprise) AS company", "concat('p', person) AS person"
    )
    groups = (
        members.selectExpr("enterprise", "concat('c', enterprise) AS node")
        .join(connected_components(edges), "node", "left")
        .selectExpr("enterprise", "substring(coalesce(component, node), 2) AS group_id")
    )
    return lookup(
        groups,
        groups.groupBy("group_id").agg(F.count("*").alias("group_size")),
        ["group_id"],
    )


def compute_pagerank(
    members: DataFrame, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Compute PageRank for persons and companies, with each score's relative error within ``tolerance``.

    Only company scores are iterated, since person scores derive directly from them. The spectrum of an
    undirected graph is known, which allows Polyak momentum: the error shrinks about threefold per iteration,
    versus 28% for plain power iteration. The convergence check uses the largest residual divided by the
    teleport term, which bounds every score's relative error. Scores are scaled to a mean of 1 while iterating.
    """
    teleport = 1 - damping
    gap = math.sqrt(1 - damping**2)
    step_size = 4 / (1 + gap) ** 2
    momentum = ((1 - gap) / (1 + gap)) ** 2

    def compute_person_scores(seats: DataFrame) -> DataFrame:
        score = teleport + damping * F.expr("sum(score / board_size)")
        return seats.groupBy("person").agg(
            F.count("*").alias("degree"), score.alias("score")
        )

    # Initialize at about 0.5 per seat, since a typical person's score is split across a few boards.
    board_size = F.size("persons")
    seats = _explode_board_seats(
        members,
        board_size.alias("board_size"),
        (teleport + board_size / 2).alias("score"),
        F.lit(0.0).alias("step"),
    )
    residual = (
        teleport
        + damping * F.sum("share").over(Window.partitionBy("enterprise"))
        - F.col("score")
    )
    for iteration in count(1):
        contributions = compute_person_scores(seats).selectExpr(
            "person", "score / degree AS share"
        )
        seats = (
            lookup(seats, contributions, ["person"])
            .withColumn("residual", residual)
            .drop("share")
        )
        seats = checkpoint_pass(seats, iteration)
        if seats.filter(F.abs("residual") > tolerance * teleport).isEmpty():
            break
        seats = seats.withColumn(
            "step", step_size * F.col("residual") + momentum * F.col("step")
        )
        seats = seats.withColumn("score", F.expr("score + step"))

    companies = seats.groupBy("enterprise").agg(
        F.count("*").alias("degree"), F.max("score").alias("score")
    )
    nodes = companies.selectExpr(
        "'enterprise' AS kind", "enterprise AS node", "degree", "score"
    ).unionByName(
        compute_person_scores(seats).selectExpr(
            "'person' AS kind", "person AS node", "degree", "score"
        )
    )
    return nodes.withColumn("score", F.col("score") / max(nodes.count(), 1))


def compute_distance_to_stopped(members: DataFrame, enterprise: DataFrame) -> DataFrame:
    """Find each company's nearest stopped company in ``hops`` via shared persons, breaking ties by lowest ID.

    Uses multi-source BFS from all stopped companies. Seats are materialized once, and each hop writes only newly
    visited companies. A neighbour of the frontier is either unvisited or in one of the last two levels.
    """
    seats = materialize(_explode_board_seats(members))
    levels = create_scratch_table(members.sparkSession)
    stopped = with_company_attributes(members, enterprise, "status").filter(
        F.col("status") == STOPPED
    )
    next_level = stopped.selectExpr(
        "enterprise", "0 AS hops", "enterprise AS nearest_stopped"
    )
    prev_level = next_level.limit(0)
    while not (frontier := levels.append(next_level).last_written()).isEmpty():
        min_stopped_id = F.min("nearest_stopped").alias("nearest_stopped")
        messages = (
            seats.join(frontier, "enterprise")
            .groupBy("person", F.expr("hops + 1 AS hops"))
            .agg(min_stopped_id)
        )
        neighbours = (
            lookup(seats, messages, ["person"], "inner")
            .groupBy("enterprise", "hops")
            .agg(min_stopped_id)
        )
        next_level = neighbours.join(
            frontier.union(prev_level), "enterprise", "left_anti"
        )
        prev_level = frontier
    return members.select("enterprise").join(levels.read(), "enterprise", "left")


def _build_holding_edges(boards: DataFrame) -> DataFrame:
    """Build an edge from each company (``source``) to each of its corporate directors (``target``)."""
    entries = boards.select("enterprise", F.explode("directors.nom").alias("nom"))
    return (
        entries.filter(is_dotted_number(F.col("nom")))
        .select("enterprise", undotted("nom"))
        .toDF("source", "target")
    )


def find_transitive_holders(boards: DataFrame) -> DataFrame:
    """Return each company's direct and indirect holders, the transitive closure of its corporate directors.

    ``depth`` is the shortest path length. ``is_top`` marks holders with no holder, which excludes cycle members.
    """
    paths = shortest_paths(_build_holding_edges(boards)).toDF(
        "enterprise", "holder", "depth"
    )
    held_companies = (
        paths.filter("depth = 1")
        .selectExpr("enterprise AS holder", "false AS is_top")
        .distinct()
    )
    return lookup(paths, held_companies, ["holder"]).fillna({"is_top": True})


def compute_group_totals(boards: DataFrame, facts: DataFrame) -> DataFrame:
    """Sum yearly amounts over each top-level holder and its descendants, without intercompany eliminations."""
    members = find_reachable_sinks(_build_holding_edges(boards)).toDF(
        "enterprise", "holder"
    )
    group_sizes = members.groupBy("holder").agg(F.count("*").alias("n_members"))
    totals = (
        members.join(facts, "enterprise")
        .groupBy("holder", "fiscal_year")
        .agg(
            F.count("*").alias("n_reporting"),
            *(F.sum(name).alias(name) for name in GROUP_AMOUNTS),
        )
    )
    return totals.join(group_sizes, "holder").select(
        "holder", "fiscal_year", "n_members", "n_reporting", *GROUP_AMOUNTS
    )

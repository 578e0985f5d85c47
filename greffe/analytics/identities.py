"""Entity resolution for director entries.

Pages have no personal identifier, so different people may share a name and one person may have several
spellings. Each board seat gets a set of *match keys* (the ``clue`` column), and seats linked by a key, directly
or transitively, resolve to one person. Match keys are graph nodes rather than join conditions, which avoids
pairwise comparisons: even a name on a third of all boards costs only one edge per seat and key.

=============== =====================================================================================
``board``       Same name, allowing a one-character typo, on the same board.
``address``     Same name rule, in companies registered at the same address.
``group``       Same name rule, in a company and its corporate director, or under one corporate director.
``zipcode``     Same name, allowing a typo in a long surname or given name, in the same zipcode.
``colleague``   Same name, with another director name common to both boards.
``region``      Same name, with a surname unique among director names, in the same postal zone.
=============== =====================================================================================
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greffe.analytics.network import names_person, find_interlock_paths
from greffe.functions.identifiers import is_dotted_number, undotted
from greffe.functions.text import letters_only
from greffe.operators.companies import ZIPCODE, with_company_attributes
from greffe.operators.graph import connected_components
from greffe.operators.keyed import get_earliest_per_key, lookup
from greffe.operators.registry import is_registered_seat
from greffe.sources.workspace import checkpoint

# In shorter names a single edit often yields someone else's name, so a fuzzy match needs stronger evidence.
LONG_NAME_LENGTH = 7


def _generate_deletion_variants(names: DataFrame) -> DataFrame:
    """Hash each name and its single-character deletions, so that names one edit apart share a ``spelling``.

    The last letter of a given name is never deleted, because it distinguishes relatives such as Louis and Louise.
    """
    edited_part = F.expr("IF(place <= length(surname), surname, given)")
    deletion_positions = names.withColumn(
        "place", F.expr("explode(sequence(1, length(person)))")
    ).filter("place != length(surname) + 1 AND place < length(person)")
    variants = deletion_positions.select(
        "person",
        F.xxhash64(F.overlay("person", F.lit(""), "place", 1)).alias("spelling"),
        (F.length(edited_part) >= LONG_NAME_LENGTH).alias("is_safe"),
    )
    return variants.union(
        names.select("person", F.xxhash64("person"), F.lit(True))
    ).distinct()


def _build_name_features(seats: DataFrame) -> DataFrame:
    """Return each name's matchable variants (``spellings``) and whether its surname is unique (``distinctive``)."""
    names = checkpoint(seats.select("person", "surname", "given").distinct())
    variants = _generate_deletion_variants(names)
    spellings = (
        lookup(variants, variants.groupBy("spelling").count(), ["spelling"])
        .filter("count > 1 OR spelling = xxhash64(person)")
        .groupBy("person")
        .agg(F.collect_list(F.struct("spelling", "is_safe")).alias("spellings"))
    )
    surnames = names.groupBy("surname").agg((F.count("*") == 1).alias("distinctive"))
    return (
        lookup(names, surnames, ["surname"])
        .select("person", "distinctive")
        .join(spellings, "person")
    )


def _get_registered_addresses(address: DataFrame) -> DataFrame:
    """Return the ``zipcode`` of each company's first valid registered office, and its ``address`` if complete."""
    offices = address.filter(
        is_registered_seat(address) & F.col("zipcode").rlike(ZIPCODE)
    )
    parts = [
        F.nullif(letters_only(column), F.lit(""))
        for column in ("street", "house_number")
    ]
    full_address = F.concat(
        "zipcode", F.lit(" "), parts[0], F.lit(" "), parts[1]
    ).alias("address")
    first_offices = get_earliest_per_key(offices, ["entity_number"], ["src_pos"])
    return first_offices.select(
        F.col("entity_number").alias("enterprise_number"), "zipcode", full_address
    )


def _build_match_keys(entries: DataFrame, address: DataFrame) -> DataFrame:
    """Return ``enterprise``, ``person`` and ``clue``, a match key that only one person's seats should share."""

    def select_match_key(df: DataFrame, rule: str, *parts: Column | str) -> DataFrame:
        return df.select(
            "enterprise", "person", F.concat_ws("|", F.lit(rule), *parts).alias("clue")
        )

    seats = entries.select("enterprise", "person", "holders").distinct()
    seats_with_address = with_company_attributes(
        seats, _get_registered_addresses(address), "zipcode", "address"
    )
    seats = checkpoint(
        lookup(seats_with_address, _build_name_features(entries), ["person"])
    )

    variants = seats.select("*", F.inline("spellings"))
    group_variants = variants.withColumn(
        "head", F.explode(F.array_append("holders", F.col("enterprise")))
    )
    unique_surname_seats = seats.filter("distinctive AND zipcode IS NOT NULL")
    paths = find_interlock_paths(
        seats.groupBy("enterprise").agg(F.collect_list("person").alias("persons"))
    )
    interlocked_seats = paths.withColumn(
        "end", F.expr("explode(array(top, far))")
    ).selectExpr(
        "IF(from_person, middle, end) AS enterprise",
        "IF(from_person, end, middle) AS person",
        "top",
        "far",
    )
    match_key_dfs = [
        select_match_key(variants, "board", "spelling", "enterprise"),
        select_match_key(
            variants.filter("address IS NOT NULL"), "address", "spelling", "address"
        ),
        select_match_key(group_variants, "group", "spelling", "head"),
        select_match_key(
            variants.filter("is_safe AND zipcode IS NOT NULL"),
            "zipcode",
            "spelling",
            "zipcode",
        ),
        select_match_key(interlocked_seats, "colleague", "person", "top", "far"),
        select_match_key(
            unique_surname_seats, "region", "person", F.substring("zipcode", 1, 1)
        ),
    ]
    return reduce(DataFrame.unionByName, match_key_dfs)


def resolve_directors(boards: DataFrame, address: DataFrame) -> DataFrame:
    """Assign each person entry in ``boards`` a ``person_id`` derived from that person's first board seat.

    ``name_key`` is the name normalized for case, accents, spaces and punctuation. ``evidence`` lists the match
    rules that link the seat to another, and ``n_enterprises`` counts the resolved person's companies.
    """
    corporate_directors = F.transform(
        F.filter("directors.nom", is_dotted_number), undotted
    )
    entries = checkpoint(
        boards.select(
            "enterprise",
            "directors",
            F.array_distinct(corporate_directors).alias("holders"),
        )
        .select(
            "enterprise",
            "holders",
            F.posexplode_outer("directors").alias("index", "entry"),
        )
        .filter(names_person(F.col("entry")))
        .withColumns(
            {
                "surname": letters_only("entry.nom"),
                "given": letters_only("entry.prenom"),
            }
        )
        .withColumn("person", F.concat_ws(",", "surname", "given"))
    )
    # The leading space sorts seats before match keys, so a component's ID is always a seat node.
    seat_node = F.concat(F.lit(" "), "enterprise", F.lit(":"), "person").alias("node")
    edges = checkpoint(
        _build_match_keys(entries, address).select(seat_node, "clue").distinct()
    )
    matched_edges = checkpoint(
        lookup(
            edges,
            edges.groupBy("clue").count().filter("count > 1"),
            ["clue"],
            "left_semi",
        )
    )
    evidence = matched_edges.groupBy("node").agg(
        F.sort_array(F.collect_set(F.substring_index("clue", "|", 1))).alias("evidence")
    )
    resolved = (
        entries.select("*", seat_node)
        .join(connected_components(matched_edges), "node", "left")
        .join(evidence, "node", "left")
        .selectExpr(
            "enterprise",
            "index + 1 AS position",
            "entry.nom",
            "entry.prenom",
            "person AS name_key",
            "substring(coalesce(component, node), 2) AS person_id",
            "coalesce(evidence, array()) AS evidence",
        )
    )
    enterprise_counts = resolved.groupBy("person_id").agg(
        F.count_distinct("enterprise").alias("n_enterprises")
    )
    return lookup(resolved, enterprise_counts, ["person_id"])

"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998), in pure Spark SQL.

A source with a sampling rate of 1.3 contributes each document once, plus a second copy with probability 0.3.
Independent sampling would miss the target size because of variance. The pivotal method instead pairs documents
and randomly transfers probability mass between them until one is selected or rejected, preserving each document's
inclusion probability and the pair's expected size. The undecided document is paired with the next one, and each
group's last undecided document moves up a reduction tree, so only one node's documents are processed at a time,
however large the source is.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greffe.llm.training import uniform_hash
from greffe.operators.keyed import lookup
from greffe.operators.ordered import with_row_number
from greffe.sources.workspace import broadcast_if_small, checkpoint, materialize

FAN_IN = 256
_SAMPLING_UNIT_KEYS = ["source", "row_key"]


def _sampling_unit_columns() -> list[Column]:
    """Return the key columns of a sampling unit. Duplicate rows share a key and are sampled together."""
    source = F.col("source").cast("string")
    return [
        source.alias("source"),
        F.xxhash64("doc_id", source, F.col("text").cast("string")).alias("row_key"),
    ]


def assign_round_robin_weights(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign a ``weight`` to each distinct ``source``, round-robin in code-point order with nulls last."""
    sources = checkpoint(documents.select(F.col("source").cast("string")).distinct())
    weight_index = (F.col("position") - 1) % len(weights)
    ranked = with_row_number(sources, [], [F.asc_nulls_last("source")])
    return ranked.select(
        "source",
        F.lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def with_source_targets(
    sources: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Add a ``target`` column that allocates ``budget * sum(source_size)`` in proportion to ``weight``.

    Each target is capped at ``max_repeats`` times the source size, and the excess is redistributed to the others.
    """
    max_target = F.col("source_size") * float(max_repeats)
    size_per_weight = 0.0
    while True:
        is_capped = max_target <= size_per_weight * F.col("weight")
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, max_target).otherwise(0)
        )
        next_size_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return sources.withColumn(
                "target", F.least(max_target, size_per_weight * F.col("weight"))
            )
        size_per_weight = next_size_per_weight


def _pivotal_step(state: Column, rival: Column) -> Column:
    """Apply one pivotal sampling step to the undecided unit in ``state`` and the next unit, ``rival``.

    ``mass`` is inclusion probability times size. One unit receives the combined mass, up to its size, and is picked
    with a probability that preserves both expected masses. If its mass reaches its size, it is selected and the
    other unit becomes the pivot. Otherwise it becomes the pivot, and the other unit has no mass and is rejected.
    """
    pivot = state["pivot"]
    total_mass = pivot["mass"] + rival["mass"]
    max_mass = F.least(pivot["size"], total_mass)
    min_mass = total_mass - F.least(rival["size"], total_mass)

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        def build_state(unit: Column, mass: Column, selected: Column) -> Column:
            return F.struct(
                unit.withField("mass", mass).alias("pivot"), selected.alias("chosen")
            )

        state_if_selected = build_state(
            donor,
            total_mass - recipient["size"],
            F.concat(state["chosen"], F.array(recipient["row_key"])),
        )
        return F.when(total_mass >= recipient["size"], state_if_selected).otherwise(
            build_state(recipient, total_mass, state["chosen"])
        )

    pivot_is_recipient = (
        rival["draw"] * (max_mass - min_mass) < pivot["mass"] - min_mass
    )
    return F.when(pivot_is_recipient, transfer_mass(pivot, rival)).otherwise(
        transfer_mass(rival, pivot)
    )


def _run_pivotal_sampling(
    units: DataFrame, n_leaves: int, fan_in: int, seed: int
) -> DataFrame:
    """Return the keys of the selected units. ``units`` must span at most ``n_leaves`` ``node`` values per source."""
    selected_by_level = []
    while True:
        draw = uniform_hash(
            "row_key", F.lit(seed), F.lit(len(selected_by_level))
        ).alias("draw")
        members = F.sort_array(
            F.collect_list(F.struct("row_key", "size", "mass", draw))
        )
        initial_state = F.expr(
            "named_struct('pivot', members[0], 'chosen', CAST(array() AS array<bigint>))"
        )
        final_state = F.aggregate(
            F.expr("slice(members, 2, size(members))"), initial_state, _pivotal_step
        )
        nodes = units.groupBy("source", "node").agg(members.alias("members"))
        nodes = checkpoint(nodes.select("source", "node", final_state.alias("end")))
        selected_by_level.append(
            nodes.selectExpr("source", "explode(end.chosen) AS row_key")
        )
        units = nodes.selectExpr("source", f"node DIV {fan_in} AS node", "end.pivot.*")
        if n_leaves <= 1:
            return reduce(
                DataFrame.union,
                selected_by_level,
                units.filter("2 * mass >= size").select(*_SAMPLING_UNIT_KEYS),
            )
        n_leaves = math.ceil(n_leaves / fan_in)


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each row of ``documents`` (``doc_id``, ``source``, ``text``) go into the mix.

    ``weights`` holds one ``weight`` per ``source``; see ``with_source_targets``. Sizes are word counts. The result
    has ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (``size`` times ``copies``), ``copies``,
    ``source`` and ``row_key``. The inclusion probability of each source's last undecided unit is rounded to the
    nearest integer, so the source deviates from its target by at most half the size of one unit.

    A null source is treated as a regular source, and sources without a weight contribute nothing. Null and empty
    texts have size 0 and no copies. Null ids are kept. Duplicate rows each get an output row but are sampled as
    one unit. Other columns are ignored, and empty input returns no rows. The result doesn't depend on partitioning.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    word_count = F.regexp_count(
        F.coalesce(F.col("text").cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")
    )
    doc_sizes = materialize(
        documents.select(
            "doc_id", *_sampling_unit_columns(), word_count.cast("long").alias("size")
        )
    )

    n_leaves = F.ceil(F.count("*") / fan_in).alias("n_leaves")
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), n_leaves
    )
    sources = materialize(
        lookup(sources, weights.select("source", "weight"), ["source"]).fillna(
            {"weight": 0}
        )
    )
    targets = broadcast_if_small(with_source_targets(sources, budget, max_repeats))
    doc_rates = lookup(doc_sizes, targets, ["source"]).withColumn(
        "rate", F.expr("IF(size > 0, target / source_size, 0)")
    )

    units = (
        doc_rates.filter("rate > floor(rate)")
        .groupBy(
            *_SAMPLING_UNIT_KEYS, "rate", F.pmod("row_key", "n_leaves").alias("node")
        )
        .agg(F.sum("size").alias("size"))
        .withColumn("mass", F.expr("(rate - floor(rate)) * size"))
    )
    selected_units = _run_pivotal_sampling(
        units, sources.agg(F.max("n_leaves")).first()[0] or 0, fan_in, seed
    )
    return (
        lookup(
            doc_rates, selected_units.withColumn("extra", F.lit(1)), _SAMPLING_UNIT_KEYS
        )
        .withColumn("copies", F.expr("CAST(floor(rate) + coalesce(extra, 0) AS int)"))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            *_SAMPLING_UNIT_KEYS,
        )
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``documents`` by its ``copies`` value from ``plan_mix``, keeping all columns."""
    copies = plan.filter("copies > 0").select(*_SAMPLING_UNIT_KEYS, "copies").distinct()
    joined = lookup(
        documents.select(*_sampling_unit_columns(), F.struct("*").alias("row")),
        copies,
        _SAMPLING_UNIT_KEYS,
        "inner",
    )
    return joined.selectExpr("row", "explode(sequence(1, copies))").select("row.*")

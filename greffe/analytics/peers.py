"""Approximate k-nearest-neighbour search within each sector, based on companies' latest financial figures.

Companies are sorted along several shifted Z-order curves (Zhang, Li and Jestes, 2012). Each curve is split into
equal-sized blocks that are searched independently; nearby points separated on one curve tend to share a block
on another. Cost is linear in sector size, and results are exact for sectors that fit in a single block.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greffe.operators.companies import UNKNOWN
from greffe.operators.keyed import lookup
from greffe.operators.ordered import with_row_number
from greffe.sources.workspace import checkpoint

FEATURE_COLUMNS = [
    "chiffre_affaires",
    "resultat_net",
    "fonds_propres",
    "dettes_financieres",
]
N_CURVES = 5
BLOCK_SIZE = 192


def _z_value(shift: Column) -> Column:
    """Compute a point's Z-order value after adding ``shift``, an array of four offsets between 32 and 64.

    Each coordinate is quantized to 30 bits, interleaved 15 at a time into a high and a low word. Parsing a
    binary string as hexadecimal spaces its bits four positions apart.
    """

    def interleave_bits(parts: Iterable[Column]) -> Column:
        return sum(
            F.shiftleft(F.conv(F.bin(part), 16, 10).cast("bigint"), index)
            for index, part in enumerate(parts)
        )

    cells = [
        ((F.col(feature) + shift[index]) * 2**23).cast("bigint")
        for index, feature in enumerate(FEATURE_COLUMNS)
    ]
    return F.array(
        interleave_bits(F.shiftright(cell, 15) for cell in cells),
        interleave_bits(cell % 2**15 for cell in cells),
    )


def _find_nearest_in_blocks(blocks: DataFrame, k: int) -> DataFrame:
    """Find each point's ``k`` nearest neighbours within its block, which is less than twice the target block size."""

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("enterprise").combine_chunks()
        n_points = len(block)
        n_peers = min(k, len(block) - 1)
        coordinates = [block[feature].to_numpy() for feature in FEATURE_COLUMNS]
        sq_distances = sum(
            np.square(np.subtract.outer(values, values)) for values in coordinates
        )
        np.fill_diagonal(sq_distances, np.inf)
        query_idx = np.arange(n_points).repeat(n_peers)
        peer_idx = np.argpartition(sq_distances, n_peers, axis=1)[:, :n_peers].ravel()
        query_rows = block.select(["enterprise", "division"]).take(query_idx)
        return query_rows.append_column(
            "peer", block["enterprise"].take(peer_idx)
        ).append_column(
            "distance", pa.array(np.sqrt(sq_distances[query_idx, peer_idx]))
        )

    schema = "enterprise string, division string, peer string, distance double"
    return blocks.groupBy("division", "curve", "block").applyInArrow(
        search_block, schema
    )


def find_nearest_peers(
    latest_accounts: DataFrame, k: int = 5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find and rank the ``k`` nearest peers of each company with positive revenue and a known ``division``.

    ``latest_accounts`` must have one row per company. Amounts are compared on a signed logarithmic scale.
    """
    block_size = max(block_size, k + 1)
    eligible_companies = latest_accounts.filter(
        (F.col("chiffre_affaires") > 0) & (F.col("division") != UNKNOWN)
    )
    scaled_features = [
        f"sign({feature}) * log10(1 + abs(double({feature}))) AS {feature}"
        for feature in FEATURE_COLUMNS
    ]
    points = checkpoint(
        eligible_companies.selectExpr("enterprise", "division", *scaled_features)
    )

    sectors = (
        points.groupBy("division")
        .count()
        .selectExpr("*", f"greatest(count div {block_size:d}, 1) AS n_blocks")
    )
    shifts = F.lit(
        np.random.default_rng(0)
        .uniform(32, 64, (N_CURVES, len(FEATURE_COLUMNS)))
        .tolist()
    )
    curves = F.posexplode(
        F.slice(shifts, 1, F.when(F.col("n_blocks") > 1, N_CURVES).otherwise(1))
    )
    curve_points = lookup(points, sectors, ["division"]).select(
        "*", curves.alias("curve", "shift")
    )
    curve_points = checkpoint(
        curve_points.withColumn("z", _z_value(F.col("shift"))).drop("shift")
    )
    blocks = with_row_number(
        curve_points, ["division", "curve"], ["z", "enterprise"]
    ).selectExpr(
        "division",
        "curve",
        "(position - 1) * n_blocks div count AS block",
        "enterprise",
        *FEATURE_COLUMNS,
    )

    nearest_peers = F.slice(
        F.sort_array(F.collect_set(F.struct("distance", "peer"))), 1, k
    )
    return (
        _find_nearest_in_blocks(blocks, k)
        .groupBy("enterprise", "division")
        .agg(nearest_peers.alias("nearest"))
        .select(
            "enterprise", "division", F.posexplode("nearest").alias("index", "found")
        )
        .selectExpr(
            "enterprise",
            "index + 1 AS rank",
            "division",
            "found.peer",
            "found.distance",
        )
    )

"""Near-duplicate company name detection using the Jaccard similarity of character trigrams.

MinHash LSH generates candidate pairs, whose similarity is then computed exactly. Names that share common
words ("Grand Hotel ...") can produce oversized buckets. These are split by the names' rarest trigrams rather
than capped, with no loss of recall: two similar names must share one of those trigrams (prefix filtering).
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greffe.functions.text import fold
from greffe.operators.graph import generate_tiled_pairs
from greffe.operators.keyed import lookup
from greffe.operators.registry import is_official_name
from greffe.sources.workspace import checkpoint

HASHES_PER_BAND = 7
# Probability of missing a pair exactly at the threshold; it is much lower for more similar pairs.
FALSE_NEGATIVE_RATE = 0.004
LARGE_BUCKET_THRESHOLD = 16
# Number of hash slots for counting trigram frequencies, independent of the number of names.
FREQUENCY_SLOTS = 2**16


def _trigrams(column: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(column, F.lit("(?s)(?=(...))."), 1))


def _count_trigram_frequencies(names: DataFrame) -> np.ndarray:
    """Count trigram occurrences per hash slot. Collisions can affect performance but not recall."""
    slot_counts = (
        names.select(F.explode("grams").alias("gram"))
        .groupBy(F.pmod("gram", F.lit(FREQUENCY_SLOTS)))
        .count()
    )
    slots, counts = (column.to_numpy() for column in slot_counts.toArrow().columns)
    return np.bincount(slots, counts, FREQUENCY_SLOTS).astype(np.float32)


def _minhash_signature(
    trigrams_col: str, frequencies: np.ndarray, n_bands: int
) -> Column:
    """Compute the band keys, rarest-first ordering and 64-bit bitmap of a non-empty set of hashed trigrams."""

    @F.arrow_udf("bands array<bigint>, rarest_first array<bigint>, bitmap bigint")
    def compute_signatures(trigram_sets: pa.Array) -> pa.Array:
        hashes = trigram_sets.flatten().to_numpy()
        offsets = trigram_sets.offsets.to_numpy() - trigram_sets.offsets[0].as_py()
        multipliers = (
            np.random.default_rng(0).integers(2**63, size=(n_bands, HASHES_PER_BAND))
            | 1
        )
        band_keys = np.zeros((len(trigram_sets), n_bands), dtype=np.int64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            band_keys[:, band] += np.minimum.reduceat(hashes * multiplier, offsets[:-1])
        row_indices = np.arange(len(trigram_sets)).repeat(np.diff(offsets))
        frequency_order = np.lexsort(
            (hashes, frequencies[hashes % len(frequencies)], row_indices)
        )
        bands = pa.ListArray.from_arrays(
            np.arange(len(offsets), dtype=np.int32) * n_bands, band_keys.ravel()
        )
        rarest_first = pa.ListArray.from_arrays(offsets, hashes[frequency_order])
        bitmap = np.bitwise_xor.reduceat(1 << (hashes & 63), offsets[:-1])
        return pa.StructArray.from_arrays(
            [bands, rarest_first, bitmap], ["bands", "rarest_first", "bitmap"]
        )

    return compute_signatures(trigrams_col)


def _explode_lsh_bands(names: DataFrame, threshold: float) -> DataFrame:
    """Return one row per name ``entry`` and LSH ``band``, with the ``rarest`` trigrams for prefix filtering."""
    trigram_sets = checkpoint(
        names.withColumn(
            "grams", F.transform(_trigrams("name"), lambda gram: F.xxhash64(gram))
        )
    )
    trigram_sets = trigram_sets.withColumn("size", F.size("grams")).filter("size > 0")
    n_bands = math.ceil(
        math.log(FALSE_NEGATIVE_RATE) / math.log1p(-(threshold**HASHES_PER_BAND))
    )
    max_mismatches = F.floor(F.col("size") * (1 - threshold) + 1e-9).cast("int")
    signatures = trigram_sets.withColumn(
        "signature",
        _minhash_signature("grams", _count_trigram_frequencies(trigram_sets), n_bands),
    ).select(
        F.struct("name", "size", "signature.bitmap").alias("entry"),
        F.slice("signature.rarest_first", 1, max_mismatches + 1).alias("rarest"),
        "signature.bands",
    )
    return checkpoint(signatures).select(
        "entry", "rarest", F.explode("bands").alias("band")
    )


def _passes_bitmap_filter(threshold: float) -> Column:
    """Prefilter pairs cheaply with no false negatives: each differing bit implies a distinct unshared trigram."""
    min_mismatches = F.greatest(
        F.expr("bit_count(a.bitmap ^ b.bitmap)"), F.expr("abs(a.size - b.size)")
    )
    total_size = F.expr("a.size + b.size")
    return (total_size - min_mismatches) / (total_size + min_mismatches) >= threshold


def find_similar_names(
    denomination: DataFrame,
    threshold: float = 0.8,
    crowded: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return pairs of distinct normalized official names whose ``similarity`` is at least ``threshold``."""
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    official_names = denomination.filter(is_official_name(denomination))
    bands = _explode_lsh_bands(
        official_names.select(fold("denomination").alias("name")).distinct(), threshold
    )
    # Use an outer join: Spark underestimates the exploded side and would broadcast it in an inner join.
    # Names in singleton buckets get no sub-bucket keys, so the explode drops them.
    bands_with_counts = lookup(
        bands, bands.groupBy("band").count().filter("count > 1"), ["band"]
    )
    sub_bucket_keys = F.when(F.col("count") > crowded, F.col("rarest")).when(
        F.col("count") > 1, F.array(F.lit(0))
    )
    buckets = checkpoint(
        bands_with_counts.select(
            "entry", "band", F.explode(sub_bucket_keys).alias("part")
        )
    )
    candidates = (
        generate_tiled_pairs(buckets, ["band", "part"], "entry")
        .filter(_passes_bitmap_filter(threshold))
        .distinct()
    )
    n_shared = F.size(F.array_intersect(_trigrams("a.name"), _trigrams("b.name")))
    return (
        # The explode blocks pushdown of the filter below, which would recompute the trigram intersection.
        candidates.withColumn("n_shared", F.explode(F.array(n_shared)))
        .selectExpr(
            "a.name AS name_a",
            "b.name AS name_b",
            "n_shared / (a.size + b.size - n_shared) AS similarity",
        )
        .filter(F.col("similarity") >= threshold)
    )

"""Key-based deduplication, joins and upserts that tolerate heavily skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words, and the target number of keys per word.
MAX_BLOOM_FILTER_WORDS = 1 << 21
_KEYS_PER_WORD = 4


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique occurs more than once."""


def _deduplicate_by_key(
    agg_func: Callable, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name not in keys))
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(values, F.struct(*order_by)).alias("_row")
    )
    return deduplicated.selectExpr(
        *(f"`{name}`" if name in keys else f"_row.`{name}`" for name in rows.columns)
    )


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``. Partial aggregation shuffles one row per key and task."""
    return _deduplicate_by_key(F.max_by, rows, keys, order_by)


def get_earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key by ``order_by``; see ``get_latest_per_key``."""
    return _deduplicate_by_key(F.min_by, rows, keys, order_by)


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` aggregated by the join keys.

    A regular join would reuse the aggregation's partitioning, which prevents adaptive query execution from
    splitting skewed partitions. Null-safe equality forces a separate shuffle on both sides, so a hot key's
    rows are spread over many tasks. As a side effect, null keys match each other.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def apply_bloom_filter(
    rows: DataFrame,
    keys_df: DataFrame,
    key: str,
    max_words: int = MAX_BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Prefilter ``rows`` to the keys in ``keys_df`` without shuffling them. Use before joining wide rows.

    The keys are broadcast as a Bloom filter of bounded size, so the result may include false positives.
    Too many keys only increase the false positive rate; matching rows are never dropped.
    """
    word_index = F.pmod(
        F.xxhash64(key), F.lit(min(keys_df.count() // _KEYS_PER_WORD + 1, max_words))
    )
    bitmask = F.expr(
        " | ".join(f"shiftleft(1L, hash(`{key}`, {seed}))" for seed in range(3))
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.col("_bits")) == bitmask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def filter_newer_than_stored(
    rows: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    new_keys: bool = True,
) -> DataFrame:
    """Keep rows whose stored ``order_by`` value is earlier or null, plus unseen keys if ``new_keys`` is true."""
    stored_versions = stored.select(*keys, F.struct(*order_by).alias("_stored"))
    is_newer = F.coalesce(F.struct(*order_by) > F.col("_stored"), F.lit(new_keys))
    return (
        rows.join(stored_versions, list(keys), "left")
        .filter(is_newer)
        .select(*rows.columns)
    )


def upsert_rows(
    stored: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert whole rows by key: replace matching rows, insert new ones and keep the rest."""
    return stored.join(updates.select(*keys), list(keys), "left_anti").unionByName(
        updates
    )


def with_membership(
    rows: DataFrame, members: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add ``flag_col``, indicating whether the row's key exists in ``members``, which must be unique by key."""
    flagged_keys = members.select(*keys, F.lit(True).alias(flag_col))
    return rows.join(flagged_keys, list(keys), "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def require_unique(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` with an example key if any key is duplicated."""
    duplicate = rows.groupBy(*keys).count().filter("count > 1").first()
    if duplicate is not None:
        raise DuplicateKeyError(f"key held more than once: {duplicate.asDict()}")

"""Jaccard similarity join on word shingles using the Chosen Path method (Christiani, Pagh and Sivertsen, 2018).

1. Deduplicate documents by shingle set and compute a MinHash signature for each distinct set.
2. In each run, bucket the sets by one signature token. Split oversized buckets recursively on an average of
   ``1 / threshold`` additional tokens, so that a similar pair is expected to collide on one path. The number of
   runs is derived from the target recall.
3. Generate candidate pairs by brute-force comparison of compact sketches in each final bucket, tiling large
   buckets. A pair that collides in several buckets is only considered in the first, so it is checked once.
4. Verify candidates against the full shingle sets. Texts are shuffled once per cell (a batch of candidate pairs)
   rather than once per pair, and pairs are only materialized as matrices within a task.

Text is lowercased and tokenised on ASCII whitespace. Shingles are compared by 54-bit hash.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from greffe.llm.texts import (
    GOLDEN_GAMMA,
    Ragged,
    batch_by_size,
    hash_words,
    mix64,
    build_shingle_sets,
    iter_text_slices,
)
from greffe.llm.training import uniform_hash
from greffe.operators.graph import connected_components, find_local_components
from greffe.operators.keyed import lookup, apply_bloom_filter
from greffe.sources.workspace import materialize

_N_TOKENS = 64
_SKETCH_BITS = 4
_PERMUTATIONS = mix64(
    np.arange(1, _N_TOKENS + 1, dtype=np.uint64) * GOLDEN_GAMMA
) | np.uint64(1)
_EPSILON = 1e-6
_SHRINKAGE_PER_SPLIT, _MAX_PATHS_PER_RUN = 4, 12
_MEMBERS_PER_GROUP = 2048
_MEMBERS_PER_MATRIX = 384
_MATRIX_CELLS = 1 << 22
_SET_METADATA_COLUMNS = ("set_id", "doc_id", "text_hash", "n_copies")
_SIGNATURE_SCHEMA = "struct<fingerprint: binary, n_shingles: bigint, sketch: binary, signature: array<bigint>>"
_CANDIDATE_SCHEMA = (
    "block bigint, cell bigint, member bigint, partners binary, set_id bigint, doc_id bigint, text_hash bigint, "
    "n_copies bigint"
)


@dataclass(frozen=True)
class JoinSettings:
    """Similarity and partitioning settings for the join.

    ``recall`` is the probability of finding a pair in the worst case: its similarity equals ``threshold`` and its
    buckets remain oversized until the last split. Buckets with at most ``small_bucket`` sets aren't split further.
    A task verifies at most ``2 * cell_shingles`` shingles at a time, or two texts if they exceed that limit.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    small_bucket: int = 1024
    cell_shingles: int = 400_000

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.shingle_words > 0
            and self.small_bucket > 1
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def min_agreement(self) -> int:
        """A high-probability lower bound on the number of signature tokens that a similar pair shares."""
        return sum(
            cumulative_prob <= _EPSILON
            for cumulative_prob in accumulate(self._agreement_odds())
        )

    def depth(self, n_sets: int) -> int:
        """Return the maximum split depth: logarithmic in ``n_sets``, capped to limit each set's paths per run."""
        target_depth = 1 + math.ceil(
            math.log(max(n_sets / self.small_bucket, 1), _SHRINKAGE_PER_SPLIT)
        )
        return max(
            n
            for n in range(1, target_depth + 1)
            if self.threshold ** (1 - n) <= _MAX_PATHS_PER_RUN
        )

    def n_runs(self, depth: int) -> int:
        """Return the fewest runs that meet the target recall and make misses negligible for pairs in small buckets."""
        agreement_probs = list(enumerate(self._agreement_odds()))[self.min_agreement :]
        for n_runs in range(1, _N_TOKENS + 1):
            recall = sum(
                prob * (1 - (1 - self._survival(n / _N_TOKENS, depth)) ** n_runs)
                for n, prob in agreement_probs
            )
            if recall >= self.recall and (1 - self.threshold) ** n_runs <= _EPSILON:
                return n_runs
        raise ValueError(
            f"a recall of {self.recall} is out of reach at threshold {self.threshold}"
        )

    def _agreement_odds(self) -> list[float]:
        p = self.threshold
        return [
            math.comb(_N_TOKENS, n) * p**n * (1 - p) ** (_N_TOKENS - n)
            for n in range(_N_TOKENS + 1)
        ]

    def _survival(self, match_rate: float, depth: int) -> float:
        """Return the probability that a pair with this signature match rate shares a final bucket in one run."""
        min_branches, extra_branch_prob = divmod(1 / self.threshold, 1)
        survival = 1.0
        for _ in range(depth - 1):
            survival = 1 - (1 - match_rate * survival) ** min_branches * (
                1 - extra_branch_prob * match_rate * survival
            )
        return match_rate * survival


def _iter_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> Iterator[Ragged]:
    return (
        build_shingle_sets(hash_words(pc.utf8_lower(batch)), width)
        for batch in iter_text_slices(texts)
    )


def _rows_as_binary(matrix: np.ndarray) -> pa.Array:
    return Ragged(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_binary()


def _compute_slice_signatures(sets: Ragged) -> pa.Array:
    non_empty = sets.lengths > 0
    signature = np.zeros((len(non_empty), _N_TOKENS), np.uint64)
    starts = sets.offsets[:-1][non_empty]
    signature[non_empty] = np.column_stack(
        [np.minimum.reduceat(sets.values * factor, starts) for factor in _PERMUTATIONS]
    )
    signature = mix64(signature)
    # Sketch word ``b`` packs bit ``b`` of every token, so all 64 tokens can be compared in a few bitwise operations.
    sketch = np.hstack(
        [
            np.packbits((signature >> bit & 1).astype(bool), axis=1)
            for bit in range(_SKETCH_BITS)
        ]
    )
    fingerprint = np.column_stack(
        [sets.sum_rows(mix64(sets.values + salt)) for salt in _PERMUTATIONS[:2]]
    )
    tokens = pa.ListArray.from_arrays(
        np.arange(len(non_empty) + 1) * _N_TOKENS, signature.ravel().view(np.int64)
    )
    columns = [
        _rows_as_binary(fingerprint),
        sets.lengths,
        _rows_as_binary(sketch),
        tokens,
    ]
    return pa.StructArray.from_arrays(
        columns, ["fingerprint", "n_shingles", "sketch", "signature"]
    )


def _count_pairwise_overlaps(sets: Ragged) -> np.ndarray:
    """Compute the intersection size of every pair of distinct rows by multiplying incidence matrices."""
    n_rows = len(sets.lengths)
    order = np.argsort(sets.values)
    values = sets.values[order]
    rows = sets.owners()[order]
    is_duplicate = np.zeros(len(values) + 1, bool)
    is_duplicate[1:-1] = values[1:] == values[:-1]
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1
    rows = rows[is_shared]
    n_columns = columns.max(initial=-1) + 1
    chunk_width = max(1, _MATRIX_CELLS // n_rows)
    overlaps = np.zeros((n_rows, n_rows))
    for start in range(0, n_columns, chunk_width):
        entries = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((n_rows, min(chunk_width, n_columns - start)), np.float32)
        incidence[rows[entries], columns[entries] - start] = 1
        overlaps += incidence @ incidence.T
    return overlaps


def _build_candidate_matrix(members: pa.Table, min_agreement: int) -> np.ndarray:
    """Return an upper-triangular mask of each tile's pairs that have similar sketches and share no earlier bucket."""
    sketches = Ragged.from_binary(members["sketch"], np.uint64).values.reshape(
        -1, _SKETCH_BITS
    )
    mismatch_bits = reduce(
        np.bitwise_or, (plane[:, None] ^ plane for plane in sketches.T)
    )
    block = members["block"].to_numpy()
    side = members["side"].to_numpy()
    is_similar = np.bitwise_count(mismatch_bits) <= _N_TOKENS - min_agreement
    is_first_collision = (
        _count_pairwise_overlaps(Ragged.from_lists(members["earlier"])) == 0
    )
    return np.triu(
        (block[:, None] == block)
        & (side[:, None] == -side)
        & is_similar
        & is_first_collision,
        1,
    )


def _cells(
    members: pa.Table, is_candidate: np.ndarray, cell_shingles: int
) -> Iterator[pa.Table]:
    """Split candidate pairs into cells of bounded size, encoding each member's pairs in a ``partners`` bitmap."""
    candidate_rows = np.flatnonzero(is_candidate.any(0) | is_candidate.any(1))
    chunks = [
        candidate_rows[span]
        for span in batch_by_size(
            members["n_shingles"].to_numpy()[candidate_rows], cell_shingles
        )
    ]
    for cell_id, (left, right) in enumerate(combinations_with_replacement(chunks, 2)):
        rows = np.union1d(left, right)
        pairs = (
            is_candidate[np.ix_(rows, rows)]
            & np.isin(rows, left)[:, None]
            & np.isin(rows, right)
        )
        has_pair = pairs.any(0) | pairs.any(1)
        if n_members := int(has_pair.sum()):
            yield pa.table(
                {
                    "block": pa.repeat(members["block"][0], n_members),
                    "cell": np.full(n_members, cell_id),
                    "member": np.arange(n_members),
                    "partners": _rows_as_binary(
                        np.packbits(pairs[np.ix_(has_pair, has_pair)], axis=1)
                    ),
                    **{
                        name: members[name].take(rows[has_pair])
                        for name in _SET_METADATA_COLUMNS
                    },
                }
            )


class JaccardJoin:
    """Similarity self-join of ``documents`` (``doc_id``, ``text``).

    The constructor eagerly generates candidate pairs; ``groups`` and ``pairs`` verify them. Two documents match if
    the Jaccard similarity of their shingle sets is at least the threshold. There are no false positives, exact
    duplicates are always found, and other matches are found with at least the configured recall.

    A text shorter than the shingle width forms a single shingle. Null or blank texts never match. Repeated rows
    count as exact duplicates. Rows with a null id are dropped, extra columns are ignored, and empty input produces
    empty output. Results don't depend on partitioning.
    """

    def __init__(self, documents: DataFrame, settings: JoinSettings = JoinSettings()):
        def compute_signatures(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _compute_slice_signatures(sets)
                    for sets in _iter_shingle_sets(texts, settings.shingle_words)
                ]
            )

        self._settings = settings
        texts = documents.selectExpr(
            "CAST(doc_id AS bigint)", "CAST(text AS string)"
        ).filter("doc_id IS NOT NULL")
        self._texts = texts.withColumn("text_hash", F.xxhash64("text"))
        signatures = self._texts.select(
            "doc_id",
            "text_hash",
            F.arrow_udf(compute_signatures, _SIGNATURE_SCHEMA)("text").alias("signed"),
        )
        self._documents = materialize(
            signatures.select("doc_id", "text_hash", "signed.*")
        )
        canonical_doc = F.min(
            F.struct("doc_id", "text_hash", "n_shingles", "sketch", "signature")
        ).alias("first")
        sets = (
            self._documents.filter("n_shingles > 0")
            .groupBy("fingerprint")
            .agg(canonical_doc, F.count("*").alias("n_copies"))
        )
        sets_with_ids = sets.selectExpr(
            "monotonically_increasing_id() AS set_id",
            "fingerprint",
            "n_copies",
            "first.*",
        )
        self._sets = materialize(sets_with_ids)
        self._candidates = materialize(self._screen(self._final_buckets()))

    def groups(self) -> DataFrame:
        """Cluster near-duplicates into groups of any size and return one row per document:

        - ``class_id``: the lowest id in the document's connected component;
        - ``n_links``: the number of other documents it matches, including exact duplicates;
        - ``copy_of``: the lowest id with an identical shingle set.
        """

        def summarise_cell(
            members: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
        ) -> pa.Table:
            n_copies = members["n_copies"].to_numpy()
            n_members = len(members)
            n_links = np.bincount(left, n_copies[right], n_members) + np.bincount(
                right, n_copies[left], n_members
            )
            component_ids = members["doc_id"].take(
                find_local_components(n_members, left, right)
            )
            summary = members.select(["set_id", "doc_id"]).append_column(
                "anchor", component_ids
            )
            return summary.append_column("n_links", [n_links.astype(np.int64)]).filter(
                n_links > 0
            )

        matched = materialize(
            self._verify(
                summarise_cell,
                "set_id bigint, doc_id bigint, anchor bigint, n_links bigint",
            )
        )
        components = connected_components(
            matched.filter("doc_id != anchor").select("doc_id", "anchor")
        )
        duplicate_sets = (
            self._sets.join(
                matched.groupBy("set_id").agg(F.sum("n_links").alias("n_links")),
                "set_id",
                "left",
            )
            .filter("n_copies > 1 OR n_links > 0")
            .join(components, F.expr("doc_id = node"), "left")
            .selectExpr(
                "fingerprint", "doc_id AS copy_of", "component", "n_copies", "n_links"
            )
        )
        return lookup(
            self._documents.select("doc_id", "fingerprint"),
            duplicate_sets,
            ["fingerprint"],
        ).selectExpr(
            "doc_id",
            "coalesce(component, copy_of, doc_id) AS class_id",
            "coalesce(n_copies - 1, 0) + coalesce(n_links, 0) AS n_links",
            "coalesce(copy_of, doc_id) AS copy_of",
        )

    def pairs(self) -> DataFrame:
        """Return one row per matching pair of distinct sets: ``doc_a`` < ``doc_b`` and their ``similarity``.

        Each set is represented by its lowest document id. Output is quadratic in the size of a near-duplicate
        group; ``groups`` avoids this cost.
        """

        def build_pairs(
            members: pa.Table,
            left: np.ndarray,
            right: np.ndarray,
            similarity: np.ndarray,
        ) -> pa.Table:
            doc_ids = members["doc_id"].to_numpy()[np.array([left, right])]
            return pa.table(
                {
                    "doc_a": doc_ids.min(0),
                    "doc_b": doc_ids.max(0),
                    "similarity": similarity,
                }
            )

        return self._verify(
            build_pairs, "doc_a bigint, doc_b bigint, similarity double"
        )

    def _final_buckets(self) -> DataFrame:
        """Return ``path``, ``set_id`` and bucket ``size`` for each member of a final bucket with at least two sets."""
        settings = self._settings
        signatures = self._sets.select("set_id", "signature")

        def extend_path(parent: Column, token_index: Column) -> Column:
            return F.xxhash64(parent, F.col("signature")[token_index]).alias("path")

        depth = settings.depth(signatures.count())
        runs = signatures.withColumn(
            "run", F.expr(f"explode(sequence(0, {settings.n_runs(depth) - 1}))")
        )
        members = runs.select("set_id", extend_path(F.col("run"), F.col("run")))
        final_buckets = []
        while True:
            sizes = (
                members.groupBy("path")
                .agg(F.count("*").alias("size"))
                .filter("size > 1")
            )
            members = materialize(lookup(members, sizes, ["path"], "inner"))
            is_oversized = F.col("size") > settings.small_bucket
            if (
                len(final_buckets) + 1 == depth
                or members.filter(is_oversized).isEmpty()
            ):
                return reduce(DataFrame.union, final_buckets, members)
            if not final_buckets:
                signatures = materialize(
                    apply_bloom_filter(
                        signatures, members.filter(is_oversized), "set_id"
                    )
                )
            final_buckets.append(members.filter(~is_oversized))
            n_branches = F.floor(1 / settings.threshold + uniform_hash("path"))
            oversized = (
                members.filter(is_oversized)
                .groupBy("set_id")
                .agg(F.collect_list("path").alias("paths"))
            )
            oversized = oversized.join(signatures, "set_id").withColumn(
                "path", F.explode("paths")
            )
            branches = oversized.withColumn(
                "branch", F.explode(F.sequence(F.lit(1), n_branches))
            )
            branch_hash = F.xxhash64("path", "branch")
            members = branches.select(
                "set_id",
                extend_path(branch_hash, F.pmod(branch_hash, F.lit(_N_TOKENS))),
            )

    def _screen(self, buckets: DataFrame) -> DataFrame:
        """Compare all sketches within each bucket and return the candidate pairs, grouped into cells."""
        min_agreement = self._settings.min_agreement
        cell_shingles = self._settings.cell_shingles

        def generate_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            group = pa.Table.from_batches(batches).sort_by("block")
            _, starts, sizes = np.unique(
                group["block"].to_numpy(), return_index=True, return_counts=True
            )
            for span in batch_by_size(sizes, _MEMBERS_PER_MATRIX):
                members = group.slice(starts[span.start], sizes[span].sum())
                for cell in _cells(
                    members,
                    _build_candidate_matrix(members, min_agreement),
                    cell_shingles,
                ):
                    yield from cell.to_batches()

        size_limit = self._settings.small_bucket
        buckets = buckets.withColumn(
            "n_parts",
            F.expr(f"IF(size > {size_limit}, ceil(2 * size / {size_limit}), 1)"),
        )
        n_groups = math.ceil(
            (buckets.agg(F.sum("n_parts")).first()[0] or 1) / _MEMBERS_PER_GROUP
        )
        n_groups = max(
            n_groups,
            4 * int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        set_columns = [*_SET_METADATA_COLUMNS, "n_shingles", "sketch"]
        # A block is either a whole small bucket or a tile that pairs two partitions of a large bucket.
        members = (
            buckets.groupBy("set_id")
            .agg(
                F.sort_array(F.collect_list(F.struct("path", "n_parts"))).alias(
                    "buckets"
                )
            )
            .join(self._sets.select(*set_columns), "set_id")
            .selectExpr(
                *set_columns,
                "buckets.path AS paths",
                "posexplode(buckets) AS (place, bucket)",
            )
            .withColumn("own", F.expr("pmod(xxhash64(set_id), bucket.n_parts)"))
            .withColumn("other", F.expr("explode(sequence(0, bucket.n_parts - 1))"))
            .selectExpr(
                *set_columns,
                "slice(paths, 1, place) AS earlier",
                "xxhash64(bucket.path, least(own, other), greatest(own, other)) AS block",
                "CAST(sign(own - other) AS tinyint) AS side",
            )
        )
        grouped = members.withColumn("group", F.pmod("block", F.lit(n_groups))).groupBy(
            "group"
        )
        return grouped.applyInArrow(generate_candidates, _CANDIDATE_SCHEMA)

    def _verify(self, build_output: Callable[..., pa.Table], schema: str) -> DataFrame:
        """Verify each cell's candidates and call ``build_output(members, left, right, similarity)`` on the matches."""
        settings = self._settings

        def verify_cell(members: pa.Table) -> pa.Table:
            members = members.take(
                np.unique(members["member"].to_numpy(), return_index=True)[1]
            )
            bitmaps = Ragged.from_binary(members["partners"]).values.reshape(
                len(members), -1
            )
            left, right = np.nonzero(np.unpackbits(bitmaps, axis=1))
            sets = Ragged.concatenate(
                list(_iter_shingle_sets(members["text"], settings.shingle_words))
            )
            overlaps = _count_pairwise_overlaps(sets)[left, right]
            similarity = overlaps / (
                sets.lengths[left] + sets.lengths[right] - overlaps
            )
            is_match = similarity >= settings.threshold
            return build_output(
                members, left[is_match], right[is_match], similarity[is_match]
            )

        texts = apply_bloom_filter(self._texts, self._candidates, "doc_id")
        candidates_with_text = self._candidates.join(texts, ["doc_id", "text_hash"])
        return candidates_with_text.groupBy("block", "cell").applyInArrow(
            verify_cell, schema
        )

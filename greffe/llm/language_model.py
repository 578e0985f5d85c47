"""Score texts with an n-gram language model using deleted interpolation (Jelinek and Mercer, 1980).

With ``f[k]`` the relative frequency of a token given the previous ``k - 1`` tokens, the model is ::

    p[0] = 1 / (V + 1)
    p[k] = weight[k][bucket] * f[k] + (1 - weight[k][bucket]) * p[k - 1]

where the bucket is the bit length of the context count. The weights are fitted by expectation-maximisation (EM)
to maximise the leave-one-out likelihood of the training texts.

Counts cover the whole corpus and stay distributed. Texts are materialized once as blocks of token ids. Each block
hash-partitions its distinct n-grams and their local counts into shards, and each shard returns the global counts.
Pre-aggregating avoids skew: even an n-gram that makes up a third of the corpus is shuffled only once per block.
Each (block, shard) pair is packed into a single row, so Spark shuffles arrays rather than one row per n-gram.

Tokens are the ASCII-lowercased words of a text plus one end token. N-grams are compared by 64-bit hash.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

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
    lengths_to_offsets,
    mix64,
    iter_text_slices,
)
from greffe.llm.training import uniform_hash
from greffe.sources.workspace import materialize

BLOCK_BYTES = 5 << 20
N_BUCKETS = 64
_TOKENS_PER_SHARD = 500_000
# Per-row overhead added to the text size, so that empty documents count towards the block size.
_ROW_BYTES = 16
_START, _END = np.uint64(1), np.uint64(2)
_SCORED, _TRAINING, _TUNING = 0, 1, 2
_BLOCK_SCHEMA = "role int, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, vocabulary binary, tokens binary"


@dataclass(frozen=True)
class TrainingTotals:
    """Counts of texts, tokens and distinct tokens in the training set."""

    n_texts: int
    n_tokens: int
    n_types: int


@dataclass(frozen=True)
class CountedCorpus:
    """Materialized text blocks and the training counts of each block's n-grams, for every order."""

    blocks: DataFrame
    counts: DataFrame
    order: int
    totals: TrainingTotals


def _encode_block(rows: pa.RecordBatch, role: int) -> pa.RecordBatch:
    words = Ragged.concatenate(
        [
            hash_words(pc.ascii_lower(text_slice))
            for text_slice in iter_text_slices(rows["text"])
        ]
    )
    encoded = pa.array(
        np.insert(words.values, words.offsets[1:], _END)
    ).dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    # Give frequent words small ids and split the ids into byte planes to improve compression.
    frequency_order = np.argsort(-np.bincount(token_ids))
    byte_planes = (
        np.argsort(frequency_order)
        .astype("<u4")[token_ids]
        .view(np.uint8)
        .reshape(-1, 4)
        .T
    )
    return pa.record_batch(
        {
            "role": pa.array([role], pa.int32()),
            "n_tokens": [len(token_ids)],
            "doc_ids": pa.ListArray.from_arrays([0, len(rows)], rows["doc_id"]),
            "lengths": pa.ListArray.from_arrays([0, len(rows)], words.lengths + 1),
            "vocabulary": [encoded.dictionary.to_numpy()[frequency_order].tobytes()],
            "tokens": [pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)],
        }
    )


def _decode_block(block: pa.RecordBatch | pa.Table) -> Ragged:
    """Decode a single-row block into the token hashes of each text."""
    offsets = lengths_to_offsets(block["lengths"][0].values.to_numpy())
    byte_planes = np.frombuffer(
        pa.decompress(block["tokens"][0].as_buffer(), 4 * offsets[-1], "zstd"), np.uint8
    )
    token_ids = np.column_stack(tuple(byte_planes.reshape(4, -1))).view("<u4").ravel()
    return Ragged(
        np.frombuffer(block["vocabulary"][0].as_py(), np.uint64)[token_ids], offsets
    )


def _lag_values(values: np.ndarray, tokens: Ragged, fill_value: int) -> np.ndarray:
    """Lag ``values`` by one token within each text, using ``fill_value`` for the first token."""
    shifted = np.roll(values, 1)
    shifted[tokens.offsets[:-1]] = fill_value
    return shifted


def _iter_ngram_hashes(tokens: Ragged) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for orders 1, 2, ..."""
    hashes = tokens.values
    while True:
        yield hashes
        hashes = mix64(
            _lag_values(hashes, tokens, _START) * GOLDEN_GAMMA + tokens.values
        )


def _count_ngrams_for_order(blocks: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Return the training counts of each block's distinct n-grams, sorted by hash, per (block, shard) pair."""

    def build_count_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard_bounds = np.arange(n_shards, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // n_shards
        )
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            ngrams = next(
                islice(_iter_ngram_hashes(_decode_block(block)), order - 1, None)
            )
            keys, counts = np.unique(ngrams, return_counts=True)
            offsets = np.append(np.searchsorted(keys, shard_bounds), len(keys))
            requests = {
                "block": pa.repeat(block["block"][0], n_shards),
                "shard": np.arange(n_shards),
                "keys": Ragged(keys, offsets).to_binary(),
                "counts": Ragged(
                    counts * (block["role"][0].as_py() != _SCORED), offsets
                ).to_binary(),
            }
            yield pa.record_batch(requests).filter(np.diff(offsets) > 0)

    def aggregate_shard_counts(requests: pa.Table) -> pa.Table:
        keys = Ragged.from_binary(requests["keys"], np.uint64)
        inverse = np.unique(keys.values, return_inverse=True)[1]
        totals = np.bincount(
            inverse, Ragged.from_binary(requests["counts"], np.int64).values
        ).astype(np.int64)
        counts = Ragged(totals[inverse], keys.offsets).to_binary()
        n_types = np.where(np.arange(len(requests)) == 0, np.count_nonzero(totals), 0)
        return (
            requests.select(["block", "shard"])
            .append_column("counts", counts)
            .append_column("n_types", [n_types])
        )

    requests = blocks.drop("doc_ids").mapInArrow(
        build_count_requests, "block bigint, shard bigint, keys binary, counts binary"
    )
    schema = "block bigint, shard bigint, counts binary, n_types bigint"
    return materialize(
        requests.groupBy("shard").applyInArrow(aggregate_shard_counts, schema)
    ).withColumn("order", F.lit(order))


def count_ngrams(
    documents: DataFrame,
    is_training: Column,
    order: int = 3,
    tuning_share: float = 0.05,
    block_bytes: int = BLOCK_BYTES,
) -> CountedCorpus:
    """Encode all rows (``doc_id``, ``text``) for scoring and count the n-grams of those matching ``is_training``.

    A ``tuning_share`` fraction of the training texts is sampled by hash for leave-one-out tuning in ``fit_weights``.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES
            for role in (_SCORED, _TRAINING, _TUNING):
                row_indices = np.flatnonzero(batch["role"].to_numpy() == role)
                for chunk in batch_by_size(sizes[row_indices], block_bytes):
                    yield _encode_block(batch.take(row_indices[chunk]), role)

    training_role = F.when(
        uniform_hash("doc_id", F.lit("tuning")) < tuning_share, _TUNING
    ).otherwise(_TRAINING)
    role = F.when(is_training, training_role).otherwise(_SCORED).alias("role")
    rows = documents.select(
        F.col("doc_id").cast("long"),
        F.expr("coalesce(CAST(text AS string), '') AS text"),
        role,
    )
    blocks = materialize(
        rows.mapInArrow(encode_blocks, _BLOCK_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )

    def sum_where(expression: str, condition: str = f"role != {_SCORED}") -> Column:
        return F.expr(f"coalesce(sum({expression}) FILTER (WHERE {condition}), 0)")

    n_texts, n_tokens, n_corpus_tokens = blocks.agg(
        sum_where("size(lengths)"), sum_where("n_tokens"), sum_where("n_tokens", "true")
    ).first()
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(2 * n_partitions, math.ceil(n_corpus_tokens / _TOKENS_PER_SHARD))
    counts = [
        _count_ngrams_for_order(blocks, ngram_order, n_shards)
        for ngram_order in range(1, order + 1)
    ]
    totals = TrainingTotals(
        n_texts, n_tokens, counts[0].agg(sum_where("n_types", "true")).first()[0]
    )
    return CountedCorpus(
        blocks, reduce(DataFrame.union, counts).drop("n_types"), order, totals
    )


def _map_blocks(
    blocks: DataFrame, counts: DataFrame, order: int, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func(doc_ids, tokens, counts)`` to each block, where ``counts`` yields one array per order."""

    def process_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        tokens = _decode_block(block)

        def lookup_counts(ngram_order: int, hashes: np.ndarray) -> np.ndarray:
            sorted_counts = block_counts.filter(
                pc.field("order") == ngram_order
            ).sort_by("shard")["counts"]
            return Ragged.from_binary(sorted_counts, np.int64).values[
                np.unique(hashes, return_inverse=True)[1]
            ]

        return func(
            block["doc_ids"][0].values,
            tokens,
            map(lookup_counts, range(1, order + 1), _iter_ngram_hashes(tokens)),
        )

    return (
        blocks.groupBy("block")
        .cogroup(counts.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _iter_ngram_estimates(
    tokens: Ragged,
    counts: Iterator[np.ndarray],
    n_tokens: np.ndarray | int,
    n_texts: int,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each token's n-gram count, relative frequency and context bucket (0 if unseen), one order at a time.

    Every token except the end token has a successor, so the context count equals the count of the (n-1)-gram
    ending at the previous token.
    """
    context_counts = np.broadcast_to(n_tokens, len(tokens.values))
    for count in counts:
        yield count, count / np.maximum(context_counts, 1), np.frexp(context_counts)[1]
        context_counts = _lag_values(count, tokens, n_texts)


def _compute_leave_one_out_estimates(corpus: CountedCorpus) -> DataFrame:
    """Compute ``f<k>`` and ``bucket<k>`` for each token in the tuning set, excluding its own text from the counts."""
    totals = corpus.totals
    orders = range(1, corpus.order + 1)

    def estimate_block(
        _: pa.Array, tokens: Ragged, counts: Iterator[np.ndarray]
    ) -> pa.Table:
        salt = mix64(tokens.owners(np.uint64))

        def subtract_own_counts(count: np.ndarray, hashes: np.ndarray) -> np.ndarray:
            _, inverse, own_counts = np.unique(
                hashes ^ salt, return_inverse=True, return_counts=True
            )
            return count - own_counts[inverse]

        n_tokens = np.repeat(totals.n_tokens - tokens.lengths, tokens.lengths)
        estimates = _iter_ngram_estimates(
            tokens,
            map(subtract_own_counts, counts, _iter_ngram_hashes(tokens)),
            n_tokens,
            totals.n_texts - 1,
        )
        columns = {}
        for k, (_, frequency, bucket) in enumerate(estimates, 1):
            columns |= {f"f{k}": frequency.astype(np.float32), f"bucket{k}": bucket}
        return pa.table(columns)

    blocks = corpus.blocks.filter(F.col("role") == _TUNING)
    counts = corpus.counts.join(blocks.select("block"), "block", "left_semi")
    schema = ", ".join(f"f{k} float, bucket{k} int" for k in orders)
    return _map_blocks(blocks, counts, corpus.order, estimate_block, schema)


def fit_weights(
    corpus: CountedCorpus, max_passes: int = 20, tolerance: float = 2e-3
) -> np.ndarray:
    """Fit the interpolation weight for each order (row) and context bucket (column) using EM.

    Each pass runs one aggregation. Fitting stops when the per-token log-likelihood improves by less than
    ``tolerance``. A pseudocount of 0.5 per outcome keeps weights away from 0 and 1, so no text has zero probability.
    """
    orders = range(1, corpus.order + 1)
    estimates = materialize(_compute_leave_one_out_estimates(corpus))
    is_seen = np.arange(N_BUCKETS) > 0
    weights = np.full((corpus.order, N_BUCKETS), 0.5) * is_seen
    best_log_likelihood = -math.inf
    for _ in range(max_passes):
        interpolated = estimates.withColumn(
            "p0", F.lit(1 / (corpus.totals.n_types + 1))
        )
        for k in orders:
            weight = F.expr(
                f"array({', '.join(f'{value!r}d' for value in weights[k - 1].tolist())})[bucket{k}]"
            )
            weighted_freq = weight * F.col(f"f{k}")
            interpolated = interpolated.withColumns(
                {
                    f"own{k}": weighted_freq,
                    f"p{k}": weighted_freq + (1 - weight) * F.col(f"p{k - 1}"),
                }
            )
        # E-step: posterior probabilities of backing off to each order and of emitting the token from that order.
        count_aggs, reach_prob = [], F.lit(1.0)
        for k in reversed(orders):
            emit_prob = F.col(f"own{k}") / F.col(f"p{k}")
            count_aggs += [
                F.sum(reach_prob).alias(f"reached{k}"),
                F.sum(reach_prob * emit_prob).alias(f"drawn{k}"),
            ]
            reach_prob = reach_prob * (1 - emit_prob)
        likelihood_aggs = [
            F.sum(F.log(f"p{corpus.order}")).alias("likelihood"),
            F.count("*").alias("n"),
        ]
        bucket_stats = (
            interpolated.groupBy(*(f"bucket{k}" for k in orders))
            .agg(*count_aggs, *likelihood_aggs)
            .toArrow()
        )
        if not len(bucket_stats):
            break
        for k in orders:
            emit_counts = np.bincount(
                bucket_stats[f"bucket{k}"], bucket_stats[f"drawn{k}"], N_BUCKETS
            )
            reach_counts = np.bincount(
                bucket_stats[f"bucket{k}"], bucket_stats[f"reached{k}"], N_BUCKETS
            )
            # Round so that the weights don't depend on floating-point summation order across tasks.
            weights[k - 1] = (
                np.clip(
                    np.round((emit_counts + 0.5) / (reach_counts + 1), 6),
                    1e-6,
                    1 - 1e-6,
                )
                * is_seen
            )
        log_likelihood = (
            pc.sum(bucket_stats["likelihood"]).as_py()
            / pc.sum(bucket_stats["n"]).as_py()
        )
        if log_likelihood - best_log_likelihood < tolerance:
            break
        best_log_likelihood = log_likelihood
    return weights


def score_texts(corpus: CountedCorpus, weights: np.ndarray) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 probabilities per document.

    ``score`` uses the interpolated model and ``base_score`` a unigram model with add-one smoothing. Null or empty
    texts consist of just the end token, and long texts are not truncated. Null ids are kept. Duplicate rows are
    each counted and scored, and other columns are ignored. Both scores are 0 if there is no training data. Empty
    input returns no rows.
    """
    totals = corpus.totals

    def score_block(
        doc_ids: pa.Array, tokens: Ragged, counts: Iterator[np.ndarray]
    ) -> pa.Table:
        columns = {"doc_id": doc_ids, "n_tokens": tokens.lengths}
        probability = 1 / (totals.n_types + 1)
        for k, (count, frequency, bucket) in enumerate(
            _iter_ngram_estimates(tokens, counts, totals.n_tokens, totals.n_texts)
        ):
            if k == 0:
                columns["n_known"] = tokens.sum_rows(count > 0, np.int64)
                columns["base_score"] = tokens.sum_rows(
                    np.log10((count + 1) / (totals.n_tokens + totals.n_types + 1))
                )
            probability = probability + weights[k][bucket] * (frequency - probability)
        return pa.table(columns | {"score": tokens.sum_rows(np.log10(probability))})

    schema = "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
    return _map_blocks(corpus.blocks, corpus.counts, corpus.order, score_block, schema)

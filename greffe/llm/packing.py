"""Hierarchical packing of documents into training sequences of several context lengths (Yao et al., 2025).

Documents are hash-partitioned into pools of bounded size, which also randomises their order. This is the only
shuffle: one task tokenizes a pool, assigns each document to the smallest window that fits it, packs the tiers from
the longest window down, fills gaps from the shorter tiers, and batches sequences of similar attention cost into
training steps.
"""

import math
from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from greffe.llm.texts import Ragged, lengths_to_offsets
from greffe.llm.tokens import TextEncoder

CONTEXT_LENGTHS = (512, 1024, 2048)
POOL_BYTES = 8 << 20
# Per-row overhead added to the text size, so that empty documents count towards the pool size.
_ROW_BYTES = 64
_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, window bigint, step_id bigint, copy bigint"
)


class Piece(NamedTuple):
    """A contiguous span of one document's tokens. Pieces sort by length."""

    length: int
    document: int
    start: int


def _total_length(pieces: list[Piece]) -> int:
    return sum(piece.length for piece in pieces)


def _pack_best_fit(pieces: list[Piece], window: int) -> list[list[Piece]]:
    """Bin-pack ``pieces`` (sorted ascending) using best-fit decreasing. Return the fullest sequences first."""
    sequences, gaps = [], []
    for piece in reversed(pieces):
        gap_index = bisect_left(gaps, (piece.length,))
        if gap_index == len(gaps):
            gaps.append((window, len(sequences)))
            sequences.append([])
        gap, sequence_index = gaps.pop(gap_index)
        sequences[sequence_index].append(piece)
        insort(gaps, (gap - piece.length, sequence_index))
    return [sequences[sequence_index] for _, sequence_index in gaps]


def _fill_gaps(
    sequences: list[list[Piece]], fillers: list[Piece], window: int
) -> Iterator[list[Piece]]:
    """Fill each sequence to capacity by repeatedly popping the longest piece that fits from the sorted ``fillers``.

    A filler is split only when none fits whole. If fillers run out, the least full sequence is unpacked for more.
    """
    unfilled = deque(sequences)
    while unfilled:
        sequence = unfilled.popleft()
        gap = window - _total_length(sequence)
        while gap and (fillers or unfilled):
            if not fillers:
                fillers.extend(sorted(unfilled.pop()))
            piece = fillers.pop(bisect_left(fillers, (gap + 1,)) - 1)
            if piece.length > gap:
                insort(
                    fillers,
                    Piece(piece.length - gap, piece.document, piece.start + gap),
                )
                piece = piece._replace(length=gap)
            sequence.append(piece)
            gap -= piece.length
        yield sequence


def pack_tiers(
    lengths: Sequence[int], windows: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack documents of the given lengths into sequences, keyed by window size. At most one sequence is not full."""
    windows = sorted(set(windows), reverse=True)
    max_window = windows[0]
    tiers = {window: [] for window in windows}
    pending = []
    for doc_index, length in enumerate(lengths):
        remainder = length % max_window
        tiers[max_window] += (
            [Piece(max_window, doc_index, start)]
            for start in range(0, length - remainder, max_window)
        )
        if remainder:
            pending.append(Piece(remainder, doc_index, length - remainder))
    pending.sort()
    for window, next_window in zip(windows, [*windows[1:], 0]):
        # Leftover pieces from a sequence unpacked for fillers may need to be repacked in this tier.
        while (split_index := bisect_left(pending, (next_window + 1,))) < len(pending):
            pending, tier_pieces = pending[:split_index], pending[split_index:]
            tiers[window] += _fill_gaps(
                _pack_best_fit(tier_pieces, window), pending, window
            )
    return tiers


def _iter_placements(
    tiers: dict[int, list[list[Piece]]], step_tokens: int
) -> Iterator[tuple[int, ...]]:
    """Yield (document, start, length, sequence, offset, window, step) for every piece.

    Each step batches sequences with the same window size and similar attention cost (the sum of squared piece
    lengths) to balance the load across devices.
    """
    sequence_index = step = 0
    for window, sequences in tiers.items():
        sorted_by_cost = sorted(
            sequences,
            key=lambda pieces: sum(piece.length**2 for piece in pieces),
            reverse=True,
        )
        batch_size = step_tokens // window
        for batch_start in range(0, len(sorted_by_cost), batch_size):
            for sequence in sorted_by_cost[batch_start : batch_start + batch_size]:
                offset = 0
                for piece in sequence:
                    yield piece.document, piece.start, piece.length, sequence_index, offset, window, step
                    offset += piece.length
                sequence_index += 1
            step += 1


def pack_documents(
    documents: DataFrame,
    encoder: TextEncoder,
    end_id: int,
    windows: Sequence[int] = CONTEXT_LENGTHS,
    step_tokens: int = 8 * max(CONTEXT_LENGTHS),
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and pack the token ids into sequences. Return one row per piece:

    - ``doc_id``, ``start``, ``length``, ``doc_tokens``: the piece's token span within its document;
    - ``ids``: the token ids in that span, as little-endian unsigned 32-bit integers;
    - ``sequence_id``, ``offset``, ``window``: its sequence, its offset in it and the sequence's context length;
    - ``step_id``: the training batch, made of sequences with the same window size totalling ``step_tokens`` tokens.

    In each pool of about ``pool_bytes`` of text, at most one sequence needs padding and at most one step per window
    is incomplete. Null or empty texts consist of just the end id, long texts are split into as many pieces as
    needed, and null ids are kept. Rows with duplicate ids are all packed and distinguished by the 0-based ``copy``
    column. Ties are broken by id, other columns are ignored, and empty input returns no rows. The result doesn't
    depend on partitioning.
    """
    if not 0 < min(windows) <= max(windows) <= step_tokens:
        raise ValueError("windows must be positive and no longer than step_tokens")

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        encoded = encoder.encode(pool["text"])
        # Workers are reused across jobs, and Arrow would otherwise retain the encoder's scratch memory.
        pa.default_memory_pool().release_unused()
        token_ids = np.insert(encoded.values, encoded.offsets[1:], end_id).astype(
            "<u4", copy=False
        )
        lengths = encoded.lengths + 1
        placements = sorted(
            _iter_placements(pack_tiers(lengths.tolist(), windows), step_tokens)
        )
        doc_index, start, length, sequence_index, offset, window, step = np.array(
            placements, np.int64
        ).T
        first_occurrence = (
            pc.rank(pool["doc_id"], tiebreaker="min").to_numpy().astype(np.int64) - 1
        )
        base_id = pool["pool"][0].as_py() << 32
        return pa.table(
            {
                "doc_id": pool["doc_id"].take(doc_index),
                "start": start,
                "length": length,
                "ids": Ragged(token_ids, lengths_to_offsets(length)).to_binary(),
                "doc_tokens": lengths[doc_index],
                "sequence_id": base_id + sequence_index,
                "offset": offset,
                "window": window,
                "step_id": base_id + step,
                "copy": doc_index - first_occurrence[doc_index],
            }
        )

    rows = documents.selectExpr(
        "CAST(doc_id AS bigint)", "coalesce(CAST(text AS string), '') AS text"
    )
    n_bytes = (
        rows.agg(F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)).first()[0]
        or 1
    )
    pool_id = F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(math.ceil(n_bytes / pool_bytes))
    )
    return (
        rows.withColumn("pool", pool_id)
        .groupBy("pool")
        .applyInArrow(pack_pool, _PIECE_SCHEMA)
    )

"""NumPy views of Arrow text columns for vectorized batch processing.

Null texts are treated as empty. A word is a sequence of bytes delimited by ASCII whitespace.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19
_ROW_BITS = 10
SLICE_ROWS = 1 << _ROW_BITS
# The golden ratio as a 64-bit fraction: an odd multiplier that spreads small numbers over all bits.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the ranges that start at ``starts[i]`` and contain ``lengths[i]`` values."""
    offsets = lengths_to_offsets(lengths) * step
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(0, offsets[-1], step)


class Ragged(NamedTuple):
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> "Ragged":
        """View each value of a string or binary column as a row of ``dtype``. The column must have no nulls."""
        column = column.cast(pa.large_binary())
        column = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array | pa.ChunkedArray) -> "Ragged":
        return cls(
            pc.list_flatten(column).to_numpy(),
            lengths_to_offsets(pc.list_value_length(column).to_numpy()),
        )

    @classmethod
    def concatenate(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def to_binary(self) -> pa.Array:
        """Pack each row into one binary value, which Spark can transfer without per-element serialization."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self, dtype: type = np.int64) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1, dtype=dtype), self.lengths)

    def sum_rows(self, terms: np.ndarray, dtype: type | None = None) -> np.ndarray:
        """Sum ``terms``, which has one entry per value, by row. Empty rows sum to 0."""
        sums = np.zeros(len(self.offsets) - 1, dtype or terms.dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=sums.dtype
        )
        return sums


def batch_by_size(
    sizes: np.ndarray, max_size: int, max_items: int | None = None
) -> Iterator[slice]:
    """Yield slices of consecutive items totalling at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        stop = min(stop, start + max_items) if max_items else stop
        yield slice(start, stop)
        start = stop


def iter_text_slices(texts: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    """Yield slices of whole texts, small enough for per-byte arrays to fit in the CPU cache."""
    texts = texts.fill_null("")
    return (
        texts[rows]
        for rows in batch_by_size(
            pc.binary_length(texts).to_numpy(), SLICE_BYTES, SLICE_ROWS
        )
    )


def to_padded_bytes(texts: pa.Array, n_spaces: int) -> Ragged:
    """Return the UTF-8 bytes of each text, left-padded with spaces to separate it from the previous text."""
    return Ragged.from_binary(
        pc.binary_replace_slice(texts.fill_null(""), 0, 0, " " * n_spaces)
    )


def byte_windows(data: np.ndarray, dtype: type) -> np.ndarray:
    """Return the sliding window at each byte offset as a little-endian integer, padding the end with spaces."""
    window = np.dtype(dtype).newbyteorder("<")
    return np.ndarray(
        data.shape,
        window,
        np.append(data, np.full(window.itemsize, 32, np.uint8)),
        strides=(1,),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_words(texts: pa.Array) -> Ragged:
    """Return a 64-bit hash of each word in each text, computed over all of the word's bytes."""
    data, offsets = to_padded_bytes(texts, 1)
    in_word = (data != 32) & ((data < 9) | (data > 13))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    # Read each word in 8-byte lanes, salting each lane with the number of bytes remaining in the word.
    n_lanes = (ends - starts + 7) >> 3
    lanes = Ragged(concat_ranges(starts, n_lanes, 8), lengths_to_offsets(n_lanes))
    n_remaining = np.repeat(ends, n_lanes) - lanes.values
    lane_data = (
        byte_windows(data, np.uint64)[lanes.values]
        & _LOW_BYTE_MASKS[np.minimum(n_remaining, 8)]
    )
    hashes = lanes.sum_rows(
        mix64(lane_data + n_remaining.view(np.uint64) * GOLDEN_GAMMA)
    )
    return Ragged(hashes, np.searchsorted(starts, offsets))


def build_shingle_sets(words: Ragged, width: int) -> Ragged:
    """Return the sorted, distinct hashes of the ``width``-word shingles of each text in a single slice.

    A text shorter than ``width`` words produces one shingle of all its words. A text with no words produces none.
    """
    row_ids = words.owners(np.uint64)
    n_remaining = np.repeat(words.offsets[1:], words.lengths) - np.arange(len(row_ids))
    hashes = words.values
    for shift in range(1, width):
        hashes = hashes * GOLDEN_GAMMA + np.roll(words.values, -shift) * (
            n_remaining > shift
        )
    is_start = n_remaining >= np.repeat(np.minimum(words.lengths, width), words.lengths)
    # Store the row index in the high bits so that one sort can order and deduplicate the shingles of all texts.
    hash_bits = 64 - _ROW_BITS
    keys = np.sort((row_ids << hash_bits | mix64(hashes) >> _ROW_BITS)[is_start])
    keys = np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])
    offsets = np.searchsorted(
        keys >> hash_bits, np.arange(len(words.offsets), dtype=np.uint64)
    )
    return Ragged(keys & np.uint64((1 << hash_bits) - 1), offsets)

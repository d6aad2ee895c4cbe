"""Vectorized helpers for tokenizing and hashing a batch of texts within a task, without a per-word Python loop."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE = 0x20

# Translation table for `TokenizedTexts` that treats only ASCII whitespace as a word separator.
WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")

# 2**64 divided by the golden ratio. It is odd, so it has a multiplicative inverse modulo 2**64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SEGMENT_THRESHOLD = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs ``(i, j)`` with ``j < counts[i]`` as two parallel arrays."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - lengths_to_offsets(counts)[group_indices],
    )


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array from the ``values`` between consecutive ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of the ``values`` between consecutive ``offsets``."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_segments(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each segment between consecutive ``offsets``, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    starts, lengths = offsets[:-1], np.diff(offsets)
    hashes = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    active = np.flatnonzero(lengths > 8)
    for pos in range(8, _LONG_SEGMENT_THRESHOLD, 8):
        remaining = lengths[active] - pos
        hashes[active] = mix64(
            hashes[active]
            ^ (
                uint64_view[starts[active] + pos]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        active = active[remaining > 8]
    hashes[active] = np.array(
        [xxhash.xxh3_64_intdigest(data[offsets[i] : offsets[i + 1]]) for i in active],
        np.uint64,
    )
    return hashes


class TokenizedTexts:
    """A batch of texts tokenized into words, which are indexed consecutively across the batch.

    ``translation_table`` is a ``bytes.translate`` table mapping every separator to a space. ``data`` holds the
    space-terminated words. Word ``i`` starts at byte ``bounds[i]``, and text ``t`` starts at word ``first[t]``.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes = WHITESPACE_TO_SPACE):
        raw, text_offsets = flatten_bytes(
            pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
        )
        normalized = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
        keep_mask = normalized != SPACE
        word_boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
        starts = word_boundaries[::2]
        ends = word_boundaries[1::2]
        keep_mask[ends] = True
        self.data = normalized[keep_mask]
        self.bounds = lengths_to_offsets(ends - starts + 1)
        self.first = np.searchsorted(starts, text_offsets)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the given words."""
        return np.searchsorted(self.first, word_indices, "right") - 1

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start word index of every sliding window of ``length`` words within a text."""
        text_indices, offsets = expand_counts(np.maximum(self.counts - length + 1, 0))
        return text_indices, self.first[text_indices] + offsets

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each shingle's text index, start word index and length. A shorter text with words is one shingle."""
        lengths = np.minimum(self.counts, length)
        text_indices, offsets = expand_counts(
            np.where(lengths > 0, self.counts - lengths + 1, 0)
        )
        return text_indices, self.first[text_indices] + offsets, lengths[text_indices]

    def run_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Compute a 64-bit polynomial hash of each word span, in constant time per span."""
        prefix_sums, inverse_powers = self._prefix_hashes
        return (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[
            starts
        ]

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words of each span as space-separated bytes. Spans must be non-empty."""
        data = memoryview(self.data)
        return [
            data[a : b - 1].tobytes()
            for a, b in zip(self.bounds[starts].tolist(), self.bounds[ends].tolist())
        ]

    @cached_property
    def _prefix_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            hash_segments(self.data, self.bounds)
            * np.cumprod(np.full(len(self), GOLDEN_GAMMA)),
            out=sums[1:],
        )
        return sums, np.cumprod(np.full(len(self), _GOLDEN_GAMMA_INVERSE))

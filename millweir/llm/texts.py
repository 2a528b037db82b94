"""Vectorised NumPy/Arrow helpers for batches of text within a task: byte buffers, word splitting and hashing."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1024 * 1024

# The multipliers of the SplitMix64 finaliser, and its increment.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of about ``max_bytes`` of text each, without splitting any text."""
    return slice_by_cost(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def slice_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices whose total cost, excluding the last item, is below ``budget``."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(costs)[:-1] // budget, prepend=-1))
    return (slice(*pair) for pair in pairwise([*starts.tolist(), len(costs)]))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def substrings(data: np.ndarray, starts: np.ndarray, size: int) -> pa.Array:
    """Extract ``size`` bytes at each offset in ``starts``."""
    windows = np.lib.stride_tricks.sliding_window_view(data, size)[starts]
    return pa.Array.from_buffers(
        pa.binary(size), len(starts), [None, pa.py_buffer(windows)]
    )


def first_occurrences(codes: np.ndarray) -> np.ndarray:
    """Return a mask of each code's first occurrence. Codes must be assigned in order of first appearance."""
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


@dataclass(frozen=True)
class Ragged:
    """Variable-length sequences in one flat array: sequence ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype: str = "u1") -> Ragged:
        """View the bytes of non-null strings or binaries as sequences of ``dtype``."""
        binaries = strings.cast(pa.large_binary())
        _, offsets_buffer, data = binaries.buffers()
        bounds = np.frombuffer(offsets_buffer, np.int64)[
            binaries.offset : binaries.offset + len(binaries) + 1
        ]
        values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(
            dtype
        )
        return cls(values, (bounds - bounds[0]) // values.itemsize)

    @property
    def sizes(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter each sequence to the values selected by ``mask``."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def counts(self, mask: np.ndarray) -> np.ndarray:
        """Count the values selected by ``mask`` in each sequence."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms``, which has one element per value, within each sequence."""
        totals = np.zeros(len(self.bounds) - 1, terms.dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(terms, self.bounds[:-1][non_empty])
        return totals

    def as_lists(self) -> pa.Array:
        """Convert to an Arrow array with one list per sequence."""
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def as_binaries(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each sequence."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(),
            len(self.bounds) - 1,
            [None, offsets, pa.py_buffer(self.values)],
        )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


@dataclass(frozen=True)
class Words:
    """Byte offsets of the words in a batch of texts. Text ``i`` contains words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Split non-null texts into words on ASCII whitespace."""
        text_bytes = Ragged.of_bytes(texts)
        in_word = ~is_space(text_bytes.values)
        mid_word = np.zeros(len(in_word) + 1, bool)
        mid_word[1:-1] = in_word[:-1] & in_word[1:]
        mid_word[text_bytes.bounds] = False
        starts = np.flatnonzero(in_word & ~mid_word[:-1])
        ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
        return cls(
            text_bytes.values, starts, ends, np.searchsorted(starts, text_bytes.bounds)
        )

    def hashes(self) -> Ragged:
        """Compute a 64-bit hash of each word, deterministic across tasks."""
        blocks = sliding_uint64(self.data)
        sizes = self.ends - self.starts
        hashes = mix64(
            (blocks[self.starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)])
            + sizes.astype(np.uint64) * GOLDEN_GAMMA
        )
        pending = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ (
                    blocks[self.starts[pending] + offset]
                    & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
                )
            )
            pending = pending[remaining > 8]
        for index in pending:
            digest = hashlib.blake2b(
                self.data[self.starts[index] : self.ends[index]], digest_size=8
            ).digest()
            hashes[index] = int.from_bytes(digest)
        return Ragged(hashes, self.bounds)


def window_hashes(word_hashes: Ragged, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-gram of up to ``width`` words at each position in a text. Also return a mask of full n-grams."""
    remaining = np.repeat(word_hashes.bounds[1:], word_hashes.sizes) - np.arange(
        len(word_hashes.values)
    )
    multipliers = mix64(np.arange(1, width + 1, dtype=np.uint64)) | 1
    hashes = word_hashes.values * multipliers[0]
    for offset in range(1, width):
        hashes[:-offset] += (
            word_hashes.values[offset:]
            * multipliers[offset]
            * (remaining[:-offset] > offset)
        )
    return hashes, remaining >= width

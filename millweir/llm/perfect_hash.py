"""A minimal perfect hash function for one index partition, using a cascade of bit arrays (Limasset et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from millweir.llm.texts import GOLDEN_GAMMA, mix64, sizes_to_offsets

_BITS_PER_KEY = 2


def _hash_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        mix64(keys ^ np.uint64((level + 1) * int(GOLDEN_GAMMA) % 2**64))
        % np.uint64(size)
    ).astype(np.int64)


@dataclass(frozen=True)
class PerfectHash:
    """Maps n distinct 64-bit keys to slots 0 to n - 1, using about 3.3 bits of storage per key.

    At each level, a key with no collision sets its bit, and colliding keys move to the next level. A key's slot is
    its rank: the number of set bits before its own. A lookup visits 1.6 levels on average, regardless of key count.
    """

    bits: np.ndarray
    level_sizes: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a perfect hash function for the given distinct unsigned keys."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            size = 64 + _BITS_PER_KEY * len(keys) // 8 * 8
            positions = _hash_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        packed = np.packbits(np.concatenate([np.empty(0, bool), *levels]))
        return cls.from_packed(
            packed, np.array([len(level) for level in levels], np.int64)
        )

    @classmethod
    def from_packed(cls, packed: np.ndarray, level_sizes: np.ndarray) -> PerfectHash:
        """Restore a hash function from its :attr:`packed` bits and level sizes."""
        bits = np.unpackbits(packed).astype(bool)
        return cls(bits, level_sizes, sizes_to_offsets(bits).astype(np.int32))

    @property
    def packed(self) -> np.ndarray:
        """The bit arrays of all levels, packed into bytes."""
        return np.packbits(self.bits)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes.tolist()):
            if not len(pending):
                break
            positions = level_offset + _hash_positions(keys[pending], level, size)
            is_set = self.bits[positions]
            slots[pending[is_set]] = self.ranks[positions[is_set]]
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots

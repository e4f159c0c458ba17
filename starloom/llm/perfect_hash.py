"""A minimal perfect hash function based on Limasset, Rizk, Chikhi and Peterlongo (SEA 2017).

Keys are hashed into a bit array. A key with no collision sets its bit, and colliding keys are
rehashed into the next, smaller array. A key's slot is its rank (the number of set bits before its
own), so ``n`` keys map to exactly slots 0 to ``n - 1``, at about 3.3 bits and 1.6 probes per key.
"""

from typing import Self

import numpy as np

from starloom.llm.batches import mix64, lengths_to_offsets

_BITS_PER_KEY = 2
_WORD = np.dtype("<u8")
_WORD_BITS = 64


class PerfectHash:
    """Maps each key in a fixed key set to a unique slot."""

    def __init__(self, words_per_level: np.ndarray, words: np.ndarray) -> None:
        self._level_words = words_per_level.astype(np.int64)
        self._words = words
        self._set_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build a perfect hash function from distinct 64-bit keys."""
        if len(np.unique(keys)) != len(keys):
            raise ValueError("the keys of a perfect hash function must be distinct")
        levels: list[np.ndarray] = []
        while len(keys) or not levels:
            size = (_BITS_PER_KEY * len(keys) // _WORD_BITS + 1) * _WORD_BITS
            positions = _positions(keys, len(levels), size)
            is_unique = np.bincount(positions, minlength=size) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view(_WORD))
            keys = keys[~is_unique[positions]]
        return cls(np.array([len(level) for level in levels]), np.concatenate(levels))

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a hash function written by ``to_bytes``."""
        words = np.frombuffer(data, _WORD)
        header_length = 1 + int(words[0])
        return cls(words[1:header_length], words[header_length:])

    def to_bytes(self) -> bytes:
        """Serialize the level count, level lengths and bit arrays as 64-bit words."""
        header = np.array([len(self._level_words), *self._level_words], _WORD)
        return header.tobytes() + self._words.tobytes()

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, length in enumerate(self._level_words):
            if not len(pending):
                break
            positions = _positions(keys[pending], level, length * _WORD_BITS)
            word_idx = word_offset + positions // _WORD_BITS
            mask = np.uint64(1) << (positions % _WORD_BITS).astype(np.uint64)
            is_set = self._words[word_idx] & mask != 0
            rank = self._set_before[word_idx] + np.bitwise_count(
                self._words[word_idx] & (mask - 1)
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            word_offset += length
        return slots


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix64(keys, level) % np.uint64(size)).astype(np.int64)

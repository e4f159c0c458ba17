"""Tokenizes columns of text by encoding each distinct word once."""

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa

from starloom.llm.batches import binary_column, raw_bytes

TOKEN_ID = np.dtype("<u4")

_MAX_CACHED_BYTES = 96 << 20
_BYTES_PER_ENTRY = 120


def _build_word_end_table() -> np.ndarray:
    """Build a lookup table marking byte values that never end a UTF-8 whitespace character."""
    spaces = filter(str.isspace, map(chr, range(0x10000)))
    return ~np.isin(np.arange(256), [space.encode()[-1] for space in spaces])


_ENDS_WORD = _build_word_end_table()
_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])
_IS_SEPARATOR = np.isin(np.arange(256), list(b" \n"))
_MAY_START_WORD = _IS_SEPARATOR | np.isin(np.arange(256), list(b".,!?;:#$%&*"))
_PROBE_TEXT = (
    "One, two.\nThree  four...\n\n  it's 5.5\nCafé, é a!! b? c; d: e# f$ g% h& i**\n"
)


def _follows_letter(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Check if each UTF-8 byte position follows an ASCII letter or one in U+00C0 to U+00FF."""
    last = data[positions - 1]
    lead = data[np.maximum(positions - 2, 0)]
    is_accented = (lead == "À".encode()[0]) & ~np.isin(last, list("×÷".encode()))
    return _IS_LETTER[last] | is_accented


class WordCache(ABC):
    """Encodes texts word by word, caching the token ids within a fixed memory budget.

    Text is split where a space or line feed follows non-whitespace, and where common punctuation
    follows a letter. This leaves the token ids unchanged as long as tokens never cross word
    boundaries. A tokenizer that violates this on a probe text is rejected.
    """

    def __init__(self) -> None:
        self._cached: dict[str, bytes] = {}
        self._size = 0
        if [self.encode(pa.array([_PROBE_TEXT]))[0].tobytes()] != self.encode_words(
            [_PROBE_TEXT]
        ):
            raise ValueError(
                "the tokenizer has tokens that reach beyond the end of a word"
            )

    @abstractmethod
    def encode_words(self, words: list[str]) -> list[bytes]:
        """Return the packed token ids of each word."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, text_offsets = raw_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        candidates = np.flatnonzero(_MAY_START_WORD.take(data[1:])) + 1
        is_word_end = _IS_SEPARATOR[data[candidates]] & _ENDS_WORD[data[candidates - 1]]
        is_boundary[candidates[is_word_end | _follows_letter(data, candidates)]] = True
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = binary_column(data, word_offsets).view(pa.string()).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        packed, id_offsets = raw_bytes(
            self._look_up(distinct_words).take(words.indices)
        )
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        return (
            packed.view(TOKEN_ID),
            id_offsets[first_word_indices] // TOKEN_ID.itemsize,
        )

    def _look_up(self, words: list[str]) -> pa.Array:
        if self._size > _MAX_CACHED_BYTES:
            self._cached, self._size = {}, 0
        if misses := [word for word in words if word not in self._cached]:
            ids = self.encode_words(misses)
            self._cached.update(zip(misses, ids, strict=True))
            self._size += (
                _BYTES_PER_ENTRY * len(ids) + sum(map(len, misses)) + sum(map(len, ids))
            )
        return pa.array(
            map(self._cached.__getitem__, words), pa.binary(), size=len(words)
        )

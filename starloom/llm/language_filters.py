"""Character n-gram hashing and bit-sliced Bloom filters for looking up an n-gram's languages."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from starloom.llm.batches import code_points, mix64, lengths_to_offsets

UNDETERMINED = "und"

_LONGEST_NGRAM = 4
_ROW_BITS = 20
_HASHES = 3
_MULTIPLIERS = mix64(np.arange(_HASHES + 1)).astype(np.uint32) | 1
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


class NormalizedTexts:
    """A batch of lowercased texts, with one separator per run of non-letters and at each end."""

    def __init__(self, texts: pa.Array) -> None:
        padded = [f" {text or ''} " for text in texts.to_pylist()]
        codes = code_points("".join(padded))
        lowercase_map = np.zeros(int(codes.max()) + 1, np.uint32)
        for code in np.flatnonzero(np.bincount(codes)):
            if chr(code).isalpha():
                lowercase_map[code] = ord(chr(code).lower()[0])
        symbols = lowercase_map.take(codes)

        starts = lengths_to_offsets([len(text) for text in padded])[:-1]
        keep_mask = symbols != 0
        keep_mask[1:] |= symbols[:-1] != 0
        keep_mask[starts] = True
        self.lengths = np.add.reduceat(keep_mask, starts, dtype=np.int64)
        self._symbols = symbols[keep_mask] + 1

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the n-gram hashes and per-text n-gram counts for each n, starting at 2."""
        hashes = self._symbols
        ends = np.cumsum(self.lengths)
        within_text = np.ones(len(hashes), bool)
        for offset in range(1, _LONGEST_NGRAM):
            hashes = hashes[:-1] * _MULTIPLIERS[-1] + self._symbols[offset:]
            within_text[np.maximum(ends - offset, 0)] = False
            yield hashes[within_text[: len(hashes)]], np.maximum(
                self.lengths - offset, 0
            )


def build_bloom_filter(ngrams: np.ndarray) -> bytes:
    """Build a bit-packed Bloom filter from one language's n-gram hashes."""
    bits = np.zeros(1 << _ROW_BITS, bool)
    for row_indices in _bloom_row_indices(ngrams):
        bits[row_indices] = True
    return np.packbits(bits).tobytes()


class LanguageFilters:
    """Per-language Bloom filters in a bit-sliced layout, with one bit per language in each row.

    The filters share their hash functions, so the AND of an n-gram's rows is a bitmask of the
    languages that contain it. When languages tie on a text, the first one is chosen.
    """

    def __init__(self, filters: dict[str, bytes]) -> None:
        self.languages = list(filters)
        packed = [np.frombuffer(bits, np.uint8) for bits in filters.values()]
        fill_ratios = np.array(
            [np.bitwise_count(bits).sum() / (1 << _ROW_BITS) for bits in packed]
        )
        self.false_positive_rates = fill_ratios**_HASHES
        self._slices = [
            np.packbits(np.unpackbits(packed[start : start + 8], axis=1), axis=0)[0]
            for start in range(0, len(packed), 8)
        ]

    def coverage(self, normalized: NormalizedTexts) -> np.ndarray:
        """Return each text's n-gram hit rate per language, corrected for false positives."""
        n_texts = len(normalized.lengths)
        hits = np.zeros((n_texts, 8 * len(self._slices)))
        totals = np.zeros((n_texts, 1))
        for ngrams, counts in normalized.ngrams():
            row_indices = list(_bloom_row_indices(ngrams))
            bin_offsets = np.repeat(np.arange(n_texts) * 256, counts)
            for index, bits in enumerate(self._slices):
                masks = np.bitwise_and.reduce(
                    [bits.take(indices) for indices in row_indices]
                )
                histogram = np.bincount(bin_offsets + masks, minlength=n_texts * 256)
                hits[:, 8 * index : 8 * index + 8] += (
                    histogram.reshape(-1, 256) @ _BITS_OF_BYTE
                )
            totals[:, 0] += counts
        rates = hits[:, : len(self.languages)] / np.maximum(totals, 1)
        return np.clip(
            (rates - self.false_positive_rates) / (1 - self.false_positive_rates), 0, 1
        )

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's highest-coverage language (``lang_pred``) and coverage (``score``)."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            normalized = NormalizedTexts(texts)
            coverage = self.coverage(normalized)
            has_letters = normalized.lengths > 1
            labels[has_letters] = np.array(self.languages, object)[
                coverage.argmax(1)[has_letters]
            ]
            scores = coverage.max(1)
        columns = [pa.array(labels, pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])


def _bloom_row_indices(ngrams: np.ndarray) -> Iterator[np.ndarray]:
    mixed_hashes = ngrams ^ (ngrams >> 15)
    for multiplier in _MULTIPLIERS[:_HASHES]:
        yield (mixed_hashes * multiplier) >> (32 - _ROW_BITS)

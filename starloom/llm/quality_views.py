"""The two feature views of a document used for co-training, encoded as uint8 vectors.

The *text* view captures which characters and words a text uses. The *metadata* view captures the
page's origin and layout, but none of its words.
"""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starloom.llm.batches import raw_bytes

_WORD_BINS = 128
_SOURCE_BINS = 64
_LANGUAGE_BINS = 16
_STEPS = 16

TEXT_WIDTH = 256 + _WORD_BINS + 2 * _STEPS
METADATA_WIDTH = _SOURCE_BINS + _LANGUAGE_BINS + 6 * _STEPS


def text_view(texts: pa.Array) -> np.ndarray:
    """Build features from byte histograms, hashed word histograms and word repetition rates."""
    data, offsets = raw_bytes(texts)
    spans = zip(offsets, offsets[1:], strict=False)
    byte_counts = np.array(
        [np.bincount(data[start:end], minlength=256) for start, end in spans]
    )

    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    row_ids = pc.list_parent_indices(tokens).to_numpy()
    words = tokens.flatten().dictionary_encode()
    word_ids = words.indices.to_numpy()
    flat_bins = (
        row_ids * _WORD_BINS + _hash_to_bins(words.dictionary, _WORD_BINS)[word_ids]
    )
    word_counts = np.bincount(flat_bins, minlength=len(texts) * _WORD_BINS).reshape(
        -1, _WORD_BINS
    )
    is_repeat = (word_ids[1:] == word_ids[:-1]) & (row_ids[1:] == row_ids[:-1])
    n_words = np.maximum(word_counts.sum(axis=1), 1)
    return _quantize_to_bytes(
        np.sqrt(byte_counts / np.maximum(np.diff(offsets), 1)[:, None]),
        np.sqrt(word_counts / n_words[:, None]),
        _piecewise_linear_encode(
            np.bincount(row_ids[1:][is_repeat], minlength=len(texts)) / n_words, 0, 1
        ),
        _piecewise_linear_encode(word_counts.max(axis=1) / n_words, 0, 1),
    )


def metadata_view(
    texts: pa.Array, sources: pa.Array, languages: pa.Array
) -> np.ndarray:
    """Encode source, declared language, size, compression ratio, and line and word lengths."""
    stats = [_layout_stats(page or b"") for page in texts.cast(pa.binary()).to_pylist()]
    size, compressed_size, n_lines, max_line_length, n_words = np.array(stats, float).T
    return _quantize_to_bytes(
        np.eye(_SOURCE_BINS)[_hash_to_bins(sources, _SOURCE_BINS)],
        np.eye(_LANGUAGE_BINS)[_hash_to_bins(languages, _LANGUAGE_BINS)],
        _piecewise_linear_encode(np.log2(size), 2, 18),
        _piecewise_linear_encode(compressed_size / size, 0, 1),
        _piecewise_linear_encode(np.log2(size / n_lines), 2, 14),
        _piecewise_linear_encode(max_line_length / size, 0, 1),
        _piecewise_linear_encode(np.log2(n_lines), 0, 8),
        _piecewise_linear_encode(size / n_words, 3, 11),
    )


def _layout_stats(page: bytes) -> tuple[int, ...]:
    lines = page.split(b"\n")
    compressed_size = len(zlib.compress(page, 1))
    n_words = page.count(b" ") + len(lines)
    return len(page) + 1, compressed_size, len(lines), max(map(len, lines)), n_words


def _hash_to_bins(values: pa.Array, n_bins: int) -> np.ndarray:
    encoded = values.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    return (
        np.fromiter(map(xxhash.xxh32_intdigest, encoded), np.int64, len(encoded))
        % n_bins
    )


def _piecewise_linear_encode(values: np.ndarray, low: float, high: float) -> np.ndarray:
    """Expand values into ramp features so a linear model can fit nonlinear effects."""
    return np.clip(
        (values[:, None] - low) / (high - low) * _STEPS - np.arange(_STEPS), 0, 1
    )


def _quantize_to_bytes(*features: np.ndarray) -> np.ndarray:
    return np.rint(np.hstack(features) * 255).astype(np.uint8)

"""MinHash signatures of character n-grams, robust to edits spread throughout a text.

An edit changes at most ``GRAM`` n-grams regardless of its position. Unlike with random-walk
embeddings, similarity therefore depends on the fraction of edited characters, not their count.
"""

import numpy as np

from starloom.llm.batches import code_points, mix64

GRAM = 8
MIN_HASHES = 480
MIN_HASH = np.dtype("<u2")

_EMPTY = np.uint64(2**64 - 1)
_DRAWS_PER_BIN = 7
_POSITION_WEIGHTS = mix64(np.arange(GRAM)) | np.uint64(1)


def min_hashes(text: str) -> np.ndarray:
    """Return a MinHash signature whose per-value match probability is the n-gram Jaccard similarity.

    Partial n-grams at both ends are included, and each repeat counts as a distinct n-gram. N-grams
    are hashed into bins in rounds until no bin is empty, with earlier rounds taking precedence
    (Dahlgaard, Knudsen and Thorup, FOCS 2017).
    """
    grams = np.sort(np.convolve(mix64(code_points(text or "\0"), 1), _POSITION_WEIGHTS))
    indices = np.arange(len(grams), dtype=np.uint64)
    run_starts = np.maximum.accumulate(
        indices * np.concatenate([[True], grams[1:] != grams[:-1]])
    )
    grams = mix64(grams + (indices - run_starts))

    signature = np.full(MIN_HASHES, _EMPTY)
    rounds = np.arange(-(-_DRAWS_PER_BIN * MIN_HASHES // len(grams)), dtype=np.uint64)[
        :, None
    ]
    while signature.max() == _EMPTY:
        hashes = mix64(grams + rounds)
        bins = ((hashes & 0xFFFFFF) * MIN_HASHES >> 24).astype(np.intp)
        np.minimum.at(signature, bins.ravel(), (rounds << 40 | hashes >> 24).ravel())
        rounds += len(rounds)
    return signature.astype(MIN_HASH)


def min_jaccard_similarity(max_share: float) -> float:
    """Return the minimum n-gram Jaccard similarity of two texts with edit ratio ``max_share``."""
    intact_fraction = max(1 - GRAM * max_share, 0)
    return intact_fraction / (2 - intact_fraction)

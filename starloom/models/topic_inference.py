"""The expectation step (E-step) of a topic model, applied to one Arrow batch of documents."""

import numpy as np
import pyarrow as pa

_INNER_ITERATIONS = 20
_DOCUMENT_PRIOR = 0.05
_ENTRIES_PER_SLICE = 100_000


def expected_counts(documents: pa.ListArray, topics: int) -> pa.StructArray:
    """Split each word's ``weight`` across topics using its per-topic probabilities (``chances``).

    Return each document's ``log_likelihood`` and the expected topic ``counts`` of its words.
    """
    slice_ids = documents.offsets.to_numpy()[:-1] // _ENTRIES_PER_SLICE
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(documents)]
    results = [
        _infer_topics(documents[start:end], topics)
        for start, end in zip(boundaries, boundaries[1:], strict=False)
    ]
    return pa.concat_arrays(results)


def _infer_topics(documents: pa.ListArray, topics: int) -> pa.StructArray:
    entries = documents.flatten()
    doc_lengths = documents.value_lengths().to_numpy()
    weights = entries.field("weight").to_numpy()
    word_probs = entries.field("chances").flatten().to_numpy().reshape(-1, topics)
    offsets = np.concatenate([[0], np.cumsum(doc_lengths)]).astype(np.int32)

    topic_shares = np.full((len(documents), topics), 1 / topics)
    for _ in range(_INNER_ITERATIONS):
        joint_probs = word_probs * np.repeat(topic_shares, doc_lengths, axis=0)
        likelihoods = joint_probs.sum(axis=1)
        counts = joint_probs * (weights / likelihoods)[:, None]
        topic_shares = np.add.reduceat(counts, offsets[:-1]) + _DOCUMENT_PRIOR
        topic_shares /= topic_shares.sum(axis=1, keepdims=True)

    counts_by_word = pa.ListArray.from_arrays(
        np.arange(0, counts.size + 1, topics, np.int32), counts.ravel()
    )
    log_likelihoods = np.add.reduceat(weights * np.log(likelihoods), offsets[:-1])
    return pa.StructArray.from_arrays(
        [pa.array(log_likelihoods), pa.ListArray.from_arrays(offsets, counts_by_word)],
        ["log_likelihood", "counts"],
    )

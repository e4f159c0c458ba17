"""Ranks the words of each text in an Arrow batch by PageRank over that text's own word graph.

Each graph is built from a single row, so scoring needs no shuffle. Using joins or windows would
re-sort every word of every text on each iteration. All graphs in a batch are processed together
using integer arithmetic, so scores do not depend on how texts are batched.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MIN_LETTERS = 3

_TOTAL_RANK = 10**9
_ITERATIONS = 5
_DAMPING_PERCENT = 85
_MIN_PAIR_OCCURRENCES = 2


def best_phrases(
    tokens: pa.ListArray, stop_words: list[str], limit: int
) -> pa.ListArray:
    """Return the top ``(phrase, score)`` entries for each token list, by descending score.

    A candidate word's score is its rank times its length. Collocated words are merged into a bigram
    scored as the sum of both word scores. Ties are broken by code point order.
    """
    encoded = pc.dictionary_encode(tokens.flatten())
    vocabulary = encoded.dictionary
    codes = encoded.indices.to_numpy()
    lengths = pc.utf8_length(vocabulary).to_numpy()
    is_stop_word = pc.is_in(vocabulary, pa.array(stop_words, vocabulary.type))
    is_candidate = (lengths >= MIN_LETTERS) & ~is_stop_word.to_numpy(
        zero_copy_only=False
    )

    # From here on: one entry per candidate token, and one node per distinct word in each text.
    position = np.flatnonzero(is_candidate[codes])
    text = pc.list_parent_indices(tokens).to_numpy().astype(np.int64)[position]
    keys, node, occurrences = np.unique(
        _pack(text, codes[position]), return_inverse=True, return_counts=True
    )
    node_text, node_code = _unpack(keys)

    is_edge = (text[:-1] == text[1:]) & (node[:-1] != node[1:])
    first = node[:-1][is_edge]
    second = node[1:][is_edge]
    prior = _TOTAL_RANK * occurrences // np.bincount(text)[node_text]
    score = _page_rank(first, second, prior) * lengths[node_code]

    is_adjacent = np.diff(position)[is_edge] == 1
    left, right = _find_collocations(
        first[is_adjacent], second[is_adjacent], occurrences
    )
    is_unigram = np.ones(len(keys), dtype=bool)
    is_unigram[left] = is_unigram[right] = False

    words = vocabulary.take(node_code)
    space = pa.scalar(" ", words.type)
    bigrams = pc.binary_join_element_wise(words.take(left), words.take(right), space)
    return _top_phrases_per_text(
        np.concatenate([node_text[is_unigram], node_text[left]]),
        pa.concat_arrays([words.filter(is_unigram), bigrams]),
        np.concatenate([score[is_unigram], score[left] + score[right]]),
        len(tokens),
        limit,
    )


def _page_rank(first: np.ndarray, second: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """Compute PageRank on an undirected graph, weighting edges by how often each pair occurs."""
    directed_edges = np.concatenate([_pack(first, second), _pack(second, first)])
    edges, weight = np.unique(directed_edges, return_counts=True)
    source, target = _unpack(edges)
    source_weight = _sum_by(source, weight, len(prior))[source]
    rank = prior
    for _ in range(_ITERATIONS):
        incoming_rank = _sum_by(
            target, rank[source] * weight // source_weight, len(prior)
        )
        rank = (
            (100 - _DAMPING_PERCENT) * prior + _DAMPING_PERCENT * incoming_rank
        ) // 100
    return rank


def _find_collocations(
    first: np.ndarray, second: np.ndarray, occurrences: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Find repeated bigrams that account for at least half of their words' combined occurrences."""
    pairs, count = np.unique(_pack(first, second), return_counts=True)
    left, right = _unpack(pairs)
    is_collocation = (count >= _MIN_PAIR_OCCURRENCES) & (
        4 * count >= occurrences[left] + occurrences[right]
    )
    return left[is_collocation], right[is_collocation]


def _top_phrases_per_text(
    text: np.ndarray, phrase: pa.Array, score: np.ndarray, text_count: int, limit: int
) -> pa.ListArray:
    order = pc.sort_indices(
        pa.record_batch({"text": text, "score": score, "phrase": phrase}),
        [("text", "ascending"), ("score", "descending"), ("phrase", "ascending")],
    ).to_numpy()
    counts = np.bincount(text, minlength=text_count)
    rank = np.arange(len(order)) - np.repeat(np.cumsum(counts) - counts, counts)
    top_idx = order[rank < limit]
    entries = pa.StructArray.from_arrays(
        [phrase.take(top_idx), score[top_idx]], ["phrase", "score"]
    )
    end_offsets = np.cumsum(np.minimum(counts, limit))
    return pa.ListArray.from_arrays(np.concatenate([[0], end_offsets]), entries)


def _sum_by(index: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    # The sums stay far below 2**53, so the round trip through float64 is exact.
    return np.bincount(index, values, size).astype(np.int64)


def _pack(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return (high << 32) | low


def _unpack(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys >> 32, keys & 0xFFFFFFFF

"""The byte-pair encoding merge loop for a single word."""

import heapq
from collections.abc import Mapping

Ranks = Mapping[tuple[str, str], int]

_NO_MERGE = 1 << 30
_MAX_SHORT_WORD = 256


def split_word(word: str, suffix: str, ranks: Ranks) -> list[str]:
    """Split a word into BPE tokens, with ``suffix`` attached to its last character.

    The adjacent pair with the lowest rank is merged first; ties go to the leftmost pair.
    """
    merge = merge_by_scanning if len(word) <= _MAX_SHORT_WORD else merge_by_heap
    text = word + suffix
    bounds = merge(text, [*range(len(word)), len(text)], ranks)
    return [text[start:end] for start, end in zip(bounds, bounds[1:], strict=False)]


def merge_by_scanning(text: str, bounds: list[int], ranks: Ranks) -> list[int]:
    """Apply merges using two contiguous arrays and return the remaining token boundaries.

    ``pair_ranks[i]`` is the merge rank of tokens ``i`` and ``i + 1``. Each step scans it for the
    minimum, deletes the boundary between those tokens and recomputes the ranks on either side.
    """

    def get_pair_rank(index: int) -> int:
        start, middle, end = bounds[index : index + 3]
        return ranks.get((text[start:middle], text[middle:end]), _NO_MERGE)

    pair_ranks = [get_pair_rank(index) for index in range(len(bounds) - 2)]
    while pair_ranks and (min_rank := min(pair_ranks)) != _NO_MERGE:
        index = pair_ranks.index(min_rank)
        del bounds[index + 1], pair_ranks[index]
        if index > 0:
            pair_ranks[index - 1] = get_pair_rank(index - 1)
        if index < len(pair_ranks):
            pair_ranks[index] = get_pair_rank(index)
    return bounds


def merge_by_heap(text: str, bounds: list[int], ranks: Ranks) -> list[int]:
    """Apply merges using a min-heap and return the remaining token boundaries.

    Gives the same result as ``merge_by_scanning`` without its quadratic cost on long words.
    """
    next_bound = dict(zip(bounds, bounds[1:], strict=False))
    prev_bound = dict(zip(bounds[1:], bounds, strict=False))

    def get_pair_rank(bound: int) -> int:
        if bound not in prev_bound or bound not in next_bound:
            return _NO_MERGE
        return ranks.get(
            (text[prev_bound[bound] : bound], text[bound : next_bound[bound]]),
            _NO_MERGE,
        )

    heap = sorted((get_pair_rank(bound), bound) for bound in bounds)
    while heap[0][0] != _NO_MERGE:
        rank, bound = heapq.heappop(heap)
        if rank == get_pair_rank(bound):
            left = prev_bound.pop(bound)
            right = next_bound.pop(bound)
            next_bound[left], prev_bound[right] = right, left
            heapq.heappush(heap, (get_pair_rank(left), left))
            heapq.heappush(heap, (get_pair_rank(right), right))
    return [*next_bound, bounds[-1]]

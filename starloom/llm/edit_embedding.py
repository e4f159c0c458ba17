"""Random-walk (CGK) embedding of edit distance into Hamming distance for a batch of texts.

Based on Chakraborty, Goldenberg and Koucký (STOC 2016): at each step a walk emits the character
under its cursor, and a random bit for that step and character decides whether the cursor advances.
All texts share the random bits, so two walks misaligned by an edit quickly resynchronize and then
emit the same output. Texts at edit distance ``k`` give outputs that differ in ``O(k²)`` positions.
"""

from math import isqrt

import numpy as np

from starloom.llm.batches import code_points, mix64, lengths_to_offsets

WALKS = 4
SAMPLES_PER_WALK = 32
UNSAMPLED = 0

_END_SYMBOL = 0
_SYMBOLS = 255
_STEPS_PER_TABLE = 4096
_STEPS_BETWEEN_CHECKS = 128
_COLUMNS_PER_WINDOW = 128


def sketch(texts: list[str], seed: int = 0) -> np.ndarray:
    """Sketch each full text by sampling ``SAMPLES_PER_WALK`` bytes from each walk's output.

    Step ``j`` is a candidate for sample ``j mod SAMPLES_PER_WALK`` and replaces it by reservoir
    sampling, with random choices shared across texts. Samples are therefore uniform over an output
    of any length, and outputs of similar length are sampled at the same steps. Each sample is a
    hash of the step and the character.
    """
    lengths = np.array([len(text) for text in texts])
    longest_first = np.argsort(-lengths, kind="stable")
    encoded = _encode_for_walks(texts, seed)
    # One row per text and one column per walk; trailing rows are dropped as their texts finish.
    cursors = (
        lengths_to_offsets(lengths + 1)[longest_first, None]
        + np.arange(WALKS) * encoded.shape[1]
    )
    read_symbols = encoded.ravel().take
    samples = np.full((SAMPLES_PER_WALK, len(texts), WALKS), UNSAMPLED, np.uint8)

    step = 0
    while len(cursors):
        if step % _STEPS_PER_TABLE == 0:
            moves, sample_salts = _build_step_table(step, seed)
        symbols = read_symbols(cursors)
        if step in sample_salts:
            hashes = (symbols + np.uint16(sample_salts[step])) % _SYMBOLS + 1
            sample_slot = samples[step % SAMPLES_PER_WALK, : len(cursors)]
            np.copyto(
                sample_slot, hashes, casting="unsafe", where=symbols != _END_SYMBOL
            )
        cursors += moves[step % _STEPS_PER_TABLE].take(symbols)
        if step % _STEPS_BETWEEN_CHECKS == 0:
            cursors = cursors[: np.flatnonzero(symbols.any(axis=1)).max(initial=-1) + 1]
        step += 1
    return samples.transpose(1, 2, 0).reshape(len(texts), -1)[np.argsort(longest_first)]


def within_edits(first: str, second: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance is at most ``max_edits``; exact for all inputs."""
    if abs(len(first) - len(second)) > max_edits:
        return False
    # The diagonal method is quadratic in the number of edits, while the bit-vector method scales
    # with text length, so try diagonals with a small limit first.
    diagonal_limit = min(max_edits, isqrt(len(first)) // 4)
    if _within_by_diagonals(first, second, diagonal_limit):
        return True
    return diagonal_limit < max_edits and _within_by_bit_vectors(
        first, second, max_edits
    )


def _within_by_bit_vectors(first: str, second: str, max_edits: int) -> bool:
    """Check the edit distance threshold with Myers' bit-parallel algorithm.

    Only the window of rows reachable within ``max_edits`` is computed. ``top_distance`` is the
    distance just above the window. The bit vectors ``vp`` and ``vn`` mark the positive and negative
    vertical deltas in the current column, and ``hp`` marks the positive horizontal deltas. The
    distance never decreases along a diagonal, which allows an early exit.
    """
    points = code_points(first)
    length_diff = len(first) - len(second)
    band_above = (max_edits - length_diff) // 2
    band_below = (max_edits + length_diff) // 2
    top_distance = low = high = vp = vn = 0

    def get_distance(row: int) -> int:
        prefix_mask = (1 << (row - low)) - 1
        return (
            top_distance
            + (vp & prefix_mask).bit_count()
            - (vn & prefix_mask).bit_count()
        )

    for start in range(0, len(second), _COLUMNS_PER_WINDOW):
        columns = second[start : start + _COLUMNS_PER_WINDOW]
        end = start + len(columns)
        new_low = max(start - band_above, 0)
        new_high = min(end + band_below, len(first))
        top_distance = get_distance(new_low)
        vp |= ((1 << (new_high - high)) - 1) << (high - low)
        vp, vn = vp >> (new_low - low), vn >> (new_low - low)
        low, high = new_low, new_high
        window_mask = (1 << (high - low)) - 1
        match_masks = _position_bitmasks(columns, points[low:high])
        for character in columns:
            matches = match_masks[character] | vn
            diagonal_zero = (((matches & vp) + vp) ^ vp) | matches
            hp = (vn | (window_mask ^ (diagonal_zero | vp))) << 1 | 1
            vp = (
                (diagonal_zero & vp) << 1 | (window_mask ^ (diagonal_zero | hp))
            ) & window_mask
            vn = diagonal_zero & hp & window_mask
        top_distance += len(columns)
        if end + length_diff >= 0 and get_distance(end + length_diff) > max_edits:
            return False
    return True


def _position_bitmasks(characters: str, points: np.ndarray) -> dict[str, int]:
    """Map each distinct character to a bitmask of its positions in ``points``."""
    distinct = "".join(set(characters))
    bits = np.packbits(
        code_points(distinct)[:, None] == points, axis=1, bitorder="little"
    )
    return {
        c: int.from_bytes(row, "little") for c, row in zip(distinct, bits, strict=True)
    }


def _within_by_diagonals(first: str, second: str, max_edits: int) -> bool:
    """Check the edit distance threshold with Ukkonen's algorithm.

    Tracks the furthest row reachable on each diagonal for each number of edits.
    """
    target_diagonal = len(second) - len(first)
    furthest: dict[int, int] = {0: -1}
    for edits in range(max_edits + 1):
        prev_furthest = furthest
        furthest = {}
        remaining = max_edits - edits
        for diagonal in range(
            max(-edits, target_diagonal - remaining),
            min(edits, target_diagonal + remaining) + 1,
        ):
            row = max(
                prev_furthest.get(diagonal, -2) + 1,
                prev_furthest.get(diagonal + 1, -2) + 1,
                prev_furthest.get(diagonal - 1, -1),
            )
            row = min(row, len(first), len(second) - diagonal)
            if row >= max(0, -diagonal):
                furthest[diagonal] = row + _common_prefix_length(
                    first, row, second, row + diagonal
                )
        if furthest.get(target_diagonal) == len(first):
            return True
    return False


def _common_prefix_length(first: str, i: int, second: str, j: int) -> int:
    """Return the common prefix length of ``first[i:]`` and ``second[j:]`` by galloping search."""
    length = 0
    stride = 1
    max_length = min(len(first) - i, len(second) - j)
    while stride:
        end = length + stride
        if (
            end <= max_length
            and first[i + length : i + end] == second[j + length : j + end]
        ):
            length, stride = end, stride * 2
        else:
            stride //= 2
    return length


def _encode_for_walks(texts: list[str], seed: int) -> np.ndarray:
    """Encode and concatenate the texts as bytes, terminating each with ``_END_SYMBOL``.

    Returns one row per walk, each using a different random permutation of the alphabet.
    """
    terminator = np.array([_END_SYMBOL], np.uint8)
    symbol_arrays = [
        (code_points(text) % _SYMBOLS + 1).astype(np.uint8) for text in texts
    ]
    buffer = b"".join(
        part.tobytes() for symbols in symbol_arrays for part in (symbols, terminator)
    )
    random_values = mix64(np.arange(WALKS * _SYMBOLS), 3 * seed).reshape(WALKS, -1)
    alphabets = np.insert(
        np.argsort(random_values, axis=1) + 1, 0, _END_SYMBOL, axis=1
    ).astype(np.uint8)
    encoded = np.empty((WALKS, len(buffer)), np.uint8)
    for walk, alphabet in enumerate(alphabets):
        encoded[walk] = np.frombuffer(buffer.translate(alphabet.tobytes()), np.uint8)
    return encoded


def _build_step_table(first_step: int, seed: int) -> tuple[np.ndarray, dict[int, int]]:
    """Precompute the random choices for ``_STEPS_PER_TABLE`` steps starting at ``first_step``.

    Returns the cursor move for each step and symbol, and a hash salt for each step that replaces
    a sample.
    """
    counters = np.arange(4 * first_step, 4 * (first_step + _STEPS_PER_TABLE))
    moves = np.unpackbits(
        mix64(counters, 3 * seed + 1).astype("<u8").view(np.uint8)
    ).reshape(-1, 256)
    moves[:, _END_SYMBOL] = 0
    steps = np.arange(first_step, first_step + _STEPS_PER_TABLE, dtype=np.uint64)
    random_values = mix64(steps, 3 * seed + 2)
    replaces_sample = random_values % (steps // SAMPLES_PER_WALK + 1) == 0
    salts = (random_values[replaces_sample] >> 32) % _SYMBOLS
    return moves, dict(
        zip(steps[replaces_sample].tolist(), salts.tolist(), strict=True)
    )

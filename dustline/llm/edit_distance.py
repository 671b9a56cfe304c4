"""Myers' bit-parallel edit distance between a pattern and its best-matching substring of a text.

Each column of the edit-distance matrix is encoded as two bit vectors marking the rows with positive
and negative vertical deltas. Each text character updates both with a few word operations.
"""

from collections.abc import Iterator

import numpy as np

WORD_BITS = 64
# The NumPy implementation takes code points modulo this. Collisions can only lower a distance.
ALPHABET_SIZE = 64


def find_best_match(
    pattern: str, text: str, max_distance: int
) -> tuple[int, int, int] | None:
    """Return (distance, start, end) of the closest substring, or None if beyond ``max_distance``.

    Ties are broken by earliest end, then by shortest length.
    """
    forward = list(_iter_edit_distances(pattern, text))
    distance = min(forward, default=len(pattern))
    if distance > max_distance:
        return None
    end = forward.index(distance) + 1
    backward = enumerate(
        _iter_edit_distances(pattern[::-1], text[end - 1 :: -1]), start=1
    )
    return (
        distance,
        end
        - next(
            length
            for length, suffix_distance in backward
            if suffix_distance == distance
        ),
        end,
    )


def build_symbol_masks(pattern: str) -> list[int]:
    """Return a bitmask of positions in ``pattern`` for each of the ``ALPHABET_SIZE`` symbols."""
    masks = [0] * ALPHABET_SIZE
    for position, character in enumerate(pattern):
        masks[ord(character) % ALPHABET_SIZE] |= 1 << position
    return masks


def batch_min_distances(
    masks: np.ndarray,
    pattern_indices: np.ndarray,
    lengths: np.ndarray,
    symbols: np.ndarray,
    starts: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Return minimum edit distances for a batch of patterns of at most ``WORD_BITS`` characters.

    Search i matches the pattern given by ``masks[pattern_indices[i]]`` and ``lengths[i]`` against
    the ``window_size`` symbols beginning at ``starts[i]``.
    """
    vert_pos = np.full(len(pattern_indices), np.iinfo(np.uint64).max, np.uint64)
    vert_neg = np.zeros_like(vert_pos)
    distance = lengths.astype(np.uint64)
    min_distance = distance.copy()
    last_row = distance - 1
    mask_offsets = pattern_indices * ALPHABET_SIZE
    for step in range(window_size):
        match_mask = masks.take(mask_offsets + symbols.take(starts + step, mode="clip"))
        vert_pos, vert_neg, horiz_pos, horiz_neg = _advance(
            match_mask, vert_pos, vert_neg
        )
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        np.minimum(min_distance, distance, out=min_distance)
    return min_distance.astype(np.int64)


def _iter_edit_distances(pattern: str, text: str) -> Iterator[int]:
    """Yield the minimum edit distance of any substring ending at each position of ``text``."""
    masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        masks[character] = masks.get(character, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    for character in text:
        vert_pos, vert_neg, horiz_pos, horiz_neg = _advance(
            masks.get(character, 0), vert_pos & full_mask, vert_neg
        )
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        yield distance


def _advance[Bits: (int, np.ndarray)](
    match_mask: Bits, vert_pos: Bits, vert_neg: Bits
) -> tuple[Bits, Bits, Bits, Bits]:
    """Return the next column's positive and negative delta vectors: vertical, then horizontal."""
    diag_zero = ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
    horiz_pos = vert_neg | ~(diag_zero | vert_pos)
    horiz_neg = vert_pos & diag_zero
    shifted_pos = horiz_pos << 1
    return (
        horiz_neg << 1 | ~(diag_zero | shifted_pos),
        shifted_pos & diag_zero,
        horiz_pos,
        horiz_neg,
    )

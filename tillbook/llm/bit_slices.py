"""Find words at edit distance 1 using a bit-sliced position index.

For each position and letter, the index stores a bitset of the words with that letter there, packed
into 64-bit blocks. A word is matched against 64 others at once by scanning its letters and tracking
two kinds of bitsets: exact matches so far, and matches with one edit. After a deletion or
insertion, the remaining letters are looked up one position earlier or later. These are the
recurrences of Wu and Manber ("Fast Text Searching Allowing Errors", CACM 1992), with one bit per
vocabulary word instead of one bit per pattern position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillbook.llm.batches import ranges

_ONE = np.uint64(1)
_ALL_BITS = np.uint64(2**64 - 1)


def _bit_range_mask(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return _ALL_BITS << start.clip(0).astype(np.uint64) & _ALL_BITS >> (64 - end).clip(
        0
    ).astype(np.uint64)


def _build_bit_slices(symbols: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Build a bitset of matching words for each symbol, flattened into one array."""
    word_ids = np.arange(len(symbols))
    index = np.zeros((alphabet_size, len(word_ids) // 64 + 1), np.uint64)
    np.add.at(
        index.ravel(),
        symbols * index.shape[1] + word_ids // 64,
        _ONE << np.uint64(word_ids % 64),
    )
    return index.ravel()


def count_one_edit_neighbours(
    letters: np.ndarray, is_long: np.ndarray, group_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's count of one-edit neighbours in its group, and the first's index or -1.

    Words must be contiguous by group. Within a group, words have one of two lengths and share the
    prefix and suffix around a window of positions in the longer words. ``letters[i]`` holds every
    word's letter at window position i as a small integer; the last row holds the letter after the
    window. Only pairs whose first mismatch is inside the window are counted, so a pair that shares
    several windows is counted once.
    """
    ends = np.repeat(group_sizes.cumsum(), group_sizes)
    starts = ends - np.repeat(group_sizes, group_sizes)
    block_counts = (ends - 1) // 64 - starts // 64 + 1
    # Each word probes every 64-bit block that its group overlaps, once per block.
    query_ids = np.repeat(np.arange(len(block_counts)), block_counts)
    block_ids = ranges(starts // 64, block_counts)
    alphabet_size = int(letters.max()) + 1
    num_blocks = len(block_counts) // 64 + 1
    bit_slices: Iterator[np.ndarray] = (
        _build_bit_slices(row, alphabet_size) for row in letters
    )

    exact = _bit_range_mask(
        starts[query_ids] - 64 * block_ids, ends[query_ids] - 64 * block_ids
    )
    substituted, deleted, inserted = np.zeros((3, len(query_ids)), np.uint64)
    current_slice = prev_slice = next(bit_slices)
    for symbols, next_slice in zip(letters, bit_slices):
        offsets = np.repeat(symbols * num_blocks, block_counts) + block_ids
        matches = current_slice.take(offsets)
        first_mismatch = exact & ~matches
        exact &= matches
        substituted = substituted & matches | first_mismatch
        deleted = deleted & prev_slice.take(offsets) | first_mismatch
        inserted = (inserted | first_mismatch) & next_slice.take(offsets)
        prev_slice = current_slice
        current_slice = next_slice

    long_mask = _build_bit_slices(is_long.astype(np.int64), 2)[num_blocks + block_ids]
    neighbours = np.where(
        is_long[query_ids],
        substituted & long_mask | deleted & ~long_mask,
        inserted & long_mask,
    )
    counts = np.bincount(
        query_ids, np.bitwise_count(neighbours), len(block_counts)
    ).astype(np.int64)
    hits = np.flatnonzero(neighbours)
    hits = hits[np.diff(query_ids[hits], prepend=-1) > 0]
    first_neighbour = np.full(len(block_counts), -1)
    first_neighbour[query_ids[hits]] = 64 * block_ids[hits] + np.bitwise_count(
        ~neighbours[hits] & neighbours[hits] - _ONE
    )
    return counts, first_neighbour

"""Build the suffix array and permuted longest-common-prefix (PLCP) array of one shard.

Suffixes are sorted with SA-IS (Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost
Pure Induced-Sorting", DCC 2009). LCP values are computed in text order (Kärkkäinen, Manzini
and Puglisi, "Permuted Longest-Common-Prefix Array", CPM 2009).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tillbook.llm.batches import ranges

_UNFILLED = -1
# Block size grows with bucket size, so block scans pay off from this many suffixes per symbol.
_BLOCK_SCAN_THRESHOLD = 8
_MAX_BLOCK = 2**14


def _is_s_type(text: np.ndarray) -> np.ndarray:
    """Return whether each suffix is S-type (smaller than the next). The empty suffix sorts first."""
    run_ends = np.append(np.flatnonzero(text[1:] != text[:-1]), len(text) - 1)
    symbols = text[run_ends]
    return np.repeat(
        np.append(symbols[:-1] < symbols[1:], False), np.diff(run_ends, prepend=-1)
    )


def _induce_scan(order: np.ndarray, target: np.ndarray, heads: np.ndarray) -> None:
    """Scan ``order`` and place each suffix's predecessor at the head of its ``target`` bucket."""
    order = memoryview(order)
    target = memoryview(target)
    heads = memoryview(heads)
    for suffix in order:
        bucket = target[suffix]
        if bucket >= 0:
            slot = heads[bucket]
            order[slot] = suffix - 1
            heads[bucket] = slot + 1


def _induce_scan_in_blocks(
    order: np.ndarray, target: np.ndarray, heads: np.ndarray
) -> None:
    """Run a vectorised equivalent of ``_induce_scan``.

    All entries before the first unfilled slot are final, so they can be processed as one block.
    """
    offset = 0
    block_size = 64
    indices = np.arange(_MAX_BLOCK)
    while offset < len(order):
        block = order[offset : offset + block_size]
        if block[gap := block.argmin()] == _UNFILLED:
            block = block[:gap]
        offset = offset + len(block)
        block_size = min(4 * len(block) + 1024, _MAX_BLOCK)
        buckets = target.take(block)
        (positions,) = (buckets >= 0).nonzero()
        if len(positions):
            positions = positions.take(buckets.take(positions).argsort(kind="stable"))
            buckets = buckets.take(positions).astype(np.int64)
            ranks = indices[: len(positions)]
            bucket_starts = ranks.copy()
            bucket_starts[1:] *= buckets[1:] != buckets[:-1]
            slots = heads.take(buckets) + ranks - np.maximum.accumulate(bucket_starts)
            order[slots] = block.take(positions) - 1
            heads.put(buckets, slots + 1)


def _make_induced_sorter(
    text: np.ndarray, is_s_type: np.ndarray
) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that induces the order of all suffixes from the LMS suffixes.

    The LMS (leftmost S-type) suffixes must be given sorted by their first symbol.
    """
    alphabet_size = int(text.max()) + 1
    scan = (
        _induce_scan_in_blocks
        if len(text) >= _BLOCK_SCAN_THRESHOLD * alphabet_size
        else _induce_scan
    )
    # Within each symbol's bucket, L-type suffixes precede S-type suffixes.
    sizes = np.bincount(
        2 * text.astype(np.int64) + is_s_type, minlength=2 * alphabet_size
    )
    ends = np.cumsum(sizes)[1::2]
    is_s_type_slot = np.repeat(np.arange(2 * alphabet_size, dtype=np.int32) % 2, sizes)
    l_type_targets = np.insert(np.where(is_s_type, -1, text)[:-1], 0, -1)
    s_type_targets = np.insert(np.where(is_s_type, text, -1)[:-1], 0, -1)

    def induce(lms_positions: np.ndarray) -> np.ndarray:
        # Suffix 0 has no predecessor, so it is a placeholder for slots that the first scan skips.
        order = (1 - is_s_type_slot) * _UNFILLED
        lms_counts = np.bincount(text.take(lms_positions), minlength=alphabet_size)
        order[ranges(ends - lms_counts, lms_counts)] = lms_positions
        starts = np.append(0, ends[:-1])
        order[starts[text[-1]]] = len(text) - 1
        starts[text[-1]] += 1
        scan(order, l_type_targets, starts)
        order |= is_s_type_slot * _UNFILLED
        scan(order[::-1], s_type_targets, len(text) - ends)
        return order

    return induce


def _name_lms_substrings(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Dense-rank sorted LMS substrings from 0. A substring that runs past the end is unique."""
    in_bounds = starts + lengths <= len(text)
    (pairs,) = (
        (lengths[1:] == lengths[:-1]) & in_bounds[1:] & in_bounds[:-1]
    ).nonzero()
    sizes = lengths[pairs]
    mismatches = text.take(ranges(starts[pairs], sizes)) != text.take(
        ranges(starts[pairs + 1], sizes)
    )
    is_new = np.ones(len(starts), bool)
    is_new[pairs + 1] = np.logical_or.reduceat(mismatches, np.cumsum(sizes) - sizes)
    return np.cumsum(is_new, dtype=np.int32) - 1


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix array of a sequence of small non-negative integers."""
    if not len(text):
        return np.empty(0, np.int32)
    text = text.astype(np.int16 if int(text.max()) < 2**15 else np.int32)
    is_s_type = _is_s_type(text)
    induce = _make_induced_sorter(text, is_s_type)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    if len(lms_positions) > 1:
        lms_index = np.full(len(text), -1, np.int32)
        lms_index[lms_positions] = np.arange(len(lms_positions))
        lms_order = lms_index.take(
            induce(lms_positions[np.argsort(text[lms_positions], kind="stable")])
        )
        lms_order = lms_order.compress(lms_order >= 0).astype(np.int64)
        lengths = np.diff(lms_positions, append=len(text)) + 1
        reduced_text = np.empty(len(lms_positions), np.int32)
        reduced_text[lms_order] = _name_lms_substrings(
            text, lms_positions[lms_order], lengths[lms_order]
        )
        all_unique = reduced_text[lms_order[-1]] == len(reduced_text) - 1
        lms_positions = lms_positions.take(
            lms_order if all_unique else build_suffix_array(reduced_text)
        )
    return induce(lms_positions)


def build_plcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, per byte position, the LCP length of its suffix and the previous one in ``order``.

    If both suffixes are preceded by the same byte, the value is one less than at the previous
    position. Only the remaining (irreducible) positions are compared, eight bytes at a time.
    """
    size = len(data)
    prev_suffix = np.empty(size, np.int32)
    prev_suffix[order] = np.append(size, order)[:-1]
    prev_byte = np.concatenate(([-1], data[:-1], [-2]), dtype=np.int16)
    (active,) = (prev_byte[:size] != prev_byte[prev_suffix]).nonzero()
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(size + 1, "<u8", padded, strides=(1,))

    match_end = np.arange(size, dtype=np.int32)
    left = active
    right = prev_suffix[active].astype(np.int64)
    while len(active):
        diff_bits = uint64_view[left] ^ uint64_view[right]
        matched_bytes = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        matched_bytes = np.minimum(matched_bytes, size - np.maximum(left, right))
        match_end[active] = left + matched_bytes
        is_full_match = matched_bytes == 8
        active = active[is_full_match]
        left = left[is_full_match] + 8
        right = right[is_full_match] + 8
    return np.maximum.accumulate(match_end) - np.arange(size, dtype=np.int32)

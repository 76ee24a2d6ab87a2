"""Compute the CRC-32 of any substring from the CRCs of two prefixes.

A CRC is linear over GF(2): crc(A + B) = shift(crc(A), len(B)) xor crc(B), where the shift
multiplies by x^(8 * len(B)) modulo the CRC polynomial. The CRC of substring B is therefore
crc(A + B) xor the shifted CRC of prefix A. The text is scanned only once, regardless of how many
substrings overlap.
"""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np

_LANE_BYTES = 128
# A shift takes one table lookup per digit of its length in base _BASE.
_BASE_BITS = 6
_BASE = 2**_BASE_BITS


def _apply_linear_maps(
    tables: np.ndarray, table_indices: np.ndarray | int, values: np.ndarray
) -> np.ndarray:
    """Apply the selected linear map to each value, using per-byte lookup tables."""
    offsets = table_indices << 10
    flat = tables.ravel()
    terms = (
        flat.take(offsets + (256 * byte + (values >> 8 * byte & 255)))
        for byte in range(4)
    )
    return next(terms) ^ next(terms) ^ next(terms) ^ next(terms)


class PrefixCrc:
    """Computes prefix and substring CRCs. Lookup tables for long shifts are built lazily."""

    def __init__(self) -> None:
        byte_crcs = [zlib.crc32(bytes([byte])) for byte in range(256)]
        self._step = np.array(byte_crcs, np.uint32)
        self._identity = np.arange(256, dtype=np.uint32) << np.uint32(
            [[0], [8], [16], [24]]
        )
        # Shift table for the place value of the next digit whose tables have not been built.
        self._unit = (
            self._step[self._identity & 255] ^ self._step[0] ^ self._identity >> 8
        )
        self._digits: list[np.ndarray] = []

    def running(self, data: np.ndarray) -> np.ndarray:
        """Return the CRC of every prefix, from length 0 to ``len(data)``.

        The bytes are split into lanes. zlib computes each lane's initial CRC, then all lanes
        advance together in one vectorised step per byte.
        """
        lanes = np.pad(data, (0, _LANE_BYTES - len(data) % _LANE_BYTES)).reshape(
            -1, _LANE_BYTES
        )
        crcs = np.empty(lanes.shape[::-1], np.uint32)
        crcs[0] = list(
            accumulate(lanes[:-1], lambda crc, lane: zlib.crc32(lane, crc), initial=0)
        )
        for prev_crcs, next_crcs, input_bytes in zip(
            crcs, crcs[1:], np.ascontiguousarray(lanes.T)
        ):
            np.bitwise_xor(
                self._step.take(prev_crcs.astype(np.uint8) ^ input_bytes),
                prev_crcs >> 8,
                out=next_crcs,
            )
        return crcs.T.ravel()[: len(data) + 1]

    def between(
        self, prefix_crcs: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the CRC of each byte range [start, end)."""
        return prefix_crcs[ends] ^ self._shifted(prefix_crcs[starts], ends - starts)

    def _shifted(
        self, crcs: np.ndarray, lengths: np.ndarray, digit: int = 0
    ) -> np.ndarray:
        result = _apply_linear_maps(self._tables(digit), lengths & _BASE - 1, crcs)
        if len(pending := np.flatnonzero(lengths >= _BASE)):
            result[pending] = self._shifted(
                result[pending], lengths[pending] >> _BASE_BITS, digit + 1
            )
        return result

    def _tables(self, digit: int) -> np.ndarray:
        if digit == len(self._digits):
            shift_tables = [self._identity]
            for _ in range(_BASE):
                shift_tables.append(_apply_linear_maps(self._unit, 0, shift_tables[-1]))
            self._unit = shift_tables.pop()
            self._digits.append(np.array(shift_tables))
        return self._digits[digit]

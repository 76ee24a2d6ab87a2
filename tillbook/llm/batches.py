"""Shared executor-side helpers for processing Arrow text batches as NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 2 * 2**20
# Per-row overhead added to the text size, which caps the row count of a slice of short texts.
_ROW_BYTES = 2**10


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices within a total size limit; an oversized row gets its own."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        offset = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, offset + limit, "right")))
        yield slice(start, stop)
        start = stop


def slices(*texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices of about ``max_bytes`` of text each."""
    sizes = sum(pc.binary_length(column).to_numpy() for column in texts) + _ROW_BYTES
    return slice_by_size(sizes, max_bytes)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to non-null texts in slices of bounded size.

    Any additional columns are sliced at the same row boundaries.
    """

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        chunks = [
            [column[rows] for column in columns] for rows in slices(columns[0])
        ] or [columns]
        return pa.concat_arrays([func(*chunk) for chunk in chunks])

    return F.arrow_udf(apply_in_slices, return_type)


def struct_array(**fields: object) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and their offsets: each text's start, then the total length."""
    binary = texts.cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and their offsets. Texts must be valid UTF-8."""
    code_points = np.frombuffer(
        str(to_byte_buffer(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
    )
    return code_points, np.append(0, pc.utf8_length(texts).to_numpy().cumsum())


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent row index of each element in the flattened lists."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())


def to_list_array(
    row_indices: np.ndarray, values: object, row_count: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. They must be sorted by ``row_indices``."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(
        lengths.sum()
    )


def hash_buckets(terms: pa.Array, num_buckets: int) -> np.ndarray:
    values = terms.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, values), np.uint64, len(values))
    return (hashes % np.uint64(num_buckets)).astype(np.int64)


class Words(NamedTuple):
    """Dictionary-encoded words in order: word i is ``distinct[codes[i]]`` from row ``rows[i]``."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    row_count: int

    def total(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Sum ``weights`` (one per distinct word) over each text, or count its words if omitted."""
        if weights is None:
            return np.bincount(self.rows, minlength=self.row_count)
        sums = np.bincount(self.rows, weights[self.codes], self.row_count)
        return sums.astype(np.result_type(weights, np.int64))


def split_words(texts: pa.Array) -> Words:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = (tokens if is_word.all() else tokens.filter(is_word)).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    return Words(
        encoded.dictionary, codes, list_parent_indices(token_lists)[is_word], len(texts)
    )

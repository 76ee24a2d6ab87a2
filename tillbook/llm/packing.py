"""Pack examples into training sequences using vector bin packing.

Each sequence has limits on tokens, segments and loss tokens. Sequences are filled one at a time.
Each step picks, among the pieces that still fit, the one whose demand vector has the largest
weighted dot product with the remaining capacity, so a sequence with few loss tokens favours pieces
with many (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).

Each task packs its own partition using a bounded pool. Only the pieces of its last few underfilled
sequences are shuffled, to be repacked with those from other tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import chain, count, islice, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillbook.llm.corpus import checkpoint_and_cleanup
from tillbook.llm.tokens import (
    PROMPT,
    TOKEN_DTYPE,
    Batches,
    Tokenization,
    concat_binaries,
)

DEFAULT_POOL_SIZE = 4096
# Each task marks up to _SPARE_SEQUENCES of its last sequences for repacking if their fill ratio is
# below _FULL_ENOUGH. These are repacked in groups of _TASKS_TOGETHER tasks.
_SPARE_SEQUENCES = 4
_FULL_ENOUGH = 0.98
_TASKS_TOGETHER = 256
_BATCH_SIZE = 256
# Each piece takes kilobytes, so keep row groups small to avoid reading thousands at once.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2 * 2**20,
    "parquet.page.size": 2**17,
    "parquet.page.size.row.check.min": 16,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


class _Piece(NamedTuple):
    doc_id: int | None
    example_id: int
    start: int
    length: int
    loss_tokens: int
    doc_tokens: int
    token_ids: bytes
    prompt_mask: bytes


_PACKED_SCHEMA = pa.schema(
    [("is_spare", pa.bool_())]
    + [
        (name, pa.binary() if name in ("token_ids", "prompt_mask") else pa.int64())
        for name in ("sequence_id", "offset", *_Piece._fields)
    ]
)


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Pack the rows of ``demands`` into bins using the dot-product heuristic.

    Every row must fit in an empty bin. Dimensions are weighted by total demand, so the scarcest
    resource has the most influence. Identical rows are packed in input order.
    """
    unique_demands, inverse, remaining = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    queue = np.argsort(inverse.ravel(), kind="stable")
    queue_ends = np.cumsum(remaining)
    weighted_demands = unique_demands * (demands / capacity).mean(axis=0) / capacity**2
    demands_by_dim = np.ascontiguousarray(unique_demands.T)
    bins = []
    while (fits := remaining > 0).any():
        free_capacity, members = capacity.copy(), []
        while fits.any():
            best = np.where(fits, weighted_demands @ free_capacity, -1).argmax()
            members.append(int(queue[queue_ends[best] - remaining[best]]))
            free_capacity -= unique_demands[best]
            remaining[best] -= 1
            fits[best] = remaining[best] > 0
            fits &= (demands_by_dim <= free_capacity[:, None]).all(axis=0)
        bins.append(members)
    return bins


def _generate_partition_ids() -> Iterator[int]:
    return count(TaskContext.get().partitionId() << 32)


def _split_examples(
    batches: Iterable[pa.RecordBatch], limits: SequenceLimits
) -> Iterator[_Piece]:
    """Yield each example whole, or split into the longest pieces that fit in a sequence."""
    columns = (
        (batch["doc_id"], batch["token_ids"], batch["prompt_mask"]) for batch in batches
    )
    for example_id, row in zip(
        _generate_partition_ids(), chain.from_iterable(starmap(zip, columns))
    ):
        doc_id, token_ids, mask = (value.as_py() for value in row)
        start = 0
        n_tokens = len(token_ids) // TOKEN_DTYPE.itemsize
        while start < n_tokens:
            end = min(n_tokens, start + limits.tokens)
            while (
                loss_tokens := end - start - mask.count(PROMPT, start, end)
            ) > limits.loss_tokens:
                end -= loss_tokens - limits.loss_tokens
            chunk = token_ids[start * TOKEN_DTYPE.itemsize : end * TOKEN_DTYPE.itemsize]
            yield _Piece(
                doc_id,
                example_id,
                start,
                end - start,
                loss_tokens,
                n_tokens,
                chunk,
                mask[start:end],
            )
            start = end


def _pack_pools(
    pieces: Iterator[_Piece], limits: SequenceLimits, pool_size: int
) -> Iterator[tuple[bool, list[_Piece]]]:
    """Pack one pool at a time, yielding ``(is_spare, pieces)`` for each sequence.

    The least-filled sequences carry over to the next pool. In the last pool they are marked spare.
    """
    pool, capacity = list(islice(pieces, pool_size)), np.array(astuple(limits))
    while pool:
        demands = np.array([(piece.length, 1, piece.loss_tokens) for piece in pool])
        bins = pack_bins(demands, capacity)
        bins = sorted(
            ((demands[rows].sum(axis=0) / capacity).max(), rows) for rows in bins
        )
        next_pieces, carryover = list(islice(pieces, pool_size)), []
        for rank, (fill_ratio, members) in enumerate(bins):
            if (
                next_pieces
                and fill_ratio < 1
                and len(carryover) + len(members) <= pool_size // 4
            ):
                carryover += members
            else:
                is_spare = (
                    not next_pieces
                    and rank < _SPARE_SEQUENCES
                    and fill_ratio < _FULL_ENOUGH
                )
                yield is_spare, [pool[i] for i in members]
        pool = [pool[i] for i in carryover] + next_pieces


def _pack_partition(
    batches: Iterator[pa.RecordBatch], limits: SequenceLimits, pool_size: int
) -> Iterator[pa.RecordBatch]:
    def iter_packed_rows() -> Iterator[tuple]:
        sequences = _pack_pools(_split_examples(batches, limits), limits, pool_size)
        for sequence_id, (is_spare, pieces) in zip(
            _generate_partition_ids(), sequences
        ):
            offset = 0
            for piece in pieces:
                yield is_spare, sequence_id, offset, *piece
                offset += piece.length

    rows = iter_packed_rows()
    while batch_rows := list(islice(rows, _BATCH_SIZE)):
        yield pa.record_batch(list(zip(*batch_rows)), _PACKED_SCHEMA)
        # Arrow's pool retains freed memory, and Spark reuses this worker for later tasks.
        pa.default_memory_pool().release_unused()


def _repack_sequences(pieces: pa.Table, limits: SequenceLimits) -> pa.Table:
    """Repack pieces into fewer sequences, keeping the current packing if the heuristic cannot."""
    pieces = pieces.sort_by([("example_id", "ascending"), ("start", "ascending")])
    lengths = pieces["length"].to_numpy()
    sequence_ids = np.unique(pieces["sequence_id"])
    demands = np.column_stack((lengths, np.ones_like(lengths), pieces["loss_tokens"]))
    bins = pack_bins(demands, np.array(astuple(limits)))
    if len(bins) >= len(sequence_ids):
        return pieces
    position_cols = {
        "sequence_id": np.repeat(sequence_ids[: len(bins)], list(map(len, bins))),
        "offset": np.concatenate(
            [lengths[rows].cumsum() - lengths[rows] for rows in bins]
        ),
    }
    return pa.table(
        dict(zip(pieces.column_names, pieces.take(np.concatenate(bins)).columns))
        | position_cols
    )


def _placed(
    df: DataFrame, pack_fn: Callable[[Batches], Batches], limits: SequenceLimits
) -> DataFrame:
    """Pack each partition, sorted so retries are deterministic, then repack spare sequences."""
    sorted_df = df.sortWithinPartitions(*df.columns)
    pieces = checkpoint_and_cleanup(
        sorted_df.mapInArrow(pack_fn, from_arrow_schema(_PACKED_SCHEMA)),
        _SMALL_ROW_GROUP_OPTIONS,
    )
    task_group = F.floor(F.shiftright("sequence_id", 32) / _TASKS_TOGETHER).alias(
        "tasks"
    )
    spare_groups = pieces.filter("is_spare").groupBy(task_group)
    repacked = spare_groups.applyInArrow(
        lambda table: _repack_sequences(table, limits), pieces.schema
    )
    return pieces.filter(~F.col("is_spare")).union(repacked).drop("is_spare")


def pack(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = DEFAULT_POOL_SIZE,
) -> DataFrame:
    """Pack ``Tokenization.examples`` into sequences, returning one row per piece.

    Each piece has a ``sequence_id`` and an ``offset``, contiguous from 0; its example's ``doc_id``,
    ``doc_tokens`` and ``example_id``; its ``start`` in the example, ``length`` and ``token_ids``;
    and its slice of the ``prompt_mask``, with the number of unmasked ``loss_tokens``. An example of
    any length is accepted, and is split only if it exceeds the sequence limits. Every token belongs
    to exactly one piece, so an example with null or empty token ids produces no pieces.

    Every row is a separate example, including rows with a null id and duplicates such as those from
    mixing. A piece's key is (``example_id``, ``start``). A null ``prompt_mask`` is treated as
    empty. Within a task, ties go to the smaller ``doc_id``. Other columns are ignored, and empty
    input produces empty output.
    """
    binary_cols = (
        F.coalesce(name, F.lit(b"")).alias(name)
        for name in ("token_ids", "prompt_mask")
    )
    input_df = examples.select(F.col("doc_id").cast("long"), *binary_cols)
    return _placed(
        input_df, partial(_pack_partition, limits=limits, pool_size=pool_size), limits
    )


def tokenize_and_pack(
    docs: DataFrame,
    tokenization: Tokenization,
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = DEFAULT_POOL_SIZE,
) -> DataFrame:
    """Tokenize and ``pack`` in one step, using one Python worker per task instead of two.

    A null or empty text produces one piece containing only the end token. Long texts are encoded
    without truncation and split into as many pieces as needed. Duplicate rows are each packed under
    their own ``example_id``, and a null ``doc_id`` is preserved. Within a task, ties go to the
    smaller id. Other columns are ignored, and empty input produces empty output.
    """
    encode = tokenization.task(docs.sparkSession)
    return _placed(
        tokenization.texts(docs),
        lambda batches: _pack_partition(encode(batches), limits, pool_size),
        limits,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Build one training row per sequence, with unpadded ``token_ids`` and their ``segments``."""
    fields = ("offset", "length", "loss_tokens", "doc_id", "prompt_mask", "token_ids")
    sorted_pieces = F.sort_array(F.collect_list(F.struct(*fields)))
    token_ids = concat_binaries(F.col("members.token_ids"))
    segments = F.transform("members", lambda piece: piece.dropFields("token_ids"))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("members"))
        .select("sequence_id", token_ids.alias("token_ids"), segments.alias("segments"))
    )

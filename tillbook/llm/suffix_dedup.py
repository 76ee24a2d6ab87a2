"""Exact substring deduplication: remove all repeated passages using sharded suffix arrays.

A corpus does not fit in one suffix array, and sharding by document would miss duplicates across
shards. The data is therefore sharded by content:

1. A window's *anchor* (its minimizer) is the smallest hash of the shorter n-grams inside it, so
   equal windows have equal anchors. Consecutive windows with the same anchor form a *segment*.
2. A segment whose anchor occurs once in the corpus contains no repeats and needs no sorting.
   Identical segments are deduplicated and counted, so each is sorted only once.
3. The remaining segments are sharded by anchor. Each shard's suffix array is built by induced
   sorting, and the longest common prefixes of adjacent suffixes identify the repeated windows.
4. A skewed anchor that would overflow a shard, such as a frequently quoted line, is re-segmented
   with the whole window as the n-gram, which distributes it evenly.

Segments are treated as equal if two 64-bit hashes match. All other comparisons use the raw bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillbook.llm.batches import ranges, to_byte_buffer, slices
from tillbook.llm.corpus import (
    map_span_gaps,
    document_key,
    join_by_key,
    merge_spans,
    checkpoint_and_cleanup,
    text_bytes,
    with_value,
)
from tillbook.llm.induced_sort import build_plcp_array, build_suffix_array
from tillbook.scratch import release_materialized

SHARD_BYTES = 2**20
# Shorter n-grams produce fewer segments, but more that share an anchor without sharing a window.
_GRAM_WINDOW_RATIO = 1 / 3
_HASH_BATCH_SIZE = 2**15
_SEGMENT_KEY = ["anchor", "digest"]


def _compute_anchors(data: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Compute the anchor of every window. Each step doubles the width a hash or minimum covers."""
    hashes, width = data.astype(np.uint64), 1
    while width < gram:
        step = min(width, gram - width)
        factor = np.uint64(xxh3_64_intdigest(b"", width) | 1)
        hashes = hashes[:-step] * factor + hashes[step:]
        width = width + step
    while width < window:
        step = min(width - gram + 1, window - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes.view(np.int64)


def _iter_segments(
    text: bytes, window: int, gram: int
) -> Iterator[tuple[int, int, int, int, bool]]:
    """Yield each segment's start, length, anchor, digest and whether it may repeat internally."""
    data = np.frombuffer(text, np.uint8)
    max_windows = window - gram + 1
    for base in range(0, len(text) - window + 1, _HASH_BATCH_SIZE):
        anchors = _compute_anchors(
            data[base : base + _HASH_BATCH_SIZE + window - 1], window, gram
        )
        run_starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
        run_ends = [*run_starts[1:], len(anchors)]
        for run_start, run_end, anchor in zip(
            run_starts, run_ends, anchors[run_starts].tolist()
        ):
            for start in range(base + run_start, base + run_end, max_windows):
                segment = text[
                    start : min(start + max_windows, base + run_end) + window - 1
                ]
                # Every window contains this overlap, so it occurs twice if two windows are equal.
                overlap = segment[-window:window]
                may_repeat = segment.find(overlap, segment.find(overlap) + 1) >= 0
                yield start, len(segment), anchor, xxh3_64_intdigest(
                    segment
                ) - 2**63, may_repeat


def _segment_batches(
    batches: Iterator[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (batch[rows] for rows in slices(batch["data"])):
            segments = [
                (row, *segment)
                for row, text in enumerate(chunk["data"].to_pylist())
                for segment in _iter_segments(text, window, gram)
            ]
            if segments:
                rows, *segment_columns = map(pa.array, zip(*segments))
                yield pa.record_batch(
                    [
                        chunk["key"].take(rows),
                        chunk["copies"].take(rows),
                        *segment_columns,
                    ],
                    ["key", "copies", "start", "length", *_SEGMENT_KEY, "may_repeat"],
                )


def _find_repeats_in_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return each segment's spans covered by repeated windows, taking ``copies`` into account."""
    data, offsets = to_byte_buffer(shard["data"].combine_chunks())
    window_counts = np.diff(offsets) - window + 1
    # Windows that extend into the next segment get a count of zero, so no match crosses segments.
    copies = np.zeros(len(data), np.int8)
    copies[ranges(offsets[:-1], window_counts)] = np.repeat(
        np.minimum(shard["copies"].to_numpy(), 2).astype(np.int8), window_counts
    )
    suffix_array = build_suffix_array(data)
    window_ids = np.cumsum(build_plcp_array(data, suffix_array)[suffix_array] < window)
    is_repeated = np.empty(len(data), bool)
    is_repeated[suffix_array] = (np.bincount(window_ids, copies[suffix_array]) > 1)[
        window_ids
    ]
    is_repeated &= copies > 0

    continues_run = np.append(
        False, np.append(is_repeated[:-1] & is_repeated[1:], False)
    )
    continues_run[offsets] = False
    first_windows = np.flatnonzero(is_repeated & ~continues_run[:-1])
    last_windows = np.flatnonzero(is_repeated & ~continues_run[1:])
    rows = np.searchsorted(offsets, first_windows, "right") - 1
    spans = {
        "start": first_windows - offsets[rows],
        "end": last_windows + window - offsets[rows],
    }
    return pa.table({name: shard[name].take(rows) for name in _SEGMENT_KEY} | spans)


def _find_candidate_segments(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Return the locations of segments whose anchor occurs more than once."""
    schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, copies long, start long, length long,"
        " anchor long, digest long, may_repeat boolean"
    )
    segments = checkpoint_and_cleanup(
        texts.mapInArrow(partial(_segment_batches, window=window, gram=gram), schema)
    )
    occurrences = F.sum(F.col("copies") + F.col("may_repeat").cast("long")).alias(
        "occurrences"
    )
    repeated_anchors = checkpoint_and_cleanup(
        segments.groupBy("anchor").agg(occurrences).filter(F.col("occurrences") > 1)
    )
    candidates = checkpoint_and_cleanup(
        segments.drop("may_repeat").join(repeated_anchors, "anchor", "left_semi")
    )
    release_materialized(segments, repeated_anchors)
    return candidates


def _deduplicate_segments(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Return each distinct segment with its total ``copies`` and ``data`` from one occurrence."""
    segments_by_key = (
        segments.groupBy(*_SEGMENT_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.min(F.struct("key", "start", "length")).alias("at"),
        )
        .groupBy("at.key")
        .agg(
            F.collect_list(
                F.struct(*_SEGMENT_KEY, "copies", "at.start", "at.length")
            ).alias("wanted")
        )
    )

    def attach_segment_data(data: Column) -> Column:
        return F.transform(
            "wanted",
            lambda segment: segment.withField(
                "data", F.substring(data, segment["start"] + 1, segment["length"])
            ),
        )

    source_texts = join_by_key(
        texts.select("key", "data"), F.col("key"), segments_by_key, "inner", once=True
    )
    return checkpoint_and_cleanup(
        source_texts.select(
            F.inline(with_value(F.col("data"), attach_segment_data))
        ).drop("start")
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, gram: int, shard_bytes: int
) -> DataFrame:
    """Return the repeated ``spans`` per key, given rows of ``key``, ``data`` and ``copies``."""
    segments = _find_candidate_segments(texts, window, gram)
    distinct_segments = _deduplicate_segments(texts, segments)
    anchor_sizes = distinct_segments.groupBy("anchor").agg(
        F.sum("length").alias("load")
    )
    total_bytes, max_anchor_bytes = (
        value or 0 for value in anchor_sizes.agg(F.sum("load"), F.max("load")).first()
    )

    def find_repeats_by_shard(df: DataFrame) -> DataFrame:
        shard = F.pmod(F.xxhash64("anchor"), F.lit(total_bytes // shard_bytes + 1))
        return df.groupBy(shard.alias("shard")).applyInArrow(
            lambda table: _find_repeats_in_shard(table, window),
            "anchor long, digest long, start long, end long",
        )

    if max_anchor_bytes > shard_bytes and gram < window:
        skewed_anchors = checkpoint_and_cleanup(
            anchor_sizes.filter(F.col("load") > shard_bytes)
        )
        skewed_segments = distinct_segments.join(
            skewed_anchors, "anchor", "left_semi"
        ).select(F.struct(*_SEGMENT_KEY).alias("key"), "data", "copies")
        repeats = find_repeats_by_shard(
            distinct_segments.join(skewed_anchors, "anchor", "left_anti")
        ).unionByName(
            _find_repeated_spans(skewed_segments, window, window, shard_bytes).select(
                "key.*", F.inline("spans")
            )
        )
    else:
        repeats = find_repeats_by_shard(distinct_segments)
    locations = segments.select(*_SEGMENT_KEY, "key", F.col("start").alias("base"))
    text_offsets = {
        name: (F.col("base") + F.col(name)).cast("int") for name in ("start", "end")
    }
    spans = checkpoint_and_cleanup(
        merge_spans(
            locations.join(repeats, _SEGMENT_KEY).withColumns(text_offsets), "key"
        )
    )
    release_materialized(segments, distinct_segments)
    return spans


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross a document boundary. ``shard_bytes`` controls the work and memory per task
    (about 60 times ``shard_bytes``) and does not affect the result.

    For each row, returns ``doc_id``, ``n_bytes`` (UTF-8 length), ``removed_spans`` (maximal byte
    ranges [``start``, ``end``)) and ``kept``, which is binary because a span boundary can split a
    multi-byte character.

    Null texts are treated as empty, and texts are never truncated. Each row is a separate document
    regardless of its id, so duplicate rows count as repeats of each other. Other columns are
    ignored, and empty input produces empty output.
    """
    if min_bytes < 1:
        raise ValueError("A passage needs at least one byte.")
    texts = docs.select(document_key().alias("key"), text_bytes().alias("data"))
    texts_with_copies = texts.withColumn("copies", F.lit(1).cast("long"))
    repeated_spans = _find_repeated_spans(
        texts_with_copies, min_bytes, ceil(min_bytes * _GRAM_WINDOW_RATIO), shard_bytes
    )

    spans = F.coalesce("spans", F.array())

    def remove_spans(data: Column) -> Column:
        # array_join accepts strings but not binaries; the casts preserve the bytes.
        parts = map_span_gaps(spans, F.length(data), partial(F.substring, data))
        return F.array_join(parts.cast("array<string>"), "").cast("binary")

    return texts.join(repeated_spans, "key", "left").select(
        "key.doc_id",
        F.length("data").cast("long").alias("n_bytes"),
        spans.alias("removed_spans"),
        with_value(F.col("data"), remove_spans).alias("kept"),
    )

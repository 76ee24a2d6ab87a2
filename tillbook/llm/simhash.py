"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

Each hash table buckets fingerprints by a masked subset of their bits. The masks guarantee that two
fingerprints within the Hamming radius collide in at least one table, so no pair is missed
(Pagh, "Locality-sensitive Hashing without False Negatives", SODA 2016).

Fingerprints are deduplicated before indexing. Oversized buckets are split recursively on the bits
not yet in their mask, until every bucket is within the size limit. Each bucket emits a spanning
forest of its edges rather than all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillbook.llm.batches import make_text_udf
from tillbook.llm.corpus import (
    document_key,
    join_by_key,
    checkpoint_and_cleanup,
    text_bytes,
)
from tillbook.operators.graph import with_component
from tillbook.operators.joins import join_summary

FINGERPRINT_BITS = 64
_HASH_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SimHashSettings:
    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    # Larger buckets are split further. This affects performance, not the resulting groups.
    bucket_size: int = 256

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 1 <= 2**self.max_distance <= self.bucket_size:
            raise ValueError(
                "A shingle needs a word, and a bucket 2 ** max_distance places."
            )


def _compute_fingerprint(text: bytes, settings: SimHashSettings) -> int:
    words = text.lower().split()
    shingle_size = min(settings.shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(settings.seed)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def fingerprint(settings: SimHashSettings = SimHashSettings()) -> Column:
    """Return the text's SimHash as a long: the bits set in over half of its XXH64 shingle hashes."""

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, settings) for text in texts.to_pylist()],
            pa.int64(),
        )

    return make_text_udf(compute_fingerprints, "long")(text_bytes())


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Build covering masks that extend ``base_mask``, as signed longs.

    Any set of ``radius`` bits outside ``base_mask`` is excluded by at least one mask. Each free bit
    is labelled with a non-zero vector of ``radius + 1`` bits, and the mask for vector v selects the
    bits whose label has an odd dot product with v. Since ``radius`` labels cannot span the space,
    some v is orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [bit for bit in range(FINGERPRINT_BITS) if not base_mask >> bit & 1]
    labels = {bit: vectors[index % len(vectors)] for index, bit in enumerate(free_bits)}
    masks = (
        base_mask
        | sum((label & vector).bit_count() % 2 << bit for bit, label in labels.items())
        for vector in vectors
    )
    return sorted(
        {
            (mask + 2 ** (FINGERPRINT_BITS - 1)) % 2**FINGERPRINT_BITS
            - 2 ** (FINGERPRINT_BITS - 1)
            for mask in masks
        }
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges linking each node to the first node of its connected component within a bucket."""
    for batch in batches:
        members = batch["members"].flatten()
        nodes = members.field("node").to_numpy()
        fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)
        roots = np.arange(len(nodes))
        start = 0
        for size in batch["members"].value_lengths().to_pylist():
            bucket = slice(start, start + size)
            within_radius = (
                np.bitwise_count(fingerprints[bucket, None] ^ fingerprints[bucket])
                <= radius
            )
            while True:
                min_roots = np.where(within_radius, roots[bucket], len(nodes)).min(
                    axis=1
                )
                if np.array_equal(min_roots, roots[bucket]):
                    break
                roots[bucket] = roots[min_roots]
            start += size
        is_non_root = nodes[roots] != nodes
        yield pa.record_batch(
            {"node": nodes[is_non_root], "other": nodes[roots[is_non_root]]}
        )


def _long_literal(value: int) -> Column:
    return F.lit(value).cast("long")


def find_near_duplicate_edges(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges (``node``, ``other``) that connect near-duplicate fingerprints.

    The edges form the same connected components as the set of all pairs within the Hamming radius.
    ``fingerprints`` must have a long ``node`` column and a ``fingerprint`` column, both unique.
    """
    radius = settings.max_distance
    oversized, masks, small_bucket_dfs = (
        fingerprints.withColumn("mask", _long_literal(0)),
        [0],
        [],
    )
    while masks:
        refined_masks = F.map_from_arrays(
            F.array(*map(_long_literal, masks)),
            F.array(
                *(
                    F.array(*map(_long_literal, build_covering_masks(radius, mask)))
                    for mask in masks
                )
            ),
        )
        lsh_entries = oversized.withColumn(
            "mask", F.explode(refined_masks[F.col("mask")])
        )
        # Two masks can produce the same refined mask, so deduplicate after the first pass.
        lsh_entries = (
            lsh_entries.distinct() if small_bucket_dfs else lsh_entries
        ).withColumn("bucket", F.col("fingerprint").bitwiseAND(F.col("mask")))
        bucket_sizes = (
            lsh_entries.groupBy("mask", "bucket").count().filter(F.col("count") > 1)
        )
        # Checkpoint before grouping so that the join can split a skewed bucket across tasks.
        candidates = checkpoint_and_cleanup(
            join_summary(lsh_entries, bucket_sizes, ["mask", "bucket"], "inner")
        )
        is_small_bucket = F.col("count") <= settings.bucket_size
        small_bucket_dfs.append(candidates.filter(is_small_bucket))
        oversized = candidates.filter(~is_small_bucket).select(
            "node", "fingerprint", "mask"
        )
        (masks,) = oversized.agg(F.collect_set("mask")).first()
    return (
        reduce(DataFrame.unionByName, small_bucket_dfs)
        .groupBy("mask", "bucket")
        .agg(F.collect_list(F.struct("node", "fingerprint")).alias("members"))
        .select("members")
        .mapInArrow(
            partial(_find_spanning_edges, radius=radius), "node long, other long"
        )
    )


def group_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and document ``key``.

    Texts are lowercased (A-Z only) and split on ASCII whitespace. Documents are linked if the
    Hamming distance between their fingerprints is at most ``max_distance``, and ``component_id`` is
    the smallest id in a document's connected component.

    A text shorter than the shingle size is a single shingle. Null and blank texts have fingerprint 0
    and are linked like any other. Texts are never truncated, and tied bits resolve to 0. Duplicate
    rows are preserved. A row with a null id adds no edges; it gets the component of an identical
    fingerprint, or null. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = checkpoint_and_cleanup(
        docs.select(
            document_key().alias("key"), fingerprint(settings).alias("fingerprint")
        )
    )
    min_doc_id = F.min("key.doc_id").cast("long").alias("node")
    nodes = checkpoint_and_cleanup(
        fingerprints.groupBy("fingerprint").agg(min_doc_id).dropna()
    )
    components = with_component(
        nodes, "node", find_near_duplicate_edges(nodes, settings)
    )
    return fingerprints.join(components, "fingerprint", "left").select(
        "key.doc_id", "fingerprint", F.col("root").alias("component_id"), "key"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id are kept unless a document
    with an id has the same fingerprint. For other edge cases, see ``group_near_duplicates``.
    """
    groups = group_near_duplicates(docs, settings)
    canonical_keys = groups.filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    ).select("key")
    return join_by_key(
        docs, document_key(), canonical_keys.distinct(), "left_semi", once=True
    )

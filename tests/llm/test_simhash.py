"""Tests for SimHash grouping against a brute-force all-pairs reference."""

from itertools import combinations
from random import Random

import pytest
from xxhash import xxh64_intdigest

from tests.builders import to_sorted_tuples
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    split_text_words,
)
from tillbook.llm import simhash
from tillbook.llm.simhash import SimHashSettings, build_covering_masks


def to_signed_int64(value):
    return value - 2**64 * (value >= 2**63)


def reference_fingerprint(text):
    words = [word.lower() for word in split_text_words(text)]
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_signed_int64(
        sum((2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts))
    )


def reference_components(nodes, edges):
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        if low != high:
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def reference_hamming_pairs(fingerprints, radius):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_flips_within_radius(radius):
    for fixed_mask in (0, build_covering_masks(radius)[0]):
        masks = build_covering_masks(radius, fixed_mask)
        free_bits = [1 << bit for bit in range(64) if not fixed_mask >> bit & 1]
        assert all(mask & fixed_mask == fixed_mask for mask in masks)
        for flipped in map(sum, combinations(free_bits, radius)):
            assert any(not mask & flipped for mask in masks)


@pytest.mark.parametrize(
    "settings", [SimHashSettings(bucket_size=8), SimHashSettings(max_distance=3)]
)
def test_edges_yield_same_components_as_brute_force_in_dense_cluster(spark, settings):
    rng = Random(1)
    centre = rng.getrandbits(64)
    flips = (rng.sample(range(64), rng.choice((1, 2, 3, 4, 6))) for _ in range(500))
    values = {to_signed_int64(centre ^ sum(1 << bit for bit in bits)) for bits in flips}
    fingerprints = dict(enumerate(values))
    fingerprints_df = spark.createDataFrame(
        fingerprints.items(), "node long, fingerprint long"
    )
    edges = to_sorted_tuples(
        simhash.find_near_duplicate_edges(fingerprints_df, settings)
    )
    expected = reference_components(
        fingerprints, reference_hamming_pairs(fingerprints, settings.max_distance)
    )
    assert reference_components(fingerprints, edges) == expected
    assert 1 < len(set(expected.values())) < len(fingerprints) - 100


def test_groups_near_duplicates_transitively_and_handles_edge_cases(spark):
    words = generate_text("original", 1500).split()
    edits = [(i, " ".join(["EDIT"] * i + words[i:]).title()) for i in range(0, 30)]
    rows = [
        *edits,
        *((100 + i, generate_text(i)) for i in range(10)),
        (200, "a b c d"),
        *EDGE_CASE_ROWS,
    ]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    node_fingerprints = {
        (doc_id, value): value
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    }
    roots = reference_components(
        node_fingerprints, reference_hamming_pairs(node_fingerprints, 2)
    )
    expected = [
        (doc_id, value, roots.get((doc_id, value), [None])[0])
        for (doc_id, _), value in zip(rows, fingerprints)
    ]
    result_df = simhash.group_near_duplicates(documents(spark, rows))
    assert to_sorted_tuples(
        result_df, "doc_id", "fingerprint", "component_id"
    ) == sort_rows(expected)
    assert any(root[1] != value for (_, value), root in roots.items())


def test_dedup_keeps_one_document_per_group_and_preserves_columns(spark):
    docs_df = documents(
        spark, [(2, "The same words"), (1, "the  SAME words\n"), *EDGE_CASE_ROWS]
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    ids = [doc_id for (doc_id,) in to_sorted_tuples(deduped_df, "doc_id")]
    assert ids == [-5, 1, 901, 904, 905, 906, 907, 908, 909, 909, None]


def test_rejects_bucket_size_too_small_to_converge():
    with pytest.raises(ValueError, match="bucket"):
        SimHashSettings(max_distance=3, bucket_size=4)

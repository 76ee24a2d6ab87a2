"""Test that mixing meets each source's target within the epoch limit, without Python UDFs."""

from collections import Counter
from struct import pack

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.builders import to_sorted_tuples
from tests.llm.made_up import EDGE_CASE_ROWS, documents, split_text_words
from tests.plans import executed_plans
from tillbook.llm.mixing import (
    MixPlan,
    MixSettings,
    assign_cyclic_weights,
    permute_index,
)

SMALL_BLOCKS = MixSettings(block_words=16, shard_blocks=40)
SOURCES = ["hot"] * 8 + ["Zed", "a", "a", "a", "a", "é", "é", None, None, None]

# Each word encodes its document ID and its position in that document.
ROWS = [
    (
        i,
        " ".join(f"{i}:{pos}" for pos in range(i * 13 % 70)),
        "en",
        SOURCES[i % len(SOURCES)],
    )
    for i in range(180)
]


def reference_target_sizes(sizes, weights, total):
    targets = {}
    while remaining := [source for source in sizes if source not in targets]:
        scale = (total - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            s: 2 * sizes[s] for s in remaining if weights[s] * scale > 2 * sizes[s]
        }
        targets |= capped or {source: weights[source] * scale for source in remaining}
    return targets


@pytest.fixture(scope="module")
def mix(spark):
    docs = documents(spark, ROWS)
    return MixPlan(docs, assign_cyclic_weights(docs, (5, 2, 1)), SMALL_BLOCKS)


@pytest.fixture(scope="module")
def taken(mix):
    return mix.words_taken().collect()


def test_sources_meet_targets_within_two_epochs(taken):
    sizes, sampled_counts = Counter(), Counter()
    for _, text, _, source in ROWS:
        sizes[source] += len(split_text_words(text))
    weights = {"Zed": 5, "a": 2, "hot": 1, "é": 5, None: 2}
    targets = reference_target_sizes(sizes, weights, 1.5 * sizes.total())
    for row in taken:
        sampled_counts[row.source] += row.taken
        assert row.size == len(split_text_words(ROWS[row.doc_id][1]))
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken <= 2 * row.size
    assert sampled_counts == pytest.approx(targets, abs=1)
    assert len(taken) == len(ROWS)
    assert (
        0 < sum(targets[source] == 2 * sizes[source] for source in sizes) < len(sizes)
    )


def reference_xxhash64(*values):
    """Compute Spark's ``xxhash64`` for strings, nulls, longs and ints (passed as 1-tuples)."""
    state = 42
    for value in values:
        if isinstance(value, str):
            state = xxh64_intdigest(value.encode(), state)
        elif value is not None:
            data = pack("<i", *value) if isinstance(value, tuple) else pack("<q", value)
            state = xxh64_intdigest(data, state)
    return (state + 2**63) % 2**64 - 2**63


def reference_permute(index, size, key):
    for round_no in range(1, 49):
        partner = (reference_xxhash64(key, (round_no,)) - index) % size
        index = (
            partner
            if reference_xxhash64(key, (round_no,), max(index, partner)) < 0
            else index
        )
    return index


def test_sampled_word_counts_per_document_match_reference(taken):
    expected = Counter()
    for source_no, source in enumerate([None, "Zed", "a", "hot", "é"], 1):
        source_rows = [
            (i, text) for i, text, _, doc_source in ROWS if doc_source == source
        ]
        source_rows.sort(
            key=lambda row: reference_xxhash64(
                (0,), row[0], reference_xxhash64(row[1], source)
            )
        )
        words = [doc_id for doc_id, text in source_rows for _ in text.split()]
        n_full_blocks, sampled = len(words) // 16, []
        for epoch in (0, 1):
            key = reference_xxhash64((0,), source_no, epoch)
            blocks = [
                *(
                    reference_permute(index, n_full_blocks, key)
                    for index in range(n_full_blocks)
                ),
                n_full_blocks,
            ]
            sampled += [
                word for block in blocks for word in words[16 * block : 16 * block + 16]
            ]
        expected.update(
            sampled[: next(int(row.target) for row in taken if row.source == source)]
        )
    assert {row.doc_id: row.taken for row in taken if row.taken} == expected


def test_documents_and_shards_contain_exactly_the_sampled_words(mix, taken):
    rows = mix.documents().collect()
    blocks = mix.shards().collect()
    word_counts = Counter(word for row in rows for word in row.text.split())
    assert word_counts == Counter(
        word for block in blocks for word in block.text.split()
    )
    assert max(word_counts.values()) == 2
    counts_by_doc = Counter(
        int(word.partition(":")[0]) for word in word_counts.elements()
    )
    assert counts_by_doc == {row.doc_id: row.taken for row in taken if row.taken}
    assert all(row.text in ROWS[row.doc_id][1] and row.key == "extra" for row in rows)

    positions = sorted(
        block.shard * SMALL_BLOCKS.shard_blocks + block.slot for block in blocks
    )
    assert positions == list(range(len(blocks)))
    partial_blocks = [
        block for block in blocks if len(block.text.split()) != SMALL_BLOCKS.block_words
    ]
    assert len(partial_blocks) <= 2 * len(set(SOURCES))
    assert len({block.source for block in blocks if block.shard == 0}) >= 4


def test_mixing_is_deterministic_across_partitionings_and_uses_no_python_udfs(
    spark, taken
):
    docs = documents(spark, ROWS[::-1]).repartition(5)
    with executed_plans(spark) as plans:
        rerun_rows = (
            MixPlan(docs, assign_cyclic_weights(docs, (5, 2, 1)), SMALL_BLOCKS)
            .words_taken()
            .collect()
        )
    assert set(rerun_rows) == set(taken)
    assert plans and not [
        plan for plan in plans if "EvalPython" in plan or "InArrow" in plan
    ]


@pytest.mark.parametrize("size", [1, 2, 97])
def test_indexes_are_permuted_differently_for_each_key(spark, size):
    permuted_cols = [
        permute_index(F.col("id"), F.lit(size), F.lit(key)) for key in (1, 2)
    ]
    first, second = zip(*spark.range(size).select(*permuted_cols).collect())
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 3 or len({first, second, tuple(range(size))}) == 3


def test_handles_edge_case_rows_and_unweighted_or_empty_sources(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "not wanted", None, "unlisted"),
        (2, "", None, "silent"),
    ]
    weights_df = spark.createDataFrame(
        [(None, 1.0), ("silent", 9.0)], "source string, weight double"
    )
    mix = MixPlan(documents(spark, rows), weights_df, MixSettings(total_share=5))
    sizes = [
        (doc_id, len(split_text_words(text))) for doc_id, text in set(EDGE_CASE_ROWS)
    ]
    expected = [
        *((doc_id, size, 2 * size) for doc_id, size in sizes),
        (1, 2, 0),
        (2, 0, 0),
    ]
    assert Counter(
        to_sorted_tuples(mix.words_taken(), "doc_id", "size", "taken")
    ) == Counter(expected)
    expected_counts = {row: 2 for row in EDGE_CASE_ROWS if split_text_words(row[1])}
    assert (
        Counter(to_sorted_tuples(mix.documents(), "doc_id", "text")) == expected_counts
    )

"""Tests for suffix arrays against naive sorting, and substring dedup against window counts."""

from collections import Counter
from itertools import groupby
from os.path import commonprefix
from random import Random
from time import monotonic

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import to_sorted_tuples
from tests.llm.made_up import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tillbook.llm.induced_sort import build_plcp_array, build_suffix_array
from tillbook.llm.suffix_dedup import remove_repeated_passages

small_alphabet_bytes = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=60).map(bytes)


@settings(deadline=None, max_examples=300)
@given(st.one_of(st.binary(max_size=60), small_alphabet_bytes), st.integers(1, 5))
def test_suffix_and_plcp_arrays_match_reference(chunk, repeats):
    text = chunk * repeats
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, [len(text), *suffix_array])
    ]
    assert build_plcp_array(data, suffix_array)[suffix_array].tolist() == expected_lcp


@pytest.mark.parametrize("symbols", [2, 40, 5000])
def test_blockwise_and_sequential_induced_sort_match_reference(symbols):
    rng = Random(symbols)
    runs = ([rng.randrange(symbols)] * rng.randint(1, 4) for _ in range(600))
    chunk = [symbol for run in runs for symbol in run]
    text = chunk * 2 + chunk[:700]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert build_suffix_array(np.array(text)).tolist() == expected


def reference_substring_dedup(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        data[i : i + width] for _, data in texts for i in range(len(data) - width + 1)
    )
    for doc_id, data in texts:
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if counts[data[start : start + width]] > 1:
                duplicate_mask[start : start + width] = True
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(data), [(run[0], run[-1] + 1) for run in runs], retained_bytes


def assert_matches_reference(spark, rows, width, **options):
    result_df = remove_repeated_passages(documents(spark, rows), width, **options)
    assert to_sorted_tuples(result_df) == sort_rows(
        reference_substring_dedup(rows, width)
    )


def test_minimum_passage_length_is_inclusive_and_edge_cases_are_handled(spark):
    passage = generate_text("shared", 200).encode("ascii", "ignore").decode()
    rows = [
        (1, f"1{passage[:200]}1"),
        (2, f"2{passage[:200]}2"),
        (3, f"3{passage[300:499]}3"),
        (4, f"4{passage[300:499]}4"),
        (5, "y" * 200),
        (6, "z" * 201),
        (7, passage[500:620]),
        (8, passage[620:740]),
        (9, passage[500:740]),
        (10, f"é{generate_text('cut', 80)}é"),
        (11, f"©{generate_text('cut', 80)}è"),
    ]
    assert_matches_reference(spark, [*rows, *EDGE_CASE_ROWS], 200)


@pytest.mark.parametrize("width", [1, 14])
def test_random_texts_over_many_small_shards(spark, width):
    rng = Random(width)
    rows = [(i, "".join(rng.choices("ab", k=rng.randrange(70)))) for i in range(60)]
    assert_matches_reference(spark, [*rows, (99, "abc")], width, shard_bytes=400)


def test_handles_skew_from_phrase_shared_by_all_documents(spark):
    shared_phrase = "the very same words again and again"
    rows = [
        (i, f"{generate_text(i, 6)} {shared_phrase} {generate_text(-i % 40, 6)}")
        for i in range(150)
    ]
    assert_matches_reference(
        spark, rows + [(500 + i, rows[0][1]) for i in range(50)], 42, shard_bytes=500
    )


def test_runtime_scales_roughly_linearly_with_text_length(spark):
    def measure_runtime(megabytes):
        text = Random(megabytes).randbytes(megabytes * 2**19).hex()
        docs_df = documents(spark, [(1, text), (2, text)], clashing=False)
        start = monotonic()
        actual = to_sorted_tuples(
            remove_repeated_passages(docs_df), "removed_spans", "kept"
        )
        assert actual == [([(0, len(text))], b"")] * 2
        return monotonic() - start

    assert 5 * measure_runtime(2) > measure_runtime(8)

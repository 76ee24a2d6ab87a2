"""Test sliding-window line deduplication."""

from random import Random

import pytest

from tests.builders import to_sorted_tuples
from tests.llm.made_up import EDGE_CASE_ROWS, documents, sort_rows
from tillbook.llm.line_dedup import remove_repeated_lines


def reference_line_dedup(rows, width):
    seen = set()
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        removed = set()
        for window in zip(*(nonblank_indices[offset:] for offset in range(width))):
            content = tuple(lines[index].strip() for index in window)
            if content in seen:
                removed.update(range(window[0], window[-1] + 1))
            seen.add(content)
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        ), len(removed)


def test_removes_duplicate_windows_and_merges_removed_spans(spark):
    rows = [
        (2, "top\na\n\n b\r\nc\nd\nmiddle\na\nb\nc"),
        (1, "a\nb\nc\nd"),
        (3, "a\nb\nother\nc\nd"),
        (4, "x\nx\nx\nx\nx"),
        (5, "a\nb\nc\nd"),
    ]
    deduped_df = remove_repeated_lines(documents(spark, rows))
    assert to_sorted_tuples(
        deduped_df, "doc_id", "text", "removed_spans", "n_removed_lines"
    ) == [
        (1, "a\nb\nc\nd", [], 0),
        (2, "top\nmiddle", [(1, 6), (7, 10)], 8),
        (3, "a\nb\nother\nc\nd", [], 0),
        (4, "x", [(1, 5)], 4),
        (5, "", [(0, 4)], 4),
    ]


@pytest.mark.parametrize("width", [1, 3])
def test_matches_sequential_reference(spark, width):
    rng = Random(3)
    lines = ["a", "b", "c", "ab", " a", "", "\t", "é"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for i in range(120)]
    deduped_df = remove_repeated_lines(documents(spark, rows), width)
    assert to_sorted_tuples(deduped_df, "doc_id", "text", "n_removed_lines") == list(
        reference_line_dedup(rows, width)
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    duplicate_rows = [(1, "a\nb\nc\nown"), (1, "a\nb\nc\nown")]
    docs = documents(spark, [*EDGE_CASE_ROWS, (None, "a\nb\nc"), *duplicate_rows])
    deduped_df = remove_repeated_lines(docs)
    expected = [*EDGE_CASE_ROWS, (None, "a\nb\nc"), (1, "own"), (1, "own")]
    assert to_sorted_tuples(deduped_df, "doc_id", "text") == sort_rows(expected)
    assert set(deduped_df.columns) == set(docs.columns)
    assert set(to_sorted_tuples(deduped_df, "key", "_key", "lines")) == {("extra",) * 3}


def test_handles_long_document_with_many_duplicate_spans(spark):
    text = "\n".join(f"a\nb\nc\nline {i}" for i in range(30_000))
    (row,) = remove_repeated_lines(documents(spark, [(1, text)])).collect()
    assert row.text == "a\nb\nc\n" + "\n".join(f"line {i}" for i in range(30_000))

"""Test the lattice against brute-force segmentation and LM scores against pure-Python counts."""

from collections import Counter
from math import exp, log, log10, prod

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import to_sorted_tuples
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    split_text_words,
)
from tillbook.llm import lm_scoring
from tillbook.llm.lattice import Lattice, read_piece_scores
from tillbook.llm.lm_scoring import score_documents
from tillbook.llm.tokens import get_vocabulary_path

SCORES = {
    b" ": -2.0,
    b" a": -1.0,
    b"a": -1.5,
    b"ab": -2.5,
    b"ba": -3.0,
    b"bab": -2.2,
    b"b": -9.0,
}
WEIGHTS = {bytes([byte]): exp(-9) for byte in range(256)} | {
    p: exp(s) for p, s in SCORES.items()
}
PIECE_PROBABILITIES = {
    piece: weight / sum(WEIGHTS.values()) for piece, weight in WEIGHTS.items()
}


def enumerate_segmentations(suffix):
    if not suffix:
        yield []
    for end in range(1, len(suffix) + 1):
        if suffix[:end] in PIECE_PROBABILITIES:
            yield from (
                [suffix[:end], *tail] for tail in enumerate_segmentations(suffix[end:])
            )


def word_probability(word):
    return sum(
        prod(map(PIECE_PROBABILITIES.get, pieces))
        for pieces in enumerate_segmentations(b" " + word)
    )


def test_forward_backward_sums_over_all_segmentations():
    words = [b"abab", b"a", "bé".encode(), b"babab", b"baba", b""]
    counts = [3, 1, 2, 5, 1, 1]
    lattice = Lattice.from_scores(SCORES)
    expected = [log(word_probability(word)) for word in words]
    assert lattice.log_likelihoods(pa.array(words)) == pytest.approx(expected)

    piece_counts = Counter()
    for word, count in zip(words, counts):
        for pieces in enumerate_segmentations(b" " + word):
            for piece in pieces:
                piece_counts[piece] += (
                    count
                    * prod(map(PIECE_PROBABILITIES.get, pieces))
                    / word_probability(word)
                )
    actual = lattice.expected_uses(pa.array(words), np.array(counts))
    assert actual[actual > 0] == pytest.approx(
        [piece_counts[piece] for piece in sorted(piece_counts)]
    )


@pytest.mark.parametrize("frequent_words", [0, 2, 100])
def test_score_includes_words_and_eos_for_any_frequent_word_limit(
    spark, frequent_words
):
    rows = [(1, "ab AB ba\tab"), (2, "bab ba"), (3, "aa ab"), (4, None)]
    scored_df = score_documents(
        documents(spark, rows), SCORES, F.col("doc_id") > 2, 0, frequent_words
    )
    eos_prob = (2 + 1) / (8 + 2)
    expected = [
        log10(
            eos_prob
            * prod(
                word_probability(word.lower()) * (1 - eos_prob)
                for word in split_text_words(text)
            )
        )
        for _, text in rows
    ]
    assert [
        score for _, score in to_sorted_tuples(scored_df, "doc_id", "score")
    ] == pytest.approx(expected)


def test_em_iteration_reweights_pieces_by_expected_counts(spark):
    rows = [(1, "ab AB ba\tab " * 500), (2, "bab ba"), (3, "aa abab é")]
    piece_counts = {
        piece: lm_scoring._PRIOR_PIECES * prob
        for piece, prob in PIECE_PROBABILITIES.items()
    }
    training_words = [
        word.lower() for _, text in rows[:2] for word in split_text_words(text)
    ]
    for word in training_words:
        for pieces in enumerate_segmentations(b" " + word):
            for piece in pieces:
                piece_counts[piece] += prod(
                    map(PIECE_PROBABILITIES.get, pieces)
                ) / word_probability(word)

    def trained_word_probability(word):
        segmentations = enumerate_segmentations(b" " + word.lower())
        return sum(
            prod(piece_counts[piece] / sum(piece_counts.values()) for piece in pieces)
            for pieces in segmentations
        )

    eos_prob = (2 + 1) / (len(training_words) + 2 + 2)
    expected = [
        log10(eos_prob)
        + sum(
            log10(trained_word_probability(word) * (1 - eos_prob))
            for word in split_text_words(text)
        )
        for _, text in rows
    ]
    scored_df = score_documents(documents(spark, rows), SCORES, F.col("doc_id") > 2)
    assert [
        score for _, score in to_sorted_tuples(scored_df, "doc_id", "score")
    ] == pytest.approx(expected)


def test_baseline_metrics_count_all_training_rows_including_edge_cases(spark):
    rows = [*((i, generate_text(i).title()) for i in range(30)), *EDGE_CASE_ROWS]
    tokenized_docs = [
        [*(word.lower() for word in split_text_words(text)), "end"] for _, text in rows
    ]
    is_held_out = [doc_id is None or doc_id % 5 == 0 for doc_id, _ in rows]
    counts = Counter(
        token
        for tokens, held_out in zip(tokenized_docs, is_held_out)
        if not held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (sum(log10((counts[token] + 0.1) / smoothed_total) for token in tokens),)
        for (doc_id, _), tokens, held_out in zip(rows, tokenized_docs, is_held_out)
    ]
    actual = to_sorted_tuples(
        score_documents(documents(spark, rows), SCORES, F.col("doc_id") % 5 == 0)
    )
    assert [row[:-1] for row in actual] == [
        pytest.approx(row) for row in sort_rows(expected)
    ]
    assert all(-np.inf < row[-1] < 0 for row in actual)


def test_training_improves_held_out_score_without_leakage(spark):
    scores = read_piece_scores(get_vocabulary_path("piece_bpe_32k.model"))
    rows = [
        *((i, generate_text(i)) for i in range(100)),
        (100, generate_text("new")),
        (101, generate_text("new")[::-1]),
    ]

    def score_held_out(input_rows, passes):
        scored_df = score_documents(
            documents(spark, input_rows), scores, F.col("doc_id") >= 100, passes
        )
        return [
            score
            for _, score in to_sorted_tuples(scored_df, "doc_id", "score")[100:102]
        ]

    fluent_score, reversed_score = score_held_out(rows, 1)
    assert fluent_score > max(reversed_score, score_held_out(rows, 0)[0])
    assert score_held_out([*rows, (102, "zzz " * 999)], 1) == pytest.approx(
        [fluent_score, reversed_score]
    )


def test_falls_back_to_vocabulary_prior_without_training_rows(spark):
    (row,) = score_documents(
        documents(spark, [(1, "ab")]), SCORES, F.lit(True)
    ).collect()
    assert row[2:] == pytest.approx((2, 0, 0, 0.0, log10(word_probability(b"ab") / 4)))

"""Tests for spelling variants against brute-force edit enumeration. All words are synthetic."""

from collections import Counter
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.builders import to_sorted_tuples
from tests.llm.made_up import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
)
from tests.llm.plain_spelling import reference_word_runs, reference_variants
from tillbook.llm import spelling
from tillbook.llm.spelling import (
    SpellingSettings,
    group_variants,
    normalise_spelling,
    find_spelling_variants,
)


def occurrences(spark, counts):
    counts_df = spark.createDataFrame(list(counts.items()), "word string, times int")
    exploded_df = counts_df.select(
        F.explode(F.array_repeat("word", F.col("times"))).alias("word")
    )
    return exploded_df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in COLLIDING_COLUMN_NAMES
            if name != "word"
        ),
    )


def test_canonical_forms_break_ties_and_resolve_chains(spark):
    counts = {
        "lantern": 200_000,
        "lanterns": 20_000,
        "lanternes": 2000,
        "lanternies": 200,
        "lanturnies": 20,
        "lanturniez": 2,
        "bramble": 2,
        "brambles": 20,
        "brámble": 20,
        "thimble": 2,
        "thimbles": 19,
        "thimbel": 500,
        "lantorn": 1,
        "antern": 9,
        "": 5,
        None: 5,
    }
    assert to_sorted_tuples(group_variants(occurrences(spark, counts))) == [
        ("bramble", "brambles", "brambles", 2, 2, 20),
        ("brambles", None, "brambles", 20, 1, None),
        ("brámble", None, "brámble", 20, 1, None),
        ("lantern", None, "lantern", 200_000, 1, None),
        ("lanternes", "lanterns", "lantern", 2000, 2, 20_000),
        ("lanternies", "lanternes", "lantern", 200, 2, 2000),
        ("lanterns", "lantern", "lantern", 20_000, 2, 200_000),
        ("lanturnies", "lanternies", "lantern", 20, 2, 200),
        ("lanturniez", "lanturnies", "lantern", 2, 1, 20),
        ("thimbel", None, "thimbel", 500, 0, None),
        ("thimble", None, "thimble", 2, 1, None),
        ("thimbles", None, "thimbles", 19, 1, None),
    ]


@pytest.mark.parametrize("group_size", [1, 2048])
def test_variant_pairs_are_counted_once_regardless_of_group_size(spark, group_size):
    rng = Random(group_size)
    words = [
        "".join(rng.choices("aab\U0001f375", k=rng.randint(1, 9))) for _ in range(1500)
    ]
    words += [
        f"common{''.join(suffix)}"
        for size in (5, 6)
        for suffix in product("abc", repeat=size)
    ]
    counts = {word: rng.choice([1, 1, 2, 3, 5, 9, 20]) for word in words}
    settings = SpellingSettings(
        min_length=1, min_count=1, form_ratio=2, group_size=group_size
    )
    result_df = group_variants(occurrences(spark, counts), settings)
    assert to_sorted_tuples(result_df) == reference_variants(counts, settings)


def test_words_with_common_prefix_are_split_into_bounded_groups(spark):
    words = [
        (f"the same start {''.join(suffix)}", 2)
        for suffix in product("abcdef", repeat=4)
    ]
    passes = spelling._build_candidate_groups(
        spark.createDataFrame(words, "word string, n long"), 50
    )
    for members_df in passes:
        groups_df = (
            members_df.filter("NOT is_crowded")
            .groupBy("size", "start", "end", "frame")
            .count()
        )
        assert groups_df.filter("count > 50").isEmpty()
    assert len(passes) > 2 and passes[-1].filter("is_crowded").isEmpty()


def test_handles_edge_case_documents_and_very_long_words(spark):
    long_word = "x" * 30_000
    rows = [
        *EDGE_CASE_ROWS,
        (
            1,
            "ÉCLAIRS Éclairs éclairs,éclairs a×b÷cdef a×b÷cdef naïveté1naïveté ŒuvresesŒuvreses",
        ),
        (2, f"{long_word} {long_word}y {long_word}y"),
        (3, generate_text("plurals", 50_000).replace(" the ", "s ")),
    ]
    counts = Counter(word for _, text in rows for word in reference_word_runs(text))
    actual = to_sorted_tuples(find_spelling_variants(documents(spark, rows)))
    assert actual == reference_variants(counts, SpellingSettings())
    assert {(long_word, 1), ("Éclairs", 1), ("uvreses", 0)} <= {
        (row[0], row[4]) for row in actual
    }
    assert find_spelling_variants(documents(spark, [])).count() == 0


def test_normalisation_replaces_only_variants_with_canonical_forms(spark):
    vocabulary_df = group_variants(
        occurrences(spark, {"lantern": 200, "lanturn": 20, "lanturne": 2})
    )
    raw_text = "Lanturne, LANTURN's\n1lanturn2 lanturnes  lantern\U0001f375"
    expected_text = "Lantern, LANTERN's\n1lantern2 lanturnes  lantern\U0001f375"

    def make_corpus(text):
        rows = [(1, text), (1, text), (1, "lantern"), (None, text), (2, text * 20_000)]
        return documents(spark, rows + EDGE_CASE_ROWS)

    normalised_df = normalise_spelling(
        make_corpus(raw_text).withColumn("variants", F.lit(0)), vocabulary_df
    )
    assert normalised_df.columns == [*make_corpus(raw_text).columns, "variants"]
    assert to_sorted_tuples(normalised_df, "doc_id", "text") == to_sorted_tuples(
        make_corpus(expected_text), "doc_id", "text"
    )
    variants_df = normalised_df.filter("variants IS NOT NULL").select(
        F.array_join("variants.word", " ")
    )
    assert to_sorted_tuples(variants_df) == [("lanturn lanturne",)] * 4
    assert normalise_spelling(documents(spark, []), vocabulary_df).isEmpty()

"""Test base metrics against a pure-Python reference and quality filtering on synthetic noise."""

from collections import Counter
from math import log, log2, sqrt
from random import Random

import numpy as np
import pytest

from tests.builders import to_sorted_tuples
from tests.llm.made_up import (
    COMMON_WORDS,
    EDGE_CASE_ROWS,
    RARE_WORDS,
    documents,
    sort_rows,
    generate_text,
    split_text_words,
)
from tillbook.llm.quality_rules import (
    QualityRules,
    jensen_shannon_distance,
    evaluate_quality,
    build_language_profiles,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LATIN_TO_CYRILLIC = str.maketrans("tofaniw", "дофаніш")


def reference_counts(text):
    words = split_text_words(text)
    lines = [line for line in (text or "").split("\n") if split_text_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(5)
    }
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 10 or 100 * len(repeated) > 20 * len(words),
    )


def test_base_metrics_and_thresholds_match_reference(spark):
    rng = Random(4)
    fragments = ["a ", "b ", "a\n", "b\n", "\n", " ", "#|"]
    random_rows = [
        (i, "".join(rng.choices(fragments, k=rng.randrange(70)))) for i in range(150)
    ]
    repeated_ngram = "v w x y z v w x y z "
    boundary_texts = [" ".join(RARE_WORDS[:n]) for n in (9, 10)] + [
        repeated_ngram + " ".join(RARE_WORDS[:n]) for n in (39, 40)
    ]
    assert [reference_counts(text)[-1] for text in boundary_texts] == [
        True,
        False,
        True,
        False,
    ]
    rows = [*random_rows, *enumerate(boundary_texts, 200), *EDGE_CASE_ROWS]
    quality_df = evaluate_quality(documents(spark, rows), [])
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    assert to_sorted_tuples(quality_df, "doc_id", *BASE_COLUMNS) == sort_rows(expected)
    assert set(
        to_sorted_tuples(quality_df, "base_failed", "kept", "word_distance")
    ) == {
        (True, False, None),
        (False, True, None),
    }


def test_jensen_shannon_distance_matches_known_values():
    counts = np.array([[4, 4, 0], [0, 0, 3], [5, 0, 0], [0, 0, 0]])
    partial_overlap_distance = np.sqrt(1.5 - 0.75 * np.log2(3))
    assert jensen_shannon_distance(counts, np.array([1, 1, 0])) == pytest.approx(
        [0, 1, partial_overlap_distance, 1]
    )


def test_language_profiles_exclude_only_clearly_low_quality_documents(spark):
    clean_rows = [(i, generate_text(i), "en") for i in range(40)]
    low_quality_rows = [
        (89, generate_text(1).replace(" ", " | "), "en"),
        (90, "spam " * 500, "en"),
    ]
    rows = [
        *clean_rows,
        *low_quality_rows,
        (91, generate_text(0), None),
        (92, None, "fr"),
    ]
    (english,) = build_language_profiles(
        documents(spark, rows), QualityRules(common_words=10)
    )
    counts = Counter(word for _, text, _ in clean_rows for word in text.split())
    assert english.lang == "en"
    assert dict(zip(english.words, english.word_counts)) == {
        w: counts[w] for w in COMMON_WORDS
    }
    assert english.word_counts.sum() == counts.total()
    assert english.character_counts.sum() == sum(len(text) for _, text, _ in clean_rows)


def test_builds_profile_for_each_language_with_minimum_support(spark):
    long_word = "w" * 500
    supported = [f"language {number}" for number in range(300)]
    langs = [*supported * 10, *["too rare"] * 9, *[None] * 50, *["large"] * 1000]
    docs = documents(
        spark,
        [
            (i, f"{long_word} {long_word} {generate_text(i, 9)}", lang)
            for i, lang in enumerate(langs)
        ],
    )
    profiles = build_language_profiles(docs)
    assert [profile.lang for profile in profiles] == ["large", *sorted(supported)]
    assert {profile.words[0] for profile in profiles} == {long_word}
    assert (
        len(build_language_profiles(docs, QualityRules(min_reference_share=0.01))) == 1
    )


def numbers(seed):
    return " ".join(map(str, Random(seed).sample(range(10**6), 80)))


@pytest.mark.parametrize("others", [[None], [None] * 30, ["xx"], ["xx"] * 30])
def test_rejects_low_quality_text_despite_similar_text_in_another_language(
    spark, others
):
    low_quality_rows = [
        (100 + i, numbers(i), lang) for i, lang in enumerate(["en"] * 5 + others)
    ]
    docs = documents(
        spark,
        [*((i, generate_text(i, 200), "en") for i in range(100)), *low_quality_rows],
    )
    accepted_df = evaluate_quality(docs, build_language_profiles(docs)).filter("kept")
    has_profile = others.count("xx") >= 10
    expected = [*range(100), *(range(105, 135) if has_profile else ())]
    assert [doc_id for (doc_id,) in to_sorted_tuples(accepted_df, "doc_id")] == expected


def reference_distance(doc_counts, profile_counts, threshold, min_length):
    prob_pairs = [
        (
            doc_counts[key] / doc_counts.total(),
            profile_counts[key] / profile_counts.total(),
        )
        for key in doc_counts + profile_counts
    ]
    divergence = (
        sum(p * log2(2 * p / sum(pair)) for pair in prob_pairs for p in pair if p) / 2
    )
    sampling_tolerance = (len(profile_counts) - 1) / (4 * log(2) * doc_counts.total())
    return (
        sqrt(divergence),
        doc_counts.total() < min_length
        or divergence <= threshold**2 + sampling_tolerance,
    )


def test_filter_results_and_distances_match_reference(spark):
    def count_char_classes(text):
        predicates = (
            str.islower,
            str.isupper,
            str.isdigit,
            str.isspace,
            ",".__eq__,
            "+".__eq__,
        )
        return Counter(
            {n: sum(map(predicate, text)) for n, predicate in enumerate(predicates)}
        )

    def generate_noisy_text(seed):
        rng = Random(seed)
        corrupt = rng.choice(
            [str.upper, "{},".format, "{}+".format, lambda word: str(len(word))]
        )
        words = generate_text(seed, rng.randrange(12, 300)).split()
        noise_rate = rng.random() ** 3
        return " ".join(
            corrupt(word) if rng.random() < noise_rate else word for word in words
        )

    rows = [(i, generate_noisy_text(i), "en") for i in range(60)]
    rows += [
        (i, generate_noisy_text(i).translate(LATIN_TO_CYRILLIC), "uk")
        for i in range(60, 90)
    ]
    rows += [(90 + i, rows[i * 7][1], [None, "rare"][i % 2]) for i in range(12)]
    profile_docs = [
        (text, lang) for _, text, lang in rows if not reference_counts(text)[-1]
    ]

    def evaluate_against_profile(text, lang):
        texts = [doc_text for doc_text, doc_lang in profile_docs if doc_lang == lang]
        word_counts = Counter(" ".join(texts).split())
        top_words = sorted(word_counts, key=lambda word: (-word_counts[word], word))[
            :32
        ]
        doc_counts, profile_counts = (
            Counter(word if word in top_words else None for word in words)
            for words in (text.split(), word_counts.elements())
        )
        word_distance, words_pass = reference_distance(
            doc_counts, profile_counts, 0.3, 50
        )
        char_distance, chars_pass = reference_distance(
            count_char_classes(text), count_char_classes("".join(texts)), 0.2, 200
        )
        return (
            words_pass and chars_pass and not reference_counts(text)[-1],
            lang,
            char_distance,
            word_distance,
        )

    def select_best_match(text, lang):
        candidates = (
            evaluate_against_profile(text, profile_lang)
            for profile_lang in ("en", "uk")
            if lang in (profile_lang, "rare", None)
        )
        return min(candidates, key=lambda result: (not result[0], result[3]))

    docs = documents(spark, rows)
    actual = [
        row[-4:]
        for row in to_sorted_tuples(
            evaluate_quality(docs, build_language_profiles(docs))
        )
    ]
    assert actual == [
        pytest.approx(select_best_match(text, lang)) for _, text, lang in rows
    ]
    assert 10 < sum(row[0] for row in actual) < len(rows) - 10


def test_rejects_low_quality_text_and_keeps_prose_across_languages_and_lengths(spark):
    clean_rows = [(i, generate_text(i, 10 + 5 * i), "en") for i in range(80)]
    cyrillic_rows = [
        (100 + i, generate_text(i, 100).translate(LATIN_TO_CYRILLIC), "uk")
        for i in range(40)
    ]
    mislabeled_rows = [
        (150, cyrillic_rows[0][1], "en"),
        (151, "ONE 2 THREE 4 FIVE 6 SEVEN 8 NINE 10", "en"),
    ]
    # Synthetic text, deliberately corrupted for this test.
    corrupted_texts = [
        generate_text("shouted", 200).upper(),
        generate_text("symbols", 200).replace(" ", "### "),
        " ".join(RARE_WORDS[:200]),
        " ".join(str(number**3) for number in range(30, 70)),
    ]
    rows = [
        *clean_rows,
        *cyrillic_rows,
        *mislabeled_rows,
        *((200 + i, text, "en") for i, text in enumerate(corrupted_texts)),
    ]
    docs = documents(spark, rows)
    profiles = build_language_profiles(docs)
    rejected_df = evaluate_quality(docs, profiles).filter("NOT kept")
    assert [doc_id for (doc_id,) in to_sorted_tuples(rejected_df, "doc_id")] == [
        150,
        200,
        201,
        202,
        203,
    ]

    results = evaluate_quality(docs, profiles, QualityRules(trust_lang=False)).collect()
    assert sorted(row.doc_id for row in results if not row.kept) == [200, 201, 202, 203]
    assert not any(row.base_failed for row in results)
    assert [row.reference_lang for row in results if row.doc_id == 150] == ["uk"]

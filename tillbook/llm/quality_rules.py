"""Rule-based quality filtering using symbol counts, repetition and distance from a language profile.

Each language's profile holds two histograms, one of character classes and one of its most common
words. They are built from all of its *reference* documents: those that pass the base rules and have
a low symbol-to-word ratio. A document is kept if both of its histograms are close to its language's
profile by Jensen-Shannon distance.

To stop low-quality text from becoming its own baseline, a language gets a profile only if it has
enough reference documents, and documents with a null language are excluded from profiling.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    Words,
    to_code_points,
    list_parent_indices,
    ranges,
    to_byte_buffer,
    slices,
    split_words,
    struct_array,
    make_text_udf,
)
from tillbook.llm.corpus import WHITE_SPACE, checkpoint_and_cleanup, valid_text

SYMBOLS = b"#*$%&|<>"
CHARACTER_CLASSES = ("lower", "upper", "digit", "space", "punctuation", "symbol")
_REPEAT_WINDOW = 5
# Values of the ``kind`` column in the per-language counts.
_WORD, _CHARACTER_CLASS, _TEXT = range(3)
_BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 10
    max_repeat_percent: int = 20
    # Distances range from 0 to 1. Thresholds are relaxed for sampling noise based on text length.
    max_character_distance: float = 0.2
    max_word_distance: float = 0.3
    # Histograms with fewer characters or words are too noisy to evaluate.
    min_characters_judged: int = 200
    min_words_judged: int = 50
    common_words: int = 32
    # Documents with a higher symbol-to-word ratio are excluded from language profiles.
    max_reference_symbols: float = 0.1
    # Minimum reference documents for a language to get a profile, as a count and as a fraction of
    # the total across languages. The fraction also bounds the size of the broadcast.
    min_reference_texts: int = 10
    min_reference_share: float = 1e-4
    # Disable if ``lang`` is unreliable, so that a document can match any supported language.
    trust_lang: bool = True


class LanguageProfile(NamedTuple):
    """A language's character class and common word counts; the last word bin counts all other words."""

    lang: str
    character_counts: np.ndarray
    words: list[str]
    word_counts: np.ndarray


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        name = "space"
    elif category[0] in "LM":
        name = "upper" if category == "Lu" else "lower"
    elif category[0] == "P" and character not in SYMBOLS.decode():
        name = "punctuation"
    else:
        name = "digit" if category[0] == "N" else "symbol"
    return CHARACTER_CLASSES.index(name)


def _build_histograms(
    rows: np.ndarray, bins: np.ndarray, row_count: int, n_bins: int
) -> np.ndarray:
    return np.bincount(rows * n_bins + bins, minlength=row_count * n_bins).reshape(
        -1, n_bins
    )


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    code_points, offsets = to_code_points(texts)
    class_lookup = np.bincount(code_points)
    distinct_points = np.flatnonzero(class_lookup)
    class_lookup[distinct_points] = [
        _classify_character(chr(point)) for point in distinct_points
    ]
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    return _build_histograms(
        rows, class_lookup[code_points], len(texts), len(CHARACTER_CLASSES)
    )


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Dictionary-encode (left, right) pairs as dense integer codes."""
    return (
        pa.array(left << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.int64)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    codes = _encode_pairs(words.rows, words.codes)
    ngram_size = 1
    while ngram_size < _REPEAT_WINDOW:
        step = min(ngram_size, _REPEAT_WINDOW - ngram_size)
        codes = _encode_pairs(codes[:-step], codes[step:])
        ngram_size = ngram_size + step
    # Codes include the row index, so an n-gram spanning two texts is never a duplicate.
    starts = np.flatnonzero(np.bincount(codes)[codes] > 1)
    is_covered = np.zeros(len(words.rows), bool)
    for offset in range(_REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return np.bincount(words.rows[is_covered], minlength=words.row_count)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    has_word = pc.binary_length(pc.ascii_trim(lines, WHITE_SPACE)).to_numpy() > 0
    rows = list_parent_indices(line_lists)[has_word]
    distinct = np.unique(
        rows << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    return np.bincount(rows, None, len(texts)) - np.bincount(
        distinct >> 32, None, len(texts)
    )


def _symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = to_byte_buffer(texts)
    is_symbol = np.isin(np.arange(256), list(SYMBOLS))
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol.take(data)), offsets))


def _fails_base_rules(
    n_words: np.ndarray, n_repeated: np.ndarray, rules: QualityRules
) -> np.ndarray:
    return (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return each row's base-2 Jensen-Shannon distance from the reference, or 1 for an all-zero row."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    totals = counts.sum(axis=1, keepdims=True)
    observed = counts / totals.clip(1)
    expected = reference / reference.sum()
    divergence = (
        entropy((observed + expected) / 2) - (entropy(observed) + entropy(expected)) / 2
    )
    return np.where(totals[:, 0] > 0, np.sqrt(divergence.clip(0)), 1.0)


def _check_distributions(
    counts: np.ndarray, reference: np.ndarray, max_distance: float, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each histogram's distance from the reference and whether it passes.

    A sample of size n over k bins has an expected divergence of (k - 1) / (8 n ln 2) from its source
    distribution. Twice that is added to the squared threshold to allow for sampling noise.
    """
    distance = jensen_shannon_distance(counts, reference)
    length = counts.sum(axis=1)
    noise_margin = (len(reference) - 1) / (4 * log(2) * length.clip(1))
    return distance, (length < min_length) | (
        distance**2 <= max_distance**2 + noise_margin
    )


def _count_language_stats(
    batches: Iterator[pa.RecordBatch], rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    """Yield partial per-language counts of reference texts, their words and character classes."""
    for batch in batches:
        for chunk in (batch[rows] for rows in slices(batch["text"])):
            words = split_words(chunk["text"])
            is_reference = ~_fails_base_rules(
                words.total(), _count_repeated_words(words), rules
            )
            is_reference &= (
                _symbols(chunk["text"]) <= rules.max_reference_symbols * words.total()
            )
            langs = chunk["lang"].dictionary_encode()
            lang_codes = langs.indices.to_numpy().astype(np.int64)
            lang_word_keys = (lang_codes[words.rows] << 32 | words.codes)[
                is_reference[words.rows]
            ]
            lang_word_keys, word_counts = np.unique(lang_word_keys, return_counts=True)
            class_counts = np.zeros(
                (len(langs.dictionary), len(CHARACTER_CLASSES)), np.int64
            )
            np.add.at(
                class_counts,
                lang_codes[is_reference],
                _count_character_classes(chunk["text"])[is_reference],
            )
            class_langs, classes = class_counts.nonzero()
            class_names = pc.take(CHARACTER_CLASSES, classes)
            text_langs, text_counts = np.unique(
                lang_codes[is_reference], return_counts=True
            )
            for kind, lang, name, count in (
                (
                    _WORD,
                    lang_word_keys >> 32,
                    words.distinct.take(lang_word_keys & 0xFFFFFFFF),
                    word_counts,
                ),
                (
                    _CHARACTER_CLASS,
                    class_langs,
                    class_names,
                    class_counts[class_counts != 0],
                ),
                (_TEXT, text_langs, pa.repeat("", len(text_counts)), text_counts),
            ):
                columns = [
                    langs.dictionary.take(lang),
                    np.full(len(lang), kind),
                    name,
                    count,
                ]
                yield pa.record_batch(columns, ["lang", "kind", "name", "count"])


def build_language_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> list[LanguageProfile]:
    """Build a profile for each supported language in the corpus, ordered by descending word count."""
    counts = checkpoint_and_cleanup(
        docs.select(F.col("lang").cast("string"), valid_text().alias("text"))
        .dropna(subset=["lang"])
        .mapInArrow(
            lambda batches: _count_language_stats(batches, rules),
            "lang string, kind long, name string, count long",
        )
        .groupBy("lang", "kind", "name")
        .agg(F.sum("count").alias("count"))
    )
    text_counts = counts.filter(F.col("kind") == _TEXT)
    min_texts_by_share = (
        text_counts.agg(F.sum("count")).first()[0] or 0
    ) * rules.min_reference_share
    supported_langs = text_counts.filter(
        F.col("count") >= max(rules.min_reference_texts, min_texts_by_share)
    )
    supported_counts = counts.filter(
        F.col("lang").isin([row.lang for row in supported_langs.collect()])
    )

    rank_window = Window.partitionBy("lang", "kind").orderBy(F.desc("count"), "name")
    ranked = supported_counts.withColumn("rank", F.row_number().over(rank_window))
    top_ranked = ranked.filter(
        F.col("rank") <= max(rules.common_words, len(CHARACTER_CLASSES))
    )
    top_counts: defaultdict[tuple, dict[str, int]] = defaultdict(dict)
    for row in sorted(top_ranked.collect(), key=lambda row: row.rank):
        top_counts[row.lang, row.kind][row.name] = row["count"]

    def build_profile(language: str, total_words: int) -> LanguageProfile:
        common_words = dict(
            islice(top_counts[language, _WORD].items(), rules.common_words)
        )
        word_counts = [*common_words.values(), total_words - sum(common_words.values())]
        class_counts = [
            top_counts[language, _CHARACTER_CLASS].get(name, 0)
            for name in CHARACTER_CLASSES
        ]
        return LanguageProfile(
            language, np.array(class_counts), list(common_words), np.array(word_counts)
        )

    words = supported_counts.filter(F.col("kind") == _WORD)
    totals = words.groupBy("lang").agg(F.sum("count").alias("total"))
    return [
        build_profile(*row) for row in totals.orderBy(F.desc("total"), "lang").collect()
    ]


def _make_word_counter(
    words: Words, profiles: list[LanguageProfile]
) -> Callable[[LanguageProfile], np.ndarray]:
    """Return a function that counts a profile's common words in each text, with one bin for the rest."""
    vocabulary = sorted({word for profile in profiles for word in profile.words})
    word_to_id = {word: word_id for word_id, word in enumerate(vocabulary)}
    bins = (
        pc.index_in(words.distinct, pa.array(vocabulary, pa.string()))
        .fill_null(-1)
        .to_numpy()
    )
    word_row_keys = bins.astype(np.int64)[words.codes] << 32 | words.rows
    word_row_keys, counts = np.unique(
        word_row_keys[word_row_keys >= 0], return_counts=True
    )
    offsets = np.searchsorted(word_row_keys >> 32, np.arange(len(vocabulary) + 1))
    totals = words.total()

    def count_words(profile: LanguageProfile) -> np.ndarray:
        word_ids = np.array([word_to_id[word] for word in profile.words], np.int64)
        sizes = offsets[word_ids + 1] - offsets[word_ids]
        indices = ranges(offsets[word_ids], sizes)
        columns = np.repeat(np.arange(len(word_ids)), sizes)
        common_counts = np.zeros((words.row_count, len(word_ids)), np.int64)
        common_counts[word_row_keys[indices] & 0xFFFFFFFF, columns] = counts[indices]
        return np.column_stack((common_counts, totals - common_counts.sum(axis=1)))

    return count_words


def _evaluate_texts(
    texts: pa.Array,
    langs: pa.Array,
    profiles: list[LanguageProfile],
    rules: QualityRules,
) -> pa.Array:
    words = split_words(texts)
    class_counts = _count_character_classes(texts)
    base_counts = {
        "n_words": words.total(),
        "word_chars": words.total(pc.utf8_length(words.distinct).to_numpy()),
        "n_symbols": _symbols(texts),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
    }
    base_failed = _fails_base_rules(
        base_counts["n_words"], base_counts["n_repeat_words"], rules
    )

    profile_langs = pa.array([profile.lang for profile in profiles], pa.string())
    declared_profile = pc.index_in(langs, profile_langs).fill_null(-1).to_numpy()
    can_match_any = (declared_profile < 0) | (not rules.trust_lang)
    count_words = _make_word_counter(words, profiles)
    best_profile = np.full(len(texts), -1)
    distances = np.full((2, len(texts)), np.inf)
    has_match = np.full(len(texts), not profiles)
    for index, profile in enumerate(profiles):
        if not len(rows := np.flatnonzero(can_match_any | (declared_profile == index))):
            continue
        word_distance, words_match = _check_distributions(
            count_words(profile)[rows],
            profile.word_counts,
            rules.max_word_distance,
            rules.min_words_judged,
        )
        character_distance, characters_match = _check_distributions(
            class_counts[rows],
            profile.character_counts,
            rules.max_character_distance,
            rules.min_characters_judged,
        )
        is_match = words_match & characters_match
        is_better = (is_match > has_match[rows]) | (is_match == has_match[rows]) & (
            word_distance < distances[1, rows]
        )
        has_match[rows] |= is_match
        best_profile[rows[is_better]] = index
        distances[:, rows[is_better]] = (
            character_distance[is_better],
            word_distance[is_better],
        )
    return struct_array(
        **base_counts,
        base_failed=base_failed,
        kept=has_match & ~base_failed,
        reference_lang=profile_langs.take(
            pa.array(best_profile, mask=best_profile < 0)
        ),
        character_distance=pa.array(distances[0], mask=best_profile < 0),
        word_distance=pa.array(distances[1], mask=best_profile < 0),
    )


def evaluate_quality(
    docs: DataFrame,
    profiles: list[LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics and ``kept`` flag.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    covered by a repeated 5-gram). ``base_failed`` flags texts with too few words or too many
    repeated words. ``character_distance`` and ``word_distance`` are measured against the profile of
    ``reference_lang``. That is the row's own ``lang`` or, if it is null or has no profile, the
    best-matching language, with ties going to the earlier profile. If ``profiles`` is empty, these
    three columns are null and only the base rules apply.

    Null and blank texts have no words and fail the base rules. Texts and words are never truncated.
    Every row is evaluated independently, including duplicates and rows with a null id. Other columns
    are ignored, and empty input produces empty output.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(
        list(map(tuple, profiles))
    )
    evaluate_udf = make_text_udf(
        lambda *columns: _evaluate_texts(
            *columns, list(map(LanguageProfile._make, broadcast_profiles.value)), rules
        ),
        ", ".join(f"{name} long" for name in _BASE_COUNTS)
        + ", base_failed boolean, kept boolean, reference_lang string,"
        " character_distance double, word_distance double",
    )
    verdict_col = evaluate_udf(valid_text(), F.col("lang").cast("string")).alias(
        "verdict"
    )
    return docs.select("doc_id", verdict_col).select("doc_id", "verdict.*")

"""Group rare spelling variants under a much more frequent word at edit distance 1.

Two words at edit distance 1 share the prefix before the edit and the suffix after it. If the longer
word's positions are split into windows, the words match outside the window containing the edit.
Each word is therefore assigned, for its own length and that length plus one, to one candidate group
per window, keyed by the letters outside the window. Each task indexes its groups by position and
letter, and finds one-edit neighbours as described in ``bit_slices``.

The search starts with two windows. If a group is oversized, for example because of a common prefix,
its window is halved repeatedly, down to a single letter. No pair is missed, and the work scales
linearly with vocabulary size. Pairs are never materialized: each group emits one neighbour count
and one best neighbour per member.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import to_code_points, slice_by_size, make_text_udf
from tillbook.llm.bit_slices import count_one_edit_neighbours
from tillbook.llm.corpus import (
    document_key,
    join_by_key,
    checkpoint_and_cleanup,
    valid_text,
)
from tillbook.operators.joins import join_summary
from tillbook.scratch import release_materialized

LETTERS = r"A-Za-z\u00C0-\u00FF"

# ``size`` is the length of a group's longer words, and [``start``, ``end``) is their window.
# ``frame`` is the concatenated prefix and suffix outside the window.
_GROUP_KEY = ["size", "start", "end", "frame"]
_STEPS_PER_BATCH = 2**16
_WORD_PATTERN = re.compile(f"[{LETTERS}]+")
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class SpellingSettings:
    # Shorter words are too often one edit away from an unrelated word.
    min_length: int = 7
    min_count: int = 2
    # A canonical form must be at least this many times as frequent as its variant.
    form_ratio: int = 10
    # Larger groups are split further. This affects execution only, not the result.
    group_size: int = 2048

    def __post_init__(self) -> None:
        if self.min_length < 1 or self.min_count < 1 or self.form_ratio < 2:
            raise ValueError(
                "Words need a letter and an occurrence, and a form twice as many."
            )


def extract_words(
    docs: DataFrame, min_length: int = 1, letters: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    Only A-Z are lowercased. Null texts yield no words, texts are never truncated, and duplicate
    rows are counted separately.
    """
    matches = F.regexp_extract_all(
        valid_text(), F.lit(f"[{letters}]{{{min_length},}}"), 0
    )
    lowercased = F.translate("word", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def _split_windows(members: DataFrame) -> DataFrame:
    """Halve each member's window and emit one row per non-empty half."""
    start, end = F.col("start"), F.col("end")
    middle = F.shiftright(start + end, 1)
    halves = (
        F.struct(start, middle.alias("end")),
        F.struct(middle.alias("start"), end),
    )
    return (
        members.select("word", "n", "size", F.inline(F.array(*halves)))
        .filter(start < end)
        .withColumn(
            "frame",
            F.concat(F.left("word", start), F.right("word", F.col("size") - end)),
        )
    )


def _build_candidate_groups(
    vocabulary: DataFrame, max_group_size: int
) -> list[DataFrame]:
    """Return one DataFrame per pass with the members of all non-singleton groups.

    ``is_crowded`` flags oversized groups, which are split in the next pass. A group with a
    single-letter window has at most one member per letter and is never split.
    """
    sizes = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("size")
    oversized = vocabulary.select("*", sizes).withColumns(
        {"start": F.lit(0), "end": F.col("size")}
    )
    passes = []
    while not passes or not oversized.isEmpty():
        members = _split_windows(oversized)
        counts = members.groupBy(*_GROUP_KEY).count().filter(F.col("count") > 1)
        is_oversized = (F.col("count") > max_group_size) & (
            F.col("end") - F.col("start") > 1
        )
        # Checkpoint before grouping so the join can split a skewed group across tasks.
        candidates = join_summary(members, counts, _GROUP_KEY, "inner")
        passes.append(
            checkpoint_and_cleanup(
                candidates.withColumn("is_crowded", is_oversized).drop("count")
            )
        )
        oversized = passes[-1].filter("is_crowded")
    return passes


def _find_neighbours_in_groups(groups: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return each member's neighbour count and best neighbour, for groups of equal window width."""
    members = groups["members"].flatten()
    group_sizes = groups["members"].value_lengths().to_numpy()
    words = members.field("word")
    counts = pc.negate(members.field("rarity"))
    code_points, offsets = to_code_points(words)
    start, size = (
        np.repeat(groups[name].to_numpy(), group_sizes) for name in ("start", "size")
    )
    positions = offsets[:-1] + start + np.arange(width + 1)[:, None]
    # Letter ids start at 1; 0 marks the end of a word.
    letter_ids = (np.bincount(code_points) > 0).cumsum()
    letters = np.where(
        positions < offsets[1:], letter_ids[code_points.take(positions, mode="clip")], 0
    )
    neighbour_counts, best_indices = count_one_edit_neighbours(
        letters, np.diff(offsets) == size, group_sizes
    )
    matched = np.flatnonzero(neighbour_counts)
    columns = [
        words.take(matched),
        neighbour_counts[matched],
        words.take(best_indices[matched]),
        counts.take(best_indices[matched]),
    ]
    return pa.record_batch(columns, ["word", "n_near", "best", "best_n"])


def _find_similar_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        widths = batch["end"].to_numpy() - batch["start"].to_numpy()
        for width in np.unique(widths):
            groups = batch.filter(widths == width)
            group_sizes = groups["members"].value_lengths().to_numpy().astype(np.int64)
            for rows in slice_by_size(
                group_sizes * (group_sizes // 64 + 1 + width), _STEPS_PER_BATCH
            ):
                yield _find_neighbours_in_groups(groups[rows], width)


def _with_canonical_forms(
    vocabulary: DataFrame, settings: SpellingSettings
) -> DataFrame:
    passes = _build_candidate_groups(vocabulary, settings.group_size)
    # Sort by descending count, then by word, so a word's first neighbour is its best.
    member = F.struct((-F.col("n")).alias("rarity"), "word")
    neighbours = (
        reduce(DataFrame.unionByName, passes)
        .filter(~F.col("is_crowded"))
        .groupBy(*_GROUP_KEY)
        .agg(F.sort_array(F.collect_list(member)).alias("members"))
        .drop("frame")
        .mapInArrow(
            _find_similar_words, "word string, n_near long, best string, best_n long"
        )
    )
    rank = F.when(F.col("best").isNotNull(), F.struct(-F.col("best_n"), "best"))
    per_word = neighbours.unionByName(vocabulary, allowMissingColumns=True).groupBy(
        "word"
    )

    def when_ratio_met(value: Column) -> Column:
        return F.when(F.max("best_n") >= settings.form_ratio * F.max("n"), value)

    words = checkpoint_and_cleanup(
        per_word.agg(
            when_ratio_met(F.min(rank)["best"]).alias("form"),
            F.max("n").alias("n"),
            F.zeroifnull(F.sum("n_near")).alias("n_near"),
            when_ratio_met(F.max("best_n")).alias("form_n"),
        )
    )
    release_materialized(*passes)
    return words


def _roots(words: DataFrame, settings: SpellingSettings) -> DataFrame:
    """Resolve each ``form`` that is itself a variant to the ``root`` at the end of its chain.

    Each hop multiplies the count by at least ``form_ratio``, which bounds the chain length, and
    each pass doubles the hops covered (pointer jumping). Only words frequent enough to be a
    canonical form are included.
    """
    min_form_count = settings.min_count * settings.form_ratio
    intermediate_forms = words.filter(F.col("n") >= min_form_count).dropna(
        subset=["form"]
    )
    max_form_count = intermediate_forms.agg(F.max("form_n")).first()[0] or 0
    links = intermediate_forms.select(
        F.col("word").alias("form"), F.col("form").alias("root")
    )
    hops = 1
    while min_form_count * settings.form_ratio ** (hops + 1) <= max_form_count:
        joined = links.join(links.toDF("root", "further"), "root", "left")
        links = checkpoint_and_cleanup(
            joined.select("form", F.coalesce("further", "root").alias("root"))
        )
        hops *= 2
    return links


def group_variants(
    occurrences: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Build a vocabulary mapping variants to canonical forms, from one row per ``word`` occurrence.

    The vocabulary contains words of at least ``min_length`` code points that occur at least
    ``min_count`` times. Two words are neighbours if they differ by one inserted, deleted or
    substituted code point. Each ``word`` is returned with its count ``n``; its neighbour count
    ``n_near``; its canonical ``form`` (the most frequent neighbour if that is at least
    ``form_ratio`` times as frequent, otherwise null) and that form's count ``form_n``; and its
    ``root`` (the end of its chain of forms, or the word itself if it has no form).

    Ties between neighbours are broken by code point order. Null and empty words are dropped, and
    words are never truncated. Duplicate rows count as separate occurrences. Other columns are
    ignored, and empty input produces empty output.
    """
    long_words = occurrences.select("word").filter(
        F.length("word") >= settings.min_length
    )
    word_counts = long_words.groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = checkpoint_and_cleanup(
        word_counts.filter(F.col("n") >= settings.min_count)
    )
    words = _with_canonical_forms(vocabulary, settings)
    release_materialized(vocabulary)
    # Most words have a null form. Using it as the join key would skew them all into one task.
    roots = _roots(words, settings).withColumnRenamed("form", "first_step")
    keyed_words = words.withColumn("first_step", F.coalesce("form", "word"))
    root = F.coalesce("root", "first_step").alias("root")
    return keyed_words.join(roots, "first_step", "left").select(
        "word", "form", root, "n", "n_near", "form_n"
    )


def find_spelling_variants(
    docs: DataFrame, settings: SpellingSettings = SpellingSettings()
) -> DataFrame:
    """Apply ``group_variants`` to the output of ``extract_words``; see both for edge cases."""
    return group_variants(extract_words(docs, settings.min_length), settings)


def _replace_variants(text: str, variants: list[dict] | None) -> str:
    roots = {variant["word"]: variant["root"] for variant in variants or ()}

    def replace_match(match: re.Match) -> str:
        word = match[0]
        if not (root := roots.get(word.translate(_TO_LOWER))):
            return word
        if word.isupper():
            return root.upper()
        return root[0].upper() + root[1:] if word[0].isupper() else root

    return _WORD_PATTERN.sub(replace_match, text)


def _replace_variants_batch(texts: pa.Array, variants: pa.Array) -> pa.Array:
    return pa.array(
        map(_replace_variants, texts.to_pylist(), variants.to_pylist()), pa.string()
    )


def normalise_spelling(
    docs: DataFrame,
    vocabulary: DataFrame,
    settings: SpellingSettings = SpellingSettings(),
) -> DataFrame:
    """Replace each word in ``text`` with its root from a ``find_spelling_variants`` vocabulary.

    All-caps and initial capitals are preserved. The ``variants`` column lists each replaced
    ``word`` with its ``root``, is null if nothing was replaced, and overwrites any existing column
    of that name. The vocabulary is joined rather than broadcast, and each text is paired only with
    the variants it contains.

    Null and empty texts are unchanged, and texts are never truncated. All rows and their other
    columns are preserved, including duplicate rows and rows with duplicate or null ids. Empty input
    produces empty output.
    """
    keyed_docs = docs.select(document_key().alias("doc_id"), "text")
    words = extract_words(keyed_docs, settings.min_length).withColumnRenamed(
        "doc_id", "key"
    )
    replacements = vocabulary.select("word", "root").filter(
        F.col("word") != F.col("root")
    )
    variant_list = F.sort_array(F.collect_set(F.struct("word", "root"))).alias(
        "variants"
    )
    doc_variants = checkpoint_and_cleanup(
        words.join(replacements, "word").groupBy("key").agg(variant_list)
    )

    has_variants = F.col("variants").isNotNull()
    # Avoid sending texts without variants to the Python UDF.
    udf_input = F.when(has_variants, valid_text()).otherwise("")
    normalised = make_text_udf(_replace_variants_batch, "string")(udf_input, "variants")
    text = F.when(has_variants, normalised).otherwise(F.col("text"))
    return join_by_key(docs, document_key(), doc_variants, "left").withColumn(
        "text", text
    )

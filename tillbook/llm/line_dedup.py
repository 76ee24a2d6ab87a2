"""Deduplicate runs of consecutive lines across a corpus.

Each sliding window of lines is hashed to 128 bits. Its first occurrence is found by an aggregation
with map-side combining, then joined back in a way that lets Spark split skewed keys, such as a
window shared by millions of documents. Only hashes are shuffled until the texts are rewritten.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import (
    WHITE_SPACE,
    map_span_gaps,
    total_span_length,
    document_key,
    join_by_key,
    merge_spans,
    checkpoint_and_cleanup,
)


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return each window's document ``key``, line range [``start``, ``end``) and two hashes."""
    whitespace = F.lit(WHITE_SPACE)
    numbered_lines = F.transform(
        F.split("text", "\n"),
        lambda line, i: F.struct(
            i.alias("number"), F.btrim(line, whitespace).alias("text")
        ),
    )
    lines = F.filter(numbered_lines, lambda line: line["text"] != "")
    n_windows = F.greatest(F.size("lines") - window_lines + 1, F.lit(0))
    line_cols = [f"line_{i}" for i in range(window_lines)]
    shifted = [
        F.slice("lines", i + 1, n_windows).alias(name)
        for i, name in enumerate(line_cols)
    ]
    texts = [F.col(name)["text"] for name in line_cols]
    return (
        docs.select(document_key().alias("key"), lines.alias("lines"))
        .select("key", F.inline(F.arrays_zip(*shifted)))
        .select(
            "key",
            F.col(line_cols[0])["number"].alias("start"),
            (F.col(line_cols[-1])["number"] + 1).alias("end"),
            F.xxhash64(*texts).alias("hash"),
            F.xxhash64(F.lit(window_lines), *texts).alias("second_hash"),
        )
    )


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove duplicate line windows from ``text``, keeping the first occurrence in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the text. Windows overlap and are
    computed on the original input. Lines are split on ``\\n`` and trimmed before comparison.
    Windows skip blank lines, which are only dropped if they fall inside a removed window.

    All rows and other columns are preserved. Two columns are added or overwritten:
    ``removed_spans`` (line ranges [``start``, ``end``)) and ``n_removed_lines``.

    Null texts and texts shorter than a window are unchanged, and a text that loses all its lines
    becomes empty. Long texts are not truncated. Null ids sort first, and ties on id are broken by
    a hash of the text. Rows with the same id and text count as one document and get the same
    removals. Empty input produces empty output.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line.")
    windows = checkpoint_and_cleanup(_hash_line_windows(docs, window_lines))
    hash_cols = ["hash", "second_hash"]
    position = F.struct("key", "start")
    repeated_hashes = checkpoint_and_cleanup(
        windows.groupBy(*hash_cols)
        .agg(F.min(position).alias("first_place"), F.count("*").alias("places"))
        .filter(F.col("places") > 1)
    )
    duplicates = windows.join(repeated_hashes, hash_cols).filter(
        position != F.col("first_place")
    )
    removals = merge_spans(duplicates, "key").withColumnRenamed(
        "spans", "removed_spans"
    )

    spans = F.coalesce("removed_spans", F.array())
    # Bind the split text to a lambda variable via a one-element array, so it is split only once.
    kept_lines = F.transform(
        F.array(F.split("text", "\n")),
        lambda lines: F.flatten(
            map_span_gaps(spans, F.size(lines), partial(F.slice, lines))
        ),
    )[0]
    text = F.when(F.size(spans) > 0, F.array_join(kept_lines, "\n")).otherwise(
        F.col("text")
    )
    return join_by_key(docs, document_key(), removals, "left").withColumns(
        {
            "text": text,
            "removed_spans": spans,
            "n_removed_lines": total_span_length(spans),
        }
    )

"""Sample documents that resemble a target corpus, using importance resampling on hashed n-grams.

See Xie et al., "Data Selection for Language Models via Importance Resampling" (NeurIPS 2023). Word
n-grams are hashed into buckets and counted over the full corpus and the full target. A document's
weight is the mean log ratio of its buckets' target and corpus frequencies. Adding Gumbel noise and
taking the top scores samples documents without replacement, in proportion to their importance.

Texts are normalised to words separated by single spaces, so every n-gram is a substring whose
CRC-32 can be derived with ``prefix_crc``, without materialising the n-gram. Logarithms are stored
as integer thousandths and the noise is a hash of the id, so reruns and task retries are identical.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import to_byte_buffer, slices, struct_array, make_text_udf
from tillbook.llm.corpus import (
    document_key,
    join_by_key,
    checkpoint_and_cleanup,
    text_bytes,
)
from tillbook.llm.prefix_crc import PrefixCrc
from tillbook.operators.ranking import with_overall_rank
from tillbook.scratch import release_materialized

MAX_BUCKETS = 2**22

_WORDS_AT_ONCE = 2**17
_SPACE = ord(" ")
# Words consist of digits, letters and non-ASCII bytes. Every other byte is a delimiter.
_BYTE_NORMALISATION_TABLE = bytes(
    b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else _SPACE
    for b in range(256)
)


@dataclass(frozen=True)
class ResamplingSettings:
    longest_run: int = 2
    # Only per-bucket statistics are collected to the driver and broadcast.
    buckets: int = 10_000
    # Shorter documents are never sampled because their mean weight is too noisy.
    min_words: int = 20
    percent_drawn: int = 25
    seed: int = 7

    def __post_init__(self) -> None:
        if self.longest_run < 1 or not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(
                f"A run needs a word, and there must be 1 to {MAX_BUCKETS} buckets."
            )


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a buffer of normalised, space-terminated words and each text's word offset."""
    data, byte_offsets = to_byte_buffer(texts)
    data = np.frombuffer(data.tobytes().translate(_BYTE_NORMALISATION_TABLE), np.uint8)
    data = np.insert(data, byte_offsets[1:], _SPACE)
    in_word = data != _SPACE
    is_word_end = np.append(False, in_word[:-1] & ~in_word[1:])[: len(data)]
    word_offsets = np.searchsorted(
        np.flatnonzero(is_word_end), byte_offsets + np.arange(len(byte_offsets))
    )
    return data[in_word | is_word_end], word_offsets


def hash_ngrams(
    texts: pa.Array, crc: PrefixCrc, settings: ResamplingSettings
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hash all word n-grams, yielding batches of (n, bucket ids, n-gram count per text).

    Each batch covers the n-grams that start in one block of words, so its size is bounded
    regardless of text length.
    """
    data, word_offsets = _normalise_texts(texts)
    spaces = np.flatnonzero(data == _SPACE)
    for block_start in range(0, len(spaces), _WORDS_AT_ONCE):
        byte_offset = spaces[block_start - 1] + 1 if block_start else 0
        # The block's last n-grams extend into the following words.
        ends = (
            spaces[
                block_start : block_start + _WORDS_AT_ONCE + settings.longest_run - 1
            ]
            - byte_offset
        )
        starts = np.append(0, ends + 1)
        prefix_crcs = crc.running(data[byte_offset : byte_offset + ends[-1]])
        bounds = word_offsets - block_start
        clipped_bounds = bounds.clip(0, _WORDS_AT_ONCE)
        remaining_words = np.repeat(bounds[1:], np.diff(clipped_bounds)) - np.arange(
            clipped_bounds[-1]
        )
        for n in range(1, settings.longest_run + 1):
            ngram_starts = np.flatnonzero(remaining_words >= n)
            hashes = crc.between(
                prefix_crcs, starts[ngram_starts], ends[ngram_starts + (n - 1)]
            )
            yield n, hashes % np.uint32(settings.buckets), np.diff(
                ngram_starts.searchsorted(clipped_bounds)
            )


def _count_buckets(
    batches: Iterator[pa.RecordBatch], settings: ResamplingSettings
) -> Iterator[pa.RecordBatch]:
    crc = PrefixCrc()
    counts = np.zeros(settings.buckets, np.int64)
    for batch in batches:
        for rows in slices(batch["data"]):
            for _, buckets, _ in hash_ngrams(batch["data"][rows], crc, settings):
                counts += np.bincount(buckets, minlength=settings.buckets)
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def compute_bucket_log_ratios(
    docs_df: DataFrame,
    target_df: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> np.ndarray:
    """Return each bucket's log ratio of target to corpus relative frequency, in thousandths.

    Both sides use add-one smoothing. Each task pre-aggregates to one count per bucket.
    """

    def count_ngrams(df: DataFrame, side: int) -> DataFrame:
        bytes_df = df.select(text_bytes().alias("data"))
        counts_df = bytes_df.mapInArrow(
            partial(_count_buckets, settings=settings), "bucket long, count long"
        )
        return counts_df.withColumn("side", F.lit(side))

    totals_df = (
        count_ngrams(docs_df, 0)
        .union(count_ngrams(target_df, 1))
        .groupBy("side", "bucket")
        .sum("count")
    )
    sides, buckets, totals = (
        column.to_numpy() for column in totals_df.toArrow().columns
    )
    counts = np.ones((2, settings.buckets), np.int64)
    counts[sides, buckets] += totals
    (corpus_counts, target_counts), (corpus_total, target_total) = counts.astype(
        float
    ), counts.sum(1).astype(float)
    ratios = target_counts * corpus_total / (corpus_counts * target_total)
    return np.array([floor(1000 * log(ratio)) for ratio in ratios], np.int32)


def _compute_importance_weights(
    texts: pa.Array,
    log_ratios: np.ndarray,
    crc: PrefixCrc,
    settings: ResamplingSettings,
) -> pa.Array:
    totals = np.zeros(len(texts), np.int64)
    counts = np.zeros((settings.longest_run, len(texts)), np.int64)
    for n, buckets, ngrams_per_text in hash_ngrams(texts, crc, settings):
        prefix_sums = np.append(0, log_ratios.take(buckets).cumsum(dtype=np.int64))
        totals += np.diff(prefix_sums[ngrams_per_text.cumsum()], prepend=0)
        counts[n - 1] += ngrams_per_text
    feature_counts = counts.sum(axis=0)
    return struct_array(
        n_words=counts[0],
        n_features=feature_counts,
        weight=totals // feature_counts.clip(1),
    )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(
        F.concat_ws(":", F.lit(str(seed)), F.col("key.doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-1000 * F.log(-F.log(uniform)))


def compute_sampling_scores(
    docs_df: DataFrame,
    log_ratios: np.ndarray,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Score every document and rank the sampled ones.

    Returns ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank``, ``n_words`` and ``key``.
    Of the documents with at least ``min_words`` words, ``percent_drawn`` percent are sampled,
    rounded down. They are ranked from 1 by descending score, with ties broken by the smaller id;
    the others have a null rank.

    Null texts and texts without words have no features and a weight of 0. Texts are never
    truncated. Duplicate rows are all counted and can be sampled; rows with the same id get the
    same noise, and null ids sort first. Other columns are ignored, and empty input produces empty
    output. Only the narrow score rows are shuffled, and each task ranks only its own partition.
    """
    broadcast_ratios = docs_df.sparkSession.sparkContext.broadcast(log_ratios)
    crc = PrefixCrc()
    weight_udf = make_text_udf(
        lambda texts: _compute_importance_weights(
            texts, broadcast_ratios.value, crc, settings
        ),
        "n_words long, n_features long, weight long",
    )
    weighted_df = docs_df.select(
        document_key().alias("key"), weight_udf(text_bytes()).alias("weighed")
    )
    score = F.col("weighed.weight") + _gumbel_noise(settings.seed)
    scored_df = checkpoint_and_cleanup(
        weighted_df.select("key", "weighed.*", score.alias("score"))
    )

    is_eligible = F.col("n_words") >= settings.min_words
    sample_size = scored_df.filter(is_eligible).count() * settings.percent_drawn // 100
    ranked_df = with_overall_rank(
        scored_df, [is_eligible.desc(), F.desc("score"), "key"], "rank"
    )
    release_materialized(scored_df)
    rank = F.when(is_eligible & (F.col("rank") <= sample_size), F.col("rank")).alias(
        "rank"
    )
    return ranked_df.select(
        "key.doc_id", "n_features", "weight", "score", rank, "n_words", "key"
    )


def resample(
    docs_df: DataFrame,
    target_df: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> DataFrame:
    """Return the sampled rows with all their columns, adding or overwriting ``rank``.

    If ``target_df`` has no words, rare n-grams are favoured. See ``compute_sampling_scores`` for
    other edge cases.
    """
    scores_df = compute_sampling_scores(
        docs_df, compute_bucket_log_ratios(docs_df, target_df, settings), settings
    )
    sampled_df = scores_df.dropna(subset=["rank"]).select("key", "rank")
    return join_by_key(docs_df, document_key(), sampled_df, "inner", once=True)

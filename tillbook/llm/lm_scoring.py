"""Score documents with a unigram language model over subword pieces.

A word's probability is summed over all its segmentations under an existing vocabulary (Kudo,
"Subword Regularization", ACL 2018). Pieces never span whitespace, so a document's lattice
factorises by word and the forward algorithm runs once per distinct word in the corpus.

The vocabulary is fixed. Its scores initialise the piece weights, which are then fitted to the
corpus by expectation maximisation (EM) over all training words.

Word scores are mapped back to documents in two ways. The most frequent words, which would be hot
join keys, are broadcast in a size-bounded lookup table. The remaining words are joined.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from math import log, log10
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    Words,
    to_list_array,
    slices,
    split_words,
    struct_array,
    make_text_udf,
)
from tillbook.llm.corpus import checkpoint_and_cleanup, text_bytes
from tillbook.llm.lattice import Lattice

MAX_FREQUENT_WORDS = 2**17
_MAX_FREQUENT_WORD_BYTES = 64
# Additive smoothing constant for the word-count baseline.
_SMOOTHING = 0.1
# Total pseudo-count given to the vocabulary's own scores, so no piece gets zero probability.
_PRIOR_PIECES = 1000.0
_METRIC_COLUMNS = ("n_known", "base_score", "score")


class _TrainingTotals(NamedTuple):
    """Document, word and distinct word counts for the training set."""

    documents: int
    words: int
    distinct_words: int

    @property
    def tokens(self) -> int:
        return self.words + self.documents

    @property
    def end_probability(self) -> float:
        return (self.documents + 1) / (self.tokens + 2)

    def base_score(self, count: Column) -> Column:
        distinct_tokens = self.distinct_words + (self.documents > 0)
        return F.log10(
            (count + _SMOOTHING) / (self.tokens + _SMOOTHING * (distinct_tokens + 1))
        )


def _split_lowercase_words(texts: pa.Array) -> Words:
    """Lowercase and split texts. Arrow's ASCII kernels need a string type but accept any bytes."""
    words = split_words(pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())))
    return words._replace(distinct=words.distinct.view(pa.binary()))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial word counts over all rows (``seen``) and over training rows (``count``)."""
    for batch in batches:
        for chunk in (
            batch[rows] for rows in slices(batch["text"], max_bytes=8 * 2**20)
        ):
            words = _split_lowercase_words(chunk["text"])
            is_training = ~chunk["held_out"].to_numpy(zero_copy_only=False)
            total_counts = np.bincount(words.codes)
            train_counts = np.bincount(
                words.codes[is_training[words.rows]], minlength=len(total_counts)
            )
            yield pa.record_batch(
                {"word": words.distinct, "seen": total_counts, "count": train_counts}
            )


def _reestimate_log_probs(
    word_counts: DataFrame, transitions_bc: Broadcast, prior: np.ndarray, passes: int
) -> np.ndarray:
    """Re-estimate piece log probabilities by running EM over all training words."""

    def run_em_step(log_probs: np.ndarray) -> np.ndarray:
        def compute_expected_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lattice = Lattice(transitions_bc.value, log_probs)
            counts = np.zeros(len(log_probs))
            for batch in batches:
                counts += lattice.expected_uses(
                    batch["word"], batch["count"].to_numpy()
                )
            yield pa.record_batch(
                {"node": np.flatnonzero(counts), "uses": counts[counts != 0]}
            )

        piece_counts = (
            word_counts.filter(F.col("count") > 0)
            .mapInArrow(compute_expected_counts, "node long, uses double")
            .groupBy("node")
            .agg(F.sum("uses").alias("uses"))
            .toArrow()
        )
        counts = _PRIOR_PIECES * np.exp(prior)
        counts[piece_counts["node"].to_numpy()] += piece_counts["uses"].to_numpy()
        return np.log(
            counts / counts.sum(), out=np.full(len(counts), -np.inf), where=counts > 0
        )

    log_probs = prior
    for _ in range(passes):
        log_probs = run_em_step(log_probs)
    return log_probs


def _select_frequent_words(word_scores: DataFrame, limit: int) -> pa.Table:
    """Collect short words, using the lowest frequency threshold that keeps at most ``limit``."""
    short_words = word_scores.filter(F.length("word") <= _MAX_FREQUENT_WORD_BYTES)
    histogram = short_words.groupBy("seen").agg(F.count("*").alias("words"))
    top_counts = histogram.orderBy(F.desc("seen")).limit(limit).toArrow()
    thresholds = top_counts["seen"].to_numpy()[
        top_counts["words"].to_numpy().cumsum() <= limit
    ]
    is_frequent = (
        F.col("seen") >= int(thresholds[-1]) if len(thresholds) else F.lit(False)
    )
    return (
        short_words.filter(is_frequent)
        .select("word", *_METRIC_COLUMNS)
        .toArrow()
        .combine_chunks()
    )


def _score_frequent_words(texts: pa.Array, lookup: pa.Table) -> pa.Array:
    """Return each text's word count, metric sums over frequent words, and list of rare words."""
    words = _split_lowercase_words(texts)
    indices = (
        pc.index_in(words.distinct, lookup["word"]).fill_null(len(lookup)).to_numpy()
    )
    is_rare = (indices == len(lookup))[words.codes]
    rare = to_list_array(
        words.rows[is_rare], words.distinct.take(words.codes[is_rare]), len(texts)
    )
    sums = {
        name: words.total(np.append(lookup[name], 0.0)[indices])
        for name in _METRIC_COLUMNS
    }
    return struct_array(n_words=words.total(), rare=rare, **sums)


def score_documents(
    docs: DataFrame,
    piece_scores: Mapping[bytes, float],
    held_out: Column,
    passes: int = 1,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
) -> DataFrame:
    """Compute each row's log10 probability, training on the rows that are not ``held_out``.

    Texts are ASCII-lowercased and tokenized into words followed by an end token. The result has
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (a baseline from smoothed whole-token counts) and ``score`` (the lattice score,
    including the probabilities of continuing at each word and of ending). ``piece_scores`` come
    from ``lattice.read_piece_scores`` and are not re-estimated if ``passes`` is 0.
    ``max_frequent_words`` limits the size of the broadcast table and does not affect the result.

    A null or blank text has only the end token. Texts and words are scored in log space without
    truncation. Every row is scored and counted, including duplicates and rows with a null id, and
    identical texts get the same score. A null ``held_out`` is treated as true. With no training
    rows, the vocabulary's own scores are used. Other columns are ignored, and empty input produces
    empty output.
    """
    sc = docs.sparkSession.sparkContext
    input_df = docs.select(
        "doc_id",
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        text_bytes().alias("text"),
    )
    word_counts = checkpoint_and_cleanup(
        input_df.select("held_out", "text")
        .mapInArrow(_count_words, "word binary, seen long, count long")
        .groupBy("word")
        .agg(F.sum("seen").alias("seen"), F.sum("count").alias("count"))
    )
    n_words, n_distinct = word_counts.agg(
        F.sum("count"), F.count_if(F.col("count") > 0)
    ).first()
    totals = _TrainingTotals(
        input_df.filter(~F.col("held_out")).count(), n_words or 0, n_distinct
    )

    transitions, prior = Lattice.from_scores(piece_scores)
    transitions_bc = sc.broadcast(transitions)
    log_probs = _reestimate_log_probs(word_counts, transitions_bc, prior, passes)
    log_likelihood_udf = make_text_udf(
        lambda words: pa.array(
            Lattice(transitions_bc.value, log_probs).log_likelihoods(words)
        ),
        "double",
    )

    def build_metrics(count: Column, score: Column) -> dict[str, Column]:
        return dict(
            zip(
                _METRIC_COLUMNS,
                ((count > 0).cast("double"), totals.base_score(count), score),
            )
        )

    word_score = log_likelihood_udf("word") / log(10) + log10(
        1 - totals.end_probability
    )
    word_scores = checkpoint_and_cleanup(
        word_counts.withColumns(build_metrics(F.col("count"), word_score))
    )
    lookup_bc = sc.broadcast(_select_frequent_words(word_scores, max_frequent_words))
    partial_scores_udf = make_text_udf(
        lambda texts: _score_frequent_words(texts, lookup_bc.value),
        "n_words long, rare array<binary>, n_known double, base_score double, score double",
    )
    partial_scores = checkpoint_and_cleanup(
        input_df.withColumn("sums", partial_scores_udf("text")).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "held_out", "sums.*"
        )
    )
    rare_scores = (
        partial_scores.select("row", F.explode("rare").alias("word"))
        .join(word_scores, "word")
        .groupBy("row")
        .agg(*(F.sum(name).alias(f"rare_{name}") for name in _METRIC_COLUMNS))
    )
    end_metrics = build_metrics(
        F.lit(totals.documents), F.lit(log10(totals.end_probability))
    )
    doc_metrics = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0)) + end_metrics[name]
        for name in _METRIC_COLUMNS
    }
    return partial_scores.join(rare_scores, "row", "left").select(
        "doc_id",
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        doc_metrics["n_known"].cast("long").alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"),
        doc_metrics["base_score"].alias("base_score"),
        doc_metrics["score"].alias("score"),
    )

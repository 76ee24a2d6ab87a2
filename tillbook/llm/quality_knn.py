"""A k-nearest-neighbours (k-NN) document quality classifier.

Each text is represented as a vector of hashed terms: words, word shapes (``Hello!!`` becomes
``Aa!!``) and indicators for words repeated within a short distance. Terms are weighted by their
inverse document frequency (IDF) over the whole corpus. Latent semantic analysis (LSA) of a bounded
labelled sample reduces the dimensionality. The sample's embeddings are broadcast, and every
document is compared with all of them by batched matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.batches import (
    to_list_array,
    binary_array,
    hash_buckets,
    list_parent_indices,
    to_byte_buffer,
    slices,
    split_words,
    struct_array,
    make_text_udf,
)
from tillbook.llm.corpus import sample_labelled_documents, valid_text

_WORD_BUCKETS = 3584
_SHAPE_BUCKETS = 508
_REPEAT_DISTANCES = 4
NUM_TERMS = _WORD_BUCKETS + _SHAPE_BUCKETS + _REPEAT_DISTANCES
_BATCH_SIZE = 256
_POWER_ITERATIONS = 3
# Similarities within this tolerance are ties, so floating-point summation order does not matter.
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class KnnSettings:
    neighbours: int = 7
    dimensions: int = 32
    # Caps the sample, which is collected (at most 24 KB per row) and broadcast (8 bytes per dimension).
    max_labelled_rows: int = 8192


class KnnModel(NamedTuple):
    """A fitted k-NN model.

    ``projection`` maps square-rooted term counts into the space of the labelled unit ``vectors``.
    """

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int


def _extract_word_shapes(words: pa.Array) -> pa.Array:
    """Collapse each word's runs of uppercase letters, other letters and digits to A, a and 0."""
    data, offsets = to_byte_buffer(words)
    shape_lookup = np.arange(256, dtype=np.uint8)
    for first, last in ("AZ", "az", "09"):
        shape_lookup[ord(first) : ord(last) + 1] = ord(first)
    shape_lookup[0x80:] = ord("a")
    shapes = shape_lookup[data]
    keep_mask = ~np.isin(shapes, list(b"Aa0"))
    keep_mask[1:] |= shapes[1:] != shapes[:-1]
    keep_mask[offsets[:-1]] = True
    return binary_array(shapes[keep_mask], np.append(0, keep_mask.cumsum())[offsets])


def _count_terms(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    shapes = _extract_word_shapes(words.distinct).dictionary_encode()
    shape_terms = (
        hash_buckets(shapes.dictionary, _SHAPE_BUCKETS)[shapes.indices] + _WORD_BUCKETS
    )
    row_offsets = words.rows * NUM_TERMS
    flat_indices = [
        row_offsets + hash_buckets(words.distinct, _WORD_BUCKETS)[words.codes],
        row_offsets + shape_terms[words.codes],
    ]
    row_word_keys = words.rows << 32 | words.codes
    for lag in range(1, _REPEAT_DISTANCES + 1):
        flat_indices.append(
            row_offsets[lag:][row_word_keys[lag:] == row_word_keys[:-lag]]
            + NUM_TERMS
            - lag
        )
    return np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * NUM_TERMS
    ).reshape(-1, NUM_TERMS)


def _iter_term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a term count matrix for each batch of texts."""
    for start in range(0, max(1, len(texts)), _BATCH_SIZE):
        yield _count_terms(texts[start : start + _BATCH_SIZE])


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-30)


def _compute_idf(docs: DataFrame) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency over all documents."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra last slot holds the total document count.
        doc_freqs = np.zeros(NUM_TERMS + 1, np.int64)
        for batch in batches:
            for rows in slices(batch["text"]):
                for counts in _iter_term_counts(batch["text"][rows]):
                    doc_freqs += np.append(
                        np.count_nonzero(counts, axis=0), len(counts)
                    )
        yield pa.record_batch(
            {"term": np.arange(NUM_TERMS + 1), "documents": doc_freqs}
        )

    freq_table = (
        docs.select(valid_text().alias("text"))
        .mapInArrow(count_doc_freqs, "term long, documents long")
        .groupBy("term")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.bincount(
        freq_table["term"].to_numpy(), freq_table["documents"].to_numpy(), NUM_TERMS + 1
    )
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _count_terms_sparse(texts: pa.Array) -> pa.Array:
    def to_sparse(counts: np.ndarray) -> pa.Array:
        rows, terms = counts.nonzero()
        return struct_array(
            terms=to_list_array(rows, terms.astype(np.int16), len(counts)),
            counts=to_list_array(
                rows, counts[rows, terms].astype(np.int32), len(counts)
            ),
        )

    return pa.concat_arrays([to_sparse(counts) for counts in _iter_term_counts(texts)])


def fit_neighbours(
    docs: DataFrame, labels: DataFrame, settings: KnnSettings = KnnSettings()
) -> KnnModel:
    """Fit a k-NN model on at most ``max_labelled_rows`` documents with a ``label`` in ``labels``.

    The latent space comes from a randomised singular value decomposition (Halko, Martinsson and
    Tropp, 2011). Empty input produces a model with no neighbours. For null and duplicate labels,
    see ``corpus.sample_labelled_documents``.
    """
    idf = _compute_idf(docs)
    term_counts_udf = make_text_udf(
        _count_terms_sparse, "terms array<short>, counts array<int>"
    )
    sample = sample_labelled_documents(
        docs, labels, term_counts_udf(valid_text()), settings.max_labelled_rows
    )
    table = sample.select("order", "label", "features.*").toArrow().sort_by("order")

    def iter_tfidf_blocks() -> Iterator[np.ndarray]:
        for batch in table.to_batches(_BATCH_SIZE):
            counts = np.zeros((len(batch), NUM_TERMS))
            counts[list_parent_indices(batch["terms"]), batch["terms"].flatten()] = (
                batch["counts"].flatten()
            )
            yield _unit(np.sqrt(counts) * idf)

    basis = np.random.default_rng(0).standard_normal(
        (NUM_TERMS, settings.dimensions + 8)
    )
    for _ in range(_POWER_ITERATIONS):
        gram_product = sum(
            (block.T @ (block @ basis) for block in iter_tfidf_blocks()),
            np.zeros_like(basis),
        )
        basis, singular_values, _ = np.linalg.svd(gram_product, full_matrices=False)
    projection = basis[:, singular_values > 1e-9 * singular_values[0]][
        :, : settings.dimensions
    ]
    vectors = [_unit(block @ projection) for block in iter_tfidf_blocks()]
    return KnnModel(
        idf[:, None] * projection,
        np.vstack(vectors or [np.empty((0, 0))]),
        table["label"].to_numpy().astype(float),
        settings.neighbours,
    )


def embed_texts(texts: pa.Array, model: KnnModel) -> Iterator[np.ndarray]:
    return (
        _unit(np.sqrt(counts) @ model.projection) for counts in _iter_term_counts(texts)
    )


def _compute_knn_scores(vectors: np.ndarray, model: KnnModel) -> np.ndarray:
    if not len(model.labels):
        return np.full(len(vectors), 0.5)
    similarity = vectors @ model.vectors.T
    kth = max(0, len(model.labels) - model.neighbours)
    cutoff = np.partition(similarity, kth, axis=1)[:, [kth]] - _TIE_TOLERANCE
    rows, neighbours = (similarity > cutoff.clip(_TIE_TOLERANCE)).nonzero()
    weights = similarity[rows, neighbours]
    total_weight = np.bincount(rows, weights, len(vectors))
    positive_weight = np.bincount(
        rows, weights * model.labels[neighbours], len(vectors)
    )
    return np.divide(
        positive_weight,
        total_weight,
        np.full(len(vectors), model.labels.mean()),
        where=total_weight > 0,
    )


def quality_score(spark: SparkSession, model: KnnModel) -> Column:
    """Score ``text`` as the cosine-weighted fraction of its nearest neighbours with label 1.

    Neighbours tied with the k-th are included, and those with non-positive similarity are excluded.
    A text with no neighbours, such as a null or blank one, gets the sample's positive rate, or 0.5
    if the sample is empty. Texts are never truncated. The score depends only on ``text``, so
    duplicate rows get the same score. Empty input produces empty output.
    """
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    def score_texts(texts: pa.Array) -> pa.Array:
        local_model = KnnModel(*broadcast_model.value)
        scores = [
            _compute_knn_scores(vectors, local_model)
            for vectors in embed_texts(texts, local_model)
        ]
        return pa.array(np.concatenate(scores).round(9))

    return make_text_udf(score_texts, "double")(valid_text())

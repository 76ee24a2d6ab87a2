"""A toxicity classifier: a factorization machine over hashed terms.

Each pair of terms in a text contributes to its score, so the model can learn that an insult is
toxic when it co-occurs with the mention of a group, while either is harmless alone. See
``factorization`` for the model.

A term is a lowercased word or its prefix, which lets inflected forms share learned weights. Terms
count once per text, so a slur is not diluted by a long document. Training uses every term of every
sampled row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from tillbook.llm.batches import (
    Words,
    to_list_array,
    hash_buckets,
    list_parent_indices,
    ranges,
    split_words,
    struct_array,
    make_text_udf,
)
from tillbook.llm.corpus import sample_labelled_documents, valid_text
from tillbook.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    TrainingSettings,
    predict,
    train,
)

BUCKETS = 2**22
_STEM_LENGTH = 4
_SHINGLE_WORDS = 5
_MIN_HASH_FACTORS = (
    np.random.default_rng(0).integers(2**63, size=9, dtype=np.uint64) * 2 + 1
)


@dataclass(frozen=True)
class ClassifierSettings(TrainingSettings):
    # Maximum number of labelled rows whose terms are collected to the driver for training.
    max_labelled_rows: int = 20_000


def _extract_words(texts: pa.Array) -> Words:
    return split_words(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    )


def hash_terms(texts: pa.Array) -> pa.ListArray:
    """Return the distinct hash buckets of each text's words and word prefixes."""
    words = _extract_words(texts)
    stems = pc.utf8_slice_codeunits(words.distinct, 0, _STEM_LENGTH).dictionary_encode()
    buckets = (
        hash_buckets(words.distinct, BUCKETS),
        hash_buckets(stems.dictionary, BUCKETS)[stems.indices],
    )
    flat_indices = np.concatenate(
        [words.rows * BUCKETS + word_buckets[words.codes] for word_buckets in buckets]
    )
    flat_indices.sort()
    rows, terms = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], BUCKETS
    )
    return to_list_array(rows, terms.astype(np.int32), len(texts))


def compute_min_hashes(texts: pa.Array) -> pa.ListArray:
    """Compute each text's MinHash signature over five-word shingles."""
    words = _extract_words(texts)
    shingles = hashes = hash_buckets(words.distinct, 2**63).view(np.uint64)[words.codes]
    positions = ranges(0, words.total())
    for lag in range(1, _SHINGLE_WORDS):
        shingles = shingles * _MIN_HASH_FACTORS[0] + np.roll(hashes, lag) * (
            positions >= lag
        )
    signatures = np.full((len(texts), len(_MIN_HASH_FACTORS)), 2**63 - 1)
    for column, factor in zip(signatures.T, _MIN_HASH_FACTORS):
        np.minimum.at(column, words.rows, (shingles * factor).view(np.int64))
    return pa.array(list(signatures), pa.list_(pa.int64()))


def compute_sample_weights(signatures: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weight rows so that duplicates and near-duplicates with the same label count as one sample.

    Otherwise every rare word in a heavily duplicated toxic text would look like an insult.
    Near-duplicates share most of their ``compute_min_hashes`` values, while unrelated texts share
    almost none.
    """
    keys = signatures + labels[:, None]
    _, group_ids, group_sizes = np.unique(keys, return_inverse=True, return_counts=True)
    return 1 / np.median(group_sizes[group_ids].reshape(keys.shape), axis=1)


def _fit(
    features: pa.StructArray, labels: np.ndarray, settings: ClassifierSettings
) -> FactorizationMachine:
    terms = features.field("terms")
    rows = SparseRows(terms.flatten().to_numpy(), terms.value_lengths().to_numpy())
    signatures = (
        features.field("sketch")
        .flatten()
        .to_numpy()
        .reshape(-1, len(_MIN_HASH_FACTORS))
    )
    return train(rows, labels, compute_sample_weights(signatures, labels), settings)


def _extract_features(texts: pa.Array) -> pa.StructArray:
    return struct_array(terms=hash_terms(texts), sketch=compute_min_hashes(texts))


def fit_machine(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> FactorizationMachine:
    """Train the model on up to ``max_labelled_rows`` documents that have a ``label`` (1 = toxic).

    If there are no labelled rows, for example with empty input, every text scores 0.5. See
    ``corpus.sample_labelled_documents`` for how null and duplicate labels are handled.
    """
    features = make_text_udf(_extract_features, "terms array<int>, sketch array<long>")(
        valid_text()
    )
    sample = sample_labelled_documents(
        docs, labels, features, settings.max_labelled_rows
    )
    table = sample.toArrow().sort_by("order")
    return _fit(table["features"].combine_chunks(), table["label"].to_numpy(), settings)


def _score_texts(texts: pa.Array, machine: FactorizationMachine) -> pa.Array:
    terms = hash_terms(texts)
    feature_indices = pc.index_in(terms.flatten(), pa.array(machine.terms, pa.int32()))
    term_counts = np.bincount(
        list_parent_indices(terms)[np.asarray(feature_indices.is_valid())],
        minlength=len(texts),
    )
    probabilities, _ = predict(
        SparseRows(feature_indices.drop_null().to_numpy(), term_counts), machine
    )
    return pa.array(probabilities.round(12))


def toxicity_score(spark: SparkSession, machine: FactorizationMachine) -> Column:
    """Return the probability that ``text`` is toxic. The model has at most ``BUCKETS`` terms.

    Null or blank texts have no terms and are scored by the bias alone. Texts are never truncated.
    The score depends only on ``text``, so duplicate rows get the same score. Empty input produces
    empty output.
    """
    broadcast_model = spark.sparkContext.broadcast(tuple(machine))
    score_udf = make_text_udf(
        lambda texts: _score_texts(texts, FactorizationMachine(*broadcast_model.value)),
        "double",
    )
    return score_udf(valid_text())


def drop_toxic(
    docs: DataFrame, machine: FactorizationMachine, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score strictly below ``threshold``, preserving all columns.

    If the model has no terms, all rows are kept. Empty input produces empty output.
    """
    if not len(machine.terms):
        return docs
    return docs.filter(toxicity_score(docs.sparkSession, machine) < threshold)

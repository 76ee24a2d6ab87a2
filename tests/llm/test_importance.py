"""Test prefix CRCs against zlib and importance resampling against naive n-gram hashing."""

import re
import tracemalloc
from collections import Counter
from hashlib import sha256
from math import floor, log
from unittest.mock import patch
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import to_sorted_tuples
from tests.llm.made_up import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tillbook.llm import importance, queries
from tillbook.llm.importance import (
    ResamplingSettings,
    compute_bucket_log_ratios,
    compute_sampling_scores,
    hash_ngrams,
    resample,
)
from tillbook.llm.prefix_crc import PrefixCrc

RESULT_COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def assert_crc_matches_zlib(data, offsets):
    crc = PrefixCrc()
    starts, ends = np.array([(a, b) for a in offsets for b in offsets if a <= b]).T
    actual = crc.between(crc.running(np.frombuffer(data, np.uint8)), starts, ends)
    assert actual.tolist() == [crc32(data[a:b]) for a, b in zip(starts, ends)]


@settings(deadline=None, max_examples=100)
@given(st.binary(max_size=70), st.integers(1, 4))
def test_prefix_crc_matches_zlib_for_all_slices(chunk, repeats):
    assert_crc_matches_zlib(chunk * repeats, range(len(chunk) * repeats + 1))


def test_prefix_crc_matches_zlib_for_long_slices():
    data = np.random.default_rng(0).bytes(2**20)
    assert_crc_matches_zlib(data, [0, 1, 64, 127, 128, 4096, 4097, 2**18 + 1, 2**20])


@settings(deadline=None, max_examples=100)
@given(st.lists(st.text("aB é,", max_size=20), max_size=5), st.integers(1, 5))
def test_hashes_each_ngram_once_regardless_of_block_size(texts, block_size):
    config = ResamplingSettings(longest_run=3)
    actual = Counter()
    expected = Counter()
    with patch.object(importance, "_WORDS_AT_ONCE", block_size):
        for size, buckets, counts in hash_ngrams(
            pa.array(texts, pa.string()), PrefixCrc(), config
        ):
            rows = np.repeat(np.arange(len(texts)), counts)
            actual.update(
                (row, size, bucket) for row, bucket in zip(rows, buckets, strict=True)
            )
    for row, text in enumerate(texts):
        words = text.lower().replace(",", " ").split()
        for size in (1, 2, 3):
            ngrams = (
                " ".join(words[i : i + size]) for i in range(len(words) - size + 1)
            )
            expected.update(
                (row, size, crc32(ngram.encode()) % config.buckets) for ngram in ngrams
            )
    assert actual == expected


def test_hash_ngrams_peak_memory_is_bounded_for_long_text():
    texts = pa.array(["a bc " * 2**21])
    tracemalloc.start()
    try:
        ngram_count = sum(
            len(buckets)
            for _, buckets, _ in hash_ngrams(texts, PrefixCrc(), ResamplingSettings())
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert ngram_count == 2**23 - 1 and peak < 10 * texts.nbytes


def reference_resample(rows, targets, config):
    def tokenize(text):
        return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())

    def hash_features(text):
        words = tokenize(text)
        sizes = range(1, config.longest_run + 1)
        ngrams = (
            words[i : i + size] for size in sizes for i in range(len(words) - size + 1)
        )
        return [crc32(b" ".join(ngram)) % config.buckets for ngram in ngrams]

    features = [hash_features(text) for _, text in rows]
    corpus = Counter(bucket for buckets in features for bucket in buckets)
    target = Counter(bucket for text in targets for bucket in hash_features(text))
    corpus_total = corpus.total() + config.buckets
    target_total = target.total() + config.buckets
    ratios = {
        b: (target[b] + 1) * corpus_total / ((corpus[b] + 1) * target_total)
        for b in corpus
    }
    log_ratios = {bucket: floor(1000 * log(ratio)) for bucket, ratio in ratios.items()}

    scored = []
    for (doc_id, text), buckets in zip(rows, features):
        hash_key = f"{config.seed}" if doc_id is None else f"{config.seed}:{doc_id}"
        uniform = (int(sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(map(log_ratios.get, buckets)) // max(1, len(buckets))
        score = weight + floor(-1000 * log(-log(uniform)))
        scored.append(
            (
                len(tokenize(text)) < config.min_words,
                doc_id,
                len(buckets),
                weight,
                score,
            )
        )
    scored.sort(key=lambda row: (row[0], -row[4], row[1] is not None, row[1]))
    sample_size = sum(not row[0] for row in scored) * config.percent_drawn // 100
    return sort_rows(
        (*row[1:], n if n <= sample_size else None) for n, row in enumerate(scored, 1)
    )


def test_importance_query_matches_reference(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    targets = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    expected = reference_resample(
        list(zip(docs["doc_id"], docs["text"])), targets, ResamplingSettings()
    )
    assert (
        to_sorted_tuples(queries.importance_draw(spark, sample_dir), *RESULT_COLUMNS)
        == expected
    )
    scores = [score for *_, score, rank in expected if rank]
    assert len(set(scores)) < len(scores)


@pytest.mark.parametrize(
    ("chosen", "targets"),
    [
        (ResamplingSettings(3, 97, 2, 80, 1), [generate_text("target"), None]),
        (ResamplingSettings(min_words=0), []),
    ],
    ids=["trigrams", "no target"],
)
def test_sampling_scores_match_reference_for_edge_cases(spark, chosen, targets):
    rows = [*EDGE_CASE_ROWS, (1, "...A-b_C@é[É]`9{"), (2, "?!")]
    docs = documents(spark, rows)
    log_ratios = compute_bucket_log_ratios(
        docs, documents(spark, enumerate(targets)), chosen
    )
    assert to_sorted_tuples(
        compute_sampling_scores(docs, log_ratios, chosen), *RESULT_COLUMNS
    ) == reference_resample(rows, targets, chosen)


def test_resample_favors_target_like_documents_and_preserves_columns(spark):
    def generate_target_text(seed):
        return generate_text(seed).replace(" ", "x ")

    rows = [
        (i, generate_target_text(i) if i % 5 == 0 else generate_text(i))
        for i in range(200)
    ] * 2
    docs = documents(spark, rows)
    target_df = documents(spark, [(0, generate_target_text(-i)) for i in range(999)])
    sampled_df = resample(docs, target_df, ResamplingSettings(percent_drawn=10))
    assert set(sampled_df.columns) == set(docs.columns)
    ranks, ids, texts = zip(*to_sorted_tuples(sampled_df, "rank", "doc_id", "text"))
    assert ranks == tuple(range(1, 41)) and ids[::2] == ids[1::2]
    assert set(zip(ids, texts)) <= set(rows)
    assert sum(doc_id % 5 == 0 for doc_id in ids) >= 30

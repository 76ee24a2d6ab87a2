"""Tests for the built-in corpus queries on synthetic rows, sample data and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from pathlib import Path
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_hexdigest

import corpus_pipeline
from tests.builders import to_sorted_tuples
from tests.comparing import assert_same_rows
from tests.llm.made_up import documents, generate_text
from tillbook.llm import queries, queries_sql, toxicity
from tillbook.llm.corpus import read_table

TABLES = ("documents", "embeddings", "labels", "pages", "benchmark", "conversations")
PREDICTION_SCHEMA = "doc_id bigint, held_out boolean, score double, predicted int"
PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,"
    " sequence_id bigint, offset bigint"
)
LEADING_COLUMNS = {
    queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.packed_pieces: PIECE_SCHEMA,
    queries.packed_conversations: PIECE_SCHEMA.replace("doc_id", "conv_id"),
    queries.neighbour_quality: PREDICTION_SCHEMA,
    queries.repeated_passages: (
        "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    ),
    queries.nearest_vectors: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.divergence_verdicts: (
        "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
        " n_repeat_words bigint, base_failed boolean, kept boolean"
    ),
    queries.repeated_lines: "doc_id bigint, n_removed_lines bigint, n_spans bigint, text string",
    queries.source_mix: (
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    ),
    queries.lattice_scores: (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
        " base_score double, score double"
    ),
    queries.toxicity_scores: PREDICTION_SCHEMA,
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.importance_draw: (
        "doc_id bigint, n_features bigint, weight bigint, score bigint, rank bigint"
    ),
    corpus_pipeline.run: PIECE_SCHEMA,
}


def test_empty_input_returns_empty_result_with_expected_schema(
    spark, sample_dir, tmp_path
):
    for name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")

    def assert_empty_result(query):
        result_df = query(spark, str(tmp_path))
        assert ", ".join(map(" ".join, result_df.dtypes)).startswith(
            LEADING_COLUMNS[query]
        )
        assert not result_df.collect()

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(assert_empty_result, LEADING_COLUMNS))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS_SQL),
        (queries.repeated_lines, queries_sql.LINE_DEDUP_SQL),
        (queries.url_verdicts, queries_sql.SITE_VERDICTS_SQL),
    ],
    ids=["vectors", "lines", "urls"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{sample_dir}/{name}.parquet'"
            )
        assert_same_rows(
            query(spark, sample_dir), connection.sql(statement).to_arrow_table()
        )


@pytest.mark.parametrize(
    ("query", "label", "at_least"),
    [
        (queries.neighbour_quality, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.93),
    ],
    ids=["quality", "toxicity"],
)
def test_held_out_accuracy(spark, sample_dir, query, label, at_least):
    labelled_df = query(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    is_correct = (F.col("predicted") == F.col(label)).cast("int")
    assert labelled_df.filter("held_out").agg(F.avg(is_correct)).first()[0] >= at_least


def test_toxicity_recall_precision_and_effect_of_pairwise_interactions(
    spark, sample_dir
):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    scored = queries.toxicity_scores(spark, data_dir).toPandas().set_index("doc_id")
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pandas().set_index("doc_id")
    held_out = scored[scored.held_out].join(labels, how="inner")
    assert held_out[held_out.toxic == 1].predicted.mean() >= 0.86
    assert held_out[held_out.predicted == 1].toxic.mean() >= 0.98

    model = queries.train_toxicity_model(spark, data_dir)
    linear_score = toxicity.toxicity_score(
        spark, model._replace(factors=0 * model.factors)
    )
    linear_df = read_table(spark, data_dir, "documents").select(
        "doc_id", linear_score.alias("score")
    )
    deltas = (scored.score - linear_df.toPandas().set_index("doc_id").score).abs()
    assert (
        (deltas > 0).mean() > 0.5
        and (deltas > 0.001).sum() > 20
        and deltas.max() > 0.02
    )


def test_digests_match_hashes_of_expected_outputs(spark, tmp_path):
    rows = [(1, None), (2, "Hello"), (3, f"<{'z' * 201}>")]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    data_dir = str(tmp_path)

    fingerprints = [
        "0" * 16,
        *(xxh64_hexdigest(text.lower().encode(), 42) for _, text in rows[1:]),
    ]
    assert to_sorted_tuples(queries.simhash_groups(spark, data_dir)) == list(
        zip((1, 2, 3), fingerprints, (1, 2, 3))
    )
    assert to_sorted_tuples(queries.repeated_passages(spark, data_dir)) == [
        (1, 0, 0, 0, sha256(b"").hexdigest()),
        (2, 5, 0, 0, sha256(b"Hello").hexdigest()),
        (3, 203, 201, 1, sha256(b"<>").hexdigest()),
    ]
    hello_token, eos_token = (token_id.to_bytes(4, "little") for token_id in (15496, 1))
    pieces = to_sorted_tuples(
        queries.packed_pieces(spark, data_dir), "doc_id", "length", "ids_crc32"
    )
    assert pieces[:2] == [
        (1, 1, crc32(eos_token)),
        (2, 2, crc32(hello_token + eos_token)),
    ]


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.neighbour_quality, 3, 1), (queries.toxicity_scores, 5, 0)],
    ids=["quality", "toxicity"],
)
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, tmp_path, query, folds, fold
):
    held_out = [crc32(str(i).encode()) % folds == fold for i in range(60)]

    def compute_scores(is_perturbed):
        data_dir = f"{tmp_path}/{is_perturbed}"
        tag = str(is_perturbed)
        rows = [
            (i, generate_text(i) + " marked" * (i % 2), tag, tag) for i in range(60)
        ]
        documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
        label_rows = [
            (i, *[i % 2 ^ (is_perturbed and held_out[i])] * 2) for i in range(60)
        ]
        labels_df = spark.createDataFrame(
            label_rows, "doc_id long, quality int, toxic int"
        )
        labels_df.write.parquet(f"{data_dir}/labels.parquet")
        return to_sorted_tuples(query(spark, data_dir))

    baseline = compute_scores(False)
    assert [row[1] for row in baseline] == held_out
    assert compute_scores(True) == baseline

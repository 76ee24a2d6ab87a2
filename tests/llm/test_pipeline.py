"""Test that each stage processes the previous stage's output. Texts and insults are synthetic."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import to_sorted_tuples
from tests.llm.made_up import EDGE_CASE_ROWS, documents, generate_text, split_text_words
from tests.plans import get_executed_plan
from tillbook.llm import queries
from tillbook.llm.corpus import (
    DOCUMENT_COLUMNS,
    document_key,
    join_by_key,
    read_table,
    checkpoint_and_cleanup,
)
from tillbook.llm.tokens import TOKEN_DTYPE, get_vocabulary_path

FOOTER = "\nall rights\nare\nreserved"
CLEAN = {i: generate_text(i) for i in range(100)}
TOXIC = {i: f"{generate_text(i)} you snollygoster" for i in range(100, 130)}
WITH_FOOTER = {200: generate_text(200) + FOOTER, 201: generate_text(201) + FOOTER}
ONE_LINE = generate_text("near", 3000, per_line=3000)
DUPLICATES = {300: CLEAN[0], 301: ONE_LINE, 302: f"{ONE_LINE} more"}
TEXTS = CLEAN | TOXIC | WITH_FOOTER | DUPLICATES


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, text, "en", f"source {i % 3}") for i, text in TEXTS.items()]
    documents(spark, rows).write.parquet(f"{path}/documents.parquet")
    label_rows = [(i, 1, int(i in TOXIC)) for i in range(125)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int")
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


@pytest.fixture(scope="module")
def after(spark, folder):
    docs = read_table(spark, folder, "documents")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = checkpoint_and_cleanup(stage(spark, docs, folder))
    return results


def test_filters_remove_only_toxic_and_duplicate_content(after):
    def collect_texts(stage):
        return dict(to_sorted_tuples(after[stage], "doc_id", "text"))

    assert collect_texts("toxicity") == CLEAN | WITH_FOOTER | DUPLICATES
    deduped_texts = CLEAN | {
        200: WITH_FOOTER[200],
        201: generate_text(201),
        301: ONE_LINE,
    }
    assert collect_texts("line_dedup") == deduped_texts | {302: DUPLICATES[302]}
    assert collect_texts("simhash_near_dedup") == deduped_texts


def test_mixing_upsamples_by_50_percent_and_packing_preserves_all_tokens(
    spark, folder, after
):
    deduped_rows = after["simhash_near_dedup"].collect()
    mixed_rows = after["source_mixing"].collect()
    word_counts = [
        sum(len(split_text_words(row.text)) for row in rows)
        for rows in (deduped_rows, mixed_rows)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=3)
    assert all(row.n_chars == len(row.text) for row in mixed_rows)

    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.TOKENIZER_FILE))
    expected = Counter(
        (row.doc_id, token)
        for row in mixed_rows
        for token in [*tokenizer.encode(row.text).ids, 1]
    )
    for packed_df in (after["packing"], corpus_pipeline.run(spark, folder)):
        actual = (
            (s.doc_id, t)
            for s in packed_df.collect()
            for t in np.frombuffer(s.token_ids, TOKEN_DTYPE)
        )
        assert Counter(actual) == expected
        assert (
            packed_df.select("example_id", "start").distinct().count()
            == packed_df.count()
        )


def test_main_writes_assembled_sequences(spark, folder, after, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", folder, f"{tmp_path}/sequences"]
    )
    corpus_pipeline.main()
    output_rows = spark.read.parquet(f"{tmp_path}/sequences").collect()
    lengths = [len(row.token_ids) // TOKEN_DTYPE.itemsize for row in output_rows]
    assert max(lengths) <= 2048
    assert sum(lengths) == sum(segment.length for segment in after["packing"].collect())


# Two pairs of identical texts (three-line and single-line), where doc_id is the only tiebreaker.
DUPLICATE_TEXT_ROWS = [
    (7, "a\nb\nc"),
    (6, "a\nb\nc"),
    (9, "just one line"),
    (8, "just one line"),
]
TOXIC_ROWS = [(5, TOXIC[129])] * 2
EDGE_CASE_COUNTS = Counter([*EDGE_CASE_ROWS, *DUPLICATE_TEXT_ROWS, *TOXIC_ROWS])
BLANK_ROWS = [row for row in EDGE_CASE_COUNTS if not split_text_words(row[1])]
EXPECTED_ROWS_BY_STAGE = {
    "toxicity": EDGE_CASE_COUNTS - Counter(TOXIC_ROWS),
    "line_dedup": EDGE_CASE_COUNTS - Counter([DUPLICATE_TEXT_ROWS[0]]),
    "simhash_near_dedup": Counter(
        set(EDGE_CASE_COUNTS)
        - {DUPLICATE_TEXT_ROWS[0], DUPLICATE_TEXT_ROWS[2], *BLANK_ROWS[1:]}
    ),
}


def run_stage(spark, folder, name, rows):
    result = dict(corpus_pipeline.STAGES)[name](spark, documents(spark, rows), folder)
    assert name == "packing" or tuple(result.columns) == DOCUMENT_COLUMNS
    return result


@pytest.mark.parametrize("name", EXPECTED_ROWS_BY_STAGE)
def test_filter_stage_handles_null_empty_tied_and_duplicate_rows(spark, folder, name):
    actual = to_sorted_tuples(
        run_stage(spark, folder, name, EDGE_CASE_COUNTS.elements())
    )
    assert Counter(row[:2] for row in actual) == EXPECTED_ROWS_BY_STAGE[name]
    assert all(
        n_chars == (None if text is None else len(text))
        for _, text, *_, n_chars in actual
    )


def test_mixing_deduplicates_input_rows_and_drops_blank_documents(spark, folder):
    # The first source has the highest weight and is sampled for two full epochs. The remaining
    # budget covers one epoch of the null source, which has the same word count.
    distinct_rows = [row for row in EDGE_CASE_COUNTS if row not in BLANK_ROWS]
    rows = [
        (*row, None, source)
        for row in EDGE_CASE_COUNTS.elements()
        for source in ("first", None)
    ]
    actual = to_sorted_tuples(
        run_stage(spark, folder, "source_mixing", rows), "doc_id", "text", "source"
    )
    epochs = {"first": 2, None: 1}
    assert Counter(actual) == {
        (*row, source): n for row in distinct_rows for source, n in epochs.items()
    }


def test_packing_emits_one_example_per_input_row(spark, folder):
    examples = defaultdict(list)
    packed_df = run_stage(spark, folder, "packing", EDGE_CASE_COUNTS.elements())
    for segment in packed_df.orderBy("start").collect():
        examples[segment.example_id, segment.doc_id] += np.frombuffer(
            segment.token_ids, TOKEN_DTYPE
        ).tolist()
    encode = Tokenizer.from_file(get_vocabulary_path(queries.TOKENIZER_FILE)).encode
    expected = Counter(
        (doc_id, *encode(text or "").ids, 1)
        for doc_id, text in EDGE_CASE_COUNTS.elements()
    )
    assert Counter((doc_id, *ids) for (_, doc_id), ids in examples.items()) == expected


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_produces_empty_output(spark, folder, name):
    assert run_stage(spark, folder, name, []).count() == 0


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_join_with_deduplication_shuffles_documents_once(spark, folder, how):
    docs = read_table(spark, folder, "documents")
    keys_df = checkpoint_and_cleanup(docs.select(document_key().alias("key"))).hint(
        "merge"
    )
    joined_df = join_by_key(docs, document_key(), keys_df, how, once=True)
    assert get_executed_plan(joined_df).count("Exchange") == 2

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``docs`` is the previous stage's output and ``sf_dir``
is the corpus directory. All but the last return the ``documents`` schema and drop extra columns,
regardless of their names. No stage truncates text on read, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import line_dedup, packing, queries, simhash, toxicity
from tillbook.llm.corpus import (
    DOCUMENT_COLUMNS,
    WORD_PATTERN,
    read_table,
    checkpoint_and_cleanup,
)
from tillbook.scratch import release_materialized
from tillbook.session import build_session


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labelled data in ``sf_dir``.

    Null or empty text is scored by the model's bias alone, so it is kept unless most labelled
    texts are toxic. Rows scoring exactly 0.5 are dropped. Duplicate rows get the same result.
    """
    model = queries.train_toxicity_model(spark, sf_dir)
    return toxicity.drop_toxic(docs.select(*DOCUMENT_COLUMNS), model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate three-line windows and drop documents that lose all their words as a result.

    Null or empty text passes through unchanged. The document with the lowest id (nulls first) keeps
    each window. Rows with the same id and text are treated as one document and are all kept.
    """
    deduped_df = line_dedup.remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    should_keep = (F.col("n_removed_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    return _recompute_n_chars(deduped_df.filter(should_keep))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster by word-trigram SimHash (Hamming distance <= 2) and keep each cluster's lowest id.

    Null and empty texts form one cluster, and duplicate rows collapse to one. A row with a null id
    is kept unless a row with an id has the same fingerprint. Comparison uses the previous stage's
    output, so a near-duplicate with many lines is already reduced to roughly the lines that differ.
    """
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, trim or drop documents so that each source meets its target share of words.

    Null or empty text has no words and is dropped. A null source sorts last. Duplicate rows count
    as one document, and all ties are broken by hash.
    """
    return _recompute_n_chars(
        queries.build_weighted_mix(docs.select(*DOCUMENT_COLUMNS)).documents()
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its chunks, with their token ids, into 2,048-token sequences.

    Null or empty text yields only the EOS token. Each copy or excerpt of a document has its own
    ``example_id``; chunks are keyed by (``example_id``, ``start``). Within a task, ties are broken
    by the lowest id.
    """
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate results to the checkpoint directory."""
    first_stage, *middle_stages, last_stage = (stage for _, stage in STAGES)
    docs = checkpoint_and_cleanup(
        first_stage(spark, read_table(spark, sf_dir, "documents"), sf_dir)
    )
    for stage in middle_stages:
        previous_docs = docs
        docs = checkpoint_and_cleanup(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    parser = ArgumentParser(description="Turn a corpus into packed training sequences.")
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the sequences")
    args = parser.parse_args()
    packing.assemble_sequences(run(build_session(), args.corpus)).write.parquet(
        args.out
    )


if __name__ == "__main__":
    main()

"""Shared DataFrame helpers for word splitting, document keys, spans and sampling."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.scratch import materialize
from tillbook.session import preferred_setting

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# A word is a run of characters other than ASCII whitespace.
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_path}/{name}.parquet")


def checkpoint_and_cleanup(
    df: DataFrame, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and clean up its upstream shuffle files."""
    with preferred_setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(df, options)


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def valid_text(column: str = "text") -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def is_held_out(num_folds: int, fold: int) -> Column:
    """Return true if ``doc_id`` is null or the CRC-32 of its string form assigns it to ``fold``."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(True)
    )


def document_key() -> Column:
    """Build a key that distinguishes documents even when ids are null or duplicated.

    The key sorts by ``doc_id``, nulls first.
    """
    return F.struct("doc_id", F.xxhash64("text").alias("variant"))


def _unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_by_key(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str, *, once: bool = False
) -> DataFrame:
    """Join ``lookup_df`` on its ``key`` column. Its other columns replace those of the same name.

    If ``once`` is set, ``df`` is deduplicated by key without an extra shuffle.
    """
    key_col = _unique_column_name(df, "_key")
    row_number_col = _unique_column_name(df, "_copy")
    # If the join keys differed in nullability, Spark would cast one and shuffle the rows again.
    join_key = key.cast(lookup_df.schema.toNullable()["key"].dataType)
    keyed_df = df.withColumn(key_col, join_key).drop(*lookup_df.drop("key").columns)
    if once:
        row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
        keyed_df = (
            keyed_df.withColumn(row_number_col, row_number)
            .filter(F.col(row_number_col) == 1)
            .drop(row_number_col)
        )
    return keyed_df.join(
        lookup_df.withColumnRenamed("key", key_col), key_col, how
    ).drop(key_col)


def merge_spans(spans_df: DataFrame, *keys: str) -> DataFrame:
    """Merge the half-open intervals ``[start, end)`` into an array of maximal ``spans`` per key.

    Intervals may be duplicated, adjacent or overlapping, but not strictly nested. The keys must
    identify a document, so that the array size is bounded by the document's length.
    """
    ranges = F.col("ranges")
    opening_spans = F.filter(
        ranges, lambda span, i: (i == 0) | (span["start"] > F.get(ranges, i - 1)["end"])
    )
    closing_spans = F.filter(
        ranges,
        lambda span, i: (i == F.size(ranges) - 1)
        | (F.get(ranges, i + 1)["start"] > span["end"]),
    )
    merged_spans = F.zip_with(
        opening_spans,
        closing_spans,
        lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")),
    )
    return (
        spans_df.groupBy(*keys)
        .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges"))
        .select(*keys, merged_spans.alias("spans"))
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of ``spans``, which must not overlap."""
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])


def with_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    A lambda that references a column directly would re-read it for every array element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def map_span_gaps(spans: Column, length: Column, func: Callable[..., Column]) -> Column:
    """Apply ``func(position, size)`` to each gap not covered by ``spans``. Positions are 1-based."""
    return F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], length),
        lambda start, end: func(start + 1, end - start),
    )


def sample_labelled_documents(
    docs_df: DataFrame, labels_df: DataFrame, features: Column, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents as ``order``, ``label`` and ``features``.

    ``labels_df`` has ``doc_id`` and ``label`` (0 or 1). Null labels are ignored. Duplicate ids
    resolve to the highest label and a single text. Ids are sampled and ordered by their hash, so
    the result is deterministic.
    """
    sampled_labels_df = (
        labels_df.groupBy("doc_id")
        .agg(F.max((F.col("label").cast("int") > 0).cast("int")).alias("label"))
        .dropna()
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
        .withColumn("order", F.xxhash64("doc_id"))
        .orderBy("order")
        .limit(max_rows)
    )
    labelled_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    return (
        labelled_df.select("order", "label", features.alias("features"))
        .groupBy("order", "label")
        .agg(F.max("features").alias("features"))
    )

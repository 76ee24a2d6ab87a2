"""Mix data sources to target weights, using only Spark built-in functions.

Each source's documents are concatenated in pseudorandom order and split into blocks with a fixed
number of words. Each output shard samples how many of its slots go to each source. A source's
slots are numbered across shards and mapped to block indexes by a pseudorandom permutation, which
differs per epoch. The blocks are then joined by index.

Slot counts are multinomial conditional on each source's total: slots are sampled without
replacement from the combined source quotas. Independent draws would miss a small source's target
and could exceed its limit. All randomness is hash-based, so reruns and task retries are
deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.llm.corpus import (
    WORD_PATTERN,
    join_by_key,
    merge_spans,
    checkpoint_and_cleanup,
)
from tillbook.operators.joins import join_summary
from tillbook.operators.ranking import with_overall_rank

# Running totals are split across 2**_BUCKET_BITS buckets, so no task processes a whole source.
_BUCKET_BITS = 12
_SHUFFLE_ROUNDS = 48
_PADDED_WORD_PATTERN = rf"[\x20\x09-\x0D]*{WORD_PATTERN}[\x20\x09-\x0D]*"


@dataclass(frozen=True)
class MixSettings:
    # Target word count of the mix, as a multiple of the corpus word count.
    total_share: float = 1.5
    max_epochs: int = 2
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 0


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text", "source").alias("variant"))


def _preceding_sum(value: Column, window: WindowSpec) -> Column:
    preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _with_shuffled_offsets(
    df: DataFrame, group_cols: list[str], key_cols: list[str], value: Column, seed: int
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``value`` per group, in pseudorandom order."""
    sort_hash = F.xxhash64(F.lit(seed), *key_cols)
    bucketed = df.withColumn("bucket", F.shiftright(sort_hash, 64 - _BUCKET_BITS))
    bucket_cols = [*group_cols, "bucket"]
    bucket_offset = _preceding_sum(
        F.col("total"), Window.partitionBy(*group_cols).orderBy("bucket")
    )
    bucket_totals = bucketed.groupBy(*bucket_cols).agg(F.sum(value).alias("total"))
    local_offset = _preceding_sum(
        value, Window.partitionBy(*bucket_cols).orderBy(sort_hash, *key_cols)
    )
    return bucketed.join(
        bucket_totals.select(*bucket_cols, bucket_offset.alias("base")), bucket_cols
    ).select(*df.columns, (F.col("base") + local_offset).alias("offset"))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the permutation of 0 .. ``size`` - 1 determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, CRYPTO 2012), which needs no lookup
    table and works for any size.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_no), size) - position, size)
        should_swap = F.xxhash64(key, round_no, F.greatest(position, partner)) < 0
        return F.when(should_swap, partner).otherwise(position)

    rounds = F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS))
    return F.aggregate(rounds, index.cast("long"), swap_or_not)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Weight each ``source`` by cycling through ``pattern`` in code point order, nulls last."""
    sort_order = [F.asc_nulls_last("source")]
    sources = with_overall_rank(docs.select("source").distinct(), sort_order, "place")
    weight = F.lit([float(weight) for weight in pattern])[
        (F.col("place") - 1) % len(pattern)
    ]
    return sources.select("source", weight.alias("weight"))


def _solve_words_per_weight(sources: DataFrame, settings: MixSettings) -> float:
    """Solve for words per unit of weight, redistributing the shortfall of capped sources.

    Each iteration excludes the sources capped at the previous rate, so the rate never decreases.
    """
    rate = 0.0
    prev_uncapped_weight = None
    weight = F.col("weight").cast("decimal(38,18)")
    while True:
        is_uncapped = F.col("weight") * rate < F.col("limit")
        corpus_words, capped_words, uncapped_weight = sources.agg(
            F.zeroifnull(F.sum("source_size")),
            F.zeroifnull(F.sum(F.when(~is_uncapped, F.col("limit")))),
            F.sum(F.when(is_uncapped, weight)),
        ).first()
        if not uncapped_weight or uncapped_weight == prev_uncapped_weight:
            return rate
        rate = max(
            rate,
            (corpus_words * settings.total_share - capped_words)
            / float(uncapped_weight),
        )
        prev_uncapped_weight = uncapped_weight


def _compute_source_targets(
    documents: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's number, size and ``target`` word count."""
    sizes = documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.max(F.col("weight").cast("double")).alias("weight")
    )
    allocation_cols = {
        "weight": F.greatest("weight", F.lit(0.0)),
        "limit": F.col("source_size") * settings.max_epochs,
    }
    weighted = join_summary(sizes, source_weights, ["source"]).withColumns(
        allocation_cols
    )
    sources = with_overall_rank(weighted, ["source"], "source_no")
    target = F.least(
        F.col("weight") * _solve_words_per_weight(sources, settings), "limit"
    )
    return sources.select("source", "source_no", "source_size", target.alias("target"))


def _build_blocks(
    documents: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Split documents into word spans [``start``, ``end``), each at a ``position`` in a block."""
    source_docs = join_summary(
        documents.filter(F.col("size") > 0), sources, ["source"], "inner"
    )
    block_size = settings.block_words
    offset = F.col("offset")
    size = F.col("size")
    doc_offsets = _with_shuffled_offsets(
        source_docs.select("source_no", "key", "size"),
        ["source_no"],
        ["key"],
        size,
        settings.seed,
    )
    block_range = F.sequence(
        _div(offset, block_size), _div(offset + size - 1, block_size)
    )
    start = F.col("block") * block_size - offset
    return doc_offsets.withColumn("block", F.explode(block_range)).select(
        "source_no",
        "block",
        F.greatest(-start, F.lit(0)).alias("position"),
        "key",
        F.greatest(start, F.lit(0)).alias("start"),
        F.least(start + block_size, size).alias("end"),
    )


def _count_shard_slots(
    blocks: DataFrame, quotas: DataFrame, settings: MixSettings
) -> DataFrame:
    """Count slots per shard and source, with the running total over preceding shards."""
    draw_index = F.col("epoch") * F.col("n_blocks") + F.col("block")
    draws = (
        blocks.filter(F.col("position") == 0)
        .join(quotas, "source_no")
        .withColumn("epoch", F.explode(F.lit(list(range(settings.max_epochs)))))
        .filter(draw_index < F.col("n_draws"))
        .select("source_no", draw_index.alias("ticket"))
    )
    shuffled_draws = _with_shuffled_offsets(
        draws, [], draws.columns, F.lit(1), settings.seed
    )
    shard = _div(F.col("offset"), settings.shard_blocks).alias("shard")
    first_draw = _preceding_sum(
        F.col("count"), Window.partitionBy("source_no").orderBy("shard")
    )
    return (
        shuffled_draws.groupBy(shard, "source_no")
        .count()
        .withColumn("first_draw", first_draw)
    )


def _assign_slots(
    blocks: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Assign a block and its remaining word budget to each ``slot`` of each ``shard``."""
    block_size = settings.block_words
    size = F.col("source_size")
    target_words = F.floor("target")
    n_blocks = _div(size + block_size - 1, block_size)
    quotas = sources.filter(target_words > 0).select(
        "source_no",
        "source_size",
        target_words.alias("words"),
        n_blocks.alias("n_blocks"),
        (
            _div(target_words, size) * n_blocks
            + _div(target_words % size + block_size - 1, block_size)
        ).alias("n_draws"),
    )
    draws = F.sequence("first_draw", F.col("first_draw") + F.col("count") - 1)
    position_cols = {
        "epoch": _div(F.col("draw"), F.col("n_blocks")),
        "index": F.col("draw") % F.col("n_blocks"),
        "full_blocks": _div(size, block_size),
    }
    epoch, index, full_blocks = map(F.col, position_cols)
    # Keep a source's partial block last, so the word count preceding any draw is known.
    block = F.when(
        index < full_blocks, permute_index(index, full_blocks, F.col("lot"))
    ).otherwise(index)
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("lot", "draw"), "source_no", "draw"
    )
    # A few count rows explode into many slots, so their size must not determine the parallelism.
    n_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return checkpoint_and_cleanup(
        _count_shard_slots(blocks, quotas, settings)
        .join(quotas, "source_no")
        .repartition(n_partitions, "shard")
        .withColumn("draw", F.explode(draws))
        .withColumns(position_cols)
        .withColumn("lot", F.xxhash64(F.lit(settings.seed), "source_no", epoch))
        .select(
            "shard",
            (F.row_number().over(shard_window) - 1).alias("slot"),
            "source_no",
            epoch,
            block.alias("block"),
            (F.col("words") - epoch * size - index * block_size).alias("allowed"),
        )
    )


class MixPlan:
    """A plan that assigns word spans of ``docs`` to shards, given a ``weight`` per ``source``.

    Each source contributes exactly its target, rounded down, with its last block truncated to fit.
    No word is used more than ``max_epochs`` times, and if all sources reach that limit the mix is
    smaller than requested. No single task sorts a whole source, or all sources, so each domain can
    be its own source.

    Null is a valid source. Sources with a missing, null or non-positive weight are excluded. Null
    and blank texts have no words, and long texts span multiple blocks. Ids may be null or
    duplicated; rows with the same id, source and text count as one document. There are no ties,
    as every sort order ends in a unique key. Other columns do not affect the plan, and empty input
    produces an empty mix.
    """

    def __init__(
        self, docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
    ) -> None:
        self._docs = docs
        size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast(
            "long"
        )
        self._documents = checkpoint_and_cleanup(
            docs.select(
                _document_key().alias("key"), "source", size.alias("size")
            ).distinct()
        )
        self.sources = checkpoint_and_cleanup(
            _compute_source_targets(self._documents, weights, settings)
        )
        blocks = checkpoint_and_cleanup(
            _build_blocks(self._documents, self.sources, settings)
        )
        end = F.least("end", F.col("start") + F.col("allowed") - F.col("position"))
        self.pieces = (
            _assign_slots(blocks, self.sources, settings)
            .join(blocks, ["source_no", "block"])
            .filter(F.col("position") < F.col("allowed"))
            .withColumn("end", end)
            .drop("allowed")
        )

    def words_taken(self) -> DataFrame:
        """Return each document's ``size``, words ``taken``, and source size and ``target``."""
        sampled_counts = self.pieces.groupBy("key").agg(
            F.sum(F.col("end") - F.col("start")).alias("taken")
        )
        documents = self._documents.join(sampled_counts, "key", "left").fillna(
            {"taken": 0}
        )
        return join_summary(documents, self.sources, ["source"]).select(
            "key.doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return each input row once per epoch in which it is sampled, in no particular order.

        A document that is only partly sampled in an epoch produces one row per contiguous word
        span, with that span as its ``text``.
        """
        spans = merge_spans(self.pieces, "key", "epoch").select(
            "key", F.inline("spans")
        )
        excerpt_row = F.col("row").withField("text", F.col("text"))
        return self._excerpts(spans).select(excerpt_row.alias("row")).select("row.*")

    def shards(self) -> DataFrame:
        """Return the ``text`` and ``source`` of the block in each ``slot`` of each ``shard``."""
        parts = F.sort_array(F.collect_list(F.struct("span.position", "text")))["text"]
        return (
            self._excerpts(
                self.pieces.select("key", "start", "end", "shard", "slot", "position")
            )
            .groupBy("span.shard", "span.slot", "row.source")
            .agg(F.array_join(parts, "\n\n").alias("text"))
        )

    def _excerpts(self, spans: DataFrame) -> DataFrame:
        """Return each ``span`` with its ``text`` and document ``row``, splitting each text once."""
        spans_by_doc = (
            spans.join(self._documents.select("key", "size"), "key")
            .groupBy("key")
            .agg(
                F.collect_list(F.struct(*spans.drop("key").columns)).alias("spans"),
                F.bool_and(F.col("end") - F.col("start") == F.col("size")).alias(
                    "all_whole"
                ),
            )
        )
        keyed_docs = self._docs.select(
            _document_key().alias("key"), F.struct("*").alias("row")
        )
        words = F.regexp_extract_all("row.text", F.lit(_PADDED_WORD_PATTERN), 0)

        def extract_span(span: Column) -> Column:
            start = span["start"].cast("int")
            end = span["end"].cast("int")
            span_text = F.array_join(F.slice("words", start + 1, end - start), "")
            return F.struct(
                span.alias("span"), F.coalesce(span_text, "row.text").alias("text")
            )

        return (
            join_by_key(keyed_docs, F.col("key"), spans_by_doc, "inner", once=True)
            .select("row", "spans", F.when(~F.col("all_whole"), words).alias("words"))
            .select("row", F.inline(F.transform("spans", extract_span)))
        )

"""Queries that run each operator on a folder of tables and summarise its result in a few columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import (
    importance,
    line_dedup,
    lm_scoring,
    mixing,
    packing,
    quality_knn,
    quality_rules,
    simhash,
    suffix_dedup,
    toxicity,
    url_filter,
    voronoi,
)
from tillbook.llm.chats import build_chat_examples
from tillbook.llm.corpus import total_span_length, is_held_out, read_table
from tillbook.llm.lattice import read_piece_scores
from tillbook.llm.tokens import Tokenization, get_vocabulary_path
from tillbook.llm.url_filter import ALLOW, BLOCK, UrlRule

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 1
CHAT_LIMITS = packing.SequenceLimits(tokens=8192, segments=10, loss_tokens=6144)
PIECE_VOCABULARY_FILE = "piece_bpe_32k.model"
SOURCE_WEIGHTS = (5, 2, 1)
# The held-out fold for each model, as (number of folds, fold index).
QUALITY_FOLD = (3, 1)
TOXICITY_FOLD = (5, 0)
LANGUAGE_MODEL_FOLD = (10, 0)
QUERY_ID_STEP, MATCHES = 50, 5

# Site allowlist and blocklist entries, as (verdict, host, path).
SITE_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
# Patterns blocked when no site rule matches: gambling and adult hosts, raw IP addresses, account
# and shopping pages, and non-prose file types.
BLOCKED_URL_PATTERNS = (
    *(f"*{word}**" for word in ("casino", "poker", "porn", "xxx")),
    ".[0-9]*.[0-9]*.[0-9]*.[0-9]**",
    *(f"**/{page}/**" for page in ("cart", "checkout", "login", "signup", "wp-admin")),
    *(
        f"**/*.{ext}"
        for ext in ("css", "exe", "gif", "jpg", "js", "mp[34]", "png", "zip")
    ),
)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def _load_training_labels(
    spark: SparkSession, folder: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, folder, "labels").filter(~held_out)
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _predict_held_out(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def train_toxicity_model(
    spark: SparkSession, folder: str
) -> toxicity.FactorizationMachine:
    """Train the toxicity model on a folder's labelled documents, excluding the held-out fold."""
    labels = _load_training_labels(spark, folder, "toxic", is_held_out(*TOXICITY_FOLD))
    return toxicity.fit_machine(_documents(spark, folder), labels)


def build_weighted_mix(docs: DataFrame) -> mixing.MixPlan:
    return mixing.MixPlan(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def _build_tokenization() -> Tokenization:
    return Tokenization(get_vocabulary_path(TOKENIZER_FILE), EOS_TOKEN_ID)


def _with_checksum(pieces: DataFrame) -> DataFrame:
    checksum = F.crc32("token_ids").alias("ids_crc32")
    placement_cols = (
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
    )
    return pieces.select(
        *placement_cols, "example_id", "loss_tokens", "token_ids", "prompt_mask"
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its token ids and their checksum."""
    return _with_checksum(packing.tokenize_and_pack(docs, _build_tokenization()))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    groups = simhash.group_near_duplicates(_documents(spark, folder))
    return groups.select("doc_id", fingerprint_hex, "component_id")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return pack_documents(_documents(spark, folder)).drop("token_ids", "prompt_mask")


def packed_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation's position after packing under token, segment and loss token limits."""
    examples = build_chat_examples(
        read_table(spark, folder, "conversations"), _build_tokenization()
    )
    pieces = _with_checksum(packing.pack(examples, CHAT_LIMITS))
    return pieces.withColumnRenamed("doc_id", "conv_id").drop(
        "token_ids", "prompt_mask"
    )


def neighbour_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a k-NN classifier."""
    docs = _documents(spark, folder)
    held_out = is_held_out(*QUALITY_FOLD)
    model = quality_knn.fit_neighbours(
        docs, _load_training_labels(spark, folder, "quality", held_out)
    )
    return _predict_held_out(docs, held_out, quality_knn.quality_score(spark, model))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document removal statistics from deduplicating passages of at least 200 bytes."""
    spans = F.col("removed_spans")
    return suffix_dedup.remove_repeated_passages(_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        total_span_length(spans).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding, find the top five other embeddings by quantized inner product."""
    vector = voronoi.quantize(F.col("embedding")).alias("vector")
    vectors = read_table(spark, folder, "embeddings").select("vec_id", vector)
    query_vectors = vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    return voronoi.find_top_matches(query_vectors, vectors, MATCHES)


def divergence_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and verdict against the corpus's language profiles."""
    docs = _documents(spark, folder)
    return quality_rules.evaluate_quality(
        docs, quality_rules.build_language_profiles(docs)
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate three-line windows across the corpus and return each document's remaining text."""
    cleaned = line_dedup.remove_repeated_lines(_documents(spark, folder))
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    return cleaned.select("doc_id", "n_removed_lines", n_spans, "text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    return build_weighted_mix(_documents(spark, folder)).words_taken()


def lattice_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability from word counts and from its subword lattice."""
    scores = read_piece_scores(get_vocabulary_path(PIECE_VOCABULARY_FILE))
    held_out = is_held_out(*LANGUAGE_MODEL_FOLD)
    return lm_scoring.score_documents(_documents(spark, folder), scores, held_out)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a factorization machine."""
    score = toxicity.toxicity_score(spark, train_toxicity_model(spark, folder))
    return _predict_held_out(
        _documents(spark, folder), is_held_out(*TOXICITY_FOLD), score
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching site rule, falling back to the patterns."""
    site_rules = url_filter.build_site_rules(SITE_RULES, as_written=True)
    rules = [*site_rules, *(UrlRule(glob, BLOCK) for glob in BLOCKED_URL_PATTERNS)]
    verdicts = url_filter.apply_url_rules(read_table(spark, folder, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def importance_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's importance score against the benchmark, and its rank if sampled."""
    docs = _documents(spark, folder)
    log_ratios = importance.compute_bucket_log_ratios(
        docs, read_table(spark, folder, "benchmark")
    )
    return importance.compute_sampling_scores(docs, log_ratios).drop("key")

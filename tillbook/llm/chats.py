"""Convert conversations into examples for ``packing``, with loss computed only on responses."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.corpus import checkpoint_and_cleanup
from tillbook.llm.tokens import (
    ANSWER,
    PROMPT,
    TOKEN_DTYPE,
    Tokenization,
    concat_binaries,
)
from tillbook.operators.joins import join_summary


def build_chat_examples(
    turns_df: DataFrame,
    tokenization: Tokenization,
    response_role: str = "assistant",
    max_turns: int = 64,
) -> DataFrame:
    """Build one example per conversation from ``conv_id``, ``turn``, ``role`` and ``text``.

    Each turn is encoded as a header (role, colon and newline), its text and the EOS token. The text
    and EOS token contribute to the loss if the role is ``response_role``. The example's ``doc_id``
    is the ``conv_id``.

    Long conversations are split so that no task collects an unbounded number of turns. A new
    example starts every ``max_turns`` turn numbers, and a chunk that still has more than
    ``max_turns`` rows is salted by hash across several examples.

    A null role or text is treated as empty, and a null turn as 0. Texts are never truncated. Rows
    with the same turn are ordered by role and token ids, and deduplicated if those also match.
    Other columns are ignored, and empty input produces empty output.
    """
    chunked_df = turns_df.select(
        F.col("conv_id").cast("long").alias("doc_id"),
        F.zeroifnull("turn").alias("turn"),
        "role",
        F.concat_ws("", "role", F.lit(":\n")).alias("header"),
        "text",
    ).withColumn("stretch", F.floor(F.col("turn") / max_turns))
    chunk_keys = ["doc_id", "stretch"]
    oversized_df = checkpoint_and_cleanup(
        chunked_df.groupBy(*chunk_keys).count().filter(F.col("count") > max_turns)
    )
    tokenized_df = replace(tokenization, prompt="header").examples(
        chunked_df, "stretch", "turn", "role"
    )

    body_mask_value = F.when(F.col("role") == response_role, ANSWER).otherwise(PROMPT)
    mask = F.rpad(
        "prompt_mask",
        (F.length("token_ids") / TOKEN_DTYPE.itemsize).cast("int"),
        body_mask_value,
    )
    turn = F.struct("turn", "role", "token_ids", mask.alias("prompt_mask"))
    salt = F.pmod(F.xxhash64("turn", "token_ids"), F.ceil(F.col("count") / max_turns))
    return (
        join_summary(tokenized_df, oversized_df, chunk_keys)
        .groupBy(*chunk_keys, salt.alias("share"))
        .agg(F.sort_array(F.collect_set(turn)).alias("turns"))
        .select(
            "doc_id",
            concat_binaries(F.col("turns.token_ids")).alias("token_ids"),
            concat_binaries(F.col("turns.prompt_mask")).alias("prompt_mask"),
        )
    )

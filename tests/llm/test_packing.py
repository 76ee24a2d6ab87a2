"""Test that tokenization and packing preserve all tokens and respect sequence limits."""

from collections import defaultdict
from dataclasses import asdict, astuple, replace
from operator import le, mul, sub
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.builders import to_sorted_tuples
from tests.llm.made_up import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tillbook.llm import queries
from tillbook.llm.chats import build_chat_examples
from tillbook.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_bins,
    pack,
    tokenize_and_pack,
)
from tillbook.llm.tokens import TOKEN_DTYPE, Encoder, Tokenization, get_vocabulary_path

EDGE_CASE_FRAGMENTS = [
    *" \n\t  \x85\x1c.,'<|1aÉß茶",
    "  ",
    ".\n",
    "'s",
    "word",
    " word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return get_vocabulary_path("byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_ways(request):
    tokenizer_json = Path(get_vocabulary_path(request.param)).read_text("utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def ids_of(binary):
    return np.frombuffer(binary, TOKEN_DTYPE).tolist()


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join)
        | st.text(),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_tokenization(both_ways, texts):
    encoder, tokenizer = both_ways
    actual = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert list(map(ids_of, actual)) == [
        reference_token_ids(tokenizer, text) for text in texts
    ]


def test_dot_product_heuristic_pairs_complementary_examples():
    long_prompt, long_answer = (6, 1, 1), (4, 1, 4)
    demands = np.array([long_prompt, (4, 1, 1), long_answer, (6, 1, 4)])
    # Packing by length alone would put the first two in one bin and the last two in separate bins.
    assert sorted(map(sorted, pack_bins(demands, np.array([10, 4, 5])))) == [
        [0, 2],
        [1, 3],
    ]


def assert_within_limits(segments, limits):
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sum(
            previous.length for previous in sequences[segment.sequence_id]
        )
        sequences[segment.sequence_id].append(segment)
    for sequence in sequences.values():
        assert len(sequence) <= limits.segments
        assert sum(segment.length for segment in sequence) <= limits.tokens
        assert sum(segment.loss_tokens for segment in sequence) <= limits.loss_tokens
    return len(sequences)


def test_packs_each_token_exactly_once_with_low_padding(spark, path):
    rows = [*((i, generate_text(i, i * 7 % 500)) for i in range(300)), *EDGE_CASE_ROWS]
    segments = tokenize_and_pack(
        documents(spark, rows), Tokenization(path, 1), pool_size=64
    ).collect()

    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = [*reference_token_ids(tokenizer, text), 1]
        expected += [
            (doc_id, i, len(ids), ids[i : i + 2048]) for i in range(0, len(ids), 2048)
        ]
    actual = [(s.doc_id, s.start, s.doc_tokens, ids_of(s.token_ids)) for s in segments]
    assert sort_rows(actual) == sort_rows(expected)
    assert len({(segment.example_id, segment.start) for segment in segments}) == len(
        segments
    )
    assert len({segment.example_id for segment in segments}) == len(rows)
    assert sum(
        segment.length for segment in segments
    ) > 0.98 * 2048 * assert_within_limits(segments, SequenceLimits())


def test_instruction_packing_respects_limits_and_excludes_prompts_from_loss(
    spark, path
):
    # The prompts and answers are synthetic.
    rows = [
        (i, generate_text(i, i % 9), generate_text(-i, i * 5 % 45) or None)
        for i in range(200)
    ]
    chats_df = spark.createDataFrame(rows, "doc_id long, text string, question string")
    limits = SequenceLimits(tokens=64, segments=3, loss_tokens=12)
    packed_df = pack(
        Tokenization(path, 1, prompt="question").examples(chats_df), limits
    )
    segments = packed_df.collect()
    tokenizer = Tokenizer.from_file(path)
    assert_within_limits(segments, limits)

    answers = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment.start):
        answers[segment.doc_id] += ids_of(segment.token_ids)[
            segment.length - segment.loss_tokens :
        ]
    assert answers == {
        i: [*reference_token_ids(tokenizer, text), 1] for i, text, _ in rows
    }

    sequences = {
        row.sequence_id: ids_of(row.token_ids)
        for row in assemble_sequences(packed_df).collect()
    }
    for segment in segments:
        ids_from_offset = sequences[segment.sequence_id][segment.offset :]
        assert ids_from_offset[: segment.length] == ids_of(segment.token_ids)


def test_packing_breaks_ties_independently_of_row_order(spark):
    rows = [(i, bytes(12), None) for i in range(6)] + [(9, None, b"")]
    for input_rows in (rows, rows[::-1]):
        examples_df = spark.createDataFrame(
            input_rows, "doc_id int, token_ids binary, prompt_mask binary"
        )
        packed_df = pack(examples_df.coalesce(1), SequenceLimits(tokens=7))
        assert to_sorted_tuples(packed_df, "doc_id", "sequence_id") == [
            (i, i // 2) for i in range(6)
        ]


def test_repacks_partial_sequences_across_small_partitions(spark, path):
    docs = documents(
        spark, [(i, generate_text(i, 40 + i)) for i in range(120)]
    ).repartition(24)
    segments = tokenize_and_pack(docs, Tokenization(path, 1)).collect()
    assert len({segment.example_id >> 32 for segment in segments}) == 24
    assert assert_within_limits(segments, SequenceLimits()) == -(
        -sum(segment.length for segment in segments) // 2048
    )


def reference_chat_tokens(tokenizer, turns):
    """Return the token IDs and prompt mask for a sequence of (role, text) turns."""
    labeled_tokens = []
    for role, text in turns:
        labeled_tokens += [
            (token, True)
            for token in reference_token_ids(tokenizer, f"{role or ''}:\n")
        ]
        labeled_tokens += [
            (token, role != "assistant")
            for token in [*reference_token_ids(tokenizer, text), 1]
        ]
    return tuple(map(list, zip(*labeled_tokens)))


def reference_bin_packing(demands, capacity):
    totals = [sum(column) for column in zip(*demands.values())]
    weights = [total / size**3 for total, size in zip(totals, capacity)]
    unassigned = sorted(demands, key=lambda key: (demands[key], key))
    bins = []
    while unassigned:
        free_capacity, bin_items = capacity, []
        while candidates := [
            key for key in unassigned if all(map(le, demands[key], free_capacity))
        ]:
            weighted_capacity = list(map(mul, weights, free_capacity))
            bin_items.append(
                max(
                    candidates,
                    key=lambda key: sum(map(mul, demands[key], weighted_capacity)),
                )
            )
            unassigned.remove(bin_items[-1])
            free_capacity = tuple(map(sub, free_capacity, demands[bin_items[-1]]))
        bins.append(bin_items)
    return bins


def test_conversation_packing_matches_reference_with_all_limits_binding(
    spark, path, sample_dir
):
    chats = defaultdict(list)
    tokenizer = Tokenizer.from_file(path)
    for row in (
        pq.read_table(f"{sample_dir}/conversations.parquet").sort_by("turn").to_pylist()
    ):
        chats[row["conv_id"]].append((row["role"], row["text"]))
    segments = queries.packed_conversations(spark, sample_dir).collect()
    limits = queries.CHAT_LIMITS
    assert_within_limits(segments, limits)

    sequences = defaultdict(list)
    end_offsets = dict.fromkeys(chats, 0)
    for segment in sorted(segments, key=lambda segment: segment.start):
        ids, is_prompt = reference_chat_tokens(tokenizer, chats[segment.conv_id])
        span = slice(end_offsets[segment.conv_id], segment.start + segment.length)
        assert segment.ids_crc32 == crc32(np.array(ids[span], TOKEN_DTYPE))
        assert (segment.loss_tokens, segment.doc_tokens) == (
            is_prompt[span].count(False),
            len(ids),
        )
        end_offsets[segment.conv_id] = span.stop
    assert end_offsets == {segment.conv_id: segment.doc_tokens for segment in segments}

    for segment in sorted(segments, key=lambda segment: segment.offset):
        sequences[segment.sequence_id].append((segment.conv_id, segment.start))
    demands = {(s.conv_id, s.start): (s.length, 1, s.loss_tokens) for s in segments}
    assert sorted(sequences.values()) == sorted(
        reference_bin_packing(demands, astuple(limits))
    )
    for dim, (name, limit) in enumerate(asdict(limits).items()):
        relaxed_bins = reference_bin_packing(
            demands, astuple(replace(limits, **{name: 10**6}))
        )
        assert (
            max(
                sum(demands[key][dim] for key in bin_items)
                for bin_items in relaxed_bins
            )
            > limit
        )


def test_chat_examples_handle_edge_case_turns_and_split_long_conversations(spark, path):
    # The turns are synthetic.
    edge_case_turns = [
        (1, 2, "assistant", None),
        (1, None, None, "Hi"),
        (1, 1, "user", generate_text(1, 9000)),
    ]
    long_chat = [(2, i, "user", str(i)) for i in range(40)]
    tied_turns = [(3, i % 2, "user", str(i)) for i in range(40)]
    rows = [*edge_case_turns, *edge_case_turns, *long_chat, *tied_turns]
    turns_df = spark.createDataFrame(
        rows, "conv_id int, turn int, role string, text string"
    )
    turns_df = turns_df.withColumns(
        dict.fromkeys(("doc_id", "count", "header", "stretch"), turns_df.role)
    )
    examples = defaultdict(list)
    for row in build_chat_examples(
        turns_df, Tokenization(path, 1), max_turns=8
    ).collect():
        examples[row.doc_id].append(
            (ids_of(row.token_ids), list(map(bool, row.prompt_mask)))
        )

    tokenizer = Tokenizer.from_file(path)
    assert examples[1] == [
        reference_chat_tokens(tokenizer, [edge_case_turns[n][2:] for n in (1, 2, 0)])
    ]
    chunks = (
        [row[2:] for row in long_chat[start : start + 8]] for start in range(0, 40, 8)
    )
    assert sorted(examples[2]) == sorted(
        reference_chat_tokens(tokenizer, chunk) for chunk in chunks
    )
    expected_ids, _ = reference_chat_tokens(tokenizer, [row[2:] for row in tied_turns])
    assert len(examples[3]) == 5
    assert sorted(token for ids, _ in examples[3] for token in ids) == sorted(
        expected_ids
    )

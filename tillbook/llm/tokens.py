"""Tokenize texts into training examples.

Token ids are serialised as binary, four little-endian bytes each, which Spark transfers much faster
than arrays. A *prompt mask* has one byte for each of an example's leading tokens: 1 if the token is
excluded from the loss, otherwise 0. All tokens past the end of the mask contribute to the loss.
"""

from __future__ import annotations

import codecs
import os
import re
import string
import struct
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillbook.llm.batches import binary_array, to_byte_buffer, slices
from tillbook.llm.corpus import valid_text

Batches = Iterator[pa.RecordBatch]

TOKEN_DTYPE = np.dtype("<u4")
PROMPT, ANSWER = b"\x01", b"\x00"

_MAX_CACHED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 32
# Words of Latin and Cyrillic letters need no further pre-tokenization and go straight to the model.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+")
# Possible lead bytes of whitespace characters in UTF-8.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
_WORD_END_BYTES = f"{string.punctuation}\n".encode()


def get_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(folder) / name)


def concat_binaries(binaries: Column) -> Column:
    return F.aggregate(binaries, F.lit(b""), lambda acc, part: F.concat(acc, part))


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _serialise_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordTokenCache(dict):
    """Bounded cache of byte-level BPE token ids by word. Only short words are cached."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._encode = tokenizer.encode
        self._merge = tokenizer.model.tokenize
        # The model maps printable bytes to themselves and the rest, in order, to U+0100 onwards.
        alphabet = ByteLevel.alphabet()
        placeholders = map(chr, count(0x100))
        self._symbols = "".join(
            c if c in alphabet else next(placeholders) for c in map(chr, range(256))
        )

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if _PLAIN_WORD_PATTERN.fullmatch(text):
            symbols, _ = codecs.charmap_decode(word, "strict", self._symbols)
            ids = _serialise_ids([token.id for token in self._merge(symbols)])
        else:
            ids = _serialise_ids(self._encode(text, add_special_tokens=False).ids)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def make_room(self) -> None:
        """Evict the newest entries over the size limit. Words seen first tend to be frequent."""
        for _ in range(len(self) - _MAX_CACHED_WORDS):
            self.popitem()


class Encoder:
    """Encode texts as token ids using a ``tokenizers`` definition, without adding special tokens.

    Plain byte-level BPE never merges across word boundaries, so such tokenizers are called once per
    distinct word, which is several times faster. All other tokenizers encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and not any(
                t.lstrip or t.rstrip or t.single_word or " " in t.content
                for t in added_tokens
            )
        )
        special_tokens = [token.content.encode() for token in added_tokens]
        self._opens_word = ~_build_byte_mask(
            _WHITESPACE_LEAD_BYTES + bytes(token[0] for token in special_tokens)
        )
        self._is_letter = _build_byte_mask(string.ascii_letters.encode())
        self._follows_word = _build_byte_mask(_WORD_END_BYTES) & ~_build_byte_mask(
            b"".join(special_tokens)
        )
        self._word_ids = _WordTokenCache(tokenizer)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids as binary."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch(
                texts.to_pylist(), add_special_tokens=False
            )
            return pa.array(
                [_serialise_ids(encoding.ids) for encoding in encodings],
                pa.large_binary(),
            )
        data, offsets = to_byte_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & self._opens_word.take(data[1:])
        is_boundary[offsets - 1] = False
        is_boundary[1:-1] |= self._is_letter.take(data[:-1]) & self._follows_word.take(
            data[1:]
        )
        line_starts = (
            np.flatnonzero((data[:-2] == ord(".")) & (data[1:-1] == ord("\n"))) + 2
        )
        is_boundary[line_starts] |= self._opens_word.take(data[line_starts])
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        word_ids = pa.array(
            [self._word_ids[word] for word in distinct_words], pa.large_binary()
        )
        self._word_ids.make_room()
        ids, id_offsets = to_byte_buffer(word_ids.take(words.indices))
        return binary_array(ids, id_offsets[np.searchsorted(word_offsets, offsets)])


@dataclass(frozen=True)
class Tokenization:
    """Configuration for converting rows into training examples.

    An example consists of the token ids of the ``prompt`` column, if set, followed by those of
    ``text`` and then ``end_id``. Prompt tokens are excluded from the loss. The tokenizer file at
    ``path`` only needs to be readable on the driver.
    """

    path: str
    end_id: int
    prompt: str | None = None

    def texts(self, docs: DataFrame, *passthrough_cols: str) -> DataFrame:
        prompt = valid_text(self.prompt) if self.prompt else F.lit("")
        doc_id = F.col("doc_id").cast("long")
        return docs.select(
            doc_id,
            *passthrough_cols,
            prompt.alias("prompt"),
            valid_text().alias("text"),
        )

    def task(self, spark: SparkSession) -> Callable[[Batches], Batches]:
        """Return a function that encodes batches of ``texts`` into batches of ``examples``."""
        broadcast_definition = spark.sparkContext.broadcast(
            Path(self.path).read_text("utf-8")
        )
        end_bytes = _serialise_ids([self.end_id])

        def encode(batches: Batches) -> Batches:
            # Spark allocates one core per task.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            encoder = Encoder(broadcast_definition.value)
            end_token, separator = (
                pa.scalar(value, pa.large_binary()) for value in (end_bytes, b"")
            )
            for batch in batches:
                for chunk in (
                    batch[rows] for rows in slices(batch["prompt"], batch["text"])
                ):
                    prompt_ids = encoder.encode(chunk["prompt"])
                    text_ids = encoder.encode(chunk["text"])
                    ids = pc.binary_join_element_wise(
                        prompt_ids, text_ids, end_token, separator
                    )
                    prompt_lengths = pc.divide(
                        pc.binary_length(prompt_ids), TOKEN_DTYPE.itemsize
                    )
                    yield (
                        chunk.drop_columns(["prompt", "text"])
                        .append_column("token_ids", ids.cast(pa.binary()))
                        .append_column(
                            "prompt_mask", pc.binary_repeat(PROMPT, prompt_lengths)
                        )
                    )

        return encode

    def examples(self, docs: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``doc_id``, ``passthrough_cols``, ``token_ids`` and ``prompt_mask`` for each row.

        Null texts are treated as empty and yield only the end id. Texts are never truncated. Null
        ids and duplicate rows are preserved, other columns are ignored, and empty input produces
        empty output.
        """
        texts = self.texts(docs, *passthrough_cols)
        token_columns = dict.fromkeys(
            ("token_ids", "prompt_mask"), F.lit(None).cast("binary")
        )
        schema = texts.drop("prompt", "text").withColumns(token_columns).schema
        return texts.mapInArrow(self.task(docs.sparkSession), schema)

"""Builders for small test corpora. All texts, insults and labels are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMON_WORDS = "the of and to in is that it for was".split()
RARE_WORDS = [
    "".join(syllables)
    for syllables in product("ba ké lo mi nu ra sö ti ve zo".split(), repeat=3)
]

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMN_NAMES = (
    "key _key _copy row start end size score label order count word words lines spans data text_ "
    "fingerprint held_out removed_spans n_removed_lines verdict prompt offset bucket a.b "
    "rank weight n form root host path rule"
).split()


def generate_text(seed: object, n_words: int = 60, per_line: int = 12) -> str:
    rng = Random(str(seed))
    words = [rng.choice(rng.choice((COMMON_WORDS, RARE_WORDS))) for _ in range(n_words)]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, n_words, per_line)
    )


# (doc_id, text): nulls, blanks, unusual whitespace, very long texts, and duplicate rows and ids.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\v\f "),
    (904, "one"),
    (905, "Ünï cÖde no-break\x1cseparator \U0001f375 \x00 <|endoftext|>  \n\n end "),
    (906, generate_text("over a megabyte", 200_000)),
    (907, "x" * 30_000),
    (908, generate_text("twice")),
    (908, generate_text("twice")),
    (909, generate_text("one text")),
    (909, generate_text("another text")),
    (None, generate_text("no id")),
    (-5, generate_text("negative id")),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], clashing: bool = True
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) tuples with optional lang and source.

    If ``clashing`` is true, add the ``COLLIDING_COLUMN_NAMES`` columns to test name collisions.
    """
    padded_rows = [(*row, None, None)[:4] for row in rows]
    docs = spark.createDataFrame(
        padded_rows, "doc_id long, text string, lang string, source string"
    )
    extra_columns = [
        F.lit("extra").alias(name) for name in COLLIDING_COLUMN_NAMES if clashing
    ]
    return docs.select(
        "*", F.length("text").cast("long").alias("n_chars"), *extra_columns
    )


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def split_text_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, matching ``tests.builders.to_sorted_tuples``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])

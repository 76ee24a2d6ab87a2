"""Predict categories for product names missing from the mapping sheet.

The model is a decision list (Yarowsky, ACL 1994). Each character n-gram in the mapped names becomes
a rule for its most frequent category, and a name is classified by its highest-confidence rule. This
works well when one word in a name identifies the product type and the rest are uninformative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.menu import UNCATEGORISED, Menu
from tillbook.scratch import materialize

# Sheet rows whose row number is a multiple of this value are held out as the test set.
HOLD_OUT_EVERY = 5

_NGRAM_LENGTH = 4

# Additive smoothing: the total pseudocount per rule, split evenly across categories.
_SMOOTHING = 0.5


def _extract_char_ngrams(name_col: str) -> Column:
    """Extract character n-grams from each word. Most are unaffected by a typo or suffix.

    Every name also gets the empty n-gram, which makes the most common category the fallback rule.
    """

    def extract_from_word(word: Column) -> Column:
        padded = F.concat(F.lit(" "), word, F.lit(" "))
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(padded) - _NGRAM_LENGTH + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda start: F.substring(padded, start, _NGRAM_LENGTH)
        )

    words = F.split(F.lower(F.upper(name_col)), " ")
    return F.array_union(F.flatten(F.transform(words, extract_from_word)), F.lit([""]))


def get_labelled_names(lines: DataFrame, menu: Menu) -> DataFrame:
    """Return all cleaned names from sales or the sheet, with the sheet's ``label`` and a ``split``."""
    raw_names = lines.select("product").distinct()
    sold_names = raw_names.select(menu.rules.lookup_name("product").alias("name"))
    label = F.nullif(F.col("category"), F.lit(UNCATEGORISED))
    split = (
        F.when(label.isNull(), "unlabelled")
        .when(F.col("row_no") % HOLD_OUT_EVERY == 0, "test")
        .otherwise("train")
    )
    names = sold_names.distinct().join(
        menu.first_entries("lookup_name"), "name", "full"
    )
    return names.select("name", label.alias("label"), split.alias("split"))


def predict_categories(names: DataFrame) -> DataFrame:
    """Add a ``predicted`` label and its ``confidence``, fitting on the training split only."""
    names = materialize(names).filter(F.col("name") != "")
    is_train = F.col("split") == "train"
    ngrams = names.withColumn("gram", F.explode(_extract_char_ngrams("name")))
    ngram_counts = (
        ngrams.filter(is_train)
        .groupBy("gram", "label")
        .count()
        .groupBy("gram")
        .agg(
            F.max(F.struct("count", "label")).alias("top"), F.sum("count").alias("seen")
        )
    )
    label_count = names.filter(is_train).agg(F.count_distinct("label")).scalar()
    smoothed_count = F.col("top.count") + F.try_divide(F.lit(_SMOOTHING), label_count)
    confidence = smoothed_count / (F.col("seen") + _SMOOTHING)
    rule = F.struct(
        confidence.alias("confidence"), F.col("top.label").alias("predicted")
    )
    return (
        ngrams.join(ngram_counts.select("gram", rule.alias("rule")), "gram", "left")
        .groupBy(*names.columns)
        .agg(F.max("rule").alias("rule"))
        .select(*names.columns, "rule.predicted", "rule.confidence")
    )

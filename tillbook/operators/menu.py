"""Map raw till product names to product attributes using the product sheet and naming rules."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillbook.functions import text
from tillbook.functions.display import display_name
from tillbook.schemas import PRODUCT_SHEET, STRING, make_struct
from tillbook.scratch import materialize

log = logging.getLogger(__name__)

DRINK = "Drink"
FOODS = ("Food", "Dessert")
TOPPING = "Toppings & Modifiers"
UNCATEGORISED = "Uncategorised"
OTHER = ("Other", "Miscellaneous")
PLAIN_VARIANT = "no balls"

REQUIRED_SHEET_COLUMNS = ("product_ru", "category", "subcategory", "product")
SHEET_ATTRIBUTES = ("category", "subcategory", "product_en", "variant", "featured")

_KEYWORD_SCHEMA = make_struct(phrase=STRING, category=STRING, subcategory=STRING)

MAX_BROADCAST_BYTES = 64 * 2**20
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class Keyword:
    phrase: str
    category: str | None
    subcategory: str | None
    for_baskets: bool = True


@dataclass(frozen=True)
class NameRules:
    """Phrases for parsing product names. All are matched literally and case-insensitively."""

    suffixes: tuple[str, ...] = ()
    write_offs: tuple[str, ...] = ()
    free_options: tuple[str, ...] = ()
    keywords: tuple[Keyword, ...] = ()

    @classmethod
    def from_table(cls, product_rules: DataFrame) -> NameRules:
        """Collect the manually maintained rules table, which does not grow with sales volume."""
        rules = sorted(product_rules.collect(), key=lambda rule: rule.rule_no)

        def get_phrases(kind: str) -> tuple[str, ...]:
            return tuple(rule.phrase for rule in rules if rule.kind == kind)

        keywords = tuple(
            Keyword(rule.phrase, rule.category, rule.subcategory, rule.for_baskets)
            for rule in rules
            if rule.kind == "keyword"
        )
        return cls(
            get_phrases("suffix"),
            get_phrases("write_off"),
            get_phrases("modifier"),
            keywords,
        )

    def for_baskets(self) -> NameRules:
        return replace(self, keywords=tuple(k for k in self.keywords if k.for_baskets))

    def base_name(self, product: Column | str) -> Column:
        """Return the trimmed name without variant suffixes."""
        return text.remove_phrases(product, self.suffixes)

    def lookup_name(self, product: Column | str) -> Column:
        """Return the ``base_name`` with whitespace normalised."""
        return self.base_name(text.collapse(product))

    def is_product(self, product: Column | str) -> Column:
        """Check that the name is neither a write-off nor a free option; null for a null name."""
        normalised = text.collapse(product)
        return ~text.contains_any(normalised, self.write_offs) & ~text.equals_any(
            normalised, self.free_options
        )

    def guess(self, name: Column | str) -> Column:
        """Return the category and subcategory of the first matching keyword, as a struct."""
        records = [
            asdict(keyword) | {"phrase": keyword.phrase.lower()}
            for keyword in self.keywords
        ]
        # The empty phrase matches every name, so it acts as the fallback.
        records.append(asdict(Keyword("", *OTHER)))
        keywords = F.from_json(F.lit(json.dumps(records)), ArrayType(_KEYWORD_SCHEMA))
        matches = F.filter(
            keywords, lambda keyword: F.lower(name).contains(keyword["phrase"])
        )
        return F.coalesce(F.get(matches, 0), F.element_at(keywords, -1)).dropFields(
            "phrase"
        )


def _conform_sheet_schema(sheet: DataFrame) -> DataFrame:
    """Conform the sheet to ``PRODUCT_SHEET``. Return no rows if a required column is missing."""
    missing = [name for name in REQUIRED_SHEET_COLUMNS if name not in sheet.columns]
    if missing:
        log.warning("The product sheet lacks %s and is ignored.", ", ".join(missing))
        sheet = sheet.limit(0)
    columns = {name: F.lit(None) for name in PRODUCT_SHEET.names} | {
        "status": F.lit("mapped")
    }
    columns |= {
        name: F.col(name) for name in PRODUCT_SHEET.names if name in sheet.columns
    }
    # Spreadsheets export integers as "1.0" when the column has empty cells.
    columns["featured"] = columns["featured"].try_cast("double")
    typed_cols = [
        columns[field.name].try_cast(field.dataType) for field in PRODUCT_SHEET
    ]
    return sheet.select(*typed_cols).toDF(*PRODUCT_SHEET.names)


class Menu:
    """The mapped rows of the product sheet together with the naming rules."""

    def __init__(self, sheet: DataFrame, rules: NameRules) -> None:
        self.rules = rules
        self.entries = (
            _conform_sheet_schema(sheet)
            .filter(F.col("status") == "mapped")
            .select(
                "row_no",
                F.col("product_ru").alias("product"),
                "category",
                "subcategory",
                F.col("product").alias("product_en"),
                "variant",
                F.zeroifnull("featured").alias("featured"),
                rules.lookup_name("product_ru").alias("lookup_name"),
            )
        )

    def first_entries(self, key: str) -> DataFrame:
        """Return the first row per ``key``, aliased as ``name``, so joins never duplicate lines."""
        first_entry = F.min(F.struct("row_no", *SHEET_ATTRIBUTES))
        grouped = self.entries.filter(F.col(key).isNotNull()).groupBy(
            F.col(key).alias("name")
        )
        return grouped.agg(first_entry.alias("first")).select("name", "first.*")

    def hierarchy(self) -> DataFrame:
        """Build the product dimension from the entries.

        Empty strings become null, and ``is_primary`` flags the first row per lookup name.
        """
        string_cols = ("product", "category", "subcategory", "product_en", "variant")
        cleaned_cols = {name: F.nullif(F.col(name), F.lit("")) for name in string_cols}
        cleaned_cols["lookup_name"] = F.when(
            F.col("product") != "", F.col("lookup_name")
        )
        entries = self.entries.withColumns(cleaned_cols)
        first_rows = entries.groupBy("lookup_name").agg(
            F.min("row_no").alias("first_row")
        )
        return entries.join(first_rows, "lookup_name", "left").select(
            *entries.columns,
            F.col("row_no").eqNullSafe(F.col("first_row")).alias("is_primary"),
        )

    def describe(self, df: DataFrame, for_baskets: bool = False) -> DataFrame:
        """Look up ``product`` with the lenient matching used by the weekly report.

        Adds ``is_product``, ``name`` and the sheet attributes. Whitespace and suffixes are
        normalised on both sides. If the sheet has no category, it is inferred from name keywords.
        """
        rules = self.rules.for_baskets() if for_baskets else self.rules
        joined = df.withColumns(
            {
                "is_product": rules.is_product("product"),
                "name": rules.lookup_name("product"),
            }
        ).join(self.first_entries("lookup_name"), "name", "left")

        name = F.col("name")
        is_categorised = F.col("category") != UNCATEGORISED
        category_struct = F.when(
            is_categorised, F.struct("category", "subcategory")
        ).otherwise(rules.guess(name))
        implied_variant = F.when(name != F.col("product"), PLAIN_VARIANT).otherwise("")
        attributes = {
            "category": F.col("place.category"),
            "subcategory": F.col("place.subcategory"),
            "product_en": F.coalesce(F.when(is_categorised, F.col("product_en")), name),
            "variant": F.coalesce(
                F.nullif(F.col("variant"), F.lit("")), implied_variant
            ),
            "featured": F.zeroifnull("featured"),
        }
        return (
            joined.withColumn("place", category_struct)
            .withColumns(attributes)
            .drop("place")
        )

    def describe_strictly(self, df: DataFrame) -> DataFrame:
        """Look up ``product`` with the monthly report's strict matching, to expose unmapped names.

        The name must match the sheet exactly, and no category is inferred.
        """
        trimmed = text.trim("product")
        is_write_off = text.starts_with_any(trimmed, self.rules.write_offs)
        is_product = ~(is_write_off | text.equals_any(trimmed, self.rules.free_options))
        return (
            df.withColumns(
                {"is_product": is_product, "name": self.rules.base_name("product")}
            )
            .join(self.first_entries("product"), "name", "left")
            .fillna(
                {"category": UNCATEGORISED, "subcategory": UNCATEGORISED, "featured": 0}
            )
            .withColumn("product_en", F.coalesce("product_en", "name"))
        )


def with_product_attributes(
    lines: DataFrame,
    enrich: Callable[[DataFrame], DataFrame],
    *attributes: str,
    products: DataFrame | None = None,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add ``attributes`` that ``enrich`` derives from ``product``, without shuffling the lines.

    Pattern matching costs far more than a lookup, so each distinct name is enriched once and the
    result is broadcast. If it exceeds ``max_broadcast_bytes``, each line is enriched directly. Pass
    ``products``, a table covering every product in the lines, to avoid scanning them for names.
    """
    observation = Observation()
    distinct_products = (
        (lines if products is None else products).select("product").distinct()
    )
    lookup = enrich(distinct_products).select("product", *attributes)
    row_bytes = F.octet_length(F.concat_ws("", *lookup.columns)) + _ROW_OVERHEAD_BYTES
    lookup = materialize(lookup.observe(observation, F.sum(row_bytes).alias("bytes")))
    if (observation.get["bytes"] or 0) > max_broadcast_bytes:
        return enrich(lines).select(*lines.columns, *attributes)
    return lines.join(F.broadcast(lookup), "product", "left").select(
        *lines.columns, *attributes
    )


def enrich_lines(lines: DataFrame, menu: Menu) -> DataFrame:
    """Filter to product lines and add the normalised name, category and English name."""
    line_cols = ("datetime", "store_name", "order_number", "product", "qty", "revenue")
    return (
        with_product_attributes(
            lines, menu.describe, "is_product", "name", *SHEET_ATTRIBUTES
        )
        .filter("is_product")
        .select(
            *line_cols, "name", *SHEET_ATTRIBUTES, display_name().alias("display_name")
        )
    )

"""Read and parse till service responses, landed as one JSON body per page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillbook.schemas import (
    DOUBLE,
    BOOLEAN,
    LONG,
    ORDER_FIELDS,
    ORDER_PAGES,
    STRING,
    make_struct,
)

FETCH_KEY = ("point_id", "sales_day", "fetched_at")
PAGE_KEY = (*FETCH_KEY, "page_no")

# The service's field names, in the same order as the typed fields in ``tillbook.schemas``.
_PRICED_ITEM_FIELDS = {
    "Name": STRING,
    "Quantity": DOUBLE,
    "CatalogPrice": DOUBLE,
    "CheckDiscount": DOUBLE,
    "TotalDiscount": DOUBLE,
}
_PAYMENT_SCHEMA = make_struct(
    KKTNumber=STRING,
    BankSum=DOUBLE,
    PayBank=DOUBLE,
    CashSum=DOUBLE,
    PayCash=DOUBLE,
    Nonfiscal=BOOLEAN,
)
_ITEM_SCHEMA = make_struct(
    **_PRICED_ITEM_FIELDS,
    Positions=ArrayType(make_struct(**_PRICED_ITEM_FIELDS, IsModifier=BOOLEAN)),
)
_ORDER_SCHEMA = make_struct(
    Number=LONG,
    DateWTZ=STRING,
    CustomerName=STRING,
    Deleted=BOOLEAN,
    Return=BOOLEAN,
    Payments=ArrayType(_PAYMENT_SCHEMA),
    SaleNomenclatures=ArrayType(_ITEM_SCHEMA),
)

# Minimal schema for a page and its trailing sentinel, independent of the field types in its orders.
_SENTINEL_FIELD = "seal of the body"
_PAGE_SUMMARY_SCHEMA = make_struct(
    orders=ArrayType(STRING),
    outcome=make_struct(hasMore=BOOLEAN),
    **{_SENTINEL_FIELD: LONG},
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw responses, one per file, into the ``order_pages`` schema.

    Files are stored under ``point_id=<id>/sales_day=<date>/fetched_at=<time>/page_no=<number>/``,
    with colons in the timestamp encoded as ``%3A``.
    """
    pages_df = spark.read.schema(ORDER_PAGES).text(path, wholetext=True)
    return pages_df.select(*ORDER_PAGES.names)


def _validate_page_json(pages_df: DataFrame) -> DataFrame:
    """Validate syntax only: a body is valid if it is exactly one JSON object.

    Spark's parser ignores anything after the first value. To detect trailing content, the body is
    wrapped in an array and followed by a sentinel, which must parse as the second and last element.
    The sentinel is a hash of the body, so the body cannot spoof it.
    """
    body_hash = F.xxhash64("body")
    wrapped_json = F.concat(
        F.lit("["),
        "body",
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        body_hash.cast("string"),
        F.lit("}]"),
    )
    page = F.get("entries", 0)
    sentinel = F.get("entries", 1)
    has_sentinel = (F.array_size("entries") == 2) & (
        sentinel[_SENTINEL_FIELD] == body_hash
    )
    is_valid = (F.col("body").rlike(r"\A\s*\{") & has_sentinel).eqNullSafe(True)
    order_count = F.zeroifnull(F.when(is_valid, F.array_size(page["orders"])))
    has_more = (order_count > 0) & page["outcome"]["hasMore"]
    entries = F.from_json(
        wrapped_json, ArrayType(_PAGE_SUMMARY_SCHEMA), _STRICT_JSON_OPTIONS
    )
    return pages_df.withColumn("entries", entries).select(
        *PAGE_KEY,
        "body",
        is_valid.alias("is_good"),
        order_count.alias("order_count"),
        has_more.eqNullSafe(True).alias("has_more"),
    )


def summarize_pages(pages_df: DataFrame) -> DataFrame:
    """Return each page row's JSON validity, its order count and whether more pages follow."""
    return _validate_page_json(pages_df).drop("body")


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Deduplicate pages and return each one's summary with its typed ``orders`` or ``bad_body``.

    A type mismatch never invalidates a page. The value is coerced where possible, as with a quoted
    number, and is null otherwise.
    """
    schema = make_struct(orders=ArrayType(_ORDER_SCHEMA), mistyped=STRING)
    parsed = F.from_json("body", schema, {"columnNameOfCorruptRecord": "mistyped"})
    coerced_orders = F.try_variant_get(
        F.try_parse_json("body"), "$.orders", ArrayType(_ORDER_SCHEMA).simpleString()
    )
    orders = F.coalesce(
        F.when(F.col("parsed.mistyped").isNotNull(), coerced_orders), "parsed.orders"
    )
    payload_columns = {
        "bad_body": F.when(~F.col("is_good"), F.col("body")),
        "orders": F.when(F.col("is_good"), orders).cast(
            ArrayType(make_struct(**ORDER_FIELDS))
        ),
    }
    validated_df = _validate_page_json(pages_df.dropDuplicates(list(PAGE_KEY)))
    return (
        validated_df.withColumn("parsed", parsed)
        .withColumns(payload_columns)
        .drop("body", "parsed")
    )


def page_orders(parsed_pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per order, with its page key and 1-based ``position``."""
    exploded_df = parsed_pages_df.select(
        *PAGE_KEY, F.posexplode("orders").alias("index", "order")
    )
    return exploded_df.select(
        *PAGE_KEY, (F.col("index") + 1).alias("position"), "order.*"
    )

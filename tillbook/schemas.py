"""Table schemas and schema validation for incoming data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def make_struct(**fields: DataType) -> StructType:
    """Build a struct type with the given nullable fields, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def require_schema(df: DataFrame, schema: StructType, dataset_name: str) -> DataFrame:
    """Select the schema's columns, or raise ``SchemaError`` listing all missing or mistyped ones."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{dataset_name}: " + "; ".join(errors))
    return df.select(*schema.names)


TRANSACTIONS = make_struct(
    datetime=TIMESTAMP_NTZ,
    date=DATE,
    order_number=LONG,
    store_name=STRING,
    rnm=STRING,
    transaction_type=STRING,
    customer_name=STRING,
    online=BOOLEAN,
    product=STRING,
    is_return=BOOLEAN,
    is_topping=BOOLEAN,
    qty=DOUBLE,
    revenue=DOUBLE,
    discount_amount=DOUBLE,
)

# Older transaction exports lack some columns and use a different name for the store column.
LINE_DEFAULTS = {"online": False, "is_return": False, "is_topping": False, "qty": 1.0}
LINE_COLUMN_ALIASES = {"store_name": ("store",)}

# Transaction lines from an append-only loader, each tagged with the load that wrote it.
LOADED_LINES = StructType(
    [*make_struct(line_id=LONG, load_id=LONG, loaded_at=TIMESTAMP_NTZ), *TRANSACTIONS]
)

POINT_TRANSACTIONS = StructType([*make_struct(point_id=LONG), *TRANSACTIONS])

PAYMENT = make_struct(
    kkt_number=STRING,
    bank_sum=DOUBLE,
    pay_bank=DOUBLE,
    cash_sum=DOUBLE,
    pay_cash=DOUBLE,
    nonfiscal=BOOLEAN,
)

# Fields shared by an item and its nested positions.
PRICED_FIELDS = {
    "name": STRING,
    "quantity": DOUBLE,
    "catalog_price": DOUBLE,
    "check_discount": DOUBLE,
    "total_discount": DOUBLE,
}
ITEM = make_struct(
    **PRICED_FIELDS,
    positions=ArrayType(make_struct(**PRICED_FIELDS, is_modifier=BOOLEAN)),
)

# Order document fields, common to all ingestion paths.
ORDER_FIELDS = {
    "number": LONG,
    "date_wtz": STRING,
    "customer_name": STRING,
    "deleted": BOOLEAN,
    "is_return": BOOLEAN,
    "payments": ArrayType(PAYMENT),
    "sale_nomenclatures": ArrayType(ITEM),
}
ORDERS = make_struct(
    delivery_id=LONG, point_id=LONG, received_at=TIMESTAMP_NTZ, **ORDER_FIELDS
)

ORDER_PAGES = make_struct(
    point_id=LONG, sales_day=DATE, fetched_at=TIMESTAMP_NTZ, page_no=INT, body=STRING
)
DAILY_SALES = make_struct(date=DATE, store=STRING, payment_type=STRING, revenue=DOUBLE)
PRODUCT_SALES = make_struct(
    date=DATE, store=STRING, product=STRING, qty=DOUBLE, revenue=DOUBLE
)
LEGACY_SALES = make_struct(date=STRING, store=STRING, cash=STRING, total=DOUBLE)

SHIFT_SHEETS = make_struct(
    sheet_id=LONG,
    fetched_on=DATE,
    row_no=INT,
    day_text=STRING,
    headers=ArrayType(STRING),
    cells=ArrayType(STRING),
)
SHIFT_SNAPSHOTS = make_struct(
    date=DATE,
    store=STRING,
    shift=STRING,
    employee=STRING,
    snapshot_year=INT,
    snapshot_month=INT,
    snapshot_half=INT,
    column_no=INT,
)

TERMINAL_MAP = make_struct(rnm=STRING, store=STRING)
STORE_ALIASES = make_struct(store=STRING, alias=STRING)
STORE_RENAMES = make_struct(old_name=STRING, store=STRING)

PRODUCT_SHEET = make_struct(
    row_no=LONG,
    product_ru=STRING,
    category=STRING,
    subcategory=STRING,
    product=STRING,
    variant=STRING,
    price=DOUBLE,
    featured=INT,
    status=STRING,
)
PRODUCT_RULES = make_struct(
    rule_no=LONG,
    kind=STRING,
    phrase=STRING,
    category=STRING,
    subcategory=STRING,
    for_baskets=BOOLEAN,
)

TABLE_SCHEMAS = {
    "pos_transactions": TRANSACTIONS,
    "loaded_lines": LOADED_LINES,
    "point_transactions": POINT_TRANSACTIONS,
    "pos_orders": ORDERS,
    "order_pages": ORDER_PAGES,
    "daily_sales": DAILY_SALES,
    "product_sales": PRODUCT_SALES,
    "legacy_sales": LEGACY_SALES,
    "shift_sheets": SHIFT_SHEETS,
    "shift_snapshots": SHIFT_SNAPSHOTS,
    "terminal_map": TERMINAL_MAP,
    "store_aliases": STORE_ALIASES,
    "store_renames": STORE_RENAMES,
    "product_sheet": PRODUCT_SHEET,
    "product_rules": PRODUCT_RULES,
}

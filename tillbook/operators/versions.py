"""Order versioning: each delivery's change type and gross delta relative to the previous one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from tillbook.operators.deliveries import gross_total, order_key
from tillbook.operators.flatten import is_deleted, is_set
from tillbook.operators.ranking import with_adjacent_rows
from tillbook.schemas import (
    BINARY,
    DOUBLE,
    BOOLEAN,
    INT,
    TIMESTAMP_NTZ,
    LONG,
    ORDER_FIELDS,
    STRING,
)

# Delivery fields are immutable; version fields depend on the order's other deliveries. Amounts are
# in ``flatten.VALUE_UNITS``.
DELIVERY_FIELDS = {
    "delivery_id": LONG,
    "point_id": LONG,
    "number": LONG,
    "received_at": TIMESTAMP_NTZ,
    "deleted": BOOLEAN,
    "content": BINARY,
    "gross": LONG,
}
VERSION_FIELDS = {
    "version_no": INT,
    "superseded_at": TIMESTAMP_NTZ,
    "change": STRING,
    "gross_change": LONG,
}

_CONTENT_COLUMNS = (
    "date_wtz",
    "customer_name",
    "is_return",
    "payments",
    "sale_nomenclatures",
)
_DIGEST_BYTES = 16


def _normalise_value(value: Column, data_type: DataType) -> Column:
    """Normalise a value for hashing: null flags become false, null structs get all-null fields."""
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _normalise_value(element, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        return _normalise_struct(
            {f.name: (value[f.name], f.dataType) for f in data_type}
        )
    if data_type == BOOLEAN:
        return is_set(value)
    # Adding zero turns -0.0 into 0.0.
    return value + 0.0 if data_type == DOUBLE else value


def _normalise_struct(fields: Mapping[str, tuple[Column, DataType]]) -> Column:
    return F.struct(
        *(
            _normalise_value(*value_and_type).alias(name)
            for name, value_and_type in fields.items()
        )
    )


def extract_delivery_metadata(orders: DataFrame) -> DataFrame:
    """Extract the ``DELIVERY_FIELDS``. ``content`` is a hash, to avoid shuffling full payloads."""
    payload = _normalise_struct(
        {name: (F.col(name), ORDER_FIELDS[name]) for name in _CONTENT_COLUMNS}
    )
    metadata_columns = {
        "content": F.substring(
            F.unhex(F.sha2(F.to_json(payload), 256)), 1, _DIGEST_BYTES
        ),
        "gross": F.when(is_deleted(), 0).otherwise(gross_total()),
        "deleted": is_deleted(),
    }
    return orders.withColumns(metadata_columns).select(*DELIVERY_FIELDS)


def with_version_fields(deliveries: DataFrame) -> DataFrame:
    """Compute the ``VERSION_FIELDS``. Expects every delivery of each order, without duplicates."""
    sequenced = with_adjacent_rows(
        deliveries.withColumn("order", order_key()),
        ["order"],
        ["received_at", "delivery_id"],
        ["deleted", "content", "gross"],
    )
    deleted = F.col("deleted")
    previous = F.col("previous")
    change_type = (
        F.when(previous.isNull(), "new")
        .when(deleted & ~previous["deleted"], "voided")
        .when(~deleted & previous["deleted"], "restored")
        .when(F.col("content") == previous["content"], "repeat")
        .otherwise("corrected")
    )
    version_columns = {
        "version_no": F.col("place").cast("int"),
        "superseded_at": F.col("next.received_at"),
        "change": change_type,
        "gross_change": F.col("gross") - F.zeroifnull(previous["gross"]),
    }
    return sequenced.withColumns(version_columns).drop(
        "order", "place", "previous", "next"
    )

"""Builders for test rows and tables. All store, person and product names in tests are fictional."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillbook.functions.calendar import DateRange
from tillbook.schemas import TABLE_SCHEMAS


def day(text: str) -> date:
    return date.fromisoformat(text)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def line(timestamp: str | datetime, revenue: float = 100, **changes: object) -> dict:
    """Build a transaction line for one tea paid by card in store A, overridden by ``changes``."""
    timestamp = at(timestamp) if isinstance(timestamp, str) else timestamp
    return {
        "datetime": timestamp,
        "date": timestamp.date(),
        "order_number": 1,
        "store_name": "A",
        "rnm": "0001",
        "transaction_type": "Card",
        "customer_name": "",
        "online": False,
        "product": "Tea",
        "is_return": False,
        "is_topping": False,
        "qty": 1.0,
        "revenue": float(revenue),
        "discount_amount": 0.0,
        **changes,
    }


def item(
    name: str | None = "Tea", price: float | None = 100.0, **changes: object
) -> dict:
    return {"name": name, "quantity": 1.0, "catalog_price": price, **changes}


def order(delivery_id: int, timestamp: str | None, **changes: object) -> dict:
    """Build an ingested order record for one tea, paid by card at terminal 0001."""
    return {
        "delivery_id": delivery_id,
        "point_id": 1,
        "received_at": at("2026-03-20 12:00"),
        "number": delivery_id,
        "date_wtz": timestamp,
        "payments": [{"kkt_number": "0001", "bank_sum": 100.0}],
        "sale_nomenclatures": [item()],
        **changes,
    }


def make_order_version(
    delivery_id: int,
    number: int | None,
    day_of_month: int | None,
    price: float = 0.0,
    **changes,
) -> dict:
    """Build a version of a March 2026 order; ``received_at`` increases with ``delivery_id``."""
    timestamp = day_of_month and f"2026-03-0{day_of_month} 12:00:00"
    overrides = {
        "received_at": at(f"2026-03-{10 + delivery_id}"),
        "number": number,
        **changes,
    }
    return order(
        delivery_id,
        timestamp,
        **{"sale_nomenclatures": [item(price=price)], **overrides},
    )


def make_loaded_line(
    line_id: int, load_id: int, loaded_at: str, transaction_line: dict
) -> dict:
    return transaction_line | {
        "line_id": line_id,
        "load_id": load_id,
        "loaded_at": at(loaded_at),
    }


def march_range(first_day: int, last_day: int) -> DateRange:
    return DateRange(date(2026, 3, first_day), date(2026, 3, last_day))


def daily(
    sale_date: str | None, revenue: float, store: str = "A", channel: str = "card"
) -> dict:
    return {
        "date": sale_date and day(sale_date),
        "store": store,
        "payment_type": channel,
        "revenue": revenue,
    }


def make_shift_row(
    shift_date: str, store: str, shift: str | None, employee: str, column_no: int = 1
) -> dict:
    return {
        "date": day(shift_date),
        "store": store,
        "shift": shift,
        "employee": employee,
        "snapshot_year": day(shift_date).year,
        "snapshot_month": day(shift_date).month,
        "snapshot_half": 1,
        "column_no": column_no,
    }


def sheet_rows(*entries: tuple) -> list[dict]:
    """Build mapped product sheet rows from ``(name, category, subcategory, featured)`` tuples."""
    columns = ("product_ru", "category", "subcategory", "featured")
    return [
        {"row_no": row_no, "status": "mapped", **dict(zip(columns, entry))}
        for row_no, entry in enumerate(entries, 1)
    ]


def rule_rows(*rules: tuple) -> list[dict]:
    """Build naming rules from ``(kind, phrase)``; keyword rules add category and subcategory."""
    columns = ("kind", "phrase", "category", "subcategory", "for_baskets")
    return [
        {"rule_no": rule_no, "for_baskets": True, **dict(zip(columns, rule))}
        for rule_no, rule in enumerate(rules, 1)
    ]


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def frame(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_lines_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return frame(spark, "pos_transactions", rows)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write each table as a single Parquet file and return the directory path."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()), key=lambda row: [(v is None, v) for v in row]
    )

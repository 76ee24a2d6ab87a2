"""Synthetic warehouse tables with edge cases and deliberately malformed records.

Values are sampled from short lists, so ties, boundary values, duplicates and collisions are common.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from tests.builders import at, day, line, rule_rows

STORES = ["МАЯК", "МАЯК\u00a0", "Парус", "ДВОР - СЕВЕР", "САГОЗЕЛИ"]
STORES += ["UNKNOWN_0007", "UNKNOWN_scal", ""]
PRODUCTS = [
    *[
        "Чай Луна",
        "Чай Луна",
        "Латте",
        "Латте",
        "Моти",
        "Порция тапиоки",
        "Порция тапиоки",
    ],
    *[
        "Чай  Луна",
        "чай луна",
        "Чай Лун",
        "Чай Лупа",
        "Чай\u00a0Луна (БЕЗ ШАРИКОВ)",
        " Латте ",
    ],
    *[
        "Латте (no balls) XL",
        "Двойная ПОРЦИЯ ТАПИОКИ",
        "Агар (не тапиока)",
        "Блинчик",
        "Торт",
    ],
    *[
        "Списание тапиоки",
        "Вечернее списание",
        "БЕЗ  ЛЬДА",
        "без льда",
        "Макарон",
        "Сироп",
    ],
    *[
        'Значок, "малый"',
        "Стакан (\n)",
        "🧋",
        "🍵",
        "(no balls)",
        "",
        " ",
        None,
        "Ж" * 300,
    ],
]
TIME_TEXTS = [
    *["2026-03-07 23:59:59.999999", "2026-03-08 02:30:00", "2026-03-10 00:00:00.5"] * 4,
    *[
        "2026-03-08T10:00:00",
        "2026-02-30 10:00:00",
        "2026-03-08 24:00:00",
        "2026-03-08 10:00",
    ],
    *[
        "2026-03-08 10:00:00\n",
        "2026-03-08 10:00:00.1234567",
        " 2026-03-08 10:00:00",
        "",
        None,
    ],
]
MALFORMED_BODIES = [
    *[None, "", "null", "[]", '[{"orders": []}]', "42", '"text"', "<html>busy</html>"],
    *[
        '{"orders": []} x',
        '{"orders": []}}',
        "{'orders': []}",
        '{"orders": [{"Number": 1}]',
    ],
]
ROTA_STORE_NAMES = [
    "МАЯК",
    " маяк ",
    "ТЦ ПАРУС",
    "ПАР",
    "ДВОР",
    "СЕВЕР",
    "ДВОР - СЕВЕР",
    "",
    "ЧУЖОЙ",
]
EMPLOYEES = ["Ася", " Ася\u00a0", "Борис", "ёжик", "Яна", "NaN", "nan", " "]
SHIFTS = ["утро", " вечер ", "-", "NAN", "", None]
TERMINALS = ["0001", "0002", "990007", "880007", "7", "Non-Fiscal"]

# Five weeks of data, a six-week gap, then three more; spans a year boundary and a DST transition.
DAYS = [
    date(2025, 12, 8) + timedelta(days=n) for n in [*range(0, 35, 2), *range(77, 98)]
]


def _generate_transactions(rng: Random) -> list[dict]:
    rows = []
    for _ in range(2600):
        minute = rng.choice([0, 1, 2, 9, 10, 11, 12, 13, 15, 16, 19, 20, 23]) * 60
        offset = timedelta(
            minutes=minute + rng.choice([0, 0, 0, 0.5, 14, 30, 59.99999999])
        )
        timestamp = datetime.combine(rng.choice(DAYS), datetime.min.time()) + offset
        transaction_type = rng.choice(
            ["Card"] * 5 + ["Cash"] * 3 + ["Online", "Non-Fiscal", "Наличные"]
        )
        sign = rng.choice([1] * 12 + [-1])
        order_fields = {
            "store_name": rng.choice(STORES + STORES[:1] * 3 + STORES[2:3] * 3),
            "rnm": rng.choice(TERMINALS),
            "order_number": rng.choice([None, *range(60)]),
            "transaction_type": transaction_type,
            "online": transaction_type == "Online",
            "is_return": sign < 0,
        }
        for product in rng.choices(PRODUCTS, k=rng.choice([1, 2, 3])):
            revenue = (
                rng.choice([0, 0.1, 0.2, 0.5, -50, 99.99, 250, 250, 500, 500, 1000])
                * sign
            )
            quantity = rng.choice([1, 1, 1, 2, 0, 0.1, 0.7, -1]) * sign
            row = line(
                timestamp, revenue, product=product, qty=float(quantity), **order_fields
            )
            rows += [row | {"is_topping": rng.random() < 0.4}] * rng.choice(
                [1] * 9 + [2]
            )
    declining_sales = {
        "2025-12-10": 2000,
        "2026-01-05": 1400,
        "2026-02-23": 1500,
        "2026-03-02": 1050.01,
    }
    return rows + [
        line(f"{sale_date} 10:00", amount, product="Квас")
        for sale_date, amount in declining_sales.items()
    ]


def _generate_loaded_lines(rng: Random, lines: list[dict]) -> list[dict]:
    sampled_lines = [
        (load_id, row) for load_id in (7, -3, 5) for row in lines if rng.random() < 0.6
    ]
    return [
        row
        | {"line_id": line_id, "load_id": load_id, "loaded_at": at("2026-04-01 00:00")}
        for line_id, (load_id, row) in enumerate(sampled_lines)
    ]


def _generate_nullable_list(rng: Random, generate_element) -> list | None:
    size = rng.choice([None, 0, 1, 1, 1, 2, 3])
    return (
        None
        if size is None
        else [rng.choice([generate_element()] * 9 + [None]) for _ in range(size)]
    )


def _generate_order_document(rng: Random) -> dict:
    def generate_amount() -> float | None:
        return rng.choice([None, 0.0, 0.0, 0.1, 100.0, 100.01, -5.0])

    def generate_flag() -> bool | None:
        return rng.choice([None, False, False, False, True])

    def generate_item_fields() -> dict:
        return {
            "name": rng.choice(PRODUCTS),
            "quantity": rng.choice([None, 0.0, 0.3, 1.0, 1.0, 2.0]),
            "catalog_price": rng.choice([None, 0.0, 3.3, 100.0, 100.0]),
            "check_discount": generate_amount(),
            "total_discount": generate_amount(),
        }

    def generate_item() -> dict:
        positions = _generate_nullable_list(
            rng,
            lambda: generate_item_fields()
            | {"is_modifier": generate_flag() or generate_flag()},
        )
        return generate_item_fields() | {"positions": positions}

    def generate_payment() -> dict:
        amounts = {
            name: generate_amount()
            for name in ("bank_sum", "pay_bank", "cash_sum", "pay_cash")
        }
        return {
            "kkt_number": rng.choice([*TERMINALS, "", None]),
            **amounts,
            "nonfiscal": generate_flag(),
        }

    return {
        "number": rng.choice([None, *range(40)]),
        "date_wtz": rng.choice(TIME_TEXTS),
        "customer_name": rng.choice([None, "", "Гость", "Гость", "Заказ ОНЛАЙН"]),
        "deleted": generate_flag(),
        "is_return": generate_flag(),
        "payments": _generate_nullable_list(rng, generate_payment),
        "sale_nomenclatures": _generate_nullable_list(rng, generate_item),
    }


def as_service_json(value: object) -> object:
    """Recursively rename an order document's keys to the POS service's field names."""
    if isinstance(value, list):
        return [as_service_json(entry) for entry in value]
    if not isinstance(value, dict):
        return value
    key_overrides = {
        "date_wtz": "DateWTZ",
        "kkt_number": "KKTNumber",
        "is_return": "Return",
    }
    return {
        key_overrides.get(key, key.title().replace("_", "")): as_service_json(entry)
        for key, entry in value.items()
    }


def _generate_response_body(rng: Random, has_more: bool) -> str | None:
    orders = as_service_json(
        _generate_nullable_list(rng, lambda: _generate_order_document(rng))
    )
    page = {"extra": {"orders": 1}, "outcome": {"hasMore": has_more}, "orders": orders}
    body = json.dumps(
        page, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    truncated_body = body[: rng.randrange(1, len(body))]
    return rng.choice(
        [body] * 10 + ["{}", truncated_body, rng.choice(MALFORMED_BODIES)]
    )


def _generate_order_pages(rng: Random) -> list[dict]:
    rows = []
    for fetch_no in range(120):
        fetch_key = {
            "point_id": fetch_no % 20,
            "sales_day": day("2026-03-07") + timedelta(days=fetch_no // 60),
            "fetched_at": at("2026-03-22 01:00")
            + timedelta(minutes=fetch_no * 37 % 120),
        }
        page_count = rng.choice([1, 1, 2, 3])
        for page_no in range(page_count):
            has_more = (page_no < page_count - 1) != (rng.random() < 0.1)
            page = fetch_key | {
                "page_no": page_no,
                "body": _generate_response_body(rng, has_more),
            }
            rows += [page] * rng.choice([0, 2] + [1] * 10)
    return rows + [
        fetch_key | {"page_no": 9 + n, "body": body}
        for n, body in enumerate(MALFORMED_BODIES)
    ]


def _generate_shift_sheets(rng: Random) -> list[dict]:
    headers = [
        "МАЯК - утро",
        "МАЯК - утро.1",
        "ДВОР - СЕВЕР - вечер",
        " ПАРУС ",
        "А - -",
        "Б - - В",
    ]
    headers += ["Unnamed: 7", "проверка", None]
    days = [
        "2.3.2026",
        " 09.03.2026\u00a0",
        "17.03.2026",
        "01.04.2026",
        "31.04.2026",
        "1.4.26",
    ]
    return [
        {
            "sheet_id": sheet_id,
            "fetched_on": day(fetched_on),
            "row_no": row_no,
            "day_text": rng.choice([*days, "Итого", None]),
            "headers": headers,
            "cells": rng.choices([*EMPLOYEES, None], k=rng.choice([0, 4, 9, 11])),
        }
        for sheet_id in (1, 2)
        for fetched_on in (
            "2026-03-02",
            "2026-03-15",
            "2026-03-16",
            f"2026-04-0{sheet_id}",
        )
        for row_no in range(8)
    ]


def _generate_shift_snapshots(rng: Random) -> list[dict]:
    return [
        {
            "date": rng.choice([shift_date] * 20 + [None]),
            "store": rng.choice(ROTA_STORE_NAMES),
            "shift": rng.choice(SHIFTS),
            "employee": rng.choice(EMPLOYEES),
            "snapshot_year": shift_date.year,
            "snapshot_month": shift_date.month,
            "snapshot_half": 1 if shift_date.month == 1 else rng.choice([1, 2]),
            "column_no": rng.randrange(1, 5),
        }
        for shift_date in rng.choices([*DAYS[3:], day("2026-02-01")], k=500)
    ]


def _generate_product_sheet() -> list[dict]:
    columns = (
        "product_ru",
        "category",
        "subcategory",
        "product",
        "variant",
        "featured",
        "status",
    )
    entries = [
        ("Чай Луна", "Food", "Draft", "Not yet", None, 1, "draft"),
        ("Чай Луна (без шариков)", "Drink", "Tea", "Moon Tea", "plain", 1, "mapped"),
        ("Чай Луна", "Drink", "Green", "Moon Tea", None, 0, "mapped"),
        ("Латте", "Drink", "Coffee", "Latte", "", 1, "mapped"),
        ("Латте", "Drink", "Coffee", "Latte again", None, 0, "mapped"),
        ("Латте XL", "Drink", "Coffee", "Latte", None, None, "mapped"),
        ("Сироп", "Drink", "Coffee", "", None, 1, "mapped"),
        ("Моти", "Dessert", None, None, None, 0, "mapped"),
        ("Блинчик", "Uncategorised", "Pancakes", "Pancake", None, 1, "mapped"),
        ("Торт", None, None, "Cake", None, 0, "mapped"),
        ("Макарон", "Dessert", "Sweets", "Macaron", None, 0, "Mapped"),
        ('Значок, "малый"', "", "", "Badge", None, 0, "mapped"),
        (None, "Drink", "Coffee", "Nameless", None, 0, "mapped"),
    ]
    return [
        {"row_no": n, **dict(zip(columns, entry))} for n, entry in enumerate(entries)
    ][::-1]


def _generate_daily_sales(rng: Random) -> list[dict]:
    return [
        {
            "date": rng.choice([*DAYS, day("2025-11-30"), day("2026-01-25"), None]),
            "store": rng.choice([*STORES, None]),
            "payment_type": rng.choice(
                ["card", "cash", "cash", "online", "Card", None]
            ),
            "revenue": rng.choice(
                [0.0, 0.0, 0.5, -1000.0, 950.0, 1000.0, 1050.0, 2000.0]
            ),
        }
        for _ in range(400)
    ]


def _generate_legacy_sales(rng: Random) -> list[dict]:
    dates = [
        *map(str, DAYS[:6]),
        "2025-02-30",
        "2025-1-5",
        " 2025-12-08",
        "итого",
        "",
        None,
    ]
    return [
        {
            "date": rng.choice(dates),
            "store": rng.choice(
                ["Маяк", " Маяк", "Старый", "Парус", 'А, "Б"', "", None]
            ),
            "cash": rng.choice(["cash", "non-cash", "Cash", "", None]),
            "total": rng.choice([None, 0.0, -0.5, 10.99, -10.99, 500.0]),
        }
        for _ in range(200)
    ]


def _generate_point_lines(
    rng: Random, lines: list[dict], pages: list[dict]
) -> list[dict]:
    """Assign each line a random point id and date, including values absent from ``pages``."""
    point_ids = [-1, *sorted({page["point_id"] for page in pages})]
    days = [DAYS[0], *sorted({page["sales_day"] for page in pages})]
    return [
        line | {"point_id": rng.choice(point_ids), "date": rng.choice(days)}
        for line in lines
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    arrival_times = [
        at("2026-03-07 23:59:59") + timedelta(hours=9 * n) for n in range(12)
    ]
    aliases = [
        ("МАЯК", "МАЯК"),
        ("МАЯК", "МАЯК"),
        ("ДВОР - СЕВЕР", "СЕВЕР"),
        ("СЕВЕР", "ДВОР"),
    ]
    aliases += [("ДВОР", "ДВОР - СЕВЕР"), ("САГОЗЕЛИ", "МАЯК"), ("САГОЗЕЛИ", "")]
    renames = {"Маяк": "МАЯК", "МАЯК": "Иной", "Старый": None, "UNKNOWN_0007": "Парус"}
    terminals = {"0001": "МАЯК", "990007": "Парус", "880007": "UNKNOWN_0007"}
    lines = _generate_transactions(rng)
    tables = {
        "pos_transactions": lines,
        "loaded_lines": _generate_loaded_lines(Random(seed), lines[:400]),
        "pos_orders": [
            {
                "delivery_id": n,
                "point_id": n % 3,
                "received_at": rng.choice(arrival_times),
            }
            | _generate_order_document(rng)
            for n in range(300)
        ],
        "order_pages": _generate_order_pages(rng),
        "daily_sales": _generate_daily_sales(rng),
        "legacy_sales": _generate_legacy_sales(rng),
        "shift_sheets": _generate_shift_sheets(rng),
        "shift_snapshots": _generate_shift_snapshots(rng),
        "terminal_map": [
            {"rnm": rnm, "store": store} for rnm, store in terminals.items()
        ],
        "store_aliases": [{"store": store, "alias": alias} for store, alias in aliases],
        "store_renames": [
            {"old_name": old, "store": new} for old, new in renames.items()
        ],
        "product_sheet": _generate_product_sheet(),
        "product_rules": rule_rows(
            ("suffix", "(без шариков)"),
            ("suffix", "(no balls)"),
            ("write_off", "списание"),
            ("modifier", "Без льда"),
            ("keyword", "тапиок", "Toppings & Modifiers", "Add-ons"),
            ("keyword", "макарон", "Dessert", "Sweets", False),
            ("keyword", "ЧАЙ", "Drink", "Other Drinks"),
            ("keyword", "мак", "Food", "Snacks"),
            ("keyword", "блин", "Food", "Snacks"),
            ("keyword", "т.рт", "Dessert", "Sweets"),
        ),
    }
    return tables | {
        "point_transactions": _generate_point_lines(
            rng, lines[:400], tables["order_pages"]
        )
    }
